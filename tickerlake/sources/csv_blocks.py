"""Read CSV files in record-aligned blocks so a large file can be split across tasks.

Spark's CSV source applies one header to all files, cannot distinguish a short record from empty
fields, and cannot split a file with quoted line breaks. Instead, Spark distributes the blocks and
each task parses them with Arrow. The dialect is RFC 4180: comma-delimited, with double quotes
around fields containing commas, line breaks or doubled quotes. Empty lines and a BOM are ignored.
"""

import codecs
import csv
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickerlake.operators.file_tasks import (
    map_file_columns,
    map_files,
    split_by_size,
    spread,
)
from tickerlake.storage import open_buffered

BLOCK_BYTES = 16 << 20

# Options that make Spark's built-in CSV source read and write the same dialect.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Block(NamedTuple):
    """A parsed block of records from one CSV file, processed within a task."""

    file: dict
    block_no: int
    column_names: list[str]
    texts: pa.Table
    malformed: list[arrow_csv.InvalidRow]
    is_whole_file: bool


class CsvBlocks(NamedTuple):
    """A DataFrame of block locations and the function that reads those blocks on executors."""

    places: DataFrame
    fetch: Callable[[Iterator[dict]], Iterator[Block]]
    keep: Sequence[str]

    def summarise(self, func: Callable[[Block], dict], added_schema: str) -> DataFrame:
        """Return one row per block: `keep` columns, `block_no` and `added_schema` (DDL) columns."""
        fetch = self.fetch

        def process_partition(places: Iterator[dict]) -> Iterator[dict]:
            for block in fetch(places):
                yield {**block.file, "block_no": block.block_no, **func(block)}

        return map_files(
            self.places, process_partition, self.keep, f"block_no int, {added_schema}"
        )

    def expand(
        self, func: Callable[[Block], Iterable[dict]], added_schema: str
    ) -> DataFrame:
        """Flat-map each block to rows with `func`, prepending the file's `keep` columns."""
        fetch = self.fetch

        def process_partition(places: Iterator[dict]) -> Iterator[tuple[dict, dict]]:
            return (
                (block.file, batch) for block in fetch(places) for batch in func(block)
            )

        return map_file_columns(self.places, process_partition, self.keep, added_schema)


def file_blocks(
    files: DataFrame, keep: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> CsvBlocks:
    """Split the files in a manifest into blocks. Files without a header yield no blocks.

    Blocks of the same file are read by different tasks. A line break ends a record only after an
    even number of quotes, so a first pass counts the quotes before each block. Single-block files
    skip this pass.
    """
    split_keys = ["path", "split_no"]
    splits = split_by_size(
        files.select(*dict.fromkeys([*keep, "path", "size_bytes"])), block_bytes
    )
    non_final = (
        splits.filter(col("split_no") < col("n_splits") - 1)
        .select(split_keys)
        .distinct()
    )
    count_fn = partial(_count_quotes, block_bytes)
    counts = map_files(
        spread(non_final, "path", piece="split_no"),
        count_fn,
        split_keys,
        "quotes bigint",
    )
    cumulative_quotes = F.sum("quotes").over(
        Window.partitionBy("path").orderBy("split_no")
    )
    quote_states = counts.select(
        "path",
        (col("split_no") + 1).alias("split_no"),
        (cumulative_quotes % 2 == 1).alias("starts_quoted"),
    )
    # Without the hint, Spark would estimate `quote_states` from the file count and broadcast it.
    joined = splits.join(quote_states.hint("shuffle_hash"), split_keys, "left")
    places = spread(joined, "path", piece="split_no")
    return CsvBlocks(places, partial(_fetch_blocks, block_bytes), keep)


def read_header(stream: BinaryIO) -> list[str] | None:
    """Read the column names from the start of a stream, or return None if there is no header."""
    line = _read_to_record_end(stream, False).removeprefix(codecs.BOM_UTF8)
    while line in (b"\n", b"\r\n"):
        line = _read_to_record_end(stream, False)
    return next(csv.reader([line.decode(errors="replace")])) or None


def read_records(stream: BinaryIO, n_bytes: int) -> bytes:
    """Read `n_bytes` starting at a record boundary, then continue to the next record boundary."""
    data = stream.read(n_bytes)
    return data + _read_to_record_end(stream, data.count(b'"') % 2 == 1)


def parse_block(
    file: dict,
    block_no: int,
    column_names: list[str],
    records: bytes,
    is_whole_file: bool,
) -> Block:
    """Parse records into string columns, collecting those with the wrong field count separately."""
    malformed = []

    def handle_invalid_row(record: arrow_csv.InvalidRow) -> str:
        malformed.append(record)
        return "skip"

    # Prepend a newline so Arrow neither rejects an empty block nor strips a leading U+FEFF.
    data = b"\n" + (
        records if records.isascii() else records.decode(errors="replace").encode()
    )
    positional_names = [str(i) for i in range(len(column_names))]
    table = arrow_csv.read_csv(
        pa.BufferReader(data),
        arrow_csv.ReadOptions(
            column_names=positional_names, block_size=len(data), use_threads=False
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(positional_names, pa.string())
        ),
    )
    return Block(file, block_no, column_names, table, malformed, is_whole_file)


def _count_quotes(block_bytes: int, places: Iterator[dict]) -> Iterator[dict]:
    for split in places:
        with open_buffered(split["path"]) as stream:
            stream.seek(split["split_no"] * block_bytes)
            yield {**split, "quotes": stream.read(block_bytes).count(b'"')}


def _fetch_blocks(block_bytes: int, places: Iterator[dict]) -> Iterator[Block]:
    """Read each split from the first record boundary in its byte range to the first after it."""
    for split in places:
        start = split["split_no"] * block_bytes
        with open_buffered(split["path"]) as stream:
            column_names = read_header(stream)
            if column_names is None:
                continue
            if start >= stream.tell():
                stream.seek(start)
                _read_to_record_end(stream, split["starts_quoted"])
            remaining = min(start + block_bytes, split["size_bytes"]) - stream.tell()
            records = read_records(stream, remaining) if remaining >= 0 else b""
        yield parse_block(
            split, split["split_no"], column_names, records, split["n_splits"] == 1
        )


def _read_to_record_end(stream: BinaryIO, in_quotes: bool) -> bytes:
    """Read up to and including the next unquoted line break."""
    lines = []
    for line in iter(stream.readline, b""):
        lines.append(line)
        in_quotes ^= line.count(b'"') % 2 == 1
        if not in_quotes:
            break
    return b"".join(lines)

"""Inspect Parquet files to detect corruption before their rows are used.

Spark's Parquet source fails on the first truncated file. Instead, tasks open the files in a
manifest with Arrow, and large files are split across tasks by row group.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.pandas.types import from_arrow_type

from tickerlake.operators.file_tasks import map_files, split_by_size, spread, try_read
from tickerlake.sinks.problems import problems
from tickerlake.storage import open_native
from tickerlake.workspace import materialize

SPLIT_BYTES = 32 << 20
STORED_COLUMNS_SCHEMA = (
    "columns array<struct<name: string, kind: string, type: string>>"
)

_BATCH_ROWS = 16_384
_KIND_PREDICATES = {
    "date": pa.types.is_date,
    "text": lambda dtype: dtype in (pa.string(), pa.large_string(), pa.string_view()),
    "integer": pa.types.is_integer,
    "float": lambda dtype: dtype in (pa.float32(), pa.float64()),
    "null": pa.types.is_null,
}


def inspect_parquet(
    files: DataFrame, verify_pages: bool = True, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Add each file's `n_rows` and stored `columns` to a manifest, or its `error` if unreadable.

    Each column has a `name`, a `kind` (date, text, integer, float, null or other) and, if Spark
    supports it, a `type` as JSON. With `verify_pages`, every page is also decoded to detect corrupt
    data in files with a valid footer before any of their rows are used.
    """
    splits = spread(split_by_size(files, split_bytes), "path", piece="split_no")
    inspected = map_files(
        splits,
        partial(_inspect_splits, verify_pages),
        [*files.columns, "split_no"],
        f"n_rows bigint, {STORED_COLUMNS_SCHEMA}, error string",
    )
    checked = inspected.withColumn(
        "error", F.max("error").over(Window.partitionBy("path"))
    )
    metadata = {name: when(is_readable(), col(name)) for name in ("n_rows", "columns")}
    return materialize(
        checked.where(col("split_no") == 0).drop("split_no").withColumns(metadata)
    )


def is_readable() -> Column:
    """Return whether a row from `inspect_parquet` describes a valid Parquet file."""
    return col("error").isNull()


def find_unreadable_files(inspected: DataFrame) -> DataFrame:
    """Return a problem record for each file that `inspect_parquet` could not read."""
    message = concat(lit("not a readable Parquet file; "), "error")
    return problems(inspected.where(~is_readable()), "path", message)


def describe_columns(schema: pa.Schema) -> list[dict]:
    """Convert an Arrow schema to column descriptions matching `STORED_COLUMNS_SCHEMA`."""
    columns = []
    for field in schema:
        dtype = (
            field.type.value_type if pa.types.is_dictionary(field.type) else field.type
        )
        kind = next(
            (kind for kind, matches in _KIND_PREDICATES.items() if matches(dtype)),
            "other",
        )
        columns.append(
            {"name": field.name, "kind": kind, "type": _to_spark_type_json(dtype)}
        )
    return columns


def _to_spark_type_json(dtype: pa.DataType) -> str | None:
    """Return the Spark type as JSON, or None if unsupported. The null type is stored as int32."""
    try:
        read_type = pa.int32() if pa.types.is_null(dtype) else dtype
        return from_arrow_type(read_type, prefer_timestamp_ntz=True).json()
    except TypeError:
        return None


def get_split_row_groups(file: pq.ParquetFile, split: dict) -> range:
    """Return the row group indexes assigned to a split from `split_by_size`."""
    n_row_groups = file.num_row_groups
    split_no = split["split_no"]
    n_splits = split["n_splits"]
    return range(
        n_row_groups * split_no // n_splits, n_row_groups * (split_no + 1) // n_splits
    )


def iter_split_batches(
    file: pq.ParquetFile, split: dict, columns: list[str] | None
) -> Iterator:
    """Yield Arrow record batches from a split's row groups."""
    row_groups = [
        i
        for i in get_split_row_groups(file, split)
        if file.metadata.row_group(i).num_rows
    ]
    if row_groups:
        yield from file.iter_batches(
            _BATCH_ROWS, row_groups, columns, use_threads=False
        )


def _inspect_splits(verify_pages: bool, splits: Iterator[dict]) -> Iterator[dict]:
    for split in splits:
        metadata, error = try_read(
            split["path"], partial(_inspect_split, split, verify_pages)
        )
        yield {**split, **(metadata or {}), "error": error}


def _inspect_split(split: dict, verify_pages: bool) -> dict:
    with open_native(split["path"]) as stream:
        file = pq.ParquetFile(stream)
        if verify_pages:
            for batch in iter_split_batches(file, split, None):
                batch.validate()
        return {
            "n_rows": file.metadata.num_rows,
            "columns": describe_columns(file.schema_arrow),
        }

"""Run a file operation on the executors for each row of a manifest.

A manifest is a DataFrame with one row per file, containing at least its `path` and `size_bytes`.
It grows with the data lake, so it is joined, filtered and repartitioned like any other table.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerlake.storage import open_native
from tickerlake.workspace import adopt_store_settings, task_count

Result = TypeVar("Result")

_BATCH_ROWS = 4096
_BATCH_BYTES = 4 << 20


def spread(
    df: DataFrame, *key_cols: str, piece: Column | str | None = None
) -> DataFrame:
    """Hash-partition by `key_cols`, sending a key's `piece` numbers to consecutive partitions.

    By default, Spark packs small rows into very few tasks even if they are expensive to process.
    """
    offset = lit(0) if piece is None else coalesce(piece, lit(0))
    n_partitions = task_count(df.sparkSession)
    partition_id = pmod(F.hash(*key_cols).cast("bigint") + offset, n_partitions)
    return df.repartitionById(n_partitions, partition_id.cast("int"))


def split_by_size(manifest: DataFrame, split_bytes: int) -> DataFrame:
    """Explode each file into splits of `split_bytes` (at least one): `split_no` of `n_splits`."""
    n_splits = greatest(ceil(col("size_bytes") / split_bytes), lit(1)).cast("int")
    split_no = explode(sequence(lit(0), col("n_splits") - 1))
    return manifest.withColumn("n_splits", n_splits).withColumn("split_no", split_no)


def map_files(
    manifest: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    passthrough_cols: Sequence[str],
    added_schema: str,
) -> DataFrame:
    """Apply `func` to each manifest partition, yielding a few result rows per input row.

    The output has the manifest's `passthrough_cols` plus the columns in the DDL string
    `added_schema`. Missing fields are null. Results are emitted in batches of bounded size.
    """
    schema = _extended_schema(manifest, passthrough_cols, added_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_bytes = [], 0
        for result in func(_rows(batches)):
            results.append(result)
            n_bytes += sum(
                len(value) for value in result.values() if isinstance(value, bytes)
            )
            if len(results) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, n_bytes = [], 0
        if results:
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    adopt_store_settings(manifest.sparkSession)
    return manifest.mapInArrow(process_partition, schema)


def for_each_file(manifest: DataFrame, action: Callable[[dict], None]) -> None:
    """Eagerly run `action` on every manifest row. Task retries may run it more than once."""

    def apply_action(rows: Iterator[dict]) -> Iterable[dict]:
        for row in rows:
            action(row)
        return ()

    map_files(manifest, apply_action, [], "done boolean").collect()


def map_file_columns(
    manifest: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[tuple[dict, dict]]],
    passthrough_cols: Sequence[str],
    added_schema: str,
) -> DataFrame:
    """Like `map_files`, but for file contents: `func` yields (manifest row, Arrow columns) pairs.

    Values of `passthrough_cols` are repeated on every output row. Small files are batched together.
    """
    schema = _extended_schema(manifest, passthrough_cols, added_schema)
    arrow_schema = to_arrow_schema(schema)

    def build_array(
        field: pa.Field, file: dict, columns: dict, n_rows: int
    ) -> pa.Array:
        if field.name in passthrough_cols:
            return pa.repeat(pa.scalar(file[field.name], field.type), n_rows)
        return (
            columns[field.name]
            if field.name in columns
            else pa.nulls(n_rows, field.type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, n_pending = [], 0
        for file, columns in func(_rows(batches)):
            if n_rows := len(next(iter(columns.values()))):
                arrays = [
                    build_array(field, file, columns, n_rows) for field in arrow_schema
                ]
                pending.append(pa.record_batch(arrays, schema=arrow_schema))
                n_pending += n_rows
            if n_pending >= _BATCH_ROWS:
                yield pa.concat_batches(pending) if len(pending) > 1 else pending[0]
                pending, n_pending = [], 0
        if pending:
            yield pa.concat_batches(pending)

    adopt_store_settings(manifest.sparkSession)
    return manifest.mapInArrow(process_partition, schema)


def _extended_schema(
    manifest: DataFrame, passthrough_cols: Sequence[str], added_schema: str
) -> StructType:
    passthrough_fields = [manifest.schema[name] for name in passthrough_cols]
    return StructType(
        passthrough_fields + StructType.fromDDL(added_schema).fields
    ).toNullable()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def try_read(path: str, read: Callable[[], Result]) -> tuple[Result | None, str | None]:
    """Call `read` and return `(result, None)`, or `(None, error)` if the file is corrupt.

    Decoders raise the same errors for corrupt data and storage failures, and an outage must not
    cause a valid file to be dropped. An error is therefore reported only if it recurs after the
    raw bytes are fetched successfully. If the fetch fails, the task fails and Spark retries it.
    """
    try:
        return read(), None
    except Exception:
        with open_native(path) as stream:
            while stream.read_buffer(_BATCH_BYTES).size:
                pass
    try:
        return read(), None
    except MemoryError:
        raise
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"

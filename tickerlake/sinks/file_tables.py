"""Write a large number of Parquet tables, each with its own schema, in one Spark job.

Spark's writer needs one job per schema, so tasks write the tables with Arrow instead. Each table
is a directory of part files, staged in the lake's control folder and moved into place once all of
its part files are written.

Each committed table gets a receipt in the control folder. Receipts are durable completion markers
that tell later runs what is done, so an interruption loses only the tables still being written.
"""

import hashlib
import json
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tickerlake.operators.file_tasks import for_each_file, map_files, spread
from tickerlake.schemas import ARROW_TYPES
from tickerlake.sources.listing import CONTROL_FOLDER
from tickerlake.sources.parquet_files import STORED_COLUMNS_SCHEMA, describe_columns
from tickerlake.storage import (
    create_file,
    exists,
    safe_join,
    list_folder,
    move,
    open_native,
    list_parquet_parts,
    read_text,
    write_text,
)
from tickerlake.workspace import unique_name, qualify_path

# Task input for each table: its path within the lake and the receipt text to write.
# Tasks return one `WRITE_RESULT_SCHEMA` row per part file written.
TABLE_COLUMNS = ("target", "receipt")
WRITE_RESULT_SCHEMA = "is_staged boolean"


class FileTableWriter:
    """Writes tables under `lake`, replacing any with the same name. Serialized to each task."""

    def __init__(self, spark: SparkSession, lake: str):
        self.lake = qualify_path(spark, lake)
        self.staging = f"{self.lake}/{CONTROL_FOLDER}/staging/{unique_name('run')}"

    def write_part(
        self, table: dict, part_no: int, rows: pa.Table, is_only_part: bool
    ) -> dict:
        """Write one part file from within a task. `table` must contain the `TABLE_COLUMNS`.

        A single-file table is moved into place immediately, as there are no other tasks to await.
        """
        path = f"{safe_join(self.staging, table['target'])}/part-{part_no:012d}.parquet"
        with create_file(path) as stream:
            pq.write_table(rows, stream)
        if is_only_part:
            self._assemble({**table, "n_parts": 1})
        return {"is_staged": not is_only_part}

    def finish(self, write_results: DataFrame) -> None:
        """Run the write job and commit the staged tables.

        `write_results` has the columns in `TABLE_COLUMNS` and `WRITE_RESULT_SCHEMA`.
        """
        staged_parts = write_results.filter("is_staged").groupBy(*TABLE_COLUMNS)
        for_each_file(staged_parts.agg(count("*").alias("n_parts")), self._assemble)

    def _assemble(self, table: dict) -> None:
        staging_dir, location = (
            safe_join(root, table["target"]) for root in (self.staging, self.lake)
        )
        if (
            exists(location)
            and len(list_parquet_parts(staging_dir)) == table["n_parts"]
        ):
            _archive_table(self.lake, table)
        # On a task retry, some or all of the part files may already have been moved.
        if len(list_parquet_parts(location)) < table["n_parts"]:
            move(staging_dir, location)
        write_text(_receipt_path(self.lake, table["target"]), table["receipt"])


def archive_stale_tables(
    datasets: DataFrame, current_tables: DataFrame, lake: str
) -> None:
    """Archive each `dataset`'s committed tables that are not a `target` in `current_tables`.

    Only tables with a receipt are archived, so files added by other writers are never touched.
    """
    lake = qualify_path(datasets.sparkSession, lake)
    committed_tables = map_files(
        spread(datasets, "dataset"), partial(_read_receipts, lake), [], "target string"
    )
    for_each_file(
        committed_tables.join(current_tables, "target", "left_anti"),
        partial(_archive_table, lake),
    )


def has_receipts(spark: SparkSession, lake: str) -> bool:
    """Return whether any table has ever been committed to the lake."""
    return exists(f"{qualify_path(spark, lake)}/{CONTROL_FOLDER}/receipts")


def describe_tables(tables: DataFrame, lake: str) -> DataFrame:
    """Add each `target`'s metadata: `location`, `receipt`, stored `columns` and `n_rows`.

    The last three are null unless a committed table exists there. Only Parquet footers are read.
    """
    read_metadata = partial(
        _read_table_metadata, qualify_path(tables.sparkSession, lake)
    )
    added_schema = (
        f"location string, receipt string, {STORED_COLUMNS_SCHEMA}, n_rows bigint"
    )
    return map_files(
        spread(tables, "target"), read_metadata, tables.columns, added_schema
    )


def list_table_files(tables: DataFrame, lake: str) -> DataFrame:
    """Return a manifest of the files at each `target`, if any, with their stored `columns`."""
    list_parts = partial(_list_part_files, qualify_path(tables.sparkSession, lake))
    added_schema = f"path string, size_bytes bigint, {STORED_COLUMNS_SCHEMA}"
    return map_files(spread(tables, "target"), list_parts, tables.columns, added_schema)


def profile_tables(tables: DataFrame, lake: str) -> DataFrame:
    """Compute statistics for the table at each `target`, with one row per stored column.

    `n_values` counts non-null, non-empty values, and `value_sum` is the sum of a numeric column.
    Tasks compute partial aggregates per part file, which Spark then combines.
    """
    column_keys = ("column_no", "column_name", "column_type")
    metrics = ("n_rows", "n_values", "value_sum")
    partial_stats = map_files(
        spread(list_table_files(tables, lake), "path"),
        _profile_part_files,
        tables.columns,
        "column_no int, column_name string, column_type string, "
        "n_rows bigint, n_values bigint, value_sum double",
    )
    sums = (F.sum(name).alias(name) for name in metrics)
    return partial_stats.groupBy(*tables.columns, *column_keys).agg(*sums)


def _receipt_path(lake: str, target: str) -> str:
    folder = _receipt_folder(lake, target.partition("/")[0])
    return f"{folder}/{hashlib.sha256(target.encode()).hexdigest()}.json"


def _receipt_folder(lake: str, dataset: str) -> str:
    return f"{lake}/{CONTROL_FOLDER}/receipts/of_{dataset}"


def _read_receipts(lake: str, datasets: Iterator[dict]) -> Iterator[dict]:
    for row in datasets:
        folder = _receipt_folder(lake, row["dataset"])
        for name, _ in list_folder(folder):
            if name.endswith(".json"):
                yield json.loads(read_text(f"{folder}/{name}"))


def _archive_table(lake: str, table: dict) -> None:
    """Move a table and then its receipt to the archive. Either may already be missing."""
    target = table["target"]
    archive_dir = f"{lake}/{CONTROL_FOLDER}/replaced/{unique_name('table')}"
    for path, name in (safe_join(lake, target), target), (
        _receipt_path(lake, target),
        "receipt.json",
    ):
        if exists(path):
            move(path, safe_join(archive_dir, name))


def _read_table_metadata(lake: str, tables: Iterator[dict]) -> Iterator[dict]:
    for table in tables:
        location = safe_join(lake, table["target"])
        receipt_path = _receipt_path(lake, table["target"])
        metadata = {}
        for path, _ in list_parquet_parts(location) if exists(receipt_path) else []:
            with open_native(path) as stream:
                file = pq.ParquetFile(stream)
                metadata["n_rows"] = metadata.get("n_rows", 0) + file.metadata.num_rows
                metadata["columns"] = describe_columns(file.schema_arrow)
        if metadata:
            metadata["receipt"] = read_text(receipt_path)
        yield {**table, "location": location, **metadata}


def _list_part_files(lake: str, tables: Iterator[dict]) -> Iterator[dict]:
    for table in tables:
        for path, size in list_parquet_parts(safe_join(lake, table["target"])):
            with open_native(path) as stream:
                columns = describe_columns(pq.read_schema(stream))
            yield {**table, "path": path, "size_bytes": size, "columns": columns}


def _profile_part_files(parts: Iterator[dict]) -> Iterator[dict]:
    type_names = {arrow_type: name for name, arrow_type in ARROW_TYPES.items()}
    for part in parts:
        with open_native(part["path"]) as stream:
            table = pq.ParquetFile(stream).read(use_threads=False)
        for column_no, (name, values) in enumerate(
            zip(table.column_names, table.columns), 1
        ):
            if values.type == pa.string():
                values = values.filter(pc.not_equal(values, ""))
            is_numeric = pa.types.is_integer(values.type) or pa.types.is_floating(
                values.type
            )
            total = (
                pc.sum(values.cast(pa.float64(), safe=False)).as_py()
                if is_numeric
                else None
            )
            yield {
                **part,
                "column_no": column_no,
                "column_name": name,
                "column_type": type_names[values.type],
                "n_rows": table.num_rows,
                "n_values": len(values) - values.null_count,
                "value_sum": total,
            }

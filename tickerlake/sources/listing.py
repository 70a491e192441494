"""List folders on the executors and classify data lake files by name.

Spark's `binaryFile` source is unsuitable for listing: it skips empty files and names that
start with `_` or `.`, and it holds the entire listing in one process.
"""

from collections.abc import Iterator
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from tickerlake.functions.names import strip_suffix
from tickerlake.operators.file_tasks import map_files, spread
from tickerlake.schemas import METADATA_PARQUET
from tickerlake.storage import file_info, is_temp_file, list_folder
from tickerlake.workspace import qualify_path

# Internal folder for the lake's receipts and in-progress tables. It holds no data for readers.
CONTROL_FOLDER = "_tickerlake"

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_ns bigint"
)


def list_files(spark: SparkSession, root: str, fanout_depth: int = 1) -> DataFrame:
    """List all files under `root` with `path`, relative `file_path`, `size_bytes`, `modified_ns`.

    Folders in the top `fanout_depth` levels are distributed across tasks, and each is then
    listed recursively.
    """
    root = qualify_path(spark, root)
    if file_info(root).type != fs.FileType.Directory:
        raise FileNotFoundError(f"{root} is not a folder")
    entries = spark.range(1, numPartitions=1).select(
        lit("").alias("file_path"), lit(True).alias("is_folder")
    )
    for _ in range(fanout_depth):
        entries = map_files(
            entries, partial(_expand_folders, root, False), [], _ENTRY_SCHEMA
        )
        entries = spread(entries, "file_path")
    entries = map_files(
        entries, partial(_expand_folders, root, True), [], _ENTRY_SCHEMA
    )
    files = entries.filter(~col("is_folder")).drop("is_folder")
    return files.withColumn("path", concat(lit(f"{root}/"), "file_path"))


def _expand_folders(
    root: str, recursive: bool, entries: Iterator[dict]
) -> Iterator[dict]:
    for entry in entries:
        if not entry["is_folder"]:
            yield entry
            continue
        prefix = f"{entry['file_path']}/".lstrip("/")
        for name, info in list_folder(f"{root}/{prefix}".rstrip("/"), recursive):
            if (
                not is_temp_file(name)
                and (prefix + name).split("/")[0] != CONTROL_FOLDER
            ):
                yield {
                    "file_path": prefix + name,
                    "is_folder": not info.is_file,
                    "size_bytes": info.size,
                    "modified_ns": info.mtime_ns,
                }


def list_datasets(
    spark: SparkSession, root: str, dataset: str | None = None
) -> DataFrame:
    """Extend `list_files` with each file's `dataset` and dataset-relative `object_name`.

    Each folder directly under `root` is a dataset. If `dataset` is given, `root` itself is treated
    as a single dataset with that name.
    """
    files = list_files(spark, root)
    if dataset is not None:
        return files.withColumns(
            {"dataset": lit(dataset), "object_name": col("file_path")}
        )
    return files.withColumns(
        {
            "dataset": regexp_extract("file_path", r"\A([^/]*)/", 1),
            "object_name": regexp_replace("file_path", r"\A[^/]*/", ""),
        }
    )


def discover_files(
    spark: SparkSession,
    root: str,
    suffix: str = ".parquet",
    metadata_name: str = METADATA_PARQUET,
    dataset: str | None = None,
) -> DataFrame:
    """Extend `list_datasets` with each file's `file_role` and `stem`, without opening any files.

    The role is `ignored` if the name lacks `suffix`, `metadata` if it contains `metadata_name`,
    and `prices` otherwise. Matching is case-sensitive.
    """
    name = col("object_name")
    role = (
        when(~name.endswith(suffix), "ignored")
        .when(name.contains(metadata_name), "metadata")
        .otherwise("prices")
    )
    stem = when(
        name.endswith(suffix), strip_suffix(substring_index(name, "/", -1), suffix)
    )
    return list_datasets(spark, root, dataset).withColumns(
        {"file_role": role, "stem": stem}
    )

"""Stage the archives and files stored in an exchange's tables as directories on shared storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string

from tickerlake.sinks.files import export_files
from tickerlake.sources.tables import read_table
from tickerlake.workspace import unique_folder_path, scratch_folder


def stage_archives(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Stage the downloaded archives, optionally filtered by topic, and return their manifest."""
    archives = read_table(spark, data_dir, "dataset_archives")
    if topic is not None:
        archives = archives.filter(col("topic") == topic)
    file_path = format_string("%s/%d.zip", "dataset", "archive_id")
    manifest_cols = ["archive_id", "dataset", "topic"]
    return export_files(
        archives, scratch_folder(spark), file_path, "payload", manifest_cols
    )


def stage_landing_files(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Stage the landing files by dataset and return the root path and their manifest."""
    root = scratch_folder(spark)
    files = read_table(spark, data_dir, "landing_files")
    file_path = concat_ws("/", "dataset", "file_name")
    manifest_cols = ["file_id", "dataset", "topic", "file_name", "modified_at"]
    return root, export_files(files, root, file_path, "file_text", manifest_cols)


def stage_lake(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Stage the lake objects by dataset and return the root and a path-to-`object_id` mapping."""
    root = unique_folder_path(spark, "lake")
    objects = read_table(spark, data_dir, "lake_objects")
    file_path = concat_ws("/", "dataset", "object_name")
    manifest = export_files(objects, root, file_path, "payload", ["object_id"])
    return root, manifest.select("file_path", "object_id")

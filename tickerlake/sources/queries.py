"""Standalone queries that run each reader against the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerlake.operators.columns import to_struct_type
from tickerlake.schemas import PRICE_COLUMNS, REPAIRED_SCHEMA
from tickerlake.sinks.problems import report_problems
from tickerlake.sources import parquet_files, parquet_union, readers
from tickerlake.sources.listing import discover_files
from tickerlake.sources.stored_files import stage_archives, stage_lake
from tickerlake.workspace import unique_folder_path


def read_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily prices using the schema stored in the files."""
    return readers.read_parquet(spark, f"{data_dir}/daily_prices.parquet")


def read_parquet_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily prices with the column names and 32-bit types of `REPAIRED_SCHEMA`."""
    schema = to_struct_type(REPAIRED_SCHEMA)
    aliases = dict(zip(PRICE_COLUMNS, schema.names))
    return readers.read_parquet_as(
        spark, f"{data_dir}/daily_prices.parquet", schema, aliases
    )


def read_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of every CSV directly from the intact downloaded archives."""
    archives = stage_archives(spark, data_dir)
    return readers.read_zipped_csv(
        archives, problems_dir=unique_folder_path(spark, "problems")
    )


def union_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the lake's price files by column name, adding each row's source file and position."""
    root, _ = stage_lake(spark, data_dir)
    manifest = discover_files(spark, root).filter(col("file_role") == "prices")
    files = parquet_files.inspect_parquet(manifest)
    report_problems(
        parquet_files.find_unreadable_files(files),
        unique_folder_path(spark, "problems"),
    )
    readable_files = files.filter(parquet_files.is_readable())
    return parquet_union.union_files(readable_files, ["dataset", "object_name"])

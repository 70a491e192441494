"""Readers for an exchange's source tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily prices, including duplicates and corrections."""
    return read_table(spark, data_dir, "daily_prices")


def read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw company metadata, which may have multiple rows per symbol."""
    return read_table(spark, data_dir, "stock_metadata")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all price feed messages, including redeliveries."""
    return read_table(spark, data_dir, "price_feed")

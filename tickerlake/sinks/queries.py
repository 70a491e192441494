"""Standalone queries that run each writer on the tables in `data_dir` and read the output back."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tickerlake.functions.names import namespace_name
from tickerlake.operators.columns import add_year
from tickerlake.schemas import TABLE_SCHEMAS
from tickerlake.sinks import catalog, writers
from tickerlake.sources.parquet_files import STORED_COLUMNS_SCHEMA
from tickerlake.sources.tables import read_prices
from tickerlake.workspace import unique_folder_path, unique_name


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prices as Parquet, partitioned by year."""
    prices = add_year(read_prices(spark, data_dir))
    output_path = unique_folder_path(spark, "prices_by_year")
    return writers.write_parquet(prices, output_path, partition_by=["trade_year"])


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a copy of the prices as a catalog table."""
    return writers.publish_new_table(read_prices(spark, data_dir), "prices")


def register_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored prices as an external table and read it from the catalog."""
    name = unique_name("prices")
    catalog.register_external_table(spark, name, f"{data_dir}/daily_prices.parquet")
    return spark.table(name)


def register_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all stored tables in one namespace and return row counts for the non-empty ones."""
    prefix = unique_name("stored")
    dataset = "exchange"
    tables = spark.createDataFrame(
        [(dataset, name, f"{data_dir}/{name}.parquet", None) for name in TABLE_SCHEMAS],
        f"dataset string, table_name string, location string, {STORED_COLUMNS_SCHEMA}",
    )
    catalog.register_external_tables(
        tables, prefix, unique_folder_path(spark, "catalog")
    )
    namespace = namespace_name(prefix, dataset)
    dfs = (
        spark.table(f"{namespace}.{name}").select(lit(name).alias("table_name"))
        for name in TABLE_SCHEMAS
    )
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("table_name")
        .agg(count("*").alias("n_rows"))
    )

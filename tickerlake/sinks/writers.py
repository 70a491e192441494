"""Write a DataFrame to a Parquet directory or a named table.

Every writer fails if the destination exists, unless its `mode` is `overwrite`, `append` or
`ignore`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from tickerlake.workspace import unique_name, shared_folder

ERROR_IF_EXISTS = "errorifexists"
SAVE_MODES = (ERROR_IF_EXISTS, "overwrite", "append", "ignore")

# File formats need no server. Used as connectors, they store a warehouse as a directory of tables.
_FILE_FORMATS = ("parquet", "orc", "csv", "json", "avro")
# Formats whose tables live in Spark's catalog. Any other format is a warehouse connector.
_CATALOG_FORMATS = (*_FILE_FORMATS, "hive", "delta", "iceberg")


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = ERROR_IF_EXISTS,
    partition_by: str | Sequence[str] = (),
) -> DataFrame:
    """Write `df` as Parquet, partitioned by `partition_by`, and read it back."""
    _build_writer(df, mode, partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    )


def write_table(
    df: DataFrame,
    table: str,
    mode: str = ERROR_IF_EXISTS,
    format: str = "parquet",
    partition_by: str | Sequence[str] = (),
    connector: str | None = None,
    **options: str,
) -> None:
    """Save `df` as `table`, either in the catalog or through a warehouse `connector`.

    `options` are passed to the writer; `path` stores a catalog table's files outside the warehouse
    directory. A file format can also act as a connector, with `path` as the root of its tables.
    """
    writer = (
        _build_writer(df, mode, partition_by)
        .format(connector or format)
        .options(**options)
    )
    if connector is None and format in _CATALOG_FORMATS:
        writer.saveAsTable(table)
    elif connector in _FILE_FORMATS:
        if "path" not in options:
            raise ValueError(f"The connector {connector} needs the option path")
        writer.option("path", f"{options['path']}/{table}").save()
    else:
        writer.option(
            "dbtable" if (connector or format) == "jdbc" else "table", table
        ).save()


def _build_writer(
    df: DataFrame, mode: str, partition_by: str | Sequence[str]
) -> DataFrameWriter:
    """Configure a writer. `partition_by` may also be a comma-separated string of column names."""
    columns = partition_by.split(",") if isinstance(partition_by, str) else partition_by
    return (
        df.write.mode(mode).partitionBy(*columns)
        if partition_by
        else df.write.mode(mode)
    )


def publish_new_table(df: DataFrame, label: str) -> DataFrame:
    """Save `df` in the shared folder as a new table named after `label`, and read it back."""
    spark, table = df.sparkSession, unique_name(label)
    write_table(df, table, path=f"{shared_folder(spark)}/{table}")
    return spark.table(table)

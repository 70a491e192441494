"""Read CSV, zipped CSV or Parquet files as a single table."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, nullif
from pyspark.sql.types import StructType

from tickerlake.functions.names import quote
from tickerlake.functions.values import DATE_FORMATS, NULL_MARKERS
from tickerlake.operators.columns import (
    to_struct_type,
    conform_to_schema,
    normalize_columns,
)
from tickerlake.sinks.problems import report_problems
from tickerlake.sources.archives import (
    check_archives,
    find_damaged_archives,
    member_blocks,
    require_intact,
)
from tickerlake.sources.csv_blocks import BLOCK_BYTES, CsvBlocks, file_blocks
from tickerlake.sources.csv_tables import (
    resolve_table_schema,
    list_csv_files,
    read_raw_columns,
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_value: str = "",
    problems_dir: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files as one table, splitting large files across tasks.

    Columns in `schema` are matched by name. Without a schema, all headers are merged and each
    column gets the first of bigint, double, boolean, date and string that fits its values, ignoring
    null markers such as `NA`. In string columns, only `null_value` is read as null. Records whose
    field count differs from their header are never truncated or padded: they raise an error, or
    are reported to `problems_dir` and skipped if it is set.
    """
    blocks = file_blocks(list_csv_files(spark, path), ["path"], block_bytes)
    null_markers = (*NULL_MARKERS, null_value) if schema is None else None
    dtypes = resolve_table_schema(blocks, col("path"), problems_dir, null_markers)
    return _read_with_schema(
        blocks._replace(keep=[]), schema or _to_struct_ddl(dtypes), null_value
    )


def read_parquet(
    spark: SparkSession, *paths: str, file_column: str | None = None
) -> DataFrame:
    """Read Parquet with its stored schema, optionally adding the file name as `file_column`."""
    df = spark.read.parquet(*paths)
    return df.withColumn(file_column, col("_metadata.file_name")) if file_column else df


def read_parquet_as(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    aliases: Mapping[str, str] | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Read Parquet, rename columns using `aliases`, and conform the result to `schema`.

    Passing the schema to Spark's reader would fail on a type mismatch. Instead, values are cast,
    dates stored as strings or integers are parsed, and missing columns are filled with nulls.
    """
    renamed_df = normalize_columns(read_parquet(spark, path), aliases or {})
    return conform_to_schema(renamed_df, schema, date_formats)


def read_zipped_csv(
    archives: DataFrame,
    member_glob: str = "*.csv",
    schema: StructType | str | None = None,
    problems_dir: str | None = None,
) -> DataFrame:
    """Read archive members matching `member_glob`, adding `archive_id` and `member` columns.

    Columns are resolved against each member's header, regardless of case and order. Without a
    `schema`, all columns of the matching members are read as strings. Corrupt archives and
    malformed records raise an error, or are reported to `problems_dir` and skipped if it is set.
    """
    members = check_archives(archives)
    if problems_dir is None:
        require_intact(members)
    else:
        report_problems(find_damaged_archives(members), problems_dir)
    pattern = re.escape(member_glob).replace(r"\*", ".*").replace(r"\?", ".")
    matching_members = members.filter(col("member").rlike(rf"(?s)\A{pattern}\z"))
    blocks = member_blocks(matching_members, ["archive_id", "member"])
    file_name = format_string("%s in archive %d", "member", "archive_id")
    dtypes = resolve_table_schema(blocks, file_name, problems_dir)
    return _read_with_schema(blocks, schema or _to_struct_ddl(dtypes), "")


def _to_struct_ddl(dtypes: dict[str, str]) -> str:
    fields_ddl = ", ".join(
        f"{quote(name)}: {type_name}" for name, type_name in dtypes.items()
    )
    return f"struct<{fields_ddl}>"


def _read_with_schema(
    blocks: CsvBlocks, schema: StructType | str, null_value: str
) -> DataFrame:
    target_schema = to_struct_type(schema)
    raw_df = read_raw_columns(blocks, target_schema.names)
    exprs = {
        name: nullif(col(quote(name)), lit(null_value)) for name in target_schema.names
    }
    keep_fields = raw_df.schema.fields[: len(blocks.keep)]
    return conform_to_schema(
        raw_df.withColumns(exprs), StructType(keep_fields + target_schema.fields)
    )

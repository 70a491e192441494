"""Reconciliation of source files against the price table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    format_string,
    lit,
    max_by,
    size,
    struct,
    when,
)

from tickerlake.functions.values import try_parse_value
from tickerlake.operators.versions import has_price_key, standing_prices
from tickerlake.plans.lake import price_files
from tickerlake.schemas import NUMBER_COLUMNS, PRICE_COLUMNS, PRICE_FIELDS, PRICE_KEY
from tickerlake.sinks.problems import problems, report_problems
from tickerlake.sources.archives import member_blocks
from tickerlake.sources.csv_blocks import CsvBlocks, file_blocks
from tickerlake.sources.csv_records import read_raw_fields, is_price_csv, is_well_formed
from tickerlake.sources.parquet_union import union_files
from tickerlake.workspace import materialize

# Tolerance relative to the stored value. Allows for rounding, e.g. from a float32 round trip.
TOLERANCE = 1e-6

_FILE_KEY = ["dataset", "source_id", "member"]


def read_source_records(
    landing_files: DataFrame, members: DataFrame, lake_files: DataFrame
) -> DataFrame:
    """Read all price records from landing files, verified archives and inspected lake files.

    Each manifest has a `source_id` that increases with delivery order. Each output record has its
    `source`, file key and `position`, the price fields, and an `is_malformed` flag.
    """

    def parse_blocks(blocks: CsvBlocks) -> DataFrame:
        values = {
            field.name: try_parse_value(col(field.name), field.type)
            for field in PRICE_FIELDS
        }
        raw_records = read_raw_fields(blocks, PRICE_FIELDS)
        return raw_records.withColumns({**values, "is_malformed": ~is_well_formed()})

    landing_files = landing_files.filter(is_price_csv("file_name")).withColumnRenamed(
        "file_name", "member"
    )
    lake_price_files = price_files(lake_files).withColumnRenamed(
        "object_name", "member"
    )
    sources = {
        "landing": parse_blocks(file_blocks(landing_files, _FILE_KEY)),
        "archive": parse_blocks(
            member_blocks(members.filter(is_price_csv("member")), _FILE_KEY)
        ),
        "lake": union_files(lake_price_files, _FILE_KEY).withColumn(
            "is_malformed", lit(False)
        ),
    }
    columns = [*_FILE_KEY, "position", "is_malformed", *PRICE_COLUMNS]
    tagged_dfs = (
        df.select(lit(name).alias("source"), *columns) for name, df in sources.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def reconcile(records: DataFrame, prices: DataFrame, problems_dir: str) -> DataFrame:
    """Return source records that are `not_loaded` or `different`, with their `differing_columns`.

    The latest record per source, dataset, symbol, series and date is compared with the latest
    stored price row. Null source values never count as mismatches. Records that are malformed or
    have an incomplete key are counted per file in the same pass and reported to `problems_dir`.
    """
    reason = when(col("is_malformed"), "malformed").otherwise("without a full key")
    reject_info = when(
        ~has_price_key(), struct("source_id", "member", reason.alias("flaw"))
    )
    sort_key = struct("source_id", "member", "position")
    latest = records.groupBy(
        "source", "dataset", *PRICE_KEY, reject_info.alias("unusable")
    ).agg(
        max_by(struct("source_id", *NUMBER_COLUMNS), sort_key).alias("delivered"),
        count("*").alias("n_records"),
    )
    latest = materialize(latest)
    file_label = format_string(
        "%s %d, %s", "source", "unusable.source_id", "unusable.member"
    )
    message = format_string(
        "%d records %s, so not compared", "n_records", "unusable.flaw"
    )
    report_problems(
        problems(latest.filter(~has_price_key()), file_label, message), problems_dir
    )

    is_loaded = col("row_id").isNotNull()
    mismatches = (when(is_loaded & _differs(name), name) for name in NUMBER_COLUMNS)
    compared = latest.filter(has_price_key()).join(
        standing_prices(prices), [*PRICE_KEY], "left"
    )
    findings = compared.select(
        "source",
        "dataset",
        *PRICE_KEY,
        "delivered.source_id",
        "row_id",
        when(is_loaded, "different").otherwise("not_loaded").alias("finding"),
        array_compact(array(*mismatches)).alias("differing_columns"),
    )
    return findings.filter(~is_loaded | (size("differing_columns") > 0))


def _differs(name: str) -> Column:
    source_value = col(f"delivered.{name}")
    stored_value = col(name)
    is_mismatch = F.abs(source_value - stored_value) > TOLERANCE * F.abs(stored_value)
    is_mismatch = source_value != stored_value if name == "volume" else is_mismatch
    return source_value.isNotNull() & (stored_value.isNull() | is_mismatch)

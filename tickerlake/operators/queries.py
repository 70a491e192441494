"""Individual steps of the history job, each run standalone on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import columns, joins, numbering, views
from tickerlake.schemas import DATE_FIELD, NARROW_TYPES, PRICE_FIELDS
from tickerlake.sources.csv_blocks import file_blocks
from tickerlake.sources.csv_records import read_raw_fields, is_price_csv, is_well_formed
from tickerlake.sources.stored_files import stage_landing_files
from tickerlake.sources.tables import read_companies, read_prices

# History row counts per industry and year, over the views `quotes` and `firms`.
HISTORY_ROW_COUNTS_SQL = """
WITH stock_years AS (
    SELECT symbol, year(trade_date) AS trade_year, count(*) AS n_rows FROM quotes GROUP BY ALL
)
SELECT industry, trade_year, sum(n_rows) AS n_rows
FROM stock_years JOIN firms USING (symbol)
GROUP BY ALL
"""


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the price columns to their published names."""
    return columns.normalize_columns(read_prices(spark, data_dir))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the numeric price fields to 32-bit types."""
    ddl_fields = (
        f"{field.name} {NARROW_TYPES.get(field.type, field.type)}"
        for field in PRICE_FIELDS
    )
    return columns.cast_columns(read_prices(spark, data_dir), ", ".join(ddl_fields))


def add_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the calendar year to each price row."""
    return columns.add_year(read_prices(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date string of each well-formed price record in the landing files."""
    _, files = stage_landing_files(spark, data_dir)
    blocks = file_blocks(files.filter(is_price_csv("file_name")), ["file_id"])
    raw_dates = read_raw_fields(blocks, [DATE_FIELD]).filter(is_well_formed())
    return columns.parse_date(raw_dates.select("file_id", "trade_date"), "trade_date")


def drop_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the non-key company columns that also appear in the prices table."""
    prices = read_prices(spark, data_dir)
    companies = read_companies(spark, data_dir)
    return joins.drop_overlapping_columns(companies, prices, "symbol")


def join_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join prices to company metadata by symbol."""
    return joins.join_metadata(
        read_prices(spark, data_dir), read_companies(spark, data_dir)
    )


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each symbol's price rows from 1, sorted by date and load order."""
    return numbering.number_rows(
        read_prices(spark, data_dir), ["symbol"], ["trade_date", "row_id"]
    )


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history rows per industry and year, using SQL over custom-named temporary views."""
    prices = read_prices(spark, data_dir)
    companies = read_companies(spark, data_dir)
    return views.run_sql(spark, HISTORY_ROW_COUNTS_SQL, quotes=prices, firms=companies)

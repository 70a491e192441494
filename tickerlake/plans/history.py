"""Build the stock history: price rows joined to company details, numbered per symbol by date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tickerlake.operators.columns import (
    add_year,
    to_struct_type,
    cast_columns,
    normalize_columns,
)
from tickerlake.operators.joins import join_metadata
from tickerlake.operators.numbering import number_rows
from tickerlake.schemas import (
    COMPANY_DETAILS,
    NARROW_TYPES,
    NUMBER_COLUMNS,
    PRICE_COLUMNS,
    PRICE_FIELDS,
    PUBLISHED_NAMES,
)
from tickerlake.sinks.writers import ERROR_IF_EXISTS, write_parquet, write_table


def published_schema(
    leading_fields: Sequence[str], wide_types: bool = False
) -> StructType:
    """Return the published schema of joined price rows, starting with the DDL `leading_fields`."""
    string_fields = [
        f"{PUBLISHED_NAMES[name]} string"
        for name in ("symbol", *COMPANY_DETAILS, "series")
    ]
    numeric_fields = [
        f"{field.published} {field.type if wide_types else NARROW_TYPES[field.type]}"
        for field in PRICE_FIELDS
        if field.name in NUMBER_COLUMNS
    ]
    return to_struct_type(", ".join([*leading_fields, *string_fields, *numeric_fields]))


def to_published_schema(
    df: DataFrame, leading_fields: Sequence[str], wide_types: bool = False
) -> DataFrame:
    """Rename and cast the columns of joined price rows to match `published_schema`.

    Numeric columns are downcast to 32 bits unless `wide_types` is set. Volumes that overflow
    become null.
    """
    renamed = normalize_columns(add_year(df, name="Year"))
    return cast_columns(renamed, published_schema(leading_fields, wide_types))


def history_rows(
    prices: DataFrame,
    companies: DataFrame,
    passthrough_columns: Sequence[str],
    wide_types: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build the history without row numbers.

    The leading columns are `within`, `passthrough_columns`, `Year` and `Date`.
    """
    joined = join_metadata(prices, companies, [*within, "symbol"])
    types = dict(joined.dtypes)
    leading_fields = [
        f"{name} {types[name]}" for name in (*within, *passthrough_columns)
    ]
    return to_published_schema(
        joined, [*leading_fields, "Year int", "Date date"], wide_types
    )


def stock_history(
    prices: DataFrame,
    companies: DataFrame,
    keep_date: bool = False,
    wide_types: bool = False,
    within: Sequence[str] = (),
    tiebreak: Sequence[str] = ("row_id", "meta_id"),
) -> DataFrame:
    """Build the published history: `Row_number`, `Year`, company details and daily price data.

    `Row_number` starts at 1 per symbol and continues across years, ordered by date (nulls first)
    and then by the `tiebreak` columns from either input. `within` lists grouping columns present in
    both inputs, such as a dataset. Each group gets its own history, and these columns come first.
    """
    # Downcast numeric columns before numbering to reduce the size of the only shuffle.
    history = history_rows(prices, companies, tiebreak, wide_types, within)
    numbered = number_rows(
        history, [*within, "Symbol"], ["Date", *tiebreak], "Row_number"
    )
    row_number = col("Row_number") if wide_types else col("Row_number").cast("int")
    excluded = {*within, *tiebreak, *([] if keep_date else ["Date"])}
    return numbered.select(
        *within, row_number, *(c for c in history.columns if c not in excluded)
    )


def publish_stock_history(
    prices: DataFrame,
    companies: DataFrame,
    output: str,
    mode: str = ERROR_IF_EXISTS,
    **options: str,
) -> None:
    """Write `stock_history` to the `output` table, passing `mode` and `options` to `write_table`."""
    write_table(stock_history(prices, companies), output, mode, **options)


def write_history_by_year(
    prices: DataFrame, companies: DataFrame, dest: str, mode: str = ERROR_IF_EXISTS
) -> DataFrame:
    """Write the history partitioned by year, so each year can be read independently.

    Unlike the published table, this keeps dates, full precision and prices without metadata.
    `row_in_year` restarts for each symbol and year. Returns the data read back from `dest`.
    """
    joined = add_year(join_metadata(prices, companies, how="left")).select(
        "trade_year", "row_id", "meta_id", *COMPANY_DETAILS, *PRICE_COLUMNS
    )
    numbered = number_rows(
        joined,
        ["symbol", "trade_year"],
        ["trade_date", "row_id", "meta_id"],
        "row_in_year",
    )
    history = numbered.select(
        "trade_year", col("row_in_year").cast("int"), *COMPANY_DETAILS, *PRICE_COLUMNS
    )
    return write_parquet(history, dest, mode, partition_by=["trade_year"])

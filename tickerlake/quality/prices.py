"""Data quality checks for stored prices: validation, profiling, coverage, gaps and anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    trim,
    try_divide,
    when,
)

from tickerlake.functions.names import ascii_upper
from tickerlake.functions.values import all_not_null
from tickerlake.operators.bars import earlier, expanding_window, symbol_window
from tickerlake.operators.calendar import session_calendar
from tickerlake.operators.columns import add_year
from tickerlake.operators.versions import standing_prices
from tickerlake.schemas import NUMBER_COLUMNS, PRICE_KEY, QUOTED_PRICES
from tickerlake.sinks.writers import ERROR_IF_EXISTS, write_parquet

# Half the minor currency unit. Differences up to this are treated as rounding.
PRICE_TOLERANCE = 0.005


def price_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A null result is not a violation."""
    high = col("high_price")
    low = col("low_price")
    volume = col("volume")
    open_close = ("open_price", "close_price")
    return {
        "missing_key": col("trade_date").isNull() | (coalesce("symbol", lit("")) == ""),
        "missing_close": col("close_price").isNull(),
        "non_positive_price": least(*QUOTED_PRICES) <= 0,
        "high_below_low": high < low,
        "outside_range": (greatest(*open_close) > high) | (least(*open_close) < low),
        "negative_volume": volume < 0,
        "delivery_above_volume": col("deliverable_volume") > volume,
    }


def violates_any_rule() -> Column:
    """Return whether a price row violates any of `price_rules`. The result is never null."""
    return greatest(lit(False), *price_rules().values())


def validate_prices(
    prices: DataFrame,
    clean_path: str,
    quarantine_path: str,
    mode: str = ERROR_IF_EXISTS,
) -> DataFrame:
    """Write valid rows to `clean_path` and full invalid rows with `reasons` to `quarantine_path`.

    Returns one row per quarantined `row_id`, with its number of occurrences in `copies`.
    """
    reasons = array_compact(
        array(*(when(c, name) for name, c in price_rules().items()))
    )
    is_rejected = violates_any_rule()
    write_parquet(prices.filter(~is_rejected), clean_path, mode)
    rejected = prices.filter(is_rejected).withColumn("reasons", reasons)
    quarantined = write_parquet(rejected, quarantine_path, mode)
    row_count = F.count("*").alias("copies")
    return quarantined.groupBy("row_id", "symbol", "trade_date", "reasons").agg(
        row_count
    )


def profile_columns(prices: DataFrame) -> DataFrame:
    """Profile numeric columns by year: null, zero, negative and distinct counts, min, max and mean.

    Values are pre-aggregated before the shuffle, and the profile is derived from their frequencies.
    """
    # Also carry volume as a bigint, because doubles lose precision for the largest values.
    column_structs = [
        struct(
            lit(index).alias("column_index"),
            col(name).cast("double").alias("value"),
            (col(name) if name == "volume" else lit(0).cast("bigint")).alias("whole"),
        )
        for index, name in enumerate(NUMBER_COLUMNS)
    ]
    unpivoted = add_year(prices).select("trade_year", inline(array(*column_structs)))
    value, count = col("value"), col("count")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    column_name = get(lit(list(NUMBER_COLUMNS)), "column_index").alias("column_name")
    return (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .groupBy("trade_year", column_name)
        .agg(
            F.sum(count).alias("n_rows"),
            count_where(value.isNull()).alias("n_null"),
            count_where(value == 0).alias("n_zero"),
            count_where(value < 0).alias("n_negative"),
            F.count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            try_divide(F.sum(value * count), count_where(value.isNotNull())).alias(
                "mean_value"
            ),
        )
    )


def join_coverage(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Report the metadata join's match status and row counts for each symbol in either table.

    For a symbol without metadata, `near_symbol` suggests a known one that differs from it only in
    case or padding.
    """
    price_symbols = prices.select("symbol", lit(True).alias("is_price"))
    company_symbols = companies.select("symbol", lit(False).alias("is_price"))
    counts = (
        price_symbols.unionByName(company_symbols)
        .groupBy("symbol")
        .agg(
            count_if("is_price").alias("price_rows"),
            count_if(~col("is_price")).alias("metadata_rows"),
        )
    )
    price_rows = col("price_rows")
    metadata_rows = col("metadata_rows")
    is_null = col("symbol").isNull()
    status = (
        when(is_null, "null_symbol")
        .when(metadata_rows == 0, "no_metadata")
        .when(price_rows == 0, "no_prices")
        .when(metadata_rows > 1, "multiplied")
        .otherwise("matched")
    )
    normalized = ascii_upper(trim("symbol"))
    lookup = companies.groupBy(normalized.alias("tidied")).agg(
        F.min("symbol").alias("near_symbol")
    )
    keyed_counts = counts.withColumn("tidied", when(metadata_rows == 0, normalized))
    return keyed_counts.join(lookup, "tidied", "left").select(
        "symbol",
        price_rows,
        metadata_rows,
        when(is_null, 0).otherwise(price_rows * metadata_rows).alias("history_rows"),
        status.alias("status"),
        "near_symbol",
    )


def narrow_cast_loss(prices: DataFrame) -> DataFrame:
    """Count values and symbols with 32-bit overflow or precision loss, per year and column."""
    loss_stats = []
    for name in NUMBER_COLUMNS:
        value = col(name)
        if name == "volume":
            error = lit(None).cast("double")
            is_lossy = ~value.between(-(2**31), 2**31 - 1)
        else:
            error = F.abs(value - value.cast("float").cast("double"))
            is_lossy = error > PRICE_TOLERANCE
        loss_stats.append(
            struct(
                lit(name).alias("column_name"),
                F.count(value).alias("n_values"),
                count_if(is_lossy).alias("n_damaged"),
                F.max(error).alias("max_error"),
            )
        )
    symbol_years = add_year(prices).groupBy("trade_year", "symbol")
    by_symbol = symbol_years.agg(array(*loss_stats).alias("losses"))
    return (
        by_symbol.select("trade_year", "symbol", inline("losses"))
        .groupBy("trade_year", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("n_damaged").alias("n_damaged"),
            F.count(when(col("n_damaged") > 0, col("symbol"))).alias("n_symbols"),
            F.max("max_error").alias("max_error"),
        )
    )


def find_missing_sessions(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return each range of consecutive missing sessions between a symbol's first and last date."""
    days = (
        prices.filter(all_not_null("symbol", "trade_date"))
        .select("symbol", "trade_date")
        .distinct()
    )
    is_boundary = (
        earlier("trade_date").isNull()
        | lead("trade_date").over(symbol_window()).isNull()
    )
    # Broadcast the calendar, which has one row per day. A row on a non-trading day does not split
    # a gap, but it can still be the start or end of the symbol's date range.
    observed_days = (
        days.withColumn("is_end", is_boundary)
        .join(broadcast(session_calendar(prices, holidays)), "trade_date")
        .filter(col("is_session") | col("is_end"))
    )
    gap_length = (
        col("session_no") - col("is_session").cast("int") - earlier("session_no")
    )
    return observed_days.select(
        "symbol",
        earlier("session_after").alias("gap_start"),
        col("session_before").alias("gap_end"),
        gap_length.cast("int").alias("n_sessions"),
    ).filter(col("n_sessions") > 0)


def find_prev_close_mismatches(prices: DataFrame) -> DataFrame:
    """Return deduplicated rows whose `prev_close` differs from the prior close in their series."""
    series_window = Window.partitionBy("symbol", "series").orderBy("trade_date")
    compared = standing_prices(prices).select(
        *PRICE_KEY,
        lag("trade_date").over(series_window).alias("earlier_date"),
        lag("close_price").over(series_window).alias("earlier_close"),
        "prev_close",
    )
    differences = compared.withColumn(
        "difference", col("prev_close") - col("earlier_close")
    )
    return differences.filter(F.abs("difference") > PRICE_TOLERANCE)


def find_unexplained_jumps(adjusted_bars: DataFrame, factor: float = 1.4) -> DataFrame:
    """Return the bars from `adjusted_closes` that still move up or down by more than `factor`.

    A `slip` is a one-bar spike, most likely a bad price; the bar that reverts it is not reported.
    A `level_shift` persists, as after a split missing from the corporate actions. A jump on a
    symbol's last bar is `unconfirmed`.
    """

    def is_jump(ratio: Column) -> Column:
        return ~ratio.between(1 / factor, factor)

    close = col("adjusted_close")
    ratio = close / earlier(close)
    two_bar_ratio = lead(close).over(symbol_window()) / earlier(close)
    kind = when(is_jump(two_bar_ratio), "level_shift").when(
        two_bar_ratio.isNull(), "unconfirmed"
    )
    jumps = adjusted_bars.select(
        "symbol",
        "trade_date",
        earlier("close_price").alias("earlier_close"),
        "close_price",
        ratio.alias("adjusted_ratio"),
        when(is_jump(ratio), kind.otherwise("slip")).alias("kind"),
    )
    # A reverting bar can look like a spike itself, so flag only every other consecutive spike.
    bar_no = col("bar_no")
    last_non_spike = F.max(when(~col("kind").eqNullSafe("slip"), bar_no)).over(
        expanding_window()
    )
    flagged = jumps.withColumn("bar_no", row_number().over(symbol_window()))
    flagged = flagged.withColumn("is_slip", (bar_no - last_non_spike) % 2 == 1)
    flagged = flagged.withColumn("undoes_slip", earlier("is_slip"))
    return flagged.filter(col("kind").isNotNull() & ~col("undoes_slip")).select(
        jumps.columns
    )

"""Daily bars and returns, the inputs to all time-series analysis.

Raw prices can contain any number of rows per symbol. Bars have at most one per calendar day,
a few thousand per decade, so a window or array over one symbol's bars has a bounded size
regardless of the size or skew of the price table.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    size,
    sort_array,
    struct,
    unix_date,
)

from tickerlake.functions.values import all_not_null, clip
from tickerlake.operators.versions import latest_values, standing_prices

# Prices are unadjusted, so a daily return beyond this is usually a stock split or a data error.
RETURN_LIMIT = 0.2
SESSIONS_PER_YEAR = 252


def daily_bars(prices: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate prices to one close per symbol and day, with extra `columns` from the same row.

    Keeps the most recently loaded row with a positive close, regardless of series.
    """
    valid_prices = prices.filter(
        all_not_null("symbol", "trade_date") & (col("close_price") > 0)
    )
    agg_exprs = latest_values(["close_price", *columns], "row_id")
    return valid_prices.groupBy("symbol", "trade_date").agg(*agg_exprs)


def daily_volumes(prices: DataFrame) -> DataFrame:
    """Sum each symbol's volume across series into `day_volume`, for the days it traded."""
    traded = standing_prices(prices).filter(col("volume") > 0)
    return traded.groupBy("symbol", "trade_date").agg(
        F.sum("volume").alias("day_volume")
    )


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def expanding_window() -> WindowSpec:
    """Return a window over a symbol's bars up to and including the current one."""
    return symbol_window().rowsBetween(Window.unboundedPreceding, 0)


def earlier(column: Column | str, offset: int = 1) -> Column:
    """Lag `column` by `offset` bars within each symbol."""
    return lag(column, offset).over(symbol_window())


def close_return() -> Column:
    """Compute the simple close-to-close return, which is null on a symbol's first bar."""
    return col("close_price") / earlier("close_price") - 1


def with_clipped_return(bars: DataFrame) -> DataFrame:
    """Add `ret`, the bar's return clipped to +/- `RETURN_LIMIT`."""
    unclipped = bars.withColumn("ret", close_return())
    return unclipped.withColumn("ret", clip(col("ret"), RETURN_LIMIT))


def clipped_returns(bars: DataFrame) -> DataFrame:
    """Return `symbol`, `trade_date` and the clipped `ret`, excluding each symbol's first bar."""
    return (
        with_clipped_return(bars)
        .select("symbol", "trade_date", "ret")
        .dropna(subset=["ret"])
    )


def return_series(returns: DataFrame, min_returns: int) -> DataFrame:
    """Collect date-ordered arrays of epoch `days` and `rets` per symbol with enough returns."""
    point = struct(unix_date("trade_date").alias("day"), "ret")
    series_df = returns.groupBy("symbol").agg(
        sort_array(collect_list(point)).alias("points")
    )
    return series_df.filter(size("points") >= min_returns).select(
        "symbol", col("points.day").alias("days"), col("points.ret").alias("rets")
    )

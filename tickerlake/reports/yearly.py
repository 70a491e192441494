"""Yearly reports. Prices are aggregated per stock and year before being joined to companies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    pmod,
    struct,
    when,
)

from tickerlake.functions.aggregates import (
    count_distinct_days_in_year,
    first_non_null,
    last_non_null,
)
from tickerlake.functions.values import all_not_null, positive_or_null
from tickerlake.operators.columns import add_year
from tickerlake.operators.joins import join_null_safe
from tickerlake.operators.numbering import top_k_rows
from tickerlake.operators.versions import latest_companies
from tickerlake.workspace import materialize

YEARLY_METRICS = (
    "n_days",
    "first_open",
    "last_close",
    "highest",
    "lowest",
    "total_volume",
    "ret",
)


def stock_years(
    prices: DataFrame, tiebreak: str = "row_id", **extra_aggs: Column
) -> DataFrame:
    """Compute `YEARLY_METRICS` and any `extra_aggs` per symbol and `trade_year`, across all series.

    Non-positive prices are treated as null. Within a day, rows are ordered by `tiebreak`.
    Spark prunes any metrics that the caller does not use.
    """
    valid_prices = add_year(prices.filter(all_not_null("symbol", "trade_date")))
    yearly = valid_prices.groupBy("symbol", "trade_year").agg(
        count_distinct_days_in_year("trade_date").alias("n_days"),
        first_non_null(positive_or_null("open_price"), "trade_date", tiebreak).alias(
            "first_open"
        ),
        last_non_null(positive_or_null("close_price"), "trade_date", tiebreak).alias(
            "last_close"
        ),
        F.max(positive_or_null("high_price")).alias("highest"),
        F.min(positive_or_null("low_price")).alias("lowest"),
        F.sum("volume").alias("total_volume"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return yearly.withColumn("ret", col("last_close") / col("first_open") - 1)


def count_listings(companies: DataFrame) -> DataFrame:
    """Count the metadata rows for each symbol and industry as `copies`.

    The joined price history repeats each price row once per metadata row. Multiply sums by
    `copies` to reproduce that join fan-out.
    """
    return companies.groupBy("symbol", "industry").agg(count("*").alias("copies"))


def yearly_progress(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each stock's yearly metrics, with year-over-year changes in its averages."""
    symbol_window = Window.partitionBy("symbol").orderBy("trade_year")
    has_prev_year = lag("trade_year").over(symbol_window) == col("trade_year") - 1
    measures = {
        "close": positive_or_null("close_price"),
        "vwap": positive_or_null("vwap"),
        "volume": "volume",
    }
    means = {f"avg_{name}": avg(measure) for name, measure in measures.items()}
    yoy_changes = {
        f"change_{name}": when(has_prev_year, col(mean) - lag(mean).over(symbol_window))
        for name, mean in zip(measures, means)
    }
    return (
        stock_years(prices, **means)
        .withColumns(yoy_changes)
        .join(count_listings(companies), "symbol")
        .withColumn("total_volume", col("total_volume") * col("copies"))
        .select(
            "symbol", "industry", "trade_year", *YEARLY_METRICS, *means, *yoy_changes
        )
    )


def yearly_returns(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the return (`ret`) per symbol, industry and `trade_year`, dropping null returns."""
    returns = (
        stock_years(prices).select("symbol", "trade_year", "ret").dropna(subset=["ret"])
    )
    return returns.join(count_listings(companies).drop("copies"), "symbol")


def top_priced_stocks(
    prices: DataFrame,
    companies: DataFrame,
    k: int = 10,
    years: tuple[int, int] = (2000, 2021),
) -> DataFrame:
    """Return the top `k` stocks in `companies` by peak close within the inclusive `years` range.

    `peak_date` is the earliest date on which the stock closed at its peak.
    """
    start, end = (
        lit(day).cast("date") for day in (f"{years[0]}-01-01", f"{years[1]}-12-31")
    )
    valid_prices = prices.filter(
        col("trade_date").between(start, end) & (col("close_price") > 0)
    )
    peak = F.min(struct((-col("close_price")).alias("negated_close"), "trade_date"))
    peaks = valid_prices.groupBy("symbol").agg(
        (-peak["negated_close"]).alias("peak_close"),
        peak["trade_date"].alias("peak_date"),
    )
    company_peaks = peaks.join(
        latest_companies(companies, "company_name", "industry"), "symbol"
    )
    return top_k_rows(company_peaks, k, [desc("peak_close"), "symbol"]).select(
        "place", "symbol", "company_name", "industry", "peak_close", "peak_date"
    )


def industry_trend(returns: DataFrame, era_years: Sequence[int] = (1, 5)) -> DataFrame:
    """Compute each industry's mean yearly return, trend direction and rank per period.

    Years are bucketed into periods of each length in `era_years`.
    """
    bucketed_returns = returns.withColumn(
        "era_years", explode(lit(list(era_years)))
    ).withColumn("era", col("trade_year") - pmod("trade_year", "era_years"))
    industry_returns = bucketed_returns.groupBy("era_years", "era", "industry").agg(
        count("ret").alias("n_stock_years"), avg("ret").alias("mean_ret")
    )
    # Round so that floating-point error from parallel summation does not affect directions or ties.
    rounded_ret = F.round("mean_ret", 9)
    direction = (
        when(rounded_ret > 0, "up").when(rounded_ret < 0, "down").otherwise("flat")
    )
    rank = F.rank().over(
        Window.partitionBy("era_years", "era").orderBy(rounded_ret.desc())
    )
    return industry_returns.withColumns({"direction": direction, "place": rank})


def yearly_movers(returns: DataFrame, k: int = 3) -> DataFrame:
    """Find each year's top and bottom `k` stocks, splitting `ret` into industry mean and excess."""
    returns = materialize(returns.select("trade_year", "symbol", "industry", "ret"))
    industry_returns = returns.groupBy("trade_year", "industry").agg(
        avg("ret").alias("industry_ret")
    )
    candidates = returns.withColumn("side", explode(lit(["top", "bottom"]))).withColumn(
        "extremity", when(col("side") == "top", col("ret")).otherwise(-col("ret"))
    )
    movers = top_k_rows(
        candidates, k, [desc("extremity"), "symbol", "industry"], ["trade_year", "side"]
    )
    return (
        join_null_safe(movers, industry_returns, ["trade_year", "industry"])
        .select(
            "trade_year", "side", "place", "symbol", "industry", "ret", "industry_ret"
        )
        .withColumn("excess_ret", col("ret") - col("industry_ret"))
    )

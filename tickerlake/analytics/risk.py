"""Per-stock risk metrics: drawdowns, tail risk and event impact."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tickerlake.functions.aggregates import last_non_null, has_multiple_values
from tickerlake.operators.bars import (
    SESSIONS_PER_YEAR,
    close_return,
    daily_bars,
    expanding_window,
    symbol_window,
)
from tickerlake.operators.calendar import explode_event_days
from tickerlake.operators.columns import add_year
from tickerlake.operators.joins import join_lookup, with_industry
from tickerlake.workspace import materialize

# An event's baseline price is the last close within this many days before its start.
BASE_DAYS = 10


def drawdown_episodes(bars: DataFrame) -> DataFrame:
    """Return each run of bars below a symbol's peak close, with its trough and recovery date."""
    close = col("close_price")
    trade_date = col("trade_date")
    bars_with_peak = bars.withColumns(
        {
            "peak_close": F.max(close).over(expanding_window()),
            "next_date": lead(trade_date).over(symbol_window()),
        }
    )
    in_drawdown = close < col("peak_close")
    trough = F.min(struct(close, trade_date))
    return (
        bars_with_peak.withColumn(
            "peak_date", F.max(when(~in_drawdown, trade_date)).over(expanding_window())
        )
        .filter(in_drawdown)
        .groupBy("symbol", "peak_date", "peak_close")
        .agg(
            trough["trade_date"].alias("trough_date"),
            trough["close_price"].alias("trough_close"),
            (1 - trough["close_price"] / col("peak_close")).alias("depth"),
            count("*").cast("int").alias("n_bars"),
            max_by("next_date", trade_date).alias("recovery_date"),
        )
    )


def value_at_risk(bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute volatility, reward-to-risk ratio, 95% VaR and expected shortfall per stock-year."""
    returns = add_year(bars.withColumn("ret", close_return()).dropna(subset=["ret"]))
    volatility = stddev_samp("ret") * math.sqrt(SESSIONS_PER_YEAR)
    reward_to_risk = when(
        has_multiple_values("ret"),
        try_divide(SESSIONS_PER_YEAR * avg("ret"), volatility),
    )
    # collect_list is safe here because a stock-year has at most 366 returns.
    tail_returns = F.slice(
        sort_array(collect_list("ret")), 1, ceil(count("*") / 20).cast("int")
    )
    yearly_stats = returns.groupBy("symbol", "trade_year").agg(
        count("*").cast("int").alias("n_returns"),
        volatility.alias("volatility"),
        reward_to_risk.alias("reward_to_risk"),
        tail_returns.alias("worst"),
    )
    var_95 = 0 - array_max("worst")
    shortfall = aggregate("worst", lit(0.0), lambda acc, ret: acc - ret) / size("worst")
    return (
        yearly_stats.filter(col("n_returns") >= min_returns)
        .withColumns({"var_95": var_95, "shortfall_95": greatest(shortfall, var_95)})
        .drop("worst")
    )


def event_impact(
    prices: DataFrame, companies: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute each affected stock's return per event and its excess over the event's mean return.

    An event with a null industry affects all stocks.
    """
    event_days = explode_event_days(events, prices, BASE_DAYS).select(
        "trade_date", "event_id", "start_date", col("industry").alias("event_industry")
    )
    is_affected = col("event_industry").isNull() | (
        col("event_industry") == col("industry")
    )
    close = col("close_price")
    in_event = col("trade_date") >= col("start_date")
    event_close = when(in_event, close)
    base_close = last_non_null(when(~in_event, close), "trade_date")
    impacts = materialize(
        with_industry(daily_bars(prices).join(event_days, "trade_date"), companies)
        .filter(is_affected)
        .groupBy("event_id", "symbol")
        .agg(
            base_close.alias("base_close"),
            count(event_close).cast("int").alias("n_bars"),
            (last_non_null(event_close, "trade_date") / base_close - 1).alias(
                "event_ret"
            ),
            (F.min(event_close) / base_close - 1).alias("worst_ret"),
        )
        .dropna(subset=["event_ret"])
    )
    event_means = impacts.groupBy("event_id").agg(avg("event_ret").alias("mean_ret"))
    excess_ret = col("event_ret") - col("mean_ret")
    impacts_with_mean = join_lookup(impacts, event_means, "event_id")
    return impacts_with_mean.select(*impacts.columns, excess_ret.alias("excess_ret"))

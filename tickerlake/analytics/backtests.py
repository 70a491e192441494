"""Walk-forward backtests of trading strategies, without look-ahead bias."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    struct,
    trunc,
)

from tickerlake.analytics.series import adjusted_closes
from tickerlake.operators.bars import clipped_returns, earlier, expanding_window
from tickerlake.operators.columns import add_year
from tickerlake.operators.numbering import top_k_rows
from tickerlake.sinks.writers import write_parquet
from tickerlake.workspace import materialize

# Round sums to this many decimals so floating-point summation order cannot affect comparisons.
_DECIMALS = 9
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def tune_trading_rule(
    bars: DataFrame,
    actions: DataFrame,
    lookbacks: Sequence[int] = (5, 10, 20, 60, 120),
    hurdles: Sequence[float] = (0.0, 0.02, 0.05, 0.1),
    cost: float = 0.001,
    min_past_returns: int = 250,
) -> DataFrame:
    """Select and evaluate the best momentum rule from prior years for each stock and year.

    A rule is long on a bar if the sum of the previous `lookback` returns exceeds `hurdle`, and
    pays `cost` on each entry and exit. Returns are clipped and adjusted for splits and bonus
    issues. Ties are broken by smallest lookback, then smallest hurdle. All rules are evaluated as
    columns in a single pass over the bars and exploded into rows only after yearly aggregation.
    """
    adjusted = adjusted_closes(
        bars, actions.filter(col("action_type").isin("split", "bonus"))
    )
    returns = clipped_returns(adjusted.withColumn("close_price", col("adjusted_close")))
    returns = returns.withColumn(
        "before", F.sum("ret").over(expanding_window()) - col("ret")
    )
    signals = {
        f"past_{n}": _round_total(col("before") - earlier("before", n))
        for n in lookbacks
    }
    rules = {
        f"held_{i}": rule
        for i, rule in enumerate(product(lookbacks, map(float, hurdles)))
    }
    position_flags = {
        name: coalesce(col(f"past_{lookback}") > hurdle, lit(False))
        for name, (lookback, hurdle) in rules.items()
    }
    trade_flags = {
        f"{name}_anew": col(name) != earlier(name).eqNullSafe(True) for name in rules
    }
    daily = add_year(
        returns.withColumns(signals)
        .withColumns(position_flags)
        .withColumns(trade_flags)
    )

    def aggregate_rule(name: str, lookback: int, hurdle: float) -> Column:
        n_trades = count_if(f"{name}_anew").cast("int")
        return struct(
            lit(lookback).alias("lookback"),
            lit(hurdle).alias("hurdle"),
            (F.sum(col("ret") * col(name).cast("int")) - cost * n_trades).alias("gain"),
            n_trades.alias("n_trades"),
        )

    yearly = daily.groupBy("symbol", "trade_year").agg(
        count("*").alias("n_returns"),
        _round_total(F.sum("ret")).alias("passive_gain"),
        array(*(aggregate_rule(name, *rule) for name, rule in rules.items())).alias(
            "rules"
        ),
    )
    prior_years = Window.partitionBy("symbol", "lookback", "hurdle").orderBy(
        "trade_year"
    )
    prior_years = prior_years.rowsBetween(*_PRECEDING_ROWS_FRAME)
    rule_results = yearly.select("*", inline(array_distinct("rules"))).withColumns(
        {
            "past_gain": _round_total(F.sum("gain").over(prior_years)),
            "n_past": F.sum("n_returns").over(prior_years),
        }
    )
    eligible_rules = rule_results.filter(col("n_past") >= min_past_returns)
    rank_order = [desc("past_gain"), "lookback", "hurdle"]
    return top_k_rows(eligible_rules, 1, rank_order, ["symbol", "trade_year"]).select(
        "symbol",
        "trade_year",
        "lookback",
        "hurdle",
        "past_gain",
        _round_total(col("gain")).alias("rule_gain"),
        "n_trades",
        "passive_gain",
    )


def rebalanced_portfolio(
    bars: DataFrame,
    actions: DataFrame,
    holdings_dest: str,
    n_stocks: int = 50,
    start_value: float = 1000.0,
) -> DataFrame:
    """Compute the daily value of an equal-weighted portfolio that is rebalanced quarterly.

    The portfolio holds the `n_stocks` with the highest `turnover` in the previous quarter, with
    returns adjusted for splits and dividends. `top_weight` is the weight of the largest holding.
    Each `quarter`'s holdings and their `start_value` are written to `holdings_dest`. After stock
    selection, no step has more than `n_stocks` rows per calendar day.
    """
    bars = materialize(bars)
    quarter = trunc("trade_date", "quarter")
    turnover = bars.filter(col("turnover") > 0).withColumn(
        "quarter", add_months(quarter, 3)
    )
    turnover = turnover.groupBy("quarter", "symbol").agg(
        F.sum("turnover").alias("past_turnover")
    )
    holdings = top_k_rows(
        turnover, n_stocks, [desc("past_turnover"), "symbol"], ["quarter"]
    )
    holdings = materialize(holdings)

    growth = (col("adjusted_close") / earlier("adjusted_close")).alias("growth")
    holding_bars = bars.join(broadcast(holdings), "symbol", "semi")
    daily_growth = adjusted_closes(holding_bars, actions).select(
        "symbol", "trade_date", growth
    )
    days = bars.select("trade_date", quarter.alias("quarter")).distinct()
    quarter_to_date = Window.partitionBy("quarter", "symbol").orderBy("trade_date")
    positions = holdings.join(days, "quarter").join(
        daily_growth, ["symbol", "trade_date"], "left"
    )
    positions = positions.fillna({"growth": 1.0}).withColumn(
        "size", F.product("growth").over(quarter_to_date)
    )
    daily = positions.groupBy("quarter", "trade_date").agg(
        avg("size").alias("size"), (F.max("size") / F.sum("size")).alias("top_weight")
    )
    daily = materialize(daily)

    quarter_ends = daily.groupBy("quarter").agg(
        max_by("size", "trade_date").alias("final_size")
    )
    quarters = holdings.groupBy("quarter").agg(
        count("*").cast("int").alias("n_holdings")
    )
    past_growth = F.product("final_size").over(
        Window.orderBy("quarter").rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    opening_value = (start_value * coalesce(past_growth, lit(1.0))).alias("fund")
    quarters = quarters.join(quarter_ends, "quarter", "left").select(
        "quarter", "n_holdings", opening_value
    )
    allocation = (col("fund") / col("n_holdings")).alias("start_value")
    allocated_holdings = holdings.join(quarters, "quarter").select(
        *holdings.columns, allocation
    )
    write_parquet(allocated_holdings, holdings_dest)
    value = (col("fund") * col("size")).alias("fund_value")
    return daily.join(quarters, "quarter").select(
        "trade_date", "n_holdings", value, "top_weight"
    )


def _round_total(total: Column) -> Column:
    return F.round(total, _DECIMALS)

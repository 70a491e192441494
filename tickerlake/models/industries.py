"""Predict a stock's industry from its returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    rint,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
)

from tickerlake.functions.values import clip
from tickerlake.operators.joins import with_industry
from tickerlake.operators.numbering import top_k_rows
from tickerlake.workspace import materialize

# Residuals are quantized to this many integer steps per standard deviation. Integer sums are
# exact, so subtracting a stock from its industry's total leaves no rounding error.
_QUANTIZATION_SCALE = 1000
_RESIDUAL_LIMIT = 4.0


def predict_industry(
    returns: DataFrame, companies: DataFrame, min_returns: int = 100
) -> DataFrame:
    """Predict the most similar industry for each stock with at least `min_returns` returns.

    Each stock's market-adjusted residuals are compared with each industry's daily total. A stock
    is excluded from its own industry's total (leave-one-out), which prevents label leakage and
    lets labelled stocks be used to measure accuracy. A stock with no dates in common with any
    labelled stock falls back to the most common industry among the other stocks.
    """
    residuals = materialize(
        with_industry(
            _standardized_residuals(returns, min_returns), companies
        ).withColumnRenamed("industry", "known_industry")
    )
    known_industry = col("known_industry")
    industry_totals = (
        residuals.filter(known_industry.isNotNull())
        .groupBy("trade_date", known_industry.alias("industry"))
        .agg(F.sum("move").alias("total"), count("*").alias("members"))
    )
    is_member = known_industry.eqNullSafe(col("industry")).cast("int")
    peer_signal = (col("total") - is_member * col("move")) / sqrt(
        col("members") - is_member
    )
    similarity = try_divide(
        F.sum(col("move") * peer_signal), sqrt(F.sum(peer_signal * peer_signal))
    )
    scores = (
        residuals.join(industry_totals, "trade_date")
        .filter(col("members") > is_member)
        .groupBy("symbol", "industry")
        .agg(F.round(similarity, 3).alias("fit"))
    )
    best_matches = top_k_rows(scores, 1, [desc("fit"), "industry"], ["symbol"])

    stocks = residuals.select("symbol", known_industry).distinct()
    return (
        stocks.withColumn("largest", _two_largest_industries(stocks))
        .join(best_matches, "symbol", "left")
        .withColumn(
            "predicted_industry", coalesce("industry", _leave_one_out_majority())
        )
        .select("symbol", known_industry, "predicted_industry")
    )


def _standardized_residuals(returns: DataFrame, min_returns: int) -> DataFrame:
    """Subtract beta times the market return, then standardize, clip and quantize the residuals."""
    market_returns = returns.groupBy("trade_date").agg(
        F.round(avg("ret"), 9).alias("market")
    )
    ret = col("ret")
    market = col("market")
    residual = col("rest")
    by_symbol = Window.partitionBy("symbol")
    beta = try_divide(
        F.sum(ret * market).over(by_symbol), F.sum(market * market).over(by_symbol)
    )
    scaled = coalesce(
        try_divide(residual, stddev_pop(residual).over(by_symbol)), lit(0.0)
    )
    # Safe to broadcast: at most one row per calendar day.
    return (
        returns.join(broadcast(market_returns), "trade_date")
        .withColumns(
            {
                "rest": ret - coalesce(beta, lit(0.0)) * market,
                "n": count("*").over(by_symbol),
            }
        )
        .filter(col("n") >= min_returns)
        .withColumn("scaled", scaled)
        .withColumn(
            "move",
            rint(clip(col("scaled"), _RESIDUAL_LIMIT) * _QUANTIZATION_SCALE).cast(
                "bigint"
            ),
        )
        .select("symbol", "trade_date", "move")
    )


def _two_largest_industries(stocks: DataFrame) -> Column:
    industry_counts = (
        stocks.dropna().groupBy(col("known_industry").alias("name")).count()
    )
    largest = industry_counts.orderBy(desc("count"), "name").limit(2)
    return largest.agg(collect_list(struct("name", "count"))).scalar()


def _leave_one_out_majority() -> Column:
    def leave_one_out_rank(industry: Column) -> Column:
        is_member = industry["name"].eqNullSafe(col("known_industry")).cast("int")
        n_peers = industry["count"] - is_member
        return when(
            n_peers > 0,
            struct((-n_peers).alias("rank"), industry["name"].alias("name")),
        )

    return array_min(transform("largest", leave_one_out_rank))["name"]

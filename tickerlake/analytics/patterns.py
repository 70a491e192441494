"""Similarity search for historical return windows that match a stock's latest window."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, greatest, lead, least, sqrt, try_divide

from tickerlake.functions.aggregates import sum_columns
from tickerlake.operators.bars import close_return, earlier, symbol_window
from tickerlake.operators.numbering import top_k_rows
from tickerlake.workspace import materialize


def similar_price_patterns(
    bars: DataFrame, symbol: str | None = None, length: int = 20, k: int = 20
) -> DataFrame:
    """Find the `k` symbols with a past window of `length` returns closest to the target's latest.

    The target is `symbol`, defaulting to the symbol with the most bars. `similarity` is the Pearson
    correlation, and `next_ret` is the forward return over the `length` bars after the window.
    """
    bars = materialize(bars)
    if symbol is None:
        longest_history = (
            bars.groupBy("symbol").count().orderBy(desc("count"), "symbol").first()
        )
        symbol = longest_history.symbol if longest_history else None
    lag_cols = [f"ret_{lag}" for lag in range(length)]
    target_windows = _build_return_windows(
        bars.filter(col("symbol") == symbol), lag_cols
    )
    target = target_windows.orderBy(desc("end_date")).first()

    # Normalize the target to zero mean and unit norm, so a correlation is a dot product and a norm.
    pattern, cutoff_date = np.zeros(length), None
    if target is not None:
        pattern, cutoff_date = (
            np.array([target[name] for name in lag_cols]),
            target.start_date,
        )
        pattern -= pattern.mean()
        pattern /= np.linalg.norm(pattern)
    deviations = [col(name) - col("mean") for name in lag_cols]
    dot_product = sum_columns(
        value * weight for value, weight in zip(deviations, pattern.tolist())
    )
    similarity = try_divide(
        dot_product, sqrt(sum_columns(value * value for value in deviations))
    )
    scored = (
        _build_return_windows(bars, lag_cols)
        .filter(col("end_date") < cutoff_date)
        .withColumn("mean", sum_columns(map(col, lag_cols)) / length)
        .select("symbol", "end_date", similarity.alias("similarity"), "next_ret")
    )
    matches = top_k_rows(scored, 1, [desc("similarity"), "end_date"], ["symbol"])
    return top_k_rows(matches, k, [desc("similarity"), "symbol"]).select(
        "place", *scored.columns
    )


def _build_return_windows(bars: DataFrame, lag_cols: list[str]) -> DataFrame:
    """Build all complete, non-constant sliding windows of returns, newest first in `lag_cols`."""
    length = len(lag_cols)
    close = col("close_price")
    windows = bars.withColumn("ret", close_return()).select(
        "symbol",
        earlier("trade_date", length - 1).alias("start_date"),
        col("trade_date").alias("end_date"),
        (lead(close, length).over(symbol_window()) / close - 1).alias("next_ret"),
        *(earlier("ret", lag).alias(name) for lag, name in enumerate(lag_cols)),
    )
    return windows.filter(
        col(lag_cols[-1]).isNotNull() & (least(*lag_cols) < greatest(*lag_cols))
    )

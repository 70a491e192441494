"""Detect anomalous trading days that pass rule-based validation."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log,
    percentile,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    when,
)

from tickerlake.functions.aggregates import sum_columns
from tickerlake.functions.values import clip, positive_or_null
from tickerlake.operators.bars import SESSIONS_PER_YEAR, daily_bars, earlier
from tickerlake.operators.numbering import number_rows
from tickerlake.quality.prices import violates_any_rule
from tickerlake.schemas import NUMBER_COLUMNS
from tickerlake.workspace import materialize

# With six normally distributed features, fewer than 1 in 100,000 days exceed this distance.
ANOMALY_THRESHOLD = 6.0

_DECILES = [0.1, 0.5, 0.9]
# The interdecile range (p90 - p10) of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_MIN_STDDEV = 1e-4
# Z-scores are clipped to this magnitude when estimating the covariance.
_INLIER_Z_LIMIT = 4.0
_RIDGE = 0.05


def detect_anomalous_bars(
    prices: DataFrame, threshold: float = ANOMALY_THRESHOLD, min_bars: int = 20
) -> DataFrame:
    """Return bars whose anomaly `score` exceeds `threshold`, ranked highest first in `place`.

    Bars that violate a data quality rule are excluded and left to validation. For the rest, six
    price, volume and delivery features are converted to robust z-scores against about a year of
    the same stock's bars, and their covariance is estimated market-wide. A stock with fewer than
    `min_bars` values of a feature falls back to the market's standard deviation. The score is the
    Mahalanobis distance, so it also flags unusual combinations of ordinary values, such as a wide
    range on thin volume. `main_cause` is the feature that contributes most to the score.
    """
    bars = daily_bars(
        prices, *(name for name in NUMBER_COLUMNS if name != "close_price")
    )
    feature_exprs = _feature_columns()
    features = list(feature_exprs)
    output_columns = ["symbol", "trade_date", "close_price", "volume"]
    valid_df = (
        bars.withColumns(feature_exprs)
        .filter(~violates_any_rule())
        .select(*output_columns, *features)
    )
    scaled_df = _robust_z_scores(valid_df, features, min_bars)

    contributions = {
        f"{name}_share": col(name)
        * sum_columns(col(other) * w for other, w in zip(features, weights))
        for name, weights in zip(
            features, _estimate_precision_matrix(scaled_df, features).tolist()
        )
    }
    causes = [
        struct(col(f"{n}_share").alias("share"), lit(n).alias("name")) for n in features
    ]
    anomalies_df = materialize(
        scaled_df.withColumns(contributions)
        .withColumn("score", sqrt(F.abs(sum_columns(map(col, contributions)))))
        .filter(col("score") > threshold)
        .select(
            *output_columns,
            "score",
            greatest(*causes)["name"].alias("main_cause"),
            *features,
        )
    )
    ranked_df = number_rows(
        anomalies_df.withColumn("ordinariness", -col("score")),
        by=[],
        order=["ordinariness", "symbol", "trade_date"],
        name="place",
    )
    return ranked_df.select("place", *anomalies_df.columns)


def _robust_z_scores(bars: DataFrame, features: list[str], min_bars: int) -> DataFrame:
    """Replace each feature with its robust z-score, using 0 for missing values.

    Each stock's bars are bucketed into periods of one trading year by row count, starting from the
    latest bar. The oldest period absorbs the remainder, so recent bars have a full baseline.
    """
    symbol_window = Window.partitionBy("symbol")
    bars_ago = row_number().over(symbol_window.orderBy(desc("trade_date"))) - 1
    oldest_period = floor(count("*").over(symbol_window) / SESSIONS_PER_YEAR) - 1
    bucketed_df = bars.withColumn(
        "stretch", least(floor(bars_ago / SESSIONS_PER_YEAR), oldest_period)
    )
    period_window = Window.partitionBy("symbol", "stretch")
    baselines = {
        f"{name}_deciles": percentile(name, _DECILES).over(period_window)
        for name in features
    }
    counts = {f"{name}_count": count(name).over(period_window) for name in features}
    stats_df = materialize(bucketed_df.withColumns(baselines | counts))

    def subtract_median(name: str) -> Column:
        """Subtract the period median; null with fewer than three values, too few for an outlier."""
        return when(col(f"{name}_count") >= 3, col(name) - col(f"{name}_deciles")[1])

    def estimate_stddev(deciles: Column) -> Column:
        return greatest(
            (deciles[2] - deciles[0]) / _NORMAL_INTERDECILE_RANGE, lit(_MIN_STDDEV)
        )

    market_aggs = (
        percentile_approx(v, _DECILES)
        for name in features
        for v in (name, subtract_median(name))
    )
    market_deciles = [
        lit(deciles).cast("array<double>")
        for deciles in stats_df.agg(*market_aggs).first()
    ]
    z_scores = {}
    for name, raw_deciles, residual_deciles in zip(
        features, market_deciles[0::2], market_deciles[1::2]
    ):
        stock_deciles = when(col(f"{name}_count") >= min_bars, col(f"{name}_deciles"))
        stock_z_score = subtract_median(name) / estimate_stddev(
            stock_deciles.otherwise(residual_deciles)
        )
        market_z_score = (col(name) - raw_deciles[1]) / estimate_stddev(raw_deciles)
        z_scores[name] = coalesce(stock_z_score, market_z_score, lit(0.0))
    return materialize(stats_df.withColumns(z_scores).select(bars.columns))


def _feature_columns() -> dict[str, Column]:
    close = col("close_price")
    open_price = positive_or_null("open_price")
    volume = positive_or_null("volume")
    return {
        "overnight_gap": log(open_price / earlier(close)),
        "intraday_move": log(close / open_price),
        "day_range": log(
            positive_or_null("high_price") / positive_or_null("low_price")
        ),
        "close_to_vwap": log(close / positive_or_null("vwap")),
        "traded_volume": log(volume),
        "delivered_share": col("deliverable_volume") / volume,
    }


def _estimate_precision_matrix(scaled_df: DataFrame, features: list[str]) -> np.ndarray:
    """Invert the ridge-regularized covariance of the clipped features about their medians."""
    clipped_df = scaled_df.select(
        *(clip(col(name), _INLIER_Z_LIMIT).alias(name) for name in features)
    )
    pairs = list(combinations_with_replacement(range(len(features)), 2))
    moments = clipped_df.agg(
        *(avg(col(features[i]) * col(features[j])) for i, j in pairs)
    ).first()
    covariance = np.zeros((len(features), len(features)))
    for (i, j), moment in zip(pairs, moments):
        covariance[i, j] = covariance[j, i] = moment or 0.0
    return np.linalg.inv(covariance.round(6) + _RIDGE * np.eye(len(features)))

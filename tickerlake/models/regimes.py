"""Detect calm, trending and crisis market regimes."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    row_number,
    sqrt,
    try_divide,
)

from tickerlake.functions.values import clip, positive_or_null
from tickerlake.operators.bars import SESSIONS_PER_YEAR, daily_bars, with_clipped_return
from tickerlake.operators.rolling import with_rolling_moments

# Prior probability of each regime.
REGIME_SHARES = {"calm": 0.6, "trending": 0.3, "crisis": 0.1}

# Initial centroid of each regime, as z-scores of stress and trend strength.
_INITIAL_CENTROIDS = ((-0.5, -0.5), (-0.5, 1.5), (2.0, 0.0))
_MIN_VOLATILITY = 0.01
_MAX_ITERATIONS = 30


def detect_market_regimes(
    prices: DataFrame, window_size: int = 20, switch_cost: float = 4.0
) -> DataFrame:
    """Label each trading day with its `regime` and `phase_start`, the date that regime began.

    Features describe the equal-weighted market over the trailing `window_size` days: annualised
    `volatility`, `trend` (the mean return divided by the root mean square, from -1 to 1) and
    `volume_surge` (stocks' log volume relative to their own trailing quarter).

    Regimes are fitted with a jump model (Nystrup, Lindström and Madsen, 2020), which clusters days
    with a penalty of `switch_cost` per transition, so regimes persist and a regime absent from the
    data stays unused. The fit uses the full history, so the labels are not a forecast.
    """
    daily_stats = _daily_market_stats(prices)
    # Unpartitioned windows are safe here: one row per day, regardless of the number of stocks.
    date_window = Window.orderBy("trade_date")
    trailing_window = date_window.rowsBetween(1 - window_size, 0)
    rms_return = sqrt(avg(col("market_ret") ** 2).over(trailing_window))
    features = {
        "volatility": rms_return * math.sqrt(SESSIONS_PER_YEAR),
        "trend": try_divide(avg("market_ret").over(trailing_window), rms_return),
        "volume_surge": avg("surge").over(trailing_window),
    }
    features_df = (
        daily_stats.withColumns({**features, "day_no": row_number().over(date_window)})
        .where(col("day_no") >= window_size)
        .fillna(0.0, list(features))
        .select("trade_date", "n_stocks", "market_ret", *features)
    )

    def assign_regimes(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("trade_date")
        regimes = _fit_jump_model(_build_regime_features(history), switch_cost)
        is_phase_start = np.diff(regimes, prepend=-1) != 0
        return history.assign(
            regime=np.array(list(REGIME_SHARES))[regimes],
            phase_start=history["trade_date"].to_numpy()[is_phase_start][
                is_phase_start.cumsum() - 1
            ],
        )

    schema = f"regime string, phase_start date, {features_df.schema.toDDL()}"
    labelled = features_df.groupBy().applyInPandas(assign_regimes, schema)
    return labelled.select("trade_date", *labelled.drop("trade_date").columns)


def _daily_market_stats(prices: DataFrame) -> DataFrame:
    """Compute the daily mean return and mean volume `surge`, rounded for reproducibility."""
    bars = with_clipped_return(daily_bars(prices, "volume")).dropna(subset=["ret"])
    log_volume = log(positive_or_null("volume"))
    volumes = bars.withColumns(
        {
            "level": coalesce(log_volume, lit(0.0)),
            "traded": log_volume.isNotNull().cast("double"),
        }
    )
    surge = log_volume - try_divide("level_mean_60", "traded_mean_60")
    return (
        with_rolling_moments(volumes, level=(6, 60), traded=(6, 60))
        .groupBy("trade_date")
        .agg(
            count("*").alias("n_stocks"),
            F.round(avg("ret"), 9).alias("market_ret"),
            F.round(avg(clip(surge, 2.0)), 9).alias("surge"),
        )
    )


def _build_regime_features(history: pd.DataFrame) -> np.ndarray:
    """Build a standardized (stress, trend strength) feature vector for each day.

    Stress is mostly volatility, with a smaller weight on volume surge. Trailing volatility lags
    the start of a crisis, so volatility over a centred five-day window is included too.
    """

    def standardize(values: pd.Series) -> pd.Series:
        return (values - values.mean()) / max(values.std(ddof=0), 1e-9)

    mean_square_5d = (
        (history["market_ret"] ** 2).rolling(5, min_periods=1, center=True).mean()
    )
    volatilities = (history["volatility"], np.sqrt(mean_square_5d * SESSIONS_PER_YEAR))
    volatility_score = (
        sum(standardize(np.log(vol + _MIN_VOLATILITY)) for vol in volatilities) / 2
    )
    stress = volatility_score + standardize(history["volume_surge"]) / 3
    return np.column_stack([standardize(stress), standardize(history["trend"].abs())])


def _fit_jump_model(features: np.ndarray, switch_cost: float) -> np.ndarray:
    """Assign regimes by alternating between Viterbi decoding and centroid updates."""
    centroids = np.array(_INITIAL_CENTROIDS)
    neg_log_priors = -np.log(list(REGIME_SHARES.values()))
    regimes = None
    for _ in range(_MAX_ITERATIONS):
        costs = ((features[:, None] - centroids) ** 2).sum(axis=2) + neg_log_priors
        prev_regimes = regimes
        regimes = _viterbi_path(costs, switch_cost)
        if np.array_equal(prev_regimes, regimes):
            break
        for regime in np.unique(regimes):
            centroids[regime] = features[regimes == regime].mean(axis=0)
    return regimes


def _viterbi_path(costs: np.ndarray, switch_cost: float) -> np.ndarray:
    """Return the minimum-cost regime sequence for a cost matrix of shape (days, regimes)."""
    path_costs = costs.copy()
    for day in range(1, len(costs)):
        path_costs[day] += np.minimum(
            path_costs[day - 1], path_costs[day - 1].min() + switch_cost
        )
    path = path_costs.argmin(axis=1)
    for day in reversed(range(len(costs) - 1)):
        if path_costs[day, path[day + 1]] <= path_costs[day].min() + switch_cost:
            path[day] = path[day + 1]
    return path

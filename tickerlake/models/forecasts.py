"""Forecast close price, direction, volatility and volume.

Each forecast uses a single model for all stocks, with scale-invariant features. The model is
trained on dates before `cutoff` and scored from that date on, and predictions are returned with
the actual values. Features have no look-ahead bias, so the results are a valid out-of-sample test.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lead,
    lit,
    log,
    percentile,
    rint,
    row_number,
    sqrt,
)

from tickerlake.functions.values import clip, positive_or_null
from tickerlake.models.linear import fit_linear, fit_probability
from tickerlake.operators.bars import (
    RETURN_LIMIT,
    daily_bars,
    earlier,
    expanding_window,
    symbol_window,
    with_clipped_return,
)
from tickerlake.operators.rolling import with_rolling_moments
from tickerlake.workspace import materialize

TRAIN_CUTOFF = datetime.date(2021, 1, 1)
# Number of prior bars required before a stock is forecast.
WARM_UP_BARS = 20

_RETURN_FEATURES = ("last_move", "week_trend", "month_trend", "volume_surge")
# Added to every return scale estimate to avoid division by zero when prices are flat.
_MIN_RETURN_SCALE = 1e-3
# Scaled returns are clipped to this limit so that outliers do not dominate the fit.
_SCALED_RETURN_LIMIT = 5.0
# The central 90% of a normal distribution, in mean absolute deviations.
_NORMAL_INTERVAL = (-2.06, 2.06)


def _train_test_split(
    df: DataFrame, cutoff: datetime.date
) -> tuple[DataFrame, DataFrame]:
    is_train = col("trade_date") < cutoff
    return df.filter(is_train), df.filter(~is_train)


def _materialize_examples(
    df: DataFrame, facts: dict[str, Column], features: dict[str, Column]
) -> DataFrame:
    """Materialize `facts` and float32 `features`, skipping each symbol's first `WARM_UP_BARS`."""
    float_features = {name: value.cast("float") for name, value in features.items()}
    numbered = df.withColumns(
        {**facts, **float_features, "day_no": row_number().over(symbol_window())}
    )
    after_warm_up = numbered.filter(col("day_no") > WARM_UP_BARS)
    return materialize(after_warm_up.select("symbol", "trade_date", *facts, *features))


def _build_return_examples(prices: DataFrame) -> DataFrame:
    """Pair each bar's close with lagged `_RETURN_FEATURES`, scaling returns by `usual_move`."""
    bars = daily_bars(prices, "volume").withColumns(
        {
            "last_close": earlier("close_price"),
            "move": log(earlier("close_price") / earlier("close_price", 2)),
            "surge": log(
                earlier(positive_or_null("volume"))
                / earlier(positive_or_null("volume"), 2)
            ),
        }
    )
    log_return = clip(col("move"), RETURN_LIMIT)
    returns = bars.fillna(0.0, ["move", "surge"]).withColumns(
        {"move": log_return, "size": F.abs(log_return)}
    )
    return_scale = col("size_mean_20") + _MIN_RETURN_SCALE
    examples = _materialize_examples(
        with_rolling_moments(returns, move=(5, 20), size=(5, 20)),
        facts={"last_close": col("last_close"), "actual_close": col("close_price")},
        features={
            "usual_move": return_scale,
            "last_move": col("move") / return_scale,
            "week_trend": col("move_mean_5") / return_scale,
            "month_trend": col("move_mean_20") / return_scale,
            "volume_surge": col("surge"),
        },
    )
    return examples.withColumns(
        {name: clip(col(name), _SCALED_RETURN_LIMIT) for name in _RETURN_FEATURES}
    )


def forecast_next_close(
    prices: DataFrame, cutoff: datetime.date = TRAIN_CUTOFF
) -> DataFrame:
    """Forecast each close one bar ahead, with a 90% prediction interval.

    The interval uses percentiles of the training residuals, scaled by the stock's recent absolute
    returns, so it widens in volatile periods.
    """
    train_df, test_df = _train_test_split(_build_return_examples(prices), cutoff)
    scaled_return = log(col("actual_close") / col("last_close")) / col("usual_move")
    prediction = fit_linear(
        train_df, _RETURN_FEATURES, clip(scaled_return, _SCALED_RETURN_LIMIT)
    )
    # Quantize to a few thousand values so that exact percentiles need only a small histogram.
    residual = (
        rint(clip(scaled_return - prediction, 4 * _SCALED_RETURN_LIMIT) * 100) / 100
    )
    low, high = (
        train_df.agg(percentile(residual, [0.05, 0.95])).first()[0] or _NORMAL_INTERVAL
    )

    def predicted_close(offset: float) -> Column:
        return col("last_close") * exp((prediction + offset) * col("usual_move"))

    return test_df.select(
        "symbol",
        "trade_date",
        "last_close",
        "actual_close",
        predicted_close(0.0).alias("forecast_close"),
        predicted_close(min(low, 0.0)).alias("forecast_low"),
        predicted_close(max(high, 0.0)).alias("forecast_high"),
    )


def predict_direction(
    prices: DataFrame, cutoff: datetime.date = TRAIN_CUTOFF
) -> DataFrame:
    """Predict, one bar ahead, the probability that each bar closes above the previous one."""
    train_df, test_df = _train_test_split(_build_return_examples(prices), cutoff)
    went_up = col("actual_close") > col("last_close")
    probability = fit_probability(train_df, _RETURN_FEATURES, went_up)
    return test_df.select(
        "symbol",
        "trade_date",
        went_up.alias("went_up"),
        probability.alias("up_probability"),
    )


def forecast_volatility(
    prices: DataFrame, cutoff: datetime.date = TRAIN_CUTOFF
) -> DataFrame:
    """Forecast, at each bar, the standard deviation of the stock's next 20 clipped returns.

    The model captures volatility clustering and mean reversion using mean absolute returns over a
    week, a month, a quarter and the stock's history to date (based on Corsi's HAR model, 2009).
    """
    returns = with_clipped_return(daily_bars(prices)).withColumn("size", F.abs("ret"))
    bars = with_rolling_moments(returns, ret=(5, 20), size=(5, 20, 60))
    stddev = sqrt(col("ret_var_20") * 20 / 19)
    expanding_mean = avg("size").over(expanding_window())
    horizon_means = {
        "week": col("size_mean_5"),
        "month": col("size_mean_20"),
        "quarter": coalesce("size_mean_60", expanding_mean),
        "life": expanding_mean,
    }

    def log_ratio(value: Column, baseline: Column) -> Column:
        return log((value + _MIN_RETURN_SCALE) / (baseline + _MIN_RETURN_SCALE))

    examples = _materialize_examples(
        bars,
        facts={
            "past_volatility": stddev,
            "actual_volatility": lead(stddev, 20).over(symbol_window()),
            "known_on": lead("trade_date", 20).over(symbol_window()),
        },
        features={
            name: log_ratio(mean, stddev) for name, mean in horizon_means.items()
        },
    )
    past_vol = col("past_volatility")
    actual_vol = col("actual_volatility")
    train_df = examples.filter(col("known_on") < cutoff)
    log_change = fit_linear(
        train_df, list(horizon_means), log_ratio(actual_vol, past_vol)
    )
    forecast = greatest(
        (past_vol + _MIN_RETURN_SCALE) * exp(log_change) - _MIN_RETURN_SCALE, lit(0.0)
    )
    return examples.filter(
        (col("trade_date") >= cutoff) & actual_vol.isNotNull()
    ).select(
        "symbol",
        "trade_date",
        past_vol,
        actual_vol,
        forecast.alias("forecast_volatility"),
    )


def forecast_volume(
    volumes: DataFrame, cutoff: datetime.date = TRAIN_CUTOFF
) -> DataFrame:
    """Forecast volume one active day ahead from lagged log volumes and their rolling means."""
    lagged = volumes.withColumn("last_volume", earlier("day_volume"))
    log_volume = col("level")
    baseline = col("level_mean_20")
    features = {
        "last_day": log_volume - baseline,
        "day_before": earlier(log_volume) - baseline,
        "last_week": col("level_mean_5") - baseline,
    }
    examples = _materialize_examples(
        with_rolling_moments(
            lagged.withColumn("level", log("last_volume")), level=(5, 20)
        ),
        facts={"last_volume": col("last_volume"), "actual_volume": col("day_volume")},
        features={
            "usual": baseline,
            "excess": log("day_volume") - baseline,
            **features,
        },
    )
    # Block trades have little predictive value, so clip volume at about 4.5 times the baseline.
    clipped = examples.withColumns(
        {name: clip(col(name), 1.5) for name in ["excess", *features]}
    )
    train_df, test_df = _train_test_split(clipped, cutoff)
    forecast = exp(col("usual") + fit_linear(train_df, list(features), col("excess")))
    return test_df.select(
        "symbol",
        "trade_date",
        "last_volume",
        "actual_volume",
        forecast.alias("forecast_volume"),
    )

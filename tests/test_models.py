"""Model tests for out-of-sample accuracy, look-ahead bias and determinism."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support.compare import assert_same_rows, to_rows
from tests.support.frames import load_bars_pdf, load_industries, load_prices_pdf
from tests.support.odd_market import make_price_row
from tickerlake.models import forecasts, queries
from tickerlake.models.anomalies import detect_anomalous_bars
from tickerlake.models.clustering import k_means
from tickerlake.models.industries import predict_industry
from tickerlake.models.linear import fit_linear, fit_probability
from tickerlake.models.regimes import detect_market_regimes
from tickerlake.operators.bars import clipped_returns, daily_bars, daily_volumes
from tickerlake.schemas import TABLE_SCHEMAS
from tickerlake.sources.tables import read_prices
from tickerlake.workspace import materialize

CUTOFF = dt.date(2021, 1, 1)


def make_prices_df(spark, bars: list[dict]):
    rows = [{"row_id": row_id, **row} for row_id, row in enumerate(bars)]
    return materialize(spark.createDataFrame(rows, TABLE_SCHEMAS["daily_prices"]))


def assert_leading_columns_match(
    result_df, expected: pd.DataFrame, *value_columns: str
) -> pd.DataFrame:
    """Assert that the leading key and value columns match and all numeric values are finite."""
    columns = ["symbol", "trade_date", *value_columns]
    table = result_df.toArrow()
    assert_same_rows(
        table.select(range(len(columns))), expected[columns].itertuples(index=False)
    )
    result_pdf = table.to_pandas()
    assert np.isfinite(result_pdf.iloc[:, 2:].astype(float)).all(axis=None)
    return result_pdf


def mean_abs_log_error(forecast: pd.Series, actual: pd.Series) -> float:
    return np.abs(np.log(forecast / actual)).mean()


def load_forecast_bars(data_dir: str) -> pd.DataFrame:
    bars = load_bars_pdf(data_dir)
    return bars[(bars.bar_no >= 20) & (bars.trade_date >= CUTOFF)]


def test_close_forecast_is_no_worse_than_naive_baseline_and_interval_is_calibrated(
    spark, data_dir
):
    result_df = queries.forecast_next_close(spark, data_dir)
    result_pdf = assert_leading_columns_match(
        result_df, load_forecast_bars(data_dir), "last_close", "close_price"
    )
    assert result_pdf.eval("0 < forecast_low <= forecast_close <= forecast_high").all()
    if len(result_pdf) >= 2000:
        baseline_error = mean_abs_log_error(
            result_pdf.last_close, result_pdf.actual_close
        )
        assert (
            mean_abs_log_error(result_pdf.forecast_close, result_pdf.actual_close)
            <= 1.02 * baseline_error
        )
        assert (
            0.8
            <= result_pdf.eval("forecast_low <= actual_close <= forecast_high").mean()
            <= 0.97
        )


def test_direction_prediction_beats_random_baseline(spark, data_dir):
    expected = load_forecast_bars(data_dir).eval("went_up = close_price > last_close")
    result_pdf = assert_leading_columns_match(
        queries.predict_direction(spark, data_dir), expected, "went_up"
    )
    assert result_pdf.up_probability.between(0, 1).all()
    if len(result_pdf) >= 2000:
        positive_ranks = result_pdf.up_probability.rank()[result_pdf.went_up]
        mean_negatives_outranked = positive_ranks.mean() - (len(positive_ranks) + 1) / 2
        roc_auc = mean_negatives_outranked / (~result_pdf.went_up).sum()
        assert roc_auc >= 0.53


def test_volatility_forecast_beats_naive_baseline(spark, data_dir):
    bars = load_bars_pdf(data_dir)
    windows = bars.groupby("symbol").ret.rolling(20)
    bars["past"] = windows.apply(
        lambda returns: np.std(returns, ddof=1), raw=True
    ).droplevel(0)
    bars["actual"] = bars.groupby("symbol").past.shift(-20)
    expected = bars[bars.trade_date >= CUTOFF].dropna(subset=["past", "actual"])
    result_pdf = assert_leading_columns_match(
        queries.forecast_volatility(spark, data_dir), expected, "past", "actual"
    )
    assert (result_pdf.forecast_volatility >= 0).all()
    if len(result_pdf) >= 1500:
        baseline_error = (
            (result_pdf.past_volatility - result_pdf.actual_volatility).abs().mean()
        )
        assert (
            result_pdf.forecast_volatility - result_pdf.actual_volatility
        ).abs().mean() <= 0.95 * baseline_error


def test_volume_forecast_beats_naive_baseline(spark, data_dir):
    key_columns = ["symbol", "trade_date", "series"]
    prices_pdf = (
        load_prices_pdf(data_dir).dropna(subset=key_columns).sort_values("row_id")
    )
    traded_pdf = (
        prices_pdf.drop_duplicates(key_columns, keep="last")
        .query("volume > 0")
        .astype({"volume": "int64"})
    )
    expected = traded_pdf.groupby(key_columns[:2], as_index=False).volume.sum()
    expected["before"] = expected.groupby("symbol").volume.shift(fill_value=0)
    expected = expected[
        (expected.groupby("symbol").cumcount() >= 20) & (expected.trade_date >= CUTOFF)
    ]
    result_pdf = assert_leading_columns_match(
        queries.forecast_volume(spark, data_dir), expected, "before", "volume"
    )
    assert (result_pdf.forecast_volume > 0).all()
    if len(result_pdf) >= 2000:
        baseline_error = mean_abs_log_error(
            result_pdf.last_volume, result_pdf.actual_volume
        )
        assert (
            mean_abs_log_error(result_pdf.forecast_volume, result_pdf.actual_volume)
            <= 0.92 * baseline_error
        )


@pytest.mark.parametrize(
    "model, outputs, sees_own_day",
    [
        (
            forecasts.forecast_next_close,
            ["forecast_close", "forecast_low", "forecast_high"],
            False,
        ),
        (forecasts.predict_direction, ["up_probability"], False),
        (
            lambda df: forecasts.forecast_volume(daily_volumes(df)),
            ["forecast_volume"],
            False,
        ),
        (forecasts.forecast_volatility, ["forecast_volatility"], True),
    ],
    ids=["close", "direction", "volume", "volatility"],
)
def test_forecasts_are_independent_of_future_data_and_partitioning(
    spark, odd_dir, model, outputs, sees_own_day
):
    prices = read_prices(spark, odd_dir)
    as_of_date = dt.date(2021, 1, 5)
    is_future = col("trade_date") >= as_of_date + dt.timedelta(int(sees_own_day))
    factor = when(is_future, 2 + F.abs(col("row_id")) % 3).otherwise(1)
    perturbed_df = prices.withColumns(
        {name: col(name) * factor for name in ("close_price", "volume")}
    )

    def collect_forecasts(df):
        forecast_df = model(df).where(col("trade_date") <= as_of_date)
        return sorted(to_rows(forecast_df.select("symbol", "trade_date", *outputs)))

    assert (
        collect_forecasts(prices)
        == collect_forecasts(perturbed_df.repartition(5))
        != []
    )


def test_industry_prediction_beats_majority_class_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result_pdf = queries.predict_industry(spark, data_dir).toPandas()
    n_bars = load_bars_pdf(data_dir).symbol.value_counts()
    labels = load_industries(data_dir)
    expected = {symbol: labels.get(symbol) for symbol in n_bars.index[n_bars > 100]}
    assert (
        len(result_pdf) == len(expected)
        and dict(zip(result_pdf.symbol, result_pdf.known_industry)) == expected
    )
    labeled_pdf = result_pdf.dropna(subset=["known_industry"])
    baseline_accuracy = labeled_pdf.known_industry.value_counts(normalize=True).max()
    assert (
        labeled_pdf.predicted_industry == labeled_pdf.known_industry
    ).mean() >= baseline_accuracy + 0.15


def test_industry_prediction_has_no_label_leakage(spark, odd_dir):
    returns = materialize(clipped_returns(daily_bars(read_prices(spark, odd_dir))))

    def predict_with_labels(**labels):
        rows = [(n, *label) for n, label in enumerate(labels.items())]
        companies = spark.createDataFrame(
            rows, "meta_id int, symbol string, industry string"
        )
        return {
            row[0]: row[2] for row in predict_industry(returns, companies).collect()
        }

    single_label_predictions = predict_with_labels(AAA="X")
    assert single_label_predictions.pop("AAA") is None and set(
        single_label_predictions.values()
    ) == {"X"}
    other_labels = {"OLD": "X", "LONE": "Y", "FLAT": "Z"}
    assert (
        len(
            {
                predict_with_labels(AAA=label, **other_labels)["AAA"]
                for label in ("X", "Y", None)
            }
        )
        == 1
    )


def test_stock_years_form_five_compact_clusters(spark, data_dir):
    closes = load_bars_pdf(data_dir).groupby(["symbol", "trade_year"]).close_price
    growth = np.log(closes.last() / closes.first())
    spread = np.log(closes.max() / closes.min())
    expected = pd.DataFrame({"growth": growth, "spread": spread})[
        closes.size() >= 20
    ].reset_index()
    table = queries.cluster_stock_years(spark, data_dir).toArrow()
    assert_same_rows(table.drop_columns("cluster_no"), expected.itertuples(index=False))

    result_pdf = table.to_pandas()
    features = result_pdf[["growth", "spread"]]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(result_pdf.cluster_no).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(result_pdf)), result_pdf.cluster_no - 1
    ]
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.growth.is_monotonic_increasing
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert assigned_distances.sum() <= 0.4 * (points.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    "values, clusters",
    [
        ([3.0] * 4, [1] * 4),
        ([0.1, 0.1, 0.7, 0.3], [1, 1, 3, 2]),
        ([0.0, 1e-5, 2e-5, 3e-5, 50.0], [1, 2, 3, 4, 5]),
    ],
)
def test_k_means_assigns_up_to_k_distinct_points_to_separate_clusters(
    spark, values, clusters
):
    points = materialize(
        spark.createDataFrame([(x, 0.1) for x in values], "x double, y double")
    )
    assert_same_rows(k_means(points, ["x", "y"], 5).drop("y"), zip(values, clusters))


def test_k_means_is_independent_of_partitioning(spark):
    samples = np.random.default_rng(4).normal(size=(3000, 2)).tolist()
    points = spark.createDataFrame(samples, "x double, y double")
    single_partition_df, multi_partition_df = (
        k_means(materialize(points.repartition(n)), ["x", "y"], 5) for n in (1, 7)
    )
    assert sorted(to_rows(single_partition_df)) == sorted(to_rows(multi_partition_df))


def test_detects_simulated_market_regimes(spark):
    rng = np.random.default_rng(5)
    regime_params = {
        "calm": (0.0, 0.004),
        "trending": (0.008, 0.004),
        "crisis": (0.0, 0.05),
    }
    true_regimes = [regime for regime in [*regime_params, "calm"] for _ in range(150)]
    market_returns = np.array(
        [rng.normal(*regime_params[regime]) for regime in true_regimes]
    )
    days = list(pd.bdate_range("2018-01-01", periods=len(true_regimes)).date)
    bars = [
        make_price_row(symbol, day, close, volume=3000 if regime == "crisis" else 1000)
        for symbol in "ABC"
        for day, regime, close in zip(
            days,
            true_regimes,
            np.cumprod(1 + market_returns + rng.normal(0, 0.002, len(days))).tolist(),
        )
    ]
    result_pdf = (
        detect_market_regimes(make_prices_df(spark, bars))
        .toPandas()
        .sort_values("trade_date")
    )
    assert list(result_pdf.trade_date) == days[20:]
    assert (result_pdf.regime == true_regimes[20:]).mean() >= 0.85
    is_regime_start = result_pdf.regime != result_pdf.regime.shift()
    assert list(result_pdf.regime[is_regime_start]) == [
        "calm",
        "trending",
        "crisis",
        "calm",
    ]
    assert list(result_pdf.phase_start) == list(
        result_pdf.trade_date.where(is_regime_start).ffill()
    )


def test_detects_multivariate_anomaly_with_individually_normal_features(spark):
    rng = np.random.default_rng(6)
    days = list(pd.bdate_range("2020-01-01", periods=250).date)

    def make_bar(symbol, day, range_zscore, volume_zscore):
        prices = {"high_price": 105 + range_zscore, "low_price": 95 - range_zscore}
        volume = int(1e6 * np.exp(volume_zscore / 2))
        return make_price_row(
            symbol, day, 100.0, volume=volume, deliverable_volume=volume / 2, **prices
        )

    # Price range and volume are positively correlated on normal days.
    zscores = rng.normal(size=1000).clip(-3, 3).tolist()
    normal_samples = zip([(symbol, day) for symbol in "ABCD" for day in days], zscores)
    bars = [
        make_bar(symbol, day, zscore, zscore)
        for (symbol, day), zscore in normal_samples
    ]
    bars[100] = make_bar("A", days[100], 2.0, -2.0)
    bars[300] = {**make_bar("B", days[50], 0.0, 9.0), "low_price": 200.0}
    bars[600] = make_bar("C", days[100], 0.0, 9.0)
    anomalies = (
        detect_anomalous_bars(make_prices_df(spark, bars)).orderBy("place").collect()
    )
    assert [row[:3] for row in anomalies] == [(1, "C", days[100]), (2, "A", days[100])]
    assert anomalies[0].main_cause == "traded_volume"


def test_detects_anomalies_in_january_and_new_listings(spark):
    rng = np.random.default_rng(7)
    days = list(pd.bdate_range("2020-01-01", "2021-01-20").date)
    anomaly_keys = {
        ("OLD", dt.date(2021, 1, 12)),
        ("NEW", days[-2]),
        ("DEBUT", days[-1]),
    }
    bars = []
    for symbol, n_days in {
        "OLD": len(days),
        "OTHER": len(days),
        "NEW": 5,
        "DEBUT": 1,
    }.items():
        for day in days[-n_days:]:
            volume = int(rng.uniform(1e5, 3e5)) * (
                10_000 if (symbol, day) in anomaly_keys else 1
            )
            bars.append(
                make_price_row(
                    symbol, day, 100.0, volume=volume, deliverable_volume=volume / 2
                )
            )
    assert_same_rows(
        detect_anomalous_bars(make_prices_df(spark, bars)).select(
            "symbol", "trade_date"
        ),
        anomaly_keys,
    )


def test_models_fit_small_training_set_and_log_constant_labels(spark, caplog):
    train_df = spark.range(50).select(col("id").cast("double").alias("x"))
    x = col("x")
    prediction = fit_linear(train_df, ["x"], 2 * x + 1)
    probability = fit_probability(train_df, ["x"], x > 24)
    assert train_df.where(x == 40).select(
        prediction, probability
    ).first() == pytest.approx((81, 1), abs=0.01)
    fit_linear(train_df, ["x"], lit(1.0))
    assert "the labels of its 50 examples do not vary" in caplog.text


def test_regime_and_anomaly_detection_handle_dirty_prices(spark, data_dir):
    regimes = queries.market_regimes(spark, data_dir).toPandas()
    assert regimes.trade_date.is_unique and regimes.notna().all(axis=None)
    assert regimes.groupby("regime").volatility.mean().idxmax() == "crisis"
    anomalies = queries.anomalous_bars(spark, data_dir).toPandas().sort_values("place")
    assert list(anomalies.place) == list(range(1, len(anomalies) + 1))
    assert (
        anomalies.score.is_monotonic_decreasing and np.isfinite(anomalies.score).all()
    )
    assert 0 < len(anomalies) < 0.1 * len(load_bars_pdf(data_dir))

"""Test approximate and iterative queries against exact brute-force results."""

import math
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, lit

from tests.support.compare import assert_matches_sql, assert_same_rows, to_rows
from tests.support.frames import (
    load_bars_pdf,
    load_industries,
    load_prices_pdf,
    load_returns_matrix,
)
from tickerlake.analytics import correlations, portfolio
from tickerlake.analytics import queries as analytics
from tickerlake.analytics.factor import market_factor
from tickerlake.analytics.return_matrix import sum_over_rows
from tickerlake.operators.bars import clipped_returns, daily_bars
from tickerlake.reports import queries as reports
from tickerlake.reports.estimates import stratified_sample
from tickerlake.reports.similar import (
    find_approx_similar_years,
    find_similar_years,
    stock_year_features,
)
from tickerlake.sources.tables import read_companies, read_prices
from tickerlake.workspace import materialize


def make_returns_df(spark, matrix: np.ndarray):
    """Build a returns DataFrame from a matrix with one row per day and one column per symbol."""
    days = pd.Index(
        pd.date_range("2020-01-01", periods=len(matrix)).date, name="trade_date"
    )
    symbols = pd.Index([f"S{n:03d}" for n in range(matrix.shape[1])], name="symbol")
    returns_pdf = (
        pd.DataFrame(matrix, days, symbols).stack().rename("ret").reset_index()
    )
    return materialize(spark.createDataFrame(returns_pdf))


def test_smoothed_indicators_match_ema_recurrence(spark, data_dir):
    def compute_ema(values, alpha):
        results = list(values[:1])
        for value in values[1:]:
            results.append(results[-1] + alpha * (value - results[-1]))
        return np.array(results)

    expected = []
    for _, bars in load_bars_pdf(data_dir).groupby("symbol"):
        close = bars.close_price.to_numpy()
        fast = compute_ema(close, 2 / 13)
        slow = compute_ema(close, 2 / 27)
        gains, losses = (
            compute_ema(np.maximum(sign * np.diff(close), 0), 1 / 14)
            for sign in (1, -1)
        )
        abs_changes = gains + losses
        rsi = [None] + [
            100 * gain / change if change else None
            for gain, change in zip(gains, abs_changes)
        ]
        signal = compute_ema(fast - slow, 2 / 10)
        expected += zip(
            bars.symbol, bars.trade_date, fast, slow, fast - slow, signal, rsi
        )
    assert_same_rows(analytics.smoothed_indicators(spark, data_dir), expected)


def test_correlations_are_independent_of_block_size(spark, data_dir):
    returns = clipped_returns(daily_bars(read_prices(spark, data_dir)))
    peers = correlations.correlated_peers(
        returns, read_companies(spark, data_dir), block_symbols=2
    )
    assert_matches_sql(peers, analytics.correlated_peers, data_dir)
    groups = correlations.correlation_groups(returns, block_symbols=3)
    assert_matches_sql(groups, analytics.correlation_groups, data_dir)


def test_peers_are_exact_for_many_stocks_with_different_history_lengths(spark):
    rng = np.random.default_rng(7)
    matrix = rng.normal(0, 0.01, (130, 600))
    matrix[np.arange(130)[:, None] < rng.integers(0, 80, 600)] = np.nan
    symbols = [f"S{n:03d}" for n in range(600)]
    companies = pd.DataFrame(
        {"meta_id": range(600), "symbol": symbols, "industry": "ONE"}
    )
    peers = correlations.correlated_peers(
        make_returns_df(spark, matrix), spark.createDataFrame(companies)
    )
    exact_corr = pd.DataFrame(matrix, columns=symbols).corr(min_periods=60)
    expected = [
        (symbol, peer, value)
        for symbol in symbols
        for peer, value in exact_corr[symbol].drop(symbol).dropna().nlargest(3).items()
    ]
    assert_same_rows(peers.select("symbol", "peer", "correlation"), expected)


def assert_is_first_principal_direction(actual: pd.DataFrame, matrix: np.ndarray):
    loadings = actual.sort_values("symbol").loading.to_numpy()
    explained_sum_sq = np.sum((matrix @ loadings) ** 2)
    assert loadings @ loadings == pytest.approx(1) and loadings.sum() >= 0
    assert (
        explained_sum_sq >= 0.999999 * np.linalg.svd(matrix, compute_uv=False)[0] ** 2
    )
    assert actual.explained_share.to_numpy() == pytest.approx(
        explained_sum_sq / np.sum(matrix**2), rel=1e-9
    )


def test_market_factor_is_first_principal_direction(spark, data_dir):
    returns = load_returns_matrix(data_dir)
    actual = analytics.market_factor(spark, data_dir).toPandas()
    assert dict(zip(actual.symbol, actual.n_returns)) == returns.count().to_dict()
    assert_is_first_principal_direction(actual, returns.fillna(0).to_numpy())


def test_market_factor_converges_on_noise_and_is_empty_for_zero_returns(spark):
    noise = np.random.default_rng(1).normal(0, 0.01, (300, 250))
    assert_is_first_principal_direction(
        market_factor(make_returns_df(spark, noise)).toPandas(), noise
    )
    assert market_factor(make_returns_df(spark, np.zeros((70, 3)))).collect() == []


def assert_has_minimum_variance(portfolio_rows: pd.DataFrame, returns: pd.DataFrame):
    series = returns[portfolio_rows.symbol]
    weights = portfolio_rows.weight.to_numpy()
    risk = np.sqrt((series**2).mean()).to_numpy()
    matrix = series.fillna(0).to_numpy()
    scaled = matrix / np.linalg.norm(matrix, axis=0) * risk
    covariance = (scaled.T @ scaled + np.diag(risk**2)) / 2
    variance = weights @ covariance @ weights
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
    assert portfolio_rows.daily_risk.to_numpy() == pytest.approx(risk, rel=1e-9)
    assert portfolio_rows.portfolio_variance.to_numpy() == pytest.approx(
        variance, rel=1e-9
    )

    ref_weights = np.zeros(len(risk))
    for idx in list(range(len(risk))) * 1000:
        ref_weights[idx] = max(
            0,
            ref_weights[idx]
            + (1 - covariance[idx] @ ref_weights) / covariance[idx, idx],
        )
    assert (
        variance
        <= 1.000001 * (ref_weights @ covariance @ ref_weights) / ref_weights.sum() ** 2
    )


def test_weights_minimize_variance_per_industry(spark, data_dir):
    returns = load_returns_matrix(data_dir)
    industries = load_industries(data_dir)
    actual = analytics.minimum_variance_weights(spark, data_dir).toPandas()
    members = {
        s: industries[s]
        for s in returns
        if industries.get(s) and returns[s].fillna(0).any()
    }
    assert dict(zip(actual.symbol, actual.industry)) == members
    for _, portfolio_rows in actual.groupby("industry"):
        assert_has_minimum_variance(portfolio_rows, returns)


def test_minimum_variance_handles_skewed_industry_sizes(spark):
    rng = np.random.default_rng(2)
    market = rng.normal(0, 0.01, (90, 1))
    idiosyncratic = rng.normal(0, 0.01, (90, 40))
    matrix = market + idiosyncratic * rng.uniform(1, 3, 40)
    symbols = [f"S{n:03d}" for n in range(40)]
    companies = spark.createDataFrame(
        [(n, symbol, "BIG" if n else "ALONE") for n, symbol in enumerate(symbols)],
        ["meta_id", "symbol", "industry"],
    )
    actual = portfolio.minimum_variance_weights(
        make_returns_df(spark, matrix), companies
    ).toPandas()
    assert len(actual) == 40 and (actual.weight == 0).any()
    for _, portfolio_rows in actual.groupby("industry"):
        assert_has_minimum_variance(
            portfolio_rows, pd.DataFrame(matrix, columns=symbols)
        )


def test_pass_count_is_independent_of_industry_count(spark, monkeypatch):
    matrix = np.random.default_rng(3).normal(0, 0.01, (70, 3))
    sum_spy = Mock(wraps=sum_over_rows)
    monkeypatch.setattr(portfolio, "sum_over_rows", sum_spy)

    def count_passes(n_industries: int) -> int:
        members = [(n, f"S{n:03d}", f"I{n // 3}") for n in range(3 * n_industries)]
        companies = spark.createDataFrame(members, ["meta_id", "symbol", "industry"])
        returns = make_returns_df(spark, np.tile(matrix, n_industries))
        sum_spy.reset_mock()
        assert portfolio.minimum_variance_weights(returns, companies).count() == len(
            members
        )
        return sum_spy.call_count

    assert count_passes(1) == count_passes(6)


def test_tiling_does_not_shuffle_return_series(spark, capsys):
    returns = make_returns_df(spark, np.random.default_rng(4).normal(0, 0.01, (70, 12)))
    companies = returns.select(
        "symbol", lit(1).alias("meta_id"), lit("ALL").alias("industry")
    )
    correlations.correlated_peers(returns, companies, block_symbols=2).explain()
    assert "rets" not in capsys.readouterr().out


def test_tile_memory_stays_bounded_with_one_long_history():
    rng = np.random.default_rng(5)
    n_symbols = correlations.BLOCK_SYMBOLS
    n_days = 5000

    def make_block():
        days = [np.arange(n_days - 70 if n else 0, n_days) for n in range(n_symbols)]
        return pa.table(
            {"days": days, "rets": [rng.normal(0, 0.01, len(d)) for d in days]}
        )

    left, right = make_block(), make_block()
    tracemalloc.start()
    try:
        actual, common_days = correlations._compute_tile_correlations(left, right, 60)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * n_symbols * n_days * 8
    assert (common_days[0, 0], common_days[0, 9]) == (n_days, 70)
    expected = np.corrcoef(left["rets"][0].as_py()[-70:], right["rets"][9].as_py())[
        0, 1
    ]
    assert actual[0, 9] == pytest.approx(expected)


def test_approx_quantiles_are_observed_returns_within_rank_tolerance(spark, data_dir):
    rows = load_prices_pdf(data_dir).query(
        "close_price > 0 and prev_close > 0 and trade_year > 0"
    )
    grouped_returns = (rows.close_price / rows.prev_close - 1).groupby(
        [rows.industry, rows.trade_year]
    )
    actual = reports.approx_return_quantiles(spark, data_dir).collect()
    assert (
        len({row[:3] for row in actual}) == len(actual) == 7 * grouped_returns.ngroups
    )
    for industry, year, pct, n_returns, value in actual:
        group = np.sort(grouped_returns.get_group((industry or "unknown", year)))
        ranks = np.flatnonzero(group == value) + 1
        assert n_returns == len(group)
        assert np.abs(ranks - n_returns * pct / 100).min() <= 0.001 * n_returns + 1


def test_approx_distinct_symbol_counts_are_within_tolerance(spark, data_dir):
    rows = load_prices_pdf(data_dir).dropna(subset=["symbol", "trade_date"])
    rows = rows[(rows.symbol != "") & (rows.volume > 0)]
    iso_dates = rows.trade_date.astype(str)
    overall_labels = pd.Series("all", rows.index)
    expected = {
        (grain, label): (len(group), group.symbol.nunique())
        for grain, labels in dict(
            month=iso_dates.str[:7], year=iso_dates.str[:4], all=overall_labels
        ).items()
        for label, group in rows.groupby(labels)
    }
    actual = reports.approx_active_symbols(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for grain, label, n_rows, estimate in actual:
        assert n_rows == expected[grain, label][0]
        assert estimate == pytest.approx(expected[grain, label][1], rel=0.05, abs=2)


def test_samples_one_percent_per_stratum_uniformly_and_deterministically(
    spark, data_dir
):
    sample = reports.sample_history(spark, data_dir)
    sample_pdf = sample.fillna({"industry": "unknown", "trade_year": 0}).toPandas()
    relative_ranks = []
    for (industry, year), stratum in load_prices_pdf(data_dir).groupby(
        ["industry", "trade_year"]
    ):
        ids = np.unique(stratum.row_id)
        sampled = sample_pdf[
            (sample_pdf.industry == industry) & (sample_pdf.trade_year == year)
        ].sort_values("row_id")
        assert list(sampled.draw_no) == list(range(1, math.ceil(len(ids) / 100) + 1))
        assert sampled.row_id.is_unique and sampled.row_id.isin(ids).all()
        assert (sampled.stratum_rows == len(ids)).all()
        relative_ranks += list((np.searchsorted(ids, sampled.row_id) + 0.5) / len(ids))
    assert len(relative_ranks) == len(sample_pdf)
    assert abs(np.mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(relative_ranks))

    reordered = (
        read_prices(spark, data_dir).repartition(5).sortWithinPartitions(desc("vwap"))
    )
    without_margin = stratified_sample(
        reordered, read_companies(spark, data_dir), margin=0
    )
    assert_same_rows(without_margin, to_rows(sample))


def compute_neighbour_recall(features) -> float:
    points = features.toPandas().set_index(["symbol", "trade_year"])
    matches = find_approx_similar_years(features).toPandas().sort_values("place")
    years = points.index.get_level_values("trade_year")
    vectors = points[["ret", "swing"]].to_numpy()
    matches["own"] = points.index.get_indexer(
        list(zip(matches.symbol, matches.trade_year))
    )
    matches["other"] = points.index.get_indexer(
        list(zip(matches.match_symbol, matches.match_year))
    )
    assert set(matches.own) == set(np.flatnonzero(years > years.min()))
    assert (matches.match_year < matches.trade_year).all()
    np.testing.assert_array_equal(
        matches.next_ret, points.next_ret.to_numpy()[matches.other]
    )
    hits = 0
    for query_idx, neighbours in matches.groupby("own"):
        distances = ((vectors - vectors[query_idx]) ** 2).sum(axis=1)
        nearest = np.sort(distances[years < years[query_idx]])[:5]
        assert (
            list(neighbours.place) == list(range(1, len(nearest) + 1))
            and neighbours.other.is_unique
        )
        assert neighbours.distance.is_monotonic_increasing
        np.testing.assert_allclose(neighbours.distance, distances[neighbours.other])
        hits += (distances[neighbours.other] <= nearest[-1]).sum()
    return hits / len(matches)


def test_approx_similar_years_has_high_recall(spark, data_dir):
    features = stock_year_features(
        read_prices(spark, data_dir), read_companies(spark, data_dir)
    )
    assert compute_neighbour_recall(features) >= 0.9


def test_approx_similar_years_handles_large_input_with_duplicates_and_outliers(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_t(2, (4500, 2)) * 0.3
    vectors[::3], vectors[1] = 0.0, 1e12
    rows = [
        (f"S{n}", 2000 + int(rng.integers(6)), ret, swing, float(n))
        for n, (ret, swing) in enumerate(vectors.tolist())
    ]
    schema = "symbol string, trade_year int, ret double, swing double, next_ret double"
    assert (
        compute_neighbour_recall(materialize(spark.createDataFrame(rows, schema)))
        >= 0.95
    )


def test_similar_years_accepts_target_and_k(spark, odd_dir):
    features = stock_year_features(
        read_prices(spark, odd_dir), read_companies(spark, odd_dir)
    )
    actual = find_similar_years(features, "FLAT", 2020, k=2).orderBy("place").collect()
    assert len(actual) == 2
    assert actual[0][:5] == (1, "FLAT", 2020, "FLAT", 2019) and actual[0].distance == 0

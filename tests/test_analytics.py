"""Test analytics on small synthetic price series against hand-calculated results."""

import datetime as dt
import math

import pytest

from tests.support.compare import assert_same_rows, to_rows
from tickerlake.analytics.backtests import rebalanced_portfolio, tune_trading_rule
from tickerlake.analytics.indicators import crossover_backtest
from tickerlake.analytics.series import adjusted_closes
from tickerlake.quality.prices import find_unexplained_jumps
from tickerlake.schemas import TABLE_SCHEMAS

BARS_SCHEMA = "symbol string, trade_date date, close_price double, turnover double"


def nth_day(n: int) -> dt.date:
    return dt.date(2019, 1, 1) + dt.timedelta(n)


def make_bars_df(spark, closes, first_day=0):
    rows = [
        ("A", nth_day(n), float(close), 1.0)
        for n, close in enumerate(closes, first_day)
    ]
    return spark.createDataFrame(rows, BARS_SCHEMA)


def make_actions_df(spark, *actions):
    rows = [(action_id, "A", *action) for action_id, action in enumerate(actions)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["corporate_actions"])


@pytest.mark.parametrize(
    "closes, expected",
    [
        ([100, 100, 1000, 100, 1000, 100, 100], {2: "slip", 4: "slip"}),
        ([100, 100, 50, 100, 50, 50, 50], {2: "slip", 4: "level_shift"}),
    ],
)
def test_spike_reversal_does_not_mask_later_jump(spark, closes, expected):
    jumps = find_unexplained_jumps(
        adjusted_closes(make_bars_df(spark, closes), make_actions_df(spark))
    )
    expected_rows = [(nth_day(n), kind) for n, kind in expected.items()]
    assert_same_rows(jumps.select("trade_date", "kind"), expected_rows)


def test_stock_split_does_not_affect_backtest(spark):
    closes = [100 + 30 * math.sin(n / 40) for n in range(700)]
    split_closes = [close / 2 if n >= 330 else close for n, close in enumerate(closes)]
    split = make_actions_df(spark, (nth_day(330), "split", 2.0, None))
    baseline = to_rows(
        crossover_backtest(
            adjusted_closes(make_bars_df(spark, closes), make_actions_df(spark))
        )
    )
    assert min(baseline)[-1] == pytest.approx(closes[364] / closes[199] - 1)
    assert_same_rows(
        crossover_backtest(adjusted_closes(make_bars_df(spark, split_closes), split)),
        baseline,
    )


def test_trading_rule_is_tuned_on_prior_years_only(spark):
    # Four 10% gains in the first year, followed by a gain, a loss and a gain in the second.
    closes = [100, 110, 121, 133.1, 146.41, 161.051, 144.9459, 159.44049]
    bars = make_bars_df(spark, closes, first_day=360)
    tuned = tune_trading_rule(
        bars, make_actions_df(spark), (1, 2), (0, 0.5), 0.01, min_past_returns=4
    )
    assert_same_rows(tuned, [("A", 2020, 1, 0.0, 0.29, -0.01, 1, 0.1)])


def test_portfolio_rebalances_quarterly_and_adjusts_for_splits(spark, tmp_path):
    closes = {"A": (10.0, 10.0, 10.0), "B": (10.0, 10.0, 5.0), "THIN": (1.0, 9.0, 81.0)}
    rows = [
        (symbol, nth_day(100 * n), close, 1.0 if symbol == "THIN" else 2.0)
        for symbol in closes
        for n, close in enumerate(closes[symbol])
    ]
    split = make_actions_df(spark, (nth_day(50), "split", 2.0, None))
    dest = f"{tmp_path}/holdings"
    portfolio = rebalanced_portfolio(
        spark.createDataFrame(rows, BARS_SCHEMA), split, dest, n_stocks=2
    )
    assert_same_rows(
        portfolio, [(nth_day(100), 2, 1500.0, 2 / 3), (nth_day(200), 2, 1125.0, 2 / 3)]
    )
    holdings = spark.read.parquet(dest).filter("quarter = '2019-07-01'")
    assert_same_rows(
        holdings.select("symbol", "start_value"), [("A", 750.0), ("B", 750.0)]
    )

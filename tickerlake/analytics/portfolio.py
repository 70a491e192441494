"""Long-only minimum-variance portfolios for each industry.

The covariance matrix is shrunk 50% towards its diagonal. With `U` the return series scaled to unit
norm and `e = weight * daily_risk` the stocks' exposures, the portfolio variance is
`(|e|^2 + |U'e|^2) / 2`. Minimising it over non-negative weights has an unconstrained dual problem
with one variable per day:

    minimise (|y|^2 + |e(y)|^2) / 2,   where e(y) = max(0, 1 / daily_risk - U y)

The weights are `e(y) / daily_risk`, normalized to sum to 1. The stock-by-stock covariance matrix
is therefore never materialized, and each solver iteration only needs sums over the stocks.
"""

from collections import deque
from collections.abc import Container, Generator, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, explode

from tickerlake.analytics.return_matrix import ReturnRows, sum_over_rows
from tickerlake.operators.bars import return_series
from tickerlake.operators.joins import with_industry
from tickerlake.workspace import materialize

_SCHEMA = """
    symbol string, industry string, daily_risk double, weight double, portfolio_variance double
"""
# Convergence tolerance for the duality gap, relative to the variance.
_TOLERANCE = 1e-8
_MAX_EVALUATIONS = 5000
_LBFGS_HISTORY_SIZE = 50


def minimum_variance_weights(
    returns: DataFrame, companies: DataFrame, min_returns: int = 60
) -> DataFrame:
    """Compute the stock weights and variance of each industry's minimum-variance portfolio.

    `daily_risk` is the root mean square of a stock's clipped returns. Stocks stay distributed
    across the cluster regardless of industry. Each pass over the data advances every unconverged
    industry by one step, so the slowest to converge determines the number of passes.
    """
    series = with_industry(return_series(returns, min_returns), companies)
    has_nonzero_return = exists("rets", lambda ret: ret != 0)
    series = materialize(
        series.filter(col("industry").isNotNull() & has_nonzero_return)
    )
    days = np.sort(series.select(explode("days")).distinct().toArrow()[0].to_numpy())
    industries = series.select("industry").distinct().collect()
    solvers = {row.industry: _minimize_dual(len(days)) for row in industries}
    trials, solutions = {
        industry: next(solver) for industry, solver in solvers.items()
    }, {}
    while trials:
        sums = sum_over_rows(
            series,
            partial(_compute_partial_sums, days, trials),
            (len(trials), len(days) + 2),
        )
        next_trials = {
            name: solvers[name].send(totals) for name, totals in zip(trials, sums)
        }
        solutions |= {
            name: (trials[name], totals) for name, totals in zip(trials, sums)
        }
        trials = {
            name: trial for name, trial in next_trials.items() if trial is not None
        }

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for industry, terms in _group_by_industry(batch, days, solutions):
                yield terms.weights(*solutions[industry])

    return series.mapInArrow(compute_weights, _SCHEMA)


class _DualTerms:
    """Terms of the dual problem for a batch of stocks from one industry."""

    def __init__(self, series: pa.RecordBatch, days: np.ndarray):
        self.names = series.select(["symbol", "industry"])
        self.returns = rows = ReturnRows(series, days)
        self.length = np.sqrt(np.bincount(rows.row, rows.values**2, rows.n_rows))
        self.risk = self.length / np.sqrt(np.bincount(rows.row, minlength=rows.n_rows))

    def exposures(self, y: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 / self.risk - self.returns.times(y) / self.length)

    def sums(self, y: np.ndarray) -> np.ndarray:
        """Concatenate the total unnormalized weight, `|e|^2` and `U'e` into one vector."""
        e = self.exposures(y)
        return np.r_[
            (e / self.risk).sum(), e @ e, self.returns.weighted_sum(e / self.length)
        ]

    def weights(self, y: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        variance = (sums[1] + sums[2:] @ sums[2:]) / (2 * sums[0] ** 2)
        return (
            self.names.append_column("daily_risk", pa.array(self.risk))
            .append_column("weight", pa.array(self.exposures(y) / self.risk / sums[0]))
            .append_column(
                "portfolio_variance", pa.array(np.full(len(self.risk), variance))
            )
        )


def _group_by_industry(
    series: pa.RecordBatch, days: np.ndarray, industries: Container[str]
) -> Iterator[tuple[str, _DualTerms]]:
    for industry in pc.unique(series["industry"]).to_pylist():
        if industry in industries:
            yield industry, _DualTerms(
                series.filter(pc.equal(series["industry"], industry)), days
            )


def _compute_partial_sums(
    days: np.ndarray, trials: dict[str, np.ndarray], series: pa.RecordBatch
) -> np.ndarray:
    """Compute a batch's partial sums at each industry's trial point, one row per industry."""
    partial_sums = {
        name: terms.sums(trials[name])
        for name, terms in _group_by_industry(series, days, trials)
    }
    return np.array(
        [partial_sums.get(name, np.zeros(len(days) + 2)) for name in trials]
    )


def _minimize_dual(n_days: int) -> Generator[np.ndarray | None, np.ndarray, None]:
    """Run L-BFGS as a generator that yields trial points and receives their sums via `send`.

    Yields None once the last trial point has converged. The duality gap is half the squared norm
    of the gradient.
    """
    y = trial = np.zeros(n_days)
    objective, gradient = np.inf, np.zeros(n_days)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_EVALUATIONS):
        sums, step = (yield trial), trial - y
        new_objective = (trial @ trial + sums[1]) / 2
        new_gradient = trial - sums[2:]
        if new_gradient @ new_gradient / 2 <= _TOLERANCE * new_objective:
            yield None
            return
        if new_objective > objective + 1e-4 * (gradient @ step):
            trial = y + step / 4
            continue
        if step.any():
            history.append((step, new_gradient - gradient))
        y = trial
        objective = new_objective
        gradient = new_gradient
        initial_step = gradient * objective / (gradient @ gradient)
        trial = y - (
            _apply_inverse_hessian(gradient, history) if history else initial_step
        )
    raise ArithmeticError("The search for the least risky portfolio did not converge")


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion (Nocedal, 1980) over past steps and gradient deltas."""
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    vector = vector * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (alpha - grad_delta @ vector / (step @ grad_delta))
    return vector

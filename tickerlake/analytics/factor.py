"""Estimate the market factor as the first principal component of stock returns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, col, inline, lit, size

from tickerlake.analytics.return_matrix import ReturnRows, sum_over_rows
from tickerlake.operators.bars import return_series
from tickerlake.workspace import materialize

_VECTORS_PER_PASS = 32
_TOLERANCE = 1e-6


def market_factor(returns: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute each stock's `loading` on the first principal component of the uncentred returns.

    The loadings have unit norm and a non-negative sum. `explained_share` is the fraction of the
    sum of squared returns explained by the component. The result is empty if all returns are zero.

    The symbol-by-symbol covariance matrix is never materialized. The factor is computed as a daily
    time series, and each loading is the dot product of a stock's returns with that series.
    """
    series = materialize(return_series(returns, min_returns))
    exploded = series.select(inline(arrays_zip("days", "rets"))).toDF("day", "ret")
    daily = exploded.groupBy("day").agg(F.sum("ret"), F.sum(col("ret") * col("ret")))
    days, daily_sum, daily_sum_sq = (
        c.to_numpy() for c in daily.toArrow().sort_by("day").columns
    )

    factor, explained_share = np.zeros(len(days)), 0.0
    if daily_sum_sq.any():
        eigenvector, gram_product = _compute_top_eigenvector(series, days, daily_sum)
        eigenvalue = eigenvector @ gram_product
        factor = (
            eigenvector
            / np.sqrt(eigenvalue)
            * (-1 if eigenvector @ daily_sum < 0 else 1)
        )
        explained_share = float(
            gram_product @ gram_product / eigenvalue / daily_sum_sq.sum()
        )

    @arrow_udf("double")
    def compute_loading(stock_days: pa.Array, rets: pa.Array) -> pa.Array:
        return pa.array(
            ReturnRows(pa.table({"days": stock_days, "rets": rets}), days).times(factor)
        )

    return series.filter(lit(explained_share > 0)).select(
        "symbol",
        size("rets").alias("n_returns"),
        compute_loading("days", "rets").alias("loading"),
        lit(explained_share).alias("explained_share"),
    )


def _compute_top_eigenvector(
    series: DataFrame, days: np.ndarray, initial_guess: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top eigenvector `v` of the day-by-day Gram matrix `G`, along with `G @ v`.

    Uses block Lanczos iteration: each pass over the series multiplies a block of vectors, and the
    eigenvector is estimated from all blocks so far. This converges in a few passes even when the
    two largest eigenvalues are nearly equal, where power iteration would take hundreds.
    """
    block = np.random.default_rng(0).standard_normal(
        (len(days), min(len(days), _VECTORS_PER_PASS))
    )
    block[:, 0] = initial_guess
    basis = gram_basis = np.empty((len(days), 0))
    while True:
        block = np.linalg.qr(np.hstack([basis, block])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        block = _multiply_by_gram_matrix(series, days, block)
        gram_basis = np.hstack([gram_basis, block])
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ gram_basis)
        eigenvector = basis @ coefficients[:, -1]
        gram_product = gram_basis @ coefficients[:, -1]
        residual = np.linalg.norm(gram_product - eigenvalues[-1] * eigenvector)
        # Require several passes: the initial guess may be an exact but non-dominant eigenvector.
        has_min_passes = basis.shape[1] >= 3 * _VECTORS_PER_PASS
        if basis.shape[1] >= len(days) or (
            has_min_passes and residual <= _TOLERANCE * eigenvalues[-1]
        ):
            return eigenvector, gram_product


def _multiply_by_gram_matrix(
    series: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    def compute_partial_product(batch: pa.RecordBatch) -> np.ndarray:
        returns = ReturnRows(batch, days).dense()
        return returns.T @ (returns @ block)

    return sum_over_rows(
        series.select("days", "rets"), compute_partial_product, block.shape
    )

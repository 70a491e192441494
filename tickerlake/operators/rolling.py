"""Rolling means and variances over each symbol's bars.

Spark recomputes a sliding window aggregate for every row, which makes long windows slow. Running
totals would be fast, but one extreme price would degrade the precision of all later results.
Instead, each long window is merged from a few non-overlapping subwindows (Chan, Golub and LeVeque,
1979). This needs only a few lags, uses no values from outside the window, and gives a variance of
exactly 0 for constant values.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickerlake.functions.aggregates import sum_columns
from tickerlake.operators.bars import earlier


def with_rolling_moments(
    bars: DataFrame, **lengths_by_column: Sequence[int]
) -> DataFrame:
    """Add `<name>_mean_<n>` and `<name>_var_<n>` for each given column and window length.

    The mean and population variance cover the last n bars, including the current one, and are null
    unless all n values are non-null. Each window is built from the longest listed window whose
    length divides its own, so `(5, 20, 60)` is much cheaper than `(60,)`. Unused columns have no
    runtime cost.
    """
    steps_by_depth = defaultdict(list)
    for name, lengths in lengths_by_column.items():
        depths = {1: 0}
        for length in sorted(lengths):
            sub_length = max(
                candidate for candidate in depths if length % candidate == 0
            )
            depths[length] = depths[sub_length] + 1
            steps_by_depth[depths[length]].append((name, sub_length, length))
    for _, steps in sorted(steps_by_depth.items()):
        bars = _merge_windows(bars, steps)
    return bars


def _merge_windows(bars: DataFrame, steps: list[tuple[str, int, int]]) -> DataFrame:
    """Merge each step's subwindows of `sub_length` bars into one of `length` bars, in one pass."""
    lagged, merged = {}, {}

    def register_lags(column: str, sub_length: int, length: int) -> list[Column]:
        lags = {
            f"_{column}_back_{lag}": lag
            for lag in range(sub_length, length, sub_length)
        }
        lagged.update({alias: earlier(column, lag) for alias, lag in lags.items()})
        return [col(alias) for alias in (column, *lags)]

    for name, sub_length, length in steps:
        latest_mean, *prior_means = register_lags(
            name if sub_length == 1 else f"{name}_mean_{sub_length}", sub_length, length
        )
        variances = (
            []
            if sub_length == 1
            else register_lags(f"{name}_var_{sub_length}", sub_length, length)
        )
        deltas, n_subwindows = [
            mean - latest_mean for mean in prior_means
        ], length // sub_length
        mean_delta = sum_columns(deltas) / n_subwindows
        second_moment = (
            sum_columns([delta * delta for delta in deltas] + variances) / n_subwindows
        )
        merged[f"{name}_mean_{length}"] = latest_mean + mean_delta
        merged[f"{name}_var_{length}"] = second_moment - mean_delta * mean_delta
    return bars.withColumns(lagged).withColumns(merged).drop(*lagged)

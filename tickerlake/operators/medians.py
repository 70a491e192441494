"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    percentile_approx,
    raise_error,
    when,
    width_bucket,
)

from tickerlake.operators.joins import broadcast_if_small, join_null_safe
from tickerlake.operators.skew import small_group_rows
from tickerlake.workspace import materialize

_BINS = 1024


def exact_medians(
    df: DataFrame, by: Sequence[str], value_col: str, accuracy: int = 2000
) -> DataFrame:
    """Compute each group's exact `median`, ignoring nulls.

    For an even count, the median is the mean of the two middle values.

    Spark's built-in `median` holds an entire group in one task's memory. This first bounds the
    median with a wide margin, using a quantile sketch with rank error at most 1/`accuracy`. Values
    below the lower bound are only counted. Histograms then narrow the bounds until one task can
    rank the remaining values. `df` is read twice.
    """
    values = df.filter(col(value_col).isNotNull()).select(
        *by, col(value_col).alias("value")
    )
    margin = min(0.5, 4 / accuracy)
    quantiles = percentile_approx("value", [0.5 - margin, 0.5 + margin], accuracy)
    # In a small group the margin is less than one row, so use the full value range.
    is_large = count("*") > accuracy
    bounds = values.groupBy(*by).agg(
        count("*").alias("n"),
        when(is_large, quantiles[0]).otherwise(F.min("value")).alias("low"),
        when(is_large, quantiles[1]).otherwise(F.max("value")).alias("high"),
    )
    counts = _tally(values.withColumn("copies", lit(1)), bounds, by)

    has_too_many_values = col("n_values") > max(2, small_group_rows(df.sparkSession))
    while not _group_ranges(counts, by).filter(has_too_many_values).isEmpty():
        with_ranges = join_null_safe(
            counts, broadcast_if_small(_group_ranges(counts, by)), by
        )
        # Give the maximum its own bin, even if infinite, so every pass eliminates some values.
        bucket = width_bucket("value", "smallest", "largest", _BINS)
        bin_id = when(col("value") == col("largest"), _BINS + 1).otherwise(bucket)
        counts = _tally(counts.drop("n"), _median_bounds(with_ranges, by, bin_id), by)

    exact_bounds = _median_bounds(counts, by, col("value"))
    return exact_bounds.select(*by, ((col("low") + col("high")) / 2).alias("median"))


def _tally(values: DataFrame, bounds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum `copies` per value within each group's bounds, counting all lower values under null."""
    value = col("value")
    return materialize(
        join_null_safe(values, broadcast_if_small(materialize(bounds)), by)
        .filter(value.isNull() | (value <= col("high")))
        .groupBy(*by, "n", when(value >= col("low"), value).alias("value"))
        .agg(F.sum("copies").alias("copies"))
    )


def _group_ranges(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts.groupBy(*by).agg(
        count("value").alias("n_values"),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"),
    )


def _median_bounds(counts: DataFrame, by: Sequence[str], bin_id: Column) -> DataFrame:
    """Return the tightest `low` and `high` bounds on each group's median that the bins allow."""
    bins = counts.groupBy(*by, "n", col("value").isNull(), bin_id).agg(
        F.sum("copies").alias("copies"),
        F.min("value").alias("first"),
        F.max("value").alias("last"),
    )
    ranked = bins.withColumn(
        "rank", F.sum("copies").over(Window.partitionBy(*by).orderBy("first"))
    )
    rank = col("rank")
    middle = col("n") / 2
    first = col("first")
    last = col("last")
    # A median between two bins is bounded by the lower bin's maximum and the upper bin's minimum.
    low = min_by(
        when(rank == middle, last).otherwise(first), when(rank >= middle, rank)
    )
    begins_at_middle = rank - col("copies") == middle
    high = min_by(
        when(begins_at_middle, first).otherwise(last), when(rank > middle, rank)
    )
    bounds_error = raise_error("The sketch missed a group's middle")
    return ranked.groupBy(*by, "n").agg(
        coalesce(low, bounds_error).alias("low"),
        coalesce(high, bounds_error).alias("high"),
    )

"""Detect hot keys that have too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping_id, lit, xxhash64

from tickerlake.workspace import task_count

# Session config key for the row count up to which splitting a group costs more than it saves.
SMALL_GROUP_SETTING = "spark.tickerlake.smallGroupRows"
_SMALL_GROUP_ROWS = 65_536


def small_group_rows(spark: SparkSession) -> int:
    """Return the session's value of `SMALL_GROUP_SETTING`."""
    return int(spark.conf.get(SMALL_GROUP_SETTING, str(_SMALL_GROUP_ROWS)))


def hot_key_predicate(
    df: DataFrame, by: Sequence[str], group_sizes: DataFrame | None = None
) -> Column | None:
    """Return a predicate for groups larger than one task's share of `df`, or None if none exist.

    The predicate is never null and has the same value for all rows of a group. Detection runs one
    job over the `by` columns. There are fewer hot groups than tasks, so their keys are safe to
    collect. If `group_sizes` is given (the `by` columns and `n_rows` per group), the job reads it
    instead of `df`.
    """
    spark = df.sparkSession
    threshold = small_group_rows(spark)
    if not by:
        return lit(True) if df.count() > threshold else None
    n_tasks = task_count(spark)
    source_df, n_rows = (
        (df, count("*")) if group_sizes is None else (group_sizes, F.sum("n_rows"))
    )
    totals = source_df.groupingSets([by, []], *by).agg(
        n_rows.alias("_rows"), (grouping_id() > 0).alias("_is_total")
    )
    large_groups = totals.filter(col("_rows") > threshold).withColumn(
        "_hash", xxhash64(*by)
    )
    total, *groups = large_groups.orderBy(desc("_is_total"), desc("_rows")).take(
        n_tasks
    ) or [None]
    hot_groups = [
        group for group in groups if group["_rows"] * n_tasks > total["_rows"]
    ]
    return _matches_any_group(hot_groups, by) if hot_groups else None


def _matches_any_group(groups: list[Row], by: Sequence[str]) -> Column:
    """Match groups by key hash, adding per-column filters so Parquet can skip row groups."""
    predicate = xxhash64(*by).isin([group["_hash"] for group in groups])
    for name in by:
        values = {group[name] for group in groups}
        is_listed = col(name).isNotNull() & col(name).isin(list(values - {None}))
        predicate &= (is_listed | col(name).isNull()) if None in values else is_listed
    return predicate

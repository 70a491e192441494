"""Row numbering and top-k selection that stay parallel on skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DateType

from tickerlake.operators.joins import broadcast_if_small, join_null_safe
from tickerlake.operators.skew import hot_key_predicate
from tickerlake.workspace import materialize, task_count


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    name: str = "row_no",
    rows_per_task: int | None = None,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number per group, sorted by `order` ascending with nulls first.

    A plain window sorts an entire group in one task, so it is only used for groups that fit one
    task's share of the rows. Hot groups are split into chunks that are sorted in parallel, each
    offset by the row count of the preceding chunks. Chunks are days if `order` starts with a date;
    otherwise, and within a day that is itself hot, they are sampled ranges. Null is treated as a
    regular key, and an empty `by` numbers the entire DataFrame.

    With `rows_per_task`, groups are range-partitioned on `by` into partitions of about that size
    instead of hash-partitioned. This co-locates adjacent groups, so they can be written without
    another shuffle.

    Group sizes are computed eagerly from the key columns, so materialize an expensive DataFrame
    before passing it in. To skip those scans, pass precomputed `group_sizes` with the `by` columns
    and `n_rows`. The sizes affect only the partitioning, never the row numbers.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("bigint")
    )

    def count_rows(predicate: Column) -> int:
        if group_sizes is None:
            return df.filter(predicate).count()
        return group_sizes.filter(predicate).agg(F.sum("n_rows")).first()[0] or 0

    def number_with_window(predicate: Column) -> DataFrame:
        groups = df.filter(predicate)
        if by and rows_per_task:
            cores = df.sparkSession.sparkContext.defaultParallelism
            n_tasks = max(cores, math.ceil(count_rows(predicate) / rows_per_task))
            groups = groups.repartitionByRange(n_tasks, *by)
        return groups.withColumn(name, row_number)

    is_hot = hot_key_predicate(df, by, group_sizes)
    if is_hot is None:
        return number_with_window(lit(True))
    if df.schema[order[0]].dataType == DateType() and "_day" not in by:
        return _number_by_day(df, is_hot, by, order, name, rows_per_task, group_sizes)
    non_hot_numbered = number_with_window(~is_hot)
    return non_hot_numbered.unionByName(
        _number_in_ranges(df.filter(is_hot), by, order, name)
    )


def _number_by_day(
    df: DataFrame,
    is_hot: Column,
    by: Sequence[str],
    order: Sequence[str],
    name: str,
    rows_per_task: int | None,
    group_sizes: DataFrame | None,
) -> DataFrame:
    """Number hot groups per day and add each day's offset, still shuffling `df` only once."""
    chunk_keys = [*by, "_day"]
    chunked = df.withColumn("_day", when(is_hot, col(order[0])))
    day_counts = (
        chunked.filter(is_hot).groupBy(chunk_keys).agg(count("*").alias("_rows"))
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_day"))
    day_counts = materialize(
        day_counts.withColumn("_before", running_count - col("_rows"))
    )
    if group_sizes is not None:
        day_sizes = day_counts.select(*chunk_keys, col("_rows").alias("n_rows"))
        group_sizes = day_sizes.unionByName(
            group_sizes.filter(~is_hot), allowMissingColumns=True
        )
    numbered = number_rows(chunked, chunk_keys, order, name, rows_per_task, group_sizes)
    offsets = day_counts.select(*chunk_keys, "_before")
    return (
        join_null_safe(numbered, broadcast_if_small(offsets), chunk_keys, "left")
        .withColumn(name, col(name) + coalesce("_before", lit(0)))
        .drop("_day", "_before")
    )


def _number_in_ranges(
    df: DataFrame, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    # The source partition ID acts as a salt, so even identical rows can span several ranges.
    # Range bounds are sampled, so materialize the result to keep them stable for later steps.
    partitioned = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(task_count(df.sparkSession), *by, *order, "_origin")
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_at": monotonically_increasing_id()}
        )
        .drop("_origin")
    )
    range_stats = partitioned.groupBy(*by, "_range").agg(
        F.max("_at").alias("_last"), count("*").alias("_rows")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_range"))
    offsets = range_stats.select(
        *by, "_range", (running_count - col("_last")).alias("_shift")
    )
    # Safe to broadcast: one offset per range plus one per group is fewer than two per task.
    return (
        join_null_safe(partitioned, broadcast(offsets), [*by, "_range"])
        .withColumn(name, col("_at") + col("_shift"))
        .drop("_range", "_at", "_shift")
    )


def top_k_rows(
    df: DataFrame, k: int, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows per group, or overall, with their 1-based rank in `place`.

    Each task emits only its local top `k` rows per group, so no group is shuffled in full.
    """
    if not by:
        df = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)

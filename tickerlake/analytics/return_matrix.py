"""Distributed operations on the return matrix (one row per symbol, one column per day).

The row count grows with the market, so rows stay partitioned across the cluster. The column count
is bounded by the calendar, so per-day vectors are small enough to broadcast and collect.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

_ROWS_PER_BATCH = 512
_MAX_PARTIAL_SUMS = 32


class ReturnRows:
    """Sparse matrix of `return_series` rows over the sorted `days` (default: the days present)."""

    def __init__(
        self, series: pa.Table | pa.RecordBatch, days: np.ndarray | None = None
    ):
        observed_days = pc.list_flatten(series["days"]).to_numpy()
        self.days = np.unique(observed_days) if days is None else days
        self.n_rows = series.num_rows
        self.row = np.arange(self.n_rows).repeat(
            pc.list_value_length(series["days"]).to_numpy()
        )
        self.column = np.searchsorted(self.days, observed_days)
        self.values = pc.list_flatten(series["rets"]).to_numpy()

    def dense(self, missing: float = 0.0) -> np.ndarray:
        """Convert to a dense matrix, filling days that have no return with `missing`."""
        matrix = np.full((self.n_rows, len(self.days)), missing)
        matrix[self.row, self.column] = self.values
        return matrix

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a vector that has one entry per day."""
        return np.bincount(self.row, self.values * vector[self.column], self.n_rows)

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows, given one weight per row."""
        return np.bincount(self.column, self.values * weights[self.row], len(self.days))


def sum_over_rows(
    series: DataFrame,
    term: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `term` to each batch of rows and sum the resulting arrays of the given `shape`.

    Runs as one Spark job. Each task computes a partial sum and these are merged on the executors,
    so the driver collects only a few arrays regardless of the number of tasks.
    """

    def sum_and_serialize(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"total": [sum(arrays, np.zeros(shape)).tobytes()]})

    def deserialize(total: bytes) -> np.ndarray:
        return np.frombuffer(total).reshape(shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_and_serialize(
            term(batch.slice(start, _ROWS_PER_BATCH))
            for batch in batches
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH)
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sum_and_serialize(
            deserialize(total)
            for batch in batches
            for total in batch["total"].to_pylist()
        )

    partial_sums = (
        series.mapInArrow(sum_partition, "total binary")
        .withColumn("slot", spark_partition_id() % _MAX_PARTIAL_SUMS)
        .repartition("slot")
        .mapInArrow(merge_partial_sums, "total binary")
    )
    return sum(
        (deserialize(row.total) for row in partial_sums.collect()), np.zeros(shape)
    )

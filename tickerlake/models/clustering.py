"""Deterministic k-means that is independent of row order and partitioning.

Spark ML initializes k-means by sampling each partition, so repartitioning can change the clusters.
This module initializes centroids from a grid summary of all points, which is reproducible and
accurate enough that only a few passes over the full data are needed.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    stddev_pop,
    when,
)

from tickerlake.functions.aggregates import sum_columns, has_multiple_values
from tickerlake.functions.values import clip

# Maximum grid cell count, and the grid's extent in standard deviations either side of the mean.
_GRID_CELLS = 40_000
_GRID_EXTENT = 6.0
_RESTARTS = 12
# Stop iterating when at most this fraction of points would change cluster.
_CONVERGENCE_TOLERANCE = 0.002
_MAX_ITERATIONS = 100
_DECIMALS = 9


def k_means(df: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Assign each row a `cluster_no`, numbered from 1 by ascending mean of the first feature.

    Features are standardized first. All `k` clusters are used unless there are fewer than `k`
    distinct points. `df` is scanned several times, so it should be materialized.
    """
    scaled_features = _standardize_features(df, features)
    points_df = df.select(
        *(value.alias(f"x{i}") for i, value in enumerate(scaled_features))
    )
    coordinates = [col(name) for name in points_df.columns]
    centroids = _init_centroids(points_df, k)
    if len(centroids) == 0:
        return df.withColumn("cluster_no", lit(1))

    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        centroids = _add_farthest_centroids(points_df, centroids, k)
        cluster = _nearest_centroid(coordinates, centroids)
        is_reassigned = (
            lit(True)
            if prev_centroids is None
            else cluster != _nearest_centroid(coordinates, prev_centroids)
        )
        stats_df = points_df.groupBy(cluster.alias("cluster")).agg(
            count("*"), count_if(is_reassigned), *map(avg, coordinates)
        )
        cluster_stats = np.array(sorted(stats_df.collect()))
        if (
            cluster_stats[:, 2].sum()
            <= _CONVERGENCE_TOLERANCE * cluster_stats[:, 1].sum()
        ):
            break
        # Never accept an assignment with an empty cluster as the final result.
        prev_centroids = centroids if len(cluster_stats) == len(centroids) else None
        centroids = cluster_stats[:, 3:].round(_DECIMALS)
    else:
        raise ArithmeticError("The clusters did not settle")

    labels = (np.argsort(np.lexsort(centroids.T[::-1])) + 1).tolist()
    return df.withColumn(
        "cluster_no",
        get(lit(labels), _nearest_centroid(scaled_features, prev_centroids)),
    )


def _standardize_features(df: DataFrame, features: Sequence[str]) -> list[Column]:
    feature_stats = df.agg(
        *(
            array(avg(name), when(has_multiple_values(name), stddev_pop(name)))
            for name in features
        )
    ).first()
    return [
        (
            (col(name) - _round_aggregate(mean)) / _round_aggregate(stddev)
            if stddev
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(features, feature_stats)
    ]


def _round_aggregate(value: float) -> float:
    """Round to 10 significant digits, since trailing digits depend on parallel summation order."""
    return float(f"{value:.10g}")


def _squared_distances(point: Sequence[Column], centroids: np.ndarray) -> Column:
    def square(delta: Column) -> Column:
        return delta * delta

    return array(
        *(
            sum_columns(square(x - c) for x, c in zip(point, centroid))
            for centroid in centroids.tolist()
        )
    )


def _nearest_centroid(point: Sequence[Column], centroids: np.ndarray) -> Column:
    distances = _squared_distances(point, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _add_farthest_centroids(
    points_df: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Add the farthest points as centroids until there are `k` or every point is a centroid."""
    while len(centroids) < k:
        min_distance = array_min(
            _squared_distances([col(name) for name in points_df.columns], centroids)
        )
        candidates_df = points_df.filter(min_distance > 100.0**-_DECIMALS)
        farthest = candidates_df.orderBy(
            min_distance.desc(), *points_df.columns
        ).first()
        if farthest is None:
            break
        centroids = np.vstack([centroids, farthest])
    return centroids


def _init_centroids(points_df: DataFrame, k: int) -> np.ndarray:
    """Cluster the count-weighted grid cell means and return the centroids of the best restart."""
    cell_width = 2 * _GRID_EXTENT / (_GRID_CELLS ** (1 / len(points_df.columns)) - 2)
    cell_keys = [
        floor(clip(col(name), _GRID_EXTENT) / cell_width) for name in points_df.columns
    ]
    cell_rows = (
        points_df.groupBy(cell_keys)
        .agg(count("*"), *map(avg, points_df.columns))
        .collect()
    )
    if not cell_rows:
        return np.empty((0, len(cell_keys)))
    cell_stats = np.array(sorted(cell_rows))[:, len(cell_keys) :].round(_DECIMALS)
    counts = cell_stats[:, 0]
    means = cell_stats[:, 1:]
    k = min(k, len(np.unique(means, axis=0)))
    rng = np.random.default_rng(0)
    runs = (_cluster_cells(means, counts, k, rng) for _ in range(_RESTARTS))
    return min(runs, key=lambda run: run[0])[1].round(_DECIMALS)


def _cluster_cells(
    means: np.ndarray, counts: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ and Lloyd's algorithm on the grid cells, returning the cost and centroids."""

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (cell_coords[:, None] - centroid_coords) ** 2
            for cell_coords, centroid_coords in zip(means.T, centroids.T)
        )

    centroids, sampling_weights = means[:0], counts
    for _ in range(k):
        centroids = np.vstack(
            [
                centroids,
                means[
                    rng.choice(len(means), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = counts * compute_squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        weights = (
            compute_squared_distances(centroids).argmin(axis=1)
            == np.arange(len(centroids))[:, None]
        ) * counts
        weights = weights[weights.any(axis=1)]
        prev_centroids, centroids = centroids, weights @ means / weights.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(prev_centroids, centroids):
            break
    return counts @ compute_squared_distances(centroids).min(axis=1), centroids

"""Exact pairwise correlations of stock returns over their common dates.

The common dates differ for each pair of series, so pairs cannot be pruned with an index or bound.
Every pair is therefore evaluated, but without being materialized as a row. Symbols are
hash-partitioned into blocks of bounded size, each shuffled and written once. Each pair of blocks
forms a tile, whose task reads both blocks, scores them with a few matrix multiplications and
emits only a few rows per symbol.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    md5,
    pmod,
    sequence,
    xxhash64,
)

from tickerlake.analytics.return_matrix import ReturnRows
from tickerlake.operators.bars import return_series
from tickerlake.operators.file_tasks import spread
from tickerlake.operators.graphs import connected_components
from tickerlake.operators.joins import broadcast_if_small, join_lookup, with_industry
from tickerlake.operators.numbering import top_k_rows
from tickerlake.storage import open_native, list_parquet_parts
from tickerlake.workspace import materialize, scratch_folder, task_count

MIN_COMMON_DAYS = 60
BLOCK_SYMBOLS = 1024

_MIN_BLOCK_SYMBOLS = 64
_STRIP_SYMBOLS = 128
# Below this fraction of the sum of squares, one-pass variance suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4

# Takes a tile's row symbols, column symbols, correlation matrix and common-day counts.
TileScorer = Callable[[pa.Array, pa.Array, np.ndarray, np.ndarray], pa.Table]


def correlated_peers(
    returns: DataFrame,
    companies: DataFrame,
    k: int = 3,
    min_days: int = MIN_COMMON_DAYS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return the top `k` industry peers of each stock, ranked by return correlation."""
    series = with_industry(return_series(returns, min_days), companies)
    candidates = _score_tiles(
        materialize(
            series.withColumnRenamed("industry", "pool").dropna(subset=["pool"])
        ),
        partial(_select_top_peers, k),
        "symbol string, peer string, n_days int, correlation double, standing double",
        min_days,
        block_symbols,
    )
    top_peers = top_k_rows(candidates, k, [desc("standing"), "peer"], ["symbol"])
    return with_industry(top_peers, companies).select(
        "symbol", "place", "peer", "industry", "n_days", "correlation"
    )


def correlation_groups(
    returns: DataFrame,
    threshold: float = 0.7,
    min_days: int = MIN_COMMON_DAYS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Group stocks into connected components, with an edge per correlation above `threshold`.

    Each group is identified by its smallest symbol, and `n_links` is a stock's degree. Tiles emit
    a spanning forest instead of every edge, so their output stays linear even for dense groups.
    """
    series = materialize(
        return_series(returns, min_days).withColumn("pool", lit("market"))
    )
    edges = materialize(
        _score_tiles(
            series,
            partial(_build_spanning_forest, threshold),
            "node string, other string, n_links bigint",
            min_days,
            block_symbols,
        )
    )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members = materialize(
        series.select(col("symbol").alias("node"))
        .join(degrees, "node", "left")
        .join(connected_components(edges), "node", "left")
        .select(
            col("node").alias("symbol"),
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("root", "node").alias("group_symbol"),
        )
    )
    group_sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    return join_lookup(members, group_sizes, "group_symbol").select(
        *members.columns, "group_size"
    )


def _score_tiles(
    series: DataFrame,
    scorer: TileScorer,
    schema: str,
    min_days: int,
    block_symbols: int,
) -> DataFrame:
    """Apply `scorer` to tiles that cover each symbol pair within a `pool` exactly once."""
    n_tasks = task_count(series.sparkSession)
    n_symbols = count("*")
    blocks_for_parallelism = least(
        ceil(n_symbols / _MIN_BLOCK_SYMBOLS), lit(math.ceil(math.sqrt(2 * n_tasks)))
    )
    n_blocks = greatest(ceil(n_symbols / block_symbols), blocks_for_parallelism)
    pools = series.groupBy("pool").agg(n_blocks.alias("n_blocks"))
    block = _block_name(pmod(xxhash64("symbol"), "n_blocks")).alias("block")
    blocks = series.join(broadcast_if_small(pools), "pool").select(
        "symbol", "days", "rets", block
    )
    blocks_dir = f"{scratch_folder(series.sparkSession)}/blocks"
    blocks.repartition("block").write.partitionBy("block").parquet(blocks_dir)

    last_block = col("n_blocks") - 1
    tiles = (
        pools.withColumn("low", explode(sequence(lit(0), last_block)))
        .withColumn("high", explode(sequence("low", last_block)))
        .select(*(_block_name(col(side)).alias(side) for side in ("low", "high")))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _score_tile(blocks_dir, tile, scorer, min_days)

    return spread(tiles, "low", "high").mapInArrow(score_partition, schema)


def _block_name(block_idx: Column) -> Column:
    return concat_ws("-", md5("pool"), block_idx)


def _score_tile(
    blocks_dir: str, tile: dict, scorer: TileScorer, min_days: int
) -> list[pa.RecordBatch]:
    low = _read_block(blocks_dir, tile["low"])
    high = low if tile["high"] == tile["low"] else _read_block(blocks_dir, tile["high"])
    if low is None or high is None:
        return []
    symbols = (block["symbol"].combine_chunks() for block in (low, high))
    return scorer(
        *symbols, *_compute_tile_correlations(low, high, min_days)
    ).to_batches()


def _read_block(blocks_dir: str, block: str) -> pa.Table | None:
    """Read a block's partition sorted by symbol, or return None if it is empty."""
    batches = []
    for path, _ in list_parquet_parts(f"{blocks_dir}/block={block}"):
        with open_native(path) as stream:
            batches += pq.ParquetFile(stream).iter_batches(
                _STRIP_SYMBOLS, use_threads=False
            )
    return pa.Table.from_batches(batches).sort_by("symbol") if batches else None


def _compute_tile_correlations(
    low: pa.Table, high: pa.Table, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return correlations and common-day counts for `low` (rows) by `high` (columns) symbols.

    Each pair appears once, including in diagonal tiles. All other correlation entries are -inf.
    """
    correlation = np.full((low.num_rows, high.num_rows), -np.inf)
    n_days = np.zeros(correlation.shape, np.int32)
    high_strips = list(_iter_strips(high))
    for rows, left_days, left in _iter_strips(low):
        for columns, right_days, right in high_strips:
            common_days, left_idx, right_idx = np.intersect1d(
                left_days, right_days, assume_unique=True, return_indices=True
            )
            if len(common_days) >= min_days:
                pairs = np.ix_(rows, columns)
                correlation[pairs], n_days[pairs] = _correlate(
                    left.take(left_idx, axis=1), right.take(right_idx, axis=1), min_days
                )
    if low is high:
        correlation[np.tri(low.num_rows, dtype=bool)] = -np.inf
    return correlation, n_days


def _iter_strips(
    block: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, union of days, returns) for strips of series with similar start dates.

    Most histories are short, so most strips and matrix products span only a small date range.
    """
    start_date_order = np.argsort(pc.list_element(block["days"], 0).to_numpy())
    for offset in range(0, block.num_rows, _STRIP_SYMBOLS):
        rows = start_date_order[offset : offset + _STRIP_SYMBOLS]
        strip = ReturnRows(block.take(rows))
        yield rows, strip.days, strip.dense(missing=np.nan)


def _correlate(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Pearson correlation of each left row with each right row over common days."""
    has_x = 1.0 - np.isnan(left)
    has_y = (1.0 - np.isnan(right)).T
    x = np.where(has_x, left, 0.0)
    y = np.where(has_y, right.T, 0.0)
    n = has_x @ has_y
    sum_x, sum_y = x @ has_y, has_x @ y
    sum_sq_x = (x * x) @ has_y
    sum_sq_y = has_x @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x * sum_x / n
        sq_dev_y = sum_sq_y - sum_y * sum_y / n
        correlation = (x @ y - sum_x * sum_y / n) / np.sqrt(sq_dev_x * sq_dev_y)
    is_valid = (n >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    is_unstable = (sq_dev_x < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    for i, j in np.argwhere(is_valid & is_unstable):
        common_mask = ~np.isnan(left[i] + right[j])
        a, b = left[i, common_mask], right[j, common_mask]
        is_valid[i, j] = np.ptp(a) > 0 and np.ptp(b) > 0
        if is_valid[i, j]:
            correlation[i, j] = np.corrcoef(a - a[0], b - b[0])[0, 1]
    return np.where(is_valid, correlation.clip(-1, 1), -np.inf), n


def _select_top_peers(
    k: int, low: pa.Array, high: pa.Array, correlation: np.ndarray, n_days: np.ndarray
) -> pa.Table:
    low_peers = _select_top_k_per_row(k, low, high, correlation, n_days)
    return pa.concat_tables(
        [low_peers, _select_top_k_per_row(k, high, low, correlation.T, n_days.T)]
    )


def _select_top_k_per_row(
    k: int,
    symbols: pa.Array,
    peers: pa.Array,
    correlation: np.ndarray,
    n_days: np.ndarray,
) -> pa.Table:
    sort_key = correlation.round(9)
    peer_idx = np.argsort(-sort_key, axis=1, kind="stable")[:, :k]
    symbol_idx = np.indices(peer_idx.shape)[0]
    is_valid = np.isfinite(correlation[symbol_idx, peer_idx])
    symbol_idx = symbol_idx[is_valid]
    peer_idx = peer_idx[is_valid]
    return pa.table(
        {
            "symbol": symbols.take(symbol_idx),
            "peer": peers.take(peer_idx),
            "n_days": n_days[symbol_idx, peer_idx],
            "correlation": correlation[symbol_idx, peer_idx],
            "standing": sort_key[symbol_idx, peer_idx],
        }
    )


def _build_spanning_forest(
    threshold: float,
    low: pa.Array,
    high: pa.Array,
    correlation: np.ndarray,
    _n_days: np.ndarray,
) -> pa.Table:
    symbols = pa.concat_arrays([low, high])
    has_edge = correlation > threshold
    adjacency = np.zeros((len(symbols), len(symbols)), bool)
    adjacency[: len(low), len(low) :], adjacency[len(low) :, : len(low)] = (
        has_edge,
        has_edge.T,
    )
    degrees = adjacency.sum(axis=1, dtype=np.int64)
    sorted_nodes = pc.sort_indices(symbols).to_numpy()
    connected_nodes = sorted_nodes[degrees[sorted_nodes] > 0]
    root = np.full(len(symbols), -1)
    for start in connected_nodes:
        frontier = [start] if root[start] < 0 else []
        while len(frontier):
            root[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (root < 0))
    return pa.table(
        {
            "node": symbols.take(connected_nodes),
            "other": symbols.take(root[connected_nodes]),
            "n_links": degrees[connected_nodes],
        }
    )

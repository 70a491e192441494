"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from tickerlake.llm.arrays import bounds_of, concat_ranges
from tickerlake.llm.bit_slices import label_connected_components
from tickerlake.llm.corpus import (
    KEY,
    join_results,
    doc_id,
    keyed,
    make_document_udf,
    store,
    with_key,
)
from tickerlake.llm.texts import TextBuffer, WordIndex, xxhash64
from tickerlake.operators.graphs import connected_components
from tickerlake.operators.joins import join_lookup

_ENTRIES_PER_BATCH = 2048


def assign_near_duplicate_clusters(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`, the smallest ID in its cluster.

    Words are split on ASCII whitespace, and A-Z is lowercased. A fingerprint bit is set if it is
    set in the XXH64 hash of more than half of the shingles, including duplicates. Fingerprints
    within Hamming distance `radius` share an edge, and clusters are the connected components. The
    search is exact. Buckets with more than `tile_size` fingerprints are split across tasks.

    Text shorter than a shingle counts as one shingle. Null or blank text has fingerprint 0 and is
    clustered like any other. `component_id` is null only if every ID in the cluster is null.
    """
    clusters = _cluster_documents(docs, shingle_words, radius, tile_size)
    component_id = col("first.id").alias("component_id")
    return join_results(docs, clusters.select(*KEY, "fingerprint", component_id))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Return the first document in each cluster exactly once, even if its row is duplicated.

    See `assign_near_duplicate_clusters` for how clusters are defined.
    """
    clusters = _cluster_documents(docs, shingle_words, radius, tile_size)
    docs, key_cols = with_key(docs)
    representatives = clusters.filter(
        struct(*KEY) == struct(*(f"first.{name}" for name in KEY))
    )
    representatives = representatives.select(KEY).toDF(*key_cols)
    return (
        docs.dropDuplicates(key_cols)
        .join(representatives, key_cols, "semi")
        .drop(*key_cols)
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return the `fingerprint` and the cluster representative's key and ID (`first`) per `KEY`."""
    if shingle_words < 1 or not 0 <= radius < 63:
        raise ValueError("shingle_words must be positive, and radius between 0 and 62")
    fingerprint_udf = make_document_udf(
        partial(_compute_fingerprints, shingle_words), "fingerprint bigint"
    )
    fingerprints = keyed(docs, id=doc_id()).select(
        *KEY, "id", fingerprint_udf("text")["fingerprint"]
    )
    fingerprints = store(fingerprints.toDF(*KEY, "id", "fingerprint").distinct())
    # Collapse all documents with the same fingerprint into a single graph node.
    nodes = store(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*KEY, "id")).alias("first")
        )
    )
    roots = connected_components(
        find_spanning_edges(nodes.select("fingerprint"), radius, tile_size)
    )
    nodes = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = store(nodes.withColumn("root", coalesce("root", "fingerprint")))
    representatives = store(nodes.groupBy("root").agg(F.min("first").alias("first")))
    nodes = store(
        join_lookup(nodes.drop("first"), representatives, "root").drop("root")
    )
    return join_lookup(fingerprints.drop("id"), nodes, "fingerprint")


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return edges (`node`, `other`) that span each cluster of distinct fingerprints.

    When split into `radius` + 2 blocks, two fingerprints within `radius` match on at least two, so
    each pair of blocks is the bucket key of one hash table (Manku et al., 2007). Oversized buckets
    are hash-partitioned into slices, and each pair of slices forms a tile. Tasks compare
    fingerprints within tiles and return only a spanning forest.
    """
    masks = _table_masks(radius)
    buckets = (
        F.xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    entries = fingerprints.withColumn("bucket", explode(array(*buckets)))
    slice_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / tile_size).alias("slices")
    )
    entries = entries.join(
        store(slice_counts.filter("slices > 1")), "bucket", "left"
    ).fillna({"slices": 1})
    entries = entries.withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
    slice_id = pmod(F.xxhash64("fingerprint"), col("slices"))
    tile_id = F.xxhash64(
        "bucket", least(slice_id, "other"), greatest(slice_id, "other")
    )
    n_batches = fingerprints.count() * len(masks) // _ENTRIES_PER_BATCH + 1
    tiles = entries.select("fingerprint", tile_id.alias("tile"))
    tiles = tiles.withColumn("lot", pmod("tile", lit(n_batches)))

    def find_batch_edges(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("tile")
        nodes = batch["fingerprint"].to_numpy()
        tile_ids = batch["tile"].to_numpy()
        tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
        roots = nodes[
            label_connected_components(nodes.view(np.uint64), tile_ends, radius)
        ]
        return pa.table({"node": nodes, "other": roots}).filter(nodes != roots)

    return tiles.groupBy("lot").applyInArrow(
        find_batch_edges, "node bigint, other bigint"
    )


def _table_masks(radius: int) -> list[int]:
    """Return the bitmask for each pair of blocks as a signed 64-bit integer."""
    n_blocks = radius + 2
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return [
        ((left | right) + 2**63) % 2**64 - 2**63
        for left, right in combinations(block_masks, 2)
    ]


def _compute_fingerprints(shingle_words: int, text: pa.Array):
    words = WordIndex(TextBuffer(text, lower=True))
    word_buffer = TextBuffer(words.values(), after=b" ")
    has_words = words.counts > 0
    sizes = np.minimum(words.counts, shingle_words)[has_words]
    n_shingles = words.counts[has_words] - sizes + 1
    first_words = concat_ranges(words.bounds[:-1][has_words], n_shingles)
    starts = word_buffer.starts[first_words]
    stops = word_buffer.stops[first_words + np.repeat(sizes, n_shingles) - 1]
    shingle_slices = map(slice, memoryview(starts), memoryview(stops))
    hashes = xxhash64(map(word_buffer.raw.__getitem__, shingle_slices))

    fingerprints = np.zeros(len(text), np.uint64)
    shingle_offsets = bounds_of(n_shingles)[:-1]
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, shingle_offsets)
        fingerprints[has_words] |= (2 * bit_counts > n_shingles).astype(
            np.uint64
        ) << bit
    return [fingerprints.view(np.int64)]

"""Score texts with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, and each of the 255 possible decisions has its
own context tree over the preceding bytes. Every node holds a Krichevsky-Trofimov (KT) estimate,
which is weighted against its children by how well each would have encoded the training text.

An *n-gram* is a context followed by a byte, packed into one big-endian integer. A *node* is a
context in the same encoding, followed by a byte that identifies the decision: a leading 1 bit, then
the bits already decided.
"""

import math
from functools import partial, reduce
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from tickerlake.llm.arrays import get_parent_indices, concat_ranges
from tickerlake.llm.corpus import (
    KEY,
    join_results,
    flat_map_arrow,
    keyed,
    store,
    text_bytes,
)
from tickerlake.llm.feature_sums import FeatureExtractor, sum_weights
from tickerlake.llm.texts import TextBuffer

# Never occurs in UTF-8, so it serves as both the initial context padding and end-of-text marker.
_BOUNDARY_BYTE = b"\xff"
_MAX_DEPTH = 6
_GRAMS_PER_STEP = 1 << 21


def add_code_lengths(
    docs: DataFrame, is_training: Column, depth: int = 4, lower: bool = False
) -> DataFrame:
    """Train on the documents where `is_training` is true, then score all documents.

    Adds `n_bytes` (including the end-of-text marker), `log10_probability` and `bits_per_byte`.
    Contexts are up to `depth` bytes long, and `lower` lowercases A-Z first. The model counts every
    training byte and is not updated during scoring. It is stored as a distributed table; no node
    has more than 256 children, so its joins have no hot keys.

    A null or empty text consists of just the end-of-text marker. A null `is_training` is treated as
    false, duplicate rows are each counted, and without training data every byte costs eight bits.
    """
    return join_results(
        docs, compute_code_lengths_by_key(docs, is_training, depth, lower)
    )


def compute_code_lengths_by_key(
    docs: DataFrame, is_training: Column, depth: int = 4, lower: bool = False
) -> DataFrame:
    """Return the three columns added by `add_code_lengths`, with one row per `KEY`."""
    if not 0 <= depth <= _MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {_MAX_DEPTH}")
    extractor = partial(_extract_ngrams, depth, lower)
    is_training = coalesce(is_training, lit(False))
    train_counts = _count(docs.filter(is_training), extractor).withColumn(
        "learnt", col("frequency")
    )
    held_out_counts = _count(docs.filter(~is_training), extractor).withColumn(
        "learnt", lit(0)
    )
    counts = train_counts.unionByName(held_out_counts).groupBy("feature")
    counts = store(
        counts.agg(*(F.sum(name).alias(name) for name in ("frequency", "learnt")))
    )

    return sum_weights(
        keyed(docs), extractor, store(_compute_ngram_log_probs(counts, depth))
    ).select(
        *KEY,
        col("n_features").alias("n_bytes"),
        (col("log_p") / math.log(10)).alias("log10_probability"),
        (-col("log_p") / math.log(2) / col("n_features")).alias("bits_per_byte"),
    )


def _extract_ngrams(depth: int, lower: bool, text: pa.Array):
    texts = TextBuffer(text, lower, before=_BOUNDARY_BYTE * depth, after=_BOUNDARY_BYTE)
    byte_windows = texts.eights()
    for batch_start in range(0, len(byte_windows), _GRAMS_PER_STEP):
        starts = np.maximum(texts.bounds[:-1], batch_start)
        ends = np.minimum(texts.bounds[1:] - depth, batch_start + _GRAMS_PER_STEP)
        sizes = np.maximum(ends - starts, 0)
        yield get_parent_indices(sizes), (
            byte_windows[concat_ranges(starts, sizes)] >> 8 * (7 - depth)
        ).view(np.int64)


def _count(docs: DataFrame, extractor: FeatureExtractor) -> DataFrame:
    def count_chunk(text: pa.Array):
        for _, ngrams in extractor(text):
            yield None, np.unique(ngrams, return_counts=True)

    texts = docs.select(text_bytes().alias("text"))
    return flat_map_arrow(
        texts, count_chunk, "feature bigint, frequency bigint", keep=[]
    )


def _compute_ngram_log_probs(counts: DataFrame, depth: int) -> DataFrame:
    """Compute each n-gram's `log_p`, the natural log-probability of its byte given its context.

    N-grams unseen in training are included with a count of 0, which gives their nodes the correct
    estimate of 0.5 without affecting their ancestors.
    """
    decisions = counts.withColumn("bit", explode(sequence(lit(0), lit(7)))).withColumns(
        {
            "node": expr("feature & -256 | shiftright(feature & 255 | 256, bit + 1)"),
            "outcome": expr("shiftright(feature, bit) & 1"),
        }
    )
    leaves = decisions.groupBy("node").agg(
        F.sum(col("learnt") * (1 - col("outcome"))).alias("zeros"),
        F.sum(col("learnt") * col("outcome")).alias("ones"),
    )
    predictions = _compute_leaf_mixtures(_compute_node_log_probs(leaves, depth))
    probability = when(col("outcome") == 1, col("p_ones")).otherwise(col("p_zeros"))
    by_ngram = decisions.join(predictions, "node").groupBy("feature", "frequency")
    return by_ngram.agg(F.sum(log(probability)).alias("log_p"))


def _ancestor(depth: int) -> Column:
    """Return the node with the same decision and only the last `depth` bytes of context."""
    return col("node").bitwiseAND((1 << 8 * (depth + 1)) - 1)


def _compute_node_log_probs(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """Return the nodes at each depth, roots first, with their training log-likelihoods.

    `own` is the log-likelihood under the node's KT estimate, and `below` is the log-likelihood
    under its children's mixtures.
    """
    kt_log_prob = _log_kt(col("zeros"), col("ones"))
    levels = [
        store(leaves.withColumn("own", kt_log_prob).withColumn("below", col("own")))
    ]
    abs_diff = F.abs(col("own") - col("below"))
    weighted_log_prob = greatest("own", "below") + log1p(exp(-abs_diff)) - math.log(2)
    for level in reversed(range(depth)):
        by_parent = levels[0].groupBy(_ancestor(level).alias("node"))
        counts = (F.sum(name).alias(name) for name in ("zeros", "ones"))
        parents = by_parent.agg(*counts, F.sum(weighted_log_prob).alias("below"))
        levels.insert(0, store(parents.withColumn("own", kt_log_prob)))
    return levels


def _compute_leaf_mixtures(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's `p_zeros` and `p_ones` as a posterior-weighted mixture along its path.

    `unspent` is the mixture weight not yet assigned to an ancestor. An internal node receives a
    fraction of it, and a leaf receives the remainder.
    """
    mixtures = None
    for depth, nodes in enumerate(levels):
        if mixtures is None:
            initial_values = {
                "p_zeros": lit(0.0),
                "p_ones": lit(0.0),
                "unspent": lit(1.0),
            }
            nodes = nodes.withColumns(initial_values)
        else:
            parents = mixtures.withColumnRenamed("node", "parent")
            nodes = nodes.withColumn("parent", _ancestor(depth - 1)).join(
                parents, "parent"
            )
        is_leaf = depth == len(levels) - 1
        posterior = lit(1.0) if is_leaf else 1 / (1 + exp(col("below") - col("own")))
        weight_per_count = col("unspent") * posterior / (col("zeros") + col("ones") + 1)
        mixtures = nodes.select(
            "node",
            (col("p_zeros") + weight_per_count * (col("zeros") + 0.5)).alias("p_zeros"),
            (col("p_ones") + weight_per_count * (col("ones") + 0.5)).alias("p_ones"),
            (col("unspent") * (1 - posterior)).alias("unspent"),
        )
    return mixtures.drop("unspent")


def _log_kt(zeros: Column, ones: Column) -> Column:
    """Return the KT estimator's log-probability of any sequence with these counts."""
    numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at x + 8 for 11-digit accuracy."""
    z = x + 8
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    rising_factorial = reduce(mul, (x + i for i in range(8)))
    return (
        (z - 0.5) * log(z)
        - z
        + 0.5 * math.log(2 * math.pi)
        + series
        - log(rising_factorial)
    )

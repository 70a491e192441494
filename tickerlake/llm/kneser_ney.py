"""An interpolated modified Kneser-Ney word model (Chen and Goodman, 1998), stored as tables.

Words are split on ASCII whitespace and keep their case and punctuation. In the tables, `w0` is the
64-bit hash of the predicted word, `w1` is the hash of the previous word, and so on.

A text's log-probability is a sum over its n-grams: a constant per token, plus a term for each known
n-gram that combines its gain over the lower-order prediction with its backoff weight as the next
word's context (Heafield et al., 2012). Scoring therefore takes one join and one sum.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    arrays_zip,
    col,
    concat,
    count,
    exp,
    floor,
    inline,
    lit,
    log,
    shiftleft,
    shiftrightunsigned,
    split,
    transform,
    when,
)

from tickerlake.llm.arrays import get_parent_indices, concat_ranges
from tickerlake.llm.corpus import (
    KEY,
    join_results,
    keyed,
    passing_tables,
    store,
    text_bytes,
)
from tickerlake.llm.feature_sums import sum_weights
from tickerlake.llm.texts import TextBuffer, WordIndex, xxhash64

# Whitespace is never a word, so it is safe to use for the start and end tokens.
_START, _END = " ", "\n"
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_MAX_ORDER = 7
_ROTATION = 9


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. `weights` holds each n-gram's hash (`feature`), `frequency` and `log_p`."""

    order: int
    weights: DataFrame
    log_p_per_token: float


def train_kneser_ney(docs: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train a model on the `text` column, treating null as empty.

    With no documents, every token has probability 1. Out-of-vocabulary words share one extra
    vocabulary entry, and nothing is pruned. Every join is between two materialized tables, so Spark
    can split partitions skewed by frequent words.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 1 and {_MAX_ORDER}")
    with passing_tables(docs.sparkSession) as materialize:
        unigrams, *higher_orders = map(
            _with_discounts, _count_ngrams(docs, order, materialize)
        )
        totals = unigrams.agg(count("*"), F.sum("count"), F.sum("discount"))
        vocab_size, total_count, total_discount = totals.first()
        unknown_p = (
            total_discount / total_count / (vocab_size + 1) if vocab_size else 1.0
        )
        discounted = _with_discounted_probability(unigrams, 1, lit(total_count or 1))
        interpolated = _interpolate(discounted, lit(unknown_p))
        terms = [interpolated]
        for size, level in enumerate(higher_orders, start=2):
            level = level.withColumns(
                {"context": _hash(1, size), "suffix": _hash(0, size - 1)}
            )
            contexts = materialize(_aggregate_contexts(level))
            level = level.join(contexts.drop("frequency"), "context")
            discounted = materialize(
                _with_discounted_probability(
                    level, size, col("total"), "suffix", "backoff"
                )
            )
            lower_order = interpolated.select(
                col("feature").alias("suffix"), col("p").alias("shorter_p")
            )
            backoff_p = col("backoff") * col("shorter_p")
            interpolated = materialize(
                _interpolate(discounted.join(lower_order, "suffix"), backoff_p)
            )
            backoff_columns = {"feature": col("context"), "log_p": log("backoff")}
            terms += [contexts.withColumns(backoff_columns), interpolated]
        return KneserNeyModel(
            order, store(_sum_ngram_terms(terms)), math.log(unknown_p)
        )


def add_perplexities(
    docs: DataFrame, model: KneserNeyModel, passes: int = 1
) -> DataFrame:
    """Add each document's `n_tokens` (words plus the end token) and per-token `perplexity`.

    A null or empty text consists of just the end token. `passes` is forwarded to `sum_weights`.
    """
    return join_results(docs, compute_perplexities_by_key(docs, model, passes))


def compute_perplexities_by_key(
    docs: DataFrame, model: KneserNeyModel, passes: int = 1
) -> DataFrame:
    """Return the two columns added by `add_perplexities`, with one row per `KEY`."""
    sums = sum_weights(
        keyed(docs), partial(_extract_ngrams, model.order), model.weights, passes
    )
    n_tokens = floor(col("n_features") / model.order)
    perplexity = exp(-col("log_p") / n_tokens - model.log_p_per_token)
    return sums.select(*KEY, n_tokens.alias("n_tokens"), perplexity.alias("perplexity"))


def _count_ngrams(
    docs: DataFrame, order: int, materialize: Callable
) -> list[DataFrame]:
    """Count the n-grams of each order.

    Below the highest order, `count` is the continuation count (distinct preceding words).
    """
    word_columns = [f"w{lag}" for lag in range(order)]
    words = array_remove(split(text_bytes().cast("string"), r"[ \t-\r]+"), "")
    tokens = concat(array_repeat(lit(_START), order - 1), words, array(lit(_END)))
    hashed = docs.select(
        transform(tokens, lambda token: F.xxhash64(token)).alias("tokens")
    )
    n_ngrams = F.size("tokens") - (order - 1)
    shifted = (F.slice("tokens", order - lag, n_ngrams) for lag in range(order))
    ngrams = hashed.select(inline(arrays_zip(*shifted))).toDF(*word_columns)
    levels = [
        materialize(
            ngrams.groupBy(word_columns).count().withColumn("frequency", col("count"))
        )
    ]
    for size in range(order - 1, 0, -1):
        totals = count("*").alias("count"), F.sum("frequency").alias("frequency")
        levels.insert(
            0, materialize(levels[0].groupBy(word_columns[:size]).agg(*totals))
        )
    return levels


def _with_discounts(level: DataFrame) -> DataFrame:
    """Add a `discount` column, estimated from the number of n-grams with counts of 1 to 4."""
    count_of_counts = dict(
        level.filter("count <= 4")
        .groupBy(col("count").alias("times"))
        .count()
        .collect()
    )
    discounts = _FALLBACK_DISCOUNTS
    if len(count_of_counts) == 4:
        scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimated = [
            n - (n + 1) * scale * count_of_counts[n + 1] / count_of_counts[n]
            for n in (1, 2, 3)
        ]
        discounts = estimated if min(estimated) > 0 else discounts
    d1, d2, d3_plus = discounts
    discount = (
        when(col("count") == 1, d1).when(col("count") == 2, d2).otherwise(d3_plus)
    )
    return level.withColumn("discount", discount)


def _aggregate_contexts(level: DataFrame) -> DataFrame:
    """Compute each context's `total` count and `backoff` weight (the mass freed by discounting)."""
    return level.groupBy("context").agg(
        F.sum("count").alias("total"),
        (F.sum("discount") / F.sum("count")).alias("backoff"),
        F.sum("frequency").alias("frequency"),
    )


def _with_discounted_probability(
    level: DataFrame, size: int, total: Column, *extra_columns: str
) -> DataFrame:
    discounted_p = ((col("count") - col("discount")) / total).alias("share")
    return level.select(
        _hash(0, size).alias("feature"), "frequency", discounted_p, *extra_columns
    )


def _interpolate(discounted: DataFrame, backoff_p: Column) -> DataFrame:
    """Compute each n-gram's probability `p`, and `log_p`, the log-ratio of `p` to `backoff_p`."""
    p = col("share") + backoff_p
    return discounted.select(
        "feature", "frequency", p.alias("p"), log(p / backoff_p).alias("log_p")
    )


def _sum_ngram_terms(terms: list[DataFrame]) -> DataFrame:
    """Sum the `log_p` terms into one row per n-gram.

    The highest-order n-grams (the last table) are never contexts, so they need no aggregation.
    """
    *lower_orders, highest_order = (
        term.select("feature", "frequency", "log_p") for term in terms
    )
    by_ngram = reduce(DataFrame.union, lower_orders, highest_order.limit(0)).groupBy(
        "feature"
    )
    return highest_order.union(by_ngram.agg(F.max("frequency"), F.sum("log_p")))


def _hash(start: int, stop: int) -> Column:
    """XOR a range of word hashes, each rotated by its lag. Must match `_extract_ngrams`."""
    result = col(f"w{start}")
    for lag in range(1, stop - start):
        word = col(f"w{start + lag}")
        shift = lag * _ROTATION
        rotated = shiftleft(word, shift).bitwiseOR(shiftrightunsigned(word, 64 - shift))
        result = result.bitwiseXOR(rotated)
    return result


def _extract_ngrams(order: int, text: pa.Array):
    """For each order, yield hashes of each text's start context and the n-gram ending at each token."""
    words = WordIndex(TextBuffer(text))
    start_hash, end_hash = xxhash64([_START.encode(), _END.encode()])
    hashes = tokens = np.insert(words.hashes(), words.bounds[1:], end_hash)
    row_indices = get_parent_indices(words.counts + 1)
    offsets = concat_ranges(0, words.counts + 1)
    start_context = start_hash
    yield row_indices, hashes.view(np.int64)
    for lag in range(1, order):
        yield np.arange(len(text)), np.full(len(text), start_context).view(np.int64)
        hashes = hashes ^ _rotate_left(
            np.where(offsets < lag, start_hash, np.roll(tokens, lag)), lag
        )
        start_context ^= _rotate_left(start_hash, lag)
        yield row_indices, hashes.view(np.int64)


def _rotate_left(hashes: np.ndarray, lag: int) -> np.ndarray:
    return hashes << lag * _ROTATION | hashes >> 64 - lag * _ROTATION

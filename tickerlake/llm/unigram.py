"""A unigram model with add-one (Laplace) smoothing, used as a language model baseline."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from tickerlake.llm.arrays import get_parent_indices
from tickerlake.llm.corpus import KEY, flat_map_arrow, keyed, store, text_bytes
from tickerlake.llm.feature_sums import sum_weights
from tickerlake.llm.texts import TextBuffer, WordIndex, xxhash64


def unigram_scores_by_key(docs: DataFrame, is_training: Column) -> DataFrame:
    """Fit a unigram model on the documents matching `is_training`, then score all documents.

    Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Tokens
    are identified by their 64-bit hashes. With N training tokens and vocabulary size V, a token
    seen c times has probability (c + 1) / (N + V + 1). Returns `n_tokens`, `n_known` (c > 0),
    `train_tokens` (N) and `base_score` (the sum of log10 token probabilities) for each `KEY`.

    Null or empty text yields only the end token, a null `is_training` is treated as false, and
    duplicate rows are each counted.
    """
    train_df = docs.filter(is_training).select(text_bytes().alias("text"))
    counts_df = flat_map_arrow(
        train_df, _count, "feature bigint, frequency bigint", keep=[]
    )
    counts_df = store(
        counts_df.groupBy("feature").agg(F.sum("frequency").alias("frequency"))
    )
    n_tokens, vocab_size = counts_df.agg(
        coalesce(F.sum("frequency"), lit(0)), count("*")
    ).first()

    log_count = log10(col("frequency") + 1)
    log_total = math.log10(n_tokens + vocab_size + 1)
    weights_df = counts_df.withColumns({"known": lit(1.0), "log_count": log_count})
    return sum_weights(keyed(docs), _hash_tokens, weights_df).select(
        *KEY,
        col("n_features").alias("n_tokens"),
        col("known").cast("bigint").alias("n_known"),
        lit(n_tokens).cast("bigint").alias("train_tokens"),
        (col("log_count") - col("n_features") * log_total).alias("base_score"),
    )


def _hash_tokens(text: pa.Array):
    words = WordIndex(TextBuffer(text, lower=True))
    # Words are never empty, so the empty string is a safe sentinel for the end token.
    token_hashes = np.insert(words.hashes(), words.bounds[1:], xxhash64([b""])[0])
    yield get_parent_indices(words.counts + 1), token_hashes.view(np.int64)


def _count(text: pa.Array):
    for _, token_hashes in _hash_tokens(text):
        yield None, np.unique(token_hashes, return_counts=True)

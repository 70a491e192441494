"""Score documents against a weight table that is too large to broadcast."""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count, desc, expr, lit, pmod

from tickerlake.llm.corpus import KEY, flat_map_arrow, store

FeatureExtractor = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]

# Session config key for how many of a model's most frequent features are broadcast.
HOT_FEATURES_SETTING = "spark.tickerlake.hotFeatures"
_DEFAULT_MAX_HOT_FEATURES = 1 << 19
# Prime moduli that map a feature to one word of the Bloom filter and three bits in that word.
_BLOOM_FILTER_WORDS = 1_048_573
_BLOOM_FILTER_BITS = (53, 59, 61)


def sum_weights(
    keyed_docs: DataFrame,
    features: FeatureExtractor,
    weights_df: DataFrame,
    passes: int = 1,
) -> DataFrame:
    """Return `n_features` and the sum of each weight over those features, per document `KEY`.

    `features` yields the row indices and 64-bit features for a chunk of texts. `weights_df` is a
    materialized table with one row per `feature`, holding its `frequency` and any weight columns.
    Features missing from it have zero weight.

    The sums come from a shuffle join on feature. Two fixed-size broadcasts eliminate most of the
    join's input without changing the result: the most frequent features, which would be hot keys,
    are summed map-side, and a Bloom filter drops most features that are missing from the table.
    Documents are scored in `passes` batches, which reduces peak shuffle disk usage by that factor.
    """
    weight_columns = [
        name for name in weights_df.columns if name not in ("feature", "frequency")
    ]
    is_hot = col("frequency") > _compute_hot_threshold(weights_df)
    hot_table = weights_df.where(is_hot).toArrow()
    broadcast_lookups = keyed_docs.sparkSession.sparkContext.broadcast(
        (
            pd.Index(hot_table["feature"].to_numpy()),
            [np.append(hot_table[name].to_numpy(), 0.0) for name in weight_columns],
            _build_bloom_filter(weights_df.where(~is_hot)),
        )
    )
    process_chunk = partial(_emit_partial_sums_and_lookups, features, broadcast_lookups)
    sums = []
    for pass_index in range(passes):
        batch = (
            keyed_docs.where(pmod("variant", lit(passes)) == pass_index)
            if passes > 1
            else keyed_docs
        )
        lookups = flat_map_arrow(
            batch, process_chunk, "feature bigint, local array<double>"
        )
        # Partial-sum rows have no feature, so use the document hash as their join key.
        lookups = lookups.withColumn("feature", coalesce("feature", "variant"))
        sums.append(
            store(
                _merge_partial_sums(
                    lookups.join(weights_df.where(~is_hot), "feature", "left"),
                    weight_columns,
                )
            )
        )
    return reduce(DataFrame.unionByName, sums)


def _compute_hot_threshold(weights_df: DataFrame) -> int:
    """Return the lowest frequency such that the features above it fit the broadcast limit.

    N occurrences give fewer than sqrt(2N) distinct frequencies, and only the highest are collected.
    """
    limit = int(
        weights_df.sparkSession.conf.get(
            HOT_FEATURES_SETTING, str(_DEFAULT_MAX_HOT_FEATURES)
        )
    )
    histogram = (
        weights_df.groupBy("frequency")
        .count()
        .orderBy(desc("frequency"))
        .limit(limit + 1)
    )
    histogram = histogram.toArrow()
    over_limit = histogram["frequency"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    return int(over_limit[0]) if len(over_limit) else -1


def _build_bloom_filter(weights_df: DataFrame) -> np.ndarray:
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(pmod(feature, {prime})))" for prime in _BLOOM_FILTER_BITS
    )
    by_word = weights_df.groupBy(
        pmod("feature", lit(_BLOOM_FILTER_WORDS)).alias("word")
    )
    nonzero_words = by_word.agg(bit_or(expr(bitmask_sql)).alias("bits")).toArrow()
    words = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _emit_partial_sums_and_lookups(
    features: FeatureExtractor, shortcuts: Broadcast, text: pa.Array
):
    """Yield one row per feature that needs a lookup, and one row of partial sums per text."""
    hot_features, hot_weights, bloom_filter = shortcuts.value
    partial_sums = np.zeros((len(text), 1 + len(hot_weights)))
    for row_indices, feature_ids in features(text):
        hot_indices = hot_features.get_indexer(feature_ids)
        partial_sums[:, 0] += np.bincount(row_indices, minlength=len(text))
        for i, weights in enumerate(hot_weights, start=1):
            partial_sums[:, i] += np.bincount(
                row_indices, weights[hot_indices], len(text)
            )
        row_indices = row_indices[hot_indices < 0]
        feature_ids = feature_ids[hot_indices < 0]
        words = bloom_filter[feature_ids % _BLOOM_FILTER_WORDS]
        for prime in _BLOOM_FILTER_BITS:
            candidates = np.flatnonzero(words >> feature_ids % prime & 1)
            row_indices = row_indices[candidates]
            feature_ids = feature_ids[candidates]
            words = words[candidates]
        yield row_indices, [feature_ids, pa.nulls(len(feature_ids))]
    yield np.arange(len(text)), [pa.nulls(len(text)), partial_sums.tolist()]


def _merge_partial_sums(joined_df: DataFrame, weight_columns: list[str]) -> DataFrame:
    """Combine the partial sums and joined weights for each `KEY`.

    Duplicate input rows share a key, so totals are divided by the number of partial-sum rows.
    """
    partial_sums = col("local")
    totals = (
        (F.sum(coalesce(partial_sums[i], name)) / count(partial_sums)).alias(name)
        for i, name in enumerate(weight_columns, start=1)
    )
    return joined_df.groupBy(KEY).agg(
        F.max(partial_sums[0]).cast("bigint").alias("n_features"), *totals
    )

"""Find and remove passages in training documents that match benchmark test items."""

import math
import pickle
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    flatten,
    length,
    lit,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from tickerlake.llm.arrays import get_parent_indices, concat_ranges
from tickerlake.llm.corpus import (
    KEY,
    join_results,
    remove_spans,
    flat_map_arrow,
    keyed,
    store,
    text_bytes,
)
from tickerlake.llm.suffix_automaton import AutomatonMatcher, build_automaton
from tickerlake.llm.texts import ALPHANUMERIC, SPANS_TYPE, TextBuffer, WordIndex

_MATCH_SCHEMA = (
    f"n_words bigint, longest_match bigint, hits {SPANS_TYPE}, item_ids array<string>"
)
_INT32_MAX = np.iinfo(np.int32).max


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Match each document against the test `items` (`item_id`, `text`).

    Both are normalized to words of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased. A match counts if it is at least `min_words` long or covers `min_coverage` of its
    item, so by default a shorter item must match in full. Adds `n_words`, `n_hit` (the number of
    matched words), `hits` (their byte spans), `longest_match` (in words) and `item_ids` (as sorted
    strings).

    Items are hash-partitioned into shards of about `shard_bytes`. For each shard, one task builds
    a suffix automaton, which is broadcast so all documents can be scanned without a shuffle.

    A null or empty text has no words, and such an item matches nothing. Items with a null id
    produce hits but are omitted from `item_ids`; duplicate ids are listed once.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    items = items.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    shard = pmod(xxhash64("item_id", "text"), lit(n_shards))
    matches = []
    for shard_id in range(n_shards):
        index = _broadcast_index(
            items.where(shard == shard_id), min_words, min_coverage
        )
        matches.append(
            store(
                flat_map_arrow(keyed(docs), partial(_match_chunk, index), _MATCH_SCHEMA)
            )
        )
        index.unpersist()

    def collect_flattened(name: str) -> Column:
        return flatten(collect_set(name))

    by_document = reduce(DataFrame.unionByName, matches).groupBy(KEY)
    merged = by_document.agg(
        F.max("n_words").alias("n_words"),
        size(array_distinct(collect_flattened("hits.start")))
        .cast("bigint")
        .alias("n_hit"),
        sort_array(collect_flattened("hits")).alias("hits"),
        F.max("longest_match").alias("longest_match"),
        sort_array(array_distinct(collect_flattened("item_ids"))).alias("item_ids"),
    )
    return join_results(docs, merged)


def decontaminate(
    docs: DataFrame, items: DataFrame, max_hit_share: float = 0.5, **match_options
) -> DataFrame:
    """Run `find_contamination` and add `kept_text`, the text with the matches removed.

    Documents whose fraction of matched words exceeds `max_hit_share` are dropped. The text of a
    clean document is preserved exactly, even if it is null.
    """
    matches = find_contamination(docs, items, **match_options)
    matches = matches.where(col("n_hit") <= max_hit_share * col("n_words"))
    cleaned_text = remove_spans(col("hits"))["kept_bytes"].cast("string")
    return matches.withColumn("kept_text", when(col("text").isNotNull(), cleaned_text))


def _broadcast_index(
    items: DataFrame, min_words: int, min_coverage: float
) -> Broadcast:
    def build_shard_index(batches):
        shard = pa.Table.from_batches(batches)
        yield pa.record_batch(
            {"index": [pickle.dumps(_build_index(shard, min_words, min_coverage))]}
        )

    # Add a placeholder item that matches nothing, so even an empty shard has a row.
    empty_item = items.sparkSession.sql(
        "SELECT string(NULL) AS item_id, binary('') AS text"
    )
    index_df = (
        items.unionByName(empty_item)
        .repartition(1)
        .mapInArrow(build_shard_index, "index binary")
    )
    return items.sparkSession.sparkContext.broadcast(
        pickle.loads(index_df.collect()[0]["index"])
    )


def _build_index(items: pa.Table, min_words: int, min_coverage: float) -> dict:
    """Build the suffix automaton for `items` and the lookups that skip text that cannot match."""
    words = WordIndex(
        TextBuffer(items["text"].combine_chunks(), lower=True), ALPHANUMERIC
    )
    vocabulary, word_ids = words.encode()
    window_sizes = np.clip(np.ceil(words.counts * min_coverage), 1, min_words).astype(
        np.int64
    )
    offsets = concat_ranges(0, words.counts)
    word_window_sizes = np.repeat(window_sizes, words.counts)
    is_window_end = offsets + 1 >= word_window_sizes
    # The extra last entry is for out-of-vocabulary words, whose id is -1.
    min_window_by_last_word = np.full(len(vocabulary) + 1, _INT32_MAX)
    np.minimum.at(
        min_window_by_last_word,
        word_ids[is_window_end],
        word_window_sizes[is_window_end],
    )
    sequences = [
        sequence.tolist() for sequence in np.split(word_ids, words.bounds[1:-1])
    ]
    return {
        "item_ids": items["item_id"].to_pylist(),
        "vocabulary": pd.Index(vocabulary, dtype=object),
        "pairs": pd.Index(np.unique(_encode_bigrams(word_ids)[offsets > 0])),
        "shortest_ending": min_window_by_last_word,
        "automaton": build_automaton(sequences, window_sizes.tolist()),
    }


def _encode_bigrams(word_ids: np.ndarray) -> np.ndarray:
    """Pack each word id and its predecessor into an int64, negative if either is unknown."""
    return np.roll(word_ids, 1).astype(np.int64) << 32 | word_ids


def _find_candidate_spans(index: dict, words: WordIndex, word_ids: np.ndarray):
    """Return the row index, start and end of each word span that could contain a match.

    A match cannot contain a bigram that occurs in no item, so the automaton can restart at each
    such bigram. Most of the resulting spans are too short to need scanning.
    """
    is_span_start = index["pairs"].get_indexer(_encode_bigrams(word_ids)) < 0
    is_span_start[words.bounds[:-1][words.counts > 0]] = True
    bounds = np.append(np.flatnonzero(is_span_start), len(words))
    sizes = np.diff(bounds)
    is_long_enough = concat_ranges(1, sizes) >= index["shortest_ending"][word_ids]
    candidates = np.unique(get_parent_indices(sizes)[is_long_enough])
    row_indices = np.searchsorted(words.bounds, bounds[candidates], side="right") - 1
    return zip(
        row_indices.tolist(),
        bounds[candidates].tolist(),
        bounds[candidates + 1].tolist(),
    )


def _match_chunk(broadcast_index: Broadcast, text: pa.Array):
    index = broadcast_index.value
    words = WordIndex(TextBuffer(text, lower=True), ALPHANUMERIC)
    chunk_vocabulary, chunk_word_ids = words.encode()
    word_ids = index["vocabulary"].get_indexer(chunk_vocabulary)[chunk_word_ids]
    matcher = AutomatonMatcher(index["automaton"])
    is_hit = np.zeros(len(words), bool)
    longest_matches = [0] * len(text)
    item_ids = [set() for _ in range(len(text))]
    for row_index, start, end in _find_candidate_spans(index, words, word_ids):
        steps = matcher.stream(word_ids[start:end].tolist())
        for match_end, (state, match_length) in enumerate(steps, start=start + 1):
            for window_size, item_index in matcher.windows(state, match_length):
                is_hit[match_end - window_size : match_end] = True
                item_ids[row_index].add(index["item_ids"][item_index])
                longest_matches[row_index] = max(
                    longest_matches[row_index], match_length
                )
    hit_indices = np.flatnonzero(is_hit)
    hits = words.texts.spans(*words.extent(hit_indices, hit_indices))
    sorted_item_ids = [sorted(ids - {None}) for ids in item_ids]
    yield np.arange(len(text)), [words.counts, longest_matches, hits, sorted_item_ids]

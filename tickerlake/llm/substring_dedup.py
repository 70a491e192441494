"""Passage deduplication using difference-cover anchors, keeping the first occurrence.

A difference cover modulo v is a set of residues whose pairwise differences produce every residue.
Any two positions can therefore be shifted onto the cover by a common offset smaller than v. Two
occurrences of a w-word window thus share an aligned anchor of w - v + 1 words, even though only
about sqrt(v) of every v positions are sampled (Burkhardt and Kärkkäinen, 2003).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, md5, sort_array, struct, when

from tickerlake.llm.arrays import flatten, hash_windows, merge_spans, concat_ranges
from tickerlake.llm.corpus import (
    KEY,
    join_results,
    flat_map_arrow,
    keyed,
    make_document_udf,
    store,
    text_bytes,
    find_unique_anchors,
    unique_column_name,
    with_struct_fields,
)
from tickerlake.llm.texts import SPANS_TYPE, TextBuffer, WordIndex, xxhash64

# Perfect difference sets keyed by period. These are the smallest possible covers.
_PERFECT_DIFFERENCE_COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}
_RESULT_SCHEMA = (
    f"n_words bigint, n_removed bigint, kept_text binary, removed_spans {SPANS_TYPE}"
)


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a predefined perfect cover, or build one with at most 2 * sqrt(period) residues."""
    step = math.isqrt(period - 1) + 1
    fallback_cover = {
        *range(step),
        *(multiple * step % period for multiple in range(step + 1)),
    }
    return _PERFECT_DIFFERENCE_COVERS.get(period, tuple(sorted(fallback_cover)))


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, period: int = 13
) -> DataFrame:
    """Remove every sequence of `window` words that also starts earlier in the corpus.

    Occurrences are ordered by document, then position, and are matched against the original input.
    Words are split on ASCII whitespace and compared without normalization. Adds the columns
    `n_words`, `n_removed`, `kept_text` (whitespace preserved) and `removed_spans` (byte offsets).

    Anchors are hashed and counted first. Each shared anchor is expanded to its enclosing windows,
    which are grouped by 128-bit hash to find their first occurrence. There is no pairwise
    comparison, so the cost per occurrence does not depend on how often a passage repeats.

    Null text has no words and stays null. Rows with the same ID and text tie, so neither counts as
    the earlier occurrence.
    """
    if not 1 <= period <= window:
        raise ValueError("period must be between 1 and window")
    processor = _DifferenceCoverProcessor(window, period, difference_cover(period))
    anchors = flat_map_arrow(
        keyed(docs), processor.anchors, "position int, anchor bigint"
    )
    unique_anchors = store(find_unique_anchors(anchors))

    # Skip expanding later copies of a whole text: they cannot contain a window's first occurrence.
    first_copies = store(_first_occurrences(keyed(docs).groupBy(md5("text"))))
    with_anchors = (
        keyed(docs).join(first_copies, KEY, "semi").join(unique_anchors, KEY, "left")
    )
    windows = flat_map_arrow(
        with_anchors, processor.extend, "position int, high bigint, low bigint"
    )
    first_positions = _first_occurrences(
        windows.groupBy("high", "low"), "position"
    ).groupBy(KEY)
    first_positions = store(
        first_positions.agg(sort_array(collect_list("position")).alias("originals"))
    )

    positions_col = unique_column_name(docs, "marks")
    positions = unique_anchors.join(first_positions, KEY, "full")
    annotated = join_results(
        docs,
        positions.select(*KEY, struct("unshared", "originals").alias(positions_col)),
    )
    remove_udf = make_document_udf(processor.remove, _RESULT_SCHEMA)
    result = with_struct_fields(
        annotated,
        remove_udf(
            text_bytes(), f"{positions_col}.unshared", f"{positions_col}.originals"
        ),
    )
    kept_text = when(col("text").isNotNull(), col("kept_text").cast("string"))
    return result.drop(positions_col).withColumn("kept_text", kept_text)


def _first_occurrences(groups: GroupedData, *tiebreak_cols: str) -> DataFrame:
    return groups.agg(F.min(struct(*KEY, *tiebreak_cols)).alias("place")).select(
        "place.*"
    )


@dataclass(frozen=True)
class _DifferenceCoverProcessor:
    """Processes batches of text. Output positions are relative to the start of each document."""

    window: int
    period: int
    remainders: tuple[int, ...]

    def anchors(self, text: pa.Array):
        words = WordIndex(TextBuffer(text))
        doc_indices, anchor_starts = self._anchor_places(words)
        hashes = hash_windows(
            words.hashes(), anchor_starts, range(self.window - self.period + 1)
        )
        yield doc_indices, [anchor_starts - words.bounds[doc_indices], hashes]

    def extend(self, text: pa.Array, unique_anchors: pa.Array):
        words = WordIndex(TextBuffer(text))
        window_starts = self._candidates(words, unique_anchors)
        doc_indices = np.searchsorted(words.bounds, window_starts, side="right") - 1
        starts, stops = merge_spans(window_starts, window_starts + self.window)
        word_indices = concat_ranges(starts, stops - starts)
        values = words.texts.slices(
            words.starts[word_indices], words.stops[word_indices]
        )
        values, local_starts = values.to_numpy(zero_copy_only=False), np.searchsorted(
            word_indices, window_starts
        )
        offsets = range(self.window)
        hash_halves = (
            hash_windows(xxhash64(values, seed), local_starts, offsets)
            for seed in (1, 2)
        )
        yield doc_indices, [window_starts - words.bounds[doc_indices], *hash_halves]

    def remove(
        self, text: pa.Array, unique_anchors: pa.Array, first_positions: pa.Array
    ):
        words = WordIndex(TextBuffer(text))
        candidates = self._candidates(words, unique_anchors)
        repeat_starts = candidates[~_position_mask(words, first_positions)[candidates]]
        kept_text, removed_spans = words.texts.without(
            *words.extent(repeat_starts, repeat_starts + self.window - 1)
        )
        return (
            words.counts,
            words.count_covered(repeat_starts, self.window),
            kept_text,
            removed_spans,
        )

    def _anchor_places(self, words: WordIndex) -> tuple[np.ndarray, np.ndarray]:
        doc_indices, starts = words.windows(self.window - self.period + 1)
        is_anchor = np.isin(
            (starts - words.bounds[doc_indices]) % self.period, self.remainders
        )
        is_anchor &= (words.counts >= self.window)[doc_indices]
        return doc_indices[is_anchor], starts[is_anchor]

    def _candidates(self, words: WordIndex, unique_anchors: pa.Array) -> np.ndarray:
        """Return the starting word index of each window that contains a shared anchor."""
        doc_indices, anchor_starts = self._anchor_places(words)
        is_shared = ~_position_mask(words, unique_anchors)[anchor_starts]
        doc_indices = doc_indices[is_shared]
        anchor_starts = anchor_starts[is_shared]
        starts, stops = merge_spans(
            np.maximum(anchor_starts - self.period + 1, words.bounds[doc_indices]),
            np.minimum(anchor_starts, words.bounds[doc_indices + 1] - self.window) + 1,
        )
        return concat_ranges(starts, stops - starts)


def _position_mask(words: WordIndex, positions: pa.Array) -> np.ndarray:
    doc_indices, positions = flatten(positions)
    mask = np.zeros(len(words), bool)
    mask[words.bounds[doc_indices] + positions.to_numpy()] = True
    return mask

"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), within a task."""

import numpy as np

from tickerlake.llm.arrays import concat_ranges
from tickerlake.llm.texts import TextBuffer

GRAM_BYTES = 8
_SUFFIXES_PER_STEP = 1 << 15


def eight_byte_offsets(length: int) -> list[int]:
    """Return the offsets of 8-byte grams that together cover exactly `length` bytes."""
    return [*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES]


def sort_suffixes(grams: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array from `TextBuffer.eights`, sorted on at least the first `depth` bytes.

    Suffixes are initially bucketed by their first eight bytes, and each has a pointer to its
    bucket. A bucket with a common prefix of `offset` bytes is sorted by the pointers `offset` bytes
    ahead, which splits it into smaller buckets that are refined recursively. Pointers are updated
    in place, so later sorts reuse the ordering established by earlier ones.
    """
    grams = grams.astype(np.uint64)
    order = np.argsort(grams)
    # Pointers are 1-based, so 0 marks the end of the input and sorts first.
    pointers = np.zeros(len(grams) + depth, np.int64)

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Create a bucket per run of equal keys and return the slots in non-singleton buckets."""
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        pointers[order[slots]] = np.maximum.accumulate(
            np.where(is_boundary[:-1], slots + 1, 0)
        )
        return slots[~(is_boundary[:-1] & is_boundary[1:])]

    def refine_buckets(unsorted_slots: np.ndarray, offset: int) -> None:
        if offset >= depth or not len(unsorted_slots):
            return
        bucket_starts = pointers[order[unsorted_slots[::_SUFFIXES_PER_STEP]]] - 1
        split_points = np.unique(np.searchsorted(unsorted_slots, bucket_starts))[1:]
        remaining_slots = []
        for slots in np.split(unsorted_slots, split_points):
            suffixes = order[slots]
            keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
            key_order = np.argsort(keys, kind="stable")
            order[slots] = suffixes[key_order]
            remaining_slots.append(split_buckets(slots, keys[key_order]))
        refine_buckets(np.concatenate(remaining_slots), 2 * offset)

    refine_buckets(split_buckets(np.arange(len(grams)), grams[order]), GRAM_BYTES)
    return order


def repeat_start_mask(texts: TextBuffer, length: int) -> np.ndarray:
    """Return a mask of the positions where a repeated substring of `length` bytes starts.

    Substrings never cross text boundaries.
    """
    grams = texts.eights().astype(np.uint64)
    in_bounds = np.zeros(len(grams), bool)
    in_bounds[
        concat_ranges(
            texts.starts, np.maximum(texts.stops - texts.starts - length + 1, 0)
        )
    ] = True
    order = sort_suffixes(grams, length)
    order = order[in_bounds[order]]
    left, right = order[:-1], order[1:]
    for offset in eight_byte_offsets(length):
        is_match = grams[left + offset] == grams[right + offset]
        left, right = left[is_match], right[is_match]
    is_repeat = np.zeros(len(grams), bool)
    is_repeat[left] = is_repeat[right] = True
    return is_repeat

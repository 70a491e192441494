"""Bit-sliced Hamming distance search over 64-bit fingerprints, 64 candidates at a time."""

import numpy as np

from tickerlake.llm.arrays import split_by_size, concat_ranges

LANES = 64
_ALL_LANES = np.uint64(2**LANES - 1)
_PLANES_PER_CHECK = 8
_BLOCKS_PER_STEP = 1 << 14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit j of `planes[p, b]` is bit p of fingerprint 64 * b + j."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    bits = _unpack_bits(padded).reshape(-1, LANES, 64).transpose(2, 0, 1)
    return np.ascontiguousarray(np.packbits(bits, axis=2, bitorder="little")).view(
        "<u8"
    )[:, :, 0]


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query indices, lane indices) of all matches within Hamming distance `radius`.

    Each query is compared with the lanes of its block selected by `lane_masks`. Each lane has a
    bit-sliced counter that overflows when its distance exceeds the radius. A carry-save adder
    accumulates two planes of differences at a time. A block is pruned once all of its lanes have
    overflowed, which takes only a few planes for unrelated texts.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(lane_masks), _ALL_LANES * (bias >> bit & 1))
        for bit in range(counter_bits)
    ]
    query_idx = np.arange(len(lane_masks))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[p][blocks] ^ -(queries >> p & 1) for p in (plane, plane + 1)
        )
        parity = diff_a ^ diff_b
        carry, counters[0] = (
            diff_a & diff_b | counters[0] & parity,
            counters[0] ^ parity,
        )
        for bit in range(1, counter_bits):
            carry, counters[bit] = counters[bit] & carry, counters[bit] ^ carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active_idx = np.flatnonzero(lane_masks)
            query_idx, queries, blocks, lane_masks, *counters = (
                array[active_idx]
                for array in (query_idx, queries, blocks, lane_masks, *counters)
            )
            if not len(active_idx):
                break
    match_idx, lane_idx = np.nonzero(_unpack_bits(lane_masks))
    return query_idx[match_idx], lane_idx


def label_connected_components(
    fingerprints: np.ndarray, group_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the smallest index in its connected component.

    Edges connect fingerprints in the same group that are within Hamming distance `radius`. Groups
    are contiguous, and `group_ends[i]` is the exclusive end of fingerprint i's group. Edges are
    merged incrementally, so a dense group's edges are never all in memory at once.
    """
    planes = to_bit_planes(fingerprints)
    labels = np.arange(len(fingerprints))
    query_rows = np.flatnonzero(labels + 1 < group_ends)
    first_blocks = (query_rows + 1) // LANES
    n_blocks = (group_ends[query_rows] - 1) // LANES - first_blocks + 1
    for batch in split_by_size(n_blocks, _BLOCKS_PER_STEP):
        rows = np.repeat(query_rows[batch], n_blocks[batch])
        blocks = concat_ranges(first_blocks[batch], n_blocks[batch])
        skip_low = np.maximum(rows + 1 - blocks * LANES, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * LANES - group_ends[rows], 0).astype(
            np.uint64
        )
        lane_masks = _ALL_LANES << skip_low & _ALL_LANES >> skip_high
        match_idx, lane_idx = find_lanes_within_radius(
            planes, fingerprints[rows], blocks, lane_masks, radius
        )
        _union_labels(labels, rows[match_idx], blocks[match_idx] * LANES + lane_idx)
    return labels


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    as_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def _union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]

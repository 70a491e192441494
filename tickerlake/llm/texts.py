"""Flat-array representations of a batch of texts and their words, for vectorized processing."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickerlake.llm.arrays import (
    bounds_of,
    merge_spans,
    get_parent_indices,
    concat_ranges,
    runs,
)

# Lookup tables that flag which byte values count as word characters.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

SPARK_HASH_SEED = 42
SPANS_TYPE = "array<struct<start: int, stop: int>>"


def xxhash64(values, seed: int = SPARK_HASH_SEED) -> np.ndarray:
    """Hash each byte string to unsigned XXH64, bit-identical to Spark's `xxhash64` by default."""
    return np.fromiter(map(xxhash.xxh64_intdigest, values, repeat(seed)), np.uint64)


def to_binary_scalar(value: bytes) -> pa.Scalar:
    """Wrap bytes in a `large_binary` scalar that can be concatenated with this module's arrays."""
    return pa.scalar(value, pa.large_binary())


class TextBuffer:
    """A contiguous buffer of byte strings, each prefixed with `before` and suffixed with `after`.

    Text i is `raw[starts[i]:stops[i]]`. `lower` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, lower=False, before: bytes = b"", after: bytes = b"\n"
    ):
        delimited = pc.binary_join_element_wise(
            to_binary_scalar(before),
            texts.cast(pa.large_binary()),
            to_binary_scalar(after),
            to_binary_scalar(b""),
        )
        self.bounds = bounds_of(pc.binary_length(delimited).to_numpy())
        self.starts, self.stops = self.bounds[:-1] + len(before), self.bounds[1:] - len(
            after
        )
        raw = delimited.buffers()[2][: self.bounds[-1]].to_pybytes()
        self.raw = raw.lower() if lower else raw

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each buffer position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def eights(self) -> np.ndarray:
        """Return the eight bytes at each offset as a big-endian uint64, preserving sort order."""
        return np.ndarray(len(self.raw), ">u8", self.raw + bytes(8), strides=(1,))

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract byte ranges from the buffer. The ranges must be sorted and non-overlapping."""
        offsets = np.append(np.column_stack([starts, stops]), len(self.raw))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.raw)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Group sorted byte ranges into one `SPANS_TYPE` list per text, relative to its start."""
        text_starts = self.starts[self.owners(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, stops - text_starts], ["start", "stop"]
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(starts, self.bounds), spans
        )

    def without(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Remove byte ranges, returning the remaining texts and the merged spans removed."""
        starts, stops = merge_spans(starts, stops)
        segments = self.slices(
            np.sort(np.append(self.starts, stops)),
            np.sort(np.append(starts, self.stops)),
        )
        segment_offsets = np.searchsorted(starts, self.bounds) + np.arange(
            len(self.bounds)
        )
        remaining = pc.binary_join(
            pa.LargeListArray.from_arrays(segment_offsets, segments),
            to_binary_scalar(b""),
        )
        return remaining, self.spans(starts, stops)


class WordIndex:
    """Word offsets in a `TextBuffer`. Text i contains the words `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: TextBuffer, word_bytes: bytes = NON_WHITESPACE):
        self.texts = texts
        self.starts, self.stops = runs(
            np.frombuffer(texts.raw.translate(word_bytes), bool)
        )
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def values(self) -> pa.Array:
        """Return every word as a byte string."""
        return self.texts.slices(self.starts, self.stops)

    def encode(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.values().dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False),
            encoded.indices.to_numpy(),
        )

    def hashes(self, seed: int = SPARK_HASH_SEED) -> np.ndarray:
        """Return the `xxhash64` of every word."""
        vocabulary, indices = self.encode()
        return xxhash64(vocabulary, seed)[indices]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `length`-word n-gram within a text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return get_parent_indices(window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

    def count_covered(self, window_starts: np.ndarray, length: int) -> np.ndarray:
        """Count the words per text covered by any window. `window_starts` must be ascending."""
        covered_counts = np.minimum(np.diff(window_starts, append=len(self)), length)
        return np.diff(
            bounds_of(covered_counts)[np.searchsorted(window_starts, self.bounds)]
        )

    def extent(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word ranges to byte ranges, including any trailing separator."""
        next_starts = np.append(self.starts, len(self.texts.raw))[last_indices + 1]
        text_stops = self.texts.stops[self.texts.owners(self.starts[last_indices])]
        return self.starts[first_indices], np.minimum(next_starts, text_stops)

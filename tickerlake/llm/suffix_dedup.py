"""Remove all occurrences of repeated byte strings using a bucketed suffix array.

A *window* is the first `length` bytes of a suffix. Its initial bucket key is its minimizer: the
q-gram whose first eight bytes have the smallest hash. The key depends only on content, so identical
windows share a bucket. So do dozens of adjacent windows, which are shuffled as one text *segment*.

Singleton buckets are pruned before any text is shuffled. The rest are distributed to tasks, which
sort suffixes by bucket-pointer refinement and compare adjacent ones byte by byte. A bucket too
large for one task is first repartitioned across the cluster in the same way, with longer q-grams.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tickerlake.llm.arrays import (
    HASH_MULTIPLIER,
    flatten,
    hash_windows,
    concat_ranges,
    runs,
)
from tickerlake.llm.corpus import (
    KEY,
    join_results,
    remove_spans,
    flat_map_arrow,
    keyed,
    store,
    find_unique_anchors,
    unique_column_name,
    with_struct_fields,
)
from tickerlake.llm.suffix_array import (
    GRAM_BYTES,
    eight_byte_offsets,
    repeat_start_mask,
)
from tickerlake.llm.texts import TextBuffer
from tickerlake.operators.joins import join_lookup

_SEGMENT_KEY = ["bucket", "piece_hash"]
_SEGMENTS_PER_SORT = 512
_WINDOWS_PER_STEP = 1 << 15
_POSITION_MASK = np.uint64(2**32 - 1)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, max_bucket_size: int = 1024
) -> DataFrame:
    """Remove all occurrences of every substring of `length` bytes that appears more than once.

    Text is treated as UTF-8 bytes and matched against the original input. Occurrences may be in the
    same document and may overlap, but never cross document boundaries. Adds the columns
    `removed_spans` (maximal byte ranges) and `kept_bytes`, which may contain partial multi-byte
    characters. Buckets with more than `max_bucket_size` distinct segments are split before
    sorting, which does not affect the result.

    Null text is treated as empty. Duplicate rows count as separate occurrences.
    """
    if length < GRAM_BYTES:
        raise ValueError(f"length must be at least {GRAM_BYTES}")
    gram = max(GRAM_BYTES, length // 4)
    anchors = flat_map_arrow(
        keyed(docs), partial(_find_anchors, length, gram), "position int, anchor bigint"
    )
    texts = keyed(docs, copies=lit(1)).join(
        store(find_unique_anchors(anchors)), KEY, "left"
    )
    repeats = _find_repeated_windows(texts, length, gram, max_bucket_size)

    spans_col = unique_column_name(docs, "spans")
    byte_span = struct("start", (col("stop") + (length - 1)).alias("stop"))
    annotated = join_results(
        docs, store(repeats.groupBy(KEY).agg(collect_list(byte_span).alias(spans_col)))
    )
    return with_struct_fields(annotated, remove_spans(col(spans_col))).drop(spans_col)


def _find_repeated_windows(
    texts: DataFrame, length: int, gram: int, max_bucket_size: int
) -> DataFrame:
    """Return the [`start`, `stop`) ranges of repeated-window start positions for each `KEY`."""
    split_fn = partial(_split_segments, length, gram)
    segments = flat_map_arrow(
        texts, split_fn, "bucket bigint, piece binary, starts array<int>, copies bigint"
    )
    segments = store(segments.withColumn("piece_hash", xxhash64("piece")))
    deduped = store(
        segments.groupBy(*_SEGMENT_KEY, "piece").agg(F.sum("copies").alias("copies"))
    )
    bucket_sizes = deduped.groupBy("bucket").count()
    skewed_buckets = store(
        bucket_sizes.filter(col("count") > max_bucket_size).select("bucket")
    )

    if gram == length or skewed_buckets.isEmpty():
        repeats = _find_repeats_in_buckets(deduped, deduped.count(), length)
    else:
        repeats = _find_repeats_in_buckets(
            deduped.join(skewed_buckets, "bucket", "anti"), deduped.count(), length
        )
        # Recurse on skewed buckets, treating each segment as a document keyed by its segment key.
        skewed_segments = deduped.join(skewed_buckets, "bucket", "semi").toDF(
            *KEY, "text", "copies"
        )
        skewed_repeats = _find_repeated_windows(
            skewed_segments, length, length - (length - gram) // 4, max_bucket_size
        )
        repeats = repeats.unionByName(
            skewed_repeats.withColumnsRenamed(dict(zip(KEY, _SEGMENT_KEY)))
        )

    doc_repeats = join_lookup(
        segments.select(*KEY, *_SEGMENT_KEY, "starts"), store(repeats), _SEGMENT_KEY
    )
    doc_repeats = doc_repeats.withColumn("origin", explode("starts"))
    offset_cols = (
        (col("origin") + col(name)).alias(name) for name in ("start", "stop")
    )
    return doc_repeats.select(*KEY, *offset_cols)


def _find_repeats_in_buckets(
    segments: DataFrame, n_segments: int, length: int
) -> DataFrame:
    """Find repeated windows, batching several buckets per suffix array because most are small."""

    def find_repeats(batch: pa.Table) -> pa.Table:
        texts = TextBuffer(batch["piece"].combine_chunks())
        is_repeat = repeat_start_mask(texts, length)
        is_duplicate = batch["copies"].to_numpy() > 1
        n_windows = texts.stops - texts.starts - length + 1
        is_repeat[
            concat_ranges(texts.starts[is_duplicate], n_windows[is_duplicate])
        ] = True
        starts, stops = runs(is_repeat)
        segment_indices = texts.owners(starts)
        result = batch.select(_SEGMENT_KEY).take(segment_indices)
        segment_offsets = texts.starts[segment_indices]
        for name, positions in (("start", starts), ("stop", stops)):
            result = result.append_column(
                name, pa.array(positions - segment_offsets, pa.int32())
            )
        return result

    batch_id = pmod("bucket", lit(n_segments // _SEGMENTS_PER_SORT + 1))
    batches = segments.withColumn("lot", batch_id).groupBy("lot")
    return batches.applyInArrow(
        find_repeats, "bucket bigint, piece_hash bigint, start int, stop int"
    )


def _find_anchors(length: int, gram: int, text: pa.Array):
    texts = TextBuffer(text)
    doc_indices, starts, _, buckets = _initial_buckets(texts, length, gram)
    yield doc_indices, [starts - texts.starts[doc_indices], buckets]


def _split_segments(
    length: int, gram: int, text: pa.Array, copies: pa.Array, unshared=None
):
    """Yield each document's distinct segments, skipping those in known singleton buckets."""
    texts = TextBuffer(text)
    is_singleton = np.zeros(len(texts.raw), bool)
    if unshared is not None:
        doc_indices, positions = flatten(unshared)
        is_singleton[texts.starts[doc_indices] + positions.to_numpy()] = True
    window_runs = np.stack(_initial_buckets(texts, length, gram))
    starts_by_segment = defaultdict(list)
    doc_offsets = texts.starts.tolist()
    for doc_index, start, end, bucket in zip(
        *map(memoryview, window_runs[:, ~is_singleton[window_runs[1]]])
    ):
        starts_by_segment[
            doc_index, bucket, texts.raw[start : end + length - 1]
        ].append(start - doc_offsets[doc_index])
    if starts_by_segment:
        doc_indices, buckets, segments = map(list, zip(*starts_by_segment))
        occurrences = copies.to_numpy()[doc_indices] * [
            len(starts) for starts in starts_by_segment.values()
        ]
        yield doc_indices, [
            buckets,
            segments,
            list(starts_by_segment.values()),
            occurrences,
        ]


def _initial_buckets(texts: TextBuffer, length: int, gram: int):
    """Return the document index, start, end and bucket of each run of windows sharing a minimizer."""
    grams = texts.eights()
    n_candidates = length - gram + 1
    n_windows = len(grams) - length + 1
    run_starts = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.int64)]
    for start in range(0, n_windows, _WINDOWS_PER_STEP):
        stop = min(start + _WINDOWS_PER_STEP, n_windows) + n_candidates - 1
        hashes = grams[start:stop] * HASH_MULTIPLIER & ~_POSITION_MASK
        minima = _sliding_minimum(
            hashes | np.arange(start, stop, dtype=np.uint64), n_candidates
        )
        change_points = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
        run_starts.append(start + change_points)
        minimizers.append((minima[change_points] & _POSITION_MASK).astype(np.int64))
    minimizers, first_indices = np.unique(np.concatenate(minimizers), return_index=True)
    bounds = np.append(np.concatenate(run_starts)[first_indices], n_windows)
    doc_indices = texts.owners(minimizers)
    run_starts = np.maximum(bounds[:-1], texts.starts[doc_indices])
    run_ends = np.minimum(bounds[1:], texts.stops[doc_indices] - length + 1)
    in_bounds = run_starts < run_ends
    buckets = hash_windows(grams, minimizers[in_bounds], eight_byte_offsets(gram))
    return doc_indices[in_bounds], run_starts[in_bounds], run_ends[in_bounds], buckets


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values

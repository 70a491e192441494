"""Pack documents into training sequences so that similar documents are adjacent."""

from bisect import bisect_right
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    repeat,
    sequence,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from tickerlake.llm.arrays import (
    HASH_MULTIPLIER,
    bounds_of,
    get_parent_indices,
    concat_ranges,
)
from tickerlake.llm.corpus import (
    KEY,
    doc_id,
    flat_map_arrow,
    keyed,
    store,
    with_struct_fields,
)
from tickerlake.llm.texts import TextBuffer, xxhash64
from tickerlake.llm.tokenizing import Encoder, ids_to_binary
from tickerlake.workspace import task_count

_VECTOR_BITS = 9
_KEY_BITS = 60
_TOKENS_PER_KEY = 512
_SORT_COLUMNS = ["curve_key", *KEY, "row"]
_PIECES_SCHEMA = (
    "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 4096,
    dimensions: int = 4,
) -> DataFrame:
    """Concatenate documents in Hilbert curve order and split the tokens into sequences.

    Each document is encoded as its token ids followed by `end_id`. Its Hilbert key comes from its
    hashed token counts, projected down to `dimensions`. Every sequence except the last is full.
    Returns one row per document piece: `doc_id`, `curve_key`, `start` (within the document),
    `length`, `doc_tokens`, `sequence_id`, `offset` (within the sequence) and `token_ids`
    (little-endian unsigned 32-bit integers).

    Ties on the Hilbert key are broken by id, so the sort can spread them across tasks. A null or
    empty text encodes to just `end_id`, duplicate rows are each packed, long texts span multiple
    sequences, and other columns are ignored.
    """
    if sequence_length < 1 or not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"sequence_length must be positive, and dimensions 2 to {_KEY_BITS}"
        )
    encoder = Encoder(docs.sparkSession, tokenizer_file, end_id)
    id_dtype = np.min_scalar_type(encoder.n_ids - 1)
    encoded = flat_map_arrow(
        keyed(docs, doc_id=doc_id()),
        partial(_encode_and_locate, encoder, id_dtype, dimensions),
        "curve_key bigint, n_tokens bigint, ids binary",
        keep=[*KEY, "doc_id"],
    )
    # Materialize the row ids before using them, so a task retry cannot change them.
    encoded = store(encoded.withColumn("row", monotonically_increasing_id()))
    positioned = _sort_and_assign_positions(encoded).select(
        "doc_id", "curve_key", "ids", "position"
    )
    return flat_map_arrow(
        positioned,
        partial(_split_at_sequence_boundaries, id_dtype, sequence_length),
        _PIECES_SCHEMA,
        ["doc_id", "curve_key"],
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per sequence with padded `token_ids`, `n_padding`, `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"),
        (sequence_length - F.sum("length")).cast("int").alias("n_padding"),
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), col("n_padding")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        concat(token_ids, padding).alias("token_ids"),
        "n_padding",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of `bits`-bit coordinates (Skilling, 2004)."""
    axes = [axis.astype(np.int64) for axis in points.T]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_invert = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - should_invert)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * should_invert
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code: XOR each with the previously decoded bit.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _encode_and_locate(
    encoder: Encoder, dtype: np.dtype, dimensions: int, text: pa.Array
):
    ids, bounds = encoder.encode(text)
    bits = _KEY_BITS // dimensions
    # Projections are roughly standard normal, so this sigmoid makes them roughly uniform on (0, 1).
    coordinates = 1 / (
        1 + np.exp(-1.7 * _project(ids, bounds, encoder.n_ids, dimensions))
    )
    keys = hilbert_keys(coordinates * (2**bits - 1), bits)
    yield np.arange(len(text)), [
        keys,
        np.diff(bounds),
        ids_to_binary(ids, bounds, dtype),
    ]


def _project(
    ids: np.ndarray, bounds: np.ndarray, vocab_size: int, dimensions: int
) -> np.ndarray:
    """Project sqrt-scaled, L2-normalized hashed token counts with a fixed random sign matrix.

    The sums use integer arithmetic, so a text maps to the same point regardless of chunking.
    """
    n_buckets = 1 << _VECTOR_BITS
    buckets = (
        np.arange(vocab_size, dtype=np.uint64) * HASH_MULTIPLIER >> 64 - _VECTOR_BITS
    ).astype(np.int16)
    counts = [
        np.bincount(doc_buckets, minlength=n_buckets)
        for doc_buckets in np.split(buckets[ids], bounds[1:-1])
    ]
    vectors = np.rint(16 * np.sqrt(counts)).astype(np.int64)
    random_bits = xxhash64(b"%d" % bucket for bucket in range(n_buckets)).view(np.int64)
    signs = 2 * (random_bits[:, None] >> np.arange(dimensions) & 1) - 1
    return vectors @ signs / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _sort_and_assign_positions(encoded: DataFrame) -> DataFrame:
    """Range-partition and sort the documents, adding each one's global token offset as `position`.

    Partition boundaries and token totals are computed from the keys alone, one row per partition,
    so the tokens are shuffled only once and each task knows its base offset. Long documents cluster
    in parts of the curve, so keys are repeated in proportion to token count to avoid skew.
    """
    token_offsets = sequence(lit(0), col("n_tokens") - 1, lit(_TOKENS_PER_KEY))
    keys = encoded.select(
        *_SORT_COLUMNS, "n_tokens", explode(token_offsets).alias("skipped")
    )
    keys = keys.repartitionByRange(task_count(encoded.sparkSession), *_SORT_COLUMNS)
    by_partition = keys.withColumn("part", spark_partition_id()).groupBy("part")
    n_tokens = when(col("skipped") == 0, col("n_tokens"))
    totals = by_partition.agg(F.min(struct(_SORT_COLUMNS)), F.sum(n_tokens))
    partition_stats = sorted(totals.drop("part").collect())
    min_keys = [tuple(min_key) for min_key, _ in partition_stats]
    base_offsets = bounds_of([total for _, total in partition_stats])

    @arrow_udf("struct<part: int, base: bigint>")
    def assign_partition(*key_columns: pa.Array) -> pa.Array:
        keys = zip(*(column.to_pylist() for column in key_columns))
        partition_ids = np.array(
            [bisect_right(min_keys, key) - 1 for key in keys], np.int32
        )
        return pa.StructArray.from_arrays(
            [partition_ids, base_offsets[partition_ids]], ["part", "base"]
        )

    partitioned = with_struct_fields(
        encoded, assign_partition(*_SORT_COLUMNS)
    ).repartitionById(max(len(min_keys), 1), "part")
    running_window = (
        Window.partitionBy("part")
        .orderBy(_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_tokens = F.sum("n_tokens").over(running_window) - col("n_tokens")
    return partitioned.withColumn("position", col("base") + preceding_tokens)


def _split_at_sequence_boundaries(
    dtype: np.dtype, sequence_length: int, ids: pa.Array, position: pa.Array
):
    documents = TextBuffer(ids, after=b"")
    doc_starts = position.to_numpy()
    doc_lengths = np.diff(documents.bounds) // dtype.itemsize
    first_sequence_ids = doc_starts // sequence_length
    n_pieces = (
        (doc_starts + doc_lengths - 1) // sequence_length - first_sequence_ids + 1
    )
    row_indices = get_parent_indices(n_pieces)
    sequence_ids = concat_ranges(first_sequence_ids, n_pieces)
    starts = np.maximum(sequence_ids * sequence_length, doc_starts[row_indices])
    lengths = (
        np.minimum(
            (sequence_ids + 1) * sequence_length,
            (doc_starts + doc_lengths)[row_indices],
        )
        - starts
    )
    token_ids = ids_to_binary(np.frombuffer(documents.raw, dtype), bounds_of(lengths))
    offsets = starts % sequence_length
    yield row_indices, [
        starts - doc_starts[row_indices],
        lengths,
        doc_lengths[row_indices],
        sequence_ids,
        offsets,
        token_ids,
    ]

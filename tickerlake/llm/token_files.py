"""Read and write token files, bit-packed to the minimum width the vocabulary requires.

A folder contains `part-<n>.tokens` files in document order and a Parquet `manifest` table, which
is written last. Each file has this layout, with index and footer values as little-endian int64:

    blocks         token ids of `width` bits, least significant bit first; blocks are byte-aligned
    block bounds   the token offset of each block, followed by the total token count
    block offsets  the byte offset of each block, followed by the end offset of the last block
    text bounds    the token offset of each document, followed by the total token count
    document ids   in ascending order; documents with a null id come last and have no entry
    footer         width, block count, document count, document id count and magic bytes
"""

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col

from tickerlake import storage
from tickerlake.llm.arrays import bounds_of, split_by_size
from tickerlake.llm.corpus import split_into_chunks, doc_id, keyed
from tickerlake.llm.tokenizing import Encoder, ids_to_binary
from tickerlake.workspace import qualify_path, task_count

_MAGIC_BYTES = b"TLTOKEN1"
_FOOTER_FORMAT = "<4q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_IDS_PER_READ = 1 << 20
_FILE_STATS_SCHEMA = (
    "part int, n_docs bigint, n_tokens bigint, first_id bigint, last_id bigint"
)


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack the low `width` bits of each id contiguously. Supports widths up to 32."""
    as_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    bits = np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_bits(
    packed: bytes, width: int, count: int, bit_offset: int = 0
) -> np.ndarray:
    """Unpack `count` ids starting at `bit_offset` by shifting and masking one 64-bit word each."""
    words = np.ndarray(len(packed), "<i8", packed + bytes(8), strides=(1,))
    bit_positions = np.arange(bit_offset, bit_offset + count * width, width)
    return (words[bit_positions >> 3] >> (bit_positions & 7) & (1 << width) - 1).astype(
        np.uint32
    )


class TokenFileReader:
    """Random-access reader for an open token file. Only the index is loaded eagerly."""

    def __init__(self, stream: pa.NativeFile):
        index_end = stream.size() - _FOOTER_BYTES
        footer = stream.read_at(_FOOTER_BYTES, max(index_end, 0))
        if index_end < 0 or not footer.endswith(_MAGIC_BYTES):
            raise ValueError("Not a token file, or one that was cut short")
        self.width, n_blocks, n_docs, n_doc_ids, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        table_ends = np.cumsum([n_blocks + 1, n_blocks + 1, n_docs + 1, n_doc_ids])
        index = np.frombuffer(
            stream.read_at(8 * table_ends[-1], index_end - 8 * table_ends[-1]), "<i8"
        )
        tables = np.split(index, table_ends[:-1])
        self._block_bounds, self._offsets, self.doc_bounds, self.doc_ids = tables
        self._stream = stream

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions `[start, stop)`, fetching only the required bytes."""
        if not 0 <= start <= stop <= self._block_bounds[-1]:
            raise IndexError(f"The file has no ids {start} to {stop}")
        chunks = [np.empty(0, np.uint32)]
        block = np.searchsorted(self._block_bounds, start, side="right") - 1
        while start < stop:
            count = min(stop, self._block_bounds[block + 1]) - start
            byte_offset, bit_offset = divmod(
                (start - self._block_bounds[block]) * self.width, 8
            )
            n_bytes = (bit_offset + count * self.width + 7) // 8
            packed = self._stream.read_at(n_bytes, self._offsets[block] + byte_offset)
            chunks.append(unpack_bits(packed, self.width, count, bit_offset))
            start, block = start + count, block + 1
        return np.concatenate(chunks)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    ids_per_block: int = 1 << 16,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and write them in document id order.

    Each task tokenizes one range partition and streams it to a file that is committed atomically,
    so task retries are safe. Returns the manifest, with each file's `part`, `n_docs`, `n_tokens`,
    `first_id`, `last_id` and `start` (its global token offset). Raises `FileExistsError` if the
    folder already has a manifest.

    Null or empty text encodes to `end_id` alone, duplicate rows are preserved, and other columns
    are ignored. Empty input produces an empty manifest and no token files.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if storage.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds token files already")
    encoder = Encoder(spark, tokenizer_file, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        first_batch = next(batches, None)
        if first_batch is not None:
            with storage.create_file(_file_path(folder, part)) as stream:
                stats = _write_file(
                    stream, chain([first_batch], batches), encoder, ids_per_block
                )
            columns = {
                name: pa.array([value], pa.int64()) for name, value in stats.items()
            }
            yield pa.record_batch({"part": pa.array([part], pa.int32()), **columns})

    sort_keys = [asc_nulls_last("id"), asc("variant")]
    partitioned_df = keyed(docs, id=doc_id()).repartitionByRange(
        task_count(spark), *sort_keys
    )
    stats_df = (
        partitioned_df.sortWithinPartitions(*sort_keys)
        .select("id", "text")
        .mapInArrow(write_partition, _FILE_STATS_SCHEMA)
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    stats_df.withColumn("start", token_offset).write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_token_files(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    `token_ids` is a binary column of little-endian uint32 values. The inclusive `id_range` filters
    on document id and prunes the read to the matching files and byte ranges.
    """
    folder = qualify_path(spark, folder)
    manifest_df = _read_manifest(spark, folder)
    if id_range:
        manifest_df = manifest_df.filter(
            (col("last_id") >= id_range[0]) & (col("first_id") <= id_range[1])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with storage.open_native(_file_path(folder, entry["part"])) as stream:
                yield from _read_file(TokenFileReader(stream), entry["start"], id_range)

    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return manifest_df.repartition(task_count(spark)).mapInArrow(read_partition, schema)


def _file_path(folder: str, part: int) -> str:
    return f"{folder}/part-{part:06d}.tokens"


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_FILE_STATS_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def _write_file(
    stream: pa.NativeFile, batches, encoder: Encoder, ids_per_block: int
) -> dict:
    width = max(encoder.n_ids - 1, 1).bit_length()
    block_sizes = []
    block_bytes = []
    doc_sizes = []
    doc_ids = []
    for batch in batches:
        doc_ids.append(batch["id"].drop_null().to_numpy().copy())
        for row_slice in split_into_chunks(batch["text"]):
            ids, bounds = encoder.encode(batch["text"][row_slice])
            doc_sizes.append(np.diff(bounds))
            for block in np.split(ids, range(ids_per_block, len(ids), ids_per_block)):
                block_sizes.append(len(block))
                block_bytes.append(stream.write(pack_bits(block, width)))
    doc_sizes = np.concatenate(doc_sizes)
    doc_ids = np.concatenate(doc_ids)
    index = [*map(bounds_of, (block_sizes, block_bytes, doc_sizes)), doc_ids]
    stream.write(np.concatenate(index).astype("<i8").tobytes())
    stream.write(
        struct.pack(
            _FOOTER_FORMAT,
            width,
            len(block_sizes),
            len(doc_sizes),
            len(doc_ids),
            _MAGIC_BYTES,
        )
    )
    return {
        "n_docs": len(doc_sizes),
        "n_tokens": doc_sizes.sum(),
        "first_id": doc_ids[0] if len(doc_ids) else None,
        "last_id": doc_ids[-1] if len(doc_ids) else None,
    }


def _read_file(
    reader: TokenFileReader, token_offset: int, id_range
) -> Iterator[pa.RecordBatch]:
    start_doc = 0
    stop_doc = len(reader.doc_bounds) - 1
    doc_ids = pa.concat_arrays(
        [pa.array(reader.doc_ids), pa.nulls(stop_doc - len(reader.doc_ids), "int64")]
    )
    if id_range:
        start_doc = np.searchsorted(reader.doc_ids, id_range[0])
        stop_doc = np.searchsorted(reader.doc_ids, id_range[1], side="right")
    for row_slice in split_by_size(
        np.diff(reader.doc_bounds[start_doc : stop_doc + 1]), _IDS_PER_READ
    ):
        bounds = reader.doc_bounds[
            start_doc + row_slice.start : start_doc + row_slice.stop + 1
        ]
        token_ids = ids_to_binary(
            reader.read(bounds[0], bounds[-1]), bounds - bounds[0]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start_doc:][row_slice],
                "start": token_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "token_ids": token_ids.cast(pa.binary()),
            }
        )

"""Validate downloaded zip archives and read their CSV members without extracting them to disk.

Archives are described by a manifest of `archive_id` (higher is newer within a dataset), `dataset`,
`topic`, `path` and `size_bytes`. They are read in place using seeks, so the members of a large
archive are distributed across tasks and no archive is ever fully loaded into memory.
"""

import hashlib
import zipfile
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, groupby
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    inline_outer,
    lit,
    regexp_replace,
    when,
)

from tickerlake.operators.file_tasks import map_files, split_by_size, spread, try_read
from tickerlake.operators.numbering import number_rows
from tickerlake.schemas import STOCK_TOPIC
from tickerlake.sinks.problems import problems
from tickerlake.sources.csv_blocks import (
    BLOCK_BYTES,
    Block,
    CsvBlocks,
    read_header,
    read_records,
    parse_block,
)
from tickerlake.sources.listing import list_datasets
from tickerlake.storage import file_info, open_buffered
from tickerlake.workspace import materialize, qualify_path

SPLIT_BYTES = 32 << 20

_ARCHIVE_COLUMNS = ("archive_id", "dataset", "topic", "path")
_MEMBER_COLUMNS = ("member", "size_bytes", "sha256")
_MEMBER_SCHEMA = "struct<member: string, size_bytes: bigint, sha256: string>"


def list_archives(
    spark: SparkSession, root: str, topic: str = STOCK_TOPIC
) -> DataFrame:
    """Return the manifest of a download directory, with `archive_id` ordered by download time.

    Each `<dataset>/<anything>.zip` or `<dataset>.zip` is one download of that dataset. `root`
    can also be a single archive.
    """
    root = qualify_path(spark, root)
    if (info := file_info(root)).is_file:
        archive_row = (1, info.base_name.removesuffix(".zip"), topic, root, info.size)
        return spark.createDataFrame([archive_row], [*_ARCHIVE_COLUMNS, "size_bytes"])
    zip_files = list_datasets(spark, root).filter(col("object_name").endswith(".zip"))
    stem = regexp_replace("object_name", r"\.zip\z", "")
    dataset = when(col("dataset") == "", stem).otherwise(col("dataset"))
    archives = materialize(
        zip_files.withColumns({"dataset": dataset, "topic": lit(topic)})
    )
    numbered_df = number_rows(
        archives, ["topic"], ["modified_ns", "file_path"], "archive_id"
    )
    return numbered_df.select(*_ARCHIVE_COLUMNS, "size_bytes")


def check_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Validate each archive and list its `member` files with uncompressed `size_bytes` and `sha256`.

    `status` is `damaged` if the archive cannot be opened or any member fails its checksum, with the
    reason in `error`. A dataset's latest intact archive is `current` and the others are
    `superseded`. A damaged or empty archive produces a single row with a null `member`.
    """
    splits = split_by_size(
        archives.select(*_ARCHIVE_COLUMNS, "size_bytes"), split_bytes
    )
    added_schema = f"members array<{_MEMBER_SCHEMA}>, error string"
    splits = spread(splits, "path", piece="split_no")
    checked_df = materialize(
        map_files(splits, _check_splits, [*_ARCHIVE_COLUMNS, "split_no"], added_schema)
    )
    is_intact = col("error").isNull()
    # This window processes one small row per archive, regardless of its size or member count.
    latest_id = F.max(when(is_intact, col("archive_id"))).over(
        Window.partitionBy("dataset")
    )
    status = (
        when(~is_intact, "damaged")
        .when(col("archive_id") == latest_id, "current")
        .otherwise("superseded")
    )
    status_df = checked_df.groupBy("dataset", "archive_id").agg(
        F.max("error").alias("error"), F.sum(F.size("members")).alias("n_members")
    )
    status_df = status_df.withColumn("status", status)
    has_usable_members = is_intact & (col("n_members") > 0)
    keep_split = when(has_usable_members, F.size("members") > 0).otherwise(
        col("split_no") == 0
    )
    splits = (
        checked_df.drop("error")
        .join(status_df, ["dataset", "archive_id"])
        .filter(keep_split)
    )
    members = inline_outer(when(has_usable_members, col("members")))
    return materialize(splits.select(*_ARCHIVE_COLUMNS, members, "error", "status"))


def find_damaged_archives(members: DataFrame) -> DataFrame:
    """Return a problem record for each damaged archive in the output of `check_archives`."""
    return problems(
        members.filter(col("status") == "damaged"),
        format_string("archive %d of %s", "archive_id", "dataset"),
        concat(lit("damaged, so none of its members is used; "), "error"),
    )


def require_intact(members: DataFrame) -> DataFrame:
    """Return the output of `check_archives` unchanged, or raise if any archive is damaged."""
    damaged = members.filter(col("status") == "damaged").first()
    if damaged is not None:
        raise ValueError(f"{damaged.path} is damaged: {damaged.error}")
    return members


def member_blocks(
    members: DataFrame, keep: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> CsvBlocks:
    """Return the CSV blocks of the given members, skipping members without a header.

    A compressed member can only be decompressed sequentially, so a single task first streams each
    large member and splits it into raw blocks, which are then repartitioned for parallel parsing.
    """
    members = members.select(*dict.fromkeys([*keep, "path", "member", "size_bytes"]))
    is_large = col("size_bytes") > block_bytes
    raw_blocks = map_files(
        spread(members.filter(is_large), "path", "member"),
        partial(_split_members_into_blocks, block_bytes),
        members.columns,
        "block_no int, column_names array<string>, records binary",
    )
    block_sources = members.filter(~is_large).unionByName(
        raw_blocks, allowMissingColumns=True
    )
    repartitioned_df = spread(block_sources, "path", "member", piece="block_no")
    sorted_df = repartitioned_df.sortWithinPartitions("block_no", "path")
    return CsvBlocks(sorted_df, partial(_fetch_blocks, block_bytes), keep)


def open_members(members: Iterator[dict]) -> Iterator[tuple[dict, BinaryIO]]:
    """Yield each member's row and byte stream within a task. Fastest when sorted by `path`."""
    for path, rows in groupby(members, key=lambda row: row["path"]):
        with open_buffered(path) as file, zipfile.ZipFile(file) as archive:
            for row in rows:
                with archive.open(row["member"]) as stream:
                    yield row, stream


def _split_members_into_blocks(
    block_bytes: int, members: Iterator[dict]
) -> Iterator[dict]:
    for member, stream in open_members(members):
        column_names = read_header(stream)
        for block_no in count() if column_names else ():
            records = read_records(stream, block_bytes)
            if block_no > 0 and not records:
                break
            yield {
                **member,
                "block_no": block_no,
                "column_names": column_names,
                "records": records,
            }


def _fetch_blocks(block_bytes: int, places: Iterator[dict]) -> Iterator[Block]:
    for is_whole_member, rows in groupby(
        places, key=lambda row: row["block_no"] is None
    ):
        for block in (
            _split_members_into_blocks(block_bytes, rows) if is_whole_member else rows
        ):
            records = block.pop("records")
            yield parse_block(
                block,
                block["block_no"],
                block["column_names"],
                records,
                is_whole_member,
            )


def _check_splits(splits: Iterator[dict]) -> Iterator[dict]:
    for split in splits:
        digests, error = try_read(split["path"], partial(_hash_members, split))
        yield {**split, "members": digests or [], "error": error}


def _hash_members(split: dict) -> list[dict]:
    """Hash the members assigned to a split. Reading each to EOF also verifies its checksum."""
    digests = []
    with open_buffered(split["path"]) as file, zipfile.ZipFile(file) as archive:
        for entry in archive.infolist()[split["split_no"] :: split["n_splits"]]:
            sha256, size = hashlib.sha256(), 0
            with archive.open(entry) as stream:
                while chunk := stream.read(1 << 20):
                    sha256.update(chunk)
                    size += len(chunk)
            if not entry.is_dir():
                metadata = (entry.filename, size, sha256.hexdigest())
                digests.append(dict(zip(_MEMBER_COLUMNS, metadata)))
    return digests

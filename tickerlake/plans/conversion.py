"""Convert CSV files to Parquet tables, inferring each file's schema independently."""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, from_json, size, when
from pyspark.sql.types import StructType

from tickerlake.functions.names import strip_suffix
from tickerlake.operators.joins import drop_overlapping_columns
from tickerlake.sinks.file_tables import (
    WRITE_RESULT_SCHEMA,
    FileTableWriter,
    describe_tables,
    has_receipts,
)
from tickerlake.sinks.problems import table_problems_dir
from tickerlake.sinks.writers import ERROR_IF_EXISTS, write_parquet
from tickerlake.sources.csv_blocks import Block, CsvBlocks, file_blocks
from tickerlake.sources.csv_types import (
    PROFILE_SCHEMA,
    profile_block,
    merge_block_profiles,
    cast_block,
)
from tickerlake.sources.listing import list_datasets
from tickerlake.sources.readers import read_csv
from tickerlake.workspace import materialize

_LOG = logging.getLogger("tickerlake")

BlockReader = Callable[[DataFrame, Sequence[str]], CsvBlocks]


def csv_to_parquet(
    spark: SparkSession,
    src: str,
    dest: str,
    schema: StructType | str | None = None,
    mode: str = ERROR_IF_EXISTS,
    **options,
) -> DataFrame | None:
    """Convert one CSV table to Parquet and read it back. Non-CSV paths are logged and skipped.

    Malformed records are dropped and reported next to `dest`. `options` are passed to `read_csv`.
    """
    if not src.endswith(".csv"):
        _LOG.warning("%s: not a CSV file, so it is skipped", src)
        return None
    df = read_csv(
        spark, src, schema, **{"problems_dir": table_problems_dir(dest), **options}
    )
    return write_parquet(df, dest, mode)


def csv_dir_to_parquet(
    spark: SparkSession,
    src: str,
    lake: str,
    dataset: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Convert every CSV in the dataset directories of `src` to `<lake>/<dataset>/<stem>.parquet`.

    If `dataset` is given, `src` is treated as that dataset's directory. Each run converts only new,
    changed or unfinished files, up to `stop_after` files if set.

    Returns one row per file, with a `status` of `converted`, `skipped` (not a CSV), `empty` (no
    header) or, after an early stop, `unfinished`. Converted files also have the table metadata
    returned by `convert_to_tables`.
    """
    files = materialize(list_datasets(spark, src, dataset))
    is_csv = col("object_name").endswith(".csv")
    version = concat_ws("@", "size_bytes", "modified_ns")
    sources = with_target_paths(files.filter(is_csv), "object_name").withColumn(
        "version", version
    )
    tables = convert_to_tables(sources, file_blocks, lake, stop_after)
    table_metadata = drop_overlapping_columns(tables, files, "path")
    status = (
        when(~is_csv, "skipped")
        .when(col("target").isNotNull(), "converted")
        .otherwise("empty" if stop_after is None else "unfinished")
    )
    return files.join(table_metadata, "path", "left").withColumn("status", status)


def with_target_paths(sources: DataFrame, name_col: str) -> DataFrame:
    """Add the lake-relative `target` path, `<dataset>/<stem>.parquet`, derived from `name_col`."""
    stem = strip_suffix(col(name_col), ".csv")
    return sources.withColumn("target", format_string("%s/%s.parquet", "dataset", stem))


def convert_to_tables(
    sources: DataFrame,
    read_blocks: BlockReader,
    lake: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Write each source CSV to its `target`, skipping targets already at the source's `version`.

    Data rows are not shuffled. Malformed records are dropped and duplicates are kept.

    Returns the sources that have a table, with `n_malformed` and the `location`, `columns`,
    `n_columns` and `n_rows` read back from that table. Files without a header produce no table.
    """
    receipt = from_json("receipt", "version string, n_malformed bigint")
    is_up_to_date = receipt["version"].eqNullSafe(col("version"))

    spark, pending = sources.sparkSession, sources
    if has_receipts(spark, lake):
        pending = (
            describe_tables(sources, lake)
            .filter(~is_up_to_date)
            .select(sources.columns)
        )
    if stop_after is not None:
        pending = pending.limit(stop_after)
    if pending is not sources:
        pending = materialize(pending)
    _write_tables(pending, read_blocks, FileTableWriter(spark, lake))

    tables = describe_tables(sources, lake).filter(is_up_to_date)
    counts = {"n_columns": size("columns"), "n_malformed": receipt["n_malformed"]}
    return materialize(tables.withColumns(counts).drop("receipt", "version"))


def _write_tables(
    sources: DataFrame, read_blocks: BlockReader, writer: FileTableWriter
) -> None:
    """Infer each file's schema, then write its blocks. Multi-block files need a second pass."""

    def write_block(block: Block, profile: dict) -> dict:
        table = {name: block.file[name] for name in ("target", "version")}
        table["receipt"] = json.dumps({**table, "n_malformed": profile["n_malformed"]})
        rows = cast_block(block, profile["column_types"])
        return table | writer.write_part(
            table, block.block_no, rows, block.is_whole_file
        )

    def profile_and_maybe_write(block: Block) -> dict:
        profile = profile_block(block)
        if block.is_whole_file:
            write_block(block, profile)
        return {**profile, "is_written": block.is_whole_file}

    blocks = read_blocks(sources, sources.columns)
    profiles = blocks.summarise(
        profile_and_maybe_write, f"{PROFILE_SCHEMA}, is_written boolean"
    )
    large_files = materialize(
        merge_block_profiles(profiles.filter("NOT is_written"), sources.columns)
    )
    if not large_files.isEmpty():
        blocks = read_blocks(large_files, large_files.columns)
        result_schema = f"receipt string, {WRITE_RESULT_SCHEMA}"
        writer.finish(
            blocks.summarise(
                lambda block: write_block(block, block.file), result_schema
            )
        )

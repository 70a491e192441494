"""Jobs that publish, repair, register and compact a lake of per-stock Parquet files."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    concat,
    format_string,
    get,
    least,
    lit,
    lower,
    min_by,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)

from tickerlake.functions.names import strip_suffix
from tickerlake.functions.values import DATE_FORMATS
from tickerlake.operators.columns import add_year, to_struct_type
from tickerlake.plans.history import stock_history
from tickerlake.schemas import (
    COMPANY_FIELDS,
    DATE_FIELD,
    PRICE_COLUMNS,
    PRICE_FIELDS,
    REPAIRED_SCHEMA,
    Field,
)
from tickerlake.sinks.catalog import register_external_tables, with_table_names
from tickerlake.sinks.file_tables import (
    TABLE_COLUMNS,
    WRITE_RESULT_SCHEMA,
    FileTableWriter,
    list_table_files,
)
from tickerlake.sinks.problems import (
    problems,
    table_problems_dir,
    lake_problems_dir,
    report_problems,
)
from tickerlake.sinks.writers import ERROR_IF_EXISTS, write_parquet, write_table
from tickerlake.sources.listing import discover_files
from tickerlake.sources.parquet_files import (
    inspect_parquet,
    is_readable,
    find_unreadable_files,
)
from tickerlake.sources.parquet_union import union_files
from tickerlake.storage import exists, move
from tickerlake.workspace import unique_name, materialize, qualify_path

ROWS_PER_REPAIRED_PART = 250_000
ROWS_PER_COMPACTED_FILE = 2_000_000


def inspect_lake(
    spark: SparkSession,
    root: str,
    problems_dir: str | None = None,
    dataset: str | None = None,
    verify_pages: bool = True,
) -> DataFrame:
    """Discover and inspect the Parquet files under `root`.

    Unreadable files are reported under `problems_dir`, which defaults to a directory in the lake.
    """
    discovered = discover_files(spark, root, dataset=dataset).filter(
        col("file_role") != "ignored"
    )
    files = inspect_parquet(discovered, verify_pages)
    report_problems(
        find_unreadable_files(files), problems_dir or lake_problems_dir(root)
    )
    return files


def _strip_part_suffix(name: str) -> Column:
    """Map `<table>.parquet/part-*` to `<table>.parquet`, leaving other paths unchanged."""
    return regexp_replace(name, r"(?<=\.parquet)/part-[^/]*\z", "")


def price_files(files: DataFrame) -> DataFrame:
    """Return the readable price files from the output of `inspect_lake`."""
    return files.filter(is_readable() & (col("file_role") == "prices"))


def matches_field_header(name: Column, field: Field) -> Column:
    """Check whether a column name matches one of the field's headers, ignoring case."""
    return lower(name).isin([header.lower() for header in field.headers])


def publish_history(
    spark: SparkSession,
    source_dir: str,
    output: str,
    mode: str = ERROR_IF_EXISTS,
    per_dataset: bool = False,
    part_folders: bool = True,
    keep_date: bool = False,
    wide_types: bool = False,
    verify_pages: bool = True,
    problems_dir: str | None = None,
    **options,
) -> None:
    """Union the price files under `source_dir`, join the metadata file and publish the history.

    By default the directory is one dataset, and missing prices or metadata raise an error. With
    `per_dataset`, each subdirectory is a dataset with its own history, identified by a leading
    `dataset` column, and incomplete datasets are reported. Problems are written to `problems_dir`,
    by default next to the output `path` or in the session's warehouse directory.

    `verify_pages` is passed to `inspect_parquet`; `part_folders`, `keep_date` and `wide_types` to
    `lake_history`; and `mode` and `options` (e.g. `partition_by`, `connector`) to `write_table`.
    """
    base_path = (
        options.get("path") or f"{spark.conf.get('spark.sql.warehouse.dir')}/_{output}"
    )
    problems_dir = problems_dir or table_problems_dir(base_path)
    dataset = None if per_dataset else source_dir
    files = inspect_lake(spark, source_dir, problems_dir, dataset, verify_pages)
    incomplete_datasets = _find_incomplete_datasets(files)
    if per_dataset:
        report_problems(incomplete_datasets, problems_dir)
    elif (problem_row := incomplete_datasets.first()) is not None or files.isEmpty():
        raise ValueError(
            f"{source_dir} {problem_row.problem if problem_row else 'holds no files'}"
        )
    history = lake_history(files, part_folders, keep_date, wide_types)
    write_table(
        history if per_dataset else history.drop("dataset"), output, mode, **options
    )


def lake_history(
    files: DataFrame,
    part_folders: bool = True,
    keep_date: bool = False,
    wide_types: bool = False,
) -> DataFrame:
    """Build each dataset's history from inspected files, breaking date ties by file and position.

    If a dataset has several metadata files, the one whose name sorts last is used. With
    `part_folders`, the part files in a `<name>.parquet` directory, as written by Spark and the
    ingest jobs, are treated as one file. `keep_date` and `wide_types` are passed to `stock_history`.
    """
    table_name = (
        _strip_part_suffix("object_name") if part_folders else col("object_name")
    )
    metadata = files.filter(is_readable() & (col("file_role") == "metadata"))
    last_tables = metadata.groupBy("dataset").agg(F.max(table_name).alias("last_table"))
    company_files = metadata.join(last_tables, "dataset").filter(
        table_name == col("last_table")
    )
    companies = union_files(
        company_files, ["dataset", "object_name"], COMPANY_FIELDS
    ).withColumnsRenamed(
        {"object_name": "company_file", "position": "company_position"}
    )
    return stock_history(
        union_files(price_files(files), ["dataset", "object_name"]),
        materialize(companies),
        keep_date,
        wide_types,
        within=["dataset"],
        tiebreak=["object_name", "position", "company_file", "company_position"],
    )


def _find_incomplete_datasets(files: DataFrame) -> DataFrame:
    readable_roles = collect_set(when(is_readable(), col("file_role")))
    datasets = files.groupBy("dataset").agg(
        array_except(lit(["prices", "metadata"]), readable_roles).alias("lacking")
    )
    message = concat(lit("has no readable file of "), array_join("lacking", " or "))
    return problems(datasets.filter(size("lacking") > 0), "dataset", message)


def union_by_position(
    files: DataFrame, keep: Sequence[str], problems_dir: str
) -> DataFrame:
    """Union the 15-column price files by position, and report those with any other column count.

    `misplaced` flags rows from files where the positional mapping gives a column the wrong name.
    """
    files = price_files(files)
    has_expected_width = size("columns") == len(PRICE_FIELDS)
    message = format_string(
        "has %d columns, so it is not merged by position", size("columns")
    )
    report_problems(
        problems(files.filter(~has_expected_width), "path", message), problems_dir
    )
    header_matches = [
        matches_field_header(get("columns.name", i), field)
        for i, field in enumerate(PRICE_FIELDS)
    ]
    flagged_files = files.filter(has_expected_width).withColumn(
        "misplaced", ~least(*header_matches)
    )
    rows = union_files(flagged_files, [*keep, "misplaced"], by="position")
    return rows.select(*keep, *PRICE_COLUMNS, "misplaced")


def repair_schema(
    spark: SparkSession,
    src: str,
    dest: str,
    date_formats: Sequence[str] = DATE_FORMATS,
    overwrite: bool = False,
) -> DataFrame:
    """Rewrite the price files under `src` whose date column is missing or is not a date type.

    Each is copied to `<stem>_converted.parquet` with the declared schema, at the same relative
    path under `dest`. `dest` must be outside `src`, or the copies would be read as extra price
    data. Nothing is written if any copy already exists, unless `overwrite` is set.

    Returns a manifest of the copies, with the `file_path` of each source file.
    """
    _require_dest_outside_src(spark, src, dest)
    check_conflicts = not overwrite and exists(qualify_path(spark, dest))
    has_typed_date = F.exists(
        "columns",
        lambda column: matches_field_header(column["name"], DATE_FIELD)
        & (column["kind"] == "date"),
    )
    target = concat(
        strip_suffix(col("file_path"), ".parquet"), lit("_converted.parquet")
    )
    files_to_repair = price_files(
        inspect_lake(spark, src, lake_problems_dir(dest))
    ).filter(~has_typed_date)
    files_to_repair = files_to_repair.withColumn("target", target)
    targets = files_to_repair.select("file_path", "target")
    if (
        check_conflicts
        and (existing := list_table_files(targets, dest).first()) is not None
    ):
        raise FileExistsError(
            f"{existing.path} exists; pass overwrite=True to replace it"
        )
    _write_repaired(files_to_repair, FileTableWriter(spark, dest), date_formats)
    return list_table_files(targets, dest)


def _write_repaired(
    files_to_repair: DataFrame, writer: FileTableWriter, date_formats: Sequence[str]
) -> None:
    """Read, cast and write each file chunk in the same task to avoid shuffling rows."""
    write_plan = files_to_repair.withColumn(
        "receipt", to_json(struct("target", "path"))
    )
    file_columns = [*TABLE_COLUMNS, "n_rows"]
    data_columns = to_struct_type(REPAIRED_SCHEMA).names
    # Add a placeholder row for each empty file so that it still produces an output file.
    placeholders = write_plan.filter("n_rows = 0").select(
        *file_columns, lit(0).alias("position")
    )
    rows = union_files(write_plan, file_columns, date_formats=date_formats)
    rows = rows.unionByName(placeholders, allowMissingColumns=True)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_contiguous_chunks(batches):
            table_info = (
                chunk.select([*file_columns, "position"]).slice(0, 1).to_pylist()[0]
            )
            data = chunk.select(data_columns).slice(0, table_info["n_rows"])
            is_whole_file = data.num_rows == table_info["n_rows"]
            write_result = writer.write_part(
                table_info, table_info["position"], data, is_whole_file
            )
            yield pa.RecordBatch.from_pylist(
                [{c: table_info[c] for c in TABLE_COLUMNS} | write_result]
            )

    repaired = rows.select(*file_columns, "position", *repaired_columns())
    writer.finish(
        repaired.mapInArrow(
            write_partition, f"target string, receipt string, {WRITE_RESULT_SCHEMA}"
        )
    )


def _iter_contiguous_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup a partition's batches into bounded chunks of consecutive rows from a single file."""
    buffer, expected_start = [], None
    for batch in batches:
        positions = batch["position"].to_numpy()
        targets = batch["target"]
        is_chunk_start = positions % ROWS_PER_REPAIRED_PART == 0
        is_chunk_start[0] |= (targets[0].as_py(), positions[0]) != expected_start
        is_chunk_start[1:] |= np.diff(positions) != 1
        is_chunk_start[1:] |= pc.not_equal(targets[1:], targets[:-1]).to_numpy(
            zero_copy_only=False
        )
        for start, stop in pairwise(
            sorted({0, *np.flatnonzero(is_chunk_start).tolist(), len(batch)})
        ):
            if is_chunk_start[start] and buffer:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch[start:stop])
        expected_start = targets[-1].as_py(), positions[-1] + 1
    if buffer:
        yield pa.Table.from_batches(buffer)


def repaired_columns() -> list[Column]:
    """Return expressions that cast and rename the price columns to match `REPAIRED_SCHEMA`."""
    return [
        col(name).try_cast(field.dataType).alias(field.name)
        for name, field in zip(PRICE_COLUMNS, to_struct_type(REPAIRED_SCHEMA))
    ]


def register_lake(
    spark: SparkSession, root: str, prefix: str, part_folders: bool = True
) -> DataFrame:
    """Register each Parquet table under `root` as an external table in its dataset's namespace.

    With `part_folders`, a `<name>.parquet` directory of part files is one table; otherwise each
    file is its own table. Returns the tables with their `table_name` and a `status`: `registered`,
    `unreadable`, or `collision` if another table in the dataset resolves to the same name.
    """
    files = inspect_lake(spark, root)
    if part_folders:
        group_keys = (
            _strip_part_suffix(name).alias(name)
            for name in ("object_name", "file_path", "path")
        )
        error = F.max("error")
        files = files.groupBy("dataset", *group_keys).agg(
            F.sum("n_rows").alias("n_rows"),
            when(error.isNull(), min_by("columns", "path")).alias("columns"),
            error.alias("error"),
        )
    status = (
        when(~is_readable(), "unreadable")
        .when(col("collides"), "collision")
        .otherwise("registered")
    )
    candidates = with_table_names(files, "object_name", ".parquet").withColumn(
        "status", status
    )
    is_registered = col("status") == "registered"
    tables = candidates.filter(is_registered).withColumnRenamed("path", "location")
    register_external_tables(
        tables, prefix, root, datasets=files.select("dataset").distinct()
    )
    counts = {"n_columns": size("columns"), "n_rows": col("n_rows")}
    return candidates.withColumns(
        {name: when(is_registered, count) for name, count in counts.items()}
    )


def compact_lake(
    spark: SparkSession,
    src: str,
    dest: str,
    rows_per_file: int = ROWS_PER_COMPACTED_FILE,
) -> DataFrame:
    """Compact all price files under `src` into one table of large files at `dest`, and return it.

    A single shuffle keeps read parallelism independent of the number of output files, so each
    task reads only a few small files.
    The table is staged next to `dest` and moved into place only if its row count matches the
    total in the source Parquet footers.
    """
    dest = qualify_path(spark, dest)
    _require_dest_outside_src(spark, src, dest)
    if exists(dest):
        raise FileExistsError(f"{dest} exists")
    files = price_files(inspect_lake(spark, src, table_problems_dir(dest)))
    expected_count = files.agg(F.sum("n_rows")).first()[0] or 0
    n_files = max(1, math.ceil(expected_count / rows_per_file))
    rows = union_files(files, ["dataset"]).drop("position").repartition(n_files)
    staging_dir = unique_name(f"{dest}_draft")
    staged = write_parquet(rows, staging_dir)
    if (actual_count := staged.count()) != expected_count:
        raise RuntimeError(
            f"{staging_dir} has {actual_count} rows instead of {expected_count}, so it is not exposed"
        )
    move(staging_dir, dest)
    return spark.read.schema(staged.schema).parquet(dest)


def _require_dest_outside_src(spark: SparkSession, src: str, dest: str) -> None:
    if f"{qualify_path(spark, dest)}/".startswith(f"{qualify_path(spark, src)}/"):
        raise ValueError(
            f"{dest} lies inside {src}, where it would be read as more prices"
        )


def control_totals(prices: DataFrame) -> DataFrame:
    """Compute row counts, date ranges and sums per dataset, symbol and year for reconciliation."""
    return (
        add_year(prices)
        .groupBy("dataset", "symbol", "trade_year")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.sum("volume").alias("total_volume"),
            F.sum("turnover").alias("total_turnover"),
        )
    )

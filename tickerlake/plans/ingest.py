"""Ingest downloaded datasets into the lake, the raw zone and the catalog.

Every job reports unusable archives, leaves its input unmodified and is safe to rerun after an
interruption.
"""

import posixpath
import shutil
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    format_string,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType

from tickerlake.operators.file_tasks import for_each_file, map_files, spread
from tickerlake.plans.conversion import (
    convert_to_tables,
    csv_dir_to_parquet,
    with_target_paths,
)
from tickerlake.sinks.catalog import register_external_tables, with_table_names
from tickerlake.sinks.file_tables import has_receipts, archive_stale_tables
from tickerlake.sinks.problems import (
    problems,
    table_problems_dir,
    lake_problems_dir,
    report_problems,
)
from tickerlake.sinks.writers import ERROR_IF_EXISTS, SAVE_MODES
from tickerlake.sources.archives import (
    check_archives,
    find_damaged_archives,
    list_archives,
    member_blocks,
    open_members,
    require_intact,
)
from tickerlake.sources.csv_blocks import CSV_OPTIONS, file_blocks, read_header
from tickerlake.sources.csv_tables import (
    resolve_table_schema,
    list_csv_files,
    read_raw_columns,
)
from tickerlake.sources.listing import CONTROL_FOLDER
from tickerlake.storage import (
    create_file,
    exists,
    safe_join,
    make_folder,
    move,
    open_buffered,
)
from tickerlake.workspace import unique_name, materialize, qualify_path

# Table and file names for a dataset in the raw zone. They are stable across downloads, so a new
# copy replaces the previous one in a single rename.
RAW_TABLE = "raw"
RAW_FILE = "raw.csv"


def ingest_members(
    members: DataFrame, lake: str, prefix: str | None = None
) -> DataFrame:
    """Write each CSV in each dataset's current archive to `<lake>/<dataset>/<stem>.parquet`.

    `members` is the output of `check_archives`. Members whose content is already stored are not
    reconverted, and stale tables missing from the current download are archived, so the lake
    matches a fresh load. If a namespace `prefix` is given, the catalog is synced as well.

    Returns the table metadata from `convert_to_tables`, plus `table_name` and `registered`
    columns if `prefix` is given.
    """
    current_members = members.filter(col("status") == "current")
    is_csv = col("member").endswith(".csv")
    skipped = problems(
        current_members.filter(~is_csv),
        concat_ws("/", "dataset", "member"),
        "not a CSV file, so skipped",
    )
    report_problems(
        find_damaged_archives(members).unionByName(skipped), lake_problems_dir(lake)
    )
    sources = with_target_paths(current_members.filter(is_csv), "member").withColumn(
        "version", col("sha256")
    )
    convert = partial(convert_to_tables, sources, member_blocks, lake)
    return _replace_datasets(
        current_members.select("dataset").distinct(), convert, "member", lake, prefix
    )


def ingest_dataset(
    spark: SparkSession, src: str, lake: str, prefix: str | None = None
) -> DataFrame:
    """Load one dataset (a zip archive or a directory of CSV files) into `<lake>/<dataset>`.

    Replaces any previous load of the dataset, and registers its tables if a namespace `prefix` is
    given. Raises if the archive is corrupt. Returns one row per table, with its `dataset`,
    `location`, `n_columns`, `n_rows` and `n_malformed`.
    """
    if src.endswith(".zip"):
        members = require_intact(check_archives(list_archives(spark, src)))
        tables = ingest_members(members, lake, prefix)
    else:
        dataset = posixpath.basename(qualify_path(spark, src))

        def convert() -> DataFrame:
            return csv_dir_to_parquet(spark, src, lake, dataset).filter(
                "status = 'converted'"
            )

        dataset_df = spark.range(1).select(lit(dataset).alias("dataset"))
        tables = _replace_datasets(dataset_df, convert, "object_name", lake, prefix)
    output_columns = [
        "dataset",
        "target",
        "location",
        "n_columns",
        "n_rows",
        "n_malformed",
    ]
    return tables.select(
        output_columns
        if prefix is None
        else [*output_columns, "table_name", "registered"]
    )


def _replace_datasets(
    datasets: DataFrame,
    convert: Callable[[], DataFrame],
    name_column: str,
    lake: str,
    prefix: str | None,
) -> DataFrame:
    """Replace all tables in `datasets` with the tables written by `convert`.

    Catalog table names are derived from `name_column`.
    """
    is_first_load = not has_receipts(datasets.sparkSession, lake)
    tables = convert()
    if prefix is not None:
        tables = with_table_names(tables, name_column, ".csv")
        tables = tables.withColumn("registered", ~col("collides")).drop("collides")
        datasets_to_replace = None if is_first_load else datasets
        register_external_tables(
            tables.filter("registered"), prefix, lake, datasets=datasets_to_replace
        )
    if not is_first_load:
        archive_stale_tables(datasets, tables, lake)
    return tables


def land_raw_members(members: DataFrame, raw_zone: str, prefix: str) -> DataFrame:
    """Copy the CSV of each single-file dataset into the raw zone, byte for byte.

    `members` is the output of `check_archives`. Each copy is registered in its dataset's namespace
    as a CSV table named `raw` with string columns. Returns a manifest of the copies.
    """
    raw_zone = qualify_path(members.sparkSession, raw_zone)
    current_members = members.filter(col("status") == "current")
    csv_member = when(col("member").endswith(".csv"), struct("member", "size_bytes"))
    archives = current_members.groupBy("dataset", "archive_id", "path").agg(
        count(csv_member).alias("n_csv"), F.max(csv_member).alias("csv")
    )
    skipped = problems(
        archives.filter(col("n_csv") != 1),
        format_string("archive %d of %s", "archive_id", "dataset"),
        format_string(
            "holds %d CSV files instead of one, so it is not landed", "n_csv"
        ),
    )
    report_problems(
        find_damaged_archives(members).unionByName(skipped), lake_problems_dir(raw_zone)
    )

    sources = archives.filter(col("n_csv") == 1).select(
        "dataset", "archive_id", "path", "csv.*"
    )
    copy_members = partial(_copy_members, raw_zone)
    header_schema = "column_names array<string>"
    manifest = materialize(
        map_files(spread(sources, "path"), copy_members, sources.columns, header_schema)
    )

    def to_string_field(name):
        return struct(name.alias("name"), lit(StringType().json()).alias("type"))

    tables = manifest.dropna(subset=["column_names"]).select(
        "dataset",
        lit(RAW_TABLE).alias("table_name"),
        col("path").alias("location"),
        transform("column_names", to_string_field).alias("columns"),
    )
    register_external_tables(
        tables, prefix, raw_zone, "csv", mode="DROPMALFORMED", **CSV_OPTIONS
    )
    return manifest


def land_raw_csv(
    spark: SparkSession, src: str, dest: str, mode: str = ERROR_IF_EXISTS
) -> DataFrame:
    """Copy a CSV file, or all CSV files in a directory, into the directory `dest`, byte for byte.

    On overwrite, the previous copy is moved to the control directory next to `dest`. Returns the
    well-formed records in `dest` as raw strings; malformed records are reported next to `dest`.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}, not {mode!r}")
    dest = qualify_path(spark, dest)
    if exists(dest) and mode == ERROR_IF_EXISTS:
        raise FileExistsError(f"{dest} exists")
    if not exists(dest) or mode != "ignore":
        control_dir = f"{posixpath.dirname(dest)}/{CONTROL_FOLDER}"
        load_id = unique_name("landing")
        staging_dir = f"{control_dir}/staging/{load_id}"
        make_folder(staging_dir)
        for_each_file(
            spread(list_csv_files(spark, src), "path"), partial(_copy_file, staging_dir)
        )
        if exists(dest) and mode == "overwrite":
            move(dest, f"{control_dir}/replaced/{load_id}")
        move(
            staging_dir,
            f"{dest}/{load_id}" if exists(dest) and mode == "append" else dest,
        )
    blocks = file_blocks(list_csv_files(spark, dest), ["path"])
    columns = resolve_table_schema(blocks, col("path"), table_problems_dir(dest))
    return read_raw_columns(blocks._replace(keep=[]), list(columns))


def _copy_file(folder: str, file: dict) -> None:
    relative_path = file["file_path"].removesuffix(".csv") + ".csv"
    with open_buffered(file["path"]) as src_file, create_file(
        safe_join(folder, relative_path)
    ) as dest_file:
        shutil.copyfileobj(src_file, dest_file)


def _copy_members(raw_zone: str, members: Iterator[dict]) -> Iterator[dict]:
    for member, src_file in open_members(members):
        path = safe_join(raw_zone, f"{member['dataset']}/{RAW_FILE}")
        with create_file(path) as dest_file:
            shutil.copyfileobj(src_file, dest_file)
        with open_buffered(path) as dest_file:
            yield {**member, "path": path, "column_names": read_header(dest_file)}

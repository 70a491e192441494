"""Entry points that run the batch jobs on the tables in a data directory.

Each run writes to unique paths and table names in the cluster's shared directory, then reads the
output back and returns it. Call the underlying jobs directly to choose the destinations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tickerlake.plans import (
    archive_history,
    conversion,
    daily_loads,
    history,
    ingest,
    lake,
    renames,
    updates,
)
from tickerlake.schemas import (
    DATE_FIELD,
    METADATA_CSV,
    PRICE_COLUMNS,
    PRICE_FIELDS,
    STOCK_TOPIC,
)
from tickerlake.sinks.file_tables import profile_tables
from tickerlake.sinks.problems import lake_problems_dir, report_problems
from tickerlake.sinks.writers import publish_new_table
from tickerlake.sources import listing
from tickerlake.sources.archives import check_archives, find_damaged_archives
from tickerlake.sources.csv_blocks import file_blocks
from tickerlake.sources.csv_records import (
    is_price_csv,
    read_raw_records,
    read_csv_fields,
)
from tickerlake.sources.parquet_union import union_files
from tickerlake.sources.stored_files import (
    stage_archives,
    stage_lake,
    stage_landing_files,
)
from tickerlake.sources.tables import read_companies, read_feed, read_prices, read_table
from tickerlake.workspace import unique_folder_path, unique_name


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all prices to their companies, number each stock's rows and publish the table."""
    output = unique_name("stock_history")
    prices = read_prices(spark, data_dir)
    companies = read_companies(spark, data_dir)
    history.publish_stock_history(
        prices, companies, output, path=unique_folder_path(spark, "history")
    )
    return spark.table(output)


def write_history_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history at full precision, partitioned by year."""
    prices = read_prices(spark, data_dir)
    companies = read_companies(spark, data_dir)
    return history.write_history_by_year(
        prices, companies, unique_folder_path(spark, "history_by_year")
    )


def publish_history_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each lake dataset's history from Parquet files with schema drift."""
    root, _ = stage_lake(spark, data_dir)
    output = unique_name("lake_history")
    path = unique_folder_path(spark, "history")
    lake.publish_history(
        spark, root, output, per_dataset=True, part_folders=False, path=path
    )
    return spark.table(output)


def lake_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lake's histories to a warehouse, partitioned by year, with dates and full precision.

    The warehouse is simulated by a directory of ORC tables.
    """
    root, _ = stage_lake(spark, data_dir)
    warehouse = unique_folder_path(spark, "warehouse")
    output = "stock_history"
    lake.publish_history(
        spark,
        root,
        output,
        per_dataset=True,
        part_folders=False,
        keep_date=True,
        wide_types=True,
        partition_by="Year",
        connector="orc",
        path=warehouse,
    )
    schema = history.published_schema(
        ["dataset string", "Row_number bigint", "Year int", "Date date"],
        wide_types=True,
    )
    exported = (
        spark.read.schema(schema).orc(f"{warehouse}/{output}").select(schema.names)
    )
    return exported.withColumn("Row_number", col("Row_number").cast("int"))


def archives_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded stock archives into the lake and publish the history."""
    output = unique_name("archive_history")
    archive_history.archives_to_history(
        stage_archives(spark, data_dir, STOCK_TOPIC),
        unique_folder_path(spark, "lake"),
        output,
        path=unique_folder_path(spark, "history"),
    )
    return spark.table(output)


def ingest_stock_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each CSV in the current stock archives to Parquet and register it as a table."""
    root = unique_folder_path(spark, "lake")
    members = check_archives(stage_archives(spark, data_dir, STOCK_TOPIC))
    return ingest.ingest_members(members, root, unique_name("lake")).select(
        "dataset",
        "member",
        "archive_id",
        "table_name",
        "registered",
        "n_columns",
        "n_rows",
        "n_malformed",
    )


def replay_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloads in order into one lake and catalog, and summarize each load."""
    members = check_archives(stage_archives(spark, data_dir))
    return daily_loads.replay_daily_loads(
        members, unique_folder_path(spark, "lake"), unique_name("lake")
    )


def ingest_archives_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV in the current archives across all topics, and profile the output columns."""
    root = unique_folder_path(spark, "lake")
    tables = ingest.ingest_members(
        check_archives(stage_archives(spark, data_dir)), root
    )
    return profile_tables(tables.select("dataset", "member", "target"), root).drop(
        "target"
    )


def land_raw_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each single-file dataset in the raw zone, and return the landed records."""
    members = check_archives(stage_archives(spark, data_dir))
    manifest = ingest.land_raw_members(
        members, unique_folder_path(spark, "raw_zone"), unique_name("raw")
    )
    return read_raw_records(
        file_blocks(manifest, ["dataset", "archive_id", "member"])
    ).drop("position")


def resume_folder_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the landing directories to Parquet, stopping halfway and resuming in a second run."""
    src, files = stage_landing_files(spark, data_dir)
    root = unique_folder_path(spark, "lake")
    first_run_limit = files.filter(col("file_name").endswith(".csv")).count() // 2
    conversion.csv_dir_to_parquet(spark, src, root, stop_after=first_run_limit)
    converted = conversion.csv_dir_to_parquet(spark, src, root)
    return converted.join(files.select("file_path", "file_id"), "file_path").select(
        "file_id", "status", "target", "n_columns", "n_rows", "n_malformed"
    )


def csv_dir_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the landing directories to Parquet in one run, and profile the output columns."""
    src, _ = stage_landing_files(spark, data_dir)
    root = unique_folder_path(spark, "lake")
    tables = conversion.csv_dir_to_parquet(spark, src, root).filter(
        col("status") == "converted"
    )
    return profile_tables(tables.select("dataset", "object_name", "target"), root).drop(
        "target"
    )


def ingest_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entire landing directory as one dataset, with all its tables in one namespace."""
    src, _ = stage_landing_files(spark, data_dir)
    tables = ingest.ingest_dataset(
        spark, src, unique_folder_path(spark, "lake"), unique_name("lake")
    )
    return tables.select(
        "table_name", "registered", "n_columns", "n_rows", "n_malformed"
    )


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake's files and classify them by name as metadata, prices or other objects."""
    root, _ = stage_lake(spark, data_dir)
    return listing.discover_files(spark, root).select(
        "dataset", "object_name", "file_path", "file_role", "stem", "size_bytes"
    )


def read_price_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed price CSVs into one typed DataFrame, mapping columns by each file's header."""
    _, files = stage_landing_files(spark, data_dir)
    blocks = file_blocks(files.filter(is_price_csv("file_name")), ["file_id"])
    return read_csv_fields(blocks, PRICE_FIELDS).drop("position")


def read_zipped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read price rows directly from every intact archive."""
    members = check_archives(stage_archives(spark, data_dir, STOCK_TOPIC))
    report_problems(
        find_damaged_archives(members), unique_folder_path(spark, "problems")
    )
    return archive_history.read_archive_prices(members).drop("position")


def union_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the lake's price files by column name, normalizing column spelling, order and types."""
    root, object_ids = stage_lake(spark, data_dir)
    files = lake.price_files(lake.inspect_lake(spark, root)).join(
        object_ids, "file_path"
    )
    return union_files(files, ["object_id"]).select("object_id", *PRICE_COLUMNS)


def union_files_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the lake's price files by column position, and flag those with misaligned columns."""
    root, object_ids = stage_lake(spark, data_dir)
    files = lake.inspect_lake(spark, root).join(object_ids, "file_path")
    return lake.union_by_position(files, ["object_id"], lake_problems_dir(root))


def repair_price_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite price files with the wrong date type, and return the repaired rows."""
    root, object_ids = stage_lake(spark, data_dir)
    repaired_files = lake.repair_schema(
        spark, root, unique_folder_path(spark, "repaired")
    )
    rows = union_files(repaired_files.join(object_ids, "file_path"), ["object_id"])
    return rows.select("object_id", *lake.repaired_columns())


def repair_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite price files with the wrong date type, and count the rows and parsed dates per file."""
    root, _ = stage_lake(spark, data_dir)
    repaired_files = lake.repair_schema(
        spark, root, unique_folder_path(spark, "repaired")
    )
    rows_by_file = union_files(repaired_files, ["file_path"], [DATE_FIELD]).groupBy(
        "file_path"
    )
    return rows_by_file.agg(
        count("*").alias("n_rows"), count("trade_date").alias("n_dated")
    )


def register_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the lake's Parquet files as external tables without copying them."""
    root, object_ids = stage_lake(spark, data_dir)
    tables = lake.register_lake(spark, root, unique_name("lake"), part_folders=False)
    tables = tables.join(object_ids, "file_path")
    return tables.select(
        "object_id", "dataset", "table_name", "status", "n_columns", "n_rows"
    )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small price files into a few large ones, and return their control totals."""
    root, _ = stage_lake(spark, data_dir)
    return lake.control_totals(
        lake.compact_lake(spark, root, unique_folder_path(spark, "compacted"))
    )


def dedupe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and corrected loads into a table with one row per stock, series and day."""
    return publish_new_table(
        updates.dedupe_prices(read_prices(spark, data_dir)), "standing_prices"
    )


def upsert_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the deduplicated price table and upsert the daily feed into it."""
    output = unique_name("standing_prices")
    price_table = updates.PriceTable(
        spark, unique_folder_path(spark, "stored_prices"), output
    )
    price_table.start(read_prices(spark, data_dir))
    price_table.merge(read_feed(spark, data_dir))
    return spark.table(output)


def extend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history and extend it with the daily feed, renumbering for late-arriving rows."""
    companies = read_companies(spark, data_dir)
    history_table = updates.IncrementalHistory(
        spark, unique_folder_path(spark, "history"), unique_name("history")
    )
    history_table.start(read_prices(spark, data_dir), companies)
    history_table.extend(read_feed(spark, data_dir), companies)
    return history_table.read()


def merge_company_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed metadata files into a company table with one row per symbol."""
    _, files = stage_landing_files(spark, data_dir)
    metadata_files = files.filter(
        (col("topic") == STOCK_TOPIC) & (col("file_name") == METADATA_CSV)
    )
    merged = updates.merge_companies(read_companies(spark, data_dir), metadata_files)
    return publish_new_table(merged, "companies")


def resolve_symbol_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former symbol to its current symbol using the symbol change records."""
    return renames.resolve_symbol_chains(read_table(spark, data_dir, "symbol_changes"))


def stitched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each company's full history across symbol renames."""
    return renames.build_history_across_renames(
        read_prices(spark, data_dir),
        read_companies(spark, data_dir),
        read_table(spark, data_dir, "symbol_changes"),
    )

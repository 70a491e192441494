"""Queries that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.analytics.series import adjusted_closes
from tickerlake.operators.bars import daily_bars
from tickerlake.plans.lake import inspect_lake, price_files
from tickerlake.quality import files, prices, reconciliation
from tickerlake.schemas import STOCK_TOPIC
from tickerlake.sinks.problems import report_problems
from tickerlake.sinks.writers import write_parquet
from tickerlake.sources.archives import check_archives, find_damaged_archives
from tickerlake.sources.csv_records import is_price_csv
from tickerlake.sources.stored_files import (
    stage_archives,
    stage_lake,
    stage_landing_files,
)
from tickerlake.sources.tables import read_companies, read_prices, read_table
from tickerlake.workspace import unique_folder_path


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every downloaded archive for corruption and list its members."""
    members = check_archives(stage_archives(spark, data_dir))
    return members.select(
        "archive_id", "member", "dataset", "status", "size_bytes", "sha256"
    )


def archive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records that each new archive of a stock dataset added, removed or restated."""
    return files.diff_archives(
        check_archives(stage_archives(spark, data_dir, STOCK_TOPIC))
    )


def dataset_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each dataset's latest archive is fresh, stale or corrupt."""
    return files.dataset_freshness(check_archives(stage_archives(spark, data_dir)))


def lake_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra, reordered or mistyped columns in the lake's price files."""
    root, object_ids = stage_lake(spark, data_dir)
    inspected = price_files(inspect_lake(spark, root)).join(object_ids, "file_path")
    return files.detect_schema_drift(inspected, ["object_id"])


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of malformed records and unparseable values in the landing price files."""
    _, landing_files = stage_landing_files(spark, data_dir)
    rejects = files.find_csv_rejects(
        landing_files.filter(is_price_csv("file_name")), "file_id"
    )
    return write_parquet(rejects, unique_folder_path(spark, "rejects"))


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records in any source price file that are missing or different in the price table."""
    problems_dir = unique_folder_path(spark, "problems")
    _, landing_files = stage_landing_files(spark, data_dir)
    members = check_archives(stage_archives(spark, data_dir, STOCK_TOPIC))
    report_problems(find_damaged_archives(members), problems_dir)
    root, object_ids = stage_lake(spark, data_dir)
    lake_files = inspect_lake(spark, root, problems_dir).join(object_ids, "file_path")
    records = reconciliation.read_source_records(
        landing_files.withColumnRenamed("file_id", "source_id"),
        members.withColumnRenamed("archive_id", "source_id"),
        lake_files.withColumnRenamed("object_id", "source_id"),
    )
    return reconciliation.reconcile(records, read_prices(spark, data_dir), problems_dir)


def validate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid price rows and quarantine the invalid ones with their rejection reasons."""
    clean_path = unique_folder_path(spark, "clean_prices")
    quarantine_path = unique_folder_path(spark, "quarantine")
    return prices.validate_prices(
        read_prices(spark, data_dir), clean_path, quarantine_path
    )


def price_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column by year."""
    return prices.profile_columns(read_prices(spark, data_dir))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which symbols the metadata join drops or duplicates, and which have no prices."""
    return prices.join_coverage(
        read_prices(spark, data_dir), read_companies(spark, data_dir)
    )


def narrow_cast_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overflow and precision loss caused by the published table's 32-bit types."""
    return prices.narrow_cast_loss(read_prices(spark, data_dir))


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of trading days for which a symbol has no price row."""
    holidays = read_table(spark, data_dir, "market_holidays")
    return prices.find_missing_sessions(read_prices(spark, data_dir), holidays)


def prev_close_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows whose reported previous close does not match the stored history."""
    return prices.find_prev_close_mismatches(read_prices(spark, data_dir))


def unexplained_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large price jumps that no corporate action explains."""
    actions = read_table(spark, data_dir, "corporate_actions")
    adjusted_bars = adjusted_closes(daily_bars(read_prices(spark, data_dir)), actions)
    return prices.find_unexplained_jumps(adjusted_bars)

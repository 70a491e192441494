"""Run the streaming jobs against the stored feed and landing files in a data directory.

Each query replays its input in several deliveries, restarting the job between them, and returns
the final snapshot of the job's table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerlake.schemas import STOCK_TOPIC
from tickerlake.sources.tables import read_companies, read_feed, read_prices, read_table
from tickerlake.streaming.inboxes import replay_feed, replay_files
from tickerlake.streaming.job import StreamJob
from tickerlake.streaming.loading import PriceEnricher, PriceFileLoader
from tickerlake.streaming.monitoring import ArrivalMonitor
from tickerlake.streaming.standing import (
    IndustryTotals,
    PriceJumpAlerts,
    PriceUpserter,
    YearlyStatsAggregator,
)
from tickerlake.workspace import unique_folder_path, unique_name, scratch_folder


def _replay_and_read(job: StreamJob, data_dir: str) -> DataFrame:
    replay_feed(read_feed(job.spark, data_dir), job)
    return job.read()


def stream_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each price CSV exactly once as it arrives and return per-file totals."""
    files = read_table(spark, data_dir, "landing_files").filter(
        col("topic") == STOCK_TOPIC
    )
    job = PriceFileLoader(spark, unique_folder_path(spark, "price_files"))
    manifest = replay_files(files, job, scratch_folder(spark))
    return manifest.join(job.file_totals(), "path").drop("path")


def stream_enrich_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming message with company metadata and append it to a table exactly once."""
    root = unique_folder_path(spark, "enriched")
    companies = read_companies(spark, data_dir)
    return _replay_and_read(
        PriceEnricher(spark, root, companies, unique_name("enriched")), data_dir
    )


def stream_upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest prices into a table so that corrections replace earlier versions."""
    return _replay_and_read(
        PriceUpserter(spark, unique_folder_path(spark, "standing_prices")), data_dir
    )


def stream_yearly_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update yearly metrics as new prices and corrections arrive."""
    job = YearlyStatsAggregator(
        spark, unique_folder_path(spark, "yearly"), unique_name("yearly_progress")
    )
    job.start_from(read_prices(spark, data_dir))
    return _replay_and_read(job, data_dir)


def stream_industry_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily turnover and counts of advancing and declining quotes per industry."""
    root = unique_folder_path(spark, "industry_totals")
    return _replay_and_read(
        IndustryTotals(spark, root, read_companies(spark, data_dir)), data_dir
    )


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor feed volume, duplicates, late arrivals and messages with missing keys."""
    return _replay_and_read(
        ArrivalMonitor(spark, unique_folder_path(spark, "arrivals")), data_dir
    )


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on closing price moves above 5% and retract alerts that later data invalidates."""
    return _replay_and_read(
        PriceJumpAlerts(spark, unique_folder_path(spark, "price_jumps")), data_dir
    )

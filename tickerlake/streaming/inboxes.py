"""Streaming sources for inbox directories, and helpers to replay stored tables into them."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit, timestamp_diff

from tickerlake.schemas import TABLE_SCHEMAS
from tickerlake.sinks.files import export_files
from tickerlake.streaming.job import StreamJob
from tickerlake.workspace import scratch_folder

DEFAULT_NUM_DELIVERIES = 3
# Approximate maximum batch size when processing a backlog.
BATCH_BYTES = 64 << 30


def watch_feed(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream price messages from Parquet files arriving in `inbox`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["price_feed"])
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(inbox)


def watch_files(spark: SparkSession, inbox: str) -> DataFrame:
    """Return a stream that emits one row per micro-batch to trigger polling of `inbox`.

    Spark's file source silently skips names starting with `_` or `.` and keeps the full file
    listing on the driver, so the job runs its own distributed listing instead.
    """
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1)
    return reader.option("numPartitions", 1).load().select(lit(inbox).alias("inbox"))


def replay_feed(
    feed: DataFrame, job: StreamJob, n_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> None:
    """Replay a stored feed in arrival order, restarting the job for each delivery."""
    inbox = scratch_folder(job.spark)
    for delivery in _split_into_deliveries(feed, "received_at", n_deliveries):
        delivery.write.mode("append").parquet(inbox)
        job.catch_up(watch_feed(job.spark, inbox))


def replay_files(
    files: DataFrame,
    job: StreamJob,
    inbox: str,
    n_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay stored landing files in arrival order and return each file's `path` and `file_id`."""
    file_path = concat_ws("/", "dataset", "file_name")
    for delivery in _split_into_deliveries(files, "modified_at", n_deliveries):
        export_files(delivery, inbox, file_path, "file_text")
        job.catch_up(watch_files(job.spark, inbox))
    return files.select(concat(lit(f"{inbox}/"), file_path).alias("path"), "file_id")


def _split_into_deliveries(
    df: DataFrame, time_col: str, n_deliveries: int
) -> Iterator[DataFrame]:
    """Split `df` into consecutive, equal-length intervals of the `time_col` timestamp."""
    epoch_secs = timestamp_diff(
        "second", lit("1970-01-01").cast("timestamp_ntz"), time_col
    )
    min_ts, max_ts = (
        value or 0 for value in df.agg(F.min(epoch_secs), F.max(epoch_secs)).first()
    )
    interval_secs = (max_ts - min_ts) // n_deliveries + 1
    for start in range(min_ts, min_ts + n_deliveries * interval_secs, interval_secs):
        yield df.filter(epoch_secs.between(start, start + interval_secs - 1))

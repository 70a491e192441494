"""Base class for streaming jobs, with checkpointing and exactly-once batch commits."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerlake.workspace import default_settings, qualify_path, task_count

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# On local or mounted filesystems, Spark's default checkpoint file manager spawns several
# subprocesses per rename just to check for symlinks. This manager renames without them.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


class StreamJob(ABC):
    """A streaming job that incrementally updates the tables under `root`.

    The checkpoint is stored alongside the tables. On restart, Spark replays the unfinished batch
    with the same batch number. Writes are idempotent because each table skips batches it has
    already committed, so no rows are lost or duplicated.

    Jobs do not set a watermark, because corrections can arrive years late and must still be
    applied. State therefore grows with the feed and is kept off-heap in RocksDB, unless the
    session already configures a state store provider.

    If `output` is given, the job registers its main table in the catalog under that name.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)

    def changes(self, stream: DataFrame) -> DataFrame:
        """Define any streaming transformations to run before each batch is passed to `apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_number: int) -> None:
        """Apply one micro-batch to the tables, committing to each under `batch_number`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current snapshot of the job's main table."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "1 minute"), or `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
        )
        settings = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.shuffle.partitions": str(task_count(self.spark)),
        }
        if self.root.startswith("file:"):
            settings |= _MOUNTED_FOLDER_SETTINGS
        with default_settings(stream.sparkSession, settings):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # Force evaluation so that the state store advances even if every table skips the batch.
            batch.write.format("noop").mode("append").save()
            # Batch number 0 is reserved for a table's initial load.
            self.apply(batch, batch_id + 1)
        finally:
            batch.unpersist()

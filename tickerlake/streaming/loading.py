"""Append-only streaming jobs that ingest price files and enrich messages with company metadata."""

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, pmod

from tickerlake.operators.joins import join_lookup
from tickerlake.plans.history import history_rows
from tickerlake.schemas import METADATA_CSV, PRICE_COLUMNS, PRICE_FIELDS
from tickerlake.sinks.commits import AppendOnlyTables
from tickerlake.sources.csv_blocks import file_blocks
from tickerlake.sources.csv_records import read_raw_fields, is_well_formed, cast_fields
from tickerlake.sources.listing import list_datasets
from tickerlake.streaming.inboxes import BATCH_BYTES
from tickerlake.streaming.job import StreamJob
from tickerlake.streaming.redeliveries import count_deliveries
from tickerlake.workspace import materialized


class PriceFileLoader(StreamJob):
    """Ingests each price CSV in the `watch_files` inbox into a typed table exactly once.

    Files are picked up as soon as their name ends in `.csv`, regardless of prefix, so writers must
    only use that name once a file is complete. Ingested paths commit atomically with their rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str, output: str | None = None):
        super().__init__(spark, root)
        self.tables = AppendOnlyTables(spark, f"{self.root}/loaded", {"prices": output})

    def apply(self, batch: DataFrame, batch_number: int) -> None:
        object_name = col("object_name")
        files = list_datasets(self.spark, batch.first().inbox)
        files = files.filter(
            object_name.endswith(".csv") & (object_name != METADATA_CSV)
        )
        if self.tables.exists():
            files = files.join(self.tables.read("files"), "path", "left_anti")
        with materialized(files.select("path", "size_bytes")) as new_files:
            n_files, n_bytes = new_files.agg(count("*"), F.sum("size_bytes")).first()
            if n_files or not self.tables.exists():
                n_chunks = math.ceil((n_bytes or 1) / BATCH_BYTES)
                for chunk_id in range(n_chunks):
                    self._load(
                        new_files.filter(pmod(F.hash("path"), n_chunks) == chunk_id)
                    )

    def _load(self, files: DataFrame) -> None:
        records = read_raw_fields(file_blocks(files, ["path"]), PRICE_FIELDS)
        records.persist(StorageLevel.DISK_ONLY)
        malformed = records.filter(~is_well_formed())
        try:
            self.tables.append(
                prices=cast_fields(records, PRICE_FIELDS).select(
                    "path", *PRICE_COLUMNS
                ),
                malformed=malformed.select("path", "position", "malformed_record"),
                files=files,
            )
        finally:
            records.unpersist()

    def read(self) -> DataFrame:
        return self.tables.read("prices")

    def malformed(self) -> DataFrame:
        """Return the quarantined records whose field count does not match their header."""
        return self.tables.read("malformed")

    def file_totals(self) -> DataFrame:
        """Return per-file control totals for reconciliation with the source."""
        return (
            self.read()
            .groupBy("path")
            .agg(
                count("*").alias("n_rows"),
                count_if(col("trade_date").isNull()).alias("n_undated"),
                F.min("trade_date").alias("first_date"),
                F.max("trade_date").alias("last_date"),
                F.sum("volume").alias("total_volume"),
                avg("close_price").alias("avg_close"),
            )
        )


class PriceEnricher(StreamJob):
    """Deduplicates messages, adds company metadata and appends them in the published schema."""

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        companies: DataFrame,
        output: str | None = None,
    ):
        super().__init__(spark, root)
        self.companies = companies
        self.tables = AppendOnlyTables(
            spark, f"{self.root}/enriched", {"published": output}
        )

    def apply(self, batch: DataFrame, batch_number: int) -> None:
        messages = count_deliveries(batch, self.tables)
        with materialized(
            messages.filter("is_new").select(batch.columns)
        ) as new_messages:
            self._publish(new_messages, batch_number)

    def _publish(self, messages: DataFrame, batch_number: int) -> None:
        enriched = history_rows(messages, self.companies, ["message_id", "meta_id"])
        leading_cols = ["message_id", "meta_id", "Date"]
        self.tables.append(
            batch_number,
            published=enriched.select(
                *leading_cols, *enriched.drop(*leading_cols).columns
            ),
            unknown=join_lookup(
                messages, self.companies.select("symbol"), "symbol", "left_anti"
            ),
            applied=messages.select("message_id"),
        )

    def read(self) -> DataFrame:
        return self.tables.read("published")

    def unknown(self) -> DataFrame:
        """Return the quarantined messages whose symbol has no match in the company metadata."""
        return self.tables.read("unknown")

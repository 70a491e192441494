"""Data quality monitoring for the price feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, explode, sequence, to_date

from tickerlake.operators.versions import has_price_key
from tickerlake.sinks.commits import AppendOnlyTables, KeyedTable
from tickerlake.streaming.job import StreamJob
from tickerlake.streaming.redeliveries import count_deliveries
from tickerlake.workspace import materialized

# Prices are due by the day after their trade date.
LATE_THRESHOLD_DAYS = 1
WINDOW_DAYS = 7


class ArrivalMonitor(StreamJob):
    """Counts rows and distinct, missing-key and late messages in 7-day windows that slide daily."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str, output: str | None = None):
        super().__init__(spark, root)
        self.windows = KeyedTable(
            spark, f"{self.root}/windows", ["window_start"], name=output
        )
        self.counted = AppendOnlyTables(spark, f"{self.root}/counted")

    def changes(self, stream: DataFrame) -> DataFrame:
        received_date = to_date("received_at")
        return stream.select(
            "message_id",
            received_date.alias("day"),
            (~has_price_key()).alias("is_keyless"),
            datediff(received_date, "trade_date").alias("delay"),
        )

    def apply(self, batch: DataFrame, batch_number: int) -> None:
        with materialized(count_deliveries(batch, self.counted)) as messages:
            # Commit the IDs last so that a retry after a failed merge still treats them as new.
            self.windows.merge(self._new_totals(messages), batch_number)
            self.counted.append(
                batch_number, applied=messages.filter("is_new").select("message_id")
            )

    def _new_totals(self, messages: DataFrame) -> DataFrame:
        is_new = col("is_new")
        count_exprs = {
            "n_rows": col("n_rows"),
            "n_messages": is_new,
            "n_keyless": is_new & col("is_keyless"),
            "n_late": is_new
            & col("delay").isNotNull()
            & (col("delay") > LATE_THRESHOLD_DAYS),
        }
        window_starts = sequence(date_sub("day", WINDOW_DAYS - 1), "day")
        metrics = messages.select(
            explode(window_starts).alias("window_start"),
            *(expr.cast("bigint").alias(name) for name, expr in count_exprs.items()),
            col("delay").alias("max_delay_days"),
        )
        if self.windows.exists():
            affected_windows = metrics.select("window_start").distinct()
            metrics = metrics.unionByName(
                self.windows.read().join(affected_windows, "window_start")
            )
        return metrics.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.max("max_delay_days").alias("max_delay_days"),
        )

    def read(self) -> DataFrame:
        return self.windows.read()

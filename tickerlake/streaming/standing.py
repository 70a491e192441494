"""Streaming jobs that track the latest record per symbol, series and date as corrections arrive.

The state store holds the latest message per key, so each batch emits only the affected keys and
stale messages never overwrite newer ones. A correction can invalidate a high or an alert, which a
running aggregate cannot retract. Derived tables therefore recompute only the groups affected by
each batch from the latest records.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lit,
    sequence,
    size,
    when,
)

from tickerlake.functions.values import positive_or_null
from tickerlake.operators.calendar import in_months_of
from tickerlake.operators.columns import add_year
from tickerlake.operators.joins import (
    fits_broadcast_threshold,
    join_lookup,
    prices_with_industry,
)
from tickerlake.operators.sieves import split_by_bloom_filter
from tickerlake.operators.versions import has_price_key, latest_values, standing_prices
from tickerlake.plans.updates import SYMBOL_BUCKETS, year_bucket_partition_sql
from tickerlake.reports.yearly import YEARLY_METRICS, stock_years
from tickerlake.schemas import NUMBER_COLUMNS, PRICE_COLUMNS, PRICE_KEY
from tickerlake.sinks.commits import KeyedTable
from tickerlake.streaming.job import StreamJob
from tickerlake.workspace import materialized


class LatestRecordJob(StreamJob):
    """Base job that stores the `numbers` columns of each key's latest message in `standing`."""

    numbers = NUMBER_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        symbol_buckets: int,
        name: str | None = None,
    ):
        super().__init__(spark, root)
        path = f"{self.root}/standing"
        partition_sql = year_bucket_partition_sql("year(trade_date)", symbol_buckets)
        self.standing = KeyedTable(
            spark, path, PRICE_KEY, ["trade_date"], partition_sql, name
        )

    def merge(self, batch: DataFrame, batch_number: int) -> DataFrame:
        """Upsert a batch into the `standing` table and return the batch as stored."""
        self.standing.merge(batch, batch_number)
        return self.standing.last_change()

    def changes(self, stream: DataFrame) -> DataFrame:
        return standing_prices(stream, "message_id").select(
            *PRICE_KEY, "message_id", *self.numbers
        )


class PriceUpserter(LatestRecordJob):
    """Upserts the latest prices with version counts and quarantines messages with missing keys."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        output: str | None = None,
        symbol_buckets: int = SYMBOL_BUCKETS,
    ):
        super().__init__(spark, root, symbol_buckets, output)
        self.keyless = KeyedTable(spark, f"{self.root}/keyless", ["message_id"])

    def changes(self, stream: DataFrame) -> DataFrame:
        # Group messages with an incomplete key by message ID so that they pass through intact.
        keyless_id = when(~has_price_key(), col("message_id")).alias("keyless_id")
        latest_prices = stream.groupBy(*PRICE_KEY, keyless_id).agg(
            *latest_values(self.numbers, "message_id"),
            F.max("message_id").alias("message_id"),
            size(collect_set("message_id")).cast("bigint").alias("n_versions"),
        )
        return latest_prices.select(*PRICE_COLUMNS, "message_id", "n_versions")

    def apply(self, batch: DataFrame, batch_number: int) -> None:
        self.keyless.merge(
            batch.filter(~has_price_key()).drop("n_versions"), batch_number
        )
        self.standing.merge(batch.filter(has_price_key()), batch_number)

    def read(self) -> DataFrame:
        return self.standing.read()


class YearlyStatsAggregator(LatestRecordJob):
    """Incrementally updates metrics per symbol and year, starting from the stored history."""

    numbers = ("open_price", "high_price", "low_price", "close_price", "volume")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        output: str | None = None,
        symbol_buckets: int = SYMBOL_BUCKETS,
    ):
        super().__init__(spark, root, symbol_buckets)
        self.years = KeyedTable(
            spark, f"{self.root}/years", ["symbol", "trade_year"], name=output
        )

    def start_from(self, prices: DataFrame) -> None:
        """Bootstrap the tables from `prices` unless already initialized. Call before streaming."""
        null_id = lit(None).cast("bigint").alias("message_id")
        self.standing.start(
            standing_prices(prices).select(*PRICE_KEY, null_id, *self.numbers)
        )
        self.years.start(self._figures(self.standing.read()))

    def apply(self, batch: DataFrame, batch_number: int) -> None:
        merged = self.merge(batch, batch_number)
        key_cols = self.years.key
        partitions = self.standing.parts_of(merged)
        affected_keys = add_year(merged).select(key_cols).distinct()

        def apply_bloom_filter(df: DataFrame) -> DataFrame:
            candidates, _ = split_by_bloom_filter(
                add_year(df), add_year(merged), key_cols
            )
            return candidates.select(df.columns)

        if fits_broadcast_threshold(affected_keys):
            prices = join_lookup(
                add_year(self.standing.read(partitions)),
                affected_keys,
                key_cols,
                "left_semi",
            )
            self.years.merge(self._figures(prices), batch_number)
        else:
            # The Bloom filter keeps whole groups, so drop its false positives after aggregating.
            with materialized(
                self._figures(self.standing.read(partitions, apply_bloom_filter))
            ) as metrics:
                self.years.merge(
                    join_lookup(metrics, affected_keys, key_cols, "left_semi"),
                    batch_number,
                )

    def read(self) -> DataFrame:
        return self.years.read()

    def _figures(self, prices: DataFrame) -> DataFrame:
        return stock_years(prices, tiebreak="series").select(
            *self.years.key, *YEARLY_METRICS
        )


class IndustryTotals(LatestRecordJob):
    """Maintains daily turnover and counts of advancing and declining quotes per industry."""

    numbers = ("prev_close", "close_price", "volume", "turnover")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        companies: DataFrame,
        output: str | None = None,
    ):
        # Daily totals read every symbol, so bucketing by symbol has no benefit.
        super().__init__(spark, root, symbol_buckets=1)
        self.companies = companies
        key_cols = ["industry", "trade_date"]
        self.totals = KeyedTable(spark, f"{self.root}/totals", key_cols, name=output)

    def apply(self, batch: DataFrame, batch_number: int) -> None:
        merged = self.merge(batch, batch_number)
        # Safe to broadcast: there is at most one row per calendar day.
        affected_dates = broadcast(merged.select("trade_date").distinct())
        quotes = self.standing.read(self.standing.parts_of(merged))
        quotes = quotes.filter(in_months_of(merged)).join(
            affected_dates, "trade_date", "semi"
        )
        close = positive_or_null("close_price")
        prev_close = positive_or_null("prev_close")
        totals = (
            prices_with_industry(quotes, self.companies)
            .groupBy(self.totals.key)
            .agg(
                count("*").alias("n_quotes"),
                count_distinct("symbol").alias("n_symbols"),
                F.sum("volume").alias("total_volume"),
                F.sum("turnover").alias("total_turnover"),
                count_if(close > prev_close).alias("n_up"),
                count_if(close < prev_close).alias("n_down"),
            )
        )
        self.totals.merge(totals, batch_number)

    def read(self) -> DataFrame:
        return self.totals.read()


class PriceJumpAlerts(LatestRecordJob):
    """Alerts on closing price moves above `threshold` and retracts alerts that no longer apply.

    A move is measured against the series' previous close, which must be at most `max_gap_days` old.
    """

    numbers = ("close_price",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        threshold: float = 0.05,
        max_gap_days: int = 7,
        output: str | None = None,
        symbol_buckets: int = SYMBOL_BUCKETS,
    ):
        super().__init__(spark, root, symbol_buckets)
        self.threshold = threshold
        self.max_gap_days = max_gap_days
        self.alerts = KeyedTable(spark, f"{self.root}/alerts", PRICE_KEY, name=output)

    def changes(self, stream: DataFrame) -> DataFrame:
        return super().changes(stream.filter(col("close_price") > 0))

    def apply(self, batch: DataFrame, batch_number: int) -> None:
        key_cols = list(PRICE_KEY)
        max_gap_days = self.max_gap_days
        # An updated close can affect alerts on its own date and up to `max_gap_days` later.
        # Recomputing those alerts requires a lookback of the same length.
        nearby_keys = (
            self.merge(batch, batch_number)
            .withColumn(
                "offset", explode(sequence(lit(-max_gap_days), lit(max_gap_days)))
            )
            .withColumn("trade_date", date_add("trade_date", "offset"))
            .groupBy(key_cols)
            .agg((F.max("offset") >= 0).alias("is_affected"))
        )
        series_window = Window.partitionBy("symbol", "series").orderBy("trade_date")
        returns = (
            self.standing.read(self.standing.parts_of(nearby_keys))
            .filter(in_months_of(nearby_keys))
            .join(nearby_keys, key_cols)
            .withColumn("earlier_date", lag("trade_date").over(series_window))
            .withColumn("earlier_close", lag("close_price").over(series_window))
            .withColumn("ret", col("close_price") / col("earlier_close") - 1)
            .filter("is_affected")
            .drop("is_affected")
        )
        is_jump = (datediff("trade_date", "earlier_date") <= max_gap_days) & (
            F.round(F.abs("ret"), 9) > self.threshold
        )
        retractions = None
        if self.alerts.exists():
            retractions = returns.filter(~is_jump).join(
                self.alerts.read(), key_cols, "left_semi"
            )
        self.alerts.merge(returns.filter(is_jump), batch_number, removed=retractions)

    def read(self) -> DataFrame:
        return self.alerts.read()

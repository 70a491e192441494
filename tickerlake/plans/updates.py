"""Incremental updates to the price table, the published history and the company table."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from tickerlake.operators.calendar import in_months_of
from tickerlake.operators.columns import add_year
from tickerlake.operators.joins import (
    fits_broadcast_threshold,
    join_lookup,
    join_null_safe,
)
from tickerlake.operators.numbering import number_rows
from tickerlake.operators.sieves import split_by_bloom_filter
from tickerlake.operators.versions import (
    has_price_key,
    latest_companies,
    latest_values,
    latest_prices_prefiltered,
    standing_prices,
)
from tickerlake.plans.history import history_rows
from tickerlake.schemas import COMPANY_FIELDS, NUMBER_COLUMNS, PRICE_COLUMNS, PRICE_KEY
from tickerlake.sinks.commits import KeyedTable
from tickerlake.sources.csv_blocks import file_blocks
from tickerlake.sources.csv_records import read_csv_fields
from tickerlake.workspace import materialize

# Sized for a few gigabytes per year; use more for a larger market. Fixed once a table is created.
SYMBOL_BUCKETS = 8

# Rewrite the affected partitions when more than this fraction of their rows is renumbered.
REWRITE_SHARE = 0.25

_NUMBERED_ROWS_PER_TASK = 500_000
_COMPANY_VALUE_COLUMNS = ("company_name", "industry", "series", "isin_code")


def year_bucket_partition_sql(year: str, symbol_buckets: int) -> str:
    """Return a SQL expression that computes a partition ID from `year` and the symbol's bucket."""
    return f"coalesce({year}, 0) * {symbol_buckets} + {_bucket(symbol_buckets)}"


def _bucket(symbol_buckets: int) -> str:
    return f"pmod(hash(symbol), {symbol_buckets})"


def dedupe_prices(prices: DataFrame) -> DataFrame:
    """Return the latest row per symbol, series and date, with `n_versions` and `n_rows` counts.

    Exact duplicates are counted first, so partial aggregation collapses them before the shuffle.
    """
    versions = prices.filter(has_price_key()).groupBy("row_id", *PRICE_COLUMNS).count()
    latest = versions.groupBy(*PRICE_KEY).agg(
        *latest_values(NUMBER_COLUMNS, "row_id"),
        F.max("row_id").alias("row_id"),
        count("*").alias("n_versions"),
        F.sum("count").alias("n_rows"),
    )
    return latest.select(*PRICE_COLUMNS, "row_id", "n_versions", "n_rows")


class PriceTable:
    """Table of the latest price row per key, maintained by upserting the daily feed.

    Each row records its source `message_id`, if any, and the `outcome` of the last merge that
    affected it. Messages missing a symbol, series or date are stored in the `keyless` table.
    `output` is the price table's name in the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        output: str | None = None,
        symbol_buckets: int = SYMBOL_BUCKETS,
    ):
        partition_sql = year_bucket_partition_sql("year(trade_date)", symbol_buckets)
        is_new = "outcome = 'inserted'"
        self.table = KeyedTable(
            spark,
            f"{root}/prices",
            PRICE_KEY,
            ["trade_date"],
            partition_sql,
            output,
            is_new=is_new,
        )
        self.keyless = KeyedTable(spark, f"{root}/keyless", ["message_id"])

    def start(self, prices: DataFrame) -> None:
        """Initialize the table with the latest loaded row per key, unless it already exists."""
        null_message_id = lit(None).cast("bigint").alias("message_id")
        latest = (
            self.read() if self.table.exists() else latest_prices_prefiltered(prices)
        )
        rows = latest.select(*PRICE_COLUMNS, null_message_id)
        self.table.start(rows.withColumn("outcome", lit("kept")))

    def merge(self, feed: DataFrame) -> None:
        """Upsert the latest message per key, unless the stored row is at least as recent."""
        self.keyless.merge(feed.filter(~has_price_key()).distinct())
        values = struct(*NUMBER_COLUMNS)
        updates = materialize(standing_prices(feed, "message_id"))
        # Prune unaffected partitions and months, then drop most unmatched rows before the join.
        pruned = self.table.read(self.table.parts_of(updates)).filter(
            in_months_of(updates)
        )
        candidates, _ = split_by_bloom_filter(pruned, updates, PRICE_KEY)
        stored = candidates.select(
            *PRICE_KEY, values.alias("stored"), col("message_id").alias("stored_id")
        )
        outcome = (
            when(col("stored").isNull(), "inserted")
            .when(col("stored").eqNullSafe(values), "unchanged")
            .otherwise("updated")
        )
        self.table.merge(
            updates.join(stored, list(PRICE_KEY), "left")
            .filter(col("stored_id").isNull() | (col("message_id") > col("stored_id")))
            .select(*PRICE_COLUMNS, "message_id", outcome.alias("outcome"))
        )

    def read(self) -> DataFrame:
        """Return one row per symbol, series and date."""
        return self.table.read()


class IncrementalHistory:
    """The published history, including dates, updated incrementally from the feed.

    Each row records its source load or message. Applied message IDs are therefore committed
    atomically with the rows, which makes retries idempotent. `output` is the history table's
    name in the catalog.
    """

    _ORIGIN = ("from_feed", "sequence_no", "meta_id")
    _KEY = ("Symbol", "Year", "Row_number")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        output: str | None = None,
        symbol_buckets: int = SYMBOL_BUCKETS,
    ):
        partition_sql = year_bucket_partition_sql("Year", symbol_buckets)
        self.symbol_buckets = symbol_buckets
        self.table = KeyedTable(
            spark, f"{root}/rows", self._KEY, ["Symbol"], partition_sql, output
        )
        self.lengths = KeyedTable(spark, f"{root}/lengths", ["Symbol"])

    def start(self, prices: DataFrame, companies: DataFrame) -> None:
        """Initialize the history from the loaded prices, unless the table already exists."""
        row_counts = None
        if not self.table.exists():
            loaded = prices.withColumns(
                {"from_feed": lit(False), "sequence_no": col("row_id")}
            )
            rows = history_rows(loaded, companies, self._ORIGIN)
            row_counts = materialize(
                rows.groupBy("Symbol").agg(count("*").alias("n_rows"))
            )
            self.table.start(self._numbered(rows, row_counts), gather=False)
        self._update_lengths(row_counts)

    def extend(self, feed: DataFrame, companies: DataFrame) -> None:
        """Add the messages that are not in the history yet.

        For each symbol, only rows dated on or after its earliest new message are renumbered, and
        only partitions that can contain them are read. Small changes are upserted. Large changes
        rewrite those partitions, so readers do not have to join the old and new versions.
        """
        self._update_lengths()
        incoming = feed.withColumns(
            {"from_feed": lit(True), "sequence_no": col("message_id")}
        )
        applied = self.table.read(self.table.parts_of(add_year(feed, name="Year")))
        unapplied = incoming.distinct().join(
            applied.filter("from_feed"), "sequence_no", "anti"
        )
        new_rows = materialize(history_rows(unapplied, companies, self._ORIGIN))

        date_key = _date_sort_key(col("Date"))
        batch_stats = F.min(date_key).alias("first_new_day"), count("*").alias("n_new")
        batch_stats = materialize(new_rows.groupBy("Symbol").agg(*batch_stats))
        cutoffs = batch_stats.select("Symbol", "first_new_day")
        partitions = self._parts_from(new_rows)
        stored = join_lookup(self.table.read(partitions), cutoffs, "Symbol", "left")
        is_affected = coalesce(date_key >= col("first_new_day"), lit(False))
        counts = count("*").alias("n_read"), count_if(is_affected).alias("n_moved")
        counts = self._tally(stored.groupBy("Symbol").agg(*counts), batch_stats)
        changed_symbols = counts.filter(col("n_new") > 0)
        offsets = changed_symbols.selectExpr(
            "Symbol", "int(n_rows - n_moved) AS rows_before"
        )
        tail_sizes = changed_symbols.selectExpr("Symbol", "n_moved + n_new AS n_rows")

        def renumber_tails(affected: DataFrame) -> DataFrame:
            # Join first, so the partitioning produced by the numbering is preserved for the write.
            tails = affected.select(new_rows.columns).unionByName(new_rows)
            tails = self._numbered(
                join_lookup(tails, offsets, "Symbol", "left"), tail_sizes
            )
            row_number = col("Row_number") + coalesce("rows_before", lit(0))
            return tails.select(row_number.alias("Row_number"), *new_rows.columns)

        n_read, n_affected = counts.agg(F.sum("n_read"), F.sum("n_moved")).first()
        if n_affected and n_affected > REWRITE_SHARE * n_read:
            tails = renumber_tails(stored.filter(is_affected))
            rows = tails.unionByName(stored.filter(~is_affected).select(tails.columns))
            # Unaffected rows keep their partitioning, unless the join with `cutoffs` shuffled them.
            self.table.replace(
                partitions, rows, gather=not fits_broadcast_threshold(cutoffs)
            )
        else:
            affected = materialize(stored.filter(is_affected))
            tails = materialize(renumber_tails(affected))
            # Delete stale keys whose row number was reassigned to a row in a different year.
            self.table.merge(
                tails, removed=join_null_safe(affected, tails, self._KEY, "left_anti")
            )
        self._update_lengths(
            changed_symbols.selectExpr("Symbol", "n_rows + n_new AS n_rows")
        )

    def read(self) -> DataFrame:
        """Return the history without its internal lineage columns."""
        return self.table.read().drop(*self._ORIGIN)

    def _tally(self, counts: DataFrame, batch_stats: DataFrame) -> DataFrame:
        """Combine each symbol's stored `n_rows` with `n_read`, `n_moved` and `n_new`; default 0."""
        count_columns = ["n_rows", "n_read", "n_moved", "n_new"]
        return materialize(
            self.lengths.read()
            .unionByName(counts, allowMissingColumns=True)
            .unionByName(batch_stats, allowMissingColumns=True)
            .groupBy("Symbol")
            .agg(*(F.sum(name).alias(name) for name in count_columns))
            .fillna(0, count_columns)
        )

    def _update_lengths(self, row_counts: DataFrame | None = None) -> None:
        """Sync each symbol's `n_rows` with the table's latest commit, if it is out of date.

        The run that made the commit passes the new `row_counts`. If it stopped before saving them,
        they are recovered from the rows it committed.
        """
        commit_number = self.table.next_number() - 1
        if commit_number >= self.lengths.next_number():
            if row_counts is None:
                max_row_number = F.max("Row_number").cast("bigint").alias("n_rows")
                row_counts = (
                    self.table.last_change().groupBy("Symbol").agg(max_row_number)
                )
            self.lengths.merge(row_counts, commit_number)

    def _parts_from(self, rows: DataFrame) -> set[int]:
        """Return the existing partitions for `rows` and for the same buckets in all later years."""
        latest_first = sorted(self.table.parts_of(rows), reverse=True)
        min_by_bucket = {
            partition % self.symbol_buckets: partition for partition in latest_first
        }
        return {
            partition
            for partition in self.table.parts()
            if partition >= min_by_bucket.get(partition % self.symbol_buckets, math.inf)
        }

    def _numbered(self, rows: DataFrame, row_counts: DataFrame) -> DataFrame:
        """Number rows per symbol. Tasks get a bucket's adjacent symbols to limit write fan-out."""
        bucket = expr(_bucket(self.symbol_buckets))
        numbered = number_rows(
            rows.withColumn("_bucket", bucket),
            ["_bucket", "Symbol"],
            ["Date", *self._ORIGIN],
            "Row_number",
            _NUMBERED_ROWS_PER_TASK,
            row_counts.withColumn("_bucket", bucket),
        )
        return numbered.select(col("Row_number").cast("int"), *rows.columns)


def _date_sort_key(date: Column) -> Column:
    """Return a numeric sort key that matches the history's date order, with nulls first."""
    return coalesce(unix_date(date).cast("bigint"), lit(-(1 << 32)))


def merge_companies(companies: DataFrame, manifest: DataFrame) -> DataFrame:
    """Upsert incoming metadata files into `companies`, returning one row per symbol.

    `manifest` must include `modified_at` and `file_id`. Each symbol's latest incoming record is
    applied, but its nulls do not overwrite stored values. `outcome` holds each row's merge result.
    """
    records = read_csv_fields(
        file_blocks(manifest, ["modified_at", "file_id"]), COMPANY_FIELDS
    )
    values = struct(*_COMPANY_VALUE_COLUMNS)
    latest = max_by(values, struct("modified_at", "file_id", "position"))
    updates = (
        records.dropna(subset=["symbol"])
        .groupBy("symbol")
        .agg(latest.alias("delivered"))
    )
    stored = latest_companies(companies, *_COMPANY_VALUE_COLUMNS).select(
        "symbol", values.alias("stored")
    )
    merged = stored.join(updates, "symbol", "full").withColumns(
        {
            name: coalesce(f"delivered.{name}", f"stored.{name}")
            for name in _COMPANY_VALUE_COLUMNS
        }
    )
    outcome = (
        when(col("delivered").isNull(), "kept")
        .when(col("stored").isNull(), "inserted")
        .when(col("stored").eqNullSafe(values), "unchanged")
        .otherwise("updated")
    )
    return merged.select("symbol", *_COMPANY_VALUE_COLUMNS, outcome.alias("outcome"))

"""Test streaming jobs with out-of-order messages, late redelivery and mid-batch crashes."""

import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, substring_index

from tests.support.compare import assert_matches_sql, assert_same_rows, to_rows
from tests.support.folders import write_files
from tests.support.odd_market import BASE_TIMESTAMP, make_price_row, day
from tickerlake.cli import main
from tickerlake.operators.versions import has_price_key
from tickerlake.schemas import TABLE_SCHEMAS
from tickerlake.sinks import commits
from tickerlake.sources.tables import read_companies, read_feed, read_prices
from tickerlake.storage import write_text
from tickerlake.streaming import queries
from tickerlake.streaming.inboxes import watch_feed, watch_files
from tickerlake.streaming.loading import PriceEnricher, PriceFileLoader
from tickerlake.streaming.monitoring import ArrivalMonitor
from tickerlake.streaming.standing import (
    IndustryTotals,
    PriceJumpAlerts,
    PriceUpserter,
    YearlyStatsAggregator,
)
from tickerlake.workspace import unique_name


def crash_after_first_commit(job, stream):
    """Run a micro-batch that fails immediately after its first table commit."""

    def commit_then_fail(path, text):
        write_text(path, text)
        raise ConnectionError("made-up crash")

    expect_crash = pytest.raises(StreamingQueryException, match="made-up crash")
    with pytest.MonkeyPatch.context() as patch, expect_crash:
        patch.setattr(commits, "write_text", commit_then_fail)
        job.catch_up(stream)


@pytest.fixture
def rough_ride(spark, tmp_path, odd_dir):
    """Return a helper that replays the edge-case feed out of order and crashes the second batch."""

    def run_and_verify(job, query):
        source_dir = str(tmp_path / "inbox")
        # The feed is out of order, so a message and its redelivery often land in different batches.
        feed = read_feed(spark, odd_dir).withColumn(
            "early", col("_metadata.row_index") < 250
        )
        feed.where("early").drop("early").write.parquet(source_dir)
        job.catch_up(watch_feed(spark, source_dir))
        feed.where("NOT early").drop("early").write.mode("append").parquet(source_dir)
        crash_after_first_commit(job, watch_feed(spark, source_dir))
        job.catch_up(watch_feed(spark, source_dir))
        assert_matches_sql(job.read(), query, odd_dir)
        plan = (
            job.changes(watch_feed(spark, source_dir))
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )
        assert not re.search("Python|Arrow|Pandas", plan)

    return run_and_verify


def test_enrich_prices(spark, tmp_path, odd_dir, rough_ride):
    job = PriceEnricher(spark, str(tmp_path), read_companies(spark, odd_dir))
    rough_ride(job, queries.stream_enrich_prices)
    published = job.read().select("message_id").distinct()
    messages = read_feed(spark, odd_dir).select("message_id").distinct()
    assert_same_rows(
        published.union(job.unknown().select("message_id")), to_rows(messages)
    )


def test_upsert_prices(spark, tmp_path, odd_dir, rough_ride):
    job = PriceUpserter(spark, str(tmp_path))
    rough_ride(job, queries.stream_upsert_prices)
    missing_key_df = read_feed(spark, odd_dir).where(~has_price_key()).distinct()
    assert_same_rows(
        job.keyless.read(), to_rows(missing_key_df.select(job.keyless.read().columns))
    )


def test_yearly_progress(spark, tmp_path, odd_dir, rough_ride):
    output = unique_name("years")
    job = YearlyStatsAggregator(spark, str(tmp_path), output)
    job.start_from(read_prices(spark, odd_dir))
    assert not spark.table(output).isEmpty()
    rough_ride(job, queries.stream_yearly_progress)
    assert_same_rows(spark.table(output), to_rows(job.read()))


def test_industry_totals(spark, tmp_path, odd_dir, rough_ride):
    job = IndustryTotals(spark, str(tmp_path), read_companies(spark, odd_dir))
    rough_ride(job, queries.stream_industry_totals)


def test_late_arrivals(spark, tmp_path, rough_ride):
    rough_ride(ArrivalMonitor(spark, str(tmp_path)), queries.stream_late_arrivals)


def test_price_jumps(spark, tmp_path, rough_ride):
    rough_ride(PriceJumpAlerts(spark, str(tmp_path)), queries.stream_price_jumps)


def test_late_arriving_price_retracts_jump_alert(spark, tmp_path):
    job = PriceJumpAlerts(spark, str(tmp_path))
    source_dir = str(tmp_path / "inbox")

    def process_prices(closes):
        rows = [
            {
                "message_id": n,
                "received_at": BASE_TIMESTAMP,
                **make_price_row("AAA", day(f"2021-05-0{n}"), close),
            }
            for n, close in closes.items()
        ]
        spark.createDataFrame(rows, TABLE_SCHEMAS["price_feed"]).write.mode(
            "append"
        ).parquet(source_dir)
        job.catch_up(watch_feed(spark, source_dir))
        return [alert.message_id for alert in job.read().collect()]

    assert process_prices({3: 100.0, 5: 108.0}) == [5]
    assert process_prices({4: 104.0}) == []


def test_running_stream_processes_new_files_and_preserves_session_conf(
    spark, tmp_path, odd_dir
):
    feed = read_feed(spark, odd_dir)
    source_dir = str(tmp_path / "inbox")
    initial_conf = spark.conf.getAll
    feed.where("message_id < 100").write.parquet(source_dir)
    job = ArrivalMonitor(spark, str(tmp_path))
    streaming_query = job.start(watch_feed(spark, source_dir), every="1 second")
    try:
        streaming_query.processAllAvailable()
        feed.where("message_id >= 100").write.mode("append").parquet(source_dir)
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_matches_sql(job.read(), queries.stream_late_arrivals, odd_dir)
    assert spark.conf.getAll == initial_conf


def test_files_are_loaded_once_and_malformed_records_are_quarantined(spark, tmp_path):
    job = PriceFileLoader(spark, str(tmp_path / "job"))
    source_dir = write_files(tmp_path / "in", {"set/a.csv": "Volume\n1\n1\n2,3\n"})
    crash_after_first_commit(job, watch_files(spark, source_dir))
    write_files(
        tmp_path / "in", {"set/_X.csv": "volume\n4\n", "set/c.txt": "Volume\n5\n"}
    )
    view = unique_name("loaded")
    main(
        [
            "stream",
            "price-files",
            "--source_dir",
            source_dir,
            "--dest",
            job.root,
            "--view",
            view,
        ]
    )
    loaded = spark.table(view).select(substring_index("path", "/", -1), "volume")
    assert_same_rows(loaded, [("a.csv", 1), ("a.csv", 1), ("_X.csv", 4)])
    assert_same_rows(job.malformed().select("malformed_record"), [("2,3",)])

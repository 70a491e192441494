"""Test query plans and the code paths that jobs take only on a large cluster."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import col, expr, lit, rand, when

from tests.support import plain_files
from tests.support.compare import assert_matches_sql, assert_same_rows, to_rows
from tickerlake.analytics.indicators import year_range_breakouts
from tickerlake.operators import sieves
from tickerlake.operators.bars import daily_bars
from tickerlake.operators.skew import SMALL_GROUP_SETTING
from tickerlake.plans import updates
from tickerlake.plans.history import stock_history
from tickerlake.registry import discover_queries
from tickerlake.schemas import NUMBER_COLUMNS, TABLE_SCHEMAS
from tickerlake.sinks import commits
from tickerlake.sources.tables import read_companies, read_prices
from tickerlake.statements import plain_sql
from tickerlake.streaming.standing import YearlyStatsAggregator
from tickerlake.workspace import unique_name, materialize, shared_folder

QUERIES = discover_queries()

# Disable automatic broadcast joins and force every skewed group to be split.
LARGE_SCALE_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1, SMALL_GROUP_SETTING: 1}
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.ansi.enabled": False,
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def assert_matches_reference(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    if plain_sql(QUERIES[name]):
        assert_matches_sql(result, QUERIES[name], data_dir)
    else:
        assert_same_rows(result, getattr(plain_files, name)(data_dir))


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_stock_history_uses_one_shuffle_and_no_python_udfs(spark, typical_dir, capsys):
    history = stock_history(
        read_prices(spark, typical_dir), read_companies(spark, typical_dir)
    )
    plan = get_query_plan(history, capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize(
    "name",
    "yearly_progress industry_trend rolling_volatility year_range_breakouts period_bars".split(),
)
def test_report_scans_prices_once_and_aggregates_before_shuffle(
    spark, configure, typical_dir, capsys, name
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_query_plan(QUERIES[name](spark, typical_dir), capsys).splitlines()
    [scan_index] = [i for i, line in enumerate(plan) if "daily_prices.parquet" in line]
    assert (
        "IsNotNull(symbol)" in plan[scan_index]
        and "pct_deliverable" not in plan[scan_index]
    )
    above_scan = (
        re.search("Aggregate|Exchange", line) for line in reversed(plan[:scan_index])
    )
    assert next(filter(None, above_scan))[0] == "Aggregate"


def test_materialize_writes_to_shared_folder(spark):
    input_files = materialize(spark.range(3)).inputFiles()
    folder = shared_folder(spark).removeprefix("file:")
    assert input_files and all(f"{folder}/scratch_" in path for path in input_files)


def make_synthetic_prices(spark, n_symbols: int, n_days: int):
    """Generate daily prices per symbol from 2020 on, using random values to prevent compression."""
    return spark.range(n_symbols * n_days).select(
        col("id").alias("row_id"),
        expr(f"date_add(DATE '2020-01-01', int(id % {n_days}))").alias("trade_date"),
        expr(f"concat('S', id div {n_days})").alias("symbol"),
        lit("EQ").alias("series"),
        *(
            (rand(seed * 1000) * 1e6)
            .cast("bigint" if name == "volume" else "double")
            .alias(name)
            for seed, name in enumerate(NUMBER_COLUMNS)
        ),
    )


def measure_shuffle_bytes(spark, action) -> int:
    def get_total_shuffle_bytes():
        jvm_context = spark.sparkContext._jsc.sc()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - before


def measure_input_records(spark, action) -> int:
    sc = spark.sparkContext
    tag = unique_name("counted")
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag)
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    # In a long session Spark soon evicts skipped stages from its status store. They read no input.
    retained = filter(sc.statusTracker().getStageInfo, stages)
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in retained
    )


def read_through(df) -> None:
    df.write.format("noop").mode("overwrite").save()


def test_prices_are_shuffled_once_across_load_upsert_and_read(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    prices = materialize(make_synthetic_prices(spark, 50, 700))
    output = unique_name("prices")
    feed = prices.filter("row_id % 97 = 0").withColumnRenamed("row_id", "message_id")
    price_table = updates.PriceTable(spark, str(tmp_path), output)

    def upsert():
        price_table.start(prices)
        price_table.merge(feed.withColumn("vwap", lit(-1.0)))
        read_through(spark.table(output))

    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: read_through(prices.repartition("symbol"))
    )
    assert measure_shuffle_bytes(spark, upsert) < 1.5 * baseline_bytes
    for df in (price_table.read(), spark.table(output)):
        assert_same_rows(
            df.groupBy("outcome").count(), [("kept", 34_639), ("updated", 361)]
        )


@pytest.mark.parametrize("n_words", [1, 1 << 20])
def test_bloom_split_has_no_lost_rows_or_false_negatives_even_if_saturated(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(sieves, "_WORDS", n_words)
    df = spark.range(1000).selectExpr("id", "nullif(id, 0) AS key")
    keys = df.filter("id % 10 = 0").select(col("key").cast("int"))
    candidates, unmatched = sieves.split_by_bloom_filter(df, keys, ["key"])
    assert_same_rows(candidates.union(unmatched).select("id"), zip(range(1000)))
    assert unmatched.filter("id % 10 = 0").isEmpty()


def test_lookback_partition_count_scales_with_input_size(spark, capsys):
    def get_partition_count(n_symbols):
        bars = daily_bars(make_synthetic_prices(spark, n_symbols, 1000))
        plan = get_query_plan(year_range_breakouts(bars), capsys)
        return int(re.search(r"hashpartitioning\(symbol#\d+, (\d+)\)", plan)[1])

    assert get_partition_count(20_000) == pytest.approx(
        4 * get_partition_count(5_000), rel=0.05
    )


def test_history_is_shuffled_only_for_row_numbering(spark, tmp_path):
    prices = materialize(make_synthetic_prices(spark, 50, 700))
    feed = prices.filter("row_id % 700 = 350").withColumnRenamed("row_id", "message_id")
    company_rows = [{"meta_id": n, "symbol": f"S{n}"} for n in range(50)]
    companies = materialize(
        spark.createDataFrame(company_rows, TABLE_SCHEMAS["stock_metadata"])
    )
    history = updates.IncrementalHistory(spark, str(tmp_path))

    def renumber_half():
        history.start(prices, companies)
        history.extend(feed, companies)
        read_through(history.read())

    shuffle_bytes = measure_shuffle_bytes(spark, renumber_half)
    by_symbol = materialize(history.table.read()).repartition("Symbol")
    assert shuffle_bytes < 2 * measure_shuffle_bytes(
        spark, lambda: read_through(by_symbol)
    )
    row_number_counts = history.read().groupBy("Row_number").count()
    assert_same_rows(row_number_counts, [(number, 50) for number in range(1, 702)])


def test_history_rows_are_counted_once_per_change(spark, configure, tmp_path):
    configure({SMALL_GROUP_SETTING: 1000})
    skewed_symbol = when(col("row_id") < 7000, "S0").otherwise(col("symbol"))
    prices = materialize(
        make_synthetic_prices(spark, 50, 700).withColumn("symbol", skewed_symbol)
    )
    feed = materialize(
        prices.filter("row_id % 700 = 350").withColumnRenamed("row_id", "message_id")
    )
    company_rows = [{"meta_id": n, "symbol": f"S{n}"} for n in range(50)]
    companies = materialize(
        spark.createDataFrame(company_rows, TABLE_SCHEMAS["stock_metadata"])
    )
    history = updates.IncrementalHistory(spark, str(tmp_path))

    assert (
        1
        <= measure_input_records(spark, lambda: history.start(prices, companies))
        / 35_000
        < 5
    )
    assert (
        1
        <= measure_input_records(spark, lambda: history.extend(feed, companies))
        / 35_000
        < 6
    )
    hot_symbol_rows = history.read().filter("Symbol = 'S0'")
    assert_same_rows(hot_symbol_rows.select("Row_number"), zip(range(1, 7011)))


@pytest.mark.parametrize("n_words", [1, 1 << 20])
def test_batch_scans_current_prices_once_and_updates_only_affected_stock_years(
    spark, configure, tmp_path, monkeypatch, n_words
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(sieves, "_WORDS", n_words)
    prices = materialize(make_synthetic_prices(spark, 100, 300))
    feed = prices.filter("row_id % 600 = 0").withColumnRenamed("row_id", "message_id")
    job = YearlyStatsAggregator(spark, str(tmp_path))
    job.start_from(prices)
    batch = materialize(job.changes(feed.withColumn("high_price", lit(2e6))))

    assert 1 <= measure_input_records(spark, lambda: job.apply(batch, 1)) / 30_000 < 1.5
    updated = job.years.last_change().select("symbol", "n_days", "highest")
    assert_same_rows(updated, to_rows(feed.select("symbol", lit(300), lit(2e6))))


def test_reads_scan_prices_once_after_many_inserts(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    prices = materialize(make_synthetic_prices(spark, 100, 330))
    output = unique_name("prices")
    feed = prices.filter("row_id % 330 >= 299").withColumnRenamed(
        "row_id", "message_id"
    )
    price_table = updates.PriceTable(spark, str(tmp_path), output)
    price_table.start(prices.filter("row_id % 330 < 300"))
    price_table.merge(feed)
    outcomes = [("kept", 29_900), ("unchanged", 100), ("inserted", 3000)]
    for df in (price_table.read(), spark.table(output)):
        assert (
            1 <= measure_input_records(spark, partial(read_through, df)) / 33_000 < 1.5
        )
        assert_same_rows(df.groupBy("outcome").count(), outcomes)


@pytest.mark.parametrize("most_keys", [0, 100])
def test_merge_updates_inserted_row_despite_nulls_and_duplicates(
    spark, configure, tmp_path, monkeypatch, most_keys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(commits, "_MOST_BROADCAST_KEYS", most_keys)
    prices = make_synthetic_prices(spark, 1, 5).withColumn(
        "series", expr("if(row_id < 4, '', NULL)")
    )
    prices = materialize(
        prices.withColumns({n: when(lit(False), prices[n]) for n in NUMBER_COLUMNS})
    )
    prices = prices.union(prices)
    feed = prices.filter("row_id > 0").withColumnRenamed("row_id", "message_id")
    correction = {"message_id": col("message_id") + 10, "vwap": lit(1.0)}
    price_table = updates.PriceTable(spark, str(tmp_path))
    price_table.start(prices.filter("row_id IN (0, 1, 4)"))
    price_table.merge(feed)
    price_table.merge(feed.filter("message_id = 2").withColumns(correction))
    outcomes = [(None, "kept"), (1, "unchanged"), (12, "updated"), (3, "inserted")]
    assert_same_rows(price_table.read().select("message_id", "outcome"), outcomes)
    assert_same_rows(price_table.keyless.read().select("message_id"), [(4,)])

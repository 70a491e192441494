"""Test the reusable operators against brute-force implementations on synthetic data."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.support.compare import assert_same_rows, to_rows
from tickerlake.operators.columns import (
    add_year,
    cast_columns,
    conform_to_schema,
    normalize_columns,
    parse_date,
)
from tickerlake.operators.graphs import connected_components, resolve_chains
from tickerlake.operators.joins import (
    drop_overlapping_columns,
    join_lookup,
    join_metadata,
)
from tickerlake.operators.medians import exact_medians
from tickerlake.operators.numbering import number_rows, top_k_rows
from tickerlake.operators.skew import SMALL_GROUP_SETTING
from tickerlake.operators.views import run_sql


def compute_expected_row_numbers(rows, n_keys):
    counts = Counter()
    for row in sorted(rows, key=lambda row: [(v is not None, v) for v in row[n_keys:]]):
        counts[row[:n_keys]] += 1
        yield *row, counts[row[:n_keys]]


@pytest.mark.parametrize("small_group_rows", [10, 1_000_000])
def test_row_numbers_are_independent_of_group_splitting(
    spark, configure, small_group_rows
):
    rng = random.Random(1)
    keys = ["HOT"] * 10 + [None] * 8 + ["", "a", "b", "c"]
    rows = [
        (rng.choice(keys), rng.choice([None, *range(50)]), n % 900) for n in range(3000)
    ]
    df = spark.createDataFrame(rows + rows[:200], "key string, day int, id int")
    configure({SMALL_GROUP_SETTING: small_group_rows})
    numbered = number_rows(df, ["key"], ["day", "id"])
    assert_same_rows(numbered, compute_expected_row_numbers(rows + rows[:200], 1))


@pytest.mark.parametrize("n_undated", [5, 1500])
def test_number_rows_handles_hot_key_with_skewed_dates(spark, configure, n_undated):
    rng = random.Random(4)
    start_date = dt.date(2020, 1, 1)
    keys = ["HOT"] * 5 + [None] * 4 + ["a"]
    rows = [
        (rng.choice(keys), start_date + dt.timedelta(n % 90), n) for n in range(2000)
    ]
    rows += [("HOT", None, n // 3) for n in range(n_undated)] + [
        ("a", None, 0),
        (None, None, 0),
    ]
    configure({SMALL_GROUP_SETTING: 10})
    df = spark.createDataFrame(rows, "key string, day date, id int")
    assert_same_rows(
        number_rows(df, ["key"], ["day", "id"]), compute_expected_row_numbers(rows, 1)
    )


@pytest.mark.parametrize("order", ["id", "same"])
def test_number_rows_distributes_hot_key_even_with_identical_rows(
    spark, configure, order
):
    configure({SMALL_GROUP_SETTING: 100})
    df = spark.range(40_000, numPartitions=8).withColumns(
        {"key": lit("HOT"), "same": lit(1)}
    )
    numbered = number_rows(df.select("key", order), ["key"], [order])
    assert sorted(row[-1] for row in to_rows(numbered)) == list(range(1, 40_001))
    partition_sizes = numbered.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) <= 15_000


def test_number_rows_without_partition_keys(spark, configure):
    configure({SMALL_GROUP_SETTING: 10})
    df = spark.range(500).select((-col("id")).alias("value"))
    numbered = number_rows(df, [], ["value"])
    assert_same_rows(numbered, [(-n, 500 - n) for n in range(500)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_avoids_skew_when_lookup_is_too_large_to_broadcast(spark, configure, how):
    configure({SMALL_GROUP_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1})
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    facts = spark.range(6000, numPartitions=8).withColumn("key", join_key)
    lookup = spark.range(3000).groupBy((col("id") % 2000).alias("key")).count()
    joined = join_lookup(facts, lookup, "key", how)
    assert_same_rows(joined, to_rows(facts.join(lookup, "key", how)))
    rows_with_partition = joined.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows_with_partition if row.key in (7, None)}) == 8


def test_top_k_rows_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top = top_k_rows(df, 2, [desc("id")], ["key"])
    assert_same_rows(top, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    top.explain()
    assert "Partial" in capsys.readouterr().out


@pytest.mark.parametrize("accuracy, small_group_rows", [(20, 2), (2000, 1_000_000)])
def test_medians_are_exact(spark, configure, accuracy, small_group_rows):
    configure({SMALL_GROUP_SETTING: small_group_rows})
    rng = random.Random(2)
    groups = {
        "even": [rng.gauss(0, 1) for _ in range(6000)],
        None: [rng.expovariate(1) for _ in range(4001)],
        "tied": [rng.choice([0.0, 0.0, -1.0, 1.0]) for _ in range(3000)],
        "halves": [1.0, 5.0] * 1500,
        "far apart": [sign * (1e9 + rng.random()) for sign in [-1, 1] * 500],
        "all scales": [10 ** rng.uniform(-20, 20) for _ in range(1000)],
        "one": [7.0],
        "two": [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "key string, x double")
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(exact_medians(df, ["key"], "x", accuracy), expected)


def test_resolve_chains_follows_long_chains_and_returns_null_for_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    cycle = [(100 + n, 100 + (n + 1) % 8) for n in range(8)] + [(99, 100), (200, 200)]
    resolved = resolve_chains(
        spark.createDataFrame(chain + cycle, "source int, target int")
    )
    expected_chain = [(n, 70, 70 - n) for n in range(70)]
    assert_same_rows(
        resolved, expected_chain + [(source, None, None) for source, _ in cycle]
    )


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((150, n) for n in range(100, 200)), (300, 300)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(group)) for node, group in components.items() if node != min(group)
    ]
    df = spark.createDataFrame(edges + edges[:9], "node int, other int")
    assert_same_rows(connected_components(df), expected)


@pytest.mark.parametrize("spelling", ["%Deliverble", "%DELIVERABLE", "_Deliverable"])
def test_normalize_columns_maps_variants_to_canonical_names(spark, spelling):
    df = spark.createDataFrame([(1, 2, 3)], [spelling, "prev close", "a.b"])
    assert normalize_columns(df).columns == ["PercentDeliverable", "PrevClose", "a.b"]


def test_normalize_columns_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="same name"):
        normalize_columns(spark.createDataFrame([(1, 2)], ["Prev Close", "Prev_Close"]))


def test_cast_columns_returns_null_or_raises_on_overflow(spark):
    df = spark.createDataFrame(
        [(3_000_000_000, 16777217.0), (None, None)], "v bigint, t double"
    )
    assert_same_rows(
        cast_columns(df, "t float, v int"), [(16777216.0, None), (None, None)]
    )
    with pytest.raises(PySparkException, match="v cannot be int: 3000000000"):
        cast_columns(df, "v int", on_error="raise").collect()


def test_parse_date_uses_given_formats(spark):
    date_strings = ["2020-02-29", "31-JAN-2021", "2021-02-30", "junk", None]
    df = spark.createDataFrame([(text,) for text in date_strings], "day string")
    parsed = add_year(parse_date(df, "day", ["yyyy-MM-dd", "dd-MMM-yyyy"]), "day")
    valid_rows = [(dt.date(2020, 2, 29), 2020), (dt.date(2021, 1, 31), 2021)]
    assert_same_rows(parsed, valid_rows + [(None, None)] * 3)
    with pytest.raises(PySparkException):
        parse_date(df, "day", "no such pattern").collect()


def test_conform_to_schema_adds_missing_columns_and_parses_integer_dates(spark):
    df = spark.createDataFrame(
        [(20200102, "5", "x")], "DAY bigint, n string, extra string"
    )
    conformed = conform_to_schema(df, "day date, n int, absent float")
    assert conformed.dtypes == [("day", "date"), ("n", "int"), ("absent", "float")]
    assert_same_rows(conformed, [(dt.date(2020, 1, 2), 5, None)])


def test_join_metadata_prefers_price_columns_and_fans_out_on_duplicate_keys(spark):
    prices = spark.createDataFrame(
        [("A", "EQ"), ("B", "EQ"), (None, "EQ")], ["symbol", "series"]
    )
    companies = spark.createDataFrame(
        [("A", "XX", 1), ("A", "XX", 2), (None, "XX", 3)],
        ["symbol", "Series", "meta_id"],
    )
    assert drop_overlapping_columns(companies, prices, "symbol").columns == [
        "symbol",
        "meta_id",
    ]
    assert_same_rows(join_metadata(prices, companies), [("A", "EQ", 1), ("A", "EQ", 2)])
    assert join_metadata(prices, companies, how="left").count() == 4


def test_run_sql_binds_dataframes_and_preserves_session_views(spark):
    spark.range(7).createOrReplaceTempView("mine")
    statement = "SELECT count(*), '{x}' FROM mine JOIN theirs USING (id)"
    result = run_sql(spark, statement, mine=spark.range(3), theirs=spark.range(2))
    assert spark.table("mine").count() == 7
    assert not spark.catalog.tableExists("theirs")
    assert_same_rows(result, [(2, "{x}")])

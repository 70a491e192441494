"""Tests for batch job outputs and rerun behavior. All input files are synthetic."""

import datetime as dt
import os
import threading
from functools import partial
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array, col, floor, format_string, lit, struct, udf
from pyspark.sql.types import StructType

from tests.support.compare import assert_matches_sql, assert_same_rows, to_rows
from tests.support.folders import get_file_stats, write_files
from tests.support.odd_market import (
    PRICE_CSV_HEADER,
    make_price_row,
    to_parquet_bytes,
    make_price_columns,
    make_stock_csvs,
    zipped,
)
from tickerlake.cli import main
from tickerlake.functions.names import namespace_name
from tickerlake.operators.columns import to_struct_type
from tickerlake.operators.versions import has_price_key
from tickerlake.plans import (
    archive_history,
    conversion,
    daily_loads,
    history,
    ingest,
    lake,
    queries,
    updates,
)
from tickerlake.quality.prices import validate_prices
from tickerlake.reports.trading import refresh_dashboard
from tickerlake.schemas import REPAIRED_SCHEMA, TABLE_SCHEMAS
from tickerlake.sinks import catalog, file_tables
from tickerlake.sinks.catalog import register_external_table
from tickerlake.sources.archives import check_archives, list_archives
from tickerlake.sources.csv_blocks import file_blocks
from tickerlake.sources.listing import list_datasets
from tickerlake.sources.tables import read_companies, read_feed, read_prices
from tickerlake.storage import write_text
from tickerlake.workspace import unique_name

SMALL_DATASET = {
    "AAA.csv": f"""{PRICE_CSV_HEADER}
2020-01-02,AAA,EQ,104,105,112,103,110.5,110,108,2000,216000,40,1000,0.5
2019-12-31,AAA,EQ,99,100,106,98,104.5,104,102,1000,102000,,,
2020-12-31,AAA,EQ,110,120,130,118,126.5,126,124,3000000000,372000,60,750,0.25
""",
    "B-B.csv": f"""{PRICE_CSV_HEADER.replace("%Deliverble", "%Deliverable")}
2020-01-02,B-B,BE,49.5,50.0,52.5,49.5,51.25,51.5,51.0,500,25500.0,,125,0.25
""",
    "ORPHAN.csv": f"{PRICE_CSV_HEADER}\n2020-01-02,ORPHAN,EQ,9.5,10,11,9,10.5,10.5,10,100,1000,5,50,0.5\n",
    "EMPTY.csv": PRICE_CSV_HEADER,
    "stock_metadata.csv": """Company Name,Industry,Symbol,Series,ISIN Code
"Alpha, Ltd.",METALS,AAA,EQ,ZZ01
Beta Ltd.,ENERGY,B-B,EQ,ZZ02
""",
    "notes.txt": "no table",
}
COMPARED_COLUMNS = [
    "Row_number",
    "Year",
    "CompanyName",
    "Series",
    "Close",
    "Volume",
    "PercentDeliverable",
]
EXPECTED_SMALL_HISTORY = [
    (1, 2019, "Alpha, Ltd.", "EQ", 104.0, 1000, None),
    (2, 2020, "Alpha, Ltd.", "EQ", 110.0, 2000, 0.5),
    (3, 2020, "Alpha, Ltd.", "EQ", 126.0, None, 0.25),
    (1, 2020, "Beta Ltd.", "BE", 51.5, 500, 0.25),
]


def test_cli_ingests_archives_and_publishes_history(spark, tmp_path, caplog):
    downloads = {"small.zip": zipped(SMALL_DATASET), "broken.zip": b"no zip"}
    src = write_files(tmp_path / "in", downloads)
    prefix = unique_name("lake")
    ingest_args = [
        "ingest",
        f"--source_dir={src}",
        f"--dest={tmp_path}/lake",
        f"--namespace={prefix}",
    ]
    main(ingest_args)
    assert (
        "of broken: damaged" in caplog.text
        and "small/notes.txt: not a CSV" in caplog.text
    )
    assert spark.table(f"{prefix}_small.b_b").first()["%Deliverable"] == 0.25
    assert spark.table(f"{prefix}_small.empty").columns == PRICE_CSV_HEADER.split(",")

    before = get_file_stats(tmp_path)
    main(ingest_args)
    assert get_file_stats(tmp_path) == before

    output = unique_name("history")
    publish_args = [
        "publish-history",
        f"--source_dir={tmp_path}/lake/small",
        f"--output={output}",
    ]
    main(publish_args)
    with pytest.raises(AnalysisException):
        main(publish_args)
    main([*publish_args, "--mode=overwrite"])
    assert len(spark.table(output).columns) == 19
    assert_same_rows(
        spark.table(output).select(COMPARED_COLUMNS), EXPECTED_SMALL_HISTORY
    )


def test_cli_writes_query_result(spark, tmp_path, odd_dir):
    main(
        [
            "query",
            "top_priced_stocks",
            f"--data_dir={odd_dir}",
            f"--dest={tmp_path}/top",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10


@pytest.mark.parametrize(
    "only, lacking", [("A", "metadata"), ("stock_metadata", "prices")]
)
def test_publish_history_requires_prices_and_metadata(spark, tmp_path, only, lacking):
    root = write_files(
        tmp_path, {f"{only}.parquet": to_parquet_bytes({"Symbol": ["A"]})}
    )
    with pytest.raises(ValueError, match=f"no readable file of {lacking}"):
        lake.publish_history(spark, root, unique_name("history"))


def test_lake_history_reads_all_metadata_part_files(spark, tmp_path):
    symbols = {"A": ["A", "B"], "stock_metadata.parquet/part-0": ["A"]}
    symbols["stock_metadata.parquet/part-1"] = ["B"]
    files = {
        f"set/{name}.parquet": to_parquet_bytes({"Symbol": s})
        for name, s in symbols.items()
    }
    inspected = lake.inspect_lake(spark, write_files(tmp_path, files))
    assert_same_rows(lake.lake_history(inspected).select("Symbol"), [("A",), ("B",)])


def test_stock_history_supports_keep_date_and_wide_types(spark, odd_dir):
    prices = read_prices(spark, odd_dir)
    companies = read_companies(spark, odd_dir)
    history_df = history.stock_history(
        prices, companies, keep_date=True, wide_types=True
    )
    assert history_df.columns[:3] == ["Row_number", "Year", "Date"]
    assert dict(history_df.dtypes)["Turnover"] == "double"
    assert not history_df.filter("Volume = 3000000000").isEmpty()


def test_history_is_partitioned_by_year(spark, tmp_path, odd_dir):
    prices = read_prices(spark, odd_dir)
    companies = read_companies(spark, odd_dir)
    history_df = history.write_history_by_year(prices, companies, f"{tmp_path}/years")
    partition_df = spark.read.parquet(f"{tmp_path}/years/trade_year=2020")
    assert (
        partition_df.count() == history_df.filter("year(trade_date) = 2020").count() > 0
    )


def test_restart_between_load_and_publish_skips_loaded_archives(spark, tmp_path):
    older_dataset = {
        **SMALL_DATASET,
        "GONE.csv": SMALL_DATASET["AAA.csv"],
        "B-B.csv": PRICE_CSV_HEADER,
    }
    src = write_files(tmp_path / "in", {"small/1.zip": zipped(older_dataset)})
    root = tmp_path / "lake"
    os.utime(f"{src}/small/1.zip", (0, 0))
    archive_history.load_archives(list_archives(spark, src), str(root))
    write_files(tmp_path / "in", {"small/2.zip": zipped(SMALL_DATASET)})
    archive_history.load_archives(list_archives(spark, src), str(root))

    before = get_file_stats(root)
    output = unique_name("history")
    main(
        [
            "archives-to-history",
            f"--source_dir={src}",
            f"--dest={root}",
            f"--output={output}",
        ]
    )
    assert get_file_stats(root) == before
    assert_same_rows(
        spark.table(output).select(COMPARED_COLUMNS), EXPECTED_SMALL_HISTORY
    )


def test_conversion_reprocesses_only_unfinished_and_changed_files(spark, tmp_path):
    src = write_files(tmp_path / "in", {f"set/{n}.csv": f"x\n{n}\n" for n in range(6)})
    root = tmp_path / "lake"
    status_df = conversion.csv_dir_to_parquet(spark, src, str(root), stop_after=2)
    assert_same_rows(
        status_df.groupBy("status").count(), [("converted", 2), ("unfinished", 4)]
    )
    (unchanged_path, unchanged_stats), (changed_path, _) = get_file_stats(
        root / "set"
    ).items()
    changed_path = os.path.dirname(changed_path)

    write_files(
        tmp_path / "in/set", {changed_path.replace("parquet", "csv"): "y\nnew text\n"}
    )
    main(["convert", f"--source_dir={src}", f"--dest={root}"])
    after = get_file_stats(root / "set")
    assert len(after) == 6 and after[unchanged_path] == unchanged_stats
    assert pq.read_table(root / "set" / changed_path).to_pydict() == {"y": ["new text"]}


def test_large_csv_converts_to_part_files_with_consistent_schema(spark, tmp_path):
    def convert(values):
        text = "\n".join(["x", *values, "too,wide"])
        files = list_datasets(spark, write_files(tmp_path / "in", {"set/a.csv": text}))
        sources = conversion.with_target_paths(files, "object_name").withColumn(
            "version", lit(text)
        )
        small_blocks = partial(file_blocks, block_bytes=200)
        table = conversion.convert_to_tables(
            sources, small_blocks, f"{tmp_path}/lake"
        ).first()
        assert (table.n_rows, table.n_malformed) == (len(values), 1)
        return spark.read.parquet(table.location)

    assert_same_rows(convert(["1"]), [(1,)])
    # The only non-integer value is in the last block, so schema inference must cover every block.
    large_df = convert([*map(str, range(500)), "0.5"])
    assert len(large_df.inputFiles()) > 5
    assert_same_rows(large_df, [(float(n),) for n in [*range(500), 0.5]])
    prefix = unique_name("lake")
    registered = lake.register_lake(spark, f"{tmp_path}/lake", prefix)
    assert_same_rows(registered.select("table_name", "n_rows"), [("a", 501)])
    assert spark.table(f"{prefix}_set.a").count() == 501
    assert_same_rows(convert(["small again"]), [("small again",)])


def test_tasks_failing_before_commit_marker_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def write_on_second_attempt(path, text):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")
        write_text(path, text)

    monkeypatch.setattr(file_tables, "write_text", write_on_second_attempt)
    csv_contents = {f"set/{n}.csv": "x\n" + "1\n" * n for n in (1, 2, 500)}
    files = list_datasets(spark, write_files(tmp_path / "in", csv_contents))
    sources = conversion.with_target_paths(files, "object_name").withColumn(
        "version", lit("first")
    )
    small_blocks = partial(file_blocks, block_bytes=200)
    tables = conversion.convert_to_tables(sources, small_blocks, f"{tmp_path}/lake")
    assert_same_rows(tables.select("n_rows"), [(1,), (2,), (500,)])
    assert sorted(os.listdir(tmp_path / "lake/set")) == [
        "1.parquet",
        "2.parquet",
        "500.parquet",
    ]


def test_directory_and_archive_ingest_identically(spark, tmp_path):
    folder = write_files(
        tmp_path / "folder", {"M&M.csv": "x\n1\n", "A-B.csv": "x", "A_B.csv": "x"}
    )
    archive = zipped(
        {path.name: path.read_text() for path in (tmp_path / "folder").iterdir()}
    )
    write_files(tmp_path, {"archive.zip": archive, "cut.zip": archive[:-30]})
    for src in (folder, f"{tmp_path}/archive.zip"):
        tables = ingest.ingest_dataset(
            spark, src, f"{tmp_path}/lake", unique_name("lake")
        )
        expected = [("m_m", True, 1), ("a_b", False, 0), ("a_b", False, 0)]
        assert_same_rows(tables.select("table_name", "registered", "n_rows"), expected)
    with pytest.raises(ValueError, match="damaged"):
        ingest.ingest_dataset(spark, f"{tmp_path}/cut.zip", f"{tmp_path}/lake")


def test_land_raw_preserves_bytes_and_overwrites_previous_load(spark, tmp_path, caplog):
    text = '\ufeffcode,job title\r\n007," a\nb "\r\nNA,c\\\r\nshort\r\n'
    prefix = unique_name("raw")
    path_args = [f"--source_dir={tmp_path}/in", f"--dest={tmp_path}/raw"]
    write_files(tmp_path / "in", {"two.zip": zipped(make_stock_csvs())})
    for members in ({"old.csv": "other\n1\n"}, {"new.csv": text}):
        write_files(tmp_path / "in", {"pay-1.zip": zipped(members)})
        main(["land-raw", *path_args, f"--namespace={prefix}"])
    assert "of two: holds" in caplog.text
    assert [path.read_bytes() for path in (tmp_path / "raw/pay-1").iterdir()] == [
        text.encode()
    ]
    table = spark.table(f"{namespace_name(prefix, 'pay-1')}.raw")
    assert table.columns == ["code", "job title"]
    assert_same_rows(table, [("007", " a\nb "), ("NA", "c\\")])


def test_single_csv_can_be_converted_or_landed_raw(spark, tmp_path):
    root = write_files(
        tmp_path, {"a.csv": 'code,note\n007," a ""b"" "\n', "a.txt": "x"}
    )
    assert conversion.csv_to_parquet(spark, f"{root}/a.txt", f"{root}/skipped") is None
    converted = conversion.csv_to_parquet(spark, f"{root}/a.csv", f"{root}/p")
    assert_same_rows(converted, [(7, ' a "b" ')])
    assert_same_rows(
        ingest.land_raw_csv(spark, f"{root}/a.csv", f"{root}/r"), [("007", ' a "b" ')]
    )


def test_malformed_rows_land_unchanged_and_are_reported_on_conversion(spark, tmp_path):
    text = "a,b\r\n1,2\n3,4,5\n6"
    src = write_files(tmp_path, {"a.csv": text}) + "/a.csv"
    assert_same_rows(ingest.land_raw_csv(spark, src, f"{tmp_path}/raw"), [("1", "2")])
    assert [path.read_bytes() for path in (tmp_path / "raw").iterdir()] == [
        text.encode()
    ]
    with pytest.raises(FileExistsError):
        ingest.land_raw_csv(spark, src, f"{tmp_path}/raw")
    land_csv = partial(ingest.land_raw_csv, spark, src, f"{tmp_path}/raw")
    assert [land_csv(mode).count() for mode in ("ignore", "append", "overwrite")] == [
        1,
        2,
        1,
    ]

    assert_same_rows(
        conversion.csv_to_parquet(spark, src, f"{tmp_path}/table"), [(1, 2)]
    )
    errors_df = spark.read.json(f"{tmp_path}/table_problems/*").select("problem")
    expected = ["3 fields instead of 2 in '3,4,5'", "1 fields instead of 2 in '6'"]
    assert_same_rows(errors_df, zip(expected))


def collect_catalog_rows(spark, namespace: str) -> dict[str, list]:
    names = [
        table.name
        for table in spark.catalog.listTables(namespace)
        if not table.isTemporary
    ]
    return {name: to_rows(spark.table(f"{namespace}.{name}")) for name in names}


def spy_on(monkeypatch, target, method: str) -> Mock:
    spy = Mock(wraps=getattr(target, method))
    monkeypatch.setattr(target, method, spy)
    return spy


def test_ingest_batches_catalog_calls_for_tables_with_same_schema(
    spark, tmp_path, monkeypatch
):
    files = {f"t{n}.csv": f"x\n{n}" for n in range(200)} | {"other.csv": "y\ntext"}
    src = write_files(tmp_path / "set", files)
    prefix = unique_name("lake")
    spies = spy_on(monkeypatch, spark.catalog, "createTable"), spy_on(
        monkeypatch, spark, "sql"
    )
    ingest.ingest_dataset(spark, src, f"{tmp_path}/lake", prefix)
    assert sum(spy.call_count for spy in spies) < 25
    assert (
        spark.sql(f"SHOW TABLES IN {prefix}_set").filter("NOT isTemporary").count()
        == 201
    )
    for name, value in ("t0", 0), ("t99", 99), ("other", "text"):
        assert_same_rows(spark.table(f"{prefix}_set.{name}"), [(value,)])


def test_reingesting_updated_archive_matches_fresh_load(spark, tmp_path):
    updated_dataset = {
        name: text for name, text in SMALL_DATASET.items() if name != "ORPHAN.csv"
    }
    updated_dataset |= {
        "A2.csv": updated_dataset.pop("AAA.csv"),
        "B_B.csv": PRICE_CSV_HEADER,
        "EMPTY.csv": "",
    }

    def ingest_and_publish(root, *downloads):
        prefix = unique_name("lake")
        output = unique_name("history")
        for members in downloads:
            write_files(tmp_path, {"small.zip": zipped(members)})
            ingest.ingest_dataset(spark, f"{tmp_path}/small.zip", str(root), prefix)
        lake.publish_history(spark, f"{root}/small", output)
        assert_same_rows(
            spark.table(output).select(COMPARED_COLUMNS), EXPECTED_SMALL_HISTORY
        )
        return set(get_file_stats(root / "small")), collect_catalog_rows(
            spark, f"{prefix}_small"
        )

    files, tables = ingest_and_publish(
        tmp_path / "daily", SMALL_DATASET, updated_dataset
    )
    assert set(tables) == {"a2", "stock_metadata"}
    assert (files, tables) == ingest_and_publish(tmp_path / "fresh", updated_dataset)


def test_interrupted_replay_resumes_and_drops_only_its_own_tables(spark, tmp_path):
    downloads = {
        "set/1.zip": zipped({"a.csv": "x\n1"}),
        "set/2.zip": zipped({"a.csv": "x\n2\n3"}),
    }
    src = write_files(tmp_path / "in", downloads)
    prefix = unique_name("lake")
    root = write_files(
        tmp_path / "lake", {"set/mine.parquet": to_parquet_bytes({"y": [9]})}
    )

    def replay():
        members = check_archives(list_archives(spark, src))
        return daily_loads.replay_daily_loads(members, root, prefix)

    def fail_after_second_archive(members, *args):
        tables = ingest.ingest_members(members, *args)
        if tables.first().archive_id == 2:
            raise ConnectionError("made-up stop")
        return tables

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(daily_loads, "ingest_members", fail_after_second_archive)
        replay()
    register_external_table(spark, f"{prefix}_set.mine", f"{root}/set/mine.parquet")
    write_files(tmp_path / "in", {"set/3.zip": zipped({})})
    expected = [(1, "created", None, 1), (2, "replaced", 1, 2), (3, "retired", 2, None)]
    assert_same_rows(
        replay().select("archive_id", "action", "rows_before", "rows_after"), expected
    )
    assert os.listdir(f"{root}/set") == ["mine.parquet"]
    assert collect_catalog_rows(spark, f"{prefix}_set") == {"mine": [(9,)]}


def test_replay_batches_catalog_calls_across_datasets(spark, tmp_path, monkeypatch):
    downloads = {f"set{n}/1.zip": zipped({"a.csv": f"x\n{n}"}) for n in range(100)}
    members = check_archives(
        list_archives(spark, write_files(tmp_path / "in", downloads))
    )
    prefix = unique_name("lake")
    sql_spy = spy_on(monkeypatch, spark, "sql")
    load_log_df = daily_loads.replay_daily_loads(members, f"{tmp_path}/lake", prefix)
    assert sql_spy.call_count < 15
    assert_same_rows(
        load_log_df.select("action", "registered"), [("created", True)] * 100
    )
    assert len(spark.catalog.listDatabases(f"{prefix}_*")) == 100
    assert collect_catalog_rows(spark, f"{prefix}_set99") == {"a": [(99,)]}


def test_registered_tables_are_readable_with_special_file_names(spark, tmp_path):
    stems = ["_A", ".B", "C:D", "E:[1]"]
    ingest_prefix = unique_name("lake")
    in_place_prefix = unique_name("lake")
    write_files(
        tmp_path, {"set.zip": zipped({f"{stem}.csv": "x\n1\n2" for stem in stems})}
    )
    content = to_parquet_bytes({"x": [1, 2]}, row_group_size=1)
    root = write_files(
        tmp_path / "given", {f"set/{stem}.parquet": content for stem in stems}
    )
    reports = {
        ingest_prefix: ingest.ingest_dataset(
            spark, f"{tmp_path}/set.zip", f"{tmp_path}/new", ingest_prefix
        ),
        in_place_prefix: lake.register_lake(spark, root, in_place_prefix),
    }
    for prefix, tables in reports.items():
        counts = dict(to_rows(tables.select("table_name", "n_rows")))
        assert list(counts.values()) == [2] * len(stems)
        assert collect_catalog_rows(spark, f"{prefix}_set") == dict.fromkeys(
            counts, [(1,), (2,)]
        )


def test_cli_publishes_partitioned_history_from_session_configured_filesystem(
    spark, tmp_path, configure
):
    mount_table = unique_name("store").replace("_", "-")
    configure({f"fs.viewfs.mounttable.{mount_table}.link./market": tmp_path.as_uri()})
    write_files(tmp_path, {"small.zip": zipped(SMALL_DATASET)})
    base_uri = f"viewfs://{mount_table}/market"
    ingest.ingest_dataset(spark, f"{base_uri}/small.zip", f"{base_uri}/lake")
    publish_args = [
        "publish-history",
        f"--source_dir={base_uri}/lake/small",
        "--output=history",
    ]
    publish_args += [
        "--connector=orc",
        f"--option=path={base_uri}/warehouse",
        "--footers_only",
    ]
    publish_args += ["--partition_by", "Year", "--keep_date", "--wide_types"]
    main(publish_args)
    with pytest.raises(AnalysisException):
        main(publish_args)
    partition_df = spark.read.orc(f"{tmp_path}/warehouse/history/Year=2020").filter(
        "Symbol = 'AAA'"
    )
    expected = [
        (2, dt.date(2020, 1, 2), 2000),
        (3, dt.date(2020, 12, 31), 3_000_000_000),
    ]
    assert_same_rows(partition_df.select("Row_number", "Date", "Volume"), expected)


def test_repair_preserves_source_and_requires_explicit_overwrite(spark, tmp_path):
    files = {
        "set/text.parquet": to_parquet_bytes(
            make_price_columns(Date=["02/01/2020", "2020-01-02", None])
        ),
        "set/none.parquet": to_parquet_bytes({"Date": []}),
        "set/sound.parquet": to_parquet_bytes(make_price_columns()),
    }
    src = write_files(tmp_path / "in", files)
    dest = f"{tmp_path}/out"
    before = get_file_stats(tmp_path / "in")
    with pytest.raises(ValueError, match="lies inside"):
        lake.repair_schema(spark, src, f"{src}/set")
    lake.repair_schema(spark, src, dest)
    with pytest.raises(FileExistsError):
        lake.repair_schema(spark, src, dest)
    rerun_args = ["--overwrite", "--date_formats=dd/MM/yyyy"]
    main(["repair", f"--source_dir={src}", f"--dest={dest}", *rerun_args])

    assert get_file_stats(tmp_path / "in") == before
    assert sorted(os.listdir(f"{dest}/set")) == [
        "none_converted.parquet",
        "text_converted.parquet",
    ]
    empty_df = spark.read.parquet(f"{dest}/set/none_converted.parquet")
    assert empty_df.schema == to_struct_type(REPAIRED_SCHEMA) and empty_df.isEmpty()
    dates = pq.read_table(f"{dest}/set/text_converted.parquet")["Date"].to_pylist()
    assert dates == [dt.date(2020, 1, 2), None, None]


def test_repair_splits_large_file_and_preserves_row_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lake, "ROWS_PER_REPAIRED_PART", 40)
    src = write_files(
        tmp_path / "in", {"a.parquet": to_parquet_bytes({"Volume": range(100)})}
    )
    assert lake.repair_schema(spark, src, f"{tmp_path}/out").count() == 3
    repaired = pq.read_table(tmp_path / "out/a_converted.parquet")
    assert repaired["Volume"].to_pylist() == list(range(100))


def test_repair_reads_casts_and_writes_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        file_tables.FileTableWriter, "finish", lambda _, df: df.explain()
    )
    src = write_files(tmp_path / "in", {"a.parquet": to_parquet_bytes({"Volume": [1]})})
    lake.repair_schema(spark, src, f"{tmp_path}/out")
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and " Exchange" not in plan


def test_registered_files_are_queryable_and_survive_namespace_drop(spark, tmp_path):
    content = to_parquet_bytes(
        make_price_columns(Trades=[None] * 3, Last=[[1], [], None])
    )
    root = write_files(tmp_path, {"set/late/A&B.parquet": content})
    prefix = unique_name("lake")
    main(["register", f"--source_dir={root}", f"--namespace={prefix}"])
    expected = pq.read_table(f"{root}/set/late/A&B.parquet")
    assert_same_rows(spark.table(f"{prefix}_set.late_a_b"), to_rows(expected))
    spark.sql(f"DROP NAMESPACE {prefix}_set CASCADE")
    assert (tmp_path / "set/late/A&B.parquet").read_bytes() == content


@pytest.mark.parametrize("scripts", [True, False])
def test_register_lake_defines_shared_schema_once(
    spark, tmp_path, monkeypatch, configure, scripts
):
    configure({"spark.sql.scripting.enabled": scripts})
    stems = ["a", "b'; END", "c[1]", "d${spark.app.name}", "e\\n", "f %20?", "g\u00e9"]
    files = {f"set/{stem}.parquet": to_parquet_bytes({"x": [stem]}) for stem in stems}
    root = write_files(tmp_path, files)
    prefix = unique_name("lake")
    sql_spy = spy_on(monkeypatch, spark, "sql")
    for _ in range(2):
        lake.register_lake(spark, root, prefix)
    statements = " ".join(call.args[0] for call in sql_spy.call_args_list)
    assert (statements.count("CREATE TABLE"), statements.count(" USING ")) == (
        len(stems),
        1,
    )
    assert sorted(collect_catalog_rows(spark, f"{prefix}_set").values()) == [
        [(stem,)] for stem in stems
    ]
    spark.sql(f"DROP TABLE {prefix}_set.g_")
    assert len(os.listdir(tmp_path / "set")) == len(stems)

    write_files(tmp_path, {"set/c[1].parquet": b"spoiled for this test"})
    lake.register_lake(spark, root, prefix)
    assert not spark.catalog.tableExists(f"{prefix}_set.c_1_")


def make_tables_sharing_file(spark, root: str, n_tables: int):
    """Build metadata for tables `t0`, `t1`, ... backed by `<root>/a.parquet`, 100 per dataset."""
    column = struct(lit("x").alias("name"), lit('"long"').alias("type"))
    return spark.range(n_tables).select(
        format_string("set%02d", floor(col("id") / 100)).alias("dataset"),
        format_string("t%d", "id").alias("table_name"),
        lit(f"{root}/a.parquet").alias("location"),
        array(column).alias("columns"),
    )


def test_slow_catalog_call_does_not_block_or_skip_tables(spark, tmp_path, monkeypatch):
    write_files(tmp_path, {"a.parquet": to_parquet_bytes({"x": [7]})})
    root = f"file:{tmp_path}"
    prefix = unique_name("lake")
    tables = make_tables_sharing_file(spark, root, 1200)
    run_sql = spark.sql
    last_table_done = threading.Event()
    wait_results = []
    drop_statements = []

    def delay_early_table(statement):
        if "_set00`.`t1`" in statement:
            wait_results.append(last_table_done.wait(60))
        if "DROP TABLE" in statement:
            drop_statements.append(statement)
        result = run_sql(statement)
        if "_set11`.`t1199`" in statement:
            last_table_done.set()
        return result

    monkeypatch.setattr(spark, "sql", delay_early_table)
    catalog.register_external_tables(tables, prefix, root)
    assert wait_results == [True]
    last_table_done.clear()
    catalog.register_external_tables(tables.filter("table_name != 't2'"), prefix, root)
    assert wait_results == [True, True]
    assert drop_statements == [f"DROP TABLE `{prefix}_set00`.`t2`"]
    table_listings = (
        run_sql(f"SHOW TABLES IN {prefix}_set{n:02d}").collect() for n in range(12)
    )
    assert [
        sum(not table.isTemporary for table in rows) for rows in table_listings
    ] == [99] + [100] * 11
    assert_same_rows(spark.table(f"{prefix}_set11.t1199"), [(7,)])


@pytest.mark.parametrize("refused", ["t1", "t1099"])
def test_registration_propagates_catalog_errors(spark, tmp_path, monkeypatch, refused):
    root, run_sql = f"file:{tmp_path}", spark.sql

    def fail_on_table(statement):
        if f".`{refused}`" in statement:
            raise ConnectionError("made-up refusal")
        return run_sql(statement)

    monkeypatch.setattr(spark, "sql", fail_on_table)
    write_files(tmp_path, {"a.parquet": to_parquet_bytes({"x": [7]})})
    tables = make_tables_sharing_file(spark, root, 1100)
    with pytest.raises(ConnectionError):
        catalog.register_external_tables(tables, unique_name("lake"), root)


def test_schema_json_and_call_site_are_not_recomputed_per_table(
    spark, tmp_path, monkeypatch
):
    write_files(tmp_path, {"a.parquet": to_parquet_bytes({"x": [7]})})
    root = f"file:{tmp_path}"
    run_sql = spark.sql
    json_spy = Mock(wraps=StructType.json)
    get_call_site = partial(spark.sparkContext.getLocalProperty, "callSite.long")
    call_sites = set()

    def record_call_site(statement):
        call_sites.add(get_call_site())
        return run_sql(statement)

    monkeypatch.setattr(spark, "sql", record_call_site)
    monkeypatch.setattr(StructType, "json", lambda schema: json_spy(schema))
    tables = make_tables_sharing_file(spark, root, 100)
    catalog.register_external_tables(tables, unique_name("lake"), root)
    assert json_spy.call_count < 10
    assert call_sites == {"register_external_tables"}
    assert get_call_site() not in call_sites


def test_compaction_derives_file_count_from_row_count(spark, tmp_path, caplog):
    files = {
        f"set/{n}.parquet": to_parquet_bytes(make_price_columns()) for n in range(40)
    }
    src = write_files(tmp_path / "in", {**files, "set/cut.parquet": b"PAR1"})
    compacted = lake.compact_lake(spark, src, f"{tmp_path}/out", rows_per_file=50)
    assert (compacted.count(), len(compacted.inputFiles())) == (120, 3)
    assert "cut.parquet: not a readable Parquet file" in caplog.text
    with pytest.raises(FileExistsError):
        main(["compact", f"--source_dir={src}", f"--dest={tmp_path}/out"])


def test_compaction_to_single_file_reads_in_parallel(spark, tmp_path, monkeypatch):
    union_files = lake.union_files

    def union_with_task_id(*args):
        return union_files(*args).withColumn("reader", udf(get_task_id, "bigint")())

    def get_task_id():
        return TaskContext.get().taskAttemptId()

    monkeypatch.setattr(lake, "union_files", union_with_task_id)
    files = {
        f"set/{n}.parquet": to_parquet_bytes(make_price_columns()) for n in range(80)
    }
    compacted = lake.compact_lake(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/out"
    )
    assert (compacted.count(), len(compacted.inputFiles())) == (240, 1)
    assert compacted.select("reader").distinct().count() > 2


def test_compaction_is_not_committed_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    src = write_files(
        tmp_path / "in", {"set/a.parquet": to_parquet_bytes(make_price_columns())}
    )
    monkeypatch.setattr(lake, "union_files", lambda *_, **__: spark.range(2))
    with pytest.raises(RuntimeError, match="2 rows instead of 3"):
        lake.compact_lake(spark, src, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_upsert_ignores_stale_and_duplicate_messages(spark, tmp_path, odd_dir):
    feed = read_feed(spark, odd_dir)
    price_table = updates.PriceTable(spark, str(tmp_path))
    price_table.start(read_prices(spark, odd_dir))
    for batch_df in (feed, feed.filter("message_id < 200")):
        price_table.merge(batch_df)
    assert_matches_sql(price_table.read(), queries.upsert_daily_prices, odd_dir)
    assert_same_rows(
        price_table.keyless.read(), to_rows(feed.filter(~has_price_key()).distinct())
    )


def test_incremental_history_with_overlapping_batches_matches_full_rebuild(
    spark, tmp_path, odd_dir
):
    feed = read_feed(spark, odd_dir)
    companies = read_companies(spark, odd_dir)
    history_table = updates.IncrementalHistory(spark, str(tmp_path))
    history_table.start(read_prices(spark, odd_dir), companies)
    for batch_df in (feed.filter("message_id > 30"), feed, feed):
        history_table.extend(batch_df, companies)
    assert_matches_sql(history_table.read(), queries.extend_history, odd_dir)


@pytest.mark.parametrize("shares", [(0, 1), (1, 0)])
def test_incremental_history_can_alternate_merge_and_rewrite(
    spark, tmp_path, odd_dir, monkeypatch, shares
):
    feed = read_feed(spark, odd_dir)
    companies = read_companies(spark, odd_dir)
    history_table = updates.IncrementalHistory(
        spark, str(tmp_path), unique_name("history")
    )
    history_table.start(read_prices(spark, odd_dir), companies)
    for batch_index in range(3):
        monkeypatch.setattr(updates, "REWRITE_SHARE", shares[batch_index % 2])
        history_table.extend(
            feed.filter(col("message_id") % 3 <= batch_index), companies
        )
    for df in (
        history_table.read(),
        spark.table(history_table.table.name).select(history_table.read().columns),
    ):
        assert_matches_sql(df, queries.extend_history, odd_dir)


def test_symbol_row_counts_handle_dirty_rows_and_recover_after_crash(
    spark, tmp_path, odd_dir, monkeypatch
):
    feed = read_feed(spark, odd_dir)
    companies = read_companies(spark, odd_dir)
    history_table = updates.IncrementalHistory(spark, str(tmp_path))
    history_table.start(read_prices(spark, odd_dir), companies)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            history_table.lengths,
            "merge",
            Mock(side_effect=ConnectionError("made-up crash")),
        )
        history_table.extend(feed.filter("message_id % 2 = 0"), companies)
    for batch_df in (feed.limit(0), feed):
        history_table.extend(batch_df, companies)
        assert_same_rows(
            history_table.lengths.read(),
            to_rows(history_table.read().groupBy("Symbol").count()),
        )
    assert_matches_sql(history_table.read(), queries.extend_history, odd_dir)


def test_single_symbol_batch_reads_only_affected_partitions(spark, tmp_path):
    def make_df(table_name, *bars):
        rows = ({"row_id": n, "message_id": n, **bar} for n, bar in enumerate(bars))
        return spark.createDataFrame(rows, TABLE_SCHEMAS[table_name])

    dates = [dt.date(year, 6, 1) for year in (2018, 2019, 2020)]
    prices = make_df(
        "daily_prices",
        *(make_price_row(s, date, 5.0) for s in "ABCDEF" for date in dates),
    )
    feed = make_df("price_feed", make_price_row("A", dt.date(2019, 1, 2), 7.0))
    metadata_rows = [
        {"meta_id": n, "symbol": symbol} for n, symbol in enumerate("ABCDEF")
    ]
    companies = spark.createDataFrame(metadata_rows, TABLE_SCHEMAS["stock_metadata"])
    history_table = updates.IncrementalHistory(spark, f"{tmp_path}/history")
    price_table = updates.PriceTable(spark, f"{tmp_path}/prices")
    history_table.start(prices, companies)
    price_table.start(prices)

    affected_partitions = price_table.table.parts_of(
        prices.filter("symbol = 'A' AND year(trade_date) >= 2019")
    )
    unaffected_files = [
        f
        for f in tmp_path.rglob("_part=*/*.parquet")
        if int(f.parent.name[6:]) not in affected_partitions
    ]
    assert len(unaffected_files) > 10
    for file in unaffected_files:
        file.write_bytes(b"spoiled for this test, so that reading it fails")
    history_table.extend(feed, companies)
    price_table.merge(feed)
    history_df = (
        history_table.table.read(affected_partitions)
        .filter("Symbol = 'A'")
        .select("Row_number", "Year", "Close")
    )
    assert_same_rows(history_df, [(2, 2019, 7.0), (3, 2019, 5.0), (4, 2020, 5.0)])
    assert (
        price_table.table.read(affected_partitions).filter("symbol = 'A'").count() == 3
    )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, tmp_path, odd_dir):
    prices = read_prices(spark, odd_dir)
    output_dirs = [f"{tmp_path}/clean", f"{tmp_path}/quarantine"]
    validate_prices(prices, *output_dirs)
    assert_same_rows(
        spark.read.schema(prices.schema).parquet(*output_dirs), to_rows(prices)
    )


def test_dashboard_refresh_overwrites_previous_summary(spark, odd_dir):
    prices = read_prices(spark, odd_dir)
    companies = read_companies(spark, odd_dir)
    output = unique_name("dashboard")
    refresh_dashboard(prices, companies, output)
    refresh_dashboard(prices.filter("symbol = 'FLAT'"), companies, output)
    assert {row.symbol for row in spark.table(output).collect()} == {None, "FLAT"}

"""Test save modes, external tables and atomic table commits."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from tests.support.compare import assert_same_rows
from tests.support.folders import write_files
from tests.support.odd_market import to_parquet_bytes
from tickerlake.sinks.catalog import register_external_table
from tickerlake.sinks.commits import AppendOnlyTables, KeyedTable
from tickerlake.sinks.files import export_files
from tickerlake.sinks.problems import problems, report_problems
from tickerlake.sinks.writers import write_parquet, write_table
from tickerlake.workspace import unique_name

ROW_SCHEMA = "key string, value int"


@pytest.mark.parametrize("kind", ["folder", "table"])
def test_write_to_existing_destination_requires_save_mode(spark, tmp_path, kind):
    name = unique_name("modes")
    path = str(tmp_path / "out")

    def write(n_rows, *mode):
        if kind == "folder":
            return write_parquet(spark.range(n_rows), path, *mode).count()
        write_table(spark.range(n_rows), name, *mode, path=path)
        return spark.table(name).count()

    assert write(2) == 2
    with pytest.raises(AnalysisException):
        write(3)
    assert [write(3, mode) for mode in ("ignore", "append", "overwrite")] == [2, 5, 3]


def test_external_table_can_be_replaced_or_dropped_without_deleting_files(
    spark, tmp_path
):
    files = {
        "a [1].parquet": to_parquet_bytes({"x": [1]}),
        "b.parquet": to_parquet_bytes({"y": [2]}),
    }
    root = write_files(tmp_path, files)
    name = unique_name("external")
    register_external_table(spark, name, f"{root}/a [1].parquet")
    with pytest.raises(AnalysisException):
        register_external_table(spark, name, f"{root}/b.parquet")
    register_external_table(spark, name, f"{root}/b.parquet", if_exists="ignore")
    assert_same_rows(spark.table(name), [(1,)])
    register_external_table(spark, name, f"{root}/b.parquet", if_exists="replace")
    assert_same_rows(spark.table(name), [(2,)])
    spark.sql(f"DROP TABLE {name}")
    assert {path.name for path in tmp_path.iterdir()} == set(files)


def test_managed_table_is_never_replaced(spark, tmp_path):
    name = unique_name("managed")
    write_table(spark.range(2), name)
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(spark, name, str(tmp_path), if_exists="replace")


@pytest.mark.parametrize("max_merges", [1, 2, 100])
def test_merge_inserts_updates_and_deletes_rows(spark, tmp_path, max_merges):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), ROW_SCHEMA)

    partition_expr = "coalesce(ascii(key), 0)"
    name = unique_name("keyed")
    table = KeyedTable(
        spark, f"{tmp_path}/[t]", ["key"], [], partition_expr, name, max_merges
    )
    table.start(make_df(("a", 1), ("b", 1), (None, 1), ("kept", 1)))
    initial_snapshot = table.read()
    table.merge(make_df(("a", 2), (None, 2), ("c", 2)), 1, removed=make_df(("b", 0)))
    table.merge(make_df(("a", None)), 2, removed=make_df(("c", 0)))
    table.merge(make_df(("a", 99)), 2)
    table.merge(make_df(("b", 4)))
    for current in (table.read(), spark.table(name)):
        assert_same_rows(current, [("a", None), ("b", 4), (None, 2), ("kept", 1)])
    assert set(table.read([ord("k")]).inputFiles()) < set(initial_snapshot.inputFiles())
    assert_same_rows(initial_snapshot, [("a", 1), ("b", 1), (None, 1), ("kept", 1)])


def test_read_with_key_filter_returns_current_rows(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), ROW_SCHEMA)

    def read_filtered():
        return table.read(pick=lambda df: df.filter("key IS DISTINCT FROM 'other'"))

    table = KeyedTable(spark, str(tmp_path), ["key"], part="coalesce(ascii(key), 0)")
    table.start(make_df(("gone", 1), (None, 1), ("kept", 1), ("other", 1)))
    assert_same_rows(read_filtered(), [("gone", 1), (None, 1), ("kept", 1)])
    table.merge(make_df((None, 2), ("", 2), ("other", 2)), removed=make_df(("gone", 0)))
    table.merge(make_df(("", None)))
    assert_same_rows(read_filtered(), [(None, 2), ("", None), ("kept", 1)])


def test_replace_preserves_other_partitions_and_their_merges(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], part="id div 10")
    table.start(spark.range(0, 20, 10))
    table.merge(spark.range(1, 20, 10))
    with pytest.raises(ValueError, match="not replaced"):
        table.replace([1], spark.range(2, 30, 10))
    table.replace([1], spark.range(12, 30, 10))
    assert_same_rows(table.read(), [(0,), (1,), (12,), (22,)])
    assert_same_rows(table.last_change(), [(12,), (22,)])


def test_republishing_refreshes_catalog_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    name = unique_name("keyed")
    table.start(spark.range(2))
    table.publish(name)
    table.merge(spark.range(1, 4))
    assert spark.table(name).count() == 2
    table.publish(name)
    table.merge(spark.range(5))
    assert (spark.table(name).count(), table.read().count()) == (4, 5)


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.start(spark.range(8).withColumn("value", lit(0)))
    failing_expr = when(col("id") == 7, raise_error("stopped")).otherwise(1)
    with pytest.raises(Exception, match="stopped"):
        table.merge(spark.range(8).withColumn("value", failing_expr), 1)
    assert_same_rows(table.read(), [(n, 0) for n in range(8)])
    table.merge(spark.range(8).withColumn("value", lit(1)), 1)
    assert_same_rows(table.read(), [(n, 1) for n in range(8)])


def test_export_files_rejects_path_traversal(spark, tmp_path):
    df = spark.createDataFrame([("../escaped", "text")], ["name", "text"])
    with pytest.raises(PySparkException, match="leads outside"):
        export_files(df, str(tmp_path / "root"), col("name"), "text")
    assert not (tmp_path / "escaped").exists()


@pytest.mark.parametrize("n_problems", [1, 200])
def test_report_problems_stores_all_rows_idempotently(
    spark, tmp_path, caplog, n_problems
):
    for _ in range(2):
        report_problems(
            problems(spark.range(n_problems), "id", "made up"), str(tmp_path)
        )
    assert len(caplog.messages) < 120
    assert spark.read.json(f"{tmp_path}/*").count() == n_problems


def test_append_compacts_files_and_skips_duplicate_batch_ids(spark, tmp_path):
    name = unique_name("appended")
    tables = AppendOnlyTables(spark, str(tmp_path), {"ids": name}, fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 4):
        tables.append(
            batch_id, ids=spark.range(batch_id, batch_id + 1, numPartitions=1)
        )
    assert_same_rows(spark.table(name), [(n,) for n in range(5)])
    assert len(tables.read("ids").inputFiles()) == 2


def test_connector_receives_table_name_options_and_all_rows(spark, tmp_path):
    class RecordingWriter(DataSourceWriter):
        def __init__(self, options, overwrite):
            self.file = Path(options["folder"], f"{options['table']}.json")
            self.overwrite = overwrite

        def write(self, rows):
            message = WriterCommitMessage()
            message.ids = [row.id for row in rows]
            return message

        def commit(self, messages):
            ids = sorted(n for message in messages for n in message.ids)
            self.file.write_text(json.dumps([self.overwrite, ids]))

    class MadeUpWarehouse(DataSource):
        def writer(self, schema, overwrite):
            return RecordingWriter(self.options, overwrite)

    spark.dataSource.register(MadeUpWarehouse)
    options = {"connector": "MadeUpWarehouse", "folder": str(tmp_path)}
    write_table(spark.range(3), "market.history", "overwrite", **options)
    assert json.loads((tmp_path / "market.history.json").read_text()) == [
        True,
        [0, 1, 2],
    ]

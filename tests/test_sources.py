"""Test the readers, especially on files split across tasks. All file contents are synthetic."""

import csv
import datetime as dt
import io
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tests.support import plain_files
from tests.support.compare import assert_same_rows, to_rows
from tests.support.folders import write_files
from tests.support.odd_market import (
    to_parquet_bytes,
    make_price_columns,
    make_stock_csvs,
    zipped,
)
from tickerlake.operators.file_tasks import try_read
from tickerlake.quality.files import find_csv_rejects
from tickerlake.schemas import PRICE_FIELDS
from tickerlake.sources import parquet_union
from tickerlake.sources.archives import check_archives, list_archives, member_blocks
from tickerlake.sources.csv_blocks import file_blocks
from tickerlake.sources.csv_records import read_raw_fields, read_raw_records
from tickerlake.sources.listing import list_files
from tickerlake.sources.parquet_files import inspect_parquet
from tickerlake.sources.parquet_union import union_files
from tickerlake.sources.readers import (
    read_csv,
    read_parquet,
    read_parquet_as,
    read_zipped_csv,
)


def make_edge_case_csv(seed: int) -> str:
    rng, buffer = random.Random(seed), io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    buffer.write(rng.choice(["", "\ufeff", "\n\r\n"]))
    tokens = ["a", "é", '"', ",", "\n", "\r\n", " ", "\\", "long run of plain text"]
    for _ in range(30):
        fields = range(rng.randint(1, 4))
        writer.writerow(
            "".join(rng.choices(tokens, k=rng.randrange(4))) for _ in fields
        )
        buffer.write(rng.choice(["", "", "\n"]))
    return buffer.getvalue()


def group_records_by_file(blocks, file_column):
    """Map each file to its header and ordered records, including malformed ones."""
    valid_rows = read_raw_records(blocks).collect()
    records = [(row.position, row[file_column], row.field_values) for row in valid_rows]
    for row in (
        read_raw_fields(blocks, PRICE_FIELDS).dropna(subset=["extra_fields"]).collect()
    ):
        records.append(
            (
                row.position,
                row[file_column],
                plain_files.parse_csv(row.malformed_record)[0],
            )
        )
    records_by_file = {row[file_column]: (row.column_names, []) for row in valid_rows}
    for _, file, fields in sorted(records):
        records_by_file[file][1].append(fields)
    return records_by_file


@pytest.mark.parametrize("block_bytes", [1, 37, 1 << 20])
def test_csv_records_are_independent_of_block_boundaries(spark, tmp_path, block_bytes):
    contents = {f"{seed}.csv": make_edge_case_csv(seed) for seed in range(6)}
    expected = {name: plain_files.parse_csv(text) for name, text in contents.items()}

    files = list_files(spark, write_files(tmp_path / "plain", contents))
    assert (
        group_records_by_file(
            file_blocks(files, ["file_path"], block_bytes), "file_path"
        )
        == expected
    )

    archives = list_archives(
        spark, write_files(tmp_path / "zipped", {"a.zip": zipped(contents)})
    )
    blocks = member_blocks(check_archives(archives), ["member"], block_bytes)
    assert group_records_by_file(blocks, "member") == expected


def test_quoted_field_spanning_blocks_is_not_truncated(spark, tmp_path):
    field = 'a "b",\n' * 100_000
    text = 'x,y\n"' + field.replace('"', '""') + '",1\n'
    files = list_files(spark, write_files(tmp_path, {"a.csv": text}))
    assert read_raw_records(file_blocks(files, [], 50_000)).first().field_values == [
        field,
        "1",
    ]


def test_rejects_preserve_record_numbers_across_blocks(spark, tmp_path):
    files = list_files(spark, write_files(tmp_path, make_stock_csvs()))
    expected = to_rows(find_csv_rejects(files, "file_path"))
    assert_same_rows(find_csv_rejects(files, "file_path", block_bytes=100), expected)


@pytest.mark.parametrize("spread_levels", [0, 3])
def test_list_files_includes_hidden_and_empty_files_at_any_depth(
    spark, tmp_path, spread_levels
):
    files = {"top": "1", "_a/.b": "", "a/b/c/d e%20.csv": "333"}
    listing = list_files(spark, write_files(tmp_path, files) + "/", spread_levels)
    sizes = [(name, len(text)) for name, text in files.items()]
    assert_same_rows(listing.select("file_path", "size_bytes"), sizes)


def test_list_files_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "absent"))


def test_corrupt_member_marks_archive_damaged_across_splits(spark, tmp_path):
    valid_zip = zipped(
        {f"{n}.csv": f"content {n:03d}" for n in range(20)}, compression=0
    )
    root = write_files(
        tmp_path, {"a.zip": valid_zip, "b.zip": valid_zip.replace(b"t 013", b"t 999")}
    )
    members = check_archives(list_archives(spark, root), split_bytes=300)
    counts = members.groupBy("dataset", "status").agg(
        count("*"), count_distinct("member")
    )
    assert_same_rows(counts, [("a", "current", 20, 20), ("b", "damaged", 1, 0)])


@pytest.mark.parametrize("name", ["a.parquet", "_a.parquet"])
def test_split_parquet_read_preserves_rows_and_positions(
    spark, tmp_path, configure, name
):
    valid_bytes = to_parquet_bytes({"volume": list(range(1000))}, row_group_size=30)
    corrupt_bytes = valid_bytes[:4000] + bytes(600) + valid_bytes[4600:]
    files = list_files(
        spark, write_files(tmp_path, {name: valid_bytes, "b.parquet": corrupt_bytes})
    )
    inspected = inspect_parquet(files, split_bytes=1000)
    counts = inspected.select("file_path", "n_rows")
    assert_same_rows(counts, [(name, 1000), ("b.parquet", None)])
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    df = union_files(inspected.filter("error IS NULL"), split_bytes=1000)
    assert_same_rows(df.select("position", "volume"), [(n, n) for n in range(1000)])


def test_regular_files_use_one_pruned_native_scan_per_schema(spark, tmp_path, capsys):
    names = ["a.parquet", "sub/k=v/é 100%+&#?[1]{x}\u00a0😀.parquet", "_in/b.parquet"]
    files = dict.fromkeys(
        names, to_parquet_bytes(make_price_columns(Trades=[None] * 3))
    )
    files["few.parquet"] = to_parquet_bytes(
        {"prev_close": [1.5], "SYMBOL": ["AAA"], "x": [[1]]}
    )
    files["text.parquet"] = to_parquet_bytes(
        make_price_columns(Date=["2020-01-02"] * 3)
    )
    inspected = inspect_parquet(list_files(spark, write_files(tmp_path, files)))
    df = (
        union_files(inspected, ["file_path"])
        .filter("symbol = 'AAA'")
        .select("file_path")
    )
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema: struct<Symbol:string") == 2
    assert not re.search("Arrow|Python|hashpartitioning", plan)
    expected = [(name, 1 if name == "few.parquet" else 3) for name in files]
    assert_same_rows(df.groupBy("file_path").count(), expected)


@pytest.mark.parametrize("rare_share, files_per_batch", [(0, 1000), (0, 2), (2, 2)])
def test_native_and_arrow_reads_match(
    spark, tmp_path, monkeypatch, rare_share, files_per_batch
):
    monkeypatch.setattr(parquet_union, "RARE_LAYOUT_SHARE", rare_share)
    monkeypatch.setattr(parquet_union, "FILES_PER_BATCH", files_per_batch)
    tables = [
        make_price_columns(
            Date=[20200102, 20210230, None], Symbol=[7, 8, None], Open=[1, 2**53, 3]
        ),
        make_price_columns(
            Volume=[12.0, 1.5, 3e9], Close=["1e2", "1,204.50", "null"], Date=[None] * 3
        ),
        make_price_columns(
            Volume=pa.array([0.1, 2**24, 3], "float32"), Low=pa.array([1, 2, 3], "int8")
        ),
    ]
    files = {
        f"{n}.parquet": to_parquet_bytes(columns) for n, columns in enumerate(tables)
    }
    df = union_files(inspect_parquet(list_files(spark, write_files(tmp_path, files))))
    expected = [
        row
        for t in tables
        for row in plain_files.cast_records(list(t), to_rows(pa.table(t)))
    ]
    assert_same_rows(df.drop("position"), expected)


def test_try_read_distinguishes_outage_from_corruption(tmp_path):
    def read():
        if failures:
            raise failures.pop()
        return "content"

    path = write_files(tmp_path, {"a": "bytes"}) + "/a"
    failures = [OSError("timeout")]
    assert try_read(path, read) == ("content", None)
    failures = [OSError("bad page")] * 2
    assert try_read(path, read) == (None, "OSError: bad page")
    failures = [OSError("unreachable")] * 2
    with pytest.raises(FileNotFoundError):
        try_read(f"{path}-unreachable", read)


def test_read_csv_infers_integers_as_bigint(spark, tmp_path):
    root = write_files(
        tmp_path, {"a.csv": 'n.o,x,note\n1,NA,"a ""b""\nc"\n2,2.5, \\\n'}
    )
    df = read_csv(spark, root)
    assert df.dtypes == [("n.o", "bigint"), ("x", "double"), ("note", "string")]
    assert_same_rows(df, [(1, None, 'a "b"\nc'), (2, 2.5, " \\")])


def test_read_csv_splits_file_across_tasks_and_rejects_ragged_records(spark, tmp_path):
    text = "a,A,\n" + '1,"x\ny",z\n' * 300 + "3,4,5,6\n"
    path = write_files(tmp_path, {"a.csv": text}) + "/a.csv"
    with pytest.raises(ValueError, match="4 fields instead of 3"):
        read_csv(spark, path)
    df = read_csv(spark, path, problems_dir=f"{tmp_path}/problems", block_bytes=500)
    assert df.columns == ["a", "A_2", "_3"]
    assert_same_rows(df, [(1, "x\ny", "z")] * 300)
    assert df.select(spark_partition_id()).distinct().count() > 3


def test_read_zipped_csv_merges_member_schemas(spark, tmp_path):
    archive = zipped(
        {"A.csv": "Date,Close\nd1,1\n", "B.csv": "Date,Close,Volume\nd2,2,30\n"}
    )
    df = read_zipped_csv(
        list_archives(spark, write_files(tmp_path, {"a.zip": archive}))
    )
    assert df.columns == ["archive_id", "member", "Date", "Close", "Volume"]
    assert_same_rows(df, [(1, "A.csv", "d1", "1", None), (1, "B.csv", "d2", "2", "30")])


def test_read_parquet_as_applies_declared_schema(spark, tmp_path):
    content = to_parquet_bytes(make_price_columns(Date=[20200102, 20210230, None]))
    root = write_files(tmp_path, {"AAA.parquet": content})
    assert read_parquet(spark, root, file_column="file").first().file == "AAA.parquet"
    df = read_parquet_as(
        spark, root, "Date date, Shares int, Absent float", {"volume": "Shares"}
    )
    assert_same_rows(df, [(dt.date(2020, 1, 2), 1, None)] + [(None, None, None)] * 2)


def test_read_zipped_csv_resolves_columns_by_member_header(spark, tmp_path):
    archive = zipped(
        {"a.csv": "x,y.z\n1,2\n", "b.csv": "Y.Z,x\n3,4\n", "c.txt": "x\n9\n"}
    )
    root = write_files(tmp_path, {"good.zip": archive, "cut.zip": archive[:50]})
    valid_archives = list_archives(spark, f"{root}/good.zip")
    assert_same_rows(
        read_zipped_csv(valid_archives),
        [(1, "a.csv", "1", "2"), (1, "b.csv", "4", "3")],
    )
    assert_same_rows(
        read_zipped_csv(valid_archives, "?.txt", "x int"), [(1, "c.txt", 9)]
    )
    with pytest.raises(ValueError, match="cut.zip is damaged"):
        read_zipped_csv(list_archives(spark, root))

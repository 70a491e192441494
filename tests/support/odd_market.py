"""A small market dataset of edge-case rows and files. All data and corruption are synthetic."""

import datetime as dt
import io
import random
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickerlake.schemas import NUMBER_COLUMNS, PRICE_COLUMNS, TABLE_SCHEMAS

PRICE_CSV_HEADER = (
    "Date,Symbol,Series,Prev Close,Open,High,Low,Last,Close,VWAP,Volume,Turnover,Trades,"
    "Deliverable Volume,%Deliverble"
)
FIRST_DAY = dt.date(2019, 10, 1)
LAST_DAY = dt.date(2021, 4, 30)
BASE_TIMESTAMP = dt.datetime(2021, 5, 3, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def write_table(folder: Path, name: str, rows: list) -> None:
    """Write rows (dicts or tuples) to a Parquet file in `folder` using the table's schema."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(","))
    schema = pa.schema(
        (column, _ARROW_TYPES[type_name]) for column, type_name in columns
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def write_empty_market(folder: Path) -> str:
    for name in TABLE_SCHEMAS:
        write_table(folder, name, [])
    return str(folder)


def write_edge_case_market(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    prices = _make_prices(rng)
    tables = {
        "daily_prices": prices,
        "price_feed": _make_feed(rng, prices),
        "stock_metadata": _make_companies(),
        "symbol_changes": _make_symbol_changes(),
        "corporate_actions": _make_corporate_actions(),
        "market_holidays": _make_holidays(),
        "market_events": _make_events(),
        "fx_rates": _make_fx_rates(rng),
        "landing_files": _make_landing_files(),
        "dataset_archives": _make_archives(),
        "lake_objects": _make_lake_objects(),
    }
    for name, rows in tables.items():
        write_table(folder, name, rng.sample(rows, len(rows)))
    return str(folder)


def zipped(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def to_parquet_bytes(columns: dict[str, list | pa.Array], **options) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, **options)
    return buffer.getvalue()


def day(iso_date: str) -> dt.date:
    return dt.date.fromisoformat(iso_date)


def make_price_row(
    symbol: str | None, date: dt.date | None, close: float, **changes
) -> dict:
    """Build a valid price row from a close price, then apply the overrides in `changes`."""
    prices = (close, close, close * 1.01, close * 0.99, close, close, close)
    values = (date, symbol, "EQ", *prices, 1000, close * 1000, 10.0, 400.0, 0.4)
    return {**dict(zip(PRICE_COLUMNS, values)), **changes}


def _numbered(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def _maybe_corrupt_row(rng: random.Random, row: dict) -> dict:
    """With low probability, make one field null, zero, negative or ten times too large."""
    if rng.random() < 0.08:
        return {**row, rng.choice(PRICE_COLUMNS): None}
    if rng.random() < 0.05:
        column = rng.choice(NUMBER_COLUMNS)
        return {**row, column: row[column] * rng.choice([0, -1, 10])}
    return row


def _make_prices(rng: random.Random) -> list[dict]:
    calendar = (
        FIRST_DAY + dt.timedelta(n) for n in range((LAST_DAY - FIRST_DAY).days + 1)
    )
    trading_days = [
        date for date in calendar if date.weekday() < 5 or rng.random() < 0.03
    ]
    crisis_flags = (
        day("2020-03-01") <= date <= day("2020-04-30") for date in trading_days
    )
    market_returns = [
        rng.gauss(0, 0.04 if in_crisis else 0.015) for in_crisis in crisis_flags
    ]
    rows = []
    # Entries are (symbol, market beta, series). HOT is the skewed key, with over a third of all rows.
    symbol_specs = [
        ("HOT", 1.0, ["EQ", "BE", "N1", "N2", "N3", "N4", "N5", "N6", "N7", ""])
    ]
    symbol_specs += [(symbol, 3.0, ["EQ"]) for symbol in ("AAA", "B-B", "M&M", "OLD")]
    symbol_specs += [
        (symbol, 0.3, ["EQ"]) for symbol in ("aaa", " AAA ", "", "ÄÖ", "LONE")
    ]
    for symbol, beta, all_series in symbol_specs:
        close, start = 100.0, rng.choice([0, 0, 30, 150])
        for date, market_return in list(zip(trading_days, market_returns))[start:]:
            prev_close = close
            close = round(close * (1 + beta * market_return + rng.gauss(0, 0.01)), 1)
            for series in all_series if rng.random() > 0.04 else []:
                volume = rng.choice([3_000_000_000] + [rng.randrange(1, 9000)] * 40)
                row = make_price_row(
                    symbol,
                    date,
                    close,
                    series=series,
                    prev_close=prev_close,
                    volume=volume,
                )
                row["turnover"] = close * volume + rng.random()
                rows.append(_maybe_corrupt_row(rng, row))
    for i, date in enumerate(trading_days):
        rows.append(make_price_row("FLAT", date, 50.1))
        rows.append(make_price_row("CALMED", date, 1e5 + i % 7 if i < 30 else 0.3))
        # CRASH has a constant negative daily return; GAPPY has a one-year gap.
        rows += [make_price_row("CRASH", date, 2.0 ** (40 - i))] if i < 70 else []
        rows += (
            [make_price_row("GAPPY", date, 20.0 + rng.random())]
            if date.year != 2020
            else []
        )
    rows += [
        make_price_row("ONCE", day("2020-02-29"), 5.0),
        make_price_row(None, LAST_DAY, 5.0),
    ]
    rows += [make_price_row("UNDATED", None, 5.0)]
    rows += [
        make_price_row("WEEKEND", day(text), 5.0)
        for text in ("2020-01-04", "2020-01-12", "2020-01-25")
    ]
    rows += [
        _maybe_corrupt_row(rng, make_price_row(r["symbol"], r["trade_date"], 99.5))
        for r in rows[:4000:97]
    ]
    rows_with_ids = [{"row_id": row_id, **row} for row_id, row in enumerate(rows, -5)]
    return rows_with_ids + rng.sample(rows_with_ids, 100) + [rows_with_ids[40]] * 300


def _make_feed(rng: random.Random, prices: list[dict]) -> list[dict]:
    rows = [
        {name: row[name] for name in PRICE_COLUMNS} for row in rng.sample(prices, 20)
    ]
    rows += [
        make_price_row(row["symbol"], row["trade_date"], 7.0)
        for row in rng.sample(prices, 20)
    ]
    for _ in range(400):
        symbol = rng.choice(["HOT", "HOT", "AAA", "B-B", "NEW", "", "ÄÖ"])
        date = LAST_DAY + dt.timedelta(rng.randrange(60))
        close = rng.choice([100.0, 101.0, 105.0, 110.0])
        rows.append(
            _maybe_corrupt_row(
                rng,
                make_price_row(symbol, date, close, series=rng.choice(["EQ", "BE"])),
            )
        )
    # Messages arrive out of order, some exactly at midnight.
    messages = [
        dict(
            row,
            message_id=i,
            received_at=BASE_TIMESTAMP + dt.timedelta(hours=6 * rng.randrange(200)),
        )
        for i, row in enumerate(rows)
    ]
    return messages + rng.choices(messages, k=40)


def _make_companies() -> list[tuple]:
    return _numbered(
        [
            ("Hot Ltd.", "POWER", "HOT", "XX", "ZZ01", None, 9e9),
            ("Hot Again Ltd.", "MINING", "HOT", "XX", "ZZ02", day("2020-03-02"), 5e9),
            ('Alpha, "The" Ltd.', "MINING", "AAA", "XX", "ZZ03", None, 1e9),
            ("Alpha Ltd.", "MINING", "AAA", "XX", "ZZ03", None, 2e9),
            ("Beta Ltd.", "POWER", "B-B", "XX", "ZZ04", None, 1e9),
            (None, None, "B-B", None, None, None, None),
            ("Em Ltd.", "MINING", "M&M", "XX", "ZZ05", None, 0.0),
            ("Umlaut Ltd.", "MINING", "ÄÖ", "XX", "ZZ06", None, 3e9),
            ("Flat Ltd.", "MINING", "FLAT", "XX", "ZZ07", None, 1e8),
            ("Crash Ltd.", "MINING", "CRASH", "XX", "ZZ08", None, 1e8),
            ("Calmed Ltd.", "POWER", "CALMED", "XX", "ZZ09", None, 1e8),
            ("Gappy Ltd.", "POWER", "GAPPY", "XX", "ZZ10", None, 1e8),
            ("Blank Ltd.", "POWER ", "", "XX", "ZZ11", None, 1e8),
            ("Nameless Ltd.", "POWER", None, "XX", "ZZ12", None, 1e8),
            ("Idle Ltd.", "POWER", "IDLE", "XX", "ZZ13", None, 1e8),
            ("Lower Ltd.", "POWER", " lone", "XX", "ZZ14", None, 1e8),
            ("Undated Ltd.", "POWER", "UNDATED", "XX", "ZZ15", None, 1e8),
        ]
    )


def _make_symbol_changes() -> list[tuple]:
    chain = ["OLD", *(f"STEP{n}" for n in range(20)), "AAA"]
    renames = [
        ("OLD", "B-B"),
        *zip(chain, chain[1:]),
        ("OLD", "OLD"),
        ("OLD", None),
        (None, "AAA"),
    ]
    renames += [
        ("FLAT", "X"),
        ("X", "Y"),
        ("Y", "FLAT"),
        ("LONE", "X"),
        ("", "M&M"),
        ("aaa", "M&M"),
    ]
    return _numbered([(old, new, None) for old, new in renames])


def _make_corporate_actions() -> list[tuple]:
    actions = _numbered(
        [
            ("FLAT", day("2020-06-01"), "split", 2.0, None),
            ("FLAT", day("2020-06-01"), "bonus", 1.5, None),
            ("FLAT", day("2020-06-06"), "dividend", None, 5.0),
            ("FLAT", day("2020-07-01"), "dividend", None, 50.1),
            ("FLAT", day("2020-07-02"), "split", 0.0, None),
            ("FLAT", day("2020-07-03"), "merger", 2.0, 1.0),
            ("FLAT", FIRST_DAY, "split", 2.0, None),
            ("FLAT", LAST_DAY, "split", 5.0, None),
            ("FLAT", day("2021-05-01"), "split", 2.0, None),
            ("GAPPY", day("2020-05-05"), "dividend", None, 1.0),
            ("HOT", None, "split", 2.0, None),
            (None, LAST_DAY, "split", 2.0, None),
        ]
    )
    return actions + actions[:2]


def _make_holidays() -> list[tuple]:
    dates = (
        "2020-01-01",
        "2020-01-01",
        "2020-01-06",
        "2020-01-11",
        "2020-12-25",
        "2021-04-30",
    )
    return [(day(text), None) for text in dates]


def _make_events() -> list[tuple]:
    return _numbered(
        [
            ("Fever", "epidemic", None, day("2020-03-01"), day("2020-04-30")),
            ("Second fever", "epidemic", None, day("2020-04-15"), day("2020-05-15")),
            ("Endless", "policy", None, day("2021-03-06"), None),
            ("Strike", None, "MINING", day("2020-09-01"), day("2020-09-01")),
            ("Backwards", None, None, day("2020-10-10"), day("2020-10-05")),
            ("Too early", None, None, day("2001-01-01"), day("2019-10-03")),
            ("Too late", None, "POWER", day("2030-01-01"), None),
        ]
    )


def _make_fx_rates(rng: random.Random) -> list[tuple]:
    weekly_dates = [FIRST_DAY + dt.timedelta(n) for n in range(-7, 400, 7)]
    weekly_rates = [("QAA", date, rng.uniform(60, 80)) for date in weekly_dates]
    late_start_rates = [
        ("QBB", day("2020-12-30"), 5.0),
        ("QBB", day("2020-12-30"), 6.0),
    ]
    late_start_rates += [
        ("QBB", day("2020-12-30"), 0.0),
        ("QBB", day("2021-04-30"), 9.0),
    ]
    return _numbered(
        weekly_rates
        + late_start_rates
        + [("QCC", FIRST_DAY, None), ("QDD", day("2030-01-01"), 2.0)]
    )


def _make_csv_line(
    date: str, symbol: str, close: str = "5", volume: str = "100"
) -> str:
    return f"{date},{symbol},EQ,1,2,3.5,0.5,4,{close},6,{volume},16777217,9,10,0.25"


def make_stock_csvs() -> dict[str, str]:
    """Build a stock dataset's files, covering every variant the CSV dialect allows."""
    values = ["", "NA", "null", "-", '"1,204.50"', " 5", "5.", ".5", "+5", "-0"]
    values += ["1e3", "1E-2", "5d"]
    values += [
        "NaN",
        "0x10",
        "007",
        "12.0",
        "1.5",
        "3000000000",
        "9223372036854775808",
        '"7\n"',
    ]
    dates = [
        "20200102",
        "2021-02-30",
        "2020-1-2",
        "NA",
        "",
        "0000-01-01",
        "+2020-01-02",
        "1-1",
    ]
    valid_lines = [
        _make_csv_line("2020-01-03", "AAA"),
        *(_make_csv_line("2020-01-02", "AAA", close) for close in "56"),
    ]
    return {
        "stock_metadata.csv": 'symbol,ISIN Code,Company Name,Industry\nAAA,Z1,"A, ""x""\nLtd.",\n'
        "AAA,Z2,Again,NA\n007,Z3,Bond,SPIES\n,Z4,Nameless,X\nshort\nB-B,,Bé\\,POWER\n"
        "FLAT,ZZ07,Flat Ltd.,MINING",
        "AAA.csv": "\n".join(
            [PRICE_CSV_HEADER, *valid_lines, valid_lines[0], PRICE_CSV_HEADER]
        )
        + "\n",
        "A-B.csv": "\ufeff"
        + "\r\n".join(
            [
                PRICE_CSV_HEADER.upper(),
                "",
                *valid_lines,
                "1,2",
                valid_lines[0] + ",",
                " ",
            ]
        ),
        "A_B.csv": "\n".join(
            [
                PRICE_CSV_HEADER,
                *(_make_csv_line("2020-02-03", "B-B", v, v) for v in values),
            ]
        ),
        "_dates [1]*.csv": "\n\n"
        + "\n".join(
            [PRICE_CSV_HEADER, *(_make_csv_line(date, "007") for date in dates)]
        ),
        "M&M 100%+é:x.csv": '"Close",Note,_Deliverable,symbol,Prev_Close,DATE,Series\n'
        '1.5,"a\r\n\r\nb",0.5,AAA,2,2019-12-31,"E""Q"\n2,\\,,"",,,NA\n'
        '3,"""",1, aaa ,1,20200101,""""""\n',
        "deep/stock_metadata.csv": "Symbol,Close\nAAA,77\n",
        "header only.csv": PRICE_CSV_HEADER,
        "empty.csv": "",
        "blank.csv": "\ufeff\r\n\n",
        "UPPER.CSV": "\n".join([PRICE_CSV_HEADER, *valid_lines]),
        "AAA.csv.bak": "\n".join([PRICE_CSV_HEADER, *valid_lines]),
        "notes.txt": "not a table",
    }


def make_schema_inference_csvs() -> dict[str, str]:
    """Build CSV files with no predefined schema and one column per type inference rule."""
    return {
        "types.csv": "whole,huge,mixed,flag,loud flag,day,packed day,bad day,none,text,a.b `c`\n"
        "+1,9223372036854775808,1,true,TRUE,2020-01-02,20200102,2021-02-30,,NA,x\n"
        "007,1,2.5e1,false,true,NA,20200103,2020-01-02,NA,,\n"
        'NA,null,,null,false,2020-02-29,,2020-01-02,null," two\nlines ",null\n'
        "short\n",
        "one column.csv": 'only\n""\n 1\n\n2\n',
    }


def _make_landing_files() -> list[tuple]:
    updated_metadata = {
        "stock_metadata.csv": "Symbol,Industry,Series\nAAA,STEEL,\nNEW,STEEL,EQ\nHOT,,\n"
    }
    datasets = [
        (
            "_second",
            "stocks",
            {**updated_metadata, ".AAA.csv": make_stock_csvs()["AAA.csv"]},
            50,
        ),
        ("first one", "stocks", make_stock_csvs(), 0),
        (
            "k=v",
            "cases",
            {
                **make_schema_inference_csvs(),
                "stock_metadata.csv": "Symbol\nNOT A STOCK\n",
            },
            99,
        ),
    ]
    return _numbered(
        [
            (
                dataset,
                topic,
                name,
                BASE_TIMESTAMP + dt.timedelta(hours=offset_hours + 3 * i),
                text,
            )
            for dataset, topic, files, offset_hours in datasets
            for i, (name, text) in enumerate(files.items())
        ]
    )


def _make_archives() -> list[tuple]:
    v1_files = make_stock_csvs()
    restated_lines = [
        _make_csv_line("20200102", "AAA", "6.0"),
        _make_csv_line("2020-01-03", "AAA", "8", ""),
    ]
    v2_files = {
        **v1_files,
        "zz.csv": "\n".join(
            [PRICE_CSV_HEADER, *restated_lines, _make_csv_line("2020-01-06", "AAA")]
        ),
    }
    del v2_files["A_B.csv"]
    uncompressed_zip = zipped(
        {"AAA.csv": v1_files["AAA.csv"], "notes.txt": "sound text"}, zipfile.ZIP_STORED
    )
    cases_header = "Report Date,District/Area,New cases\n"
    north_lines = [
        "2020-03-01,A,1",
        "2020-03-01,A,2",
        "2020-03-01,A,NA",
        "2020-03-02,B,3",
        "NA,A,1",
    ]
    north_lines += ["2020-03-03,,4", "2020-03-04,A,1.5", "2020-03-30,A"]
    downloads = [
        ("a-b", "stocks", zipped(v1_files)),
        ("a-b", "stocks", uncompressed_zip.replace(b"sound text", b"wrong text")),
        ("a-b", "stocks", zipped({**v2_files, "folder/": ""})),
        ("a-b", "stocks", zipped(v1_files)[:-40]),
        ("a_b", "stocks", zipped({})),
        ("a_b", "stocks", zipped({"AAA.csv": v1_files["AAA.csv"]})),
        ("pay {1}", "pay", zipped({"old.csv": "a\n1\n"})),
        (
            "pay {1}",
            "pay",
            zipped(
                {
                    "in/new.csv": make_schema_inference_csvs()["types.csv"],
                    "README": "text",
                }
            ),
        ),
        ("pay's twice", "pay", zipped(make_schema_inference_csvs())),
        (
            "pay's twice",
            "pay",
            zipped(make_schema_inference_csvs(), zipfile.ZIP_STORED),
        ),
        ("pay empty", "pay", zipped({"empty.csv": ""})),
        ("pay marked", "pay", zipped({"marked.csv": v1_files["A-B.csv"]})),
        ("cases", "cases", b"not a zip"),
        ("cases", "cases", b""),
        ("north", "cases", zipped({"by day.csv": f"{cases_header}2019-01-01,Old,1\n"})),
        (
            "north",
            "cases",
            zipped({"by day.csv": cases_header + "\n".join(north_lines)}),
        ),
        (
            "south",
            "cases",
            zipped({"by day.csv": f"{cases_header}20200302,B,7\n2020-03-14,b,-1"}),
        ),
    ]
    return _numbered(
        [
            (dataset, topic, BASE_TIMESTAMP, payload)
            for dataset, topic, payload in downloads
        ]
    )


def make_price_columns(**changes) -> dict[str, list | pa.Array]:
    """Build the columns of a valid three-row price file, then apply the overrides in `changes`."""
    dates = [day("2020-01-03"), day("2020-01-02"), day("2020-01-02")]
    numeric_cols = {
        name: [i + 0.1, 16777217.0, None]
        for i, name in enumerate(PRICE_CSV_HEADER.split(",")[3:])
    }
    string_cols = {"Symbol": ["AAA"] * 3, "Series": ["EQ", "", None]}
    return {
        "Date": dates,
        **string_cols,
        **numeric_cols,
        "Volume": [1, 3_000_000_000, None],
        **changes,
    }


def _make_lake_objects() -> list[tuple]:
    valid_cols = make_price_columns()
    col_names = PRICE_CSV_HEADER.split(",")
    swaps = {"Open": "Volume", "Volume": "Open", "Date": "Low", "Low": "Date"}
    reordered_names = [swaps.get(name, name) for name in col_names]
    companies = {
        "symbol": ["AAA", "AAA", ""],
        "Company Name": ["One", "", "Blank"],
        "X": [1, 2, 3],
    }
    valid_parquet = to_parquet_bytes(valid_cols)
    files = {
        "stock_metadata.parquet": to_parquet_bytes(companies),
        "old/stock_metadata.parquet": to_parquet_bytes(
            {"Symbol": ["AAA"], "Industry": ["OLD"]}
        ),
        "z/stock_metadata.parquet": valid_parquet[:-9],
        "A-B.parquet": to_parquet_bytes(valid_cols, row_group_size=1),
        "A_B.parquet": valid_parquet,
        "cut.parquet": valid_parquet[: len(valid_parquet) // 2],
        "CUT.parquet": valid_parquet,
        "rotten.parquet": valid_parquet[:4] + bytes(60) + valid_parquet[64:],
        "nothing.parquet": b"",
        "late/packed [1].parquet": to_parquet_bytes(
            make_price_columns(Date=[20200102, 20210230, None])
        ),
        "_text é:x.parquet": to_parquet_bytes(
            make_price_columns(
                Date=["2020-01-02", "20200105", "NA"],
                Symbol=pa.array(["AAA", " aaa", ""]).dictionary_encode(),
                Open=pa.array([0.1, 2.5, None], pa.float32()),
                High=pa.array([1, 2, 3], pa.int16()),
                Low=[True, False, None],
                Last=[[1], [], None],
                Close=["1e2", "1,204.50", "null"],
                Volume=[12.0, 1.5, 3e9],
            )
        ),
        "void.parquet": to_parquet_bytes({name: pa.nulls(0) for name in col_names}),
        "nulls.parquet": to_parquet_bytes(
            make_price_columns(Date=pa.nulls(3), Trades=pa.nulls(3))
        ),
        "swapped.parquet": to_parquet_bytes(
            {name.upper(): valid_cols[name] for name in reordered_names}
        ),
        "wider.parquet": to_parquet_bytes({"Remarks": ["a", "b", "c"], **valid_cols}),
        "unrelated.parquet": to_parquet_bytes({"x": [1, 2]}),
        "A-B.PARQUET": valid_parquet,
        ".hidden/notes.txt": b"text",
    }
    objects = [("first one", name, content) for name, content in files.items()]
    objects += [("no metadata", "A-B.parquet", valid_parquet)]
    objects += [
        ("no prices", "stock_metadata.parquet", files["stock_metadata.parquet"])
    ]
    return _numbered(
        [(dataset, name, BASE_TIMESTAMP, content) for dataset, name, content in objects]
    )

"""Reference implementations of the file jobs, processing one file and value at a time in plain Python.

Each reference function takes a data directory and is named after the query whose rows it yields.
"""

import csv
import datetime as dt
import hashlib
import io
import re
import zipfile
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.frames import load_bars_pdf
from tickerlake.analytics.epidemic import REPORT_FIELDS
from tickerlake.schemas import COMPANY_FIELDS, NUMBER_COLUMNS, PRICE_FIELDS, PRICE_KEY

NULL_MARKERS = ("", "NA", "null")
NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def table(data_dir, name):
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return sorted(rows, key=lambda row: next(iter(row.values())))


def parse_csv(text):
    """Return the header (None for an empty file) and all records."""
    rows = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if row
    ]
    return (rows[0], rows[1:]) if rows else (None, [])


def parse_valid_records(text):
    header, records = parse_csv(text)
    return header, [record for record in records if len(record) == len(header)]


def cast_value(raw_value, type_name):
    text = "" if raw_value is None else str(raw_value)
    if type_name == "string":
        return text or None
    if type_name == "date":
        try:
            matches_format = re.fullmatch("[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            day = dt.datetime.strptime(text.replace("-", ""), "%Y%m%d").date()
            return day if matches_format else None
        except ValueError:
            return None
    if not re.fullmatch(NUMBER_PATTERN, text):
        return None
    number = Decimal(text)
    if type_name == "double":
        return float(number)
    return int(number) if number == int(number) and -(2**63) <= number < 2**63 else None


def find_column_index(field, header):
    aliases = [alias.lower() for alias in field.headers]
    return next(
        (idx for idx, name in enumerate(header or []) if name.lower() in aliases), None
    )


def cast_records(header, records, fields=PRICE_FIELDS):
    columns = [(find_column_index(field, header), field.type) for field in fields]
    return [
        [None if idx is None else cast_value(r[idx], dtype) for idx, dtype in columns]
        for r in records
    ]


def narrow_numbers(numbers):
    def downcast(value):
        if isinstance(value, float):
            return float(np.float32(value))
        return value if value is not None and -(2**31) <= value < 2**31 else None

    return [downcast(value) for value in numbers]


def history(dataset, prices, companies, in_full=False):
    """Join prices to companies and number each symbol's rows by date.

    Both inputs must already be in tie-breaking order, which the stable sort preserves.
    """
    joined = [
        (p, c) for p in prices for c in companies if p[1] is not None and p[1] == c[2]
    ]
    row_numbers = Counter()
    for price, company in sorted(joined, key=lambda pair: pair[0][0] or dt.date.min):
        date, symbol, series, *numbers = price
        row_numbers[symbol] += 1
        details = (symbol, company[0], company[1], company[4], series)
        values = (
            (date, *details, *numbers)
            if in_full
            else (*details, *narrow_numbers(numbers))
        )
        yield dataset, row_numbers[symbol], date and date.year, *values


def sanitize_name(stem):
    return re.sub("[^A-Za-z0-9]", "_", stem).lower()


def aggregate_non_null(agg_func, values):
    non_null = [value for value in values if value is not None]
    return agg_func(non_null) if non_null else None


def is_price_csv(topic, name):
    return topic == "stocks" and name.endswith(".csv") and name != "stock_metadata.csv"


def read_landed_price_files(data_dir):
    files = table(data_dir, "landing_files")
    price_files = (
        file for file in files if is_price_csv(file["topic"], file["file_name"])
    )
    return [(file["file_id"], file["file_text"]) for file in price_files]


def read_valid_archives(data_dir):
    for archive in table(data_dir, "dataset_archives"):
        try:
            with zipfile.ZipFile(io.BytesIO(archive["payload"])) as zip_file:
                names = sorted(
                    name for name in zip_file.namelist() if not name.endswith("/")
                )
                files = {name: zip_file.read(name) for name in names}
        except Exception:
            continue
        csvs = {
            name: data.decode() for name, data in files.items() if name.endswith(".csv")
        }
        prices = [
            (name, row)
            for name, text in csvs.items()
            if is_price_csv(archive["topic"], name)
            for row in cast_records(*parse_valid_records(text))
        ]
        yield {**archive, "files": files, "csvs": csvs, "prices": prices}


def get_latest_archives(data_dir, topic=None):
    archives = (a for a in read_valid_archives(data_dir) if topic in (None, a["topic"]))
    return list({archive["dataset"]: archive for archive in archives}.values())


def read_lake_objects(data_dir):
    for obj in sorted(
        table(data_dir, "lake_objects"), key=lambda row: row["object_name"]
    ):
        try:
            arrow_table = pq.ParquetFile(io.BytesIO(obj["payload"])).read()
        except Exception:
            continue
        if obj["object_name"].endswith(".parquet"):
            yield {
                **obj,
                "is_metadata": "stock_metadata.parquet" in obj["object_name"],
                "names": arrow_table.column_names,
                "types": arrow_table.schema.types,
                "rows": list(
                    zip(*(column.to_pylist() for column in arrow_table.columns))
                ),
            }


def read_price_objects(data_dir):
    return [obj for obj in read_lake_objects(data_dir) if not obj["is_metadata"]]


def read_price_csv(data_dir):
    for file_id, text in read_landed_price_files(data_dir):
        yield from ((file_id, *row) for row in cast_records(*parse_valid_records(text)))


def stream_price_files(data_dir):
    for file_id, text in read_landed_price_files(data_dir):
        if rows := cast_records(*parse_valid_records(text)):
            dates, closes, volumes = ([row[idx] for row in rows] for idx in (0, 8, 10))
            date_range = (
                aggregate_non_null(min, dates),
                aggregate_non_null(max, dates),
            )
            avg_close = aggregate_non_null(
                lambda values: sum(values) / len(values), closes
            )
            yield file_id, len(rows), dates.count(
                None
            ), *date_range, aggregate_non_null(sum, volumes), avg_close


def csv_reject_report(data_dir):
    for file_id, text in read_landed_price_files(data_dir):
        header, records = parse_csv(text)
        for record_no, record in enumerate(records, 1):
            if len(record) != len(header):
                reason = (
                    "too_few_fields" if len(record) < len(header) else "too_many_fields"
                )
                yield file_id, record_no, None, reason, None
                continue
            for field in PRICE_FIELDS:
                idx = find_column_index(field, header)
                raw = "" if idx is None else record[idx]
                if raw not in NULL_MARKERS and cast_value(raw, field.type) is None:
                    reason = "bad_date" if field.type == "date" else "bad_number"
                    yield file_id, record_no, field.name, reason, raw


def resume_folder_conversion(data_dir):
    for file in table(data_dir, "landing_files"):
        if not file["file_name"].endswith(".csv"):
            yield file["file_id"], "skipped", None, None, None, None
        elif parse_csv(file["file_text"])[0] is None:
            yield file["file_id"], "empty", None, None, None, None
        else:
            target = f"{file['dataset']}/{file['file_name'][:-4]}.parquet"
            yield file["file_id"], "converted", target, *get_csv_counts(
                file["file_text"]
            )


def get_csv_counts(text):
    header, records = parse_valid_records(text)
    return len(header), len(records), len(parse_csv(text)[1]) - len(records)


def merge_company_metadata(data_dir):
    columns = ("company_name", "industry", "series", "isin_code")
    existing = {
        row["symbol"]: [row[c] for c in columns]
        for row in table(data_dir, "stock_metadata")
    }
    incoming = {}
    for file in sorted(
        table(data_dir, "landing_files"), key=lambda row: row["modified_at"]
    ):
        if (file["topic"], file["file_name"]) == ("stocks", "stock_metadata.csv"):
            for record in cast_records(
                *parse_valid_records(file["file_text"]), COMPANY_FIELDS
            ):
                incoming[record.pop(2)] = record
    for symbol in {*existing, *incoming} - {None}:
        old, new = existing.get(symbol, [None] * 4), incoming.get(symbol, [None] * 4)
        merged = [before if after is None else after for before, after in zip(old, new)]
        outcome = "unchanged" if merged == old else "updated"
        outcome = (
            "kept"
            if symbol not in incoming
            else outcome if symbol in existing else "inserted"
        )
        yield symbol, *merged, outcome


def archive_manifest(data_dir):
    valid_archives = {
        archive["archive_id"]: archive["files"]
        for archive in read_valid_archives(data_dir)
    }
    latest_ids = {archive["archive_id"] for archive in get_latest_archives(data_dir)}
    for archive in table(data_dir, "dataset_archives"):
        archive_id = archive["archive_id"]
        status = (
            "current"
            if archive_id in latest_ids
            else "superseded" if archive_id in valid_archives else "damaged"
        )
        for name, data in valid_archives.get(archive_id, {}).items():
            digest = hashlib.sha256(data).hexdigest()
            yield archive_id, name, archive["dataset"], status, len(data), digest
        if not valid_archives.get(archive_id):
            yield archive_id, None, archive["dataset"], status, None, None


def dataset_freshness(data_dir):
    valid_archives = {
        archive["archive_id"]: archive["files"]
        for archive in read_valid_archives(data_dir)
    }
    downloads = defaultdict(list)
    for archive in table(data_dir, "dataset_archives"):
        downloads[archive["dataset"]].append(archive["archive_id"])
    for dataset, archive_ids in downloads.items():
        valid_ids = [
            archive_id for archive_id in archive_ids if archive_id in valid_archives
        ]
        contents = [
            tuple(valid_archives[archive_id].items()) for archive_id in valid_ids
        ]
        state = "behind" if valid_ids else "unusable"
        if archive_ids[-1] in valid_ids:
            state = "stalled" if contents[-1] in contents[:-1] else "fresh"
        counts = len(archive_ids), len(archive_ids) - len(valid_ids), len(set(contents))
        yield dataset, *counts, aggregate_non_null(max, valid_ids), state


def read_zipped_prices(data_dir):
    for archive in read_valid_archives(data_dir):
        yield from (
            (archive["archive_id"], name, *row) for name, row in archive["prices"]
        )


def archive_changes(data_dir):
    downloads = defaultdict(list)
    for archive in read_valid_archives(data_dir):
        if archive["topic"] == "stocks":
            rows = {
                (r[1], r[2], r[0]): r[3:]
                for _, r in archive["prices"]
                if None not in r[:3]
            }
            downloads[archive["dataset"]].append((archive["archive_id"], rows))
    for dataset, versions in downloads.items():
        for (old_id, old), (new_id, new) in pairwise(versions):
            for key in {*old, *new}:
                if old.get(key) != new.get(key):
                    change_type = (
                        "added"
                        if key not in old
                        else "restated" if key in new else "removed"
                    )
                    comparisons = zip(
                        NUMBER_COLUMNS, old.get(key, []), new.get(key, [])
                    )
                    yield new_id, *key, dataset, old_id, change_type, [
                        c for c, a, b in comparisons if a != b
                    ]


def archives_to_history(data_dir):
    for archive in get_latest_archives(data_dir, "stocks"):
        metadata = archive["csvs"].get("stock_metadata.csv", "")
        companies = cast_records(*parse_valid_records(metadata), COMPANY_FIELDS)
        yield from history(
            archive["dataset"], [row for _, row in archive["prices"]], companies
        )


def ingest_stock_archives(data_dir):
    for archive in get_latest_archives(data_dir, "stocks"):
        texts = {
            name: text for name, text in archive["csvs"].items() if parse_csv(text)[0]
        }
        name_counts = Counter(sanitize_name(member[:-4]) for member in texts)
        for member, text in texts.items():
            name, source = sanitize_name(member[:-4]), (archive["dataset"], member)
            yield *source, archive["archive_id"], name, name_counts[
                name
            ] == 1, *get_csv_counts(text)


def infer_type(values):
    type_checks = {
        "bigint": lambda v: re.fullmatch("[+-]?[0-9]+", v)
        and cast_value(v, "bigint") is not None,
        "double": lambda v: re.fullmatch(NUMBER_PATTERN, v),
        "boolean": lambda v: v in ("true", "false"),
        "date": lambda v: "-" in v and cast_value(v, "date"),
    }
    matching_types = (
        name
        for name, check in type_checks.items()
        if values and all(map(check, values))
    )
    return next(matching_types, "string")


def compute_column_totals(text):
    header, records = parse_valid_records(text)
    for idx, name in enumerate(header or []):
        values = [record[idx] for record in records if record[idx] not in NULL_MARKERS]
        dtype = infer_type(values)
        total = sum(map(float, values)) if dtype in ("bigint", "double") else None
        if dtype == "string" and values:
            values = [record[idx] for record in records if record[idx]]
        yield idx + 1, name, dtype, len(records), len(values), total


def ingest_archives_to_lake(data_dir):
    for archive in get_latest_archives(data_dir):
        for member, text in archive["csvs"].items():
            yield from (
                (archive["dataset"], member, *totals)
                for totals in compute_column_totals(text)
            )


def iter_landed_csvs(data_dir):
    for file in table(data_dir, "landing_files"):
        if file["file_name"].endswith(".csv") and parse_csv(file["file_text"])[0]:
            yield file["dataset"], file["file_name"], file["file_text"]


def csv_dir_to_parquet(data_dir):
    for dataset, name, text in iter_landed_csvs(data_dir):
        yield from ((dataset, name, *totals) for totals in compute_column_totals(text))


def ingest_dataset(data_dir):
    tables = [
        (sanitize_name(f"{d}/{name[:-4]}"), text)
        for d, name, text in iter_landed_csvs(data_dir)
    ]
    name_counts = Counter(name for name, _ in tables)
    yield from (
        (name, name_counts[name] == 1, *get_csv_counts(text)) for name, text in tables
    )


def read_zipped_csv(data_dir):
    files = [
        (archive["archive_id"], member, *parse_valid_records(text))
        for archive in read_valid_archives(data_dir)
        for member, text in archive["csvs"].items()
    ]
    columns = dict.fromkeys(
        name.lower() for _, _, header, _ in files for name in header or []
    )
    for archive_id, member, header, records in files:
        for record in records:
            values = dict(zip(map(str.lower, header), record))
            yield archive_id, member, *(values.get(name) or None for name in columns)


def parse_date(data_dir):
    yield from (row[:2] for row in read_price_csv(data_dir))


def land_raw_archives(data_dir):
    for archive in get_latest_archives(data_dir):
        if len(archive["csvs"]) == 1:
            [(member, text)] = archive["csvs"].items()
            header, records = parse_valid_records(text)
            for record in records:
                yield archive["dataset"], archive["archive_id"], member, header, record


def discover_files(data_dir):
    for obj in table(data_dir, "lake_objects"):
        dataset, name = obj["dataset"], obj["object_name"]
        role, stem = "ignored", None
        if name.endswith(".parquet"):
            role = "metadata" if "stock_metadata.parquet" in name else "prices"
            stem = name.split("/")[-1].removesuffix(".parquet")
        yield dataset, name, f"{dataset}/{name}", role, stem, len(obj["payload"])


def union_price_files(data_dir):
    for obj in read_price_objects(data_dir):
        yield from (
            (obj["object_id"], *row) for row in cast_records(obj["names"], obj["rows"])
        )


def union_files_by_position(data_dir):
    expected_header = [field.headers[0] for field in PRICE_FIELDS]
    for obj in read_price_objects(data_dir):
        if len(obj["names"]) == 15:
            is_misaligned = [
                find_column_index(f, obj["names"]) for f in PRICE_FIELDS
            ] != list(range(15))
            for row in cast_records(expected_header, obj["rows"]):
                yield obj["object_id"], *row, is_misaligned


def repair_price_schema(data_dir):
    for obj in read_price_objects(data_dir):
        date_idx = find_column_index(PRICE_FIELDS[0], obj["names"])
        if date_idx is None or obj["types"][date_idx] != pa.date32():
            for row in cast_records(obj["names"], obj["rows"]):
                yield obj["object_id"], *row[:3], *narrow_numbers(row[3:])


def repair_schema(data_dir):
    paths = {
        o["object_id"]: f"{o['dataset']}/{o['object_name']}"
        for o in read_price_objects(data_dir)
    }
    dates_by_path = defaultdict(list)
    for object_id, date, *_ in repair_price_schema(data_dir):
        dates_by_path[paths[object_id]].append(date)
    yield from (
        (path, len(dates), len(dates) - dates.count(None))
        for path, dates in dates_by_path.items()
    )


def union_files(data_dir):
    for obj in read_price_objects(data_dir):
        for position, row in enumerate(cast_records(obj["names"], obj["rows"])):
            yield obj["dataset"], obj["object_name"], position, *row


def publish_history_from_lake(data_dir, in_full=False):
    prices, companies = defaultdict(list), {}
    for obj in read_lake_objects(data_dir):
        if obj["is_metadata"]:
            companies[obj["dataset"]] = cast_records(
                obj["names"], obj["rows"], COMPANY_FIELDS
            )
        else:
            prices[obj["dataset"]] += cast_records(obj["names"], obj["rows"])
    for dataset, company_rows in companies.items():
        yield from history(dataset, prices[dataset], company_rows, in_full)


def lake_to_warehouse(data_dir):
    return publish_history_from_lake(data_dir, in_full=True)


def replay_daily_loads(data_dir):
    valid_archives = {a["archive_id"]: a["csvs"] for a in read_valid_archives(data_dir)}
    loaded_csvs = {}
    for archive in table(data_dir, "dataset_archives"):
        archive_id, dataset = archive["archive_id"], archive["dataset"]
        if archive_id not in valid_archives:
            yield archive_id, None, dataset, "rejected", None, None, None, None
            continue
        old = loaded_csvs.get(dataset, {})
        new = loaded_csvs[dataset] = {
            m: t for m, t in valid_archives[archive_id].items() if parse_csv(t)[0]
        }
        name_counts = Counter(sanitize_name(member[:-4]) for member in new)
        for member in {*old, *new}:
            name = sanitize_name(member[:-4])
            action = "unchanged" if old.get(member) == new.get(member) else "replaced"
            action = (
                "created"
                if member not in old
                else action if member in new else "retired"
            )
            row_counts = (
                get_csv_counts(csvs[member])[1] if member in csvs else None
                for csvs in (old, new)
            )
            yield archive_id, member, dataset, action, name, member in new and name_counts[
                name
            ] == 1, *row_counts


def reconcile_sources(data_dir):
    files = [
        ("archive", a, [row for _, row in a["prices"]])
        for a in read_valid_archives(data_dir)
    ]
    files += [
        ("lake", o, cast_records(o["names"], o["rows"]))
        for o in read_price_objects(data_dir)
    ]
    for file in table(data_dir, "landing_files"):
        if is_price_csv(file["topic"], file["file_name"]):
            files.append(
                ("landing", file, cast_records(*parse_valid_records(file["file_text"])))
            )
    files_with_ids = [
        (next(iter(file.values())), source, file, rows) for source, file, rows in files
    ]
    source_rows = {
        (source, file["dataset"], symbol, series, date): (file_id, values)
        for file_id, source, file, rows in sorted(
            files_with_ids, key=lambda entry: entry[0]
        )
        for date, symbol, series, *values in rows
        if None not in (date, symbol, series)
    }
    target_rows = {
        tuple(map(row.get, PRICE_KEY)): row for row in table(data_dir, "daily_prices")
    }

    def is_mismatch(name, value, row):
        if value is None or row[name] is None:
            return value is not None
        return abs(value - row[name]) > (
            0 if name == "volume" else 1e-6 * abs(row[name])
        )

    for key, (file_id, values) in source_rows.items():
        if (row := target_rows.get(key[2:])) is None:
            yield *key, file_id, None, "not_loaded", []
        elif mismatched_columns := [
            c for c, value in zip(NUMBER_COLUMNS, values) if is_mismatch(c, value, row)
        ]:
            yield *key, file_id, row["row_id"], "different", mismatched_columns


def epidemic_market_timeline(data_dir):
    cases = defaultdict(dict)
    for archive in sorted(
        get_latest_archives(data_dir, "cases"), key=lambda a: a["archive_id"]
    ):
        for report in cast_records(
            *parse_valid_records(archive["csvs"].get("by day.csv", "")), REPORT_FIELDS
        ):
            if None not in report:
                cases[report[0]][report[1]] = report[2]
    bars = load_bars_pdf(data_dir).dropna(subset=["ret"])
    start_date = min(cases)
    end_date = max(cases)
    for date in (
        start_date + dt.timedelta(n) for n in range((end_date - start_date).days + 1)
    ):
        trailing_cases = [
            sum(cases[date - dt.timedelta(lag)].values()) for lag in range(7)
        ]
        rets = bars.ret[bars.trade_date == date]
        means = (
            (float(rets.mean()), float(rets.abs().mean()))
            if len(rets)
            else (None, None)
        )
        yield date, len(cases[date]), trailing_cases[0], sum(trailing_cases), len(
            rets
        ), *means


def register_lake_tables(data_dir):
    def get_table_key(obj):
        return obj["dataset"], sanitize_name(
            obj["object_name"].removesuffix(".parquet")
        )

    readable = {obj["object_id"]: obj for obj in read_lake_objects(data_dir)}
    key_counts = Counter(map(get_table_key, readable.values()))
    for obj in table(data_dir, "lake_objects"):
        object_id = obj["object_id"]
        content = readable.get(obj["object_id"])
        if content and key_counts[get_table_key(obj)] == 1:
            shape = len(content["names"]), len(content["rows"])
            yield object_id, *get_table_key(obj), "registered", *shape
        elif obj["object_name"].endswith(".parquet"):
            yield object_id, *get_table_key(obj), (
                "collision" if content else "unreadable"
            ), None, None


def compact_lake(data_dir):
    groups = defaultdict(list)
    for obj in read_price_objects(data_dir):
        for row in cast_records(obj["names"], obj["rows"]):
            groups[obj["dataset"], row[1], row[0] and row[0].year].append(row)
    for key, rows in groups.items():
        aggs = ((min, 0), (max, 0), (sum, 10), (sum, 11))
        yield *key, len(rows), *(
            aggregate_non_null(func, [row[idx] for row in rows]) for func, idx in aggs
        )


def lake_schema_drift(data_dir):
    type_families = {
        "date": "date",
        "string": "text",
        "dictionary<values=string": "text",
        "null": "null",
    }
    type_families |= {
        "int": "integer",
        "bigint": "integer",
        "float": "float",
        "double": "float",
    }
    for obj in read_price_objects(data_dir):
        object_id, columns = obj["object_id"], obj["names"]
        actual_families = [
            next(
                (
                    family
                    for prefix, family in type_families.items()
                    if str(dtype).startswith(prefix)
                ),
                "other",
            )
            for dtype in obj["types"]
        ]
        indices = [find_column_index(field, columns) for field in PRICE_FIELDS]
        for expected_idx, (field, idx) in enumerate(zip(PRICE_FIELDS, indices)):
            if idx is None:
                yield object_id, field.name, "absent", None, None
            if idx not in (None, expected_idx):
                yield object_id, field.name, "moved", idx + 1, actual_families[idx]
            if idx is not None and actual_families[idx] != type_families[field.type]:
                yield object_id, field.name, "mistyped", idx + 1, actual_families[idx]
        for idx in set(range(len(columns))) - set(indices):
            yield object_id, columns[idx], "extra", idx + 1, actual_families[idx]

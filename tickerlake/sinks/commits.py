"""Mutable Parquet tables with atomic commits.

Plain Parquet has no transactions, so each commit writes to a new directory and becomes visible only
when the table's small state file is atomically replaced to reference it. The caller numbers the
commits, for example by streaming batch ID, and any number the table has already reached is skipped,
which makes retries idempotent. A table supports one writer at a time and any number of readers.
Nothing is ever deleted; unreferenced directories are left to the storage retention policy.

A table can be published as a catalog view that is replaced on each commit. The view is plain SQL
over the Parquet directories, so any session can read it without this library.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import StructType

from tickerlake.functions.names import literal_path, quote
from tickerlake.operators.joins import fits_broadcast_threshold
from tickerlake.operators.sieves import split_by_bloom_filter_sql
from tickerlake.storage import exists, list_folder, read_text, write_text
from tickerlake.workspace import unique_name, qualify_path, scan_parquet

# Up to this many keys, a broadcast of the keys is smaller than a full Bloom filter.
_MOST_BROADCAST_KEYS = 100_000


class _TransactionalStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)

    def exists(self) -> bool:
        """Return whether anything has been committed."""
        return exists(f"{self.root}/state.json")

    def next_number(self) -> int:
        """Return the next commit number."""
        return self._state()["number"] + 1 if self.exists() else 0

    def _state(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been written to {self.root} yet")
        return json.loads(read_text(f"{self.root}/state.json"))

    def _commit(self, state: dict) -> None:
        write_text(f"{self.root}/state.json", json.dumps(state))

    def _path(self, folder: str) -> str:
        return f"{self.root}/data/{folder}"

    def _union_sql(self, schema: StructType, predicates: dict[str, str]) -> str:
        """Build SQL that unions the directories, filtering each by its predicate."""
        typed_nulls = (
            f"CAST(NULL AS {f.dataType.simpleString()}) {quote(f.name)}" for f in schema
        )
        columns = ", ".join(map(quote, schema.names))
        scans = "".join(
            f" UNION ALL SELECT {columns} "
            f"FROM parquet.{quote(literal_path(self._path(folder)))} WHERE {predicate}"
            for folder, predicate in predicates.items()
        )
        return f"(SELECT {', '.join(typed_nulls)} WHERE false{scans})"

    def _show(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


class AppendOnlyTables(_TransactionalStore):
    """A group of named append-only tables that are committed together atomically.

    Whenever `fan_in` directories hold the same number of commits, they are compacted into one. Both
    the directory count and write amplification are therefore logarithmic in the number of commits.
    `views` maps table names to the catalog views to publish them as.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        views: Mapping[str, str | None] | None = None,
        fan_in: int = 32,
    ):
        super().__init__(spark, root)
        self.views = {
            table: name for table, name in (views or {}).items() if name is not None
        }
        self.fan_in = fan_in

    def append(self, number: int | None = None, **tables: DataFrame) -> None:
        """Append rows to each table as commit `number`, which defaults to the next number."""
        number = self.next_number() if number is None else number
        if number >= self.next_number():
            self._append(number, tables)
        for table, name in self.views.items():
            predicates = {
                f"{folder}/{table}": "true" for folder, _ in self._state()["runs"]
            }
            self._show(name, self._union_sql(tables[table].schema, predicates))

    def _append(self, number: int, tables: dict[str, DataFrame]) -> None:
        runs = [
            *(self._state()["runs"] if self.exists() else []),
            (self._write(tables), 1),
        ]
        while len(runs) >= self.fan_in and runs[-self.fan_in][1] == runs[-1][1]:
            runs, to_compact = runs[: -self.fan_in], runs[-self.fan_in :]
            compacted = {
                name: self._scan(name, df.schema, to_compact).hint("rebalance")
                for name, df in tables.items()
            }
            runs.append(
                (self._write(compacted), sum(n_commits for _, n_commits in to_compact))
            )
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        self._commit({"number": number, "schemas": schemas, "runs": runs})

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of one table, unaffected by later commits."""
        state = self._state()
        return self._scan(
            table, StructType.fromJson(state["schemas"][table]), state["runs"]
        )

    def _scan(self, table: str, schema: StructType, runs: list) -> DataFrame:
        paths = [self._path(f"{folder}/{table}") for folder, _ in runs]
        return scan_parquet(self.spark, paths, schema)

    def _write(self, tables: dict[str, DataFrame]) -> str:
        folder = unique_name("added")
        for name, df in tables.items():
            df.write.parquet(self._path(f"{folder}/{name}"))
        return folder


class KeyedTable(_TransactionalStore):
    """A merge-on-read table with one row per key. Key comparisons are null-safe.

    `part` is a SQL expression that maps the key to a partition ID. A merge writes only its own
    rows, and readers apply them to the affected partitions; all other partitions are plain scans.
    Once `max_merges` merges are pending, only the partitions affected by the oldest one are
    compacted. `sort_by` orders the rows within a partition's files, and `name` is the catalog view
    to publish the table as.

    `is_new` is a SQL predicate that is true for a merged row only if its key was not already in the
    table. Such rows are pure inserts, so readers do not look up their keys in the base partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
        part: str = "0",
        name: str | None = None,
        max_merges: int = 32,
        is_new: str | None = None,
    ):
        super().__init__(spark, root)
        self.key = list(key)
        self.sort_by = list(sort_by)
        self.part = part
        self.name, self.max_merges = name, max_merges
        self._replaces = f"({is_new}) IS NOT TRUE" if is_new else None
        if self.exists() and self._state()["part"] != part:
            raise ValueError(
                f"{self.root} is laid out by {self._state()['part']}, not by {part}"
            )

    def start(self, rows: DataFrame, gather: bool = True) -> None:
        """Write the initial rows as commit 0, unless the table exists.

        Disable `gather` to avoid a shuffle if each task's rows already span few table partitions.
        """
        if not self.exists():
            self._commit(
                {**self._first_state(rows), "bases": self._write_parts(rows, gather)}
            )
        self._refresh_view()

    def replace(
        self, parts: Collection[int], rows: DataFrame, gather: bool = True
    ) -> None:
        """Overwrite the partitions in `parts` with `rows` as the next commit.

        `rows` may also create new partitions. If much of the data in `parts` changes, this is
        cheaper than a merge, especially for readers. See `start` for `gather`.
        """
        state = self._state()
        new_bases = self._write_parts(rows, gather)
        written_ids = sorted(map(int, new_bases))
        if (
            unexpected_ids := _get_partition_ids(state)
            .intersection(written_ids)
            .difference(parts)
        ):
            raise ValueError(
                f"Rows lie in the parts {sorted(unexpected_ids)}, which are not replaced"
            )
        state = _with_compacted_partitions(state, set(parts), new_bases)
        self._commit({**state, "number": state["number"] + 1, "replaced": written_ids})
        self._refresh_view()

    def merge(
        self,
        rows: DataFrame,
        number: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert `rows` and delete the keys in `removed`. Each key may appear only once."""
        number = self.next_number() if number is None else number
        if number >= self.next_number():
            state = self._state() if self.exists() else self._first_state(rows)
            if len(state["merges"]) >= self.max_merges:
                to_compact = set(state["merges"][0]["parts"])
                state = _with_compacted_partitions(
                    state, to_compact, self._write_parts(self.read(to_compact))
                )
            merges = [*state["merges"], self._write_merge(rows, removed, number)]
            self._commit({**state, "number": number, "merges": merges})
        self._refresh_view()

    def parts(self) -> set[int]:
        """Return the table's partition IDs."""
        return _get_partition_ids(self._state())

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the partition IDs that the keys in `rows` map to."""
        if self.part.isdigit():
            return {int(self.part)}
        return set(rows.agg(collect_set(expr(self.part))).first()[0])

    def read(
        self,
        parts: Collection[int] | None = None,
        pick: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return a snapshot of the table or the given partitions, unaffected by later merges.

        `pick` must filter on key columns only. It runs before pending merges are applied, so the
        partitions are scanned once and only the matching rows are joined.
        """
        state = self._state()
        schema = StructType.fromJson(state["schema"])
        merges, clean, touched = _plan_read(state, parts)

        def scan_partitions(folders: dict[int, str]) -> DataFrame:
            paths = [
                self._path(f"{folder}/_part={part}") for part, folder in folders.items()
            ]
            return scan_parquet(self.spark, paths, schema)

        if not merges:
            return pick(scan_partitions(clean)) if pick else scan_partitions(clean)
        changes = self._scan_merges(schema, merges).filter(
            " OR ".join(map(_pending_merge_predicate, merges))
        )
        tables = {
            "clean": scan_partitions(clean),
            "touched": scan_partitions(touched),
            "changes": changes,
        }
        if pick:
            tables = {name: pick(df) for name, df in tables.items()}
            query = self._overlay(
                schema, "{clean}", "{touched}", "{changes}", "{changes}"
            )
        else:
            query = self._statement(schema, merges, "{clean}", "{touched}", "{changes}")
        return self.spark.sql(query, **tables)

    def last_change(self) -> DataFrame:
        """Return the rows written by the latest commit, as stored."""
        state = self._state()
        if not state["merges"] or state["merges"][-1]["number"] != state["number"]:
            return self.read(state.get("replaced"))
        schema = StructType.fromJson(state["schema"])
        changes = self._scan_merges(schema, state["merges"][-1:])
        return changes.filter(~col("_removed")).select(schema.names)

    def publish(self, name: str) -> None:
        """Point the catalog view `name` at the current snapshot without copying data."""
        state = self._state()
        schema = StructType.fromJson(state["schema"])
        merges, clean, touched = _plan_read(state, None)

        def build_scan_sql(folders: dict[int, str]) -> str:
            by_folder = defaultdict(list)
            for part, folder in folders.items():
                by_folder[folder].append(part)
            return self._union_sql(
                schema,
                {f: _partition_predicate(parts) for f, parts in by_folder.items()},
            )

        merge_predicates = {
            merge["folder"]: _pending_merge_predicate(merge) for merge in merges
        }
        changes = self._union_sql(_merge_schema(schema), merge_predicates)
        self._show(
            name,
            self._statement(
                schema, merges, build_scan_sql(clean), build_scan_sql(touched), changes
            ),
        )

    def _statement(
        self,
        schema: StructType,
        merges: list[dict],
        clean: str,
        touched: str,
        changes: str,
    ) -> str:
        """Build SQL that applies `changes` to the `touched` partitions and unions the `clean` ones.

        If there are too many potentially updated keys to broadcast, a Bloom filter keeps most
        unchanged rows out of the join, which would otherwise shuffle the affected partitions in
        full on every read. This costs a second scan of those partitions.
        """
        updates = changes
        if self._replaces:
            updates = f"(SELECT * FROM {changes} WHERE {self._replaces})"
        if merges and not fits_broadcast_threshold(
            self._scan_merges(schema, merges).select(*self.key)
        ):
            n_updates = sum(merge.get("n_replacing", math.inf) for merge in merges)
            if self._replaces and n_updates <= _MOST_BROADCAST_KEYS:
                updates = f"(SELECT /*+ BROADCAST */ * FROM {updates})"
            else:
                key_fields = [schema[name] for name in self.key]
                touched, unchanged = split_by_bloom_filter_sql(
                    touched, updates, key_fields
                )
                clean = f"(SELECT * FROM {clean} UNION ALL SELECT * FROM {unchanged})"
        return self._overlay(schema, clean, touched, changes, updates)

    def _overlay(
        self, schema: StructType, clean: str, touched: str, changes: str, updates: str
    ) -> str:
        key = [*map(quote, self.key)]
        columns = [*map(quote, schema.names)]
        join_condition = " AND ".join(
            f"stored.{name} <=> changed.{name}" for name in key
        )
        latest_values = ", ".join(
            name if name in key else f"max_by({name}, _change)" for name in columns
        )
        return f"""
            SELECT * FROM {clean}
            UNION ALL
            SELECT * FROM {touched} stored ANTI JOIN {updates} changed ON {join_condition}
            UNION ALL
            SELECT {latest_values} FROM {changes}
            GROUP BY {", ".join(key)} HAVING NOT max_by(_removed, _change)
        """

    def _refresh_view(self) -> None:
        if self.name is not None:
            self.publish(self.name)

    def _first_state(self, rows: DataFrame) -> dict:
        schema = rows.schema.jsonValue()
        return {
            "number": 0,
            "part": self.part,
            "schema": schema,
            "bases": {},
            "merges": [],
        }

    def _scan_merges(self, schema: StructType, merges: list[dict]) -> DataFrame:
        paths = [self._path(merge["folder"]) for merge in merges]
        return scan_parquet(self.spark, paths, _merge_schema(schema))

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_part", expr(self.part).cast("int"))

    def _write_parts(self, rows: DataFrame, gather: bool = True) -> dict[str, str]:
        """Write one subdirectory per partition and map each partition ID to the parent folder."""
        folder = unique_name("parts")
        with_part_df = self._with_part(rows)
        output_df = with_part_df.hint("rebalance", "_part") if gather else with_part_df
        sorted_df = output_df.sortWithinPartitions("_part", *self.sort_by)
        sorted_df.write.partitionBy("_part").parquet(self._path(folder))
        names = (name for name, _ in list_folder(self._path(folder)))
        return {
            name.removeprefix("_part="): folder
            for name in names
            if name.startswith("_part=")
        }

    def _write_merge(
        self, rows: DataFrame, removed: DataFrame | None, number: int
    ) -> dict:
        changes = rows.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones = removed.select(*self.key, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = self._with_part(changes).withColumn(
            "_change", lit(number).cast("bigint")
        )
        merge = {"number": number, "folder": unique_name("merged")}
        sorted_df = changes.sortWithinPartitions("_part", *self.sort_by)
        sorted_df.write.parquet(self._path(merge["folder"]))
        written_df = self._scan_merges(rows.schema, [merge])
        if self._replaces:
            merge["n_replacing"] = written_df.filter(self._replaces).count()
        return {**merge, "parts": sorted(self.parts_of(written_df))}


def _with_compacted_partitions(
    state: dict, parts: set[int], new_bases: dict[str, str]
) -> dict:
    """Return the state after rewriting the given partitions, with their pending merges cleared."""
    other_bases = {
        part: folder
        for part, folder in state["bases"].items()
        if int(part) not in parts
    }
    merges, _, _ = _plan_read(state, _get_partition_ids(state) - parts)
    return {**state, "bases": other_bases | new_bases, "merges": merges}


def _get_partition_ids(state: dict) -> set[int]:
    return set(map(int, state["bases"])).union(
        *(merge["parts"] for merge in state["merges"])
    )


def _plan_read(
    state: dict, parts: Collection[int] | None
) -> tuple[list[dict], dict, dict]:
    """Return pending merges for `parts` and the folders of unaffected and affected partitions."""
    parts = _get_partition_ids(state) if parts is None else set(parts)
    merges = [
        {**m, "parts": sorted(parts.intersection(m["parts"]))} for m in state["merges"]
    ]
    touched_ids = set().union(*(merge["parts"] for merge in merges))
    clean, touched = (
        {
            int(part): folder
            for part, folder in state["bases"].items()
            if int(part) in partition_ids
        }
        for partition_ids in (parts - touched_ids, touched_ids)
    )
    return [merge for merge in merges if merge["parts"]], clean, touched


def _merge_schema(schema: StructType) -> StructType:
    metadata_schema = StructType.fromDDL("_removed boolean, _part int, _change bigint")
    return StructType(schema.fields + metadata_schema.fields)


def _partition_predicate(parts: list[int]) -> str:
    return f"_part IN ({', '.join(map(str, parts))})"


def _pending_merge_predicate(merge: dict) -> str:
    return f"_change = {merge['number']} AND {_partition_predicate(merge['parts'])}"

"""Register existing data lake files in the catalog as external tables.

No data is copied, and dropping an external table does not delete its files.
"""

import hashlib
import json
import logging
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import col, count, to_json
from pyspark.sql.types import StructType

from tickerlake.functions.names import (
    literal_path,
    namespace_name,
    quote,
    table_name,
    strip_suffix,
)
from tickerlake.sources.hidden_files import (
    HIDDEN_PARQUET_FORMAT,
    enable_hidden_files,
    schema_with_location,
    spark_can_open,
)
from tickerlake.sources.listing import CONTROL_FOLDER
from tickerlake.storage import file_info, make_folder
from tickerlake.workspace import qualify_path

_LOG = logging.getLogger("tickerlake")
_PARALLEL_CALLS = 8
_TABLES_PER_BATCH = 1024
_STATEMENTS_PER_CALL = 32
_SCHEMA_CACHE_SIZE = 4096


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    format: str = "parquet",
    if_exists: str = "error",
    schema: StructType | None = None,
    comment: str = "External table",
    **options: str,
) -> None:
    """Register `path` as an external table. Passing `schema` avoids a schema inference job.

    If the table already exists, `error` raises, `ignore` leaves it unchanged and `replace` points
    it at the current files. Managed tables are never replaced, as dropping one deletes its data.

    Spark's file sources cannot read some valid file names, such as `_A.parquet` or `A:B.parquet`.
    Such Parquet files use the data source from `enable_hidden_files`; other formats are rejected.
    """
    if if_exists not in ("error", "ignore", "replace"):
        raise ValueError(
            f"if_exists must be 'error', 'ignore' or 'replace', not {if_exists!r}"
        )
    _register(
        spark,
        name,
        qualify_path(spark, path),
        format,
        if_exists,
        schema,
        comment,
        options,
    )


def _register(
    spark: SparkSession,
    name: str,
    path: str,
    format: str,
    if_exists: str,
    schema: StructType | None,
    comment: str,
    options: dict[str, str],
) -> None:
    if not spark_can_open(path) and (
        file_info(path).is_file or not spark_can_open(f"{path}/part")
    ):
        if format != "parquet":
            raise ValueError(f"Spark cannot read {path} under that name")
        enable_hidden_files(spark)
        _LOG.warning(
            "%s: other sessions must call enable_hidden_files to read %s", path, name
        )
        format = HIDDEN_PARQUET_FORMAT
        schema = schema_with_location(path, schema)
    comment = f"{comment} ({_table_signature(path, format, schema and schema.json(), options)})"
    if if_exists != "error" and spark.catalog.tableExists(name):
        if if_exists == "ignore":
            return
        existing = spark.catalog.getTable(name)
        if existing.tableType != "EXTERNAL":
            raise ValueError(f"{name} is not an external table, so it is not replaced")
        if schema is not None and existing.description == comment:
            spark.catalog.refreshTable(name)
            return
        spark.sql("DROP TABLE IDENTIFIER(?)", args=[name])
    spark.catalog.createTable(
        name, literal_path(path), format, schema, comment, **options
    )


def _table_signature(
    path: str, format: str, schema_json: str | None, options: dict[str, str]
) -> str:
    """Hash a table definition so that later runs can detect changes to it."""
    return _short_hash(repr((path, format, schema_json, sorted(options.items()))))


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def with_table_names(files: DataFrame, name_col: str, suffix: str) -> DataFrame:
    """Add a sanitized `table_name` derived from `name_col`, and a `collides` flag.

    Names such as `A-B` and `A_B` map to the same table name. Within a dataset, all files that share
    a table name are flagged. Files with null `columns` do not count toward collisions.
    """
    named_files = files.withColumn(
        "table_name", table_name(strip_suffix(col(name_col), suffix))
    )
    files_per_name = count("columns").over(Window.partitionBy("dataset", "table_name"))
    return named_files.withColumn("collides", files_per_name > 1)


def register_external_tables(
    tables: DataFrame,
    prefix: str,
    root: str,
    format: str = "parquet",
    datasets: DataFrame | None = None,
    **options: str,
) -> None:
    """Register each row's `location` as `table_name` in the namespace for its `dataset`.

    A dataset's namespace is `namespace_name(prefix, dataset)`. Missing namespaces are created in
    the control folder of `root`, so even dropping a namespace deletes no data. Schemas come from
    `columns`, or are inferred by Spark where it is null. The operation is idempotent.

    `tables` is treated as the complete table list for its datasets and any additional `datasets`.
    Other tables in those datasets that were previously registered for this `root` are dropped.

    The catalog requires one statement per table, issued from the driver, so table metadata (never
    the data itself) is streamed through the driver in bounded batches. While one batch is being
    registered, the next is fetched, has its namespaces created and is queued. Tables with a
    previously seen schema use `CREATE TABLE LIKE`, which skips the data source lookup and file
    listing, and multiple statements are sent in a single call.
    """
    spark = tables.sparkSession
    root = qualify_path(spark, root)
    comment = f"External table of {root}"
    # `CREATE TABLE LIKE` does not accept a comment, so the signature goes in this table property.
    signature_property = f"tickerlake.{_short_hash(root)}"
    signature_pattern = re.compile(
        rf"(?:{re.escape(comment)} \(|{re.escape(signature_property)}=)([0-9a-f]{{16}})"
    )
    # For each in-progress dataset, the existing tables not yet matched by an input row,
    # with their signatures if they were registered for this root.
    unmatched_tables: dict[str, dict[str, str | None]] = {}
    # Maps schema DDL to a table with that schema. Only the session catalog supports `LIKE`.
    templates: dict[str, str] = {}
    supports_like = spark.catalog.currentCatalog() == "spark_catalog"

    def qualify_name(dataset: str, name: str) -> str:
        return f"{quote(namespace_name(prefix, dataset))}.{quote(name)}"

    def prepare_namespaces(datasets: list[str]) -> None:
        missing_namespaces = []
        for dataset in datasets:
            namespace, unmatched_tables[dataset] = namespace_name(prefix, dataset), {}
            if spark.catalog.databaseExists(quote(namespace)):
                unmatched_tables[dataset] = _get_table_signatures(
                    spark, namespace, signature_pattern
                )
            else:
                missing_namespaces.append(namespace)
        _create_namespaces(spark, missing_namespaces, root)

    def register_tables(table_rows: list[Row]) -> None:
        statements, new_templates = [], {}
        for dataset, short_name, location, columns in table_rows:
            short_name, (schema, schema_json, ddl) = (
                short_name or "__",
                _parse_stored_columns(columns),
            )
            name = qualify_name(dataset, short_name)
            is_new = short_name not in unmatched_tables[dataset]
            old_signature = unmatched_tables[dataset].pop(short_name, None)
            path = (
                location if location.startswith(root) else qualify_path(spark, location)
            )
            if not (
                supports_like
                and ddl
                and spark_can_open(path)
                and (is_new or old_signature)
            ):
                if_exists = "error" if is_new else "replace"
                _register(
                    spark, name, path, format, if_exists, schema, comment, options
                )
                continue
            signature = _table_signature(path, format, schema_json, options)
            if signature == old_signature:
                statements.append(f"REFRESH TABLE {name}")
                continue
            if old_signature:
                statements.append(f"DROP TABLE {name}")
            if template := new_templates.get(ddl) or templates.get(ddl):
                definition = f"LIKE {template} TBLPROPERTIES ('{signature_property}' = '{signature}')"
            else:
                new_templates[ddl], comment_literal = name, _sql_string_literal(
                    f"{comment} ({signature})"
                )
                definition = f"({ddl}) {_using_clause(format, options)} COMMENT {comment_literal}"
            location_literal = _sql_string_literal(literal_path(path))
            statements.append(
                f"CREATE TABLE {name} {definition} LOCATION {location_literal}"
            )
        _execute_statements(spark, statements)
        templates.update(new_templates)

    def drop_stale_tables(dataset: str) -> None:
        for name, signature in unmatched_tables.pop(dataset).items():
            if signature:
                spark.sql(f"DROP TABLE {qualify_name(dataset, name)}")

    table_specs = tables.select(
        "dataset", "table_name", "location", to_json("columns").alias("json")
    )
    if datasets is not None:
        table_specs = table_specs.unionByName(
            datasets.select("dataset"), allowMissingColumns=True
        )
    rows = table_specs.orderBy("dataset", "table_name").toLocalIterator(True)
    with _catalog_thread_pool(spark) as dataset_pool, _catalog_thread_pool(
        spark
    ) as table_pool:
        running = ()
        for batch in _batched(rows, _TABLES_PER_BATCH):
            if len(templates) > _SCHEMA_CACHE_SIZE:
                templates.clear()
            batch_datasets = {table.dataset for table in batch}
            list(
                dataset_pool.map(
                    prepare_namespaces,
                    _batched(
                        batch_datasets - set(unmatched_tables), _STATEMENTS_PER_CALL
                    ),
                )
            )
            table_rows = (table for table in batch if table.location is not None)
            queued = table_pool.map(
                register_tables, _batched(table_rows, _STATEMENTS_PER_CALL)
            )
            # Wait for the previous batch to finish before treating its unmatched tables as stale.
            list(running)
            list(
                dataset_pool.map(
                    drop_stale_tables, set(unmatched_tables) - batch_datasets
                )
            )
            running = queued
        list(running)
        list(dataset_pool.map(drop_stale_tables, set(unmatched_tables)))


def _catalog_thread_pool(spark: SparkSession) -> ThreadPoolExecutor:
    """Create a pool for catalog calls. A fixed call site avoids a stack trace per statement."""

    def set_call_site() -> None:
        for key in ("callSite.short", "callSite.long"):
            spark.sparkContext.setLocalProperty(key, "register_external_tables")

    return ThreadPoolExecutor(_PARALLEL_CALLS, initializer=set_call_site)


def _create_namespaces(spark: SparkSession, namespaces: list[str], root: str) -> None:
    statements = []
    for namespace in namespaces:
        location = f"{root}/{CONTROL_FOLDER}/namespaces/{namespace}"
        if location.startswith("file:"):
            # Create the directory first, or Hadoop would spawn `chmod` while the catalog is locked.
            make_folder(location)
        statements.append(
            f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)} LOCATION {_sql_string_literal(location)}"
        )
    _execute_statements(spark, statements)


def _get_table_signatures(
    spark: SparkSession, namespace: str, pattern: re.Pattern
) -> dict[str, str | None]:
    """Map each table in a namespace to the signature that `pattern` extracts from its metadata.

    The value is None if the table is not external or has no matching signature.
    """
    signatures = {}
    for table in spark.sql(
        f"SHOW TABLE EXTENDED IN {quote(namespace)} LIKE '*'"
    ).collect():
        if not table.isTemporary:
            match = "\nType: EXTERNAL\n" in table.information and pattern.search(
                table.information
            )
            signatures[table.tableName] = match[1] if match else None
    return signatures


def _using_clause(format: str, options: dict[str, str]) -> str:
    pairs = ", ".join(
        f"{_sql_string_literal(key)} = {_sql_string_literal(str(options[key]))}"
        for key in options
    )
    return f"USING {quote(format)}" + (f" OPTIONS ({pairs})" if options else "")


def _execute_statements(spark: SparkSession, statements: list[str]) -> None:
    """Execute statements in order, as a single script if SQL scripting is enabled."""
    if len(statements) > 1 and spark.conf.get("spark.sql.scripting.enabled") == "true":
        statements = [f"BEGIN {'; '.join(statements)}; END"]
    for statement in statements:
        spark.sql(statement)


def _sql_string_literal(text: str) -> str:
    """Quote `text` as a SQL literal, escaping `{` to prevent `${name}` variable substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def _batched(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    while batch := list(islice(items, size)):
        yield batch


@lru_cache(_SCHEMA_CACHE_SIZE)
def _parse_stored_columns(
    stored_columns: str | None,
) -> tuple[StructType | None, str | None, str | None]:
    """Parse JSON column metadata into a `(schema, schema_json, ddl)` tuple.

    All three are None if Spark must infer the schema. The DDL is None if a field name might not
    round-trip through SQL.
    """
    columns = json.loads(stored_columns or "null")
    if columns is None or any(column.get("type") is None for column in columns):
        return None, None, None
    fields = [
        {"name": column["name"], "type": json.loads(column["type"])}
        for column in columns
    ]
    schema = StructType.fromJson({"fields": fields})
    ddl = ", ".join(
        f"{quote(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    return schema, schema.json(), None if "struct<" in ddl or "${" in ddl else ddl

"""Apply downloads in order to a persistent lake and catalog, tracking each in a load log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, row_number, when

from tickerlake.operators.columns import to_struct_type, conform_to_schema
from tickerlake.plans.ingest import ingest_members
from tickerlake.sinks.commits import AppendOnlyTables
from tickerlake.sinks.problems import lake_problems_dir, report_problems
from tickerlake.sources.archives import find_damaged_archives
from tickerlake.sources.listing import CONTROL_FOLDER
from tickerlake.workspace import materialize

_LOAD_LOG_SCHEMA = """
    archive_id bigint, member string, dataset string, action string, table_name string,
    registered boolean, rows_before bigint, rows_after bigint, sha256 string
"""


def replay_daily_loads(members: DataFrame, lake: str, prefix: str) -> DataFrame:
    """Load each dataset's pending downloads, oldest first, and return the full load log.

    `members` comes from `check_archives`. The log has one row per table that a download `created`,
    `replaced`, `retired` or left `unchanged`, and one `rejected` row per damaged download. Each
    batch loads the next download of every dataset. A batch is logged only after the lake and
    catalog are updated, so a rerun retries the interrupted batch without repeating earlier ones.
    """
    load_log = AppendOnlyTables(members.sparkSession, f"{lake}/{CONTROL_FOLDER}/loads")
    _record_rejects(members, load_log, lake)
    applied = (
        load_log.read("loads")
        .groupBy("dataset")
        .agg(F.max("archive_id").alias("applied_id"))
    )
    intact = members.filter(col("status") != "damaged")
    pending = (
        intact.select("dataset", "archive_id")
        .distinct()
        .join(applied, "dataset", "left")
    )
    pending = pending.filter("applied_id IS NULL OR archive_id > applied_id")
    window = Window.partitionBy("dataset").orderBy("archive_id")
    previous_id = coalesce(lag("archive_id").over(window), "applied_id")
    batch_columns = {"turn": row_number().over(window), "previous_id": previous_id}
    pending = materialize(pending.withColumns(batch_columns))

    for batch_no in range(1, 1 + (pending.agg(F.max("turn")).first()[0] or 0)):
        batch = pending.filter(col("turn") == batch_no)
        current = intact.join(batch, "archive_id", "semi").withColumn(
            "status", lit("current")
        )
        tables = ingest_members(materialize(current), lake, prefix)
        actions = _plan_load_actions(batch, load_log.read("actions"), tables)
        load_log.append(actions=actions, loads=batch.select("dataset", "archive_id"))
    return load_log.read("actions").drop("sha256")


def _record_rejects(members: DataFrame, load_log: AppendOnlyTables, lake: str) -> None:
    report_problems(find_damaged_archives(members), lake_problems_dir(lake))
    damaged = members.filter(col("status") == "damaged")
    if load_log.exists():
        damaged = damaged.join(load_log.read("actions"), "archive_id", "anti")
    if not load_log.exists() or not damaged.isEmpty():
        rejected = conform_to_schema(
            damaged.withColumn("action", lit("rejected")), _LOAD_LOG_SCHEMA
        )
        load_log.append(
            actions=rejected, loads=damaged.select("dataset", "archive_id").limit(0)
        )


def _plan_load_actions(
    batch: DataFrame, logged_actions: DataFrame, tables: DataFrame
) -> DataFrame:
    """Determine each table's load action by comparing its previous and current state.

    The previous state comes from the load log, which an interrupted run cannot have changed.
    """
    before = logged_actions.filter(col("rows_after").isNotNull()).select(
        col("archive_id").alias("previous_id"),
        "member",
        col("table_name").alias("name_before"),
        col("rows_after").alias("rows_before"),
        col("sha256").alias("sha256_before"),
    )
    after = tables.withColumnRenamed("n_rows", "rows_after")
    joined = batch.join(before, "previous_id").join(
        after, ["dataset", "archive_id", "member"], "full"
    )
    action = (
        when(col("rows_before").isNull(), "created")
        .when(col("rows_after").isNull(), "retired")
        .when(col("sha256") == col("sha256_before"), "unchanged")
        .otherwise("replaced")
    )
    log_columns = {
        "action": action,
        "table_name": coalesce("table_name", "name_before"),
        "registered": coalesce("registered", lit(False)),
    }
    return joined.withColumns(log_columns).select(
        to_struct_type(_LOAD_LOG_SCHEMA).names
    )

"""Data quality checks for source files: schema drift, rejected records and archive changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    floor,
    inline,
    lit,
    lower,
    max_by,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tickerlake.functions.values import is_missing, try_parse_value
from tickerlake.operators.joins import join_lookup
from tickerlake.operators.numbering import number_rows
from tickerlake.operators.versions import has_price_key
from tickerlake.schemas import (
    NUMBER_COLUMNS,
    PRICE_COLUMNS,
    PRICE_FIELDS,
    PRICE_KEY,
    STOCK_TOPIC,
)
from tickerlake.sources.archives import member_blocks
from tickerlake.sources.csv_blocks import BLOCK_BYTES, file_blocks
from tickerlake.sources.csv_records import (
    POSITIONS_PER_BLOCK,
    read_raw_fields,
    is_price_csv,
    is_well_formed,
    read_csv_fields,
)
from tickerlake.workspace import materialize

_EXPECTED_KINDS = {
    "date": "date",
    "string": "text",
    "bigint": "integer",
    "double": "float",
}


def detect_schema_drift(files: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per `absent`, `extra`, `moved` or `mistyped` column of inspected price files.

    A column can be both moved and mistyped. `found_position` and `found_kind` give its actual
    position and type in the file. Files that match the expected schema produce no rows.
    """
    expected_positions = create_map(
        *(
            lit(item)
            for position, field in enumerate(PRICE_FIELDS, 1)
            for header in field.headers
            for item in (header.lower(), position)
        )
    )

    def describe_column(column: Column, index: Column) -> Column:
        return struct(
            try_element_at(expected_positions, lower(column["name"])).alias(
                "usual_position"
            ),
            column["name"].alias("stored_name"),
            (index + 1).alias("found_position"),
            column["kind"].alias("found_kind"),
        )

    def describe_missing(expected_pos: Column) -> Column:
        nulls = (
            lit(None).alias(n) for n in ("stored_name", "found_position", "found_kind")
        )
        return struct(expected_pos.alias("usual_position"), *nulls)

    all_positions = sequence(lit(1), lit(len(PRICE_FIELDS)))
    missing = transform(
        array_except(all_positions, "stored.usual_position"), describe_missing
    )
    columns = files.withColumn("stored", transform("columns", describe_column)).select(
        *keep_columns, inline(concat("stored", missing))
    )

    expected_pos = col("usual_position")
    actual_pos = col("found_position")
    expected_type = try_element_at(
        lit([_EXPECTED_KINDS[f.type] for f in PRICE_FIELDS]), expected_pos
    )
    findings = array(
        when(actual_pos.isNull(), "absent"),
        when(expected_pos.isNull(), "extra"),
        when(actual_pos != expected_pos, "moved"),
        when(col("found_kind") != expected_type, "mistyped"),
    )
    name = coalesce(
        try_element_at(lit(list(PRICE_COLUMNS)), expected_pos), "stored_name"
    )
    return columns.select(
        *keep_columns,
        name.alias("column_name"),
        explode(array_compact(findings)).alias("finding"),
        "found_position",
        "found_kind",
    )


def find_csv_rejects(
    files: DataFrame, file_col: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return every malformed record and unparseable value in a manifest of price CSVs.

    `file_col` is the column that identifies the file, and `record_no` is the 1-based record number
    within it. `problem` is `too_few_fields` or `too_many_fields` for a malformed record, and
    `bad_date` or `bad_number` for a value, which also gets a `column_name` and `raw_value`.
    """
    records = read_raw_fields(file_blocks(files, [file_col], block_bytes), PRICE_FIELDS)
    field_count_error = when(col("extra_fields") < 0, "too_few_fields")
    malformed = array(
        _reject_struct(None, field_count_error.otherwise("too_many_fields"), None)
    )
    parse_errors = []
    for field in PRICE_FIELDS:
        if field.type != "string":
            raw_value = col(field.name)
            problem = "bad_date" if field.type == "date" else "bad_number"
            is_invalid = (
                ~is_missing(raw_value) & try_parse_value(raw_value, field.type).isNull()
            )
            parse_errors.append(
                when(is_invalid, _reject_struct(field.name, problem, raw_value))
            )
    findings = when(is_well_formed(), array(*parse_errors)).otherwise(malformed)
    rejects = records.select(
        file_col,
        floor(col("position") / POSITIONS_PER_BLOCK).cast("int").alias("block_no"),
        (col("position") % POSITIONS_PER_BLOCK).alias("record_index"),
        inline(findings),
    )

    # Only multi-block files are read again, to compute each block's record offset.
    blocks = file_blocks(
        files.filter(col("size_bytes") > block_bytes), [file_col], block_bytes
    )
    counts = blocks.summarise(
        lambda b: {"n": len(b.texts) + len(b.malformed)}, "n bigint"
    )
    records_before = F.sum("n").over(
        Window.partitionBy(file_col).orderBy("block_no")
    ) - col("n")
    offsets = counts.withColumn("records_before", records_before).hint("shuffle_hash")
    record_no = coalesce("records_before", lit(0)) + col("record_index") + 1
    return (
        rejects.dropna(subset=["problem"])
        .join(offsets, [file_col, "block_no"], "left")
        .select(
            file_col,
            record_no.alias("record_no"),
            "column_name",
            "problem",
            "raw_value",
        )
    )


def _reject_struct(
    column_name: str | None, problem: Column | str, raw_value: Column | None
) -> Column:
    values = {"column_name": column_name, "problem": problem, "raw_value": raw_value}
    return struct(
        *(lit(value).cast("string").alias(name) for name, value in values.items())
    )


def diff_archives(members: DataFrame) -> DataFrame:
    """Return the keys `added`, `removed` or `restated` between consecutive intact stock archives.

    `members` comes from `check_archives`. The last record per key in each archive is used, and
    `changed_columns` lists the numeric columns that differ for a restated key. Each archive is
    read once and compared with both the previous and the next archive in a single shuffle.
    """
    intact = members.filter(
        (col("status") != "damaged") & (col("topic") == STOCK_TOPIC)
    )
    price_members = join_lookup(
        intact.filter(is_price_csv("member")), _adjacent_archives(intact), "archive_id"
    )
    blocks = member_blocks(
        price_members, ["dataset", "member", "previous_id", "archive_id", "next_id"]
    )

    def build_pair(earlier_col: str, later_col: str) -> Column:
        return struct(
            col(later_col).alias("later_id"),
            col(earlier_col).alias("earlier_archive_id"),
            lit(later_col == "archive_id").alias("is_later"),
        )

    def get_last_values(include: Column) -> Column:
        return max_by(
            struct(*NUMBER_COLUMNS), when(include, struct("member", "position"))
        )

    pairs = array(
        build_pair("previous_id", "archive_id"), build_pair("archive_id", "next_id")
    )
    compared = (
        read_csv_fields(blocks, PRICE_FIELDS)
        .select("*", inline(pairs))
        .dropna(subset=["later_id", "earlier_archive_id"])
        .filter(has_price_key())
        .groupBy("later_id", *PRICE_KEY, "dataset", "earlier_archive_id")
        .agg(
            get_last_values(~col("is_later")).alias("old"),
            get_last_values(col("is_later")).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    in_both = old.isNotNull() & new.isNotNull()
    kind = when(in_both, "restated").when(old.isNull(), "added").otherwise("removed")
    changed = [
        when(in_both & ~old[name].eqNullSafe(new[name]), name)
        for name in NUMBER_COLUMNS
    ]
    return (
        compared.filter(~old.eqNullSafe(new))
        .withColumns(
            {"change_kind": kind, "changed_columns": array_compact(array(*changed))}
        )
        .withColumnRenamed("later_id", "archive_id")
        .drop("old", "new")
    )


def _adjacent_archives(members: DataFrame) -> DataFrame:
    """Return each archive's `previous_id` and `next_id`, skipping single-archive datasets."""
    archives = members.select("dataset", "archive_id").distinct()
    numbered = linked = number_rows(archives, ["dataset"], ["archive_id"])
    for name, offset in (("previous_id", 1), ("next_id", -1)):
        shifted = numbered.select(
            "dataset",
            (col("row_no") + offset).alias("row_no"),
            col("archive_id").alias(name),
        )
        linked = linked.join(shifted, ["dataset", "row_no"], "left")
    return materialize(
        linked.select("archive_id", "previous_id", "next_id").dropna(thresh=2)
    )


def dataset_freshness(members: DataFrame) -> DataFrame:
    """Report whether the latest archive of each dataset in `check_archives` has new content.

    `state` is `fresh` if it does, and `stalled` if its members are identical to those of an
    earlier archive, regardless of packaging. If it is corrupt, the state is `behind`, or
    `unusable` when there is no intact archive to fall back on.
    """
    status = col("status")
    archive_id = col("archive_id")
    # Member names are unique within an archive, so their hashes do not cancel out in the XOR.
    fingerprint = bit_xor(when(status != "damaged", xxhash64("member", "sha256")))
    archives = members.groupBy("dataset", archive_id, status).agg(
        fingerprint.alias("content")
    )
    current_id = F.max(when(status == "current", archive_id)).alias("current_id")
    versions = archives.groupBy("dataset", "content").agg(
        count("*").alias("copies"), F.max(archive_id).alias("newest_id"), current_id
    )
    state = (
        when(F.max("current_id").isNull(), "unusable")
        .when(F.max("current_id") < F.max("newest_id"), "behind")
        .when(max_by("copies", "newest_id") > 1, "stalled")
        .otherwise("fresh")
    )
    return versions.groupBy("dataset").agg(
        F.sum("copies").alias("n_downloads"),
        F.sum(when(col("content").isNull(), col("copies")).otherwise(0)).alias(
            "n_damaged"
        ),
        count("content").alias("n_versions"),
        F.max("current_id").alias("current_archive_id"),
        state.alias("state"),
    )

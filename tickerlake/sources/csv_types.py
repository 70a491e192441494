"""Infer column types per CSV file and cast its blocks to those types."""

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    forall,
    lit,
    size,
    transform,
    when,
)

from tickerlake.functions.values import INTEGER_PATTERN, NULL_MARKERS, NUMBER_PATTERN
from tickerlake.schemas import ARROW_TYPES
from tickerlake.sources.csv_blocks import Block

PROFILE_SCHEMA = "column_types array<string>, n_malformed bigint"

# Candidate types for inference, narrowest first, with the regex their values must match.
_TYPE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    "boolean": "true|false",
    "date": "(?:[1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}",
}
_NULL_TYPE = "void"


def profile_block(block: Block) -> dict:
    """Return a `PROFILE_SCHEMA` row with types inferred from this block only. Runs in a task."""
    types = [infer_column_type(column) for column in block.texts.columns]
    return {"column_types": types, "n_malformed": len(block.malformed)}


def merge_block_profiles(
    block_profiles: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Aggregate block profiles into one `PROFILE_SCHEMA` row per file.

    Each column gets the first of bigint, double, boolean and date that fits all its values in that
    file, falling back to string. Null markers are ignored.
    """
    file_profiles = block_profiles.groupBy(*file_keys).agg(
        collect_set("column_types").alias("findings"),
        F.sum("n_malformed").alias("n_malformed"),
    )

    def merge_column_types(_, i):
        return resolve_common_type(transform("findings", lambda types: types[i]))

    column_types = transform(col("findings")[0], merge_column_types)
    return file_profiles.withColumn("column_types", column_types).drop("findings")


def resolve_common_type(block_types: Column, if_no_values: str = _NULL_TYPE) -> Column:
    """Return a column's common type, given an array of its per-block types."""
    non_null_types = array_except(block_types, lit([_NULL_TYPE]))
    is_numeric = forall(non_null_types, lambda name: name.isin("bigint", "double"))
    return (
        when(size(non_null_types) == 0, if_no_values)
        .when(size(non_null_types) == 1, non_null_types[0])
        .when(is_numeric, "double")
        .otherwise("string")
    )


def cast_block(block: Block, column_types: list[str]) -> pa.Table:
    """Cast a block to its file's inferred types. String columns keep markers like `NA` as is."""
    columns = []
    for column, type_name in zip(block.texts.columns, column_types):
        null_markers = pa.array([""] if type_name == "string" else NULL_MARKERS)
        values = pc.if_else(
            pc.is_in(column, null_markers), pa.scalar(None, pa.string()), column
        )
        columns.append(
            _cast(values, type_name) if type_name in _TYPE_PATTERNS else values
        )
    return pa.table(columns, names=block.column_names)


def infer_column_type(
    column: pa.ChunkedArray, null_markers: Sequence[str] = NULL_MARKERS
) -> str:
    """Return the narrowest type that fits every value in a string column, ignoring null markers."""
    values = column.filter(pc.invert(pc.is_in(column, pa.array(null_markers))))
    if len(values) == 0:
        return _NULL_TYPE
    first = values[0].as_py()
    candidates = (
        name for name, pattern in _TYPE_PATTERNS.items() if re.fullmatch(pattern, first)
    )
    return next(
        (name for name in candidates if _all_match_type(values, name)), "string"
    )


def _all_match_type(values: pa.ChunkedArray, type_name: str) -> bool:
    """Check values against the type's regex, then cast to catch int64 overflow and invalid dates."""
    if not pc.all(
        pc.match_substring_regex(values, rf"\A(?:{_TYPE_PATTERNS[type_name]})\z")
    ).as_py():
        return False
    try:
        _cast(values, type_name)
    except pa.ArrowInvalid:
        return False
    return True


def _cast(values: pa.ChunkedArray, type_name: str) -> pa.ChunkedArray:
    trimmed = pc.ascii_ltrim(values, "+") if type_name == "bigint" else values
    return trimmed.cast(ARROW_TYPES[type_name])

"""Renaming, casting and deriving columns."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when, year
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from tickerlake.functions.names import quote
from tickerlake.functions.values import DATE_FORMATS, try_parse_date
from tickerlake.schemas import PUBLISHED_NAMES

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def to_struct_type(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def normalize_columns(
    df: DataFrame, aliases: Mapping[str, str] = PUBLISHED_NAMES
) -> DataFrame:
    """Rename columns that match `aliases` case-insensitively, leaving the others unchanged."""
    alias_lookup = {alias.lower(): name for alias, name in aliases.items()}
    names = [alias_lookup.get(column.lower(), column) for column in df.columns]
    name_counts = Counter(name.lower() for name in names)
    conflicts = [
        column
        for column, name in zip(df.columns, names)
        if name_counts[name.lower()] > 1
    ]
    if conflicts:
        raise ValueError(f"Columns {conflicts} would get the same name")
    return df.toDF(*names)


def cast_columns(
    df: DataFrame, schema: StructType | str, on_error: str = "null"
) -> DataFrame:
    """Select the schema's columns in order and cast them to its types.

    Invalid or overflowing values never wrap around: they become null with `on_error="null"`
    and fail the job with `"raise"`.
    """
    if on_error not in ("null", "raise"):
        raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")
    columns = []
    for field in to_struct_type(schema):
        original = col(quote(field.name))
        value = original.try_cast(field.dataType)
        if on_error == "raise":
            error_prefix = lit(
                f"{field.name} cannot be {field.dataType.simpleString()}: "
            )
            cast_error = raise_error(concat(error_prefix, original.cast("string")))
            value = when(original.isNotNull() & value.isNull(), cast_error).otherwise(
                value
            )
        columns.append(value.alias(field.name))
    return df.select(columns)


def parse_date(
    df: DataFrame, column: str, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse a string or integer column as a date. Unparseable values become null."""
    formats = [formats] if isinstance(formats, str) else formats
    return df.withColumn(
        column, try_parse_date(col(quote(column)).cast("string"), formats)
    )


def add_year(
    df: DataFrame, column: str = "trade_date", name: str = "trade_year"
) -> DataFrame:
    """Add the calendar year of a date column; null for a null date."""
    return df.withColumn(name, year(quote(column)))


def conform_to_schema(
    df: DataFrame, schema: StructType | str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Cast `df` to `schema`, filling missing columns with null and parsing mistyped dates."""
    schema = to_struct_type(schema)
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    for field in schema:
        source_type = source_types.get(field.name.lower())
        if source_type is None:
            df = df.withColumn(field.name, lit(None))
        elif field.dataType == DateType() and not isinstance(source_type, _TIME_TYPES):
            df = parse_date(df, field.name, date_formats)
    return cast_columns(df, schema)

"""Strict parsers for numeric and date strings. Unparseable values become null.

Spark's built-in casts are too lenient for input files: they accept ` 5 `, `5d`, `NaN` and
`2021-1`. Each parser therefore validates the format first. None depends on ANSI mode.
"""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, try_to_date, when

# Date formats used in input files, and their placeholders for missing numbers and dates.
DATE_FORMATS = ("yyyy-MM-dd", "yyyyMMdd")
NULL_MARKERS = ("", "NA", "null")

INTEGER_PATTERN = "[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

_FIXED_WIDTH_FORMAT = re.compile(r"(?:(?:yyyy|MM(?!M)|dd)[-/.]?){3}")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_missing(text: Column) -> Column:
    """Check whether a numeric or date string is null or one of the `NULL_MARKERS`."""
    return text.isNull() | text.isin(*NULL_MARKERS)


def read_number(text: Column) -> Column:
    """Parse a double from digits with an optional sign, fraction and exponent."""
    return when(_matches_pattern(text, NUMBER_PATTERN), text.try_cast("double"))


def try_parse_integer(text: Column) -> Column:
    """Parse a bigint from optionally signed digits. Values that overflow 64 bits become null."""
    return when(_matches_pattern(text, INTEGER_PATTERN), text.try_cast("bigint"))


def read_whole_number(text: Column) -> Column:
    """Parse a bigint from any integer-valued number, such as `1200`, `1200.0` or `1.2e3`."""
    decimal_value = text.try_cast("decimal(38,18)")
    is_integral = (read_number(text) % 1 == 0) & (decimal_value % 1 == 0)
    return coalesce(
        try_parse_integer(text), when(is_integral, decimal_value.try_cast("bigint"))
    )


def try_parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid calendar date using the first matching format in `formats`."""
    candidates = []
    for date_format in formats:
        parsed_date = try_to_date(text, date_format)
        if _FIXED_WIDTH_FORMAT.fullmatch(date_format):
            pattern = re.sub(
                "[yMd]", "[0-9]", re.escape(date_format).replace("yyyy", "(?!0000)yyyy")
            )
            parsed_date = when(_matches_pattern(text, pattern), parsed_date)
        candidates.append(parsed_date)
    return coalesce(*candidates)


def try_parse_value(
    text: Column, type_name: str, date_formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Parse text as a `string`, `double`, `bigint` or `date`. Empty strings always become null."""
    if type_name == "string":
        return when(text != "", text)
    if type_name == "date":
        return try_parse_date(text, date_formats)
    return {"double": read_number, "bigint": read_whole_number}[type_name](text)


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this pushes down to the Parquet scan."""
    return reduce(operator.and_, (col(col_name).isNotNull() for col_name in col_names))


def positive_or_null(col_name: str) -> Column:
    """Replace non-positive values with null, since a zero or negative price is invalid."""
    return when(col(col_name) > 0, col(col_name))


def clip(value: Column, limit: float) -> Column:
    """Clip the value to `[-limit, limit]`, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)

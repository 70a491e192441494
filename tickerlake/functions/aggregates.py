"""Aggregates with fixed-size buffers, so Spark can combine groups of any size before the shuffle."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    dayofyear,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    struct,
    when,
)

_WORDS_PER_YEAR = 6


def _order_key_if_not_null(value: Column, order_by: tuple[str, ...]) -> Column:
    return when(
        value.isNotNull(), col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    )


def first_non_null(value: Column, *order_by: str) -> Column:
    """Return the group's first non-null value, ordered by the `order_by` columns."""
    return min_by(value, _order_key_if_not_null(value, order_by))


def last_non_null(value: Column, *order_by: str) -> Column:
    """Return the group's last non-null value, ordered by the `order_by` columns."""
    return max_by(value, _order_key_if_not_null(value, order_by))


def bit_mask(position: Column) -> Column:
    """Return the mask for a bitmap position within its 64-bit word (word index `position >> 6`)."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(position, 64).cast("int")
    )


def count_distinct_days_in_year(date_col: str) -> Column:
    """Return the exact distinct date count for a group that lies within one calendar year.

    Uses a bitmap of six 64-bit words to avoid the extra shuffle of a distinct count.
    """
    day_of_year = dayofyear(date_col)
    mask = bit_mask(day_of_year)
    bit_counts = (
        bit_count(
            bit_or(when(shiftright(day_of_year, 6) == word_idx, mask).otherwise(0))
        )
        for word_idx in range(_WORDS_PER_YEAR)
    )
    return sum_columns(bit_counts).cast("bigint")


def has_multiple_values(value: Column | str) -> Column:
    """Check whether the group has at least two distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def sum_columns(columns) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, columns)

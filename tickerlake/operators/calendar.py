"""Trading sessions, periods and event days. These scale with the calendar, not the price table."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_sub,
    desc,
    explode,
    last_day,
    least,
    lit,
    sequence,
    trunc,
    weekday,
    when,
)


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive, or null if the range is empty."""
    return when(start <= end, sequence(start, end))


def in_months_of(df: DataFrame) -> Column:
    """Build a predicate matching any `trade_date` in a month present in `df`.

    The months are collected to the driver and expressed as date ranges, so predicate pushdown
    skips all other months when scanning files sorted by date.
    """
    month_start = trunc("trade_date", "month")
    month_end = last_day("trade_date")
    months = df.select(month_start.alias("first"), month_end.alias("last"))
    ranges = []
    for start, end in sorted(months.dropna().distinct().collect()):
        is_adjacent = ranges and (start - ranges[-1][1]).days == 1
        ranges.append((ranges.pop()[0] if is_adjacent else start, end))
    return reduce(
        operator.or_, (col("trade_date").between(*r) for r in ranges), lit(False)
    )


def mark_sessions(df: DataFrame, date_col: str, holidays: DataFrame) -> DataFrame:
    """Add `is_session`, which is true when `date_col` is a weekday and not a holiday."""
    holiday_flags = holidays.select(
        col("holiday_date").alias(date_col), lit(True).alias("_closed")
    )
    # Safe to broadcast: at most one row per calendar day.
    flagged = df.join(broadcast(holiday_flags.distinct()), date_col, "left")
    is_session = (weekday(date_col) < 5) & col("_closed").isNull()
    return flagged.select(*df.columns, is_session.alias("is_session"))


def session_calendar(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build a trading calendar with one `trade_date` row per day in the date range of `prices`.

    `session_no` is the running count of sessions up to and including the date. `session_before`
    and `session_after` are the previous and next session dates.
    """
    date_span = prices.agg(
        date_range(F.min("trade_date"), F.max("trade_date")).alias("days")
    )
    days = mark_sessions(
        date_span.select(explode("days").alias("trade_date")), "trade_date", holidays
    )
    session_date = when(col("is_session"), col("trade_date"))
    asc_window = Window.orderBy("trade_date")
    desc_window = Window.orderBy(desc("trade_date"))
    preceding_frame = (Window.unboundedPreceding, -1)
    return days.withColumns(
        {
            "session_no": count(session_date).over(asc_window),
            "session_before": F.max(session_date).over(
                asc_window.rowsBetween(*preceding_frame)
            ),
            "session_after": F.min(session_date).over(
                desc_window.rowsBetween(*preceding_frame)
            ),
        }
    )


def explode_event_days(
    events: DataFrame, prices: DataFrame, lead_days: int = 0
) -> DataFrame:
    """Explode each event into one row per `trade_date`, turning range joins into equi-joins.

    Dates run from `lead_days` before the event's start to its end, capped at the last price date.
    """
    last_price_day = prices.agg(F.max("trade_date")).scalar()
    capped_events = events.withColumn("end_date", least("end_date", last_price_day))
    days = date_range(date_sub("start_date", lead_days), col("end_date"))
    return capped_events.withColumn("trade_date", explode(days))

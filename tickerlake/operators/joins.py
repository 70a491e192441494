"""Joins of prices to companies and other lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tickerlake.operators.skew import hot_key_predicate
from tickerlake.operators.versions import latest_companies
from tickerlake.workspace import estimated_bytes

_MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame's rows and add a broadcast hint if it is within the row limit."""
    return broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `facts` to a lookup table (inner, left, semi or anti).

    Lookup tables such as companies grow with the market. Spark broadcasts them while they fit
    within `spark.sql.autoBroadcastJoinThreshold`. Above that, both sides are shuffled, except for
    fact rows with hot keys, which use a broadcast join against just those keys' lookup rows.
    Adaptive query execution alone is not enough, because it does not split skewed partitions
    when one side of the join is an aggregation.
    """
    on = _as_list(on)
    is_hot = None if fits_broadcast_threshold(lookup) else hot_key_predicate(facts, on)
    if is_hot is None:
        return facts.join(lookup, on, how)
    hot_lookup = broadcast_if_small(lookup.filter(is_hot))
    non_hot_joined = facts.filter(~is_hot).join(lookup, on, how)
    return non_hot_joined.unionByName(facts.filter(is_hot).join(hot_lookup, on, how))


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the named columns using null-safe equality (inner, left, semi or anti)."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def drop_overlapping_columns(
    dimension: DataFrame, facts: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Drop the non-key columns of `dimension` that also appear in `facts`."""
    overlap = {name.lower() for name in facts.columns} - {
        name.lower() for name in _as_list(on)
    }
    return dimension.drop(
        *(name for name in dimension.columns if name.lower() in overlap)
    )


def join_metadata(
    prices: DataFrame,
    companies: DataFrame,
    on: str | Sequence[str] = "symbol",
    how: str = "inner",
) -> DataFrame:
    """Join prices to company metadata by symbol, keeping the `series` column from `prices`.

    Null and unmatched symbols are dropped unless `how="left"`. Duplicate company rows fan out
    the matching price rows.
    """
    return join_lookup(prices, drop_overlapping_columns(companies, prices, on), on, how)


def prices_with_industry(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Add each symbol's current industry (null if unknown), preserving the row count."""
    return join_lookup(
        prices, latest_companies(companies, "industry"), "symbol", "left"
    )


def with_industry(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the current industry without skew handling, for at most one row per symbol and day."""
    return df.join(latest_companies(companies, "industry"), "symbol", "left")


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold

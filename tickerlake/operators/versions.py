"""Deduplicate repeated and corrected records by keeping the latest version of each key.

These functions use aggregations rather than windows, so partial aggregation reduces a key with
many versions to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from tickerlake.functions.values import all_not_null
from tickerlake.operators.sieves import split_by_bloom_filter
from tickerlake.schemas import NUMBER_COLUMNS, PRICE_KEY
from tickerlake.workspace import materialize


def latest_values(columns: Sequence[str], version: str | Column) -> list[Column]:
    """Build aggregates that select `columns` from the highest-version row, including its nulls.

    Rows with the same version must be identical, or the values could come from different rows.
    """
    return [max_by(name, version).alias(name) for name in columns]


def has_price_key() -> Column:
    """Return a predicate for rows with a non-null symbol, series and trade date."""
    return all_not_null(*PRICE_KEY)


def standing_prices(prices: DataFrame, version: str = "row_id") -> DataFrame:
    """Return the price record with the highest `version` per symbol, series and trade date."""
    return (
        prices.filter(has_price_key())
        .groupBy(*PRICE_KEY)
        .agg(*latest_values(NUMBER_COLUMNS, version), F.max(version).alias(version))
    )


def latest_prices_prefiltered(prices: DataFrame) -> DataFrame:
    """Deduplicate like `standing_prices`, but without shuffling most rows.

    Intended for callers that need every column. Duplicate keys are found eagerly from the key
    columns alone. Rows with unique keys pass through unchanged.
    """
    valid = prices.filter(has_price_key())
    duplicate_keys = materialize(
        valid.groupBy(*PRICE_KEY).count().filter(col("count") > 1)
    )
    candidates, unique = split_by_bloom_filter(valid, duplicate_keys, PRICE_KEY)
    deduplicated = standing_prices(candidates)
    return deduplicated.unionByName(unique.select(deduplicated.columns))


def latest_companies(companies: DataFrame, *columns: str) -> DataFrame:
    """Return one row per symbol, with `columns` from its most recently loaded metadata row."""
    valid = companies.filter(col("symbol").isNotNull())
    return valid.groupBy("symbol").agg(*latest_values(columns, "meta_id"))

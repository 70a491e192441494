"""Resolve symbol renames so that a company's history includes rows under its former symbols."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, max_by, when

from tickerlake.operators.graphs import resolve_chains
from tickerlake.operators.joins import join_lookup
from tickerlake.operators.numbering import number_rows
from tickerlake.operators.versions import latest_companies
from tickerlake.workspace import materialize


def resolve_symbol_chains(symbol_changes: DataFrame) -> DataFrame:
    """Resolve each `old_symbol` to its `current_symbol`, with the number of renames in `n_hops`.

    Uses the latest valid change record for each symbol. `status` is `resolved`, or `cycle` if the
    chain runs into a cycle, in which case `current_symbol` is null.
    """
    valid_changes = symbol_changes.filter(col("old_symbol") != col("new_symbol"))
    edges = valid_changes.groupBy(col("old_symbol").alias("source")).agg(
        max_by("new_symbol", "change_id").alias("target")
    )
    return resolve_chains(edges).select(
        col("source").alias("old_symbol"),
        col("target").alias("current_symbol"),
        col("hops").cast("int").alias("n_hops"),
        when(col("target").isNull(), "cycle").otherwise("resolved").alias("status"),
    )


def build_history_across_renames(
    prices: DataFrame, companies: DataFrame, symbol_changes: DataFrame
) -> DataFrame:
    """Return distinct price rows mapped to their `current_symbol` and numbered across renames.

    Price rows use the symbol as of the trade date, but the metadata has only the latest symbol, so
    a direct join would drop all rows from before a rename. `traded_as` holds the original symbol.
    """
    symbol_mapping = resolve_symbol_chains(symbol_changes).select(
        col("old_symbol").alias("traded_as"), "current_symbol"
    )
    company_metadata = latest_companies(companies, "company_name", "industry")
    price_columns = ["trade_date", "series", "close_price"]
    source_prices = prices.select(
        "row_id", col("symbol").alias("traded_as"), *price_columns
    )
    resolved_prices = join_lookup(
        source_prices, symbol_mapping, "traded_as", "left"
    ).withColumn("current_symbol", coalesce("current_symbol", "traded_as"))
    company_lookup = company_metadata.withColumnRenamed("symbol", "current_symbol")
    enriched_prices = join_lookup(
        materialize(resolved_prices.distinct()), company_lookup, "current_symbol"
    )
    numbered = number_rows(
        enriched_prices, ["current_symbol"], ["trade_date", "row_id"]
    )
    row_no = col("row_no").cast("int")
    return numbered.select(
        "row_id",
        "current_symbol",
        "traded_as",
        row_no,
        *price_columns,
        "company_name",
        "industry"
    )

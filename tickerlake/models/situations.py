"""Cluster stock-years by price performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, max_by, min_by

from tickerlake.models.clustering import k_means
from tickerlake.operators.columns import add_year
from tickerlake.workspace import materialize


def cluster_stock_years(bars: DataFrame, k: int = 5, min_bars: int = 20) -> DataFrame:
    """Group stock-years into `k` clusters by growth and spread, numbered by ascending growth.

    `growth` is the log ratio of the last close to the first, and `spread` is the log ratio of the
    highest close to the lowest.
    """
    close = col("close_price")
    yearly_stats = (
        add_year(bars)
        .groupBy("symbol", "trade_year")
        .agg(
            log(max_by(close, "trade_date") / min_by(close, "trade_date")).alias(
                "growth"
            ),
            log(F.max(close) / F.min(close)).alias("spread"),
            count("*").alias("n_bars"),
        )
    )
    eligible_years = materialize(
        yearly_stats.filter(col("n_bars") >= min_bars).drop("n_bars")
    )
    return k_means(eligible_years, ["growth", "spread"], k)

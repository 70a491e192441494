"""Approximate price statistics based on sketches and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    shiftright,
    sqrt,
    trunc,
    xxhash64,
)

from tickerlake.functions.aggregates import bit_mask
from tickerlake.operators.columns import add_year
from tickerlake.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    prices_with_industry,
)
from tickerlake.operators.numbering import number_rows
from tickerlake.workspace import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A sketch of 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def return_quantiles(
    prices: DataFrame,
    companies: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate daily return percentiles per industry and year, with rank error <= 1/`accuracy`."""
    valid_prices = add_year(prices).filter(
        col("trade_date").isNotNull()
        & (col("close_price") > 0)
        & (col("prev_close") > 0)
    )
    daily_return = col("close_price") / col("prev_close") - 1
    quantiles = percentile_approx(
        daily_return, [pct / 100 for pct in percentiles], accuracy
    )
    stats = (
        prices_with_industry(valid_prices, companies)
        .groupBy("industry", "trade_year")
        .agg(count("*").alias("n_moves"), quantiles.alias("quantiles"))
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return stats.select(
        "*", explode(by_percentile).alias("pct", "quantile_value")
    ).select("industry", "trade_year", "pct", "n_moves", "quantile_value")


def monthly_symbol_sketches(prices: DataFrame) -> DataFrame:
    """Return each month's count of traded rows and a HyperLogLog `sketch` of their symbols."""
    traded = prices.filter(
        col("trade_date").isNotNull() & (col("symbol") != "") & (col("volume") > 0)
    )
    return traded.groupBy(trunc("trade_date", "month").alias("month_start")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("symbol", _SKETCH_BITS).alias("sketch"),
    )


def estimate_active_symbols(sketches: DataFrame) -> DataFrame:
    """Estimate distinct traded symbols per month, per year and overall from monthly sketches."""
    labels = {
        "month": date_format("month_start", "yyyy-MM"),
        "year": date_format("month_start", "yyyy"),
        "all": lit("all"),
    }
    periods = map_from_arrays(lit(list(labels)), array(*labels.values()))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.select("*", explode(periods).alias("grain", "period_label"))
        .groupBy("grain", "period_label")
        .agg(F.sum("n_rows").alias("n_rows"), estimate.alias("approx_symbols"))
    )


def stratified_sample(
    prices: DataFrame,
    companies: DataFrame,
    one_in_n: int = 100,
    seed: int = 0,
    margin: float = 5.0,
) -> DataFrame:
    """Sample exactly 1/`one_in_n` of the loaded rows, rounded up, per industry and year.

    Each stratum keeps the rows with the lowest `row_id` hashes, so the sample depends only on the
    data and the `seed`. Only rows with hashes up to slightly above the expected cutoff are ranked
    (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013). If any stratum has too
    few candidates, `margin` (in standard deviations) is increased and the filter is retried.
    """
    strata = ["industry", "trade_year"]
    output_cols = ["row_id", "symbol", "trade_date", "close_price"]
    rows = add_year(prices_with_industry(prices.select(output_cols), companies))
    # Rows loaded together have adjacent IDs, so packing them into bitmaps reduces the shuffle.
    id_counts = rows.groupBy(*strata, shiftright("row_id", 6)).agg(
        bit_count(bit_or(bit_mask(col("row_id")))).alias("n_ids")
    )
    sizes = materialize(
        id_counts.groupBy(strata).agg(F.sum("n_ids").alias("stratum_rows"))
    )

    quota = ceil(col("stratum_rows") / one_in_n)
    with_sizes = join_null_safe(rows, broadcast_if_small(sizes), strata)
    hashed = with_sizes.withColumn("lot", xxhash64("row_id", lit(seed)))
    while True:
        threshold = (quota + margin * sqrt(quota) + margin**2) / col("stratum_rows")
        candidates = materialize(
            hashed.filter(col("lot") / 2.0**64 + 0.5 <= threshold).distinct()
        )
        full_strata = (
            candidates.groupBy(*strata, "stratum_rows")
            .count()
            .filter(col("count") >= quota)
        )
        if join_null_safe(
            sizes, full_strata.select(strata), strata, "left_anti"
        ).isEmpty():
            break
        margin = 2 * margin + 1
    ranked = number_rows(candidates, strata, ["lot", "row_id"], "lot_no")
    sampled = number_rows(
        ranked.filter(col("lot_no") <= quota), strata, ["row_id"], "draw_no"
    )
    return sampled.select(
        *strata, col("draw_no").cast("int"), "stratum_rows", *output_cols
    )

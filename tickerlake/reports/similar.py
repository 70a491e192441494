"""Nearest-neighbor search for similar earlier stock-years and their next-year returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log2,
    percentile,
    sequence,
    shiftleft,
    struct,
    when,
)

from tickerlake.operators.numbering import number_rows, top_k_rows
from tickerlake.reports.yearly import stock_years
from tickerlake.workspace import materialize

_NUM_CURVES = 3
_GRID_CELLS = 1 << 30
# (shift, mask) pairs for Morton encoding. Each step splits a coordinate's bit groups in half,
# until adjacent bits are separated by a zero.
_BIT_INTERLEAVE_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def stock_year_features(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute yearly `ret`, `swing` and `next_ret` for each stock in `companies`.

    `swing` is the year's high-low range divided by its opening price.
    """
    swing = (col("highest") - col("lowest")) / col("first_open")
    yearly = (
        stock_years(prices)
        .select("symbol", "trade_year", "ret", swing.alias("swing"))
        .dropna()
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_year")
    has_next_year = lead("trade_year").over(symbol_window) == col("trade_year") + 1
    features = yearly.withColumn(
        "next_ret", when(has_next_year, lead("ret").over(symbol_window))
    )
    return materialize(features.join(companies.select("symbol").distinct(), "symbol"))


def find_similar_years(
    features: DataFrame, symbol: str | None = None, year: int | None = None, k: int = 5
) -> DataFrame:
    """Find the exact `k` nearest neighbors of one target stock-year among earlier years.

    The target is `symbol` in `year`. If either is omitted, the latest matching year is selected,
    then the stock with the highest return.
    """
    targets = features if symbol is None else features.filter(col("symbol") == symbol)
    targets = targets if year is None else targets.filter(col("trade_year") == year)
    selected_target = targets.orderBy(desc("trade_year"), desc("ret"), "symbol").limit(
        1
    )
    target = col("target")
    candidates = (
        features.withColumn(
            "target", selected_target.select(struct(*features.columns)).scalar()
        )
        .filter(col("trade_year") < target["trade_year"])
        .select(
            target["symbol"].alias("target_symbol"),
            target["trade_year"].alias("target_year"),
            "symbol",
            "trade_year",
            "ret",
            "swing",
            _squared_distance_to(target).alias("distance"),
            "next_ret",
        )
    )
    nearest = top_k_rows(candidates, k, ["distance", "symbol", "trade_year"])
    return nearest.select("place", *candidates.columns)


def find_approx_similar_years(features: DataFrame, k: int = 5) -> DataFrame:
    """Find each stock-year's `k` approximate nearest neighbors among earlier years.

    To avoid a quadratic all-pairs comparison, each year's candidates are sorted along several
    shifted Z-order curves, which tend to preserve locality. Each stock-year is compared with the
    `2k` candidates on either side of its position on each curve (Zhang, Li and Jestes, "Efficient
    Parallel kNN Joins for Large Data in MapReduce", 2012).

    The matches are nearly always the true nearest neighbors. Distances are exact, and a stock-year
    always gets `k` matches if enough candidates exist.
    """
    points = _with_z_order(features)
    last_year = features.agg(F.max("trade_year")).scalar()
    exploded = points.withColumn("last_year", last_year).withColumn(
        "for_year", explode(sequence("trade_year", "last_year"))
    )
    exploded = exploded.withColumn("is_target", col("for_year") == col("trade_year"))
    partition_cols = ["for_year", "curve"]
    order_cols = ["z", "trade_year", "symbol"]
    numbered_all = materialize(
        number_rows(exploded, partition_cols, order_cols, "no_among_all")
    )
    numbered = materialize(
        number_rows(numbered_all, [*partition_cols, "is_target"], order_cols, "no")
    )

    candidates_before = col("no_among_all") - col("no")
    neighbor_positions = sequence(
        candidates_before - 2 * k + 1, candidates_before + 2 * k
    )
    probes = numbered.filter("is_target").withColumn("no", explode(neighbor_positions))
    candidates = numbered.filter(~col("is_target")).select(
        *partition_cols, "no", struct(*features.columns).alias("match")
    )
    match = col("match")
    pairs = probes.join(candidates, [*partition_cols, "no"]).select(
        "symbol",
        "trade_year",
        match["symbol"].alias("match_symbol"),
        match["trade_year"].alias("match_year"),
        _squared_distance_to(match).alias("distance"),
        match["next_ret"].alias("next_ret"),
    )
    target_key = ["symbol", "trade_year"]
    distinct_pairs = pairs.repartition(*target_key).distinct()
    nearest = top_k_rows(
        distinct_pairs, k, ["distance", "match_symbol", "match_year"], target_key
    )
    return nearest.select(
        *target_key, "place", "match_symbol", "match_year", "distance", "next_ret"
    )


def _squared_distance_to(other: Column) -> Column:
    ret_diff = col("ret") - other["ret"]
    swing_diff = col("swing") - other["swing"]
    return ret_diff * ret_diff + swing_diff * swing_diff


def _with_z_order(features: DataFrame) -> DataFrame:
    """Return one row per point and `curve`, with the point's Z-order value in `z`.

    The grid spans a power of two well above the 99th percentile of feature magnitudes, so a few
    extreme outliers cannot reduce its resolution. Such outliers are clamped to the grid boundary.
    """
    log_magnitude = ceil(log2(greatest(F.abs("ret"), F.abs("swing"))))
    half_span = F.pow(2.0, coalesce(ceil(percentile(log_magnitude, 0.99)), lit(0)) + 6)
    points = features.withColumn("half_span", features.agg(half_span).scalar())
    points = points.withColumn("curve", explode(lit(list(range(_NUM_CURVES)))))
    axes = {"x": "ret", "y": "swing"}

    def to_grid_cell(name: str) -> Column:
        scaled = greatest(least(col(name) / col("half_span"), lit(1.0)), lit(-1.0))
        return floor(((scaled + 1) / 2 + col("curve") / _NUM_CURVES) * _GRID_CELLS)

    points = points.withColumns(
        {axis: to_grid_cell(name) for axis, name in axes.items()}
    )
    for shift, mask in _BIT_INTERLEAVE_STEPS:
        points = points.withColumns(
            {
                axis: col(axis).bitwiseOR(shiftleft(axis, shift)).bitwiseAND(mask)
                for axis in axes
            }
        )
    z = shiftleft("x", 1).bitwiseOR(col("y"))
    return points.select(*features.columns, "curve", z.alias("z"))

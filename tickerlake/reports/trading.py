"""Trading aggregates: the dashboard cube, liquidity, turnover leaders and OHLCV bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from tickerlake.functions.aggregates import first_non_null, last_non_null
from tickerlake.functions.values import all_not_null, positive_or_null
from tickerlake.operators.columns import add_year
from tickerlake.operators.joins import with_industry
from tickerlake.operators.numbering import top_k_rows
from tickerlake.operators.versions import standing_prices
from tickerlake.reports.yearly import count_listings
from tickerlake.sinks.writers import write_table
from tickerlake.workspace import materialize

# Grouping columns for each grain of the dashboard cube.
CUBE_GRAINS = {
    "market": (),
    "industry": ("industry",),
    "stock": ("industry", "symbol"),
    "market_year": ("trade_year",),
    "industry_year": ("industry", "trade_year"),
    "stock_year": ("industry", "symbol", "trade_year"),
}
CANDLE_GRAINS = ("week", "month", "quarter")

# Each company's peak-volume day per year, from the `prices` and `companies` views. As in the
# joined price history, a price row counts once for each metadata row with the same symbol.
BUSIEST_DAYS_SQL = """
WITH days AS (
    SELECT symbol, trade_date, sum(volume) AS volume
    FROM prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND volume IS NOT NULL
    GROUP BY symbol, trade_date
), years AS (
    SELECT symbol, year(trade_date) AS trade_year,
           max_by(trade_date, struct(volume, -unix_date(trade_date))) AS busiest_date,
           max(volume) AS day_volume, sum(volume) AS year_volume, count(*) AS n_days
    FROM days
    GROUP BY symbol, year(trade_date)
), listed AS (
    SELECT symbol, max_by(company_name, meta_id) AS company_name, count(*) AS copies
    FROM companies
    GROUP BY symbol
)
SELECT symbol, trade_year, company_name, busiest_date, day_volume * copies AS day_volume,
       year_volume * copies AS year_volume, n_days
FROM years JOIN listed USING (symbol)
"""


def dashboard_cube(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Aggregate the price history at each of the `CUBE_GRAINS`, labeled in the `grain` column.

    Rows without a symbol or trade date are excluded. All grains are rolled up from one row per
    stock and year, so prices are scanned and aggregated once rather than six times.
    """
    valid_prices = add_year(prices.filter(all_not_null("symbol", "trade_date")))
    yearly = valid_prices.groupBy("symbol", "trade_year").agg(
        count("*").alias("rows"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
        F.sum("close_price").alias("close_sum"),
        count("close_price").alias("closes"),
        F.max("close_price").alias("max_close"),
    )

    def weighted_sum(name: str) -> Column:
        return F.sum(col(name) * col("copies"))

    dimensions = CUBE_GRAINS["stock_year"]
    grain_labels = []
    for name, group_cols in CUBE_GRAINS.items():
        grouping_id = int(
            "".join("0" if column in group_cols else "1" for column in dimensions), 2
        )
        grain_labels.append(when(F.grouping_id() == grouping_id, name))
    cube = (
        yearly.join(count_listings(companies), "symbol")
        .groupingSets(list(CUBE_GRAINS.values()), *dimensions)
        .agg(
            coalesce(*grain_labels).alias("grain"),
            weighted_sum("rows").alias("n_rows"),
            count_distinct("symbol").alias("n_symbols"),
            weighted_sum("volume").alias("total_volume"),
            weighted_sum("turnover").alias("total_turnover"),
            try_divide(weighted_sum("close_sum"), weighted_sum("closes")).alias(
                "avg_close"
            ),
            F.max("max_close").alias("max_close"),
        )
    )
    return cube.select("grain", *cube.drop("grain").columns)


def refresh_dashboard(
    prices: DataFrame, companies: DataFrame, output_table: str, **options: str
) -> None:
    """Overwrite `output_table` with the result of `dashboard_cube`."""
    write_table(dashboard_cube(prices, companies), output_table, "overwrite", **options)


def industry_liquidity(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute turnover share, average trade value and delivery ratio per industry and month."""
    volume = col("volume").cast("double")
    turnover = col("turnover")
    has_trades = col("trades") > 0
    has_valid_delivery = col("deliverable_volume").between(0, volume)
    measures = {
        "total_turnover": turnover,
        "counted_turnover": when(has_trades, turnover),
        "counted_trades": when(has_trades, col("trades")),
        "delivered": when(has_valid_delivery, col("deliverable_volume")),
        "deliverable": when(has_valid_delivery, volume),
    }
    stock_months = (
        standing_prices(prices)
        .filter((volume > 0) & (turnover > 0))
        .groupBy("symbol", trunc("trade_date", "month").alias("month_start"))
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
    )
    industry_months = (
        with_industry(stock_months, companies)
        .groupBy("industry", "month_start")
        .agg(
            count("*").alias("n_symbols"),
            *(F.sum(name).alias(name) for name in measures)
        )
    )
    month_total = F.sum("total_turnover").over(Window.partitionBy("month_start"))
    return industry_months.select(
        "industry",
        "month_start",
        "n_symbols",
        "total_turnover",
        (col("total_turnover") / month_total).alias("turnover_share"),
        (col("counted_turnover") / col("counted_trades")).alias("avg_trade_value"),
        (col("delivered") / col("deliverable")).alias("delivered_share"),
    )


def turnover_leaders(prices: DataFrame, k: int = 10) -> DataFrame:
    """Return each year's top `k` stocks by turnover, with individual and cumulative shares."""
    traded = add_year(standing_prices(prices).filter(col("turnover") > 0))
    stock_totals = materialize(
        traded.groupBy("trade_year", "symbol").agg(
            count_distinct("series").alias("n_series"),
            F.sum("turnover").alias("total_turnover"),
        )
    )
    year_totals = stock_totals.groupBy("trade_year").agg(
        F.sum("total_turnover").alias("year_turnover")
    )
    leaders = top_k_rows(
        stock_totals, k, [desc("total_turnover"), "symbol"], ["trade_year"]
    )
    share = col("total_turnover") / col("year_turnover")
    rank_window = Window.partitionBy("trade_year").orderBy("place")
    return leaders.join(year_totals, "trade_year").select(
        "trade_year",
        "place",
        "symbol",
        "n_series",
        "total_turnover",
        share.alias("turnover_share"),
        F.sum(share).over(rank_window).alias("cumulative_share"),
    )


def period_bars(prices: DataFrame) -> DataFrame:
    """Roll up deduplicated prices to weekly, monthly and quarterly bars per symbol and series."""
    periods = [
        struct(
            lit(grain).alias("grain"), trunc("trade_date", grain).alias("period_start")
        )
        for grain in CANDLE_GRAINS
    ]
    volume = col("volume")
    turnover = col("turnover")
    is_traded = (volume > 0) & (turnover > 0)
    vwap = F.sum(when(is_traded, turnover)) / F.sum(
        when(is_traded, volume.cast("double"))
    )
    # After deduplication, each symbol and series has at most one row per day. Repartitioning on
    # those keys first lets all three grains be aggregated without another shuffle.
    return (
        standing_prices(prices)
        .repartition("symbol", "series")
        .select("*", inline(array(*periods)))
        .groupBy("symbol", "series", "grain", "period_start")
        .agg(
            count("*").cast("int").alias("n_days"),
            first_non_null(positive_or_null("open_price"), "trade_date").alias(
                "open_price"
            ),
            F.max(positive_or_null("high_price")).alias("high_price"),
            F.min(positive_or_null("low_price")).alias("low_price"),
            last_non_null(positive_or_null("close_price"), "trade_date").alias(
                "close_price"
            ),
            F.sum(positive_or_null("volume")).alias("volume"),
            vwap.alias("vwap"),
        )
    )

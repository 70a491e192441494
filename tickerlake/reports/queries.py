"""Report entry points that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators.views import run_sql
from tickerlake.reports import estimates, similar, trading, yearly
from tickerlake.sinks.writers import write_parquet
from tickerlake.sources.tables import read_companies, read_prices
from tickerlake.workspace import unique_folder_path, unique_name


def _read_market_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_prices(spark, data_dir), read_companies(spark, data_dir)


def history_sql(
    spark: SparkSession, data_dir: str, statement: str = trading.BUSIEST_DAYS_SQL
) -> DataFrame:
    """Run SQL on `prices` and `companies`. Defaults to each company's peak-volume day per year."""
    prices, companies = _read_market_tables(spark, data_dir)
    return run_sql(spark, statement, prices=prices, companies=companies)


def yearly_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly metrics and year-over-year changes for each stock."""
    return yearly.yearly_progress(*_read_market_tables(spark, data_dir))


def top_priced_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stocks by peak closing price from 2000 to 2021."""
    return yearly.top_priced_stocks(*_read_market_tables(spark, data_dir))


def industry_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by mean return for each year and each five-year period."""
    return yearly.industry_trend(
        yearly.yearly_returns(*_read_market_tables(spark, data_dir))
    )


def yearly_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's best and worst performers, with their industry and excess returns."""
    return yearly.yearly_movers(
        yearly.yearly_returns(*_read_market_tables(spark, data_dir))
    )


def similar_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five earlier stock-years most similar to the latest year's top performer.

    Each match includes its next-year return.
    """
    return similar.find_similar_years(
        similar.stock_year_features(*_read_market_tables(spark, data_dir))
    )


def approx_similar_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock-year's five approximate nearest neighbors from earlier years.

    Each match includes its next-year return.
    """
    return similar.find_approx_similar_years(
        similar.stock_year_features(*_read_market_tables(spark, data_dir))
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yearly and all-time dashboard aggregates at market, industry and stock level."""
    output_table = unique_name("dashboard")
    path = unique_folder_path(spark, "dashboard")
    trading.refresh_dashboard(
        *_read_market_tables(spark, data_dir), output_table, path=path
    )
    return spark.table(output_table)


def industry_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly liquidity metrics for each industry."""
    return trading.industry_liquidity(*_read_market_tables(spark, data_dir))


def turnover_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten stocks by turnover, with their share of market turnover."""
    return trading.turnover_leaders(read_prices(spark, data_dir))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily prices into weekly, monthly and quarterly OHLCV bars."""
    return trading.period_bars(read_prices(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily return quantiles per industry and year."""
    return estimates.return_quantiles(*_read_market_tables(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly symbol sketches and use them to estimate distinct symbols per period."""
    sketches = estimates.monthly_symbol_sketches(read_prices(spark, data_dir))
    return estimates.estimate_active_symbols(
        write_parquet(sketches, unique_folder_path(spark, "symbol_sketches"))
    )


def sample_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% stratified sample covering every industry and year."""
    return estimates.stratified_sample(*_read_market_tables(spark, data_dir))

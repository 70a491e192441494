"""Queries that fit and apply the models to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.models import (
    anomalies,
    forecasts,
    industries,
    regimes,
    shocks,
    situations,
)
from tickerlake.operators.bars import clipped_returns, daily_bars, daily_volumes
from tickerlake.sources.tables import read_companies, read_prices, read_table


def forecast_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stock's next close, with a 90 percent prediction interval."""
    return forecasts.forecast_next_close(read_prices(spark, data_dir))


def predict_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how likely each stock is to close higher on its next trading day."""
    return forecasts.predict_direction(read_prices(spark, data_dir))


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stock's volatility over its next 20 trading days."""
    return forecasts.forecast_volatility(read_prices(spark, data_dir))


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stock's next daily volume."""
    return forecasts.forecast_volume(daily_volumes(read_prices(spark, data_dir)))


def forecast_error_in_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly walk-forward forecast errors during and outside market-wide events."""
    events = read_table(spark, data_dir, "market_events")
    return shocks.forecast_error_in_shocks(read_prices(spark, data_dir), events)


def predict_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stock's industry from its returns, without using its own metadata."""
    returns = clipped_returns(daily_bars(read_prices(spark, data_dir)))
    return industries.predict_industry(returns, read_companies(spark, data_dir))


def cluster_stock_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock-years into five clusters, ordered from lowest to highest growth."""
    return situations.cluster_stock_years(daily_bars(read_prices(spark, data_dir)))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect calm, trending and crisis market regimes."""
    return regimes.detect_market_regimes(read_prices(spark, data_dir))


def anomalous_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank daily bars with an anomalous combination of price, volume and delivery."""
    return anomalies.detect_anomalous_bars(read_prices(spark, data_dir))

"""Analytics queries that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.analytics import (
    backtests,
    correlations,
    epidemic,
    factor,
    indicators,
    market,
    patterns,
    portfolio,
    risk,
    series,
)
from tickerlake.operators.bars import clipped_returns, daily_bars, daily_volumes
from tickerlake.sinks.problems import report_problems
from tickerlake.sources.archives import check_archives, find_damaged_archives
from tickerlake.sources.stored_files import stage_archives
from tickerlake.sources.tables import read_companies, read_feed, read_prices, read_table
from tickerlake.workspace import unique_folder_path


def _read_bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return daily_bars(read_prices(spark, data_dir), *columns)


def _read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return clipped_returns(_read_bars(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative returns from closing prices."""
    return series.daily_returns(_read_bars(spark, data_dir, "open_price"))


def fill_session_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each stock's close over all trading days between its first and last bar."""
    holidays = read_table(spark, data_dir, "market_holidays")
    return series.fill_session_grid(_read_bars(spark, data_dir), holidays)


def adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust historical closes for splits, bonus issues and dividends."""
    actions = read_table(spark, data_dir, "corporate_actions")
    return series.adjusted_closes(_read_bars(spark, data_dir), actions)


def prices_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each stock's point-in-time quote as of the end of each day."""
    return series.prices_as_known(read_feed(spark, data_dir))


def currency_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each stock's yearly return in each foreign currency."""
    return series.currency_returns(
        _read_bars(spark, data_dir), read_table(spark, data_dir, "fx_rates")
    )


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's moving averages and flag 50-day/200-day crossovers."""
    return indicators.moving_average_crossovers(_read_bars(spark, data_dir))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a moving-average crossover strategy against buy-and-hold, per stock and year."""
    return indicators.crossover_backtest(adjusted_closes(spark, data_dir))


def tune_trading_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each stock's momentum rule yearly on prior data and report out-of-sample returns."""
    actions = read_table(spark, data_dir, "corporate_actions")
    return backtests.tune_trading_rule(_read_bars(spark, data_dir), actions)


def rebalanced_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a portfolio of the 50 most traded stocks, rebalanced quarterly."""
    bars = _read_bars(spark, data_dir, "turnover")
    holdings_dir = unique_folder_path(spark, "holdings")
    actions = read_table(spark, data_dir, "corporate_actions")
    return backtests.rebalanced_portfolio(bars, actions, holdings_dir)


def epidemic_market_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the downloaded epidemic reports with market returns by date."""
    members = check_archives(stage_archives(spark, data_dir, epidemic.CASES_TOPIC))
    report_problems(
        find_damaged_archives(members), unique_folder_path(spark, "problems")
    )
    reports = epidemic.get_latest_reports(members)
    return epidemic.epidemic_market_timeline(reports, _read_returns(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's rolling annualised volatility and price bands."""
    return indicators.rolling_volatility(_read_bars(spark, data_dir))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and RSI over each stock's full history."""
    return indicators.smoothed_indicators(_read_bars(spark, data_dir))


def year_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a stock closed at a new 52-week high or low."""
    return indicators.year_range_breakouts(_read_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a stock traded at more than five times its baseline volume."""
    return indicators.volume_spikes(daily_volumes(read_prices(spark, data_dir)))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stock's drawdowns from its peak close, with depth and recovery date."""
    return risk.drawdown_episodes(_read_bars(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, reward-to-risk ratio, VaR and expected shortfall per stock and year."""
    return risk.value_at_risk(_read_bars(spark, data_dir))


def event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the price impact of each market event on each affected stock."""
    events = read_table(spark, data_dir, "market_events")
    return risk.event_impact(
        read_prices(spark, data_dir), read_companies(spark, data_dir), events
    )


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted market index and advance/decline counts."""
    return market.market_index(_read_returns(spark, data_dir))


def industry_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily index for each industry, weighted by company size."""
    return market.industry_index(
        _read_returns(spark, data_dir), read_companies(spark, data_dir)
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's yearly beta against the rest of the market."""
    return market.market_beta(_read_returns(spark, data_dir))


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forward returns across six-month momentum quintiles."""
    return market.momentum_quintiles(_read_bars(spark, data_dir))


def seasonal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seasonality in each industry's daily returns."""
    return market.seasonal_returns(
        _read_bars(spark, data_dir), read_companies(spark, data_dir)
    )


def similar_price_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all stocks for 20-day windows similar to the longest-traded stock's latest window."""
    return patterns.similar_price_patterns(_read_bars(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's three most correlated peers in the same industry."""
    return correlations.correlated_peers(
        _read_returns(spark, data_dir), read_companies(spark, data_dir)
    )


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks by return correlation, regardless of industry."""
    return correlations.correlation_groups(_read_returns(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dominant common factor in stock returns and each stock's exposure to it."""
    return factor.market_factor(_read_returns(spark, data_dir))


def minimum_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only minimum-variance portfolio weights for each industry."""
    companies = read_companies(spark, data_dir)
    return portfolio.minimum_variance_weights(_read_returns(spark, data_dir), companies)

"""Technical indicators and screens. Window sizes are in bars unless specified in days."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    pmod,
    product,
    sort_array,
    sqrt,
    struct,
    unix_date,
    when,
)

from tickerlake.functions.aggregates import sum_columns
from tickerlake.operators.bars import SESSIONS_PER_YEAR, earlier, with_clipped_return
from tickerlake.operators.columns import add_year
from tickerlake.operators.rolling import with_rolling_moments
from tickerlake.workspace import task_count_for

# An average must exceed another by more than this, so rounding errors cannot trigger crossovers.
CROSSING_MARGIN = 1e-6

# Bars expand to about 60x their stored size when sorted for the lookback windows.
_LOOK_BACK_BYTES_PER_TASK = 2 << 20


def moving_average_crossovers(bars: DataFrame) -> DataFrame:
    """Compute moving averages of the close and flag 50/200-bar crossovers in `crossing`."""
    means = (col(f"close_price_mean_{n}").alias(f"avg_{n}") for n in (20, 50, 200))
    moments = with_rolling_moments(bars, close_price=(10, 20, 50, 200))
    is_above = col("avg_50") - col("avg_200") > CROSSING_MARGIN
    crossover = when(
        is_above != earlier(is_above), when(is_above, "up").otherwise("down")
    )
    return moments.select("symbol", "trade_date", *means).withColumn(
        "crossing", crossover
    )


def crossover_backtest(adjusted: DataFrame, cost: float = 0.001) -> DataFrame:
    """Backtest going long while the 50-bar average exceeds the 200-bar one, per stock and year.

    Expects the output of `adjusted_closes`, so that splits cause no false losses or signals.
    Positions open at the signal bar's close and earn the next bar's clipped return, which avoids
    look-ahead bias. Each buy and sell incurs the proportional transaction `cost`. `holding_ret` is
    the buy-and-hold return over the same bars, i.e. those after the stock's first signal.
    """
    bars = adjusted.select(
        "symbol", "trade_date", col("adjusted_close").alias("close_price")
    )
    moments = with_rolling_moments(with_clipped_return(bars), close_price=(10, 50, 200))
    is_above = (
        col("close_price_mean_50") - col("close_price_mean_200") > CROSSING_MARGIN
    )
    is_held = col("is_held")
    growth = 1 + col("ret")
    positions = (
        moments.withColumn("is_held", earlier(is_above))
        .withColumn("traded", is_held != coalesce(earlier(is_held), lit(False)))
        .filter(is_held.isNotNull())
    )
    gross_growth = product(when(is_held, growth).otherwise(1))
    net_growth = gross_growth * (1 - cost) ** count_if("traded")
    return (
        add_year(positions)
        .groupBy("symbol", "trade_year")
        .agg(
            count("*").alias("n_bars"),
            count_if(is_held).alias("n_bars_held"),
            count_if("traded").alias("n_trades"),
            (net_growth - 1).alias("strategy_ret"),
            (product(growth) - 1).alias("holding_ret"),
        )
    )


def rolling_volatility(bars: DataFrame) -> DataFrame:
    """Compute annualised 20/60-bar log-return volatility and 20-bar, 2-sigma Bollinger Bands."""
    returns = bars.withColumn(
        "log_ret", log(col("close_price") / earlier("close_price"))
    )

    def compute_volatility(n: int) -> Column:
        sample_variance = col(f"log_ret_var_{n}") * n / (n - 1)
        return sqrt(sample_variance * SESSIONS_PER_YEAR).alias(f"volatility_{n}")

    middle_band = col("close_price_mean_20")
    half_width = 2 * sqrt("close_price_var_20")
    return with_rolling_moments(
        returns, log_ret=(5, 20, 60), close_price=(5, 20)
    ).select(
        "symbol",
        "trade_date",
        compute_volatility(20),
        compute_volatility(60),
        (middle_band - half_width).alias("band_low"),
        (middle_band + half_width).alias("band_high"),
    )


def smoothed_indicators(bars: DataFrame) -> DataFrame:
    """Compute exponential moving averages (EMA), MACD and the relative strength index (RSI).

    These indicators are recursive, which Spark window functions cannot express, so they are
    computed per symbol in NumPy.
    """
    schema = """
        symbol string, trade_date date, ema_12 double, ema_26 double, macd double,
        macd_signal double, rsi_14 double
    """
    closes = bars.select("symbol", "trade_date", "close_price")
    return closes.groupBy("symbol").applyInArrow(_compute_symbol_indicators, schema)


def _compute_symbol_indicators(bars: pa.Table) -> pa.Table:
    bars = bars.sort_by("trade_date")
    close = bars["close_price"].to_numpy()
    fast_residual = _compute_ema_residual(close, 2 / 13)
    slow_residual = _compute_ema_residual(close, 2 / 27)
    macd = slow_residual - fast_residual
    change = np.diff(close)
    avg_gain = _compute_ema(np.maximum(change, 0), 1 / 14)
    avg_abs_change = _compute_ema(np.abs(change), 1 / 14)
    with np.errstate(invalid="ignore"):
        rsi = np.r_[np.nan, 100 * avg_gain / avg_abs_change]
    return pa.table(
        {
            "symbol": bars["symbol"],
            "trade_date": bars["trade_date"],
            "ema_12": close - fast_residual,
            "ema_26": close - slow_residual,
            "macd": macd,
            "macd_signal": _compute_ema(macd, 2 / 10),
            "rsi_14": pa.array(rsi, mask=np.isnan(rsi)),
        }
    )


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the EMA with smoothing factor `alpha`, seeded with the first value."""
    return _compute_decayed_cumsum(np.r_[values[:1], alpha * values[1:]], 1 - alpha)


def _compute_ema_residual(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute `values` minus their EMA, using differences to avoid catastrophic cancellation."""
    return _compute_decayed_cumsum(
        (1 - alpha) * np.diff(values, prepend=values[0]), 1 - alpha
    )


def _compute_decayed_cumsum(sums: np.ndarray, decay: float) -> np.ndarray:
    """Apply `sums[i] += decay * sums[i - 1]` in place, using a stride-doubling prefix scan."""
    stride = 1
    while stride < len(sums):
        sums[stride:] += decay**stride * sums[:-stride]
        stride *= 2
    return sums


def year_range_breakouts(
    bars: DataFrame, days: int = 364, min_bars: int = 100
) -> DataFrame:
    """Return bars that close strictly above or below every close in the preceding `days` days.

    A sliding window would scan a year of bars for each row. Instead, dates are bucketed into blocks
    of `days` days. Each lookback is then a suffix of the previous block plus a prefix of the
    current one, and both are running aggregates (van Herk, 1992).
    """
    close = col("close_price")
    day = unix_date("trade_date")
    is_copy = col("is_echo")
    # The max of each struct is the extreme close, with ties broken by latest date.
    extremes = {
        "high": struct(close.alias("level"), "trade_date"),
        "low": struct((-close).alias("level"), "trade_date"),
    }
    # Repartition explicitly, or Spark sizes tasks by the compressed input before it is duplicated.
    by_symbol = bars.repartition(
        task_count_for(bars, _LOOK_BACK_BYTES_PER_TASK), "symbol"
    )
    # Copy each bar to the same offset in the next block.
    duplicated = by_symbol.withColumn("is_echo", explode(lit([False, True])))
    bucketed = duplicated.withColumns(
        {"block": floor(day / days) + is_copy.cast("int"), "offset": pmod(day, days)}
    )
    block_window = Window.partitionBy("symbol", "block")
    suffix = block_window.orderBy(desc("offset"), is_copy.desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix = block_window.orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    suffix_max = {
        side: F.max(when(is_copy, bar)).over(suffix) for side, bar in extremes.items()
    }
    lookback_max = {
        side: greatest(side, F.max(bar).over(prefix)) for side, bar in extremes.items()
    }
    ranges = (
        bucketed.withColumns(
            {**suffix_max, "n_earlier": count_if(is_copy).over(suffix)}
        )
        .filter(~is_copy)
        .withColumns(
            {**lookback_max, "n_earlier": col("n_earlier") + count("*").over(prefix)}
        )
    )
    is_high = close > col("high.level")
    is_low = -close > col("low.level")
    prior_extreme = when(is_high, col("high")).otherwise(col("low"))
    return ranges.filter((col("n_earlier") >= min_bars) & (is_high | is_low)).select(
        "symbol",
        "trade_date",
        when(is_high, "high").otherwise("low").alias("side"),
        close,
        F.abs(prior_extreme["level"]).alias("old_extreme"),
        prior_extreme["trade_date"].alias("old_date"),
        col("n_earlier").cast("int"),
    )


def volume_spikes(
    volumes: DataFrame, days: int = 20, threshold: float = 5.0
) -> DataFrame:
    """Return days with volume above `threshold` times the median of the prior `days` active days."""
    prior_volumes = array(*(earlier("day_volume", lag) for lag in range(days, 0, -1)))
    volume = col("day_volume")
    baseline = col("usual_volume")
    # Check the minimum prior volume first, which rules out most days without sorting.
    is_candidate = col("before")[0].isNotNull() & (
        volume > threshold * array_min("before")
    )
    middle_values = (
        sort_array("before")[i].cast("double") for i in ((days - 1) // 2, days // 2)
    )
    median = when(is_candidate, sum_columns(middle_values) / 2)
    return (
        volumes.withColumn("before", prior_volumes)
        .select("symbol", "trade_date", volume, median.alias("usual_volume"))
        .filter(volume > threshold * baseline)
        .withColumn("multiple", volume / baseline)
    )

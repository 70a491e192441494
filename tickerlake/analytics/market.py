"""Market-wide analytics: indices, betas, momentum and seasonality."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    create_map,
    explode,
    floor,
    lit,
    max_by,
    month,
    product,
    sqrt,
    stddev_pop,
    trunc,
    try_divide,
    var_pop,
    weekday,
    when,
    year,
)

from tickerlake.functions.aggregates import has_multiple_values
from tickerlake.operators.bars import close_return
from tickerlake.operators.columns import add_year
from tickerlake.operators.joins import join_null_safe, with_industry
from tickerlake.operators.medians import exact_medians
from tickerlake.operators.numbering import number_rows
from tickerlake.operators.versions import latest_companies
from tickerlake.workspace import materialize

INDEX_BASE = 1000.0

# Every clipped return is an integer multiple of 2^-55.
_RETURN_FIXED_POINT_SCALE = float(2**55)


def _index_level(return_col: str, window: WindowSpec) -> Column:
    return INDEX_BASE * product(1 + col(return_col)).over(window)


def market_index(returns: DataFrame) -> DataFrame:
    """Compute an equal-weighted index of clipped returns, with daily breadth and dispersion."""
    ret = col("ret")
    daily = returns.groupBy("trade_date").agg(
        count("*").alias("n_stocks"),
        count_if(ret > 0).alias("n_up"),
        count_if(ret < 0).alias("n_down"),
        count_if(ret == 0).alias("n_flat"),
        avg(ret).alias("market_ret"),
        stddev_pop(ret).alias("dispersion"),
    )
    # The unpartitioned window runs in a single task, but has only one row per day.
    return daily.withColumn(
        "index_level", _index_level("market_ret", Window.orderBy("trade_date"))
    )


def industry_index(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute a market-cap-weighted index per industry, including stocks from their listing date."""
    weight = col("market_cap")
    constituents = latest_companies(
        companies, "industry", "market_cap", "listing_date"
    ).filter(col("industry").isNotNull() & (weight > 0))
    daily = (
        returns.join(constituents, "symbol")
        .filter(col("trade_date") >= coalesce("listing_date", "trade_date"))
        .groupBy("industry", "trade_date")
        .agg(
            count("*").alias("n_stocks"),
            (F.sum(weight * col("ret")) / F.sum(weight)).alias("industry_ret"),
        )
    )
    industry_window = Window.partitionBy("industry").orderBy("trade_date")
    return daily.withColumn(
        "index_level", _index_level("industry_ret", industry_window)
    )


def market_beta(returns: DataFrame, min_days: int = 30) -> DataFrame:
    """Fit a yearly OLS regression of each stock's clipped returns on the mean of all other stocks.

    The leave-one-out mean subtracts the stock's return from the daily total. Totals use fixed-point
    arithmetic, so the subtraction is exact and a constant market return is detected reliably.
    """
    scaled_ret = (
        (col("ret") * _RETURN_FIXED_POINT_SCALE).cast("bigint").cast("decimal(20,0)")
    )
    daily_totals = returns.groupBy("trade_date").agg(
        F.sum(scaled_ret).alias("day_units"), (count("*") - 1).alias("n_others")
    )
    market_ret = (
        call_function("div", col("day_units") - scaled_ret, col("n_others"))
        / _RETURN_FIXED_POINT_SCALE
    )
    # Safe to broadcast: at most one row per calendar day.
    joined = returns.join(
        broadcast(daily_totals.filter(col("n_others") > 0)), "trade_date"
    )

    covariance = covar_pop("ret", "market")
    market_variance = var_pop("market")
    beta = when(has_multiple_values("market"), try_divide(covariance, market_variance))
    correlation = try_divide(covariance, sqrt(market_variance * var_pop("ret")))
    return (
        add_year(joined.withColumn("market", market_ret))
        .groupBy("symbol", "trade_year")
        .agg(
            count("*").cast("int").alias("n_days"),
            beta.alias("beta"),
            (avg("ret") - beta * avg("market")).alias("alpha"),
            when(
                has_multiple_values("market") & has_multiple_values("ret"), correlation
            ).alias("correlation"),
        )
        .filter(col("n_days") >= min_days)
    )


def momentum_quintiles(bars: DataFrame, months: int = 6) -> DataFrame:
    """Summarize forward returns for monthly quintiles ranked by return over the prior `months`."""
    month_closes = bars.groupBy(
        "symbol", trunc("trade_date", "month").alias("month_start")
    ).agg(max_by("close_price", "trade_date").alias("close"))
    month_idx = year("month_start") * 12 + month("month_start")
    month_window = Window.partitionBy("symbol").orderBy(month_idx)

    def lag_close(n_months: int) -> Column:
        return F.max("close").over(month_window.rangeBetween(-n_months, -n_months))

    past_ret = lag_close(1) / lag_close(months + 1) - 1
    eligible = materialize(
        month_closes.select(
            "month_start",
            "symbol",
            past_ret.alias("past_ret"),
            F.round(past_ret, 9).alias("standing"),
            (col("close") / lag_close(1) - 1).alias("next_ret"),
        ).dropna(subset=["past_ret"])
    )
    counts = (
        eligible.groupBy("month_start").agg(count("*").alias("n")).filter(col("n") >= 5)
    )
    quintile = floor(5 * (col("row_no") - 1) / col("n")) + 1
    # Safe to broadcast: at most one row per calendar month.
    return (
        number_rows(eligible, ["month_start"], ["standing", "symbol"])
        .join(broadcast(counts), "month_start")
        .groupBy("month_start", quintile.cast("int").alias("quintile"))
        .agg(
            count("*").alias("n_stocks"),
            avg("past_ret").alias("mean_past_ret"),
            avg("next_ret").alias("mean_next_ret"),
            count_if(col("next_ret") > 0).alias("n_gainers"),
        )
    )


def seasonal_returns(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each industry's mean and exact median daily return by month of year and by weekday."""
    returns = bars.withColumn("ret", close_return()).dropna(subset=["ret"])
    returns = materialize(
        with_industry(returns, companies).select("industry", "trade_date", "ret")
    )
    date_parts = create_map(
        lit("month"), month("trade_date"), lit("weekday"), weekday("trade_date") + 1
    )
    exploded = returns.select(
        "industry", explode(date_parts).alias("grain", "slot"), "ret"
    )
    group_cols = ["industry", "grain", "slot"]
    means = exploded.groupBy(group_cols).agg(
        count("*").alias("n_returns"),
        avg("ret").alias("mean_ret"),
        (count_if(col("ret") > 0) / count("*")).alias("up_share"),
    )
    return join_null_safe(
        means, exact_medians(exploded, group_cols, "ret"), group_cols
    ).select(
        *group_cols,
        "n_returns",
        "mean_ret",
        col("median").alias("median_ret"),
        "up_share"
    )

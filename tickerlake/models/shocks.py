"""Evaluate out-of-sample forecast error during market shocks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from tickerlake.operators.bars import clipped_returns, daily_bars, earlier
from tickerlake.operators.calendar import explode_event_days
from tickerlake.operators.columns import add_year


def forecast_error_in_shocks(
    prices: DataFrame, events: DataFrame, min_examples: int = 100
) -> DataFrame:
    """Compute the yearly walk-forward RMSE during and outside market-wide events.

    Each year's linear regression is fitted on all prior years and predicts a clipped return `y`
    from the previous return `x`. `naive_error` is the RMSE of a zero-return baseline. Coefficients
    and squared errors are derived from means and covariances, so a single pass over the returns
    is enough to fit and evaluate every year.
    """
    examples = clipped_returns(daily_bars(prices)).select(
        "trade_date", earlier("ret").alias("x"), col("ret").alias("y")
    )
    shock_days = explode_event_days(
        events.filter(col("industry").isNull()), prices
    ).select("trade_date", lit(True).alias("in_event"))
    # Safe to broadcast: at most one row per calendar day.
    flagged = examples.join(broadcast(shock_days.distinct()), "trade_date", "left")
    moments = (
        add_year(flagged.dropna(subset=["x"]).fillna({"in_event": False}))
        .groupBy("trade_year", "in_event")
        .agg(
            count("*").alias("n_cases"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            var_pop("x").alias("var_x"),
            var_pop("y").alias("var_y"),
            covar_pop("x", "y").alias("cov"),
            F.min("x").alias("min_x"),
            F.max("x").alias("max_x"),
        )
    )
    n, mean_x, mean_y, var_x, var_y, cov = map(
        col, ("n_cases", "mean_x", "mean_y", "var_x", "var_y", "cov")
    )

    # An unpartitioned window is safe here: at most two rows per year.
    prior_years = Window.orderBy("trade_year").rangeBetween(
        Window.unboundedPreceding, -1
    )

    def pooled_mean(moment: Column) -> Column:
        return F.sum(n * moment).over(prior_years) / F.sum(n).over(prior_years)

    train_mean_x = pooled_mean(mean_x)
    train_mean_y = pooled_mean(mean_y)
    can_fit = (F.sum(n).over(prior_years) >= min_examples) & (
        F.min("min_x").over(prior_years) < F.max("max_x").over(prior_years)
    )
    fitted_slope = try_divide(
        pooled_mean(cov + mean_x * mean_y) - train_mean_x * train_mean_y,
        pooled_mean(var_x + mean_x**2) - train_mean_x**2,
    )
    yearly_fits = moments.withColumns(
        {
            "slope": fitted_slope,
            "intercept": train_mean_y - fitted_slope * train_mean_x,
            "can_fit": can_fit,
        }
    )

    slope = col("slope")
    intercept = col("intercept")
    residual_variance = greatest(var_y - 2 * slope * cov + slope**2 * var_x, lit(0.0))
    bias = mean_y - intercept - slope * mean_x
    return yearly_fits.filter("can_fit").select(
        "trade_year",
        "in_event",
        n,
        slope,
        intercept,
        sqrt(residual_variance + bias**2).alias("model_error"),
        sqrt(var_y + mean_y**2).alias("naive_error"),
    )

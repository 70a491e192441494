"""Price series transformations: returns, forward fill, adjustments and point-in-time quotes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    first,
    inline,
    lead,
    least,
    lit,
    log,
    max_by,
    product,
    sequence,
    struct,
    to_date,
    when,
)

from tickerlake.functions.values import positive_or_null
from tickerlake.operators.bars import earlier, expanding_window, symbol_window
from tickerlake.operators.calendar import date_range, mark_sessions
from tickerlake.operators.columns import add_year
from tickerlake.operators.versions import has_price_key
from tickerlake.workspace import materialize


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's close-to-close, intraday (from `open_price`) and cumulative returns."""
    close = col("close_price")
    gross_ret = close / earlier(close)
    return bars.select(
        "symbol",
        "trade_date",
        close,
        datediff("trade_date", earlier("trade_date")).alias("gap_days"),
        (gross_ret - 1).alias("ret"),
        log(gross_ret).alias("log_ret"),
        (close / positive_or_null("open_price") - 1).alias("intraday_ret"),
        (close / first(close).over(expanding_window()) - 1).alias("total_ret"),
    )


def fill_session_grid(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Forward-fill each symbol's close over all trading sessions between its first and last bar."""
    last_valid_day = coalesce(
        lead("trade_date").over(symbol_window()) - 1, "trade_date"
    )
    daily_closes = bars.withColumn("last_valid_day", last_valid_day).select(
        "symbol",
        explode(date_range(col("trade_date"), col("last_valid_day"))).alias(
            "session_date"
        ),
        "close_price",
        col("trade_date").alias("source_date"),
    )
    sessions = (
        mark_sessions(daily_closes, "session_date", holidays)
        .filter("is_session")
        .drop("is_session")
    )
    return sessions.withColumn("carried", col("source_date") < col("session_date"))


def adjusted_closes(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Multiply each close by the cumulative `factor` of later splits, bonus issues and dividends.

    A corporate action applies only if its ex-date falls between two bars of its symbol. A dividend
    must also be less than the preceding close.
    """
    bars = materialize(
        bars.withColumn("next_date", lead("trade_date").over(symbol_window()))
    )
    # Match each action to the last bar before its ex-date: trade_date < ex_date <= next_date.
    ex_dates = date_range(col("trade_date") + 1, col("next_date"))
    matched_actions = bars.withColumn("ex_date", explode(ex_dates)).join(
        actions.distinct(), ["symbol", "ex_date"]
    )
    action_type = col("action_type")
    cash = positive_or_null("cash_amount")
    close = col("close_price")
    action_factor = when(
        action_type.isin("split", "bonus"), 1 / positive_or_null("share_ratio")
    ).when((action_type == "dividend") & (cash < close), 1 - cash / close)
    daily_factors = matched_actions.groupBy("symbol", "trade_date").agg(
        product(action_factor).alias("step"), count(action_factor).alias("step_actions")
    )
    desc_window = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    factor = coalesce(product("step").over(desc_window), lit(1.0))
    return bars.join(daily_factors, ["symbol", "trade_date"], "left").select(
        "symbol",
        "trade_date",
        close,
        factor.alias("factor"),
        coalesce(F.sum("step_actions").over(desc_window), lit(0))
        .cast("int")
        .alias("n_actions"),
        (close * factor).alias("adjusted_close"),
    )


def prices_as_known(feed: DataFrame) -> DataFrame:
    """Return the latest quote per symbol and series as of each day's end, until the feed ends.

    A message applies only from its arrival date, which avoids look-ahead bias in backtests.
    """
    arrival_date = to_date("received_at")
    quote = struct("trade_date", "message_id", "close_price")
    daily_quotes = (
        feed.filter(has_price_key() & (col("close_price") > 0))
        .groupBy("symbol", "series", arrival_date.alias("day"))
        .agg(F.max(quote).alias("quote"))
        .withColumn("feed_end", feed.agg(F.max(arrival_date)).scalar())
    )
    arrival_window = Window.partitionBy("symbol", "series").orderBy("day")
    quote_intervals = daily_quotes.withColumns(
        {
            "quote": F.max("quote").over(arrival_window),
            "last_day": coalesce(lead("day").over(arrival_window) - 1, "feed_end"),
        }
    )
    as_of_quotes = quote_intervals.select(
        "symbol",
        "series",
        explode(date_range(col("day"), col("last_day"))).alias("known_on"),
        "quote.message_id",
        "quote.trade_date",
        "quote.close_price",
    )
    return as_of_quotes.withColumn("age_days", datediff("known_on", "trade_date"))


def currency_returns(bars: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Compute each stock's yearly return per foreign currency, split into local and FX returns.

    Each bar uses the latest FX quote on or before its date. Bars before a currency's first quote
    are excluded for that currency. Only each year's first and last eligible bars are joined.
    """
    quotes = (
        fx_rates.filter(col("rate") > 0)
        .groupBy("currency", "rate_date")
        .agg(max_by("rate", "quote_id").alias("rate"))
    )
    next_quote_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    daily_rates = quotes.withColumn(
        "until", coalesce(next_quote_date - 1, "rate_date")
    ).select("currency", explode(sequence("rate_date", "until")), "rate")
    quote_ranges = quotes.groupBy("currency").agg(
        F.min("rate_date").alias("first_quote"), F.max("rate_date").alias("last_quote")
    )
    # The currency list does not grow with the market, so it is small enough to send to every task.
    currencies = quote_ranges.agg(collect_list(struct(*quote_ranges.columns))).scalar()

    def has_fx_rate(bar: Column) -> Column:
        return bar["trade_date"] >= col("first_quote")

    first_bar = when(has_fx_rate(col("earliest")), col("earliest")).otherwise(
        array_min(F.filter("bars", has_fx_rate))
    )
    stock_years = (
        add_year(bars)
        .groupBy("symbol", "trade_year")
        .agg(collect_list(struct("trade_date", "close_price")).alias("bars"))
        .withColumns({"earliest": array_min("bars"), "last": array_max("bars")})
        .withColumn("currencies", currencies)
        .select("*", inline("currencies"))
        .withColumn("first", first_bar)
        .filter(col("first.trade_date") < col("last.trade_date"))
    )
    for endpoint in ("first", "last"):
        date_col = f"{endpoint}_rate_day"
        stock_years = stock_years.withColumn(
            date_col, least(f"{endpoint}.trade_date", "last_quote")
        ).join(
            daily_rates.toDF("currency", date_col, f"{endpoint}_rate"),
            ["currency", date_col],
        )
    home_ret = col("last.close_price") / col("first.close_price") - 1
    currency_ret = col("first_rate") / col("last_rate") - 1
    return stock_years.select(
        "symbol",
        "trade_year",
        "currency",
        col("first.trade_date").alias("first_date"),
        col("last.trade_date").alias("last_date"),
        home_ret.alias("home_ret"),
        currency_ret.alias("currency_ret"),
        ((1 + home_ret) * (1 + currency_ret) - 1).alias("foreign_ret"),
    )

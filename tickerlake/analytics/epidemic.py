"""Join downloaded epidemic case reports with market returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, max_by, struct

from tickerlake.operators.calendar import date_range
from tickerlake.schemas import Field
from tickerlake.sources.archives import member_blocks
from tickerlake.sources.csv_records import read_csv_fields
from tickerlake.workspace import materialize

# Topic, file name and CSV headers of the daily case count feed.
CASES_TOPIC = "cases"
REPORTS_CSV = "by day.csv"
REPORT_FIELDS = (
    Field("report_date", "date", "ReportDate", ("Report Date",)),
    Field("district", "string", "District", ("District/Area",)),
    Field("new_cases", "bigint", "NewCases", ("New cases",)),
)


def get_latest_reports(members: DataFrame) -> DataFrame:
    """Return the latest complete report per district and day from current validated archives."""
    is_current = (col("topic") == CASES_TOPIC) & (col("status") == "current")
    files = members.filter(is_current & (col("member") == REPORTS_CSV))
    reports = read_csv_fields(
        member_blocks(files, ["archive_id"]), REPORT_FIELDS
    ).dropna()
    latest_cases = max_by("new_cases", struct("archive_id", "position"))
    return reports.groupBy("district", "report_date").agg(
        latest_cases.alias("new_cases")
    )


def epidemic_market_timeline(reports: DataFrame, returns: DataFrame) -> DataFrame:
    """Return case counts and market returns for every day from the first report to the last.

    `cases_7d` is the 7-day rolling sum, including the current day. `market_ret` is the mean stock
    return and `mean_move` the mean absolute return. Both inputs are aggregated to one row per day
    before the join.
    """
    cases = reports.groupBy("report_date").agg(
        count("*").alias("n_districts"), F.sum("new_cases").alias("new_cases")
    )
    cases = materialize(cases)
    market = returns.groupBy(col("trade_date").alias("report_date")).agg(
        count("*").alias("n_stocks"),
        avg("ret").alias("market_ret"),
        avg(F.abs("ret")).alias("mean_move"),
    )
    dates = cases.agg(
        date_range(F.min("report_date"), F.max("report_date")).alias("days")
    )
    daily = dates.select(explode("days").alias("report_date")).join(
        cases, "report_date", "left"
    )
    window_7d = Window.orderBy("report_date").rowsBetween(-6, 0)
    daily = daily.fillna(0).withColumn("cases_7d", F.sum("new_cases").over(window_7d))
    return daily.join(market, "report_date", "left").fillna({"n_stocks": 0})

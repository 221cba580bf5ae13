"""Reports over the calendar of the transaction feed: gaps between deliveries,
cohorts of retailers and days with an unusual number of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etlkit.functions.dates import lenient_sale_day, year_month
from etlkit.functions.text import normalise_code


def missing_hours(rows: DataFrame, column: str = "received_at") -> DataFrame:
    """(gap_start, gap_end, hours_missing): the longest runs of whole hours
    without any row, between the first and the last hour that have rows.

    Rows are reduced to their distinct hours before hours are put in order, so
    the one ordered window holds no more rows than the calendar has hours."""
    ts = F.col(column)
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))
    hours = rows.select(hour.alias("gap_end")).where(F.col("gap_end").isNotNull()).distinct()
    before = F.lag("gap_end").over(Window.orderBy("gap_end"))
    gaps = hours.withColumn("gap_start", F.timestamp_add("HOUR", F.lit(1), before))
    return gaps.where(F.col("gap_start") < F.col("gap_end")).select(
        "gap_start", "gap_end", F.timestamp_diff("HOUR", "gap_start", "gap_end").alias("hours_missing")
    )


def retailer_cohorts(transactions: DataFrame) -> DataFrame:
    """(cohort_month, months_since, active_retailers, cohort_size): retailers by
    the month of their first sale, and how many of them sold in each month since.

    The feed is reduced to distinct (retailer, month) pairs first.  What a
    retailer has left is bounded by the calendar, however many sales it made."""
    pairs = transactions.select(
        normalise_code(F.col("retailerid")).alias("retailer"),
        F.trunc(lenient_sale_day(F.col("transactiondate")), "month").alias("month"),
    )
    pairs = pairs.where(F.col("retailer").isNotNull() & F.col("month").isNotNull()).distinct()
    first = F.min("month").over(Window.partitionBy("retailer"))
    active = (
        pairs.withColumn("cohort", first)
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_retailers"))
    )
    # Everyone sells in the first month, so that count is the cohort's size.
    size = F.max("active_retailers").over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        year_month(F.col("cohort")).alias("cohort_month"), "months_since", "active_retailers", "cohort_size"
    )


def unusual_days(transactions: DataFrame, days: int = 28, least_days: int = 14, deviations: int = 3) -> DataFrame:
    """(cityid, sale_day, row_count, usual_count): days on which a city's number
    of rows differs from the mean of the `days` days before by more than
    `deviations` population standard deviations.

    Days before a city's first `days` days, and those with rows on fewer than
    `least_days` of the days before, are not judged; a day without rows is.

    Every daily count is handed on to the days that it is compared with, so no
    calendar is filled and a stray date costs nothing.  Counts are whole
    numbers, and so is the comparison."""
    city_days = transactions.select("cityid", lenient_sale_day(F.col("transactiondate")).alias("sale_day"))
    counts = city_days.dropna().groupBy("cityid", "sale_day").agg(F.count(F.lit(1)).alias("n"))
    first_day = F.min("sale_day").over(Window.partitionBy("cityid"))
    ahead = counts.withColumn("first_day", first_day).select(
        "cityid", "first_day", "sale_day", "n", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("ahead")
    )
    own, earlier = F.col("ahead") == 0, F.col("ahead") > 0
    compared = ahead.groupBy("cityid", "first_day", F.date_add("sale_day", F.col("ahead")).alias("sale_day")).agg(
        F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(earlier, F.col("n"))), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(earlier, (F.col("n") * F.col("n")).cast("decimal(38,0)"))), F.lit(0)).alias("squares"),
        F.count_if(earlier).alias("days_with_rows"),
    )
    last_day = counts.agg(F.max("sale_day")).first()[0]
    total = F.col("total").cast("decimal(18,0)")
    apart = F.col("row_count").cast("decimal(18,0)") * days - total
    judged = (
        (F.col("days_with_rows") >= least_days)
        & (F.datediff("sale_day", "first_day") >= days)
        & (F.col("sale_day") <= F.lit(last_day))
    )
    unusual = apart * apart > (F.col("squares") * days - total * total) * deviations**2
    return compared.where(judged & unusual).select(
        "cityid", "sale_day", "row_count", (F.col("total") / days).alias("usual_count")
    )

"""Incremental maintenance of partitioned sales tables: refresh only the days
that new rows touch, and backfill month by month with resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlkit.functions.dates import lenient_sale_day, year_month
from etlkit.operators import sales
from etlkit.sinks.incremental import overwrite_partitions, read_folder_if_present

DAILY_SCHEMA = "cityid INT, total_sales_amount DOUBLE, total_transactions BIGINT, sale_day DATE"


def daily_city_sales(rows: DataFrame) -> DataFrame:
    """(sale_day, cityid, total_sales_amount, total_transactions)."""
    days = rows.withColumn("sale_day", lenient_sale_day(F.col("transactiondate")))
    return sales.sales_summary(days, ["sale_day", "cityid"], with_avg=False)


def refresh_daily_sales(all_rows: DataFrame, new_rows: DataFrame, path: str) -> None:
    """Rewrite exactly the sale_day partitions that `new_rows` touch, each
    recomputed from `all_rows` (every row so far, the new ones included);
    every other partition keeps its files.  A NULL sale day is a partition
    of its own.  The touched days are few (bounded by the calendar), so they
    are broadcast when their count is proven small."""
    touched = new_rows.select(lenient_sale_day(F.col("transactiondate")).alias("_day")).distinct()
    rows = all_rows.withColumn("_row_day", lenient_sale_day(F.col("transactiondate")))
    affected = rows.join(touched, F.col("_row_day").eqNullSafe(F.col("_day")), "left_semi")
    overwrite_partitions(daily_city_sales(affected.drop("_row_day")), path, ["sale_day"])


def read_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(path).select(
        "sale_day", "cityid", "total_sales_amount", "total_transactions")


MONTHLY_STAGE_SCHEMA = ("cityid INT, _cents DECIMAL(38,2), _amounts BIGINT, "
                        "total_transactions BIGINT, year_month STRING")
DONE_SCHEMA = "year_month STRING"


def stage_monthly_partials(rows: DataFrame, stage_path: str) -> None:
    """One pass over the raw rows: partial sums per (year_month, cityid),
    written partitioned by month so each backfill step reads one month."""
    months = rows.withColumn("year_month", year_month(lenient_sale_day(F.col("transactiondate"))))
    partial = sales.partial_sales(months.where(F.col("year_month").isNotNull()), ["year_month", "cityid"])
    overwrite_partitions(partial, stage_path, ["year_month"])


def backfill_monthly_sales(spark: SparkSession, rows: DataFrame, table_path: str, state_path: str,
                           max_months: int | None = None) -> list[str]:
    """Fill a month-partitioned sales table one month at a time, ascending.

    The raw rows are staged once; then each month writes its partition of
    the table and is recorded as done.  A rerun after a stop skips the done
    months and continues with the first unfinished one; rewriting a month
    that was written but not recorded replaces it, so nothing is doubled.
    `max_months` limits how many months one run handles.  Returns the months
    written by this run."""
    stage_path, done_path = f"{state_path}/stage", f"{state_path}/done"
    staged = read_folder_if_present(spark, f"{state_path}/stage_done", DONE_SCHEMA)
    if staged is None:
        stage_monthly_partials(rows, stage_path)
        spark.createDataFrame([("staged",)], DONE_SCHEMA).write.mode("append").parquet(
            f"{state_path}/stage_done")
    stage = spark.read.schema(MONTHLY_STAGE_SCHEMA).parquet(stage_path)
    done = read_folder_if_present(spark, done_path, DONE_SCHEMA)
    finished = set() if done is None else {r[0] for r in done.distinct().collect()}
    months = sorted(r[0] for r in stage.select("year_month").distinct().collect())
    todo = [m for m in months if m not in finished]
    if max_months is not None:
        todo = todo[:max_months]
    for month in todo:
        part = stage.where(F.col("year_month") == month)
        merged = sales.merge_partial_sales(part, ["year_month", "cityid"])
        out = sales.finish_sales(merged, ["year_month", "cityid"], with_avg=False)
        overwrite_partitions(out, table_path, ["year_month"])
        spark.createDataFrame([(month,)], DONE_SCHEMA).write.mode("append").parquet(done_path)
    return todo


MONTHLY_SCHEMA = "cityid INT, total_sales_amount DOUBLE, total_transactions BIGINT, year_month STRING"


def read_monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MONTHLY_SCHEMA).parquet(path).select(
        "year_month", "cityid", "total_sales_amount", "total_transactions")

"""Sales reports over the transaction feed (`transactions`, `cities`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from etlkit.operators import calendar, matching, sales
from etlkit.plans import sql_text as _s
from etlkit.sources.files import read_feed_csv, read_parquet_table


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "transactions")


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 cities by total sales from the transactions table."""
    return sales.sales_by_city(_tx(spark, data_dir))


def sales_by_city_of_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    """Top 50 cities by total sales from delivered feed CSV files, read with
    the declared feed schema (transaction ids as 64-bit integers)."""
    return sales.sales_by_city(read_feed_csv(spark, feed_path))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_month(_tx(spark, data_dir))


def sales_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_city_month(_tx(spark, data_dir))


def sales_by_city_name(spark: SparkSession, data_dir: str) -> DataFrame:
    cities = read_parquet_table(spark, data_dir, "cities")
    return sales.sales_by_city_name(_tx(spark, data_dir), cities)


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    cities = read_parquet_table(spark, data_dir, "cities")
    return sales.sales_by_country(_tx(spark, data_dir), cities)


def sales_by_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_retailer(_tx(spark, data_dir))


def top_retailers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_retailers_per_city(_tx(spark, data_dir))


def approx_distinct_retailers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_distinct_retailers_by_city(_tx(spark, data_dir))


def approx_amount_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_amount_quantiles_by_city(_tx(spark, data_dir))


def sample_transactions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sales.sample_rows(_tx(spark, data_dir), 0.01, seed)


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.parse_sale_dates(_tx(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.late_arrivals(_tx(spark, data_dir))


def retailer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retailers by the month of their first sale, and how many stay active."""
    return calendar.retailer_cohorts(_tx(spark, data_dir))


def missing_feed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of hours in which the feed delivered nothing."""
    return calendar.missing_hours(_tx(spark, data_dir))


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a city has far more or fewer sales than in the four weeks before."""
    return calendar.unusual_days(_tx(spark, data_dir))


def match_refunds_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every refund the sale that it most likely reverses."""
    return matching.match_refunds(_tx(spark, data_dir))


# Reference SQL (DuckDB, over views named like the tables) for the exact jobs.

def summary_sql(keys: str, source: str, with_avg: bool = True) -> str:
    avg = f", {_s.avg_money('s', 'n')} AS avg_sales_amount" if with_avg else ""
    return f"""
SELECT {keys}, {_s.money('s')} AS total_sales_amount, t AS total_transactions{avg}
FROM (SELECT {keys}, sum({_s.cents('amount')}) AS s, count(amount) AS n,
             count(transactionid) AS t
      FROM ({source}) x GROUP BY {keys}) g
"""


WITH_MONTH_SQL = f"SELECT *, {_s.year_month(_s.sale_day('transactiondate'))} AS year_month FROM transactions"

SALES_BY_CITY_SQL = summary_sql("cityid", "SELECT * FROM transactions") + """
ORDER BY total_sales_amount DESC NULLS LAST, cityid ASC NULLS LAST
LIMIT 50
"""

SALES_BY_MONTH_SQL = f"""
SELECT year_month, total_sales_amount FROM ({summary_sql('year_month', WITH_MONTH_SQL, False)}) m
ORDER BY year_month DESC NULLS LAST
LIMIT 100
"""

SALES_BY_CITY_MONTH_SQL = summary_sql("cityid, year_month", WITH_MONTH_SQL)

SALES_BY_RETAILER_SQL = summary_sql(
    "retailerid",
    f"SELECT * REPLACE (nullif(upper({_s.strip_edges('retailerid')}), '') AS retailerid) FROM transactions",
)

SALES_BY_CITY_NAME_SQL = summary_sql(
    "city_name, state_name",
    "SELECT t.*, c.city_name, c.state_name FROM transactions t LEFT JOIN cities c ON t.cityid = c.cityid",
)

SALES_BY_COUNTRY_SQL = summary_sql(
    "country_code",
    "SELECT t.*, c.country_code FROM transactions t LEFT JOIN cities c ON t.cityid = c.cityid",
)

TOP_RETAILERS_PER_CITY_SQL = f"""
SELECT cityid, CAST(rank AS INTEGER) AS rank, retailerid, {_s.money('s')} AS total_sales_amount
FROM (SELECT cityid, retailerid, s,
             row_number() OVER (PARTITION BY cityid ORDER BY s DESC NULLS LAST, retailerid ASC) AS rank
      FROM (SELECT cityid, retailerid, sum({_s.cents('amount')}) AS s
            FROM (SELECT cityid, amount, nullif(upper({_s.strip_edges('retailerid')}), '') AS retailerid
                  FROM transactions) r
            WHERE cityid IS NOT NULL AND retailerid IS NOT NULL
            GROUP BY cityid, retailerid) g) w
WHERE rank <= 3
"""

PARSE_SALE_DATES_SQL = f"""
SELECT transactionid, transactiondate, {_s.sale_day('transactiondate')} AS sale_date FROM transactions
"""

LATE_ARRIVALS_REPORT_SQL = f"""
SELECT transactionid, cityid, sale_day, received_at, lag_days, source_file
FROM (SELECT *, CAST(date_diff('day', sale_day, CAST(received_at AS DATE)) AS INTEGER) AS lag_days
      FROM (SELECT *, {_s.sale_day('transactiondate')} AS sale_day FROM transactions) d) l
WHERE lag_days > 7
"""

RETAILER_COHORTS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT nullif(upper({_s.strip_edges('retailerid')}), '') AS retailer,
         date_trunc('month', {_s.sale_day('transactiondate')}) AS month
  FROM transactions),
cohorts AS (
  SELECT *, min(month) OVER (PARTITION BY retailer) AS cohort FROM pairs
  WHERE retailer IS NOT NULL AND month IS NOT NULL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS active_retailers,
       (SELECT count(DISTINCT retailer) FROM cohorts s WHERE s.cohort = c.cohort) AS cohort_size
FROM cohorts c GROUP BY cohort, month
"""

MISSING_FEED_HOURS_SQL = """
SELECT hour + INTERVAL 1 HOUR AS gap_start, next AS gap_end, date_diff('hour', hour, next) - 1 AS hours_missing
FROM (SELECT hour, lead(hour) OVER (ORDER BY hour) AS next
      FROM (SELECT DISTINCT date_trunc('hour', received_at) AS hour FROM transactions) h) n
WHERE date_diff('hour', hour, next) > 1
"""

UNUSUAL_SALES_DAYS_SQL = f"""
WITH counts AS (
  SELECT cityid, day, count(*) AS n
  FROM (SELECT cityid, {_s.sale_day('transactiondate')} AS day FROM transactions) t
  WHERE cityid IS NOT NULL AND day IS NOT NULL GROUP BY cityid, day),
days AS (
  SELECT cityid, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM counts), INTERVAL 1 DAY)) AS DATE) AS day
  FROM counts GROUP BY cityid),
filled AS (SELECT d.cityid, d.day, coalesce(n, 0) AS n FROM days d LEFT JOIN counts c ON d.cityid = c.cityid AND d.day = c.day),
judged AS (
  SELECT *, count(*) OVER w AS before, count(nullif(n, 0)) OVER w AS active, sum(n) OVER w AS s, sum(n * n) OVER w AS q
  FROM filled
  WINDOW w AS (PARTITION BY cityid ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT cityid, day AS sale_day, n AS row_count, s / 28 AS usual_count FROM judged
WHERE before = 28 AND active >= 14 AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)
"""

MATCH_REFUNDS_TO_SALES_SQL = f"""
WITH current AS (
  SELECT transactionid, amount, description, {_s.sale_day('transactiondate')} AS day,
         nullif(upper({_s.strip_edges('retailerid')}), '') AS retailer
  FROM transactions WHERE transactionid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY received_at DESC, source_file DESC,
          transactiondate DESC, retailerid DESC, description DESC, amount DESC, cityid DESC) = 1)
SELECT r.transactionid, r.day AS refund_day, r.amount, s.transactionid AS sale_id, s.day AS sale_day, s.amount AS sale_amount
FROM current r LEFT JOIN current s
     ON s.retailer = r.retailer AND s.description = r.description AND s.day <= r.day AND s.amount >= -r.amount
WHERE r.amount < 0
QUALIFY row_number() OVER (PARTITION BY r.transactionid ORDER BY s.day DESC NULLS LAST, s.transactionid DESC NULLS LAST) = 1
"""

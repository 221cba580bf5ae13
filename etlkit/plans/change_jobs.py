"""Current-state and validation jobs over the transaction feed and its
correction feed; each writes its tables and returns them read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlkit.operators import changes, history, records
from etlkit.plans import sql_text as _s
from etlkit.sinks.tables import save_table
from etlkit.sinks.workspace import Workspace, open_workspace
from etlkit.sources.files import read_parquet_table


def dedupe_transactions(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = ws or open_workspace(spark, "dedupe")
    current = changes.dedupe_transactions(read_parquet_table(spark, data_dir, "transactions"))
    save_table(current, ws.table("transactions_current"), format="parquet")
    return spark.table(ws.table("transactions_current"))


def quarantine_bad_transactions(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Valid feed rows to a clean table, failing rows with their reasons to a
    quarantine table; returns one report row per input row, read back from
    the two tables, so together they are shown to hold every row once."""
    ws = ws or open_workspace(spark, "feed_checks")
    tx = read_parquet_table(spark, data_dir, "transactions")
    cities = read_parquet_table(spark, data_dir, "cities")
    # Each table is written by its own pass over the feed (see write_validated).
    checked = records.transaction_reasons(tx, cities)
    ok = F.size("reasons") == 0
    save_table(checked.where(ok).drop("reasons"), ws.table("clean"), format="parquet")
    save_table(checked.where(~ok), ws.table("quarantine"), format="parquet")
    clean = spark.table(ws.table("clean")).select(
        "transactionid", "received_at", "source_file",
        F.lit(True).alias("is_valid"), F.array().cast("array<string>").alias("reasons"),
    )
    bad = spark.table(ws.table("quarantine")).select(
        "transactionid", "received_at", "source_file", F.lit(False).alias("is_valid"), "reasons"
    )
    return clean.unionByName(bad)


def upsert_corrections_table(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Merge the correction feed into the current transactions; unusable
    changes go to a quarantine table.  Returns the merged table read back."""
    ws = ws or open_workspace(spark, "corrections")
    tx = read_parquet_table(spark, data_dir, "transactions")
    fixes = read_parquet_table(spark, data_dir, "corrections")
    merged, quarantined = changes.merge_corrections(tx, fixes)
    save_table(merged, ws.table("transactions_merged"), format="parquet")
    save_table(quarantined, ws.table("corrections_quarantine"), format="parquet")
    return spark.table(ws.table("transactions_merged"))


def transaction_history(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Every version of every sale with the time span in which it was valid,
    written to a history table."""
    ws = ws or open_workspace(spark, "history")
    versions = history.transaction_history(
        read_parquet_table(spark, data_dir, "transactions"), read_parquet_table(spark, data_dir, "corrections"))
    save_table(versions, ws.table("transaction_history"), format="parquet")
    return spark.table(ws.table("transaction_history"))


# Reference SQL (DuckDB, over views named like the tables) for the exact jobs.

_LATEST = """
SELECT * FROM transactions WHERE transactionid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY received_at DESC, source_file DESC,
        transactiondate DESC, retailerid DESC, description DESC, amount DESC, cityid DESC) = 1
"""

DEDUPE_TRANSACTIONS_SQL = _LATEST

QUARANTINE_BAD_TRANSACTIONS_SQL = f"""
SELECT transactionid, received_at, source_file, len(reasons) = 0 AS is_valid, reasons
FROM (SELECT t.*,
             list_filter([CASE WHEN transactionid IS NULL THEN 'null_id' END,
                          CASE WHEN {_s.sale_day('transactiondate')} IS NULL THEN 'bad_date' END,
                          CASE WHEN amount IS NULL THEN 'null_amount' END,
                          CASE WHEN cityid IS NULL OR cityid NOT IN (SELECT cityid FROM cities)
                               THEN 'unknown_city' END,
                          CASE WHEN retailerid IS NULL OR {_s.strip_edges('retailerid')} = ''
                               THEN 'null_retailer' END],
                         lambda x: x IS NOT NULL) AS reasons
      FROM transactions t) r
"""

UPSERT_CORRECTIONS_TABLE_SQL = f"""
WITH base AS ({_LATEST}),
valid AS (
  SELECT DISTINCT *, lower({_s.strip_edges('op')}) AS o FROM corrections
  WHERE lower({_s.strip_edges('op')}) IN ('upsert', 'delete')),
last AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY changed_at DESC, change_id DESC) = 1),
deleted AS (SELECT DISTINCT transactionid FROM valid WHERE o = 'delete'),
merged AS (
  SELECT b.* FROM base b WHERE b.transactionid NOT IN (SELECT transactionid FROM last)
  UNION ALL
  SELECT CASE WHEN d.transactionid IS NULL THEN b.transactiondate END,
         l.transactionid,
         CASE WHEN d.transactionid IS NULL THEN b.retailerid END,
         l.description, l.amount, l.cityid,
         CASE WHEN d.transactionid IS NULL THEN b.received_at END,
         CASE WHEN d.transactionid IS NULL THEN b.source_file END
  FROM last l LEFT JOIN base b ON b.transactionid = l.transactionid
       LEFT JOIN deleted d ON d.transactionid = l.transactionid
  WHERE l.o = 'upsert')
SELECT * FROM merged
"""


def feed_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts per delivery file of the transaction feed."""
    return records.feed_quality_by_file(read_parquet_table(spark, data_dir, "transactions"))


FEED_QUALITY_BY_FILE_SQL = f"""
SELECT source_file, sum(n) AS row_count, sum(n - 1) AS duplicate_rows,
       sum(CASE WHEN transactionid IS NULL THEN n ELSE 0 END) AS null_ids,
       sum(CASE WHEN {_s.sale_day('transactiondate')} IS NULL THEN n ELSE 0 END) AS bad_dates,
       sum(CASE WHEN amount IS NULL THEN n ELSE 0 END) AS null_amounts,
       sum(CASE WHEN retailerid IS NULL OR {_s.strip_edges('retailerid')} = '' THEN n ELSE 0 END)
         AS blank_retailers
FROM (SELECT *, count(*) AS n FROM transactions GROUP BY ALL) d
GROUP BY source_file
"""

TRANSACTION_HISTORY_SQL = f"""
WITH events AS (
  SELECT transactionid, received_at AS instant, NULL AS change_id, source_file, amount, cityid, description, true AS alive
  FROM transactions WHERE transactionid IS NOT NULL
  UNION ALL
  SELECT transactionid, changed_at, change_id, NULL, amount, cityid, description, lower({_s.strip_edges('op')}) = 'upsert'
  FROM corrections WHERE lower({_s.strip_edges('op')}) IN ('upsert', 'delete')),
steps AS (
  SELECT * FROM events
  QUALIFY row_number() OVER (PARTITION BY transactionid, instant ORDER BY change_id DESC NULLS LAST, source_file DESC NULLS LAST,
          amount DESC NULLS LAST, cityid DESC NULLS LAST, description DESC NULLS LAST) = 1),
compared AS (
  SELECT *, coalesce(lag(alive) OVER w, false) AS was_alive,
         lag(amount) OVER w IS NOT DISTINCT FROM amount AND lag(cityid) OVER w IS NOT DISTINCT FROM cityid
           AND lag(description) OVER w IS NOT DISTINCT FROM description AS same
  FROM steps WINDOW w AS (PARTITION BY transactionid ORDER BY instant)),
versions AS (
  SELECT *, lead(instant) OVER (PARTITION BY transactionid ORDER BY instant) AS valid_to
  FROM compared WHERE alive <> was_alive OR (alive AND NOT same))
SELECT transactionid, amount, cityid, description, instant AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions WHERE alive
"""

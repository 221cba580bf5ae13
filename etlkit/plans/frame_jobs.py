"""Probes of a table: emptiness, first cells, profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlkit.operators import frames
from etlkit.sources.files import read_parquet_table

FIRST_OR_DEFAULT_SCHEMA = (
    "probe STRING, head_int INT, head_long BIGINT, head_string STRING, "
    "head_double DOUBLE, head_timestamp TIMESTAMP_NTZ, head_boolean BOOLEAN"
)


def is_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = read_parquet_table(spark, data_dir, "transactions")
    probes = [
        ("all", tx),
        ("refunds", tx.where(F.col("amount") < 0)),
        ("impossible", tx.where(F.col("amount") > 1e12)),
        ("typed_empty", spark.createDataFrame([], tx.schema)),
    ]
    return frames.emptiness_report(spark, probes)


def first_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed first cells of the feed sorted by arrival, and of an empty probe."""
    tx = read_parquet_table(spark, data_dir, "transactions")
    ordered = tx.orderBy(F.col("received_at").asc_nulls_last(), F.col("transactionid").asc_nulls_last())
    probe = ordered.select(
        "cityid", "transactionid", "retailerid", "amount", "received_at",
        (F.col("amount") > 100).alias("over_100"),
    )
    rows = []
    for name, df in (("sorted", probe), ("empty", probe.where(F.lit(False)))):
        head = frames.head_row(df)
        rows.append((
            name,
            frames.head_value(head, "cityid", "int"),
            frames.head_value(head, "transactionid", "long"),
            frames.head_value(head, "retailerid", "string"),
            frames.head_value(head, "amount", "double"),
            frames.head_value(head, "received_at", "timestamp"),
            frames.head_value(head, "over_100", "boolean"),
        ))
    return spark.createDataFrame(rows, FIRST_OR_DEFAULT_SCHEMA)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.table_profile(read_parquet_table(spark, data_dir, "transactions"))


# Reference SQL (DuckDB, over views named like the tables) for the exact jobs.

IS_EMPTY_SQL = """
SELECT 'all' AS probe, NOT EXISTS (SELECT 1 FROM transactions) AS is_empty
UNION ALL SELECT 'refunds', NOT EXISTS (SELECT 1 FROM transactions WHERE amount < 0)
UNION ALL SELECT 'impossible', NOT EXISTS (SELECT 1 FROM transactions WHERE amount > 1e12)
UNION ALL SELECT 'typed_empty', true
"""

_FIRST = """
(SELECT cityid, transactionid, retailerid, amount, received_at FROM transactions {where}
 ORDER BY received_at ASC NULLS LAST, transactionid ASC NULLS LAST LIMIT 1)
"""

FIRST_OR_DEFAULT_SQL = f"""
SELECT 'sorted' AS probe, CAST(coalesce(cityid, 0) AS INTEGER) AS head_int,
       CAST(coalesce(transactionid, 0) AS BIGINT) AS head_long, retailerid AS head_string,
       coalesce(amount, 0.0) AS head_double, received_at AS head_timestamp,
       coalesce(amount > 100, false) AS head_boolean
FROM {_FIRST.format(where='')} s
UNION ALL
SELECT 'empty', 0, 0, '', 0.0, TIMESTAMP '1970-01-01 00:00:00', false
"""

TABLE_PROFILE_SQL = """
SELECT c.column_name, c.data_type, n.row_count
FROM (VALUES ('transactiondate', 'string'), ('transactionid', 'bigint'), ('retailerid', 'string'),
             ('description', 'string'), ('amount', 'double'), ('cityid', 'int'),
             ('received_at', 'timestamp_ntz'), ('source_file', 'string')) c(column_name, data_type),
     (SELECT count(*) AS row_count FROM transactions) n
"""

"""Helpers for checking a job against reference SQL run by DuckDB.

Both results are compared as multisets of rows; doubles are compared after
rounding to 9 significant digits, dates and timestamps by value, lists
element-wise and structs field by field, in order.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

from pyspark.sql import DataFrame

TABLES = (
    "transactions", "corrections", "text_lines", "signups", "employees", "contacts",
    "activity_docs", "cities", "customer", "orders", "events", "documents",
)


def duckdb_connection(data_dir: str):
    """A DuckDB connection with one view per Parquet table of `data_dir`."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return _norm(float(value))
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row) -> tuple:
    return tuple(_norm(v) for v in row)


def spark_rows(df: DataFrame) -> Counter:
    return Counter(_key(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> Counter:
    return Counter(_key(r) for r in con.execute(sql).fetchall())


def compare(df: DataFrame, con, sql: str) -> tuple[bool, str]:
    """(equal, explanation) for a Spark result and the reference SQL."""
    got = spark_rows(df)
    want = duckdb_rows(con, sql)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    missing = want - got
    extra = got - want
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )

"""Small questions about a table: is it empty, what is its first cell, what
are its columns.  Each answer is computed by Spark with an early-stopping
action (a limit of one row) or a count, and returned as a small DataFrame."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

# Default of each typed head getter when the table has no rows.
HEAD_DEFAULTS = {
    "int": 0,
    "long": 0,
    "string": "",
    "double": 0.0,
    "timestamp": dt.datetime(1970, 1, 1, 0, 0, 0),
    "boolean": False,
}

# Value of a NULL cell for the getters of primitive types; strings and
# timestamps stay NULL.
NULL_CELL = {"int": 0, "long": 0, "double": 0.0, "boolean": False}


def is_empty(df: DataFrame) -> bool:
    """True when the table has no row; reads at most one row."""
    return df.isEmpty()


def head_row(df: DataFrame) -> Row | None:
    """The first row, or None; one action that stops after one row."""
    rows = df.head(1)
    return rows[0] if rows else None


def head_value(row: Row | None, column: str, kind: str):
    """A typed first cell: the default when there is no row, and the
    primitive zero for a NULL cell of an int, long, double or boolean."""
    if row is None:
        return HEAD_DEFAULTS[kind]
    value = row[column]
    if value is None:
        return NULL_CELL.get(kind)
    return value


def emptiness_report(spark: SparkSession, probes: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    rows = [(name, is_empty(df)) for name, df in probes]
    return spark.createDataFrame(rows, "probe STRING, is_empty BOOLEAN")


def table_profile(df: DataFrame) -> DataFrame:
    """(column_name, data_type, row_count) per column in schema order."""
    spark = df.sparkSession
    n = df.count()
    rows = [(f.name, f.dataType.simpleString(), n) for f in df.schema.fields]
    return spark.createDataFrame(rows, "column_name STRING, data_type STRING, row_count BIGINT")


def first_value(df: DataFrame, kind: str):
    """The first cell of the first row as a typed value (kind: int, long,
    string, double, timestamp or boolean), with the kind's default when the
    table has no rows.  Sort the table first: otherwise "first" is arbitrary."""
    row = head_row(df.select(df.columns[0]))
    return head_value(row, df.columns[0], kind)

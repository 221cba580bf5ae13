import datetime as dt
import functools
import sqlite3
import sys
import uuid

import pytest
from pyspark import cloudpickle
from etlkit.sources import dbapi

# Helpers below run inside Python tasks, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
SCHEMA = "k BIGINT, s STRING, d DOUBLE, t TIMESTAMP_NTZ"
ROWS = [(i, None if i % 5 == 0 else f"s{i}" if i % 3 else "", i / 4, dt.datetime(2021, 1, 1 + i % 28, i % 24))
        for i in range(1, 41)] + [(None, "no key", 0.0, None)]


def url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def rows_of(df):
    return sorted((tuple(r) for r in df.select("k", "s", "d", "t").collect()), key=str)


def sqlite_table(folder, columns="s TEXT, k INTEGER, t TEXT, d REAL"):
    path = f"{folder}/db-{uuid.uuid4().hex[:6]}.sqlite"
    with sqlite3.connect(path) as conn:
        conn.execute(f"CREATE TABLE T ({columns})")
    return path, functools.partial(sqlite3.connect, path, timeout=60)


def as_text(values):
    return tuple(v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v for v in values)


@pytest.mark.parametrize("batch", [1, 7, 5000])
def test_insert_partitions_by_column_name(spark, folder, batch):
    path, connect = sqlite_table(folder)
    with sqlite3.connect(path) as conn:
        conn.execute("INSERT INTO T (k, s) VALUES (-1, 'already there')")
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    dbapi.insert_partitions(df, connect, "T", batch_size=batch, adapt=as_text)
    with sqlite3.connect(path) as conn:
        got = conn.execute("SELECT k, s, d, t FROM T").fetchall()
    assert len(got) == len(ROWS) + 1
    assert sorted(got, key=str) == sorted([as_text(r) for r in ROWS] + [(-1, "already there", None, None)], key=str)


PLAIN = ["k", "IF(k % 2 = 0, 'é', NULL) AS s", "IF(k % 2 = 0, NULL, CAST(k AS INT)) AS n", "k / 4 AS d", "IF(k = 1, NULL, k / 4) AS e",
         "CAST(k AS DECIMAL(9, 2)) AS m", "k = 1 AS b", "DATE'2024-02-29' AS day", "TIMESTAMP_NTZ'2024-03-31 02:30:00.00012' AS t"]


@pytest.mark.parametrize("others", [[], ["TIMESTAMP'2024-03-31 12:30:00' AS at", "CAST('x' AS BINARY) AS bytes"]])
def test_inserted_values_are_those_of_a_row(spark, folder, monkeypatch, others):
    df = spark.range(1, 8).toDF("k").selectExpr(*PLAIN, *others)
    path, connect = sqlite_table(folder, ", ".join(f"{c} TEXT" for c in df.columns))
    if not others:
        # Rows of plain types come to Python in batches, not one by one.
        monkeypatch.delattr(type(df), "foreachPartition")
    dbapi.insert_partitions(df, connect, "T", batch_size=3, adapt=lambda values: tuple(map(repr, values)))
    with sqlite3.connect(path) as conn:
        assert sorted(conn.execute("SELECT * FROM T")) == sorted(tuple(map(repr, row)) for row in df.collect())


def test_failed_partition_rolls_back_its_open_batch(spark, folder):
    path, connect = sqlite_table(folder, "k INTEGER NOT NULL, s TEXT, t TEXT, d REAL")
    # Row 8 has a NULL key, which the table refuses: the batch holding it fails.
    rows = [(i, "x", 1.0, None) for i in range(1, 8)] + [(None, "bad", 1.0, None)]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    with pytest.raises(Exception):
        dbapi.insert_partitions(df, connect, "T", batch_size=3, adapt=as_text)
    with sqlite3.connect(path) as conn:
        # Two full batches were committed before the failing one.
        assert conn.execute("SELECT count(*) FROM T").fetchone()[0] == 6


def test_update_by_key_is_idempotent_and_ignores_unmatched_keys(spark, folder):
    path, connect = sqlite_table(folder)
    dbapi.insert_partitions(spark.createDataFrame(ROWS, SCHEMA), connect, "T", adapt=as_text)
    updates = spark.createDataFrame([(1, "new", None), (999, "nobody", 1.0)], "k BIGINT, s STRING, d DOUBLE")
    for _ in range(2):
        dbapi.update_partitions(updates, connect, "T", ["k"], ["s", "d"], batch_size=1)
    with sqlite3.connect(path) as conn:
        assert conn.execute("SELECT s, d FROM T WHERE k = 1").fetchall() == [("new", None)]
        assert conn.execute("SELECT count(*) FROM T").fetchone()[0] == len(ROWS)


def test_read_ranges(spark, folder):
    path, connect = sqlite_table(folder)
    dbapi.insert_partitions(spark.createDataFrame(ROWS, SCHEMA), connect, "T", adapt=as_text)
    df = dbapi.read_ranges(spark, connect, "SELECT k, s FROM T WHERE rowid >= ? AND rowid < ?",
                           [(0, 10), (10, 20), (20, 1000)], "k BIGINT, s STRING")
    assert df.count() == len(ROWS)
    assert sorted(map(tuple, df.collect()), key=str) == sorted([(r[0], r[1]) for r in ROWS], key=str)


def test_insert_with_a_connection_cap(spark, folder):
    path, connect = sqlite_table(folder)
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(6)
    dbapi.insert_partitions(df, connect, "T", batch_size=4, adapt=as_text, max_connections=2)
    with sqlite3.connect(path) as conn:
        assert conn.execute("SELECT count(*) FROM T").fetchone()[0] == len(ROWS)

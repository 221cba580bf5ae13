"""Versions of sales and comparisons of tables, on rows made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from etlkit.operators import history
from etlkit.sources.files import FEED_SCHEMA
from etlkit.streaming.files import CHANGE_SCHEMA

T = [dt.datetime(2021, 1, d) for d in range(1, 10)]


def sale(i, amount, at, file="f", city=7, text="x"):
    return ("2021-01-01", i, "R", text, amount, city, at, file)


def change(n, i, op, amount, at, city=7, text="x"):
    return (n, i, op, amount, city, text, at)


def versions(spark, sales, changes):
    out = history.transaction_history(spark.createDataFrame(sales, FEED_SCHEMA), spark.createDataFrame(changes, CHANGE_SCHEMA))
    return sorted((r.transactionid, r.amount, r.valid_from, r.valid_to, r.is_current) for r in out.collect())


def test_resends_without_a_change_start_no_version(spark):
    rows = [sale(1, 5.0, T[0]), sale(1, 5.0, T[0]), sale(1, 5.0, T[1]), sale(1, 6.0, T[2]), sale(None, 1.0, T[0])]
    assert versions(spark, rows, []) == [(1, 5.0, T[0], T[2], False), (1, 6.0, T[2], None, True)]


def test_deletes_close_a_version_and_upserts_open_another(spark):
    changes = [change(1, 1, " Delete", None, T[2]), change(2, 1, "delete", None, T[3]), change(3, 1, "UPSERT", 5.0, T[4]),
               change(4, 1, "merge?", 9.0, T[5]), change(5, 1, None, 9.0, T[5]), change(6, 2, "delete", None, T[0]),
               change(7, 3, "upsert", 3.0, T[0])]
    assert versions(spark, [sale(1, 5.0, T[0])], changes) == [
        (1, 5.0, T[0], T[2], False), (1, 5.0, T[4], None, True), (3, 3.0, T[0], None, True)]


def test_the_last_event_of_an_instant_counts(spark):
    rows = [sale(1, 5.0, T[0], "b"), sale(1, 9.0, T[0], "a"), sale(2, 1.0, T[0]), sale(2, 2.0, T[0]), sale(3, 1.0, T[0])]
    changes = [change(2, 3, "upsert", 8.0, T[0]), change(1, 3, "delete", None, T[0])]
    assert versions(spark, rows, changes) == [(1, 5.0, T[0], None, True), (2, 2.0, T[0], None, True), (3, 8.0, T[0], None, True)]


def test_null_values_are_values(spark):
    rows = [sale(1, None, T[0]), sale(1, None, T[1]), sale(1, 1.0, T[2]), sale(1, None, T[3])]
    out = history.transaction_history(spark.createDataFrame(rows, FEED_SCHEMA), spark.createDataFrame([], CHANGE_SCHEMA))
    assert [r.amount for r in out.orderBy("valid_from").collect()] == [None, 1.0, None]


def test_versions_at_an_instant(spark):
    out = history.transaction_history(
        spark.createDataFrame([sale(1, 5.0, T[0]), sale(1, 6.0, T[2]), sale(2, 1.0, T[3])], FEED_SCHEMA),
        spark.createDataFrame([], CHANGE_SCHEMA))
    for at, expected in ((T[0], {1: 5.0}), (T[1], {1: 5.0}), (T[2], {1: 6.0}), (T[8], {1: 6.0, 2: 1.0})):
        rows = history.versions_at(out, F.lit(str(at)).cast("timestamp_ntz")).collect()
        assert {r.transactionid: r.amount for r in rows} == expected


def test_compare_versions(spark):
    schema = "id long, a string, b double"
    old = spark.createDataFrame([(1, "x", 1.0), (2, "", None), (3, None, 2.0), (4, "x", 1.0)], schema)
    new = spark.createDataFrame([(1, "x", 1.0), (2, None, None), (3, "y", 3.0), (5, None, None)], schema)
    got = {r.id: (r.difference, r.changed_columns) for r in history.compare_versions(old, new, "id", ["a", "b"]).collect()}
    assert got == {2: ("changed", ["a"]), 3: ("changed", ["a", "b"]), 4: ("removed", []), 5: ("added", [])}
    back = {r.id: r.difference for r in history.compare_versions(new, old, "id", ["a", "b"]).collect()}
    assert back == {2: "changed", 3: "changed", 4: "added", 5: "removed"}

"""Replacing and merging partitions, on rows made up for these tests."""

import pytest
from pyspark.sql import functions as F

from etlkit.sinks import partitions
from etlkit.sinks.tables import save_table
from etlkit.sinks.workspace import open_workspace


@pytest.fixture()
def table(spark):
    """Three appends of a few files each to the months a and b; month c is one file."""
    name = open_workspace(spark, "parts").table("t")
    for k in range(3):
        rows = spark.range(k, 300, 3).selectExpr("id DIV 2 AS id", "CAST(id AS string) AS text", "IF(id < 150, 'a', 'b') AS month")
        rows.repartition(3).write.mode("append").partitionBy("month").saveAsTable(name)
    save_table(spark.createDataFrame([(1, None, "c")] * 2, "id long, text string, month string").coalesce(1), name,
               partition_by=["month"], mode="append")
    return name


def content(spark, table):
    return sorted(map(str, spark.table(table).select("id", "text", "month").collect()))


def files(spark, table):
    rows = spark.table(table).select("month", F.col("_metadata.file_path").alias("path")).distinct().collect()
    return {(r.month, r.path) for r in rows}


def test_small_files_become_one(spark, table):
    rows, before = content(spark, table), files(spark, table)
    got = {r.month: tuple(r)[1:] for r in partitions.merge_small_files(spark, table, "month").collect()}
    assert got == {"a": (150, 9, 1), "b": (150, 9, 1), "c": (2, 1, 1)}
    after = files(spark, table)
    assert content(spark, table) == rows
    assert {f for f in after if f[0] == "c"} == {f for f in before if f[0] == "c"}
    partitions.merge_small_files(spark, table, "month")
    assert files(spark, table) == after
    save_table(spark.createDataFrame([(7, "new", "a")], "id long, text string, month string"), table,
               partition_by=["month"], mode="append")
    assert len(content(spark, table)) == len(rows) + 1


def test_large_partitions_keep_several_files(spark, table):
    rows, size = content(spark, table), partitions.partition_files(spark, table, "month")["a"]["bytes"]
    got = {r.month: r.files_after for r in partitions.merge_small_files(spark, table, "month", size // 3).collect()}
    assert 1 < got["a"] <= 3 and content(spark, table) == rows


def test_a_stop_before_the_switch_changes_nothing(spark, table, monkeypatch):
    rows, before = content(spark, table), files(spark, table)

    class Stop(Exception):
        pass

    def stop(value):
        raise Stop

    monkeypatch.setattr(partitions, "_SIMPLE", type("Never", (), {"fullmatch": staticmethod(stop)}))
    with pytest.raises(Stop):
        partitions.merge_small_files(spark, table, "month")
    assert (content(spark, table), files(spark, table)) == (rows, before)
    monkeypatch.undo()
    partitions.merge_small_files(spark, table, "month")
    assert content(spark, table) == rows and len(files(spark, table)) == 3


def test_replaced_partitions_leave_the_others(spark, table):
    new = spark.createDataFrame([("b", 5, "x"), ("d", 6, "y")], "month string, id long, text string")
    old = [r for r in content(spark, table) if "month='a'" in r or "month='c'" in r]
    assert partitions.replace_partitions(new, table, "month") == ["b", "d"]
    assert content(spark, table) == sorted([*old, "Row(id=5, text='x', month='b')", "Row(id=6, text='y', month='d')"])

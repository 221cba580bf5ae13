import datetime as dt

import pytest
from pyspark.sql.utils import AnalysisException

from etlkit.sinks import catalog
from etlkit.sinks.tables import LAYOUTS, FormatUnavailableError, save_layout, save_table
from etlkit.sinks.workspace import open_workspace

SCHEMA = "k BIGINT, s STRING, d DOUBLE, p INT, t TIMESTAMP_NTZ"
ROWS = [
    (1, 'comma, "quote"', 1.5, 1, dt.datetime(2021, 1, 1, 1, 2, 3, 456789)),
    (2, "line\nbreak", None, None, dt.datetime(2021, 1, 1)),
    (3, "", 0.1, 2, None),
    (4, None, -2.0, 2, dt.datetime(2024, 2, 29, 23, 59, 59, 1)),
    (5, "  padded  ", 1e300, 1, dt.datetime(1999, 12, 31)),
    (5, "  padded  ", 1e300, 1, dt.datetime(1999, 12, 31)),
]


@pytest.mark.parametrize("fmt", [None, "parquet", "csv", "json", "avro"])
def test_every_layout_round_trips(spark, fmt):
    ws = open_workspace(spark, "t")
    df = spark.createDataFrame(ROWS, SCHEMA)
    for layout in LAYOUTS:
        name = ws.table(f"x_{layout}")
        save_layout(df, name, layout, fmt, ws.path(layout), ["p"])
        back = spark.table(name).select(*df.columns)
        assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str), (fmt, layout)


def test_overwrite_replaces_an_existing_table(spark):
    ws = open_workspace(spark, "t")
    df = spark.createDataFrame(ROWS, SCHEMA)
    save_table(df, ws.table("x"), format="parquet", partition_by=["p"])
    save_table(df.limit(1), ws.table("x"), format="parquet", partition_by=["p"])
    assert spark.table(ws.table("x")).count() == 1


def test_delta_fails_clearly_without_the_package(spark):
    ws = open_workspace(spark, "t")
    with pytest.raises(FormatUnavailableError):
        save_table(spark.range(1), ws.table("d"), format="delta")
    assert not catalog.table_exists(spark, ws.table("d"))


def test_save_modes(spark):
    ws = open_workspace(spark, "t")
    name = ws.table("m")
    save_table(spark.range(2), name, format="parquet", mode="overwrite")
    save_table(spark.range(3), name, format="parquet", mode="append")
    save_table(spark.range(100), name, format="parquet", mode="ignore")
    with pytest.raises(AnalysisException):
        save_table(spark.range(100), name, format="parquet", mode="errorifexists")
    assert spark.table(name).count() == 5


def test_rename_partitioned_table_keeps_rows(spark):
    ws = open_workspace(spark, "t")
    df = spark.createDataFrame(ROWS, SCHEMA)
    save_table(df, ws.table("a"), format="parquet", partition_by=["p"])
    assert catalog.rename_table(spark, ws.table("a"), ws.table("b"))
    assert catalog.count_rows(spark, ws.table("b")) == len(ROWS)
    assert not catalog.rename_table(spark, ws.table("missing"), ws.table("c"))
    catalog.truncate_table(spark, ws.table("b"))
    assert catalog.count_rows(spark, ws.table("b")) == 0
    catalog.drop_table(spark, ws.table("b"))
    catalog.drop_table(spark, ws.table("b"))
    assert not catalog.table_exists(spark, ws.table("b"))


def test_truncating_an_external_table_fails(spark):
    ws = open_workspace(spark, "t")
    save_table(spark.range(3), ws.table("e"), format="parquet", path=ws.path("e"))
    with pytest.raises(AnalysisException):
        catalog.truncate_table(spark, ws.table("e"))


def test_database_lifecycle(spark, folder):
    name = "etlkit_test_db"
    previous = catalog.current_database(spark)
    catalog.create_database(spark, name, f"{folder}/db")
    catalog.create_database(spark, name, f"{folder}/db")
    catalog.use_database(spark, name)
    save_table(spark.range(4), "numbers", format="parquet")
    spark.range(1).createOrReplaceTempView("a_view")
    assert catalog.list_tables(spark, name) == ["numbers"]
    catalog.use_database(spark, previous)
    assert name in catalog.list_databases(spark)
    with pytest.raises(AnalysisException):
        catalog.drop_database(spark, name)
    catalog.drop_database(spark, name, cascade=True)
    assert name not in catalog.list_databases(spark)


def test_cached_views(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    cached = catalog.cache_and_register(df, "etlkit_view")
    catalog.cache_and_register(df, "etlkit_view", global_view=True)
    assert spark.table("etlkit_view").count() == len(ROWS)
    assert spark.newSession().table("global_temp.etlkit_view").count() == len(ROWS)
    assert cached.storageLevel.useDisk and cached.storageLevel.useMemory
    cached.unpersist()

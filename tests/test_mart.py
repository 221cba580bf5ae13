"""Loads of the star schema and of files with changing headers, on rows made up for these tests."""

import datetime as dt

import pytest

from etlkit.operators.keys import number_rows
from etlkit.plans import mart_jobs
from etlkit.sinks.workspace import open_workspace
from etlkit.sources import files

T = [dt.datetime(2021, 1, d) for d in range(1, 10)]


def sale(i, amount, at, shop="RT1", city=10, day="2021-01-01"):
    return (day, i, shop, "x", amount, city, at, "f")


SALES = [sale(1, 1.0, T[0]), sale(1, 1.0, T[0]), sale(2, 2.0, T[1], " rt2 ", 12), sale(3, 3.0, T[2], None, None),
         sale(25_000_000, 4.0, T[3], "RT3", 99, "n/a"), sale(None, 9.0, T[3]), sale(1, 1.5, T[4], "RT3", 12),
         sale(2, 0.5, T[0], "RT9"), sale(4, 5.0, T[5], " ", 10)]


@pytest.fixture(scope="module")
def cities(spark):
    return spark.createDataFrame([(10, "Ten", "S", "XA"), (12, "Twelve", "S", "XB")],
                                 "cityid BIGINT, city_name STRING, state_name STRING, country_code STRING")


def load(spark, cities, *runs):
    database = open_workspace(spark, "mart").database
    keys = []
    for rows in runs:
        mart_jobs.load_sales(spark.createDataFrame(rows, files.FEED_SCHEMA), cities, database)
        keys.append({r.retailer: r.retailer_key for r in spark.table(f"{database}.{mart_jobs.RETAILERS}").collect()})
    for before, after in zip(keys, keys[1:]):
        assert before.items() <= after.items()
    assert sorted(keys[-1].values()) == list(range(len(keys[-1])))
    rows = mart_jobs.sales_with_dimensions(spark, database).collect()
    assert all(r.retailer_key == keys[-1][r.retailerid] for r in rows)
    return sorted((r.transactionid, str(r.sale_day), r.amount, r.retailerid, r.city_name) for r in rows)


def test_facts_do_not_depend_on_the_runs(spark, cities):
    expected = [(1, "2021-01-01", 1.5, "RT3", "Twelve"), (2, "2021-01-01", 2.0, "RT2", "Twelve"),
                (3, "2021-01-01", 3.0, None, None), (4, "2021-01-01", 5.0, None, "Ten"), (25_000_000, "None", 4.0, "RT3", None)]
    for runs in ([SALES], [SALES[:5], SALES[5:]], [SALES[5:], SALES[:5], SALES[:5], []]):
        assert load(spark, cities, *runs) == expected


def test_numbers_have_no_gaps(spark):
    rows = spark.range(0, 1000, 1, 7).where("id % 3 = 0")
    assert sorted(r.n for r in number_rows(rows, "n", 5).collect()) == list(range(5, 5 + rows.count()))
    assert number_rows(rows.limit(0), "n").count() == 0


def test_columns_bind_by_header(spark, folder):
    layouts = {"a.csv": 'id,name\n1,"x, ""y"""\n2,""\n', "b.csv": 'extra,name,id\n"e","two\nlines",3\n', "c d.csv": "name,id\nz,4\n",
               "e.csv": "id\n", "f.csv": "id,name\n5,\\N\n"}
    for name, text in layouts.items():
        with open(f"{folder}/{name}", "w") as out:
            out.write(text)
    got = files.read_csv_by_name(spark, folder, "id BIGINT, name STRING, day DATE")
    assert got.columns == ["id", "name", "day", "extra"]
    assert sorted(map(tuple, got.collect())) == [
        (1, 'x, "y"', None, None), (2, "", None, None), (3, "two\nlines", None, "e"), (4, "z", None, None), (5, None, None, None)]

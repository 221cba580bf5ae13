"""The approximate jobs stay within their error bounds on the real tables,
checked against exact answers computed by DuckDB (a brute-force count)."""

import math
import os

import pytest

from etlkit.plans import sales_jobs, text_jobs
from etlkit.plans import sql_text as s
from etlkit.testing import duckdb_connection

FOLDERS = ["sf0.01", "odd"]

TOKENS = f"SELECT unnest(string_split({s.lower('value')}, ' ')) AS w FROM text_lines WHERE value IS NOT NULL"


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_top_words(spark, data_root, name):
    folder = os.path.join(data_root, name)
    con = duckdb_connection(folder)
    exact = dict(con.execute(f"SELECT w, count(*) FROM ({TOKENS}) t GROUP BY w").fetchall())
    total = sum(exact.values())
    got = {r.word: r.est_frequency for r in text_jobs.approx_top_words(spark, folder).collect()}
    for word, f in exact.items():
        if f >= 0.001 * total:
            assert word in got, word
        if f < 0.0005 * total:
            assert word not in got, word
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.0005 * total, word


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_distinct_words(spark, data_root, name):
    folder = os.path.join(data_root, name)
    exact = duckdb_connection(folder).execute(f"SELECT count(DISTINCT w) FROM ({TOKENS}) t").fetchone()[0]
    est = text_jobs.approx_distinct_words(spark, folder).first()[0]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_distinct_retailers_by_city(spark, data_root, name):
    folder = os.path.join(data_root, name)
    sql = f"""SELECT cityid, count(DISTINCT nullif(upper({s.strip_edges('retailerid')}), ''))
              FROM transactions GROUP BY cityid"""
    exact = dict(duckdb_connection(folder).execute(sql).fetchall())
    got = {r.cityid: r.retailer_estimate for r in sales_jobs.approx_distinct_retailers_by_city(spark, folder).collect()}
    assert set(got) == set(exact)
    for city, x in exact.items():
        assert abs(got[city] - x) <= 0.15 * x + 1
        assert (got[city] == 0) == (x == 0)


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_amount_quantiles_by_city(spark, data_root, name):
    folder = os.path.join(data_root, name)
    con = duckdb_connection(folder)
    amounts = {}
    for city, amount in con.execute("SELECT cityid, amount FROM transactions WHERE amount IS NOT NULL").fetchall():
        amounts.setdefault(city, []).append(amount)
    cities = {r[0] for r in con.execute("SELECT DISTINCT cityid FROM transactions").fetchall()}
    got = {r.cityid: (r.p50, r.p90, r.p99) for r in sales_jobs.approx_amount_quantiles_by_city(spark, folder).collect()}
    assert set(got) == cities
    for city in cities:
        values = sorted(amounts.get(city, []))
        n = len(values)
        if n == 0:
            assert got[city] == (None, None, None)
            continue
        assert got[city][0] <= got[city][1] <= got[city][2]
        for q, v in zip((0.5, 0.9, 0.99), got[city]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (city, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (city, q)


@pytest.mark.parametrize("name", FOLDERS)
def test_sample_transactions(spark, data_root, name):
    folder = os.path.join(data_root, name)
    full = spark.read.parquet(os.path.join(folder, "transactions.parquet"))
    n = full.count()
    sample = sales_jobs.sample_transactions(spark, folder)
    m = sample.count()
    assert abs(m - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 1
    assert sample.exceptAll(full).count() == 0
    again = sales_jobs.sample_transactions(spark, folder)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)

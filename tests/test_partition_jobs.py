import datetime as dt
import os

from etlkit.plans import partition_jobs

FEED = ("transactiondate STRING, transactionid BIGINT, retailerid STRING, description STRING, "
        "amount DOUBLE, cityid INT, received_at TIMESTAMP_NTZ, source_file STRING")


def feed(spark, rows):
    return spark.createDataFrame(
        [(d, i, "R", "x", a, c, dt.datetime(2024, 1, 1), "f") for d, i, a, c in rows], FEED)


def files_under(path):
    found = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                found[full] = os.stat(full).st_mtime_ns
    return found


def test_refresh_rewrites_only_touched_days(spark, folder):
    path = f"{folder}/daily"
    first = feed(spark, [("2024-01-01", 1, 1.0, 7), ("2024-01-02", 2, 2.0, 7), ("junk", 3, 4.0, None)])
    partition_jobs.refresh_daily_sales(first, first, path)
    before = files_under(path)
    later = feed(spark, [("2024-01-01", 4, 10.0, 7), ("2024-01-03", 5, 5.0, 8)])
    partition_jobs.refresh_daily_sales(first.unionByName(later), later, path)
    after = files_under(path)
    kept = {p: t for p, t in before.items() if "sale_day=2024-01-02" in p or "__HIVE_DEFAULT_PARTITION__" in p}
    assert kept and all(after.get(p) == t for p, t in kept.items())
    got = {(r.sale_day, r.cityid): (r.total_sales_amount, r.total_transactions)
           for r in partition_jobs.read_daily_sales(spark, path).collect()}
    assert got == {(dt.date(2024, 1, 1), 7): (11.0, 2), (dt.date(2024, 1, 2), 7): (2.0, 1),
                   (None, None): (4.0, 1), (dt.date(2024, 1, 3), 8): (5.0, 1)}


def test_backfill_resumes_without_doubling(spark, folder):
    rows = feed(spark, [(f"2024-{m:02d}-01", m, float(m), 1) for m in range(1, 7)] + [("2024-03-05", 99, 1.0, 1)])
    table, state = f"{folder}/monthly", f"{folder}/state"
    assert partition_jobs.backfill_monthly_sales(spark, rows, table, state, max_months=2) == ["2024-01", "2024-02"]
    assert partition_jobs.backfill_monthly_sales(spark, rows, table, state) == ["2024-03", "2024-04", "2024-05", "2024-06"]
    assert partition_jobs.backfill_monthly_sales(spark, rows, table, state) == []
    got = {r.year_month: (r.total_sales_amount, r.total_transactions)
           for r in partition_jobs.read_monthly_sales(spark, table).collect()}
    assert got == {"2024-01": (1.0, 1), "2024-02": (2.0, 1), "2024-03": (4.0, 2), "2024-04": (4.0, 1),
                   "2024-05": (5.0, 1), "2024-06": (6.0, 1)}

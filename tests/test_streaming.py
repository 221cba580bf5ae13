import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from etlkit.operators import sales
from etlkit.sinks.workspace import open_workspace
from etlkit.sources.files import read_feed_csv
from etlkit.streaming import files as streams

HEADER = "transactiondate,transactionid,retailerid,description,amount,cityid,received_at,source_file"


def deliver(folder, name, lines, header=HEADER):
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, f".{name}.tmp")
    with open(tmp, "w", encoding="utf-8") as out:
        out.write("\n".join([header, *lines]) + "\n")
    os.rename(tmp, os.path.join(folder, name))


def row(d, i, amount, city, at, f, desc='"x"'):
    amt = "\\N" if amount is None else repr(amount)
    cid = "\\N" if city is None else str(city)
    tid = "\\N" if i is None else str(i)
    return f'"{d}",{tid},"RT1",{desc},{amt},{cid},{at},"{f}"'


ROUND1 = [row("2021-01-01", 1, 1.0, 10, "2021-01-01T10:00:00.000001", "f1"),
          row("2021-01-01", 1, 1.0, 10, "2021-01-01T10:00:00.000001", "f1"),
          row("2021-01-01", 2, 2.005, None, "2021-01-01T10:30:00.000000", "f1", '"multi\nline, ""quoted"""')]
ROUND2 = [row("2021-01-02", 1, 9.0, 10, "2021-01-02T08:00:00.000000", "f2"),
          row("2021-01-02", None, None, 11, "2021-01-02T08:10:00.000000", "f2", '""')]


def test_ingest_adds_only_new_files(spark):
    ws = open_workspace(spark, "s")
    land, ck, table = ws.path("in"), ws.path("ck"), ws.table("t")
    deliver(land, "f1.csv", ROUND1)
    streams.ingest_feed_files(spark, land, table, ck)
    assert spark.table(table).count() == 3
    streams.ingest_feed_files(spark, land, table, ck)
    assert spark.table(table).count() == 3
    deliver(land, "f2.csv", ROUND2)
    streams.ingest_feed_files(spark, land, table, ck)
    got = spark.table(table)
    assert got.count() == 5
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, read_feed_csv(spark, land).collect()), key=str)
    assert got.where(F.col("description") == "").count() == 1
    assert got.where(F.col("description").contains("\n")).count() == 1


def test_streamed_city_totals_equal_the_batch_aggregate(spark):
    ws = open_workspace(spark, "s")
    land, ck, table = ws.path("in"), ws.path("ck"), ws.table("t")
    deliver(land, "f1.csv", ROUND1)
    streams.sales_by_city(spark, land, table, ck)
    deliver(land, "f2.csv", ROUND2)
    streams.sales_by_city(spark, land, table, ck)
    batch = sales.sales_summary(read_feed_csv(spark, land), ["cityid"])
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_stream_dedupe_keeps_the_first_arrival(spark):
    ws = open_workspace(spark, "s")
    land, ck, table = ws.path("in"), ws.path("ck"), ws.table("t")
    deliver(land, "f1.csv", ROUND1)
    streams.dedupe_transactions(spark, land, table, ck)
    deliver(land, "f2.csv", ROUND2)
    streams.dedupe_transactions(spark, land, table, ck)
    got = {r.transactionid: r.received_at for r in spark.table(table).collect()}
    assert got == {1: dt.datetime(2021, 1, 1, 10, 0, 0, 1), 2: dt.datetime(2021, 1, 1, 10, 30)}


def test_first_arrivals_are_remembered_on_disk(spark):
    ws = open_workspace(spark, "s")
    land, ck, table = ws.path("in"), ws.path("ck"), ws.table("t")
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    deliver(land, "f1.csv", ROUND1)
    streams.dedupe_transactions(spark, land, table, ck)
    with open(os.path.join(ck, "offsets", "0")) as log:
        assert "RocksDBStateStoreProvider" in log.read()
    assert spark.conf.get(key) == before


def test_hourly_windows(spark):
    ws = open_workspace(spark, "s")
    land, ck, out = ws.path("in"), ws.path("ck"), ws.table("hourly")
    deliver(land, "f1.csv", ROUND1)
    streams.hourly_arrivals(spark, land, out, ck)
    deliver(land, "f2.csv", ROUND2)
    streams.hourly_arrivals(spark, land, out, ck)
    got = {r.window_start: (r.row_count, r.amount_total) for r in streams.read_hourly_arrivals(spark, out).collect()}
    assert got == {dt.datetime(2021, 1, 1, 10): (3, 4.01), dt.datetime(2021, 1, 2, 8): (2, 9.0)}


def test_many_files_are_taken_in_several_batches_oldest_first(spark, monkeypatch):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    ws = open_workspace(spark, "s")
    land, ck = ws.path("in"), ws.path("ck")
    deliver(land, "a.csv", ROUND2)
    deliver(land, "b.csv", ROUND1)
    os.utime(os.path.join(land, "b.csv"), (1e9, 1e9))
    streams.dedupe_transactions(spark, land, ws.table("t"), ck)
    assert {r.transactionid: (r.amount, r.batch_id) for r in spark.table(ws.table("t")).collect()} == {1: (1.0, 0), 2: (2.005, 0)}
    assert len([f for f in os.listdir(os.path.join(ck, "offsets")) if f.isdigit()]) == 2


def test_word_counts_over_text_files(spark):
    ws = open_workspace(spark, "s")
    land, ck, table = ws.path("in"), ws.path("ck"), ws.table("w")
    os.makedirs(land)
    with open(os.path.join(land, "a.txt"), "w") as out:
        out.write("A a\n\nb  \n")
    streams.word_frequency(spark, land, table, ck)
    with open(os.path.join(land, "b.txt"), "w") as out:
        out.write("B\n")
    streams.word_frequency(spark, land, table, ck)
    got = {r.word: r.frequency for r in spark.table(table).collect()}
    assert got == {"a": 2, "": 3, "b": 2}


def test_late_sales_are_cut_off_once_their_day_closed(spark):
    ws = open_workspace(spark, "s")
    land, ck, table, ahead = ws.path("in"), ws.path("ck"), ws.table("late"), ws.table("ahead")
    first = [row(f"2021-01-{d:02d}", d, 1.0, 7, f"2021-01-{d:02d}T12:00:00.000000", "f1") for d in range(1, 21)]
    deliver(land, "f1.csv", [*first, row("2099-01-01", 99, 1.0, 7, "2021-01-20T12:00:00.000000", "f1")])
    streams.late_sales_by_day(spark, land, table, ahead, ck, lateness="7 days")
    second = [row("2021-01-02", 100, 50.0, 7, "2021-01-25T12:00:00.000000", "f2"),
              row("2021-01-19", 103, 4.0, 7, "2021-01-25T12:00:00.000000", "f2"),
              row("2021-01-30", 101, 2.0, 7, "2021-01-30T12:00:00.000000", "f2"),
              row("n/a", 102, 3.0, 7, "2021-01-30T12:00:00.000000", "f2")]
    deliver(land, "f2.csv", second)
    streams.late_sales_by_day(spark, land, table, ahead, ck, lateness="7 days")
    got = {r.sale_day: r.total_sales_amount for r in spark.table(table).collect()}
    # The row for 2 January arrived after that day had closed: it is dropped.
    assert got[dt.date(2021, 1, 2)] == 1.0
    # A sale day in the far future closes no other day.
    assert got[dt.date(2021, 1, 19)] == 5.0
    assert [r.transactionid for r in spark.table(ahead).collect()] == [99]
    # Days within the lateness limit of the latest sale day are still open.
    assert dt.date(2021, 1, 30) not in got


CITIES = [(10, "Ten", "S", "XA"), (12, "Twelve", "S", "XB")]


@pytest.mark.parametrize("format", ["parquet", "json", "csv", "avro"])
def test_enriched_rows_equal_the_batch_join(spark, format):
    ws = open_workspace(spark, "s")
    land, ck, table = ws.path("in"), ws.path("ck"), ws.table("t")
    cities = spark.createDataFrame(CITIES, "cityid BIGINT, city_name STRING, state_name STRING, country_code STRING")
    for name, rows in (("f1.csv", ROUND1), ("f2.csv", ROUND2), (None, None)):
        if name:
            deliver(land, name, rows)
        streams.enrich_transactions(spark, land, cities, table, ck, format=format, name=f"enriched_{format}")
    batch = sales.with_city_names(read_feed_csv(spark, land), cities)
    assert spark.table(table).columns == batch.columns
    assert sorted(map(str, spark.table(table).collect())) == sorted(map(str, batch.collect()))
    assert spark.table(table).where("city_name = 'Ten'").count() == 3


CHANGES = "change_id,transactionid,op,amount,cityid,description,changed_at"


def change(n, i, op, amount="\\N"):
    return f'{n},{i},"{op}",{amount},7,"x",2021-02-01T00:00:00.00000{n}'


def test_a_stopped_merge_loses_nothing(spark, monkeypatch):
    ws = open_workspace(spark, "s")
    land, ck, table, bad = ws.path("in"), ws.path("ck"), ws.table("current"), ws.table("bad")
    deliver(ws.path("feed"), "f1.csv", [row("2021-01-01", i, float(i), 7, "2021-01-01T10:00:00.000000", "f") for i in range(20)])
    streams.start_current_table(read_feed_csv(spark, ws.path("feed")), table, buckets=4)
    changes = [change(1, 3, "delete"), change(2, 4, " Upsert", 40.5), change(3, 77, "upsert", 7.5), change(4, 5, "what")]
    deliver(land, "c1.csv", changes, CHANGES)

    def amounts():
        return {r.transactionid: r.amount for r in streams.read_current_table(spark, table).collect()}

    before, replace = amounts(), streams.replace_partitions
    monkeypatch.setattr(streams, "replace_partitions", lambda *a: 1 / 0)
    with pytest.raises(Exception, match="division by zero"):
        streams.corrections_upsert(spark, land, table, bad, ck, buckets=4)
    assert amounts() == before
    monkeypatch.setattr(streams, "replace_partitions", replace)
    for _ in range(2):
        streams.corrections_upsert(spark, land, table, bad, ck, buckets=4)
        assert amounts() == {i: a for i, a in before.items() if i != 3} | {4: 40.5, 77: 7.5}
        assert [r.change_id for r in spark.table(bad).collect()] == [4]


def test_a_merge_shuffles_the_table_once(spark, monkeypatch):
    ws = open_workspace(spark, "s")
    land, table = ws.path("in"), ws.table("current")
    deliver(ws.path("feed"), "f1.csv", [row("2021-01-01", i, float(i), 7, "2021-01-01T10:00:00.000000", "f") for i in range(20)])
    streams.start_current_table(read_feed_csv(spark, ws.path("feed")), table, buckets=4)
    deliver(land, "c1.csv", [change(i, i, "upsert", 0.5) for i in range(9)], CHANGES)
    plans, replace = [], streams.replace_partitions

    def noted(rows, *rest):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return replace(rows, *rest)

    monkeypatch.setattr(streams, "replace_partitions", noted)
    streams.corrections_upsert(spark, land, table, ws.table("bad"), ws.path("ck"), buckets=4)
    above, below = plans[0].split("FullOuter", 1)
    assert "Exchange" not in above
    # Beside the table, only the changes are shuffled: to find each id's last one, and to meet the table.
    assert below.count("Exchange ") == 3
    files = spark.table(table).select("bucket", F.input_file_name().alias("file")).distinct()
    assert sorted(r.bucket for r in files.collect()) == [0, 1, 2, 3]

"""Gaps, cohorts, unusual days, refunds and shared pay, on rows made up for these tests."""

import datetime as dt
import random

from etlkit.operators import calendar, matching, records
from etlkit.operators.nested import CONTACT_SCHEMA, link_contacts
from etlkit.sources.files import EMPLOYEE_SCHEMA, FEED_SCHEMA

AT = dt.datetime(2021, 1, 1, 10, 30)


def sale(i=1, day="2021-01-01", retailer="RT1", text="x", amount=1.0, city=7, at=AT):
    return (day, i, retailer, text, amount, city, at, "f")


def test_missing_hours_span_days_whatever_the_time_zone(spark):
    # The clocks went forward in New York on 14 March 2021; times without a zone know nothing of it.
    times = [dt.datetime(2021, 3, 13, 23, 59, 59), dt.datetime(2021, 3, 14, 0), dt.datetime(2021, 3, 14, 4, 1),
             dt.datetime(2021, 3, 16, 4), dt.datetime(2021, 3, 16, 4)]
    rows = spark.createDataFrame([sale(at=t) for t in times], FEED_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", other)
            got = sorted(map(tuple, calendar.missing_hours(rows).collect()))
            assert got == [(dt.datetime(2021, 3, 14, 1), dt.datetime(2021, 3, 14, 4), 3),
                           (dt.datetime(2021, 3, 14, 5), dt.datetime(2021, 3, 16, 4), 47)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_retailer_cohorts(spark):
    rows = [sale(day=d, retailer=r) for d, r in [
        ("2020-12-31", "rt1 "), ("2020-12-01", "RT1"), ("2021-02-01", "RT1"), ("2020-12-05", "RT2"), ("2021-02-09", "RT3"),
        ("n/a", "RT4"), ("2021-01-01", " "), ("2021-01-01", None)]]
    got = sorted(map(tuple, calendar.retailer_cohorts(spark.createDataFrame(rows, FEED_SCHEMA)).collect()))
    assert got == [("2020-12", 0, 2, 2), ("2020-12", 2, 1, 2), ("2021-02", 0, 1, 1)]


def test_unusual_days(spark):
    start = dt.date(2021, 1, 1)
    sizes = {n: 10 + n % 2 for n in range(60)} | {40: 30}
    rows = [sale(day=str(start + dt.timedelta(n))) for n, k in sizes.items() for _ in range(k)]
    rows += [sale(day=str(start + dt.timedelta(n)), city=8) for n in range(40) for _ in range(sizes[n])]
    rows += [sale(day="2021-02-20", city=9), sale(day="9999-12-31", city=9), sale(city=None)]
    found = calendar.unusual_days(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
    got = {(r.cityid, r.sale_day): (r.row_count, r.usual_count) for r in found}
    assert got[7, start + dt.timedelta(40)] == (30, 10.5)
    # City 8 has no rows any more, which is judged until too few of the days before have some.
    assert got[8, start + dt.timedelta(40)] == (0, 10.5) and got[8, start + dt.timedelta(41)][0] == 0
    assert max(day for city, day in got if city == 8) < start + dt.timedelta(40 + 14 + 1)
    assert {city for city, _ in got} == {7, 8}


def refunds_plainly(rows):
    out = {}
    for day, i, shop, text, amount, *_ in rows:
        if amount < 0:
            near = [(d, j, a) for d, j, s, t, a, *_ in rows if (s, t) == (shop, text) and d <= day and a >= -amount]
            d, j, a = max(near, default=(None, None, None))
            out[i] = (j, d and dt.date.fromisoformat(d), a)
    return out


def test_refunds_match_all_pairs(spark):
    rng = random.Random(7)
    rows = [sale(i, f"2021-01-{rng.randint(1, 28):02d}", rng.choice(["A", "B"]), rng.choice("xyy"), float(rng.randint(1, 40)))
            for i in range(900)]
    rows = [(*r[:4], -r[4], *r[5:]) if rng.random() < 0.2 else r for r in rows]
    expected = refunds_plainly(rows)
    for parts in (1, 8, 40):  # products that span tasks
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = matching.match_refunds(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
        assert {r.transactionid: (r.sale_id, r.sale_day, r.sale_amount) for r in found} == expected
        assert len(found) == len(expected)
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_refunds_without_a_product_or_day_stay_unmatched(spark):
    rows = [sale(1), sale(2, amount=-1.0, text=None), sale(3, amount=-1.0, day="n/a"), sale(4, amount=-1.0, retailer=" "),
            sale(5, amount=-1.0, retailer=" rt1"), sale(6, amount=-1.5)]
    found = {r.transactionid: r.sale_id for r in matching.match_refunds(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert found == {2: None, 3: None, 4: None, 5: 1, 6: None}


def test_pay_is_shared_only_in_groups(spark):
    def person(i, gender, age, salary, department="101"):
        return (str(i), department, "n", age, gender, salary, "2020-01-01")

    rows = [person(i, g, a, "1000") for i, (g, a) in enumerate([("F", "30"), (" f", "39"), ("F", "+34 "), ("f", "31"), ("F", "35")])]
    rows += [rows[0], person(10, "F", "40", "1"), *(person(20 + i, None, "x", "5.0", None) for i in range(5))]
    got = records.anonymous_pay(spark.createDataFrame(rows, EMPLOYEE_SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == ["('101', 'f', 30, 1000)"] * 5 + ["(None, None, None, None)"] * 5


def test_contacts_are_linked_over_any_distance(spark):
    chain = [(i, "n", None, [str(i), str(i + 1), None, " "]) for i in range(100, 130)]
    shared = [(i, "n", None, ["all", "all"]) for i in range(200, 240)]
    alone = [(1, "n", None, None), (2, "n", None, []), (3, "n", None, [" ", None]), (3, "n", None, [" ", None]), (4, "n", None, [" "])]
    found = link_contacts(spark.createDataFrame(chain + shared + alone, CONTACT_SCHEMA)).collect()
    expected = {i: (100, 30) for i in range(100, 130)} | {i: (200, 40) for i in range(200, 240)} | {i: (i, 1) for i in range(1, 5)}
    assert len(found) == len(expected) and {r.id: (r.group_id, r.group_size) for r in found} == expected

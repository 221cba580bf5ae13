import datetime as dt

from etlkit.operators import sales

FEED = ("transactiondate STRING, transactionid BIGINT, retailerid STRING, description STRING, "
        "amount DOUBLE, cityid INT, received_at TIMESTAMP_NTZ, source_file STRING")
T0 = dt.datetime(2021, 1, 1, 10, 0, 0)


def feed(spark, rows):
    full = [(r.get("d", "2021-01-01"), r.get("id", 1), r.get("r", "RT0000001"), "x", r.get("a"),
             r.get("c"), r.get("at", T0), r.get("f", "f1")) for r in rows]
    return spark.createDataFrame(full, FEED)


def test_null_city_is_a_group_and_all_null_amounts_give_null(spark):
    df = feed(spark, [{"a": 1.0, "c": None}, {"a": 2.005, "c": None, "id": None},
                      {"a": None, "c": 7}, {"a": None, "c": 7}])
    got = {r.cityid: tuple(r)[1:] for r in sales.sales_summary(df, ["cityid"]).collect()}
    assert got == {None: (3.01, 1, 1.51), 7: (None, 2, None)}


def test_half_cent_average_rounds_away_from_zero(spark):
    df = feed(spark, [{"a": 0.01, "c": 1}, {"a": 0.02, "c": 1}, {"a": -0.01, "c": 2}, {"a": -0.02, "c": 2}])
    got = {r.cityid: r.avg_sales_amount for r in sales.sales_summary(df, ["cityid"]).collect()}
    assert got == {1: 0.02, 2: -0.02}


def test_sales_by_city_keeps_top_k_with_ties_by_city(spark):
    rows = [{"a": 10.0, "c": c} for c in range(60)] + [{"a": None, "c": 99}, {"a": 50.0, "c": None}]
    out = [r.cityid for r in sales.sales_by_city(feed(spark, rows), limit=50).collect()]
    assert out == [None] + list(range(49))


def test_sales_by_month_sorts_latest_first_and_null_last(spark):
    rows = [{"d": "2021-3-7", "a": 1.0}, {"d": "2021-03-07T10:00:00Z", "a": 2.0},
            {"d": "n/a", "a": 5.0}, {"d": "2020-12-31 23:59", "a": 1.0}]
    got = [tuple(r) for r in sales.sales_by_month(feed(spark, rows)).collect()]
    assert got == [("2021-03", 3.0), ("2020-12", 1.0), (None, 5.0)]


def test_sales_by_retailer_normalises_codes(spark):
    rows = [{"r": "rt0000001 ", "a": 1.0}, {"r": "RT0000001", "a": 2.0}, {"r": " ", "a": 4.0}, {"r": None, "a": 8.0}]
    got = {r.retailerid: r.total_sales_amount for r in sales.sales_by_retailer(feed(spark, rows)).collect()}
    assert got == {"RT0000001": 3.0, None: 12.0}


def test_top_retailers_per_city(spark):
    rows = [{"c": 1, "r": f"R{i}", "a": float(i)} for i in range(5)] + [
        {"c": 1, "r": "R9", "a": None}, {"c": 2, "r": "RA", "a": 1.0}, {"c": None, "r": "RB", "a": 100.0}]
    got = [(r.cityid, r.rank, r.retailerid) for r in
           sales.top_retailers_per_city(feed(spark, rows)).orderBy("cityid", "rank").collect()]
    assert got == [(1, 1, "R4"), (1, 2, "R3"), (1, 3, "R2"), (2, 1, "RA")]


def test_sales_by_city_name_merges_unknown_cities(spark):
    cities = spark.createDataFrame([(1, "One", "S1", "XA"), (2, "Two", "S2", "XA")],
                                   "cityid BIGINT, city_name STRING, state_name STRING, country_code STRING")
    rows = [{"c": 1, "a": 1.0}, {"c": 3, "a": 2.0}, {"c": None, "a": 4.0}]
    got = {(r.city_name, r.state_name): r.total_sales_amount
           for r in sales.sales_by_city_name(feed(spark, rows), cities).collect()}
    assert got == {("One", "S1"): 1.0, (None, None): 6.0}


def test_late_arrivals(spark):
    rows = [{"d": "2021-01-01", "at": dt.datetime(2021, 1, 9, 0, 0)},
            {"d": "2021-01-01", "at": dt.datetime(2021, 1, 8, 23, 59)},
            {"d": "junk", "at": dt.datetime(2022, 1, 1)}]
    got = [r.lag_days for r in sales.late_arrivals(feed(spark, rows)).collect()]
    assert got == [8]


def test_quantiles_are_values_of_the_group(spark):
    rows = [{"c": 1, "a": float(i)} for i in range(1, 1001)] + [{"c": 2, "a": None}]
    got = {r.cityid: (r.p50, r.p90, r.p99) for r in sales.approx_amount_quantiles_by_city(feed(spark, rows)).collect()}
    p50, p90, p99 = got[1]
    assert abs(p50 - 500) <= 10 and abs(p90 - 900) <= 10 and abs(p99 - 990) <= 10
    assert got[2] == (None, None, None)


def test_sample_is_reproducible_and_near_the_fraction(spark):
    df = spark.range(100_000)
    a = sales.sample_rows(df, 0.01, 7)
    n = a.count()
    assert abs(n - 1000) <= 5 * (0.0099 * 100_000) ** 0.5 + 1
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in sales.sample_rows(df, 0.01, 7).collect())

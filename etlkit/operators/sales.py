"""Sales aggregates over the transaction feed.

Every aggregate sums amounts as exact cents (see etlkit.functions.money) in a
partial and a final hash aggregate, so a city or retailer that holds a large
share of the rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlkit.functions.dates import lenient_sale_day, year_month
from etlkit.functions.money import avg_money, money, sum_cents
from etlkit.functions.text import normalise_code


def sale_day(df: DataFrame, source: str = "transactiondate", name: str = "sale_day") -> DataFrame:
    return df.withColumn(name, lenient_sale_day(F.col(source)))


def with_year_month(df: DataFrame, source: str = "transactiondate") -> DataFrame:
    return df.withColumn("year_month", year_month(lenient_sale_day(F.col(source))))


def with_retailer(df: DataFrame, source: str = "retailerid") -> DataFrame:
    return df.withColumn("retailerid", normalise_code(F.col(source)))


def partial_sales(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Per key: exact cent sum, count of amounts and count of transaction ids.
    The partial columns can be summed again, e.g. after a join."""
    return df.groupBy(*keys).agg(
        sum_cents(F.col("amount")).alias("_cents"),
        F.count("amount").alias("_amounts"),
        F.count("transactionid").alias("total_transactions"),
    )


def merge_partial_sales(partial: DataFrame, keys: Sequence[str]) -> DataFrame:
    return partial.groupBy(*keys).agg(
        F.sum("_cents").alias("_cents"),
        F.sum("_amounts").alias("_amounts"),
        F.sum("total_transactions").alias("total_transactions"),
    )


def finish_sales(partial: DataFrame, keys: Sequence[str], with_avg: bool = True) -> DataFrame:
    cols = [
        *keys,
        money(F.col("_cents")).alias("total_sales_amount"),
        F.col("total_transactions").cast("bigint").alias("total_transactions"),
    ]
    if with_avg:
        cols.append(avg_money(F.col("_cents"), F.col("_amounts")).alias("avg_sales_amount"))
    return partial.select(*cols)


def sales_summary(df: DataFrame, keys: Sequence[str], with_avg: bool = True) -> DataFrame:
    """(keys..., total_sales_amount, total_transactions[, avg_sales_amount]).

    NULL keys form their own groups; totals and averages are NULL for a group
    without amounts; total_transactions counts rows with a transaction id."""
    return finish_sales(partial_sales(df, keys), keys, with_avg)


def top_by_total(summary: DataFrame, key: str, limit: int) -> DataFrame:
    """The `limit` groups with the largest totals; NULL totals last, ties by
    key ascending with a NULL key last."""
    return summary.orderBy(
        F.col("total_sales_amount").desc_nulls_last(), F.col(key).asc_nulls_last()
    ).limit(limit)


def sales_by_city(transactions: DataFrame, limit: int = 50) -> DataFrame:
    summary = sales_summary(transactions, ["cityid"])
    return top_by_total(summary, "cityid", limit)


def sales_by_month(transactions: DataFrame, limit: int = 100) -> DataFrame:
    """Monthly totals by leniently parsed sale day, latest months first; days
    that do not parse form one NULL month, sorted last."""
    monthly = sales_summary(with_year_month(transactions), ["year_month"], with_avg=False)
    return monthly.select("year_month", "total_sales_amount").orderBy(
        F.col("year_month").desc_nulls_last()
    ).limit(limit)


def sales_by_city_month(transactions: DataFrame) -> DataFrame:
    out = sales_summary(with_year_month(transactions), ["cityid", "year_month"])
    return out.select(
        "cityid", "year_month", "total_sales_amount", "total_transactions", "avg_sales_amount"
    )


def sales_by_retailer(transactions: DataFrame) -> DataFrame:
    return sales_summary(with_retailer(transactions), ["retailerid"])


def sales_by_city_name(transactions: DataFrame, cities: DataFrame) -> DataFrame:
    """Totals per (city_name, state_name).

    The feed is first reduced to one partial row per cityid, so the join with
    the city table sees one row per city rather than one per sale, whatever
    the size of either side; rows without a known city share the NULL names.
    """
    per_city = partial_sales(transactions, ["cityid"])
    names = cities.select(
        F.col("cityid").alias("_cid"), F.col("city_name"), F.col("state_name")
    )
    joined = per_city.join(names, per_city["cityid"] == names["_cid"], "left")
    merged = merge_partial_sales(joined, ["city_name", "state_name"])
    return finish_sales(merged, ["city_name", "state_name"])


def sales_by_country(transactions: DataFrame, cities: DataFrame) -> DataFrame:
    """Totals per country code of the city table; rows without a known
    city form the NULL country.  Like sales_by_city_name, the feed is reduced
    to one partial row per city before the join."""
    per_city = partial_sales(transactions, ["cityid"])
    codes = cities.select(F.col("cityid").alias("_cid"), F.col("country_code"))
    joined = per_city.join(codes, per_city["cityid"] == codes["_cid"], "left")
    return finish_sales(merge_partial_sales(joined, ["country_code"]), ["country_code"])


def with_city_names(transactions: DataFrame, cities: DataFrame) -> DataFrame:
    """Every row with city_name, state_name and country_code of its city, NULL
    where the city is NULL or unknown."""
    names = cities.select(F.col("cityid").alias("_cid"), "city_name", "state_name", "country_code")
    return transactions.join(names, F.col("cityid") == F.col("_cid"), "left").drop("_cid")


def top_retailers_per_city(transactions: DataFrame, per_city: int = 3) -> DataFrame:
    """For every city, the `per_city` retailers with the largest totals.

    Ranking uses row_number over a window per city; Spark inserts a per-task
    group limit before the window's shuffle, so a city with very many
    retailers sends only its local top rows to one task."""
    rows = with_retailer(transactions).where(
        F.col("cityid").isNotNull() & F.col("retailerid").isNotNull()
    )
    totals = rows.groupBy("cityid", "retailerid").agg(sum_cents(F.col("amount")).alias("_cents"))
    order = Window.partitionBy("cityid").orderBy(
        F.col("_cents").desc_nulls_last(), F.col("retailerid").asc()
    )
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_city)
    return ranked.select(
        "cityid",
        F.col("rank").cast("int").alias("rank"),
        "retailerid",
        money(F.col("_cents")).alias("total_sales_amount"),
    )


def approx_distinct_retailers_by_city(transactions: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised retailers per city."""
    rows = with_retailer(transactions)
    return rows.groupBy("cityid").agg(
        F.approx_count_distinct("retailerid", rsd).cast("bigint").alias("retailer_estimate")
    )


def approx_amount_quantiles_by_city(
    transactions: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Median, 90th and 99th percentile amount per city from a mergeable
    quantile summary; the rank error is about 1 / accuracy of the count
    (0.1 % by default), and the summary per city stays a few thousand
    entries however many rows the city has."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = transactions.groupBy("cityid").agg(q.alias("q"))
    return out.select(
        "cityid",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def late_arrivals(transactions: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Rows received more than `max_lag_days` calendar days after the sale day."""
    rows = sale_day(transactions).withColumn(
        "lag_days", F.datediff(F.to_date(F.col("received_at")), F.col("sale_day")).cast("int")
    )
    return rows.where(F.col("lag_days") > max_lag_days).select(
        "transactionid", "cityid", "sale_day", "received_at", "lag_days", "source_file"
    )


def parse_sale_dates(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        "transactionid", "transactiondate", lenient_sale_day(F.col("transactiondate")).alias("sale_date")
    )


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement: each row kept independently with
    probability `fraction`; the same seed on the same layout keeps the same rows."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)

"""Plan shapes: scans read only the needed columns and take pushed filters,
aggregates combine map-side before one shuffle, top-k avoids a full sort."""

import os

import pytest

from pyspark.sql import functions as F

from etlkit.operators import sales, wordcount
from etlkit.sources.files import read_parquet_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    spark.catalog.clearCache()


def test_word_count_prunes_columns_and_shuffles_once(spark, data_root):
    lines = read_parquet_table(spark, os.path.join(data_root, "sf0.001"), "text_lines")
    text = plan(wordcount.word_frequency(lines, sort=False))
    assert "ReadSchema: struct<value:string>" in text
    assert "PushedFilters: [IsNotNull(value)]" in text
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_count" in text


def test_top_long_words_uses_take_ordered(spark, data_root):
    lines = read_parquet_table(spark, os.path.join(data_root, "sf0.001"), "text_lines")
    assert "TakeOrderedAndProject" in plan(wordcount.top_long_words(lines))


def test_sales_scan_reads_three_columns(spark, data_root):
    tx = read_parquet_table(spark, os.path.join(data_root, "sf0.001"), "transactions")
    text = plan(sales.sales_summary(tx, ["cityid"]))
    assert "ReadSchema: struct<transactionid:bigint,amount:double,cityid:int>" in text
    assert text.count("Exchange hashpartitioning") == 1


def test_filters_reach_the_parquet_scan(spark, data_root):
    tx = read_parquet_table(spark, os.path.join(data_root, "sf0.001"), "transactions")
    text = plan(tx.where(F.col("amount") < 0).select("transactionid"))
    assert "PushedFilters: [IsNotNull(amount), LessThan(amount,0.0)]" in text


def test_city_names_join_sees_one_row_per_city(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = sales.sales_by_city_name(read_parquet_table(spark, folder, "transactions"),
                                   read_parquet_table(spark, folder, "cities"))
    text = out._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join LeftOuter")
    assert "Aggregate [cityid" in text[join_at:]


def test_top_retailers_limit_groups_before_the_shuffle(spark, data_root):
    from etlkit.operators.sales import top_retailers_per_city

    tx = read_parquet_table(spark, os.path.join(data_root, "sf0.001"), "transactions")
    text = plan(top_retailers_per_city(tx))
    assert text.count("WindowGroupLimit") == 2
    assert text.index("WindowGroupLimit") < text.index("Exchange hashpartitioning(cityid")


def test_correction_merge_reuses_the_id_partitioning(spark, data_root):
    from etlkit.operators.changes import merge_corrections

    folder = os.path.join(data_root, "sf0.001")
    merged, _ = merge_corrections(read_parquet_table(spark, folder, "transactions"),
                                  read_parquet_table(spark, folder, "corrections"))
    # One shuffle per input, both on transactionid; the join adds none.
    executed = plan(merged)
    assert executed.count("Exchange") == 2
    assert executed.count("Exchange hashpartitioning(transactionid") == 2


def test_distinct_contacts_shuffle_on_pairs_first(spark, data_root):
    from etlkit.operators.nested import contacts_by_city

    contacts = read_parquet_table(spark, os.path.join(data_root, "sf0.001"), "contacts")
    text = plan(contacts_by_city(contacts))
    assert "Exchange hashpartitioning(city#" in text
    assert text.count("Exchange hashpartitioning") == 2

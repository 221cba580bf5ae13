import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from etlkit.functions.dates import lenient_sale_day, strict_iso_date, year_month
from etlkit.functions.numbers import double_or_zero, int_or_zero, strict_int
from etlkit.functions.text import normalise_code, normalise_name, space_tokens, word_tokens


def one_column(spark, values, ddl="v STRING"):
    return spark.createDataFrame([(v,) for v in values], ddl)


LENIENT = {
    "2021-03-07": dt.date(2021, 3, 7),
    "2021-3-7": dt.date(2021, 3, 7),
    " 2021-03-07": dt.date(2021, 3, 7),
    "2021-03-07 14:05": dt.date(2021, 3, 7),
    "2021-03-07T10:00:00Z": dt.date(2021, 3, 7),
    "2024-02-29": dt.date(2024, 2, 29),
    "2023-02-29": None,
    "2021-02-30": None,
    "2021-13-01": None,
    "07/03/2021": None,
    "n/a": None,
    "": None,
    "0000-00-00": None,
    "0000-01-05": None,
    "2O21-03-07": None,
    "2021-03-077": None,
    None: None,
}


def test_lenient_sale_day(spark):
    df = one_column(spark, list(LENIENT))
    got = {r.v: r.d for r in df.select("v", lenient_sale_day(F.col("v")).alias("d")).collect()}
    assert got == LENIENT


def test_lenient_sale_day_ignores_parser_settings(spark):
    before = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
    try:
        test_lenient_sale_day(spark)
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", before)


def test_strict_iso_date(spark):
    cases = {"2024-02-29": dt.date(2024, 2, 29), "2023-02-29": None, "2024-1-05": None,
             " 2024-01-05": None, "2024-01-05 ": None, "2024-01-05\n": None,
             "2024-01-05T00:00:00Z": None, "2024-12-31": dt.date(2024, 12, 31), None: None}
    df = one_column(spark, list(cases))
    got = {r.v: r.d for r in df.select("v", strict_iso_date(F.col("v")).alias("d")).collect()}
    assert got == cases


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY"])
def test_year_month(spark, policy):
    before = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)
    try:
        df = spark.createDataFrame([(dt.date(2021, 3, 7),), (dt.date(1, 1, 1),), (None,)], "d DATE")
        assert [r[0] for r in df.select(year_month(F.col("d"))).collect()] == ["2021-03", "0001-01", None]
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", before)


def test_strict_int(spark):
    cases = {"34": 34, " 34 ": 34, "\t34\n": 34, "+34": 34, "-34": -34, "034": 34,
             "34.0": None, "34.5": None, "abc": None, "34yrs": None, "2147483647": 2147483647,
             "2147483648": None, "-2147483648": -2147483648, "999999999999": None,
             "٣٤": None, "": None, " ": None, None: None}
    df = one_column(spark, list(cases))
    got = {r.v: r.i for r in df.select("v", strict_int(F.col("v")).alias("i")).collect()}
    assert got == cases


def test_jvm_style_parsers(spark):
    ints = {"100": 100, "+5": 5, "-5": -5, " 5": 0, "5.5": 0, "2147483648": 0, "٣": 0, None: 0}
    doubles = {"100": 100.0, " 2.5 ": 2.5, "1e3": 1000.0, "-.5": -0.5, "5.": 5.0, "NaN": None,
               "Infinity": float("inf"), "-Infinity": float("-inf"), "nan": 0.0, "inf": 0.0,
               "abc": 0.0, "": 0.0, None: 0.0, "٣": 0.0, "1d": 0.0}
    df = one_column(spark, sorted(set(ints) | set(doubles), key=str))
    rows = df.select("v", int_or_zero(F.col("v")).alias("i"), double_or_zero(F.col("v")).alias("d")).collect()
    got_i = {r.v: r.i for r in rows}
    got_d = {r.v: r.d for r in rows}
    for k, want in ints.items():
        assert got_i[k] == want, k
    for k, want in doubles.items():
        if want is None:
            assert got_d[k] != got_d[k], k
        else:
            assert got_d[k] == want, k


def test_space_tokens_keep_empty_tokens(spark):
    df = one_column(spark, ["a  b ", "", " x", "tab\tinside"])
    got = [r[0] for r in df.select(space_tokens(F.col("v"))).collect()]
    assert got == [["a", "", "b", ""], [""], ["", "x"], ["tab\tinside"]]


def test_word_tokens_split_on_ascii_non_word_characters(spark):
    df = one_column(spark, ["Vøra hello_world, it's 12345 ÉLÉPHANT"])
    got = df.select(word_tokens(F.col("v"), 5)).first()[0]
    # Accented letters split words: "éléphant" leaves "l" and "phant".
    assert got == ["hello_world", "12345", "phant"]


def test_lower_uses_full_unicode_mapping(spark):
    df = one_column(spark, ["ΛΌΓΟΣ İstan"])
    assert df.select(F.lower("v")).first()[0] == "ΛΌΓΟΣ İstan".lower()


def test_normalise_codes_and_names(spark):
    df = one_column(spark, [" rt0000001 ", "RT0000001", "   ", None, "\tAbc\n"])
    got = [tuple(r) for r in df.select(normalise_code(F.col("v")), normalise_name(F.col("v"))).collect()]
    assert got == [("RT0000001", "rt0000001"), ("RT0000001", "rt0000001"), (None, None),
                   (None, None), ("ABC", "abc")]

"""Property tests: the column functions agree with plain-Python versions of
their rules on generated text, in any ANSI mode and session time zone."""

import datetime as dt
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from etlkit.functions.dates import lenient_sale_day, strict_iso_date
from etlkit.functions.numbers import strict_int
from etlkit.operators import wordcount


def python_day(text, pattern):
    if text is None:
        return None
    m = re.match(pattern, text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


LENIENT = r"^ *([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[^0-9]|$)"
STRICT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\Z"

date_like = st.builds(
    lambda sp, y, m, d, tail: f"{' ' * sp}{y}-{m}-{d}{tail}",
    st.integers(0, 2),
    st.sampled_from(["2019", "2020", "2023", "2024", "1900", "2000", "0000", "999"]),
    st.sampled_from(["1", "01", "2", "02", "12", "13", "00", "7"]),
    st.sampled_from(["1", "01", "28", "29", "30", "31", "32", "00", "7"]),
    st.sampled_from(["", " 14:05", "T10:00:00Z", "5", "x", "\n"]),
)
texts = st.lists(st.one_of(date_like, st.text(max_size=12), st.none()), min_size=50, max_size=120)


@settings(max_examples=5, deadline=None)
@given(values=texts)
def test_dates_match_python_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    rows = df.select("v", lenient_sale_day(F.col("v")).alias("l"), strict_iso_date(F.col("v")).alias("s")).collect()
    for r in rows:
        assert r.l == python_day(r.v, LENIENT), r.v
        assert r.s == python_day(r.v, STRICT), r.v


ints = st.lists(st.one_of(
    st.builds(lambda a, s, n, b: f"{a}{s}{n}{b}", st.sampled_from(["", " ", "\t"]), st.sampled_from(["", "+", "-"]),
              st.integers(0, 2**33).map(str), st.sampled_from(["", " ", "\n", "x", ".0"])),
    st.text(max_size=6), st.none()), min_size=50, max_size=120)


def python_int(text):
    if text is None:
        return None
    m = re.match(r"^[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*\Z", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -2**31 <= value < 2**31 else None


@settings(max_examples=5, deadline=None)
@given(values=ints)
def test_strict_int_matches_python_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    for r in df.select("v", strict_int(F.col("v")).alias("i")).collect():
        assert r.i == python_int(r.v), repr(r.v)


@settings(max_examples=5, deadline=None)
@given(lines=st.lists(st.one_of(st.text(alphabet="aAbB \tΣσ", max_size=10), st.none()), max_size=40))
def test_word_frequencies_sum_to_token_count(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value STRING")
    got = {r.word: r.frequency for r in wordcount.word_frequency(df, sort=False).collect()}
    want = Counter(t for v in lines if v is not None for t in v.lower().split(" "))
    assert got == dict(want)


@pytest.mark.parametrize("ansi,zone", [("false", "America/New_York"), ("true", "Asia/Kolkata")])
def test_parsing_ignores_ansi_mode_and_time_zone(spark, ansi, zone):
    before = spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        values = ["2021-3-7", " 2024-02-29T23:59:59Z", "2023-02-29", "abc", None, "2021-03-08 00:30"]
        df = spark.createDataFrame([(v,) for v in values], "v STRING")
        got = [r[0] for r in df.select(lenient_sale_day(F.col("v"))).collect()]
        assert got == [dt.date(2021, 3, 7), dt.date(2024, 2, 29), None, None, None, dt.date(2021, 3, 8)]
        ints = [r[0] for r in df.select(strict_int(F.lit(" 2147483648 "))).limit(1).collect()]
        assert ints == [None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])

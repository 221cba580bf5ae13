import datetime as dt

import pytest

from etlkit.operators import records, transforms
from etlkit.operators.frames import head_row, head_value, is_empty, table_profile

SIGNUPS = "id STRING, name STRING, age STRING, signup_date STRING"


def test_clean_signups_keeps_repeats_and_null_ids(spark):
    rows = [("1", "A", " 30 ", "2024-01-15"), ("1", "A", " 30 ", "2024-01-15"), (None, "B", "+45", "2024-02-29"),
            ("3", "C", "34.0", "2024-02-01"), ("4", "D", "40", "2023-02-29"), ("5", "E", "40", "2024-1-05")]
    got = sorted(records.clean_signups(spark.createDataFrame(rows, SIGNUPS)).collect(), key=str)
    assert [tuple(r) for r in got] == sorted([
        ("1", "A", 30, dt.date(2024, 1, 15)), ("1", "A", 30, dt.date(2024, 1, 15)),
        (None, "B", 45, dt.date(2024, 2, 29))], key=str)


def test_signup_reasons_in_check_order(spark):
    rows = [(" ", "x", "abc", "bad"), ("2", "y", "20", "2024-01-01"), (None, "z", "21", "2024-13-01")]
    got = {r.name: r.reasons for r in records.signup_reasons(spark.createDataFrame(rows, SIGNUPS)).collect()}
    assert got == {"x": ["null_id", "bad_age", "bad_date"], "y": [], "z": ["null_id", "bad_date"]}


def test_parse_numbers_or_zero(spark):
    rows = [("1", "100"), ("2", " 7"), ("3", "7.5"), ("4", None)]
    got = [tuple(r)[2:] for r in records.parse_numbers_or_zero(spark.createDataFrame(rows, "id STRING, age STRING")).collect()]
    assert got == [(100, 100.0), (0, 7.0), (0, 7.5), (0, 0.0)]


EMP = "employee_id STRING, department_id STRING, name STRING, age STRING, gender STRING, salary STRING, hire_date STRING"


def test_clean_employees_one_row_per_id(spark):
    rows = [("000000001", "101", "A", "30", "Male", "50000", "2010-01-01")] * 3 + [
        ("000000002", "101", "B", "31", "F", "52,000", "2010-01-01"),
        ("000000003", None, "C", "32", None, "61000", "not-a-date")]
    got = records.clean_employees(spark.createDataFrame(rows, EMP)).collect()
    assert [tuple(r) for r in got] == [("000000001", "101", "A", "Male", 30, 50000, dt.date(2010, 1, 1))]


def test_salary_by_department(spark):
    rows = [("1", "101", "A", "30", "M", "100", "x"), ("1", "101", "A", "30", "M", "100", "x"),
            ("2", "101", "B", "30", "M", "201", "x"), ("3", None, "C", "30", "M", "5", "x"),
            ("4", "102", "D", "30", "M", "bad", "x")]
    got = {r.department_id: tuple(r)[1:] for r in records.salary_by_department(spark.createDataFrame(rows, EMP)).collect()}
    assert got == {"101": (2, 301, 150.5), None: (1, 5, 5.0)}


def test_name_gender_skips_nulls(spark):
    rows = [("1", "101", "A", "1", "Male", "1", "x"), ("2", "101", None, "1", "F", "1", "x"),
            ("3", "101", None, "1", None, "1", "x")]
    got = [r.name_gender for r in records.name_gender(spark.createDataFrame(rows, EMP)).collect()]
    assert got == ["A Male", "F", ""]


def test_transformations_replace_in_place_and_reject_unknown_names(spark):
    df = spark.createDataFrame([("x", "Pune", "old")], "a STRING, city STRING, transformation_type STRING")
    out = transforms.run_transformations(df, ["DEFAULT", "CustomCity", "custom"])
    assert out.columns == ["a", "city", "transformation_type"]
    assert tuple(out.first()) == ("x", "Ahmedabad", "CustomTransformation")
    with pytest.raises(ValueError):
        transforms.run_transformations(df, ["default", "nope"])


def test_head_getters_and_defaults(spark):
    df = spark.createDataFrame([(None, None, None, None, None, None)],
                               "i INT, l BIGINT, s STRING, d DOUBLE, t TIMESTAMP_NTZ, b BOOLEAN")
    row = head_row(df)
    assert [head_value(row, c, k) for c, k in zip("ilsdtb", ["int", "long", "string", "double", "timestamp", "boolean"])] == [
        0, 0, None, 0.0, None, False]
    empty = head_row(df.limit(0))
    assert head_value(empty, "t", "timestamp") == dt.datetime(1970, 1, 1)
    assert head_value(empty, "s", "string") == ""
    assert is_empty(df.limit(0)) and not is_empty(df)


def test_table_profile(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "k INT, v STRING")
    assert [tuple(r) for r in table_profile(df).collect()] == [("k", "int", 3), ("v", "string", 3)]


def test_first_value_and_literal_tables(spark):
    from etlkit.operators.frames import first_value
    from etlkit.sources.files import empty_table, literal_table

    people = literal_table(spark, [("a", "a@x", 30), ("b", "b@x", 40)], "name STRING, email STRING, age INT NOT NULL")
    assert first_value(people.orderBy("age").select("age"), "int") == 30
    assert first_value(empty_table(spark, "n BIGINT"), "long") == 0
    assert first_value(empty_table(spark, "s STRING"), "string") == ""
    with pytest.raises(Exception):
        literal_table(spark, [("c", "c@x", None)], "name STRING, email STRING, age INT NOT NULL")


def test_transaction_reasons_in_check_order(spark):
    feed = ("transactiondate STRING, transactionid BIGINT, retailerid STRING, description STRING, "
            "amount DOUBLE, cityid INT, received_at TIMESTAMP_NTZ, source_file STRING")
    t = dt.datetime(2021, 1, 1)
    rows = [("2021-01-01", 1, "R1", "x", 1.0, 10, t, "f"),
            ("bad", None, "  ", "x", None, 99, t, "f"),
            ("2021-1-1", 2, None, "x", 2.0, None, t, "f")]
    cities = spark.createDataFrame([(10, "A", "S", "XA")], "cityid BIGINT, city_name STRING, state_name STRING, country_code STRING")
    got = {r.description + str(r.transactionid): r.reasons
           for r in records.transaction_reasons(spark.createDataFrame(rows, feed), cities).collect()}
    assert got == {"x1": [], "xNone": ["null_id", "bad_date", "null_amount", "unknown_city", "null_retailer"],
                   "x2": ["unknown_city", "null_retailer"]}

"""Typing, validation and de-duplication of exported records.

Checks produce arrays of reason codes with built-in expressions, so one pass
over the data both types the clean rows and explains the rejected ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlkit.functions.dates import lenient_sale_day, strict_iso_date
from etlkit.functions.numbers import double_or_zero, int_or_zero, strict_int
from etlkit.functions.text import is_blank, normalise_name


def reasons(*checks: tuple[str, Column]) -> Column:
    """Array of the codes whose condition is true, in the given order."""
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    return F.filter(codes, lambda c: c.isNotNull())


def clean_signups(signups: DataFrame) -> DataFrame:
    """Typed sign-ups: age as INT, signup_date as DATE; rows where either does
    not parse are dropped, repeated rows stay repeated."""
    typed = signups.select(
        "id",
        "name",
        strict_int(F.col("age")).alias("age"),
        strict_iso_date(F.col("signup_date")).alias("signup_date"),
    )
    return typed.where(F.col("age").isNotNull() & F.col("signup_date").isNotNull())


def signup_reasons(signups: DataFrame, require_id: bool = True) -> DataFrame:
    """Every sign-up as given, plus the array of reasons it is rejected:
    null_id (NULL or blank id, when an id is required), bad_age, bad_date."""
    checks = [
        ("bad_age", strict_int(F.col("age")).isNull()),
        ("bad_date", strict_iso_date(F.col("signup_date")).isNull()),
    ]
    if require_id:
        checks.insert(0, ("null_id", is_blank(F.col("id"))))
    return signups.withColumn("reasons", reasons(*checks))


def typed_signups(valid: DataFrame) -> DataFrame:
    return valid.select(
        "id",
        "name",
        strict_int(F.col("age")).alias("age"),
        strict_iso_date(F.col("signup_date")).alias("signup_date"),
    )


def parse_numbers_or_zero(signups: DataFrame, column: str = "age") -> DataFrame:
    return signups.select(
        "id",
        F.col(column),
        int_or_zero(F.col(column)).alias(f"{column}_int"),
        double_or_zero(F.col(column)).alias(f"{column}_double"),
    )


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key where rows equal in the key are copies.  Runs as an
    aggregate with a map-side partial step, so many copies of one key are
    collapsed within each task before the shuffle."""
    return df.dropDuplicates(list(keys))


def clean_employees(employees: DataFrame) -> DataFrame:
    """One typed row per employee id; ids whose age, salary or hire date does
    not parse are dropped."""
    typed = one_per_key(employees, ["employee_id"]).select(
        "employee_id",
        "department_id",
        "name",
        "gender",
        strict_int(F.col("age")).alias("age"),
        strict_int(F.col("salary")).alias("salary"),
        strict_iso_date(F.col("hire_date")).alias("hire_date"),
    )
    return typed.where(
        F.col("age").isNotNull() & F.col("salary").isNotNull() & F.col("hire_date").isNotNull()
    )


def salary_by_department(employees: DataFrame) -> DataFrame:
    from etlkit.functions.money import rounded_ratio

    staff = one_per_key(employees, ["employee_id"]).select(
        "department_id", strict_int(F.col("salary")).alias("salary")
    )
    staff = staff.where(F.col("salary").isNotNull())
    out = staff.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum(F.col("salary").cast("bigint")).alias("total_salary"),
    )
    return out.select(
        "department_id",
        "employee_count",
        F.col("total_salary").cast("bigint").alias("total_salary"),
        rounded_ratio(F.col("total_salary"), F.col("employee_count"), 2).alias("avg_salary"),
    )


def shared_by_at_least(rows: DataFrame, keys: Sequence[str], least: int) -> DataFrame:
    """The rows whose combination of keys at least `least` rows have; NULL is a
    value like any other.  Combinations are counted map-side and joined back,
    so a common one is never gathered in one task."""
    counts = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_n"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(counts.where(F.col("_n") >= least), same, "left_semi")


def anonymous_pay(employees: DataFrame, least: int = 5) -> DataFrame:
    """(department_id, gender, age_from, salary) without names or ids, of the
    employees who share department, gender and ten-year age band with at least
    `least` - 1 others.  Ages and salaries that do not parse are NULL."""
    staff = one_per_key(employees, ["employee_id"]).select(
        "department_id",
        normalise_name(F.col("gender")).alias("gender"),
        (F.floor(strict_int(F.col("age")) / 10) * 10).cast("bigint").alias("age_from"),
        strict_int(F.col("salary")).alias("salary"),
    )
    return shared_by_at_least(staff, ["department_id", "gender", "age_from"], least)


def name_gender(employees: DataFrame) -> DataFrame:
    """Adds name_gender: name and gender joined by one space, NULL parts skipped."""
    return employees.withColumn("name_gender", F.concat_ws(" ", F.col("name"), F.col("gender")))


def transaction_reasons(transactions: DataFrame, cities: DataFrame) -> DataFrame:
    """Every feed row with its reason codes, checked in order: null_id,
    bad_date, null_amount, unknown_city, null_retailer.

    City ids are checked with a left join against the distinct city ids; the
    city table is small by nature, and the join falls back to a shuffle join
    when it is not."""
    known = cities.select(F.col("cityid").cast("int").alias("_known_city")).distinct()
    rows = transactions.join(known, F.col("cityid") == F.col("_known_city"), "left")
    out = rows.withColumn(
        "reasons",
        reasons(
            ("null_id", F.col("transactionid").isNull()),
            ("bad_date", lenient_sale_day(F.col("transactiondate")).isNull()),
            ("null_amount", F.col("amount").isNull()),
            ("unknown_city", F.col("_known_city").isNull()),
            ("null_retailer", is_blank(F.col("retailerid"))),
        ),
    )
    return out.drop("_known_city")


def feed_quality_by_file(transactions: DataFrame) -> DataFrame:
    """Data-quality counts per delivery file: rows, exact duplicate rows (rows
    beyond the first copy), NULL ids, unparsable sale days, NULL amounts and
    blank retailers.

    Rows are first collapsed to distinct rows with their multiplicity (a
    partial aggregate, so heavily repeated rows cost little to shuffle); every
    count is then a sum over the distinct rows of each file."""
    copies = transactions.groupBy(*transactions.columns).agg(F.count(F.lit(1)).alias("_n"))

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))).cast("bigint")

    return copies.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows"),
        count_if(F.col("transactionid").isNull()).alias("null_ids"),
        count_if(lenient_sale_day(F.col("transactiondate")).isNull()).alias("bad_dates"),
        count_if(F.col("amount").isNull()).alias("null_amounts"),
        count_if(is_blank(F.col("retailerid"))).alias("blank_retailers"),
    )

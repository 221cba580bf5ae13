"""Typing and validation jobs over the CSV exports (`signups`, `employees`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlkit.operators import records, transforms
from etlkit.plans import sql_text as _s
from etlkit.sinks.tables import save_table
from etlkit.sinks.workspace import Workspace, open_workspace
from etlkit.sources.files import EMPLOYEE_SCHEMA, read_csv_strings, read_csv_typed, read_parquet_table


def _signups(spark, data_dir):
    return read_parquet_table(spark, data_dir, "signups")


def _employees(spark, data_dir):
    return read_parquet_table(spark, data_dir, "employees")


def clean_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.clean_signups(_signups(spark, data_dir))


def clean_signups_of_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Typed sign-ups from the sign-up CSV export, read with its header and
    every column a string."""
    return records.clean_signups(read_csv_strings(spark, csv_path))


def write_validated(valid_and_reasons: DataFrame, typed, ws: Workspace,
                    clean: str = "clean", quarantine: str = "quarantine") -> tuple[str, str]:
    """Write rows without reasons, typed by `typed`, to the clean table and
    the others, with their reasons, to the quarantine table.

    The checks are cheap next to reading the input, so each table is written
    by its own pass over the input rather than by caching every row on the
    executors first."""
    ok = F.size("reasons") == 0
    save_table(typed(valid_and_reasons.where(ok).drop("reasons")), ws.table(clean), format="parquet")
    save_table(valid_and_reasons.where(~ok), ws.table(quarantine), format="parquet")
    return ws.table(clean), ws.table(quarantine)


def validate_signups(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Clean typed sign-ups to one table, rejected rows with their reasons to a
    quarantine table.  Returns every input row as given with its reasons
    (empty when valid)."""
    ws = ws or open_workspace(spark, "signups")
    checked = records.signup_reasons(_signups(spark, data_dir))
    write_validated(checked, records.typed_signups, ws)
    return checked


def parse_numbers_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_numbers_or_zero(_signups(spark, data_dir))


def clean_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.clean_employees(_employees(spark, data_dir))


def salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.salary_by_department(_employees(spark, data_dir))


def employee_name_gender_of_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """The employee CSV read with the declared seven-string schema, bound by
    position, plus name_gender."""
    return records.name_gender(read_csv_typed(spark, csv_path, EMPLOYEE_SCHEMA))


def employee_name_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.name_gender(_employees(spark, data_dir))


def transform_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return _employees(spark, data_dir).transform(transforms.get_transformation("default"))


def transform_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    return _employees(spark, data_dir).transform(transforms.get_transformation("custom"))


def transform_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return _employees(spark, data_dir).transform(transforms.get_transformation("customcity"))


def transform_by_name(spark: SparkSession, data_dir: str,
                      names=("Default", "CUSTOMCITY", "custom")) -> DataFrame:
    return transforms.run_transformations(_employees(spark, data_dir), names)


def anonymise_employees(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Pay data for sharing, written to a table: only rows that at least five
    employees have in common but for the salary."""
    ws = ws or open_workspace(spark, "shared_pay")
    save_table(records.anonymous_pay(_employees(spark, data_dir)), ws.table("employee_pay"), format="parquet")
    return spark.table(ws.table("employee_pay"))


def transform_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word count as a named transformation, over product descriptions."""
    descriptions = read_parquet_table(spark, data_dir, "transactions").select(F.col("description").alias("value"))
    return transforms.run_transformations(descriptions, ["WordCount"])


# Reference SQL (DuckDB, over views named like the tables) for the exact jobs.

_BLANK_ID = f"(id IS NULL OR {_s.strip_edges('id')} = '')"

VALIDATE_SIGNUPS_SQL = f"""
SELECT id, name, age, signup_date,
       list_filter([CASE WHEN {_BLANK_ID} THEN 'null_id' END,
                    CASE WHEN {_s.strict_int('age')} IS NULL THEN 'bad_age' END,
                    CASE WHEN {_s.strict_date('signup_date')} IS NULL THEN 'bad_date' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM signups
"""

CLEAN_SIGNUPS_SQL = f"""
SELECT id, name, age, signup_date
FROM (SELECT id, name, {_s.strict_int('age')} AS age, {_s.strict_date('signup_date')} AS signup_date
      FROM signups) t
WHERE age IS NOT NULL AND signup_date IS NOT NULL
"""

_JVM_DOUBLE = r"^[\x00-\x20]*([+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?))[\x00-\x20]*$"

PARSE_NUMBERS_OR_ZERO_SQL = f"""
SELECT id, age,
       coalesce(CASE WHEN regexp_matches(age, '^[+-]?[0-9]+$') THEN TRY_CAST(age AS INTEGER) END, 0)
         AS age_int,
       coalesce(CASE WHEN regexp_matches(age, '{_JVM_DOUBLE}')
                     THEN TRY_CAST(regexp_extract(age, '{_JVM_DOUBLE}', 1) AS DOUBLE) END, 0.0)
         AS age_double
FROM signups
"""

CLEAN_EMPLOYEES_SQL = f"""
SELECT employee_id, department_id, name, gender, age, salary, hire_date
FROM (SELECT DISTINCT employee_id, department_id, name, gender,
             {_s.strict_int('age')} AS age, {_s.strict_int('salary')} AS salary,
             {_s.strict_date('hire_date')} AS hire_date
      FROM employees) t
WHERE age IS NOT NULL AND salary IS NOT NULL AND hire_date IS NOT NULL
"""

SALARY_BY_DEPARTMENT_SQL = f"""
SELECT department_id, count(*) AS employee_count, CAST(sum(salary) AS BIGINT) AS total_salary,
       {_s.ratio_2('sum(salary)', 'count(*)')} AS avg_salary
FROM (SELECT DISTINCT employee_id, department_id, {_s.strict_int('salary')} AS salary FROM employees) e
WHERE salary IS NOT NULL
GROUP BY department_id
"""

EMPLOYEE_NAME_GENDER_SQL = "SELECT *, concat_ws(' ', name, gender) AS name_gender FROM employees"

TRANSFORM_DEFAULT_SQL = "SELECT *, 'DefaultTransformation' AS transformation_type FROM employees"
TRANSFORM_CUSTOM_SQL = "SELECT *, 'CustomTransformation' AS transformation_type FROM employees"
TRANSFORM_CITY_SQL = "SELECT *, 'Ahmedabad' AS city FROM employees"
TRANSFORM_BY_NAME_SQL = (
    "SELECT *, 'CustomTransformation' AS transformation_type, 'Ahmedabad' AS city FROM employees"
)

ANONYMISE_EMPLOYEES_SQL = f"""
SELECT * FROM (
  SELECT department_id, nullif(lower({_s.strip_edges('gender')}), '') AS gender,
         CAST(floor({_s.strict_int('age')} / 10) * 10 AS BIGINT) AS age_from, {_s.strict_int('salary')} AS salary
  FROM (SELECT DISTINCT * FROM employees) e) s
QUALIFY count(*) OVER (PARTITION BY department_id, gender, age_from) >= 5
"""

TRANSFORM_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS frequency
FROM ({_s.space_words('(SELECT description AS value FROM transactions) d')}) w GROUP BY word
"""

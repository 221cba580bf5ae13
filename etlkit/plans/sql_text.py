"""DuckDB SQL fragments that restate the column functions, used to build the
reference SQL each job is tested against.  They are text, not code that runs
on Spark."""

from __future__ import annotations

from etlkit.functions.dates import LENIENT_DAY_PATTERN
from etlkit.functions.numbers import TRIMMED_INT_PATTERN


def cents(x: str) -> str:
    """Amount in its shortest decimal form, rounded to cents half away from zero."""
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,2))"


def money(total: str) -> str:
    return f"CAST({total} AS DOUBLE)"


def avg_money(total: str, n: str) -> str:
    """Cent sum over a count, rounded to cents half away from zero."""
    return (
        f"(CASE WHEN {n} > 0 THEN sign({total}) * "
        f"((2 * abs(CAST({total} * 100 AS HUGEINT)) + {n}) // (2 * {n})) / 100.0 END)"
    )


def ratio_2(num: str, den: str) -> str:
    return (
        f"(CASE WHEN {den} > 0 THEN sign({num}) * "
        f"((2 * abs(CAST({num} AS HUGEINT)) * 100 + {den}) // (2 * {den})) / 100.0 END)"
    )


def _date_of(text: str, pattern: str) -> str:
    parts = [f"TRY_CAST(regexp_extract({text}, '{pattern}', {i}) AS INTEGER)" for i in (1, 2, 3)]
    y, m, d = parts
    return (
        f"(CASE WHEN regexp_matches({text}, '{pattern}') AND {y} >= 1 THEN "
        f"TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) END)"
    )


def sale_day(text: str) -> str:
    return _date_of(text, LENIENT_DAY_PATTERN)


def strict_date(text: str) -> str:
    return _date_of(text, r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$")


def year_month(day: str) -> str:
    return f"strftime({day}, '%Y-%m')"


def strict_int(text: str) -> str:
    pattern = TRIMMED_INT_PATTERN.replace(r"\z", "$")
    return (
        f"(CASE WHEN regexp_matches({text}, '{pattern}') THEN "
        f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS INTEGER) END)"
    )


_EDGE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def strip_edges(text: str) -> str:
    return f"regexp_replace({text}, '{_EDGE}', '', 'g')"


def lower(text: str) -> str:
    """Full Unicode lower-casing for the two cases DuckDB's lower maps
    differently: dotted capital I and a final capital sigma."""
    dotted = f"replace({text}, 'İ', 'i̇')"
    sigma = f"regexp_replace({dotted}, '(\\p{{L}}\\p{{M}}*)Σ([^\\p{{L}}\\p{{M}}]|$)', '\\1ς\\2', 'g')"
    return f"lower({sigma})"


def space_words(table: str, keep: str = "") -> str:
    k = f"{keep}, " if keep else ""
    return f"SELECT {k}unnest(string_split({lower('value')}, ' ')) AS word FROM {table} WHERE value IS NOT NULL"

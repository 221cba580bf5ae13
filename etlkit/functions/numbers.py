"""Number parsing as column expressions.

Spark's own cast trims any white space and accepts forms such as '1e5' for
doubles; the rules here are stricter and spelled out by regular expressions,
so that the result does not depend on ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
_WS = r"[ \t\n\x0B\f\r]*"

# An optional sign and ASCII digits, with ASCII white space around it.
TRIMMED_INT_PATTERN = r"^" + _WS + r"([+-]?[0-9]+)" + _WS + r"\z"

# What the JVM's Integer.parseInt accepts, restricted to ASCII digits.
JVM_INT_PATTERN = r"^[+-]?[0-9]+\z"

# What the JVM's Double.parseDouble accepts in decimal form after String.trim
# (which strips every character up to U+0020): a signed decimal with optional
# fraction and exponent, or exactly NaN or Infinity.
JVM_DOUBLE_PATTERN = (
    r"^[\x00-\x20]*([+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?))[\x00-\x20]*\z"
)


def strict_int(text: Column) -> Column:
    """32-bit integer of an optionally signed ASCII-digit string, trimmed of
    ASCII white space; NULL for decimals, words, overflow, empty and NULL."""
    # One match per row: the digits, or "" (which casts to NULL) otherwise.
    return F.regexp_extract(text, TRIMMED_INT_PATTERN, 1).try_cast("int")


def int_or_zero(text: Column) -> Column:
    """Integer parse in the style of a JVM string helper: the value, or 0."""
    parsed = F.when(text.rlike(JVM_INT_PATTERN), text.try_cast("int"))
    return F.coalesce(parsed, F.lit(0))


def double_or_zero(text: Column) -> Column:
    """Double parse in the style of a JVM string helper: the value, or 0.0."""
    parsed = F.regexp_extract(text, JVM_DOUBLE_PATTERN, 1).try_cast("double")
    return F.coalesce(parsed, F.lit(0.0))

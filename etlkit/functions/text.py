"""Text tokenising and code normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of anything but ASCII letters, ASCII digits and underscore (Java's \W).
NON_WORD_PATTERN = r"[^A-Za-z0-9_]+"

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE = " \t\n\x0b\f\r"


def space_tokens(text: Column) -> Column:
    """Split at every single U+0020.  Adjacent, leading and trailing spaces give
    empty tokens, and an empty text is one empty token."""
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.split(text, " ", -1))


def lower_space_tokens(text: Column) -> Column:
    return space_tokens(F.lower(text))


def word_tokens(text: Column, min_length: int = 1) -> Column:
    """Lower-case, split on runs of non-word characters, keep tokens of at
    least `min_length` characters (never the empty token)."""
    parts = F.split(F.lower(text), NON_WORD_PATTERN, -1)
    return F.filter(parts, lambda t: F.length(t) >= max(min_length, 1))


def strip_edges(text: Column) -> Column:
    """Text without leading and trailing ASCII white space."""
    return F.btrim(text, F.lit(ASCII_SPACE))


def blank_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def normalise_code(text: Column) -> Column:
    """Codes such as retailer ids: trimmed, upper-cased, NULL when blank."""
    return blank_to_null(F.upper(strip_edges(text)))


def normalise_name(text: Column) -> Column:
    """Names such as cities: trimmed, lower-cased, NULL when blank."""
    return blank_to_null(F.lower(strip_edges(text)))


def is_blank(text: Column) -> Column:
    """True for NULL or for text made only of white space."""
    return text.isNull() | (strip_edges(text) == "")

"""Date parsing as column expressions, independent of parser settings.

Neither function calls Spark's datetime parser, so the session's time zone,
ANSI mode and legacy parser policy cannot change the result: fields are cut
out with a regular expression, checked against the calendar and assembled
with make_date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lenient sale day: optional leading spaces, a 4-digit year, '-', a 1-2 digit
# month, '-', a 1-2 digit day, then a non-digit or the end of the text.  This is
# what the legacy yyyy-MM-dd parser accepted (one-digit fields, trailing text).
LENIENT_DAY_PATTERN = r"^ *([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([^0-9]|$)"

# A strict day: the whole text is yyyy-MM-dd with two-digit month and day.
STRICT_DAY_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date (year, month, day) when it names a real day of the years 1 to
    9999, else NULL.  (Year 0 is rejected: most clients cannot hold it.)

    Each field is referenced once, so a filter or grouping key built on the
    result evaluates the field expressions once per row even where no
    common-subexpression elimination applies."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(F.nullif(year, zero), month, day, zero, zero, zero).cast("date")


# The same patterns with the three fields in one group, so one regular
# expression match per row yields "y-m-d" (or "" when the text does not match).
_LENIENT_DAY_TEXT = r"^ *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[^0-9]|$)"
_STRICT_DAY_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})\z"


def _date_from_pattern(text: Column, pattern: str) -> Column:
    fields = F.split(F.regexp_extract(text, pattern, 1), "-", 3)
    parts = [F.get(fields, i).try_cast("int") for i in (0, 1, 2)]
    return calendar_date(*parts)


def lenient_sale_day(text: Column) -> Column:
    """The sale day of free-form date text, or NULL (see LENIENT_DAY_PATTERN)."""
    return _date_from_pattern(text, _LENIENT_DAY_TEXT)


def strict_iso_date(text: Column) -> Column:
    """The date of text that is exactly yyyy-MM-dd and a real day, or NULL."""
    return _date_from_pattern(text, _STRICT_DAY_TEXT)


def year_month(day: Column) -> Column:
    """'yyyy-MM' label of a date, NULL for a NULL date (the first seven
    characters of the date's ISO text; the date is referenced once)."""
    return F.substring(day.cast("string"), 1, 7)


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_to_instant(ts: Column) -> Column:
    """A TIMESTAMP_NTZ wall-clock time as the TIMESTAMP instant with the same
    UTC wall clock.  Event-time watermarks need TIMESTAMP; going through epoch
    microseconds keeps the session time zone out of it."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts))


def instant_to_ntz(ts: Column) -> Column:
    """Inverse of ntz_to_instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())

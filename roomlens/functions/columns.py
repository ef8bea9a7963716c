"""Column expressions shared by the operators.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_KEYS = ("room_id", "day")
MONTH_KEYS = ("room_id", "month")

# Unicode White_Space characters (space, tab, newlines, U+3000 ...), as a
# Java regex class.
WHITE = r"\p{IsWhite_Space}"
# Han script characters.
HAN = r"\p{IsHan}"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wears_badge(badge: str | Column = "badge", level: str | Column = "badge_level") -> Column:
    """A message is sent with a badge when its level is positive and the name is real."""
    b, lv = col(badge), col(level)
    return (lv > 0) & b.isNotNull() & (b != F.lit("NONE"))


def normalized_badge(badge: str | Column = "badge", level: str | Column = "badge_level") -> Column:
    """Badge name, or null when level 0, null, or the NONE sentinel."""
    b, lv = col(badge), col(level)
    return F.when((lv != 0) & b.isNotNull() & (b != F.lit("NONE")), b)


def exact_median(c: str | Column) -> Column:
    """Exact median that averages the two middle values of an even count."""
    return F.median(col(c))


def ceil_int(c: Column) -> Column:
    return F.ceil(c).cast("int")


def floor_int(c: Column) -> Column:
    return F.floor(c).cast("int")


def round_half_even_long(c: Column) -> Column:
    return F.bround(c, 0).cast("bigint")


def month_of(day: str | Column = "day") -> Column:
    """First day of the calendar month."""
    return F.trunc(col(day), "month")


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col(c), rf"^{WHITE}+|{WHITE}+\z", "")


def drop_replacement_chars(c: str | Column) -> Column:
    return F.regexp_replace(col(c), "�", "")


def is_int_text(c: str | Column, signed: bool = True) -> Column:
    pattern = r"^[+-]?[0-9]+\z" if signed else r"^[0-9]+\z"
    return col(c).rlike(pattern)


def int_or_null(c: str | Column, type_: str = "bigint", signed: bool = True) -> Column:
    """Decimal integer text to a number; null when not an integer or out of range."""
    c = col(c)
    return F.when(is_int_text(c, signed), c.try_cast(type_))


def one_decimal_half_even(c: str | Column) -> Column:
    """Text with exactly one decimal, rounded from the exact binary value, ties to even."""
    return F.regexp_replace(F.format_number(col(c).cast("double"), 1), ",", "")


def strip_one_cr(c: str | Column) -> Column:
    """Remove one trailing carriage return (Windows line ends)."""
    return F.regexp_replace(col(c), "\r\\z", "")


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)

"""Column expressions that turn raw text cells into typed values.

Raw feeds and CSV files are read as text; these expressions decide what a cell
means. They never raise: a cell that does not convert gives NULL, and the
``*_failed`` twins tell a caller whether a non-blank cell was lost, so that the
row can be rejected instead of silently changed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number with a dot separator, optionally signed, optionally
# with an exponent (JSON numbers may be printed that way).
DOT_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Whole numbers, with or without a zero fraction. Looked up as text, since a cast
# would round a long fraction away.
WHOLE_PATTERN = r"^\s*[+-]?([0-9]+\.?0*|\.0+)\s*$"
SCIENTIFIC_PATTERN = r"^\s*[+-]?([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]{1,9})\s*$"

# What nearly all identifiers look like: digits that surely fit a BIGINT.
PLAIN_ID_PATTERN = r"\A[0-9]{1,18}\z"

# Any Unicode white space, from start to end.
BLANK_PATTERN = r"(?U)\A\s*\z"

_WIDE = T.DecimalType(38, 6)


def is_blank(c: Column) -> Column:
    """NULL, empty or only white space, line breaks and no-break spaces included."""
    return c.isNull() | c.rlike(BLANK_PATTERN)


def _whole_scientific(c: Column) -> Column:
    """Whether a number such as 4.2e1 is whole: its exponent and the zeros at its
    end make up for every digit after the dot. Decided on the text, exactly."""
    before, after, exponent = (F.regexp_extract(c, SCIENTIFIC_PATTERN, i) for i in (1, 2, 3))
    digits = F.concat(before, after)
    kept = F.length(F.regexp_replace(digits, "0+$", ""))
    return (kept == 0) | (F.length(digits) - kept + exponent.try_cast("int") >= F.length(after))


def integral_id(c: Column) -> Column:
    """Text to BIGINT for identifiers: '40001234' and '40001234.0' convert;
    fractional values, other text and blanks give NULL. Plain digits skip the
    checks of rarer forms."""
    whole = F.when(c.rlike("[eE]"), _whole_scientific(c)).otherwise(c.rlike(WHOLE_PATTERN))
    d = F.when(c.rlike(DOT_DECIMAL_PATTERN) & whole, c.try_cast(_WIDE))
    return F.when(c.rlike(PLAIN_ID_PATTERN), c.try_cast(T.LongType())).otherwise(F.when(d == F.floor(d), d.try_cast(T.LongType())))


def integral_id_failed(c: Column) -> Column:
    return integral_id(c).isNull() & ~is_blank(c)


def dot_decimal(c: Column, dtype: T.DecimalType) -> Column:
    """Text to a decimal type: dot decimals only ('7,5', 'NA' and blanks give
    NULL). Values are rounded half up to the type's scale; values too wide for
    the type give NULL."""
    return F.when(c.rlike(DOT_DECIMAL_PATTERN), c.try_cast(dtype))


def dot_decimal_failed(c: Column, dtype: T.DecimalType) -> Column:
    return dot_decimal(c, dtype).isNull() & ~is_blank(c)


def decimal_zero(dtype: T.DecimalType) -> Column:
    """A zero of exactly ``dtype`` so that ``coalesce`` does not widen the type."""
    return F.lit(0).cast(dtype)


def short_decimal_text(c: Column) -> Column:
    """Print a decimal as the shortest decimal text with at least one
    fractional digit: 6.00 -> '6.0', 0.40 -> '0.4', 0.88 -> '0.88'."""
    s = c.cast(T.DecimalType(38, 10)).cast("string")
    trimmed = F.regexp_replace(s, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(c, places)


def utc_date(c: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    from pyspark.sql import SparkSession

    tz = SparkSession.getActiveSession().conf.get("spark.sql.session.timeZone")
    return F.to_date(F.to_utc_timestamp(c, tz))


def utc_hour(c: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)

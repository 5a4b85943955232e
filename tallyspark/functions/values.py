"""Text-to-value conversions and rating range labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import _col

# A decimal number with optional sign, fraction and exponent, blanks around it.
_DECIMAL = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
_WHOLE = r"^\s*([+-]?[0-9]+)\s*$"


def to_number(c: Column | str) -> Column:
    """Text to DOUBLE: trimmed, then parsed as a decimal number.

    NULL, empty, unparsable text (``n/a``, ``4,5``, ``NaN``) all become NULL.
    Numeric input columns are passed through, with NaN turned NULL.

    One regular expression runs per value: text that does not match extracts
    as '' and casts to NULL, and the pattern admits no NaN.
    """
    text = _col(c).cast("string")
    return F.regexp_extract(text, _DECIMAL, 1).try_cast("double")


def to_whole_number(c: Column | str) -> Column:
    """Text to BIGINT when it is a whole number, else NULL."""
    text = _col(c).cast("string")
    return F.regexp_extract(text, _WHOLE, 1).try_cast("bigint")


def text_prefix(c: Column | str, n: int) -> Column:
    """First ``n`` characters of the value as text, unvalidated."""
    return F.substring(_col(c).cast("string"), 1, n)


def four_digit_year(c: Column | str) -> Column:
    """Year as INT from ``YYYY`` or from the date part of
    ``MM/DD/YYYY hh:mm:ss AM``; anything else gives NULL."""
    text = _col(c)
    first_part = F.substring_index(text, " ", 1)
    return (
        F.when(text.rlike(r"^[0-9]{4}$"), text)
        .when(first_part.rlike(r"/[0-9]{4}$"), F.substring_index(first_part, "/", -1))
        .cast("int")
    )


def range_label(c: Column | str) -> Column:
    """Range-1 .. Range-5 for ranges closed on the right: up to 1, (1, 2],
    (2, 3], (3, 4], above 4.  Values below 0 fall in Range-1 and above 5 in
    Range-5; NULL stays NULL."""
    v = _col(c)
    return (
        F.when(v <= 1, F.lit("Range-1"))
        .when(v <= 2, F.lit("Range-2"))
        .when(v <= 3, F.lit("Range-3"))
        .when(v <= 4, F.lit("Range-4"))
        .when(v > 4, F.lit("Range-5"))
    )


def ceil_label(c: Column | str) -> Column:
    """``Range-`` followed by the ceiling, a ceiling of 0 moved to 1; not
    clamped, so 5.5 gives Range-6 and -1.5 gives Range--1."""
    up = F.ceil(_col(c))
    return F.concat(F.lit("Range-"), F.when(up == 0, F.lit(1)).otherwise(up).cast("string"))

"""Lenient parsing of landed text into typed values.

Landed values are text with stray spaces and junk.  A value that does not
parse becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Month/day/four-digit year, one or two digits for month and day.
SLASH_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Trimmed plain decimal text rounded half away from zero to ``scale`` places.

    Anything else (currency signs, exponents, words) is NULL, and so is a
    value with more than ``precision - scale`` integer digits after rounding.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast(T.DecimalType(precision, scale)))


def whole_number(text: Column | str) -> Column:
    """Trimmed plain decimal text rounded half away from zero to a long."""
    return plain_decimal(text, 38, 0).try_cast(T.LongType())


def is_plain_decimal(text: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number (NULL is not)."""
    return F.coalesce(F.trim(_col(text)).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def slash_date(text: Column | str) -> Column:
    """Trimmed month/day/year text as a date; impossible dates are NULL.

    The validated parts are reordered to year-month-day, which Spark casts
    to a date without a pattern formatter (same result as the pattern
    ``M/d/yyyy``, at a fraction of the cost per row).
    """
    t = F.trim(_col(text))
    parts = F.split(t, "/")
    iso = F.concat_ws("-", parts[2], parts[0], parts[1])
    return F.when(t.rlike(SLASH_DATE_PATTERN), iso.try_cast(T.DateType()))


def blank_to_null(text: Column | str) -> Column:
    """NULL when the text is NULL, empty or only spaces; else the text."""
    c = _col(text)
    return F.when(F.trim(c) != "", c)

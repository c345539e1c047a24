"""Exact money sums and ratios rounded once, half away from zero.

Spark's decimal division keeps only six decimal places once operands are
wide, and rounding that result again can be a cent off.  The helpers here
use exact integral division of the decimal operands, so a ratio is
rounded exactly once.  They run on aggregated values, so their cost
does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every measure in the marts has at most four decimal places.
_UNIT_SCALE = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str, scale: int = 2) -> Column:
    """Sum of a decimal column, widened first so it cannot overflow."""
    return F.sum(_col(c).cast(f"decimal(38,{scale})"))


def _exact(c: Column) -> Column:
    return c.cast(f"decimal(38,{_UNIT_SCALE})")


def round_ratio(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den`` rounded once, half away from zero, to ``places`` decimals.

    NULL when either side is NULL or the denominator is zero.  Inputs are
    exact decimals or integers with at most four decimal places.  The
    rounding is ``(2|n|·10^places + |d|) div 2|d|``: decimal ``div`` is an
    exact integral division, so nothing is rounded before the end.
    """
    n = _exact(_col(num))
    d = _exact(_col(den))
    scaled = F.abs(n) * (2 * 10 ** places) + F.abs(d)
    q = F.call_function("div", scaled, F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed.cast("decimal(38,0)") / F.lit(10 ** places)).cast(f"decimal(38,{places})")
    return F.when(d != 0, value)


def percent_of(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``part * 100 / whole`` rounded once; NULL when ``whole`` is zero."""
    return round_ratio(_col(part) * 100, whole, places)


def growth_pct(current: Column | str, previous: Column | str, places: int = 2) -> Column:
    """``(current - previous) / previous * 100``; NULL when previous is 0 or NULL."""
    cur, prev = _col(current), _col(previous)
    return round_ratio((cur - prev) * 100, prev, places)

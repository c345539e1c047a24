"""Lenient parsers against plain-Python versions on generated dirty text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from subscription_mart.functions.parse import plain_decimal, slash_date, whole_number

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
SLASH = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")

# Made-up dirty values: digits, signs, points, spaces, slashes and junk characters.
texts = st.one_of(
    st.text(alphabet="0123456789+-. /$eNA", max_size=14),
    st.builds(lambda a, b, s: f"{s}{a}.{b}{s}", st.integers(0, 10 ** 11), st.integers(0, 10 ** 6),
              st.sampled_from(["", " ", "  "])),
    st.builds(lambda m, d, y, s: f"{s}{m}/{d}/{y}{s}", st.integers(0, 13), st.integers(0, 32),
              st.integers(1, 12000), st.sampled_from(["", " "])),
)


def python_decimal(text, precision, scale):
    if text is None:
        return None
    t = text.strip(" ")
    if not PLAIN.fullmatch(t):
        return None
    try:
        value = Decimal(t).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** (precision - scale) else None


def python_date(text):
    if text is None:
        return None
    m = SLASH.fullmatch(text.strip(" "))
    if not m:
        return None
    month, day, year = (int(g) for g in m.groups())
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=50, max_size=300))
def test_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", plain_decimal("t", 10, 2).alias("money"), plain_decimal("t", 10, 4).alias("rate"),
                     whole_number("t").alias("whole"), slash_date("t").alias("day")).collect()
    for r in rows:
        assert r.money == python_decimal(r.t, 10, 2), r.t
        assert r.rate == python_decimal(r.t, 10, 4), r.t
        whole = python_decimal(r.t, 38, 0)
        assert r.whole == (int(whole) if whole is not None and abs(whole) < 2 ** 63 else None), r.t
        assert r.day == python_date(r.t), r.t

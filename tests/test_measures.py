"""Exact ratios against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from subscription_mart.functions.measures import growth_pct, percent_of, round_ratio

money = st.decimals(min_value=Decimal("-99999999999.99"), max_value=Decimal("99999999999.99"), places=2)
counts = st.integers(min_value=-10 ** 12, max_value=10 ** 12)


def exact_python_ratio(n, d, places=2):
    """Half away from zero on the exact rational n / d, without a context precision limit."""
    if n is None or d is None or d == 0:
        return None
    n, d = Decimal(n), Decimal(d)
    scale = Decimal(10) ** places
    num, den = n * scale, d
    # Work in integers: scale both sides by 10**4 (inputs have at most 4 places).
    ni, di = int(num * 10000), int(den * 10000)
    q = (2 * abs(ni) + abs(di)) // (2 * abs(di))
    q = -q if (ni < 0) != (di < 0) else q
    return Decimal(q).scaleb(-places)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), money), st.one_of(st.none(), money, counts)), min_size=30,
                max_size=120))
def test_round_ratio_is_exact(spark, pairs):
    rows = [(n, None if d is None else Decimal(d)) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(38,2), d decimal(38,2)")
    got = df.select("n", "d", round_ratio("n", "d").alias("r"), percent_of("n", "d").alias("p"),
                    growth_pct("n", "d").alias("g")).collect()
    for r in got:
        assert r.r == exact_python_ratio(r.n, r.d), (r.n, r.d)
        assert r.p == exact_python_ratio(None if r.n is None else r.n * 100, r.d), (r.n, r.d)
        growth = None if r.n is None or r.d is None else (r.n - r.d) * 100
        assert r.g == exact_python_ratio(growth, r.d), (r.n, r.d)


def test_half_cases_round_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.005"), Decimal(1)), (Decimal("-1.005"), Decimal(1)),
                                (Decimal("2.675"), Decimal(1)), (Decimal(1), Decimal(8)),
                                (Decimal(-1), Decimal(8)), (Decimal(5), Decimal(0))], "n decimal(10,4), d decimal(10,0)")
    assert [r.r for r in df.select(round_ratio("n", "d").alias("r")).collect()] == [
        Decimal("1.01"), Decimal("-1.01"), Decimal("2.68"), Decimal("0.13"), Decimal("-0.13"), None]


def test_trailing_line_break_is_no_number_and_no_date(spark):
    from subscription_mart.functions.parse import plain_decimal, slash_date
    rows = spark.createDataFrame([("12.5\r", "1/4/2020\n")], "n string, d string")
    assert rows.select(plain_decimal("n", 10, 2), slash_date("d")).first() == (None, None)

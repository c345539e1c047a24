"""Reports on accounts, products and subtotals against plain Python versions, over lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from subscription_mart.operators.accounts import cross_sell_offers, lapsing_accounts
from subscription_mart.operators.bridge import product_profit_bridge
from subscription_mart.operators.cube import revenue_cube
from subscription_mart.operators.forecast import revenue_forecast
from tests.rows import LANDED, sales_frame


@pytest.fixture(scope="module")
def raw(spark):
    """Lines over four years with missing values, bad texts, copies and resends."""
    rng, lines = random.Random(3), []
    for i in range(500):
        day = dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(1400))
        lines.append(dict(
            row_id=str(i), order_id=rng.choice([f"AMER-{i // 3}", f"AMER-{i // 3}", None]),
            order_date=rng.choice([f"{day.month}/{day.day}/{day.year}"] * 9 + ["n/a"]),
            customer_id=rng.choice([*map(str, range(40)), None, " "]),
            product=rng.choice(["Gold Notes", "gold notes", "Web Help", "Data Store", "Chat - Gold", "Rare", None]),
            region=rng.choice(["AMER", "EMEA", None]), subregion=rng.choice(["LATAM", "NAMER", None]),
            segment=rng.choice(["SMB", "Enterprise"]), industry=rng.choice(["Energy", "Retail", None]),
            sales=rng.choice([f"{rng.uniform(1, 900):.2f}"] * 9 + ["0", None]), quantity=rng.choice(["1", "3", "20", None]),
            discount=rng.choice(["0", "0.2", "0.8", "1", None]), profit=rng.choice([f"{rng.uniform(-90, 90):.2f}"] * 9 + [None])))
    again = [line | dict(source_file="later_resend.csv", landed_at=LANDED + dt.timedelta(40)) for line in lines[::7]]
    return sales_frame(spark, [*lines, *lines[:30], *again])


def key(product: str | None) -> str | None:
    return product and "PROD-" + product.replace(" ", "_").upper()


def test_revenue_cube_repeats_no_ids_for_subtotals(raw):
    plan = revenue_cube(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_forecast_follows_the_trend_and_learns_only_from_earlier_months(spark):
    months = [(2020 + i // 12, i % 12 + 1) for i in range(48)]
    rising = [dict(row_id=str(i), order_date=f"{m}/1/{y}", sales=str(100 + 10 * i)) for i, (y, m) in enumerate(months)]
    expected = {dt.date(2020 + i // 12, i % 12 + 1, 1): 100 + 10 * i for i in range(36, 60)}
    found = {r.month: r.forecast_revenue for r in revenue_forecast(sales_frame(spark, rising)).collect()}
    assert found == {m: pytest.approx(v) for m, v in expected.items()}
    changed = [r | dict(sales="5") if int(r["row_id"]) >= 36 else r for r in rising]
    again = {r.month: r.forecast_revenue for r in revenue_forecast(sales_frame(spark, changed)).collect() if r.is_backtest}
    assert again == {m: pytest.approx(found[m]) for m in again}

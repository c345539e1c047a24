"""Tables that grow with landed rows, against a rebuild over all of them (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from rows import sales_frame, subscriber_frame
from subscription_mart.plans import updates
from subscription_mart.plans.marts import ChurnMart, SalesMart

GENERATED = ("revenue_key", "churn_key", "silver_loaded_at", "gold_loaded_at")
JANUARY, LATE_JANUARY, FEBRUARY, MARCH = (dt.datetime(2024, *day, 12) for day in ((1, 5), (1, 28), (2, 5), (3, 5)))
SALES = [
    dict(row_id="1", landed_at=JANUARY), dict(row_id="1", landed_at=JANUARY),
    dict(row_id="2", landed_at=JANUARY, city=None, product=None, order_date="n/a"),
    dict(row_id="3", landed_at=LATE_JANUARY, city="Lyon", country="France"),
    dict(row_id="4", landed_at=FEBRUARY, subregion="NAMER"),  # a second subregion: earlier lines of the city repeat
    dict(row_id="5", landed_at=FEBRUARY, city=None, product=None, order_date=None),
    dict(row_id="6", landed_at=MARCH, product="gold notes ", subregion="Other"),
]
SUBSCRIBERS = [
    dict(customerid="A", landed_at=JANUARY), dict(customerid="B", landed_at=JANUARY), dict(customerid=" ", landed_at=JANUARY),
    dict(customerid="A", landed_at=MARCH), dict(customerid="A", landed_at=MARCH, churn="Yes"), dict(customerid=None, landed_at=MARCH),
]

# Rows that each table gains by landing month.
GAINS = {
    (1, "clean_sales"): 4, (1, "dim_product"): 2, (1, "dim_geography"): 3, (1, "dim_date"): 2, (1, "fact_revenue"): 4,
    (1, "clean_subscribers"): 2, (1, "dim_customer"): 2, (1, "fact_churn"): 2,
    (2, "clean_sales"): 2, (2, "dim_geography"): 1, (2, "fact_revenue"): 5,  # two lines repeated, the new one twice, one elsewhere
    (3, "clean_sales"): 1, (3, "dim_product"): 1, (3, "dim_geography"): 1, (3, "fact_revenue"): 6,  # three repeated, the new one three times
    (3, "clean_subscribers"): 2, (3, "dim_customer"): 2, (3, "fact_churn"): 8,  # three records of A, each three times
}


def landed(rows, until):
    return [r for r in rows if r["landed_at"] <= until]


def rebuilt(spark, until) -> dict[str, Counter]:
    marts = (SalesMart(sales_frame(spark, landed(SALES, until))), ChurnMart(subscriber_frame(spark, landed(SUBSCRIBERS, until))))
    return contents({name: getattr(marts[hasattr(ChurnMart, name)], name) for name in updates.TABLES})


def contents(tables) -> dict[str, Counter]:
    return {name: Counter(map(str, t.drop(*GENERATED).collect())) for name, t in tables.items()}


def update(spark, until, target) -> dict[tuple, int]:
    rows = updates.update_tables(sales_frame(spark, landed(SALES, until)), subscriber_frame(spark, landed(SUBSCRIBERS, until)), target)
    return {(r.landing_month.month, r.table_name): r.rows_added for r in rows.collect()}


def test_rows_added_in_steps_equal_a_rebuild(spark, scratch, monkeypatch):
    update(spark, JANUARY, f"{scratch}/steps")
    keys = {r.revenue_key for r in updates.read_updated_tables(spark, f"{scratch}/steps")["fact_revenue"].collect()}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(updates, "append_once", stop)  # all tables written, the log not
        update(spark, FEBRUARY, f"{scratch}/steps")
    log = update(spark, MARCH, f"{scratch}/steps")
    tables = updates.read_updated_tables(spark, f"{scratch}/steps")
    assert contents(tables) == rebuilt(spark, MARCH)
    assert keys < {r.revenue_key for r in tables["fact_revenue"].collect()}
    assert update(spark, MARCH, f"{scratch}/steps") == log  # nothing new
    assert update(spark, MARCH, f"{scratch}/once") == log
    assert log == GAINS


def test_gains_of_a_month_equal_the_growth_of_a_rebuild(spark):
    sizes = Counter()
    for until in (LATE_JANUARY, FEBRUARY, MARCH):
        now = Counter({name: rows.total() for name, rows in rebuilt(spark, until).items()})
        assert {name: n for (month, name), n in GAINS.items() if month == until.month} == dict(now - sizes)
        sizes = now

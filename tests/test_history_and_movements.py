"""Subscriber history, survival, revenue bridge and restatements against plain Python versions over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rows import SALES_SCHEMA, SUBSCRIBER_SCHEMA, sales_row, subscriber_row
from subscription_mart.operators.bridge import MOVEMENTS, revenue_bridge
from subscription_mart.operators.history import history_at, merge_history
from subscription_mart.operators.survival import subscriber_survival
from subscription_mart.plans import restatement
from subscription_mart.plans.restatement import published_monthly_revenue, restate_monthly_revenue
from subscription_mart.sources.sinks import append_once


def month(n: int) -> dt.datetime:
    return dt.datetime(2023 + n // 12, n % 12 + 1, 5, 6, 7, 8)


# ------------------------------------------------------------------ subscribers

@pytest.fixture(scope="module")
def extracts():
    """Extract rows of 40 subscribers over six landings, with repeats, returns to old values and missing fields."""
    rng = random.Random(3)
    rows = [dict(customerid=f"{rng.randint(1, 40):04d}-A", landed_at=month(rng.randint(0, 5)),
                 contract=rng.choice(["One year", "Two year ", None]), monthlycharges=rng.choice(["20", "30", None]),
                 churn=rng.choice(["Yes", " no", None]), tenuremonths=rng.choice(["1", "2", "3", "7", None]))
            for _ in range(300)]
    return [*rows, *rows[:20], dict(customerid=None), dict(customerid=" ")]


def frame(spark, rows):
    return spark.createDataFrame([subscriber_row(**r) for r in rows], SUBSCRIBER_SCHEMA)


def low_null(values):
    return tuple((v is not None, v if v is not None else "") for v in values)


def clean(row):
    """(contract, charge, churn flag), the attributes in which the made-up extracts differ, in comparing order."""
    contract, charge, churn = row["contract"], row["monthlycharges"], row["churn"]
    tenure = None if row["tenuremonths"] is None else int(row["tenuremonths"])
    return (contract and contract.strip(), charge and Decimal(charge), churn and churn.strip().upper()), tenure


def plain_history(rows):
    states = defaultdict(dict)
    for row in rows:
        if (row.get("customerid") or " ").strip():
            (contract, charge, churn), tenure = clean(row)
            bands = ("48+ Months" if tenure is None else "0-12 Months", "High Value" if charge is None else "Low Value")
            state = (contract, *bands, charge, churn)
            own = states[row["customerid"]]
            own[row["landed_at"]] = max(own.get(row["landed_at"], state), state, key=low_null)
    versions = []
    for customer, own in states.items():
        opened = []
        for at in sorted(own):
            if not opened or opened[-1][1] != own[at]:
                opened.append((at, own[at]))
        for i, (at, state) in enumerate(opened):
            until = opened[i + 1][0] if i + 1 < len(opened) else None
            versions.append((customer, i + 1, *state, at, until, until is None))
    return sorted(versions, key=lambda v: v[:2])


HISTORY = ["customer_id", "version", "contract_type", "tenure_segment", "customer_value_segment", "monthly_charges",
           "churn_flag", "valid_from", "valid_to", "is_current"]


def test_history_equals_a_plain_version(spark, extracts, scratch):
    table = merge_history(frame(spark, extracts), f"{scratch}/history")
    got = sorted((tuple(r) for r in table.select(*HISTORY).collect()), key=lambda v: v[:2])
    assert got == plain_history(extracts)
    assert {r.customer_key for r in table.collect()} == {f"CUST-{v[0]}" for v in got}
    # Periods have no gaps and no overlaps: at any moment from the first landing on, one version is valid.
    known = {v[0] for v in got if v[7] <= month(2)}
    assert sorted(r.customer_id for r in history_at(table, str(month(2))).collect()) == sorted(known)


def test_history_is_the_same_in_whatever_steps_extracts_are_merged(spark, extracts, scratch):
    def rows(table):
        return sorted(map(str, table.collect()))

    expected = rows(merge_history(frame(spark, extracts), f"{scratch}/at_once"))
    real = [r for r in extracts if r.get("landed_at")]
    for at in [month(3), month(0), month(5), month(1), month(3), month(4), month(2)]:  # out of order, one twice
        table = merge_history(frame(spark, [r for r in real if r["landed_at"] == at]), f"{scratch}/stepwise")
    assert rows(table) == expected
    assert rows(merge_history(frame(spark, extracts), f"{scratch}/stepwise")) == expected
    assert merge_history(frame(spark, extracts).limit(0), f"{scratch}/none").count() == 0


def test_survival_equals_a_plain_version(spark, extracts):
    latest = {}
    for row in extracts:
        if (row.get("customerid") or " ").strip():
            (contract, _, churn), tenure = clean(row)
            key = (row["landed_at"], -1 if tenure is None else tenure, churn == "YES", contract or "")
            latest[row["customerid"]] = max(latest.get(row["customerid"], (key, contract)), (key, contract), key=lambda k: k[0])
    people = defaultdict(list)
    for (_, tenure, churned, _), contract in latest.values():
        if tenure >= 0:
            people[contract].append((tenure, churned))
    expected = {}
    for contract, own in people.items():
        survival = 1.0
        for tenure in sorted({t for t, _ in own}):
            at_risk, churned = sum(t >= tenure for t, _ in own), sum(t == tenure and c for t, c in own)
            survival *= 1 - churned / at_risk
            expected[contract, tenure] = (at_risk, churned, pytest.approx(survival))
    got = {(r.contract_type, r.tenure_months): (r.at_risk, r.churned, r.survival)
           for r in subscriber_survival(frame(spark, extracts)).collect()}
    assert got == expected and len({c for c, _ in got}) == 3
    assert subscriber_survival(frame(spark, extracts).limit(0)).count() == 0


# ------------------------------------------------------------------ sales

@pytest.fixture(scope="module")
def lines():
    """Order lines of 12 customers over five years with a gap, landing late, some copied or resent."""
    rng = random.Random(8)
    rows = [dict(row_id=str(i), customer_id=rng.choice([*map(str, range(12)), " 3 ", None, " "]),
                 order_date=rng.choice(["1/4/2020", "12/31/2020", "2/5/2021", "2/6/2021", "7/1/2023", "8/1/2024", "n/a"]),
                 sales=rng.choice(["100", "20.5", "-7", "N/A", None, "300"]), landed_at=month(rng.randint(12, 17)))
            for i in range(150)]
    return [*rows, *rows[:30], *[r | {"landed_at": month(18), "source_file": "sales_feed_resend.csv"} for r in rows[:30]]]


def distinct(lines):
    """Each record with its first landing time, its order date as (year, month), and its amount."""
    first = {}
    for r in lines:
        key = tuple(v for k, v in r.items() if k not in ("landed_at", "source_file"))
        if key not in first or r["landed_at"] < first[key]["landed_at"]:
            first[key] = r
    amounts = {"100": 100, "20.5": Decimal("20.5"), "-7": -7, "300": 300}
    for r in first.values():
        if r["order_date"] != "n/a":
            m, _, y = map(int, r["order_date"].split("/"))
            yield r["landed_at"], (y, m), amounts.get(r["sales"], 0), (r["customer_id"] or "").strip()


def sales(spark, rows):
    return spark.createDataFrame([sales_row(**r) for r in rows], SALES_SCHEMA)


def test_bridge_equals_a_plain_version(spark, lines):
    revenue = defaultdict(lambda: defaultdict(int))
    for _, (year, _), amount, customer in distinct(lines):
        if customer:
            revenue[year][customer] += amount
    expected, earlier, before = [], set(), {}
    for year in sorted(revenue):
        now = revenue[year]
        steps = [now[c] - before[c] for c in now if c in before]
        moved = (sum(v for c, v in now.items() if c not in earlier),
                 sum(v for c, v in now.items() if c in earlier and c not in before),
                 sum(s for s in steps if s > 0), -sum(s for s in steps if s < 0),
                 sum(v for c, v in before.items() if c not in now))
        expected.append((year, sum(before.values()), *moved, sum(now.values())))
        earlier, before = earlier | set(now), now
    rows = revenue_bridge(sales(spark, lines)).collect()
    assert [tuple(r)[:-1] for r in rows] == expected and len(rows) == 4
    for r in rows:
        gained = r.new_revenue + r.returning_revenue + r.expansion_revenue
        assert r.opening_revenue + gained - r.contraction_revenue - r.lost_revenue == r.closing_revenue
        kept = r.opening_revenue + r.expansion_revenue - r.contraction_revenue - r.lost_revenue
        assert r.net_retention_pct == (round(kept * 100 / r.opening_revenue, 2) if r.opening_revenue else None)
    assert all(any(r[m] for r in rows) for m in MOVEMENTS)
    assert revenue_bridge(sales(spark, lines).limit(0)).count() == 0


def plain_log(lines):
    added = defaultdict(list)
    for landed, order_month, amount, _ in distinct(lines):
        added[landed.date().replace(day=1), dt.date(*order_month, 1)].append(amount)
    total, log = defaultdict(int), []
    for landing, order in sorted(added):
        before = total[order]
        total[order] += sum(added[landing, order])
        log.append((landing, order, len(added[landing, order]), before, total[order]))
    return log, dict(total)


def test_restatements_are_the_same_in_whatever_runs(spark, lines, scratch):
    log, total = plain_log(lines)
    whole = sales(spark, lines)

    def check(target, result):
        assert sorted(map(tuple, result.collect())) == log
        assert dict(map(tuple, published_monthly_revenue(spark, target).collect())) == total

    check(f"{scratch}/once", restate_monthly_revenue(whole, f"{scratch}/once"))
    check(f"{scratch}/once", restate_monthly_revenue(whole, f"{scratch}/once"))
    for end in (13, 16, 20):
        result = restate_monthly_revenue(whole.where(F.col("landed_at") <= F.lit(month(end))), f"{scratch}/steps")
    check(f"{scratch}/steps", result)
    assert restate_monthly_revenue(whole.limit(0), f"{scratch}/none").count() == 0


@pytest.mark.parametrize("stops_at", ["records", "log", "monthly_revenue"])
def test_a_run_that_stops_loses_and_repeats_nothing(spark, lines, scratch, monkeypatch, stops_at):
    whole, target = sales(spark, lines), f"{scratch}/restated"
    restate_monthly_revenue(whole.where(F.col("landed_at") <= F.lit(month(14))), target)

    def stop(df, table, batch):
        if table.endswith(stops_at):
            raise KeyboardInterrupt
        append_once(df, table, batch)

    monkeypatch.setattr(restatement, "append_once", stop)
    with pytest.raises(KeyboardInterrupt):
        restate_monthly_revenue(whole, target)
    monkeypatch.undo()
    log, total = plain_log(lines)
    assert sorted(map(tuple, restate_monthly_revenue(whole, target).collect())) == log
    assert dict(map(tuple, published_monthly_revenue(spark, target).collect())) == total


def test_order_month_is_restated_only_when_lines_touch_it(spark, lines, scratch):
    restate_monthly_revenue(sales(spark, lines), scratch)
    more = [dict(row_id="new", order_date="2/7/2021", sales="1", landed_at=month(30))]
    restate_monthly_revenue(sales(spark, [*lines, *more]), scratch)
    written = restatement.read_batches(spark, f"{scratch}/monthly_revenue", restatement.PUBLISHED)
    assert [r.order_month for r in written.where(F.col("counted_until") == F.lit(month(30))).collect()] == [dt.date(2021, 2, 1)]

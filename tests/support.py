"""Comparison of result rows from Spark and from DuckDB or plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal


def normal(v):
    if isinstance(v, bool) or v is None or isinstance(v, (int, str, dt.date)):
        return v
    if isinstance(v, Decimal):
        return format(v.quantize(Decimal("0.0001")), "f")
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


def normal_rows(rows) -> list[tuple]:
    return [tuple(normal(x) for x in row) for row in rows]


def assert_same_rows(actual, expected, limit: int = 8) -> None:
    """Rows equal as multisets (order ignored)."""
    a, e = Counter(normal_rows(actual)), Counter(normal_rows(expected))
    if a == e:
        return
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    raise AssertionError(f"{sum(a.values())} rows vs {sum(e.values())} expected\n"
                         f"missing: {missing}\nunexpected: {extra}")


def data_dir(name: str) -> str:
    """A data set (sf0.001, sf0.01, sf0.1, odd) in the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)

"""Distinct sales records: copies and resends of a line count once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_mart.schemas import SALES_FEED_COLUMNS


def fingerprint(columns: list[str]) -> Column:
    """16 bytes that are equal exactly when all ``columns`` are equal as text; NULL differs from every text."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns)).cast("binary")))


def distinct_sales(raw_sales: DataFrame) -> DataFrame:
    """One row per distinct sales record with its feed columns, ``record`` (its fingerprint) and ``first_landed_at``.

    Records are equal when all feed columns are; the landing file and time
    do not matter.  Only the fingerprint and the columns a report reads are
    shuffled, and copies collapse before that.
    """
    return raw_sales.groupBy(fingerprint(SALES_FEED_COLUMNS).alias("record")).agg(
        *[F.first(c).alias(c) for c in SALES_FEED_COLUMNS],
        F.min("landed_at").cast("timestamp").alias("first_landed_at"))

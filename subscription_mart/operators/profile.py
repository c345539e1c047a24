"""Profiles of the raw tables: NULLs, repeated ids, value variants, junk.

Each profile is one aggregation over the raw table; none removes or
changes a row.  A blank or space-only value is text, not NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscription_mart.functions.parse import is_plain_decimal, whole_number


def raw_preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a raw table, values as stored (a quick look after a load).

    The landing time is shown as a session-time-zone timestamp.
    """
    preview = raw.limit(n)
    if "landed_at" in preview.columns:
        preview = preview.withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    return preview


def null_counts(raw: DataFrame, counted: dict[str, str]) -> DataFrame:
    """One row: ``total_rows`` and, per output name, the NULLs of a raw column."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(col).isNull()).alias(name) for name, col in counted.items()])


def null_profile_subscribers(raw_subscribers: DataFrame) -> DataFrame:
    return null_counts(raw_subscribers, {
        "null_customerids": "customerid",
        "null_monthly_charges": "monthlycharges",
        "null_total_charges": "totalcharges",
        "null_churn": "churn",
        "null_tenure": "tenuremonths",
    })


def null_profile_sales(raw_sales: DataFrame) -> DataFrame:
    return null_counts(raw_sales, {
        "null_order_ids": "order_id",
        "null_sales": "sales",
        "null_profit": "profit",
    })


def duplicate_keys(raw: DataFrame, key: str, count_name: str = "appearance_count") -> DataFrame:
    """Key values (as stored; NULL is one) held by more than one row, with their count."""
    return (raw.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def duplicate_subscriber_ids(raw_subscribers: DataFrame) -> DataFrame:
    return duplicate_keys(raw_subscribers, "customerid")


def distinct_values(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct raw (column_name, value) pairs of the given text columns, in one scan."""
    columns = columns or ["contract", "internetservice", "churn"]
    pairs = raw.select(*columns).unpivot([], columns, "column_name", "value")
    return pairs.distinct()


def unparseable_numbers(raw: DataFrame, column: str, count_name: str = "row_count") -> DataFrame:
    """Distinct texts of ``column`` that are not plain numbers (NULL included), with counts."""
    return (raw.where(~is_plain_decimal(F.col(column)))
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))


def unparseable_total_charges(raw_subscribers: DataFrame) -> DataFrame:
    return unparseable_numbers(raw_subscribers, "totalcharges")


def date_format_sample(raw_sales: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` distinct raw order-date texts with their length in characters."""
    return (raw_sales.select("order_date", F.length("order_date").alias("date_length"))
            .distinct().orderBy(F.col("order_date").asc_nulls_first()).limit(n))


def numeric_ranges(raw_sales: DataFrame) -> DataFrame:
    """Minimum, maximum and mean of sales and profit parsed as whole numbers.

    Means are of the rounded whole numbers, summed exactly before dividing.
    """
    parsed = raw_sales.select(whole_number(F.col("sales")).alias("sales"),
                              whole_number(F.col("profit")).alias("profit"))
    stats = []
    for c in ("sales", "profit"):
        mean = F.sum(F.col(c).cast("decimal(38,0)")).cast("double") / F.count(c)
        stats += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"), mean.alias(f"avg_{c}")]
    return parsed.agg(*stats)

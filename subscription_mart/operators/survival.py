"""Subscriber survival: how many stay beyond each month of tenure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_mart.operators.clean import clean_subscribers


def subscriber_survival(raw_subscribers: DataFrame) -> DataFrame:
    """Product-limit estimate of the share of subscribers who stay, per contract type and month of tenure.

    Each subscriber counts once, by the latest extract row (of several, the
    one with the longest tenure, then a churned one, then the greatest
    contract type).  Those without a tenure are left out.  Active subscribers
    are at risk up to their present tenure and then leave the count without
    counting as churned.

    Rows collapse to one per subscriber and then to one per contract type
    and month before any window runs.
    """
    rows = clean_subscribers(raw_subscribers, carry=("landed_at",))
    latest = rows.groupBy("customer_id").agg(
        F.max(F.struct("landed_at", "tenure_months", "is_churned", "contract_type")).alias("last")).select("last.*")
    months = latest.where(F.col("tenure_months").isNotNull()).groupBy("contract_type", "tenure_months").agg(
        F.count(F.lit(1)).alias("leaving"), F.sum("is_churned").cast("bigint").alias("churned"))
    contract = Window.partitionBy("contract_type")
    longest_first = contract.orderBy(F.col("tenure_months").desc())
    at_risk = months.withColumn("at_risk", F.sum("leaving").over(longest_first))
    stay = F.product(1 - F.col("churned") / F.col("at_risk")).over(contract.orderBy("tenure_months"))
    return (at_risk.withColumn("survival", stay)
            .select("contract_type", "tenure_months", "at_risk", "churned", "survival")
            .orderBy(F.col("contract_type").asc_nulls_last(), "tenure_months"))

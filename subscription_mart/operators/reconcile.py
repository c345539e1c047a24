"""Reconciliation reports: row counts per layer and business totals.

Counts of several tables are combined into one labelled result with
``unionByName``; each count is a separate, cheap aggregation (a Parquet
count reads only file footers).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_mart.functions.measures import exact_sum, percent_of, round_ratio
from subscription_mart.operators.model import fact_weight


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per named table, in the given order."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def weighted_row_count(name: str, fact: DataFrame) -> DataFrame:
    """(table_name, row_count) of a fact, counting compact rows by their weight."""
    return fact.agg(F.sum(fact_weight(fact)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), F.coalesce("row_count", F.lit(0)).alias("row_count"))


def bronze_row_counts(raw_subscribers: DataFrame, raw_sales: DataFrame) -> DataFrame:
    return row_counts({"raw_subscribers": raw_subscribers, "raw_sales": raw_sales})


def silver_row_counts(clean_subscribers: DataFrame, clean_sales: DataFrame) -> DataFrame:
    return row_counts({"clean_subscribers": clean_subscribers, "clean_sales": clean_sales})


def gold_row_counts(dim_customer: DataFrame, dim_product: DataFrame, dim_geography: DataFrame,
                    dim_date: DataFrame, fact_revenue: DataFrame, fact_churn: DataFrame) -> DataFrame:
    """Rows of the six gold tables; fan-out in the facts is counted, not removed."""
    dims = row_counts({"dim_customer": dim_customer, "dim_product": dim_product,
                       "dim_geography": dim_geography, "dim_date": dim_date,
                       "fact_revenue": fact_revenue})
    return dims.unionByName(weighted_row_count("fact_churn", fact_churn))


def churn_distribution(clean_subscribers: DataFrame) -> DataFrame:
    """Rows per normalised churn flag and their share of all clean rows."""
    counts = clean_subscribers.groupBy("churn_flag").agg(F.count(F.lit(1)).alias("customer_count"))
    counts = counts.withColumn("all_rows", F.sum("customer_count").over(Window.partitionBy()))
    return counts.select("churn_flag", "customer_count",
                         percent_of("customer_count", "all_rows").alias("percentage"))


def tier_category_sales(clean_sales: DataFrame) -> DataFrame:
    """Lines and total sales per product tier and category, largest sales first."""
    return (clean_sales.groupBy("product_tier", "product_category")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 exact_sum("sales_amount").alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_first(), "product_tier", "product_category"))


def record_flag_counts(clean_sales: DataFrame) -> DataFrame:
    return clean_sales.groupBy("record_flag").agg(F.count(F.lit(1)).alias("row_count"))


def revenue_totals(fact_revenue: DataFrame) -> DataFrame:
    """One row: distinct orders and customers, revenue, profit, mean margin, order value."""
    totals = fact_revenue.agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        exact_sum("sales_amount").alias("total_revenue"),
        exact_sum("profit_amount").alias("total_profit"),
        exact_sum("profit_margin_pct").alias("margin_sum"),
        F.count("profit_margin_pct").alias("margin_n"),
    )
    return totals.select(
        "total_orders", "unique_customers", "total_revenue", "total_profit",
        round_ratio("margin_sum", "margin_n").alias("avg_profit_margin"),
        round_ratio("total_revenue", "total_orders").alias("avg_order_value"),
    )


def risk_distribution(fact_churn: DataFrame) -> DataFrame:
    """Per risk segment: fact rows, mean monthly charge and revenue already lost to churn."""
    w = fact_weight(fact_churn)
    grouped = fact_churn.groupBy("churn_risk_segment").agg(
        F.sum(w).cast("bigint").alias("customer_count"),
        F.sum(w * F.col("monthly_charges")).cast("decimal(38,2)").alias("monthly_sum"),
        F.sum(F.when(F.col("monthly_charges").isNotNull(), w).otherwise(0)).alias("monthly_n"),
        F.sum(w * F.col("lost_annual_revenue")).cast("decimal(38,2)").alias("revenue_at_risk"),
    )
    return grouped.select(
        "churn_risk_segment", "customer_count",
        round_ratio("monthly_sum", "monthly_n").alias("avg_monthly_charges"),
        "revenue_at_risk",
    ).orderBy(F.col("revenue_at_risk").desc_nulls_first(), "churn_risk_segment")

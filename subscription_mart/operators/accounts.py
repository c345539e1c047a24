"""Reports for account managers: customers who fall silent, and products to offer next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_mart.functions.keys import product_key
from subscription_mart.operators.clean import clean_sales
from subscription_mart.operators.records import distinct_sales

HAS_CUSTOMER = "coalesce(customer_id, '') != ''"


def lapsing_accounts(raw_sales: DataFrame) -> DataFrame:
    """Customers who have been silent for longer than ever before, with the revenue of their last year of orders.

    Silence runs from a customer's last order day to the latest order day of
    anyone and is compared with the longest gap between two of its own order
    days, so customers with a single order day are left out.  The revenue at
    stake covers the 365 days that end with the last order day.  Copies and
    resends of a line count once; lines without a date or customer are ignored.

    Lines collapse to one row per customer and order day before any window runs.
    """
    usable = f"order_date IS NOT NULL AND {HAS_CUSTOMER}"
    today = clean_sales(raw_sales).where(usable).agg(F.max("order_date")).scalar()
    days = clean_sales(distinct_sales(raw_sales)).where(usable).groupBy("customer_id", "order_date").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("revenue"))
    customer = Window.partitionBy("customer_id")
    dated = days.withColumns({
        "gap": F.date_diff("order_date", F.lag("order_date").over(customer.orderBy("order_date"))),
        "last_date": F.max("order_date").over(customer)})
    recent = F.when(F.date_diff("last_date", "order_date") < 365, F.col("revenue")).otherwise(F.lit(0))
    return (dated.groupBy("customer_id").agg(
                F.count(F.lit(1)).alias("order_days"), F.max("order_date").alias("last_order_date"),
                F.max("gap").alias("longest_gap_days"), F.sum(recent).cast("decimal(38,2)").alias("revenue_at_stake"))
            .withColumn("days_silent", F.date_diff(today, "last_order_date"))
            .where("days_silent > longest_gap_days")
            .select("customer_id", "order_days", "last_order_date", "longest_gap_days", "days_silent", "revenue_at_stake"))


def cross_sell_offers(raw_sales: DataFrame) -> DataFrame:
    """Products that each customer has not bought yet, scored by how often buyers of its products buy them too.

    The affinity of one product to another is the share of its buyers who
    also bought the other.  A score is the mean affinity of all products of
    the customer; products without any common buyer are not offered.  Lines
    without a customer or product are ignored, and repeated lines change nothing.

    Customers who bought the same products get the same offers.  Pairs are
    therefore counted, and offers scored, once per set of products; such a
    set is never longer than the product list.
    """
    owned = (clean_sales(raw_sales).where(f"{HAS_CUSTOMER} AND product_name IS NOT NULL")
             .groupBy("customer_id").agg(F.array_sort(F.collect_set(product_key(F.col("product_name")))).alias("owned")))
    sets = owned.groupBy("owned").agg(F.count(F.lit(1)).alias("customers"))
    pairs = (sets.withColumn("product", F.explode("owned")).withColumn("offer", F.explode("owned"))
             .groupBy("product", "offer").agg(F.sum("customers").alias("buyers")))
    all_buyers = F.max(F.when(F.col("product") == F.col("offer"), F.col("buyers"))).over(Window.partitionBy("product"))
    affinity = (pairs.select("product", "offer", (F.col("buyers") / all_buyers).alias("affinity"))
                .where("product != offer"))
    offers = (sets.select("owned", F.explode("owned").alias("product")).join(affinity, "product")
              .where(~F.array_contains("owned", F.col("offer")))
              .groupBy("owned", "offer").agg((F.sum("affinity") / F.size("owned")).alias("score"))
              .groupBy("owned").agg(F.collect_list(F.struct("offer", "score")).alias("offers")))
    return (owned.join(offers, "owned").select("customer_id", F.explode("offers").alias("o"))
            .select("customer_id", F.col("o.offer").alias("product_key"), "o.score"))

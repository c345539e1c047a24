"""Bridges between years: revenue changes explained by customers, profit changes by volume, price, discount and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_mart.functions.keys import product_key
from subscription_mart.functions.measures import percent_of
from subscription_mart.operators.clean import clean_sales
from subscription_mart.operators.records import distinct_sales

MOVEMENTS = ["new_revenue", "returning_revenue", "expansion_revenue", "contraction_revenue", "lost_revenue"]


def revenue_bridge(raw_sales: DataFrame) -> DataFrame:
    """Per order year: opening revenue, movements by customers, closing revenue and net revenue retention.

    A year is compared with the one before it that has any orders.
    Customers who buy for the first time are new; those who skipped the year
    before are returning; those who bought in both years expand or contract;
    those who bought only in the year before are lost.  Copies and resends of
    a line count once, and lines without an order date or customer are left out.
    Opening plus movements equals closing in every year.

    Lines collapse to one row per customer and year first.  The windows see
    at most one row per year of a customer, or one per year.
    """
    lines = clean_sales(distinct_sales(raw_sales)).where(
        F.col("order_year").isNotNull() & (F.coalesce("customer_id", F.lit("")) != ""))
    revenue = F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("decimal(38,2)")
    active = lines.groupBy("customer_id", F.col("order_year").alias("year")).agg(revenue.alias("revenue"))
    own = Window.partitionBy("customer_id").orderBy("year")
    steps = active.select("year", "revenue", F.lag("year").over(own).alias("last_year"),
                          F.lag("revenue").over(own).alias("last_revenue"), F.lead("year").over(own).alias("next_year"))
    # Customers who move alike between the same years count together from here on.
    change = F.col("revenue") - F.col("last_revenue")
    moves = steps.groupBy("year", "last_year", "next_year").agg(
        F.sum("revenue").alias("revenue"), F.sum(F.greatest(change, F.lit(0))).alias("rises"),
        F.sum(F.greatest(-change, F.lit(0))).alias("falls"))
    in_time = Window.orderBy("year")
    years = moves.groupBy("year").agg(F.sum("revenue").alias("closing_revenue")).select(
        "year", "closing_revenue", F.lag("year").over(in_time).alias("before"),
        F.coalesce(F.lag("closing_revenue").over(in_time), F.lit(0)).alias("opening_revenue"),
        F.lead("year").over(in_time).alias("after"))
    placed = moves.join(years.select("year", "before", "after"), "year")
    both = F.col("last_year") == F.col("before")
    gained = placed.select("year", *[F.coalesce(c, F.lit(0)).alias(name) for name, c in zip(MOVEMENTS, [
        F.when(F.col("last_year").isNull(), F.col("revenue")), F.when(~both, F.col("revenue")),
        F.when(both, F.col("rises")), F.when(both, F.col("falls")), F.lit(0)])])
    lost = placed.where(F.col("after").isNotNull() & ~F.col("next_year").eqNullSafe(F.col("after"))).select(
        F.col("after").alias("year"), *[F.lit(0).alias(name) for name in MOVEMENTS[:-1]], F.col("revenue").alias("lost_revenue"))
    moved = gained.unionByName(lost).groupBy("year").agg(*[F.sum(name).alias(name) for name in MOVEMENTS])
    kept = F.col("opening_revenue") + F.col("expansion_revenue") - F.col("contraction_revenue") - F.col("lost_revenue")
    amounts = ["opening_revenue", *MOVEMENTS, "closing_revenue"]
    return (years.join(moved, "year").withColumn("net_retention_pct", percent_of(kept.cast("decimal(38,2)"), "opening_revenue"))
            .select("year", *[F.col(c).cast("decimal(38,2)").alias(c) for c in amounts], "net_retention_pct").orderBy("year"))


def product_profit_bridge(raw_sales: DataFrame) -> DataFrame:
    """Per product and order year: the profit change since the year before, by volume, list price, discount and cost.

    Only lines with a date, product and profit, positive sales and quantity
    and a discount below 100 % count; copies and resends of a line count once.
    A product has a row for each year in which it was sold, if it was also
    sold in the calendar year before.  Previous profit plus the four effects
    equals profit.

    Lines collapse to one row per product and year before the window runs.
    """
    lines = clean_sales(distinct_sales(raw_sales)).where(
        "order_year IS NOT NULL AND product_name IS NOT NULL AND profit_amount IS NOT NULL"
        " AND sales_amount > 0 AND quantity > 0 AND discount_rate >= 0 AND discount_rate < 1")
    listed = F.col("sales_amount").cast("double") / (1 - F.col("discount_rate").cast("double"))
    sold = lines.groupBy(product_key(F.col("product_name")).alias("product_key"), F.col("order_year").alias("year")).agg(
        F.sum("quantity").cast("double").alias("units"), F.sum("sales_amount").cast("double").alias("revenue"),
        F.sum(listed).alias("listed"), F.sum("profit_amount").cast("decimal(38,2)").alias("profit"))
    rates = sold.select(
        "product_key", "year", "units", "profit", (F.col("listed") / F.col("units")).alias("price"),
        (F.col("revenue") / F.col("listed")).alias("kept"),
        ((F.col("revenue") - F.col("profit").cast("double")) / F.col("units")).alias("cost"))
    before = F.lag(F.struct("year", "units", "profit", "price", "kept", "cost")).over(
        Window.partitionBy("product_key").orderBy("year"))
    units, price, last = F.col("units"), F.col("price"), F.col("last")
    return (rates.withColumn("last", before).where(last["year"] == F.col("year") - 1)
            .select("product_key", "year", last["profit"].alias("previous_profit"),
                    ((units - last["units"]) * last["profit"].cast("double") / last["units"]).alias("volume_effect"),
                    (units * (price - last["price"]) * last["kept"]).alias("price_effect"),
                    (units * price * (F.col("kept") - last["kept"])).alias("discount_effect"),
                    (units * (last["cost"] - F.col("cost"))).alias("cost_effect"), "profit"))

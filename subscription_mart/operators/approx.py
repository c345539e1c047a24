"""Approximate reports: sketch-based distinct counts and quantiles.

Exact distinct counts need every (group, value) pair shuffled; a
HyperLogLog++ sketch per group is a few kilobytes and merges map-side, so
these reports cost about as much as a plain sum.  Quantiles come from
Spark's mergeable percentile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscription_mart.functions.measures import exact_sum
from subscription_mart.operators.kpi import dated_lines
from subscription_mart.operators.lookups import stored_lookup

# Relative standard deviation of the distinct-count sketches.  Estimates
# stay within 5% of the exact count with a wide margin (5 standard deviations).
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str) -> F.Column:
    return F.approx_count_distinct(c, DISTINCT_RSD).cast("double")


def approx_unique_customers_monthly(fact_revenue: DataFrame) -> DataFrame:
    """Estimated distinct customers and orders per month."""
    return dated_lines(fact_revenue).groupBy("year", "month_number").agg(
        approx_distinct("customer_id").alias("approx_customers"),
        approx_distinct("order_id").alias("approx_orders"),
    ).orderBy("year", "month_number")


# Customer sketches have 2^14 registers: a relative standard deviation of 0.8%.
SKETCH_BITS = 14


def monthly_customer_sketches(fact_revenue: DataFrame) -> DataFrame:
    """(year, month_number, customers): one mergeable sketch of each month's customers."""
    return dated_lines(fact_revenue).groupBy("year", "month_number").agg(
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def unique_customers(sketch: str = "customers") -> F.Column:
    """Aggregate: estimated distinct customers of all months together; one who bought in several counts once."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("double")


def rolling_unique_customers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimated distinct customers over the ``months`` calendar months up to each month, from monthly sketches alone.

    Each sketch joins the windows it belongs to by their last month.
    """
    number = F.col("year") * 12 + F.col("month_number")
    ends = sketches.select("year", "month_number", number.alias("window"))
    spread = sketches.select(F.explode(F.sequence(number, number + months - 1)).alias("window"), "customers")
    return (ends.join(spread, "window").groupBy("year", "month_number")
            .agg(unique_customers().alias("approx_customers")).orderBy("year", "month_number"))


def approx_revenue_by_region(fact_revenue: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Exact revenue and estimated distinct orders and customers per region and subregion."""
    geo = stored_lookup(dim_geography).select("geography_key", "region", "subregion")
    grouped = fact_revenue.select("geography_key", "order_id", "customer_id", "sales_amount").join(
        geo, "geography_key").groupBy("region", "subregion").agg(
        exact_sum("sales_amount").alias("total_revenue"),
        approx_distinct("order_id").alias("approx_orders"),
        approx_distinct("customer_id").alias("approx_customers"))
    return grouped.select(
        "region", "subregion", "total_revenue", "approx_orders", "approx_customers",
        F.when(F.col("approx_orders") > 0, F.col("total_revenue").cast("double") / F.col("approx_orders"))
        .alias("approx_order_value"),
    ).orderBy(F.col("total_revenue").desc_nulls_first())


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per group with non-NULL values: their exact count and estimated quantiles (as doubles)."""
    probs = list(quantiles.values())
    present = df.where(F.col(value).isNotNull())
    grouped = present.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), probs, QUANTILE_ACCURACY).alias("_q"))
    return grouped.select(group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def approx_deal_size_quantiles(clean_sales: DataFrame) -> DataFrame:
    """Quartiles and tail percentiles of line sales per product category."""
    return approx_quantiles(clean_sales, "product_category", "sales_amount",
                            {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_charge_quantiles(clean_subscribers: DataFrame) -> DataFrame:
    """Median and upper percentiles of monthly charge per contract type."""
    return approx_quantiles(clean_subscribers, "contract_type", "monthly_charges",
                            {"p50": 0.5, "p75": 0.75, "p90": 0.9})

"""One-row scorecards and the long revenue split behind the dashboard charts.

Each scorecard is a few global aggregations whose single rows are put side
by side with a cross join of one-row tables, which costs nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_mart.functions.measures import exact_sum, percent_of, round_ratio
from subscription_mart.operators.kpi import CUSTOMER_GROUP, churn_by_key, customer_rows_by, dated_lines
from subscription_mart.operators.lookups import stored_lookup
from subscription_mart.operators.model import fact_weight


def _side_by_side(*rows: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.crossJoin(b), rows)


def scorecard_executive(fact_revenue: DataFrame, fact_churn: DataFrame) -> DataFrame:
    """Revenue, profit, both margins (mean line margin and profit over revenue) and churn rate."""
    sales = fact_revenue.agg(
        exact_sum("sales_amount").alias("total_revenue"),
        exact_sum("profit_amount").alias("total_profit"),
        round_ratio(F.sum("profit_margin_pct"), F.count("profit_margin_pct")).alias("avg_line_margin_pct"))
    w = fact_weight(fact_churn)
    churn = fact_churn.agg(
        F.sum(w * F.col("is_churned")).alias("churned"),
        F.sum(w).alias("rows"))
    return _side_by_side(sales, churn).select(
        "total_revenue", "total_profit", "avg_line_margin_pct",
        percent_of("total_profit", "total_revenue").alias("profit_margin_pct"),
        percent_of("churned", "rows").alias("churn_rate_pct"))


TWO_YEAR = "Two year"


def scorecard_churn(fact_churn: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Churned rows, revenue already lost, High Risk rows and mean LTV on two-year contracts."""
    w = fact_weight(fact_churn)
    totals = fact_churn.agg(
        F.sum(w * F.col("is_churned")).cast("bigint").alias("churned_count"),
        F.sum(w * F.col("lost_annual_revenue")).cast("decimal(38,2)").alias("revenue_at_risk"),
        F.sum(F.when(F.col("churn_risk_segment") == "High Risk", w).otherwise(0)).cast("bigint")
        .alias("high_risk_count"))
    two_year = churn_by_key(fact_churn).join(
        customer_rows_by(dim_customer.where(F.col("contract_type") == TWO_YEAR), []), "customer_key")
    ltv = two_year.agg(
        F.sum(F.col("dim_rows") * F.col("ltv_sum")).alias("ltv_sum"),
        F.sum(F.col("dim_rows") * F.col("ltv_n")).alias("ltv_n"))
    return _side_by_side(totals, ltv).select(
        "churned_count", "revenue_at_risk", "high_risk_count",
        round_ratio("ltv_sum", "ltv_n").alias("two_year_avg_ltv"))


def scorecard_product(product_profitability: DataFrame, fact_revenue: DataFrame) -> DataFrame:
    """Highest product revenue, best mean product margin, unprofitable products, mean discount."""
    products = product_profitability.agg(
        F.max("total_revenue").alias("top_product_revenue"),
        F.max("avg_margin_pct").alias("best_product_margin"),
        F.count_if(F.col("profitability_flag") == "Unprofitable").alias("unprofitable_products"))
    discount = fact_revenue.agg(
        percent_of(F.sum(F.col("discount_rate").cast("decimal(38,4)")), F.count("discount_rate"))
        .alias("avg_discount_pct"))
    return _side_by_side(products, discount).select(
        F.col("top_product_revenue").cast("decimal(38,2)"),
        F.col("best_product_margin").cast("decimal(38,2)"),
        "unprofitable_products", "avg_discount_pct")


def scorecard_customer_geo(fact_revenue: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Top customer and revenue, revenue per distinct customer, total profit, loss-making subregions.

    The fact is read once and stored as one row per customer group and place.
    """
    per_place = stored_lookup(fact_revenue.groupBy(*CUSTOMER_GROUP, "geography_key").agg(
        exact_sum("sales_amount").alias("revenue"), exact_sum("profit_amount").alias("profit")))
    customers = per_place.groupBy(*CUSTOMER_GROUP).agg(exact_sum("revenue").alias("revenue"))
    top = customers.orderBy(F.col("revenue").desc_nulls_first(), *[
        F.col(c).asc_nulls_last() for c in ("customer_id", "customer_name", "segment", "industry")]).limit(1).select(
        F.col("customer_name").alias("top_customer_name"), F.col("revenue").alias("top_customer_revenue"))
    totals = per_place.agg(
        round_ratio(exact_sum("revenue"), F.count_distinct("customer_id")).alias("revenue_per_customer"),
        exact_sum("profit").alias("total_profit"))
    losses = (per_place.groupBy("geography_key").agg(exact_sum("profit").alias("profit"))
              .join(dim_geography.select("geography_key", "region", "subregion"), "geography_key")
              .groupBy("region", "subregion").agg(exact_sum("profit").alias("profit"))
              .agg(F.count_if(F.col("profit") < 0).alias("loss_subregions")))
    # An empty top list still yields the one scorecard row.
    anchor = fact_revenue.sparkSession.range(1).select()
    top_row = anchor.join(top, how="left")
    return _side_by_side(top_row, totals, losses).select(
        "top_customer_name", F.col("top_customer_revenue").cast("decimal(38,2)"),
        "revenue_per_customer", "total_profit", "loss_subregions")


def revenue_split(fact_revenue: DataFrame, dim_geography: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue and share by region, by product category and by industry in one long table.

    The fact is read once and stored as one row per (place, product,
    industry).  The three splits roll that small table up, and the joins see
    one row per key.
    """
    cells = stored_lookup(fact_revenue.groupBy("geography_key", "product_key", "industry")
                          .agg(exact_sum("sales_amount").alias("revenue")))
    by_geo = cells.groupBy("geography_key").agg(F.sum("revenue").alias("revenue"))
    by_product = cells.groupBy("product_key").agg(F.sum("revenue").alias("revenue"))
    region = (by_geo.join(dim_geography.select("geography_key", "region"), "geography_key")
              .groupBy(F.col("region").alias("value")).agg(F.sum("revenue").alias("revenue"))
              .select(F.lit("region").alias("dimension"), "value", "revenue"))
    category = (by_product.join(dim_product.select("product_key", "product_category"), "product_key")
                .groupBy(F.col("product_category").alias("value")).agg(F.sum("revenue").alias("revenue"))
                .select(F.lit("product_category").alias("dimension"), "value", "revenue"))
    industry = (cells.groupBy(F.col("industry").alias("value")).agg(F.sum("revenue").alias("revenue"))
                .select(F.lit("industry").alias("dimension"), "value", "revenue"))
    split = region.unionByName(category).unionByName(industry)
    split = split.withColumn("dimension_revenue", F.sum("revenue").over(Window.partitionBy("dimension")))
    return split.select(
        "dimension", "value", F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        percent_of("revenue", "dimension_revenue").alias("share_pct"),
    ).orderBy("dimension", F.col("revenue").desc_nulls_first())


def revenue_growth_retention(fact_revenue: DataFrame) -> DataFrame:
    """First against last order year: revenue growth, new customers, net revenue retention.

    Lines are reduced to one row per (customer, year) by partial
    aggregation; only the first and last year are kept, by an equi-join
    with the two-row table of those years; then one row per customer says
    what it bought in each.  No group ever holds a customer's lines.
    """
    per_year = stored_lookup(dated_lines(fact_revenue).groupBy("customer_id", "year").agg(
        exact_sum("sales_amount").alias("revenue")))
    span = per_year.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    ends = span.select(F.explode(F.array(
        F.struct(F.col("first_year").alias("year"), F.lit("first").alias("end")),
        F.struct(F.col("last_year").alias("year"), F.lit("last").alias("end")))).alias("e")).select("e.*")
    at_ends = per_year.join(F.broadcast(ends), "year")
    is_first, is_last = F.col("end") == "first", F.col("end") == "last"
    per_customer = at_ends.groupBy("customer_id").agg(
        F.sum(F.when(is_first, F.col("revenue"))).alias("first_rev"),
        F.sum(F.when(is_last, F.col("revenue"))).alias("last_rev"),
        F.max(is_first).alias("has_first"),
        F.max(is_last).alias("has_last"))
    known = F.col("customer_id").isNotNull()
    totals = per_customer.agg(
        F.sum("first_rev").cast("decimal(38,2)").alias("first_year_revenue"),
        F.sum("last_rev").cast("decimal(38,2)").alias("last_year_revenue"),
        F.count_if(known & F.col("has_last") & ~F.col("has_first")).alias("new_customers"),
        F.sum(F.when(known & F.col("has_first"), F.col("last_rev"))).alias("retained_rev"))
    return _side_by_side(span, totals).select(
        F.col("first_year").cast("int"), F.col("last_year").cast("int"),
        "first_year_revenue", "last_year_revenue",
        round_ratio((F.col("last_year_revenue") - F.col("first_year_revenue")) * 100,
                    "first_year_revenue").alias("growth_pct"),
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        percent_of(F.coalesce("retained_rev", F.lit(0)), "first_year_revenue").alias("net_retention_pct"))

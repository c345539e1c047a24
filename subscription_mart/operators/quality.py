"""Data-quality jobs: de-duplication, quarantine, key collisions and fan-out.

All of them are grouped aggregations or narrow projections: repeated raw
records collapse map-side before any shuffle, and collision reports group
only the small dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_mart.functions.measures import percent_of
from subscription_mart.functions.parse import plain_decimal, slash_date, whole_number
from subscription_mart.operators.clean import profit_amount, sales_amount
from subscription_mart.operators.lookups import stored_lookup
from subscription_mart.operators.model import fact_weight
from subscription_mart.schemas import SALES_FEED_COLUMNS
from subscription_mart.sources.sinks import publish_table


def dedup_order_lines(raw_sales: DataFrame) -> DataFrame:
    """One row per distinct sales record, with where and when it first landed.

    Records are equal when all 19 feed columns are equal as text (NULL
    equals NULL); the landing file and time are ignored.  ``first_landed_at``
    is the earliest landing, ``first_source_file`` the file of that landing
    (the smallest name on a tie) and ``copies`` the raw rows collapsed.
    """
    first = F.min(F.struct("landed_at", "source_file"))
    return raw_sales.groupBy(*SALES_FEED_COLUMNS).agg(
        first.alias("_first"), F.count(F.lit(1)).alias("copies")
    ).select(*SALES_FEED_COLUMNS,
             F.col("_first.landed_at").cast("timestamp").alias("first_landed_at"),
             F.col("_first.source_file").alias("first_source_file"),
             "copies")


# Reasons a raw sales line cannot be used, tested in this order.
QUARANTINE_REASONS = ["order_date", "sales", "profit", "quantity", "customer_id"]


def quarantine_reasons(raw_sales: DataFrame) -> DataFrame:
    """The raw sales lines with ``reasons``: the failed checks joined by ',' (empty when none).

    A line fails 'order_date', 'sales', 'profit' or 'quantity' when the clean
    sales rules parse that field to NULL, and 'customer_id' when the id is
    NULL or only spaces.
    """
    failed = {
        "order_date": slash_date(F.col("order_date")).isNull(),
        "sales": sales_amount(F.col("sales")).isNull(),
        "profit": profit_amount(F.col("profit")).isNull(),
        "quantity": whole_number(F.col("quantity")).isNull(),
        "customer_id": F.coalesce(F.trim("customer_id"), F.lit("")) == "",
    }
    reasons = F.concat_ws(",", *[F.when(failed[r], F.lit(r)) for r in QUARANTINE_REASONS])
    return raw_sales.withColumn("reasons", reasons)


QUARANTINE_COLUMNS = ["row_id", "source_file", "landed_at", "order_date", "sales", "profit", "quantity",
                      "customer_id", "reasons"]


def quarantine_sales_rows(raw_sales: DataFrame) -> DataFrame:
    """The raw sales lines with at least one failed check, with their reasons."""
    return (quarantine_reasons(_landing_time_as_timestamp(raw_sales)).where(F.col("reasons") != "")
            .select(*QUARANTINE_COLUMNS))


def _landing_time_as_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn("landed_at", F.col("landed_at").cast("timestamp"))


def route_sales_rows(raw_sales: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write quarantined and validated lines in one pass and check they add up.

    Lines are published once as a new version of ``target``, partitioned
    by ``route`` ('quarantine' or 'validated'), so the raw table is scanned
    a single time.  Returns the
    two stored tables; raises if their rows do not add up to the input.
    """
    routed = quarantine_reasons(_landing_time_as_timestamp(raw_sales)).withColumn(
        "route", F.when(F.col("reasons") == "", F.lit("validated")).otherwise(F.lit("quarantine")))
    stored = publish_table(routed, target, partition_by=["route"])
    counts = {r["route"]: r["n"] for r in stored.groupBy("route").agg(F.count(F.lit(1)).alias("n")).collect()}
    expected = raw_sales.count()
    if sum(counts.values()) != expected:
        raise RuntimeError(f"routed {sum(counts.values())} rows, expected {expected}")
    return {
        "quarantine": stored.where(F.col("route") == "quarantine").select(*QUARANTINE_COLUMNS),
        "validated": stored.where(F.col("route") == "validated").drop("route", "reasons"),
    }


def key_collisions(dim: DataFrame, key: str, variant: str, list_name: str) -> DataFrame:
    """Non-NULL keys held by more than one dimension row, with the distinct variants sorted."""
    return (dim.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("variant_count"),
        F.array_sort(F.collect_set(variant)).alias(list_name))
        .where(F.col("variant_count") > 1))


def geography_key_collisions(dim_geography: DataFrame) -> DataFrame:
    """Geography keys shared by several rows, with the subregions they span."""
    return key_collisions(dim_geography, "geography_key", "subregion", "subregions")


def product_key_collisions(dim_product: DataFrame) -> DataFrame:
    """Product keys shared by names differing only in case or spacing."""
    return key_collisions(dim_product, "product_key", "product_name", "product_names")


def fact_fanout_report(clean_sales: DataFrame, fact_revenue: DataFrame, dim_geography: DataFrame,
                       clean_subscribers: DataFrame, fact_churn: DataFrame) -> DataFrame:
    """Source rows, fact rows and fanned source rows for each fact table.

    A clean sales line fans out when its country, city and region match
    more than one geography row; a clean subscriber row when its id occurs
    more than once among clean rows.
    """
    places = ["country", "city", "region"]
    shared_places = stored_lookup(
        dim_geography.where(F.col("country").isNotNull() & F.col("city").isNotNull()
                            & F.col("region").isNotNull())
        .groupBy(*places).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(*places))
    sales = clean_sales.agg(F.count(F.lit(1)).alias("source_rows")).crossJoin(
        fact_revenue.agg(F.count(F.lit(1)).alias("fact_rows"))).crossJoin(
        clean_sales.join(shared_places, places, "left_semi").agg(F.count(F.lit(1)).alias("fanned_source_rows")))
    repeated = (clean_subscribers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).agg(F.sum("n").alias("fanned_source_rows")))
    churn = clean_subscribers.agg(F.count(F.lit(1)).alias("source_rows")).crossJoin(
        fact_churn.agg(F.sum(fact_weight(fact_churn)).alias("fact_rows"))).crossJoin(repeated)
    both = (sales.select(F.lit("fact_revenue").alias("table_name"), "*")
            .unionByName(churn.select(F.lit("fact_churn").alias("table_name"), "*")))
    return both.select(
        "table_name",
        F.col("source_rows").cast("bigint"),
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.col("fanned_source_rows"), F.lit(0)).cast("bigint").alias("fanned_source_rows"),
        (F.coalesce(F.col("fact_rows"), F.lit(0)) - F.col("source_rows")).cast("bigint").alias("extra_rows"))



# Days between order date and landing from which a line counts as late.
LATE_AFTER_DAYS = 30


def late_landing_lines(raw_sales: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landing month: lines landed, lines with a valid order date, late lines and the longest lag.

    A line is late when it lands ``late_after_days`` or more days after its
    order date.  Late lines restate months already reported, so this shows
    how far back a monthly refresh has to reach.  Every landed line counts,
    also a copy or resend of a line that first landed in time.
    """
    order_date = slash_date(F.col("order_date"))
    lag = F.datediff(F.to_date("landed_at"), order_date)
    grouped = raw_sales.groupBy(F.year("landed_at").alias("landing_year"),
                                F.month("landed_at").alias("landing_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(order_date).alias("dated_lines"),
        F.count_if(lag >= late_after_days).alias("late_lines"),
        F.max(lag).alias("max_lag_days"))
    return grouped.select(
        "landing_year", "landing_month", "lines", "dated_lines", "late_lines",
        percent_of("late_lines", "dated_lines").alias("late_pct"),
        F.col("max_lag_days").cast("int")).orderBy("landing_year", "landing_month")


def subscriber_changes(raw_subscribers: DataFrame) -> DataFrame:
    """Per extract file: subscribers, new ones, and changes since each one's previous extract.

    A subscriber is the trimmed id; rows without one are skipped.  Copies
    within one extract collapse first (the latest row of the extract wins),
    so the per-subscriber window sees one row per extract.  Churn is the
    normalised flag (YES means gone); ``newly_churned`` counts subscribers
    whose previous extract was not YES and this one is, ``reactivated`` the
    reverse; contract and monthly-charge changes compare normalised values.
    """
    rows = raw_subscribers.select(
        F.trim("customerid").alias("customer_id"), "source_file", "landed_at",
        F.upper(F.trim("churn")).alias("churn_flag"), F.trim("contract").alias("contract_type"),
        plain_decimal(F.col("monthlycharges"), 10, 2).alias("monthly_charges"),
    ).where(F.coalesce(F.col("customer_id") != "", F.lit(False)))
    latest = F.max(F.struct("landed_at", "churn_flag", "contract_type", "monthly_charges"))
    per_extract = rows.groupBy("customer_id", "source_file").agg(latest.alias("r")).select(
        "customer_id", "source_file", "r.*")
    order = Window.partitionBy("customer_id").orderBy("landed_at", "source_file")
    previous = per_extract.select(
        "*", *[F.lag(c).over(order).alias(f"prev_{c}") for c in ("landed_at", "churn_flag", "contract_type",
                                                                 "monthly_charges")])
    known = F.col("prev_landed_at").isNotNull()
    was_churned = F.coalesce(F.col("prev_churn_flag") == "YES", F.lit(False))
    is_churned = F.coalesce(F.col("churn_flag") == "YES", F.lit(False))
    return previous.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(~known).alias("new_subscribers"),
        F.count_if(known & ~was_churned & is_churned).alias("newly_churned"),
        F.count_if(known & was_churned & ~is_churned).alias("reactivated"),
        F.count_if(known & ~F.col("contract_type").eqNullSafe(F.col("prev_contract_type"))).alias("contract_changes"),
        F.count_if(known & ~F.col("monthly_charges").eqNullSafe(F.col("prev_monthly_charges"))).alias("charge_changes"),
    ).orderBy("source_file")

"""Monthly revenue kept up to date as lines land, with a log of what each landing month changed.

Late lines change order months that were reported long ago.  A run takes only
the lines that landed after the last one, finds the order months they touch,
and restates those.  It keeps three tables that only ever grow:

* ``log``: per landing month and order month, the revenue before and after.
  Writing it commits a run; it also tells up to which landing time all lines
  have been counted.
* ``monthly_revenue``: the published revenue, one row each time an order month
  is restated; readers take the latest.
* ``records``: fingerprints of the records counted so far, so that a copy or
  resend that lands later counts for nothing.

A run that stops early is repeated by the next one: fingerprints beyond the
last committed landing time don't count, and restatements that are in the
log but not yet published are published first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscription_mart.functions.parse import slash_date
from subscription_mart.operators.clean import sales_amount
from subscription_mart.operators.lookups import stored_lookup
from subscription_mart.operators.records import distinct_sales
from subscription_mart.sources.sinks import append_once, read_batches

LOG = ("landing_month date, order_month date, lines_added long, revenue_before decimal(38,2), "
       "revenue_after decimal(38,2), counted_until timestamp")
PUBLISHED = "order_month date, revenue decimal(38,2), counted_until timestamp"
RECORDS = "record binary, first_landed_at timestamp"


def _counted_until(log: DataFrame):
    return log.agg(F.max("counted_until")).first()[0]


def _stamp(moment) -> str:
    return f"{moment:%Y%m%dT%H%M%S%f}"


def published_monthly_revenue(spark: SparkSession, target: str) -> DataFrame:
    """(order_month, revenue): the published revenue of every order month."""
    rows = read_batches(spark, f"{target}/monthly_revenue", PUBLISHED)
    return rows.groupBy("order_month").agg(F.max_by("revenue", "counted_until").alias("revenue"))


def restatement_log(spark: SparkSession, target: str) -> DataFrame:
    """What each landing month changed; a landing month applied in several runs is one row per order month."""
    rows = read_batches(spark, f"{target}/log", LOG)
    return rows.groupBy("landing_month", "order_month").agg(
        F.sum("lines_added").alias("lines_added"), F.min_by("revenue_before", "counted_until").alias("revenue_before"),
        F.max_by("revenue_after", "counted_until").alias("revenue_after"))


def _publish_logged(spark: SparkSession, target: str) -> None:
    """Publish the restatements that the log holds beyond the published table."""
    log, table = read_batches(spark, f"{target}/log", LOG), f"{target}/monthly_revenue"
    logged = _counted_until(log)
    published = _counted_until(read_batches(spark, table, PUBLISHED))
    if logged is None or logged == published:
        return
    missing = log if published is None else log.where(F.col("counted_until") > F.lit(published))
    latest = F.max_by("revenue_after", F.struct("counted_until", "landing_month"))
    append_once(missing.groupBy("order_month").agg(latest.alias("revenue"), F.max("counted_until").alias("counted_until")),
                table, _stamp(logged))


def restate_monthly_revenue(raw_sales: DataFrame, target: str) -> DataFrame:
    """Count the lines that landed since the last run and return the restatement log.

    Copies and resends count once, when they first land.  Lines without an
    order date are ignored; a missing amount counts as 0.  Lines are expected
    in landing order: one that turns up with a landing time already counted
    is not seen.
    """
    spark = raw_sales.sparkSession
    _publish_logged(spark, target)
    log = read_batches(spark, f"{target}/log", LOG)
    done = _counted_until(log)
    lines, known = raw_sales, read_batches(spark, f"{target}/records", RECORDS)
    if done is not None:
        lines = lines.where(F.col("landed_at") > F.lit(done).cast(raw_sales.schema["landed_at"].dataType))
        known = known.where(F.col("first_landed_at") <= F.lit(done))
    else:
        known = known.limit(0)
    records = distinct_sales(lines).select(
        "record", "first_landed_at", F.trunc("first_landed_at", "month").alias("landing_month"),
        F.trunc(slash_date(F.col("order_date")), "month").alias("order_month"),
        F.coalesce(sales_amount(F.col("sales")), F.lit(0)).alias("amount")).where(F.col("order_month").isNotNull())
    fresh = stored_lookup(records.join(known, "record", "left_anti"))
    until = fresh.agg(F.max("first_landed_at")).first()[0]
    if until is not None:
        append_once(fresh.select("record", "first_landed_at"), f"{target}/records", _stamp(until))
        added = fresh.groupBy("landing_month", "order_month").agg(
            F.count(F.lit(1)).alias("lines_added"), F.sum("amount").alias("added"))
        in_order = Window.partitionBy("order_month").orderBy("landing_month")
        after = F.coalesce("revenue", F.lit(0)) + F.sum("added").over(in_order)
        changes = (added.join(published_monthly_revenue(spark, target), "order_month", "left")
                   .withColumn("revenue_after", after.cast("decimal(38,2)"))
                   .withColumn("revenue_before", (F.col("revenue_after") - F.col("added")).cast("decimal(38,2)")))
        append_once(changes.select("landing_month", "order_month", "lines_added", "revenue_before", "revenue_after",
                                   F.lit(until).alias("counted_until")), f"{target}/log", _stamp(until))
        _publish_logged(spark, target)
    return restatement_log(spark, target)

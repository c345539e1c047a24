"""Clean and gold tables of both feeds that grow with newly landed rows, without a rebuild.

A run takes only the rows that landed after the last one and adds what they
bring to eight tables.  Rows published earlier stay as they are, generated
keys included.  A new row can also add fact rows for earlier ones: a city
that appears under a second subregion repeats all its lines, and a subscriber
id that comes again repeats all its records.

Each run writes its rows into folders of its own and then, in one step, its
entry in the log.  Readers see only folders that the log names, so a run that
stops early counts for nothing and the next one repeats it.

Every stored row carries the landing month since which it exists; for a fact
row that is the later of its two sides.  The log is a count of those months,
and so does not depend on how many runs the rows came in.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_mart.operators import clean, model
from subscription_mart.sources.sinks import append_once, read_batches

MONTH = "landing_month"
LOG = f"{MONTH} date, table_name string, rows_added long, load string, sales_until timestamp, subscribers_until timestamp"
TABLES = ("clean_sales", "clean_subscribers", "dim_customer", "dim_product", "dim_geography", "dim_date",
          "fact_revenue", "fact_churn")
PLACE = ["country", "city", "region"]


def _log(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, f"{target}/refresh_log", LOG)


def _folders(spark: SparkSession, target: str, table: str) -> list[str]:
    """The folders of a table that the log names, one for each run that added rows."""
    return [f"{target}/{table}/load={r.load}" for r in _log(spark, target).select("load").distinct().collect()]


def refresh_log(spark: SparkSession, target: str) -> DataFrame:
    """(landing_month, table_name, rows_added) of every table that gained rows in a month."""
    return _log(spark, target).groupBy(MONTH, "table_name").agg(F.sum("rows_added").alias("rows_added"))


def read_updated_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The eight tables by name, once a run has added rows; every report accepts them."""
    return {name: spark.read.parquet(*_folders(spark, target, name)).drop(MONTH) for name in TABLES}


def _landed_since(raw: DataFrame, done: datetime | None) -> tuple[DataFrame, datetime | None]:
    """The rows that landed after ``done``, with their landing month, and the latest landing time among them."""
    kind = raw.schema["landed_at"].dataType
    rows = raw if done is None else raw.where(F.col("landed_at") > F.lit(done).cast(kind))
    until = rows.agg(F.max("landed_at")).first()[0]
    return rows.where(F.col("landed_at") <= F.lit(until).cast(kind)).withColumn(MONTH, F.trunc("landed_at", "month")), until


def update_tables(raw_sales: DataFrame, raw_subscribers: DataFrame, target: str) -> DataFrame:
    """Add the rows that landed since the last run to the eight tables under ``target``; return the whole log.

    Each feed is expected in landing order: a row that turns up with a
    landing time already passed is not seen.
    """
    spark, load = raw_sales.sparkSession, uuid.uuid4().hex
    done = _log(spark, target).agg(F.max("sales_until"), F.max("subscribers_until")).first()
    sales, sales_until = _landed_since(raw_sales, done[0])
    subscribers, subscribers_until = _landed_since(raw_subscribers, done[1])
    if sales_until is None and subscribers_until is None:
        return refresh_log(spark, target)
    added: dict[str, DataFrame] = {}

    def add(table: str, rows: DataFrame) -> DataFrame:
        path = f"{target}/{table}/load={load}"
        rows.write.parquet(path)
        added[table] = spark.read.schema(rows.schema).parquet(path)
        return added[table]

    def earlier(table: str, like: DataFrame) -> DataFrame:
        folders = _folders(spark, target, table)
        return spark.read.schema(like.schema).parquet(*folders) if folders else spark.createDataFrame([], like.schema)

    def add_unknown(table: str, rows: DataFrame, *identity: str) -> DataFrame:
        """Add the dimension rows that the table does not hold yet (NULL is a value like others)."""
        known = earlier(table, rows)
        same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(known[c]) for c in identity])
        return add(table, rows.join(known, same, "left_anti"))

    def first_seen(*columns: str) -> DataFrame:
        return lines.groupBy(*columns).agg(F.min(MONTH).alias(MONTH))

    lines = add("clean_sales", clean.clean_sales(sales, (MONTH,)))
    places = ("country", "region", "subregion", "city")
    add_unknown("dim_product", model.dim_product(first_seen("product_name", "product_tier", "product_category"), (MONTH,)),
                "product_name")
    geography = add_unknown("dim_geography", model.dim_geography(first_seen(*places), (MONTH,)), *places)
    add_unknown("dim_date", model.dim_date(first_seen("order_date"), (MONTH,)), "date_id")
    repeated = earlier("clean_sales", lines).join(geography.select(PLACE), PLACE, "left_semi")
    add("fact_revenue", model.fact_revenue(lines, earlier("dim_geography", geography).union(geography), MONTH)
        .union(model.fact_revenue(repeated, geography, MONTH)))

    records = add("clean_subscribers", clean.clean_subscribers(subscribers, (MONTH,)))
    customers = add("dim_customer", model.dim_customer(records, (MONTH,)))
    repeated = earlier("clean_subscribers", records).join(customers.select("customer_id"), "customer_id", "left_semi")
    add("fact_churn", model.fact_churn(records, earlier("dim_customer", customers).union(customers), MONTH)
        .union(model.fact_churn(repeated.select(records.columns), customers, MONTH)))

    gains = [rows.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows_added"))
             .select(MONTH, F.lit(name).alias("table_name"), "rows_added") for name, rows in added.items()]
    append_once(reduce(DataFrame.union, gains).select(
        "*", F.lit(load).alias("load"), F.lit(sales_until).cast("timestamp").alias("sales_until"),
        F.lit(subscribers_until).cast("timestamp").alias("subscribers_until")), f"{target}/refresh_log", load)
    return refresh_log(spark, target)

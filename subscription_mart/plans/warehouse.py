"""The whole warehouse in one build: ten tables that change together.

A build writes all its tables into a folder of its own.  Only when the last
one is complete does a small table, ``contents``, name that build as the
current one.  Readers find every table through it, so they see the ten tables
of one build, never a mix, and a build that stops midway changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_mart.operators.reconcile import row_counts
from subscription_mart.plans.marts import publish_churn_mart, publish_sales_mart
from subscription_mart.sources.csv_lines import parse_sales_records, parse_subscriber_records
from subscription_mart.sources.sinks import publish_table, read_published


def refresh_warehouse(landing_lines: DataFrame, target: str) -> DataFrame:
    """Build raw, clean and gold tables of both feeds from landed files; return (table_name, row_count).

    ``landing_lines`` holds landed files as (file_name, line_number, line).
    Records repeated across files are kept.
    """
    build = f"{target.rstrip('/')}/builds/{uuid.uuid4().hex}"
    sales = publish_table(parse_sales_records(landing_lines), f"{build}/raw_sales")
    subscribers = publish_table(parse_subscriber_records(landing_lines), f"{build}/raw_subscribers")
    tables = ({"raw_sales": sales, "raw_subscribers": subscribers}
              | publish_sales_mart(sales, build) | publish_churn_mart(subscribers, build))
    contents = row_counts(tables).withColumn("build", F.lit(build))
    return publish_table(contents, f"{target}/contents").drop("build")


def read_warehouse(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of the current build by name; every report accepts them."""
    contents = read_published(spark, f"{target}/contents").collect()  # ten rows
    return {r.table_name: read_published(spark, f"{r.build}/{r.table_name}") for r in contents}

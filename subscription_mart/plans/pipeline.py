"""The full refresh: landed tables to published silver and gold tables.

Steps run in dependency order: clean tables, then dimensions, then facts,
for the sales side and the subscriber side, each table published as a new
version that replaces the earlier one for readers.  The result reconciles the run: row counts of every raw
and published table, so fan-out and dropped records show at a glance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscription_mart.operators.reconcile import row_counts
from subscription_mart.plans.incremental import load_new_landed_files
from subscription_mart.plans.marts import publish_churn_mart, publish_sales_mart
from subscription_mart.sources.tables import read_order_lines, read_subscriber_snapshot


def refresh(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Publish both marts under ``target`` and return (table_name, row_count) for every table."""
    raw_sales = read_order_lines(spark, data_dir)
    raw_subscribers = read_subscriber_snapshot(spark, data_dir)
    sales = publish_sales_mart(raw_sales, f"{target.rstrip('/')}/sales")
    churn = publish_churn_mart(raw_subscribers, f"{target.rstrip('/')}/subscribers")
    return row_counts({"raw_sales": raw_sales, "raw_subscribers": raw_subscribers, **sales, **churn})


def refresh_from_landing(spark: SparkSession, landing_dir: str, bronze_root: str, checkpoint_root: str,
                         target: str) -> DataFrame:
    """Landed CSV files to gold: load new files into bronze, then publish both marts from bronze.

    The load appends only files not seen before (``plans.incremental``); the
    marts are rebuilt from the whole bronze tables.  Returns row counts of
    the bronze and published tables.
    """
    bronze = load_new_landed_files(spark, landing_dir, bronze_root, checkpoint_root)
    sales = publish_sales_mart(bronze["raw_sales"], f"{target.rstrip('/')}/sales")
    churn = publish_churn_mart(bronze["raw_subscribers"], f"{target.rstrip('/')}/subscribers")
    return row_counts({**bronze, **sales, **churn})

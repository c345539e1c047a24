"""Paths that only large or skewed data takes, forced on small data."""

from __future__ import annotations

from pyspark.sql import functions as F

from rows import subscriber_frame
from subscription_mart.plans.marts import ChurnMart
from subscription_mart.sources.tables import read_order_lines
from support import data_dir


def test_rows_of_a_hot_id_come_out_of_several_tasks(spark):
    # Made-up extracts: one id with 1,500 rows gives 2,250,000 fact rows.
    mart = ChurnMart(subscriber_frame(spark, [{"customerid": "HOT", "tenuremonths": str(i % 70)} for i in range(1500)]))
    per_task = mart.fact_churn.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 1500 ** 2 and len(per_task) > 1


def test_reader_adds_no_exchange(spark):
    plan = read_order_lines(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan

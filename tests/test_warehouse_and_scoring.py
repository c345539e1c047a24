"""The ten-table build, the saved churn model, and what reports store."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rows import subscriber_frame
from subscription_mart.operators import ml
from subscription_mart.plans import jobs, marts, warehouse
from subscription_mart.plans.marts import ChurnMart
from subscription_mart.sources.tables import read_landing_lines
from support import data_dir

# Differ between two builds of the same files.
GENERATED = ("revenue_key", "churn_key", "silver_loaded_at", "gold_loaded_at")


def contents(tables) -> dict[str, list[str]]:
    return {name: sorted(map(str, t.drop(*GENERATED).collect())) for name, t in tables.items()}


def test_a_build_that_stops_leaves_readers_on_the_earlier_tables(spark, scratch, monkeypatch):
    lines = read_landing_lines(spark, data_dir("odd"))
    counts = dict(map(tuple, warehouse.refresh_warehouse(lines, scratch).collect()))
    before = contents(warehouse.read_warehouse(spark, scratch))
    assert {name: len(rows) for name, rows in before.items()} == counts and len(counts) == 10
    assert counts["clean_sales"] == counts["raw_sales"] and counts["dim_customer"] == counts["clean_subscribers"]

    fewer = lines.where(F.col("line_number") < 20)
    publish = marts.publish_table
    for last in ("clean_sales", "fact_revenue", "fact_churn"):
        def stop(df, table, last=last):
            if table.endswith(last):
                raise KeyboardInterrupt
            return publish(df, table)

        monkeypatch.setattr(marts, "publish_table", stop)
        with pytest.raises(KeyboardInterrupt):
            warehouse.refresh_warehouse(fewer, scratch)
        assert contents(warehouse.read_warehouse(spark, scratch)) == before
    monkeypatch.undo()
    warehouse.refresh_warehouse(fewer, scratch)
    after = contents(warehouse.read_warehouse(spark, scratch))
    assert 0 < len(after["raw_sales"]) < len(before["raw_sales"])
    warehouse.refresh_warehouse(lines, scratch)
    assert contents(warehouse.read_warehouse(spark, scratch)) == before


def test_new_records_are_scored_by_the_saved_model(spark, monkeypatch):
    folder = data_dir("sf0.1")
    first = jobs.score_new_subscribers(spark, folder)
    monkeypatch.setattr(ml, "churn_model", None)  # from here on, training would fail
    again = jobs.score_new_subscribers(spark, folder)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert first.select("source_file", "source_line").distinct().count() == first.count() > 1000
    wrong = first.where(~F.col("churn_probability").between(0, 1)
                        | (F.col("predicted_churn") != (F.col("churn_probability") >= 0.5).cast("int")))
    assert wrong.count() == 0
    records = jobs.csv_lines.parse_subscriber_records(read_landing_lines(spark, folder))
    known = first.join(records.select("source_file", "source_line", F.upper(F.trim("churn")).alias("churn")),
                       ["source_file", "source_line"]).where(F.col("churn").isin("YES", "NO"))
    labelled = known.withColumn("label", (F.col("churn") == "YES").cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(labelled) >= 0.70


def test_scores_follow_from_attributes_alone(spark, scratch):
    learn = [dict(customerid=str(i), tenuremonths=str(i % 60), monthlycharges=str(20 + i % 90),
                  churn="Yes" if i % 60 < 15 else "No") for i in range(300)]
    trained = ml.publish_churn_model(ChurnMart(subscriber_frame(spark, learn)).clean_subscribers, scratch)
    odd = [dict(customerid="a", churn="Yes"), dict(customerid="b", churn=None), dict(customerid="c", contract="Weekly"),
           dict(customerid="d", contract=None, tenuremonths=None, monthlycharges="n/a", gender=None)]
    model = ml.load_churn_model(spark, scratch)
    rows = ml.score_churn(model, ChurnMart(subscriber_frame(spark, odd)).clean_subscribers).collect()
    scores = {r.customer_id: r.churn_probability for r in rows}
    assert len(scores) == 4 and scores["a"] == scores["b"]
    assert model.stages[-1].coefficients == trained.model.stages[-1].coefficients
    assert ml.load_churn_model(spark, f"{scratch}/none") is None


def test_reports_store_only_the_columns_they_read(spark):
    rows = subscriber_frame(spark, [dict(customerid="A"), dict(customerid="B")])
    mart = ChurnMart(rows, store=jobs.CHURN_MEASURES)
    files = mart.clean_subscribers.inputFiles()
    assert sorted(spark.read.parquet(*files).columns) == sorted(jobs.CHURN_MEASURES)
    assert mart.clean_subscribers.columns == ChurnMart(rows).clean_subscribers.columns

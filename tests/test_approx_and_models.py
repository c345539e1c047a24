"""Sketch reports stay within their error bounds; the models satisfy their laws."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from support import data_dir
from subscription_mart.operators import approx, ml
from subscription_mart.plans.marts import ChurnMart, SalesMart
from subscription_mart.sources.tables import read_order_lines, read_subscriber_snapshot


def exact_quantile(values: list[float], q: float) -> float:
    q = min(max(q, 0.0), 1.0)
    k = max(math.ceil(q * len(values)), 1)
    return sorted(values)[k - 1]


def test_quantiles_within_rank_error(spark):
    mart = SalesMart(read_order_lines(spark, data_dir("odd")))
    got = approx.approx_deal_size_quantiles(mart.clean_sales).collect()
    values = {}
    for r in mart.clean_sales.where(F.col("sales_amount").isNotNull()).select(
            "product_category", F.col("sales_amount").cast("double").alias("v")).collect():
        values.setdefault(r.product_category, []).append(r.v)
    assert {r.product_category for r in got} == set(values)
    for r in got:
        vals = values[r.product_category]
        assert r.n == len(vals)
        for name, q in [("p25", 0.25), ("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            assert exact_quantile(vals, q - 0.01) <= r[name] <= exact_quantile(vals, q + 0.01)
    charges = approx.approx_charge_quantiles(ChurnMart(read_subscriber_snapshot(spark, data_dir("odd"))).clean_subscribers)
    assert charges.count() >= 3


def test_churn_model_learns_from_training_split(spark, scratch):
    from pyspark.ml import PipelineModel
    clean = ChurnMart(read_subscriber_snapshot(spark, data_dir("sf0.01"))).clean_subscribers
    result = ml.churn_model(clean, model_path=f"{scratch}/model")
    assert result.holdout_auc >= 0.70
    saved = spark.read.parquet(f"{scratch}/model/metrics").first()
    assert saved.holdout_auc == result.holdout_auc and saved.training_rows > 4 * saved.holdout_rows * 0.8
    rescored = ml.score_churn(PipelineModel.load(f"{scratch}/model"), clean)
    assert sorted(map(tuple, rescored.collect())) == sorted(
        map(tuple, result.scores.select("customer_id", "churn_probability", "predicted_churn").collect()))
    scores = result.scores
    assert scores.count() == clean.count()
    bad = scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)
                       | (F.col("predicted_churn") != (F.col("churn_probability") >= 0.5).cast("int")))
    assert bad.count() == 0
    share = scores.where("in_holdout").count() / clean.where(F.col("churn_flag").isin("YES", "NO")).count()
    assert 0.15 < share < 0.25


def test_segments_reach_a_fixed_point(spark):
    clean = ChurnMart(read_subscriber_snapshot(spark, data_dir("sf0.01"))).clean_subscribers
    rows = ml.subscriber_segments(clean).collect()
    t = np.array([float(r.tenure_months) for r in rows])
    c = np.array([float(r.monthly_charges) for r in rows])
    z = np.column_stack([(t - t.mean()) / t.std(), (c - c.mean()) / c.std()])
    seg = np.array([r.segment_id for r in rows])
    centres = {r.segment_id: np.array([r.centre_tenure, r.centre_charge]) for r in rows}
    assert sorted(centres) == [0, 1, 2, 3]
    for s, centre in centres.items():
        assert np.allclose(z[seg == s].mean(axis=0), centre, atol=1e-6)
    all_centres = np.array([centres[s] for s in range(4)])
    dist = ((z[:, None, :] - all_centres[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(rows)), seg]
    assert np.all(own <= dist.min(axis=1) + 1e-9)

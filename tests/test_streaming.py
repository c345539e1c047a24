"""Streams over arriving sales lines equal their batch results, across batches and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from rows import sales_frame
from subscription_mart.sources.sinks import read_published
from subscription_mart.sources.tables import read_order_lines
from subscription_mart.streaming import high_loss_alerts, monthly_revenue
from support import assert_same_rows, data_dir


def land_waves(spark, lines, folder: str, waves: int) -> list:
    """Split lines by landing time into ``waves`` groups of Parquet files."""
    bounds = lines.select(F.percentile_approx("landed_at", [i / waves for i in range(1, waves)])).first()[0]
    edges = [None, *bounds, None]
    parts = []
    for i in range(waves):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("landed_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col("landed_at") <= F.lit(edges[i + 1]))
        parts.append(lines.where(cond))
    return parts


def run_in_waves(spark, lines, scratch, start):
    parts = land_waves(spark, lines, f"{scratch}/landing", 3)
    schema = lines.schema
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(f"{scratch}/landing")
        query = start(stream, f"{scratch}/out", f"{scratch}/checkpoint")
        query.awaitTermination()


def test_monthly_revenue_stream_equals_batch(spark, scratch):
    lines = read_order_lines(spark, data_dir("sf0.001"))
    run_in_waves(spark, lines, scratch, monthly_revenue.start_monthly_revenue)
    streamed = read_published(spark, f"{scratch}/out")
    assert_same_rows(streamed.collect(), monthly_revenue.monthly_revenue(lines).collect())


def test_alerts_once_per_row_id(spark, scratch):
    lines = read_order_lines(spark, data_dir("odd"))
    run_in_waves(spark, lines, scratch, high_loss_alerts.start_high_loss_alerts)
    alerts = high_loss_alerts.read_alerts(spark, f"{scratch}/out")
    assert alerts.count() == alerts.select("row_id").distinct().count()
    assert_same_rows(alerts.collect(), high_loss_alerts.first_alerts(lines).collect())


def test_resent_line_raises_no_second_alert(spark, scratch):
    import datetime as dt
    early = dt.datetime(2024, 1, 1)
    first = sales_frame(spark, [{"row_id": "9", "sales": "10", "profit": "-2000", "landed_at": early}])
    resend = sales_frame(spark, [{"row_id": "9", "sales": "10", "profit": "-2000",
                                  "source_file": "sales_feed_test_resend.csv"}])
    schema = first.schema
    for part in (first, resend):
        part.write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/landing")
        high_loss_alerts.start_high_loss_alerts(stream, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    rows = high_loss_alerts.read_alerts(spark, f"{scratch}/out").collect()
    assert len(rows) == 1 and rows[0].first_landed_at == early


def test_many_copies_of_one_row_id_alert_once(spark, scratch):
    import datetime as dt
    # Made-up resends: one row id landing 3,000 times, the earliest in the middle.
    rows = [{"row_id": "7", "sales": "10", "profit": "-5000", "source_file": f"sales_feed_{i % 9}.csv",
             "landed_at": dt.datetime(2024, 1, 2) + dt.timedelta(minutes=abs(1500 - i))} for i in range(3000)]
    lines = sales_frame(spark, rows)
    lines.repartition(4).write.parquet(f"{scratch}/landing")
    stream = spark.readStream.schema(lines.schema).parquet(f"{scratch}/landing")
    high_loss_alerts.start_high_loss_alerts(stream, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    alerts = high_loss_alerts.read_alerts(spark, f"{scratch}/out").collect()
    assert len(alerts) == 1
    assert alerts[0].first_landed_at == dt.datetime(2024, 1, 2)


def test_streamed_extracts_merge_like_a_batch(spark, scratch):
    from subscription_mart.operators.upsert import merge_subscribers
    from subscription_mart.sources.tables import read_subscriber_snapshot
    from subscription_mart.streaming.subscriber_merge import start_subscriber_merge
    raw = read_subscriber_snapshot(spark, data_dir("sf0.001"))
    files = [r.source_file for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    for name in files:
        raw.where(F.col("source_file") == name).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(raw.schema).parquet(f"{scratch}/landing")
        start_subscriber_merge(stream, f"{scratch}/state", f"{scratch}/ckpt").awaitTermination()
    streamed = read_published(spark, f"{scratch}/state")
    batch = merge_subscribers(raw, f"{scratch}/batch_state")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))

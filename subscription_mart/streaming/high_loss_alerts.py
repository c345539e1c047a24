"""One alert per sales line flagged HIGH_LOSS, never twice for the same line.

Lines are classified by the clean-sales rules as they stream in.  Each
micro-batch is reduced to the earliest row of each row id, which partial
aggregation does map-side, so a row id that fills much of a batch is no
burden.  Row ids that already have an alert are left out, and the rest are
appended to the alert table under the number of the micro-batch.  The alert
table itself is therefore the memory of alerted ids: a copy or resend in a
later batch, or a batch repeated after a restart, raises nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subscription_mart.operators.clean import profit_amount, record_flag, sales_amount
from subscription_mart.sources.sinks import append_once, read_batches

ALERT_SCHEMA = ("row_id string, order_id string, customer_id string, sales_amount decimal(10,2), "
                "profit_amount decimal(10,2), first_landed_at timestamp")


def high_loss_lines(lines: DataFrame) -> DataFrame:
    """Raw lines whose record flag is HIGH_LOSS, with parsed money."""
    sales = sales_amount(F.col("sales"))
    profit = profit_amount(F.col("profit"))
    return lines.where(record_flag(sales, profit) == "HIGH_LOSS").select(
        "row_id", "order_id", F.trim("customer_id").alias("customer_id"),
        sales.alias("sales_amount"), profit.alias("profit_amount"),
        "landed_at", "source_file")


def first_alerts(lines: DataFrame) -> DataFrame:
    """The earliest high-loss row of each row id."""
    first = F.min(F.struct("landed_at", "source_file", "order_id", "customer_id",
                           "sales_amount", "profit_amount"))
    return high_loss_lines(lines).groupBy("row_id").agg(first.alias("f")).select(
        "row_id", "f.order_id", "f.customer_id", "f.sales_amount", "f.profit_amount",
        F.col("f.landed_at").alias("first_landed_at"))


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, ALERT_SCHEMA)


def start_high_loss_alerts(lines_stream: DataFrame, target: str, checkpoint: str,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream, appending alerts to the table at ``target`` (read it with ``read_alerts``)."""

    def alert(batch: DataFrame, batch_id: int) -> None:
        known = read_alerts(batch.sparkSession, target).select("row_id")
        fresh = first_alerts(batch).join(known, "row_id", "left_anti")
        append_once(fresh, target, f"{batch_id:012d}")

    writer = lines_stream.writeStream.foreachBatch(alert).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

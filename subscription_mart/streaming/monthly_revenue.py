"""Monthly revenue kept current while sales lines stream in.

Lines are parsed by the clean-sales rules and added to a running
aggregate per order month.  There is no watermark: a line that lands
months late still updates its order month, and the state holds one row per
month, so it stays small however long the stream runs.  After every
micro-batch the complete monthly table is published as a new version of
the table at the target (read it with ``sinks.read_published``); the
checkpoint holds the state and the source offsets, so a restart
neither loses nor double-counts a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subscription_mart.functions.measures import exact_sum
from subscription_mart.operators.clean import clean_sales
from subscription_mart.sources.sinks import publish_table


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Line count, revenue and profit per order month of lines with a valid date.

    Works on a streaming or a static DataFrame of raw sales lines.
    """
    return (clean_sales(lines).where(F.col("order_date").isNotNull())
            .groupBy("order_year", "order_month").agg(
                F.count(F.lit(1)).alias("line_count"),
                exact_sum("sales_amount").alias("revenue"),
                exact_sum("profit_amount").alias("profit")))


def start_monthly_revenue(lines_stream: DataFrame, target: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; each batch publishes the current months as a new version of ``target``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, target)

    writer = (monthly_revenue(lines_stream).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

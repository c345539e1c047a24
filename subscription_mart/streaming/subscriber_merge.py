"""Subscriber current state kept up to date while extracts stream in.

Each micro-batch of arriving extract rows is merged into the current-state
table (``operators.upsert.merge_subscribers``): matched ids are updated
when the new row landed later, new ids are inserted, and each merge
publishes a new version of the table.  A batch replayed after a restart
merges the same rows again, which changes nothing, because the latest
row per id wins; so a stop at any point neither loses nor repeats work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from subscription_mart.operators.upsert import merge_subscribers


def start_subscriber_merge(extracts_stream: DataFrame, state_path: str, checkpoint: str,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start merging streamed extract rows into the state table at ``state_path``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_subscribers(batch, state_path)

    writer = extracts_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

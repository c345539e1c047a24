"""Current-state subscriber table merged from arriving extracts.

Each run merges new extract rows into the stored current state: a matched
id is updated when the new row landed later, a new id is inserted, and an
older or repeated extract changes nothing.  The merge is one grouped
aggregation over state plus new rows (latest row per id, map-side
partial), published as a new version of the state table; the previous
version stays current until the new one is complete, so a stopped run
loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_mart.functions.parse import blank_to_null
from subscription_mart.schemas import SUBSCRIBER_FEED_COLUMNS
from subscription_mart.sources.sinks import current_version, publish_table

STATE_COLUMNS = ["customer_id", *SUBSCRIBER_FEED_COLUMNS[1:], "source_file", "landed_at"]


def subscriber_updates(raw_subscribers: DataFrame) -> DataFrame:
    """Extract rows in state layout: trimmed id; rows without an id are skipped."""
    return raw_subscribers.select(
        blank_to_null(F.trim("customerid")).alias("customer_id"),
        *SUBSCRIBER_FEED_COLUMNS[1:], "source_file", F.col("landed_at").cast("timestamp").alias("landed_at"),
    ).where(F.col("customer_id").isNotNull())


def latest_per_subscriber(rows: DataFrame) -> DataFrame:
    """One row per id: the row with the latest ``landed_at``.

    Ties on the landing time are broken by comparing the whole row, so
    the same input always yields the same winner.
    """
    order = F.struct("landed_at", "source_file", *SUBSCRIBER_FEED_COLUMNS[1:])
    latest = rows.groupBy("customer_id").agg(F.max(F.struct(order.alias("k"), F.struct(*STATE_COLUMNS).alias("row"))).alias("m"))
    return latest.select("m.row.*")


def read_state(spark: SparkSession, state_path: str) -> DataFrame | None:
    version = current_version(spark, state_path)
    return spark.read.parquet(version) if version else None


def merge_subscribers(raw_subscribers: DataFrame, state_path: str) -> DataFrame:
    """Merge extract rows into the state table at ``state_path`` and return the new state."""
    spark = raw_subscribers.sparkSession
    updates = subscriber_updates(raw_subscribers)
    state = read_state(spark, state_path)
    candidates = updates if state is None else state.select(*STATE_COLUMNS).unionByName(updates)
    return publish_table(latest_per_subscriber(candidates), state_path)

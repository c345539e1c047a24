"""Versioned subscriber history.

Each extract shows the state of its subscribers when it landed.  Successive
equal states form one version, valid until the next one begins; the last
version of a subscriber is the current one.

The stored table also keeps, for each version, the landing times that
showed it.  Versions can therefore be taken apart into states again, so
extracts may be merged in any order and any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_mart.functions.keys import customer_key
from subscription_mart.operators.clean import clean_subscribers
from subscription_mart.sources.sinks import current_version, publish_table

# What makes up the state of a subscriber, in the order in which competing states are compared.
STATE = [
    "gender", "is_senior_citizen", "has_partner", "has_dependents", "contract_type", "payment_method",
    "paperless_billing", "internet_service", "has_phone_service", "multiple_lines", "online_security",
    "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies", "tenure_segment",
    "customer_value_segment", "monthly_charges", "churn_flag",
]
HISTORY_COLUMNS = ["customer_key", "customer_id", *STATE, "version", "valid_from", "valid_to", "is_current"]


def subscriber_states(raw_subscribers: DataFrame) -> DataFrame:
    """(customer_id, seen_at, state) of every clean extract row."""
    rows = clean_subscribers(raw_subscribers, carry=("landed_at",))
    return rows.select("customer_id", F.col("landed_at").cast("timestamp").alias("seen_at"), F.struct(*STATE).alias("state"))


def versions(states: DataFrame) -> DataFrame:
    """The history that follows from ``states``: one row per subscriber and version, with its ``seen_at`` times.

    Of several states of a subscriber at one landing time the greatest
    counts (NULL is lowest).  Copies collapse before the shuffle, so even a
    heavily repeated subscriber has only one row per landing time.
    """
    per_extract = states.groupBy("customer_id", "seen_at").agg(F.max("state").alias("state"))
    in_time = Window.partitionBy("customer_id").orderBy("seen_at")
    changed = F.lag("seen_at").over(in_time).isNull() | ~F.col("state").eqNullSafe(F.lag("state").over(in_time))
    numbered = (per_extract.withColumn("changed", changed.cast("int"))
                .withColumn("version", F.sum("changed").over(in_time).cast("int")))
    grouped = numbered.groupBy("customer_id", "version").agg(
        F.first("state").alias("state"), F.min("seen_at").alias("valid_from"),
        F.array_sort(F.collect_list("seen_at")).alias("seen_at"))
    by_version = Window.partitionBy("customer_id").orderBy("version")
    return (grouped.withColumn("valid_to", F.lead("valid_from").over(by_version))
            .select(customer_key(F.col("customer_id")).alias("customer_key"), "customer_id", "state.*", "version",
                    "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "seen_at"))


def merge_history(raw_subscribers: DataFrame, history_path: str) -> DataFrame:
    """Merge extract rows into the history table at ``history_path`` and return the new history.

    A later extract that changes a subscriber closes the current version and
    opens the next; an extract merged before changes nothing.  The earlier
    table stays current until the new one is complete.
    """
    states = subscriber_states(raw_subscribers)
    known = current_version(raw_subscribers.sparkSession, history_path)
    if known:
        earlier = raw_subscribers.sparkSession.read.parquet(known)
        states = earlier.select("customer_id", F.explode("seen_at").alias("seen_at"),
                                F.struct(*STATE).alias("state")).unionByName(states)
    return publish_table(versions(states), history_path).select(*HISTORY_COLUMNS)


def history_at(history: DataFrame, moment: str) -> DataFrame:
    """The version of each subscriber that was valid at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))

"""Contiguous shards of nearly equal size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscription_mart.llm.text import stored


def assign_shards(rows: DataFrame, size: Column, shards: int) -> DataFrame:
    """Number the rows in storage order and cut them into ``shards`` runs of nearly equal total size.

    Returns the columns of ``rows`` plus ``size``, ``shard`` (0 to
    ``shards - 1``) and ``slot`` (the row's place in its shard, gapless
    from 0).  A size column of ``rows`` is replaced.

    Each input partition is summed on its own.  The running total of those
    sums, one row per partition, gives every partition its global byte
    offset, and a running sum inside the partition gives the offset of each
    row.  A row belongs to the shard in which its middle byte falls, so a
    shard misses its target by less than one row.  No key decides where a
    row goes, so repeated ids, repeated rows and nulls need no special care;
    a null size counts as 0.  An empty table gives an empty result.  If all
    sizes are 0, all rows go to shard 0.

    ``rows`` should hold only the columns to keep beside the shard: they
    are written once to the shared folder, so that the row numbers cannot
    change when a lost task is repeated.
    """
    placed = stored(rows.select(*[c for c in rows.columns if c not in ("size", "shard", "slot", "_part", "_row")],
                                F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                                F.spark_partition_id().alias("_part"),
                                F.monotonically_increasing_id().alias("_row")), "shard-sizes")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
               .select("_part",
                       F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
                       F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
                       F.sum("_bytes").over(Window.partitionBy()).alias("_total")))
    inside = Window.partitionBy("_part").orderBy("_row")
    middle = (F.col("_bytes_before") + F.sum("size").over(inside) - F.col("size") / 2) / F.col("_total")
    cut = (placed.join(offsets, "_part")
           .withColumn("shard", F.when(F.col("_total") > 0, F.least(F.floor(middle * shards), F.lit(shards - 1)))
                       .otherwise(0).cast("int"))
           .withColumn("_place", F.col("_rows_before") + F.row_number().over(inside) - 1))
    rows_before_shard = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = cut.groupBy("shard").agg(F.count("*").alias("_n")).select(
        "shard", F.coalesce(F.sum("_n").over(rows_before_shard), F.lit(0)).alias("_first"))
    return (cut.join(F.broadcast(firsts), "shard")  # one row per shard
            .withColumn("slot", F.col("_place") - F.col("_first"))
            .select(*[c for c in placed.columns if not c.startswith("_")], "shard", "slot"))

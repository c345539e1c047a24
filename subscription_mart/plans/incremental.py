"""Incremental load of landed CSV files into the bronze tables.

Each run picks up only files not loaded by an earlier run, parses them by
the CSV rules of the bulk load and appends their records.  This is a
Structured Streaming file source with an ``availableNow`` trigger: the
checkpoint records every file already read, so a known name is never read
again (a copy under a new name is), and a run with no new file adds
nothing.

Every micro-batch appends its records under its own number.  A run stopped
before committing a batch replays it under the same number with the same
files: a batch already complete is kept, and a partly written one is ignored
and written again, so no record is lost or repeated.

``load_new_lines`` does the same for files that have landed as a table of
text lines.

Files are read split-parallel and their lines numbered without reading
any file whole (``sources.csv_lines.number_lines``).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscription_mart.schemas import (
    SALES_FEED_COLUMNS,
    SALES_FILE_PREFIX,
    SUBSCRIBER_FEED_COLUMNS,
    SUBSCRIBER_FILE_PREFIX,
    text_schema,
)
from subscription_mart.sources.csv_lines import feed_files, file_lines, number_lines, parse_records
from subscription_mart.sources.sinks import append_once, read_batches


@dataclass(frozen=True)
class Feed:
    name: str
    file_prefix: str
    columns: list[str]


# How long the stream remembers a file: long enough that no landed file is forgotten.
FILE_MEMORY = "36500d"

SALES_FEED = Feed("sales", SALES_FILE_PREFIX, SALES_FEED_COLUMNS)
SUBSCRIBER_FEED = Feed("subscribers", SUBSCRIBER_FILE_PREFIX, SUBSCRIBER_FEED_COLUMNS)


def landed_lines_stream(spark: SparkSession, landing_dir: str, feed: Feed,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the feed's CSV files in ``landing_dir`` as a stream.

    Every file name ever seen is remembered (one entry per file), so a file
    that lands with an old modification time is still loaded, once.
    """
    reader = spark.readStream.format("text").option("maxFileAge", FILE_MEMORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return file_lines(reader.load(f"{landing_dir.rstrip('/')}/{feed.file_prefix}*.csv"))


def _bronze_schema(feed: Feed) -> T.StructType:
    return text_schema(feed.columns).add("source_file", T.StringType()).add("source_line", T.LongType())


def read_bronze(spark: SparkSession, target: str, feed: Feed) -> DataFrame:
    """The bronze table written by ``load_new_files`` (empty if nothing was loaded yet)."""
    return read_batches(spark, target, _bronze_schema(feed))


def load_new_files(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                   feed: Feed = SALES_FEED, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the feed's files not yet loaded to the bronze table at ``target``; return the table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_once(parse_records(number_lines(batch), feed.columns), target, f"{batch_id:012d}")

    query = (landed_lines_stream(spark, landing_dir, feed, max_files_per_trigger).writeStream
             .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_bronze(spark, target, feed)


LOADED_FILES = "file_name string, load string"


def load_new_lines(lines: DataFrame, target: str, feed: Feed = SALES_FEED) -> DataFrame:
    """Append the records of the feed's files not yet loaded; return the bronze table.

    ``lines`` holds landed files as (file_name, line_number, line).  Each
    load writes its records first and then the names of its files, header-only
    ones included.  Only records of loads whose names were written belong to
    the table, so a load that stops in between counts for nothing, and the
    next run repeats it.
    """
    spark, load = lines.sparkSession, uuid.uuid4().hex
    names, records = f"{target.rstrip('/')}/loaded_files", f"{target.rstrip('/')}/records"
    loaded = read_batches(spark, names, LOADED_FILES)
    fresh = feed_files(lines, feed.file_prefix).join(loaded, "file_name", "left_anti")
    files = fresh.select("file_name", F.lit(load).alias("load")).distinct()
    if not files.isEmpty():
        append_once(parse_records(fresh, feed.columns).withColumn("load", F.lit(load)), records, load)
        append_once(files, names, load)
    done = read_batches(spark, names, LOADED_FILES).select("load").distinct()
    table = read_batches(spark, records, _bronze_schema(feed).add("load", T.StringType()))
    return table.join(done, "load", "left_semi").drop("load")


def load_new_landed_files(spark: SparkSession, landing_dir: str, bronze_root: str,
                          checkpoint_root: str) -> dict[str, DataFrame]:
    """One incremental run for both feeds: ``bronze_root/raw_sales`` and ``bronze_root/raw_subscribers``."""
    return {
        "raw_sales": load_new_files(spark, landing_dir, f"{bronze_root}/raw_sales",
                                    f"{checkpoint_root}/raw_sales", SALES_FEED),
        "raw_subscribers": load_new_files(spark, landing_dir, f"{bronze_root}/raw_subscribers",
                                          f"{checkpoint_root}/raw_subscribers", SUBSCRIBER_FEED),
    }

"""Readers of the landed tables in a data folder.

``order_lines`` and ``subscriber_snapshot`` hold the sales and subscriber
feeds already landed (one row per CSV record, text as it arrived plus the
file and landing time).  ``landing_lines`` holds newly landed CSV files as
one row per text line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
SUBSCRIBER_SNAPSHOT = "subscriber_snapshot"
LANDING_LINES = "landing_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table, split as the file source splits it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales table (19 feed columns, source_file, landed_at)."""
    return read_table(spark, data_dir, ORDER_LINES)


def read_subscriber_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw subscriber table (21 feed columns, source_file, landed_at)."""
    return read_table(spark, data_dir, SUBSCRIBER_SNAPSHOT)


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV files as (file_name, line_number, line)."""
    return read_table(spark, data_dir, LANDING_LINES)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of its Parquet files.

    The path is given as a pattern so that a table stored as a single file
    streams as well as a folder of files.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")

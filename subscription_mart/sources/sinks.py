"""Publishing tables as versions, and appending to tables in batches.

A published table is a folder of versions, ``<table>/version=<stamp>``.
Publishing writes a new version next to the earlier ones, and readers take
the newest complete version (one whose write committed its ``_SUCCESS``
marker).  A table is therefore replaced in one step: readers see the old
version or the new one, never a half-written mix, and a publish that stops
midway leaves the previous version current.  Nothing is deleted; keeping
or removing old versions is a retention choice outside the jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX, BATCH_PREFIX = "version=", "batch="
OPEN_FILES_SETTING, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 4


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()


def _folders(spark: SparkSession, table: str, prefix: str, complete: bool = False) -> list[str]:
    """Names of the table's folders with this prefix; only those whose write has ended, if ``complete``."""
    path_class, conf = _hadoop(spark)
    root = path_class(table)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    return [status.getPath().getName() for status in fs.listStatus(root)
            if status.isDirectory() and status.getPath().getName().startswith(prefix)
            and (not complete or fs.exists(path_class(status.getPath(), "_SUCCESS")))]


def list_files(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """Name and size of each file that matches a path pattern, empty files included (Spark's readers skip those)."""
    path_class, conf = _hadoop(spark)
    path = path_class(pattern)
    return [(status.getPath().getName(), status.getLen()) for status in path.getFileSystem(conf).globStatus(path) or []
            if status.isFile()]


def current_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest complete version of the table at ``table``, if any."""
    complete = _folders(spark, table, VERSION_PREFIX, complete=True)
    return f"{table.rstrip('/')}/{max(complete)}" if complete else None


def append_once(df: DataFrame, table: str, batch: str) -> None:
    """Add ``df`` to the table under the name ``batch``, unless a batch of that name is already complete.

    An attempt that stops midway leaves a folder that readers ignore.
    """
    spark = df.sparkSession
    if not _folders(spark, table, f"{BATCH_PREFIX}{batch}-", complete=True):
        df.write.parquet(f"{table.rstrip('/')}/{BATCH_PREFIX}{batch}-{uuid.uuid4().hex[:8]}")


def read_batches(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """All complete batches of a table written by ``append_once``; no rows if there are none."""
    folders = [f"{table.rstrip('/')}/{name}" for name in _folders(spark, table, BATCH_PREFIX, complete=True)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of a published table."""
    version = current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no published version under {table}")
    return spark.read.parquet(version)


def new_version_path(spark: SparkSession, table: str) -> str:
    """A fresh version folder for the table, numbered after the newest existing one."""
    newest = max((int(name[len(VERSION_PREFIX):].partition("-")[0]) for name in _folders(spark, table, VERSION_PREFIX)), default=0)
    return f"{table.rstrip('/')}/{VERSION_PREFIX}{newest + 1:013d}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as the new version of ``table`` and return it, read back from storage."""
    target = new_version_path(df.sparkSession, table)
    writer = df.write.mode("errorifexists")
    if partition_by:
        with _open_partitions(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(target)
    else:
        writer.parquet(target)
    return df.sparkSession.read.parquet(target)


@contextmanager
def _open_partitions(spark: SparkSession) -> Iterator[None]:
    """Let a task keep the files of several partitions open, so that it need not sort (and spill) its rows before writing.

    Rows of further partitions are still sorted.
    """
    earlier = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, str(max(int(earlier), OPEN_FILES)))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, earlier)

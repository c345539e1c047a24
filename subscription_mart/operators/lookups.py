"""Lookup tables stored once, so that Spark knows their size.

A dimension built with ``distinct`` over a large table looks as large as
that table to the planner, so Spark would shuffle the fact to join it.  A
lookup is therefore written once as a table in the shared checkpoint folder.
That also cuts its lineage and survives the loss of an executor.  Spark then
chooses the join from the bytes of the stored files: a small lookup is
broadcast, a large one is joined by a shuffle whose skewed keys adaptive
execution splits.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame

from subscription_mart.session import work_path

_stored: weakref.WeakSet = weakref.WeakSet()


def stored_lookup(df: DataFrame) -> DataFrame:
    """``df`` written once and read back; a lookup stored before is returned as it is."""
    if df in _stored:
        return df
    path = work_path(df.sparkSession, "lookups/table")
    df.write.parquet(path)
    result = df.sparkSession.read.parquet(path)
    _stored.add(result)
    return result

"""Audits of landed CSV files before they are loaded.

Both reports work on landed files as numbered lines (``file_name``,
``line_number``, ``line``) and need one grouped pass over the lines: each
file is summarised by partial aggregation, so a large file never has to
fit in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_mart.schemas import (
    SALES_FEED_COLUMNS,
    SALES_FILE_PREFIX,
    SUBSCRIBER_FEED_COLUMNS,
    SUBSCRIBER_FILE_PREFIX,
)
from subscription_mart.sources.csv_lines import field_count, parse_fields


def feed_of(file_name: Column) -> Column:
    """'sales' or 'subscribers' from the landed file name; NULL otherwise."""
    return (F.when(file_name.startswith(SALES_FILE_PREFIX), F.lit("sales"))
            .when(file_name.startswith(SUBSCRIBER_FILE_PREFIX), F.lit("subscribers")))


def landing_manifest(lines: DataFrame) -> DataFrame:
    """One row per landed file: feed, size in bytes, lines and records.

    A file's text is its lines in order, each ended by one newline, so its
    UTF-8 size is the sum of the lines' byte lengths plus one per line.
    Header-only files are listed with ``row_count`` 0.
    """
    per_file = lines.groupBy("file_name").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("file_bytes"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return per_file.select(
        "file_name",
        feed_of(F.col("file_name")).alias("feed"),
        "file_bytes",
        "line_count",
        F.greatest(F.col("line_count") - 1, F.lit(0)).cast("bigint").alias("row_count"),
    )


def _header_matches(fields: Column, count: Column, expected: list[str]) -> Column:
    """The header has exactly the expected names, in order, spaces trimmed and case ignored."""
    same_names = reduce(lambda a, b: a & b, [
        F.coalesce(F.lower(F.trim(fields[f"c{i}"])) == name, F.lit(False)) for i, name in enumerate(expected)])
    return (count == len(expected)) & same_names


def landing_file_checks(lines: DataFrame) -> DataFrame:
    """One validation row per landed file.

    ``header_ok``: line 1 holds exactly the feed's column names in order
    (spaces trimmed, case ignored).  ``row_count``: records after line 1.
    ``short_rows`` / ``long_rows``: records with fewer / more fields than
    the feed has.  ``blank_key_rows``: records whose first field is NULL,
    empty or only spaces.  Quoted commas do not split fields.
    """
    widest = max(len(SALES_FEED_COLUMNS), len(SUBSCRIBER_FEED_COLUMNS))
    slots = [f"c{j}" for j in range(widest)]
    feed = feed_of(F.col("file_name"))
    expected = F.when(feed == "sales", F.lit(len(SALES_FEED_COLUMNS))).when(
        feed == "subscribers", F.lit(len(SUBSCRIBER_FEED_COLUMNS)))
    n_fields = field_count(F.col("line"))
    fields = parse_fields(F.col("line"), slots)
    header_ok = (F.when(feed == "sales", _header_matches(fields, n_fields, SALES_FEED_COLUMNS))
                 .when(feed == "subscribers", _header_matches(fields, n_fields, SUBSCRIBER_FEED_COLUMNS))
                 .otherwise(F.lit(False)))
    is_header = F.col("line_number") == 1
    is_record = F.col("line_number") > 1
    blank_key = F.coalesce(F.trim(fields["c0"]), F.lit("")) == ""
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(is_header, header_ok)).alias("header_ok"),
        F.count_if(is_record).alias("row_count"),
        F.count_if(is_record & (n_fields < expected)).alias("short_rows"),
        F.count_if(is_record & (n_fields > expected)).alias("long_rows"),
        F.count_if(is_record & blank_key).alias("blank_key_rows"),
    )
    return per_file.select(
        "file_name",
        feed_of(F.col("file_name")).alias("feed"),
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
        "row_count", "short_rows", "long_rows", "blank_key_rows",
    )

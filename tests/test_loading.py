"""CSV records from landed lines, the landing audits and the incremental load."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from subscription_mart.plans.incremental import SALES_FEED, SUBSCRIBER_FEED, load_new_files, load_new_lines
from subscription_mart.schemas import SALES_FEED_COLUMNS, SUBSCRIBER_FEED_COLUMNS
from subscription_mart.sources import  landing, sinks
from subscription_mart.sources.tables import read_landing_lines
from support import data_dir


def python_records(lines: list[tuple], columns: list[str]) -> list[tuple]:
    """Brute-force parse with the standard csv module: pad, cut, empty is NULL."""
    out = []
    for file_name, number, line in lines:
        if number == 1:
            continue
        fields = next(csv.reader(io.StringIO(line))) if line else []
        fields = (fields + [None] * len(columns))[:len(columns)]
        out.append(tuple(None if f in ("", None) else f for f in fields) + (file_name, number))
    return out


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")


def test_manifest_and_checks(spark):
    rows = [
        ("sales_feed_x.csv", 1, " Row_ID ," + ",".join(SALES_FEED_COLUMNS[1:])),
        ("sales_feed_x.csv", 2, '1,"a,b",' + ",".join(["v"] * 17)),
        ("sales_feed_x.csv", 3, "   ,2"),
        ("sales_feed_x.csv", 4, ",".join(["w"] * 20)),
        ("sales_feed_h.csv", 1, "row_id,order_id"),
        ("subscriber_extract_é.csv", 1, ",".join(c.upper() for c in SUBSCRIBER_FEED_COLUMNS)),
        ("subscriber_extract_é.csv", 2, '"",' + ",".join(["é"] * 20)),
    ]
    frame = lines_frame(spark, rows)
    manifest = {r.file_name: r for r in landing.landing_manifest(frame).collect()}
    assert manifest["sales_feed_h.csv"].row_count == 0
    text = "\n".join(r[2] for r in rows if r[0] == "subscriber_extract_é.csv") + "\n"
    assert manifest["subscriber_extract_é.csv"].file_bytes == len(text.encode("utf-8"))
    assert manifest["subscriber_extract_é.csv"].feed == "subscribers"
    checks = {r.file_name: tuple(r)[2:] for r in landing.landing_file_checks(frame).collect()}
    assert checks["sales_feed_x.csv"] == (True, 3, 1, 1, 1)
    assert checks["sales_feed_h.csv"] == (False, 0, 0, 0, 0)
    assert checks["subscriber_extract_é.csv"] == (True, 1, 0, 0, 1)


def write_files(folder: str, files: dict[str, list[str]]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
            handle.write("".join(line + "\n" for line in lines))


def test_incremental_load_reads_each_file_once(spark, scratch):
    header = ",".join(SALES_FEED_COLUMNS)
    landing_dir, target, checkpoint = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    write_files(landing_dir, {"sales_feed_1.csv": [header, "1,a", "2,b"],
                              "subscriber_extract_1.csv": ["CUSTOMERID", "s1"]})
    first = load_new_files(spark, landing_dir, target, checkpoint, SALES_FEED)
    assert sorted((r.row_id, r.source_line) for r in first.collect()) == [("1", 2), ("2", 3)]
    # A rerun with nothing new adds nothing.
    assert load_new_files(spark, landing_dir, target, checkpoint, SALES_FEED).count() == 2
    # New files are appended once; a known name rewritten is not read again; a copy is.
    write_files(landing_dir, {"sales_feed_2.csv": [header, "3,c"], "sales_feed_2_copy.csv": [header, "3,c"],
                              "sales_feed_1.csv": [header, "9,z"]})
    final = load_new_files(spark, landing_dir, target, checkpoint, SALES_FEED)
    assert sorted((r.source_file, r.row_id) for r in final.collect()) == [
        ("sales_feed_1.csv", "1"), ("sales_feed_1.csv", "2"), ("sales_feed_2.csv", "3"),
        ("sales_feed_2_copy.csv", "3")]
    subs = load_new_files(spark, landing_dir, f"{scratch}/subs", f"{scratch}/ckpt_subs", SUBSCRIBER_FEED)
    assert [r.customerid for r in subs.collect()] == ["s1"]


def test_landed_files_to_gold(spark, scratch):
    from subscription_mart.plans.pipeline import refresh_from_landing
    rows = [tuple(r) for r in read_landing_lines(spark, data_dir("sf0.01")).select(
        "file_name", "line_number", "line").collect()]
    files = {}
    for name, number, line in sorted(rows):
        files.setdefault(name, []).append(line)
    write_files(f"{scratch}/landing", files)
    counts = dict(map(tuple, refresh_from_landing(spark, f"{scratch}/landing", f"{scratch}/bronze",
                                                  f"{scratch}/ckpt", f"{scratch}/gold").collect()))
    expected_sales = len(python_records([r for r in rows if r[0].startswith("sales_feed_")], SALES_FEED_COLUMNS))
    assert counts["raw_sales"] == counts["clean_sales"] == expected_sales
    assert counts["fact_revenue"] >= counts["clean_sales"] and counts["dim_date"] > 0
    assert 0 < counts["clean_subscribers"] <= counts["raw_subscribers"]


def test_file_with_an_old_timestamp_is_still_loaded_once(spark, scratch):
    header = ",".join(SALES_FEED_COLUMNS)
    landing_dir, target, checkpoint = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    write_files(landing_dir, {"sales_feed_new.csv": [header, "1,a"]})
    load_new_files(spark, landing_dir, target, checkpoint, SALES_FEED)
    write_files(landing_dir, {"sales_feed_old.csv": [header, "2,b"]})
    old = os.path.join(landing_dir, "sales_feed_old.csv")
    os.utime(old, (1_000_000_000, 1_000_000_000))
    loaded = load_new_files(spark, landing_dir, target, checkpoint, SALES_FEED)
    assert sorted(r.row_id for r in loaded.collect()) == ["1", "2"]
    assert load_new_files(spark, landing_dir, target, checkpoint, SALES_FEED).count() == 2


def test_landed_lines_load_once(spark, scratch, monkeypatch):
    header = ",".join(SALES_FEED_COLUMNS)
    first = [("sales_feed_1.csv", 1, header), ("sales_feed_1.csv", 2, "1,a"), ("sales_feed_0.csv", 1, header)]
    more = [*first, ("sales_feed_1_copy.csv", 1, header), ("sales_feed_1_copy.csv", 2, "1,a"), ("subscriber_extract_1.csv", 2, "s1")]

    def loaded(rows):
        return sorted((r.source_file, r.row_id) for r in load_new_lines(lines_frame(spark, rows), scratch).collect())

    once = [("sales_feed_1.csv", "1")]
    assert loaded(first) == once and loaded(first) == once
    append, steps = sinks.append_once, []

    def stops_before_the_names(df, table, batch):
        if table.endswith("loaded_files"):
            raise InterruptedError
        steps.append(table)
        append(df, table, batch)

    monkeypatch.setattr("subscription_mart.plans.incremental.append_once", stops_before_the_names)
    with pytest.raises(InterruptedError):
        loaded(more)
    monkeypatch.undo()
    assert steps and loaded(first) == once  # the stopped load counts for nothing
    assert loaded(more) == [*once, ("sales_feed_1_copy.csv", "1")] == loaded(more)


def records_after_header(text: str) -> int:
    """Records of a CSV text, read character by character."""
    records, quoted, record = 0, False, ""
    for c in text:
        quoted ^= c == '"'
        if c == "\n" and not quoted:
            records += record not in ("", "\r")
            record = ""
        else:
            record += c
    return max(records + (record not in ("", "\r")) - 1, 0)

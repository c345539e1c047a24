"""Removal of long repeated passages, found with suffix arrays.

A passage is repeated if one of its strings of ``length`` bytes starts at
least twice anywhere in the corpus.  No task can hold a suffix array of the
corpus, so the text is first cut into stretches that can only match each
other: every string of ``length`` bytes is filed under the smallest hash of
the short byte runs inside it, and neighbours with the same smallest hash
form one stretch.  Equal strings always meet under the same hash.  Hashes
that occur once in the corpus cannot repeat and are dropped.  The stretches
of each remaining hash are gathered, and their suffix array brings equal
strings next to each other.

Under the hash of a common phrase many different stretches meet.  Such
stretches are searched in the same way again, filed under longer runs.  The
longest runs lack one byte of a whole string, so the stretches that share
one differ in two bytes at most and stay few in a corpus of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscription_mart.llm.shingles import distinct, mixed
from subscription_mart.llm.suffixes import suffix_arrays
from subscription_mart.llm.text import stored

LENGTH = 200  # a multiple of 8
# Neighbouring runs that compete for the smallest hash, a power of two; also the most strings in a stretch.  Fewer mean
# longer runs.  Each search takes the next number.
COMPETING = (128, 16, 2)
# Text handled at once, and how many different stretches of a hash are gathered before they are filed under longer runs.
SLICE, GATHERED = 1 << 18, 32

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    powers = np.full(4 * SLICE, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_POWERS, _INVERSE_POWERS = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any run of bytes follows in one step."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    terms = _VALUES.take(data)
    terms *= _POWERS[:len(data)]
    np.cumsum(terms, out=sums[1:])
    return sums


def _stretches(data: np.ndarray, competing: int) -> tuple[np.ndarray, ...]:
    """Of the stretches of a text: filing hash, identity, first string, number of strings, and 1 if it may repeat itself."""
    found = []
    for at in range(0, max(len(data) - LENGTH + 1, 0), SLICE):
        part = data[at:at + SLICE + LENGTH - 1]
        sums, run = _prefix_sums(part), LENGTH - competing + 1
        hashes = smallest = mixed((sums[run:] - sums[:-run]) * _INVERSE_POWERS[:len(part) - run + 1])
        width = 1
        while width < competing:
            smallest = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        starts = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
        counts = np.diff(np.append(starts, len(smallest)))
        if counts.max() > competing:  # periodic text
            pieces = -(-counts // competing)
            number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stops = np.repeat(starts + counts, pieces)
            starts = np.repeat(starts, pieces) + number * competing
            counts = np.minimum(stops - starts, competing)
        identity = mixed((sums[starts + counts + LENGTH - 1] - sums[starts]) * _INVERSE_POWERS[starts]
                         + counts.astype(np.uint64))
        again = np.zeros(len(starts), dtype=np.int64)
        if len(distinct(hashes)) < len(hashes):  # some run of bytes occurs twice, perhaps within one stretch
            again[:] = [np.count_nonzero(hashes[s:s + n + competing - 1] == smallest[s]) > 1 for s, n in zip(starts, counts)]
        found.append((smallest[starts].astype(np.int64), identity.astype(np.int64), starts + at, counts, again))
    if not found:
        return (np.empty(0, dtype=np.int64),) * 5
    return tuple(np.concatenate(columns) for columns in zip(*found))


def _filed(batches: Iterator[pa.RecordBatch], competing: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list[np.ndarray]] = [[], [], [], [], []]
        keys = []
        for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text")):
            found = _stretches(np.frombuffer(text.as_py(), dtype=np.uint8), competing)
            for column, values in zip(columns, found):
                column.append(values)
            keys.append(np.full(len(found[0]), key, dtype=np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c)) for c in (*columns[:2], keys)]
            + [pa.array(np.concatenate(c).astype(np.int32)) for c in columns[2:]],
            names=["filed", "stretch", "text_key", "first", "strings", "again"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text."""
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column("text"), batch.column("wanted")):
            data = text.as_py()
            rows += [w | {"data": data[w["first"]:w["first"] + w["strings"] + LENGTH - 1]} for w in wanted.as_py()]
        yield pa.RecordBatch.from_arrays([
            pa.array([r["filed"] for r in rows], pa.int64()), pa.array([r["stretch"] for r in rows], pa.int64()),
            pa.array([r["seen"] for r in rows], pa.int32()), pa.array([r["different"] for r in rows], pa.int64()),
            pa.array([r["data"] for r in rows], pa.binary())], names=["filed", "stretch", "seen", "different", "data"])


def repeated_strings(groups: list[list[bytes]]) -> list[list[np.ndarray]]:
    """For each text of each group: where strings of ``LENGTH`` bytes start that also start elsewhere in the group.

    In the suffix array equal strings are neighbours, so a string is repeated
    if it has ``LENGTH`` bytes in common with the suffix before or after it.
    """
    parts, lengths = [], []
    for group in groups:
        for i, data in enumerate(group):
            closing = [0] if i == len(group) - 1 else [1]
            parts += [np.frombuffer(data, dtype=np.uint8).astype(np.int16) + 2, np.array(closing, dtype=np.int16)]
            lengths.append(len(data) + 1)
    symbols = np.concatenate(parts)
    order = suffix_arrays(symbols)
    starts = np.cumsum([0, *lengths[:-1]])
    room = np.repeat(starts + lengths, lengths) - np.arange(len(symbols)) > LENGTH
    text_group = np.repeat(np.arange(len(groups)), [sum(len(d) + 1 for d in g) for g in groups])
    same = room[order[1:]] & room[order[:-1]] & (text_group[order[1:]] == text_group[order[:-1]])
    before, after = order[:-1][same], order[1:][same]
    data = np.maximum(symbols - 2, 0).astype(np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(np.uint64).ravel()
    for at in range(LENGTH - 8, -1, -8):  # the common prefix of neighbours, eight bytes at a time
        equal = words[before + at] == words[after + at]
        before, after = before[equal], after[equal]
    repeated = np.zeros(len(symbols), dtype=bool)
    repeated[before] = repeated[after] = True
    each = iter(np.flatnonzero(repeated[s:s + n]) for s, n in zip(starts, lengths))
    return [[next(each) for _ in group] for group in groups]


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings of the stretches, which arrive grouped by filing hash, small groups first."""
    waiting: list[tuple[int, list[tuple[int, int, bytes]]]] = []
    size = 0

    def solve() -> pa.RecordBatch:
        found = repeated_strings([[data for _, _, data in rows] for _, rows in waiting])
        hits = [(stretch, h.astype(np.int32)) for (_, rows), own in zip(waiting, found)
                for (stretch, seen, _), h in zip(rows, own) if len(h) and seen == 1]
        return pa.RecordBatch.from_arrays([pa.array([s for s, _ in hits], pa.int64()),
                                           pa.array([h for _, h in hits], pa.list_(pa.int32()))], names=["stretch", "hits"])

    for batch in batches:
        for row in batch.to_pylist():
            if not waiting or waiting[-1][0] != row["filed"]:
                if size > SLICE:
                    yield solve()
                    waiting, size = [], 0
                waiting.append((row["filed"], []))
            waiting[-1][1].append((row["stretch"], row["seen"], row["data"]))
            size += len(row["data"])
    if waiting:
        yield solve()


def _search(texts: DataFrame, competing: int, *fewer: int) -> DataFrame:
    """(text_key, places) of the texts with repeats; ``texts`` holds (text_key, text) with one row for each copy."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _filed(batches, competing)

    filed = (texts.mapInArrow(file, "filed long, stretch long, text_key long, first int, strings int, again int")
             .groupBy("filed", "stretch", "text_key", "first", "strings", "again").agg(F.count("*").alias("copies")))
    meeting = F.sum(F.col("copies") + F.col("again")).over(Window.partitionBy("filed"))
    shared = stored(filed.withColumn("meeting", meeting).where("meeting > 1").drop("meeting", "again"), "shared-stretches")
    different = shared.groupBy("filed", "stretch").agg(
        F.least(F.sum("copies"), F.lit(2)).cast("int").alias("seen"), F.min(F.struct("text_key", "first", "strings")).alias("at"))
    sizes = different.groupBy("filed").agg(F.count("*").alias("different"))
    different = stored(different.join(sizes, "filed"), "different-stretches")
    crowded = (F.col("different") > GATHERED) if fewer else F.lit(False)
    # All strings of a stretch with copies are repeated.  One that meets no other stretch needs no further search.
    copied = different.where((F.col("seen") > 1) & ~crowded).select(
        "stretch", F.sequence(F.lit(0), F.col("at.strings") - 1).alias("hits"))
    wanted = different.where("seen = 1 or different > 1").groupBy("at.text_key").agg(
        F.collect_list(F.struct("filed", "stretch", "seen", "at.first", "at.strings", "different")).alias("wanted"))
    stretches = stored(texts.dropDuplicates(["text_key"]).join(wanted, "text_key").select("text", "wanted")
                       .mapInArrow(_cut_out, "filed long, stretch long, seen int, different long, data binary"), "stretches")
    found = copied.union(stretches.where(~crowded).repartition("filed").sortWithinPartitions("different", "filed")
                         .mapInArrow(_matched, "stretch long, hits array<int>"))
    again = stretches.where(crowded)
    if not again.isEmpty():
        copies = again.select(F.col("stretch").alias("text_key"), F.col("data").alias("text"),
                              F.explode(F.sequence(F.lit(1), "seen"))).drop("col")
        hits = F.flatten(F.transform("places", lambda p: F.transform(p["hits"], lambda hit: hit + p["first"])))
        found = found.union(_search(copies, *fewer).select("text_key", hits))
    return (shared.join(found, "stretch").groupBy("text_key")
            .agg(F.collect_set(F.struct("first", "hits")).alias("places")))


def repeated_places(docs: DataFrame, text: str = "text") -> DataFrame:
    """(text_key, places): for each text with repeats, where its repeated strings start, as (first, hits) structs.

    ``text_key`` is ``xxhash64`` of the text; a string starts at byte
    ``first + hit``.  Copies of a text count as other places.
    """
    texts = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).cast("binary").alias("text"))
    return _search(texts.where(F.octet_length("text") >= LENGTH), *COMPETING)


def remove_repeats(docs: DataFrame, text: str = "text", as_text: bool = False) -> DataFrame:
    """``docs`` with the columns ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes).

    With ``as_text``, ``kept`` is text, without characters of which only a
    part remains.

    Every byte inside a string of ``LENGTH`` bytes that starts anywhere else
    too, in the same text or another, is removed; all places count, the first
    one included.  ``n_spans`` is the number of maximal removed runs.  Texts
    shorter than ``LENGTH`` bytes stay as they are, and a null text counts as
    empty.  Existing columns of these names are replaced.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]

    def apply(texts: Column, places: Column) -> Column:
        @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept " + ("string" if as_text else "binary"))
        def removed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            for text_batch, place_batch in batches:
                rows = pd.DataFrame([_without(t, p) for t, p in zip(text_batch, place_batch)], columns=added)
                yield rows.assign(kept=[k.decode("utf-8", "ignore") for k in rows["kept"]]) if as_text else rows

        return removed(texts, places)

    kept = docs.select(*[c for c in docs.columns if c not in added], F.xxhash64(text).alias("_text_key"))
    places = repeated_places(docs, text).withColumnsRenamed({"text_key": "_text_key", "places": "_places"})
    result = kept.join(places, "_text_key", "left").withColumn("_result", apply(F.col(text), F.col("_places")))
    return result.select(*[c for c in docs.columns if c not in added], *[F.col(f"_result.{c}").alias(c) for c in added])


def _without(text: str | None, places) -> tuple[int, int, int, bytes]:
    data = (text or "").encode()
    if places is None or not len(places):
        return len(data), 0, 0, data
    starts = np.unique(np.concatenate([np.asarray(p["hits"]) + p["first"] for p in places]))
    change = np.zeros(len(data) + 1, dtype=np.int32)
    change[starts] += 1
    change[starts + LENGTH] -= 1
    covered = np.cumsum(change)[:-1] > 0
    spans = int(np.count_nonzero(np.diff(covered, prepend=False) & covered))
    return len(data), int(covered.sum()), spans, np.frombuffer(data, dtype=np.uint8)[~covered].tobytes()

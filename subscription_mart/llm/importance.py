"""Selection of documents that resemble a target collection: importance resampling over hashed n-grams.

Every run of up to ``LONGEST`` words is a feature and falls into one of
``BUCKETS`` buckets by its CRC-32.  A bucket gains weight the more frequent
it is in the target than in the documents.  A document's weight is the mean
gain of its features.  With Gumbel noise added, the documents of highest
score are a sample without replacement in proportion to these weights.

Texts are handled as UTF-8 bytes: one table lowers A-Z and blanks all other
ASCII characters that are no letter or digit, a split gives the words, and
each longer feature continues the CRC-32 of the shorter one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_mart.llm.text import stored

BUCKETS, LONGEST = 10_000, 2
# Documents with fewer words are never drawn.
LEAST_WORDS = 20
# Gains and scores are whole thousandths.
SCALE = 1000

WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# Bits of a generated row number that count rows within one partition.
ROW_BITS = 33


def feature_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of each run of up to ``LONGEST`` words, repeats included."""
    words = (text or b"").translate(WORD_BYTES).split()
    hashes = found = list(map(crc32, words))
    following = [b" " + w for w in words]
    for length in range(1, LONGEST):
        hashes = list(map(crc32, following[length:], hashes))
        found = found + hashes
    return len(words), np.array(found, dtype=np.int64) % BUCKETS


def bucket_totals(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Number of features in each bucket over all ``texts``; tasks count first, so little is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(feature_buckets(value.as_py())[1].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int32()), pa.array(counts.values(), pa.int64())],
                                         names=["bucket", "n"])

    totals = np.zeros(BUCKETS, dtype=np.int64)
    counted = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket int, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the source, rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(SCALE * math.log(((t + 1) * all_source) / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank``, from 1, by falling score and rising id.

    Rows are sorted over all partitions and written with their place in
    their partition; one count per partition then gives the global rank.
    """
    placed = stored(rows.orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
                    .withColumn("place", F.monotonically_increasing_id()), "ranked-documents")
    part, inside = F.shiftright("place", ROW_BITS), F.col("place").bitwiseAND((1 << ROW_BITS) - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return (placed.withColumn("part", part).join(F.broadcast(first), "part")  # one row per partition
            .withColumn("rank", F.col("first") + inside + 1).drop("part", "place", "first"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, doc_id: str = "doc_id",
             text: str = "text", target_text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every row of ``docs``.

    Of the documents with at least ``LEAST_WORDS`` words, ``percent`` percent
    (rounded down) are drawn: those of highest score, ties to the smaller id.
    ``rank`` numbers them from 1 and is null for all others.  ``weight`` and
    ``score`` are in thousandths.

    The noise of a document follows from ``seed`` and its id alone, so a
    repeated run draws the same documents.  Null and empty texts have no
    features and weight 0; rows that repeat an id and text score alike, and
    each counts; a null id counts as empty text and comes last.  Texts of any
    length are read whole.  An empty target gives every bucket the weight it
    has when nothing is known of the target; an empty table gives no rows.
    """
    gains = bucket_gains(bucket_totals(docs, text), bucket_totals(target, target_text))
    id_type = docs.schema[doc_id].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [feature_buckets(value.as_py()) for value in batch.column(1)]
            weights = [int(gains[found].sum()) // len(found) if len(found) else 0 for _, found in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in rows], pa.int64()),
                 pa.array([len(found) for _, found in rows], pa.int64()), pa.array(weights, pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight"])

    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn_at = (F.conv(F.substring(F.sha2(named.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    weighed = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
                     .mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
                     .withColumn("score", F.col("weight") + F.floor(-SCALE * F.log(-F.log(drawn_at)))), "weighed-documents")
    eligible = weighed.where(F.col("n_words") >= LEAST_WORDS)
    draws = eligible.count() * percent // 100
    ranked = _ranked(eligible).withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank")))
    rest = weighed.where(F.col("n_words") < LEAST_WORDS).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest)

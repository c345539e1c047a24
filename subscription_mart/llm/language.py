"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_mart.llm.text import pieces

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
UNKNOWN = "und"


def ngram_buckets(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash bucket of the n-gram that starts at each code point (the last ``order - 1`` have none)."""
    n = len(codes) - order + 1
    if n <= 0:
        return np.empty(0, dtype=np.int64)
    h = np.full(n, order, dtype=np.uint64)
    for k in range(order):
        h = (h ^ codes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    return (h % np.uint64(BUCKETS)).astype(np.int64)


def _owned_ngrams(codes: np.ndarray, starts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that lie inside one piece, and the piece of each."""
    buckets = ngram_buckets(codes, order)
    ends = np.append(starts[1:], len(codes))
    lengths = np.maximum(ends - starts - order + 1, 0)
    piece = np.repeat(np.arange(len(starts)), ends - starts)[:len(buckets)]
    inside = np.arange(len(buckets)) < (starts + lengths)[piece]
    return buckets[inside], piece[inside]


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of each n-gram bucket per language; small enough to travel with each task."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray  # (buckets, languages)

    def predict(self, text: Column) -> Column:
        """Struct (lang, score) for a text column.

        A text that is null or has no letter gives ``und`` with score 0, as
        does every text when the model has learned no language.  Otherwise
        ``score`` is the posterior probability of the language; equally
        likely languages resolve to the first by name.
        """
        model = self

        @F.pandas_udf("lang string, score double")
        def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                yield model.predict_batch(texts)

        return F.when(text.rlike(r"\p{L}"), predicted(text)).otherwise(
            F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))

    def predict_batch(self, texts: pd.Series) -> pd.DataFrame:
        if not self.languages:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)})
        scores = np.tile(self.log_prior, (len(texts), 1))
        for codes, starts, owners in pieces([t.lower() if t else t for t in texts], max(ORDERS) - 1):
            for order in ORDERS:
                buckets, piece = _owned_ngrams(codes, starts, order)
                for k in range(len(self.languages)):
                    np.add.at(scores[:, k], owners, np.bincount(piece, self.log_prob[:, k][buckets], len(starts)))
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        return pd.DataFrame({"lang": [self.languages[k] for k in best],
                             "score": odds.max(axis=1) / odds.sum(axis=1)})


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row of ``docs`` with a language; rows without text count only towards the prior.

    Each task counts its own n-grams per language and bucket, so the
    shuffle and the result hold at most languages x buckets rows per task.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, rows in batch.groupby("lang"):
                total = counts.setdefault(language, np.zeros(BUCKETS + 1, dtype=np.int64))
                total[BUCKETS] += len(rows)
                for codes, starts, _ in pieces([t.lower() if t else t for t in rows["text"]], max(ORDERS) - 1):
                    for order in ORDERS:
                        total[:BUCKETS] += np.bincount(_owned_ngrams(codes, starts, order)[0], minlength=BUCKETS)
        for language, total in counts.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": language, "bucket": seen, "n": total[seen]})

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("lang").isNotNull())
    counts = (rows.mapInPandas(counted, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    grams, rows_per_language = table[:BUCKETS] + smoothing, table[BUCKETS]
    return LanguageModel(languages, np.log(rows_per_language / max(rows_per_language.sum(), 1)),
                         np.log(grams / grams.sum(axis=0)))

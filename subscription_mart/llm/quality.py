"""Quality scores: ridge regression on random Fourier features of document statistics, calibrated isotonically."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_mart.llm.text import PIECE_CHARS, stored

FOURIER_FEATURES = 256
BANDWIDTH = 4.0
RIDGE = 1e-3
# Raw scores are binned this finely for calibration, between these bounds.
BIN, LOWEST, HIGHEST = 0.001, -1.0, 2.0

_SYMBOLS = "|#$%&*@<>{}[]=_~^\\/+"
_KINDS = [str.isalpha, str.isupper, str.isdigit, str.isspace, lambda c: c in _SYMBOLS, lambda c: c in ".,;:?", "!".__eq__]


@lru_cache(maxsize=1 << 16)
def _kinds(code: int) -> tuple[bool, ...]:
    return tuple(bool(kind(chr(code))) for kind in _KINDS)


# Kinds of the characters of most alphabets; those above, such as Chinese and Korean ones, are looked up one by one.
_KIND_TABLE = np.array([_kinds(c) for c in range(0x3000)])


def text_statistics(text: str | None) -> list[float]:
    """Numbers that describe the form of a text: character mix, word and line shapes, repetition.

    A null text counts as empty, and an empty text gives all zeros.
    """
    if not text:
        return [0.0] * 17
    kinds = np.zeros(len(_KINDS))
    packed = size = 0
    for at in range(0, len(text), PIECE_CHARS):
        piece = text[at:at + PIECE_CHARS]
        codes = np.frombuffer(piece.encode("utf-32-le"), dtype=np.uint32)
        high = codes >= len(_KIND_TABLE)
        kinds += np.bincount(codes[~high], minlength=len(_KIND_TABLE)) @ _KIND_TABLE
        if high.any():
            found, counts = np.unique(codes[high], return_counts=True)
            kinds += counts @ np.array([_kinds(c) for c in found.tolist()])
        raw = piece.encode()
        packed, size = packed + len(zlib.compress(raw, 1)), size + len(raw)
    letters, upper, digits, spaces, symbols, stops, shouts = kinds
    words = text.split()
    distinct = set(words)
    lines = [line for line in text.split("\n") if line.strip()]
    n, w, k = len(text), max(len(words), 1), max(len(lines), 1)
    return [np.log1p(n), letters / n, upper / max(letters, 1), digits / n, spaces / n, np.sqrt(symbols / n),
            np.sqrt(stops / w), np.sqrt(shouts / w), (n - spaces) / w, len(distinct) / w,
            len(distinct) / np.sqrt(w), len(set(lines)) / k, np.log1p(n / k), packed / size,
            np.log1p(max(map(len, distinct), default=0)), sum(x[0].isupper() for x in words) / w,
            sum(not x[-1].isalpha() for x in words) / w]


def describe(text: Column) -> Column:
    """The statistics of each value of a text column, as array<double>."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    return statistics(text)


def isotonic(mean: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``mean`` in weighted squares (pool adjacent violators)."""
    blocks: list[list[float]] = []  # mean, weight, length
    for m, w in zip(mean, weight):
        blocks.append([m, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            m1, w1, n1 = blocks.pop()
            m0, w0, n0 = blocks.pop()
            blocks.append([(m0 * w0 + m1 * w1) / (w0 + w1), w0 + w1, n0 + n1])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_knots: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.centre) / self.scale, -6, 6)
        z = np.sqrt(2 / len(self.phases)) * np.cos(x @ self.directions + self.phases)
        return np.hstack([z, np.ones((len(x), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, LOWEST, HIGHEST)

    def calibrate(self, raw: np.ndarray) -> np.ndarray:
        """Calibrated probability; a small share of the raw score keeps the order inside flat steps."""
        return 0.999 * np.interp(raw, self.raw_knots, self.calibrated) + 0.001 * (raw - LOWEST) / (HIGHEST - LOWEST)

    def score(self, statistics: Column) -> Column:
        """Probability (0 to 1) of good quality for a column of text statistics."""
        model = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for rows in batches:
                yield pd.Series(model.calibrate(model.raw(np.stack(rows))) if len(rows) else [], dtype=float)

        return scored(statistics)


def _normal_equations(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """[Z'Z | Z'y] over all rows: each task sums its own, and Spark adds up the matrix row by row."""
    schema = "i int, sums array<double>"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            z = model.features(np.stack(batch["x"]))
            total = total + z.T @ np.column_stack([z, batch["y"]])
        if np.ndim(total):
            yield pd.DataFrame({"i": range(len(total)), "sums": list(total)})

    def added(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": batch["i"][:1], "sums": [np.sum(np.stack(batch["sums"]), axis=0)]})

    summed = rows.mapInPandas(partial, schema).groupBy("i").applyInPandas(added, schema).toPandas()
    return np.stack(summed.sort_values("i")["sums"])


def fit_quality_model(labelled: DataFrame, statistics: str = "statistics", label: str = "quality",
                      seed: int = 7) -> QualityModel:
    """Learn from all rows of ``labelled``, which holds text statistics (see ``describe``) and a label of 0 or 1.

    Four fifths of the rows fit the ridge weights, the rest calibrate the
    scores.  Rows without a label are ignored.  Without any labelled row
    every text scores about 0.5.
    """
    rows = stored(labelled.where(F.col(label).isNotNull())
                  .select(F.col(statistics).alias("x"), F.col(label).cast("double").alias("y"),
                          (F.xxhash64(F.col(statistics)) % 5 == 0).alias("calibrates")), "quality-statistics")
    k = len(text_statistics(None))
    moments = rows.agg(*[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(k)]).first()
    centre, scale = (np.array([v or 0.0 for v in part]) for part in (moments[:k], moments[k:]))
    rng = np.random.default_rng(seed)
    flat = (np.array([LOWEST, HIGHEST]), np.array([0.5, 0.5]))
    model = QualityModel(centre, np.where(scale > 1e-9, scale, 1.0),
                         rng.normal(size=(k, FOURIER_FEATURES)) / BANDWIDTH,
                         rng.uniform(0, 2 * np.pi, FOURIER_FEATURES), np.zeros(FOURIER_FEATURES + 1), *flat)
    if moments[0] is None:
        return model
    fitting = rows.where(~F.col("calibrates"))
    if fitting.isEmpty():
        fitting = rows
    sums = _normal_equations(fitting, model)
    gram, target = sums[:, :-1], sums[:, -1]
    weights = np.linalg.solve(gram + RIDGE * max(gram[-1, -1], 1.0) / FOURIER_FEATURES * np.eye(len(gram)), target)
    model = QualityModel(model.centre, model.scale, model.directions, model.phases, weights, *flat)

    @F.pandas_udf("double")
    def raw(x: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(x)) if len(x) else [], dtype=float)

    calibrating = rows.where("calibrates")
    if calibrating.isEmpty():
        calibrating = rows
    bins = (calibrating.groupBy(F.round(raw("x") / BIN).alias("bin"))
            .agg(F.avg("y").alias("mean"), F.count("*").alias("n")).toPandas().sort_values("bin"))
    return QualityModel(model.centre, model.scale, model.directions, model.phases, weights,
                        bins["bin"].to_numpy() * BIN, isotonic(bins["mean"].to_numpy(), bins["n"].to_numpy()))

"""Toxicity scores: a convolutional text classifier over hashed word embeddings.

Filters of several widths slide over the words of a text, and each keeps its
largest response.  The network learns from every labelled text: in each pass,
tasks train copies of it on their share of the texts, and the copies are
merged.  Its decision threshold is calibrated for each language, and the
language is inferred from the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from subscription_mart.llm.language import LanguageModel
from subscription_mart.llm.shingles import LOWER, distinct
from subscription_mart.llm.text import stored

BUCKETS, EMBEDDING, WIDTHS, FILTERS = 1 << 17, 8, (1, 2, 3), 8
STEM_BYTES = 4
KEPT_WORDS = 1 << 18
EPOCHS, BATCH, RATE, DECAY = 6, 64, 0.03, 1e-4
# Weight of the overall share of label 1 against what was seen of a word.
PRIOR_TEXTS = 8
SLICE_WORDS = 1 << 17
# Texts that a copy of the network learns from at least, if there are so many, and most copies trained side by side.
COPY_TEXTS, COPIES = 8000, 64
# Weights that travel as one row when copies are merged.
RUN = 1 << 14
# Logits are told apart in steps of 1 / LOGIT_STEPS up to this size when thresholds are calibrated.
LOGIT_STEPS, LARGEST_LOGIT = 256, 64
# Score at which a text counts as toxic in every language.
DECISION = 0.3

_PADDING = max(WIDTHS) - 1
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)


class _Rows(dict):
    """Both embedding rows of a word as one number, kept because most words come again; begun anew when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        rows = xxh64_intdigest(word) % BUCKETS | xxh64_intdigest(word[:STEM_BYTES] + b"-") % BUCKETS << 32
        self[word] = rows
        return rows


_ROWS = _Rows()


def word_buckets(text: str | None) -> np.ndarray:
    """Embedding rows of each word of a text: one for the word, one for its first bytes, shared by its other forms.

    Words consist of letters and digits; punctuation separates them.
    """
    words = (text or "").encode().translate(_LETTERS).split()
    return np.fromiter(map(_ROWS.__getitem__, words), dtype="<i8", count=len(words)).view("<i4").reshape(-1, 2)


class Network:
    """All weights as one vector, and views of its parts.  Row ``BUCKETS`` of the embeddings is the zero vector of padding."""

    SIZE = (BUCKETS + 1) * EMBEDDING + sum(WIDTHS) * EMBEDDING * FILTERS + 2 * len(WIDTHS) * FILTERS + 1

    def __init__(self, weights: np.ndarray):
        self.weights, at = weights, 0

        def part(*shape: int) -> np.ndarray:
            nonlocal at
            at += int(np.prod(shape))
            return weights[at - int(np.prod(shape)):at].reshape(shape)

        self.embeddings = part(BUCKETS + 1, EMBEDDING)
        self.filters = {w: part(w, EMBEDDING, FILTERS) for w in WIDTHS}
        self.filter_bias = {w: part(FILTERS) for w in WIDTHS}
        self.output = part(len(WIDTHS) * FILTERS)
        self.bias = part(1)

    def __reduce__(self):
        return Network, (self.weights,)

    @classmethod
    def start(cls, log_odds: np.ndarray, seed: int) -> Network:
        """Initial weights: the first embedding value is the word's class log odds, the rest is random."""
        rng = np.random.default_rng(seed)
        net = cls(np.zeros(cls.SIZE, dtype=np.float32))
        net.embeddings[:BUCKETS] = rng.normal(scale=0.1, size=(BUCKETS, EMBEDDING))
        net.embeddings[:BUCKETS, 0] = log_odds
        for weights in net.filters.values():
            weights[:] = rng.normal(scale=0.1, size=weights.shape)
            weights[:, 0, :] += 1 / len(weights)
        net.output[:] = 1 / len(net.output)
        return net

    def responses(self, ids: np.ndarray) -> dict[int, np.ndarray]:
        """By width, the response of each filter at each position."""
        vectors = self.embeddings.take(ids[:, 0], axis=0) + self.embeddings.take(ids[:, 1], axis=0)
        return {w: sum(vectors[k:k + len(ids) - w + 1] @ self.filters[w][k] for k in range(w)) + self.filter_bias[w]
                for w in WIDTHS}

    def logits(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """One logit per text."""
        pooled = np.zeros((len(texts), len(self.output)), dtype=np.float32)
        for ids, starts, owners in blocks(texts):
            for i, response in enumerate(self.responses(ids).values()):
                highest = np.maximum.reduceat(response, starts)
                np.maximum.at(pooled[:, i * FILTERS:(i + 1) * FILTERS], owners, highest)
        return pooled @ self.output + self.bias

    def peaks(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Largest response of each filter to each text, and by width the words that gave it; padding if none is above 0."""
        pooled = np.zeros((len(texts), len(self.output)), dtype=np.float32)
        near = {w: np.full((len(texts), FILTERS, w, 2), BUCKETS, dtype=np.int32) for w in WIDTHS}
        for ids, starts, owners in blocks(texts):
            for i, (width, response) in enumerate(self.responses(ids).items()):
                for own, start, stop in zip(owners, starts, [*starts[1:], len(ids)]):
                    at = start + response[start:stop].argmax(axis=0)
                    highest, best = response[at, np.arange(FILTERS)], pooled[own, i * FILTERS:(i + 1) * FILTERS]
                    higher = np.flatnonzero(highest > best)
                    best[higher] = highest[higher]
                    near[width][own, higher] = ids[at[higher, None] + np.arange(width)]
        return pooled, near


def blocks(texts: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """Texts side by side in blocks of bounded size: the words, where each text starts, and which one it is.

    Long texts come in slices that overlap by the widest filter; texts
    without words do not come.
    """
    parts, owners, size = [], [], 0
    for i, ids in enumerate(texts):
        for at in range(0, len(ids), SLICE_WORDS):
            parts.append(ids[at:at + SLICE_WORDS + _PADDING])
            owners.append(i)
            size += len(parts[-1])
            if size >= SLICE_WORDS:
                yield *padded(parts), owners
                parts, owners, size = [], [], 0
    if parts:
        yield *padded(parts), owners


def padded(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts side by side with padding behind each, so that no filter sees two texts, and their starts."""
    gap = np.full((_PADDING, 2), BUCKETS, dtype=np.int32)
    joined = np.concatenate([part for ids in texts for part in (ids, gap)])
    return joined, np.cumsum([0, *(len(ids) + _PADDING for ids in texts[:-1])])


def _words(ids: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(i, dtype=np.int32).reshape(-1, 2) for i in ids]


def _log_odds(texts: DataFrame, usual: float) -> np.ndarray:
    """How much more likely label 1 is for a text that holds each word, near 0 for words of few texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for ids, label in zip(_words(batch["ids"]), batch["label"]):
                seen[label, distinct(ids.ravel())] += 1
        label, bucket = np.nonzero(seen)
        yield pd.DataFrame({"bucket": bucket, "label": label, "texts": seen[label, bucket]})

    counted = (texts.select("ids", "label").mapInPandas(count, "bucket int, label int, texts long")
               .groupBy("bucket", "label").agg(F.sum("texts").alias("texts")).toArrow())
    seen = np.zeros((2, BUCKETS))
    seen[counted["label"].to_numpy(), counted["bucket"].to_numpy()] = counted["texts"].to_numpy()
    share = (seen[1] + PRIOR_TEXTS * usual) / (seen.sum(axis=0) + PRIOR_TEXTS)
    return np.log(share / (1 - share)) - np.log(usual / (1 - usual))


def learn(net: Network, squares: Network, texts: Sequence[np.ndarray], labels: np.ndarray, weight: np.ndarray) -> None:
    """One step of gradient descent; ``squares`` sums the squared gradients of each weight, which set its step size.

    Only the position where a filter responds most receives a gradient, so a
    step touches few embedding rows.
    """

    def step(weights: np.ndarray, total: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        total[rows] += gradient ** 2
        weights[rows] -= RATE * gradient / np.sqrt(total[rows])

    pooled, near = net.peaks(texts)
    error = 1 / (1 + np.exp(-np.clip(pooled @ net.output + net.bias, -80, 80))) - labels
    error = (error * weight / len(texts)).astype(np.float32)
    back = error[:, None] * net.output * (pooled > 0)
    step(net.output, squares.output, pooled.T @ error + DECAY * net.output)
    step(net.bias, squares.bias, error.sum(keepdims=True))
    words, changes = [], []
    for i, width in enumerate(WIDTHS):
        part = back[:, i * FILTERS:(i + 1) * FILTERS]
        gradient = np.empty_like(net.filters[width])
        for k in range(width):
            rows = near[width][:, :, k]  # texts x filters x rows of a word
            gradient[k] = np.einsum("dfre,df->ef", net.embeddings[rows], part)
            change = (part[:, :, None] * net.filters[width][k].T).reshape(-1, EMBEDDING)
            for row in range(rows.shape[2]):
                words.append(rows[:, :, row].ravel())
                changes.append(change)
        step(net.filters[width], squares.filters[width], gradient + DECAY * net.filters[width])
        step(net.filter_bias[width], squares.filter_bias[width], part.sum(axis=0))
    rows, place = np.unique(np.concatenate(words), return_inverse=True)
    gradient = np.zeros((len(rows), EMBEDDING), dtype=np.float32)
    np.add.at(gradient, place, np.concatenate(changes))
    step(net.embeddings, squares.embeddings, gradient[rows < BUCKETS], rows[rows < BUCKETS])


def _trained_once(net: Network, squares: Network, texts: DataFrame, usual: float, seed: int) -> tuple[Network, Network]:
    """The network and its squared gradients after one pass over all texts.

    Each task trains a copy on its texts.  A weight then moves by the mean of
    its moves in the copies; those with larger gradients for it count more.
    """

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, total, rng = Network(net.weights.copy()), Network(squares.weights.copy()), np.random.default_rng(seed)
        for batch in batches:
            ids, labels = _words(batch["ids"]), batch["label"].to_numpy()
            weight = np.where(labels == 1, 0.5 / usual, 0.5 / (1 - usual))
            for chosen in np.array_split(rng.permutation(len(ids)), max(1, len(ids) // BATCH)):
                learn(own, total, [ids[i] for i in chosen], labels[chosen], weight[chosen])
        gained = total.weights - squares.weights
        moved = gained * (own.weights - net.weights)
        starts = range(0, Network.SIZE, RUN)
        yield pd.DataFrame({"run": range(len(starts)), "copies": 1, "gained": [gained[a:a + RUN].tobytes() for a in starts],
                            "moved": [moved[a:a + RUN].tobytes() for a in starts]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, list] = {}
        for batch in batches:
            for run, copies, *parts in batch.itertuples(index=False):
                total = sums.setdefault(run, [0, 0, 0])
                for i, part in enumerate([copies, *(np.frombuffer(p, dtype=np.float32) for p in parts)]):
                    total[i] = total[i] + part
        yield pd.DataFrame([(run, copies, gained.tobytes(), moved.tobytes()) for run, (copies, gained, moved) in sums.items()],
                           columns=["run", "copies", "gained", "moved"])

    schema = "run int, copies int, gained binary, moved binary"
    merged, total = net.weights.copy(), squares.weights.copy()
    for run, copies, *parts in texts.select("ids", "label").mapInPandas(train, schema).repartition("run").mapInPandas(add, schema).collect():
        gained, moved = (np.frombuffer(p, dtype=np.float32) for p in parts)
        place = slice(run * RUN, run * RUN + len(gained))
        merged[place] += np.divide(moved, gained, out=np.zeros_like(moved), where=gained > 0)
        total[place] += gained / copies
    return Network(merged), Network(total)


def best_threshold(logits: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> float:
    """Midpoint of the cut with the fewest errors, both classes weighing the same.

    ``zeros`` and ``ones`` say how many texts of each class have each of the
    ascending ``logits``.
    """
    missed = np.append(0, np.cumsum(ones)) / max(ones.sum(), 1)
    alarms = 1 - np.append(0, np.cumsum(zeros)) / max(zeros.sum(), 1)
    edges = np.concatenate([[logits[0] - 1], (logits[1:] + logits[:-1]) / 2, [logits[-1] + 1]])
    errors = missed + alarms
    return float(np.median(edges[errors <= errors.min() + 1e-12]))


def _thresholds(net: Network, texts: DataFrame) -> tuple[dict[str, float], float]:
    """The best threshold of each language with at least 10 texts of either class, and that of all languages."""

    @F.pandas_udf("int")
    def level(ids: pd.Series) -> pd.Series:
        logits = np.clip(net.logits(_words(ids)), -LARGEST_LOGIT, LARGEST_LOGIT)
        return pd.Series(np.round(logits * LOGIT_STEPS).astype(np.int32))

    counted = (texts.select("lang", "label", level("ids").alias("level")).groupBy("lang", "level")
               .agg(F.count_if(F.col("label") == 0).alias("zeros"), F.count_if(F.col("label") == 1).alias("ones"))
               .toArrow().to_pandas())

    def best(rows: pd.DataFrame) -> float:
        levels = rows.groupby("level")[["zeros", "ones"]].sum()
        return best_threshold(levels.index.to_numpy() / LOGIT_STEPS, levels["zeros"].to_numpy(), levels["ones"].to_numpy())

    known = {lang: best(rows) for lang, rows in counted.groupby("lang") if rows[["zeros", "ones"]].sum().min() >= 10}
    return known, best(counted)


@dataclass(frozen=True)
class ToxicityModel:
    network: Network | None
    languages: LanguageModel
    thresholds: dict[str, float] = field(default_factory=dict)
    default_threshold: float = 0.0

    def score_batch(self, texts: pd.Series, ids: Sequence[np.ndarray] | None = None) -> np.ndarray:
        if self.network is None:
            return np.zeros(len(texts))
        logits = self.network.logits([word_buckets(t) for t in texts] if ids is None else ids)
        threshold = [self.thresholds.get(lang, self.default_threshold) for lang in self.languages.predict_batch(texts)["lang"]]
        return 1 / (1 + np.exp(np.clip(np.array(threshold) - logits, -500, 500) - np.log(DECISION / (1 - DECISION))))

    def score(self, text: Column) -> Column:
        """Toxicity (0 to 1) of a text column; from ``DECISION`` on a text counts as toxic.

        Null and empty texts get the score of a text without words.  A model
        that has seen only one class scores everything 0.
        """
        model = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(model.score_batch(texts), dtype=float)

        return scored(text)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, languages: LanguageModel, doc_id: str = "doc_id",
                       text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from all labelled documents, whatever their number and length.

    ``labels`` has one row per document.  A quarter of the documents, chosen
    by a hash of the id, calibrates the thresholds, and the others train the
    network; if either part lacks a class, all do both.  A language with fewer
    than 10 texts of either class in that quarter uses the threshold of all
    languages.
    """

    @F.pandas_udf("binary")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([word_buckets(t).tobytes() for t in texts], dtype=object)

    @F.pandas_udf("string")
    def language(texts: pd.Series) -> pd.Series:
        return languages.predict_batch(texts)["lang"]

    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    # A merge join deals the texts by a hash of the id, so that each copy of the network gets a mixture.
    texts = stored(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(known.hint("merge"), "id")
                   .withColumn("calibrates", F.pmod(F.xxhash64("id"), F.lit(4)) == 0)
                   .select("calibrates", "label", words("text").alias("ids"),
                           F.when(F.col("calibrates"), language(F.when(F.col("calibrates"), F.col("text")))).alias("lang")),
                   "labelled-words")
    counts = {(r.calibrates, r.label): r["count"] for r in texts.groupBy("calibrates", "label").count().collect()}
    if len({value for _, value in counts}) < 2:
        return ToxicityModel(None, languages)
    fitting = calibrating = texts
    if len(counts) == 4:
        fitting, calibrating = texts.where("not calibrates"), texts.where("calibrates")
        counts = {value: counts[False, value] for value in (0, 1)}
    else:
        counts = {value: sum(n for (_, v), n in counts.items() if v == value) for value in (0, 1)}
    total = sum(counts.values())
    usual = min(max(counts[1] / total, 1e-3), 1 - 1e-3)
    net, squares = Network.start(_log_odds(fitting, usual), seed=5), Network(np.full(Network.SIZE, 1e-4, dtype=np.float32))
    shares = fitting.coalesce(min(COPIES, -(-total // COPY_TEXTS)))
    for epoch in range(EPOCHS):
        net, squares = _trained_once(net, squares, shares, usual, seed=epoch)
    return ToxicityModel(net, languages, *_thresholds(net, calibrating))

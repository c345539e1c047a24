"""Search for benchmark items inside documents: size-partitioned MinHash, verified by exact containment.

An item is contained in a document if at least ``threshold`` of its
distinct five-word shingles occur there.  MinHash compares sets of similar
size only, and items are short while documents may be long.  The items are
therefore partitioned by size, and for each partition every document is
cut into overlapping windows of up to one and a half times the partition's
largest item, so that a passage of that length lies whole in some window.
An item that shares the minimum of any hash function with a window is a
candidate, and candidates are checked against the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from subscription_mart.llm.shingles import distinct, mixed, shingle_set, shingles
from subscription_mart.llm.text import stored

# With 64 functions, an item at the threshold is missed with a chance below one in a million.
HASHES = 64
# Text of the items that one pass over the documents looks for.
BLOCK_BYTES = 16 << 20
SLICE_SHINGLES = 1 << 20

_SEEDS = mixed(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).reshape(2, HASHES) | np.uint64(1)


def _hashed(values: np.ndarray, k: int) -> np.ndarray:
    x = (values ^ _SEEDS[0, k]) * _SEEDS[1, k]
    return x ^ (x >> np.uint64(32))


@dataclass(frozen=True)
class SizeClass:
    """Items of similar size: the largest of them, and the sorted minima and item numbers per hash function."""

    largest: int
    minima: list[np.ndarray]
    items: list[np.ndarray]


class ItemIndex:
    """MinHash sketches and shingle sets of one block of items."""

    def __init__(self, ids: list, texts: list[str | None], id_field: StructField, threshold: float):
        self.ids, self.id_type, self.threshold = ids, id_field.dataType, threshold
        self.sets = [shingle_set(t) for t in texts]
        by_size: dict[int, list[int]] = {}
        for i, items in enumerate(self.sets):
            if len(items):
                by_size.setdefault(len(items).bit_length(), []).append(i)
        self.classes = []
        for _, members in sorted(by_size.items()):
            sketch = np.array([[_hashed(self.sets[i], k).min() for k in range(HASHES)] for i in members])
            order = np.argsort(sketch, axis=0)
            self.classes.append(SizeClass(max(len(self.sets[i]) for i in members),
                                          [sketch[order[:, k], k] for k in range(HASHES)],
                                          [np.array(members)[order[:, k]] for k in range(HASHES)]))

    def _candidates(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Sorted document number x items + item number for all documents laid side by side in ``values``."""
        lengths = np.diff(np.append(starts, len(values)))
        grids = []
        for size in self.classes:  # each window is three neighbouring blocks of half the largest item
            width = max(1, -(-size.largest // 2))
            blocks = -(-lengths // width)
            owner = np.repeat(np.arange(len(starts)), blocks)
            last = np.cumsum(blocks)
            number = np.arange(len(owner))
            edges = starts[owner] + (number - (last - blocks)[owner]) * width
            grids.append((edges, owner, np.minimum(number + 1, last[owner] - 1), np.minimum(number + 2, last[owner] - 1)))
        found = [np.empty(0, dtype=np.int64)]
        for k in range(HASHES):
            hashed = _hashed(values, k)
            for size, (edges, owner, second, third) in zip(self.classes, grids):
                low = np.minimum.reduceat(hashed, edges)
                low = np.minimum(np.minimum(low, low[second]), low[third])
                first = np.searchsorted(size.minima[k], low)
                hit = np.flatnonzero(size.minima[k][np.minimum(first, len(size.minima[k]) - 1)] == low)
                while len(hit):  # items with equal minima lie side by side
                    found.append(owner[hit] * len(self.ids) + size.items[k][first[hit]])
                    first[hit] += 1
                    hit = hit[first[hit] < len(size.minima[k])]
                    hit = hit[size.minima[k][first[hit]] == low[hit]]
        return np.unique(np.concatenate(found))

    def matches(self, texts: pd.Series) -> list[list[tuple]]:
        """(item id, containment) of the items contained in each text, in item order."""
        result: list[list[tuple]] = [[] for _ in texts]

        def search(members: list[int], parts: list[np.ndarray]) -> None:
            starts = np.cumsum([0, *map(len, parts[:-1])])
            owner, item = np.divmod(self._candidates(np.concatenate(parts), starts), len(self.ids))
            for d in np.unique(owner):
                document = distinct(parts[d])
                for i in item[owner == d]:
                    near = document[np.minimum(np.searchsorted(document, self.sets[i]), len(document) - 1)]
                    share = float(np.mean(near == self.sets[i]))
                    if share >= self.threshold:
                        result[members[d]].append((self.ids[i], share))

        members, parts, size = [], [], 0
        for i, text in enumerate(texts if self.classes else []):
            found = shingles(text)
            if len(found):
                members, parts, size = [*members, i], [*parts, found], size + len(found)
            if size >= SLICE_SHINGLES:
                search(members, parts)
                members, parts, size = [], [], 0
        if parts:
            search(members, parts)
        return result


def _search(docs: DataFrame, text: str, items: DataFrame, threshold: float, result: str) -> DataFrame:
    """``docs`` with the matches of one block of items added to the array ``result``."""
    own = items.orderBy("item_id").collect()
    index = ItemIndex([r[0] for r in own], [r[1] for r in own], items.schema["item_id"], threshold)

    @F.pandas_udf(docs.schema[result].dataType)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"item_id": i, "containment": c} for i, c in row] for row in index.matches(texts)],
                            dtype=object)

    return docs.withColumn(result, F.concat(result, found(F.col(text))))


def add_contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.75, text: str = "text",
                        item_id: str = "item_id", item_text: str = "text", result: str = "contained") -> DataFrame:
    """``docs`` with the array ``result`` of (item_id, containment) for the ``items`` that each text contains.

    Null and empty texts contain nothing.  Items without words match
    nothing; an item or text of fewer than five words is one shingle, so it
    matches only an equal text.  Repeated items and documents are reported
    one by one.  A column of ``docs`` that is named like ``result`` is replaced.

    The sketches of the items travel to every task.  Items beyond
    ``BLOCK_BYTES`` of text are split by hash into blocks.  The texts are
    searched for one block after the other, and what was found is written
    before the index of the next block is built, so only one index is held
    at a time, however large the benchmark is.
    """
    rows = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    match = StructType([StructField("item_id", rows.schema["item_id"].dataType), StructField("containment", DoubleType())])
    found = docs.withColumn(result, F.array().cast(ArrayType(match)))
    for block in range(blocks):
        if block:
            found = stored(found, "contained-items")
        own = rows.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block)
        found = _search(found, text, own, threshold, result)
    return found

"""Periodic runs of words, found on a grammar of the texts.

A run is a stretch of words that repeats with some period and cannot be
extended; a text stuck in a loop is one long run.  Texts are first compressed
by pairing: neighbouring symbols that occur together most often become one
new symbol, until no pair occurs twice; what is left of each text is then
paired up to a single root.  Every run crosses the middle of the smallest
symbol that holds it whole.  Each symbol is therefore searched once, around
its middle, and its runs are carried over to all places where it occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from subscription_mart.llm.shingles import mixed

# A run repeats its period at least this often, and has at least this many words.
REPEATS, SHORTEST = 4, 6
# Words compressed together, and periods tried at once.
BLOCK_WORDS = 1 << 19

_BASE = 0x9E3779B97F4A7C15

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def _most_frequent_pairs(symbols: np.ndarray, joined: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs to replace now, which never overlap, and the number of each one's pair.

    Pairs go in falling order of frequency: a pair waits where a more
    frequent one overlaps it.  ``joined`` marks places with a right neighbour
    in the same text, ``repeats`` those whose pair may occur twice; those
    that turn out to be alone are unmarked.
    """
    places = np.flatnonzero(joined & repeats)
    pairs, number, counts = np.unique(symbols[places] << 32 | symbols[places + 1], return_inverse=True, return_counts=True)
    again = counts[number] > 1
    repeats[places[~again]] = False
    places, number = places[again], number[again]
    rank = np.zeros(len(symbols) + 1, dtype=np.int64)  # ends with the left neighbour of the first place
    rank[places] = counts[number] << 32 | (mixed(pairs[number].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    first = (rank[places] >= rank[places - 1]) & (rank[places] >= rank[places + 1])
    places, number = places[first], number[first]
    opens = np.diff(places, prepend=-2) != 1  # of a pair that overlaps itself, every other place
    stretch = np.maximum.accumulate(np.where(opens, places, 0))
    chosen = (places - stretch) % 2 == 0
    return places[chosen], number[chosen]


def grammar(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, Spans]:
    """Every pairing of two symbols in texts laid side by side: the new symbol, and its (start, middle, end).

    ``texts`` holds the first word of each text.  Equal symbols stand for
    equal words.
    """
    n = len(words)
    opens = np.zeros(n + 1, dtype=bool)
    opens[texts], opens[n] = True, True
    symbols, starts = words.astype(np.int64), np.arange(n + 1)
    repeats = np.ones(n, dtype=bool)
    total = int(symbols.max(initial=0)) + 1
    names, spans = [], []

    def replace(places: np.ndarray, new: np.ndarray) -> None:
        nonlocal symbols, starts, repeats
        names.append(new)
        spans.append((starts[places], starts[places + 1], starts[places + 2]))
        symbols[places] = new
        repeats[places] = repeats[places - 1] = True
        left = np.ones(len(starts), dtype=bool)
        left[places + 1] = False
        symbols, repeats, starts = symbols[left[:-1]], repeats[left[:-1]], starts[left]

    while n:
        places, number = _most_frequent_pairs(symbols, ~opens[starts[1:]], repeats)
        if not len(places):
            break
        replace(places, total + number)
        total += int(number.max()) + 1
    while True:  # close each text by pairing neighbours, whatever they are
        first = np.flatnonzero(opens[starts[:-1]])
        inside = np.arange(len(symbols)) - np.repeat(first, np.diff(np.append(first, len(symbols))))
        places = np.flatnonzero((inside % 2 == 0) & ~opens[starts[1:]])
        if not len(places):
            break
        replace(places, total + np.arange(len(places)))
        total += len(places)
    if not names:
        return np.empty(0, dtype=np.int64), (np.empty(0, dtype=np.int64),) * 3
    return np.concatenate(names), tuple(np.concatenate(c) for c in zip(*spans))


def _squares(words: np.ndarray, middles: np.ndarray, longest: np.ndarray, side: int) -> Iterator[tuple[int, np.ndarray]]:
    """(symbol, periods) where the words right (``side`` 1) or left (-1) of the middle repeat at once, up to ``longest``."""
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    powers = np.full(len(words) + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    np.cumsum(mixed(words.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    edge = words[middles if side > 0 else middles - 1]
    ends = np.cumsum(longest)
    at = 0
    while at < len(middles):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] - longest[at] + BLOCK_WORDS, side="right")))
        own = np.repeat(np.arange(at, stop), longest[at:stop])
        period = np.arange(len(own)) - np.repeat(ends[at:stop] - longest[at:stop] - (ends[at] - longest[at]), longest[at:stop]) + 1
        equal = words[middles[own] + period if side > 0 else middles[own] - 1 - period] == edge[own]
        own, period = own[equal], period[equal]
        first = middles[own] if side > 0 else middles[own] - 2 * period
        second = first + period
        equal = (sums[second] - sums[first]) * powers[period] == sums[second + period] - sums[second]
        own, period = own[equal], period[equal]
        cuts = np.flatnonzero(np.diff(own, prepend=-1))
        yield from zip(own[cuts].tolist(), np.split(period, cuts[1:]) if len(cuts) else [])
        at = stop


def _runs_across(words: np.ndarray, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Number of the symbol, and (start, end, period), of each run that crosses a symbol's middle.

    A run of four periods has two of them on one side of the middle.  Once
    a run of the smallest such period is known, other periods can only
    repeat on more than half of its length.
    """
    starts, middles, ends = spans
    found: list[tuple[int, int, int, int]] = []
    for side in (1, -1):
        room = np.minimum((ends - middles if side > 0 else middles - starts) // 2, (ends - starts) // REPEATS)
        for symbol, periods in _squares(words, middles, room, side):
            start, middle, end = int(starts[symbol]), int(middles[symbol]), int(ends[symbol])
            at = 0
            while at < len(periods):
                period = int(periods[at])
                differ = np.flatnonzero(words[start:end - period] != words[start + period:end])
                inside = middle - start - (0 if side > 0 else period + 1)
                k = int(np.searchsorted(differ, inside))
                low = start + (int(differ[k - 1]) + 1 if k else 0)
                high = start + (int(differ[k]) if k < len(differ) else end - period - start) + period
                if high - low >= max(SHORTEST, REPEATS * period):
                    found.append((symbol, low, high, period))
                reach = high - middle if side > 0 else middle - low
                at = max(at + 1, int(np.searchsorted(periods, reach // 2, side="right")))
    table = np.array(found, dtype=np.int64).reshape(-1, 4)
    return table[:, 0], table[:, 1:]


def _merged(runs: np.ndarray) -> np.ndarray:
    """Runs of equal period that overlap by a period or more are one run."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    start, end, period = runs.T
    group = np.cumsum(np.diff(period, prepend=period[0]) != 0) * (end.max() + 1)  # keeps periods apart
    reached = np.maximum.accumulate(end + group)
    new = np.append(True, (start + group)[1:] + period[1:] > reached[:-1])
    firsts = np.flatnonzero(new)
    merged = np.stack([start[firsts], np.maximum.reduceat(end, firsts), period[firsts]], axis=1)
    return merged[np.lexsort((merged[:, 2], merged[:, 0]))]


def word_runs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """(start, end, period) of all runs in texts laid side by side, by start and then period."""
    names, spans = grammar(words, texts)
    _, once = np.unique(names, return_index=True)
    once = once[(spans[2] - spans[0])[once] >= SHORTEST]
    symbol, runs = _runs_across(words, tuple(c[once] for c in spans))
    # Each run moves along to every place of its symbol.
    order = np.argsort(names, kind="stable")
    low = np.searchsorted(names, names[once[symbol]], sorter=order)
    times = np.searchsorted(names, names[once[symbol]], side="right", sorter=order) - low
    run = np.repeat(np.arange(len(runs)), times)
    place = order[np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)]
    shift = spans[0][place] - spans[0][once[symbol]][run]
    return _merged(np.stack([runs[run, 0] + shift, runs[run, 1] + shift, runs[run, 2]], axis=1))


RESULT = pa.struct([("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                    ("collapsed", pa.string())])


def _described(texts: list[list[bytes]]) -> list[dict]:
    """Runs of each text, and its words without the repetitions."""
    index: defaultdict[bytes, int] = defaultdict()
    index.default_factory = index.__len__
    starts = np.cumsum([0, *map(len, texts)])
    words = np.fromiter((index[w] for t in texts for w in t), dtype=np.int64, count=int(starts[-1]))
    runs = word_runs(words, starts[:-1][np.diff(starts) > 0])
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    cuts = np.searchsorted(runs[:, 0], starts)
    rows = []
    for i, text in enumerate(texts):
        own = runs[cuts[i]:cuts[i + 1]]
        left = compress(text, kept[starts[i]:starts[i + 1]].tolist()) if len(own) else text
        rows.append({"runs": [{"start": s - int(starts[i]), "length": e - s, "period": p} for s, e, p in own.tolist()],
                     "collapsed": b" ".join(left).decode()})
    return rows


def periodic_runs(text: Column) -> Column:
    """Struct of ``runs``, an array of (start, length, period) in words, and ``collapsed``, the text without repetitions.

    Words are separated by ASCII white space.  A run repeats its smallest
    period at least four times, has at least six words and is as long as it
    can be; runs of different periods may overlap.  ``collapsed`` keeps the
    first period of each run, and joins the kept words by single spaces.

    Null and empty texts, and those of white space, have no runs and collapse
    to an empty text.  Every row is judged on its own, so repeated rows get
    equal results.  Texts of any length are read whole: a task holds one
    batch of rows, and compresses about ``BLOCK_WORDS`` words at a time, or a
    single longer text.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows, waiting, size = [], [], 0
            for value in batch:
                waiting.append((value.as_py() or b"").split())
                size += len(waiting[-1])
                if size >= BLOCK_WORDS:
                    rows += _described(waiting)
                    waiting, size = [], 0
            yield pa.array(rows + _described(waiting), RESULT)

    return found(text.cast("binary"))

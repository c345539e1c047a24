"""Suffix arrays of many short texts at once, by grouping suffixes on their Lyndon prefixes.

The construction is linear and has two phases.  The first sorts suffixes
into groups of equal Lyndon prefix: groups are taken from the highest down,
and the suffixes that precede a group's members (their nearest smaller
suffix to the left) move up behind their old group, further up the more
members they precede.  The second phase walks the order as it emerges and
puts each suffix on the first free place of its group.  Neither phase renames
suffixes or recurses.

Every step is one numpy operation over all texts, so the cost per step is
shared.  Texts should therefore be short and many.
"""

from __future__ import annotations

import numpy as np


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All integers of the half-open ranges, range after range."""
    lengths = stops - starts
    ends = np.cumsum(lengths, dtype=np.int32)
    return np.repeat(stops - ends, lengths) + np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)


def suffix_arrays(symbols: np.ndarray) -> np.ndarray:
    """Suffix arrays of texts laid side by side, each closed by a 0 that occurs nowhere else in it.

    The result has the length of ``symbols``.  The part that belongs to a
    text lists the positions (in ``symbols``) of its suffixes in ascending
    order.  Texts do not influence each other.
    """
    # A closing symbol in front gives the first text a left neighbour like all others.
    text = np.append(0, symbols).astype(np.int32)
    ends = np.flatnonzero(text == 0).astype(np.int32) + 1
    bases, ends = ends[:-1], ends[1:]
    group, before, sizes = _lyndon_groups(text, bases, ends)
    return _emit(text, bases, ends, group, before)[1:] - 1


def _lyndon_groups(text: np.ndarray, bases: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First phase: the first place of each suffix's group, the previous smaller suffix, and group sizes."""
    n = len(text)
    owner = np.zeros(n, dtype=np.int64)
    owner[bases] = 1
    key = np.cumsum(owner) * (text.max() + 1) + text
    order = np.argsort(key, kind="stable").astype(np.int32)  # suffixes by place
    place = np.empty(n, dtype=np.int32)
    place[order] = np.arange(n)
    firsts = np.flatnonzero(np.diff(key[order], prepend=-1)).astype(np.int32)
    sizes, group = np.zeros(n, dtype=np.int32), np.empty(n, dtype=np.int32)
    sizes[firsts] = np.diff(np.append(firsts, n))
    group[order] = np.repeat(firsts, sizes[firsts])
    first_by_end = np.zeros(n + 1, dtype=np.int32)
    first_by_end[firsts + sizes[firsts]] = firsts
    before = np.zeros(n, dtype=np.int32)
    moving = np.zeros(n, dtype=bool)
    at = ends
    while True:
        going = at > bases + 1  # the closing symbol has the first place
        if not going.all():
            at, bases = at[going], bases[going]
        if not len(at):
            return group, before, sizes
        starts = first_by_end[at]
        members = order[_ranges(starts, at)]
        own = group[members]
        left = members - 1
        higher = np.flatnonzero(group[left] > own)
        while len(higher):
            left[higher] = before[left[higher]]
            higher = higher[group[left[higher]] > own[higher]]
        before[members] = left
        equal = np.flatnonzero(group[left] == own)
        while len(equal):  # neighbours in the same group share their previous smaller suffix
            before[members[equal]] = before[before[members[equal]]]
            equal = equal[group[before[members[equal]]] == own[equal]]
        at = starts
        moved, count = np.unique(before[members], return_counts=True)
        inside = text[moved] != 0
        moved, count = moved[inside], count[inside]
        if not len(moved):
            continue
        sort = np.lexsort((count, group[moved]))
        moved, count = moved[sort], count[sort]
        old = group[moved]
        edges = np.flatnonzero(np.diff(old, prepend=-1))
        lengths = np.diff(np.append(edges, len(old))).astype(np.int32)
        buckets = old[edges]
        stops = buckets + sizes[buckets]
        target = _ranges(stops - lengths, stops)
        moving[moved] = True
        pushed = order[target]
        pushed = pushed[~moving[pushed]]
        moving[moved] = False
        from_places = place[moved]
        free = from_places[from_places < np.repeat(stops - lengths, lengths)]
        order[free], place[pushed] = pushed, free
        order[target], place[moved] = moved, target
        sizes[buckets] -= lengths
        left_over = sizes[buckets] > 0
        first_by_end[(stops - lengths)[left_over]] = buckets[left_over]
        new = np.flatnonzero((np.diff(old, prepend=-1) != 0) | (np.diff(count, prepend=-1) != 0))
        new_sizes = np.diff(np.append(new, len(old)))
        sizes[target[new]] = new_sizes
        first_by_end[target[new] + new_sizes] = target[new]
        group[moved] = np.repeat(target[new], new_sizes)


def _emit(text: np.ndarray, bases: np.ndarray, ends: np.ndarray, group: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Second phase: the suffixes of each text in order."""
    result = np.zeros(len(text), dtype=np.int32)
    free = np.arange(len(text), dtype=np.int32)  # first free place of the group that starts here
    placed = text == 0
    result[bases] = ends - 1
    at, stops = bases.copy(), ends
    suffix = ends - 2
    while len(at):
        fits = ~placed[suffix]
        now = suffix[fits]
        slot = free[group[now]]
        free[group[now]] += 1
        result[slot] = now
        placed[now] = True
        suffix[fits] = before[now]
        waits = ~fits
        at[waits] += 1
        done = at >= stops
        if done.any():
            at, stops, suffix, waits = at[~done], stops[~done], suffix[~done], waits[~done]
        suffix[waits] = result[at[waits]] - 1
    return result

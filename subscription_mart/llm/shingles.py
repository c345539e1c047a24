"""Word shingles of texts as 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z in
lower case.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

SHINGLE_WORDS = 5
LOWER = bytes(range(256)).lower()

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order."""
    return np.fromiter(map(xxh64_intdigest, (text or "").encode().translate(LOWER).split()), dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Hash of each run of five words, in text order; a text with one to four words is one shingle."""
    words = word_hashes(text)
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return words
    count = len(words) - width + 1
    total = words[:count] + np.uint64(width)
    for k in range(1, width):
        total *= _FACTOR
        total += words[k:k + count]
    return mixed(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return distinct(shingles(text))

"""Byte-pair encoding and decoding of text columns with an existing byte-level vocabulary.

A task does not encode word by word.  It lays all new words of a block of
texts side by side and keeps an index from each mergeable pair to all
positions where it occurs.  The pairs are taken in ascending rank, each
merge is applied at all its positions at once, and the pairs that arise
next to them join the index.  A merge can only create pairs of higher
rank, so this gives every word the tokens it would get on its own.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from subscription_mart.llm.shingles import distinct

# How byte-level vocabularies split text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Characters encoded at once, positions looked up at once, and texts returned at once.
BLOCK_CHARS, INDEXED, RETURNED = 1 << 24, 1 << 18, 200

_END, _MERGED = -1, -2


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenBytes(dict):
    """Bytes of each token id; unknown ids have none."""

    def __missing__(self, token: int) -> bytes:
        return b""


@dataclass(frozen=True)
class BytePairVocabulary:
    token_bytes: TokenBytes
    special: dict[str, int]
    byte_ids: np.ndarray  # id of each single byte
    merges: np.ndarray  # by rank: left id, right id, merged id
    pair_keys: np.ndarray  # sorted left * size + right
    pair_ranks: np.ndarray
    size: int

    @classmethod
    def read(cls, path: str) -> BytePairVocabulary:
        """Read a tokenizer file (JSON with a byte-level BPE model and no normalizer)."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, alphabet = spec["model"]["vocab"], byte_alphabet()
        token_bytes = TokenBytes({i: bytes(alphabet[c] for c in token) for token, i in vocab.items()
                                  if set(token) <= alphabet.keys()})
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        token_bytes.update({i: token.encode() for token, i in special.items()})
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], dtype=np.int64).reshape(-1, 3)
        size = max(token_bytes) + 1
        keys = merges[:, 0] * size + merges[:, 1]
        order = np.argsort(keys, kind="stable")
        letters = {b: c for c, b in alphabet.items()}
        return cls(token_bytes, special, np.array([vocab[letters[b]] for b in range(256)], dtype=np.int32), merges, keys[order], order, size)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, -1 where the pair does not merge."""
        keys = np.where(right >= 0, left.astype(np.int64) * self.size + right, -1)
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[found] == keys, self.pair_ranks[found], -1)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as packed 32-bit integers."""
        if not words:
            return []
        raw = [w.encode() for w in words]
        ends = np.cumsum([len(w) + 1 for w in raw]) - 1
        ids = self.byte_ids.take(np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8))
        ids[ends] = _END
        after, before = np.arange(1, len(ids) + 1, dtype=np.int32), np.arange(-1, len(ids) - 1, dtype=np.int32)
        positions: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            at = at[ids[at] >= 0]
            ranks = self._ranks(ids[at], ids[after[at]])
            order = np.argsort(ranks, kind="stable")
            order = order[np.searchsorted(ranks[order], 0):]
            ranks, at = ranks[order], at[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, start, stop in zip(ranks[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(at)]):
                if rank not in positions:
                    heapq.heappush(active, rank)
                positions[rank].append(at[start:stop])

        for start in range(0, len(ids) if len(self.merges) else 0, INDEXED):
            index(np.arange(start, min(start + INDEXED, len(ids)), dtype=np.int32))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            at = distinct(np.concatenate(positions.pop(rank)))
            at = at[(ids[at] == left) & (ids[after[at]] == right)]
            if left == right and len(at):  # in a run of one symbol, every second position merges
                breaks = np.flatnonzero(np.append(True, after[at[:-1]] != at[1:]))
                in_run = np.arange(len(at)) - np.repeat(breaks, np.diff(np.append(breaks, len(at))))
                at = at[in_run % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            ids[at], ids[gone] = merged, _MERGED
            after[at] = after[gone]
            before[after[at]] = at
            index(np.concatenate([before[at], at]))
        tokens = ids[ids != _MERGED]
        stops = (4 * np.flatnonzero(tokens == _END)).tolist()
        packed = tokens.astype(np.int32).tobytes()
        return [packed[start:stop] for start, stop in zip([0, *(s + 4 for s in stops[:-1])], stops)]

    def _words(self, text: str | None) -> Iterable[str]:
        """Words of a text; special tokens count as words of their own."""
        if not text:
            return []
        if not any(token in text for token in self.special):
            return WORDS.findall(text)
        by_length = sorted(self.special, key=len, reverse=True)
        parts = regex.split("(" + "|".join(map(regex.escape, by_length)) + ")", text)
        return [*chain.from_iterable([p] if p in self.special else WORDS.findall(p) for p in parts)]

    def encode_texts(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__  # each new word gets the next number

        def encoded(block: list[np.ndarray]) -> Iterator[np.ndarray]:
            tokens = self.encode_words(list(numbers))
            for token in self.special.keys() & numbers.keys():
                tokens[numbers[token]] = np.int32(self.special[token]).tobytes()
            for words in block:
                yield np.frombuffer(b"".join(map(tokens.__getitem__, words.tolist())), dtype=np.int32)

        block, size = [], 0
        for text in texts:
            block.append(np.fromiter(map(numbers.__getitem__, self._words(text)), dtype=np.int32))
            size += len(text or "")
            if size >= BLOCK_CHARS:
                yield from encoded(block)
                numbers.clear()
                block, size = [], 0
        yield from encoded(block)

    def decoded(self, ids: np.ndarray) -> str:
        """Text of token ids.  Unknown ids are skipped; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def add_tokens(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``token_ids`` (array<int>) and ``decoded``, the text that these ids decode to.

        Null and empty texts have no ids and decode to empty text.  Existing
        columns of these names are replaced.
        """
        vocabulary, rows = self, docs.drop(*({"token_ids", "decoded"} - {text}))
        kept = [c for c in rows.columns if c not in ("token_ids", "decoded")]

        def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                encoded = vocabulary.encode_texts(t.as_py() for t in batch.column(text))
                for start in range(0, len(batch), RETURNED):
                    part = batch.select(kept).slice(start, RETURNED)
                    ids = list(islice(encoded, len(part)))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(map(vocabulary.decoded, ids), pa.string())],
                        names=[*kept, "token_ids", "decoded"])

        schema = StructType([rows.schema[c] for c in kept]).add("token_ids", ArrayType(IntegerType())).add("decoded", StringType())
        return rows.mapInArrow(tokenized, schema)

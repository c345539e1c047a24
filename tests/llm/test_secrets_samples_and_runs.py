"""Secret search, importance resampling and periodic runs against plain Python versions, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from subscription_mart.llm.importance import resample
from subscription_mart.llm.periodic import grammar, periodic_runs, word_runs
from subscription_mart.llm.secrets import find_secrets

# Column names that clash with those of the operators.
DOCS = "doc_id long, text string, source string, rank string, row string, found string"
ODD_TEXTS = [None, "", " \n\t ", "one", "été ÀB " * 30, "x" * 5000]


def documents(spark, texts, sources=None):
    rows = [(i, t, sources[i] if sources else "a/b", "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


# ------------------------------------------------------------------ secrets (all credentials are made up for the tests)

COPIED, LIVE, KEY = "hunter2-example", "Zq8Kd02LmXw7TbN4cVy1Rp5", "AKIA" + "Q7" * 8
SECRETS = [
    f'été password = "{COPIED}" and more', f"PassWord:{COPIED}", f"api_key='{COPIED}'", f"left {LIVE} right",
    f"token={LIVE} {KEY}", "secret: short", "secret:token:abcdefgh", "a" * 23, "0123456789abcdef" * 2 + "g" + "f" * 24,
    f"{KEY}x {KEY}", "Common9String8That7Many6Hold", "Common9String8That7Many6Hold", "Common9String8That7Many6Hold",
    "plainwordwithoutanydigitsinside", *ODD_TEXTS, "token=" + "b" * 40, "token=" + "b" * 40,
]
SOURCES = [None if i == 8 else f"owner{i}/repository" for i in range(len(SECRETS))]


def base_places(text):
    text = text or ""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    return sorted([(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
                  + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
                  + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def secrets_of(docs):
    found = find_secrets(docs, F.col("source"), F.substring_index("source", "/", 1))
    return {r.doc_id: r.secrets for r in found.collect()}


def test_secrets_of_the_three_sure_kinds_equal_a_plain_search(spark):
    got = secrets_of(documents(spark, SECRETS, SOURCES))
    kinds = ["assign", "access", "hex"]
    assert {i: [(s.start, kinds.index(s.kind), s.end) for s in own if s.kind in kinds] for i, own in got.items()} == {
        i: base_places(t) for i, t in enumerate(SECRETS)}


def test_owners_separate_copied_examples_from_live_secrets(spark):
    got = secrets_of(documents(spark, SECRETS, SOURCES))
    assert [(s.owners, s.repositories, s.live) for s in got[0]] == [(3, 3, False)]
    assert [(s.kind, s.start, s.end, s.owners, s.live) for s in got[3]] == [("opaque", 5, 5 + len(LIVE), 2, True)]
    assert [s.kind for s in got[4]] == ["assign", "access"]  # the opaque value lies in the assigned one
    assert got[10] == got[11] == got[12] == [] and got[13] == []
    assert [s.owners for s in got[8]] == [0, 0]  # no known owner
    assert find_secrets(documents(spark, SECRETS[:1]).limit(0), F.col("source"), F.col("source")).count() == 0


# ------------------------------------------------------------------ resampling

def features(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(found), [crc32(f.encode()) % 10000 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]


def test_resampled_documents_equal_a_plain_version(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["Alpha", "beta,", "gamma", "delta-3", "ömega"], k=rng.randint(1, 60))) for _ in range(80)]
    texts += [*ODD_TEXTS, texts[0], texts[0]]
    target = ["alpha beta", "alpha alpha beta", None]
    source_counts = Counter(b for t in texts for b in features(t)[1])
    target_counts = Counter(b for t in target for b in features(t)[1])
    source_all, target_all = sum(source_counts.values()) + 10000, sum(target_counts.values()) + 10000
    expected = {}
    for i, text in enumerate(texts):
        n, found = features(text)
        gains = [math.floor(1000 * math.log((target_counts[b] + 1) * source_all / ((source_counts[b] + 1) * target_all)))
                 for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        u = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        expected[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None]
    eligible = sorted((i for i in expected if expected[i][0] >= 20), key=lambda i: (-expected[i][3], i))
    for rank, i in enumerate(eligible[:25 * len(eligible) // 100], 1):
        expected[i][4] = rank
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: list(r)[1:] for r in resample(documents(spark, texts), wanted).collect()}
    assert got == expected
    assert resample(documents(spark, texts).limit(0), wanted).count() == 0


def test_repeated_and_missing_ids_are_all_ranked(spark):
    docs = documents(spark, ["word " * 30] * 12).withColumn("doc_id", F.when(F.col("doc_id") > 3, 5))
    rows = resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, 13))


# ------------------------------------------------------------------ periodic runs

def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            run = words[start:i + period]
            if len(run) >= max(6, 4 * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.append((start, len(run), period))
            i += 1 if i == start else 0
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts(rng, count):
    texts = []
    for _ in range(count):
        words, letters = [], "abcdefgh"[:rng.choice([1, 2, 3, 8])]
        while len(words) < rng.randint(0, 80):
            words += rng.choices(letters, k=rng.randint(1, 9)) * rng.choice([1, 1, 2, 4, 5, 9])
        texts.append(words)
    return texts


def test_runs_equal_a_plain_search():
    rng = random.Random(2)
    for _ in range(300):
        texts = looping_texts(rng, rng.randint(1, 6))
        starts = np.cumsum([0, *map(len, texts)])
        expected = [(s + at, s + at + n, p) for at, t in zip(starts.tolist(), texts) for s, n, p in plain_runs(t)]
        words = np.array([ord(w) for t in texts for w in t], dtype=np.int64)
        assert [tuple(r) for r in word_runs(words, starts[:-1][np.diff(starts) > 0]).tolist()] == expected


def test_equal_symbols_stand_for_equal_words():
    rng = random.Random(5)
    words = np.array(rng.choices(range(4), k=3000))
    names, (starts, middles, ends) = grammar(words, np.array([0, 1700]))
    content = {}
    for name, start, middle, end in zip(names.tolist(), starts, middles, ends):
        assert start < middle < end and content.setdefault(name, words[start:end].tobytes()) == words[start:end].tobytes()
    assert len(content) < len(names)
    assert sorted((ends - starts).tolist())[-2:] == [1300, 1700]  # one root for each text


def test_periodic_runs_of_texts(spark):
    texts = [" ".join(t) for t in looping_texts(random.Random(9), 30)]
    texts += [*ODD_TEXTS, texts[1], "start " + "Do it\nagain " * 20000 + "end"]
    rows = documents(spark, texts).select("doc_id", periodic_runs(F.col("text")).alias("found")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = plain_runs(words) if len(words) < 1000 else [(1, 60000, 3)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.found.runs] == runs
        assert r.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert documents(spark, texts).limit(0).select(periodic_runs(F.col("text"))).count() == 0

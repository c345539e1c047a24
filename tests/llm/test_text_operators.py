"""Text operators against brute-force versions and known outcomes, on small tables made up for the tests."""

from __future__ import annotations

import gc
import hashlib
import os
import random
import weakref
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_one_of_near_copies
from subscription_mart.llm.bpe import BytePairVocabulary
from subscription_mart.llm.components import connected_components
from subscription_mart.llm import decontamination, repeats, similarity_join, toxicity
from subscription_mart.llm.decontamination import ItemIndex, add_contained_items
from subscription_mart.llm.language import UNKNOWN, fit_language_model
from subscription_mart.llm.pages import PageModel, consistent_choice, fit_page_model
from subscription_mart.llm.quality import describe, fit_quality_model, isotonic, text_statistics
from subscription_mart.llm.repeats import LENGTH, remove_repeats
from subscription_mart.llm.sharding import assign_shards
from subscription_mart.llm.similarity_join import similar_groups
from subscription_mart.llm.suffixes import suffix_arrays
from subscription_mart.llm.toxicity import fit_toxicity_model, word_buckets
from subscription_mart.llm.vectors import near_copies

DOCS = "doc_id long, text string, n long, size string, component string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    """Documents with two columns whose names clash with columns of the operators."""
    return spark.createDataFrame([(i, t, -1, "x", "y") for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [words(rng, 120) for _ in range(12)]
    edited = [" ".join(w if i % 61 else "changed" for i, w in enumerate(t.split())) for t in base[:6]]
    passage = words(rng, 70)
    shared = [f"{words(rng, 30)} {passage} {words(rng, 200)}" for _ in range(5)]
    return [*base, *edited, base[0], base[0].upper(), *shared, None, "", "  \n ", "one two", "one two", "été " * 150,
            "ab" * 400, words(rng, 20000)]


def shingle_sets(texts):
    found = []
    for t in texts:
        w = (t or "").encode().lower().split()
        found.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    return found


def test_similar_groups_equal_all_pairs(spark, texts):
    sets = shingle_sets(texts)
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert similar_groups(documents(spark, texts).limit(0)).count() == 0


def test_similar_groups_among_many_edits_of_a_few_texts(spark):
    rng = random.Random(12)
    bases = [words(rng, n).split() for n in (30, 45, 60)]
    edits = []
    for _ in range(240):  # most edits of a text are too far apart to link, some are not
        text = list(rng.choice(bases))
        for at in rng.sample(range(len(text)), rng.randint(1, 2)):
            text[at] = rng.choice("xyz")
        edits.append(" ".join(text))
    sets = shingle_sets(edits)
    group = list(range(len(edits)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    got = {r.doc_id: r.component_id for r in similar_groups(documents(spark, edits)).collect()}
    assert got == {i: root(i) for i in range(len(edits))} and len(set(got.values())) > 10


def test_leading_shingles_are_shuffled_in_packs(spark):
    rng = random.Random(8)
    docs = documents(spark, [words(rng, 404) for _ in range(150)]).coalesce(1)
    leading = similarity_join._leading_shingles(docs, np.ones(similarity_join.COUNTERS), 75)
    rows, shingles, first = leading.select(
        F.size("entries").alias("n"), F.expr("size(filter(entries, e -> e % 2 != 0))").alias("first")).agg(
        F.count("*"), F.sum("n"), F.sum("first")).first()
    assert (shingles, first) == (150 * 125, 150 * 101) and rows <= 1 << similarity_join.BUCKET_BITS


def test_sets_of_long_texts_that_are_far_from_similar_are_not_read(spark, monkeypatch):
    rng = random.Random(5)
    passage = words(rng, 3000)
    texts = [f"{passage} {words(rng, 1000)}" for _ in range(2)]  # 60 % of their shingles are shared
    counted, store = [], similarity_join.stored

    def watched(df, name):
        table = store(df, name)
        if name == "shingle-fragments":
            counted.append(table.count())
        return table

    monkeypatch.setattr(similarity_join, "stored", watched)
    assert sorted(r.component_id for r in similar_groups(documents(spark, texts)).collect()) == [0, 1]
    assert counted and not any(counted)


def test_one_of_near_copies_is_kept_when_files_are_split_anew(spark, texts, scratch):
    documents(spark, [*texts[:12], *texts[:12]]).repartition(6, "doc_id").write.parquet(f"{scratch}/documents")
    kept = keep_one_of_near_copies(spark, spark.read.parquet(f"{scratch}/documents"), scratch)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # as if most cores had gone
    try:
        assert sorted(r.text for r in kept.collect()) == sorted(texts[:12])
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def assert_repeats_removed(spark, texts):
    """Every byte inside a string that occurs twice is gone, and nothing else, by a count of all strings."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    got = {r.doc_id: r for r in remove_repeats(documents(spark, texts)).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d), dtype=bool)
        for at in range(len(d) - LENGTH + 1):
            if seen[d[at:at + LENGTH]] > 1:
                gone[at:at + LENGTH] = True
        assert bytes(got[i].kept) == np.frombuffer(d, dtype=np.uint8)[~gone].tobytes()
        assert (got[i].n_bytes, got[i].n_removed) == (len(d), gone.sum())
        assert got[i].n_spans == np.count_nonzero(np.diff(gone, prepend=False) & gone)


def test_removed_passages_equal_brute_force(spark, texts):
    assert_repeats_removed(spark, texts)
    assert remove_repeats(documents(spark, texts).limit(0)).count() == 0


def test_phrases_in_very_many_different_surroundings(spark):
    """Phrases just below, at and above the length that counts, met by chance in longer common runs."""
    rng = random.Random(8)
    near = [words(rng, 1) for _ in range(6)]
    texts = []
    for length in (90, 150, 188, 197, 199, 200, 260):
        phrase = words(rng, 80)[:length]
        texts += [f"{words(rng, 30)} {' '.join(rng.choices(near, k=2))} {phrase} {' '.join(rng.choices(near, k=2))} {words(rng, 30)}"
                  for _ in range(60)]
    assert_repeats_removed(spark, [*texts, texts[0], f"{texts[70]} {texts[70]}"])


def test_repeats_are_found_through_the_order_of_suffixes(monkeypatch):
    rng = random.Random(9)
    shared = words(rng, 60).encode()
    group = [b"a" + shared, b"b" + shared, words(rng, 60).encode()]
    expected = [list(range(1, len(shared) - LENGTH + 2))] * 2 + [[]]
    assert [list(found) for found in repeats.repeated_strings([group])[0]] == expected
    monkeypatch.setattr(repeats, "suffix_arrays", lambda symbols: np.arange(len(symbols)))  # as they stand in the text
    assert [list(found) for found in repeats.repeated_strings([group])[0]] != expected


def test_suffix_arrays_equal_sorted_suffixes():
    rng = random.Random(1)
    texts = [[rng.randint(1, rng.choice([1, 2, 9])) for _ in range(rng.randint(0, 60))] + [0] for _ in range(80)]
    expected, start = [], 0
    for t in texts:
        expected += [start + i for i in sorted(range(len(t)), key=lambda i: t[i:])]
        start += len(t)
    assert suffix_arrays(np.array([c for t in texts for c in t])).tolist() == expected


def test_contained_items(spark, texts, monkeypatch):
    items = spark.createDataFrame([(1, " ".join(texts[1].split()[20:50])), (2, words(random.Random(77), 40)), (3, None), (4, ""),
                                   (5, "one two"), (6, " ".join(texts[-1].split()[9000:9025])), (6, " ".join(texts[-1].split()[9000:9025]))],
                                  "item_id long, text string")
    docs = documents(spark, texts)
    rows = add_contained_items(docs, items).select("doc_id", F.explode("contained").alias("m")).collect()
    found = {(r.doc_id, r.m.item_id) for r in rows}
    pairs = {(d, i) for i, item in zip([1, 5, 6], shingle_sets([" ".join(texts[1].split()[20:50]), "one two",
                                                                " ".join(texts[-1].split()[9000:9025])]))
             for d, own in enumerate(shingle_sets(texts)) if len(item & own) >= 0.75 * len(item)}
    assert found == pairs and len([r for r in rows if r.m.item_id == 6]) == 2

    built = []

    def build(*args):
        gc.collect()
        assert not any(index() for index in built)  # the one before is gone
        index = ItemIndex(*args)
        built.append(weakref.ref(index))
        return index

    monkeypatch.setattr(decontamination, "ItemIndex", build)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 150)
    again = add_contained_items(docs, items)
    assert len(built) > 3 and again.columns == [*docs.columns, "contained"] and again.count() == len(texts)
    assert sorted(again.select("doc_id", F.explode("contained")).collect()) == sorted(rows)
    assert add_contained_items(docs, items.limit(0)).where(F.size("contained") > 0).count() == 0
    assert add_contained_items(docs.limit(0), items).count() == 0


def test_tokens_equal_the_tokenizers_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    odd = [*texts[:-1], "aaaaaaaaaaaaa  \n\n\t x<|endoftext|>y 12345 it's 🙂🙂 ÿ 　z", "<|endoftext|>"]
    rows = BytePairVocabulary.read(path).add_tokens(documents(spark, odd)).collect()
    for r in rows:
        ids = reference.encode(odd[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == reference.decode(ids, skip_special_tokens=False)
    assert len(rows) == len(odd)


def test_shards_are_even_contiguous_and_gapless(spark, texts):
    docs = documents(spark, texts * 4)
    size = F.octet_length("text") + 16
    rows = assign_shards(docs.select("doc_id", "size", size.alias("bytes")), F.col("bytes"), 5).collect()
    totals = Counter()
    for r in rows:
        totals[r.shard] += r.size
    largest = max(r.size for r in rows)
    assert len(rows) == 4 * len(texts) and set(totals) == set(range(5))
    assert max(totals.values()) - min(totals.values()) <= 2 * largest
    for shard in totals:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert assign_shards(docs.limit(0).select("doc_id"), F.lit(1), 5).count() == 0


def test_near_copies_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    near = base[:10] + rng.normal(scale=0.03, size=(10, 16))
    vectors = [v.tolist() for v in np.vstack([base, near, near + 0.02, base[:3], 5 * base[:2]])]
    labels = [i % 2 for i in range(30)] + [i % 2 for i in range(10)] * 2 + [0, 1, 0, 0, 1]
    odd = [(None, 0), ([0.0] * 16, 0), ([float("nan")] * 16, 0), ([None] * 16, 0), (vectors[0], None), ([], 1), ([1.0], 1)]
    rows = [(i, v, label) for i, (v, label) in enumerate([*zip(vectors, labels), *odd])]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels) & ~np.eye(len(unit), dtype=bool)
    group = np.arange(len(unit))
    for _ in group:
        group = np.minimum(group, np.where(linked, group, len(group)).min(axis=1))
    expected = {i: (int(linked[i].sum()), int(g), i == g) for i, g in enumerate(group)}
    assert got == expected | {i: (0, i, True) for i in range(len(vectors), len(rows))}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_language_model_separates_alphabets(spark):
    rng = random.Random(3)
    rows = [("".join(rng.choices("abcde ", k=80)), "aa") for _ in range(40)] + [("".join(rng.choices("defgh ", k=80)), "hh") for _ in range(40)]
    model = fit_language_model(spark.createDataFrame([*rows, (None, "aa"), ("", "hh"), ("abc", None)], "text string, lang string"))
    asked = spark.createDataFrame([("abba cab",), ("fegh hgf",), (None,), ("",), ("12 !",), ("abc" * 700_000,)], "text string")
    got = [r.p for r in asked.select(model.predict(F.col("text")).alias("p")).collect()]
    assert [p.lang for p in got] == ["aa", "hh", UNKNOWN, UNKNOWN, UNKNOWN, "aa"] and all(0 <= p.score <= 1 for p in got)
    untrained = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert asked.select(untrained.predict(F.col("text")).alias("p")).first().p.lang == UNKNOWN


def test_quality_model_scores_held_out_texts(spark):
    rng = random.Random(6)
    good = [words(rng, rng.randint(30, 90)).capitalize() + "." for _ in range(120)]
    bad = [" !! ".join(words(rng, rng.randint(30, 90)).upper().split()) for _ in range(60)]  # made-up shouted junk
    rows = [(t, 1, i % 4) for i, t in enumerate(good)] + [(t, 0, i % 4) for i, t in enumerate(bad)] + [(None, 0, 1), ("", None, 1)]
    described = spark.createDataFrame(rows, "text string, quality int, part int").withColumn("statistics", describe(F.col("text")))
    model = fit_quality_model(described.where("part > 0"))
    scored = described.where("part = 0").select("quality", model.score(F.col("statistics")).alias("s")).collect()
    assert all((r.s >= 0.3) == (r.quality == 1) and 0 <= r.s <= 1 for r in scored)
    empty = fit_quality_model(described.limit(0))
    assert described.select(empty.score(F.col("statistics")).alias("s")).agg(F.max("s")).first()[0] <= 1


def test_character_kinds_of_all_alphabets():
    text = "漢字 かな 한국어 𠀀 Ａ１ 🙂　é!"
    letters, upper, digits, spaces = text_statistics(text)[1:5]
    n, alpha = len(text), sum(map(str.isalpha, text))
    assert (letters, upper, digits, spaces) == (alpha / n, 1 / alpha, 1 / n, sum(map(str.isspace, text)) / n)
    assert text_statistics("漢字かな한국어")[1] == 1


def test_isotonic_pools_violators():
    assert isotonic(np.array([1.0, 3.0, 2.0, 4.0]), np.array([1, 1, 3, 1])).tolist() == [1, 2.25, 2.25, 4]


def test_toxicity_model_finds_insults_in_held_out_texts(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        text = words(rng, 40).split()
        if i % 4 == 0:  # made-up insults
            text.insert(rng.randrange(40), rng.choice(["zonkhead", "zonkface", "blorkish"]))
        rows.append((i, " ".join(text), "xx", int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (400, None, "xx", 0), (401, "", None, 0)], "doc_id long, text string, lang string, toxic int")
    learning = docs.where("doc_id % 5 != 0")
    model = fit_toxicity_model(learning, learning.select("doc_id", "toxic"), fit_language_model(learning))
    held = docs.where("doc_id % 5 = 0").select("toxic", model.score(F.col("text")).alias("s")).collect()
    assert np.mean([(r.s >= 0.3) == (r.toxic == 1) for r in held]) > 0.95 and all(0 <= r.s <= 1 for r in held)
    # One very long text counts like all others, and so does a text more.
    long = spark.createDataFrame([(1001, "zonkhead " * 5000 + "grumbleton", "xx", 1)], docs.schema)
    more = fit_toxicity_model(learning.union(long), learning.union(long).select("doc_id", "toxic"), model.languages)
    row = word_buckets("grumbleton")[0, 0]
    assert more.network.embeddings[row, 0] > model.network.embeddings[row, 0]
    none = fit_toxicity_model(learning.limit(0), learning.select("doc_id", "toxic").limit(0), fit_language_model(learning))
    assert docs.select(none.score(F.col("text")).alias("s")).agg(F.max("s")).first()[0] == 0


def test_toxicity_model_learns_from_every_labelled_text(spark, monkeypatch):
    """Each of 13,000 short texts has a word of its own, and all of the training texts' words are learned."""
    monkeypatch.setattr(toxicity, "EPOCHS", 1)
    docs = spark.range(13_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"), F.lit("xx").alias("lang"),
                                      (F.col("id") % 2).cast("int").alias("toxic"))
    model = fit_toxicity_model(docs, docs.select("doc_id", "toxic"), fit_language_model(docs.limit(100)))
    training = [r.text for r in docs.where("pmod(xxhash64(doc_id), 4) != 0").collect()]
    untrained = toxicity.Network.start(np.zeros(toxicity.BUCKETS), seed=5).embeddings
    rows = np.array([word_buckets(t)[0, 0] for t in training])
    assert len(rows) > 9_500 and (model.network.embeddings[rows] != untrained[rows]).any(axis=1).all()


PAGE = """<html><head><title>t</title><script>var a = "</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="ad">Buy &amp; save</div><article><h1>News {n}</h1><p>First   <b>bold</b>&nbsp;words, and more of them.<br>Next
<p>Second &lt;part&gt; with a longer sentence, which goes on.</article><div class="comments"><p>Nice one</div><footer>&copy; x</footer>"""


def test_page_texts(spark):
    rows = [(i, PAGE.format(n=i)) for i in range(40)] + [(40, None), (41, ""), (42, "<"), (43, "<p " * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = {r.page_id: r.text for r in pages.select("page_id", fit_page_model(pages).extract(F.col("html")).alias("text")).collect()}
    for i in range(40):
        assert got[i] == f"News {i}\nFirst bold words, and more of them. Next\nSecond <part> with a longer sentence, which goes on."
    assert got[40] == got[41] == ""
    assert fit_page_model(pages, max_page_bytes=100) == PageModel(None)
    assert fit_page_model(pages.limit(0)) == PageModel(None)


def test_an_svg_that_closes_itself_hides_no_text():
    pages = ["<p>One<svg class='x'/> two</p><p>three", "<p>One<svg/> two<svg><text>no</text></svg></p><p>three"]
    assert PageModel(None).texts(pages) == ["One two\nthree"] * 2


def test_an_svg_inside_an_svg_is_hidden_as_well():
    page = "<p>One<svg><g/><svg class='x'><text>no</text></svg><text>nor this</text></SVG > two<script>'<svg>'</script></p><p>three"
    assert PageModel(None).texts([page]) == ["One two\nthree"]


def test_page_model_learns_from_the_few_pages_that_mark_their_article(spark):
    plain = "<html><body class='has-sidebar'><p>Only text {n}</body></html>"
    rows = [(i, PAGE.format(n=i) if i % 50 == 0 else plain.format(n=i)) for i in range(1000)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    few = pages.where("page_id % 50 = 0")
    learned, expected = fit_page_model(pages, max_pages=10), fit_page_model(few, max_pages=10)
    assert learned.trees is not None and np.array_equal(learned.trees.value, expected.trees.value)
    unmarked = fit_page_model(pages.where("page_id % 50 != 0"), max_pages=10)
    assert unmarked == PageModel(None) and unmarked.texts([rows[1][1]]) == ["Only text 1"]


def test_kept_nodes_have_kept_parents():
    parent, levels = np.array([0, 0, 1, 1, 0]), [np.array([2, 3]), np.array([1, 4])]
    kept = consistent_choice(np.array([0.0, -1.0, 5.0, -5.0, -2.0]), parent, levels)
    assert kept.tolist() == [True, True, True, False, False]
    assert consistent_choice(np.array([0.0, -9.0, 5.0, -5.0, 2.0]), parent, levels).tolist() == [True, False, False, False, True]


def test_digest_of_nothing(spark):
    """An empty text has no tokens; its digests are those of empty strings."""
    vocabulary = BytePairVocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    row = vocabulary.add_tokens(documents(spark, [None])).select(F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("d")).first()
    assert row.d == hashlib.sha256(b"").hexdigest()

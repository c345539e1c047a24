"""Each stage of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

# Columns whose names clash with those that operators use inside.
SCHEMA = "doc_id long, text string, lang string, n_chars long, kept string, n_removed long, _place string, document string, place long"


def sentence(rng, n):
    return " ".join("".join(rng.choices("aeinorstl", k=rng.randint(2, 8))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose with labels, junk, near copies, a shared passage, a benchmark leak, and odd rows."""
    rng = random.Random(21)
    path = str(tmp_path_factory.mktemp("corpus"))
    good = [" ".join(sentence(rng, 12) for _ in range(8)) for _ in range(60)]
    junk = ["$$$ 11111 >>> ### " * rng.randint(5, 40) for _ in range(60)]
    passage, item = sentence(rng, 70), sentence(rng, 30)
    texts = [*good, *junk, good[0], good[1] + " More.", f"{good[2][:300]} {passage} {good[3][300:]}",
             f"{good[4][:300]} {passage} {good[5][300:]}", f"{good[6][:400]} {item} {good[7][200:]}", None, "", " "]
    rows = [(i, t, None if i % 9 == 0 else "en", len(t or ""), "mine", -1, "x", "y", i) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[10]], SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts, passage


def documents(spark, folder):
    return spark.read.parquet(f"{folder[0]}/documents.parquet")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_bad_texts_go_and_good_ones_stay(spark, folder):
    left = by_id(corpus_pipeline.keep_good_texts(spark, documents(spark, folder), folder[0]))
    assert set(range(60)) <= set(left) and not set(range(60, 120)) & set(left)


def test_one_of_each_group_stays_with_all_its_columns(spark, folder):
    docs = documents(spark, folder)
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, folder[0])
    assert left.columns == docs.columns
    rows = [tuple(r) for r in left.collect()]
    assert set(rows) <= {tuple(r) for r in docs.collect()}
    ids = [r[0] for r in rows]
    assert ids.count(10) == 1 and (0 in ids) + (120 in ids) == 1 and (1 in ids) + (121 in ids) == 1
    assert {2, 3, 125, 126, 127} <= set(ids)


def test_passages_are_cut_and_other_columns_stay(spark, folder):
    docs, passage = documents(spark, folder), folder[2]
    left = corpus_pipeline.cut_repeated_passages(spark, docs.where("doc_id in (20, 122, 123, 125, 126)"), folder[0])
    assert left.columns == docs.columns
    rows = by_id(left)
    assert rows[20].text == folder[1][20] and rows[125].text is None and rows[126].text == ""
    for i in (122, 123):
        assert passage not in rows[i].text and rows[i].n_chars == len(rows[i].text) < len(folder[1][i]) - 200
        assert (rows[i].kept, rows[i].n_removed, rows[i]["_place"], rows[i].document, rows[i].place) == ("mine", -1, "x", "y", i)


def test_leaks_go(spark, folder):
    left = by_id(corpus_pipeline.drop_benchmark_leaks(spark, documents(spark, folder), folder[0]))
    assert set(range(len(folder[1]))) - set(left) == {124}


def test_tokens_equal_the_tokenizers_library(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = by_id(corpus_pipeline.encode_texts(spark, documents(spark, folder), folder[0]))
    for i, text in enumerate(folder[1]):
        assert rows[i].token_ids == library.encode(text or "", add_special_tokens=False).ids and rows[i].decodes


def test_whole_run_and_empty_tables(spark, folder):
    ids = [r.doc_id for r in corpus_pipeline.run(spark, folder[0]).collect()]
    assert len(ids) == len(set(ids)) and set(range(20, 60)) <= set(ids) and not {*range(60, 120), 124} & set(ids)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, folder).limit(0), folder[0]).count() == 0, name

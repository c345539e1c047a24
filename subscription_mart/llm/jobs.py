"""Jobs over a data folder: each reads whole tables and returns one row per document, page, vector or match."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_mart.llm.language import fit_language_model
from subscription_mart.llm.bpe import BytePairVocabulary
from subscription_mart.llm.decontamination import add_contained_items
from subscription_mart.llm.importance import resample
from subscription_mart.llm.pages import fit_page_model
from subscription_mart.llm.quality import QualityModel, describe, fit_quality_model
from subscription_mart.llm.repeats import remove_repeats
from subscription_mart.llm.secrets import OPAQUE, find_secrets
from subscription_mart.llm.sharding import assign_shards
from subscription_mart.llm.similarity_join import similar_groups
from subscription_mart.llm.text import fold, limit_batches, stored
from subscription_mart.llm.toxicity import fit_toxicity_model
from subscription_mart.llm.vectors import near_copies

ACCEPTED = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """One label per document; an id labelled twice counts as 1 if any of its labels is 1."""
    return (_table(spark, data_dir, "labels").where(F.col(label).isNotNull())
            .groupBy("doc_id").agg(F.max(label).alias(label)))


def learned_quality(spark: SparkSession, data_dir: str, described: DataFrame) -> QualityModel:
    """The quality model of the labelled documents outside the held-out fifth; ``described`` has their statistics."""
    learning = described.where(fold(F.col("doc_id"), 5) != 0)
    return fit_quality_model(learning.join(_labels(spark, data_dir, "quality"), "doc_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    described = stored(_table(spark, data_dir, "documents").select("doc_id", describe(F.col("text")).alias("statistics")),
                       "text-statistics")
    model = learned_quality(spark, data_dir, described)
    return (described.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                             model.score(F.col("statistics")).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    learning = docs.where(~held_out)
    model = fit_toxicity_model(learning, _labels(spark, data_dir, "toxic").where(~held_out), fit_language_model(learning))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 contiguous shards of nearly equal bytes (16 bytes of framing a text)."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", F.crc32(data).alias("text_crc32"), (F.octet_length(data) + 16).alias("size"))
    return assign_shards(rows, F.col("size"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")))


def vocabulary(path: str | None = None) -> BytePairVocabulary:
    """The byte-level vocabulary at ``path``, by default the one in the folder named by TOKENIZER_DIR."""
    return BytePairVocabulary.read(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    encoded = vocabulary().add_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (document, benchmark item) pair where the document holds at least three quarters of the item."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return (add_contained_items(docs, _table(spark, data_dir, "benchmark"))
            .select("doc_id", F.explode("contained").alias("match")).select("doc_id", "match.item_id", "match.containment"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shingle count and the group of near copies it belongs to."""
    limit_batches(spark)
    return similar_groups(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is long repeated passages, with a digest of the bytes that remain."""
    cleaned = remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near copies under the same label, and the group they form."""
    return near_copies(_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", fit_page_model(pages).extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the base kinds' places, and all places.

    The source of a document is its repository, and what stands before the
    first slash of that name its owner.
    """
    found = find_secrets(_table(spark, data_dir, "documents"), F.col("source"), F.substring_index("source", "/", 1))

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != OPAQUE)
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places(base).cast("binary"), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its weight towards the benchmark texts, and its rank among the quarter drawn by it."""
    drawn = resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")

"""From raw documents to tokens: the stages that turn a document table into training data.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns it was given; the last one returns their tokens.  Every
stage reads what the one before it has written.  Nulls, empty texts, repeated
rows and empty tables are handled as the operators in ``subscription_mart.llm``
describe.  All stages but the last carry further columns along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_mart.llm import jobs
from subscription_mart.llm.decontamination import add_contained_items
from subscription_mart.llm.quality import describe
from subscription_mart.llm.repeats import remove_repeats
from subscription_mart.llm.similarity_join import similar_groups
from subscription_mart.llm.text import limit_batches, stored


def _wrapped(docs: DataFrame) -> DataFrame:
    """All columns of a document as one, so that their names cannot clash with those of an operator."""
    return docs.select(F.struct("*").alias("document"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the accepted score."""
    limit_batches(spark)
    described = stored(docs.select("doc_id", describe(F.col("text")).alias("statistics")), "text-statistics")
    model = jobs.learned_quality(spark, data_dir, described)
    return docs.where(model.score(describe(F.col("text"))) >= jobs.ACCEPTED)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows are told apart by numbers that are written once with them: counted
    again later, a row could get another number, as how files are split
    depends on the cores at hand.
    """
    limit_batches(spark)
    placed = stored(_wrapped(docs).withColumn("place", F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_groups(placed, doc_id="place", text="document.text")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("place"))
    return placed.join(kept, "place", "left_semi").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that occur more than once out of the texts; a document without any other text goes."""
    limit_batches(spark)
    cleaned = remove_repeats(_wrapped(docs), text="document.text", as_text=True)
    left = cleaned.where((F.col("n_removed") == 0) | (F.col("kept") != ""))
    text = F.when(F.col("document.text").isNotNull(), F.col("kept"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    limit_batches(spark)
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    searched = add_contained_items(_wrapped(docs), items, text="document.text")
    return searched.where(F.size("contained") == 0).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    limit_batches(spark)
    encoded = jobs.vocabulary().add_tokens(docs.select("doc_id", "text"))
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the document table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs

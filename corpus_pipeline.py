"""Prepare a corpus for training: from raw documents to encoded ones.

Each stage takes the documents that the one before it kept, as a Parquet table,
and all but the last return documents again: (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge.llm.decontamination import without_test_items
from flowsurge.llm.near_duplicates import Similarity, similar_groups
from flowsurge.llm.pieces import encode_pieces
from flowsurge.llm.quality_classifier import quality_score
from flowsurge.llm.queries import quality_model, vocabulary
from flowsurge.llm.secrets import find_secrets, redacted
from flowsurge.session import saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that more likely than not are of bad quality."""
    model = quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80% equal five-word shingles, keep the one with the smallest doc_id.

    Documents without a doc_id stay.
    """
    groups = similar_groups(docs, Similarity(words=5, percent=80))
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, even with a few edits."""
    return without_test_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, passwords and tokens in the texts by a mark."""
    text = redacted(F.col("text"), F.col("spans"))
    changed = find_secrets(docs).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's ids of SentencePiece pieces."""
    return docs.select("doc_id", "lang", "source", encode_pieces(F.col("text"), vocabulary()).alias("piece_ids"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, writing each result to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

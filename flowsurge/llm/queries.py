"""The text operators applied to whole tables: functions of (spark, tables_dir).

`tables_dir` holds Parquet tables: `documents` (doc_id, text, lang, source, n_chars),
`pages` (page_id, url, html), `benchmark` (item_id, text) and `labels` (doc_id, quality).
Vocabulary files are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import secrets
from .decontamination import find_test_items
from .near_duplicates import Similarity, similar_groups
from .page_text import extract_main_text
from .pieces import Pieces, decode_pieces, encode_pieces, load_pieces
from .quality_classifier import Model, fit, quality_score
from .quality_rules import text_rules
from .repeated_passages import remove_repeated_passages
from .source_mixing import Schedule, mix_sources
from .token_lengths import length_table, load_ranks, token_count
from .url_rules import judge_urls, rule_table

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

# Weights 3, 1 and 2: the first kind of source fades, the second grows, the third stays.
CURRICULUM = (
    Schedule(((0, 4.0), (1, 2.0))),
    Schedule(((0, 0.5), (1, 1.5))),
    Schedule(((0, 2.0), (1, 2.0))),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page_id, url, text, n_chars): the article of every page."""
    found = extract_main_text(_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, item_id, n_edits): documents that hold a benchmark item, and how far it was edited."""
    return find_test_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256): what is left of each document without repeated passages."""
    found = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def vocabulary() -> Pieces:
    """The SentencePiece vocabulary of the folder that TOKENIZER_DIR names."""
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_pieces, piece_ids, is_exact): encoded documents, and whether decoding gives back the text."""
    pieces = vocabulary()
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", encode_pieces(F.col("text"), pieces).alias("piece_ids")
    )
    return rows.select(
        "doc_id",
        F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"),
        "piece_ids",
        decode_pieces(F.col("piece_ids"), pieces).eqNullSafe(F.col("text")).alias("is_exact"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document's quality rules, its compression ratio, and whether it is kept."""
    rules = text_rules(F.col("text")).alias("rules")
    return _table(spark, tables_dir, "documents").select("doc_id", rules).select("doc_id", "rules.*")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page."""
    return judge_urls(_table(spark, tables_dir, "pages"), rule_table(spark, URL_RULES))


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, from whose labels the classifier never learns."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_model(docs: DataFrame, labels: DataFrame) -> Model | None:
    """The quality classifier, fitted on labels that are not held out."""
    return fit(docs, labels.where(~is_held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): probability that each document is of good quality."""
    docs = _table(spark, tables_dir, "documents")
    score = quality_score(F.col("text"), quality_model(docs, _table(spark, tables_dir, "labels")))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents grouped by links of 90% equal three-word shingles."""
    return similar_groups(_table(spark, tables_dir, "documents"), Similarity(words=3, percent=90))


def _listed(spans: Column, rules: tuple[secrets.Rule, ...]) -> Column:
    names = F.array(*(F.lit(rule.kind) for rule in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def _count_of(rank: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the base kinds of secrets in each document, a digest of their spans, and all spans as text."""
    rules, base = secrets.BASE_RULES + secrets.MORE_RULES, len(secrets.BASE_RULES)
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"), rules)
    counts = [_count_of(rank).alias(f"n_{rule.kind}") for rank, rule in enumerate(secrets.BASE_RULES)]
    digest = F.sha2(_listed(F.filter("spans", lambda s: s["rank"] < base), rules), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), _listed(F.col("spans"), rules).alias("spans"))


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens within, beyond and cut at every encoded length; see `length_table`."""
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = _table(spark, tables_dir, "documents")
    return length_table(docs.select(token_count(F.col("text"), ranks).alias("n_tokens")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken, positions): the words that the mix takes of each document, by first use."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"), CURRICULUM, share=1.5, most_uses=2)
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda words, use: words + use["words"])
    positions = F.col("uses.position")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), positions.alias("positions")).orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"
    )

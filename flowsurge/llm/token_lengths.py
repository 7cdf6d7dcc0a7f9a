"""Token counts: an exact histogram of encoded lengths that answers for every context limit.

Documents are reduced to one row per distinct length. Sums from the longest
length down then tell, for each limit, how many documents exceed it and how many
tokens remain when every document is cut there.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved
from .words import text_slices

# How byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTHS_A_BLOCK = 1024


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level BPE vocabulary: a base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def token_count(text: Column, ranks: dict[bytes, int]) -> Column:
    """Number of tokens of each text; 0 for NULL."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            texts = itertools.chain.from_iterable(batch.slice(a, b - a).to_pylist() for a, b in text_slices(batch))
            yield pa.array([len(encoding.encode_ordinary(x)) if x else 0 for x in texts], pa.int64())

    return F.arrow_udf(count, "long")(text)


def length_table(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per distinct length, in the columns below. NULL lengths are left out.

    n_tokens, n_docs: a length and the documents that have it.
    docs_longer: documents beyond it.
    docs_within, tokens_within: documents up to it, and their tokens.
    share_within: their share of all documents, so the q-quantile is the least length that reaches q.
    tokens_cut_here: tokens that remain when every document is cut to this length.
    tokens_total: tokens of all documents.

    Lengths are summed within blocks and blocks among each other, so no task holds all lengths.
    """
    # Written once, as it is read twice. NULL lengths count 0, which unlike a filter on the length needs no second encoding.
    histogram = lengths.groupBy(F.col(length).cast("long").alias("n_tokens")).agg(F.count(length).alias("n_docs")).where("n_docs > 0")
    counted = saved(histogram, "lengths").withColumn("block", F.floor(F.col("n_tokens") / LENGTHS_A_BLOCK))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (
        counted.groupBy("block")
        .agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
        .select(
            "block",
            F.coalesce(F.sum("docs").over(after), F.lit(0)).alias("later_docs"),
            F.coalesce(F.sum("tokens").over(after), F.lit(0)).alias("later_tokens"),
            F.sum("docs").over(everything).alias("docs"),
            F.sum("tokens").over(everything).alias("tokens_total"),
        )
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = counted.join(blocks, "block").select(
        "n_tokens",
        "n_docs",
        (F.col("later_docs") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))).alias("docs_longer"),
        (F.col("later_tokens") + F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer), F.lit(0))).alias("t"),
        "docs",
        "tokens_total",
    )
    within = F.col("docs") - F.col("docs_longer")
    return sums.select(
        "n_tokens",
        "n_docs",
        "docs_longer",
        within.alias("docs_within"),
        (F.col("tokens_total") - F.col("t")).alias("tokens_within"),
        (within / F.col("docs")).alias("share_within"),
        (F.col("tokens_total") - F.col("t") + F.col("n_tokens") * F.col("docs_longer")).alias("tokens_cut_here"),
        "tokens_total",
    )


def at_limits(table: DataFrame, limits: list[int]) -> DataFrame:
    """What a `length_table` says for any context limits: (max_tokens, docs_within, docs_longer, tokens_kept)."""
    row = F.struct("docs_within", "docs_longer", "tokens_within")

    def at(limit: int) -> Column:
        """The row of the greatest length within the limit."""
        return F.max_by(F.when(F.col("n_tokens") <= limit, row), F.when(F.col("n_tokens") <= limit, F.col("n_tokens")))

    rows = table.agg(
        F.sum("n_docs").alias("docs"),
        F.array(*(F.struct(F.lit(x).cast("long").alias("max_tokens"), at(x).alias("at")) for x in limits)).alias("found"),
    )
    found = rows.select("docs", F.explode("found").alias("f")).select("docs", "f.max_tokens", "f.at.*")
    longer = F.coalesce("docs_longer", "docs", F.lit(0))
    return found.select(
        "max_tokens",
        F.coalesce("docs_within", F.lit(0)).alias("docs_within"),
        longer.alias("docs_longer"),
        (F.coalesce("tokens_within", F.lit(0)) + longer * F.col("max_tokens")).alias("tokens_kept"),
    )

"""Merkle manifest of a dataset: one root digest for all documents, and a proof for each.

A leaf is the digest of a document's values. Each language is a tree over its
documents in doc_id order: every run of eight consecutive nodes becomes their
parent, until one node is left. The languages' roots, in order, are the leaves
of a last tree, whose root stands for the whole dataset. A document's proof holds
the siblings on its way up, so anyone with the root can check one document alone.

Trees are built in blocks of 512 consecutive nodes, three levels at a time.
Within a block, rows stay in order and every level takes its siblings from fixed
offsets: the nodes of level L stand 8**L rows apart. The first node of each
block goes on to the next three levels. So no task holds more than one block at
a time, whatever share of the documents one language has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import global_positions
from ..session import broadcast_if_small, saved

RUN = 8
LEVELS = 3
BLOCK = RUN**LEVELS
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values. Each is written with its length, and NULL as `-`, so no two rows read the same."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to when its siblings are taken from a proof."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(steps: Column) -> Column:
    """All sibling digests of a proof as one text, level by level, from left to right."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add `steps`, the siblings in up to three levels, and `node`: on the first row of each block, the block's top.

    A level exists only while its tree has more than one node; its last run may be short.
    """
    rows = Window.partitionBy("tree", "block").orderBy("place")
    out = nodes.withColumns({"block": F.expr(f"place div {BLOCK}"), "node": F.col("digest")})
    for level in range(LEVELS):
        apart = RUN**level
        slot = F.expr(f"place div {apart} % {RUN}")
        is_node = (F.col("place") % apart == 0) & (F.col("size") > apart)
        before = [F.when(slot >= k, F.lag("node", k * apart).over(rows)).otherwise("") for k in range(RUN - 1, 0, -1)]
        after = [
            F.when((slot + k < RUN) & (F.col("place") + k * apart < F.col("size")), F.lead("node", k * apart).over(rows)).otherwise("")
            for k in range(1, RUN)
        ]
        out = out.withColumn("step", F.when(is_node, F.struct(F.concat(*before).alias("left"), F.concat(*after).alias("right"))))
        out = out.withColumns(
            {
                # rows between two nodes of this level belong to the first of them
                f"step{level}": F.last("step", ignorenulls=True).over(rows),
                "node": F.when(is_node & (slot == 0), F.sha2(F.concat("node", "step.right"), 256)).otherwise(F.col("node")),
            }
        )
    steps = F.array_compact(F.array(*(f"step{level}" for level in range(LEVELS))))
    return out.withColumn("steps", steps).drop("step", *(f"step{level}" for level in range(LEVELS)))


def _proven(nodes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """Nodes with all `steps` to the top of their tree, and (tree, top) of every tree.

    `nodes` has (tree, place, size, digest): the tree's number, the node's place
    in it from 0, and the tree's nodes, `largest` at most.
    """
    found = _with_siblings(nodes)
    tops = saved(
        found.where(F.col("place") % BLOCK == 0).select(
            "tree", F.col("block").alias("place"), F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"), F.col("node").alias("digest")
        ),
        "block-tops",
    )
    if largest <= BLOCK:
        return found.drop("node", "block"), tops.select("tree", F.col("digest").alias("top"))
    above, roots = _proven(tops, -(-largest // BLOCK))
    above = above.select("tree", F.col("place").alias("block"), F.col("steps").alias("more"))
    found = found.join(above, ["tree", "block"]).withColumn("steps", F.concat("steps", "more"))
    return found.drop("node", "block", "more"), roots


def merkle_manifest(docs: DataFrame, keep: dict[str, Column] | None = None) -> DataFrame:
    """(doc_id, lang, leaf, subroot, root, steps) of every document: its language's root, the dataset's, and its proof.

    `keep` adds columns computed from `docs`. NULLs are values of their own: documents
    without a language form a tree, which comes first, as do documents without a
    doc_id within theirs. Rows with the same doc_id are ordered by their leaf, so
    repeated rows give the same root in any order of input. Long texts are hashed
    whole and then left behind. An empty table gives no rows. Other columns of
    `docs` are ignored.
    """
    keep = keep or {}
    leaves = docs.select("doc_id", "lang", leaf_digest(*DOCUMENT).alias("digest"), *(c.alias(f"keep_{n}") for n, c in keep.items()))
    order = [F.col(c).asc_nulls_first() for c in ("lang", "doc_id", "digest")]
    placed = global_positions(leaves, order, "at")
    langs = saved(placed.groupBy("lang").agg(F.min("at").alias("first"), F.count("*").alias("size")), "languages")
    n_langs, largest = langs.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    trees = saved(global_positions(langs, ["first"], "tree"), "trees").withColumnRenamed("lang", "of")
    nodes = placed.join(broadcast_if_small(trees), F.col("lang").eqNullSafe(F.col("of"))).withColumn("place", F.col("at") - F.col("first"))
    proven, subroots = _proven(nodes.drop("at", "first", "of"), largest)
    whole = subroots.select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(n_langs).alias("size"), F.col("top").alias("digest")
    )
    above, root = _proven(whole, n_langs)
    ends = above.crossJoin(F.broadcast(root.select(F.col("top").alias("root")))).select(  # one row
        (F.col("place") + 1).alias("tree"), F.col("digest").alias("subroot"), "root", F.col("steps").alias("more")
    )
    return proven.join(broadcast_if_small(saved(ends, "roots")), "tree").select(
        "doc_id",
        "lang",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.concat("steps", "more").alias("steps"),
        *(F.col(f"keep_{n}").alias(n) for n in keep),
    )

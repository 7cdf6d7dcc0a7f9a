"""Connected components of a graph of links, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved


def _with_least(links: DataFrame) -> DataFrame:
    """Links and the least neighbour of their node; a join, so that a node with very many links can be split."""
    return links.join(links.groupBy("node").agg(F.min("other").alias("least")), "node")


def _is_settled(links: DataFrame) -> bool:
    """Whether each node has one link, to a node that has none."""
    ends = links.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).unionAll(
        links.select("other", F.lit(0), F.lit(1))
    )
    seen = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return seen.where("out > 1 OR out = 1 AND into = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; the component is its smallest node.

    `links` has two columns of node ids in either order. Large-star and small-star
    steps alternate until each node links to its component's smallest only; their
    number grows with the logarithm of the longest chain. Every round is written
    to the shared checkpoint folder.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node <> other").distinct()
    now = saved(now, "links")
    while not _is_settled(now):
        both = now.unionAll(now.select("other", "node"))
        large = (
            _with_least(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
            .distinct()
        )
        ends = _with_least(large)
        small = ends.select("node", "least").unionAll(ends.where("other > least").select("other", "least"))
        now = saved(small.distinct().toDF("node", "other"), "links")
    return now.unionAll(now.select("other", "other").distinct()).toDF("node", "component")

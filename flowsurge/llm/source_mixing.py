"""Mix sources to target weights that change over the training run.

Each source has a schedule: its weight at any time from 0, the start of training, to 1,
the end. The area under it is the source's share of all words. Turning this around, the
time at which a source has given a certain part of its words is the training position
of the document that holds them. Sorting by position gives the curriculum.

Within a source, documents are taken in an order drawn from their content, so reruns
agree. What a document starts at is the sum of all sizes before it: slices of that order
are summed first, then the documents of a slice, so that a source with a third of all
documents is no task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Schedule:
    """A weight over time: straight lines between (time, weight) points, from time 0 to time 1."""

    points: tuple[tuple[float, float], ...]

    def __post_init__(self) -> None:
        times = [t for t, _ in self.points]
        if times != sorted(set(times)) or (times[0], times[-1]) != (0, 1) or min(w for _, w in self.points) < 0 or not self.weight:
            raise ValueError("a schedule runs from time 0 to 1, with no weight below 0 and one above it")

    @property
    def weight(self) -> float:
        """The mean weight: the area under the lines."""
        return sum((b + a) / 2 * (end - start) for (start, a), (end, b) in pairwise(self.points))

    def time_of(self, part: Column) -> Column:
        """When a source with this schedule has given `part` (0 to 1) of its words."""
        area, after, found = part * self.weight, self.weight, None
        for (start, a), (end, b) in reversed(list(pairwise(self.points))):
            before = after - (a + b) / 2 * (end - start)
            inside = F.greatest(area - before, F.lit(0.0))
            # the trapezoid's width x solves a*x + slope*x*x/2 = inside
            root = F.sqrt(F.greatest(a * a + 2 * (b - a) / (end - start) * inside, F.lit(0.0)))
            time = F.when(inside > 0, F.least(start + 2 * inside / (a + root), F.lit(float(end)))).otherwise(float(start))
            found = time if found is None else F.when(area <= after, time).otherwise(found)
            after = before
        return found


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule], share: float, most_uses: int) -> DataFrame:
    """(source, source_size, which, target) from the `size` of each `source`.

    Sources by code point, NULL last, take the schedules in turn and share `share` times
    all words by weight. No target exceeds `most_uses` times its source's words; what is
    above that goes to the others by weight.
    """
    everything = Window.partitionBy()  # one row per source
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    weight = reduce(
        lambda found, i: F.when(F.col("which") == i, schedules[i].weight).otherwise(found), range(len(schedules)), F.lit(0.0)
    )
    # Raise one common level: a source takes level * weight until it is full.
    filled = (
        sizes.withColumn("which", (F.row_number().over(in_order) - 1) % len(schedules))
        .withColumns({"weight": weight, "most": F.col("source_size") * most_uses, "total": F.sum("source_size").over(everything) * share})
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumns(
            {
                "full": F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
                "open": F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
            }
        )
        .withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
        .withColumn("is_full", F.col("level") >= F.col("full_at"))
        .withColumn("common", F.max(F.when(~F.col("is_full"), F.col("level"))).over(everything))
    )
    target = F.when(F.col("is_full"), F.col("most").cast("double")).otherwise(F.col("common") * F.col("weight"))
    return filled.select("source", "source_size", "which", target.alias("target"))


def mix_sources(docs: DataFrame, schedules: Sequence[Schedule], share: float = 1.5, most_uses: int = 2) -> DataFrame:
    """(doc_id, source, size, source_size, target, uses) of every document.

    `size` counts words, `target` is what the mix takes of the document's source (see
    `source_targets`), and `uses` lists the document's places in the training run: position from
    0 to 1, and words taken. All documents of a source are used once before any is used again.
    The last one is cut where the target is reached, so each source gives its target to the word.

    Documents without text or words have size 0 and no uses. Those without a source form
    one, which comes last. Repeated rows count and are used each time. An empty table gives
    no rows. Other columns of `docs` are ignored.
    """
    drawn = F.xxhash64(F.lit("order of use"), "doc_id", "text")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    known = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("known")  # a key without NULL
    sizes = saved(docs.select("doc_id", "source", known, size.alias("size"), drawn.alias("drawn")), "sizes")

    # As many slices as documents in a slice, for the largest source.
    most = sizes.groupBy("known").count().agg(F.max("count")).first()[0] or 1
    bits = max(1, math.ceil(math.log2(most) / 2))
    sliced = sizes.withColumn("slice", F.shiftrightunsigned("drawn", 64 - bits))
    slices = saved(sliced.groupBy("known", "source", "slice").agg(F.sum("size").alias("words")), "slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), schedules, share, most_uses)
    earlier = Window.partitionBy("known").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slices.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("source", "of", "words")
    )

    before = Window.partitionBy("known", "slice").orderBy("drawn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced.join(starts, ["known", "slice"]).withColumn("start", F.col("start") + F.coalesce(F.sum("size").over(before), F.lit(0)))
    uses = []
    for turn in range(most_uses):
        start = F.col("start") + turn * F.col("source_size")
        words = F.least("size", F.floor("target") - start)
        middle = (start + words / 2) / F.col("target")
        position = reduce(
            lambda found, i: F.when(F.col("which") == i, schedules[i].time_of(middle)).otherwise(found), range(len(schedules)), F.lit(None)
        )
        uses.append(F.when(words > 0, F.struct(position.alias("position"), words.alias("words"))))
    return placed.select("doc_id", "source", "size", "source_size", "target", F.array_compact(F.array(*uses)).alias("uses"))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """(doc_id, source, position, words): every use of a document, sorted by its position in the training run."""
    return mixed.select("doc_id", "source", F.inline("uses")).orderBy("position", "doc_id")

"""Scoring series against kick-offs: the rate-of-rise surge detector.

A kick-off at slot k is compared with slots k-6 .. k+20 of every series of its
day. A slot counts when the rise of the smoothed, normalised series exceeds
0.1; more than 10 counting slots flag the address.

Kick-offs are few (a handful per day), so their windows are broadcast and
joined on the day; the slot range is a filter on that equi-join, never a
nested loop over all series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.operators.ordering import global_positions
from flowsurge.operators.series import (
    RISE_LAG_SLOTS,
    SERIES_KEY,
    SMOOTH_SLOTS,
    TOP_TALKER_MIN_PEAK_GBPS,
    series_window,
)

RISE_MIN = 0.1
FLAG_MIN_COUNT = 10

# rise[i] needs x from slot i-7 to slot i+4, so it exists for slots 7 to 283.
FIRST_RISE_SLOT = SMOOTH_SLOTS - 1
LAST_RISE_SLOT = C.SLOTS_PER_DAY - 1 - SMOOTH_SLOTS // 2


def kickoff_interval_join(rises: DataFrame, slots: DataFrame) -> DataFrame:
    """Pair each kick-off (from `kickoff_slots`) with its window slots in every dense series of its day."""
    ko = kickoff_days(slots)
    joined = rises.join(
        ko,
        (rises["bf_date"] == ko["ko_date"]) & rises["slot"].between(ko["first_slot"], ko["last_slot"]),
        "inner",
    )
    return joined.select("ko_timestamp", "ip", "slot", "rise")


def rise_count(paired: DataFrame, rise_min: float = RISE_MIN) -> DataFrame:
    """Per (ko_timestamp, ip): window slots whose rise exceeds `rise_min`; undefined rises do not count."""
    return paired.groupBy("ko_timestamp", "ip").agg(
        F.count_if(C.above("rise", rise_min)).alias("rise_count")
    )


def rank_within_kickoff(scores: DataFrame, score: str = "rise_count") -> DataFrame:
    """Add `rank`: 1 + rows of the kick-off with a higher `score`, or the same score and a smaller ip.

    Rows get exact positions in (kick-off, score descending, ip) order from a
    distributed sort; a kick-off's ranks are its positions minus its first
    one, so no kick-off is ranked in a single task.
    """
    pos = global_positions(scores, ["ko_timestamp", F.col(score).desc(), "ip"], "_pos")
    # One row per kick-off.
    first = F.broadcast(pos.groupBy("ko_timestamp").agg(F.min("_pos").alias("_first")))
    return (
        pos.join(first, "ko_timestamp", "inner")
        .withColumn("rank", (F.col("_pos") - F.col("_first") + 1).cast("int"))
        .drop("_pos", "_first")
    )


def flag_surges(scores: DataFrame, min_count: int = FLAG_MIN_COUNT) -> DataFrame:
    """Scores above `min_count` (strictly)."""
    return scores.where(F.col("rise_count") > min_count)


def sparse_normalized(pivot: DataFrame, min_peak: float = TOP_TALKER_MIN_PEAK_GBPS) -> DataFrame:
    """Normalised x of the present slots of top-talker series, without zero filling.

    Rates are never negative, so the minimum over the zero-filled day is 0
    whenever a slot is missing, else the smallest value; x of a missing slot
    is therefore always 0. Rows with x = 0 are dropped.
    """
    w = series_window()
    n = F.count("gbps").over(w)
    peak = F.max("gbps").over(w)
    floor = F.when(n < C.SLOTS_PER_DAY, F.lit(0.0)).otherwise(F.min("gbps").over(w))
    stats = pivot.select(*SERIES_KEY, "slot", "gbps", peak.alias("peak"), floor.alias("floor"))
    return (
        stats.where(C.above("peak", min_peak))
        .select(
            *SERIES_KEY,
            "slot",
            F.coalesce(F.try_divide(F.col("gbps") - F.col("floor"), F.col("peak") - F.col("floor")), F.lit(0.0)).alias("x"),
        )
        .where(F.col("x") != 0)
    )


def rise_terms(norm: DataFrame) -> DataFrame:
    """Each present slot j's terms of the rises it affects: (bf_date, ip, i, term).

    rise[i] = (sum x[i+1..i+4] - sum x[i-7..i-4]) / 8 for i in 7..283, so x[j]
    adds +x/8 to rises at j-4..j-1 and -x/8 at j+4..j+7.
    """
    half = SMOOTH_SLOTS // 2
    lead = list(range(-half, 0))
    trail = list(range(RISE_LAG_SLOTS, RISE_LAG_SLOTS + half))
    terms = F.array(
        *[F.struct(F.lit(d).alias("d"), F.lit(1.0).alias("sign")) for d in lead],
        *[F.struct(F.lit(d).alias("d"), F.lit(-1.0).alias("sign")) for d in trail],
    )
    return (
        norm.select(*SERIES_KEY, "slot", "x", F.inline(terms))
        .select(
            *SERIES_KEY,
            (F.col("slot") + F.col("d")).alias("i"),
            (F.col("sign") * F.col("x") / SMOOTH_SLOTS).alias("term"),
        )
        .where(F.col("i").between(FIRST_RISE_SLOT, LAST_RISE_SLOT))
    )


def kickoff_days(slots: DataFrame) -> DataFrame:
    """Kick-off windows keyed by day for broadcast joins.

    One row per kick-off of the calendar (a few hundred a season), so the
    table is small by construction.
    """
    return F.broadcast(slots.select("ko_timestamp", F.col("bf_date").alias("ko_date"), "first_slot", "last_slot"))


def sparse_rises(pivot: DataFrame, slots: DataFrame, min_peak: float = TOP_TALKER_MIN_PEAK_GBPS) -> DataFrame:
    """Rises of top-talker series at the window slots of their day's kick-offs.

    One row per (bf_date, ip, ko_timestamp, slot) whose rise has a non-zero
    term; any other defined window slot has rise 0 and can never count. Only
    slots that reach a kick-off window are expanded.
    """
    contrib = rise_terms(sparse_normalized(pivot, min_peak))
    ko = kickoff_days(slots)
    in_window = contrib.join(
        ko,
        (contrib["bf_date"] == ko["ko_date"]) & contrib["i"].between(ko["first_slot"], ko["last_slot"]),
        "inner",
    )
    # Grouping keeps the series key, so the per-series partitioning of the
    # pivot is reused and this aggregate adds no shuffle.
    return in_window.groupBy(*SERIES_KEY, "ko_timestamp", F.col("i").alias("slot")).agg(
        F.sum("term").alias("rise")
    )


def series_kickoffs(talkers: DataFrame, slots: DataFrame) -> DataFrame:
    """Every (kick-off, top-talker series of its day) pair with the kick-off's window."""
    ko = kickoff_days(slots)
    return talkers.join(ko, talkers["bf_date"] == ko["ko_date"], "inner").select(
        "bf_date", "ip", "ko_timestamp", "first_slot", "last_slot"
    )


def window_rises(pivot: DataFrame, talkers: DataFrame, slots: DataFrame) -> DataFrame:
    """Like `kickoff_interval_join`, from the sparse series: every window slot with its rise.

    Slots without a rise term get 0 inside the defined range 7..283 and NULL
    outside it.
    """
    grid = series_kickoffs(talkers, slots).select(
        *SERIES_KEY, "ko_timestamp", F.explode(F.sequence("first_slot", "last_slot")).alias("slot")
    )
    rises = sparse_rises(pivot, slots)
    defined = F.col("slot").between(FIRST_RISE_SLOT, LAST_RISE_SLOT)
    return grid.join(rises, [*SERIES_KEY, "ko_timestamp", "slot"], "left").select(
        "ko_timestamp", "ip", "slot", F.when(defined, F.coalesce(F.col("rise"), F.lit(0.0))).alias("rise")
    )


def all_rise_counts(pivot: DataFrame, talkers: DataFrame, slots: DataFrame, rise_min: float = RISE_MIN) -> DataFrame:
    """`rise_count` for every (kick-off, top-talker series of its day), zero scores included."""
    counts = sparse_rise_count(sparse_rises(pivot, slots), rise_min)
    pairs = series_kickoffs(talkers, slots).select("ko_timestamp", "ip")
    return pairs.join(counts, ["ko_timestamp", "ip"], "left").select(
        "ko_timestamp", "ip", F.coalesce(F.col("rise_count"), F.lit(0)).cast("long").alias("rise_count")
    )


def sparse_rise_count(rises: DataFrame, rise_min: float = RISE_MIN) -> DataFrame:
    """Per (ko_timestamp, ip): slots of `sparse_rises` whose rise exceeds `rise_min`.

    Series that never count are absent here (their score is 0).
    """
    return (
        rises.where(C.above("rise", rise_min))
        .groupBy(*SERIES_KEY, "ko_timestamp")
        .agg(F.count("*").alias("rise_count"))
        .select("ko_timestamp", "ip", "rise_count")
    )

"""Daily traffic series per address and the signal the surge detector reads.

A series is one address on one UTC day: up to 288 five-minute slots. All
windows here are partitioned by (bf_date, ip), so no window holds more than
288 rows and no series can skew a task, however many flows one address sends.

These functions build the full 288-slot series step by step. The detector
itself (`flowsurge.operators.scoring.sparse_rises`) reaches the same rises
without materialising the zero-filled slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.session import saved

TOP_TALKER_MIN_PEAK_GBPS = 0.02
SMOOTH_SLOTS = 8
RISE_LAG_SLOTS = 4
SERIES_IN_TASK = 250

SERIES_KEY = ["bf_date", "ip"]


def series_window() -> Window:
    return Window.partitionBy(*SERIES_KEY)


def traffic_pivot(daily: DataFrame) -> DataFrame:
    """Gbps per (bf_date, ip, slot) summed over the address's networks; empty slots are absent.

    The rows are first hash-partitioned by series, so this aggregate and every
    later per-series window share one shuffle.
    """
    return (
        daily.repartition(*SERIES_KEY)
        .groupBy("bf_date", "ip", C.slot_of_time_text("bf_time").alias("slot"))
        .agg(F.sum("gbps").alias("gbps"))
    )


def top_talkers(pivot: DataFrame, min_peak: float = TOP_TALKER_MIN_PEAK_GBPS) -> DataFrame:
    """Series whose busiest slot exceeds `min_peak` Gbps (strictly, after rounding), with the peak."""
    return (
        pivot.groupBy(*SERIES_KEY)
        .agg(F.max("gbps").alias("peak_gbps"))
        .where(C.above("peak_gbps", min_peak))
    )


def deal_series(pivot: DataFrame) -> DataFrame:
    """`pivot`, computed once and dealt to tasks by series, about SERIES_IN_TASK to each, however many there are.

    Series that are completed to 288 slots take far more memory than the size of their shuffled rows
    suggests, so the number of tasks follows the number of series.
    """
    pivot = saved(pivot, "series")
    count = pivot.select(*SERIES_KEY).distinct().count()
    return pivot.repartition(count // SERIES_IN_TASK + 1, *SERIES_KEY)


def densify_series(pivot: DataFrame) -> DataFrame:
    """Every series completed to 288 slots, absent slots as 0.

    The absent slots are added to each series while it is one row, so they are neither shuffled nor
    aggregated.
    """
    sent = pivot.groupBy(*SERIES_KEY, "slot").agg(F.sum(F.coalesce("gbps", F.lit(0.0))).alias("gbps"))
    series = sent.groupBy(*SERIES_KEY).agg(F.collect_list(F.struct("slot", "gbps")).alias("sent"))
    absent = F.array_except(F.sequence(F.lit(0), F.lit(C.SLOTS_PER_DAY - 1)), F.col("sent.slot"))
    zeros = F.transform(absent, lambda slot: F.struct(slot.alias("slot"), F.lit(0.0).alias("gbps")))
    return series.select(*SERIES_KEY, F.inline(F.concat("sent", zeros)))


def minmax_normalize(dense: DataFrame, talkers: DataFrame) -> DataFrame:
    """x = (gbps - min) / (max - min) over each kept series' 288 values; 0 when max equals min."""
    kept = dense.join(talkers.select(*SERIES_KEY), SERIES_KEY, "left_semi")
    w = series_window()
    lo = F.min("gbps").over(w)
    hi = F.max("gbps").over(w)
    return kept.select(
        *SERIES_KEY, "slot", F.coalesce(F.try_divide(F.col("gbps") - lo, hi - lo), F.lit(0.0)).alias("x")
    )


def _full_frame_mean(value: str, start: int, end: int) -> F.Column:
    """Mean of `value` over slots [slot+start, slot+end], only where all of them exist."""
    w = series_window().orderBy("slot").rangeBetween(start, end)
    n = end - start + 1
    return F.when(F.count(value).over(w) == n, F.avg(value).over(w))


def rolling_mean(norm: DataFrame) -> DataFrame:
    """Trailing mean of x over slots slot-7..slot; NULL until eight slots exist."""
    return norm.select(*SERIES_KEY, "slot", _full_frame_mean("x", -(SMOOTH_SLOTS - 1), 0).alias("mean8"))


def centered_smooth(norm: DataFrame) -> DataFrame:
    """The trailing mean moved four slots earlier: mean of x over slot-3..slot+4, or NULL."""
    half = SMOOTH_SLOTS // 2
    return norm.select(*SERIES_KEY, "slot", _full_frame_mean("x", -(half - 1), half).alias("smooth"))


def lagged_rise(smooth: DataFrame) -> DataFrame:
    """rise = smooth at slot minus smooth at slot-4 of the same series; NULL where either is."""
    w = series_window().orderBy("slot")
    return smooth.select(
        *SERIES_KEY, "slot", (F.col("smooth") - F.lag("smooth", RISE_LAG_SLOTS).over(w)).alias("rise")
    )

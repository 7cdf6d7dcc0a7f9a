"""Stretches of steady traffic: the cheapest split of each daily series into segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.operators.series import SERIES_KEY

SEGMENT_COST = 1.0
SERIES_AT_ONCE = 500


def segment_ends(series: np.ndarray) -> list[list[int]]:
    """For each row, the ends (exclusive) of the segments of its cheapest split.

    A segment costs 1 plus the squared differences from its mean. From the last slot back, each start takes the best
    first segment: the cheapest rest, then the fewest segments, then the earliest end.
    """
    rows, n = series.shape
    zero = np.zeros((rows, 1))
    sums, squares = (np.concatenate([zero, np.cumsum(x, 1)], 1) for x in (series, series**2))
    cost, count, ends = np.zeros((rows, n + 1)), np.zeros((rows, n + 1), int), np.zeros((rows, n), int)
    every = np.arange(rows)
    for start in range(n - 1, -1, -1):
        size = np.arange(1, n - start + 1)
        spread = squares[:, start + 1 :] - squares[:, [start]] - (sums[:, start + 1 :] - sums[:, [start]]) ** 2 / size
        whole = SEGMENT_COST + np.maximum(spread, 0) + cost[:, start + 1 :]
        compared = np.round(whole, C.THRESHOLD_DECIMALS)
        fewest = np.where(compared == compared.min(1, keepdims=True), count[:, start + 1 :], n + 1).argmin(1)
        cost[:, start], count[:, start], ends[:, start] = whole[every, fewest], count[every, start + 1 + fewest] + 1, start + 1 + fewest
    found = []
    for row in ends.tolist():
        cuts = [row[0]]
        while cuts[-1] < n:
            cuts.append(row[cuts[-1]])
        found.append(cuts)
    return found


def change_points(normalized: DataFrame, dense: DataFrame) -> DataFrame:
    """(bf_date, ip, segment, start_time, end_time, gbps): each series cut where its level changes.

    `normalized` has the 288 values `x` of each series and `dense` its `gbps`. `end_time` is the end of
    the segment's last slot, and `gbps` the mean over its slots.
    """

    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found: list[list[int]] = []
            for at in range(0, len(batch), SERIES_AT_ONCE):
                part = batch.slice(at, SERIES_AT_ONCE)
                found += segment_ends(part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1))
            yield pa.array(found, pa.list_(pa.int32()))

    def by_slot(table: DataFrame, value: str) -> DataFrame:
        slots = F.array_sort(F.collect_list(F.struct("slot", value)))
        return table.groupBy(*SERIES_KEY).agg(slots.alias("slots")).select(*SERIES_KEY, F.col(f"slots.{value}").alias(value))

    series = by_slot(normalized, "x").join(by_slot(dense, "gbps"), SERIES_KEY)  # one row each, so that no slots are shuffled
    cut = series.withColumn("ends", F.arrow_udf(split, "array<int>")("x"))
    # every series has an end; the plain posexplode would cut each series once more to filter those without
    found = cut.select(*SERIES_KEY, "gbps", "ends", F.posexplode_outer("ends").alias("place", "end"))
    start = F.when(F.col("place") == 0, 0).otherwise(F.get("ends", F.col("place") - 1))
    mean = F.aggregate(F.slice("gbps", F.col("start") + 1, F.col("end") - F.col("start")), F.lit(0.0), lambda total, x: total + x)

    def time(slot: str) -> F.Column:
        return F.timestamp_seconds(F.unix_date("bf_date").cast("long") * C.SECONDS_PER_DAY + F.col(slot) * C.BUCKET_SECONDS)

    return found.withColumn("start", start).select(
        *SERIES_KEY,
        (F.col("place") + 1).alias("segment"),
        time("start").alias("start_time"),
        time("end").alias("end_time"),
        (mean / (F.col("end") - F.col("start"))).alias("gbps"),
    )

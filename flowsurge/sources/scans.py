"""Partition-aware scans of the flow table.

Flows are stored by ingestion day (`partition_date`), which is usually the
start day but can be a day or more later. Every scan here puts literal bounds
on `partition_date`, so a table partitioned by that column reads only the
folders it needs and a single-file table skips row groups by statistics. Literal
ranges of `first_switched` do the same within a partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.operators.flows import FLOW_COLUMNS
from flowsurge.session import broadcast_if_small


DAY_MICROS = C.SECONDS_PER_DAY * 1_000_000


def started_in(ranges: Iterable[tuple[int, int]]) -> Column:
    """Whether a flow started in any [start, end) range, in microseconds since 1970; ranges that touch become one."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    found = F.lit(False)
    for start, end in merged:
        at = F.col("first_switched")
        found |= (at >= F.timestamp_micros(F.lit(start))) & (at < F.timestamp_micros(F.lit(end)))
    return found


def scan_flows_day(flows: DataFrame, days: Iterable[dt.date] | None = None, late_days: int = 1) -> DataFrame:
    """Flows of each start day D read from partitions D to D + `late_days`.

    Adds `bf_date` = D (the UTC start date). Flows stored before their start
    day or more than `late_days` after it are left out. With `days`, only
    those start days are kept and only their partitions are read.
    """
    out = flows.withColumn("bf_date", C.utc_date("first_switched"))
    if days is not None:
        days = sorted(set(days))
        parts = sorted({d + dt.timedelta(days=k) for d in days for k in range(late_days + 1)})
        starts = [(d - dt.date(1970, 1, 1)).days * DAY_MICROS for d in days]
        out = out.where(F.col("partition_date").isin(parts)).where(started_in((s, s + DAY_MICROS) for s in starts))
    lag = F.datediff(F.col("partition_date"), F.col("bf_date"))
    return out.where((lag >= 0) & (lag <= late_days)).select("bf_date", *FLOW_COLUMNS)


def window_partition_days(windows: DataFrame) -> DataFrame:
    """One row per (window, partition day it touches): `partition_day` from first to last partition."""
    return windows.withColumn(
        "partition_day", F.explode(F.sequence(F.col("first_partition"), F.col("last_partition")))
    )


def flows_of_windows(flows: DataFrame, windows: DataFrame) -> DataFrame:
    """Flows that can lie in one of the windows, by literal partition days and time ranges.

    Windows come from the small kick-off table, so the lists that become the scan's filters are short.
    """
    micros = [F.unix_micros(c).alias(c) for c in ("window_start", "window_end")]
    rows = window_partition_days(windows).select("partition_day", *micros).distinct().collect()
    days = sorted({r.partition_day for r in rows})
    return flows.where(F.col("partition_date").isin(days)).where(started_in({(r.window_start, r.window_end) for r in rows}))


def scan_flows_range(flows: DataFrame, windows: DataFrame) -> DataFrame:
    """Flows of each kick-off's analysis window, read from the partitions it touches.

    `windows` has `ko_timestamp, window_start, window_end, first_partition,
    last_partition`. A flow is kept for a window when its partition lies from
    the first to the last partition and it started in [start, end). A flow in
    two overlapping windows is returned once for each. The windows are joined
    by partition day, so each flow is only compared with the few windows of
    its own day.
    """
    by_day = broadcast_if_small(
        window_partition_days(windows).select("ko_timestamp", "window_start", "window_end", "partition_day")
    )
    pruned = flows_of_windows(flows, windows)
    return (
        pruned.join(
            by_day,
            (pruned["partition_date"] == by_day["partition_day"])
            & (pruned["first_switched"] >= by_day["window_start"])
            & (pruned["first_switched"] < by_day["window_end"]),
            "inner",
        )
        .select("ko_timestamp", *FLOW_COLUMNS)
    )

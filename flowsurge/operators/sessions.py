"""Periods in which an address keeps sending, and the matches they overlap."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.operators.calendar import WINDOW_AFTER_MINUTES
from flowsurge.operators.flows import scale_lookup

GAP_MINUTES = 30


def sending_sessions(watched_flows: DataFrame, flow_scale: DataFrame, kickoffs: Iterable[int]) -> DataFrame:
    """(ip, session_start, session_end, flows, gigabits, matches): flows of an address no more than 30 minutes apart.

    Flows of one five-minute bucket always belong together, so they are summed first. An
    address then has at most 288 rows a day, however busy it is. `kickoffs` are a season's, in seconds since 1970; a session
    counts those whose match, kick-off to 110 minutes on, it overlaps. Flows in buckets without a scale factor do not count.
    """
    summed = watched_flows.groupBy("ip", C.time_bucket("first_switched").alias("bucket")).agg(
        F.min("first_switched").alias("first"),
        F.max("first_switched").alias("last"),
        F.count("*").alias("flows"),
        F.sum("in_bytes").alias("in_bytes"),
    )
    in_time = Window.partitionBy("ip").orderBy("bucket")
    is_new = F.col("first") > F.lag("last").over(in_time) + C.minutes(GAP_MINUTES)
    numbered = (
        summed.join(scale_lookup(flow_scale), "bucket")
        .withColumn("is_new", F.coalesce(is_new, F.lit(False)).cast("int"))
        .withColumn("session", F.sum("is_new").over(in_time))
    )
    matches = F.array(*(F.timestamp_seconds(F.lit(ko)) for ko in sorted(set(kickoffs)))).cast("array<timestamp>")

    def overlaps(ko: F.Column) -> F.Column:
        return (F.col("session_start") < ko + C.minutes(WINDOW_AFTER_MINUTES)) & (F.col("session_end") >= ko)

    return (
        numbered.groupBy("ip", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("flows").alias("flows"),
            F.sum(C.bytes_to_gigabits("in_bytes", "scale")).alias("gigabits"),
        )
        .drop("session")
        .withColumn("matches", F.size(F.filter(matches, overlaps)).cast("long"))
    )

"""Networks whose traffic grows during matches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.operators.calendar import WINDOW_AFTER_MINUTES
from flowsurge.operators.flows import scale_lookup, semi_routers, watched_networks


def match_hours(kickoffs: DataFrame, free_days: Sequence[dt.date]) -> DataFrame:
    """(bucket, matches, ordinary): how many matches run in a bucket, and how many would if they were played on its day.

    A match takes the buckets that start from kick-off to 110 minutes on. `ordinary` moves every match to
    each of the `free_days`. Buckets without either are left out, so there are at most 288 rows a day.
    """
    at, one, none = C.epoch_seconds("ko_timestamp"), F.count("*"), F.lit(0).cast("long")
    real = kickoffs.groupBy(at.alias("at")).agg(one.alias("matches"), none.alias("ordinary"))
    midnights = F.array(*(F.lit((day - dt.date(1970, 1, 1)).days * C.SECONDS_PER_DAY) for day in free_days)).cast("array<bigint>")
    moved = (
        kickoffs.groupBy(C.seconds_of_day("ko_timestamp").alias("time"))
        .agg(one.alias("ordinary"))
        .select(F.explode(midnights).alias("midnight"), "time", "ordinary")
        .select((F.col("midnight") + F.col("time")).alias("at"), none.alias("matches"), "ordinary")
    )
    first = F.ceil(F.col("at") / C.BUCKET_SECONDS) * C.BUCKET_SECONDS
    buckets = F.sequence(first, F.col("at") + WINDOW_AFTER_MINUTES * 60 - 1, F.lit(C.BUCKET_SECONDS).cast("long"))
    return (
        real.unionByName(moved)
        .select(F.explode(buckets).alias("start"), "matches", "ordinary")
        .groupBy(F.timestamp_seconds("start").alias("bucket"))
        .agg(F.sum("matches").alias("matches"), F.sum("ordinary").alias("ordinary"))
    )


def networks_to_watch(
    day_flows: DataFrame, flow_scale: DataFrame, suspect_asn: DataFrame, routers: DataFrame, kickoffs: DataFrame, free_days: Sequence[dt.date]
) -> DataFrame:
    """(asn, watched, match_gigabits, ordinary_gigabits, extra_gigabits): each network during matches and in the same hours without any.

    `ordinary_gigabits` is the mean over the `free_days`, NULL without such days. Only flows of
    counting routers in buckets with a scale factor count; those without a network do not. Flows are summed per
    bucket and network first, so a busy network has at most 288 rows a day.
    """
    summed = (
        semi_routers(day_flows.where("src_asn IS NOT NULL"), routers)
        .groupBy(F.col("src_asn").alias("asn"), C.time_bucket("first_switched").alias("bucket"))
        .agg(F.sum("in_bytes").alias("in_bytes"))
    )
    hours = F.broadcast(match_hours(kickoffs, free_days))  # at most 288 rows a day
    gigabits = C.bytes_to_gigabits("in_bytes", "scale")
    volumes = (
        summed.join(scale_lookup(flow_scale), "bucket")
        .join(hours, "bucket", "left")
        .groupBy("asn")
        .agg(
            F.sum(gigabits * F.coalesce("matches", F.lit(0))).alias("match_gigabits"),
            F.try_divide(F.sum(gigabits * F.coalesce("ordinary", F.lit(0))), F.lit(len(free_days))).alias("ordinary_gigabits"),
        )
    )
    watched = watched_networks(suspect_asn).withColumn("watched", F.lit(True))
    return volumes.join(watched, "asn", "left").select(
        "asn",
        F.coalesce("watched", F.lit(False)).alias("watched"),
        "match_gigabits",
        "ordinary_gigabits",
        (F.col("match_gigabits") - F.col("ordinary_gigabits")).alias("extra_gigabits"),
    )

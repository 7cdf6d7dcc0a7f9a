"""Per-match traffic report of listed addresses.

Inputs are the enriched bucket volumes of each listed address inside its
kick-off's analysis window (`window_ip_traffic`). Everything is keyed by
(ko_timestamp, ip), so many kick-offs are reported in one pass; each key holds
at most 40 buckets, so no group can skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions import columns as C

# Baseline: the hour ending half an hour before kick-off, averaged over its 12
# buckets whether or not they hold traffic. Match: kick-off to 110 minutes on.
BASELINE_START_MINUTES = -90
BASELINE_END_MINUTES = -30
MATCH_END_MINUTES = 110
BASELINE_BUCKETS = 12

KO_IP = ["ko_timestamp", "ip"]
ATTRIBUTES = ["asn", "as_name", "analyse", "vpn", "vpn_name"]


def collapse_buckets(window_traffic: DataFrame, *more: F.Column) -> DataFrame:
    """One volume per (ko_timestamp, ip, timestamp), summed over attribute rows; all-NULL sums to 0.

    `more` are further aggregates to compute per bucket.
    """
    return window_traffic.groupBy(*KO_IP, "timestamp").agg(
        F.coalesce(F.sum("gigabits"), F.lit(0.0)).alias("gigabits"), *more
    )


def _between(ts: str | F.Column, lo_minutes: int, hi_minutes: int) -> F.Column:
    at, ko = F.col(ts) if isinstance(ts, str) else ts, F.col("ko_timestamp")
    return (at >= ko + C.minutes(lo_minutes)) & (at < ko + C.minutes(hi_minutes))


def in_baseline(ts: str | F.Column = "timestamp") -> F.Column:
    return _between(ts, BASELINE_START_MINUTES, BASELINE_END_MINUTES)


def in_match(ts: str | F.Column = "timestamp") -> F.Column:
    return _between(ts, 0, MATCH_END_MINUTES)


def kickoff_phases(collapsed: DataFrame) -> DataFrame:
    """Label bucket volumes 'baseline' or 'match' by bucket start; buckets in neither are dropped."""
    phase = F.when(in_baseline(), F.lit("baseline")).when(in_match(), F.lit("match"))
    return collapsed.withColumn("phase", phase).where(F.col("phase").isNotNull()).select(
        *KO_IP, "timestamp", "phase", "gigabits"
    )


def baseline_noise(collapsed: DataFrame) -> DataFrame:
    """Per (ko_timestamp, ip) with baseline traffic: baseline volume summed and divided by 12."""
    return (
        collapsed.where(in_baseline())
        .groupBy(*KO_IP)
        .agg((F.sum("gigabits") / BASELINE_BUCKETS).alias("noise_gigabits"))
    )


def attach_baseline(collapsed: DataFrame) -> DataFrame:
    """Match-time buckets with their address's baseline, 0 when it has none."""
    volume = F.sum(F.when(in_baseline(), F.col("gigabits"))).over(Window.partitionBy(*KO_IP))
    noise = F.coalesce(volume / BASELINE_BUCKETS, F.lit(0.0))
    return collapsed.withColumn("noise_gigabits", noise).where(in_match())


def excess_volume(with_baseline: DataFrame) -> DataFrame:
    """Volume above baseline (floored at 0) and both volumes as rates over the 300-second bucket."""
    excess = F.greatest(F.col("gigabits") - F.col("noise_gigabits"), F.lit(0.0))
    return with_baseline.withColumns(
        {
            "piracy_gigabits": excess,
            "gbps": F.col("gigabits") / C.BUCKET_SECONDS,
            "piracy_gbps": excess / C.BUCKET_SECONDS,
        }
    )


def _best() -> F.Column:
    """Attributes of the row with the highest asn, as a struct.

    `max` over a struct led by "asn is present" picks it in one aggregate;
    unlike `max_by`, it still returns the VPN attributes when every asn is NULL.
    """
    return F.max(F.struct(F.col("asn").isNotNull().alias("has_asn"), *ATTRIBUTES)).alias("best")


def best_attributes(window_traffic: DataFrame) -> DataFrame:
    """One attribute set per (ko_timestamp, ip): the row with the highest asn, NULL asn only if all are NULL."""
    return window_traffic.groupBy(*KO_IP).agg(_best()).select(*KO_IP, *[F.col(f"best.{a}").alias(a) for a in ATTRIBUTES])


def missing_ips(lists: DataFrame, window_traffic: DataFrame) -> DataFrame:
    """Listed (ko_timestamp, ip) pairs with no traffic row in their window."""
    listed = lists.where(F.col("ip").isNotNull()).select(*KO_IP).distinct()
    seen = window_traffic.select(*KO_IP).distinct()
    return listed.join(seen, KO_IP, "left_anti")


def assemble_report(window_traffic: DataFrame, weeks: DataFrame) -> DataFrame:
    """The 14-column report: match buckets with excess, best attributes and season/game week.

    `weeks` has one (ko_timestamp, season, game_week) row per kick-off. Baseline and attributes
    are windows over an address's few buckets, so that the traffic is computed once.
    """
    best = F.max("best").over(Window.partitionBy(*KO_IP))
    buckets = collapse_buckets(window_traffic, _best()).withColumn("best", best)
    return (
        excess_volume(attach_baseline(buckets))
        .join(weeks.select("ko_timestamp", "season", "game_week"), "ko_timestamp", "inner")
        .select(
            "ip",
            *[F.col(f"best.{a}").alias(a) for a in ATTRIBUTES],
            "season",
            "game_week",
            "ko_timestamp",
            "timestamp",
            "gigabits",
            "piracy_gigabits",
            "gbps",
            "piracy_gbps",
        )
    )


ONE_ROW = ["ko_timestamp", "ip", "timestamp"]
OTHER_COLUMNS = ["gigabits", "piracy_gigabits", "gbps", "piracy_gbps", "season", "game_week", *ATTRIBUTES]


def distinct_report_rows(report: DataFrame) -> DataFrame:
    """One row per kick-off, address and bucket, that of the largest volume: a kick-off loaded twice counts once.

    Sums of the same flows can differ in their last digits from run to run, so whole rows are not compared.
    """
    largest = F.max(F.struct(*OTHER_COLUMNS)).alias("largest")  # NULL counts as least
    return report.groupBy(*ONE_ROW).agg(largest).select(*ONE_ROW, "largest.*")


def report_summary(report: DataFrame) -> DataFrame:
    """Per kick-off: addresses, buckets, total and excess volume, peak total and excess rate, VPN addresses.

    Peaks are over buckets of the summed rates of all reported addresses. Both are
    summed before the peak is taken, so no task holds a kick-off's addresses; NULL keys form their own groups.
    """
    rows = distinct_report_rows(report)
    key = ["season", "game_week", "ko_timestamp"]
    totals = ["gigabits", "piracy_gigabits"]
    per_bucket = rows.groupBy(*key, "timestamp").agg(
        F.count("*").alias("n_rows"), *(F.sum(c).alias(c) for c in (*totals, "gbps", "piracy_gbps"))
    )
    volumes = per_bucket.groupBy(*key).agg(
        F.sum("n_rows").alias("n_rows"),
        *(F.sum(c).alias(c) for c in totals),
        F.max("gbps").alias("peak_gbps"),
        F.max("piracy_gbps").alias("peak_piracy_gbps"),
    )
    addresses = rows.groupBy(*key).agg(
        F.count_distinct("ip").alias("n_addresses"),
        F.count_distinct(F.when(F.col("vpn"), F.col("ip"))).alias("n_vpn_addresses"),
    )
    same = [volumes[c].eqNullSafe(addresses[c]) for c in key]
    return volumes.join(addresses, same).select(
        *(volumes[c] for c in key),
        "n_addresses",
        "n_rows",
        *totals,
        "peak_gbps",
        "peak_piracy_gbps",
        "n_vpn_addresses",
    )


def network_summary(report: DataFrame) -> DataFrame:
    """Per season and network: addresses and kick-offs reported, total and excess volume."""
    rows = distinct_report_rows(report)
    return rows.groupBy("season", "asn").agg(
        F.max("as_name").alias("as_name"),
        F.count_distinct("ip").alias("n_addresses"),
        F.count_distinct("ko_timestamp").alias("n_kickoffs"),
        F.sum("gigabits").alias("gigabits"),
        F.sum("piracy_gigabits").alias("piracy_gigabits"),
    )

"""Daily traffic and surge detection.

`daily_ip_traffic` rolls sampled flows up into five-minute rates per network
and address for heavy senders in watched networks. `detect_surges` scores
each address's daily series against the day's league kick-offs.
`scheduled_detection` runs both for the match days of a span and publishes
one ranked address list per kick-off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.operators import calendar as cal
from flowsurge.operators.rates import attach_daily_total, bucket_rates, heavy_senders, watched_daily_flows
from flowsurge.operators.scoring import flag_surges, rank_within_kickoff, sparse_rise_count, sparse_rises
from flowsurge.operators.series import traffic_pivot
from flowsurge.session import broadcast_if_small
from flowsurge.sources.ip_lists import write_ip_lists
from flowsurge.sources.scans import scan_flows_day
from flowsurge.sources.tables import DAILY_TRAFFIC, Tables

DAILY_LATE_DAYS = 1
LATEST_DAYS = 7


def scale_for_days(flow_scale: DataFrame, days: Iterable[dt.date] | None) -> DataFrame:
    """Scale factors of the given days only (all when `days` is None)."""
    if days is None:
        return flow_scale
    return flow_scale.where(C.utc_date("time").isin(sorted(set(days))))


def daily_ip_traffic(
    t: Tables, days: Iterable[dt.date] | None = None, late_days: int = DAILY_LATE_DAYS
) -> DataFrame:
    """Heavy-sender rates (bf_date, bf_time, asn, ip, gbps, gbps_day) for every start day, or `days`.

    A day D reads flows stored in partitions D .. D + `late_days` that started
    on D. Only watched networks (analyse = 1), counting routers and dotted
    addresses count. A (day, network, address) is kept when its day volume
    exceeds 1 (300 gigabits).
    """
    days = None if days is None else sorted(set(days))
    day_flows = scan_flows_day(t.flows, days, late_days)
    watched = watched_daily_flows(day_flows, t.suspect_asn, t.routers)
    rates = bucket_rates(watched, scale_for_days(t.flow_scale, days))
    return heavy_senders(attach_daily_total(rates))


def write_daily_traffic(daily: DataFrame, folder: str, days: Iterable[dt.date] = ()) -> None:
    """Write daily traffic with one partition per day; rerunning a day replaces only that day.

    `days` are the days that were processed: one without heavy senders is left empty.
    """
    days, written = sorted(set(days)), Observation()
    if days:  # counted while the rows pass by on their way to the table
        daily = daily.observe(written, *(F.count_if(F.col("bf_date") == F.lit(day)).alias(day.isoformat()) for day in days))
    (
        daily.hint("rebalance", "bf_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bf_date")
        .parquet(folder)
    )
    empty = daily.sparkSession.createDataFrame([], DAILY_TRAFFIC).drop("bf_date")
    for day in days:
        if not written.get[day.isoformat()]:
            empty.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/bf_date={day.isoformat()}")


def read_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DAILY_TRAFFIC).parquet(folder).select(*DAILY_TRAFFIC.fieldNames())


def kickoff_windows(fixtures: DataFrame, season: str, days: Iterable[dt.date] | None = None) -> DataFrame:
    """Detection windows (`kickoff_slots`) of a season's league kick-offs, optionally on `days` only."""
    slots = cal.kickoff_slots(cal.league_kickoffs(fixtures, season))
    if days is not None:
        slots = slots.where(F.col("bf_date").isin(sorted(set(days))))
    return slots


def detect_surges(daily: DataFrame, slots: DataFrame) -> DataFrame:
    """Flagged addresses per kick-off with their score and rank: (ko_timestamp, ip, rise_count, rank).

    `slots` are the kick-off windows (`kickoff_windows`). Only series of
    kick-off days are built.
    """
    ko_days = broadcast_if_small(slots.select("bf_date").distinct())
    on_ko_days = daily.join(ko_days, "bf_date", "left_semi")
    rises = sparse_rises(traffic_pivot(on_ko_days), slots)
    flagged = flag_surges(sparse_rise_count(rises))
    return rank_within_kickoff(flagged).select("ko_timestamp", "ip", "rise_count", "rank")


def flow_span(flows: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last start day of the flows; None without flows.

    Start times are read from the first and last partitions only: no flow is stored more than LATEST_DAYS after its start.
    """
    stored = flows.agg(F.min("partition_date").alias("first"), F.max("partition_date").alias("last")).first()
    if stored["first"] is None:
        return None
    late, day = dt.timedelta(days=LATEST_DAYS), C.utc_date("first_switched")
    ends = (F.col("partition_date") <= stored["first"] + late) | (F.col("partition_date") >= stored["last"] - late)
    span = flows.where(ends).agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    return span["first"], span["last"]


def match_days(flows: DataFrame, fixtures: DataFrame, season: str) -> list[dt.date]:
    """Days with a league kick-off of the season, from the first to the last day of the flows.

    A match day without flows counts: its kick-offs get an empty list. One row per
    day comes back to the driver; the list becomes the literal partition filter of the daily scan.
    """
    span = flow_span(flows)
    return [d for d in cal.kickoff_dates(fixtures, season) if span[0] <= d <= span[1]] if span else []


def scheduled_detection(
    spark: SparkSession,
    t: Tables,
    output: str,
    season: str = cal.DEFAULT_SEASON,
    run_days: Iterable[dt.date] | None = None,
) -> DataFrame:
    """Daily detection over `run_days` (default: every day holding flows).

    Days without a league kick-off are skipped. For the rest it writes the
    daily traffic (`<output>/daily_traffic`, by day), one ranked address list
    per kick-off (`<output>/lists`, header-only when nobody is flagged) and a
    manifest (`<output>/manifest`), which it returns: ko_timestamp, list_name,
    n_ips.
    """
    if run_days is None:
        days = match_days(t.flows, t.fixtures, season)
    else:
        gate = cal.match_day_gate(
            spark.createDataFrame([(d,) for d in sorted(set(run_days))], "bf_date date"), t.fixtures, season
        )
        days = sorted(r.bf_date for r in gate.select("bf_date").collect())
    daily_dir = f"{output}/daily_traffic"
    write_daily_traffic(daily_ip_traffic(t, days), daily_dir, days)
    daily = read_daily_traffic(spark, daily_dir)
    slots = kickoff_windows(t.fixtures, season, days)
    # The flagged set feeds both the lists and the manifest; it is read back
    # from the ranking's checkpoint, not recomputed from the flows.
    suspects = detect_surges(daily, slots)
    write_ip_lists(suspects, slots, f"{output}/lists")
    counts = suspects.groupBy("ko_timestamp").agg(F.count("*").alias("n_ips"))
    manifest = (
        slots.select("ko_timestamp")
        .join(counts, "ko_timestamp", "left")
        .select(
            "ko_timestamp",
            C.list_name("ko_timestamp").alias("list_name"),
            F.coalesce(F.col("n_ips"), F.lit(0)).cast("long").alias("n_ips"),
        )
    )
    manifest.write.mode("overwrite").parquet(f"{output}/manifest")
    return spark.read.parquet(f"{output}/manifest")


def detection_list_overlap(suspects: DataFrame, lists: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """Per kick-off: addresses flagged, addresses listed and how many are both.

    `kickoffs` names the kick-offs to report (each appears, with zeros when
    nothing was flagged or listed); `lists` are (ko_timestamp, ip) pairs.
    """
    flagged = suspects.select("ko_timestamp", "ip").distinct().withColumn("flagged", F.lit(True))
    listed = lists.where(F.col("ip").isNotNull()).select("ko_timestamp", "ip").distinct().withColumn("listed", F.lit(True))
    both = flagged.join(listed, ["ko_timestamp", "ip"], "full")
    counts = both.groupBy("ko_timestamp").agg(
        F.count_if(F.col("flagged")).alias("n_flagged"),
        F.count_if(F.col("listed")).alias("n_listed"),
        F.count_if(F.col("flagged") & F.col("listed")).alias("n_both"),
    )
    zero = F.lit(0).cast("long")
    return kickoffs.select("ko_timestamp").distinct().join(counts, "ko_timestamp", "left").select(
        "ko_timestamp",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_flagged", "n_listed", "n_both")],
    )


def detection_backtest(
    daily: DataFrame,
    slots: DataFrame,
    lists: DataFrame,
    rise_mins: Sequence[float] = (0.05, 0.1, 0.15, 0.2),
    count_mins: Sequence[int] = (5, 8, 10, 12, 15),
) -> DataFrame:
    """How well each pair of thresholds finds the listed addresses, over the kick-offs that have a list.

    Returns rise_min, count_min, kickoffs, flagged, listed, hits, precision and recall, a row per
    pair. `lists` are (ko_timestamp, ip) pairs, ip NULL for an empty list. Rises are built once;
    each address and kick-off then has one count per `rise_min`.
    """
    scored = slots.join(lists.select("ko_timestamp").distinct(), "ko_timestamp", "left_semi")
    rises = sparse_rises(traffic_pivot(daily.join(scored.select("bf_date").distinct(), "bf_date", "left_semi")), scored)
    counts = rises.groupBy("ko_timestamp", "ip").agg(
        F.array(*(F.count_if(C.above("rise", rise_min)) for rise_min in rise_mins)).alias("counts")
    )
    listed = lists.join(scored.select("ko_timestamp"), "ko_timestamp", "left_semi").where("ip IS NOT NULL")
    both = counts.join(listed.select("ko_timestamp", "ip").distinct().withColumn("listed", F.lit(True)), ["ko_timestamp", "ip"], "full")
    settings = []
    for i, rise_min in enumerate(rise_mins):
        for count_min in count_mins:
            flagged = F.get("counts", F.lit(i)) > count_min
            settings.append(
                F.struct(
                    F.lit(float(rise_min)).alias("rise_min"),
                    F.lit(count_min).alias("count_min"),
                    F.count_if(flagged).alias("flagged"),
                    F.count_if(flagged & F.col("listed")).alias("hits"),
                )
            )
    totals = both.agg(F.count_if("listed").alias("listed"), F.array(*settings).alias("settings"))
    rows = totals.crossJoin(scored.agg(F.count_distinct("ko_timestamp").alias("kickoffs")))  # one row each
    return rows.select("kickoffs", "listed", F.explode("settings").alias("s")).select(
        "s.rise_min",
        "s.count_min",
        "kickoffs",
        "s.flagged",
        "listed",
        "s.hits",
        F.try_divide("s.hits", "s.flagged").alias("precision"),
        F.try_divide("s.hits", "listed").alias("recall"),
    )

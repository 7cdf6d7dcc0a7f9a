"""Match traffic reports for listed addresses, and loading them into the report table.

`window_ip_traffic` reads each kick-off's analysis window once for all listed
addresses of all kick-offs. `match_traffic_report` turns those volumes into
total and above-baseline traffic per match bucket. `load_match_report`
replaces the processed kick-offs in the report table, and `flows_to_report`
runs the whole chain from raw flows through detection.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.operators import calendar as cal
from flowsurge.operators.flows import semi_routers
from flowsurge.operators.rates import enrich_volumes
from flowsurge.operators.report import assemble_report, missing_ips
from flowsurge.plans.daily import (
    daily_ip_traffic,
    detect_surges,
    kickoff_windows,
    match_days,
    read_daily_traffic,
    write_daily_traffic,
)
from flowsurge.session import broadcast_if_small
from flowsurge.sources.files import move_files
from flowsurge.sources.ip_lists import (
    find_list_files,
    kickoff_names,
    parse_ip_lists,
    read_list_files,
    warn_rejected,
    write_ip_lists,
)
from flowsurge.sources.report_table import append_report, read_report_table, replace_kickoffs
from flowsurge.sources.scans import flows_of_windows, window_partition_days
from flowsurge.sources.tables import Tables

log = logging.getLogger(__name__)

REPORT_LATE_DAYS = 0
WINDOW_COLUMNS = ["ko_timestamp", "timestamp", "ip", "asn", "as_name", "analyse", "vpn", "vpn_name", "gigabits"]


def listed_pairs(lists: DataFrame) -> DataFrame:
    """Distinct (ko_timestamp, ip) pairs with an address."""
    return lists.where(F.col("ip").isNotNull()).select("ko_timestamp", "ip").distinct()


def list_windows(lists: DataFrame, late_days: int = REPORT_LATE_DAYS) -> DataFrame:
    """Analysis windows of the listed kick-offs, optionally reading `late_days` more partitions."""
    windows = cal.analysis_window(lists.select("ko_timestamp").distinct())
    if late_days:
        windows = windows.withColumn("last_partition", F.date_add("last_partition", late_days))
    return windows


def semi_ip_list(flows: DataFrame, lists: DataFrame, late_days: int = REPORT_LATE_DAYS) -> DataFrame:
    """Flows of listed IPv4 sources inside their kick-off's window, once per kick-off.

    Listed pairs are expanded to the partition days their window touches and
    broadcast; flows join them on (partition day, address), so each flow is
    probed against its own day's list only and the scan reads just those days.
    """
    pairs = listed_pairs(lists)
    windows = list_windows(pairs, late_days)
    keyed = broadcast_if_small(
        window_partition_days(windows)
        .join(pairs, "ko_timestamp", "inner")
        .select("ko_timestamp", F.col("ip").alias("list_ip"), "window_start", "window_end", "partition_day")
    )
    pruned = flows_of_windows(flows, windows)
    joined = pruned.join(
        keyed,
        (pruned["partition_date"] == keyed["partition_day"])
        & (pruned["ipv4_src_addr"] == keyed["list_ip"])
        & (pruned["first_switched"] >= keyed["window_start"])
        & (pruned["first_switched"] < keyed["window_end"]),
        "inner",
    )
    return joined.drop("list_ip", "window_start", "window_end", "partition_day")


def window_ip_traffic(t: Tables, lists: DataFrame, late_days: int = REPORT_LATE_DAYS) -> DataFrame:
    """Enriched gigabits per (kick-off, bucket, address, attributes) inside each analysis window.

    Only counting routers count; buckets without a scale factor are dropped;
    unknown networks keep NULL attributes.
    """
    listed = semi_routers(semi_ip_list(t.flows, lists, late_days), t.routers)
    summed = listed.groupBy(
        "ko_timestamp",
        C.time_bucket("first_switched").alias("bucket"),
        F.col("ipv4_src_addr").alias("ip"),
        F.col("src_asn").alias("asn"),
    ).agg(F.sum("in_bytes").alias("in_bytes"))
    return enrich_volumes(summed, t.flow_scale, t.suspect_asn, t.vpn_ips).select(*WINDOW_COLUMNS)


def match_traffic_report(window_traffic: DataFrame, lists: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Report rows (14 columns) of the listed kick-offs; a kick-off with no or several game weeks fails."""
    weeks = cal.season_game_week(lists.select("ko_timestamp").distinct(), fixtures)
    return assemble_report(window_traffic, weeks)


def warn_missing(missing: DataFrame, folder: str | None) -> None:
    """Write the listed addresses without traffic to `folder` (if given) and log how many there are."""
    if folder is not None:
        missing.write.mode("overwrite").parquet(folder)
        n = missing.sparkSession.read.parquet(folder).count()
    else:
        n = missing.count()
    if n:
        log.warning("%d listed addresses have no traffic in their analysis window", n)


def build_reports(
    spark: SparkSession, t: Tables, lists: DataFrame, missing_folder: str | None = None
) -> DataFrame:
    """Report rows of every kick-off in `lists`, after the game-week check and the missing-address warning.

    The window volumes feed both the warning and the report, so they are
    checkpointed once.
    """
    kickoffs = lists.select("ko_timestamp").distinct()
    cal.check_game_weeks(kickoffs, t.fixtures)
    window = window_ip_traffic(t, lists).checkpoint()
    warn_missing(missing_ips(lists, window), missing_folder)
    return match_traffic_report(window, lists, t.fixtures)


def load_match_report(
    spark: SparkSession, t: Tables, lines: DataFrame, table: str, missing_folder: str | None = None
) -> DataFrame:
    """Rebuild every kick-off named by a valid list file and replace exactly those in `table`.

    Files with unusable names are reported and ignored. A processed kick-off
    without report rows (header-only list, or no traffic) is cleared. Returns
    the whole resulting table.
    """
    warn_rejected(lines)
    lists = parse_ip_lists(lines).checkpoint()
    report = build_reports(spark, t, lists, missing_folder)
    replace_kickoffs(spark, report, lists.select("ko_timestamp"), table)
    return read_report_table(spark, table)


def report_chosen_lists(
    spark: SparkSession, t: Tables, folder: str, names: list[str], table: str, processed: str, missing_folder: str | None = None
) -> DataFrame:
    """Report the list files of exactly these `names` in `folder`, and move them to `processed`.

    Either all of them are reported or none: a name that is unusable, missing or that several files
    have raises ValueError before anything changes (see `find_list_files`). Each file alone is its
    kick-off's list. Those kick-offs are replaced in `table`; other kick-offs and files stay as
    they are. Files move only after the load, so a run that fails can be repeated.
    Returns the whole resulting table.
    """
    files = find_list_files(spark, folder, names)
    if files:
        lists = parse_ip_lists(read_list_files(spark, list(files.values()))).checkpoint()
        kickoffs = kickoff_names(spark.createDataFrame([(n,) for n in files], "file_name string"))
        lists = kickoffs.select("ko_timestamp").join(lists, "ko_timestamp", "left")  # an empty file clears its kick-off
        report = build_reports(spark, t, lists, missing_folder)
        replace_kickoffs(spark, report, kickoffs, table)
        move_files(spark, [(path, f"{processed.rstrip('/')}/{name}") for name, path in files.items()])
    return read_report_table(spark, table)


def append_match_report(
    spark: SparkSession, t: Tables, lines: DataFrame, table: str, missing_folder: str | None = None
) -> DataFrame:
    """Build reports for the valid lists and append them to `table` without removing anything."""
    warn_rejected(lines)
    lists = parse_ip_lists(lines).checkpoint()
    append_report(build_reports(spark, t, lists, missing_folder), table)
    return read_report_table(spark, table)


def flows_to_report(
    spark: SparkSession, t: Tables, output: str, table: str, season: str = cal.DEFAULT_SEASON
) -> DataFrame:
    """The whole chain: daily traffic of match days, detection, lists, reports and table load.

    Writes `<output>/daily_traffic`, `<output>/lists` (one per kick-off) and
    `<output>/missing_ips`; every league kick-off of the season within the
    flow span is replaced in `table`, including those with nobody flagged.
    Returns the whole resulting table.
    """
    days = match_days(t.flows, t.fixtures, season)
    daily_dir = f"{output}/daily_traffic"
    write_daily_traffic(daily_ip_traffic(t, days), daily_dir, days)
    slots = kickoff_windows(t.fixtures, season, days)
    suspects = detect_surges(read_daily_traffic(spark, daily_dir), slots)
    write_ip_lists(suspects, slots, f"{output}/lists")
    lists = (
        slots.select("ko_timestamp")
        .join(suspects.select("ko_timestamp", "ip"), "ko_timestamp", "left")
        .checkpoint()
    )
    report = build_reports(spark, t, lists, f"{output}/missing_ips")
    replace_kickoffs(spark, report, lists.select("ko_timestamp"), table)
    return read_report_table(spark, table)

"""Runnable jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

`tables_dir` holds `flows.parquet`, `flow_scale.parquet`, `suspect_asn.parquet`,
`routers.parquet`, `vpn_ips.parquet`, `fixtures.parquet` and
`ip_list_lines.parquet` (each a file or a partitioned folder). Jobs that
write (lists, daily traffic, side outputs) put their files in a fresh folder
under the session's checkpoint folder and return what they wrote, read back.

Each job runs over whole tables; the season of the detection jobs is the
library default (`flowsurge.operators.calendar.DEFAULT_SEASON`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.operators import calendar as cal
from flowsurge.operators import flows as fl
from flowsurge.operators import groups
from flowsurge.operators import lookalikes
from flowsurge.operators import networks
from flowsurge.operators import prefixes
from flowsurge.operators import rates
from flowsurge.operators import report as rp
from flowsurge.operators import scoring
from flowsurge.operators import segments
from flowsurge.operators import series
from flowsurge.operators import sessions
from flowsurge.operators.ordering import sort_daily_traffic as number_daily_traffic
from flowsurge.plans import daily as daily_plan
from flowsurge.plans import learned
from flowsurge.plans import report as report_plan
from flowsurge.session import saved, work_dir
from flowsurge.sources import flow_table
from flowsurge.sources import ip_lists
from flowsurge.sources import scans
from flowsurge.sources.tables import Tables

SEASON = cal.DEFAULT_SEASON


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables.load(spark, tables_dir)


# --- scans and flow-level operators -------------------------------------------------------


def ingest_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new flow table, loaded from the flows as a raw export: each flow once, by ingestion day."""
    table = f"{work_dir(spark, 'ingest_flows')}/flows.parquet"
    flow_table.ingest_flows(_t(spark, tables_dir).flows, table)
    return flow_table.read_flow_table(spark, table)


def scan_flows_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows of every start day read from that day's and the next day's partition."""
    return scans.scan_flows_day(_t(spark, tables_dir).flows)


def scan_flows_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows of each league kick-off's analysis window, from the partitions the window touches."""
    t = _t(spark, tables_dir)
    windows = cal.analysis_window(cal.league_kickoffs(t.fixtures, SEASON))
    return scans.scan_flows_range(t.flows, windows)


def source_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flow's chosen source address."""
    f = _t(spark, tables_dir).flows
    return fl.with_source_address(f).select("first_switched", "ipv4_src_addr", "ipv6_src_addr", "ip")


def dotted_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows whose chosen source address contains a dot."""
    return fl.dotted_addresses(_t(spark, tables_dir).flows).select(*fl.FLOW_COLUMNS, "ip")


def time_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flow's five-minute bucket."""
    f = _t(spark, tables_dir).flows
    return f.select("first_switched", C.time_bucket("first_switched").alias("bucket"))


def bucket_date_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct bucket holding flows, with its UTC date, time and slot."""
    buckets = _t(spark, tables_dir).flows.select(C.time_bucket("first_switched").alias("bucket")).distinct()
    return buckets.select(
        "bucket",
        C.utc_date("bucket").alias("bf_date"),
        C.time_of_day_text("bucket").alias("bf_time"),
        C.slot_of_day("bucket").alias("slot"),
    )


def bytes_to_gbps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scaled flow's contribution to its bucket rate, in Gbps."""
    t = _t(spark, tables_dir)
    return fl.flow_rates(t.flows, t.flow_scale)


def bytes_to_gigabits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scaled flow's volume in gigabits."""
    t = _t(spark, tables_dir)
    return fl.flow_volumes(t.flows, t.flow_scale)


def join_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows with the scale factor of their bucket."""
    t = _t(spark, tables_dir)
    return fl.join_scale(t.flows, t.flow_scale)


def semi_suspect_asn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows from watched networks."""
    t = _t(spark, tables_dir)
    return fl.semi_suspect_asn(t.flows, t.suspect_asn)


def semi_routers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows from counting routers."""
    t = _t(spark, tables_dir)
    return fl.semi_routers(t.flows, t.routers)


def enrich_asn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows with network name, class and 2020-list flag."""
    t = _t(spark, tables_dir)
    return fl.enrich_asn(t.flows, t.suspect_asn).select(
        "first_switched", "ipv4_src_addr", "src_asn", "in_bytes", "as_name", "analyse", "is_pl2020"
    )


def enrich_vpn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows with VPN flag and service name of their IPv4 source."""
    t = _t(spark, tables_dir)
    return fl.enrich_vpn(t.flows, t.vpn_ips).select("first_switched", "ipv4_src_addr", "in_bytes", "vpn", "vpn_name")


def classify_asn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks with their recoded analysis class."""
    return fl.classify_networks(_t(spark, tables_dir).suspect_asn)


def vpn_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VPN-list addresses with a definite flag."""
    return fl.vpn_flags(_t(spark, tables_dir).vpn_ips)


# --- calendar ----------------------------------------------------------------------------


def season_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The season's league fixtures."""
    return cal.season_fixtures(_t(spark, tables_dir).fixtures, SEASON)


def sort_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The season's league fixtures ranked newest date first."""
    return cal.sort_by_time(_t(spark, tables_dir).fixtures, SEASON)


def distinct_kickoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The season's league kick-offs with date, time and number of matches."""
    return cal.distinct_kickoffs(_t(spark, tables_dir).fixtures, SEASON)


def kickoff_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The season's league kick-offs with slot and detection window."""
    slots = cal.kickoff_slots(cal.league_kickoffs(_t(spark, tables_dir).fixtures, SEASON))
    return slots.select("ko_timestamp", "slot", "first_slot", "last_slot")


def analysis_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every league kick-off's analysis window and partitions."""
    return cal.analysis_window(cal.league_kickoffs(_t(spark, tables_dir).fixtures, None))


def list_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every league kick-off's list file name."""
    return cal.list_names(cal.league_kickoffs(_t(spark, tables_dir).fixtures, None))


def match_day_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days holding flows that have a league kick-off of the season."""
    t = _t(spark, tables_dir)
    days = cal.flow_days(t.flows, among=cal.kickoff_dates(t.fixtures, SEASON))
    return cal.match_day_gate(days, t.fixtures, SEASON)


# --- daily traffic -----------------------------------------------------------------------


def _watched(t: Tables) -> DataFrame:
    return rates.watched_daily_flows(scans.scan_flows_day(t.flows), t.suspect_asn, t.routers)


def bucket_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute rates of watched networks before the daily threshold."""
    t = _t(spark, tables_dir)
    return rates.bucket_rates(_watched(t), t.flow_scale)


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day volume and bucket count per network and address."""
    t = _t(spark, tables_dir)
    return rates.daily_totals(rates.bucket_rates(_watched(t), t.flow_scale))


def attach_daily_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every five-minute rate with its day total."""
    t = _t(spark, tables_dir)
    return rates.attach_daily_total(rates.bucket_rates(_watched(t), t.flow_scale))


def daily_ip_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily heavy-sender traffic, written by day and read back."""
    out = work_dir(spark, "daily_ip_traffic")
    daily_plan.write_daily_traffic(daily_plan.daily_ip_traffic(_t(spark, tables_dir)), out)
    return daily_plan.read_daily_traffic(spark, out)


def sort_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily heavy-sender traffic numbered in output order."""
    return number_daily_traffic(daily_plan.daily_ip_traffic(_t(spark, tables_dir)))


def bucket_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched bucket volumes of every IPv4 source over the whole span."""
    t = _t(spark, tables_dir)
    return rates.bucket_volumes(t.flows, t.flow_scale, t.suspect_asn, t.routers, t.vpn_ips)


# --- series and detection ----------------------------------------------------------------


def _pivot(t: Tables) -> DataFrame:
    return series.traffic_pivot(daily_plan.daily_ip_traffic(t))


def _rises(t: Tables) -> DataFrame:
    pivot = series.deal_series(_pivot(t))
    norm = series.minmax_normalize(series.densify_series(pivot), series.top_talkers(pivot))
    return series.lagged_rise(series.centered_smooth(norm))


def _season_slots(t: Tables) -> DataFrame:
    return cal.kickoff_slots(cal.league_kickoffs(t.fixtures, SEASON))


def _scores(t: Tables) -> DataFrame:
    pivot = _pivot(t)
    return scoring.all_rise_counts(pivot, series.top_talkers(pivot), _season_slots(t))


def traffic_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day series of heavy senders, one value per slot with traffic."""
    return _pivot(_t(spark, tables_dir))


def top_talkers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose peak exceeds 0.02 Gbps."""
    return series.top_talkers(_pivot(_t(spark, tables_dir)))


def densify_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series completed to 288 slots."""
    return series.densify_series(series.deal_series(_pivot(_t(spark, tables_dir))))


def minmax_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-talker series scaled to [0, 1]."""
    pivot = series.deal_series(_pivot(_t(spark, tables_dir)))
    return series.minmax_normalize(series.densify_series(pivot), series.top_talkers(pivot))


def rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing eight-slot mean of the normalised series."""
    pivot = series.deal_series(_pivot(_t(spark, tables_dir)))
    return series.rolling_mean(series.minmax_normalize(series.densify_series(pivot), series.top_talkers(pivot)))


def centered_smooth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred eight-slot mean of the normalised series."""
    pivot = series.deal_series(_pivot(_t(spark, tables_dir)))
    return series.centered_smooth(series.minmax_normalize(series.densify_series(pivot), series.top_talkers(pivot)))


def lagged_rise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-slot rise of the smoothed series."""
    return _rises(_t(spark, tables_dir))


def kickoff_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rises at the detection-window slots of each kick-off of the season."""
    t = _t(spark, tables_dir)
    pivot = _pivot(t)
    return scoring.window_rises(pivot, series.top_talkers(pivot), _season_slots(t))


def rise_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every top-talker series against each kick-off of its day."""
    return _scores(_t(spark, tables_dir))


def rank_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score ranked within its kick-off."""
    return scoring.rank_within_kickoff(_scores(_t(spark, tables_dir))).select(
        "ko_timestamp", "ip", "rise_count", "rank"
    )


def detect_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged addresses per league kick-off of the season, ranked."""
    t = _t(spark, tables_dir)
    slots = daily_plan.kickoff_windows(t.fixtures, SEASON)
    days = sorted(r.bf_date for r in slots.select("bf_date").distinct().collect())
    return daily_plan.detect_surges(daily_plan.daily_ip_traffic(t, days), slots)


def scheduled_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily detection over the flow span; returns the manifest of written lists."""
    return daily_plan.scheduled_detection(spark, _t(spark, tables_dir), work_dir(spark, "scheduled_detection"), SEASON)


def write_ip_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every kick-off's list and read the address lines back."""
    out = work_dir(spark, "write_ip_lists")
    daily_plan.scheduled_detection(spark, _t(spark, tables_dir), out, SEASON)
    return ip_lists.read_back_lists(spark, f"{out}/lists")


# --- lists and reports -------------------------------------------------------------------


def _lists(t: Tables) -> DataFrame:
    return ip_lists.parse_ip_lists(t.ip_list_lines)


def kickoff_from_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kick-off parsed from each list file name."""
    return ip_lists.kickoff_names(_t(spark, tables_dir).ip_list_lines)


def read_ip_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(kick-off, address) pairs of the valid list files."""
    t = _t(spark, tables_dir)
    ip_lists.warn_rejected(t.ip_list_lines)
    return _lists(t)


def season_game_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season and game week of each listed kick-off; fails on none or several."""
    t = _t(spark, tables_dir)
    kickoffs = _lists(t).select("ko_timestamp").distinct()
    cal.check_game_weeks(kickoffs, t.fixtures)
    return cal.season_game_week(kickoffs, t.fixtures)


def semi_ip_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows of listed addresses in their kick-off's window."""
    t = _t(spark, tables_dir)
    return report_plan.semi_ip_list(t.flows, _lists(t)).select("ko_timestamp", *fl.FLOW_COLUMNS)


def window_ip_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched bucket volumes of the listed addresses in their windows."""
    t = _t(spark, tables_dir)
    return report_plan.window_ip_traffic(t, _lists(t))


def _window(t: Tables) -> DataFrame:
    return report_plan.window_ip_traffic(t, _lists(t))


def collapse_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One volume per listed address and bucket."""
    return rp.collapse_buckets(_window(_t(spark, tables_dir)))


def kickoff_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket volumes labelled baseline or match."""
    return rp.kickoff_phases(rp.collapse_buckets(_window(_t(spark, tables_dir))))


def baseline_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-match baseline per listed address."""
    return rp.baseline_noise(rp.collapse_buckets(_window(_t(spark, tables_dir))))


def attach_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match buckets with their baseline."""
    return rp.attach_baseline(rp.collapse_buckets(_window(_t(spark, tables_dir))))


def excess_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match buckets with excess volume and rates."""
    return rp.excess_volume(rp.attach_baseline(rp.collapse_buckets(_window(_t(spark, tables_dir)))))


def best_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One attribute set per listed address and kick-off."""
    return rp.best_attributes(_window(_t(spark, tables_dir)))


def match_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match report of every listed kick-off."""
    t = _t(spark, tables_dir)
    lists = _lists(t)
    cal.check_game_weeks(lists, t.fixtures)
    return report_plan.match_traffic_report(report_plan.window_ip_traffic(t, lists), lists, t.fixtures)


def missing_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed addresses without traffic in their window."""
    t = _t(spark, tables_dir)
    lists = _lists(t)
    return rp.missing_ips(lists, report_plan.window_ip_traffic(t, lists))


# --- summaries ---------------------------------------------------------------------------


def report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kick-off totals and peaks of the report table."""
    return rp.report_summary(_t(spark, tables_dir).match_ip_traffic)


def network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and network totals of the report table."""
    return rp.network_summary(_t(spark, tables_dir).match_ip_traffic)


def detection_list_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged, listed and both, per season kick-off on a day holding flows."""
    t = _t(spark, tables_dir)
    days = daily_plan.match_days(t.flows, t.fixtures, SEASON)
    slots = daily_plan.kickoff_windows(t.fixtures, SEASON, days)
    suspects = daily_plan.detect_surges(daily_plan.daily_ip_traffic(t, days), slots)
    return daily_plan.detection_list_overlap(suspects, _lists(t), slots)


def late_flow_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late flows land: per ingestion day and lag in days, flows and their share."""
    return fl.late_flow_share(_t(spark, tables_dir).flows)


def daily_traffic_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow records and bytes of each day by the step of the daily traffic job that drops them."""
    t = _t(spark, tables_dir)
    return rates.traffic_audit(t.flows, t.flow_scale, t.suspect_asn, t.routers, daily_plan.DAILY_LATE_DAYS)


def detection_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the detector against uploaded lists, per pair of thresholds."""
    t = _t(spark, tables_dir)
    days = daily_plan.match_days(t.flows, t.fixtures, SEASON)
    slots = daily_plan.kickoff_windows(t.fixtures, SEASON, days)
    return daily_plan.detection_backtest(daily_plan.daily_ip_traffic(t, days), slots, _lists(t))


def learned_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses of later match days by the probability of being listed, learned from earlier lists."""
    t = _t(spark, tables_dir)
    return learned.learned_detection(_pivot(t), _season_slots(t), _lists(t))


# --- senders ------------------------------------------------------------------------------


def _watched(t: Tables) -> DataFrame:
    return rates.watched_daily_flows(scans.scan_flows_day(t.flows), t.suspect_asn, t.routers)


def sending_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each address keeps sending, and how many matches they overlap."""
    t = _t(spark, tables_dir)
    kickoffs = [r.ko for r in cal.league_kickoffs(t.fixtures, SEASON).select(C.epoch_seconds("ko_timestamp").alias("ko")).collect()]
    return sessions.sending_sessions(_watched(t), t.flow_scale, kickoffs)


def heavy_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address blocks that hold at least 1% of a match's traffic outside smaller such blocks."""
    t = _t(spark, tables_dir)
    volumes = prefixes.match_volumes(rates.bucket_rates(_watched(t), t.flow_scale), cal.league_kickoffs(t.fixtures, SEASON))
    return prefixes.heavy_prefixes(saved(volumes, "match-volumes"))


def traffic_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each top talker's day, cut into stretches of steady traffic."""
    pivot = series.deal_series(_pivot(_t(spark, tables_dir)))
    dense = series.densify_series(pivot)
    return segments.change_points(series.minmax_normalize(dense, series.top_talkers(pivot)), dense)


def surging_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of addresses flagged at the same two or more kick-offs."""
    t = _t(spark, tables_dir)
    days = daily_plan.match_days(t.flows, t.fixtures, SEASON)
    slots = daily_plan.kickoff_windows(t.fixtures, SEASON, days)
    suspects = daily_plan.detect_surges(daily_plan.daily_ip_traffic(t, days), slots)
    return groups.surging_together(suspects, [r.ko_timestamp for r in slots.select("ko_timestamp").collect()])


def networks_to_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each network's traffic during matches next to the same hours of days without any."""
    t = _t(spark, tables_dir)
    first, last = daily_plan.flow_span(t.flows) or (None, None)
    kickoffs = cal.league_kickoffs(t.fixtures, SEASON).where(C.utc_date("ko_timestamp").between(F.lit(first), F.lit(last)))
    free = cal.free_days(t.fixtures, first, last) if first else []
    return networks.networks_to_watch(scans.scan_flows_day(t.flows), t.flow_scale, t.suspect_asn, t.routers, kickoffs, free)


def lookalike_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listed address, the five unlisted ones whose traffic around the kick-off has the most similar shape."""
    t = _t(spark, tables_dir)
    lists = saved(_lists(t), "lists")
    days = [r.day for r in lists.select(C.utc_date("ko_timestamp").alias("day")).distinct().collect()]
    pivot = saved(series.traffic_pivot(daily_plan.daily_ip_traffic(t, days)), "series")
    return lookalikes.lookalike_addresses(lookalikes.match_series(pivot, lists))

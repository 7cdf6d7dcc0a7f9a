"""Reruns, match days without flows, and kick-offs whose season and game week are not certain."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowsurge.operators.calendar import check_game_weeks
from flowsurge.operators.report import report_summary
from flowsurge.plans import daily
from flowsurge.sources.tables import DAILY_TRAFFIC, FIXTURES, MATCH_REPORT, Tables

KICKOFF = dt.datetime(2025, 8, 16, 14, 0, tzinfo=dt.UTC)


def test_a_rerun_without_heavy_senders_empties_its_day(spark, scratch):
    days = [dt.date(2025, 8, 16), dt.date(2025, 8, 17)]
    rows = spark.createDataFrame([(d, "14:00:00", 1, "10.0.0.1", 0.1, 2.0) for d in days], DAILY_TRAFFIC)
    folder = f"{scratch}/daily"
    daily.write_daily_traffic(rows, folder, days)
    daily.write_daily_traffic(rows.limit(0), folder, days[:1])
    assert [r.bf_date for r in daily.read_daily_traffic(spark, folder).collect()] == days[1:]


def test_match_days_without_flows_count(spark, data_dir):
    t = Tables.load(spark, f"{data_dir}/sf0.001")
    day = F.to_date("first_switched")
    without = t.flows.where(day != dt.date(2025, 8, 16))
    assert dt.date(2025, 8, 16) in daily.match_days(without, t.fixtures, "2025-2026")


@pytest.mark.parametrize("weeks", [[], [1, 2]])
def test_kickoffs_need_one_game_week(spark, weeks):
    rows = [(i, "2025-2026", week, "PL", KICKOFF, KICKOFF.date(), "14:00:00", "A", "B") for i, week in enumerate(weeks)]
    kickoffs = spark.createDataFrame([(KICKOFF,)], "ko_timestamp timestamp")
    with pytest.raises((ValueError, PySparkException), match="2025-08-16"):
        check_game_weeks(kickoffs, spark.createDataFrame(rows, FIXTURES))


def test_summary_counts_a_reloaded_report_once(spark):
    def row(ip, minute, gigabits):
        time = KICKOFF + dt.timedelta(minutes=minute)
        return (ip, 1, "n", 1, ip == "a", None, "2025-2026", 1, KICKOFF, time, gigabits, gigabits / 2, gigabits / 300, gigabits / 600)

    once = [row("a", 0, 300.0), row("b", 0, 600.0), row("a", 5, 600.0)]
    again = [row("a", 0, 300.0000001), *once[1:]]
    found = report_summary(spark.createDataFrame(once + again, MATCH_REPORT)).first()
    assert (found.n_addresses, found.n_rows, found.n_vpn_addresses) == (2, 3, 1)
    assert found.gigabits == pytest.approx(1500) and found.piracy_gigabits == pytest.approx(750)
    assert found.peak_gbps == pytest.approx(3) and found.peak_piracy_gbps == pytest.approx(1.5)


def test_backtest_agrees_with_the_detector(spark, data_dir):
    t = Tables.load(spark, f"{data_dir}/sf0.01")
    days = daily.match_days(t.flows, t.fixtures, "2025-2026")
    traffic = daily.daily_ip_traffic(t, days).checkpoint()
    slots = daily.kickoff_windows(t.fixtures, "2025-2026", days)
    flagged = {(r.ko_timestamp, r.ip) for r in daily.detect_surges(traffic, slots).collect()}
    assert flagged
    # Made-up lists: one flagged address and one without traffic for each kick-off.
    kickoffs = [r.ko_timestamp for r in slots.collect()]
    pairs = {next((f for f in sorted(flagged) if f[0] == ko), (ko, "203.0.113.250")) for ko in kickoffs}
    pairs |= {(ko, "203.0.113.251") for ko in kickoffs}
    lists = spark.createDataFrame(sorted(pairs), "ko_timestamp timestamp, ip string")
    found = {(r.rise_min, r.count_min): r for r in daily.detection_backtest(traffic, slots, lists).collect()}
    usual = found[0.1, 10]
    assert len(found) == 20
    assert (usual.kickoffs, usual.flagged, usual.listed) == (len(kickoffs), len(flagged), len(pairs))
    assert usual.hits == len(flagged & pairs) and usual.recall == usual.hits / len(pairs)
    assert found[0.05, 5].flagged >= usual.flagged >= found[0.2, 15].flagged

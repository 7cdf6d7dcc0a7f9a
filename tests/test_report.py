"""Match reports: the worked example, window traffic from raw flows and the missing-address warning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowsurge.operators import report as rp
from flowsurge.plans import report as report_plan
from flowsurge.sources.tables import (
    FIXTURES,
    FLOW_SCALE,
    FLOWS,
    IP_LIST_LINES,
    MATCH_REPORT,
    ROUTERS,
    SUSPECT_ASN,
    VPN_IPS,
    Tables,
)

UTC = dt.timezone.utc
KO = dt.datetime(2024, 1, 6, 15, 0, tzinfo=UTC)
KO_NAIVE = dt.datetime(2024, 1, 6, 15, 0)


def at(h, m):
    return dt.datetime(2024, 1, 6, h, m, tzinfo=UTC)


WINDOW_SCHEMA = (
    "ko_timestamp timestamp, timestamp timestamp, ip string, asn bigint, as_name string, "
    "analyse int, vpn boolean, vpn_name string, gigabits double"
)


def attrs(asn):
    return {None: (None, None), 64512: ("net_0", 1), 64513: ("net_1", 2)}[asn]


@pytest.fixture(scope="module")
def window(spark):
    rows = [
        ("A", at(13, 30), 64512, 60.0),
        ("A", at(14, 25), None, 60.0),
        ("A", at(14, 30), 64513, 999.0),
        ("A", at(15, 0), 64512, 200.0),
        ("A", at(15, 0), None, 110.0),
        ("A", at(15, 5), 64512, 4.0),
        ("A", at(16, 45), 64512, 40.0),
        ("A", at(16, 50), 64512, 500.0),
        ("B", at(15, 0), None, 30.0),
        ("C", at(13, 30), 64512, 12.0),
    ]
    data = [(KO, t, ip, asn, *attrs(asn), ip == "B", "vpn_b" if ip == "B" else None, g) for ip, t, asn, g in rows]
    return spark.createDataFrame(data, WINDOW_SCHEMA)


def test_worked_example(spark, window):
    weeks = spark.createDataFrame([(KO, "2023-2024", 20)], "ko_timestamp timestamp, season string, game_week int")
    got = sorted(
        (r.ip, r.asn, r.timestamp.strftime("%H:%M"), r.gigabits, r.piracy_gigabits, round(r.gbps, 8), round(r.piracy_gbps, 8))
        for r in rp.assemble_report(window, weeks).collect()
    )
    assert got == [
        ("A", 64513, "15:00", 310.0, 300.0, 1.03333333, 1.0),
        ("A", 64513, "15:05", 4.0, 0.0, 0.01333333, 0.0),
        ("A", 64513, "16:45", 40.0, 30.0, 0.13333333, 0.1),
        ("B", None, "15:00", 30.0, 30.0, 0.1, 0.1),
    ]


def test_baseline_divides_by_twelve(window):
    got = {r.ip: r.noise_gigabits for r in rp.baseline_noise(rp.collapse_buckets(window)).collect()}
    assert got == {"A": 10.0, "C": 1.0}


def test_phases(window):
    phases = {(r.ip, r.timestamp.strftime("%H:%M")): r.phase for r in rp.kickoff_phases(rp.collapse_buckets(window)).collect()}
    assert phases[("A", "13:30")] == "baseline" and phases[("A", "14:25")] == "baseline"
    assert ("A", "14:30") not in phases and ("A", "16:50") not in phases
    assert phases[("A", "16:45")] == "match"


def test_best_attributes_prefer_a_network(window):
    got = {r.ip: (r.asn, r.as_name, r.vpn, r.vpn_name) for r in rp.best_attributes(window).collect()}
    assert got == {"A": (64513, "net_1", False, None), "B": (None, None, True, "vpn_b"), "C": (64512, "net_0", False, None)}


def test_excess_laws(window):
    rows = rp.excess_volume(rp.attach_baseline(rp.collapse_buckets(window))).collect()
    assert rows
    for r in rows:
        assert 0 <= r.piracy_gigabits <= r.gigabits
        if r.noise_gigabits == 0:
            assert r.piracy_gigabits == r.gigabits


def test_missing_ips(spark, window):
    lists = spark.createDataFrame([(KO, ip) for ip in "ABCD"] + [(KO, "D")], "ko_timestamp timestamp, ip string")
    assert [(r.ip) for r in rp.missing_ips(lists, window).collect()] == ["D"]


# --- window traffic from raw flows ------------------------------------------------------


def tables(spark, flows, lines, fixtures=()):
    scale_rows = [(dt.datetime(2024, 1, 5, tzinfo=UTC) + dt.timedelta(minutes=5 * n), 1.0) for n in range(3 * 288)]
    scale_rows = [r for r in scale_rows if r[0] != at(15, 10)]  # one bucket without a scale factor
    return Tables(
        flows=spark.createDataFrame(flows, FLOWS),
        flow_scale=spark.createDataFrame(scale_rows, FLOW_SCALE),
        suspect_asn=spark.createDataFrame([(64512, "net_0", 1, True), (64513, "net_1", 1, False)], SUSPECT_ASN),
        routers=spark.createDataFrame([("192.0.2.1", True), ("192.0.2.2", False)], ROUTERS),
        vpn_ips=spark.createDataFrame([("10.0.0.2", None, "Some VPN  ")], VPN_IPS),
        fixtures=spark.createDataFrame(list(fixtures), FIXTURES),
        ip_list_lines=spark.createDataFrame(lines, IP_LIST_LINES),
        match_ip_traffic=spark.createDataFrame([], MATCH_REPORT),
    )


def flow(t, ip, asn=64512, nbytes=12_500, exporter="192.0.2.1", part=None):
    return (t, ip, "::", asn, nbytes, exporter, part or t.date())


def test_window_traffic_from_flows(spark):
    landed = dt.datetime(2024, 1, 6, 18, 0, tzinfo=UTC)
    lines = [
        ("ips_20240106_1500_UTC.csv", "ip", landed),
        ("ips_20240106_1500_UTC.csv", "10.0.0.1", landed),
        ("ips_20240106_1500_UTC.csv", " 10.0.0.1\r", landed),
        ("ips_20240106_1500_UTC.csv", "10.0.0.2", landed),
        ("ips_20240106_1530_UTC.csv", "10.0.0.1", landed),
    ]
    flows = [
        flow(at(15, 1), "10.0.0.1"),
        flow(at(15, 2), "10.0.0.1", asn=None),
        flow(at(15, 3), "10.0.0.1", exporter="192.0.2.2"),  # not a counting router
        flow(at(15, 11), "10.0.0.1"),  # bucket without a scale factor
        flow(at(16, 49), "10.0.0.1", part=dt.date(2024, 1, 7)),  # stored after the window's last day
        flow(at(13, 29), "10.0.0.1"),  # before the window
        flow(at(15, 4), "10.0.0.2", asn=99),  # unknown network
        flow(at(15, 4), "10.0.0.3"),  # not listed
    ]
    t = tables(spark, flows, lines)
    lists = report_plan.parse_ip_lists(t.ip_list_lines)
    got = sorted(
        ((r.ko_timestamp.strftime("%H:%M"), r.ip, r.timestamp.strftime("%H:%M"), r.asn, r.as_name, r.analyse, r.vpn, r.vpn_name, r.gigabits)
         for r in report_plan.window_ip_traffic(t, lists).collect()),
        key=repr,
    )
    assert got == sorted([
        ("15:00", "10.0.0.1", "15:00", None, None, None, False, None, 1.0),
        ("15:00", "10.0.0.1", "15:00", 64512, "net_0", 1, False, None, 1.0),
        ("15:00", "10.0.0.2", "15:00", 99, None, None, False, "Some VPN  ", 1.0),
        ("15:30", "10.0.0.1", "15:00", None, None, None, False, None, 1.0),
        ("15:30", "10.0.0.1", "15:00", 64512, "net_0", 1, False, None, 1.0),
    ], key=repr)


def test_many_kickoffs_equal_union_of_single_runs(spark):
    landed = dt.datetime(2024, 1, 6, 18, 0, tzinfo=UTC)
    lines = [
        ("ips_20240106_1500_UTC.csv", "10.0.0.1", landed),
        ("ips_20240106_1600_+0100.csv", "10.0.0.2", landed),
        ("ips_20240106_1630_UTC.csv", "10.0.0.1", landed),
    ]
    flows = [flow(at(h, m), ip) for h in (14, 15, 16) for m in (0, 20, 40) for ip in ("10.0.0.1", "10.0.0.2")]
    t = tables(spark, flows, lines)
    lists = report_plan.parse_ip_lists(t.ip_list_lines)
    together = sorted((tuple(r) for r in report_plan.window_ip_traffic(t, lists).collect()), key=repr)
    apart = []
    for ko in [r.ko_timestamp for r in lists.select("ko_timestamp").distinct().collect()]:
        one = lists.where(F.col("ko_timestamp") == F.lit(ko))
        apart += [tuple(r) for r in report_plan.window_ip_traffic(t, one).collect()]
    assert together == sorted(apart, key=repr) and len(together) > 0

"""Partition-aware scans and the shape of the physical plans.

Plans are checked for what matters at scale: partition filters reach the
scan, dimension lookups are broadcast hash joins, no Python runs per row, and
no flow-sized data is funnelled into a single partition.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from flowsurge import jobs
from flowsurge.plans import daily as daily_plan
from flowsurge.plans import report as report_plan
from flowsurge.sources import scans
from flowsurge.sources.ip_lists import parse_ip_lists
from flowsurge.sources.tables import FLOWS, Tables, read_table

UTC = dt.timezone.utc
D = dt.date(2025, 8, 16)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_day_reads_own_and_next_partition(spark):
    def f(day_offset, part_offset):
        start = dt.datetime(2025, 8, 16, 12, 0, tzinfo=UTC) + dt.timedelta(days=day_offset)
        return (start, "10.0.0.1", "::", 1, 10, "r", start.date() + dt.timedelta(days=part_offset))

    flows = spark.createDataFrame([f(0, 0), f(0, 1), f(0, 2), f(0, -1), f(1, 0)], FLOWS)
    got = sorted((r.bf_date, r.partition_date) for r in scans.scan_flows_day(flows).collect())
    assert got == [(D, D), (D, D + dt.timedelta(days=1)), (D + dt.timedelta(days=1), D + dt.timedelta(days=1))]
    only = sorted((r.bf_date, r.partition_date) for r in scans.scan_flows_day(flows, [D]).collect())
    assert only == [(D, D), (D, D + dt.timedelta(days=1))]


@pytest.fixture(scope="module")
def partitioned(spark, data_dir, tmp_path_factory):
    """The sf0.001 tables with flows stored as a folder partitioned by partition_date."""
    base = str(tmp_path_factory.mktemp("partitioned"))
    src = f"{data_dir}/sf0.001"
    read_table(spark, src, "flows").write.partitionBy("partition_date").parquet(f"{base}/flows.parquet")
    for name in ["flow_scale", "suspect_asn", "routers", "vpn_ips", "fixtures", "ip_list_lines", "match_ip_traffic"]:
        read_table(spark, src, name).write.parquet(f"{base}/{name}.parquet")
    return base


def test_daily_scan_prunes_partitions(spark, partitioned):
    t = Tables.load(spark, partitioned)
    df = daily_plan.daily_ip_traffic(t, [D])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(partition_date#\d+\), partition_date#\d+ IN \(2025-08-16,2025-08-17\)", text)
    # Same rows as the unpruned run restricted to the day.
    full = daily_plan.daily_ip_traffic(t).where(f"bf_date = DATE'{D}'")
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, full.collect()))


def test_window_scan_prunes_partitions(spark, partitioned):
    t = Tables.load(spark, partitioned)
    lists = parse_ip_lists(t.ip_list_lines)
    text = plan_text(report_plan.window_ip_traffic(t, lists))
    assert re.search(r"PartitionFilters: \[[^\]]*partition_date#\d+ IN \(2025-08-16,", text)


def flow_scans(df) -> list[str]:
    return [line for line in plan_text(df).splitlines() if "FileScan parquet" in line and "first_switched" in line]


def test_time_ranges_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # show every filter
    t = Tables.load(spark, f"{data_dir}/sf0.001")
    for df in (daily_plan.daily_ip_traffic(t, [D]), report_plan.window_ip_traffic(t, parse_ip_lists(t.ip_list_lines))):
        (scan,) = flow_scans(df)
        pushed = scan[scan.index("PushedFilters") :]
        assert "GreaterThanOrEqual(first_switched,2025-08-" in pushed and "LessThan(first_switched,2025-08-" in pushed
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_match_report_scans_flows_once(spark, data_dir):
    assert len(flow_scans(jobs.match_traffic_report(spark, f"{data_dir}/sf0.001"))) == 1


SCALE_QUERIES = [
    "daily_ip_traffic",
    "bucket_rates",
    "bucket_volumes",
    "detect_surges",
    "rise_count",
    "rank_suspects",
    "window_ip_traffic",
    "match_traffic_report",
    "missing_ips",
    "semi_ip_list",
    "scan_flows_range",
]


@pytest.mark.parametrize("name", SCALE_QUERIES)
def test_plan_shape(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text
    assert "SinglePartition" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


FLOW_LOOKUPS = ["daily_ip_traffic", "bucket_rates", "bucket_volumes", "window_ip_traffic", "semi_ip_list", "scan_flows_range"]


@pytest.mark.parametrize("name", FLOW_LOOKUPS)
def test_flow_side_is_never_shuffled_for_a_lookup(spark, data_dir, name):
    # Joins of aggregated series may shuffle; lookups from the flow scan must not.
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


def test_flow_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.bucket_rates(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "flows.parquet" in line][0]
    assert "ipv6_src_addr" in scan and "partition_date" in scan
    t = Tables.load(spark, f"{data_dir}/sf0.001")
    text = plan_text(jobs.time_bucket(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "in_bytes" not in scan and "first_switched" in scan
    assert t.flows.columns == [f.name for f in FLOWS.fields]

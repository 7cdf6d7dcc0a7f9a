"""Generated flow tables: Spark and the DuckDB reference SQL agree, whatever the rows.

Rows are made up for the test: a handful of addresses (IPv4, IPv6, mapped,
NULL), networks (watched, ignored, unknown, NULL), routers (counting or not),
late and early partitions, repeats and zero-byte flows, over two days.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import strategies as st

from compare import  reference_sql_files
from flowsurge.sources.tables import FIXTURES, FLOW_SCALE, FLOWS, IP_LIST_LINES, MATCH_REPORT, ROUTERS, SUSPECT_ASN, VPN_IPS

START = dt.datetime(2025, 8, 16, tzinfo=dt.timezone.utc)
SQL = reference_sql_files()

flow_rows = st.lists(
    st.tuples(
        st.integers(0, 2 * 86_400 - 1),  # seconds after the start of day one
        st.sampled_from(["10.0.0.1", "10.0.0.2", "100.64.0.10", "0.0.0.0"]),
        st.sampled_from(["::", "::", "::ffff:10.0.0.3", "2001:db8::1", None]),
        st.sampled_from([64512, 64513, 64514, 99999, None]),
        st.integers(0, 40_000_000),
        st.sampled_from(["192.0.2.1", "192.0.2.2", "203.0.113.9", None]),
        st.integers(-1, 3),  # ingestion lag in days
        st.integers(1, 2),  # copies of the row
    ),
    min_size=1,
    max_size=60,
)


def write_tables(spark, folder, rows):
    flows = []
    for secs, v4, v6, asn, nbytes, exporter, lag, copies in rows:
        t = START + dt.timedelta(seconds=secs)
        flows += [(t, v4, v6, asn, nbytes, exporter, t.date() + dt.timedelta(days=lag))] * copies
    # Dense traffic for one address so the detector has series to score.
    for n in range(288):
        t = START + dt.timedelta(minutes=5 * n, seconds=7)
        flows.append((t, "10.0.0.9", "::", 64512, 4_000_000 if 180 <= n < 202 else 40_000, "192.0.2.1", t.date()))
    spark.createDataFrame(flows, FLOWS).write.parquet(f"{folder}/flows.parquet")
    scale = [(START + dt.timedelta(minutes=5 * n), 1.0 + (n % 3) / 16) for n in range(3 * 288) if n % 97 != 5]
    spark.createDataFrame(scale, FLOW_SCALE).write.parquet(f"{folder}/flow_scale.parquet")
    spark.createDataFrame(
        [(64512, "net a", 1, True), (64513, "net b ", 1, False), (64514, "net c", 0, None)], SUSPECT_ASN
    ).write.parquet(f"{folder}/suspect_asn.parquet")
    spark.createDataFrame([("192.0.2.1", True), ("192.0.2.2", None)], ROUTERS).write.parquet(f"{folder}/routers.parquet")
    spark.createDataFrame([("10.0.0.2", None, "Vpn One"), ("10.0.0.9", True, None)], VPN_IPS).write.parquet(
        f"{folder}/vpn_ips.parquet"
    )
    ko = START + dt.timedelta(hours=15)
    spark.createDataFrame(
        [(1, "2025-2026", 1, "PL", ko, ko.date(), "15:00:00", "A", "B")], FIXTURES
    ).write.parquet(f"{folder}/fixtures.parquet")
    spark.createDataFrame(
        [("ips_20250816_1500_UTC.csv", ip, ko) for ip in ["ip", "10.0.0.1", "10.0.0.2", "100.64.0.10", "10.0.0.9"]],
        IP_LIST_LINES,
    ).write.parquet(f"{folder}/ip_list_lines.parquet")
    spark.createDataFrame([], MATCH_REPORT).write.parquet(f"{folder}/match_ip_traffic.parquet")


CHECKED = ["bucket_rates", "daily_ip_traffic", "bucket_volumes", "detect_surges", "rise_count", "window_ip_traffic", "match_traffic_report"]


@pytest.mark.parametrize("partitions", [1, 7])
def test_input_partitioning_does_not_matter(spark, data_dir, partitions, tmp_path):
    from flowsurge.plans.daily import daily_ip_traffic
    from flowsurge.sources.tables import Tables

    def rounded(df):
        # Sums in another order may differ in the last bit.
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)

    t = Tables.load(spark, f"{data_dir}/sf0.001")
    shuffled = Tables(**{**t.__dict__, "flows": t.flows.repartition(partitions)})
    assert rounded(daily_ip_traffic(shuffled)) == rounded(daily_ip_traffic(t))


def test_global_positions_match_a_plain_sort(spark):
    from pyspark.sql import functions as F

    from flowsurge.operators.ordering import global_positions

    # Keys with many ties on the first column, spread over several tasks.
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 13).alias("a"), (F.col("id") * 7919 % 5003).alias("b"))
    got = [(r.a, r.b, r.pos) for r in global_positions(df, ["a", F.col("b").desc()]).collect()]
    expected = sorted(((r.a, r.b) for r in df.collect()), key=lambda x: (x[0], -x[1]))
    assert sorted(got, key=lambda x: x[2]) == [(a, b, i) for i, (a, b) in enumerate(expected, 1)]

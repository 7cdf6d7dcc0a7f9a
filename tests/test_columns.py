"""Scalar expressions: buckets, days, slots, unit conversions, addresses, classes and names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.operators import calendar as cal

UTC = dt.timezone.utc


def ts(*a) -> dt.datetime:
    return dt.datetime(*a, tzinfo=UTC)


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr.alias("r")).first()["r"]


def test_time_bucket_floors_to_five_minutes(spark):
    df = spark.createDataFrame(
        [(ts(2025, 8, 16, 15, 4, 59, 999999),), (ts(2025, 8, 16, 15, 5, 0),), (ts(2025, 8, 16, 0, 0, 0),)],
        "t timestamp",
    )
    got = [r[0] for r in df.select(C.time_bucket("t")).collect()]
    assert got == [dt.datetime(2025, 8, 16, 15, 0), dt.datetime(2025, 8, 16, 15, 5), dt.datetime(2025, 8, 16, 0, 0)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_day_slot_and_time_text_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(ts(2025, 8, 16, 23, 59, 30),)], "t timestamp")
        r = df.select(
            C.utc_date("t").alias("d"),
            C.slot_of_day("t").alias("s"),
            C.time_of_day_text("t").alias("h"),
            C.list_name("t").alias("n"),
        ).first()
        assert (r.d, r.s, r.h, r.n) == (dt.date(2025, 8, 16), 287, "23:59:30", "ips_20250816_2359_UTC.csv")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_unit_conversions(spark):
    df = spark.createDataFrame([(3_750_000, 1.0), (0, 1.2)], "b bigint, s double")
    rows = df.select(C.bytes_to_gbps("b", "s").alias("g"), C.bytes_to_gigabits("b", "s").alias("v")).collect()
    assert rows[0].g == pytest.approx(1.0) and rows[0].v == pytest.approx(300.0)
    assert rows[1].g == 0.0 and rows[1].v == 0.0


def test_source_address_and_dots(spark):
    df = spark.createDataFrame(
        [("10.0.0.1", "::"), ("0.0.0.0", "::ffff:10.0.0.1"), ("0.0.0.0", "2001:db8::1"), ("0.0.0.0", None)],
        "v4 string, v6 string",
    )
    rows = df.select(C.source_address("v4", "v6").alias("ip")).select("ip", C.is_dotted("ip").alias("dot")).collect()
    assert [(r.ip, r.dot) for r in rows] == [
        ("10.0.0.1", True),
        ("::ffff:10.0.0.1", True),
        ("2001:db8::1", False),
        (None, None),
    ]


def test_classify_asn_cases(spark):
    df = spark.createDataFrame(
        [(1, False), (1, True), (1, None), (0, False), (None, False)], "analyse int, is_pl2020 boolean"
    )
    assert [r[0] for r in df.select(C.classify_asn()).collect()] == [2, 1, 1, 0, None]


def test_threshold_is_strict_after_rounding(spark):
    df = spark.createDataFrame([(1.0,), (1.0 + 1e-12,), (1.0000000011,)], "g double")
    assert [r[0] for r in df.select(C.above("g", 1.0)).collect()] == [False, False, True]


@pytest.mark.parametrize(
    "name, expected",
    [
        ("ips_20240106_1500_UTC.csv", dt.datetime(2024, 1, 6, 15, 0)),
        ("ips_20240106_1600_+0100.csv", dt.datetime(2024, 1, 6, 15, 0)),
        ("ips_20240106_1000_-0500.csv", dt.datetime(2024, 1, 6, 15, 0)),
        ("ips_20240106_1500_Z.csv", dt.datetime(2024, 1, 6, 15, 0)),
        ("ips_20240106_1500.csv", None),
        ("ips_20241306_1500_UTC.csv", None),
        ("ips_20240230_1500_UTC.csv", None),
        ("ips_20240106_2460_UTC.csv", None),
        ("IPS_20240106_1500_UTC.csv", None),
        ("ips_20240106_1500_utc.csv", None),
        ("ips_20240106_1500_UTC.csv.bak", None),
    ],
)
def test_kickoff_from_name(spark, name, expected):
    assert one(spark, C.kickoff_from_name("v"), name, "string") == expected


def test_kickoff_slots_clip_to_the_day(spark):
    kos = spark.createDataFrame(
        [(ts(2024, 1, 6, 15, 0),), (ts(2024, 1, 6, 0, 10),), (ts(2024, 1, 6, 23, 0),), (ts(2024, 1, 6, 15, 4, 59),)],
        "ko_timestamp timestamp",
    )
    rows = {r.ko_timestamp: (r.slot, r.first_slot, r.last_slot) for r in cal.kickoff_slots(kos).collect()}
    assert rows[dt.datetime(2024, 1, 6, 15, 0)] == (180, 174, 200)
    assert rows[dt.datetime(2024, 1, 6, 0, 10)] == (2, 0, 22)
    assert rows[dt.datetime(2024, 1, 6, 23, 0)] == (276, 270, 287)
    assert rows[dt.datetime(2024, 1, 6, 15, 4, 59)] == (180, 174, 200)


def test_analysis_window_spans_midnight(spark):
    kos = spark.createDataFrame([(ts(2025, 8, 18, 23, 0),), (ts(2025, 8, 16, 1, 0),)], "ko_timestamp timestamp")
    rows = {r.ko_timestamp: r for r in cal.analysis_window(kos).collect()}
    late = rows[dt.datetime(2025, 8, 18, 23, 0)]
    assert (late.window_start, late.window_end) == (dt.datetime(2025, 8, 18, 21, 30), dt.datetime(2025, 8, 19, 0, 50))
    assert (late.first_partition, late.last_partition) == (dt.date(2025, 8, 18), dt.date(2025, 8, 19))
    early = rows[dt.datetime(2025, 8, 16, 1, 0)]
    assert (early.first_partition, early.last_partition) == (dt.date(2025, 8, 15), dt.date(2025, 8, 16))


def test_vpn_flag_defaults_false(spark):
    df = spark.createDataFrame([(None,), (True,), (False,)], "f boolean")
    assert [r[0] for r in df.select(C.vpn_flag("f")).collect()] == [False, True, False]
    assert df.select(F.count("*")).first()[0] == 3

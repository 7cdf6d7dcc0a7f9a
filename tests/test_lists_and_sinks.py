"""Address lists in and out, the report table's append/replace/clear, and CSV round trips."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from flowsurge.sources import csv_files, ip_lists, report_table
from flowsurge.sources.tables import FIXTURES, IP_LIST_LINES, MATCH_REPORT

UTC = dt.timezone.utc
LANDED = dt.datetime(2025, 8, 16, 18, 0, tzinfo=UTC)


def lines_df(spark, rows):
    return spark.createDataFrame([(f, line, LANDED) for f, line in rows], IP_LIST_LINES)


def test_parse_lists_cleans_lines_and_keeps_empty_kickoffs(spark):
    # Made-up list lines for the test: a byte-order mark, stray spaces and line
    # ends, blanks, a repeat, a header-only file and two unusable names.
    rows = [
        ("ips_20250816_1400_UTC.csv", "﻿ip"),
        ("ips_20250816_1400_UTC.csv", "10.0.0.1\r"),
        ("ips_20250816_1400_UTC.csv", "  10.0.0.1 "),
        ("ips_20250816_1400_UTC.csv", ""),
        ("ips_20250816_1400_UTC.csv", "\t"),
        ("ips_20250816_1400_UTC.csv", "::ffff:10.0.0.9"),
        ("ips_20250816_1500_+0100.csv", "10.0.0.2"),  # the same kick-off as the first file
        ("ips_20250816_1630_UTC.csv", "ip"),  # header only
        ("ips_20250816_1400.csv", "10.0.0.3"),  # no zone: rejected
        ("ips_20251316_1400_UTC.csv", "10.0.0.4"),  # month 13: rejected
    ]
    df = lines_df(spark, rows)
    got = sorted((r.ko_timestamp.strftime("%H:%M"), r.ip or "") for r in ip_lists.parse_ip_lists(df).collect())
    assert got == [("14:00", "10.0.0.1"), ("14:00", "10.0.0.2"), ("14:00", "::ffff:10.0.0.9"), ("16:30", "")]
    assert sorted(ip_lists.warn_rejected(df)) == ["ips_20250816_1400.csv", "ips_20251316_1400_UTC.csv"]


def test_write_lists_round_trip_and_overwrite(spark, scratch):
    kos = spark.createDataFrame(
        [(dt.datetime(2025, 8, 16, 14, 0, tzinfo=UTC),), (dt.datetime(2025, 8, 16, 16, 30, tzinfo=UTC),)],
        "ko_timestamp timestamp",
    )
    suspects = spark.createDataFrame(
        [(dt.datetime(2025, 8, 16, 14, 0, tzinfo=UTC), ip, rank) for rank, ip in enumerate(["10.0.0.9", "10.0.0.10", "10.0.0.1"], 1)],
        "ko_timestamp timestamp, ip string, rank int",
    )
    folder = f"{scratch}/lists"
    ip_lists.write_ip_lists(suspects, kos, folder)
    back = [(r.list_name, r.position, r.ip) for r in ip_lists.read_back_lists(spark, folder).orderBy("list_name", "position").collect()]
    assert back == [
        ("ips_20250816_1400_UTC.csv", 1, "10.0.0.9"),
        ("ips_20250816_1400_UTC.csv", 2, "10.0.0.10"),
        ("ips_20250816_1400_UTC.csv", 3, "10.0.0.1"),
    ]
    assert sorted(f for f in os.listdir(folder) if f[0] != ".") == ["ips_20250816_1400_UTC.csv", "ips_20250816_1630_UTC.csv"]

    def line_counts():
        return {r.file_name: r["count"] for r in ip_lists.read_list_files(spark, folder).groupBy("file_name").count().collect()}

    headers = line_counts()
    assert headers == {"ips_20250816_1400_UTC.csv": 4, "ips_20250816_1630_UTC.csv": 1}
    # The written lists read back as uploaded lists would.
    parsed = ip_lists.parse_ip_lists(ip_lists.read_list_files(spark, folder))
    assert parsed.where(F.col("ip").isNull()).count() == 1 and parsed.count() == 4
    # Rewriting one kick-off replaces its list and leaves the other alone.
    first = kos.where(F.hour("ko_timestamp") == 14)
    ip_lists.write_ip_lists(suspects.limit(0), first, folder)
    headers = line_counts()
    assert headers == {"ips_20250816_1400_UTC.csv": 1, "ips_20250816_1630_UTC.csv": 1}


def report_rows(spark, ko, ips, g=1.0):
    return spark.createDataFrame(
        [(ip, 1, "n", 1, False, None, "2025-2026", 1, ko, ko, g, g, g / 300, g / 300) for ip in ips], MATCH_REPORT
    )


def test_report_table_replace_append_and_clear(spark, scratch):
    k1 = dt.datetime(2025, 8, 16, 14, 0, tzinfo=UTC)
    k2 = dt.datetime(2025, 8, 16, 16, 30, tzinfo=UTC)
    table = f"{scratch}/report"
    report_table.create_report_table(report_rows(spark, k1, ["a", "a"]).unionByName(report_rows(spark, k2, ["b"])), table)

    def state():
        return sorted((r.ko_timestamp.hour, r.ip, r.gigabits) for r in report_table.read_report_table(spark, table).collect())

    assert state() == [(14, "a", 1.0), (14, "a", 1.0), (16, "b", 1.0)]
    kos = spark.createDataFrame([(k1,)], "ko_timestamp timestamp")
    report_table.replace_kickoffs(spark, report_rows(spark, k1, ["c"], 2.0), kos, table)
    assert state() == [(14, "c", 2.0), (16, "b", 1.0)]
    report_table.replace_kickoffs(spark, report_rows(spark, k1, ["c"], 2.0), kos, table)
    assert state() == [(14, "c", 2.0), (16, "b", 1.0)]  # a rerun changes nothing
    report_table.replace_kickoffs(spark, report_rows(spark, k1, [], 2.0), kos, table)
    assert state() == [(16, "b", 1.0)]  # a kick-off without rows is cleared
    report_table.append_report(report_rows(spark, k2, ["b"]), table)
    assert state() == [(16, "b", 1.0), (16, "b", 1.0)]  # appending repeats rows
    report_table.delete_by_kickoff(spark, spark.createDataFrame([(k2,), (k1,)], "ko_timestamp timestamp"), table)
    assert state() == []


def test_fixtures_csv_round_trip(spark, scratch):
    rows = [
        (1, "2025-2026", 1, "PL", dt.datetime(2025, 8, 16, 14, 0, tzinfo=UTC), dt.date(2025, 8, 16), "14:00:00", "Home ", " Away"),
        (1, "2025-2026", 1, "PL", dt.datetime(2025, 8, 16, 14, 0, tzinfo=UTC), dt.date(2025, 8, 16), "14:00:00", "Home ", " Away"),
        (2, "2025-2026", 3, "PL", None, None, None, "Nowhere", "Élan"),
        (3, "2025-2026", 3, "PL", None, None, "", 'two\nlines, "quoted"', "back\\slash"),
    ]
    df = spark.createDataFrame(rows, FIXTURES)
    csv_files.write_csv(df, f"{scratch}/fixtures")
    back = csv_files.read_fixtures_csv(spark, f"{scratch}/fixtures")
    assert back.schema == FIXTURES
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_require_lists_names_missing_files(spark):
    import pytest

    df = lines_df(spark, [("ips_20250816_1400_UTC.csv", "ip"), ("ips_20250816_1630_UTC.csv", "10.0.0.1")])
    kept = ip_lists.require_lists(df, ["ips_20250816_1630_UTC.csv"])
    assert [r.line for r in kept.collect()] == ["10.0.0.1"]
    with pytest.raises(ValueError, match="ips_20250817_1300_UTC.csv"):
        ip_lists.require_lists(df, ["ips_20250816_1400_UTC.csv", "ips_20250817_1300_UTC.csv"])


def test_parameterized_sql_over_tables(spark, data_dir):
    from flowsurge.sources.tables import Tables, run_sql

    t = Tables.load(spark, f"{data_dir}/sf0.001")
    df = run_sql(spark, t, "SELECT count(*) AS n FROM fixtures WHERE season = :season AND type = :type", season="2025-2026", type="PL")
    expected = t.fixtures.where("season = '2025-2026' AND type = 'PL'").count()
    assert df.first().n == expected


def test_kickoffs_in_one_minute_stay_apart(spark, scratch):
    first = dt.datetime(2025, 8, 16, 14, 0, tzinfo=UTC)
    second = dt.datetime(2025, 8, 16, 14, 0, 30, tzinfo=UTC)
    table = f"{scratch}/report"
    report_table.create_report_table(report_rows(spark, first, ["a"]).unionByName(report_rows(spark, second, ["b"])), table)
    report_table.delete_by_kickoff(spark, spark.createDataFrame([(first,)], "ko_timestamp timestamp"), table)
    assert [r.ip for r in report_table.read_report_table(spark, table).collect()] == ["b"]


def test_every_rejected_name_is_reported(spark):
    rows = [(f"list_{i}.csv", "ip") for i in range(25)] + [("ips_20250816_1400_UTC.csv\n", "ip")]
    assert len(ip_lists.warn_rejected(lines_df(spark, rows))) == 26

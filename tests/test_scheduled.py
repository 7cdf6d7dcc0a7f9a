"""The scheduled daily run: idle days produce nothing, match days publish one list per kick-off."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.operators import calendar as cal
from flowsurge.plans.daily import scheduled_detection
from flowsurge.sources.ip_lists import read_list_files
from flowsurge.sources.tables import Tables


def test_idle_day_publishes_nothing(spark, data_dir, scratch):
    t = Tables.load(spark, f"{data_dir}/sf0.001")
    ko_days = set(cal.kickoff_dates(t.fixtures))
    idle = next(dt.date(2025, 8, 11) + dt.timedelta(days=i) for i in range(28) if dt.date(2025, 8, 11) + dt.timedelta(days=i) not in ko_days)
    manifest = scheduled_detection(spark, t, f"{scratch}/out", run_days=[idle])
    assert manifest.count() == 0


def test_match_day_publishes_every_kickoff(spark, data_dir, scratch):
    t = Tables.load(spark, f"{data_dir}/sf0.001")
    day = dt.date(2025, 8, 16)
    manifest = scheduled_detection(spark, t, f"{scratch}/out", run_days=[day, day + dt.timedelta(days=1)])
    kos = cal.league_kickoffs(t.fixtures).where(C.utc_date("ko_timestamp").isin(day, day + dt.timedelta(days=1)))
    expected = {r.n for r in kos.select(C.list_name("ko_timestamp").alias("n")).collect()}
    rows = {r.list_name: r.n_ips for r in manifest.collect()}
    assert set(rows) == expected and len(expected) >= 2
    lines = read_list_files(spark, f"{scratch}/out/lists")
    per_file = {r.file_name: r.n for r in lines.groupBy("file_name").agg(F.count("*").alias("n")).collect()}
    headers = {r.file_name for r in lines.where(F.col("line") == "ip").collect()}
    assert set(per_file) == expected and headers == expected
    for name, n_ips in rows.items():
        assert per_file[name] == n_ips + 1  # header line plus one line per address

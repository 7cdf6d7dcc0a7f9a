"""Heavy prefixes and change points against brute force over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsurge.operators import series
from flowsurge.operators.prefixes import heavy_prefixes, match_volumes
from flowsurge.operators.segments import change_points, segment_ends
from flowsurge.operators.series import densify_series, minmax_normalize, top_talkers

KICKOFF = dt.datetime(2025, 8, 16, 23, 2, tzinfo=dt.UTC)  # the match runs over midnight
RATES = "bf_date date, bf_time string, asn long, ip string, gbps double"


def test_heavy_prefixes_match_all_prefixes(spark):
    rng = random.Random(1)
    volumes = {f"10.{rng.choice([0, 1, 1, 7])}.{rng.randint(0, 3)}.{rng.randint(0, 255)}": rng.choice([0.1, 0.2, 0.5]) for _ in range(150)}
    volumes |= {"192.0.2.9": 30.0, "192.0.2.8": 0.1, "203.0.113.77": 1.0}
    day, after = KICKOFF.date(), KICKOFF.date() + dt.timedelta(days=1)
    rows = [(day, "23:05:00", 1, ip, gbps / 2) for ip, gbps in volumes.items()]
    rows += [(after, "00:50:00", i % 2, f"::FFFF:{ip}" if i % 2 else ip, gbps / 2) for i, (ip, gbps) in enumerate(volumes.items())]
    rows += [(day, "23:00:00", 1, "10.0.0.1", 99.0), (after, "00:55:00", 1, "10.0.0.1", 99.0)]  # before and after the match
    rows += [(day, "23:05:00", 1, ip, 50.0) for ip in ("10.0.0.256", "::ffff:1.2.3", "1.2.3.4.5", "fe80::1.2.3.4", "10.0.0")]
    found = heavy_prefixes(match_volumes(spark.createDataFrame(rows, RATES), spark.createDataFrame([(KICKOFF,)], "ko_timestamp timestamp")))

    number = {sum(int(part) << shift for part, shift in zip(ip.split("."), (24, 16, 8, 0))): gbps * 300 for ip, gbps in volumes.items()}
    total, heavy, expected = sum(number.values()), set(), {}
    for n in range(32, -1, -1):
        for prefix in {a >> (32 - n) for a in number}:
            inside = [a for a in number if a >> (32 - n) == prefix]
            own = sum(number[a] for a in inside if not any(a >> (32 - m) == p for m, p in heavy if m > n))
            if own > 0 and round(own / total, 9) >= 0.01:
                expected[n, prefix] = (sum(number[a] for a in inside), own)
        heavy = set(expected)
    texts = {f"{'.'.join(str(p << (32 - n) >> shift & 255) for shift in (24, 16, 8, 0))}/{n}": pytest.approx(v) for (n, p), v in expected.items()}
    assert {r.prefix: (r.gigabits, r.own_gigabits) for r in found.collect()} == texts
    assert "192.0.2.9/32" in texts and len(texts) > 5


def cheapest(values):
    """(cost, segments, ends) of the best split, over all splits."""

    @cache
    def best(start):
        if start == len(values):
            return 0.0, 0, ()
        found = []
        for end in range(start + 1, len(values) + 1):
            cost, count, ends = best(end)
            part = np.array(values[start:end])
            found.append((round(1 + float(((part - part.mean()) ** 2).sum()) + cost, 9), count + 1, (end, *ends)))
        return min(found)

    return list(best(0)[2])


def test_segments_match_all_splits():
    rng = random.Random(2)
    rows = [[rng.choice([0.0, 0.0, 1.0, 0.5]) if i % 2 else float(rng.random() < (j > 5)) for j in range(12)] for i in range(200)]
    rows += [[0.0] * 12, [1.0] * 12, [0.0, 1.0] * 6, [0.0] * 6 + [1.0] * 6]
    assert segment_ends(np.array(rows)) == [cheapest(tuple(row)) for row in rows]


def test_a_match_is_a_segment_of_the_day(spark):
    day = KICKOFF.date()
    rows = [(day, "10.0.0.1", slot, 2.0 if 168 <= slot < 190 else 0.5) for slot in range(288) if slot != 0]
    rows += [(day, "10.0.0.2", slot, 1.0) for slot in range(288)]
    pivot = spark.createDataFrame(rows, "bf_date date, ip string, slot int, gbps double")
    dense = densify_series(pivot)
    found = change_points(minmax_normalize(dense, top_talkers(pivot)), dense).orderBy("ip", "segment").collect()
    times = [(r.ip, r.segment, r.start_time.strftime("%d %H:%M"), r.end_time.strftime("%d %H:%M"), round(r.gbps, 3)) for r in found]
    assert times == [
        ("10.0.0.1", 1, "16 00:00", "16 14:00", round(167 * 0.5 / 168, 3)),
        ("10.0.0.1", 2, "16 14:00", "16 15:50", 2.0),
        ("10.0.0.1", 3, "16 15:50", "17 00:00", 0.5),
        ("10.0.0.2", 1, "16 00:00", "17 00:00", 1.0),
    ]


def test_tasks_follow_the_number_of_series(spark, monkeypatch):
    monkeypatch.setattr(series, "SERIES_IN_TASK", 2)
    day = KICKOFF.date()
    rows = [(day, f"10.0.0.{n}", slot, 1.0 + n) for n in range(40) for slot in range(100, 110)]
    pivot = series.deal_series(spark.createDataFrame(rows, "bf_date date, ip string, slot int, gbps double"))
    dense = densify_series(pivot)
    found = change_points(minmax_normalize(dense, top_talkers(pivot)), dense).withColumn("task", F.spark_partition_id())
    for table, rows_each in ((dense.withColumn("task", F.spark_partition_id()), 288), (found, 3)):
        held = table.groupBy("task").agg(F.countDistinct("ip").alias("ips"), F.count("*").alias("rows")).collect()
        assert sum(r.ips for r in held) == 40 and all(r["rows"] == r.ips * rows_each for r in held)
        assert len(held) > 10 and max(r.ips for r in held) < 10

"""The learned detector: what it scores, what it may not see, and how well it ranks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.operators.scoring import all_rise_counts
from flowsurge.operators.series import top_talkers, traffic_pivot
from flowsurge.plans.daily import daily_ip_traffic, kickoff_windows
from flowsurge.plans.learned import learned_detection
from flowsurge.session import saved
from flowsurge.sources.ip_lists import parse_ip_lists
from flowsurge.sources.tables import Tables


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    t = Tables.load(spark, f"{data_dir}/sf0.01")
    pivot = saved(traffic_pivot(daily_ip_traffic(t)), "pivot")
    return pivot, kickoff_windows(t.fixtures, "2025-2026"), saved(parse_ip_lists(t.ip_list_lines), "lists")


def scores(df):
    return {(r.ko_timestamp, r.ip): (r.score, r["rank"]) for r in df.collect()}


def ranks_listed_higher(rows):
    """The share of (listed, unlisted) pairs in which the listed one scores higher, ties counting half."""
    high, low = ([s for is_listed, s in rows if is_listed == wanted] for wanted in (True, False))
    return sum((a > b) + 0.5 * (a == b) for a in high for b in low) / (len(high) * len(low))


def test_later_lists_do_not_influence_scores(inputs):
    pivot, slots, lists = inputs
    found = learned_detection(pivot, slots, lists)
    rows, first = found.collect(), found.agg(F.min("ko_timestamp")).first()[0]

    candidates = all_rise_counts(pivot, top_talkers(pivot), slots).join(lists.select("ko_timestamp").distinct(), "ko_timestamp").collect()
    days = sorted({r.ko_timestamp.date() for r in candidates})
    later = days[len(days) * 2 // 3 :]
    counts = {(r.ko_timestamp, r.ip): r.rise_count for r in candidates if r.ko_timestamp.date() in later}
    assert {(r.ko_timestamp, r.ip) for r in rows} == set(counts) and len(rows) == len(counts)
    listed = {(r.ko_timestamp, r.ip) for r in lists.collect()}
    assert all(r.listed == ((r.ko_timestamp, r.ip) in listed) and 0 <= r.score <= 1 for r in rows)
    for r in rows:
        assert r["rank"] == 1 + sum(o.ko_timestamp == r.ko_timestamp and (-o.score, o.ip) < (-r.score, r.ip) for o in rows)
    learned = ranks_listed_higher([(r.listed, r.score) for r in rows])
    assert learned >= ranks_listed_higher([(r.listed, counts[r.ko_timestamp, r.ip]) for r in rows]) - 0.1

    others = lists.withColumn("ip", F.when(F.col("ko_timestamp") < F.lit(first), F.col("ip")).otherwise("10.0.1.111"))
    assert scores(learned_detection(pivot, slots, others.distinct())) == scores(found)


def test_without_both_classes_the_share_is_the_score(spark, inputs):
    pivot, slots, lists = inputs
    nobody = lists.select("ko_timestamp", F.lit(None).cast("string").alias("ip")).distinct()
    assert {s for s, _ in scores(learned_detection(pivot, slots, nobody)).values()} == {0.0}
    one_day = lists.where(C.utc_date("ko_timestamp") == lists.agg(F.max(C.utc_date("ko_timestamp"))).first()[0])
    assert {s for s, _ in scores(learned_detection(pivot, slots, one_day)).values()} <= {0.0}  # no earlier day at all
    assert learned_detection(pivot, slots, lists.where(F.col("ko_timestamp") < dt.datetime(2000, 1, 1))).count() == 0

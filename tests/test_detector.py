"""The rate-of-rise detector on hand-built daily series, dense and sparse paths alike.

One day with a 15:00 kick-off (slot 180, window 174..200). Each step lasts 22
slots. Expected scores are worked out by hand from the definition
rise[i] = (sum x[i+1..i+4] - sum x[i-7..i-4]) / 8.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowsurge.operators import calendar as cal
from flowsurge.operators import scoring, series
from flowsurge.operators.rates import attach_daily_total, heavy_senders

DAY = dt.date(2024, 1, 6)
KO = dt.datetime(2024, 1, 6, 15, 0, tzinfo=dt.timezone.utc)


def step(start: int, level: float = 1.0, length: int = 22) -> dict[int, float]:
    return {s: level for s in range(start, start + length)}


CASES = {
    "clean": (step(180), 11),
    "earliest": (step(178), 11),
    "too_early": (step(177), 10),
    "latest": (step(194), 11),
    "too_late": (step(195), 10),
    "on_threshold": ({20: 1.0, **step(180, 0.8)}, 9),
    "just_above": ({20: 1.0, **step(180, 0.81)}, 11),
    "ramp": ({s: min((s - 175) / 12, 1.0) for s in range(176, 202)}, 16),
    "spike": ({180: 1.0}, 4),
    "constant": ({s: 1.0 for s in range(288)}, 0),
}


@pytest.fixture(scope="module")
def pivot(spark):
    rows = [(DAY, name, slot, v) for name, (values, _) in CASES.items() for slot, v in values.items()]
    return spark.createDataFrame(rows, "bf_date date, ip string, slot int, gbps double")


@pytest.fixture(scope="module")
def slots(spark):
    return cal.kickoff_slots(spark.createDataFrame([(KO,)], "ko_timestamp timestamp"))


def dense_scores(pivot, slots):
    norm = series.minmax_normalize(series.densify_series(pivot), series.top_talkers(pivot))
    rises = series.lagged_rise(series.centered_smooth(norm))
    return scoring.rise_count(scoring.kickoff_interval_join(rises, slots))


def test_dense_scores_match_hand_counts(pivot, slots):
    got = {r.ip: r.rise_count for r in dense_scores(pivot, slots).collect()}
    assert got == {name: n for name, (_, n) in CASES.items()}


def test_sparse_scores_match_hand_counts(pivot, slots):
    got = {r.ip: r.rise_count for r in scoring.all_rise_counts(pivot, series.top_talkers(pivot), slots).collect()}
    assert got == {name: n for name, (_, n) in CASES.items()}


def test_flags_and_ranks(pivot, slots):
    flagged = scoring.rank_within_kickoff(
        scoring.flag_surges(scoring.sparse_rise_count(scoring.sparse_rises(pivot, slots)))
    )
    got = sorted((r.rank, r.ip, r.rise_count) for r in flagged.collect())
    assert got == [(1, "ramp", 16), (2, "clean", 11), (3, "earliest", 11), (4, "just_above", 11), (5, "latest", 11)]


def test_step_rises_in_eighths(pivot, slots):
    norm = series.minmax_normalize(series.densify_series(pivot), series.top_talkers(pivot))
    rises = series.lagged_rise(series.centered_smooth(norm)).where(F.col("ip") == "clean")
    by_slot = {r.slot: r.rise for r in rises.collect()}
    assert [round(by_slot[s] * 8, 9) for s in range(176, 187)] == [1, 2, 3, 4, 4, 4, 4, 4, 3, 2, 1]
    assert by_slot[6] is None and by_slot[7] is not None and by_slot[283] is not None and by_slot[284] is None
    assert len(by_slot) == 288


def test_sparse_window_rises_equal_dense(pivot, slots):
    norm = series.minmax_normalize(series.densify_series(pivot), series.top_talkers(pivot))
    dense = scoring.kickoff_interval_join(series.lagged_rise(series.centered_smooth(norm)), slots)
    sparse = scoring.window_rises(pivot, series.top_talkers(pivot), slots)
    d = {(r.ip, r.slot): r.rise for r in dense.collect()}
    s = {(r.ip, r.slot): r.rise for r in sparse.collect()}
    assert d.keys() == s.keys()
    for k in d:
        assert (d[k] is None and s[k] is None) or d[k] == pytest.approx(s[k], abs=1e-12)


def test_rescaling_a_series_leaves_scores_unchanged(spark, pivot, slots):
    scaled = pivot.withColumn("gbps", F.col("gbps") * 37.5)
    a = {r.ip: r.rise_count for r in scoring.all_rise_counts(pivot, series.top_talkers(pivot), slots).collect()}
    b = {r.ip: r.rise_count for r in scoring.all_rise_counts(scaled, series.top_talkers(scaled), slots).collect()}
    assert a == b


def test_peak_of_exactly_threshold_is_not_a_top_talker(spark):
    p = spark.createDataFrame([(DAY, "a", 10, 0.02), (DAY, "b", 10, 0.0200001)], "bf_date date, ip string, slot int, gbps double")
    assert [r.ip for r in series.top_talkers(p).collect()] == ["b"]


def test_daily_threshold_is_per_network_then_summed(spark):
    # Address x is heavy under network 1 only; y's day total is exactly 1 (not heavy).
    rates = spark.createDataFrame(
        [
            (DAY, "15:00:00", 1, "x", 1.5),
            (DAY, "15:05:00", 1, "x", 0.5),
            (DAY, "15:00:00", 2, "x", 0.4),
            (DAY, "15:00:00", 1, "y", 0.25),
            (DAY, "15:05:00", 1, "y", 0.75),
        ],
        "bf_date date, bf_time string, asn bigint, ip string, gbps double",
    )
    daily = heavy_senders(attach_daily_total(rates))
    got = sorted((r.ip, r.slot, r.gbps) for r in series.traffic_pivot(daily).collect())
    assert got == [("x", 180, 1.5), ("x", 181, 0.5)]


def test_series_of_other_days_never_pair(spark, slots):
    other = spark.createDataFrame(
        [(DAY + dt.timedelta(days=1), "z", s, 1.0) for s in range(180, 202)], "bf_date date, ip string, slot int, gbps double"
    )
    assert scoring.all_rise_counts(other, series.top_talkers(other), slots).count() == 0


def test_kickoffs_of_one_day_are_scored_independently(spark, pivot):
    # A second, overlapping kick-off the same day changes nothing for the first.
    both = cal.kickoff_slots(
        spark.createDataFrame([(KO,), (KO + dt.timedelta(minutes=30),)], "ko_timestamp timestamp")
    )
    alone = cal.kickoff_slots(spark.createDataFrame([(KO,)], "ko_timestamp timestamp"))
    talkers = series.top_talkers(pivot)
    together = {(r.ko_timestamp, r.ip): r.rise_count for r in scoring.all_rise_counts(pivot, talkers, both).collect()}
    single = {(r.ko_timestamp, r.ip): r.rise_count for r in scoring.all_rise_counts(pivot, talkers, alone).collect()}
    assert {k: v for k, v in together.items() if k[0] == KO.replace(tzinfo=None)} == single
    assert len(together) == 2 * len(single)


def test_detector_ignores_input_partitioning(pivot, slots):
    def flagged(p):
        ranked = scoring.rank_within_kickoff(scoring.flag_surges(scoring.sparse_rise_count(scoring.sparse_rises(p, slots))))
        return sorted((r.ip, r.rise_count, r.rank) for r in ranked.collect())

    assert flagged(pivot.repartition(5)) == flagged(pivot.coalesce(1))

"""Groups and look-alikes of addresses against brute force, and loads of repeated flow records, over small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsurge.operators import lookalikes
from flowsurge.operators.groups import surging_together
from flowsurge.sources import flow_table
from flowsurge.sources.flow_table import ingest_flows, read_flow_table
from flowsurge.sources.tables import FLOWS

START = dt.datetime(2025, 8, 16, 14)
SUSPECTS = "ko_timestamp timestamp, ip string"


def all_groups(flagged: dict[str, set[int]]) -> set[tuple]:
    """Every set of addresses with two or more common kick-offs to which no address can be added."""
    found = set()
    for n in range(1, len(flagged) + 1):
        for ips in itertools.combinations(sorted(flagged), n):
            common = set.intersection(*(flagged[ip] for ip in ips))
            if len(common) > 1 and not any(common <= times for ip, times in flagged.items() if ip not in ips):
                found.add((",".join(ips), n, len(common), min(common), max(common)))
    return found


@pytest.mark.parametrize(("seed", "kickoffs"), [(1, 5), (2, 7), (3, 70)])
def test_groups_match_all_subsets(spark, seed, kickoffs):
    rng = random.Random(seed)
    times = [START + dt.timedelta(days=n) for n in range(kickoffs)]
    busy = rng.sample(range(kickoffs), 5) if kickoffs > 10 else range(kickoffs)
    flagged = {f"10.0.0.{n}": set(rng.sample(busy, rng.randint(1, 5))) for n in range(9)}
    flagged["10.0.0.10"] = flagged["10.0.0.1"]
    rows = [(times[at], ip) for ip, found in flagged.items() for at in found]
    found = surging_together(spark.createDataFrame([*rows, rows[0], (times[0], None)], SUSPECTS), times)
    at = {time: n for n, time in enumerate(times)}
    got = [(r.ips, r.addresses, r.kickoffs, at[r.first_kickoff], at[r.last_kickoff]) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == all_groups(flagged) and got


def test_no_groups_without_repeated_addresses(spark):
    once = spark.createDataFrame([(START, "10.0.0.1")], SUSPECTS)
    assert surging_together(once, [START]).collect() == []
    assert surging_together(once.limit(0), []).collect() == []


@pytest.mark.parametrize("block", [3, 1_000])
def test_lookalikes_match_all_correlations(spark, monkeypatch, block):
    monkeypatch.setattr(lookalikes, "LISTED_IN_BLOCK", block)
    monkeypatch.setattr(lookalikes, "OTHERS_IN_BLOCK", 2 * block)
    rng = random.Random(4)
    early = START.replace(hour=0, minute=12)  # its window starts with the day: slots 0 to 22, not 162 to 188
    sent = {f"10.0.0.{n}": {slot: rng.choice([0.5, 1.0, 3.0]) for slot in range(288) if rng.random() < 0.7} for n in range(30)}
    sent["10.0.0.31"] = {slot: 8 * gbps for slot, gbps in sent["10.0.0.3"].items()}
    sent["10.0.0.32"] = dict(sent["10.0.0.31"])
    sent |= {"10.0.1.1": dict.fromkeys(range(288), 1.0), "10.0.1.2": {100: 5.0}, "10.0.1.3": {slot: 0.01 for slot in range(165, 170)}}
    listed = {START: ["10.0.0.3", "10.0.0.5", "10.0.0.7", "10.0.0.9", "10.0.1.1", "10.9.9.9"], early: ["10.0.0.3", None]}
    pivot = spark.createDataFrame([(START.date(), ip, s, g) for ip, x in sent.items() for s, g in x.items()], "bf_date date, ip string, slot int, gbps double")
    lists = spark.createDataFrame([(ko, ip) for ko, ips in listed.items() for ip in ips], SUSPECTS)
    found = lookalikes.lookalike_addresses(lookalikes.match_series(pivot, lists)).collect()

    expected = {}
    for ko, first, last in ((START, 162, 188), (early, 0, 22)):
        series = {ip: [x.get(slot, 0.0) for slot in range(first, last + 1)] for ip, x in sent.items() if max(x.values()) > 0.02}
        series = {ip: x for ip, x in series.items() if min(x) < max(x)}
        for ip in set(listed[ko]) & set(series):
            alike = sorted((-round(np.corrcoef(series[ip], x)[0, 1], 9), other) for other, x in series.items() if other not in listed[ko])
            expected |= {(ko, ip, rank): (other, pytest.approx(-value)) for rank, (value, other) in enumerate(alike[:5], 1)}
    assert {(r.ko_timestamp, r.listed_ip, r["rank"]): (r.ip, r.similarity) for r in found} == expected
    assert len(found) == len(expected) == 25 and expected[START, "10.0.0.3", 1][0] == "10.0.0.31"


def stored_files(table):
    return sorted(os.path.join(d, name) for d, _, names in os.walk(table) for name in names if name.endswith(".parquet"))


def test_repeated_records_are_stored_once_on_their_first_day(spark, scratch):
    day = START.date()
    next_day, later = day + dt.timedelta(days=1), day + dt.timedelta(days=2)
    flow = (START, "10.0.0.1", "::", 1, 100, "192.0.2.1")
    unknown = (START, None, None, None, None, None)
    other = (START, "10.0.0.1", "::", None, 100, "192.0.2.1")
    table = f"{scratch}/flows"

    def load(*rows):
        ingest_flows(spark.createDataFrame(rows, FLOWS), table)
        return sorted((tuple(r) for r in read_flow_table(spark, table).collect()), key=repr)

    first = load((*flow, later), (*flow, next_day), (*unknown, later), (*unknown, later), (*other, next_day))
    assert first == sorted([(*flow, next_day), (*unknown, later), (*other, next_day)], key=repr)
    before = {f: os.path.getmtime(f) for f in stored_files(table) if os.path.getsize(f)}
    assert load((*flow, later), (*flow, next_day), (*unknown, later), (*other, next_day)) == first
    assert before.items() <= {f: os.path.getmtime(f) for f in stored_files(table)}.items()

    # copies from an earlier day move the flow there, and its old day may be left empty
    moved = load((*unknown, day), (*flow, day))
    assert moved == sorted([(*flow, day), (*unknown, day), (*other, next_day)], key=repr)
    assert load() == moved


def test_new_flows_are_written_once_by_tasks_of_limited_size(spark, scratch, monkeypatch):
    def no_copy(rows, name):
        raise AssertionError(f"{name} are written outside the table")

    monkeypatch.setattr(flow_table, "saved", no_copy)
    monkeypatch.setattr(flow_table, "ROWS_IN_TASK", 50)
    table = f"{scratch}/flows"
    times = [START + dt.timedelta(minutes=15 * n) for n in range(400)]
    rows = [(time, "10.0.0.1", "::", 1, 100, "192.0.2.1", time.date() + dt.timedelta(days=late)) for time in times for late in (1, 0)]
    for part in (rows[:600], rows[400:]):  # the second export has flows of the first again
        ingest_flows(spark.createDataFrame(part, FLOWS), table)
    stored = read_flow_table(spark, table)
    assert sorted(map(tuple, stored.collect())) == sorted(rows[1::2])
    files = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert max(files) < 100 and len(files) < 50


def test_a_load_that_broke_off_is_completed(spark, scratch):
    flow, other = (START, None, "::", 1, 100, "192.0.2.1"), (START, "10.0.0.2", "::", 1, 100, "192.0.2.1")
    days = [START.date() + dt.timedelta(days=n) for n in range(3)]
    table = f"{scratch}/flows"
    # made up: the flow was stored on its earlier days, but not yet taken from the later ones
    left = spark.createDataFrame([*((*flow, day) for day in days), (*other, days[2])], FLOWS)
    left.write.partitionBy("partition_date").parquet(table)
    for _ in range(2):
        ingest_flows(spark.createDataFrame([(*flow, days[0])], FLOWS), table)
        assert sorted(map(tuple, read_flow_table(spark, table).collect()), key=repr) == sorted([(*flow, days[0]), (*other, days[2])], key=repr)

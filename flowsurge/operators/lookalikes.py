"""Addresses that send like listed ones during a match: an exact nearest-neighbour search in blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.operators.calendar import kickoff_slots
from flowsurge.operators.series import top_talkers
from flowsurge.session import broadcast_if_small, saved

MOST_ALIKE = 5
LISTED_IN_BLOCK = 1_000
OTHERS_IN_BLOCK = 20_000
FOUND = "ko_timestamp timestamp, listed_ip string, ip string, similarity double"


def match_series(pivot: DataFrame, lists: DataFrame) -> DataFrame:
    """(ko_timestamp, ip, listed, gbps): what each top talker of a listed kick-off's day sent in each slot around it.

    The slots are those of the detector. Slots without traffic are 0, and series that never change are left out.
    """
    slots = broadcast_if_small(kickoff_slots(lists.select("ko_timestamp").distinct()))
    series = pivot.join(top_talkers(pivot), ["bf_date", "ip"], "left_semi")
    at = F.col("slot").between(F.col("first_slot"), F.col("last_slot"))
    sent = series.join(slots.withColumnRenamed("slot", "ko_slot"), "bf_date").where(at).groupBy("ko_timestamp", "first_slot", "last_slot", "ip")
    by_slot = F.map_from_entries("sent")
    filled = F.transform(F.sequence("first_slot", "last_slot"), lambda slot: F.coalesce(F.try_element_at(by_slot, slot), F.lit(0.0)))
    found = sent.agg(F.collect_list(F.struct("slot", "gbps")).alias("sent")).select("ko_timestamp", "ip", filled.alias("gbps"))  # at most 27 slots
    rounded = F.transform("gbps", lambda x: F.round(x, C.THRESHOLD_DECIMALS))
    listed = lists.where("ip IS NOT NULL").select("ko_timestamp", "ip").distinct().withColumn("listed", F.lit(True))
    return (
        found.where(F.array_min(rounded) < F.array_max(rounded))
        .join(listed, ["ko_timestamp", "ip"], "left")
        .select("ko_timestamp", "ip", F.coalesce("listed", F.lit(False)).alias("listed"), "gbps")
    )


def _shapes(series: pd.Series) -> np.ndarray:
    """Each series with mean 0 and length 1, so that products are correlations."""
    values = np.vstack(series.to_numpy())
    values = values / values.max(axis=1, keepdims=True)
    values -= values.mean(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _most_alike(listed: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """For each listed address of a block, the most similar addresses of a block of others."""
    rows = []
    if len(listed) and len(others):
        others = others.sort_values("ip")
        ips, shapes = others["ip"].to_numpy(), _shapes(others["gbps"]).T
        for ip, shape in zip(listed["ip"], _shapes(listed["gbps"])):
            alike = np.round(shape @ shapes, C.THRESHOLD_DECIMALS) + 0.0
            least = np.partition(alike, -MOST_ALIKE)[-MOST_ALIKE] if len(alike) > MOST_ALIKE else -1.0
            near = np.flatnonzero(alike >= least)
            near = near[np.argsort(-alike[near], kind="stable")][:MOST_ALIKE]  # equal ones stay in order of address
            rows += [(listed["ko_timestamp"].iloc[0], ip, ips[i], alike[i]) for i in near]
    return pd.DataFrame(rows, columns=["ko_timestamp", "listed_ip", "ip", "similarity"])


def lookalike_addresses(series: DataFrame) -> DataFrame:
    """(ko_timestamp, listed_ip, ip, similarity, rank): the five unlisted addresses most alike to each listed one, per kick-off.

    `series` is `match_series`. Similarity is Pearson's correlation, so only the shape of the traffic counts; equal ones rank by
    address. Listed addresses and all others are dealt into blocks by a hash, and every pair of blocks of a kick-off is one
    matrix product in one task. Only five rows per listed address and pair of blocks leave it.
    """
    series = saved(series, "match-series")

    def blocks(listed: bool, size: int) -> F.Column:
        return F.ceil(F.count_if(F.col("listed") == listed) / size).cast("int")

    counts = series.groupBy("ko_timestamp").agg(
        blocks(True, LISTED_IN_BLOCK).alias("listed_blocks"), blocks(False, OTHERS_IN_BLOCK).alias("other_blocks")
    )
    dealt = series.join(F.broadcast(counts.where("listed_blocks > 0 AND other_blocks > 0")), "ko_timestamp")  # one row per kick-off

    def side(listed: bool, own: str, other: str) -> DataFrame:
        return dealt.where(F.col("listed") == listed).select(
            *(F.col(name).alias(name) for name in ("ko_timestamp", "ip", "gbps")),  # own columns for each side
            F.pmod(F.xxhash64("ip"), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other).cast("long") - 1)).alias(other),
        )

    key = ["ko_timestamp", "listed_blocks", "other_blocks"]
    listed = side(True, "listed_blocks", "other_blocks").groupBy(*key)
    others = side(False, "other_blocks", "listed_blocks").groupBy(*key)
    found = listed.cogroup(others).applyInPandas(_most_alike, FOUND)
    best = Window.partitionBy("ko_timestamp", "listed_ip").orderBy(F.desc("similarity"), "ip")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= MOST_ALIKE)

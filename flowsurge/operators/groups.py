"""Addresses that surge at the same kick-offs: closed frequent item sets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge.session import saved

LEAST_KICKOFFS = 2
WORD_BITS = 64


def _has(bits: str | Column, at: Column) -> Column:
    """Whether bit `at` is set in an array of 64-bit words."""
    return F.getbit(F.get(bits, (at / WORD_BITS).cast("int")), at % WORD_BITS) == 1


def surging_together(suspects: DataFrame, kickoffs: Iterable[dt.datetime]) -> DataFrame:
    """(ips, addresses, kickoffs, first_kickoff, last_kickoff): sets of addresses flagged at the same kick-offs.

    A set shares at least two of the `kickoffs` (a season's few hundred), and no further address
    was flagged at all of them. `suspects` has (ko_timestamp, ip). NULL addresses are in no set.

    Addresses flagged at exactly the same kick-offs act as one. A set is known by its kick-offs. Each round adds
    one kick-off to every set found so far, and then all others at which the remaining addresses
    surged too, a bitwise AND that tasks combine before the shuffle. A set is kept only where the added
    kick-off comes after the last one added and brings in none before itself, so that it is found once.
    There are at most as many rounds as kick-offs shared by one set.
    """
    times = sorted(set(kickoffs))
    words = range(len(times) // WORD_BITS + 1)
    moments = F.array(*map(F.lit, times)).cast("array<timestamp>")

    def kickoffs_in(bits: str) -> Column:
        return F.filter(F.sequence(F.lit(0), F.lit(max(len(times) - 1, 0))), lambda at: _has(bits, at))

    def word(number: int) -> Column:
        bit = F.expr("shiftleft(1L, cast(at % 64 AS int))")
        return F.coalesce(F.bit_or(F.when((F.col("at") / WORD_BITS).cast("int") == number, bit)), F.lit(0).cast("long"))

    flagged = suspects.where("ip IS NOT NULL").select("ip", (F.array_position(moments, F.col("ko_timestamp")) - 1).alias("at"))
    senders = flagged.where("at >= 0").groupBy("ip").agg(F.array(*map(word, words)).alias("bits"))
    senders = saved(senders.where(F.size(kickoffs_in("bits")) >= LEAST_KICKOFFS), "repeated-senders")

    nothing = F.array(*(F.lit(0).cast("long") for _ in words))
    members = senders.select("bits").distinct().select(nothing.alias("shared"), F.lit(-1).alias("added"), "bits")
    found = []
    while not members.isEmpty():
        new = F.filter(kickoffs_in("bits"), lambda at: (at > F.col("added")) & ~_has("shared", at))
        grown = members.select("shared", "bits", F.explode(new).alias("at"))
        closed = grown.groupBy("shared", "at").agg(F.array(*(F.bit_and(F.get("bits", F.lit(w))) for w in words)).alias("closed"))
        earlier = F.exists(kickoffs_in("closed"), lambda at: (at < F.col("at")) & ~_has("shared", at))
        members = saved(
            closed.where(~earlier).join(grown, ["shared", "at"]).select(F.col("closed").alias("shared"), F.col("at").alias("added"), "bits"),
            "shared-kickoffs",
        )
        found.append(members.select("shared", "bits"))

    groups = reduce(DataFrame.unionAll, found) if found else members.select("shared", "bits")
    common = kickoffs_in("shared")
    return (
        groups.where(F.size(common) >= LEAST_KICKOFFS)
        .join(senders, "bits")
        .groupBy("shared")
        .agg(F.array_sort(F.collect_list("ip")).alias("found"))
        .select(
            F.array_join("found", ",").alias("ips"),
            F.size("found").cast("long").alias("addresses"),
            F.size(common).cast("long").alias("kickoffs"),
            F.get(moments, F.get(common, F.lit(0))).alias("first_kickoff"),
            F.get(moments, F.get(common, F.size(common) - 1)).alias("last_kickoff"),
        )
    )

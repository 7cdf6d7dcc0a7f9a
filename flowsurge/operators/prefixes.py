"""Address blocks that carry much of a match's traffic: hierarchical heavy hitters over IPv4 prefixes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.operators.calendar import WINDOW_AFTER_MINUTES

HEAVY_SHARE = 0.01
ADDRESS = r"^(?i:::ffff:)?(([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3}))\z"


def ipv4_number(ip: str) -> Column:
    """A dotted address, also an IPv4-mapped one, as a number from 0 to 2**32 - 1; NULL for other texts."""
    parts = [F.regexp_extract(ip, ADDRESS, i).try_cast("long") for i in range(2, 6)]
    number = ((parts[0] * 256 + parts[1]) * 256 + parts[2]) * 256 + parts[3]
    return F.when(F.greatest(*parts) <= 255, number)


def match_volumes(rates: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """(ko_timestamp, address, gigabits): what each address sent from kick-off to 110 minutes on, from `bucket_rates`."""
    first = F.ceil(C.epoch_seconds("ko_timestamp") / C.BUCKET_SECONDS) * C.BUCKET_SECONDS
    last = C.epoch_seconds("ko_timestamp") + WINDOW_AFTER_MINUTES * 60 - 1
    buckets = kickoffs.select("ko_timestamp", F.explode(F.sequence(first, last, F.lit(C.BUCKET_SECONDS).cast("long"))).alias("at"))
    start = F.unix_date("bf_date").cast("long") * C.SECONDS_PER_DAY + C.slot_of_time_text("bf_time") * C.BUCKET_SECONDS
    found = rates.select(start.alias("at"), ipv4_number("ip").alias("address"), "gbps").where("address IS NOT NULL")
    return (
        found.join(F.broadcast(buckets), "at")  # 22 buckets a kick-off
        .groupBy("ko_timestamp", "address")
        .agg((F.sum("gbps") * C.BUCKET_SECONDS).alias("gigabits"))
    )


def _heavy(found: pd.DataFrame) -> pd.DataFrame:
    """Heavy prefixes of one kick-off, from the longest to the shortest, given all that reach the share with all their traffic."""
    total, below, rows = found["total"].iloc[0], {}, []
    for n in range(32, -1, -1):
        covered: dict[int, float] = {}  # by longer heavy prefixes
        for prefix, volume in below.items():
            covered[prefix >> 1] = covered.get(prefix >> 1, 0.0) + volume
        below = {}
        for prefix, gigabits in found.loc[found["length"] == n, ["prefix", "gigabits"]].itertuples(index=False):
            own = gigabits - covered.get(prefix, 0.0)
            is_heavy = own > 0 and round(own / total, C.THRESHOLD_DECIMALS) >= HEAVY_SHARE
            below[prefix] = gigabits if is_heavy else covered.get(prefix, 0.0)
            if is_heavy:
                bits = prefix << (32 - n)
                text = ".".join(str(bits >> shift & 255) for shift in (24, 16, 8, 0))
                rows.append((found["ko_timestamp"].iloc[0], f"{text}/{n}", gigabits, own))
    return pd.DataFrame(rows, columns=["ko_timestamp", "prefix", "gigabits", "own_gigabits"])


def heavy_prefixes(volumes: DataFrame) -> DataFrame:
    """(ko_timestamp, prefix, gigabits, own_gigabits) of the prefixes that hold 1% of a match's traffic by themselves.

    A prefix's own traffic is that of its addresses outside longer heavy prefixes. Only a prefix that reaches
    1% with all its traffic can be heavy: at most 100 of each length. These few are what a task gets of a kick-off;
    sums over all addresses are partial before they are shuffled.
    """
    totals = volumes.groupBy("ko_timestamp").agg(F.sum("gigabits").alias("total"))
    lengths = F.explode(F.sequence(F.lit(0), F.lit(32))).alias("length")
    of_length = F.expr("shiftright(address, 32 - length)").alias("prefix")
    sums = volumes.select("*", lengths).groupBy("ko_timestamp", "length", of_length).agg(F.sum("gigabits").alias("gigabits"))
    possible = sums.join(F.broadcast(totals), "ko_timestamp").where(F.col("gigabits") >= 0.999 * HEAVY_SHARE * F.col("total"))
    return possible.where("total > 0").groupBy("ko_timestamp").applyInPandas(
        _heavy, "ko_timestamp timestamp, prefix string, gigabits double, own_gigabits double"
    )

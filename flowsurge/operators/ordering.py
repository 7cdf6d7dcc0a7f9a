"""Exact 1-based positions in a global order, without funnelling rows into one task.

`orderBy` range-partitions and sorts the rows across all tasks. Each row then
gets `monotonically_increasing_id()`, whose documented layout puts the
partition index in the upper 31 bits and the record number within the
partition in the lower 33. After a checkpoint fixes those ids, per-partition
row counts (one number per task) give each partition's offset, which is
broadcast back: position = offset + record number + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RECORD_BITS = 33


def global_positions(df: DataFrame, order: list[str | Column], name: str = "pos") -> DataFrame:
    """Add `name`: the row's 1-based position when `df` is ordered by `order`.

    Ties in `order` are numbered in an arbitrary but fixed order, so give a
    total order for a deterministic result. Only one count per sort task
    reaches the driver (as `RDD.zipWithIndex` does), never the rows.
    """
    spark = df.sparkSession
    cols = df.columns
    ids = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    located = ids.withColumns(
        {
            "_part": F.shiftright("_mid", _RECORD_BITS),
            "_rec": F.col("_mid").bitwiseAND((1 << _RECORD_BITS) - 1),
        }
    )
    sizes = sorted((r[0], r[1]) for r in located.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, n in sizes:
        offsets.append((part, running))
        running += n
    table = F.broadcast(spark.createDataFrame(offsets, "_part long, _off long"))
    return located.join(table, "_part", "inner").select(
        *cols, (F.col("_off") + F.col("_rec") + 1).cast("long").alias(name)
    )


def sort_daily_traffic(daily: DataFrame) -> DataFrame:
    """Add `seq`: position in ascending (bf_date, ip, bf_time, asn) order, starting at 1."""
    return global_positions(daily, ["bf_date", "ip", "bf_time", "asn"], "seq")

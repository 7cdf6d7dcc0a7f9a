"""The flow table: Parquet partitioned by ingestion day, each flow stored once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowsurge.operators.flows import FLOW_COLUMNS
from flowsurge.session import saved
from flowsurge.sources.tables import FLOWS

DAY = "partition_date"
FLOW_KEY = [name for name in FLOW_COLUMNS if name != DAY]
ROWS_IN_TASK = 500_000


def read_flow_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(FLOWS).parquet(table).select(*FLOW_COLUMNS)


def _replace_days(rows: DataFrame, days: Iterable[dt.date], table: str) -> None:
    """Make the partitions of `days` hold exactly `rows`."""
    rows = saved(rows, "flow-days")  # they come from the partitions that are replaced
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(table)
    left = {r[0] for r in rows.select(DAY).distinct().collect()}
    for day in sorted(set(days) - left):
        rows.limit(0).drop(DAY).write.mode("overwrite").parquet(f"{table.rstrip('/')}/{DAY}={day.isoformat()}")


def _drop_later_copies(flows: DataFrame, table: str) -> None:
    """Keep each of `flows`, which are read from `table`, only on the earliest day that it is stored on."""
    days = flows.groupBy(*FLOW_KEY).agg(F.min(DAY).alias("first"), F.max(DAY).alias("last"))
    twice = saved(days.where("first < last"), "stored-twice").alias("twice")
    later = [F.col(f"here.{name}").eqNullSafe(F.col(f"twice.{name}")) for name in FLOW_KEY] + [F.col(f"here.{DAY}") > F.col("twice.first")]
    losing = [r[0] for r in flows.alias("here").join(twice, later, "left_semi").select(DAY).distinct().collect()]
    here = read_flow_table(flows.sparkSession, table).where(F.col(DAY).isin(losing)).alias("here")
    _replace_days(here.join(twice, later, "left_anti"), losing, table)


def ingest_flows(export: DataFrame, table: str) -> None:
    """Load exported flow records into the table at `table`, which is made if it does not exist.

    Records that agree in everything but the ingestion day (NULL equals NULL) are one flow, sent
    several times. It is stored once, on the earliest of those days. The table is read only where flows of the export's
    times can lie. New flows are appended, and only days that lose a flow to an earlier day are rewritten.
    Loading the same export again changes nothing, also after a load that broke off.

    Records are shuffled once, by time, to tasks of about ROWS_IN_TASK. A stretch of time has few ingestion days, so each
    task writes few files.
    """
    spark = export.sparkSession
    spark.createDataFrame([], FLOWS).write.mode("append").partitionBy(DAY).parquet(table)
    time = F.col("first_switched")
    span = export.agg(F.min(time).alias("first"), F.max(time).alias("last")).first()

    def same_time() -> DataFrame:
        return read_flow_table(spark, table).where(time.between(F.lit(span["first"]), F.lit(span["last"])))

    no_day = F.lit(None).cast("date")
    both = export.select(*FLOW_KEY, F.col(DAY).alias("sent"), no_day.alias("kept")).unionAll(
        same_time().select(*FLOW_KEY, no_day, F.col(DAY))
    )
    dealt = both.repartitionByRange(both.count() // ROWS_IN_TASK + 1, *FLOW_KEY)
    flows = dealt.groupBy(*FLOW_KEY).agg(F.min("sent").alias(DAY), F.min("kept").alias("kept"), F.max("kept").alias("last_kept"))
    seen = Observation()
    counted = flows.observe(seen, F.count_if(F.col("last_kept") > F.least(DAY, "kept")).alias("stored_later"))
    new = counted.where(f"{DAY} < kept OR ({DAY} IS NOT NULL AND kept IS NULL)")
    ordered = new.select(*FLOW_COLUMNS).sortWithinPartitions(DAY, "ipv4_src_addr", "ipv6_src_addr", "src_asn")  # for smaller files
    ordered.write.mode("append").partitionBy(DAY).parquet(table)
    if seen.get["stored_later"]:
        _drop_later_copies(same_time(), table)

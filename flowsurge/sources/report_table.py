"""The match report table: Parquet partitioned by kick-off.

Each kick-off's rows live in their own partition folder `ko_key=<microseconds
since 1970>`, so kick-offs within one minute stay apart.
Replacing a kick-off is a partition overwrite, so a rerun replaces its own
rows instead of adding to them, and other kick-offs are never read or
rewritten. Parquet has no row-level delete; clearing a kick-off overwrites
its partition with no rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowsurge.session import saved
from flowsurge.sources.tables import MATCH_REPORT, REPORT_COLUMNS

log = logging.getLogger(__name__)

PARTITION = "ko_key"
STORED = StructType([*MATCH_REPORT.fields, StructField(PARTITION, StringType())])


def _key() -> Column:
    return F.unix_micros("ko_timestamp").cast("string")


def with_partition_key(report: DataFrame) -> DataFrame:
    return report.select(*REPORT_COLUMNS).withColumn(PARTITION, _key())


def create_report_table(rows: DataFrame, table: str) -> None:
    """Create the table at `table` from existing report rows; fails if it already exists."""
    with_partition_key(rows).write.mode("errorifexists").partitionBy(PARTITION).parquet(table)


def read_report_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the table with the 14 report columns."""
    return spark.read.schema(STORED).parquet(table).select(*REPORT_COLUMNS)


def append_report(report: DataFrame, table: str) -> None:
    """Add rows, leaving every existing row in place (appending twice repeats rows)."""
    with_partition_key(report).write.mode("append").partitionBy(PARTITION).parquet(table)


def clear_kickoffs(spark: SparkSession, kickoffs: DataFrame, table: str) -> list[str]:
    """Overwrite the partitions of the given kick-offs with no rows; other kick-offs are untouched.

    `kickoffs` comes from the list files of one run: a handful of rows, so
    their keys are collected. Returns the cleared keys.
    """
    keys = sorted(
        r[0] for r in kickoffs.select(_key().alias("k")).distinct().collect() if r[0]
    )
    empty = spark.createDataFrame([], MATCH_REPORT)
    for key in keys:
        empty.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{PARTITION}={key}")
    return keys


def delete_by_kickoff(spark: SparkSession, kickoffs: DataFrame, table: str) -> None:
    """Remove every row of the given kick-offs; a kick-off without rows is no error."""
    cleared = clear_kickoffs(spark, kickoffs, table)
    log.info("cleared %d kick-offs from %s", len(cleared), table)


def replace_kickoffs(spark: SparkSession, report: DataFrame, kickoffs: DataFrame, table: str) -> None:
    """Make the table hold exactly `report`'s rows for every kick-off in `kickoffs`.

    Kick-offs with new rows are replaced by a dynamic partition overwrite in
    one job; processed kick-offs without new rows (an empty list, or no
    traffic) are cleared. Rows of all other kick-offs stay as they are, and
    running it again with the same inputs leaves the same table.
    """
    report = saved(report, "report")  # read twice below
    (
        with_partition_key(report)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(table)
    )
    done = report.select("ko_timestamp").distinct()
    idle = kickoffs.select("ko_timestamp").distinct().join(done, "ko_timestamp", "left_anti")
    clear_kickoffs(spark, idle, table)

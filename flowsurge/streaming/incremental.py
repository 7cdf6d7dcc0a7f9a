"""Incremental report loading: address-list files are processed as they land.

A file-source stream watches an inbox of list files. Each micro-batch

1. stores its lines in a `received` table by kick-off and batch, so that a replayed
   batch overwrites its own lines, and later ones read only their kick-offs',
2. records files whose names give no zoned kick-off in a `rejected` table,
3. rebuilds every kick-off named by a valid file of the batch from all lines
   received so far for it, and replaces those kick-offs in the report table.

The checkpoint records committed files, so a restart only reads files that
were not committed. Files of committed batches are moved to an archive folder apart
from the inbox. After the inbox is drained the table equals a batch
`load_match_report` over the same files.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsurge.functions import columns as C
from flowsurge.plans.report import build_reports
from flowsurge.sources.files import move_files
from flowsurge.sources.ip_lists import kickoff_names, parse_ip_lists
from flowsurge.sources.report_table import replace_kickoffs
from flowsurge.sources.tables import Tables

RECEIVED = "file_name STRING, path STRING, line STRING, ko_key STRING, batch_id INT"
NO_KICKOFF = "none"


def _kickoff_key() -> Column:
    """The partition of a file's lines: its kick-off in microseconds since 1970."""
    return F.coalesce(F.unix_micros(C.kickoff_from_name("file_name")).cast("string"), F.lit(NO_KICKOFF))


def list_file_stream(spark: SparkSession, inbox: str, files_per_batch: int = 100) -> DataFrame:
    """Stream of (file_name, path, line) from list files landing in `inbox`, oldest first, whatever their age."""
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .load(inbox)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    )


def archive_batch(spark: SparkSession, batch_id: int, work: str, archive: str) -> None:
    """Move the files of a committed batch to the archive; those moved before are skipped."""
    received = spark.read.schema(RECEIVED).parquet(f"{work}/received").where(F.col("batch_id") == batch_id)
    rows = received.select("path", "file_name").distinct().collect()
    move_files(spark, [(unquote(r.path), f"{archive.rstrip('/')}/{r.file_name}") for r in rows])


def process_batch(t: Tables, batch: DataFrame, batch_id: int, work: str, archive: str, table: str) -> None:
    """Handle one micro-batch of list lines (see the module description)."""
    spark = batch.sparkSession
    received = f"{work}/received"
    if batch_id > 0:
        archive_batch(spark, batch_id - 1, work, archive)  # it is committed once this one runs
    (
        batch.withColumns({"ko_key": _kickoff_key(), "batch_id": F.lit(batch_id)})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ko_key", "batch_id")
        .parquet(received)
    )
    lines = spark.read.schema(RECEIVED).parquet(received)
    stored = lines.where(F.col("batch_id") == batch_id)
    names = kickoff_names(stored)
    (
        names.where(~F.col("valid"))
        .select("file_name", F.lit(batch_id).alias("batch_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{work}/rejected")
    )
    new_kickoffs = names.where(F.col("valid")).select("ko_timestamp").distinct().checkpoint()
    if new_kickoffs.isEmpty():
        return
    keys = [r[0] for r in stored.select("ko_key").distinct().collect()]  # a batch holds a bounded number of files
    lists = parse_ip_lists(lines.where(F.col("ko_key").isin(keys))).checkpoint()
    report = build_reports(spark, t, lists, f"{work}/missing_ips/batch_id={batch_id}")
    replace_kickoffs(spark, report, new_kickoffs, table)


def incremental_reports(
    spark: SparkSession,
    tables: Callable[[], Tables],
    inbox: str,
    archive: str,
    checkpoint: str,
    work: str,
    table: str,
    files_per_batch: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with `available_now` it drains the inbox and stops.

    `tables` is called for every batch, so that flows which arrive meanwhile are seen.
    `checkpoint` keeps the committed files, `work` the received lines and
    side outputs, `table` is the report table to update.
    """
    stream = list_file_stream(spark, inbox, files_per_batch)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(tables(), df, bid, work, archive, table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def drain_inbox(
    spark: SparkSession, tables: Callable[[], Tables], inbox: str, archive: str, checkpoint: str, work: str, table: str
) -> None:
    """Process every waiting file, then stop and archive what the last batch committed."""
    incremental_reports(spark, tables, inbox, archive, checkpoint, work, table).awaitTermination()
    try:
        last = spark.read.schema(RECEIVED).parquet(f"{work}/received").agg(F.max("batch_id")).first()[0]
    except AnalysisException:  # no file has ever arrived
        return
    if last is not None:
        archive_batch(spark, last, work, archive)

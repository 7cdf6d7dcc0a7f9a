"""Session-level helpers: size-checked broadcasts and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sides that the optimizer bounds to this many bytes are broadcast; larger ones are
# left to a shuffle join that adaptive execution may still convert.
BROADCAST_MAX_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark `df` for broadcast if the optimizer's size estimate is at most `max_bytes`.

    The estimate comes from the sizes of the files as they are now. It runs no
    job, and joins and filters only make it larger than the result.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if size <= max_bytes else df


def saved(table: DataFrame, name: str) -> DataFrame:
    """`table`, written under the session's checkpoint folder and read back: computed once, and safe from lost executors."""
    path = work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's outputs, under the session's checkpoint folder.

    On a cluster the checkpoint folder (`spark.checkpoint.dir`) is shared by
    all executors, so intermediate tables written there survive executor
    loss. A local session without one gets a private temporary folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowsurge-"))
        base = sc.getCheckpointDir()
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"

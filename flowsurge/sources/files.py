"""Moving and naming single files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def move_files(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> int:
    """Rename each (from, to), replacing what stands there; a file that is gone is skipped. Returns how many moved."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    options = getattr(hadoop, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(options, 1)
    replace[0] = options.OVERWRITE
    moved = 0
    for source, target in moves:
        source, target = hadoop.Path(source), hadoop.Path(target)
        files = source.getFileSystem(conf)
        if files.exists(source):
            files.mkdirs(target.getParent())
            place = files.makeQualified(source).toUri()
            hadoop.FileContext.getFileContext(place, conf).rename(files.makeQualified(source), files.makeQualified(target), replace)
            moved += 1
    return moved


def write_named_files(lines: DataFrame, folder: str) -> None:
    """Write (file_name, position, value) rows as text files of exactly those names, lines in order.

    Spark names the files it writes itself, so they are staged in a folder of this
    run and renamed. Files of other names stay; one file is written by one task.
    """
    spark = lines.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "position")
        .select("file_name", "value")
        .write.partitionBy("file_name")
        .text(staging)
    )
    root = spark._jvm.org.apache.hadoop.fs.Path(staging)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    moves = []
    for entry in files.listStatus(root):
        if entry.isDirectory():
            name = unquote(entry.getPath().getName().partition("=")[2])
            parts = [x.getPath().toString() for x in files.listStatus(entry.getPath()) if x.getPath().getName().startswith("part-")]
            moves += [(part, f"{folder.rstrip('/')}/{name}") for part in parts]
    move_files(spark, moves)
    files.delete(root, True)

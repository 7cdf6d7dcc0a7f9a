"""Suspect address lists: one small CSV per kick-off, named after the kick-off.

Reading: a folder of uploaded lists becomes (file_name, line) rows, then
(ko_timestamp, ip) pairs, with the kick-off taken from each file's zoned name.

Writing: every kick-off's list is one file named `ips_YYYYMMDD_HHMM_UTC.csv`, whose
first line is the header `ip`, followed by the addresses in rank order. Because the
header is itself a row of the list, a kick-off without suspects still gets its
(header-only) file. Written files can be read back as uploaded ones.
"""

from __future__ import annotations

import datetime as dt
import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.sources.files import write_named_files

log = logging.getLogger(__name__)

HEADER = "ip"
BOM = "\ufeff"  # byte-order mark some editors put before the header


def clean_line(line: str | F.Column = "line") -> F.Column:
    """A list line without a leading byte-order mark and surrounding spaces, tabs and line ends."""
    c = F.col(line) if isinstance(line, str) else line
    no_bom = F.regexp_replace(c, "^" + BOM, "")
    return F.regexp_replace(no_bom, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def kickoff_names(lines: DataFrame) -> DataFrame:
    """Each distinct file name with its UTC kick-off and whether the name is usable."""
    return (
        lines.select("file_name")
        .distinct()
        .withColumn("ko_timestamp", C.kickoff_from_name("file_name"))
        .withColumn("valid", F.col("ko_timestamp").isNotNull())
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """File names that give no zoned kick-off; their lines are ignored."""
    return kickoff_names(lines).where(~F.col("valid")).select("file_name")


def parse_ip_lists(lines: DataFrame) -> DataFrame:
    """Distinct (ko_timestamp, ip) pairs over all valid files; a kick-off with no address gets ip NULL.

    Header lines, blank lines and repeats are dropped; addresses are otherwise
    kept exactly as written.
    """
    named = lines.withColumn("ko_timestamp", C.kickoff_from_name("file_name")).where(
        F.col("ko_timestamp").isNotNull()
    )
    addr = clean_line("line")
    entries = (
        named.select("ko_timestamp", addr.alias("ip"))
        .where((F.col("ip") != "") & (F.col("ip") != HEADER))
        .distinct()
    )
    kickoffs = named.select("ko_timestamp").distinct()
    return kickoffs.join(entries, "ko_timestamp", "left")


def warn_rejected(lines: DataFrame) -> list[str]:
    """Log and return the names of all list files that were rejected."""
    names = [r.file_name for r in rejected_files(lines).collect()]
    if names:
        log.warning("ignoring %d address lists without a zoned kick-off in their name: %s", len(names), ", ".join(names))
    return names


def read_list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of list files, or of every one in a folder, as (file_name, line)."""
    return spark.read.text(paths).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def list_lines(suspects: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """Lines of each kick-off's list: the header at position 0, then addresses by rank.

    `suspects` has ko_timestamp, ip and rank; `kickoffs` names every kick-off
    that gets a list, with or without suspects.
    """
    names = kickoffs.select("ko_timestamp", C.list_name("ko_timestamp").alias("list_name")).distinct()
    header = names.select("list_name", F.lit(0).alias("position"), F.lit(HEADER).alias("value"))
    body = suspects.join(names, "ko_timestamp", "inner").select(
        "list_name", F.col("rank").cast("int").alias("position"), F.col("ip").alias("value")
    )
    return header.unionByName(body)


def write_ip_lists(suspects: DataFrame, kickoffs: DataFrame, folder: str) -> None:
    """Write one list file per kick-off into `folder`, replacing only those kick-offs' earlier lists."""
    write_named_files(list_lines(suspects, kickoffs).withColumnRenamed("list_name", "file_name"), folder)


def read_back_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Address lines of written lists: (list_name, position, ip), position 1 for the first address.

    Lines are numbered in file order: each small file is read by one task in
    order, so a monotonically increasing id orders them.
    """
    raw = read_list_files(spark, folder).select(
        F.col("file_name").alias("list_name"), F.col("line").alias("ip"), F.monotonically_increasing_id().alias("seq")
    )
    w = Window.partitionBy("list_name").orderBy("seq")
    numbered = raw.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    return numbered.where(F.col("position") > 0).select("list_name", "position", "ip")


def find_list_files(spark: SparkSession, folder: str, names: list[str]) -> dict[str, str]:
    """Path of each named list file in `folder` or the folders below it, as {name: path}; no names, no files.

    Raises ValueError, before anything is read, for a name that gives no zoned kick-off, that
    shares its kick-off with another one, or that no file or several have. Only files with a wanted
    name are listed.
    """
    names = sorted(set(names))
    if not names:
        return {}
    kickoffs: dict[dt.datetime | None, list[str]] = {}
    for row in kickoff_names(spark.createDataFrame([(n,) for n in names], "file_name string")).collect():
        kickoffs.setdefault(row.ko_timestamp, []).append(row.file_name)
    if None in kickoffs:
        raise ValueError(f"address lists whose names give no kick-off: {', '.join(sorted(kickoffs[None]))}")
    same = [sorted(group) for group in kickoffs.values() if len(group) > 1]
    if same:
        raise ValueError(f"address lists for the same kick-off: {'; '.join(', '.join(group) for group in sorted(same))}")
    # The names are known to hold no characters with a meaning in patterns. Empty files are listed too.
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", f"{{{','.join(names)}}}").text(folder)
    paths: dict[str, list[str]] = {name: [] for name in names}
    for path in map(unquote, files.inputFiles()):
        paths[path.rpartition("/")[2]].append(path)
    faults = [f"{name} ({len(found)} files)" for name, found in paths.items() if len(found) != 1]
    if faults:
        raise ValueError(f"address lists that no file or several have: {', '.join(faults)}")
    return {name: found[0] for name, found in paths.items()}


def require_lists(lines: DataFrame, names: list[str]) -> DataFrame:
    """The lines of the requested list files; raises ValueError naming any requested file that is absent.

    Only the requested names come back to the driver, never the lines.
    """
    spark = lines.sparkSession
    wanted = spark.createDataFrame([(n,) for n in names], "file_name string")
    missing = [r.file_name for r in wanted.join(lines.select("file_name").distinct(), "file_name", "left_anti").collect()]
    if missing:
        raise ValueError(f"address lists not found: {', '.join(sorted(missing))}")
    return lines.join(F.broadcast(wanted), "file_name", "left_semi")

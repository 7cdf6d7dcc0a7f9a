"""CSV exchange files: the fixture calendar and saved daily traffic.

Both are read under declared schemas, never inferred, with a header line.
Timestamps carry their offset (ISO-8601), so they mean the same instant in
any session time zone; text is kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flowsurge.operators.ordering import sort_daily_traffic
from flowsurge.operators.rates import heavy_senders
from flowsurge.sources.tables import DAILY_TRAFFIC, FIXTURES

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

# Stands for empty text, which would otherwise be read back as NULL.
EMPTY = "\u2205"

_COMMON = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "emptyValue": EMPTY,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as UTF-8 CSV files with a header; NULL becomes an empty field, empty text a mark."""
    df.write.mode("overwrite").options(**_COMMON).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read such files. Text may hold line breaks, so each file is read by one task."""
    rows = spark.read.schema(schema).options(**_COMMON, mode="FAILFAST", multiLine="true").csv(path)
    texts = [f.name for f in schema.fields if f.dataType == StringType()]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c in texts})


def read_fixtures_csv(spark: SparkSession, path: str) -> DataFrame:
    """The fixture calendar from CSV under its declared schema (dates and game weeks typed)."""
    return read_csv(spark, path, FIXTURES)


def read_traffic_csv(spark: SparkSession, path: str) -> DataFrame:
    """Saved daily traffic: heavy senders only, numbered in (date, address, time, network) order as `seq`."""
    return sort_daily_traffic(heavy_senders(read_csv(spark, path, DAILY_TRAFFIC)))

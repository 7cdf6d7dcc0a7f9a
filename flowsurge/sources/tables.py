"""Declared schemas of the input and output tables, and a reader that uses them.

Types are never inferred: every table is read under its schema, so a file
written with a slightly different type is caught at read time instead of
silently changing results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "TIMESTAMP": TimestampType(),
    "DATE": DateType(),
    "STRING": StringType(),
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
}


def _schema(columns: str) -> StructType:
    """A nullable schema from 'name TYPE, ...' with the simple types used here."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


FLOWS = _schema(
    "first_switched TIMESTAMP, ipv4_src_addr STRING, ipv6_src_addr STRING, src_asn BIGINT, "
    "in_bytes BIGINT, exporter_ipv4_address STRING, partition_date DATE"
)
FLOW_SCALE = _schema("time TIMESTAMP, scale DOUBLE")
SUSPECT_ASN = _schema("asn BIGINT, name STRING, analyse INT, is_pl2020 BOOLEAN")
ROUTERS = _schema("ip STRING, is_pt BOOLEAN")
VPN_IPS = _schema("ip STRING, is_vpn_datacenter BOOLEAN, vpn_service_name STRING")
FIXTURES = _schema(
    "match_id BIGINT, season STRING, game_week INT, type STRING, match_time_utc TIMESTAMP, "
    "date DATE, ko_time STRING, home_team STRING, away_team STRING"
)
IP_LIST_LINES = _schema("file_name STRING, line STRING, landed_at TIMESTAMP")
MATCH_REPORT = _schema(
    "ip STRING, asn BIGINT, as_name STRING, analyse INT, vpn BOOLEAN, vpn_name STRING, "
    "season STRING, game_week INT, ko_timestamp TIMESTAMP, timestamp TIMESTAMP, "
    "gigabits DOUBLE, piracy_gigabits DOUBLE, gbps DOUBLE, piracy_gbps DOUBLE"
)
DAILY_TRAFFIC = _schema(
    "bf_date DATE, bf_time STRING, asn BIGINT, ip STRING, gbps DOUBLE, gbps_day DOUBLE"
)

SCHEMAS: dict[str, StructType] = {
    "flows": FLOWS,
    "flow_scale": FLOW_SCALE,
    "suspect_asn": SUSPECT_ASN,
    "routers": ROUTERS,
    "vpn_ips": VPN_IPS,
    "fixtures": FIXTURES,
    "ip_list_lines": IP_LIST_LINES,
    "match_ip_traffic": MATCH_REPORT,
}

REPORT_COLUMNS = [f.name for f in MATCH_REPORT.fields]


def table_path(base: str, name: str) -> str:
    """Location of a named table under a folder: `<base>/<name>.parquet`."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the known tables under its declared schema.

    The path may be a single Parquet file or a Hive-style partitioned folder
    (flows partitioned by `partition_date`); filters on partition columns then
    prune whole folders.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


@dataclass(frozen=True)
class Tables:
    """The inputs of the traffic jobs, read lazily from one folder."""

    flows: DataFrame
    flow_scale: DataFrame
    suspect_asn: DataFrame
    routers: DataFrame
    vpn_ips: DataFrame
    fixtures: DataFrame
    ip_list_lines: DataFrame
    match_ip_traffic: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "Tables":
        return cls(**{name: read_table(spark, base, name) for name in SCHEMAS})


def register_views(spark: SparkSession, t: Tables) -> None:
    """Register every table as a temporary view under its own name."""
    for name in SCHEMAS:
        getattr(t, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, t: Tables, sql: str, **args) -> DataFrame:
    """Run SQL over the named tables with bound parameters (`:name` markers), lazily.

    Values are bound, never pasted into the text, so a kick-off or address
    cannot change the statement.
    """
    register_views(spark, t)
    return spark.sql(sql, args=args)

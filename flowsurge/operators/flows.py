"""Row-level filters, lookups and conversions on sampled flow records.

The dimension tables here (networks, routers, scale factors, VPN lists) are
small, so they are broadcast after a size check and the flow side is never
shuffled for a lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.session import broadcast_if_small

FLOW_COLUMNS = [
    "first_switched",
    "ipv4_src_addr",
    "ipv6_src_addr",
    "src_asn",
    "in_bytes",
    "exporter_ipv4_address",
    "partition_date",
]


def with_source_address(flows: DataFrame) -> DataFrame:
    """Add `ip`: the IPv4 source for IPv4 flows (IPv6 '::'), otherwise the IPv6 text."""
    return flows.withColumn("ip", C.source_address())


def dotted_addresses(flows: DataFrame) -> DataFrame:
    """Keep flows whose chosen source address contains a dot, adding `ip`."""
    return with_source_address(flows).where(C.is_dotted("ip"))


def with_bucket(flows: DataFrame) -> DataFrame:
    """Add `bucket`: the flow start floored to 300 seconds since the epoch."""
    return flows.withColumn("bucket", C.time_bucket("first_switched"))


def watched_networks(suspect_asn: DataFrame) -> DataFrame:
    """Network numbers marked for analysis (`analyse = 1`)."""
    return suspect_asn.where(F.col("analyse") == 1).select("asn").distinct()


def counting_routers(routers: DataFrame) -> DataFrame:
    """Exporters on the peering/transit edge (`is_pt` true)."""
    return routers.where(F.col("is_pt")).select(F.col("ip").alias("router_ip")).distinct()


def semi_suspect_asn(flows: DataFrame, suspect_asn: DataFrame) -> DataFrame:
    """Keep flows from watched networks; NULL and unknown networks are dropped."""
    nets = broadcast_if_small(watched_networks(suspect_asn))
    return flows.join(nets, flows["src_asn"] == nets["asn"], "left_semi")


def semi_routers(flows: DataFrame, routers: DataFrame) -> DataFrame:
    """Keep flows exported by counting routers; unknown or NULL exporters are dropped."""
    edge = broadcast_if_small(counting_routers(routers))
    return flows.join(edge, flows["exporter_ipv4_address"] == edge["router_ip"], "left_semi")


def scale_lookup(flow_scale: DataFrame) -> DataFrame:
    """Scale factors keyed by bucket start, broadcast when small."""
    return broadcast_if_small(flow_scale.select(F.col("time").alias("bucket"), "scale"))


def join_scale(flows: DataFrame, flow_scale: DataFrame) -> DataFrame:
    """Attach the scale factor of each flow's bucket; flows in unscaled buckets are dropped."""
    return with_bucket(flows).join(scale_lookup(flow_scale), "bucket", "inner").select(
        *FLOW_COLUMNS, "bucket", "scale"
    )


def network_lookup(suspect_asn: DataFrame) -> DataFrame:
    """Per network: name, analysis class (recoded for the 2020 list) and the raw flag."""
    return suspect_asn.select(
        F.col("asn").alias("lookup_asn"),
        F.col("name").alias("as_name"),
        C.classify_asn().alias("analyse"),
        F.col("analyse").alias("raw_analyse"),
        "is_pl2020",
    )


def enrich_asn(flows: DataFrame, suspect_asn: DataFrame) -> DataFrame:
    """Add `as_name`, `analyse` and `is_pl2020` by `src_asn`; unknown or NULL networks keep NULLs.

    `analyse` here is the stored value, not the recoded class.
    """
    nets = broadcast_if_small(
        suspect_asn.select(
            F.col("asn").alias("lookup_asn"), F.col("name").alias("as_name"), "analyse", "is_pl2020"
        )
    )
    return flows.join(nets, flows["src_asn"] == nets["lookup_asn"], "left").drop("lookup_asn")


def vpn_lookup(vpn_ips: DataFrame) -> DataFrame:
    return vpn_ips.select(
        F.col("ip").alias("vpn_ip"),
        F.col("is_vpn_datacenter"),
        F.col("vpn_service_name").alias("vpn_name"),
    )


def enrich_vpn(flows: DataFrame, vpn_ips: DataFrame, ip_col: str = "ipv4_src_addr") -> DataFrame:
    """Add `vpn` (NULL read as false) and `vpn_name` by exact address match."""
    vpn = broadcast_if_small(vpn_lookup(vpn_ips))
    return (
        flows.join(vpn, flows[ip_col] == vpn["vpn_ip"], "left")
        .withColumn("vpn", C.vpn_flag("is_vpn_datacenter"))
        .drop("vpn_ip", "is_vpn_datacenter")
    )


def vpn_flags(vpn_ips: DataFrame) -> DataFrame:
    """Each listed address with a definite VPN flag and its service name as stored."""
    return vpn_ips.select("ip", C.vpn_flag("is_vpn_datacenter").alias("vpn"), F.col("vpn_service_name").alias("vpn_name"))


def classify_networks(suspect_asn: DataFrame) -> DataFrame:
    """Each network with its recoded analysis class."""
    return suspect_asn.select("asn", "analyse", "is_pl2020", C.classify_asn().alias("analyse_class"))


def flow_rates(flows: DataFrame, flow_scale: DataFrame) -> DataFrame:
    """Per flow: its scaled contribution to the bucket rate in Gbps."""
    return join_scale(flows, flow_scale).select(
        "first_switched", "in_bytes", "scale", C.bytes_to_gbps("in_bytes", "scale").alias("gbps")
    )


def flow_volumes(flows: DataFrame, flow_scale: DataFrame) -> DataFrame:
    """Per flow: its scaled volume in gigabits."""
    return join_scale(flows, flow_scale).select(
        "first_switched", "in_bytes", "scale", C.bytes_to_gigabits("in_bytes", "scale").alias("gigabits")
    )


def late_flow_share(flows: DataFrame) -> DataFrame:
    """Per ingestion day and lag (ingestion day minus UTC start day): flows and their share of the day.

    Sizes the late-partition allowance of the day and window scans: the
    share with lag above the allowance is traffic those scans leave out.
    Partial aggregation keeps the shuffle to one row per (day, lag) per task.
    """
    lag = F.datediff(F.col("partition_date"), C.utc_date("first_switched")).alias("lag_days")
    counts = flows.groupBy("partition_date", lag).agg(F.count("*").alias("n_flows"))
    day = Window.partitionBy("partition_date")
    return counts.withColumn("share", F.col("n_flows") / F.sum("n_flows").over(day))

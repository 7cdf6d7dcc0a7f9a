"""Five-minute traffic rates and volumes per address.

Flows are summed per bucket before any lookup: the scale factor is constant
within a bucket and the network and VPN attributes depend only on the network
number and the address, so multiplying and enriching the aggregated rows
gives the same result as doing it per flow, on far fewer rows. The sums are
partial aggregates on the map side, so a single very busy address (a shared
gateway) is collapsed before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.operators.flows import (
    counting_routers,
    dotted_addresses,
    network_lookup,
    scale_lookup,
    semi_routers,
    semi_suspect_asn,
    vpn_lookup,
    watched_networks,
    with_source_address,
)
from flowsurge.session import broadcast_if_small

HEAVY_SENDER_MIN_GBPS_DAY = 1.0


def watched_daily_flows(day_flows: DataFrame, suspect_asn: DataFrame, routers: DataFrame) -> DataFrame:
    """Flows (with `bf_date`) from watched networks and counting routers, with a dotted address `ip`."""
    f = semi_suspect_asn(day_flows, suspect_asn)
    f = semi_routers(f, routers)
    return dotted_addresses(f)


def bucket_rates(watched_flows: DataFrame, flow_scale: DataFrame) -> DataFrame:
    """Rate in Gbps per (bf_date, bf_time, asn, ip); buckets without a scale factor are dropped."""
    summed = watched_flows.groupBy(
        "bf_date", C.time_bucket("first_switched").alias("bucket"), F.col("src_asn").alias("asn"), "ip"
    ).agg(F.sum("in_bytes").alias("in_bytes"))
    return summed.join(scale_lookup(flow_scale), "bucket", "inner").select(
        "bf_date",
        C.time_of_day_text("bucket").alias("bf_time"),
        "asn",
        "ip",
        C.bytes_to_gbps("in_bytes", "scale").alias("gbps"),
    )


def daily_totals(rates: DataFrame) -> DataFrame:
    """Day volume per (bf_date, asn, ip): summed rates (1 means 300 gigabits) and bucket count."""
    return rates.groupBy("bf_date", "asn", "ip").agg(
        F.sum("gbps").alias("gbps_day"), F.count("*").alias("n_buckets")
    )


def attach_daily_total(rates: DataFrame) -> DataFrame:
    """Every rate row with the day total of its network and address.

    A window over (bf_date, asn, ip) holds at most 288 rows, so it cannot skew,
    and it avoids reading the rates twice for a join.
    """
    w = Window.partitionBy("bf_date", "asn", "ip")
    return rates.withColumn("gbps_day", F.sum("gbps").over(w))


def heavy_senders(daily: DataFrame, min_gbps_day: float = HEAVY_SENDER_MIN_GBPS_DAY) -> DataFrame:
    """Rows whose day total exceeds `min_gbps_day` (strictly, after rounding)."""
    return daily.where(C.above("gbps_day", min_gbps_day))


def attribute_lookups(suspect_asn: DataFrame, vpn_ips: DataFrame) -> tuple[DataFrame, DataFrame]:
    nets = broadcast_if_small(network_lookup(suspect_asn).drop("raw_analyse", "is_pl2020"))
    vpn = broadcast_if_small(vpn_lookup(vpn_ips))
    return nets, vpn


def enrich_volumes(summed: DataFrame, flow_scale: DataFrame, suspect_asn: DataFrame, vpn_ips: DataFrame) -> DataFrame:
    """Turn summed bytes per (…, bucket, ip, asn) into gigabits with network and VPN attributes.

    Groups whose bucket has no scale factor are dropped. Unknown networks keep
    NULL attributes; the VPN flag defaults to false.
    """
    nets, vpn = attribute_lookups(suspect_asn, vpn_ips)
    scaled = summed.join(scale_lookup(flow_scale), "bucket", "inner")
    with_net = scaled.join(nets, scaled["asn"] == nets["lookup_asn"], "left")
    with_vpn = with_net.join(vpn, with_net["ip"] == vpn["vpn_ip"], "left")
    return with_vpn.withColumns(
        {
            "timestamp": F.col("bucket"),
            "vpn": C.vpn_flag("is_vpn_datacenter"),
            "gigabits": C.bytes_to_gigabits("in_bytes", "scale"),
        }
    )


def bucket_volumes(
    flows: DataFrame, flow_scale: DataFrame, suspect_asn: DataFrame, routers: DataFrame, vpn_ips: DataFrame
) -> DataFrame:
    """Enriched gigabits per bucket and IPv4 source over all flows of counting routers."""
    counted = semi_routers(flows, routers)
    summed = counted.groupBy(
        C.time_bucket("first_switched").alias("bucket"),
        F.col("ipv4_src_addr").alias("ip"),
        F.col("src_asn").alias("asn"),
    ).agg(F.sum("in_bytes").alias("in_bytes"))
    return enrich_volumes(summed, flow_scale, suspect_asn, vpn_ips).select(
        "timestamp", "ip", "asn", "as_name", "analyse", "vpn", "vpn_name", "gigabits"
    )


def traffic_audit(
    flows: DataFrame,
    flow_scale: DataFrame,
    suspect_asn: DataFrame,
    routers: DataFrame,
    late_days: int = 1,
    min_gbps_day: float = HEAVY_SENDER_MIN_GBPS_DAY,
) -> DataFrame:
    """What becomes of every flow record in the daily traffic: (bf_date, outcome, flows, in_bytes).

    The outcome is the first step that drops the flow: `late` (stored outside its
    start day and the `late_days` after it), `router`, `network`, `address`, `scale` (no factor
    for its bucket) or `light` (its network and address send too little that day);
    otherwise it is `kept`. Flows and bytes add up to the whole table's.

    Flows are read once. Dropped ones collapse to a row per day and step before the shuffle,
    the others to one per bucket, network and address.
    """
    nets = broadcast_if_small(watched_networks(suspect_asn).select(F.col("asn").alias("watched_asn")))
    edge = broadcast_if_small(counting_routers(routers))
    f = with_source_address(flows).withColumn("bf_date", C.utc_date("first_switched"))
    f = f.join(nets, f["src_asn"] == nets["watched_asn"], "left")
    f = f.join(edge, f["exporter_ipv4_address"] == edge["router_ip"], "left")
    lag = F.datediff("partition_date", "bf_date")
    dropped = (
        F.when(~lag.between(0, late_days), "late")
        .when(F.col("router_ip").isNull(), "router")
        .when(F.col("watched_asn").isNull(), "network")
        .when(~F.coalesce(C.is_dotted("ip"), F.lit(False)), "address")
    )
    passed = F.col("dropped").isNull()
    summed = (
        f.withColumn("dropped", dropped)
        .groupBy(
            "bf_date",
            "dropped",
            F.when(passed, F.col("src_asn")).alias("asn"),
            F.when(passed, F.col("ip")).alias("ip"),
            F.when(passed, C.time_bucket("first_switched")).alias("bucket"),
        )
        .agg(F.count("*").alias("flows"), F.sum("in_bytes").alias("in_bytes"))
    )
    scaled = summed.join(scale_lookup(flow_scale), "bucket", "left")
    without_scale = passed & F.col("scale").isNull()
    by_sender = (
        scaled.withColumn("dropped", F.when(without_scale, "scale").otherwise(F.col("dropped")))
        .groupBy("bf_date", "dropped", "asn", "ip")
        .agg(
            F.sum("flows").alias("flows"),
            F.sum("in_bytes").alias("in_bytes"),
            F.sum(C.bytes_to_gbps("in_bytes", "scale")).alias("gbps_day"),
        )
    )
    kept = F.when(C.above("gbps_day", min_gbps_day), "kept").otherwise("light")
    return by_sender.groupBy("bf_date", F.coalesce("dropped", kept).alias("outcome")).agg(
        F.sum("flows").alias("flows"), F.sum("in_bytes").alias("in_bytes")
    )

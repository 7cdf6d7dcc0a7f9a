-- Enriched bucket volumes of every IPv4 source.
SELECT to_timestamp((epoch_us(f.first_switched) // 300000000) * 300) AS timestamp,
       f.ipv4_src_addr AS ip,
       f.src_asn AS asn,
       a.name AS as_name,
       CASE WHEN a.is_pl2020 = false AND a."analyse" = 1 THEN 2 ELSE a."analyse" END AS "analyse",
       COALESCE(v.is_vpn_datacenter, false) AS vpn,
       v.vpn_service_name AS vpn_name,
       SUM(f.in_bytes * sc.scale) / 12500.0 AS gigabits
FROM flows f
JOIN flow_scale sc ON sc.time = to_timestamp((epoch_us(f.first_switched) // 300000000) * 300)
LEFT JOIN suspect_asn a ON f.src_asn = a.asn
LEFT JOIN vpn_ips v ON f.ipv4_src_addr = v.ip
WHERE f.exporter_ipv4_address IN (SELECT ip FROM routers WHERE is_pt)
GROUP BY ALL

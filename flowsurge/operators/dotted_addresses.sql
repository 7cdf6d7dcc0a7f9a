-- Flows whose chosen address contains a dot.
SELECT * FROM (
    SELECT first_switched, ipv4_src_addr, ipv6_src_addr, src_asn, in_bytes, exporter_ipv4_address, partition_date,
           CASE WHEN ipv6_src_addr = '::' THEN ipv4_src_addr ELSE ipv6_src_addr END AS ip
    FROM flows
)
WHERE ip LIKE '%.%'

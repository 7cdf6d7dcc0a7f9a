-- Flows that were exported several times are kept once, on their earliest ingestion day.
SELECT first_switched, ipv4_src_addr, ipv6_src_addr, src_asn, in_bytes, exporter_ipv4_address,
       MIN(partition_date) AS partition_date
FROM flows
GROUP BY ALL

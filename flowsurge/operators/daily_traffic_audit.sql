-- What becomes of every flow record in the daily traffic.
WITH
day_flows AS (
    SELECT *,
           DATE '1970-01-01' + CAST(epoch_us(first_switched) // 86400000000 AS INTEGER) AS bf_date,
           CASE WHEN ipv6_src_addr = '::' THEN ipv4_src_addr ELSE ipv6_src_addr END AS ip
    FROM flows
),
steps AS (
    SELECT f.*, sc.scale,
           CASE WHEN partition_date - bf_date NOT IN (0, 1) THEN 'late'
                WHEN exporter_ipv4_address IS NULL OR exporter_ipv4_address NOT IN (SELECT ip FROM routers WHERE is_pt) THEN 'router'
                WHEN src_asn IS NULL OR src_asn NOT IN (SELECT asn FROM suspect_asn WHERE "analyse" = 1) THEN 'network'
                WHEN ip IS NULL OR ip NOT LIKE '%.%' THEN 'address'
                WHEN sc.scale IS NULL THEN 'scale' END AS dropped
    FROM day_flows f
    LEFT JOIN flow_scale sc ON sc.time = to_timestamp((epoch_us(first_switched) // 300000000) * 300)
),
senders AS (
    SELECT bf_date, src_asn, ip, SUM(in_bytes * scale) / 3750000.0 AS gbps_day
    FROM steps
    WHERE dropped IS NULL
    GROUP BY ALL
)
SELECT s.bf_date,
       COALESCE(s.dropped, CASE WHEN round(d.gbps_day, 9) > 1 THEN 'kept' ELSE 'light' END) AS outcome,
       COUNT(*) AS flows,
       CAST(SUM(s.in_bytes) AS BIGINT) AS in_bytes
FROM steps s
LEFT JOIN senders d ON s.dropped IS NULL AND d.bf_date = s.bf_date AND d.src_asn = s.src_asn AND d.ip = s.ip
GROUP BY ALL

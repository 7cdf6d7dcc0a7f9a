-- Centred eight-slot mean of each normalised series.
WITH
day_flows AS (
    SELECT DATE '1970-01-01' + CAST(epoch_us(first_switched) // 86400000000 AS INTEGER) AS bf_date, *
    FROM flows
),
scanned AS (
    SELECT * FROM day_flows WHERE partition_date - bf_date IN (0, 1)
),
watched AS (
    SELECT s.*,
           CASE WHEN ipv6_src_addr = '::' THEN ipv4_src_addr ELSE ipv6_src_addr END AS ip,
           (epoch_us(first_switched) // 300000000) * 300 AS bucket_s
    FROM scanned s
    WHERE src_asn IN (SELECT asn FROM suspect_asn WHERE "analyse" = 1)
      AND exporter_ipv4_address IN (SELECT ip FROM routers WHERE is_pt)
),
rates AS (
    SELECT w.bf_date,
           printf('%02d:%02d:%02d', (w.bucket_s % 86400) // 3600, (w.bucket_s % 3600) // 60, w.bucket_s % 60) AS bf_time,
           w.src_asn AS asn,
           w.ip,
           SUM(w.in_bytes * sc.scale) / 3750000.0 AS gbps
    FROM watched w
    JOIN flow_scale sc ON sc.time = to_timestamp(w.bucket_s)
    WHERE w.ip LIKE '%.%'
    GROUP BY ALL
),
with_total AS (
    SELECT *, SUM(gbps) OVER (PARTITION BY bf_date, asn, ip) AS gbps_day FROM rates
),
daily AS (
    SELECT bf_date, bf_time, asn, ip, gbps, gbps_day FROM with_total WHERE round(gbps_day, 9) > 1
),
slot_series AS (
    SELECT bf_date, ip,
           CAST(substr(bf_time, 1, 2) AS INTEGER) * 12 + CAST(substr(bf_time, 4, 2) AS INTEGER) // 5 AS slot,
           SUM(gbps) AS gbps
    FROM daily
    GROUP BY ALL
),
talkers AS (
    SELECT bf_date, ip, MAX(gbps) AS peak_gbps FROM slot_series GROUP BY ALL HAVING round(MAX(gbps), 9) > 0.02
),
dense_all AS (
    SELECT k.bf_date, k.ip, g.slot, COALESCE(p.gbps, 0.0) AS gbps
    FROM (SELECT DISTINCT bf_date, ip FROM slot_series) k
    CROSS JOIN range(0, 288) g(slot)
    LEFT JOIN slot_series p ON p.bf_date = k.bf_date AND p.ip = k.ip AND p.slot = g.slot
),
norm AS (
    SELECT d.bf_date, d.ip, d.slot,
           COALESCE((d.gbps - MIN(d.gbps) OVER s) / NULLIF(MAX(d.gbps) OVER s - MIN(d.gbps) OVER s, 0), 0.0) AS x
    FROM dense_all d
    SEMI JOIN talkers t ON t.bf_date = d.bf_date AND t.ip = d.ip
    WINDOW s AS (PARTITION BY d.bf_date, d.ip)
),
smooth AS (
    SELECT bf_date, ip, slot,
           CASE WHEN COUNT(x) OVER w = 8 THEN AVG(x) OVER w END AS smooth
    FROM norm
    WINDOW w AS (PARTITION BY bf_date, ip ORDER BY slot RANGE BETWEEN 3 PRECEDING AND 4 FOLLOWING)
)
SELECT * FROM smooth

-- Flagged, listed and both, per season kick-off on a day holding flows.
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
),
rises AS (
    SELECT bf_date, ip, slot, smooth - LAG(smooth, 4) OVER (PARTITION BY bf_date, ip ORDER BY slot) AS rise
    FROM smooth
),
kickoffs AS (
    SELECT DISTINCT match_time_utc AS ko_timestamp
    FROM fixtures
    WHERE type = 'PL' AND season = '2025-2026' AND match_time_utc IS NOT NULL
),
ko_windows AS (
    SELECT ko_timestamp,
           DATE '1970-01-01' + CAST(epoch_us(ko_timestamp) // 86400000000 AS INTEGER) AS ko_date,
           CAST((epoch_us(ko_timestamp) // 1000000) % 86400 // 300 AS INTEGER) AS slot,
           greatest(CAST((epoch_us(ko_timestamp) // 1000000) % 86400 // 300 AS INTEGER) - 6, 0) AS first_slot,
           least(CAST((epoch_us(ko_timestamp) // 1000000) % 86400 // 300 AS INTEGER) + 20, 287) AS last_slot
    FROM kickoffs
),
paired AS (
    SELECT w.ko_timestamp, r.ip, r.slot, r.rise
    FROM rises r
    JOIN ko_windows w ON r.bf_date = w.ko_date AND r.slot BETWEEN w.first_slot AND w.last_slot
),
scores AS (
    SELECT ko_timestamp, ip, COUNT(*) FILTER (WHERE round(rise, 9) > 0.1) AS rise_count
    FROM paired
    GROUP BY ALL
),
suspects AS (
    SELECT ko_timestamp, ip, rise_count,
           CAST(row_number() OVER (PARTITION BY ko_timestamp ORDER BY rise_count DESC, ip) AS INTEGER) AS rank
    FROM scores
    WHERE rise_count > 10
),
flow_days AS (
    SELECT DISTINCT DATE '1970-01-01' + CAST(epoch_us(first_switched) // 86400000000 AS INTEGER) AS bf_date FROM flows
),
span_kickoffs AS (
    SELECT w.ko_timestamp FROM ko_windows w SEMI JOIN flow_days d ON d.bf_date = w.ko_date
),
list_files AS (
    SELECT DISTINCT file_name,
           CASE WHEN regexp_full_match(file_name, 'ips_([0-9]{8})_([0-9]{4})_(UTC|Z|[+-][0-9]{4})\.csv') THEN try_strptime(
               regexp_extract(file_name, 'ips_([0-9]{8})_([0-9]{4})_(UTC|Z|[+-][0-9]{4})\.csv', 1) || regexp_extract(file_name, 'ips_([0-9]{8})_([0-9]{4})_(UTC|Z|[+-][0-9]{4})\.csv', 2)
               || CASE WHEN regexp_extract(file_name, 'ips_([0-9]{8})_([0-9]{4})_(UTC|Z|[+-][0-9]{4})\.csv', 3) IN ('UTC', 'Z') THEN '+0000'
                       ELSE regexp_extract(file_name, 'ips_([0-9]{8})_([0-9]{4})_(UTC|Z|[+-][0-9]{4})\.csv', 3) END,
               '%Y%m%d%H%M%z') END AS ko_timestamp
    FROM ip_list_lines
),
list_entries AS (
    SELECT DISTINCT f.ko_timestamp,
           trim(CASE WHEN starts_with(l.line, chr(65279)) THEN substr(l.line, 2) ELSE l.line END,
                ' ' || chr(9) || chr(13) || chr(10)) AS ip
    FROM ip_list_lines l
    JOIN list_files f USING (file_name)
    WHERE f.ko_timestamp IS NOT NULL
),
lists AS (
    SELECT k.ko_timestamp, e.ip
    FROM (SELECT DISTINCT ko_timestamp FROM list_files WHERE ko_timestamp IS NOT NULL) k
    LEFT JOIN (SELECT * FROM list_entries WHERE ip <> '' AND ip <> 'ip') e USING (ko_timestamp)
)
SELECT k.ko_timestamp,
       (SELECT COUNT(DISTINCT ip) FROM suspects s WHERE s.ko_timestamp = k.ko_timestamp) AS n_flagged,
       (SELECT COUNT(DISTINCT ip) FROM lists l WHERE l.ko_timestamp = k.ko_timestamp AND l.ip IS NOT NULL) AS n_listed,
       (SELECT COUNT(DISTINCT s.ip) FROM suspects s JOIN lists l ON l.ko_timestamp = s.ko_timestamp AND l.ip = s.ip
        WHERE s.ko_timestamp = k.ko_timestamp) AS n_both
FROM span_kickoffs k

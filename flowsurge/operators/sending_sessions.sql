-- Periods in which each address keeps sending, and how many matches they overlap.
WITH
counted AS (
    SELECT CASE WHEN ipv6_src_addr = '::' THEN ipv4_src_addr ELSE ipv6_src_addr END AS ip,
           first_switched AS started, in_bytes * sc.scale / 12500 AS gigabits
    FROM flows f
    JOIN flow_scale sc ON sc.time = to_timestamp((epoch_us(first_switched) // 300000000) * 300)
    WHERE partition_date - CAST(DATE '1970-01-01' + CAST(epoch_us(first_switched) // 86400000000 AS INTEGER) AS DATE) IN (0, 1)
      AND src_asn IN (SELECT asn FROM suspect_asn WHERE "analyse" = 1)
      AND exporter_ipv4_address IN (SELECT ip FROM routers WHERE is_pt)
),
marked AS (
    SELECT *, CASE WHEN started > lag(started) OVER (PARTITION BY ip ORDER BY started) + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_new
    FROM counted
    WHERE ip LIKE '%.%'
),
numbered AS (
    SELECT *, SUM(is_new) OVER (PARTITION BY ip ORDER BY started) AS session FROM marked
),
sessions AS (
    SELECT ip, MIN(started) AS session_start, MAX(started) AS session_end, COUNT(*) AS flows, SUM(gigabits) AS gigabits
    FROM numbered
    GROUP BY ip, session
)
SELECT s.*,
       (SELECT COUNT(DISTINCT match_time_utc) FROM fixtures
        WHERE type = 'PL' AND season = '2025-2026'
          AND s.session_start < match_time_utc + INTERVAL 110 MINUTE AND s.session_end >= match_time_utc) AS matches
FROM sessions s

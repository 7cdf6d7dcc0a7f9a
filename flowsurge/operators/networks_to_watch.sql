-- Each network's gigabits during matches, and in the same hours of an average day without any.
WITH
span AS (
    SELECT MIN(epoch_us(first_switched) // 86400000000) AS first_day, MAX(epoch_us(first_switched) // 86400000000) AS last_day
    FROM flows
),
kickoffs AS (
    SELECT DISTINCT epoch_us(match_time_utc) // 1000000 AS ko
    FROM fixtures, span
    WHERE "type" = 'PL' AND season = '2025-2026'
      AND epoch_us(match_time_utc) // 86400000000 BETWEEN first_day AND last_day
),
free_days AS (
    SELECT d.day
    FROM (SELECT UNNEST(generate_series(first_day, last_day)) AS day FROM span) d
    WHERE d.day NOT IN (SELECT epoch_us(match_time_utc) // 86400000000 FROM fixtures WHERE match_time_utc IS NOT NULL)
),
counted AS (
    SELECT f.src_asn AS asn, epoch_us(f.first_switched) // 300000000 * 300 AS bucket, f.in_bytes * s.scale / 12500 AS gigabits
    FROM flows f
    JOIN flow_scale s ON epoch_us(s.time) = epoch_us(f.first_switched) // 300000000 * 300000000
    WHERE f.src_asn IS NOT NULL
      AND epoch_us(f.partition_date::TIMESTAMP) // 86400000000 - epoch_us(f.first_switched) // 86400000000 IN (0, 1)
      AND f.exporter_ipv4_address IN (SELECT ip FROM routers WHERE is_pt)
),
per_bucket AS (
    SELECT asn, bucket, SUM(gigabits) AS gigabits FROM counted GROUP BY ALL
),
during AS (
    SELECT b.asn, SUM(b.gigabits) AS gigabits
    FROM per_bucket b JOIN kickoffs k ON b.bucket >= k.ko AND b.bucket < k.ko + 6600
    GROUP BY ALL
),
ordinary AS (
    SELECT b.asn, SUM(b.gigabits) AS gigabits
    FROM per_bucket b
    JOIN (SELECT d.day * 86400 + k.ko % 86400 AS ko FROM free_days d, kickoffs k) m ON b.bucket >= m.ko AND b.bucket < m.ko + 6600
    GROUP BY ALL
),
found AS (
    SELECT n.asn,
           n.asn IN (SELECT asn FROM suspect_asn WHERE "analyse" = 1) AS watched,
           COALESCE(d.gigabits, 0) AS match_gigabits,
           CASE WHEN (SELECT COUNT(*) FROM free_days) > 0
                THEN COALESCE(o.gigabits, 0) / (SELECT COUNT(*) FROM free_days) END AS ordinary_gigabits
    FROM (SELECT DISTINCT asn FROM per_bucket) n
    LEFT JOIN during d ON d.asn = n.asn
    LEFT JOIN ordinary o ON o.asn = n.asn
)
SELECT *, match_gigabits - ordinary_gigabits AS extra_gigabits FROM found

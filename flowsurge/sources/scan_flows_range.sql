-- Flows of each season kick-off's analysis window.
WITH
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
)
SELECT w.ko_timestamp, f.*
FROM flows f
JOIN (
    SELECT ko_timestamp,
           ko_timestamp - INTERVAL 90 MINUTE AS window_start,
           ko_timestamp + INTERVAL 110 MINUTE AS window_end,
           DATE '1970-01-01' + CAST(epoch_us(ko_timestamp - INTERVAL 90 MINUTE) // 86400000000 AS INTEGER) AS first_partition,
           DATE '1970-01-01' + CAST(epoch_us(ko_timestamp + INTERVAL 110 MINUTE) // 86400000000 AS INTEGER) AS last_partition
    FROM kickoffs
) w ON f.partition_date BETWEEN w.first_partition AND w.last_partition
   AND f.first_switched >= w.window_start AND f.first_switched < w.window_end

-- Days holding flows with at least one season league kick-off.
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
),
flow_days AS (
    SELECT DISTINCT DATE '1970-01-01' + CAST(epoch_us(first_switched) // 86400000000 AS INTEGER) AS bf_date FROM flows
),
span_kickoffs AS (
    SELECT w.ko_timestamp FROM ko_windows w SEMI JOIN flow_days d ON d.bf_date = w.ko_date
)
SELECT ko_date AS bf_date, COUNT(*) AS n_kickoffs
FROM ko_windows
SEMI JOIN flow_days d ON d.bf_date = ko_windows.ko_date
GROUP BY ko_date

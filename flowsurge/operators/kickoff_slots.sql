-- Season league kick-offs with slot and detection window.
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
SELECT ko_timestamp, slot, first_slot, last_slot FROM ko_windows

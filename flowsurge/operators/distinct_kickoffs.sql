-- Season league kick-offs with date, time and distinct matches.
SELECT match_time_utc AS ko_timestamp,
       DATE '1970-01-01' + CAST(epoch_us(match_time_utc) // 86400000000 AS INTEGER) AS date,
       strftime(match_time_utc AT TIME ZONE 'UTC', '%H:%M:%S') AS ko_time,
       COUNT(DISTINCT match_id) AS n_matches
FROM fixtures
WHERE type = 'PL' AND season = '2025-2026' AND match_time_utc IS NOT NULL
GROUP BY match_time_utc

-- List file name of every league kick-off.
SELECT DISTINCT match_time_utc AS ko_timestamp, 'ips_' || strftime(match_time_utc AT TIME ZONE 'UTC', '%Y%m%d_%H%M') || '_UTC.csv' AS list_name
FROM fixtures
WHERE type = 'PL' AND match_time_utc IS NOT NULL

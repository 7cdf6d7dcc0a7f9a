-- Season league fixtures with dense rank of date, newest first.
SELECT match_id, date, match_time_utc,
       CASE WHEN date IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY date DESC NULLS LAST) AS INTEGER) END AS date_rank
FROM fixtures
WHERE season = '2025-2026' AND type = 'PL'

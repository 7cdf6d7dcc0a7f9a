-- Distinct buckets with UTC date, 'HH:mm:ss' time and slot of the day.
WITH buckets AS (
    SELECT DISTINCT (epoch_us(first_switched) // 300000000) * 300 AS s FROM flows
)
SELECT to_timestamp(s) AS bucket,
       DATE '1970-01-01' + CAST(s // 86400 AS INTEGER) AS bf_date,
       printf('%02d:%02d:%02d', (s % 86400) // 3600, (s % 3600) // 60, s % 60) AS bf_time,
       CAST((s % 86400) // 300 AS INTEGER) AS slot
FROM buckets

-- Every league kick-off's analysis window and touched partitions.
SELECT ko_timestamp,
       ko_timestamp - INTERVAL 90 MINUTE AS window_start,
       ko_timestamp + INTERVAL 110 MINUTE AS window_end,
       DATE '1970-01-01' + CAST(epoch_us(ko_timestamp - INTERVAL 90 MINUTE) // 86400000000 AS INTEGER) AS first_partition,
       DATE '1970-01-01' + CAST(epoch_us(ko_timestamp + INTERVAL 110 MINUTE) // 86400000000 AS INTEGER) AS last_partition
FROM (SELECT DISTINCT match_time_utc AS ko_timestamp FROM fixtures WHERE type = 'PL' AND match_time_utc IS NOT NULL)

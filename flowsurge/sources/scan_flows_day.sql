-- Flows of each start day from that day's and the next day's partition.
WITH
day_flows AS (
    SELECT DATE '1970-01-01' + CAST(epoch_us(first_switched) // 86400000000 AS INTEGER) AS bf_date, *
    FROM flows
),
scanned AS (
    SELECT * FROM day_flows WHERE partition_date - bf_date IN (0, 1)
)
SELECT * FROM scanned

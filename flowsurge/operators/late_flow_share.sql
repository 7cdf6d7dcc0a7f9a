-- Per ingestion day and lag in days, flows and their share of the day.
WITH counts AS (
    SELECT partition_date,
           CAST(partition_date - (DATE '1970-01-01' + CAST(epoch_us(first_switched) // 86400000000 AS INTEGER)) AS INTEGER) AS lag_days,
           COUNT(*) AS n_flows
    FROM flows
    GROUP BY ALL
)
SELECT partition_date, lag_days, n_flows, n_flows / SUM(n_flows) OVER (PARTITION BY partition_date) AS share
FROM counts

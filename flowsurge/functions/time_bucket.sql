-- Each flow's start floored to 300 seconds since the epoch.
SELECT first_switched, to_timestamp((epoch_us(first_switched) // 300000000) * 300) AS bucket
FROM flows

-- Flows with the scale factor of their bucket.
SELECT f.*, sc.time AS bucket, sc.scale
FROM flows f
JOIN flow_scale sc ON sc.time = to_timestamp((epoch_us(f.first_switched) // 300000000) * 300)

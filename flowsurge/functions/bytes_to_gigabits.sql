-- Each scaled flow's volume in gigabits.
SELECT f.first_switched, f.in_bytes, sc.scale, f.in_bytes * 10000 * sc.scale * 8 / 1e9 AS gigabits
FROM flows f
JOIN flow_scale sc ON sc.time = to_timestamp((epoch_us(f.first_switched) // 300000000) * 300)

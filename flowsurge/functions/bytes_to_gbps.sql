-- Each scaled flow's share of its bucket rate in Gbps.
SELECT f.first_switched, f.in_bytes, sc.scale, f.in_bytes * sc.scale * 8 * 10000 / 300 / 1e9 AS gbps
FROM flows f
JOIN flow_scale sc ON sc.time = to_timestamp((epoch_us(f.first_switched) // 300000000) * 300)

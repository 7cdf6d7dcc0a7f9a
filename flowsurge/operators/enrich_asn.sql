-- Flows with network name, class and 2020 flag.
SELECT f.first_switched, f.ipv4_src_addr, f.src_asn, f.in_bytes, a.name AS as_name, a."analyse", a.is_pl2020
FROM flows f
LEFT JOIN suspect_asn a ON f.src_asn = a.asn

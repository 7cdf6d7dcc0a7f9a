-- Flows with the VPN flag and name of their IPv4 source.
SELECT f.first_switched, f.ipv4_src_addr, f.in_bytes, COALESCE(v.is_vpn_datacenter, false) AS vpn, v.vpn_service_name AS vpn_name
FROM flows f
LEFT JOIN vpn_ips v ON f.ipv4_src_addr = v.ip

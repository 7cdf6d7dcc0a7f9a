-- VPN flag with NULL read as false, and the service name as stored.
SELECT ip, COALESCE(is_vpn_datacenter, false) AS vpn, vpn_service_name AS vpn_name
FROM vpn_ips

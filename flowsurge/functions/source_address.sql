-- Each flow's source address: IPv4 when IPv6 is '::', else the IPv6 text.
SELECT first_switched, ipv4_src_addr, ipv6_src_addr,
       CASE WHEN ipv6_src_addr = '::' THEN ipv4_src_addr ELSE ipv6_src_addr END AS ip
FROM flows

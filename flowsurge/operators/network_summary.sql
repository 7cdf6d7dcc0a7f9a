-- Per season and network totals of the report table.
WITH
report_rows AS (
    -- One row per kick-off, address and bucket, that of the largest volume.
    SELECT DISTINCT ON (ko_timestamp, ip, timestamp) *
    FROM match_ip_traffic
    ORDER BY ko_timestamp, ip, timestamp,
             gigabits DESC NULLS LAST, piracy_gigabits DESC NULLS LAST, gbps DESC NULLS LAST,
             piracy_gbps DESC NULLS LAST, season DESC NULLS LAST, game_week DESC NULLS LAST,
             asn DESC NULLS LAST, as_name DESC NULLS LAST, "analyse" DESC NULLS LAST,
             vpn DESC NULLS LAST, vpn_name DESC NULLS LAST
)
SELECT season, asn, MAX(as_name) AS as_name,
       COUNT(DISTINCT ip) AS n_addresses,
       COUNT(DISTINCT ko_timestamp) AS n_kickoffs,
       SUM(gigabits) AS gigabits,
       SUM(piracy_gigabits) AS piracy_gigabits
FROM report_rows
GROUP BY season, asn

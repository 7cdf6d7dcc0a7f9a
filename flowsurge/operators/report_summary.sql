-- Per kick-off totals and peaks of the report table.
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
),
per_bucket AS (
    SELECT season, game_week, ko_timestamp, timestamp, SUM(gbps) AS gbps, SUM(piracy_gbps) AS piracy_gbps
    FROM report_rows
    GROUP BY ALL
)
SELECT r.season, r.game_week, r.ko_timestamp,
       COUNT(DISTINCT r.ip) AS n_addresses,
       COUNT(*) AS n_rows,
       SUM(r.gigabits) AS gigabits,
       SUM(r.piracy_gigabits) AS piracy_gigabits,
       (SELECT MAX(b.gbps) FROM per_bucket b WHERE b.ko_timestamp IS NOT DISTINCT FROM r.ko_timestamp AND b.season IS NOT DISTINCT FROM r.season AND b.game_week IS NOT DISTINCT FROM r.game_week) AS peak_gbps,
       (SELECT MAX(b.piracy_gbps) FROM per_bucket b WHERE b.ko_timestamp IS NOT DISTINCT FROM r.ko_timestamp AND b.season IS NOT DISTINCT FROM r.season AND b.game_week IS NOT DISTINCT FROM r.game_week) AS peak_piracy_gbps,
       COUNT(DISTINCT CASE WHEN r.vpn THEN r.ip END) AS n_vpn_addresses
FROM report_rows r
GROUP BY r.season, r.game_week, r.ko_timestamp

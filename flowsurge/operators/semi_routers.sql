-- Flows from counting routers.
SELECT * FROM flows WHERE exporter_ipv4_address IN (SELECT ip FROM routers WHERE is_pt)

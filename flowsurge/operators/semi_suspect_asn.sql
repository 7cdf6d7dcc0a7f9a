-- Flows from watched networks.
SELECT * FROM flows WHERE src_asn IN (SELECT asn FROM suspect_asn WHERE "analyse" = 1)

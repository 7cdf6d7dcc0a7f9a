-- Analysis class: watched networks off the 2020 list become 2.
SELECT asn, "analyse", is_pl2020,
       CASE WHEN is_pl2020 = false AND "analyse" = 1 THEN 2 ELSE "analyse" END AS analyse_class
FROM suspect_asn

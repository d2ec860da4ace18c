-- Reference result of the export labelled csv job, stated in SQL over the input tables.
SELECT id, min, sec, nullif(name, '') AS name, nullif(thirdld, '') AS thirdld, nullif(sld, '') AS sld, nullif(tld, '') AS tld, nullif(src_ip, '') AS src_ip, label FROM labelled_queries

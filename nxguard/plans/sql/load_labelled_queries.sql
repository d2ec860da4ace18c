-- Reference result of the load labelled queries job, stated in SQL over the input tables.
SELECT id, min, sec, coalesce(name, '') AS name, coalesce(thirdld, '') AS thirdld, coalesce(sld, '') AS sld, coalesce(tld, '') AS tld, src_ip, label FROM labelled_queries

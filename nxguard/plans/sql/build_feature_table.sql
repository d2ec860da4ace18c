-- Reference result of the build feature table job, stated in SQL over the input tables.
WITH corpus AS (SELECT regexp_replace(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '\.+$', '') AS name FROM name_list),
bigrams AS (SELECT name, CAST(pos AS INTEGER) AS pos, substring(name, pos, 2) AS pair
            FROM (SELECT name, unnest(range(1, length(name))) AS pos FROM corpus WHERE length(name) >= 2)),
counts AS (SELECT pair, count(*) AS cnt FROM bigrams GROUP BY pair),
model AS (SELECT pair, cnt / (SELECT count(*) FROM counts) AS possibility FROM counts),
snames AS (SELECT DISTINCT regexp_replace(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '\.+$', '') AS name FROM (SELECT name FROM labelled_queries) WHERE name IS NOT NULL),
factors AS (SELECT s.name, b.pos, CASE WHEN b.pos IS NULL THEN NULL ELSE ln(coalesce(m.possibility, 1e-11)) END AS f
            FROM snames s
            LEFT JOIN (SELECT name, unnest(range(1, length(name))) AS pos FROM snames WHERE length(name) >= 2) b ON b.name = s.name
            LEFT JOIN model m ON m.pair = substring(b.name, b.pos, 2)),
scores AS (SELECT name,
                  CASE WHEN count(f) = 0 THEN 0.0 ELSE product(f) END AS score,
                  CASE WHEN count(f) = 0 THEN 0.0 ELSE avg(f) END AS mean_score,
                  CASE WHEN count(f) > 0 AND count(*) FILTER (WHERE f = 0) = 0 AND count(*) FILTER (WHERE f < 0) % 2 = 0
                       THEN sum(ln(abs(f))) ELSE 0.0 END AS log_score,
           FROM factors GROUP BY name),
rows AS (SELECT min, id, src_ip, label, name AS raw_name, coalesce(regexp_replace(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '\.+$', ''), '') AS n,
                lower(coalesce(sld, '')) AS s, lower(coalesce(thirdld, '')) AS t3 FROM labelled_queries),
g AS (SELECT min, s, ln(count(*)) AS gpm,
             CASE WHEN count(raw_name) > 0 THEN ln(count(raw_name)) END AS nsp,
             CASE WHEN count(src_ip) > 0 THEN ln(count(src_ip)) END AS ipsp FROM rows GROUP BY min, s),
c AS (SELECT min, src_ip, ln(count(*)) AS ipc FROM rows GROUP BY min, src_ip),
features AS (
  SELECT r.min, r.id, r.s AS sld, r.n AS name, r.src_ip, g.gpm, g.nsp, g.ipsp, c.ipc,
         CAST(length(r.n) AS INTEGER) AS name_len, CAST(CASE WHEN coalesce(r.n, '') = '' THEN 0 ELSE length(r.n) - length(replace(r.n, '.', '')) + 1 END AS INTEGER) AS name_lvl, CASE WHEN lower(coalesce(r.t3, '')) IN ('ns1', 'ns2', 'ns3', 'ns4', 'ns5', 'ns6', 'ns7', 'ns8', 'ns9', 'ns10', 'ns11', 'ns12', 'ns13', 'ns14', 'ns15', 'ns16', 'ns17', 'ns18', 'ns19', 'ns20') THEN 1.0 ELSE 0.0 END::DOUBLE AS is_ns,
         coalesce(sc.log_score, 0.0) AS score, CASE WHEN lower(r.s) = 'in-addr' THEN 0.0 ELSE 1.0 END::DOUBLE AS is_arpa, r.label
  FROM rows r JOIN g USING (min, s) JOIN c USING (min, src_ip) LEFT JOIN scores sc ON sc.name = r.n)
SELECT * FROM features

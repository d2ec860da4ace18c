-- Reference result of the feature drift job, stated in SQL over the input tables.
WITH sides AS MATERIALIZED (
SELECT 'lab' AS side, gpm::DOUBLE AS gpm, ipc::DOUBLE AS ipc, name_len::DOUBLE AS name_len, name_lvl::DOUBLE AS name_lvl, is_arpa::DOUBLE AS is_arpa, is_ns::DOUBLE AS is_ns, score::DOUBLE AS score FROM (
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
) UNION ALL SELECT 'log', gpm, ipc, name_len, name_lvl, is_arpa, is_ns, score FROM (
WITH raw AS (SELECT DISTINCT log_file, line_no, line FROM query_lines),
checked AS (SELECT log_file, line_no, line, t, CASE
    WHEN len(t) <> 13 THEN 'tokens'
    WHEN NOT coalesce(starts_with(t[7], '(') AND suffix(t[7], '):') AND starts_with(t[13], '(') AND suffix(t[13], ')'), false) THEN 'shape'
    WHEN NOT coalesce(contains(t[6], '#')
                      AND length(regexp_extract(t[6], '^(.*)#', 1)) > 0
                      AND regexp_full_match(regexp_extract(t[6], '#([^#]*)$', 1), '[0-9]{1,5}')
                      AND TRY_CAST(regexp_extract(t[6], '#([^#]*)$', 1) AS INTEGER) <= 65535, false) THEN 'client'
    WHEN NOT coalesce(regexp_full_match(t[1], '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
                      AND try_strptime(t[1], '%d-%b-%Y') IS NOT NULL
                      AND regexp_full_match(t[2], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}'), false) THEN 'time'
  END AS reason
            FROM (SELECT *, string_split(line, ' ') AS t FROM raw)),
fields AS (SELECT log_file, line_no,
    t[1] AS date, t[2] AS time,
    epoch_ms(CAST(epoch_ms(CAST(strptime(t[1], '%d-%b-%Y') AS DATE)::TIMESTAMP) AS BIGINT) + dms) AS ts,
    (CAST(epoch_ms(CAST(strptime(t[1], '%d-%b-%Y') AS DATE)::TIMESTAMP) AS BIGINT) + dms) // 60000 AS minute,
    CAST(epoch_ms(CAST(strptime(t[1], '%d-%b-%Y') AS DATE)::TIMESTAMP) AS BIGINT) + dms AS ts_ms,
    CAST(dms AS DOUBLE) AS msec,
    CAST(hh * 3600 + mm * 60 + ss AS DOUBLE) AS sec,
    CAST(hh * 60 + mm AS DOUBLE) AS min,
    regexp_extract(t[6], '^(.*)#', 1) AS src_ip,
    CAST(regexp_extract(t[6], '#([^#]*)$', 1) AS INTEGER) AS src_port,
    regexp_replace(lower(substring(t[7], 2, length(t[7]) - 3)), '\.+$', '') AS infer_name,
    regexp_replace(lower(t[9]), '\.+$', '') AS name,
    t[10] AS ntype, t[11] AS qtype, t[12] AS param,
    lower(substring(t[13], 2, length(t[13]) - 2)) AS ns_ip
  FROM (SELECT *,
          CAST(substring(t[2], 1, 2) AS BIGINT) AS hh, CAST(substring(t[2], 4, 2) AS BIGINT) AS mm,
          CAST(substring(t[2], 7, 2) AS BIGINT) AS ss,
          CAST(substring(t[2], 1, 2) AS BIGINT) * 3600000 + CAST(substring(t[2], 4, 2) AS BIGINT) * 60000
            + CAST(substring(t[2], 7, 2) AS BIGINT) * 1000 + CAST(substring(t[2], 10, 3) AS BIGINT) AS dms
        FROM checked WHERE reason IS NULL)),
q AS (SELECT *,
    coalesce(f[1], '') AS tld, coalesce(f[2], '') AS sld, coalesce(f[3], '') AS ld3,
    coalesce(f[4], '') AS ld4, coalesce(f[5], '') AS ld5
  FROM (SELECT *, CASE WHEN len(l) >= 2 AND l[2] IN ('ac', 'com', 'edu', 'gov', 'mil', 'net', 'org', 'ah', 'bj', 'cq', 'fj', 'gd', 'gs', 'gx', 'gz', 'ha', 'hb', 'he', 'hi', 'hk', 'hl', 'hn', 'jl', 'js', 'jx', 'ln', 'mo', 'nm', 'nx', 'qh', 'sc', 'sd', 'sh', 'sn', 'sx', 'tj', 'tw', 'xj', 'xz', 'yn', 'zj') THEN list_concat([l[1] || '.' || l[2]], l[3:]) ELSE l END AS f
        FROM (SELECT *, CASE WHEN n = '' THEN CAST([] AS VARCHAR[]) ELSE list_reverse(string_split(n, '.')) END AS l
              FROM (SELECT *, regexp_replace(lower(name), '\.+$', '') AS n FROM fields)))),
corpus AS (SELECT regexp_replace(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '\.+$', '') AS name FROM name_list),
bigrams AS (SELECT name, CAST(pos AS INTEGER) AS pos, substring(name, pos, 2) AS pair
            FROM (SELECT name, unnest(range(1, length(name))) AS pos FROM corpus WHERE length(name) >= 2)),
counts AS (SELECT pair, count(*) AS cnt FROM bigrams GROUP BY pair),
model AS (SELECT pair, cnt / (SELECT count(*) FROM counts) AS possibility FROM counts),
snames AS (SELECT DISTINCT regexp_replace(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '\.+$', '') AS name FROM (SELECT name FROM q) WHERE name IS NOT NULL),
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
victims AS (SELECT DISTINCT lower(trim(sld, ' 	

')) AS victim FROM victim_domains WHERE sld IS NOT NULL AND trim(sld, ' 	

') <> ''),
g AS (SELECT minute, sld, ln(count(*)) AS gpm, CASE WHEN count(name) > 0 THEN ln(count(name)) END AS nsp, CASE WHEN count(src_ip) > 0 THEN ln(count(src_ip)) END AS ipsp FROM q GROUP BY minute, sld),
c AS (SELECT minute, src_ip, ln(count(*)) AS ipc FROM q GROUP BY minute, src_ip)
SELECT q.log_file, q.line_no, q.minute, q.sld, q.name, q.src_ip, g.gpm, g.nsp, g.ipsp, c.ipc,
       CAST(length(q.name) AS INTEGER) AS name_len, CAST(CASE WHEN coalesce(q.name, '') = '' THEN 0 ELSE length(q.name) - length(replace(q.name, '.', '')) + 1 END AS INTEGER) AS name_lvl, CASE WHEN lower(coalesce(q.ld3, '')) IN ('ns1', 'ns2', 'ns3', 'ns4', 'ns5', 'ns6', 'ns7', 'ns8', 'ns9', 'ns10', 'ns11', 'ns12', 'ns13', 'ns14', 'ns15', 'ns16', 'ns17', 'ns18', 'ns19', 'ns20') THEN 1.0 ELSE 0.0 END::DOUBLE AS is_ns,
       coalesce(s.log_score, 0.0) AS score, CASE WHEN lower(q.sld) = 'in-addr' THEN 0.0 ELSE 1.0 END::DOUBLE AS is_arpa,
       CASE WHEN q.sld IN (SELECT victim FROM victims) THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM q JOIN g USING (minute, sld) JOIN c USING (minute, src_ip) LEFT JOIN scores s ON s.name = q.name
)),
v AS (UNPIVOT sides ON gpm, ipc, name_len, name_lvl, is_arpa, is_ns, score INTO NAME feature VALUE v),
n AS (SELECT feature, round(v, 6) AS v, count(*) FILTER (WHERE side = 'lab') AS lab, count(*) FILTER (WHERE side = 'log') AS log FROM v GROUP BY ALL),
c AS (SELECT feature, sum(lab) OVER w / sum(lab) OVER a AS lab, sum(log) OVER w / sum(log) OVER a AS log FROM n
      WINDOW w AS (PARTITION BY feature ORDER BY v), a AS (PARTITION BY feature)),
d AS (SELECT feature, max(abs(lab - log)) AS distance FROM c GROUP BY feature)
SELECT feature, avg(v) FILTER (WHERE side = 'lab') AS lab_mean, avg(v) FILTER (WHERE side = 'log') AS log_mean, any_value(distance) AS distance
FROM v JOIN d USING (feature) GROUP BY feature

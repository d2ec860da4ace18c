-- Reference result of the log name score job, stated in SQL over the input tables.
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
           FROM factors GROUP BY name)
SELECT name, score AS raw_score, log_score AS score FROM scores

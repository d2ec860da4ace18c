-- Reference result of the bigram counts job, stated in SQL over the input tables.
WITH corpus AS (SELECT regexp_replace(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '\.+$', '') AS name FROM name_list),
bigrams AS (SELECT name, CAST(pos AS INTEGER) AS pos, substring(name, pos, 2) AS pair
            FROM (SELECT name, unnest(range(1, length(name))) AS pos FROM corpus WHERE length(name) >= 2)),
counts AS (SELECT pair, count(*) AS cnt FROM bigrams GROUP BY pair),
model AS (SELECT pair, cnt / (SELECT count(*) FROM counts) AS possibility FROM counts)
SELECT pair, cnt FROM counts

-- Reference result of the amplification sources job, stated in SQL over the input tables.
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
              FROM (SELECT *, regexp_replace(lower(name), '\.+$', '') AS n FROM fields))))
SELECT minute, src_ip, count(*) AS queries, count(*) FILTER (WHERE upper(qtype) IN ('ANY', 'TXT')) AS amplifying,
       count(DISTINCT name) AS names,
       count(*) FILTER (WHERE upper(qtype) IN ('ANY', 'TXT')) / count(*) AS amplifying_share
FROM q GROUP BY minute, src_ip HAVING count(*) FILTER (WHERE upper(qtype) IN ('ANY', 'TXT')) > 0

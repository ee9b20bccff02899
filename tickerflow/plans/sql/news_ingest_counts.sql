-- Reference answer of news_ingest_counts, in DuckDB SQL over the raw tables.
WITH snaps AS (SELECT poll_ts AT TIME ZONE 'UTC' AS poll_ts, body FROM news_snapshots),
docs AS (SELECT poll_ts, body, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM snaps),
arrays AS (SELECT poll_ts, json_extract(doc, '$.stories') AS st FROM docs
           WHERE doc IS NOT NULL AND json_type(doc, '$.stories') = 'ARRAY'),
elems AS (SELECT poll_ts, CAST(pos AS INTEGER) AS pos, json_extract(st, '$[' || pos || ']') AS s
          FROM (SELECT poll_ts, st, unnest(range(CAST(json_array_length(st) AS BIGINT))) AS pos FROM arrays)),
stories AS (
  SELECT poll_ts, pos, json_extract_string(s, '$.id') AS story_id, json_extract_string(s, '$.title') AS title,
         json_extract_string(s, '$.url') AS url,
         CASE WHEN json_type(s, '$.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, '$.time') AS BIGINT) END AS time,
         TRY_CAST(json_extract(s, '$.tags') AS VARCHAR[]) AS tags
  FROM elems),
kept AS (SELECT * FROM stories WHERE story_id IS NOT NULL AND story_id <> ''),
firsts AS (SELECT story_id, min(poll_ts) AS poll_ts FROM kept GROUP BY story_id)
SELECT p.poll_ts, coalesce(l.n, 0) AS n_listed, coalesce(f.n, 0) AS n_new
FROM (SELECT DISTINCT poll_ts FROM snaps) p
LEFT JOIN (SELECT poll_ts, count(*) AS n FROM kept GROUP BY poll_ts) l USING (poll_ts)
LEFT JOIN (SELECT poll_ts, count(*) AS n FROM firsts GROUP BY poll_ts) f USING (poll_ts)

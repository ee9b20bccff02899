-- Reference answer of latest_stories, in DuckDB SQL over the raw tables.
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
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY story_id ORDER BY poll_ts, pos DESC) AS rn
                 FROM stories WHERE story_id IS NOT NULL AND story_id <> '')
  WHERE rn = 1),
recs AS (
  SELECT story_id, 'TickerTick' AS source,
         coalesce(list_transform(list_filter(coalesce(tags, []), lambda t: starts_with(t, 'tt:')),
                                 lambda t: upper(replace(t, 'tt:', '')))[1], 'MARKET') AS ticker,
         list_transform(list_filter(coalesce(tags, []), lambda t: starts_with(t, 'tt:')), lambda t: upper(replace(t, 'tt:', ''))) AS all_tickers,
         coalesce(title, 'No Title') AS title, coalesce(url, '') AS news_link, coalesce(time, 0) AS published_at,
         poll_ts AS first_poll_ts, pos, tags
  FROM first WHERE story_id NOT IN (SELECT key FROM seen_keys WHERE key IS NOT NULL))
SELECT CAST(row_number() OVER (ORDER BY published_at DESC, story_id ASC) AS INTEGER) AS rank, story_id, ticker, title, published_at
FROM recs ORDER BY published_at DESC, story_id ASC LIMIT 30

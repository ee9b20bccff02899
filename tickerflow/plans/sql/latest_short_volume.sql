-- Reference answer of latest_short_volume, in DuckDB SQL over the raw tables.
WITH daily AS (
  WITH hdr AS (SELECT file_date, min(line_no) AS header_no FROM short_volume_lines GROUP BY file_date),
  split_lines AS (
    SELECT s.file_date, s.line_no, string_split(regexp_replace(s.line, '\r$', ''), '|') AS f
    FROM short_volume_lines s JOIN hdr USING (file_date)
    WHERE s.line_no <> hdr.header_no),
  typed AS (
    SELECT file_date, line_no,
           substring(f[1], 1, 4) || '-' || substring(f[1], 5, 2) || '-' || substring(f[1], 7) AS trading_date,
           f[2] AS ticker,
           coalesce(CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END, 0) AS short_volume,
           coalesce(CASE WHEN regexp_full_match(f[5], '[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END, 0) AS darkpool_volume
    FROM split_lines WHERE len(f) >= 5)
  SELECT file_date, line_no, trading_date, ticker, short_volume, darkpool_volume,
         CASE WHEN darkpool_volume > 0
              THEN CAST(printf('%.2f', short_volume / darkpool_volume * 100) AS DOUBLE) ELSE 0.0 END AS dp_percentage
  FROM typed),
load AS (
  SELECT trading_date, ticker,
         CASE WHEN regexp_full_match(trading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trading_date, '%Y-%m-%d') AS DATE) END AS trade_day,
         short_volume, darkpool_volume, dp_percentage, file_date, line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY trading_date, ticker ORDER BY file_date, line_no) AS rn FROM daily)
  WHERE rn = 1)
SELECT ticker, arg_max(trade_day, trade_day) AS trade_day, arg_max(short_volume, trade_day) AS short_volume,
       arg_max(darkpool_volume, trade_day) AS darkpool_volume, arg_max(dp_percentage, trade_day) AS dp_percentage,
       count(*) AS days_reported
FROM load WHERE trade_day IS NOT NULL GROUP BY ticker

-- Reference answer of daily_market_short_share, in DuckDB SQL over the raw tables.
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
  WHERE rn = 1),
days AS (
  SELECT ticker, trade_day, short_volume, darkpool_volume, dp_percentage FROM (
    SELECT upper(trim(ticker, ' 	
')) AS ticker, trade_day, short_volume, darkpool_volume, dp_percentage,
           row_number() OVER (PARTITION BY upper(trim(ticker, ' 	
')), trade_day
                              ORDER BY file_date, line_no) AS rn
    FROM load WHERE trade_day IS NOT NULL)
  WHERE rn = 1),
win AS (
  SELECT ticker, trade_day, short_volume, darkpool_volume,
         sum(short_volume) OVER w AS w_short, sum(darkpool_volume) OVER w AS w_total,
         CAST(count(*) OVER w AS INTEGER) AS window_rows
  FROM days WINDOW w AS (PARTITION BY ticker ORDER BY trade_day ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)),
spikes AS (
  SELECT ticker, trade_day, short_volume, darkpool_volume,
         short_volume / darkpool_volume AS day_share, w_short / w_total AS base_share,
         (short_volume / darkpool_volume) / (w_short / w_total) AS ratio, window_rows
  FROM win
  WHERE window_rows >= 5 AND w_short > 0 AND w_total > 0 AND darkpool_volume > 0 AND short_volume > 0
    AND CAST(short_volume AS HUGEINT) * CAST(w_total AS HUGEINT) * 2
        >= CAST(w_short AS HUGEINT) * CAST(darkpool_volume AS HUGEINT) * 3)
SELECT l.trade_day, count(*) AS n_tickers, CAST(sum(short_volume) AS BIGINT) AS total_short,
       CAST(sum(darkpool_volume) AS BIGINT) AS total_volume,
       CASE WHEN sum(darkpool_volume) <> 0 THEN sum(short_volume) / sum(darkpool_volume) END AS pooled_share,
       coalesce(any_value(s.n), 0) AS n_spikes
FROM load l LEFT JOIN (SELECT trade_day, count(*) AS n FROM spikes GROUP BY trade_day) s USING (trade_day)
WHERE l.trade_day IS NOT NULL GROUP BY l.trade_day

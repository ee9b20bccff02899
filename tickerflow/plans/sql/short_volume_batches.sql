-- Reference answer of short_volume_batches, in DuckDB SQL over the raw tables.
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
  FROM typed)
SELECT f.file_date AS date, CAST(count(d.line_no) AS INTEGER) AS n_records,
       coalesce(list({'trading_date': d.trading_date, 'ticker': d.ticker, 'darkpool_volume': d.darkpool_volume,
                      'short_volume': d.short_volume, 'dp_percentage': d.dp_percentage}
                     ORDER BY d.trading_date, d.ticker, d.darkpool_volume, d.short_volume, d.dp_percentage)
                FILTER (WHERE d.line_no IS NOT NULL), []) AS records
FROM (SELECT DISTINCT file_date FROM short_volume_lines) f LEFT JOIN daily d USING (file_date)
GROUP BY f.file_date

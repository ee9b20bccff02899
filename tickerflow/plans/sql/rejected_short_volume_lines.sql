-- Reference answer of rejected_short_volume_lines, in DuckDB SQL over the raw tables.
WITH lines AS (
  SELECT s.file_date, s.line_no, s.line, regexp_replace(s.line, '\r$', '') AS clean,
         len(string_split(regexp_replace(s.line, '\r$', ''), '|')) AS n_fields, s.line_no = h.header_no AS is_header
  FROM short_volume_lines s
  JOIN (SELECT file_date, min(line_no) AS header_no FROM short_volume_lines GROUP BY file_date) h USING (file_date))
SELECT file_date, line_no, line, CASE WHEN clean = '' THEN 'blank' ELSE 'too_few_fields' END AS reason
FROM lines WHERE NOT is_header AND n_fields < 5

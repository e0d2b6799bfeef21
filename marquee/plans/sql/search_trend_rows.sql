-- Typed trend rows: latest copy of each file, record lines split as RFC 4180
-- CSV, lines with ten fields and whole numbers (or nothing) in the count fields.
WITH latest AS (
  SELECT DISTINCT l.file_name, l.line_no, l.line
  FROM trend_lines l
  JOIN (SELECT file_name, max(delivered_at) AS d FROM trend_lines GROUP BY file_name) m
    ON l.file_name = m.file_name AND l.delivered_at = m.d
  WHERE l.line_no > 1
), split AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: nullif(CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[length(f)] = '"'
                            THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END, '')) AS v
  FROM latest
)
SELECT CAST(v[1] AS BIGINT) AS seq_no, CAST(v[2] AS INTEGER) AS all_kwrd_rank_co,
       v[3] AS srchwrd_nm, v[4] AS upper_ctgry_nm, v[5] AS lwprt_ctgry_nm, v[6] AS genre_nm,
       CAST(v[7] AS INTEGER) AS mobile_sccnt_value, CAST(v[8] AS INTEGER) AS pc_sccnt_value,
       CAST(v[9] AS INTEGER) AS sccnt_sm_value, v[10] AS sccnt_de,
       regexp_extract(file_name, '^search_trend_(.*)_[^_]*$', 1) AS list_code
FROM split
WHERE len(v) = 10
  AND list_bool_and([v[i] IS NULL OR (regexp_matches(v[i], '^[+-]?[0-9]+$')
                      AND TRY_CAST(v[i] AS BIGINT) IS NOT NULL) FOR i IN [1, 2, 7, 8, 9]])

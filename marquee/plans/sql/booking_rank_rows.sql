-- Typed ranking rows: latest copy of each file, record lines split as RFC 4180
-- CSV, lines with ten fields and a whole-number rank kept.
WITH latest AS (
  SELECT DISTINCT l.file_name, l.line_no, l.line
  FROM rank_lines l
  JOIN (SELECT file_name, max(delivered_at) AS d FROM rank_lines GROUP BY file_name) m
    ON l.file_name = m.file_name AND l.delivered_at = m.d
  WHERE l.line_no > 1
), split AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: nullif(CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[length(f)] = '"'
                            THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END, '')) AS v
  FROM latest
)
SELECT regexp_extract(file_name, '^booking_rank_(.*)_([0-9]{6})\.csv$', 1) AS list_code,
       regexp_extract(file_name, '([0-9]{6})\.csv$', 1) AS p_ymd,
       CAST(v[1] AS INTEGER) AS rank_co, v[2] AS pblprfr_nm, v[3] AS genre_nm,
       v[4] AS pblprfr_begin_de, v[5] AS pblprfr_end_de, v[6] AS area_nm,
       v[7] AS pblprfr_place_nm, v[8] AS rdnmadr_nm,
       TRY_CAST(v[9] AS DOUBLE) AS lc_la, TRY_CAST(v[10] AS DOUBLE) AS lc_lo
FROM split
WHERE len(v) = 10 AND regexp_matches(v[1], '^[+-]?[0-9]+$') AND TRY_CAST(v[1] AS INTEGER) IS NOT NULL

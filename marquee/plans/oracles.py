"""SQL statements of reports that plain SQL can state, used to test them.

Each statement runs on a SQL engine with the landed tables as views of the
same names (``rank_lines``, ``trend_lines``, ``listing_pages``,
``detail_docs``).  The feed row statements are kept as ``.sql`` files; the
reports build on them as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")

BOOKING_RANK_ROWS_SQL = (_DIR / "booking_rank_rows.sql").read_text(encoding="utf-8")
SEARCH_TREND_ROWS_SQL = (_DIR / "search_trend_rows.sql").read_text(encoding="utf-8")


def _with(name: str, body: str, select: str) -> str:
    return f"WITH {name} AS (\n{body}\n)\n{select}"


BOOKING_RANK_LOAD_SQL = _with("r", BOOKING_RANK_ROWS_SQL, """
SELECT list_code, p_ymd, rank_co, pblprfr_nm, genre_nm, pblprfr_begin_de, pblprfr_end_de,
       area_nm, pblprfr_place_nm, rdnmadr_nm, lc_la, lc_lo FROM r""")

RANK_TIES_SQL = _with("r", BOOKING_RANK_ROWS_SQL, """
SELECT list_code, p_ymd, rank_co, list_sort(list(pblprfr_nm)) AS titles
FROM r GROUP BY list_code, p_ymd, rank_co HAVING count(*) >= 2""")

RANK_YEARLY_TOP_SQL = _with("r", BOOKING_RANK_ROWS_SQL, """
SELECT * FROM (
  SELECT year, pblprfr_nm, points, entries,
         CAST(rank() OVER (PARTITION BY year ORDER BY points DESC) AS INTEGER) AS rank
  FROM (SELECT substr(p_ymd, 1, 4) AS year, pblprfr_nm, CAST(sum(51 - rank_co) AS BIGINT) AS points,
               count(*) AS entries FROM r GROUP BY 1, 2))
WHERE rank <= 20""")

RANK_VENUE_MONTH_SQL = _with("r", BOOKING_RANK_ROWS_SQL, """
SELECT p_ymd, pblprfr_place_nm, count(*) AS entries, count(DISTINCT pblprfr_nm) AS shows,
       min(rank_co) AS best_rank
FROM r WHERE pblprfr_place_nm IS NOT NULL GROUP BY 1, 2""")

RANK_PRESALE_SHARE_SQL = _with("r", BOOKING_RANK_ROWS_SQL, """
SELECT p_ymd, count(*) AS entries, count(*) FILTER (WHERE substr(pblprfr_begin_de, 1, 6) > p_ymd)
       AS presale,
       count(*) FILTER (WHERE substr(pblprfr_begin_de, 1, 6) > p_ymd) / count(*) AS share
FROM r WHERE regexp_matches(pblprfr_begin_de, '^[0-9]{8}$') GROUP BY 1""")

SEARCH_TREND_LOAD_SQL = _with("t", SEARCH_TREND_ROWS_SQL, """
SELECT seq_no, all_kwrd_rank_co, srchwrd_nm, upper_ctgry_nm, lwprt_ctgry_nm, genre_nm,
       mobile_sccnt_value, pc_sccnt_value, sccnt_sm_value, sccnt_de FROM t""")

TREND_KEYWORD_DAILY_SQL = _with("t", SEARCH_TREND_ROWS_SQL, """
SELECT list_code, sccnt_de, srchwrd_nm, count(*) AS rows,
       CAST(sum(mobile_sccnt_value) AS BIGINT) AS mobile, CAST(sum(pc_sccnt_value) AS BIGINT) AS pc,
       CAST(sum(sccnt_sm_value) AS BIGINT) AS total, min(all_kwrd_rank_co) AS best_rank
FROM t GROUP BY 1, 2, 3""")

TREND_SUM_MISMATCH_SQL = _with("t", SEARCH_TREND_ROWS_SQL, """
SELECT seq_no, sccnt_de, srchwrd_nm, sccnt_sm_value,
       sccnt_sm_value - (mobile_sccnt_value + pc_sccnt_value) AS diff
FROM t
WHERE sccnt_sm_value IS DISTINCT FROM mobile_sccnt_value + pc_sccnt_value
   OR sccnt_sm_value IS NULL OR mobile_sccnt_value IS NULL OR pc_sccnt_value IS NULL""")

TREND_MOBILE_SHARE_SQL = _with("t", SEARCH_TREND_ROWS_SQL, """
SELECT srchwrd_nm, substr(sccnt_de, 1, 6) AS month, CAST(sum(mobile_sccnt_value) AS BIGINT) AS mobile,
       CAST(sum(pc_sccnt_value) AS BIGINT) AS pc,
       CASE WHEN sum(mobile_sccnt_value) + sum(pc_sccnt_value) <> 0
            THEN sum(mobile_sccnt_value) / (sum(mobile_sccnt_value) + sum(pc_sccnt_value)) END AS share
FROM t GROUP BY 1, 2""")

FETCH_OUTCOMES_HOURLY_SQL = """
SELECT source, hour, count(*) AS requests, count(*) FILTER (WHERE http_status = 200) AS ok,
       count(*) FILTER (WHERE http_status = 429) AS throttled,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_err
FROM (SELECT 'listing' AS source, date_trunc('hour', fetched_at) AS hour, http_status FROM listing_pages
      UNION ALL
      SELECT 'detail', date_trunc('hour', fetched_at), http_status FROM detail_docs)
GROUP BY 1, 2"""

RANK_MONTH_OVER_MONTH_SQL = _with("r", BOOKING_RANK_ROWS_SQL, """
SELECT c.list_code, c.p_ymd, c.pblprfr_nm, c.rank_co, p.prev_rank,
       p.prev_rank - c.rank_co AS delta
FROM r c LEFT JOIN (
  SELECT list_code, pblprfr_nm,
         CAST(substr(p_ymd, 1, 4) AS INTEGER) * 12 + CAST(substr(p_ymd, 5, 2) AS INTEGER) AS mi,
         min(rank_co) AS prev_rank
  FROM r GROUP BY 1, 2, 3) p
  ON p.list_code = c.list_code AND p.pblprfr_nm = c.pblprfr_nm
 AND p.mi + 1 = CAST(substr(c.p_ymd, 1, 4) AS INTEGER) * 12 + CAST(substr(c.p_ymd, 5, 2) AS INTEGER)""")

RANK_CHART_RUNS_SQL = _with("r", BOOKING_RANK_ROWS_SQL, """
SELECT list_code, pblprfr_nm, min(p_ymd) AS first_month, max(p_ymd) AS last_month,
       CAST(count(*) AS INTEGER) AS months, min(best) AS best_rank
FROM (
  SELECT *, mi - row_number() OVER (PARTITION BY list_code, pblprfr_nm ORDER BY mi) AS grp
  FROM (SELECT list_code, pblprfr_nm, p_ymd, min(rank_co) AS best,
               CAST(substr(p_ymd, 1, 4) AS INTEGER) * 12 + CAST(substr(p_ymd, 5, 2) AS INTEGER) AS mi
        FROM r GROUP BY 1, 2, 3))
GROUP BY list_code, pblprfr_nm, grp""")

RANK_NEW_ENTRIES_SQL = _with("r", BOOKING_RANK_ROWS_SQL, """
SELECT list_code, p_ymd, pblprfr_nm, rank_co, genre_nm FROM r
WHERE (list_code, pblprfr_nm, p_ymd) IN (
  SELECT (list_code, pblprfr_nm, min(p_ymd)) FROM r GROUP BY list_code, pblprfr_nm)""")

RANK_END_DATE_CHANGES_SQL = _with("r", BOOKING_RANK_ROWS_SQL, """
SELECT pblprfr_nm, p_ymd, old_end, end_de AS new_end FROM (
  SELECT pblprfr_nm, p_ymd, end_de,
         lag(end_de) OVER (PARTITION BY pblprfr_nm ORDER BY p_ymd) AS old_end
  FROM (SELECT pblprfr_nm, p_ymd, max(pblprfr_end_de) AS end_de FROM r
        WHERE regexp_matches(pblprfr_end_de, '^[0-9]{8}$') GROUP BY 1, 2))
WHERE old_end IS NOT NULL AND old_end <> end_de""")

RANK_AREA_SHARE_SQL = _with("r", BOOKING_RANK_ROWS_SQL, """
SELECT p_ymd, area, count(*) AS entries,
       count(*) / sum(count(*)) OVER (PARTITION BY p_ymd) AS share
FROM (SELECT p_ymd, regexp_replace(area_nm, '^\\s+|\\s+$', '', 'g') AS area FROM r)
GROUP BY 1, 2""")

RANK_GEO_GRID_SQL = _with("r", BOOKING_RANK_ROWS_SQL, """
SELECT substr(p_ymd, 1, 4) AS year, CAST(floor(lc_la * 10) / 10 AS DECIMAL(5, 1)) AS cell_la,
       CAST(floor(lc_lo * 10) / 10 AS DECIMAL(5, 1)) AS cell_lo, count(*) AS entries,
       count(DISTINCT pblprfr_place_nm) AS venues
FROM r WHERE lc_la IS NOT NULL AND lc_lo IS NOT NULL GROUP BY 1, 2, 3""")

TREND_ROLLING_7D_SQL = _with("t", SEARCH_TREND_ROWS_SQL, """
SELECT srchwrd_nm, day, total,
       CAST(sum(total) OVER w AS BIGINT) AS total_7d, CAST(count(*) OVER w AS INTEGER) AS days_7d
FROM (SELECT srchwrd_nm, strptime(sccnt_de, '%Y%m%d')::DATE AS day,
             CAST(sum(sccnt_sm_value) AS BIGINT) AS total
      FROM t GROUP BY srchwrd_nm, sccnt_de)
WINDOW w AS (PARTITION BY srchwrd_nm ORDER BY day
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)""")

TREND_STREAKS_SQL = _with("t", SEARCH_TREND_ROWS_SQL, """
SELECT list_code, srchwrd_nm,
       CAST(arg_max(len, (len, -epoch(start))) AS INTEGER) AS longest,
       strftime(arg_max(start, (len, -epoch(start))), '%Y%m%d') AS longest_from,
       CAST(sum(len) AS BIGINT) AS days
FROM (
  SELECT list_code, srchwrd_nm, grp, count(*) AS len, min(d) AS start FROM (
    SELECT *, d - CAST(row_number() OVER (PARTITION BY list_code, srchwrd_nm ORDER BY d) AS INTEGER) AS grp
    FROM (SELECT DISTINCT list_code, srchwrd_nm, strptime(sccnt_de, '%Y%m%d')::DATE AS d FROM t
          WHERE sccnt_de IS NOT NULL))
  GROUP BY 1, 2, 3)
GROUP BY 1, 2""")

TREND_WEEKLY_TOP10_SQL = _with("t", SEARCH_TREND_ROWS_SQL, """
SELECT * FROM (
  SELECT week, srchwrd_nm, total,
         CAST(rank() OVER (PARTITION BY week ORDER BY total DESC) AS INTEGER) AS rank
  FROM (SELECT strftime(strptime(sccnt_de, '%Y%m%d'), '%G-W%V') AS week, srchwrd_nm,
               CAST(sum(sccnt_sm_value) AS BIGINT) AS total
        FROM t WHERE sccnt_de IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10""")

TREND_RANK_CHECK_SQL = _with("t", SEARCH_TREND_ROWS_SQL, """
SELECT * FROM (
  SELECT d.list_code, d.sccnt_de,
         (SELECT count(*) FROM t a JOIN t b ON a.list_code = b.list_code AND a.sccnt_de = b.sccnt_de
          WHERE a.list_code = d.list_code AND a.sccnt_de = d.sccnt_de
            AND a.all_kwrd_rank_co < b.all_kwrd_rank_co AND a.sccnt_sm_value < b.sccnt_sm_value)
           AS inversions,
         coalesce(list_sort(d.ranks) = range(1, len(d.ranks) + 1), false) AS rank_ok
  FROM (SELECT list_code, sccnt_de, list(all_kwrd_rank_co) AS ranks FROM t GROUP BY 1, 2) d)
WHERE inversions > 0 OR NOT rank_ok""")

TREND_REDELIVERIES_SQL = """
WITH copies AS (
  SELECT file_name, min(delivered_at) AS first, max(delivered_at) AS last FROM trend_lines
  GROUP BY file_name HAVING count(DISTINCT delivered_at) > 1
), o AS (
  SELECT DISTINCT l.file_name, l.line_no, l.line FROM trend_lines l JOIN copies c
    ON l.file_name = c.file_name AND l.delivered_at = c.first WHERE l.line_no > 1
), n AS (
  SELECT DISTINCT l.file_name, l.line_no, l.line FROM trend_lines l JOIN copies c
    ON l.file_name = c.file_name AND l.delivered_at = c.last WHERE l.line_no > 1
)
SELECT coalesce(o.file_name, n.file_name) AS file_name, coalesce(o.line_no, n.line_no) AS line_no,
       o.line AS old_line, n.line AS new_line
FROM o FULL OUTER JOIN n ON o.file_name = n.file_name AND o.line_no = n.line_no
WHERE o.line IS DISTINCT FROM n.line"""

REPORT_SQL = {
    "rank_month_over_month": RANK_MONTH_OVER_MONTH_SQL,
    "rank_chart_runs": RANK_CHART_RUNS_SQL,
    "rank_new_entries": RANK_NEW_ENTRIES_SQL,
    "rank_end_date_changes": RANK_END_DATE_CHANGES_SQL,
    "rank_area_share": RANK_AREA_SHARE_SQL,
    "rank_geo_grid": RANK_GEO_GRID_SQL,
    "trend_rolling_7d": TREND_ROLLING_7D_SQL,
    "trend_streaks": TREND_STREAKS_SQL,
    "trend_weekly_top10": TREND_WEEKLY_TOP10_SQL,
    "trend_rank_check": TREND_RANK_CHECK_SQL,
    "trend_redeliveries": TREND_REDELIVERIES_SQL,
    "booking_rank_load": BOOKING_RANK_LOAD_SQL,
    "rank_ties": RANK_TIES_SQL,
    "rank_yearly_top": RANK_YEARLY_TOP_SQL,
    "rank_venue_month": RANK_VENUE_MONTH_SQL,
    "rank_presale_share": RANK_PRESALE_SHARE_SQL,
    "search_trend_load": SEARCH_TREND_LOAD_SQL,
    "trend_keyword_daily": TREND_KEYWORD_DAILY_SQL,
    "trend_sum_mismatch": TREND_SUM_MISMATCH_SQL,
    "trend_mobile_share": TREND_MOBILE_SHARE_SQL,
    "fetch_outcomes_hourly": FETCH_OUTCOMES_HOURLY_SQL,
}

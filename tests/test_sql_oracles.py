"""Reports compared with their SQL statements run by DuckDB on the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from marquee.plans import fetches, ranking, trends
from marquee.plans.oracles import REPORT_SQL

REPORTS = {
    "rank_month_over_month": ranking.rank_month_over_month,
    "rank_chart_runs": ranking.rank_chart_runs,
    "rank_new_entries": ranking.rank_new_entries,
    "rank_end_date_changes": ranking.rank_end_date_changes,
    "rank_area_share": ranking.rank_area_share,
    "rank_geo_grid": ranking.rank_geo_grid,
    "trend_rolling_7d": trends.trend_rolling_7d,
    "trend_streaks": trends.trend_streaks,
    "trend_weekly_top10": trends.trend_weekly_top10,
    "trend_rank_check": trends.trend_rank_check,
    "trend_redeliveries": trends.trend_redeliveries,
    "booking_rank_load": ranking.booking_rank_load,
    "rank_ties": ranking.rank_ties,
    "rank_yearly_top": ranking.rank_yearly_top,
    "rank_venue_month": ranking.rank_venue_month,
    "rank_presale_share": ranking.rank_presale_share,
    "search_trend_load": trends.search_trend_load,
    "trend_keyword_daily": trends.trend_keyword_daily,
    "trend_sum_mismatch": trends.trend_sum_mismatch,
    "trend_mobile_share": trends.trend_mobile_share,
    "fetch_outcomes_hourly": fetches.fetch_outcomes_hourly,
}


def canon(rows):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 9)
        if isinstance(v, list):
            return tuple(v)
        if isinstance(v, dt.datetime):
            return v.replace(tzinfo=None)
        if hasattr(v, "as_tuple"):
            return float(v)
        return v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, data_root, folder, name):
    sf = os.path.join(data_root, folder)
    if not os.path.isdir(sf):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    for t in ["rank_lines", "trend_lines", "listing_pages", "detail_docs"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf}/{t}.parquet'")
    want = con.execute(REPORT_SQL[name]).fetchall()
    got = [tuple(r) for r in REPORTS[name](spark, sf).collect()]
    assert canon(got) == canon(want)

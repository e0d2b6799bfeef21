"""Refreshed tables equal their complete loads, and the report counts the difference."""

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.operators.changes import count_changes
from marquee.plans import details, ranking, trends
from marquee.plans.refresh import published_tables_refresh, refresh_tables

LOADS = {"show_detail": details.show_detail_upsert, "show_cast": details.show_cast_current,
         "booking_rank": ranking.booking_rank_load, "search_trend": trends.search_trend_load}


def counted(frame):
    return Counter(map(tuple, frame.collect()))


def test_count_changes(spark):
    rows = lambda *r: spark.createDataFrame(list(r), "a int, b string")
    before = rows((1, "x"), (1, "x"), (2, None), (3, "y"))
    after = rows((1, "x"), (2, None), (3, "z"), (4, None), (4, None))
    assert count_changes(before, after) == (3, 2)
    assert count_changes(before, before) == (0, 0)
    assert count_changes(before.limit(0), after) == (5, 0)


@pytest.mark.parametrize("folder, first", [
    ("sf0.001", dt.datetime(2024, 1, 1)), ("sf0.001", dt.datetime(2020, 1, 1)),
    ("sf0.001", dt.datetime(2030, 1, 1)), ("odd", dt.datetime(2024, 3, 1))])
def test_refresh_equals_complete_loads(spark, data_root, tmp_dir, folder, first):
    data, database = f"{data_root}/{folder}", f"refreshed_{uuid.uuid4().hex[:8]}"
    feeds = [spark.read.parquet(f"{data}/{n}.parquet") for n in ("detail_docs", "rank_lines", "trend_lines")]
    early = [f.where(F.col(c) <= first) for f, c in zip(feeds, ("fetched_at", "delivered_at", "delivered_at"))]
    refresh_tables(spark, *early, tmp_dir, database)
    before = {t: counted(spark.table(f"{database}.{t}")) for t in LOADS}
    report = published_tables_refresh(spark, data, first, tmp_dir, database).collect()
    assert [r.table_name for r in report] == list(LOADS)
    for table, rows_before, added, removed, rows_after in report:
        now = counted(spark.table(f"{database}.{table}"))
        assert now == counted(LOADS[table](spark, data))
        assert (rows_before, rows_after) == (before[table].total(), now.total())
        assert (added, removed) == ((now - before[table]).total(), (before[table] - now).total())
    stored = sorted(os.walk(tmp_dir))
    again = refresh_tables(spark, *feeds, tmp_dir, database).collect()
    assert sorted(os.walk(tmp_dir)) == stored
    assert [tuple(r) for r in again] == [(r.table_name, r.rows_after, 0, 0, r.rows_after) for r in report]


def test_late_document_with_an_old_landing_time(spark, data_root, tmp_dir):
    data, database = f"{data_root}/sf0.001", f"late_{uuid.uuid4().hex[:8]}"
    docs, ranks, trend = (spark.read.parquet(f"{data}/{n}.parquet")
                          for n in ("detail_docs", "rank_lines", "trend_lines"))
    refresh_tables(spark, docs.where("fetch_id % 7 != 0"), ranks, trend, tmp_dir, database)
    refresh_tables(spark, docs, ranks, trend, tmp_dir, database)
    assert counted(spark.table(f"{database}.show_detail")) == counted(details.show_detail_upsert(spark, data))

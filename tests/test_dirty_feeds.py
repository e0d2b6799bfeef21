"""Dirty lines, days, numbers and documents give nulls or reasons, never errors.

All inputs here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from marquee.operators.graph import connected_components
from marquee.plans import fetches, ranking, trends
from marquee.sources.xml import fetch_status, parse_envelope
from marquee.streaming.jobs import trend_stream_daily

T0 = dt.datetime(2023, 1, 3)


def trend_line(n, day="20230102"):
    return ",".join([str(n), "1", "word", "a", "b", "c", "5", "6", "11", day])


def test_short_and_long_trend_lines_are_quarantined(spark):
    lines = ["x", "1,2,3,4,5,6,7", trend_line(7) + ",more", trend_line(8), trend_line(9, "2023-01-02")]
    frame = spark.createDataFrame(
        [("search_trend_a_20230102.csv", i + 2, s, T0) for i, s in enumerate(lines)],
        "file_name string, line_no int, line string, delivered_at timestamp_ntz")
    assert [x.seq_no for x in trends.load_trend_lines(frame).orderBy("seq_no").collect()] == [8, 9]
    assert {x.line_no: x.reason for x in trends.rejected_trend_lines(frame).collect()} == {
        2: "field_count", 3: "field_count", 4: "field_count"}
    daily = trends.keyword_daily(trends.load_trend_lines(frame, with_source=True))
    assert trends.rolling_7d(daily).count() == 2 and trends.streaks(daily).count() == 1
    assert trends.weekly_top(trends.load_trend_lines(frame)).first().total == 11


def test_what_may_stand_around_the_root(spark):
    bodies = {"<!-- c --><dbs><db/></dbs>": None, "<?xml version='1.0'?>\n<dbs/>": None,
              "<dbs></dbs> <!-- c -->\n": None, "<dbs></dbs><x>": "malformed",
              "<dbs></dbs>text": "malformed", "<dbs><db></dbs>": "malformed", "<x/>": "malformed"}
    frame = spark.createDataFrame([(b,) for b in bodies], "body string")
    body = F.col("body")
    got = frame.select("body", fetch_status(F.lit(200), body, parse_envelope(body, ["mt20id"])))
    assert dict(map(tuple, got.collect())) == bodies


@pytest.mark.parametrize("zone", ["UTC", "Asia/Seoul", "America/New_York"])
def test_hours_keep_their_wall_clock(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([("2023-03-12 02:30:00", 200)], "t string, http_status int").select(
            F.col("t").cast("timestamp_ntz").alias("fetched_at"), "http_status")
        got = fetches.outcomes_hourly(rows, rows.limit(0)).select(F.col("hour").cast("string")).first()
        assert got[0] == "2023-03-12 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_long_chains_are_one_component(spark):
    chain = [(i, g) for g in range(150) for i in (g, g + 1)]
    got = connected_components(spark.createDataFrame(chain, "v int, g int"), "v", "g").collect()
    assert len(got) == 151 and {(x.component, x.size) for x in got} == {(0, 151)}


def test_first_entries_without_a_title_stay(spark):
    ranks = spark.createDataFrame([("a", "202301", None, 1, "g"), ("a", "202302", None, 2, "g")],
                                  "list_code string, p_ymd string, pblprfr_nm string, rank_co int, genre_nm string")
    assert [x.rank_co for x in ranking.new_entries(ranks).collect()] == [1]


def test_a_copy_that_arrives_in_parts_is_put_together(spark, tmp_dir):
    def part(day, numbers):
        rows = [("search_trend_a_20230102.csv", n + 1, trend_line(n).replace("word", f"word {n}"),
                 T0 + dt.timedelta(days=day)) for n in numbers]
        spark.createDataFrame(rows, "file_name string, line_no int, line string, delivered_at timestamp_ntz") \
            .coalesce(1).write.mode("append").parquet(f"{tmp_dir}/trend_lines.parquet")

    for day, numbers in ((1, [1, 2]), (0, [7]), (1, [2, 3])):
        part(day, numbers)
        table = trend_stream_daily(spark, tmp_dir, f"{tmp_dir}/stream")
    assert sorted((x.srchwrd_nm, x.rows) for x in table.collect()) == [("word 1", 1), ("word 2", 1), ("word 3", 1)]

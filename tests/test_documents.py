"""XML documents and CSV feed loads on small invented inputs."""

import datetime as dt
import os

import pytest
from marquee.plans.details import current_shows, parse_details
from marquee.plans.trends import load_trend_lines

T0 = dt.datetime(2023, 1, 1, 3, 0)

# Made-up responses for the test, including deliberately truncated and
# non-XML bodies.
DOCS = [
    (1, "PF1", 200, '<?xml version="1.0"?><dbs><db><mt20id> PF1 </mt20id><prfnm>Salt &amp; Paper</prfnm>'
     "<prfpdfrom>2023.03.30</prfpdfrom><prfpdto>2023.05.09</prfpdto><prfcast>김가, 이나 등</prfcast>"
     "<prfcrew> </prfcrew><unknown>x</unknown><styurls><styurl>a</styurl><styurl>b</styurl>"
     "</styurls></db></dbs>"),
    (2, "PF2", 200, "<dbs/>"),
    (3, "PF3", 200, '<?xml version="1.0"?><dbs><db><mt20id>PF3</mt20id><prfnm>ab'),
    (4, "PF4", 429, "<html>Too Many Requests</html>"),
    (5, "PF5", 500, None),
    (6, "PF6", 200, "<dbs><db><err>bad</err></db></dbs>"),
    (7, "PF7", 200, "<html><body>oops</body></html>"),
    (8, "PF1", 200, "<dbs><db><mt20id>PF1</mt20id><prfnm>Salt &amp; Paper</prfnm>"
     "<prfcast></prfcast></db></dbs>"),
    (9, "007", 200, "<dbs><db><mt20id>007</mt20id></db></dbs>"),
]


def docs_df(spark, rows=DOCS):
    return spark.createDataFrame(
        [(fid, "20230101", mid, T0 + dt.timedelta(minutes=fid), st, body)
         for fid, mid, st, body in rows],
        "fetch_id bigint, run_date string, mt20id string, fetched_at timestamp_ntz, "
        "http_status int, body string")


def test_detail_statuses(spark):
    got = {r.fetch_id: r for r in parse_details(docs_df(spark)).collect()}
    assert {k: v.status for k, v in got.items()} == {
        1: "ok", 2: "empty", 3: "malformed", 4: "http_error", 5: "http_error",
        6: "no_id", 7: "malformed", 8: "ok", 9: "ok"}
    one = got[1]
    assert one.doc_mt20id == "PF1" and one.prfnm == "Salt & Paper"
    assert one.prfpdfrom == dt.date(2023, 3, 30) and one.prfcrew is None
    assert one.nstyurl == 2
    assert got[8].prfcast is None and got[9].doc_mt20id == "007"
    assert got[2].nstyurl is None and got[2].prfnm is None


def test_current_show_is_latest_good_document(spark):
    cur = {r.mt20id: r for r in current_shows(parse_details(docs_df(spark))).collect()}
    assert set(cur) == {"PF1", "007"}
    assert cur["PF1"].prfcast is None
    assert cur["PF1"].first_seen == T0 + dt.timedelta(minutes=1)


# Made-up listing pages for the test (one truncated on purpose).
LISTING = [
    (1, "20230101", 1, 2, 200, "<dbs><db><mt20id>PF1</mt20id><prfpdfrom>2023.01.02</prfpdfrom>"
     "</db><db><mt20id> PF2 </mt20id></db></dbs>"),
    (2, "20230101", 2, 2, 200, "<dbs><db><mt20id>PF3</mt20id></db><db><prfnm>x</prfnm></db></dbs>"),
    (3, "20230101", 3, 2, 500, None),
    (4, "20230116", 1, 2, 200, "<dbs><db><mt20id>PF1</mt20id></db></dbs>"),
    (5, "20230201", 1, 2, 200, "<dbs><db><mt20id>PF1</mt20id>"),
    (6, "20230216", 2, 2, 200, "<dbs/>"),
]


def pages_df(spark):
    return spark.createDataFrame(
        [(pid, run, cp, rq, T0 + dt.timedelta(minutes=pid), st, body)
         for pid, run, cp, rq, st, body in LISTING],
        "page_id bigint, run_date string, cpage int, rows_requested int, "
        "fetched_at timestamp_ntz, http_status int, body string")


# Made-up ranking file for the test: a quoted comma, doubled quotes, a tie
# and a short line.
RANK_FILE = """﻿RANK_CO,PBLPRFR_NM,GENRE_NM,PBLPRFR_BEGIN_DE,PBLPRFR_END_DE,AREA_NM,PBLPRFR_PLACE_NM,RDNMADR_NM,LC_LA,LC_LO
1,"종이 등대, 겨울",뮤지컬,20230105,20230326,서울특별시,가나극장,"예시로 1 (가동, 나관)",37.5,127.0
2,Paper Harbour,연극,20230210,20230212,부산광역시,다라홀,예시로 2,35.125,129.0625
2,"The ""Blue"" Hour, Live",무용,20221220,20230115,서울특별시,가나극장,예시로 1,37.5,127.0
x,short line
"""

# Made-up trend file for the test: a keyword repeated within the day.
TREND_FILE = """﻿SEQ_NO,ALL_KWRD_RANK_CO,SRCHWRD_NM,UPPER_CTGRY_NM,LWPRT_CTGRY_NM,GENRE_NM,MOBILE_SCCNT_VALUE,PC_SCCNT_VALUE,SCCNT_SM_VALUE,SCCNT_DE
1,1,종이등대,문화공연,뮤지컬,창작,30,70,100,20230601
2,2,종이등대,문화공연,뮤지컬,창작,30,70,100,20230601
3,3,푸른항구,문화공연,뮤지컬,라이선스,5,20,25,20230601
"""


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_land_parsed_details_by_run(spark, tmp_dir):
    from marquee.plans.details import land_parsed_details
    docs = docs_df(spark)
    later = spark.createDataFrame(
        [(20, "20230116", "PF9", T0, 200, "<dbs><db><mt20id>PF9</mt20id></db></dbs>")],
        docs.schema)
    path = f"{tmp_dir}/parsed"
    land_parsed_details(spark, docs, path)
    out = land_parsed_details(spark, docs.unionByName(later), path, runs=["20230116"])
    assert out.count() == len(DOCS) + 1
    again = land_parsed_details(spark, docs.unionByName(later), path, runs=["20230116"])
    assert again.count() == len(DOCS) + 1
    assert {r.status for r in again.where("run_date = '20230116'").collect()} == {"ok"}


def test_merge_runs_equals_one_pass_and_rerun_changes_nothing(spark, tmp_dir):
    from marquee.plans.details import CURRENT_COLUMNS, merge_runs
    rows = DOCS + [(10, "PF1", 200, "<dbs><db><mt20id>PF1</mt20id><prfnm>New</prfnm></db></dbs>")]
    docs = spark.createDataFrame(
        [(fid, "20230101" if fid < 10 else "20230116", mid, T0 + dt.timedelta(minutes=fid), st,
          body) for fid, mid, st, body in rows],
        "fetch_id bigint, run_date string, mt20id string, fetched_at timestamp_ntz, "
        "http_status int, body string")
    parsed = parse_details(docs)
    root = f"{tmp_dir}/current"
    merged = merge_runs(spark, parsed, root)
    want = sorted(tuple(r) for r in current_shows(parsed).collect())
    assert sorted(tuple(r) for r in merged.select(*CURRENT_COLUMNS).collect()) == want
    again = merge_runs(spark, parsed, root, runs=["20230101"])
    assert sorted(tuple(r) for r in again.select(*CURRENT_COLUMNS).collect()) == want
    assert {r.mt20id: r.prfnm for r in again.collect()}["PF1"] == "New"

"""Reports on the landed sf0.001 tables against plain-Python versions."""

import os
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from marquee.functions.text import WS_CHARS
from marquee.plans.details import show_detail_upsert
from marquee.plans.ranking import booking_rank_load
from marquee.plans.trends import search_trend_load
import csv
import io


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf(data_root, request):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _text(db, name):
    el = db.find(name)
    if el is None or el.text is None:
        return None
    t = el.text.strip(WS_CHARS)
    return t or None


def python_current_shows(sf):
    docs = pd.read_parquet(os.path.join(sf, "detail_docs.parquet"))
    best = {}
    for r in docs.itertuples():
        if r.http_status != 200 or r.body is None:
            continue
        try:
            root = ET.fromstring(r.body)
        except ET.ParseError:
            continue
        if root.tag != "dbs":
            continue
        dbs = root.findall("db")
        if len(dbs) != 1:
            continue
        mid = _text(dbs[0], "mt20id")
        if mid is None:
            continue
        key = (r.fetched_at, r.fetch_id)
        if mid not in best or key > best[mid][0]:
            best[mid] = (key, {f: _text(dbs[0], f) for f in
                               ["mt10id", "prfnm", "fcltynm", "prfcast", "pcseguidance",
                                "genrenm", "prfstate"]}, r.run_date)
    return best


def test_current_shows_match_python_parse(spark, sf):
    want = python_current_shows(sf)
    got = {r.mt20id: r for r in show_detail_upsert(spark, sf).collect()}
    assert set(got) == set(want)
    for mid, (_, fields, run) in want.items():
        row = got[mid]
        assert row.last_run == run
        for f, v in fields.items():
            assert getattr(row, f) == v, (mid, f)


def python_lines_load(sf, table, check):
    lines = pd.read_parquet(os.path.join(sf, f"{table}.parquet"))
    latest = lines.groupby("file_name")["delivered_at"].transform("max")
    keep = lines[lines.delivered_at == latest].drop_duplicates(
        ["file_name", "line_no", "delivered_at"])
    rows = []
    for r in keep.itertuples():
        if r.line_no == 1:
            continue
        fields = next(csv.reader(io.StringIO(r.line)))
        if len(fields) != 10 or not check(fields):
            continue
        rows.append([f if f != "" else None for f in fields])
    return rows


def _is_int(v):
    return v.lstrip("+-").isdigit() and v[:1] != "" if v else False


def test_rank_load_matches_python_csv(spark, sf):
    want = python_lines_load(sf, "rank_lines", lambda f: _is_int(f[0]))
    got = booking_rank_load(spark, sf).collect()
    assert sorted((r.rank_co, r.pblprfr_nm, r.rdnmadr_nm) for r in got) == \
        sorted((int(w[0]), w[1], w[7]) for w in want)


def test_trend_load_matches_python_csv(spark, sf):
    ints = [0, 1, 6, 7, 8]
    want = python_lines_load(sf, "trend_lines",
                             lambda f: all(f[i] == "" or _is_int(f[i]) for i in ints))
    got = search_trend_load(spark, sf).collect()
    assert sorted((r.seq_no, r.srchwrd_nm, r.sccnt_sm_value) for r in got) == \
        sorted((int(w[0]), w[2], None if w[8] is None else int(w[8])) for w in want)

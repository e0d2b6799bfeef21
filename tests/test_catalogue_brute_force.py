"""Catalogue and fetch reports on landed tables against plain-Python versions."""

import collections
import os

import pytest

import plain_python as pp
from marquee.plans import catalogue, details, fetches


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(data_root, request):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, pp.Landed(path)


def test_fetch_quarantine(spark, landed):
    path, l = landed
    got = {(r.source, r.id): r.reason for r in fetches.fetch_quarantine(spark, path).collect()}
    assert got == l.quarantine()


def test_history_and_cast_changes(spark, landed):
    path, l = landed
    assert sorted(tuple(r) for r in details.show_detail_history(spark, path).collect()) == pp.history(l)
    assert sorted(tuple(r) for r in details.cast_changes(spark, path).collect()) == pp.cast_changes(l)


def test_venue_prices_performers(spark, landed):
    path, l = landed
    got = {r.mt10id: tuple(r)[1:] for r in catalogue.venue_show_counts(spark, path).collect()}
    assert got == pp.venue_counts(l)
    assert sorted(tuple(r) for r in catalogue.ticket_prices(spark, path).collect()) == \
        pp.ticket_prices(l)
    got = {r.name: r.shows for r in catalogue.performer_show_counts(spark, path).collect()}
    assert got == pp.performer_counts(l)


def test_performer_pairs_and_partners(spark, landed):
    path, l = landed
    for k in (1, 2):
        got = {(r.name_a, r.name_b): r.shared
               for r in catalogue.performer_pairs(spark, path, k).collect()}
        assert got == pp.performer_pairs(l, k)
    got = {(r.name, r.partner): (r.shared, r.position)
           for r in catalogue.performer_top_partners(spark, path).collect()}
    assert got == pp.top_partners(l)


def test_text_parsers_on_current_shows(spark, landed):
    path, l = landed
    cur = l.current()
    got = {r.mt20id: (r.prfruntime, r.minutes)
           for r in catalogue.show_runtime_minutes(spark, path).collect()}
    assert got == {m: (pp.text_of(db, "prfruntime"), pp.runtime_minutes(pp.text_of(db, "prfruntime")))
                   for m, (db, _) in cur.items()}
    got = {r.mt20id: (r.prfage, r.min_age_months) for r in catalogue.age_limits(spark, path).collect()}
    assert got == {m: (pp.text_of(db, "prfage"), pp.age_months(pp.text_of(db, "prfage")))
                   for m, (db, _) in cur.items()}


def test_calendar_reports(spark, landed):
    path, l = landed
    got = {(r.mt10id, r.day): r.running for r in catalogue.venue_daily_running(spark, path).collect()}
    assert got == pp.venue_daily(l)
    got = {r.month: (r.performers, r.shows)
           for r in catalogue.performer_monthly_active(spark, path).collect()}
    assert got == pp.monthly_active(l)


def test_title_reports(spark, landed):
    path, l = landed
    got = {r.norm_title: (tuple(r.ids), r.venues)
           for r in catalogue.duplicate_titles(spark, path).collect()}
    assert got == pp.duplicate_titles(l)
    got = {(r.mt20id_a, r.mt20id_b): round(r.similarity, 9)
           for r in catalogue.title_near_duplicates(spark, path).collect()}
    assert got == pp.near_duplicates(l)


def test_price_reports(spark, landed):
    path, l = landed
    got = {r.entrpsnm: (r.shows, r.venues, r.genres, r.free_shows, r.max_price)
           for r in catalogue.producer_summary(spark, path).collect()}
    assert got == pp.producers(l)
    got = {(r.genrenm, r.month): (r.shows, r.min_price, r.max_price, round(r.avg_top, 6))
           for r in catalogue.show_price_range(spark, path).collect()}
    assert got == pp.price_range(l)


def test_retry_queue_and_reconcile(spark, landed):
    path, l = landed
    pairs = collections.defaultdict(list)
    for (s, db), r in l.doc_status.values():
        pairs[(r.run_date, r.mt20id)].append((r.fetched_at, r.fetch_id, s, r.http_status))
    want = {}
    for key, v in pairs.items():
        if not any(x[2] == "ok" for x in v):
            last = max(v)
            want[key] = (len(v), last[3], last[0])
    got = {(r.run_date, r.mt20id): (r.attempts, r.last_status, r.last_fetched_at)
           for r in fetches.detail_retry_queue(spark, path).collect()}
    assert got == want
    recs = l.records()
    want = {}
    for run in sorted(set(l.pages.run_date)):
        listed_rows = recs[recs.run_date == run] if len(recs) else recs
        listed = set(listed_rows.mt20id) if len(listed_rows) else set()
        good = {pp.text_of(db, "mt20id") for (s, db), r in l.doc_status.values()
                if s == "ok" and r.run_date == run}
        want[run] = (len(listed), len(good), len(listed & good), len(listed - good),
                     len(good - listed), len(listed_rows) - len(listed))
    got = {r.run_date: tuple(r)[1:] for r in fetches.listing_detail_reconcile(spark, path).collect()}
    assert {k: v for k, v in got.items()} == {k: v for k, v in want.items() if k in got}
    assert set(got) >= {k for k, v in want.items() if v[0] or v[1]}

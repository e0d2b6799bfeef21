"""Plain-Python versions of the catalogue reports, used as brute-force checks.

They read the landed Parquet files with pandas, parse XML with the standard
library and compute each report row by row.
"""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import re
import xml.etree.ElementTree as ET

import pandas as pd

from marquee.functions.text import WS_CHARS


def text_of(db, name):
    el = db.find(name)
    if el is None:
        return None
    t = "".join(el.itertext()).strip(WS_CHARS)
    return t or None


def parse_dbs(body):
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    return root if root.tag == "dbs" else None


def dotted(s):
    if s is None or not re.fullmatch(r"\d{4}\.\d{2}\.\d{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y.%m.%d").date()
    except ValueError:
        return None


def clean_split(s):
    if s is None:
        return []
    toks = [t.strip(WS_CHARS) for t in s.split(",")]
    last = toks[-1]
    if last == "등":
        last = ""
    elif last.endswith("등") and len(last) > 1 and last[-2] in WS_CHARS:
        last = last[:-1].strip(WS_CHARS)
    toks[-1] = last
    return [t for t in toks if t]


class Landed:
    def __init__(self, folder):
        self.docs = pd.read_parquet(f"{folder}/detail_docs.parquet")
        self.pages = pd.read_parquet(f"{folder}/listing_pages.parquet")
        self.doc_status = {}
        for r in self.docs.itertuples():
            self.doc_status[r.fetch_id] = (self._doc_status(r), r)
        self.page_status = {}
        for r in self.pages.itertuples():
            if r.http_status != 200:
                s = "http_error"
            elif r.body is None:
                s = "no_body"
            elif parse_dbs(r.body) is None:
                s = "malformed"
            else:
                s = None
            self.page_status[r.page_id] = s

    @staticmethod
    def _doc_status(r):
        if r.http_status != 200:
            return "http_error", None
        if r.body is None:
            return "no_body", None
        root = parse_dbs(r.body)
        if root is None:
            return "malformed", None
        dbs = root.findall("db")
        if not dbs:
            return "empty", None
        if len(dbs) > 1:
            return "many", None
        if text_of(dbs[0], "mt20id") is None:
            return "no_id", None
        return "ok", dbs[0]

    def quarantine(self):
        out = {("detail", k): v[0][0] for k, v in self.doc_status.items() if v[0][0] != "ok"}
        out.update({("listing", k): v for k, v in self.page_status.items() if v})
        return out

    def records(self):
        recs = []
        for r in self.pages.itertuples():
            if self.page_status[r.page_id] is not None:
                continue
            for i, db in enumerate(parse_dbs(r.body).findall("db")):
                mid = text_of(db, "mt20id")
                if mid is not None:
                    recs.append(dict(page_id=r.page_id, run_date=r.run_date, cpage=r.cpage,
                                     mt20id=mid, prfnm=text_of(db, "prfnm"),
                                     genrenm=text_of(db, "genrenm"),
                                     prfstate=text_of(db, "prfstate"),
                                     fetched_at=r.fetched_at, pos=i))
        return pd.DataFrame(recs)

    def page_gaps(self):
        gaps = []
        for run, g in self.pages.groupby("run_date"):
            comp = {}
            for r in g.itertuples():
                good = self.page_status[r.page_id] is None
                n = len(parse_dbs(r.body).findall("db")) if good else None
                comp.setdefault(r.cpage, []).append((good, n, r.rows_requested))
            complete = {c for c, v in comp.items() if any(x[0] for x in v)}
            short = [c for c, v in comp.items() if any(x[0] and x[1] < x[2] for x in v)]
            last = min(short) if short else (max(complete) + 1 if complete else 1)
            for c in range(1, last + 1):
                if c not in complete:
                    gaps.append((run, c, "failed" if c in comp else "never_fetched"))
        return sorted(gaps)

    def ok_docs(self):
        rows = [(text_of(db, "mt20id"), r.fetched_at, r.fetch_id, r.run_date, db)
                for (s, db), r in ((v[0], v[1]) for v in self.doc_status.values()) if s == "ok"]
        return sorted(rows, key=lambda x: (x[0], x[1], x[2]))

    def current(self):
        cur = {}
        for mid, _, _, run, db in self.ok_docs():
            cur[mid] = (db, run)
        return cur


TRACKED = ["prfnm", "prfpdto", "prfcast", "pcseguidance", "prfstate", "mt10id"]


def tracked(db):
    return tuple(dotted(text_of(db, f)) if f == "prfpdto" else text_of(db, f) for f in TRACKED)


def history(landed):
    out = []
    for mid, grp in itertools.groupby(landed.ok_docs(), key=lambda x: x[0]):
        prev, vers = None, []
        for _, f, _, _, db in grp:
            t = tracked(db)
            if prev is None or t != prev:
                vers.append((f, t))
            prev = t
        for i, (f, t) in enumerate(vers):
            nxt = vers[i + 1][0] if i + 1 < len(vers) else None
            out.append((mid, i + 1, f, nxt, nxt is None) + t)
    return sorted(out)


def cast_changes(landed):
    out = []
    for mid, grp in itertools.groupby(landed.ok_docs(), key=lambda x: x[0]):
        prev = None
        for _, f, _, _, db in grp:
            cur = set(clean_split(text_of(db, "prfcast")))
            if prev is not None and cur != prev:
                out += [(mid, f, n, "added") for n in cur - prev]
                out += [(mid, f, n, "removed") for n in prev - cur]
            prev = cur
    return sorted(out)


def venue_counts(landed):
    vc = collections.defaultdict(lambda: dict(shows=0, genres=set(), days=0,
                                              names=collections.Counter()))
    for db, _ in landed.current().values():
        v = text_of(db, "mt10id")
        if v is None:
            continue
        e = vc[v]
        e["shows"] += 1
        if text_of(db, "genrenm"):
            e["genres"].add(text_of(db, "genrenm"))
        a, b = dotted(text_of(db, "prfpdfrom")), dotted(text_of(db, "prfpdto"))
        if a and b and b >= a:
            e["days"] += (b - a).days + 1
        f = text_of(db, "fcltynm")
        if f is not None:
            e["names"][re.sub(r" \([^()]*\)$", "", f)] += 1
    out = {}
    for v, e in vc.items():
        nm = min(e["names"].items(), key=lambda kv: (-kv[1], kv[0]))[0] if e["names"] else None
        out[v] = (nm, e["shows"], len(e["genres"]), e["days"])
    return out


def ticket_prices(landed):
    out = []
    for mid, (db, _) in landed.current().items():
        g = text_of(db, "pcseguidance")
        if g is None:
            continue
        for part in re.split(r", (?=\D)", g):
            if part.strip(WS_CHARS) == "무료":
                out.append((mid, "무료", 0))
                continue
            m = re.match(r"(?s)^(?:(.*)\s)?(\S*원)(?:\s.*)?$", part)
            if not m:
                continue
            digits = re.sub(r"[^0-9]", "", m.group(2))
            out.append((mid, (m.group(1) or "").strip(WS_CHARS), int(digits) if digits else None))
    return sorted(out)


def performer_counts(landed):
    cnt = collections.Counter()
    for db, _ in landed.current().values():
        for n in set(clean_split(text_of(db, "prfcast"))):
            cnt[n] += 1
    return dict(cnt)


def performer_pairs(landed, k):
    pc = collections.Counter()
    for db, _ in landed.current().values():
        for a, b in itertools.combinations(sorted(set(clean_split(text_of(db, "prfcast")))), 2):
            pc[(a, b)] += 1
    return {p: n for p, n in pc.items() if n >= k}


def top_partners(landed, k=5):
    both = collections.defaultdict(list)
    for (a, b), n in performer_pairs(landed, 1).items():
        both[a].append((b, n))
        both[b].append((a, n))
    out = {}
    for name, partners in both.items():
        for i, (p, n) in enumerate(sorted(partners, key=lambda x: (-x[1], x[0]))[:k]):
            out[(name, p)] = (n, i + 1)
    return out


def runtime_minutes(s):
    if s is None:
        return None
    s2 = re.sub(r"\([^)]*\)", "", s)
    h = re.search(r"(\d+)\s*시간", s2)
    m = re.search(r"(\d+)\s*분", s2)
    if not h and not m:
        return None
    return (int(h.group(1)) if h else 0) * 60 + (int(m.group(1)) if m else 0)


def age_months(s):
    if s is None:
        return None
    t = re.sub(r"\s", "", s)
    if "전체" in t:
        return 0
    m = re.search(r"(\d+)개월", t)
    if m:
        return int(m.group(1))
    m = re.search(r"(\d+)세", t)
    if m:
        return 12 * int(m.group(1))
    return 84 if "초등학생" in t else None


def normal_title(t):
    import unicodedata
    return re.sub(r"\s|[" + re.escape(".,'\"-()[]&·:!") + "]", "",
                  unicodedata.normalize("NFKC", t).lower())


def prices(g):
    out = []
    if g is None:
        return out
    for part in re.split(r", (?=\D)", g):
        if part.strip(WS_CHARS) == "무료":
            out.append(0)
            continue
        m = re.match(r"(?s)^(?:(.*)\s)?(\S*원)(?:\s.*)?$", part)
        if m:
            d = re.sub(r"[^0-9]", "", m.group(2))
            if d:
                out.append(int(d))
    return out


def venue_daily(landed):
    out = collections.Counter()
    lo, hi = dt.date(2022, 1, 1), dt.date(2026, 12, 31)
    for db, _ in landed.current().values():
        v, a, b = text_of(db, "mt10id"), dotted(text_of(db, "prfpdfrom")), dotted(text_of(db, "prfpdto"))
        if v is None or a is None or b is None or b < a:
            continue
        d = max(a, lo)
        while d <= min(b, hi):
            out[(v, d)] += 1
            d += dt.timedelta(days=1)
    return dict(out)


def monthly_active(landed):
    names_by, shows_by = collections.defaultdict(set), collections.defaultdict(set)
    for m, (db, _) in landed.current().items():
        a, b = dotted(text_of(db, "prfpdfrom")), dotted(text_of(db, "prfpdto"))
        names = set(clean_split(text_of(db, "prfcast")))
        if a is None or b is None or b < a or not names:
            continue
        y, mo = a.year, a.month
        while (y, mo) <= (b.year, b.month):
            if (2022, 9) <= (y, mo) <= (2026, 12):
                k = f"{y:04d}{mo:02d}"
                names_by[k] |= names
                shows_by[k].add(m)
            mo += 1
            if mo == 13:
                y, mo = y + 1, 1
    return {k: (len(names_by[k]), len(shows_by[k])) for k in names_by}


def duplicate_titles(landed):
    groups = collections.defaultdict(list)
    for m, (db, _) in landed.current().items():
        if text_of(db, "prfnm") is not None:
            groups[normal_title(text_of(db, "prfnm"))].append((m, text_of(db, "mt10id")))
    return {k: (tuple(sorted(x[0] for x in v)), len({x[1] for x in v if x[1]}))
            for k, v in groups.items() if len(v) >= 2}


def near_duplicates(landed, threshold=0.8):
    by_venue = collections.defaultdict(list)
    for m, (db, _) in landed.current().items():
        if text_of(db, "mt10id") and text_of(db, "prfnm") is not None:
            t = normal_title(text_of(db, "prfnm"))
            grams = {t[i:i + 2] for i in range(len(t) - 1)} if len(t) > 1 else ({t} if t else set())
            by_venue[text_of(db, "mt10id")].append((m, grams))
    out = {}
    for xs in by_venue.values():
        for (a, ga), (b, gb) in itertools.combinations(sorted(xs), 2):
            if not ga or not gb:
                continue
            j = len(ga & gb) / len(ga | gb)
            if j >= threshold - 1e-12:
                out[(a, b)] = round(j, 9)
    return out


def producers(landed):
    acc = collections.defaultdict(lambda: [0, set(), set(), 0, None])
    for db, _ in landed.current().values():
        e = text_of(db, "entrpsnm")
        if e is None:
            continue
        x = acc[e]
        x[0] += 1
        if text_of(db, "mt10id"):
            x[1].add(text_of(db, "mt10id"))
        if text_of(db, "genrenm"):
            x[2].add(text_of(db, "genrenm"))
        pr = prices(text_of(db, "pcseguidance"))
        if 0 in pr:
            x[3] += 1
        if pr:
            x[4] = max(pr) if x[4] is None else max(x[4], max(pr))
    return {k: (v[0], len(v[1]), len(v[2]), v[3], v[4]) for k, v in acc.items()}


def price_range(landed):
    acc = collections.defaultdict(list)
    for db, _ in landed.current().values():
        g, a = text_of(db, "genrenm"), dotted(text_of(db, "prfpdfrom"))
        p = prices(text_of(db, "pcseguidance"))
        if g is not None and a is not None and p:
            acc[(g, a.strftime("%Y%m"))].append(p)
    return {k: (len(v), min(min(x) for x in v), max(max(x) for x in v),
                round(sum(max(x) for x in v) / len(v), 6)) for k, v in acc.items()}


def latest_good(landed, keep=lambda r: True, key=lambda db, r: text_of(db, "mt20id")):
    best = {}
    for (s, db), r in landed.doc_status.values():
        if s != "ok" or not keep(r):
            continue
        k = key(db, r)
        if k not in best or (r.fetched_at, r.fetch_id) > best[k][0]:
            best[k] = ((r.fetched_at, r.fetch_id), db, r)
    return best


DETAIL_LOAD_FIELDS = ["mt10id", "prfnm", "fcltynm", "prfcast", "prfcrew", "prfruntime", "prfage",
                      "entrpsnm", "pcseguidance", "genrenm"]


def show_detail_load(landed, run):
    recs = landed.records()
    listed = set(recs[recs.run_date == run].mt20id)
    best = latest_good(landed, keep=lambda r: r.run_date == run)
    return {m: tuple(text_of(db, f) for f in DETAIL_LOAD_FIELDS)
            for m, (_, db, _) in best.items() if m in listed}


def changes_per_run(landed):
    per = latest_good(landed, key=lambda db, r: (text_of(db, "mt20id"), r.run_date))
    by_show = collections.defaultdict(list)
    for (m, run), (_, db, _) in per.items():
        by_show[m].append((run, db))
    out = collections.Counter()
    for xs in by_show.values():
        xs.sort(key=lambda x: x[0])
        for (_, d0), (r1, d1) in zip(xs, xs[1:]):
            for f, a, b in zip(TRACKED, tracked(d0), tracked(d1)):
                if a != b:
                    out[(r1, f)] += 1
    return dict(out)


def as_of(landed, moment):
    best = latest_good(landed, keep=lambda r: r.fetched_at <= moment)
    return {m: (text_of(db, "mt10id"), text_of(db, "prfnm"), dotted(text_of(db, "prfpdfrom")),
                dotted(text_of(db, "prfpdto")), text_of(db, "prfcast"),
                text_of(db, "pcseguidance"), text_of(db, "prfstate"), r.fetched_at)
            for m, (_, db, r) in best.items()}


def forward_window(landed, day, horizon):
    latest = {}
    for r in landed.pages.itertuples():
        if landed.page_status[r.page_id] is not None:
            continue
        for i, db in enumerate(parse_dbs(r.body).findall("db")):
            m = text_of(db, "mt20id")
            if m is None:
                continue
            k = (r.fetched_at, r.page_id, -i)
            if m not in latest or k > latest[m][0]:
                latest[m] = (k, db)
    out = {}
    for m, (_, db) in latest.items():
        a, b = dotted(text_of(db, "prfpdfrom")), dotted(text_of(db, "prfpdto"))
        if a is not None and b is not None and a <= horizon and b >= day:
            out[m] = (text_of(db, "prfnm"), a, b, text_of(db, "fcltynm"), text_of(db, "genrenm"))
    return out

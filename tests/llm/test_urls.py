"""Rules against plain Python, the trees on held-out URLs, and odd rows."""

import re

from pyspark.sql import functions as F

from marquee.llm.urls import PAGE_RULES, page_verdicts, url_verdicts


def plain(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [r for r in PAGE_RULES for h, _, p in [r.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()
    got = {x.page_id: x for x in page_verdicts(spark, f"{data_root}/sf0.01").collect()}
    assert len(got) == len(rows)
    for r in rows:
        x = got[r.page_id]
        assert (x.host, x.path, x.rule) == plain(r.url)
        assert x.verdict == PAGE_RULES.get(x.rule, x.verdict) and x.verdict in ("allow", "block")


def test_odd_urls(spark):
    urls = [None, "", "no host", "http://A.ORG", "http://a.org/", "x://b.Example.org/en/12?q=/#f",
            "http://example.org/en/2", "http://notexample.org/es/", "http://a.com/fr/://b", "a://"]
    frame = spark.createDataFrame([(u, 1, "r") for u in urls], "url string, host int, rule string")
    for part in (frame, frame.where("url is null"), frame.limit(0)):
        got = url_verdicts(part, PAGE_RULES).collect()
        assert len(got) == part.count()
        assert all((x.host, x.path, x.rule) == plain(x.row.url) for x in got)


def test_trees_learn_from_labelled_urls(spark):
    """Made-up URLs: long numeric paths are unwanted."""
    urls = spark.range(3000).withColumn("blocked", (F.col("id") % 3 == 0).cast("int")).withColumn(
        "url", F.when(F.col("blocked") == 1, F.format_string("http://x%d.net/%d?a=%d", "id", F.xxhash64("id"), "id"))
        .otherwise(F.format_string("http://x%d.net/news/today", "id")))
    got = url_verdicts(urls.where("id >= 2000"), {}, labelled=urls.where("id < 2000"))
    right = (F.col("verdict") == F.when(F.col("row.blocked") == 1, "block").otherwise("allow"))
    assert got.where(right).count() > 980

"""Streaming jobs over the landed feeds.

Each job reads a landed table as a stream, keeps its state in the streaming
checkpoint (restart-safe: neither lost nor repeated updates) and publishes a
keyed result table; the query functions run the stream until the input is
drained and return the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import dotted_date
from marquee.functions.text import blank_to_null
from marquee.plans.details import parse_details
from marquee.plans.trends import keyword_daily, load_trend_lines
from marquee.session import scratch_path
from marquee.sources.xml import LISTING_FIELDS, fetch_status, parse_envelope
from marquee.streaming.core import read_stream, run_append_stream, run_update_stream


# ------------------------------------------------------------ details


def latest_details_stream(docs: DataFrame) -> DataFrame:
    """Streaming aggregation: per show, its latest good document and the
    number of distinct good documents.  Late documents are compared by
    (fetched_at, fetch_id), so arrival order does not matter."""
    good = parse_details(docs).where(F.col("status") == "ok")
    row = F.struct("mt10id", "prfnm", "prfpdto", "prfcast", "prfstate", "fetched_at", "fetch_id")
    return good.groupBy(F.col("doc_mt20id").alias("mt20id")).agg(
        F.max_by(row, F.struct("fetched_at", "fetch_id")).alias("r"),
        F.collect_set("fetch_id").alias("ids"))


def detail_stream_latest(spark: SparkSession, data_dir: str, root: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """An always-current show table kept from the detail-document stream.

    Run again with the same ``root`` it resumes from its checkpoint and
    takes only documents that landed since.
    """
    root = root or scratch_path(spark, "detail_stream")
    docs = read_stream(spark, data_dir, "detail_docs", files_per_batch=files_per_batch)
    bad = parse_details(docs).where(F.col("status") != "ok") \
        .select("fetch_id", "run_date", "mt20id", "fetched_at", "status")
    run_append_stream(bad, f"{root}/quarantine", f"{root}/_checkpoint_quarantine")
    out = run_update_stream(latest_details_stream(docs), ["mt20id"], f"{root}/shows",
                            f"{root}/_checkpoint_shows")
    return out.select("mt20id", "r.mt10id", "r.prfnm", "r.prfpdto", "r.prfcast", "r.prfstate",
                      "r.fetched_at", F.size("ids").cast("bigint").alias("updates"))


# ------------------------------------------------------------ listing


def first_listing_stream(pages: DataFrame) -> DataFrame:
    """Streaming aggregation: per show, its first run and earliest listing record."""
    parsed = parse_envelope(F.col("body"), LISTING_FIELDS)
    p = pages.select("page_id", "run_date", "fetched_at", "http_status", "body",
                     F.inline(F.array(F.struct(parsed.alias("x")))))
    good = p.where(fetch_status(F.col("http_status"), F.col("body"), F.col("x")).isNull())
    recs = good.select("page_id", "run_date", "fetched_at",
                       F.posexplode("x.db").alias("pos", "r")) \
        .select("page_id", "run_date", "fetched_at", "pos",
                blank_to_null(F.col("r.mt20id")).alias("mt20id"),
                blank_to_null(F.col("r.prfnm")).alias("prfnm"),
                dotted_date(blank_to_null(F.col("r.prfpdfrom"))).alias("prfpdfrom"),
                blank_to_null(F.col("r.genrenm")).alias("genrenm")) \
        .where(F.col("mt20id").isNotNull())
    order = F.struct("fetched_at", "page_id", "pos")
    return recs.groupBy("mt20id").agg(
        F.min("run_date").alias("first_run"), F.min("fetched_at").alias("first_seen"),
        F.min_by(F.struct("prfnm", "prfpdfrom", "genrenm"), order).alias("r"))


def listing_new_shows_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Each show once, when first listed, from the listing-page stream."""
    root = root or scratch_path(spark, "listing_stream")
    pages = read_stream(spark, data_dir, "listing_pages", files_per_batch=files_per_batch)
    out = run_update_stream(first_listing_stream(pages), ["mt20id"], f"{root}/shows",
                            f"{root}/_checkpoint")
    return out.select("mt20id", "first_run", "first_seen", "r.prfnm", "r.prfpdfrom", "r.genrenm")


# ------------------------------------------------------------ fetch errors


def request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = read_stream(spark, data_dir, "listing_pages").select(
        F.lit("listing").alias("source"), "fetched_at", "http_status")
    detail = read_stream(spark, data_dir, "detail_docs").select(
        F.lit("detail").alias("source"), "fetched_at", "http_status")
    return listing.unionByName(detail)


def fetch_stream_error_windows(spark: SparkSession, data_dir: str,
                               root: str | None = None) -> DataFrame:
    """Five-minute windows whose failure rate exceeds one in ten (20+ requests)."""
    root = root or scratch_path(spark, "error_windows")
    req = request_stream(spark, data_dir)
    agg = req.groupBy("source", F.window("fetched_at", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("http_status") != 200, 1)).alias("failed")) \
        .select("source", F.col("w.start").alias("window_start"), "requests", "failed")
    out = run_update_stream(agg, ["source", "window_start"], f"{root}/windows",
                            f"{root}/_checkpoint")
    return out.where((F.col("requests") >= 20) & (F.col("failed") * 10 > F.col("requests"))) \
        .select("source", F.col("window_start").cast("timestamp_ntz"), "requests", "failed")


# ------------------------------------------------------------ trend totals


LATENESS_DAYS = 30


def trend_copies_stream(lines: DataFrame) -> DataFrame:
    """Streaming aggregation: the lines of every copy of a file.

    Copies landing more than 30 days after the file's day are ignored, so
    the watermark on ``delivered_at`` lets the state of a copy be dropped
    once no line of it can be accepted any more.
    """
    day = F.to_timestamp(F.regexp_extract("file_name", r"_(\d{8})\.csv$", 1), "yyyyMMdd")
    timely = (lines.withColumn("event_time", F.col("delivered_at").cast("timestamp"))
              .withWatermark("event_time", f"{LATENESS_DAYS + 1} days")
              .where(F.col("delivered_at") <= day + F.expr(f"INTERVAL {LATENESS_DAYS} DAYS")))
    return timely.groupBy("file_name", "delivered_at", "event_time").agg(
        F.collect_list(F.struct("line_no", "line")).alias("lines"))


def trend_stream_daily(spark: SparkSession, data_dir: str, root: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Daily keyword totals from the trend-line stream; later copies of a file
    replace earlier ones, copies later than 30 days are ignored.

    A copy replaces the earlier ones even when none of its lines is valid.
    """
    root = root or scratch_path(spark, "trend_stream")
    lines = read_stream(spark, data_dir, "trend_lines", files_per_batch=files_per_batch)
    copies = run_update_stream(trend_copies_stream(lines), ["file_name", "delivered_at"],
                               f"{root}/copies", f"{root}/_checkpoint")
    landed = copies.select("file_name", "delivered_at", F.inline("lines"))
    return keyword_daily(load_trend_lines(landed, with_source=True))

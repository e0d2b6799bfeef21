"""Fetch bookkeeping: quarantine, retry queue, outcomes, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.details import parse_details
from marquee.plans.listing import parse_pages, records_of
from marquee.sources.tables import read_table


def quarantine(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Every landed page or document that cannot be used, with the reason."""
    bad_pages = parse_pages(pages).where(F.col("reason").isNotNull()).select(
        F.lit("listing").alias("source"), F.col("page_id").alias("id"), "run_date", "reason")
    bad_docs = parse_details(docs).where(F.col("status") != "ok").select(
        F.lit("detail").alias("source"), F.col("fetch_id").alias("id"), "run_date",
        F.col("status").alias("reason"))
    return bad_pages.unionByName(bad_docs)


def fetch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed listing page or detail document that cannot be used."""
    return quarantine(read_table(spark, data_dir, "listing_pages"),
                      read_table(spark, data_dir, "detail_docs"))


def retry_queue(docs: DataFrame) -> DataFrame:
    """(run, id) pairs whose every detail request in that run failed.

    One aggregation per pair: the latest request's status rides along in
    the ``max_by`` value, so no join back to the documents is needed.
    """
    p = parse_details(docs, keep=("http_status",)).select(
        "run_date", "mt20id", "fetch_id", "fetched_at", "http_status", "status")
    g = p.groupBy("run_date", "mt20id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("status") == "ok").alias("any_ok"),
        F.max_by(F.struct("fetched_at", "http_status"), F.struct("fetched_at", "fetch_id"))
        .alias("last"))
    return g.where(~F.col("any_ok")).select(
        "run_date", "mt20id", "attempts", F.col("last.http_status").alias("last_status"),
        F.col("last.fetched_at").alias("last_fetched_at"))


def detail_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show ids a run asked for whose every detail request failed."""
    return retry_queue(read_table(spark, data_dir, "detail_docs"))


def outcomes_hourly(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Request outcomes per hour and feed, by status class."""
    req = (pages.select(F.lit("listing").alias("source"), "fetched_at", "http_status")
           .unionByName(docs.select(F.lit("detail").alias("source"), "fetched_at", "http_status")))
    s = F.col("http_status")
    # A window's start keeps the timestamp zone-less.
    req = req.withColumn("hour", F.window("fetched_at", "1 hour")["start"])
    return req.groupBy("source", "hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(s == 200, 1)).alias("ok"),
        F.count(F.when(s == 429, 1)).alias("throttled"),
        F.count(F.when((s >= 500) & (s <= 599), 1)).alias("server_err"))


def fetch_outcomes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request outcomes per hour for both fetch feeds, by status class."""
    return outcomes_hourly(read_table(spark, data_dir, "listing_pages"),
                           read_table(spark, data_dir, "detail_docs"))


def reconcile(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Per run: listed ids versus ids that got a good detail document."""
    listed = (records_of(pages).groupBy("run_date", F.col("mt20id").alias("id"))
              .agg(F.count(F.lit(1)).alias("l")))
    detailed = (parse_details(docs).where(F.col("status") == "ok")
                .select("run_date", F.col("doc_mt20id").alias("id")).distinct()
                .withColumn("d", F.lit(True)))
    j = listed.join(detailed, ["run_date", "id"], "full")
    l, d = F.col("l").isNotNull(), F.col("d").isNotNull()
    return j.groupBy("run_date").agg(
        F.count(F.when(l, 1)).alias("listed"), F.count(F.when(d, 1)).alias("detailed"),
        F.count(F.when(l & d, 1)).alias("both"), F.count(F.when(l & ~d, 1)).alias("listed_only"),
        F.count(F.when(d & ~l, 1)).alias("detail_only"),
        F.coalesce(F.sum(F.col("l") - 1), F.lit(0)).alias("listing_dupes"))


def listing_detail_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, compare listed show ids with ids that got a good detail."""
    return reconcile(read_table(spark, data_dir, "listing_pages"),
                     read_table(spark, data_dir, "detail_docs"))

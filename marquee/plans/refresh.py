"""Scheduled refresh of the four published tables from everything that has landed.

``show_detail`` and ``show_cast`` follow the detail documents, ``booking_rank`` and
``search_trend`` the feed files.  A refresh parses only what landed since the last one,
stores the result beside the old state and then points each table's view at it, so a
reader sees a table as it was before or after, never in between.  What has been loaded is
recorded with the data: file copies by name and delivery, documents by landing time.
Started again after a stop, a refresh does the rest.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import local_time
from marquee.operators.changes import count_changes
from marquee.plans.details import (CURRENT_COLUMNS, cast_bridge, empty_current_table, good_details,
                                   merge_details, parse_details)
from marquee.plans.loads import rank_rows, trend_rows
from marquee.plans.ranking import RANK_COLUMNS
from marquee.plans.trends import TREND_COLUMNS
from marquee.session import scratch_path
from marquee.sinks.copies import current_sql, load_copies, loaded_copies
from marquee.sinks.fs import path_exists
from marquee.sinks.tables import quote_ident, quote_text
from marquee.sources.tables import read_table

REPORT = "table_name string, rows_before long, added long, removed long, rows_after long"


def _shown_load(spark: SparkSession, table: str) -> int:
    """The number of the load up to which readers of ``table`` see it; 0 without a table."""
    if not spark.catalog.tableExists(table):
        return 0
    return int(spark.sql(f"SHOW TBLPROPERTIES {quote_ident(table)} ('load')").first().value)


def _show(spark: SparkSession, table: str, load: int, sql: str) -> None:
    """Switch readers of ``table`` to ``sql`` in one step."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_ident(table)} TBLPROPERTIES ('load' = '{load}') AS {sql}")


def refresh_files(spark: SparkSession, lines: DataFrame, folder: str, table: str, columns: list[str],
                  rows) -> tuple[int, int, int]:
    """Bring the table of one file feed up to date: ``(rows before, added, removed)``.

    ``rows`` turns lines into the table's ``columns`` and their file copy.
    """
    load_copies(spark, lines, folder, rows)
    copies = loaded_copies(spark, folder)
    load, shown = copies.agg(F.max("load")).first()[0] or 0, _shown_load(spark, table)
    before = spark.table(table).count() if shown else 0
    if load == 0:
        types = rows(lines.limit(0)).select(*columns).schema
        _show(spark, table, 0, "SELECT " + ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in types) + " WHERE false")
    if load == shown:
        return before, 0, 0
    # Other files have the same rows before and after.
    files = copies.where(F.col("load") > shown).select("file_name").distinct()
    old, new = (spark.sql(current_sql(folder, [*columns, "file_name"], upto)).join(
        files, "file_name", "left_semi").select(*columns) for upto in (shown, load))
    added, removed = count_changes(old, new)
    _show(spark, table, load, current_sql(folder, columns, load))
    return before, added, removed


def _merge_new_documents(spark: SparkSession, docs: DataFrame, folder: str) -> int:
    """Store the next state of shows and casts if documents have landed; returns the latest one.

    Documents landed since the last state are told by their landing time.  Should the
    number of older ones have changed as well, all are read again.
    """
    last = None
    if path_exists(spark, f"{folder}/states"):
        last = spark.read.parquet(f"{folder}/states").orderBy(F.desc("load")).first()
    newer = F.lit(True)
    if last and last.landed_until:
        newer = F.coalesce(F.col("fetched_at") > local_time(last.landed_until), F.lit(False))
    found = docs.agg(F.max("fetched_at").alias("until"), F.count("*").alias("n"),
                     F.count_if(newer).alias("new")).first()
    if last and found.n == last.documents and (found.new == 0 or not last.landed_until):
        return last.load
    shows = empty_current_table(spark)
    if last and found.n - found.new == last.documents:
        shows, docs = spark.read.parquet(f"{folder}/shows/load={last.load}"), docs.where(newer)
    load = time.time_ns()
    merge_details(shows, good_details(parse_details(docs))).write.parquet(f"{folder}/shows/load={load}")
    cast_bridge(spark.read.parquet(f"{folder}/shows/load={load}")).write.parquet(
        f"{folder}/casts/load={load}")
    spark.createDataFrame([(load, found.until, found.n)],
                          "load long, landed_until timestamp_ntz, documents long") \
        .coalesce(1).write.mode("append").parquet(f"{folder}/states")
    return load


def refresh_shows(spark: SparkSession, docs: DataFrame, folder: str, details: str,
                  casts: str) -> list[tuple[int, int, int]]:
    """Bring the show table and its cast bridge up to date: ``(rows before, added, removed)`` each."""
    load = _merge_new_documents(spark, docs, folder)
    out = []
    for table, part, columns in ((details, "shows", CURRENT_COLUMNS), (casts, "casts", ["name", "mt20id"])):
        shown = _shown_load(spark, table)
        new = spark.read.parquet(f"{folder}/{part}/load={load}").select(*columns)
        old = spark.table(table) if shown else new.limit(0)
        out.append((old.count(), *(count_changes(old, new) if load != shown else (0, 0))))
        if load != shown:
            _show(spark, table, load,
                  f"SELECT {', '.join(columns)} FROM parquet.`{folder}/{part}/load={load}`")
    return out


def refresh_tables(spark: SparkSession, docs: DataFrame, rank_lines: DataFrame,
                   trend_lines: DataFrame, folder: str, database: str) -> DataFrame:
    """Refresh all four tables of ``database`` and report how their rows changed.

    The inputs are everything landed so far.  ``folder`` keeps the data and the record of
    what is loaded; give the same one each time.  A changed row counts as added and as
    removed.  Without new input nothing is written.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)} "
              f"LOCATION {quote_text(folder + '/database')}")
    name = {t: f"{database}.{t}" for t in ("show_detail", "show_cast", "booking_rank", "search_trend")}
    shows, casts = refresh_shows(spark, docs, f"{folder}/catalogue", name["show_detail"], name["show_cast"])
    ranks = refresh_files(spark, rank_lines, f"{folder}/booking_rank", name["booking_rank"],
                          RANK_COLUMNS, rank_rows)
    trends = refresh_files(spark, trend_lines, f"{folder}/search_trend", name["search_trend"],
                           TREND_COLUMNS, trend_rows)
    return spark.createDataFrame(
        [(table, before, added, removed, before + added - removed)
         for table, (before, added, removed) in zip(name, (shows, casts, ranks, trends))], REPORT)


def published_tables_refresh(spark: SparkSession, data_dir: str,
                             first: dt.datetime = dt.datetime(2024, 1, 1),
                             folder: str | None = None, database: str | None = None) -> DataFrame:
    """Tables built from what had landed by ``first``, then refreshed with everything since."""
    folder = folder or scratch_path(spark, "published")
    database = database or f"published_{uuid.uuid4().hex[:8]}"
    feeds = [(read_table(spark, data_dir, name), landed) for name, landed in (
        ("detail_docs", "fetched_at"), ("rank_lines", "delivered_at"), ("trend_lines", "delivered_at"))]
    refresh_tables(spark, *(f.where(F.col(landed) <= local_time(first)) for f, landed in feeds),
                   folder, database)
    return refresh_tables(spark, *(f for f, _ in feeds), folder, database)

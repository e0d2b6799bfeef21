"""Show-detail documents: parsing, the current catalogue and its history.

``parse_details`` turns every landed detail response into one typed row with
a parse status.  The other functions derive the current show table (the
latest good document per show), point-in-time and versioned views, and the
cast bridge from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.dates import dotted_date
from marquee.functions.text import blank_to_null, split_cast, split_cast_clean
from marquee.operators.latest import latest_by_key, upsert_latest
from marquee.sources.tables import read_table
from marquee.sources.xml import DETAIL_FIELDS, fetch_status, parse_envelope

# Text columns of a parsed detail, in output order.
PARSED_TEXT = ["mt10id", "prfnm", "fcltynm", "prfcast", "prfcrew", "prfruntime",
               "prfage", "entrpsnm", "pcseguidance", "genrenm", "prfstate",
               "openrun", "area", "dtguidance"]

PARSED_COLUMNS = (["fetch_id", "run_date", "mt20id", "fetched_at", "status",
                   "doc_mt20id", "mt10id", "prfnm", "prfpdfrom", "prfpdto"]
                  + PARSED_TEXT[2:] + ["nstyurl"])

# Order of documents of one show: landing time, then fetch id.
DOC_ORDER = ["fetched_at", "fetch_id"]

# Columns of the current show table.
CURRENT_COLUMNS = ["mt20id", "mt10id", "prfnm", "prfpdfrom", "prfpdto", "fcltynm",
                   "prfcast", "pcseguidance", "genrenm", "prfstate", "last_run",
                   "first_seen"]


def parse_details(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per landed detail response (``detail_parse``).

    ``status`` is ``ok`` for a parsed detail -- HTTP 200, a well-formed
    ``<dbs>`` body holding exactly one ``<db>`` with a non-empty id -- and
    otherwise the first matching reason: ``http_error``, ``no_body``,
    ``malformed``, ``empty`` (no record), ``no_id`` (record without id) or
    ``many`` (more than one record).  Field values of ``ok`` rows are
    decoded, trimmed text, blanks as null; other rows carry no fields.
    ``keep`` names input columns to carry along at the end.
    """
    parsed = parse_envelope(F.col("body"), DETAIL_FIELDS, with_styurls=True)
    # The parse runs inside a one-row generator: filters on its result stay
    # above it, so each body is parsed exactly once.
    extra = [c for c in keep if c != "http_status"]
    x = docs.select(
        "fetch_id", "run_date", "mt20id", "fetched_at", "http_status", *extra,
        "body", F.inline(F.array(F.struct(parsed.alias("x")))))
    recs = F.coalesce(F.col("x.db"), F.array())
    rec = F.col("x.db")[0]
    doc_id = blank_to_null(rec["mt20id"])
    status = F.coalesce(
        fetch_status(F.col("http_status"), F.col("body"), F.col("x")),
        F.when(F.size(recs) == 0, F.lit("empty"))
         .when(F.size(recs) > 1, F.lit("many"))
         .when(doc_id.isNull(), F.lit("no_id")),
        F.lit("ok"))
    y = x.select("fetch_id", "run_date", "mt20id", "fetched_at", *keep,
                 status.alias("status"), rec.alias("r"))
    ok = F.col("status") == "ok"

    def field(name: str):
        return F.when(ok, blank_to_null(F.col("r")[name]))

    return y.select(
        "fetch_id", "run_date", "mt20id", "fetched_at", "status",
        field("mt20id").alias("doc_mt20id"),
        field("mt10id").alias("mt10id"),
        field("prfnm").alias("prfnm"),
        dotted_date(field("prfpdfrom")).alias("prfpdfrom"),
        dotted_date(field("prfpdto")).alias("prfpdto"),
        *[field(c).alias(c) for c in PARSED_TEXT[2:]],
        F.when(ok, F.size(F.coalesce(F.col("r.styurls.styurl"), F.array())))
         .cast("int").alias("nstyurl"),
        *keep,
    )


def detail_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed detail document as one typed row with its parse status."""
    return parse_details(read_table(spark, data_dir, "detail_docs"))


def land_parsed_details(spark: SparkSession, docs: DataFrame, path: str,
                        runs: list[str] | None = None) -> DataFrame:
    """Parse detail documents once and keep the result as Parquet by run.

    Each run is a ``run_date`` partition; landing a run again replaces only
    that partition (dynamic partition overwrite), so new runs are parsed
    incrementally.  Reports then take the landed table (``spark.read``)
    instead of parsing bodies again.  Returns the landed table.
    """
    if runs is not None:
        docs = docs.where(F.col("run_date").isin(list(runs)))
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (parse_details(docs).repartition("run_date").write.mode("overwrite")
         .partitionBy("run_date").parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    return spark.read.parquet(path).select(*PARSED_COLUMNS)


def good_details(parsed: DataFrame) -> DataFrame:
    """The ``ok`` rows of ``parse_details``."""
    return parsed.where(F.col("status") == "ok")


def _upsert_rows(good: DataFrame) -> DataFrame:
    """Good documents shaped as rows of the stored current-show table."""
    return good.select(
        F.col("doc_mt20id").alias("mt20id"), *CURRENT_COLUMNS[1:10],
        F.col("run_date").alias("last_run"),
        F.col("fetched_at").alias("first_seen"),
        "fetched_at", "fetch_id")


def empty_current_table(spark: SparkSession) -> DataFrame:
    """An empty current-show table (the state before the first merge)."""
    schema = ("mt20id string, mt10id string, prfnm string, prfpdfrom date, prfpdto date, "
              "fcltynm string, prfcast string, pcseguidance string, genrenm string, "
              "prfstate string, last_run string, first_seen timestamp_ntz, "
              "fetched_at timestamp_ntz, fetch_id bigint")
    return spark.createDataFrame([], schema)


def merge_details(current: DataFrame, good: DataFrame) -> DataFrame:
    """Merge a batch of good documents into the stored current-show table.

    The stored table keeps ``fetched_at`` and ``fetch_id`` of each row so
    that a late retry of an older run never overwrites a newer document.
    """
    return merge_details_rows(current, _upsert_rows(good))


def merge_details_rows(current: DataFrame, rows: DataFrame) -> DataFrame:
    """``merge_details`` for rows already in the shape of the stored table."""
    return upsert_latest(current, rows, ["mt20id"], DOC_ORDER,
                         first_seen=("first_seen", "first_seen"))


def merge_runs(spark: SparkSession, parsed: DataFrame, path: str,
               runs: list[str] | None = None) -> DataFrame:
    """Add runs' good documents to the rows stored at ``path`` and return the
    current-show table over everything stored.

    Newer documents replace older ones by (fetched_at, fetch_id), shows absent
    from a run keep their row, and merging a run again changes nothing.
    ``runs`` defaults to every run.
    """
    good = good_details(parsed)
    if runs is not None:
        good = good.where(F.col("run_date").isin(list(runs)))
    _upsert_rows(good).write.mode("append").parquet(path)
    return merge_details_rows(empty_current_table(spark), spark.read.parquet(path))


def current_shows(parsed: DataFrame) -> DataFrame:
    """The current show table: one row per show from its latest good document."""
    good = good_details(parsed)
    merged = merge_details(empty_current_table(parsed.sparkSession), good)
    return merged.select(*CURRENT_COLUMNS)


def show_detail_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current detail row per show after merging every run's details."""
    return current_shows(detail_parse(spark, data_dir))


def detail_as_of(parsed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each show's detail from its last good document landed by ``as_of``."""
    good = good_details(parsed).where(F.col("fetched_at") <= F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    cols = ["mt10id", "prfnm", "prfpdfrom", "prfpdto", "prfcast", "pcseguidance",
            "prfstate", "fetched_at", "fetch_id"]
    latest = latest_by_key(good.select(F.col("doc_mt20id").alias("mt20id"), *cols),
                           ["mt20id"], DOC_ORDER)
    return latest.drop("fetch_id")


DEFAULT_AS_OF = dt.datetime(2024, 1, 1)


def show_detail_as_of(spark: SparkSession, data_dir: str,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The catalogue as it stood at ``as_of``."""
    return detail_as_of(detail_parse(spark, data_dir), as_of)


# Fields whose change starts a new version or counts as a detail change.
TRACKED = ["prfnm", "prfpdto", "prfcast", "pcseguidance", "prfstate", "mt10id"]


def detail_history(parsed: DataFrame) -> DataFrame:
    """Versioned history: a new version whenever a tracked field changes.

    Documents of one show are ordered by landing time and fetch id; one
    window partition per show (a show has one document per run), so no
    partition grows with the number of shows.
    """
    good = good_details(parsed).select(F.col("doc_mt20id").alias("mt20id"),
                                       "fetched_at", "fetch_id", *TRACKED)
    w = Window.partitionBy("mt20id").orderBy(*DOC_ORDER)
    prev = F.lag(F.struct(*TRACKED)).over(w)
    changed = F.when(prev.isNull(), True).otherwise(
        ~F.struct(*TRACKED).eqNullSafe(prev))
    starts = good.withColumn("__start", changed).where("__start")
    wv = Window.partitionBy("mt20id").orderBy(*DOC_ORDER)
    return starts.select(
        "mt20id",
        F.row_number().over(wv).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(wv).alias("valid_to"),
        F.lead("fetched_at").over(wv).isNull().alias("is_current"),
        "prfnm", "prfpdto", "prfcast", "pcseguidance", "prfstate", "mt10id")


def show_detail_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned history of each show's details."""
    return detail_history(detail_parse(spark, data_dir))


def cast_changes_of(parsed: DataFrame) -> DataFrame:
    """Performers added or removed between consecutive good documents."""
    good = good_details(parsed).select(
        F.col("doc_mt20id").alias("mt20id"), "fetched_at", "fetch_id",
        F.array_sort(F.array_distinct(F.coalesce(split_cast_clean(F.col("prfcast")),
                                                 F.array().cast("array<string>"))))
        .alias("cast"))
    w = Window.partitionBy("mt20id").orderBy(*DOC_ORDER)
    pairs = (good.select("mt20id", "fetched_at", "cast",
                         F.lag("cast").over(w).alias("prev"))
             .where(F.col("prev").isNotNull() & (F.col("cast") != F.col("prev"))))
    added = pairs.select("mt20id", F.col("fetched_at").alias("changed_at"),
                         F.explode(F.array_except("cast", "prev")).alias("name"),
                         F.lit("added").alias("change"))
    removed = pairs.select("mt20id", F.col("fetched_at").alias("changed_at"),
                           F.explode(F.array_except("prev", "cast")).alias("name"),
                           F.lit("removed").alias("change"))
    return added.unionByName(removed)


def cast_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast additions and removals between consecutive good documents."""
    return cast_changes_of(detail_parse(spark, data_dir))


def changes_per_run(parsed: DataFrame) -> DataFrame:
    """Per run and field, how many shows changed since their previous run."""
    good = good_details(parsed).select(
        F.col("doc_mt20id").alias("mt20id"), "run_date", "fetched_at", "fetch_id", *TRACKED)
    per_run = latest_by_key(good, ["mt20id", "run_date"], DOC_ORDER)
    w = Window.partitionBy("mt20id").orderBy("run_date")
    prev = per_run.select("mt20id", "run_date", *TRACKED,
                          F.lag(F.struct(*TRACKED)).over(w).alias("prev"))
    diffs = prev.where(F.col("prev").isNotNull()).select(
        "run_date",
        F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("prev")[c]), F.lit(c))
                           for c in TRACKED]), lambda x: x.isNotNull()).alias("fields"))
    return (diffs.select("run_date", F.explode("fields").alias("field"))
            .groupBy("run_date", "field").agg(F.count(F.lit(1)).alias("shows")))


def detail_changes_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shows changed which detail field between consecutive runs."""
    return changes_per_run(detail_parse(spark, data_dir))


def cast_tokens(parsed: DataFrame, clean: bool) -> DataFrame:
    """One row per cast-list token of every good document, with position."""
    split = split_cast_clean if clean else split_cast
    good = good_details(parsed)
    return good.select("fetch_id", F.col("doc_mt20id").alias("mt20id"),
                       F.posexplode(split(F.col("prfcast"))).alias("pos", "name")) \
        .select("fetch_id", "mt20id", (F.col("pos") + 1).cast("int").alias("pos"), "name")


def cast_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast lists of all good documents split with the compact rule."""
    return cast_tokens(detail_parse(spark, data_dir), clean=False)


def cast_split_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast lists of all good documents split keeping names intact."""
    return cast_tokens(detail_parse(spark, data_dir), clean=True)


def cast_bridge(shows: DataFrame) -> DataFrame:
    """Performer-to-show bridge with the compact split rule.

    One ``(name, mt20id)`` row per token; repeated names and empty names
    are kept, a null cast gives no rows.
    """
    return shows.select(F.explode(split_cast(F.col("prfcast"))).alias("name"), "mt20id")


def show_cast_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge over the current details of all shows ever fetched."""
    return cast_bridge(show_detail_upsert(spark, data_dir))


def show_names(shows: DataFrame) -> DataFrame:
    """Distinct ``(mt20id, name)`` pairs of current shows, clean split rule."""
    return (shows.select("mt20id", F.explode(F.array_distinct(
        split_cast_clean(F.col("prfcast")))).alias("name")))


def window_cast_bridge(docs: DataFrame, as_of: dt.date, months: int = 3) -> DataFrame:
    """Bridge rows of the shows running within ``months`` after ``as_of``.

    Detail documents are parsed, each show's latest good document is kept,
    shows overlapping ``[as_of, as_of + months]`` are selected and their
    cast lists split with the compact rule.
    """
    from marquee.functions.dates import forward_window
    shows = current_shows(parse_details(docs))
    return cast_bridge(shows.where(forward_window(F.col("prfpdfrom"), F.col("prfpdto"),
                                                  as_of, months)))


# Text columns of a parsed detail that the field profile covers, in order.
PROFILED = ["doc_mt20id", "mt10id", "prfnm"] + PARSED_TEXT[2:]


def field_profile(parsed: DataFrame) -> DataFrame:
    """Presence, blanks, longest value and distinct values of every text field.

    The fields are unpivoted to ``(column_name, value)`` rows; distinct
    values are counted by a two-level aggregation (value counts per column,
    then per column), each with a map-side partial step.
    """
    good = good_details(parsed)
    long = good.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in PROFILED]))
        .alias("kv")).select("kv.column_name", "kv.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("docs"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint")
        .alias("nulls"),
        F.max(F.length("value")).cast("int").alias("max_len"),
        F.count("value").alias("distinct_values"))


def detail_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality profile of every detail field over all good documents."""
    return field_profile(detail_parse(spark, data_dir))

"""Reports over the current show table: performers, venues, prices, titles.

Every report starts from ``current_shows`` (one row per show, its latest good
detail document) and is a set of grouped aggregations; no report collects a
group into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parse import min_age_months, price_parts, runtime_minutes
from marquee.functions.text import normalise_title, split_cast_clean
from marquee.operators.intervals import explode_days, explode_months, overlapping_pairs
from marquee.operators.pairs import top_k_per_key
from marquee.operators.similarity import similar_pairs
from marquee.plans.details import current_shows, detail_parse, good_details


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_shows(detail_parse(spark, data_dir))


def performer_counts(shows: DataFrame) -> DataFrame:
    """Shows, venues and first/last day per performer."""
    names = (shows.select("mt20id", "mt10id", "prfpdfrom", "prfpdto",
                          F.explode(F.array_distinct(split_cast_clean(F.col("prfcast"))))
                          .alias("name")))
    return names.groupBy("name").agg(
        F.count(F.lit(1)).alias("shows"),
        F.count_distinct("mt10id").alias("venues"),
        F.min("prfpdfrom").alias("first_from"),
        F.max("prfpdto").alias("last_to"))


def performer_show_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each performer, distinct shows and venues over current details."""
    return performer_counts(_current(spark, data_dir))


def performer_pairs_of(shows: DataFrame, k: int = 2) -> DataFrame:
    """Unordered performer pairs sharing at least ``k`` current shows.

    Pairs are formed inside each show's cast list, so only their counts are shuffled.
    """
    casts = shows.select(F.array_distinct(split_cast_clean(F.col("prfcast"))).alias("names"))
    pairs = casts.select("names", F.explode("names").alias("name_a")).select(
        "name_a", F.explode(F.filter("names", lambda name: name > F.col("name_a")))
        .alias("name_b"))
    return (pairs.groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("shared"))
            .where(F.col("shared") >= k))


def performer_pairs(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Pairs of performers who appear together in at least ``k`` shows."""
    return performer_pairs_of(_current(spark, data_dir), k)


def top_partners(shows: DataFrame, k: int = 5) -> DataFrame:
    """Each performer's ``k`` most frequent co-stars (ties by name)."""
    pairs = performer_pairs_of(shows, 1)
    both = (pairs.select(F.col("name_a").alias("name"), F.col("name_b").alias("partner"), "shared")
            .unionByName(pairs.select(F.col("name_b").alias("name"),
                                      F.col("name_a").alias("partner"), "shared")))
    return top_k_per_key(both, "name", [F.col("shared").desc(), F.col("partner").asc()],
                         k, position="position", salt_by="partner")


def performer_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each performer, the five performers they share the most shows with."""
    return top_partners(_current(spark, data_dir)).select(
        "name", "partner", "shared", F.col("position").cast("int"))


# A trailing hall name in parentheses after the venue name, e.g. "극장 (1관)".
_HALL_SUFFIX = r" \([^()]*\)$"


def venue_counts(shows: DataFrame) -> DataFrame:
    """Shows, genres, running days and the usual name of each venue.

    One aggregation per venue: the usual name is the most frequent hall-less
    name (``mode``, ties to the smallest text), so the hot venue costs one
    partial aggregate per task and no second pass over the shows.
    """
    v = shows.where(F.col("mt10id").isNotNull())
    days = F.when(F.col("prfpdfrom").isNotNull() & F.col("prfpdto").isNotNull()
                  & (F.col("prfpdto") >= F.col("prfpdfrom")),
                  F.datediff("prfpdto", "prfpdfrom") + 1)
    return v.groupBy("mt10id").agg(
        F.mode(F.regexp_replace("fcltynm", _HALL_SUFFIX, ""), deterministic=True)
        .alias("venue_name"),
        F.count(F.lit(1)).alias("shows"),
        F.count_distinct("genrenm").alias("genres"),
        F.coalesce(F.sum(days), F.lit(0)).cast("bigint").alias("show_days"))


def venue_show_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows, genres and running days per venue over current show details."""
    return venue_counts(_current(spark, data_dir))


def prices_of(shows: DataFrame) -> DataFrame:
    return shows.select("mt20id", F.explode(price_parts(F.col("pcseguidance"))).alias("p")) \
        .select("mt20id", "p.seat", "p.price_won")


def ticket_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per seat class and price in won of each current show."""
    return prices_of(_current(spark, data_dir))


def price_range(shows: DataFrame) -> DataFrame:
    """Lowest and highest price per genre and opening month.

    Prices are parsed per show into an array, so the per-show maximum needs
    no join back to the show table.
    """
    prices = F.filter(F.transform(price_parts(F.col("pcseguidance")), lambda p: p["price_won"]),
                      lambda x: x.isNotNull())
    s = (shows.where(F.col("genrenm").isNotNull() & F.col("prfpdfrom").isNotNull())
         .select("genrenm", F.date_format("prfpdfrom", "yyyyMM").alias("month"),
                 prices.alias("prices"))
         .where(F.size("prices") > 0)
         .select("genrenm", "month", F.array_min("prices").alias("lo"),
                 F.array_max("prices").alias("hi")))
    return s.groupBy("genrenm", "month").agg(
        F.count(F.lit(1)).alias("shows"),
        F.min("lo").alias("min_price"), F.max("hi").alias("max_price"),
        F.avg("hi").alias("avg_top"))


def show_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest ticket price per genre and month of opening."""
    return price_range(_current(spark, data_dir))


def show_runtime_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running time in minutes of each current show."""
    return _with_detail_fields(spark, data_dir, ["prfruntime"]).select(
        "mt20id", "prfruntime", runtime_minutes(F.col("prfruntime")).alias("minutes"))


def _with_detail_fields(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    """Current shows with extra detail fields of their latest document."""
    from marquee.operators.latest import latest_by_key
    good = good_details(detail_parse(spark, data_dir)).select(
        F.col("doc_mt20id").alias("mt20id"), "fetched_at", "fetch_id", *fields)
    return latest_by_key(good, ["mt20id"], ["fetched_at", "fetch_id"]).select("mt20id", *fields)


def age_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum audience age in months of each current show."""
    return _with_detail_fields(spark, data_dir, ["prfage"]).select(
        "mt20id", "prfage", min_age_months(F.col("prfage")).alias("min_age_months"))


# The calendar days reported by the venue occupancy report.
DAY_RANGE = (dt.date(2022, 1, 1), dt.date(2026, 12, 31))


def daily_running(shows: DataFrame) -> DataFrame:
    """Running shows per venue and calendar day (days clipped to DAY_RANGE)."""
    s = shows.where(F.col("mt10id").isNotNull() & F.col("prfpdfrom").isNotNull()
                    & F.col("prfpdto").isNotNull() & (F.col("prfpdto") >= F.col("prfpdfrom")))
    days = explode_days(s, "prfpdfrom", "prfpdto", "day", clip=DAY_RANGE)
    return days.groupBy("mt10id", "day").agg(F.count(F.lit(1)).alias("running"))


def venue_daily_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each venue and calendar day, how many current shows run there."""
    return daily_running(_current(spark, data_dir))


def hall_overlaps(shows: DataFrame) -> DataFrame:
    """Pairs of shows in the same hall whose running periods overlap."""
    s = shows.where(F.col("mt10id").isNotNull() & F.col("fcltynm").isNotNull()
                    & F.col("prfpdfrom").isNotNull() & F.col("prfpdto").isNotNull()
                    & (F.col("prfpdto") >= F.col("prfpdfrom"))) \
        .select("mt10id", "fcltynm", "mt20id", "prfpdfrom", "prfpdto")
    pairs = overlapping_pairs(s, ["mt10id", "fcltynm"], "mt20id", "prfpdfrom", "prfpdto")
    return pairs.select("mt10id", "fcltynm", F.col("id_a").alias("mt20id_a"),
                        F.col("id_b").alias("mt20id_b"),
                        F.col("overlap_days").cast("int"))


def venue_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of current shows in one venue hall with overlapping periods."""
    return hall_overlaps(_current(spark, data_dir))


def cast_sizes(shows: DataFrame) -> DataFrame:
    size = F.when(F.col("prfcast").isNull(), 0).otherwise(F.size(split_cast_clean(F.col("prfcast"))))
    return (shows.select("genrenm", size.cast("int").alias("cast_size"))
            .groupBy("genrenm", "cast_size").agg(F.count(F.lit(1)).alias("shows")))


def cast_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of cast sizes per genre over current shows."""
    return cast_sizes(_current(spark, data_dir))


# The months reported by the monthly performer activity report.
MONTH_RANGE = (dt.date(2022, 9, 1), dt.date(2026, 12, 1))


def monthly_active(shows: DataFrame) -> DataFrame:
    """Distinct performers and shows running per month."""
    s = shows.where(F.col("prfpdfrom").isNotNull() & F.col("prfpdto").isNotNull()
                    & (F.col("prfpdto") >= F.col("prfpdfrom"))) \
        .select("mt20id", "prfpdfrom", "prfpdto",
                F.array_distinct(split_cast_clean(F.col("prfcast"))).alias("names")) \
        .where(F.size("names") > 0)
    months = explode_months(s, "prfpdfrom", "prfpdto", "m", clip=MONTH_RANGE) \
        .select(F.date_format("m", "yyyyMM").alias("month"), "mt20id", "names")
    shows_per = months.groupBy("month").agg(F.count(F.lit(1)).alias("shows"))
    perf = (months.select("month", F.explode("names").alias("name"))
            .groupBy("month").agg(F.count_distinct("name").alias("performers")))
    return perf.join(shows_per, "month").select("month", "performers", "shows")


def performer_monthly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, distinct performers with a current show running."""
    return monthly_active(_current(spark, data_dir))


def duplicate_title_groups(shows: DataFrame) -> DataFrame:
    """Normalised titles shared by two or more shows."""
    t = shows.where(F.col("prfnm").isNotNull()).select(
        normalise_title(F.col("prfnm")).alias("norm_title"), "mt20id", "mt10id")
    return (t.groupBy("norm_title").agg(
        F.array_sort(F.collect_set("mt20id")).alias("ids"),
        F.count_distinct("mt10id").alias("venues"))
        .where(F.size("ids") >= 2))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of show ids whose titles match after normalisation."""
    return duplicate_title_groups(_current(spark, data_dir))


def near_duplicate_titles(shows: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of shows at one venue whose title bigram sets are similar."""
    t = shows.where(F.col("mt10id").isNotNull() & F.col("prfnm").isNotNull()).select(
        "mt10id", "mt20id", normalise_title(F.col("prfnm")).alias("t"))
    # Character bigrams; a one-character title is its own set and an empty
    # normal form has no bigrams (so it pairs with nothing).
    grams = F.array_distinct(
        F.when(F.length("t") >= 2,
               F.transform(F.sequence(F.lit(1), F.length("t") - 1),
                           lambda i: F.substring("t", i, 2)))
        .when(F.length("t") == 1, F.array("t"))
        .otherwise(F.array().cast("array<string>")))
    sets = t.select("mt10id", "mt20id", grams.alias("tokens"))
    pairs = similar_pairs(sets, "mt10id", "mt20id", "tokens", threshold)
    return pairs.select("mt10id", F.col("id_a").alias("mt20id_a"),
                        F.col("id_b").alias("mt20id_b"), "similarity")


def title_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of current shows at one venue with nearly the same title."""
    return near_duplicate_titles(_current(spark, data_dir))


def producer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    shows = _with_detail_fields(spark, data_dir, ["entrpsnm", "mt10id", "genrenm", "pcseguidance"])
    s = shows.where(F.col("entrpsnm").isNotNull()).select(
        "entrpsnm", "mt20id", "mt10id", "genrenm",
        F.transform(price_parts(F.col("pcseguidance")), lambda p: p["price_won"]).alias("prices"))
    return s.groupBy("entrpsnm").agg(
        F.count(F.lit(1)).alias("shows"),
        F.count_distinct("mt10id").alias("venues"),
        F.count_distinct("genrenm").alias("genres"),
        F.count(F.when(F.exists("prices", lambda p: p == 0), 1)).alias("free_shows"),
        F.max(F.array_max("prices")).alias("max_price"))


def producer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer: current shows, venues, genres and price levels."""
    return producer_stats(spark, data_dir)

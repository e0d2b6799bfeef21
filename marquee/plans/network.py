"""The performer network and approximate counts over the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import split_cast_clean
from marquee.operators.graph import co_membership_pagerank, connected_components
from marquee.operators.sketches import heavy_hitters
from marquee.plans.details import current_shows, detail_parse, good_details, show_names


def _incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, mt20id) of current shows, names by the clean rule, each once."""
    return show_names(current_shows(detail_parse(spark, data_dir))).where(F.col("name") != "")


def performer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performers grouped into communities connected through shared shows."""
    return connected_components(_incidence(spark, data_dir), "name", "mt20id")


def performer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank centrality of each performer in the co-appearance network."""
    return co_membership_pagerank(_incidence(spark, data_dir), "name", "mt20id")


def performers_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct performers per fetch month and genre (HyperLogLog++)."""
    names = good_details(detail_parse(spark, data_dir)).select(
        F.date_format("fetched_at", "yyyyMM").alias("month"), "genrenm",
        F.explode(split_cast_clean(F.col("prfcast"))).alias("name"))
    return (names.groupBy("month", "genrenm")
            .agg(F.approx_count_distinct("name", 0.004).alias("performers")))


def venue_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues holding more than 1% of good detail documents, approximately."""
    good = good_details(detail_parse(spark, data_dir)).where(F.col("mt10id").isNotNull())
    return heavy_hitters(good, "mt10id", report=0.01, error=0.0025) \
        .select(F.col("item").alias("mt10id"), F.col("count").alias("docs"))

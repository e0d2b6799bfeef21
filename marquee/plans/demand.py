"""Demand for shows and performers: booking charts and searches next to the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.details import current_shows, detail_parse, show_names
from marquee.plans.links import chart_links, keyword_links
from marquee.plans.ranking import load_rank_lines
from marquee.plans.trends import load_trend_lines
from marquee.session import shared_dir
from marquee.sources.tables import read_table


def monthly_demand(shows: DataFrame, ranks: DataFrame, trends: DataFrame) -> DataFrame:
    """One row per show and month with a chart entry or a search.

    Chart titles and keywords count for the one show they link to; those that link to
    several shows, or none, count nowhere.
    """
    charts = chart_links(ranks, shows).where(F.size("mt20ids") == 1).select(
        "pblprfr_nm", "pblprfr_begin_de", F.col("mt20ids")[0].alias("mt20id"))
    entries = ranks.join(charts, ["pblprfr_nm", "pblprfr_begin_de"]).groupBy(
        "mt20id", F.col("p_ymd").alias("month")).agg(
        F.count("*").alias("chart_entries"), F.min("rank_co").alias("best_rank"))
    words = keyword_links(trends, shows).where(F.size("shows") == 1).select(
        "srchwrd_nm", F.col("shows")[0].alias("mt20id"))
    # A keyword can hold a tenth of all records: a day's records are summed before the join.
    daily = trends.where(F.col("sccnt_de").isNotNull()).groupBy("srchwrd_nm", "sccnt_de").agg(
        F.coalesce(F.sum("sccnt_sm_value"), F.lit(0)).alias("searches"))
    searches = daily.join(words, "srchwrd_nm").groupBy("mt20id", "sccnt_de").agg(
        F.sum("searches").alias("searches")).groupBy(
        "mt20id", F.substring("sccnt_de", 1, 6).alias("month")).agg(
        F.sum("searches").alias("searches"), F.count("*").alias("search_days"))
    first = F.when(F.col("month").rlike(r"^[0-9]{6}\z"),
                   F.try_to_date(F.concat("month", F.lit("01")), "yyyyMMdd"))
    days = F.datediff(F.least("prfpdto", F.last_day(first)), F.greatest("prfpdfrom", first)) + 1
    known = F.col("prfpdfrom").isNotNull() & F.col("prfpdto").isNotNull() & first.isNotNull() \
        & (F.col("prfpdfrom") <= F.col("prfpdto"))
    return entries.join(searches, ["mt20id", "month"], "full").join(
        shows.select("mt20id", "prfnm", "genrenm", "mt10id", "prfpdfrom", "prfpdto"), "mt20id").select(
        "mt20id", "month", "prfnm", "genrenm", "mt10id",
        F.when(known, F.greatest(days, F.lit(0))).otherwise(0).alias("running_days"),
        F.coalesce("chart_entries", F.lit(0)).alias("chart_entries"), "best_rank",
        F.coalesce("searches", F.lit(0)).alias("searches"),
        F.coalesce("search_days", F.lit(0)).alias("search_days"))


def demand_by_performer(shows: DataFrame, demand: DataFrame) -> DataFrame:
    """Chart results and searches of all shows that each performer is in."""
    totals = demand.groupBy("mt20id").agg(
        F.sum("chart_entries").alias("chart_entries"), F.min("best_rank").alias("best_rank"),
        F.sum("searches").alias("searches"))
    return show_names(shows).join(totals, "mt20id", "left").groupBy("name").agg(
        F.count("*").alias("shows"), F.count_if(F.col("chart_entries") > 0).alias("charted_shows"),
        F.coalesce(F.sum("chart_entries"), F.lit(0)).alias("chart_entries"),
        F.min("best_rank").alias("best_rank"), F.coalesce(F.sum("searches"), F.lit(0)).alias("searches"))


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    shared_dir(spark)
    # The shows are used several times; a checkpoint parses the documents once.
    return (current_shows(detail_parse(spark, data_dir)).checkpoint(),
            load_rank_lines(read_table(spark, data_dir, "rank_lines")),
            load_trend_lines(read_table(spark, data_dir, "trend_lines")))


def show_demand_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each show's monthly chart results and search volume next to its catalogue data."""
    return monthly_demand(*_feeds(spark, data_dir))


def performer_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which performers draw an audience, by the charts and searches of their shows."""
    shows, ranks, trends = _feeds(spark, data_dir)
    return demand_by_performer(shows, monthly_demand(shows, ranks, trends))

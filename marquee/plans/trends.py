"""Daily search-trend feed: load and keyword reports.

Files are named ``search_trend_<list>_<yyyyMMdd>.csv``; record lines hold
ten fields.  The load keeps each file's latest copy and rejects lines that
do not have ten fields or hold text in a count field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.contracts import TableContract
from marquee.operators.pairs import top_rank_per_group
from marquee.sources.feeds import bind, int_field, latest_copy_lines, split_records
from marquee.sources.tables import read_table

# Fields of one trend record, in file order.
TREND_FIELDS = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("all_kwrd_rank_co", T.IntegerType()),
    T.StructField("srchwrd_nm", T.StringType()),
    T.StructField("upper_ctgry_nm", T.StringType()),
    T.StructField("lwprt_ctgry_nm", T.StringType()),
    T.StructField("genre_nm", T.StringType()),
    T.StructField("mobile_sccnt_value", T.IntegerType()),
    T.StructField("pc_sccnt_value", T.IntegerType()),
    T.StructField("sccnt_sm_value", T.IntegerType()),
    T.StructField("sccnt_de", T.StringType()),
])
TREND_COLUMNS = [f.name for f in TREND_FIELDS.fields]

SEARCH_TREND = TableContract("search_trend", TREND_FIELDS, ("seq_no",),
                             required=tuple(TREND_COLUMNS), max_length=255)

# Positions (0-based) of the whole-number fields.
_INT_POSITIONS = [0, 1, 6, 7, 8]


def parse_trend_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Record lines with fields, validity and the list code of their file."""
    r = split_records(lines)
    f = F.col("fields")
    ints_ok = F.lit(True)
    for i in _INT_POSITIONS:
        v = F.get(f, i)
        kind = "bigint" if i == 0 else "int"
        ints_ok = ints_ok & (v.isNull() | int_field(v, kind).isNotNull())
    ok = (F.size("fields") == 10) & ints_ok
    return r.select("file_name", "line_no", "delivered_at", "line", "fields", *keep,
                    F.regexp_extract("file_name", r"^search_trend_(.*)_[^_]*$", 1).alias("list_code"),
                    ok.alias("accepted"))


def load_trend_lines(lines: DataFrame, with_source: bool = False) -> DataFrame:
    """Typed trend rows from landed lines (latest copy of each file)."""
    p = parse_trend_lines(latest_copy_lines(lines)).where("accepted")
    extra = ["list_code", "file_name"] if with_source else []
    return p.select(*bind(F.col("fields"), TREND_FIELDS), *extra)


def rejected_trend_lines(lines: DataFrame) -> DataFrame:
    p = parse_trend_lines(latest_copy_lines(lines)).where(~F.col("accepted"))
    return p.select("file_name", "line_no", "delivered_at", "line",
                    F.when(F.size("fields") != 10, F.lit("field_count"))
                    .otherwise(F.lit("count_not_integer")).alias("reason"))


def flag_sum_mismatch(trends: DataFrame) -> DataFrame:
    """Adds ``sum_ok``: whether the total equals mobile + PC searches."""
    return trends.withColumn(
        "sum_ok", F.coalesce(F.col("sccnt_sm_value") == F.col("mobile_sccnt_value")
                             + F.col("pc_sccnt_value"), F.lit(False)))


def search_trend_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily search-trend records as a typed table keyed by record id."""
    return load_trend_lines(read_table(spark, data_dir, "trend_lines"))


def _trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_trend_lines(read_table(spark, data_dir, "trend_lines"), with_source=True)


def keyword_daily(trends: DataFrame) -> DataFrame:
    """Per list, day and keyword: rows, summed counts and best rank."""
    return trends.groupBy("list_code", "sccnt_de", "srchwrd_nm").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("mobile_sccnt_value").cast("bigint").alias("mobile"),
        F.sum("pc_sccnt_value").cast("bigint").alias("pc"),
        F.sum("sccnt_sm_value").cast("bigint").alias("total"),
        F.min("all_kwrd_rank_co").alias("best_rank"))


def trend_keyword_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily search volume per keyword and list."""
    return keyword_daily(_trends(spark, data_dir))


def trend_mobile_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword and month, the share of searches made on mobile."""
    t = _trends(spark, data_dir)
    g = t.groupBy("srchwrd_nm", F.substring("sccnt_de", 1, 6).alias("month")).agg(
        F.sum("mobile_sccnt_value").cast("bigint").alias("mobile"),
        F.sum("pc_sccnt_value").cast("bigint").alias("pc"))
    tot = F.col("mobile") + F.col("pc")
    return g.withColumn("share", F.when(tot != 0, F.col("mobile") / tot))


def trend_sum_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend records whose total differs from mobile plus PC searches."""
    t = flag_sum_mismatch(search_trend_load(spark, data_dir)).where(~F.col("sum_ok"))
    return t.select("seq_no", "sccnt_de", "srchwrd_nm", "sccnt_sm_value",
                    (F.col("sccnt_sm_value") - (F.col("mobile_sccnt_value")
                                                + F.col("pc_sccnt_value"))).alias("diff"))


def gaps(trends: DataFrame, files: DataFrame) -> DataFrame:
    """Missing days per list (from the days that have a file) and the gaps in
    the list's loaded record ids."""
    days = (files.select(F.regexp_extract("file_name", r"^search_trend_(.*)_[^_]*$", 1)
                         .alias("list_code"),
                         F.try_to_date(F.regexp_extract("file_name", r"_(\d{8})\.csv$", 1),
                                   "yyyyMMdd").alias("d"))
            .where(F.col("d").isNotNull()).distinct())
    w = Window.partitionBy("list_code").orderBy("d")
    nxt = days.select("list_code", "d", F.lead("d").over(w).alias("n"))
    missing = (nxt.where(F.datediff("n", "d") > 1)
               .select("list_code", F.explode(F.sequence(F.date_add("d", 1), F.date_sub("n", 1)))
                       .alias("m"))
               .select("list_code", F.lit("day").alias("kind"),
                       F.date_format("m", "yyyyMMdd").alias("day"),
                       F.lit(None).cast("bigint").alias("seq_from"),
                       F.lit(None).cast("bigint").alias("seq_to")))
    ws = Window.partitionBy("list_code").orderBy("seq_no")
    seq = trends.where(F.col("seq_no").isNotNull()).select(
        "list_code", "seq_no", "sccnt_de",
        F.lag("seq_no").over(ws).alias("prev"))
    seq_gaps = seq.where(F.col("seq_no") - F.col("prev") > 1).select(
        "list_code", F.lit("seq").alias("kind"), F.col("sccnt_de").alias("day"),
        F.col("prev").alias("seq_from"), F.col("seq_no").alias("seq_to"))
    return missing.unionByName(seq_gaps)


def trend_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days per trend list and the matching gaps in record ids."""
    lines = read_table(spark, data_dir, "trend_lines")
    return gaps(load_trend_lines(lines, with_source=True), lines.select("file_name"))


def rolling_7d(daily: DataFrame) -> DataFrame:
    """Seven-day rolling total per keyword over calendar days.

    A range frame over the day number, partitioned by keyword: the frame
    looks back six calendar days, and missing days add nothing.
    """
    d = (daily.groupBy("srchwrd_nm", "sccnt_de").agg(F.sum("total").alias("total"))
         .select("srchwrd_nm", F.try_to_date("sccnt_de", "yyyyMMdd").alias("day"), "total"))
    w = (Window.partitionBy("srchwrd_nm").orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return d.select("srchwrd_nm", "day", F.col("total").cast("bigint").alias("total"),
                    F.sum("total").over(w).cast("bigint").alias("total_7d"),
                    F.count(F.lit(1)).over(w).cast("int").alias("days_7d"))


def trend_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling search total per keyword across all lists."""
    return rolling_7d(keyword_daily(_trends(spark, data_dir)))


def streaks(daily: DataFrame) -> DataFrame:
    """Longest run of consecutive days per (list, keyword)."""
    d = daily.select("list_code", "srchwrd_nm", F.try_to_date("sccnt_de", "yyyyMMdd").alias("d")) \
        .where(F.col("d").isNotNull()).distinct()
    w = Window.partitionBy("list_code", "srchwrd_nm").orderBy("d")
    g = d.withColumn("grp", F.date_sub("d", F.row_number().over(w)))
    runs = g.groupBy("list_code", "srchwrd_nm", "grp").agg(
        F.count(F.lit(1)).cast("int").alias("len"), F.min("d").alias("start"))
    return runs.groupBy("list_code", "srchwrd_nm").agg(
        F.max_by(F.struct("len", "start"), F.struct(F.col("len"), -F.unix_date("start"))).alias("b"),
        F.sum("len").cast("bigint").alias("days")) \
        .select("list_code", "srchwrd_nm", F.col("b.len").alias("longest"),
                F.date_format("b.start", "yyyyMMdd").alias("longest_from"), "days")


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive days each keyword stays in a list's top ten."""
    return streaks(keyword_daily(_trends(spark, data_dir)))


def rank_check(trends: DataFrame) -> DataFrame:
    """Days whose stated ranks disagree with the order of totals.

    A day holds a top-ten list, so the pairwise comparison stays inside one
    small group: ranks of a day are collected and checked with array
    functions.
    """
    day = trends.groupBy("list_code", "sccnt_de").agg(
        F.collect_list(F.struct("all_kwrd_rank_co", "sccnt_sm_value")).alias("rows"))
    n = F.size("rows")
    ranks = F.array_sort(F.transform("rows", lambda r: r["all_kwrd_rank_co"]))
    rank_ok = F.coalesce(ranks == F.sequence(F.lit(1), n), F.lit(False))
    idx = F.sequence(F.lit(0), n - 1)
    inv = F.aggregate(
        F.transform(idx, lambda i: F.size(F.filter(
            "rows", lambda r: (r["all_kwrd_rank_co"] > F.element_at("rows", i + 1)["all_kwrd_rank_co"])
            & (r["sccnt_sm_value"] > F.element_at("rows", i + 1)["sccnt_sm_value"])))),
        F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    out = day.select("list_code", "sccnt_de", inv.alias("inversions"), rank_ok.alias("rank_ok"))
    return out.where((F.col("inversions") > 0) | ~F.col("rank_ok"))


def trend_rank_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where a list's stated ranks disagree with ordering by totals."""
    return rank_check(_trends(spark, data_dir))


def weekly_top(trends: DataFrame, top: int = 10) -> DataFrame:
    """Top keywords by total per ISO week (ties share a rank)."""
    d = F.try_to_date("sccnt_de", "yyyyMMdd")
    # The ISO year is the year of the week's Thursday.
    thursday = F.date_add(d, 3 - ((F.dayofweek(d) + 5) % 7))
    week = F.format_string("%04d-W%02d", F.year(thursday), F.weekofyear(d))
    g = (trends.where(d.isNotNull()).select(week.alias("week"), "srchwrd_nm", "sccnt_sm_value")
         .groupBy("week", "srchwrd_nm").agg(F.sum("sccnt_sm_value").cast("bigint").alias("total")))
    return top_rank_per_group(g, "week", "total", top, salt_by="srchwrd_nm")


def trend_weekly_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten keywords by search total per ISO week across all lists."""
    return weekly_top(_trends(spark, data_dir))


def total_quantiles(trends: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of totals per list and month."""
    t = trends.where(F.col("sccnt_sm_value").isNotNull())
    g = t.groupBy("list_code", F.substring("sccnt_de", 1, 6).alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sccnt_sm_value", [0.5, 0.9], 10_000).alias("q"))
    return g.select("list_code", "month", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"))


def trend_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily totals per list and month."""
    return total_quantiles(_trends(spark, data_dir))


def redeliveries(lines: DataFrame) -> DataFrame:
    """Record lines that differ between a file's earliest and latest copy."""
    copies = lines.select("file_name", "delivered_at").distinct()
    span = copies.groupBy("file_name").agg(F.min("delivered_at").alias("first"),
                                           F.max("delivered_at").alias("last"),
                                           F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    rec = lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line", "delivered_at") \
        .dropDuplicates(["file_name", "line_no", "delivered_at"])
    j = rec.join(span, "file_name")
    old = j.where(F.col("delivered_at") == F.col("first")).select(
        "file_name", "line_no", F.col("line").alias("old_line"))
    new = j.where(F.col("delivered_at") == F.col("last")).select(
        "file_name", "line_no", F.col("line").alias("new_line"))
    both = old.join(new, ["file_name", "line_no"], "full")
    return both.where(~F.col("old_line").eqNullSafe(F.col("new_line")))


def trend_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose values changed in a later copy of the same trend file."""
    return redeliveries(read_table(spark, data_dir, "trend_lines"))

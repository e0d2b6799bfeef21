"""Monthly booking-ranking feed: load and chart reports.

Files are named ``booking_rank_<list>_<yyyyMM>.csv``; every record line
holds ten fields.  The load keeps each file's latest copy, rejects lines
that do not have ten fields or a whole-number rank, and tags rows with the
list code and snapshot month (``p_ymd``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.dates import compact_date
from marquee.operators.contracts import TableContract
from marquee.operators.pairs import top_rank_per_group
from marquee.sources.feeds import bind, decimal_field, int_field, latest_copy_lines, split_records
from marquee.sources.tables import read_table

# Fields of one ranking record, in file order.
RANK_FIELDS = T.StructType([
    T.StructField("rank_co", T.IntegerType()),
    T.StructField("pblprfr_nm", T.StringType()),
    T.StructField("genre_nm", T.StringType()),
    T.StructField("pblprfr_begin_de", T.StringType()),
    T.StructField("pblprfr_end_de", T.StringType()),
    T.StructField("area_nm", T.StringType()),
    T.StructField("pblprfr_place_nm", T.StringType()),
    T.StructField("rdnmadr_nm", T.StringType()),
    T.StructField("lc_la", T.DoubleType()),
    T.StructField("lc_lo", T.DoubleType()),
])

RANK_COLUMNS = ["list_code", "p_ymd"] + [f.name for f in RANK_FIELDS.fields]

RANK_SCHEMA = T.StructType([T.StructField("list_code", T.StringType()),
                            T.StructField("p_ymd", T.StringType())] + RANK_FIELDS.fields)

# Our key keeps tied ranks apart.
BOOKING_RANK = TableContract(
    "booking_rank", RANK_SCHEMA, ("list_code", "p_ymd", "rank_co", "pblprfr_nm"),
    required=tuple(RANK_COLUMNS), max_length=255)

# The key the ranking table was first declared with, which tied ranks violate.
BOOKING_RANK_DECLARED = TableContract(
    "booking_rank", RANK_SCHEMA, ("p_ymd", "rank_co"),
    required=tuple(f.name for f in RANK_FIELDS.fields) + ("p_ymd",), max_length=255)

_FILE = r"^booking_rank_(.*)_(\d{6})\.csv$"


def parse_rank_lines(lines: DataFrame) -> DataFrame:
    """All record lines with fields, validity and file tags (no copy choice)."""
    r = split_records(lines)
    ok = (F.size("fields") == 10) & int_field(F.col("fields")[0]).isNotNull()
    return r.select(
        "file_name", "line_no", "delivered_at", "line", "fields",
        F.regexp_extract("file_name", _FILE, 1).alias("list_code"),
        F.regexp_extract("file_name", r"(\d{6})\.csv$", 1).alias("p_ymd"),
        ok.alias("accepted"))


def load_rank_lines(lines: DataFrame) -> DataFrame:
    """Typed ranking rows from landed lines (latest copy of each file)."""
    p = parse_rank_lines(latest_copy_lines(lines)).where("accepted")
    return p.select("list_code", "p_ymd", *bind(F.col("fields"), RANK_FIELDS))


def rejected_rank_lines(lines: DataFrame) -> DataFrame:
    """Lines the ranking load rejects, with file and line number."""
    p = parse_rank_lines(latest_copy_lines(lines)).where(~F.col("accepted"))
    return p.select("file_name", "line_no", "delivered_at", "line",
                    F.when(F.size("fields") != 10, F.lit("field_count"))
                    .otherwise(F.lit("rank_not_integer")).alias("reason"))


def booking_rank_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly booking rankings as a typed table tagged with month and list."""
    return load_rank_lines(read_table(spark, data_dir, "rank_lines"))


def rank_field_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ranking fields cast to declared types, null where not possible.

    Every record line of every copy is kept (no copy selection); lines
    without ten fields are skipped.  ``bad_fields`` counts non-empty fields
    that became null.
    """
    p = split_records(read_table(spark, data_dir, "rank_lines")).where(F.size("fields") == 10)
    f = F.col("fields")
    casts = {
        "rank_co": (f[0], int_field(f[0])),
        "begin_date": (f[3], compact_date(f[3])),
        "end_date": (f[4], compact_date(f[4])),
        "lc_la": (f[8], decimal_field(f[8])),
        "lc_lo": (f[9], decimal_field(f[9])),
    }
    bad = sum((F.when(raw.isNotNull() & val.isNull(), 1).otherwise(0)
               for raw, val in casts.values()), F.lit(0))
    return p.select("file_name", "line_no", "delivered_at",
                    *[val.alias(name) for name, (raw, val) in casts.items()],
                    bad.cast("int").alias("bad_fields"))


def _ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return booking_rank_load(spark, data_dir)


def _month_index(p_ymd) -> F.Column:
    return F.substring(p_ymd, 1, 4).cast("int") * 12 + F.substring(p_ymd, 5, 2).cast("int")


def month_over_month(ranks: DataFrame) -> DataFrame:
    """Each charted show's rank change from the previous calendar month."""
    cur = ranks.select("list_code", "p_ymd", "pblprfr_nm", "rank_co",
                       _month_index(F.col("p_ymd")).alias("mi"))
    prev = (ranks.select("list_code", "pblprfr_nm", "rank_co",
                         (_month_index(F.col("p_ymd")) + 1).alias("mi"))
            .groupBy("list_code", "pblprfr_nm", "mi").agg(F.min("rank_co").alias("prev_rank")))
    j = cur.join(prev, ["list_code", "pblprfr_nm", "mi"], "left")
    return j.select("list_code", "p_ymd", "pblprfr_nm", "rank_co", "prev_rank",
                    (F.col("prev_rank") - F.col("rank_co")).alias("delta"))


def rank_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each charted show's rank change from the previous month in its list."""
    return month_over_month(_ranks(spark, data_dir))


def chart_runs(ranks: DataFrame) -> DataFrame:
    """Maximal runs of consecutive charted months per list and show."""
    m = (ranks.select("list_code", "pblprfr_nm", "p_ymd", "rank_co",
                      _month_index(F.col("p_ymd")).alias("mi"))
         .groupBy("list_code", "pblprfr_nm", "p_ymd", "mi").agg(F.min("rank_co").alias("best")))
    w = Window.partitionBy("list_code", "pblprfr_nm").orderBy("mi")
    g = m.withColumn("grp", F.col("mi") - F.row_number().over(w))
    return g.groupBy("list_code", "pblprfr_nm", "grp").agg(
        F.min("p_ymd").alias("first_month"), F.max("p_ymd").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.min("best").alias("best_rank")).drop("grp")


def rank_chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive-month runs of each show on each ranking list."""
    return chart_runs(_ranks(spark, data_dir))


def new_entries(ranks: DataFrame) -> DataFrame:
    """Rows of each (list, show)'s first charted month."""
    w = Window.partitionBy("list_code", "pblprfr_nm")
    return ranks.withColumn("first", F.min("p_ymd").over(w)).where("p_ymd = first").select(
        "list_code", "p_ymd", "pblprfr_nm", "rank_co", "genre_nm")


def rank_new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list and month, the shows charting for the first time on that list."""
    return new_entries(_ranks(spark, data_dir))


def rank_venue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart entries and best rank per venue and month across all lists."""
    r = _ranks(spark, data_dir).where(F.col("pblprfr_place_nm").isNotNull())
    return r.groupBy("p_ymd", "pblprfr_place_nm").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("pblprfr_nm").alias("shows"),
        F.min("rank_co").alias("best_rank"))


def rank_area_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of chart entries per region and month."""
    from marquee.functions.text import trim_ws
    r = _ranks(spark, data_dir).select("p_ymd", trim_ws(F.col("area_nm")).alias("area"))
    per = r.groupBy("p_ymd", "area").agg(F.count(F.lit(1)).alias("entries"))
    w = Window.partitionBy("p_ymd")
    return per.select("p_ymd", "area", "entries",
                      (F.col("entries") / F.sum("entries").over(w)).alias("share"))


def rank_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks held by more than one show in the same list and month."""
    r = _ranks(spark, data_dir)
    return (r.groupBy("list_code", "p_ymd", "rank_co")
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("pblprfr_nm")).alias("titles"))
            .where(F.col("n") >= 2).drop("n"))


def end_date_changes(ranks: DataFrame) -> DataFrame:
    """Shows whose stated end date differs from their nearest earlier month's."""
    m = (ranks.where(F.col("pblprfr_end_de").rlike(r"^\d{8}$"))
         .groupBy("pblprfr_nm", "p_ymd").agg(F.max("pblprfr_end_de").alias("end_de")))
    w = Window.partitionBy("pblprfr_nm").orderBy("p_ymd")
    j = m.select("pblprfr_nm", "p_ymd", "end_de", F.lag("end_de").over(w).alias("old_end"))
    return j.where(F.col("old_end").isNotNull() & (F.col("old_end") != F.col("end_de"))) \
        .select("pblprfr_nm", "p_ymd", "old_end", F.col("end_de").alias("new_end"))


def rank_end_date_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows whose stated end date changed between snapshot months."""
    return end_date_changes(_ranks(spark, data_dir))


def rank_presale_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the share of chart entries booked ahead of opening."""
    r = _ranks(spark, data_dir).where(F.col("pblprfr_begin_de").rlike(r"^\d{8}$"))
    pre = F.substring("pblprfr_begin_de", 1, 6) > F.col("p_ymd")
    return r.groupBy("p_ymd").agg(F.count(F.lit(1)).alias("entries"),
                                  F.count(F.when(pre, 1)).alias("presale")) \
        .select("p_ymd", "entries", "presale", (F.col("presale") / F.col("entries")).alias("share"))


def rank_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart entries per 0.1-degree cell and year."""
    r = _ranks(spark, data_dir).where(F.col("lc_la").isNotNull() & F.col("lc_lo").isNotNull())
    cell = lambda c: (F.floor(F.col(c) * 10) / 10).cast("decimal(5,1)")
    return (r.select(F.substring("p_ymd", 1, 4).alias("year"), cell("lc_la").alias("cell_la"),
                     cell("lc_lo").alias("cell_lo"), "pblprfr_place_nm")
            .groupBy("year", "cell_la", "cell_lo")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("pblprfr_place_nm").alias("venues")))


def yearly_top(ranks: DataFrame, top: int = 20) -> DataFrame:
    """Shows with the most chart points (51 - rank) per year."""
    pts = (ranks.select(F.substring("p_ymd", 1, 4).alias("year"), "pblprfr_nm",
                        (F.lit(51) - F.col("rank_co")).alias("score"))
           .groupBy("year", "pblprfr_nm")
           .agg(F.sum("score").cast("bigint").alias("points"), F.count(F.lit(1)).alias("entries")))
    return top_rank_per_group(pts, "year", "points", top, salt_by="pblprfr_nm")


def rank_yearly_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty shows with the strongest chart presence per year."""
    return yearly_top(_ranks(spark, data_dir))


def coordinate_conflicts(ranks: DataFrame) -> DataFrame:
    """Places reported at more than one location, with the largest distance."""
    p = (ranks.where(F.col("pblprfr_place_nm").isNotNull() & F.col("lc_la").isNotNull()
                     & F.col("lc_lo").isNotNull())
         .select("pblprfr_place_nm", "lc_la", "lc_lo").distinct())
    per = p.groupBy("pblprfr_place_nm").agg(F.count(F.lit(1)).alias("pairs")) \
        .where(F.col("pairs") >= 2)
    a = p.join(per.select("pblprfr_place_nm"), "pblprfr_place_nm")
    b = a.select("pblprfr_place_nm", F.col("lc_la").alias("la2"), F.col("lc_lo").alias("lo2"))
    rad = F.lit(3.141592653589793 / 180.0)
    dlat = (F.col("la2") - F.col("lc_la")) * rad
    dlon = (F.col("lo2") - F.col("lc_lo")) * rad
    h = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.col("lc_la") * rad) * F.cos(F.col("la2") * rad) * F.pow(F.sin(dlon / 2), 2))
    dist = F.lit(2 * 6_371_000.0) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
    spread = a.join(b, "pblprfr_place_nm").groupBy("pblprfr_place_nm").agg(
        F.max(dist).alias("spread_m"))
    return per.join(spread, "pblprfr_place_nm").select("pblprfr_place_nm", "pairs", "spread_m")


def venue_coordinate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues in the ranking feed reported at more than one location."""
    return coordinate_conflicts(_ranks(spark, data_dir))

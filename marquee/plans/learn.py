"""Learning over the catalogue: genres from texts, chart presence from history.

Genres are learned from the archive, whose shows editors filed by hand.  The
words of a show's title, cast, crew, producer and synopsis are hashed into a
fixed number of features (no vocabulary passes through the driver), each
marked with its field, weighted by IDF and fed to a multinomial logistic
regression.  The model then reads the current catalogue.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import blank_to_null, split_cast_clean
from marquee.operators.latest import latest_by_key
from marquee.session import shared_dir
from marquee.sources.tables import read_table
from marquee.sources.xml import fetch_status, parse_envelope

TEXT_FIELDS = ["title", "cast_names", "crew", "producer", "synopsis"]


def catalogue_texts(docs: DataFrame) -> DataFrame:
    """Per show, the genre and the text fields of its latest good document."""
    fields = ["mt20id", "genrenm", "prfnm", "prfcast", "prfcrew", "entrpsnm", "sty"]
    parsed = parse_envelope(F.col("body"), fields)
    x = docs.select("fetch_id", "fetched_at", "http_status", "body",
                    F.inline(F.array(F.struct(parsed.alias("x")))))
    ok = x.where(fetch_status(F.col("http_status"), F.col("body"), F.col("x")).isNull()
                 & (F.size("x.db") == 1))
    rec = ok.select("fetch_id", "fetched_at",
                    *[blank_to_null(F.col("x.db")[0][f]).alias(f) for f in fields]) \
        .where(F.col("mt20id").isNotNull())
    latest = latest_by_key(rec, ["mt20id"], ["fetched_at", "fetch_id"])
    return latest.select(
        F.col("mt20id").alias("show_id"), F.col("genrenm").alias("genre"),
        F.col("prfnm").alias("title"), split_cast_clean(F.col("prfcast")).alias("cast_names"),
        F.col("prfcrew").alias("crew"), F.col("entrpsnm").alias("producer"),
        F.col("sty").alias("synopsis"))


def field_words(shows: DataFrame) -> Column:
    """The words of all text fields, each marked with the field that it stands in."""
    def words(field: str) -> Column:
        text = F.array_join(field, " ") if field == "cast_names" else F.col(field)
        found = F.filter(F.split(F.lower(text), r"(?U)[\s\p{Punct}]+"), lambda w: w != "")
        return F.coalesce(F.transform(found, lambda w: F.concat(F.lit(f"{field}:"), w)),
                          F.array().cast("array<string>"))
    return F.concat(*[words(f) for f in TEXT_FIELDS])


def held_out(df: DataFrame, key: str, percent: int = 20) -> DataFrame:
    """Flags a stable ``percent`` of rows (by a hash of ``key``) as held out."""
    return df.withColumn("held_out", F.pmod(F.xxhash64(key), F.lit(100)) < percent)


def fit_genres(shows: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """Learn genres from shows that have one."""
    labelled = shows.where(F.col("genre").isNotNull())
    train = labelled.select("genre", field_words(labelled).alias("words")).cache()
    model = Pipeline(stages=[
        StringIndexer(inputCol="genre", outputCol="label", handleInvalid="keep"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=features),
        IDF(inputCol="counts", outputCol="features"),
        LogisticRegression(maxIter=40, regParam=0.1, family="multinomial")]).fit(train)
    train.unpersist()
    return model


def predict_genres(model: PipelineModel, shows: DataFrame) -> DataFrame:
    """Adds the likeliest genre, ``predicted``, and its probability, ``confidence``.

    Shows without any text get the genre that is likeliest before reading.
    """
    names, *scoring = model.stages
    scored = shows.withColumn("words", field_words(shows))
    for stage in scoring:
        scored = stage.transform(scored)
    named = IndexToString(inputCol="prediction", outputCol="predicted",
                          labels=names.labels).transform(scored)
    return named.withColumn("confidence", F.array_max(vector_to_array("probability"))) \
        .select(*shows.columns, "predicted", "confidence")


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres predicted for every archived and current show.

    The model learns from four fifths of the archive.  ``genre`` is the genre
    on file; on archived rows with ``held_out`` it measures the model, and
    where it is null ``predicted`` fills the gap.
    """
    archive = held_out(read_table(spark, data_dir, "show_texts"), "text_id").select(
        F.lit("archive").alias("source"), F.col("text_id").cast("string").alias("show_id"),
        "genre", *TEXT_FIELDS, "held_out")
    current = catalogue_texts(read_table(spark, data_dir, "detail_docs")).select(
        F.lit("catalogue").alias("source"), "show_id", "genre", *TEXT_FIELDS,
        F.lit(True).alias("held_out"))
    model = fit_genres(archive.where(~F.col("held_out")))
    return predict_genres(model, archive.unionByName(current)).select(
        "source", "show_id", "title", "genre", "predicted", "confidence", "held_out")


# ---------------------------------------------------------------- chart forecast


def chart_features(ranks: DataFrame, volumes: DataFrame | None = None) -> DataFrame:
    """One row per (list, show, month) charted, with history features and
    whether the show charts again in the next calendar month (``label``)."""
    from pyspark.sql import Window
    mi = F.substring("p_ymd", 1, 4).cast("int") * 12 + F.substring("p_ymd", 5, 2).cast("int")
    r = (ranks.groupBy("list_code", "pblprfr_nm", "p_ymd").agg(F.min("rank_co").alias("rank_co"))
         .withColumn("mi", mi))
    w = Window.partitionBy("list_code", "pblprfr_nm").orderBy("mi")
    hist = r.select(
        "list_code", "pblprfr_nm", "p_ymd", "mi", "rank_co",
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("months_so_far"),
        F.min("rank_co").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("best_so_far"),
        F.coalesce(F.col("mi") - F.lag("mi").over(w), F.lit(0)).alias("gap"),
        (F.lead("mi").over(w) == F.col("mi") + 1).alias("next_present"))
    if volumes is not None:
        hist = hist.join(volumes, ["pblprfr_nm", "p_ymd"], "left")
    else:
        hist = hist.withColumn("volume", F.lit(None).cast("double"))
    return hist.withColumn("log_volume", F.log1p(F.coalesce(F.col("volume"), F.lit(0.0)))) \
        .withColumn("label", F.coalesce(F.col("next_present"), F.lit(False)).cast("double"))


def chart_volumes(ranks: DataFrame, trends: DataFrame, shows: DataFrame) -> DataFrame:
    """Monthly search volume of the keyword linked to each chart title."""
    from marquee.plans.links import chart_links, keyword_links
    kw = keyword_links(trends, shows).select("srchwrd_nm", F.explode("shows").alias("mt20id"))
    vol = (trends.groupBy("srchwrd_nm", F.substring("sccnt_de", 1, 6).alias("p_ymd"))
           .agg(F.sum("sccnt_sm_value").cast("double").alias("v")))
    title = chart_links(ranks, shows).select("pblprfr_nm", F.explode("mt20ids").alias("mt20id")) \
        .distinct()
    return (title.join(kw, "mt20id").join(vol, "srchwrd_nm")
            .groupBy("pblprfr_nm", "p_ymd").agg(F.sum("v").alias("volume")))


def forecast_presence(features: DataFrame, holdout_months: int = 6) -> DataFrame:
    """Train on earlier months, score the last ``holdout_months`` months and the
    month after the last (whose outcome is not known yet)."""
    from pyspark.ml.feature import VectorAssembler
    last = features.agg(F.max("mi")).first()[0]
    cut = last - holdout_months
    cols = ["rank_co", "months_so_far", "best_so_far", "gap", "log_volume"]
    vec = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    train = vec.transform(features.where((F.col("mi") <= cut - 1))).cache()
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    train.unpersist()
    # Scored by plain columns: the result's plan then holds no functions of the model, which
    # a session may be unable to send to its tasks.
    margin = sum((F.col(c).cast("double") * float(w) for c, w in zip(cols, model.coefficients)),
                 F.lit(0.0)) + float(model.intercept)
    return features.where(F.col("mi") > cut - 1).select(
        "list_code", "pblprfr_nm", "p_ymd", "rank_co", "volume",
        (1 - 1 / (1 + F.exp(margin))).alias("p_next_present"),
        (margin > 0).alias("predicted_present"),
        F.when(F.col("mi") < last, F.col("label") == 1.0).alias("actual_present"))


def rank_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each charted show charts again next month in its list.

    Features: this month's rank, months charted so far, best rank so far,
    months since the previous charting and the linked keyword's search
    volume; a logistic regression trained on earlier months scores the
    later ones (``actual_present`` is known except for the last month).
    """
    from marquee.plans.details import current_shows, detail_parse
    from marquee.plans.ranking import load_rank_lines
    from marquee.plans.trends import load_trend_lines
    ranks = load_rank_lines(read_table(spark, data_dir, "rank_lines"))
    trends = load_trend_lines(read_table(spark, data_dir, "trend_lines"))
    shows = current_shows(detail_parse(spark, data_dir))
    shared_dir(spark)
    # The features feed the split point, the training set and the scoring;
    # a checkpoint computes them once.
    feats = chart_features(ranks, chart_volumes(ranks, trends, shows)).checkpoint()
    return forecast_presence(feats)

"""Name resolution, fetching and learning on small built inputs."""

import os

from pyspark.sql import functions as F

from marquee.plans.learn import (TEXT_FIELDS, chart_features, fit_genres, forecast_presence,
                                 genre_classifier, held_out, predict_genres)
from marquee.plans.names import (NameRules, judge_reviews, learn_name_rules,
                                 name_review_decisions, resolve_names)


def test_resolve_names_groups_written_forms(spark):
    # Invented cast entries.
    rows = [("Ann Lee", "s1"), ("AnnLee", "s1"), ("ann lee", "s2"), ("Ann Lee", "s3"),
            ("김가", "s1"), ("김 가", "s4"), ("이나", "s2")]
    got = {r.name: (r.person, r.variants, r.shows) for r in
           resolve_names(spark.createDataFrame(rows, "name string, mt20id string")).collect()}
    assert got["AnnLee"] == ("Ann Lee", 3, 3)
    assert got["ann lee"][0] == "Ann Lee"
    assert got["김가"] == ("김 가", 2, 2)
    assert got["이나"] == ("이나", 1, 1)


def test_chart_features_label_next_month(spark):
    rows = [("L", "202301", 1, "A"), ("L", "202302", 3, "A"), ("L", "202304", 2, "A"),
            ("L", "202301", 2, "B")]
    r = spark.createDataFrame(rows, "list_code string, p_ymd string, rank_co int, pblprfr_nm string")
    got = {(x.pblprfr_nm, x.p_ymd): (x.label, x.months_so_far, x.best_so_far)
           for x in chart_features(r).collect()}
    assert got[("A", "202301")] == (1.0, 1, 1)
    assert got[("A", "202302")] == (0.0, 2, 1)
    assert got[("A", "202304")] == (0.0, 3, 1)
    assert got[("B", "202301")] == (0.0, 1, 2)


SHOWS = ("show_id string, genre string, title string, cast_names array<string>, crew string, "
         "producer string, synopsis string")


def test_genres_are_learned_from_separable_text(spark):
    # Invented synopses whose words give the genre away.
    words = {"뮤지컬": "musical song", "연극": "drama stage", "무용": "dance ballet"}
    rows = [(f"PF{i:04d}", g, "night", ["Ann"], None, None, f"{words[g]} night {i}")
            for i, g in enumerate(list(words) * 40)]
    shows = held_out(spark.createDataFrame(rows, SHOWS), "show_id")
    model = fit_genres(shows.where(~F.col("held_out")), 1 << 10)
    pred = predict_genres(model, shows.where("held_out"))
    acc = pred.where(F.col("predicted") == F.col("genre")).count() / pred.count()
    assert acc > 0.9
    # Shows without any text, and with an unknown or missing genre, are predicted too.
    odd = spark.createDataFrame([("x", None, None, None, None, None, None),
                                 ("y", "서커스", "", [None], "", "", " ... "),
                                 ("z", None, "", [], "", "", "ballet dance " * 5000)], SHOWS)
    got = {r.show_id: r for r in predict_genres(model, odd).collect()}
    assert got["x"].predicted in words and got["y"].predicted in words
    assert got["z"].predicted == "무용" and 0 < got["x"].confidence <= 1


def test_archived_genres_held_out(spark, data_root):
    got = genre_classifier(spark, os.path.join(data_root, "sf0.1"))
    assert not set(TEXT_FIELDS[1:]) & set(got.columns)
    right, n = got.where("source = 'archive' AND held_out AND genre IS NOT NULL").agg(
        F.count_if(F.col("genre") == F.col("predicted")), F.count(F.lit(1))).first()
    assert n > 1000 and right / n > 0.85


REVIEWS = "review_id bigint, name_a string, name_b string, same_person boolean"


def _reviews(spark, pairs):
    return spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], REVIEWS)


def test_name_rules_follow_the_reviews(spark):
    # Invented reviews: notes and the title "actor" don't matter, the order of parts does.
    pairs = []
    for c in "bcdfghjklm":
        pairs += [(f"An{c}a Li", f"An{c}a Li (guest)", True), (f"actor An{c}a Li", f"An{c}a Li", True),
                  (f"An{c}a Li", f"Li An{c}a", False), (f"young An{c}a Li", f"An{c}a Li", False)]
    pairs += [("Anna Li", "Ana Li", True), (None, "Li", True), ("", "", None), ("(x)", "(y)", False)]
    rules = learn_name_rules(_reviews(spark, pairs))
    assert rules == NameRules(("notes",), ("actor",))
    names = [("Anca Li", "s1"), ("actor anca li(guest)", "s2"), ("Li Anca", "s3"),
             ("actor", "s4"), ("(guest)", "s5"), ("(new)", "s5")]
    got = {r.name: r.variants for r in resolve_names(
        spark.createDataFrame(names, "name string, mt20id string"), rules).collect()}
    assert got == {"Anca Li": 2, "actor anca li(guest)": 2, "Li Anca": 1, "actor": 1,
                   "(guest)": 1, "(new)": 1}


def test_no_reviews_teach_nothing(spark):
    assert learn_name_rules(_reviews(spark, []).limit(0)) == NameRules()
    assert judge_reviews(_reviews(spark, [(None, None, None)])).first().predicted is False


def test_reviewed_names_held_out(spark, data_root):
    got = name_review_decisions(spark, os.path.join(data_root, "sf0.1"))
    right, n = got.where("held_out AND same_person IS NOT NULL").agg(
        F.count_if(F.col("same_person") == F.col("predicted")), F.count(F.lit(1))).first()
    assert n > 1000 and right / n > 0.97


def test_resolve_names_reads_its_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(name):
        read.add(1)
        return name

    rows = spark.createDataFrame([("kim a", "s1"), ("Kim A", "s2"), ("lee", "s1")], "name string, mt20id string")
    names = rows.select(F.udf(seen)("name").alias("name"), "mt20id")
    assert {r.name: (r.variants, r.shows) for r in resolve_names(names).collect()} == {
        "kim a": (2, 2), "Kim A": (2, 2), "lee": (1, 1)}
    assert read.value == 3


def test_forecast_scores_with_plain_columns(spark):
    months = [f"{y}{m:02}" for y in (2022, 2023) for m in range(1, 13)]
    ranks = [("L", f"show {i}", m, 1 + i) for i in range(8) for k, m in enumerate(months) if (k // (i + 1)) % 2 == 0]
    features = chart_features(spark.createDataFrame(
        ranks, "list_code string, pblprfr_nm string, p_ymd string, rank_co int"))
    got = forecast_presence(features)
    assert "UDF" not in got._jdf.queryExecution().optimizedPlan().toString()
    rows = got.collect()
    assert rows and all(0 < r.p_next_present < 1 and r.predicted_present == (r.p_next_present > 0.5) for r in rows)

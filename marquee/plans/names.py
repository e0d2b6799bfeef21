"""Resolving differently written cast names to one performer.

Editors have reviewed pairs of spellings and noted which are one person.
From those reviews the library learns which differences in writing don't
matter: notes in brackets, letters typed twice, the order of a name's parts,
and titles such as "actor" before the name.  Every difference that the
reviews confirm becomes part of a normal form, and names with the same normal
form are one performer.  Names are therefore grouped by one key; pairs of
names are never compared.  Each group's most frequent written form (ties: the
smallest) is its canonical name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import WS, nfkc_lower
from marquee.plans.details import cast_tokens, detail_parse
from marquee.session import shared_dir
from marquee.sources.tables import read_table

DIFFERENCES = ("notes", "doubled", "order")


@dataclass(frozen=True)
class NameRules:
    """Differences in writing that don't tell two performers apart.

    Unicode form, case and white space never do.
    """

    ignored: tuple[str, ...] = ()
    titles: tuple[str, ...] = ()


def written_names(parsed: DataFrame) -> DataFrame:
    """Every written cast name with the show it appears in."""
    return cast_tokens(parsed, clean=True).select("name", "mt20id").where(F.col("name") != "")


def _words(form: Column, ignored: tuple[str, ...]) -> Column:
    """The words of a lower-case name without the ignored notes and doubled letters."""
    if "notes" in ignored:
        form = F.regexp_replace(form, r"\([^()]*\)|\[[^\[\]]*\]", " ")
    if "doubled" in ignored:
        form = F.regexp_replace(form, r"(\p{IsLatin})\1+", "$1")
    return F.filter(F.split(form, rf"(?U){WS}+"), lambda w: w != "")


def _joined(words: Column, ignored: tuple[str, ...]) -> Column:
    """One text from a name's words.

    Only Latin names are put in order: in others a space may fall anywhere,
    so their words are no fixed parts.
    """
    if "order" in ignored:
        latin = F.forall(words, lambda w: w.rlike(r"^[\p{IsLatin}\p{Punct}]+$"))
        words = F.when(latin, F.array_sort(words)).otherwise(words)
    return F.array_join(words, "")


def name_key(form: Column, rules: NameRules) -> Column:
    """Normal form of a name already in NFKC lower case.

    A name of which nothing is left, such as a note alone, keeps its whole text.
    """
    words = _words(form, rules.ignored)
    if rules.titles:
        titled = (F.size(words) > 1) & words[0].isin(*rules.titles)
        words = F.when(titled, F.slice(words, 2, F.size(words))).otherwise(words)
    key = _joined(words, rules.ignored)
    return F.when(key != "", key).otherwise(F.regexp_replace(form, rf"(?U){WS}", ""))


def _confirmed(same: Column, pairs: Column) -> Column:
    """Whether well over half of such pairs are one person.

    The lower end of the Wilson interval at 95% must exceed one half, so a
    difference seen in few reviews is never ignored.
    """
    z = 1.96
    share = same / pairs
    centre = share + z * z / (2 * pairs)
    spread = z * F.sqrt(share * (1 - share) / pairs + z * z / (4 * pairs * pairs))
    return (centre - spread) / (1 + z * z / pairs) > 0.5


def learn_name_rules(reviews: DataFrame, max_titles: int = 1000) -> NameRules:
    """Learn from reviewed pairs (``name_a``, ``name_b``, ``same_person``).

    A difference is ignored when editors confirm pairs that differ in it and
    in nothing else that can be ignored.  Reviews without a decision or a name
    teach nothing; without reviews only Unicode form, case and white space are
    ignored.  ``max_titles`` bounds the vocabulary of titles, the best
    supported first.
    """
    judged = reviews.select(nfkc_lower(F.col("name_a")).alias("a"),
                            nfkc_lower(F.col("name_b")).alias("b"),
                            F.col("same_person").cast("int").alias("same")).dropna()
    a, b = _words(F.col("a"), DIFFERENCES), _words(F.col("b"), DIFFERENCES)
    words = judged.select("same", a.alias("a"), b.alias("b"))

    def title(longer: str, other: str) -> Column:
        rest = F.slice(longer, 2, F.greatest(F.size(longer), F.lit(1)))
        found = (F.size(longer) > 1) & (_joined(rest, DIFFERENCES)
                                        == _joined(F.col(other), DIFFERENCES))
        return F.when(found, F.get(F.col(longer), F.lit(0)))

    titles = (words.select("same", F.coalesce(title("a", "b"), title("b", "a")).alias("word"))
              .where(F.col("word").isNotNull())
              .groupBy("word").agg(F.sum("same").alias("same"), F.count(F.lit(1)).alias("pairs"))
              .where(_confirmed(F.col("same"), F.col("pairs")))
              .orderBy(F.desc("pairs"), "word").limit(max_titles))
    found = tuple(sorted(r.word for r in titles.collect()))

    def equal(ignored: tuple[str, ...]) -> Column:
        rules = NameRules(ignored, found)
        return name_key(F.col("a"), rules) == name_key(F.col("b"), rules)

    only = {d: equal(DIFFERENCES) & ~equal(tuple(x for x in DIFFERENCES if x != d))
            for d in DIFFERENCES}
    confirmed = judged.agg(*[
        _confirmed(F.sum(F.when(differs, F.col("same"))), F.nullif(F.count_if(differs), F.lit(0)))
        .alias(d) for d, differs in only.items()]).first()
    return NameRules(tuple(d for d in DIFFERENCES if confirmed[d]), found)


def resolve_names(names: DataFrame, rules: NameRules = NameRules()) -> DataFrame:
    """Per written name: the canonical name of its group and group evidence."""
    shared_dir(names.sparkSession)
    # Documents are parsed once, and normal forms are made once for each written name.
    seen = names.groupBy("name", "mt20id").agg(F.count(F.lit(1)).alias("uses")).checkpoint()
    forms = seen.groupBy("name").agg(F.sum("uses").alias("uses"), F.count("mt20id").alias("name_shows"))
    forms = forms.withColumn("key", name_key(nfkc_lower(F.col("name")), rules)).checkpoint()
    groups = forms.groupBy("key").agg(
        F.min_by("name", F.struct(-F.col("uses"), F.col("name"))).alias("person"),
        F.count(F.lit(1)).alias("variants"))
    shows = seen.join(forms.select("name", "key"), "name").groupBy("key").agg(
        F.count_distinct("mt20id").alias("shows"))
    return (forms.join(groups, "key").join(shows, "key")
            .select("name", "person", "variants", "name_shows", "shows"))


def judge_reviews(reviews: DataFrame, percent: int = 20) -> DataFrame:
    """Every reviewed pair with the decision of rules learned from the others.

    A stable ``percent`` of the reviews, by a hash of their id, is held out of
    the learning; comparing ``same_person`` with ``predicted`` there tells how
    far the rules can be trusted.  Reviews that editors left open are decided
    too.  A missing name matches nothing.
    """
    marked = reviews.withColumn("held_out", F.pmod(F.xxhash64("review_id"), F.lit(100)) < percent)
    rules = learn_name_rules(marked.where(~F.col("held_out")))
    same = (name_key(nfkc_lower(F.col("name_a")), rules)
            == name_key(nfkc_lower(F.col("name_b")), rules))
    return marked.select("review_id", "name_a", "name_b", "same_person",
                         F.coalesce(same, F.lit(False)).alias("predicted"), "held_out")


def performer_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which differently written cast names refer to the same performer."""
    rules = learn_name_rules(read_table(spark, data_dir, "name_reviews"))
    return resolve_names(written_names(detail_parse(spark, data_dir)), rules)


def name_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editors' reviewed spellings beside the decisions of the learned name rules."""
    return judge_reviews(read_table(spark, data_dir, "name_reviews"))

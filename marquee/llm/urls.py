"""URL filters: host and path rules first, gradient-boosted trees for the rest.

The trees see lexical features only: length, depth, digit ratio, entropy,
parameter counts and how often URLs with the same last host label are blocked.
They are trained on labelled URLs; where no other labels are given, on those
that the rules decide.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["length", "host_length", "depth", "host_labels", "digit_ratio", "hyphens",
            "entropy", "parameters", "blocked_share"]
ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``? #`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, e.g. ``example.org/en/``; null if none does.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        at, slash, below = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{at}") & path.startswith(slash + below)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _lexical(urls: DataFrame, url: str) -> DataFrame:
    u = F.coalesce(F.col(url), F.lit(""))
    n = F.greatest(F.length(u), F.lit(1)).cast("double")
    host, path = url_host(u), url_path(u)
    counts = F.transform(F.array_distinct(F.split(u, "")),
                         lambda c: F.when(c == "", 0).otherwise(F.length(u) - F.length(
                             F.replace(u, c, F.lit("")))).cast("double") / n)
    query = F.regexp_extract(u, r"\?([^#]*)", 1)
    return urls.withColumns({
        "length": F.length(u), "host_length": F.length(host),
        "depth": F.size(F.split(path, "/")), "host_labels": F.size(F.split(host, r"\.")),
        "digit_ratio": F.regexp_count(u, F.lit("[0-9]")) / n,
        "hyphens": F.regexp_count(host, F.lit("-")),
        "entropy": F.aggregate(counts, F.lit(0.0),
                               lambda s, p: s - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
        "suffix": F.regexp_extract(host, r"([^.]*)$", 1)})


def url_verdicts(urls: DataFrame, rules: dict[str, str], url: str = "url",
                 labelled: DataFrame | None = None, sample: int = 20_000) -> DataFrame:
    """``row`` (a struct of all columns), ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` maps a rule to ``allow`` or ``block``; the longest fitting rule
    decides, otherwise the trees.  ``labelled`` has columns ``url`` and
    ``blocked`` (0 or 1); the trees are fitted on at most ``sample`` of its
    rows.  With one kind of label only, that is the verdict; with none, URLs
    are allowed.  A null URL or one without ``://`` has an empty host and path.
    """
    base = urls.select(F.struct("*").alias("row"), F.col(url).cast("string").alias("url"))
    base = base.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    base = base.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(ruled)
    if labelled is None:
        labelled = base.where("rule is not null").select(
            "url", (ruled == BLOCK).cast("double").alias("blocked"))
    known = _lexical(labelled.select(F.col("url").cast("string").alias("url"),
                                     F.col("blocked").cast("double").alias("blocked"))
                     .where("blocked is not null"), "url")
    kinds = [r[0] for r in known.select("blocked").distinct().collect()]
    if len(kinds) < 2:
        only = F.lit(BLOCK if kinds == [1.0] else ALLOW)
        return base.select("row", "host", "path", "rule", F.coalesce(ruled, only).alias("verdict"))
    # One row per last host label; drawn towards one half where there are few URLs.
    share = known.groupBy("suffix").agg(
        ((F.sum("blocked") + 1) / (F.count("blocked") + 2)).alias("blocked_share"))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    complete = lambda df: vector.transform(
        df.join(share, "suffix", "left").fillna(0.5, ["blocked_share"]))
    fitted = complete(known.orderBy(F.xxhash64("url"), "url").limit(sample))
    trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=3).fit(
        fitted.select("features", "blocked"))
    judged = trees.transform(complete(_lexical(base, "url")))
    guess = F.when(vector_to_array("probability")[1] >= 0.5, BLOCK).otherwise(ALLOW)
    return judged.select("row", "host", "path", "rule", F.coalesce(ruled, guess).alias("verdict"))


PAGE_RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK,
              "com/fr/": ALLOW, "com/de/": BLOCK}


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return url_verdicts(pages, PAGE_RULES).select("row.page_id", "host", "path", "rule", "verdict")

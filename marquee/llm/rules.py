"""Quality rules whose cutoffs provably reject few good texts.

Method: risk-controlled thresholds.  Each text gets a few plain measures (symbols per
word, repeated lines, capitals, ...).  A third of the texts marked good proposes cutoffs
for every stratum, from lax to strict: beyond them lies a small share of these texts.
The others, the holdout, test them: a step stays only if the exact binomial tail rules out, for a chosen error chance, that it rejects
more good texts than allowed.  Within a stratum the steps are tested in a fixed order
up to the first failure, across strata the error chance is divided (Bonferroni), so the
promise holds for all strata at once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import mix, owners, text_function, windows, words
from marquee.session import scratch_path
from marquee.shipping import by_value

U = np.uint64
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals",
          "n_marks", "n_lines")
_COUNTS = pa.struct([(c, pa.int64()) for c in COUNTS])
#: What the rules look at; a high value speaks against a text.
MEASURES = {
    "symbols a word": "n_symbols / greatest(n_words, 1)",
    "exclamation and question marks a word": "n_marks / greatest(n_words, 1)",
    "share of capitals": "n_capitals / greatest(word_chars, 1)",
    "share of words in repeated windows": "n_repeat_words / greatest(n_words, 1)",
    "share of repeated lines": "n_dup_lines / greatest(n_lines, 1)",
    "characters a word": "word_chars / greatest(n_words, 1)",
}
#: What fails without any learnt cutoff.
BASE = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"
#: The laxest cutoff is this many times the highest value among the good texts that
#: propose; beyond the others lie these shares of them.
LAXEST, SHARES = 1.5, (0.0, 0.0005, 0.001, 0.002, 0.003, 0.005, 0.01, 0.02)


def _table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters)] = True
    return out


def _count(texts: list[bytes | None]) -> pa.Array:
    """The counts of :data:`COUNTS` for each text."""
    w = words(texts)
    data = np.frombuffer(w.text, dtype=np.uint8)
    offset = np.concatenate(([0], np.cumsum([len(t or b"") + 1 for t in texts])))

    def bytes_of(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(kind[data])))
        return total[np.minimum(offset[1:], len(data))] - total[offset[:-1]]

    # A character starts at every byte that does not continue one.
    starts = np.ones(256, dtype=bool)
    starts[0x80:0xC0] = False
    starts[[32, *range(9, 14)]] = False
    start, window = windows(w.key, w.first, 5)
    window = mix(owners(w.first)[start].astype(U)) + window
    _, which, times = np.unique(window, return_inverse=True, return_counts=True)
    edge = np.zeros(len(w.key) + 1, dtype=np.int64)
    again = start[times[which] > 1]
    edge[again] += 1
    edge[again + 5] -= 1
    covered = np.concatenate(([0], np.cumsum(np.cumsum(edge[:-1]) > 0)))
    lines, repeated = [], []
    for t in texts:
        some = [x for x in (t or b"").split(b"\n") if x and not x.isspace()]
        lines.append(len(some))
        repeated.append(len(some) - len(set(some)))
    columns = [np.diff(w.first), bytes_of(starts), bytes_of(_table(SYMBOLS)), repeated,
               np.diff(covered[w.first]), bytes_of(_table(bytes(range(65, 91)))),
               bytes_of(_table(b"!?")), lines]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


def with_counts(docs: DataFrame, text: str = "text", into: str = "counts") -> DataFrame:
    """Add a struct ``into`` of counts over each whole text.

    Words are separated by ASCII white space.  ``word_chars`` are the code points in
    words, ``n_dup_lines`` the lines with a word that equal an earlier one, and
    ``n_repeat_words`` the words in five-word windows that occur twice or more.  Null and
    empty texts count 0 everywhere.  A column that is already named ``into`` is replaced.
    """
    returns = "struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ">"
    return docs.withColumn(into, text_function(_count, _COUNTS, returns)(text))


def binomial_tail(k: int, n: int, p: float) -> float:
    """The chance of at most ``k`` successes in ``n`` trials of chance ``p``."""
    if k >= n:
        return 1.0
    if k > n * p:
        return 1 - binomial_tail(n - k - 1, n, 1 - p)
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    # Below the mean, terms shrink from k down; the rest stops to matter soon.
    total = term
    for j in range(k, 0, -1):
        term *= j * (1 - p) / ((n - j + 1) * p)
        total += term
        if term < total * 1e-16:
            break
    return total


def _laxest_step(cutoffs: str = "cutoffs") -> str:
    """SQL for the first step at which a row's measures reject it; null for none."""
    beyond = lambda step: " or ".join(f"{sql} > {cutoffs}[{i}][{step}]"
                                      for i, sql in enumerate(MEASURES.values()))
    return f"case {' '.join(f'when {beyond(s)} then {s}' for s in range(1 + len(SHARES)))} end"


def choose_step(good: list[int], bad: list[int], n_good: int, allowed: float,
                error: float) -> int | None:
    """The step to use in one stratum, or None.

    ``good[i]`` and ``bad[i]`` are the holdout texts that steps up to ``i`` reject.  Steps are
    tested from the first on until one fails.  Of those that pass, the one that best
    tells bad from good is taken, the laxest one of equals.
    """
    passed = []
    for i, rejected in enumerate(good):
        if binomial_tail(rejected, n_good, allowed) > error:
            break
        passed.append((bad[i] / max(1, bad[-1]) - rejected / n_good, -i))
    return -max(passed)[1] if passed else None


def tested_cutoffs(marked: DataFrame, allowed: float = 0.02, error: float = 0.05,
                   max_strata: int = 1000) -> list[tuple[str | None, list[float]]]:
    """``(stratum, cutoff of each measure)`` for every stratum in which a step passes.

    ``marked`` holds the counts of labelled texts with ``stratum`` and ``good`` (boolean)
    and ``holdout`` (boolean).  With probability 1 - ``error`` or more, no stratum's
    cutoffs reject more than the share ``allowed`` of its good texts.  A stratum with too
    few good texts for any promise gets no cutoffs.  Strata with enough of them come to
    the driver as a few numbers each; more than ``max_strata`` are an error.
    """
    spark = marked.sparkSession
    enough = math.log(error) / math.log1p(-allowed)
    levels = ", ".join(str(1 - s) for s in SHARES)
    lines = marked.where("good").groupBy("stratum").agg(
        F.sum(F.col("holdout").cast("int")).alias("n_good"), F.array(*(
            F.expr(f"percentile_approx({sql}, array({levels}), 10000) filter (where not holdout)")
            for sql in MEASURES.values())).alias("cutoffs")).where(
        (F.col("n_good") >= enough) & F.col("cutoffs")[0].isNotNull()).limit(max_strata + 1).collect()
    if len(lines) > max_strata:
        raise ValueError(f"more than {max_strata} strata")
    if not lines:
        return []
    cutoffs = {r.stratum: [[LAXEST * c[0], *c] for c in r.cutoffs] for r in lines}
    proposed = spark.createDataFrame(list(cutoffs.items()),
                                     "name string, cutoffs array<array<double>>")
    rejected = {(r.stratum, r.good, r.step): r["count"] for r in marked.where("holdout").join(
        F.broadcast(proposed), F.col("stratum").eqNullSafe(F.col("name"))).groupBy(
        "stratum", "good", F.expr(_laxest_step()).alias("step")).count().collect()}
    out = []
    for r in lines:
        good, bad = (np.cumsum([rejected.get((r.stratum, kind, s), 0)
                                for s in range(1 + len(SHARES))]).tolist() for kind in (True, False))
        step = choose_step(good, bad, r.n_good, allowed, error / len(lines))
        if step is not None:
            out.append((r.stratum, [c[step] for c in cutoffs[r.stratum]]))
    return out


def quality_rules(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  stratum: str = "lang", doc_id: str = "doc_id", text: str = "text",
                  allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """Judge every document by plain rules with cutoffs learnt from all labelled ones.

    Returns one row per input row: ``doc_id``, ``stratum``, the counts of :func:`with_counts`,
    ``base_failed`` (fewer than 10 words, or over a fifth of them in repeated windows) and
    ``kept``.  What fails the base rules goes; of the other good texts in a stratum at most
    the share ``allowed`` goes, with probability 1 - ``error`` for all strata at once.

    Documents whose label is null or missing teach nothing; of several labels the worst
    counts.  A null stratum is one of its own.  Without enough labels for a promise only
    the base rules apply.  Other columns are ignored; repeated rows are each answered.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "text_counts")
    with_counts(docs.select(F.col(f"`{doc_id}`").alias("doc_id"),
                            F.col(f"`{stratum}`").cast("string").alias("stratum"),
                            F.col(f"`{text}`").alias("text"))) \
        .select("doc_id", "stratum", "counts.*").withColumn("base_failed", F.expr(BASE)) \
        .write.parquet(path)
    counts = spark.read.parquet(path)
    marks = labels.where(F.col(label).isNotNull()).groupBy(F.col(f"`{doc_id}`").alias("doc_id")).agg(
        (F.min(F.col(label).cast("int")) == 1).alias("good"))
    marked = counts.where("not base_failed").join(marks, "doc_id").withColumn(
        "holdout", F.xxhash64("doc_id") % 3 != 0)
    cutoffs = spark.createDataFrame(tested_cutoffs(marked, allowed, error),
                                    "name string, cutoffs array<double>")
    beyond = F.expr(" or ".join(f"{sql} > cutoffs[{i}]" for i, sql in enumerate(MEASURES.values())))
    return counts.join(F.broadcast(cutoffs), F.col("stratum").eqNullSafe(F.col("name")), "left") \
        .select(*counts.columns, (~F.col("base_failed") & ~F.coalesce(beyond, F.lit(False)))
                .alias("kept"))


def document_rules(spark, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_rules(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


by_value(__name__)

"""Periodic runs: stretches of a text that repeat the same few words again and again.

Method: descending-LCP Kruskal.  The suffixes of a text that share their first
words are joined into classes, those with the longest common prefix (LCP) first,
by a union-find whose classes are ordered sets of positions.  When two positions
become neighbours in a class and their distance is small against the LCP, the
words between them repeat, which seeds a run.  Only positions whose first words
occur twice in their text can take part, so ordinary prose costs one hash lookup
a word.  A text is searched whole, in the task that reads it.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.words import mix, owners, text_function, windows, words
from marquee.shipping import by_value

U = np.uint64
RUNS = ("struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, "
        "collapsed: string>")
_RUNS = pa.struct([
    ("n_words", pa.int64()),
    ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
    ("collapsed", pa.string())])


def _repeated(key: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """For each word: does the window of ``size`` words there occur twice in its text?"""
    start, window = windows(key, first, size)
    window = mix(owners(first)[start].astype(U)) + window
    order = np.argsort(window, kind="stable")
    same = np.diff(window[order]) == 0
    twice = np.zeros(len(key), dtype=bool)
    twice[start[order[1:][same]]] = True
    twice[start[order[:-1][same]]] = True
    return twice


def _prefix_ranks(word: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Ranks of the suffixes by their first 1, 2, 4, ... words, until all differ.

    ``end`` is where each word's text ends.  Two suffixes of equal rank share that
    many words, as a suffix that ends earlier has a rank of its own.
    """
    at = np.arange(len(word))
    ranks, step = [np.unique(word, return_inverse=True)[1]], 1
    while len(word) and ranks[-1].max() + 1 < len(word):
        rank = ranks[-1]
        then = np.where(at + step < end, rank[np.minimum(at + step, len(word) - 1)] + 1, 0)
        ranks.append(np.unique(rank * (len(word) + 1) + then, return_inverse=True)[1])
        step *= 2
    return ranks


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` have in common."""
    a, b = a.copy(), b.copy()
    out, last = np.zeros(len(a), dtype=np.int64), len(ranks[0]) - 1
    for level in range(len(ranks) - 1, -1, -1):
        same = (ranks[level][np.minimum(a, last)] == ranks[level][np.minimum(b, last)]) \
            & (a <= last) & (b <= last)
        for x in (a, b, out):
            x[same] += 1 << level
    return out


def _seeds(left: list[int], right: list[int], lcp: list[int], times: int) -> list[tuple]:
    """``(position, distance, LCP)`` of positions that become neighbours in a class
    and whose distance fits at least ``times`` times into the LCP.

    The edges come by decreasing LCP.  The smaller class moves into the larger.
    """
    members: dict[int, list[int]] = {}
    home: dict[int, int] = {}
    out = []
    for i, j, common in zip(left, right, lcp):
        to, off = home.get(i, i), home.get(j, j)
        large, small = members.get(to) or [i], members.get(off) or [j]
        if len(large) < len(small):
            to, off, large, small = off, to, small, large
        reach = common // times
        for x in small:
            at = bisect_left(large, x)
            if at and x - large[at - 1] <= reach:
                out.append((large[at - 1], x - large[at - 1], common))
            if at < len(large) and large[at] - x <= reach:
                out.append((x, large[at] - x, common))
            home[x] = to
        if len(small) == 1:
            large.insert(at, x)
        else:
            large += small
            large.sort()
        home.setdefault(i, to)
        home.setdefault(j, to)
        members[to] = large
        members.pop(off, None)
    return out


def find_runs(key: np.ndarray, first: np.ndarray, times: int = 4,
              least: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, period)`` of every run in several texts, by start, then period.

    ``key`` holds the hashes of all words and ``first[i]:first[i + 1]`` are those of
    text ``i``.  A run has the smallest period of its words, is at least ``times``
    periods and ``least`` words long, and can't be extended to either side.
    """
    none = np.zeros(0, dtype=np.int64)
    # The suffixes at a run's start and one period later share at least this many words.
    shared = min(max(least - q, (times - 1) * q) for q in range(1, least + 1))
    twice = _repeated(key, first, shared)
    text = owners(first)
    some = np.bincount(text[twice], minlength=len(first) - 1) > 0
    here = np.flatnonzero(some[text])
    if not len(here):
        return none, none, none
    # Only texts with a repeated window are sorted; numbers of words tell texts apart.
    text, twice = text[here], twice[here]
    word = np.unique(mix(text.astype(U)) + key[here], return_inverse=True)[1]
    begin = np.searchsorted(text, text)
    end = np.searchsorted(text, text, "right")
    ranks = _prefix_ranks(word, end)
    order = np.argsort(ranks[-1])
    order = order[twice[order]]
    lcp = _common(ranks, order[:-1], order[1:])
    edge = np.flatnonzero(lcp >= shared)
    edge = edge[np.argsort(-lcp[edge], kind="stable")]
    found = _seeds(order[edge].tolist(), order[edge + 1].tolist(), lcp[edge].tolist(), times - 1)
    if not found:
        return none, none, none
    start, period, lcp = np.array(found, dtype=np.int64).T
    before = np.maximum(start - 1, 0)
    whole = (start == begin[start]) | (word[before] != word[before + period])
    whole &= lcp + period >= least
    start, period, stop = start[whole], period[whole], (start + period + lcp)[whole]
    # Multiples of a period seed the same stretch: the smallest one counts.
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(stop) != 0)
    start, stop, period = start[new], stop[new], period[new]
    order = np.lexsort((period, start))
    return here[start[order]], here[stop[order] - 1] + 1, period[order]


def _collapse(texts: list[bytes | None], times: int, least: int) -> list[dict]:
    w = words(texts)
    start, end, period = find_runs(w.key, w.first, times, least)
    edge = np.zeros(len(w.key) + 1, dtype=np.int64)
    np.add.at(edge, start + period, 1)
    np.add.at(edge, end, -1)
    keep = np.cumsum(edge[:-1]) == 0
    cut = np.searchsorted(start, w.first)
    out = []
    for i, t in enumerate(texts):
        a, b = w.first[i], w.first[i + 1]
        here = slice(cut[i], cut[i + 1])
        kept = (t or b"").split()
        if cut[i] < cut[i + 1]:
            kept = compress(kept, keep[a:b].tolist())
        out.append({"n_words": int(b - a), "collapsed": b" ".join(kept), "runs": [
            {"start": s, "length": n, "period": p} for s, n, p in zip(
                (start[here] - a).tolist(), (end[here] - start[here]).tolist(),
                period[here].tolist())]})
    return out


def with_runs(docs: DataFrame, text: str = "text", times: int = 4, least: int = 6,
              into: str = "periodic") -> DataFrame:
    """Add a struct ``into`` with ``n_words``, the periodic ``runs`` and the ``collapsed`` text.

    Words are separated by ASCII white space and numbered from 0.  A run is a stretch
    of at least ``times`` (2 or more) periods and ``least`` words in which words one
    period apart are equal, as long as it can be; runs of different periods may
    overlap.  ``collapsed`` joins by one space the words that stay when every run
    keeps its first period only.  Null and empty texts have no words and no runs;
    repeated rows are each answered.  A column that is already named ``into`` is
    replaced, others stay whatever their names.
    """
    return docs.withColumn(into, text_function(
        lambda texts: _collapse(texts, times, least), _RUNS, RUNS)(text))


by_value(__name__)

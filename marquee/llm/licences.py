"""License scans: which licence notices does a text hold, and where?

Method: winnowed fingerprints.  The word n-grams of the notices are hashed, and of
each window of neighbouring hashes the smallest is kept; an inverted index maps
these to notices and places.  A text's own winnowed fingerprints look up candidate
notices.  A banded alignment of the two word sequences then tells how much of the
notice is there, and which span of the text it covers.  Whole licence texts are
found by the runs of words that they share with a text at about the same shift.
Licences that differ by a few words are told apart by those words.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import owners, text_function, windows, words
from marquee.shipping import by_value, share

#: Common notices by SPDX-like names.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"],
    "ISC": ["Licensed under the ISC License."],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
        "\"License\"); you may not use this file except in compliance with the License."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License v1.0"],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License v2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work."],
    "proprietary": ["All rights reserved."],
}
#: Words that a text must have, one after the other, where a notice has them.
TELLING = ["MIT", "Apache License", "ISC", "Mozilla Public License", "Eclipse Public License",
           "v1.0", "v2.0", "1.1", "2.0", "CC0"]
for _name, _title, _version in [
        ("GPL-2.0", "GNU General Public License", "2"),
        ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.0", "GNU Library General Public License", "2"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
        ("LGPL-3.0", "GNU Lesser General Public License", "3"),
        ("AGPL-3.0", "GNU Affero General Public License", "3")]:
    _terms = ("This program is free software: you can redistribute it and/or modify it under the "
              f"terms of the {_title}")
    NOTICES[_name] = [
        f"This work is licensed under the {_title}, version {_version}.",
        f"{_terms} as published by the Free Software Foundation, either version {_version} of the "
        "License, or (at your option) any later version.",
        f"{_terms} as published by the Free Software Foundation, version {_version}.",
        f"{_terms} version {_version} as published by the Free Software Foundation."]
    TELLING += [_title, f"version {_version}"]
for _kind, _title in [
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _scope in [("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"),
                             ("4.0", "International")]:
        # Older versions have other spellings.
        _titles = dict.fromkeys([_title, _title.replace("ShareAlike", "Share Alike"),
                                 _title.replace("NoDerivatives", "NoDerivs")])
        NOTICES[f"CC-{_kind}-{_version}"] = [f"Licensed under CC {_kind} {_version}."] + [
            f"This work is licensed under a Creative Commons {t} {_version} {_scope} License."
            for t in _titles]
        TELLING += [f"CC {_kind} {_version}", *(f"Commons {t} {_version}" for t in _titles)]
#: The same for the whole texts, which name other licences too.
TELLING_WHOLE = {
    "MIT": ["this permission notice shall be included"],
    "ISC": ["this permission notice appear in all copies"],
    "BSD-3-Clause": ["endorse or promote products"],
    "BSD-4-Clause": ["all advertising materials", "endorse or promote products"],
    "Apache-2.0": ["Apache License"],
    "GPL-2.0": ["GNU General Public License"],
    "GPL-3.0": ["refers to version 3 of the GNU General Public License"],
    "LGPL-2.0": ["GNU Library General Public License"],
    "LGPL-2.1": ["GNU Lesser General Public License"],
    "LGPL-3.0": ["refers to version 3 of the GNU Lesser General Public License"],
}
FOUND = "array<struct<license: string, coverage: double, from_char: int, to_char: int>>"
_FOUND = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                             ("from_char", pa.int32()), ("to_char", pa.int32())]))
#: Words of an n-gram, n-grams of a window, and shifts that an alignment follows.
GRAM, WINDOW, BAND = 2, 2, 6
#: From so many words on, a notice is looked up by longer n-grams, or found by its runs.
LONG, LONG_GRAM, WHOLE, RUN = 12, 3, 80, 4
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def fingerprints(key: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(start, hash)`` of the winnowed word n-grams of several texts."""
    start, gram = windows(key, first, GRAM)
    if not len(start):
        return start, gram
    who = owners(first)[start]
    keep = np.zeros(len(gram), dtype=bool)
    count = np.bincount(who)[who]
    keep[count < WINDOW] = True
    at = np.arange(max(0, len(gram) - WINDOW + 1))
    at = at[who[at] == who[at + WINDOW - 1]]
    near = at[:, None] + np.arange(WINDOW)
    keep[near[np.arange(len(at)), np.argmin(gram[near], axis=1)] if len(at) else []] = True
    return start[keep], gram[keep]


def align(notice: list[int], text: list[int], shift: int) -> tuple[int, int, int]:
    """``(matches, from, to)`` of the best local alignment near a diagonal.

    ``shift`` is the text position that the notice's start falls on.  A match counts
    1, a word skipped or replaced costs a half.
    """
    best = (0.0, 0, 0, 0)
    above = {}
    # A short notice that is repeated must not reach the one beside it.
    band = min(BAND, len(notice) // 2)
    for i, word in enumerate(notice):
        row = {}
        for j in range(max(0, i + shift - band), min(len(text), i + shift + band + 1)):
            hit = text[j] == word
            score, matches, begin = above.get(j - 1, (0.0, 0, j))
            options = [(score + (1 if hit else -0.5), matches + hit, begin)]
            options += [(s - 0.5, m, b) for s, m, b in
                        (above.get(j, (0.0, 0, j)), row.get(j - 1, (0.0, 0, j)))]
            score, matches, begin = max(options, key=lambda o: o[0])
            row[j] = (score, matches, begin) if score > 0 else (0.0, 0, j + 1)
            if score > best[0]:
                best = (score, matches, begin, j + 1)
        above = row
    return best[1:]


def whole_notices() -> dict[str, str]:
    """The whole texts of common licences."""
    return {p.stem: p.read_text() for p in sorted(Path(__file__).with_name("notices").glob("*.txt"))}


def _keys(texts: list[str]) -> list[list[int]]:
    w = words([t.encode().translate(_PLAIN) for t in texts], True)
    return [w.key[a:b].tolist() for a, b in zip(w.first, w.first[1:])]


def holds(text: list[int], phrases: list[list[int]]) -> bool:
    """Whether each phrase stands in the text, word after word."""
    return all(any(text[i] == p[0] and text[i:i + len(p)] == p
                   for i in range(len(text) - len(p) + 1)) for p in phrases)


class Grams:
    """Where the word n-grams of some notices stand."""

    def __init__(self, keys: list[list[int]], chosen: list[int], size: int):
        self.size = size
        key = np.array([k for n in chosen for k in keys[n]], dtype=np.uint64)
        first = np.cumsum([0] + [len(keys[n]) for n in chosen])
        # All of a notice's n-grams: a text may keep another one of a window's.
        start, gram = windows(key, first, size)
        who = owners(first)[start]
        order = np.argsort(gram, kind="stable")
        self.gram, self.at = gram[order], (start - first[who])[order]
        self.who = np.array(chosen, dtype=np.int64)[who][order]

    def find(self, start: np.ndarray, gram: np.ndarray, first: np.ndarray):
        """``(text, notice, place in the text, place in the notice)`` of equal n-grams."""
        hit = np.flatnonzero(np.isin(gram, self.gram))
        start, gram = start[hit], gram[hit]
        low = np.searchsorted(self.gram, gram)
        count = np.searchsorted(self.gram, gram, "right") - low
        k = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        text = np.repeat(np.searchsorted(first, start, "right") - 1, count)
        return text, self.who[k], np.repeat(start, count) - first[text], self.at[k]


class NoticeIndex:
    def __init__(self, notices: dict[str, list[str]], coverage: float):
        self.coverage = coverage
        self.names = [n for n, texts in notices.items() for _ in texts]
        self.keys = _keys([t for texts in notices.values() for t in texts])
        self.sets = [set(k) for k in self.keys]
        telling = _keys(TELLING)
        self.telling = [_keys(TELLING_WHOLE.get(n, [])) if len(k) >= WHOLE else
                        [p for p in telling if holds(k, [p])] for n, k in zip(self.names, self.keys)]
        sizes = [len(k) for k in self.keys]
        self.short = Grams(self.keys, [i for i, n in enumerate(sizes) if n < LONG], GRAM)
        self.long = Grams(self.keys, [i for i, n in enumerate(sizes) if LONG <= n < WHOLE], LONG_GRAM)
        self.whole = Grams(self.keys, [i for i, n in enumerate(sizes) if n >= WHOLE], RUN)

    def whole_texts(self, w) -> dict[int, list[tuple]]:
        """By text, ``(matches, share, from, to, notice)`` of each whole licence text.

        A word matches if it is in a run of RUN equal words.
        """
        out: dict[int, list[tuple]] = {}
        text, notice, place, at = self.whole.find(*windows(w.key, w.first, RUN), w.first)
        group, of, count = np.unique(text * len(self.keys) + notice, return_inverse=True,
                                     return_counts=True)
        for g in range(len(group)):
            t, n = divmod(int(group[g]), len(self.keys))
            size = len(self.keys[n])
            least = size // 4
            if count[g] < least:
                continue
            mine = np.flatnonzero(of == g)
            shift = place[mine] - at[mine]
            order = np.argsort(shift, kind="stable")
            shift, mine = shift[order], mine[order]
            # Each copy has its own shifts, which words added or left out change a little.
            while len(shift) >= least:
                reach = np.searchsorted(shift, shift + int(size * (1 - self.coverage)) + BAND,
                                        "right") - np.arange(len(shift))
                a = int(np.argmax(reach))
                b = a + int(reach[a])
                if b - a < least:
                    break
                # A shift that few runs have comes from phrases that the notice repeats.
                _, which, runs = np.unique(shift[a:b], return_inverse=True, return_counts=True)
                kept = mine[a:b][runs[which] > RUN]
                if len(kept):
                    there = np.zeros(size, dtype=bool)
                    there[(at[kept][:, None] + np.arange(RUN)).ravel()] = True
                    begin = int(w.first[t] + place[kept].min())
                    end = int(w.first[t] + place[kept].max()) + RUN
                    matches = int(there.sum())
                    if matches >= self.coverage * size and holds(w.key[begin:end].tolist(),
                                                                 self.telling[n]):
                        out.setdefault(t, []).append((matches, matches / size, begin, end, n))
                shift, mine = np.delete(shift, slice(a, b)), np.delete(mine, slice(a, b))
        return out

    def scan(self, texts: list[bytes | None]) -> list[list[dict]]:
        w = words([t and t.translate(_PLAIN) for t in texts], lower=True)
        whole = self.whole_texts(w)
        candidates: dict[int, set] = {t: set() for t in whole}
        for grams, of_text in ((self.short, fingerprints(w.key, w.first)),
                               (self.long, windows(w.key, w.first, LONG_GRAM))):
            text, notice, place, at = grams.find(*of_text, w.first)
            for t, n, shift in zip(text.tolist(), notice.tolist(), (place - at).tolist()):
                candidates.setdefault(t, set()).add((n, shift))
        out: list[list[dict]] = [[] for _ in texts]
        for t, near in candidates.items():
            a = int(w.first[t])
            found = whole.get(t, [])
            for notice, shift in near:
                keys = self.keys[notice]
                skip = max(0, shift - 2 * BAND)
                part = w.key[a + skip:min(w.first[t + 1], a + shift + len(keys) + 2 * BAND)].tolist()
                # Common word pairs hit everywhere; most words must be there to align.
                if len(self.sets[notice].difference(part)) > (1 - self.coverage) * len(keys) \
                        or not holds(part, self.telling[notice]):
                    continue
                matches, begin, end = align(keys, part, shift - skip)
                if matches >= self.coverage * len(keys) and holds(part[begin:end],
                                                                  self.telling[notice]):
                    found.append((matches, matches / len(keys), a + skip + begin,
                                  a + skip + end, notice))
            # Where spans overlap, the notice with most matching words is named.
            taken: list[tuple[int, int]] = []
            for matches, share, begin, end, notice in sorted(
                    found, key=lambda f: (-f[0], -f[1], f[2], f[4])):
                if all(end <= x or begin >= y for x, y in taken):
                    taken.append((begin, end))
                    text_start = w.begin[a] - (len(texts[t]) - len(texts[t].lstrip(_BLANK)))
                    chars = [len(texts[t][:p - text_start].decode(errors="ignore"))
                             for p in (w.begin[begin], w.end[end - 1])]
                    out[t].append({"license": self.names[notice], "coverage": share,
                                   "from_char": chars[0], "to_char": chars[1]})
            out[t].sort(key=lambda f: f["from_char"])
        return out


_BLANK = bytes(c for c in range(256) if _PLAIN[c] == 32)


def with_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None,
                  text: str = "text", coverage: float = 0.85, into: str = "licenses") -> DataFrame:
    """Add the licence notices of each whole text, in order.

    Each has the share of the notice's words that align (at least ``coverage``) and
    its span in characters.  Case and ASCII punctuation don't count.  Null and empty
    texts hold none; a repeated notice is reported each time.  Without ``notices``,
    the common ones and the whole texts of common licences are looked for.
    """
    if not notices:
        whole = whole_notices()
        notices = {n: NOTICES.get(n, []) + ([whole[n]] if n in whole else [])
                   for n in {**NOTICES, **whole}}
    index = share(docs.sparkSession, NoticeIndex(notices, coverage))
    return docs.withColumn(into, text_function(lambda texts: index.value.scan(texts),
                                               _FOUND, FOUND)(text))


def document_licenses(spark, data_dir: str) -> DataFrame:
    """One row per licence notice found in the documents, with its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_licenses(docs).select("doc_id", "text", F.explode("licenses").alias("found")).select(
        "doc_id", "found.*", F.substring("text", F.col("found.from_char") + 1,
                                         F.col("found.to_char") - F.col("found.from_char"))
        .alias("matched"))


by_value(__name__)

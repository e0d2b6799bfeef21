"""The prefix trie of made-up conversations against plain Python."""

import hashlib
import random

from marquee.llm.conversations import prefix_trie

COLUMNS = "conv_id long, turn int, role string, text string, key string, weight int"


def plain(rows):
    talks = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            talks.setdefault(conv, [])
            if turn is not None:
                talks[conv].append((turn, role or "", text or ""))
    # Turns at the same position follow the digest of their content.
    order = lambda t: (t[0], hashlib.md5(f"{len(t[1])}:{t[1]}:{t[2]}".encode()).hexdigest())
    talks = {c: tuple(t[1:] for t in sorted(ts, key=order)) for c, ts in talks.items()}
    members = {}
    for c, ts in talks.items():
        for d in range(len(ts) + 1):
            members.setdefault(ts[:d], []).append(c)
    out = []
    for node, ids in members.items():
        under = [n for n in members if n[:len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        ends = ",".join(str(c) for c in sorted(c for c in ids if talks[c] == node))
        out.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children),
            sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in under) for n in under),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def check(spark, rows):
    frame = spark.createDataFrame([(*r, "x", 7) for r in rows], COLUMNS).repartition(3)
    got = prefix_trie(frame).collect()
    assert sorted(map(tuple, got), key=repr) == plain(rows)


def test_matches_plain_trie(spark):
    r = random.Random(2)
    rows = []
    for c in [*range(300), -5, 2**40]:
        for t in range(r.choice([0, 1, 2, 3, 3, 3, 6])):
            rows.append((c, t, r.choice(["user", "assistant", None]),
                         r.choice(["hi", "hé 😀", "", None]) if t else "hello"))
        rows.append((c, None, None, None))
    check(spark, rows)


def test_same_conversation_very_often_and_a_long_one(spark):
    rows = [(c, t, "user", "same" * t) for c in range(900) for t in range(2)]
    check(spark, rows + [(1000, t, "user", f"turn {t}") for t in range(40)])


def test_odd_rows(spark):
    check(spark, [(None, 1, "user", "a"), (1, 1, "user", "b"), (1, 1, "user", "b"), (1, 1, "user", "a"),
                  (2, 1, "user", "b"), (2, 2, "", "b"), (3, None, "user", "ignored")])
    assert prefix_trie(spark.createDataFrame([], COLUMNS)).count() == 0

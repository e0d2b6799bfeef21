"""N-gram Jaccard join: documents whose word shingles overlap, as linked groups.

Method: signature trees.  A tree's leaves are documents, each with a bitmap of
its shingles; inner nodes hold the OR of their children's bitmaps and the range
of their sizes.  Two trees (or one with itself) are traversed together, and a
pair of nodes is dropped when even its largest possible overlap is too small,
or when all of its documents are linked already.

Only documents that can have a partner reach a tree.  Shingles are first looked
up across the corpus (packed postings); a document needs the threshold's share
of its shingles in others.  Two partners then share one of their rarest
shingles, which gives small clusters that hold all links.  Documents with equal
sets are one class throughout, and a cluster larger than a block is spread over
several tasks, so no group has to fit in one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.postings import (PACKED, U, answer, by_key, meet, pack, partitions, place,
                                  travel, unpack)
from marquee.llm.words import mix, owners, slices, windows, words
from marquee.operators.components import link_components
from marquee.session import shared_dir
from marquee.shipping import by_value

LAST = 2**63 - 1
#: Bits of a signature, children of a node, and documents of one tree.
BITS, FANOUT, BLOCK = 4096, 8, 1024


def shingle_sets(texts: list[bytes | None], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, hash)`` of each text's distinct shingles, in that order.

    A text with fewer than ``size`` words has one shingle, all of its words.
    """
    w = words(texts, lower=True)
    who = owners(w.first)
    start, key = windows(w.key, w.first, size)
    found = [(who[start], key)]
    length = np.diff(w.first)
    for n in range(1, size):
        if (length == n).any():
            start, key = windows(w.key, w.first, n)
            whole = length[who[start]] == n
            found.append((who[start][whole], key[whole]))
    who, key = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((key, who))
    who, key = who[order], key[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (who[1:] != who[:-1]) | (key[1:] != key[:-1])
    return who[new], key[new]


def _classes(who: np.ndarray, key: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(class, size)`` of each text: equal sets have the same 64-bit class."""
    size = np.bincount(who, minlength=n)
    total = np.zeros(len(key) + 1, dtype=U)
    np.cumsum(mix(key), out=total[1:])
    end = np.cumsum(size)
    return mix(total[end] - total[end - size] + size.astype(U)).view(np.int64), size


class _Node:
    """A signature tree's node."""

    def __init__(self, bits, spare, low, high, children=(), leaf=None):
        self.bits, self.spare, self.low, self.high = bits, spare, low, high
        self.children, self.leaf, self.label = children, leaf, leaf


def _leaf(i: int, size: int, keys: np.ndarray) -> _Node:
    bits = np.zeros(BITS, dtype=bool)
    bits[keys & U(BITS - 1)] = True
    # Shingles that fall on a bit already set can add to an overlap unseen.
    return _Node(np.packbits(bits).view(U), len(keys) - int(bits.sum()), size, size, leaf=i)


def _tree(leaves: list[_Node]) -> _Node:
    while len(leaves) > 1:
        leaves = [_Node(np.bitwise_or.reduce([c.bits for c in some]), max(c.spare for c in some),
                        min(c.low for c in some), max(c.high for c in some), some)
                  for some in (leaves[i:i + FANOUT] for i in range(0, len(leaves), FANOUT))]
    return leaves[0]


def similar_forest(sizes: list[int], keys: list[np.ndarray], percent: int,
                   known: list | None = None) -> list[tuple[int, int]]:
    """Links (i, j) that connect all sets of Jaccard similarity >= ``percent`` / 100.

    Links that join two already connected sets are left out.  ``known`` may give
    each set a label; sets with equal labels count as connected from the start.
    """
    parent = list(range(len(sizes)))

    def find(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    if known is not None:
        first: dict = {}
        for i, label in enumerate(known):
            parent[i] = first.setdefault(label, i)

    def one(node):
        """The component of all leaves below, or None if there are several."""
        if node.label is None:
            below = {one(c) for c in node.children}
            if len(below) > 1 or None in below:
                return None
            node.label = below.pop()
        return find(node.label)

    # Neighbouring leaves share their smallest hashes, so they are probably alike.
    order = sorted(range(len(sizes)), key=lambda i: (keys[i][:2].tolist(), sizes[i]))
    root = _tree([_leaf(i, sizes[i], keys[i]) for i in order])
    links, stack = [], [(root, root)]
    while stack:
        a, b = stack.pop()
        if (label := one(a)) is not None and label == one(b):
            continue
        if a is b:
            c = a.children
            stack += [(c[i], c[j]) for i in range(len(c)) for j in range(i + 1, len(c))]
            stack += [(x, x) for x in c]
            continue
        if 100 * a.high < percent * b.low or 100 * b.high < percent * a.low:
            continue
        most = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.spare, b.spare)
        if (100 + percent) * most < percent * (a.low + b.low):
            continue
        if a.leaf is not None and b.leaf is not None:
            small, large = sorted((keys[a.leaf], keys[b.leaf]), key=len)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            both = int((large[at] == small).sum())
            if 100 * both >= percent * (a.low + b.low - both):
                links.append((a.leaf, b.leaf))
                parent[find(a.leaf)] = find(b.leaf)
        elif b.leaf is not None or (a.leaf is None and len(a.children) >= len(b.children)):
            stack += [(c, b) for c in a.children]
        else:
            stack += [(a, c) for c in b.children]
    return links


def _grow_trees(members: DataFrame, percent: int) -> DataFrame:
    """Links within each ``task`` (an array column) of ``members``."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups():
            group, held = None, []
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    if row[0] != group and held:
                        yield held
                        held = []
                    group = row[0]
                    held.append(row)
            if held:
                yield held

        a, b = [], []
        for held in groups():
            _, ids, sizes, packed, known = zip(*held)
            if len(ids) > 1:
                for i, j in similar_forest(sizes, [np.frombuffer(p, dtype=U) for p in packed],
                                           percent, known):
                    a.append(ids[i])
                    b.append(ids[j])
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()),
                                          "b": pa.array(b, pa.int64())})

    return (members.select("task", "class", "n", "keys", "known")
            .repartition(partitions(members), "task").sortWithinPartitions("task")
            .mapInArrow(task, "a long, b long"))


def _class_links(asked: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links between set classes, enough to connect all similar ones."""
    def shared(owner, key):
        owner, key, start, group = by_key(owner, key)
        count = np.diff(np.append(start, len(key)))[group]
        return owner[count > 1], key[count > 1], count[count > 1]

    def survivors(told, batches) -> Iterator[pa.RecordBatch]:
        owner, key, count = unpack(told)
        order = np.lexsort((key, count, owner))
        owner, key = owner[order], key[order]
        for batch in batches:
            ids, n = np.asarray(batch.column("class")), np.asarray(batch.column("n"))
            a, b = np.searchsorted(owner, ids), np.searchsorted(owner, ids, "right")
            need = -(-percent * n // 100)
            keep = np.flatnonzero((b - a >= need) & (b > a))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[keep]), pa.array(n[keep]),
                 pa.array([np.sort(key[a[i]:b[i]]).tobytes() for i in keep], pa.binary()),
                 # In order of rarity, partners share one of these.
                 pa.array([key[a[i]:b[i] - need[i] + 1].view(np.int64) for i in keep],
                          pa.list_(pa.int64()))],
                names=["class", "n", "keys", "rarest"])

    sets = meet(travel(classes.select("class", "n"), "class"), answer(asked, shared, 6),
                survivors, "class long, n long, keys binary, rarest array<long>").checkpoint()
    rare = sets.select("class", F.explode("rarest").alias("key"))
    hubs = rare.groupBy("key").agg(F.min("class").alias("hub"), F.max("class").alias("top")) \
        .where("hub < top").select("key", "hub")
    cluster = link_components(rare.join(hubs, "key").select("class", "hub").distinct(),
                              "class", "hub")
    placed = sets.drop("rarest").join(
        cluster.withColumnRenamed("vertex", "class"), "class", "left").withColumn(
        "cluster", F.coalesce("component", "class"))
    large = placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("members")).where(
        F.col("members") > 1).withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
    placed = placed.join(large, "cluster").withColumn(
        "block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
    # The first block meets every block; that usually connects the whole cluster.
    first = placed.withColumn("other", F.explode(F.when(
        F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array("block")))).withColumn("task", F.array("cluster", F.col("other").cast("long")))
    links = _grow_trees(first.withColumn("known", F.col("class")), percent).checkpoint()
    spread = placed.where("blocks > 1")
    if spread.isEmpty():
        return links
    # Whatever is still apart from its cluster's main group meets all other blocks.
    label = link_components(links, "a", "b").withColumnRenamed("vertex", "class")
    spread = spread.drop("component").join(label, "class", "left").withColumn(
        "known", F.coalesce("component", "class"))
    main = spread.groupBy("cluster", "known").agg(F.count(F.lit(1)).alias("size")).groupBy(
        "cluster").agg(F.max_by("known", F.struct("size", "known")).alias("main"),
                       F.count(F.lit(1)).alias("groups")).where("groups > 1")
    spread = spread.join(main, "cluster").withColumn("apart", F.col("known") != F.col("main"))
    pairs = spread.where("apart").select("cluster", F.col("block").alias("i")).distinct().join(
        spread.select("cluster", F.col("block").alias("j")).distinct(), "cluster")
    sides = pairs.select("cluster", "i", "j", F.explode(F.array(
        F.struct(F.col("i").alias("block"), F.lit(True).alias("must")),
        F.struct(F.col("j").alias("block"), F.lit(False).alias("must")))).alias("side")).select(
        "cluster", "side.*", F.array("cluster", F.col("i").cast("long"),
                                     F.col("j").cast("long")).alias("task"))
    rest = spread.join(sides, ["cluster", "block"]).where("apart or not must").dropDuplicates(
        ["task", "class"])
    return links.union(_grow_trees(rest, percent))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   size: int = 5, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per input row.

    Words are runs without ASCII white space, A-Z lower-cased.  Two documents
    link when ``100 * |A & B| >= percent * |A | B|`` over their distinct
    ``size``-word shingles; ``component_id`` is the smallest id reachable by
    links.  Shorter texts have one shingle of all their words; null and empty
    texts have none and link with nothing.  A null id counts as the largest and
    is returned as null; rows with the same id are separate documents.
    """
    parts = partitions(docs)
    shared_dir(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("id"),
                       F.col(text).cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            code, n = _classes(*shingle_sets(texts, size), len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(code, mask=n == 0), pa.array(n)],
                names=["id", "class", "n"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches, "text"):
            who, key = shingle_sets(texts, size)
            code, _ = _classes(who, key, len(texts))
            once = np.zeros(len(texts), dtype=bool)
            once[np.unique(code, return_index=True)[1]] = True
            who, key = who[once[who]], key[once[who]]
            yield pack(code[who], key, place(key, parts), 6)

    stats = rows.mapInArrow(measure, "id long, class long, n long").checkpoint()
    classes = stats.where("n > 0").groupBy("class").agg(
        F.first("n").alias("n"), F.min("id").alias("low"))
    links = _class_links(rows.mapInArrow(ask, PACKED), classes, percent)
    label = link_components(links, "a", "b").withColumnRenamed("vertex", "class")
    low = classes.join(label, "class", "left").withColumn("group", F.coalesce("component", "class"))
    low = low.select("class", "group", "low").join(
        low.groupBy("group").agg(F.min("low").alias("component_id")), "group")
    null = lambda c: F.when(F.col(c) != LAST, F.col(c))
    return stats.join(low.select("class", "component_id"), "class", "left").select(
        null("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.coalesce(null("component_id"), null("id")).alias("component_id"))


def shingle_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


by_value(__name__)

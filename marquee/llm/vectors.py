"""Embedding near-dedup: all pairs of vectors above a cosine threshold.

Method: cover-tree dual traversal.  On unit vectors a cosine is a distance.  A
block of vectors becomes a tree of nested levels whose covering radii halve; two
trees are traversed together, and a pair of nodes is dropped when its centres are
further apart than the threshold plus both radii.  Node pairs that lie within the
threshold as a whole are counted without looking at their members.  The result is
exact.

Equal vectors are one row throughout.  Vectors are dealt to blocks of bounded size,
each stored once, and tasks read the blocks that they compare.  So no task grows with
the input, and what is stored grows in proportion to it; the number of comparisons
grows with the square of the number of distinct vectors, as in every exact search that
its bounds cannot prune.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import link_components
from marquee.session import shared_dir
from marquee.shipping import by_value

#: Distinct vectors of a block, and the slack for rounding in distance bounds.
BLOCK, SLACK = 4096, 1e-6


def cover_tree(x: np.ndarray) -> tuple[np.ndarray, tuple]:
    """``(order, root)`` for unit vectors; a node is ``(first, last, radius, children)``.

    A node covers rows ``first:last`` of ``x[order]``, and row ``first`` is its centre.
    """
    order: list[np.ndarray] = []

    def node(rows: np.ndarray, reach: float) -> tuple:
        first = sum(map(len, order))
        if len(rows) == 1 or reach < 1e-4:
            order.append(rows)
            away = np.linalg.norm(x[rows] - x[rows[0]], axis=1).max()
            return first, first + len(rows), float(away), ()
        dot = x[rows] @ x[rows].T
        away = float(np.sqrt(max(0.0, 2 - 2 * dot[0].min()))) + SLACK
        children, rest = [], np.arange(len(rows))
        while len(rest):
            near = dot[rest[0], rest] >= 1 - reach * reach / 2
            near[0] = True
            own, rest = rows[rest[near]], rest[~near]
            children.append((own, reach / 2))
        del dot
        children = [node(*c) for c in children]
        return (first, first + len(rows), away, tuple(children)) if len(children) > 1 else children[0]

    # Two nodes of a larger radius can't be told apart from close ones on the sphere.
    root = node(np.arange(len(x)), 0.5)
    return np.concatenate(order), root


def close_pairs(a: np.ndarray, tree_a: tuple, b: np.ndarray, tree_b: tuple, cosine: float,
                weight_a: np.ndarray, weight_b: np.ndarray):
    """``(weight of b's close to each a, of a's close to each b, links)``.

    ``links`` connect all close pairs.  With ``a is b`` no vector is its own partner.
    """
    limit = float(np.sqrt(2 - 2 * cosine))
    near_a, near_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    sum_a, sum_b = (np.concatenate(([0], np.cumsum(w))) for w in (weight_a, weight_b))
    links, same = [], a is b
    stack = [(tree_a, tree_b)]
    while stack:
        p, q = stack.pop()
        one = same and p is q
        some_p, some_q = p[3] or (p,), q[3] or (q,)
        at_p, at_q = (np.array([n[0] for n in some]) for some in (some_p, some_q))
        dot = a[at_p] @ b[at_q].T
        reach_p, reach_q = (np.array([n[2] for n in some]) for some in (some_p, some_q))
        # First by the largest radii, which is one comparison for each pair of nodes.
        most = limit + reach_p.max() + reach_q.max() + SLACK
        i, j = np.nonzero(dot >= 1 - most * most / 2)
        far, reach = np.sqrt(np.maximum(0, 2 - 2 * dot[i, j])), reach_p[i] + reach_q[j]
        open_ = far <= limit + reach + SLACK
        if one:
            open_ &= i <= j
        del dot
        for i, j, far, reach in zip(*(v[open_].tolist() for v in (i, j, far, reach))):
            p, q = some_p[i], some_q[j]
            (p0, p1), (q0, q1) = p[:2], q[:2]
            itself = same and p0 == q0 and p1 == q1
            if far + reach <= limit - SLACK:
                near_a[p0:p1] += sum_b[q1] - sum_b[q0]
                if itself:
                    near_a[p0:p1] -= weight_a[p0:p1]
                else:
                    near_b[q0:q1] += sum_a[p1] - sum_a[p0]
                links += [(p0, k) for k in range(q0, q1)] + [(k, q0) for k in range(p0, p1)]
            elif p[3] or q[3]:
                stack.append((p, q))
            else:
                close = a[p0:p1] @ b[q0:q1].T >= cosine
                if itself:
                    np.fill_diagonal(close, False)
                else:
                    near_b[q0:q1] += weight_a[p0:p1] @ close
                near_a[p0:p1] += close @ weight_b[q0:q1]
                links += [(p0 + u, q0 + v) for u, v in zip(*np.nonzero(close))]
    return near_a, near_b, links


def unit(v: np.ndarray) -> np.ndarray:
    """Vectors in double precision, scaled to length 1."""
    v = v / np.abs(v).max(axis=1).astype(np.float64)[:, None]
    return v / np.linalg.norm(v, axis=1)[:, None]


def spanning_links(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """As few of the links as connect the same vectors."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := above.get(x, x)) != x:
            above[x] = above.get(y, y)
            x = y
        return x

    kept = []
    for a, b in links:
        p, q = top(a), top(b)
        if p != q:
            above[p] = q
            kept.append((a, b))
    return kept


def near_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                 cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row.

    Two vectors link if their cosine, in double precision, is at least ``cosine``
    (above 0).  Vectors that are null, zero, or hold null or non-finite components
    link with nothing, nor do vectors of different lengths.  ``component_id`` is the
    smallest id reachable by links; rows that share an id are separate vectors, and a
    null id is never a component's unless all are null.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    x = F.col(vector).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = x.isNotNull() & ~bad & F.exists(x, lambda v: v != 0)
    # Adding 0.0 turns -0.0 into 0.0.
    same = F.transform(x, lambda v: v + F.lit(0.0))
    ids = rows.select(F.col(vec_id).alias("id"), F.when(usable, same).alias("x"), F.col(vector).alias("given"))
    coded = ids.select("id", F.when(F.col("x").isNotNull(), F.unhex(F.sha2(F.array_join(
        F.transform("x", lambda v: v.cast("string")), ","), 256))).alias("code"), "given")
    classes = coded.where("code is not null").groupBy("code").agg(
        F.first("given").alias("x"), F.count(F.lit(1)).alias("n"), F.min("id").alias("low"))
    classes = classes.withColumn("key", F.monotonically_increasing_id()).checkpoint()
    blocks = max(1, -(-classes.count() // BLOCK))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, list] = {}
        for batch in batches:
            for block, length, key, n, vector in zip(*(c.to_pylist() for c in batch.columns)):
                groups.setdefault((length, block), []).append((key, n, vector))
        for (length, block), held in groups.items():
            key, n, v = zip(*held)
            v = np.array(v, dtype=np.float64)
            order, root = cover_tree(unit(v))
            single = v.astype(np.float32) if np.abs(v).max() < 1e38 else v
            v = single if np.array_equal(single, v) else v
            data = pickle.dumps((np.array(key)[order], np.array(n)[order], v[order], root))
            yield pa.RecordBatch.from_pydict({"length": pa.array([length], pa.int32()),
                                              "block": pa.array([block], pa.int32()), "tree": [data]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, *trees in zip(*batch.columns):
                (key_a, n_a, a, tree_a), *other = (pickle.loads(t.as_buffer()) for t in trees[:2 - same.as_py()])
                a = unit(a)
                key_b, n_b, b, tree_b = (other[0][0], other[0][1], unit(other[0][2]), other[0][3]) \
                    if other else (key_a, n_a, a, tree_a)
                near_a, near_b, links = close_pairs(a, tree_a, b, tree_b, cosine, n_a, n_b)
                p, q = np.flatnonzero(near_a), np.flatnonzero(near_b)
                i, j = np.array(links, dtype=np.int64).reshape(-1, 2).T
                links = spanning_links(list(zip(key_a[i].tolist(), key_b[j].tolist())))
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array([*key_a[p], *key_b[q], *(i for i, _ in links)], pa.int64()),
                    "n_near": pa.array([*near_a[p], *near_b[q], *(0 for _ in links)], pa.int64()),
                    "other": pa.array([None] * (len(p) + len(q)) + [j for _, j in links], pa.int64())})

    trees = classes.select(F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int").alias("block"),
                           F.size("x").alias("length"), "key", "n", "x").repartition(blocks, "block").mapInArrow(
        grow, "length int, block int, tree binary")
    # Few blocks lie together, so that a task's comparisons fit in memory.
    together = min(8, -(-blocks // 40))
    trees = trees.repartitionById(-(-blocks // together), F.floor(F.col("block") / together).cast("int")).checkpoint()
    # Every two parts of the stored trees are read by one task; nothing is shuffled for it.
    one, two = trees.alias("one"), trees.hint("shuffle_replicate_nl").alias("two")
    found = one.join(two, F.expr("one.length = two.length and one.block <= two.block")).select(
        F.expr("one.block = two.block").alias("same"), "one.tree", F.col("two.tree").alias("other")).mapInArrow(
        compare, "key long, n_near long, other long").checkpoint()
    near = found.groupBy("key").agg(F.sum("n_near").alias("n_near"))
    group = link_components(found.where("other is not null"), "key", "other")
    joined = classes.select("code", "key", "n", "low").join(
        group.withColumnRenamed("vertex", "key"), "key", "left").join(near, "key", "left") \
        .withColumn("component", F.coalesce("component", "key"))
    lowest = joined.groupBy("component").agg(F.min("low").alias("component_id"))
    known = joined.join(lowest, "component").select(
        "code", "component_id", (F.col("n") - 1 + F.coalesce("n_near", F.lit(0))).alias("n_links"))
    return coded.select("id", "code").join(known, "code", "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))


def embedding_groups(spark, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings, whatever their labels."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


by_value(__name__)

"""Graph algorithms over an incidence table (vertex, group).

Performers are connected through the shows they share.  Both algorithms
work on the bipartite incidence table (one row per performer and show)
instead of the pair list, so their work grows with the cast lists, not
with the square of any show's cast.  Every iteration is a pair of grouped
aggregations; lineage is cut with ``checkpoint()`` in the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import link_components
from marquee.session import shared_dir


def connected_components(incidence: DataFrame, vertex: str, group: str) -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    Every vertex is linked to the smallest one of each of its groups; the
    components of these links are those of the incidence table.  Returns
    ``(vertex, component, size)``.
    """
    shared_dir(incidence.sparkSession)
    inc = incidence.select(vertex, group).distinct().checkpoint()
    low = inc.groupBy(group).agg(F.min(vertex).alias("low"))
    found = link_components(inc.join(low, group), vertex, "low")
    labels = inc.select(vertex).distinct().join(
        found.withColumnRenamed("vertex", vertex), vertex, "left").withColumn(
        "component", F.coalesce("component", vertex))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(vertex, "component", "size")


def co_membership_pagerank(incidence: DataFrame, vertex: str, group: str,
                           damping: float = 0.85, tol: float = 1e-9,
                           max_iter: int = 500) -> DataFrame:
    """PageRank on the weighted co-membership graph, computed from incidences.

    The edge weight between two vertices is the number of groups they share.
    A vertex's out-weight is ``W(a) = sum over its groups of (|g| - 1)``, and
    the mass reaching ``b`` is ``sum over groups g of b of (S(g) - x(b))``
    with ``x(a) = r(a) / W(a)`` and ``S(g)`` the sum of ``x`` over g -- two
    aggregations per iteration instead of a pass over all pairs.  Vertices
    without edges get teleport mass plus an equal share of their own
    (dangling) mass, whose fixed point is a closed form.

    The graph is undirected, so the steps' error has real factors of at most
    ``damping`` and Chebyshev's weights apply: each step is combined with the
    ranks before it, which more than halves the steps and keeps their number
    from growing with the graph.  The stopping rule always looks at a plain
    step, which stops once its L1 change is below ``tol``.  Returns
    ``(vertex, score)``.
    """
    spark = incidence.sparkSession
    shared_dir(spark)
    inc = incidence.select(vertex, group).distinct()
    gsize = inc.groupBy(group).agg(F.count(F.lit(1)).alias("gs"))
    inc = inc.join(gsize, group).checkpoint()
    verts = (inc.groupBy(vertex).agg(F.sum(F.col("gs") - 1).alias("w"),
                                     F.count(F.lit(1)).alias("deg"))
             .checkpoint())
    stats = verts.agg(F.count(F.lit(1)).alias("n"),
                      F.count(F.when(F.col("w") == 0, 1)).alias("n0")).first()
    n, n0 = stats["n"], stats["n0"]
    if n == 0:
        return verts.select(vertex, F.lit(0.0).alias("score"))
    d = damping
    dangling = n0 * (1 - d) / (n - d * n0)
    base = (1 - d) / n + d * dangling / n
    iso = dangling / n0 if n0 else 0.0
    parts = spark.sparkContext.defaultParallelism
    # The incidence table is kept twice, hash-partitioned by vertex and by
    # group, and the ranks by vertex, so each step shuffles only the two
    # small aggregates.
    # Mass never leaves a connected component, so starting every linked
    # vertex at base / (1 - d) gives each component its final total mass;
    # what is left to converge mixes inside components, which is fast.
    start = base / (1 - d)
    ranks = (verts.select(vertex, "w", "deg",
                          F.when(F.col("w") == 0, F.lit(iso)).otherwise(F.lit(start))
                          .alias("r"))
             .repartition(parts, vertex).checkpoint())
    linked = inc.join(verts.where(F.col("w") > 0).select(vertex), vertex, "left_semi") \
        .select(vertex, group)
    by_vertex = linked.repartition(parts, vertex).checkpoint()
    by_group = linked.repartition(parts, group).checkpoint()
    ranks, weight = ranks.withColumn("p", F.col("r")), 1.0
    for i in range(1, max_iter + 1):
        x = ranks.where(F.col("w") > 0).select(vertex, (F.col("r") / F.col("w")).alias("x"))
        s = by_vertex.join(x, vertex).groupBy(group).agg(F.sum("x").alias("s"))
        y = by_group.join(s, group).groupBy(vertex).agg(F.sum("s").alias("ys"))
        # Each step reads the previous one twice, so the lineage is cut
        # with a reliable checkpoint at every step.
        new = ranks.join(y, vertex, "left").select(
            vertex, "w", "deg", "r", "p",
            F.when(F.col("w") == 0, F.col("r")).otherwise(
                F.lit(base) + F.lit(d) * (F.coalesce("ys", F.lit(0.0))
                                          - F.col("deg") * F.col("r") / F.col("w")))
            .alias("step")).checkpoint()
        delta, total = new.agg(F.sum(F.abs(F.col("step") - F.col("r"))), F.sum("step")).first()
        if delta < tol:
            return new.select(vertex, (F.col("step") / F.lit(total)).alias("score"))
        ranks = new.select(vertex, "w", "deg", F.col("r").alias("p"),
                           (F.col("p") + F.lit(weight) * (F.col("step") - F.col("p"))).alias("r"))
        weight = 1 / (1 - d * d / 2) if i == 1 else 1 / (1 - d * d * weight / 4)
    raise RuntimeError(f"no convergence to {tol} within {max_iter} steps")

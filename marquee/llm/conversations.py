"""Prefix trie of conversations: which beginnings do many conversations share?

Method: whole-sequence collapse.  Identical conversations become one weighted
sequence with the list of conversations that end there.  Sequences that are a
proper prefix of another one are dropped by an anti-join, which leaves the leaves.
Weighted prefixes of the distinct sequences are then aggregated into nodes.

Texts are read once and travel as digests.  What is collected at a time is bounded by
one conversation's turns, never by how many conversations share something.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import scratch_path
from marquee.shipping import by_value

#: Ids whose quotient by 2^CHUNK is equal are written into one text before they are hashed.
CHUNK = 8
#: A node with more than this share of all nodes as children counts as hot; so at most
#: 1 / HOT nodes do.
HOT = 0.001


def _sequences(turns: DataFrame, conv_id: str, position: str, role: str, text: str) -> DataFrame:
    """Per conversation its turns' digests and lengths, in order."""
    said = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role, text)]
    turn = F.struct(F.col(f"`{position}`").alias("at"),
                    F.md5(F.concat_ws(":", F.length(said[0]), *said).cast("binary")).alias("digest"),
                    F.length(said[1]).cast("long").alias("chars"))
    rows = turns.where(F.col(f"`{conv_id}`").isNotNull()).select(
        F.col(f"`{conv_id}`").cast("long").alias("conv_id"),
        F.when(F.col(f"`{position}`").isNotNull(), turn).alias("turn"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.col("turns.digest").alias("digests"), F.col("turns.chars").alias("chars"),
        F.md5(F.array_join("turns.digest", "").cast("binary")).alias("sequence"))


def _prefix_keys(digests: pa.Array) -> pa.Array:
    """Keys of all prefixes, from the empty one to the whole sequence."""
    out = []
    for sequence in digests.to_pylist():
        state = hashlib.md5()
        keys = [state.hexdigest()]
        for digest in sequence:
            state.update(digest.encode())
            keys.append(state.hexdigest())
        out.append(keys)
    return pa.array(out, pa.list_(pa.string()))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each sequence's chunks of ids, which come in order, joined by commas."""
    last, state = None, None
    for batch in batches:
        done = []
        for sequence, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if sequence == last:
                state.update(b",")
            else:
                if last is not None:
                    done.append((last, state.hexdigest()))
                last, state = sequence, hashlib.sha256()
            state.update(ids.encode())
        yield _digests(done)
    yield _digests([(last, state.hexdigest())] if last is not None else [])


def _digests(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)],
        names=["sequence", "ends_sha256"])


def _end_lists(conversations: DataFrame) -> DataFrame:
    """Digest of the ascending ids of the conversations that are exactly one sequence.

    Ids are first joined in chunks of a bounded range, so that a sequence which very
    many conversations equal reaches its one task in few rows.
    """
    chunks = conversations.groupBy("sequence", F.shiftright("conv_id", CHUNK).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return chunks.repartition("sequence").sortWithinPartitions("sequence", "chunk").select(
        "sequence", "ids").mapInArrow(_hash_ends, "sequence string, ends_sha256 string")


def _with_parent_id(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``: the ``conv_id`` of the node above.

    Nodes with very many children, of which there are few, are broadcast; the others
    meet their children in a shuffle.
    """
    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    hot = nodes.groupBy("parent").count().where(F.col("count") > HOT * nodes.count()).select("parent")
    hot = above.join(F.broadcast(hot), "parent", "left_semi")
    known = nodes.join(F.broadcast(hot), "parent")
    rest = nodes.join(F.broadcast(hot.select("parent")), "parent", "left_anti")
    return known.unionByName(rest.join(above, "parent", "left"))


def prefix_trie(turns: DataFrame, conv_id: str = "conv_id", position: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) on.

    A node stands for the first ``depth`` turns (role and text).  Columns: ``conv_id``,
    the smallest conversation that starts so; ``depth``; ``parent_conv_id``; ``n_convs``,
    how many start so; ``n_children``; ``n_leaves``, nodes without children at or below
    it; ``saved_chars``, characters at or below it that need no second reading if each
    node's text is read once for all its conversations; ``ends_sha256``, the digest of
    the ascending comma-joined ids of the conversations that end there.

    Null roles and texts are empty.  Turns are ordered by ``position``, ties by a digest
    of their content.
    A row without position names its conversation but adds no turn; a row without
    ``conv_id`` belongs to none and is left out.  Other columns are ignored.  No rows
    give no nodes.
    """
    spark = turns.sparkSession

    def landed(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    conversations = landed(_sequences(turns, conv_id, position, role, text), "conversations")
    distinct = conversations.groupBy("sequence").agg(
        F.count("*").alias("weight"), F.min(F.struct("conv_id", "digests", "chars")).alias("first"))
    keys = F.arrow_udf(_prefix_keys, "array<string>")("first.digests")
    distinct = landed(distinct.select("sequence", "weight", "first.conv_id", "first.chars",
                                      keys.alias("keys")), "sequences")
    prefixes = distinct.select("conv_id", "weight", "keys", "chars",
                               F.posexplode("keys").alias("depth", "key"))
    nodes = landed(prefixes.select(
        "key", "conv_id", "weight", "depth",
        F.when(F.col("depth") > 0, F.col("keys")[F.col("depth") - 1]).alias("parent"),
        F.when(F.col("depth") > 0, F.col("chars")[F.col("depth") - 1]).otherwise(0).alias("chars"))
        .groupBy("key", "parent", "depth", "chars")
        .agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs")), "nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(
        F.count("*").alias("n_children"))
    leaves = distinct.join(children, distinct.sequence == children.key, "left_anti").select(
        F.explode("keys").alias("key"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_chars"))
    # Each node counts for the one sequence that starts with it and has the smallest id:
    # what a sequence saves from a depth on then goes to its node there.
    own = nodes.select("conv_id", "depth", F.lit(None).cast("string").alias("key"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    path = prefixes.select("conv_id", "depth", "key", F.lit(0).cast("long").alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    saved = path.unionByName(own).withColumn("saved_chars", F.sum("saved").over(below)).where(
        "key is not null").select("key", F.lit(0).alias("n_leaves"), "saved_chars")
    sums = leaves.unionByName(saved).groupBy("key").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars"))

    ends = _end_lists(conversations).withColumnRenamed("sequence", "key")
    rows = _with_parent_id(nodes).join(sums, "key").join(children, "key", "left")
    return rows.join(ends, "key", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
        "saved_chars", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


by_value(__name__)

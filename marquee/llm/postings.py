"""Ask where else a key occurs: packed (owner, key) postings shuffled by key.

Row-at-a-time shuffles spend most of their bytes on row headers.  Here a task
packs the postings of a few megabytes of text into one row per destination,
with 4 to 8 bytes for a key, and sends them to the partition that holds the
key's range.  There :func:`answer` sees every posting of a key, keeps those
that a rule selects, and sends them back, again packed, to the partition of
their owner, where :func:`meet` brings them together with the owners' rows.

A partition holds its share of the postings as plain arrays (8 to 16 bytes
each), so ``spark.sql.shuffle.partitions`` is sized as for any sort of that
many bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.words import mix, slices
from marquee.shipping import by_value

U = np.uint64
PACKED = "part int, kind int, owner binary, count binary, key binary, more binary"
_ARROW = pa.schema([("part", pa.int32()), ("kind", pa.int32()), ("owner", pa.binary()),
                    ("count", pa.binary()), ("key", pa.binary()), ("more", pa.binary())])


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def place(key: np.ndarray, parts: int) -> np.ndarray:
    """The partition of a 64-bit key, from its upper half."""
    return (((key >> U(32)) * U(parts)) >> U(32)).astype(np.int32)


def place_owner(owner: np.ndarray, parts: int) -> np.ndarray:
    return place(mix(owner.astype(np.int64).view(U)), parts)


def pack(owner: np.ndarray, key: np.ndarray, part: np.ndarray, width: int = 8,
         more: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per partition; of each key the ``width`` lowest bytes are kept.

    ``owner`` (int64) should come in runs: each run is stored once with its length.
    """
    order = np.argsort(part, kind="stable")
    owner, part = owner[order], part[order]
    key = np.ascontiguousarray(key[order]).view(np.uint8).reshape(-1, 8)[:, :width]
    more = None if more is None else more[order].astype(np.uint32)
    n = len(owner)
    if not n:
        return pa.RecordBatch.from_pylist([], schema=_ARROW)
    run = np.flatnonzero(np.concatenate(
        ([True], (owner[1:] != owner[:-1]) | (part[1:] != part[:-1]))))
    count = np.diff(np.concatenate((run, [n]))).astype(np.uint32)
    cut = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    runs = np.concatenate((np.searchsorted(run, cut), [len(run)]))
    cut = np.concatenate((cut, [n]))
    rows = {k: [] for k in _ARROW.names}
    for i in range(len(cut) - 1):
        a, b, p, q = cut[i], cut[i + 1], runs[i], runs[i + 1]
        rows["part"].append(part[a])
        rows["kind"].append(0)
        rows["owner"].append(owner[run[p:q]].tobytes())
        rows["count"].append(count[p:q].tobytes())
        rows["key"].append(key[a:b].tobytes())
        rows["more"].append(None if more is None else more[a:b].tobytes())
    return pa.RecordBatch.from_pydict(rows, schema=_ARROW)


def unpack(batches: list[pa.RecordBatch], width: int = 8):
    """``(owner, key, more)`` arrays of all packed rows; ``more`` may be empty."""
    def joined(name, kind):
        return np.frombuffer(b"".join(v.as_py() or b"" for b in batches
                                      for v in b.column(name)), dtype=kind)
    owner = np.repeat(joined("owner", np.int64), joined("count", np.uint32))
    raw = joined("key", np.uint8).reshape(-1, width)
    key = np.zeros((len(raw), 8), dtype=np.uint8)
    key[:, :width] = raw
    return owner, key.reshape(-1).view(U), joined("more", np.uint32)


def by_key(owner: np.ndarray, key: np.ndarray):
    """Sort postings by key and owner, drop repeats, and number the keys' groups."""
    order = np.lexsort((owner, key))
    owner, key = owner[order], key[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    owner, key = owner[new], key[new]
    start = np.ones(len(key), dtype=bool)
    start[1:] = key[1:] != key[:-1]
    return owner, key, np.flatnonzero(start), np.cumsum(start) - 1


def answer(asked: DataFrame, rule: Callable, width: int) -> DataFrame:
    """Apply ``rule(owner, key) -> (owner, key, more | None)`` to the postings of
    every key and send what it returns to the owners' partitions, packed."""
    parts = partitions(asked)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, key, _ = unpack(list(batches), width)
        owner, key, more = rule(owner, key)
        order = np.argsort(owner, kind="stable")
        owner, key = owner[order], key[order]
        yield pack(owner, key, place_owner(owner, parts), 8,
                   None if more is None else more[order])

    return asked.repartitionById(parts, "part").mapInArrow(task, PACKED)


def travel(rows: DataFrame, owner: str, text: str | None = None) -> DataFrame:
    """Pack whole rows, all columns compressed, for their owners' partitions.

    ``text`` names the column whose length decides how many rows go together.
    """
    parts = partitions(rows)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in (b for b, _ in slices(batches, text)) if text else batches:
            part = place_owner(np.asarray(batch.column(owner)), parts)
            out = []
            for p in np.unique(part):
                some = batch.take(pa.array(np.flatnonzero(part == p)))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, some.schema, options=options) as writer:
                    writer.write_batch(some)
                out.append({"part": int(p), "kind": 1, "key": sink.getvalue().to_pybytes()})
            yield pa.RecordBatch.from_pylist(out, schema=_ARROW)

    return rows.mapInArrow(task, PACKED)


def meet(rows: DataFrame, answers: DataFrame, task: Callable, schema) -> DataFrame:
    """Run ``task(answers, batches)`` in each owners' partition.

    ``answers`` are the partition's packed answers as one list of batches;
    ``batches`` yields the rows packed by :func:`travel`, unpacked again.
    """
    parts = partitions(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told, first = [], None
        for batch in batches:
            kind = np.asarray(batch.column("kind"))
            n = int((kind == 0).sum())
            if n:
                told.append(batch.slice(0, n))
            if n < len(kind):
                first = batch.slice(n)
                break

        def packed():
            for batch in batches if first is None else chain([first], batches):
                for value in batch.column("key"):
                    data = value.as_py()
                    yield len(data), pa.ipc.open_stream(pa.py_buffer(data)).read_all()

        def travelled():
            held, size = [], 0
            for n, table in packed():
                held.append(table)
                size += n
                if size >= 1 << 20:
                    yield from pa.concat_tables(held).combine_chunks().to_batches()
                    held, size = [], 0
            if held:
                yield from pa.concat_tables(held).combine_chunks().to_batches()

        yield from task(told, travelled())

    return (answers.unionByName(rows).repartitionById(parts, "part")
            .sortWithinPartitions("kind").mapInArrow(run, schema))


by_value(__name__)

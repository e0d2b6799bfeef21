"""Words, word windows and their 64-bit hashes, computed a few megabytes at a time.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Everything here is a pure function of the text, so two tasks that hash the
same passage get the same numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import functions as F

from marquee.shipping import by_value

U = np.uint64
_ODD = 0x9E3779B97F4A7C15
_PIECE = 1 << 20


class Words(NamedTuple):
    """The words of several texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    text: bytes
    begin: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (a bijection)."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def _piece_words(b: np.ndarray, up: np.ndarray, down: np.ndarray, letters: np.ndarray):
    inside = np.zeros(len(b) + 2, dtype=np.int8)
    inside[1:-1] = (b != 32) & ((b < 9) | (b > 13))
    edge = np.diff(inside)
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    total = np.zeros(len(b) + 1, dtype=U)
    np.cumsum(letters[b] * up[:len(b)], out=total[1:])
    return begin, end, mix((total[end] - total[begin]) * down[begin])


def words(texts: list[bytes | None], lower: bool = False) -> Words:
    """Split texts into words; ``lower`` maps A-Z to a-z first.  Null is empty."""
    sizes = np.array([len(t) + 1 if t else 1 for t in texts], dtype=np.int64)
    text = b"\n".join(t or b"" for t in texts)
    if lower:
        text = text.lower()
    data = np.frombuffer(text, dtype=np.uint8)
    letters = mix(np.arange(1, 257, dtype=U))
    begins, ends, keys, at = [], [], [], 0
    up = down = np.zeros(0, dtype=U)
    while at < len(data):
        # A piece ends at white space, so no word is cut.
        to = min(at + _PIECE, len(data))
        while to < len(data) and not (data[to] == 32 or 9 <= data[to] <= 13):
            to += 1
        if to - at > len(up):
            up, down = _powers(_ODD, to - at), _powers(_inverse(_ODD), to - at)
        b, e, k = _piece_words(data[at:to], up, down, letters)
        begins.append(b + at)
        ends.append(e + at)
        keys.append(k)
        at = to
    begin = np.concatenate(begins) if begins else np.zeros(0, dtype=np.int64)
    first = np.searchsorted(begin, np.concatenate(([0], np.cumsum(sizes))))
    return Words(text, begin, np.concatenate(ends) if ends else begin.copy(),
                 np.concatenate(keys) if keys else np.zeros(0, dtype=U), first)


def owners(first: np.ndarray) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def windows(key: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(start, hash)`` of every run of ``size`` words inside one text."""
    n = len(key)
    if n < size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=U)
    base = 0xA0761D6478BD642F
    total = np.zeros(n + 1, dtype=U)
    np.cumsum(key * _powers(base, n), out=total[1:])
    start = np.arange(n - size + 1)
    room = np.repeat(first[1:], np.diff(first))[:len(start)]
    start = start[start + size <= room]
    return start, mix((total[start + size] - total[start])
                      * _powers(_inverse(base), n)[start] + U(size))


def cuts(column: pa.Array, limit: int = 1 << 22) -> list[tuple[int, int]]:
    """Runs of rows (from, to) with about ``limit`` bytes of text each.

    Rows are never cut: a longer text comes alone, and whole.
    """
    if pa.types.is_null(column.type):
        column = column.cast(pa.string())
    size = np.asarray(pa.compute.fill_null(pa.compute.binary_length(column), 0))
    group = np.cumsum(size, dtype=np.int64) // limit
    at = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(column)]
    return [(a, b) for a, b in zip(at, at[1:]) if b > a]


def as_bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.string()).cast(pa.binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch],
           text: str) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Record batches cut as :func:`cuts` says, each with its texts."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        for a, b in cuts(column):
            yield batch.slice(a, b - a), as_bytes(column.slice(a, b - a))


def text_function(task: Callable, arrow: pa.DataType, returns: str) -> Callable:
    """A column function from ``task``, which maps a list of texts (UTF-8 bytes or
    None) to a list or array of results and gets a few megabytes at a time."""
    def run(column: pa.Array) -> pa.Array:
        out = [pa.array(task(as_bytes(column.slice(a, b - a))), arrow) for a, b in cuts(column)]
        return pa.concat_arrays(out) if out else pa.array([], arrow)

    function = F.arrow_udf(run, returns)
    return lambda column: function(F.col(column).cast("string"))


by_value(__name__)

"""SentencePiece encoding and decoding for BPE models with byte fallback.

Method: merge-type prefix table.  For every prefix of a word there is exactly
one token that its encoding can end with.  An automaton finds the tokens that
end at a position; the right one is compatible with the last token of the
prefix before it, that is, merging the two tokens' characters gives just these
two again.  Following the stored tokens backwards gives the ids.  Words recur,
so a worker keeps the ids of those it has met.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import sys
from array import array
from collections.abc import Sequence
from types import ModuleType

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import text_function
from marquee.shipping import by_value

SPACE = "▁"
#: Words of a generation; a worker keeps the ids of the last two.
KEPT_WORDS = 200_000


class PieceTable(dict):
    """Maps a word, without the space before it, to its ids as packed int32."""

    def __init__(self, model: bytes):
        super().__init__()
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.text, self.score, self.ids = [], {}, {}
        self.bytes = {}
        for i in range(vocabulary.vocab_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value] = i
                self.text.append(bytes([value]))
            elif vocabulary.is_control(i):
                self.text.append(b"")
            elif vocabulary.is_unknown(i):
                self.text.append(" ⁇ ".encode())
            else:
                self.text.append(piece.replace(SPACE, " ").encode())
                self.ids[piece] = i
                self.score[piece] = vocabulary.get_score(i)
        self.spaced = {i for p, i in self.ids.items() if p[0] == SPACE}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (self.ids[piece], len(piece)))
        self.automaton.make_automaton()
        self.piece = {i: p for p, i in self.ids.items()}
        self.size = {i: len(p) for i, p in self.piece.items()}
        self.older: dict[str, bytes] = {}
        self.unknown = re.compile("[^" + re.escape("".join(
            p for p in self.ids if len(p) == 1)) + "]")
        self.fits: dict[int, bool] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}

    def merge(self, text: str, steps: list | None = None) -> list[str]:
        """Merge characters by score, leftmost first among equals; ``steps`` gets the
        two parts of each merge."""
        part: list[str | None] = list(text)
        left, right = list(range(-1, len(part) - 1)), list(range(1, len(part) + 1))
        heap: list[tuple[float, int, int, str]] = []

        def offer(a, b):
            if a >= 0 and b < len(part) and (both := part[a] + part[b]) in self.score:
                heapq.heappush(heap, (-self.score[both], a, b, both))

        for i in range(len(part) - 1):
            offer(i, i + 1)
        while heap:
            _, a, b, both = heapq.heappop(heap)
            if part[a] is None or part[b] is None or right[a] != b or part[a] + part[b] != both:
                continue
            if steps is not None:
                steps.append((part[a], part[b]))
            part[a], part[b], right[a] = both, None, right[b]
            if right[b] < len(part):
                left[right[b]] = a
            offer(left[a], a)
            offer(a, right[a])
        return [p for p in part if p is not None]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that stand at a piece's start (0) or end (1) while its characters
        merge, each with the cost of the merge that ends it.  Empty if merging the
        characters doesn't make the piece."""
        if (piece, side) not in self.edges:
            parts, made, steps = [(piece, math.inf)], piece, []
            while len(made) > 1:
                if self.merge(made, steps) != [made]:
                    parts = []
                    break
                parts.append((steps[-1][side], -self.score[made]))
                made = steps[-1][side]
            self.edges[piece, side] = parts[::-1]
        return self.edges[piece, side]

    def _follows(self, first: int, second: int) -> bool:
        """Whether merging both pieces' characters gives the two pieces again: no
        merge across their border comes before those that change what stands there.
        0 stands for the start of the text."""
        before, piece = first and self.piece[first], self.piece[second]
        left = self._edge(before, 1) if before else [("", math.inf)]
        right = self._edge(piece, 0)
        i = j = 0
        fits = bool(left and right)
        while fits and before:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = -self.score.get(a + b, -math.inf)
            if across < a_ends and across <= b_ends and across < math.inf:
                fits = False
            elif a_ends == b_ends == math.inf:
                break
            elif a_ends <= b_ends:
                i += 1
            else:
                j += 1
        self.fits[first << 20 | second] = fits
        return fits

    def tokens(self, text: str) -> list[int]:
        """The ids of a text whose characters are all in the vocabulary."""
        last = [-1] * (len(text) + 1)
        last[0] = done = 0
        fits = self.fits.get
        # At each end the automaton names the longest token first.
        for end, (i, size) in self.automaton.iter(text):
            if end >= done:
                before = last[end + 1 - size]
                if before >= 0:
                    known = fits(before << 20 | i)
                    if known or (known is None and self._follows(before, i)):
                        last[end + 1] = i
                        done = end + 1
        out, end = [], len(text)
        while end:
            i = last[end]
            out.append(i)
            end -= self.size[i]
        out.reverse()
        return out

    def _encode(self, text: str) -> list[int]:
        """Ids of a text with spaces marked; unknown characters become bytes."""
        if self.unknown.search(text) is None:
            return self.tokens(text)
        out, at = [], 0
        for unknown in self.unknown.finditer(text):
            out += self.tokens(text[at:unknown.start()])
            out += [self.bytes[b] for b in unknown[0].encode()]
            at = unknown.end()
        return out + self.tokens(text[at:])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            # Words that recur are taken over when they are met again.
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = array("i", self._encode(SPACE + word)).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """Packed int32 ids of a whole text."""
        if not text:
            return b""
        split = text.decode().replace(SPACE, " ").split(" ")
        if "" not in split:
            return b"".join(map(self.__getitem__, split))
        # Several spaces in a row merge last, and only with each other.
        out, spaces, single = [], 0, np.int32(self.ids[SPACE]).tobytes()
        for word in [*split, None]:
            if word == "":
                spaces += 1
                continue
            ids = b"" if word is None else self[word]
            if spaces:
                if ids[:4] == single:
                    spaces, ids = spaces + 1, ids[4:]
                out.append(np.array([self.ids[p] for p in self.merge(SPACE * spaces)],
                                    dtype=np.int32).tobytes())
                spaces = 0
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ids: bytes that are no UTF-8 become U+FFFD each, and the
        space that encoding puts first goes."""
        data = b"".join(map(self.text.__getitem__, ids))
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = data.decode(errors="surrogateescape")
            text = re.sub("[\udc80-\udcff]", "�", text)
        first = next((i for i in ids if self.text[i]), None)
        return text[1:] if first in self.spaced else text


def _table(model: str) -> PieceTable:
    """The worker process's table of a model.

    Task code is shipped by value and forgets its globals after each task, so the
    table, with the words it has met, lives in a module of its own.
    """
    held = sys.modules.setdefault("marquee_piece_tables", ModuleType("marquee_piece_tables"))
    path = SparkFiles.get(model)
    if path not in vars(held):
        with open(path, "rb") as f:
            vars(held)[path] = PieceTable(f.read())
    return vars(held)[path]


def _ship(df: DataFrame, model: str) -> str:
    df.sparkSession.sparkContext.addFile(model)
    return os.path.basename(model)


def _lists(ids: list[bytes]) -> pa.Array:
    at = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def with_piece_ids(docs: DataFrame, model: str, text: str = "text",
                   into: str = "piece_ids") -> DataFrame:
    """Add the ids of each whole text as an array of ints, without begin or end ids.

    ``model`` is the path of a BPE model file with byte fallback and no text
    normalisation.  Null and empty texts have no ids.
    """
    name = _ship(docs, model)

    def task(texts: list[bytes | None]) -> pa.Array:
        table = _table(name)
        return _lists([table.encode(t) for t in texts])

    return docs.withColumn(into, text_function(task, pa.list_(pa.int32()), "array<int>")(text))


def with_pieces(docs: DataFrame, model: str, text: str = "text", ids: str = "piece_ids",
                decoded: str = "piece_text") -> DataFrame:
    """Add the ids of each whole text, and the text that these ids decode to.

    The same as :func:`with_piece_ids` and :func:`with_piece_text` in turn, but one
    Python worker does both, so a core holds one table instead of two.
    """
    name = _ship(docs, model)

    def task(texts: list[bytes | None]) -> pa.Array:
        table = _table(name)
        packed = [table.encode(t) for t in texts]
        back = pa.array([table.decode(array("i", i)) for i in packed], pa.string())
        return pa.StructArray.from_arrays([_lists(packed), back], ["ids", "text"])

    both = text_function(task, pa.struct([("ids", pa.list_(pa.int32())), ("text", pa.string())]),
                         "struct<ids: array<int>, text: string>")
    return docs.withColumn(ids, both(text)).withColumns(
        {decoded: F.col(ids)["text"], ids: F.col(ids)["ids"]})


def with_piece_text(rows: DataFrame, model: str, ids: str = "piece_ids",
                    into: str = "piece_text") -> DataFrame:
    """Add the text that an array of ids stands for; a null array gives an empty text."""
    name = _ship(rows, model)

    def decode(column: pa.Array) -> pa.Array:
        table = _table(name)
        return pa.array([table.decode(i.values.to_pylist() if i.is_valid else []) for i in column],
                        pa.string())

    return rows.withColumn(into, F.arrow_udf(decode, "string")(F.col(ids)))


def document_pieces(spark, data_dir: str, model: str | None = None) -> DataFrame:
    """Number and digest of all documents' ids, and the digest of the decoded text.

    ``model`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rows = with_pieces(docs, model)
    return rows.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256)
        .alias("ids_sha256"), F.sha2("piece_text", 256).alias("decoded_sha256"))


by_value(__name__)

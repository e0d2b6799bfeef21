"""Piece ids and texts against the sentencepiece library."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from marquee.llm.pieces import (PieceTable, document_pieces, with_piece_ids, with_piece_text,
                                with_pieces)

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def table():
    with open(MODEL, "rb") as f:
        return PieceTable(f.read())


def test_random_texts(library, table):
    r = random.Random(1)
    letters = " ▁  \n\tabcthe.éß한국漢😀\x00 　<s>0x41"
    for _ in range(5000):
        text = "".join(r.choice(letters) for _ in range(r.randint(0, 40)))
        text += " " * r.choice([0, 1, 2, 11, 17, 40]) + r.choice(["", "the", "internationalisation"])
        ids = np.frombuffer(table.encode(text.encode()), np.int32).tolist()
        assert ids == library.encode(text)
        assert table.decode(ids) == library.decode(ids)


def test_decoding_any_ids(library, table):
    r = random.Random(2)
    for _ in range(5000):
        ids = [r.choice([r.randrange(3, 259), r.randrange(0, 32000), r.randrange(131, 259)])
               for _ in range(r.randint(0, 9))]
        assert table.decode(ids) == library.decode(ids)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a" * 100_000), (4, "x " * 100_000), (4, " ")]
    docs = spark.createDataFrame(rows, "piece long, text string")
    got = with_piece_text(with_piece_ids(docs, MODEL), MODEL).collect()
    assert [x.piece_text for x in got] == [t or "" for _, t in rows]
    assert [len(x.piece_ids) for x in got][:2] == [0, 0]
    assert with_pieces(docs, MODEL).collect() == got
    assert with_pieces(docs.limit(0), MODEL).count() == 0


def test_landed_documents(spark, data_root, library):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()
    got = {x.doc_id: tuple(x)[1:] for x in document_pieces(spark, f"{data_root}/sf0.01").collect()}
    for d in docs:
        ids = library.encode(d.text or "")
        assert got[d.doc_id] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))

"""Piece encoding against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from lunchlens.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.read(MODEL)


def made_up_texts():
    """Random strings made up for the test, many of them odd: runs of spaces, rare letters, control characters."""
    rng = random.Random(3)
    odd = ["", " ", "   ", "a", "Hello  world", "\tx\n\n", "ﬁ ①é" * 5, "日本語テキスト 漢字", "a" * 3000, "1234567 12,5", "👩‍👩‍👧 x", "\0a", " " * 40 + "end"]
    mixed = ["".join(rng.choice("abc de ①é漢the ing\n") for _ in range(rng.randrange(60))) for _ in range(500)]
    return odd + mixed + ["".join(chr(rng.randrange(32, 0x3000)) for _ in range(50)).replace("▁", "") for _ in range(50)]


def test_ids_equal_the_library(spark, model, monkeypatch):
    monkeypatch.setattr(pieces, "INDEX_CHARACTERS", 300)
    monkeypatch.setattr(pieces, "MAX_CACHED", 50)
    expected = sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(made_up_texts())
    encoder = pieces.Encoder(model)
    for texts, wanted in ((made_up_texts(), expected), (made_up_texts()[::-1], expected[::-1])):  # again, with a part remembered
        ids, counts = encoder.encode(texts)
        assert counts.tolist() == [len(w) for w in wanted]
        assert ids.tolist() == [i for w in wanted for i in w]


def test_round_trip_of_a_table(spark, model):
    rows = [(i, t, "old") for i, t in enumerate(made_up_texts())] + [(-1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string").repartition(3)
    back = pieces.decode_ids(pieces.encode_text(docs, model), model)
    assert back.columns == ["doc_id", "text", "decoded", "token_ids"] or back.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert back.count() == len(rows)
    assert back.where(~F.col("decoded").eqNullSafe(F.col("text"))).count() == 0
    assert pieces.encode_text(docs.limit(0), model).count() == 0


def test_searches_find_every_place(model):
    text = "a banana▁▁ban" + "▁" * 17
    codes = pieces.np.array([ord(c) + 1 for c in text])
    found = {(int(i), model.pieces[k]) for i, k in zip(*pieces.find_pieces(codes, model.pieces), strict=True)}
    known = set(model.pieces)
    assert found == {(i, text[i:j]) for i in range(len(text)) for j in range(i + 1, len(text) + 1) if text[i:j] in known}

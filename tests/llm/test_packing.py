"""Packing against the tokenizer itself. All texts are made up for the test."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from lunchlens.llm.jobs import WORDS_FILE
from lunchlens.llm.packing import WordEncoder, fill_gaps, first_fit, pack_documents


def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORDS_FILE), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_the_tokenizers():
    rng, library = random.Random(1), Tokenizer.from_str(tokenizer())
    encoder = WordEncoder(Tokenizer.from_str(tokenizer()))
    library.encode_special_tokens = True
    texts = ["", "it's I'LL 12,50 €", "a\x1cb", "İstanbul ΑΣ", "́a x", "<|endoftext|> hi", "é É ŉ ſ × ÷", "x" * 5000]
    texts += ["".join(rng.choices("aB'stSlL 19,.é×÷\n\t\xa0ſÀ<|>_κ中", k=40)) for _ in range(2000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_first_fit_takes_the_first_bin_with_room():
    rng = random.Random(2)
    sizes = sorted((rng.randrange(1, 100) for _ in range(300)), reverse=True)
    room = [100] * len(sizes)
    for size, b in zip(sizes, first_fit(sizes, 100)):
        assert b == next(i for i, left in enumerate(room) if left >= size)
        room[b] -= size
    assert first_fit([], 100) == []


def test_only_powers_of_two_stay_short():
    rng = random.Random(3)
    for _ in range(200):
        sizes = [rng.randrange(1, 64) for _ in range(rng.randrange(1, 30))]
        bins = {}
        for item, b in enumerate(first_fit(sizes, 64)):
            bins.setdefault(b, []).append((item, 0, sizes[item]))
        full = fill_gaps(list(bins.values()), 64)
        assert all((n := sum(p[2] for p in pieces)) == 64 or n & (n - 1) == 0 for pieces in full)
        held = sorted((item, first + i) for pieces in full for item, first, n in pieces for i in range(n))
        assert held == [(item, i) for item, size in enumerate(sizes) for i in range(size)]


def test_every_token_lies_in_one_sequence(spark):
    rng, library = random.Random(4), Tokenizer.from_str(tokenizer())
    rows = [(i, " ".join(rng.choices(["kala", "Keitto", "ja", "42", "perunaa"], k=rng.choice([0, 1, 9, 60, 700])))) for i in range(60)]
    rows += [(100, None), (101, ""), (None, "nimetön"), (102, "sama"), (102, "sama")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, tokens string").repartition(3)
    pieces = pack_documents(docs, tokenizer(), length=128, group_bytes=20_000).collect()
    sequences, documents = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
        documents.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
    for places in sequences.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end == 128 or end & (end - 1) == 0
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        copies = sum(r == (doc_id, text) for r in rows)
        held = sorted(documents[doc_id], key=lambda piece: piece[0])
        assert {n for _, _, n in held} == {len(ids)}
        if copies == 1:
            assert [t for _, piece, _ in held for t in piece] == ids
        else:
            assert sum(len(piece) for _, piece, _ in held) == copies * len(ids)


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer()).count() == 0

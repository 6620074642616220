"""The n-gram join against all pairs compared one by one, over texts made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lunchlens.llm import ngram_join

SCHEMA = "doc_id long, text string, lang string"


def shingle_set(text, words):
    tokens = (text or "").encode().lower().split()
    if len(tokens) < words:
        return {tuple(tokens)} if tokens else set()
    return {tuple(tokens[i : i + words]) for i in range(len(tokens) - words + 1)}


def all_pairs(rows, words, percent):
    sets = {i: shingle_set(text, words) for i, text, _ in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def made_up_texts(seed, n):
    """Texts with copies that differ in a few words, so that many pairs lie close to the threshold."""
    rng = random.Random(seed)
    bases = [[f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 2, 5, 12, 14, 40, 90, 400]))] for _ in range(12)]
    rows = []
    for i in range(n):
        tokens = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5, 9])):
            tokens[rng.randrange(len(tokens))] = f"w{rng.randrange(300)}"
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(tokens), "en"))
    return rows


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, words, percent):
    rows = made_up_texts(words, 400) + [
        (1000, None, None), (1001, "", "en"), (1002, " \n ", "en"), (1003, "One Two", "en"),
        (1004, "one\ttwo", "de"), (1005, "É one two three", "fr"), (1006, "é one two three", "fr"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = ngram_join.similar_documents(docs, words, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == all_pairs(rows, words, percent)


def test_large_blocks_are_cut_without_losing_links(spark, monkeypatch):
    rows = made_up_texts(9, 250)
    monkeypatch.setattr(ngram_join, "TASK_NGRAMS", 2000)
    got = ngram_join.similar_documents(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == all_pairs(rows, 3, 90)


def test_empty_table_and_rows_without_id(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", "en"), (7, "a b c d e f", "en"), (7, "a b c d e f", "en"), (8, "A b c d e f", None)]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 2, 0), (7, 2, 7), (7, 2, 7), (8, 2, 7)]


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_documents_share_enough_of_the_sent_ngrams(spark, percent):
    rows = made_up_texts(percent, 150)
    batch = pa.RecordBatch.from_pylist([{"doc_id": i, "text": text} for i, text, _ in rows])
    sent = {i: set() for i, _, _ in rows}
    for part in ngram_join._first_ngrams(iter([batch]), 3, percent):
        for row in part.to_pylist():
            sent[row["doc_id"]].add(row["ngram"])
    sets = {i: shingle_set(text, 3) for i, text, _ in rows}
    sizes = spark.createDataFrame([(i, len(s)) for i, s in sets.items()], "doc_id long, size long")
    need = dict(sizes.select("doc_id", ngram_join.needed(F.col("size"), percent, ngram_join.LEFT_OUT)).collect())
    linked = 0
    for a in sets:
        for b in sets:
            # of documents with the same set only one sends anything
            if a < b and sent[a] and sent[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                linked += 1
                assert len(sent[a] & sent[b]) >= max(need[a], need[b]) >= 1
    assert linked > 20

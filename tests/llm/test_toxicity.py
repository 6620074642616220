"""The toxicity models over texts made up for the test."""

from __future__ import annotations

import random

import pytest

from lunchlens.llm import toxicity


def scores(docs, labels):
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 3 > 0"), labels.where("doc_id % 3 = 0"))
    return {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}


def test_scores_use_every_run_however_few_are_sent_to_the_tasks(spark, monkeypatch):
    rng = random.Random(3)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randrange(2, 8)))
    kinds = [[word("abcdeé") for _ in range(60)], [word("defghß") for _ in range(60)]]
    rows = [(i, " ".join(rng.choice(kinds[i % 2 if rng.random() < 0.6 else 0]) for _ in range(rng.randrange(1, 30))), i % 2) for i in range(150)]
    rows += [(900, None, None), (901, "", None), (902, "zzz unheard", None), (903, rows[1][1], None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(3).cache()
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "label")
    want = scores(docs, labels)
    assert len(want) == len(rows) and len(set(want.values())) > 100
    monkeypatch.setattr(toxicity, "MAX_RUNS", 40)
    assert scores(docs, labels) == pytest.approx(want, abs=1e-6)

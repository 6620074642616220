"""Models of text quality: what they promise, held-out accuracy, and missing labels."""

import math

import numpy as np
from pyspark.sql import functions as F

from lunchlens.llm import jobs
from lunchlens.llm.boosted_trees import fit_trees
from lunchlens.llm.jobs import fold_of
from lunchlens.llm.quality_grades import fit_grades, grade_documents
from lunchlens.llm.quality_rules import fit_quality_trees, judge_quality
from tests.conftest import data_dir


def table(spark, name, tables="sf0.01"):
    return spark.read.parquet(f"{data_dir(tables)}/{name}.parquet")


def test_trees_equal_a_plain_walk_and_stay_monotonic():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 3))
    y = (x[:, 0] + np.sin(3 * x[:, 1]) + rng.normal(size=3000) * 0.5 > 0).astype(float)
    model = fit_trees(x, y, np.array([1, 0, -1]))

    def walk(row):
        total = model.start
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        return 1 / (1 + math.exp(-total))

    assert np.allclose(model.probability(x[:200]), [walk(row) for row in x[:200]])
    assert np.mean((model.probability(x) > 0.5) == y) > 0.85
    steps = np.linspace(-4, 4, 200)
    for row in x[:20]:
        for feature, sign in ((0, 1), (2, -1)):
            line = np.repeat(row[None], 200, axis=0)
            line[:, feature] = steps
            assert (sign * np.diff(model.probability(line)) >= -1e-12).all()


def test_quality_verdicts_follow_the_fixed_rules(spark):
    rows = {r.doc_id: r for r in jobs.quality_verdicts(spark, data_dir("sf0.01")).collect()}
    texts = {r.doc_id: r.text or "" for r in table(spark, "documents").collect()}
    assert rows.keys() == texts.keys()
    for doc_id, r in rows.items():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
        assert r.n_symbols == sum(texts[doc_id].count(c) for c in "#*$%&|<>")


def test_grades_order_held_out_documents(spark):
    docs, labels = table(spark, "documents", "sf0.1"), table(spark, "labels", "sf0.1").where("quality IS NOT NULL")
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    graded = grade_documents(docs, fit_grades(docs, labels.where(fold_of() > 0), 2)).join(labels.where(fold_of() == 0), "doc_id").collect()
    grade = next(c for c in graded[0].asDict() if "expected" in c or c == "grade")
    good, bad = ([r[grade] for r in graded if r.label == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9


def test_without_labels_every_document_is_still_judged(spark):
    docs = spark.createDataFrame([(1, "kala"), (2, None), (2, ""), (None, "x")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert judge_quality(docs, fit_quality_trees(docs, none)).count() == 4
    graded = grade_documents(docs, fit_grades(docs, none.select("doc_id", F.col("quality").alias("label")), 3))
    assert graded.count() == 4 and grade_documents(docs.limit(0), fit_grades(docs, none.select("doc_id", F.col("quality").alias("label")), 3)).count() == 0


def test_toxic_documents_of_the_held_out_fold_are_found(spark):
    scores = jobs.toxicity_scores(spark, data_dir("sf0.1"))
    rows = scores.join(table(spark, "labels", "sf0.1").where("toxic IS NOT NULL"), "doc_id").where("held_out").collect()
    assert rows and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    # some texts without any telling word are labelled toxic as well, so not all can be found
    found, toxic = [r for r in rows if r.predicted], [r for r in rows if r.toxic]
    both = sum(r.toxic for r in found)
    assert both > 0.85 * len(found) and both > 0.5 * len(toxic)

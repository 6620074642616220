"""Hard negatives against all inner products, over small vectors made up for the test."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from lunchlens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>"


def plain(rows, every=3):
    rows = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.zeros((len(rows), max(len(r[2]) for r in rows)), "i8")
    for k, r in enumerate(rows):
        vectors[k, : len(r[2])] = [math.floor(256 * x) for x in r[2]]
    out = []
    for a in np.flatnonzero(ids % every == 0):
        score = vectors @ vectors[a]
        order = [x for x in np.lexsort((ids, -score)) if ids[x] != ids[a]]
        for p in [x for x in order if labels[x] == labels[a]][:5]:
            near = [x for x in order if labels[x] != labels[a] and 80 * score[p] <= 100 * score[x] <= 100 * score[p]][:5]
            out += [(ids[a], ids[p], k, ids[x], score[p], score[x]) for k, x in enumerate(near, 1)]
    return sorted(out)


def found(spark, rows, **options):
    table = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", cluster int").repartition(3)
    return sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") % 3 == 0, **options).collect())


def test_equals_all_inner_products(spark):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [x + rng.gauss(0, 0.3) for x in rng.choice(centres)]) for i in range(400)]
    rows += [(i, rng.randrange(3), [1.0, 1.0, 0.0, 0.0, 0.0, 0.0]) for i in range(400, 520)]  # ties
    rows += [(600, None, [1.0]), (603, 1, None), (606, 1, [math.nan]), (609, 1, [math.inf, 1.0]), (612, 1, [None]), (None, 1, [1.0])]
    rows += [(615, 1, [0.5, 2.0]), (618, 1, []), (621, 2, [0.0] * 6), (624, 2, [-3.0] * 6), (625, 1, [1e3] * 6)]
    want = plain(rows)
    assert len(want) > 2000
    assert found(spark, rows) == want
    assert found(spark, rows, first_round=30) == want  # in several rounds


def test_without_partners(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, 1, [1.0]), (2, 2, [1.0])]) == []
    assert found(spark, [(3, 1, [1.0]), (4, 2, [1.0])]) == []
    assert found(spark, [(3, 1, [1.0]), (4, 1, [1.0]), (5, 2, [0.9])]) == [(3, 4, 1, 5, 65536, 58880)]

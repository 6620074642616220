"""Word insights on small inputs. All words are made up for the test."""

import random

from lunchlens.plans.vocabulary import similar_words


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_words_equal_all_pairs(spark):
    rng = random.Random(1)
    make = lambda n: {"".join(rng.choices("aäb😀", k=rng.randrange(1, 7))) for _ in range(n)}
    words, known = make(150) | {"x" * 500, "qqqqq"}, make(60)
    words -= known
    want = set()
    for w in words:
        near = {s: edits(w, s) for s in known}
        least = min(near.values())
        want |= {(w, s, d) for s, d in near.items() if d == least <= 2}
    found = similar_words(
        spark.createDataFrame([(w,) for w in words] * 2, "word string"), spark.createDataFrame([(s,) for s in known], "surface string")
    )
    rows = found.select("word", "surface", "distance").collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    assert similar_words(spark.createDataFrame([("a",)], "word string"), spark.createDataFrame([], "surface string")).count() == 0

"""Fair restaurant scores against a direct solution of the same equations. All reviews are made up for the test."""

import random

import numpy as np
import pytest

from lunchlens.operators.fair_scores import fair_scores
from tests import small_tables as S

POINTS = {"like": 3, "neutral": 2, "dislike": 1}


def exact_scores(reviews):
    names, users = sorted({r[5] for r in reviews}), sorted({r[1] for r in reviews})
    rows = np.zeros((len(reviews) + len(users), len(names) + len(users)))
    for i, r in enumerate(reviews):
        rows[i, names.index(r[5])] = rows[i, len(names) + users.index(r[1])] = 1
    for i in range(len(users)):
        rows[len(reviews) + i, len(names) + i] = 5**0.5
    points = [POINTS[r[3]] for r in reviews] + [0] * len(users)
    return dict(zip(names, np.linalg.lstsq(rows, np.array(points), rcond=None)[0]))


def random_reviews(seed):
    """Strict and lenient users; one writes a third of all reviews, and two restaurants share no user with the others."""
    rng, rows = random.Random(seed), []
    for i in range(400):
        user = 1 if i % 3 == 0 else rng.randrange(2, 40)
        name = rng.choice(["far", "FAR"]) if user > 30 else f"place {min(int(rng.expovariate(0.4)), 9)}"
        reaction = rng.choice(["dislike", "dislike", "neutral"]) if user % 4 == 1 else rng.choice(["like", "like", "neutral", "dislike"])
        rows.append((i, user, 100, reaction, "2024-01-01 12:00:00", name))
    return rows


def scores_of(spark, rows, folder):
    return {r["restaurant_name"]: r for r in fair_scores(S.reviews(spark, rows), folder).collect()}


def test_fair_scores_equal_the_direct_solution(spark, scratch_dir):
    rows = random_reviews(3)
    got, want = scores_of(spark, rows, f"{scratch_dir}/a"), exact_scores(rows)
    assert {name: r["fair_score"] for name, r in got.items()} == pytest.approx(want, rel=1e-6)
    for name, r in got.items():
        points = [POINTS[x[3]] for x in rows if x[5] == name]
        assert (r["reviews"], r["plain_score"]) == (len(points), pytest.approx(np.mean(points)))
    swap = {"like": "dislike", "dislike": "like", "neutral": "neutral"}
    turned = scores_of(spark, [(*r[:3], swap[r[3]], *r[4:]) for r in rows], f"{scratch_dir}/b")
    assert {n: 4 - r["fair_score"] for n, r in turned.items()} == pytest.approx(want, rel=1e-6)


def test_fair_scores_of_only_likes_and_of_no_reviews(spark, scratch_dir):
    liked = scores_of(spark, [(*r[:3], "like", *r[4:]) for r in random_reviews(5)], f"{scratch_dir}/a")
    assert {r["fair_score"] for r in liked.values()} == {3.0}
    assert scores_of(spark, [], f"{scratch_dir}/b") == {}

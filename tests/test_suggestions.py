"""Suggestions for users with known tastes. Users, restaurants and reactions are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from lunchlens.plans.reviews import reviews_silver
from lunchlens.plans.suggestions import numbered, restaurant_suggestions, suggest
from tests.conftest import data_dir


@pytest.mark.parametrize("sizes", [(60, 60), (400, 25)])
def test_users_are_sent_to_restaurants_of_their_own_group(spark, scratch_dir, sizes):
    rng, rows, untried = random.Random(1), [], {}
    for group, n in enumerate(sizes):
        for user in range(n):
            own = [f"{group}-{i}" for i in range(10)]
            liked, disliked = rng.sample(own, 7), rng.sample([f"{1 - group}-{i}" for i in range(10)], 3)
            untried[1000 * group + user] = set(own) - set(liked)
            rows += [(1000 * group + user, r, 1.0) for r in liked] + [(1000 * group + user, r, -1.0) for r in disliked]
    found = suggest(spark.createDataFrame(rows, "user_id long, restaurant_name string, opinion double"), scratch_dir).collect()
    first = {r["user_id"]: r["restaurant_name"] for r in found if r["rank"] == 1}
    for group in range(2):
        hits = [first[u] in new for u, new in untried.items() if u // 1000 == group]
        assert sum(hits) >= 0.9 * len(hits)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_user_gets_ten_new_restaurants_or_all_that_are_left(spark, tables):
    name = F.lower(F.trim("restaurant_name"))
    tried = reviews_silver(spark, data_dir(tables)).select("user_id", name.alias("restaurant_name")).distinct().collect()
    places, visits, found = {r["restaurant_name"] for r in tried}, {}, {}
    for r in tried:
        visits.setdefault(r["user_id"], set()).add(r["restaurant_name"])
    for r in restaurant_suggestions(spark, data_dir(tables)).collect():
        found.setdefault(r["user_id"], []).append((r["rank"], r["restaurant_name"], -r["score"]))
    for user, seen in visits.items():
        ranks, names, scores = zip(*sorted(found[user])) if user in found else ((), (), ())
        assert list(ranks) == list(range(1, min(10, len(places - seen)) + 1))
        assert set(names) <= places - seen and len(set(names)) == len(names) and list(scores) == sorted(scores)


def test_numbers_have_no_gaps(spark, scratch_dir):
    rows = numbered(spark.range(5000).select((F.col("id") % 3000).alias("v")), "v", f"{scratch_dir}/parts").collect()
    assert sorted(r["number"] for r in rows) == list(range(3000))

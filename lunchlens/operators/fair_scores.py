"""Scoring restaurants while allowing for how lenient or strict each user is."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lunchlens.operators.ratings import rating_stats
from lunchlens.sources.tables import store_and_reload

# Holds leniencies near zero: a user's reviews are averaged as if there were five more that tell nothing.
UNTOLD_REVIEWS = 5
# Scores are done once no restaurant's reviews miss them by more than this on average.
CLOSE = 1e-9


def user_points(reviews: DataFrame) -> DataFrame:
    """Reviews and points (3 like, 2 neutral, 1 dislike) per restaurant and user, with the user's ``weight``."""
    counts = rating_stats(reviews, [F.col("restaurant_name"), F.col("user_id")], shares=False)
    points = 3 * F.col("positive_reviews") + 2 * F.col("neutral_reviews") + F.col("negative_reviews")
    weight = F.sum("total_reviews").over(Window.partitionBy("user_id")) + UNTOLD_REVIEWS
    return counts.select("restaurant_name", "user_id", F.col("total_reviews").alias("n"), points.alias("points"), weight.alias("weight"))


def through_users(pairs: DataFrame, scores: DataFrame, amount: Column) -> DataFrame:
    """``scores`` with ``shared``: each user's ``amount`` averaged over all restaurants, summed over a restaurant's reviews.

    A user has at most one row per restaurant in ``pairs``, however many reviews.
    """
    average = F.sum(amount).over(Window.partitionBy("user_id")) / F.col("weight")
    spread = pairs.join(scores, "restaurant_name").select("restaurant_name", (F.col("n") * average).alias("shared"))
    return scores.join(spread.groupBy("restaurant_name").agg(F.sum("shared").alias("shared")), "restaurant_name")


def fair_scores(reviews: DataFrame, folder: str) -> DataFrame:
    """Per restaurant, the score that explains its reviews best once every user has a leniency of their own.

    Scores a and leniencies b make the sum of (points - a - b)² over all reviews, plus ``UNTOLD_REVIEWS`` times the sum of b²
    over all users, least. The leniencies follow from the scores, so only these are searched for, by conjugate gradients from
    the plain means. Each step is one pass over the reviews counted by restaurant and user, and is stored in ``folder``.
    """
    pairs = store_and_reload(user_points(reviews), f"{folder}/user_points")
    sums = pairs.groupBy("restaurant_name").agg(F.sum("n").alias("reviews"), F.sum("points").alias("points_in_all"))
    plain = sums.select("restaurant_name", "reviews", (F.col("points_in_all") / F.col("reviews")).alias("plain_score"))
    start = through_users(pairs, plain, F.col("points") - F.col("n") * F.col("plain_score"))
    scores = start.select("*", F.col("plain_score").alias("fair_score"), (-F.col("shared")).alias("miss"), (-F.col("shared") / F.col("reviews")).alias("step"))
    scores = store_and_reload(scores.drop("shared"), f"{folder}/scores_0")
    squares = F.sum(F.col("miss") ** 2 / F.col("reviews"))
    left = scores.agg(squares).first()[0]
    for i in count(1):
        if scores.where(F.abs("miss") > CLOSE * F.col("reviews")).isEmpty():
            return scores.select("restaurant_name", "fair_score", "plain_score", "reviews")
        change = F.col("reviews") * F.col("step") - F.col("shared")
        tried = through_users(pairs, scores, F.col("n") * F.col("step")).withColumn("change", change).drop("shared")
        tried = store_and_reload(tried, f"{folder}/scores_{i}")
        length = left / tried.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        moved = tried.withColumns({"fair_score": F.col("fair_score") + length * F.col("step"), "miss": F.col("miss") - length * F.col("change")})
        before, left = left, moved.agg(squares).first()[0]
        scores = moved.withColumn("step", F.col("miss") / F.col("reviews") + left / before * F.col("step")).drop("change")

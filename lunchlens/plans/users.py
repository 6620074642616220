"""What the bot's users do: which restaurants they like together, how strictly they judge, and whether they keep reacting.

Jobs read ``reviews_bronze`` from ``tables_dir``. Each first reduces the reviews to one short
list per user, so that nothing later depends on how many reviews a user has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunchlens.functions.dates import utc_day
from lunchlens.functions.ratings import percent
from lunchlens.operators.fair_scores import fair_scores
from lunchlens.plans.reviews import CLEAN_REVIEWS_CTE, CURRENT_REVIEWS_CTE, reviews_clean, reviews_silver
from lunchlens.sources.storage import new_run_dir


def also_liked_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each restaurant, the others that its fans also like, most similar first.

    Users who like the same restaurants are counted together before pairs are made, so the
    pairs grow with the different tastes and not with the users.
    """
    likes = reviews_silver(spark, tables_dir).where("reaction_type = 'like'")
    tastes = likes.groupBy("user_id").agg(F.array_sort(F.collect_set("restaurant_name")).alias("liked"))
    tastes = tastes.groupBy("liked").agg(F.count(F.lit(1)).alias("users"))
    pairs = tastes.select("users", "liked", F.explode("liked").alias("restaurant_name"))
    pairs = pairs.select("users", "restaurant_name", F.explode("liked").alias("other_restaurant_name"))
    pairs = pairs.groupBy("restaurant_name", "other_restaurant_name").agg(F.sum("users").alias("common_users"))

    # a restaurant paired with itself tells its number of fans
    itself = F.when(F.col("restaurant_name") == F.col("other_restaurant_name"), F.col("common_users"))
    pairs = pairs.withColumn("_other_fans", F.max(itself).over(Window.partitionBy("other_restaurant_name")))
    pairs = pairs.withColumn("_fans", F.max(itself).over(Window.partitionBy("restaurant_name")))
    similarity = F.col("common_users") / (F.col("_fans") + F.col("_other_fans") - F.col("common_users"))
    closest = Window.partitionBy("restaurant_name").orderBy(F.desc("similarity"), "other_restaurant_name")
    return (
        pairs.where("restaurant_name <> other_restaurant_name")
        .select("restaurant_name", "other_restaurant_name", "common_users", similarity.alias("similarity"))
        .withColumn("rank", F.row_number().over(closest))
    )


def fair_restaurant_scores(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean points of each restaurant's reviews, plain and after allowing for how lenient or strict each user is."""
    return fair_scores(reviews_silver(spark, tables_dir), output_dir or new_run_dir(spark, "fair_scores"))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month in which users first reacted, how many of them react in each later month."""
    month = F.trunc(utc_day(F.col("created_at")), "month")
    users = reviews_clean(spark, tables_dir).groupBy("user_id").agg(F.collect_set(month).alias("months"))
    active = users.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    number = lambda c: F.year(c) * 12 + F.month(c)
    active = active.groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_after"))
    active = active.agg(F.count(F.lit(1)).alias("active_users"))
    first = F.max(F.when(F.col("months_after") == 0, F.col("active_users")))
    active = active.withColumn("cohort_users", first.over(Window.partitionBy("cohort_month")))
    return active.withColumn("retained_of_total", percent(F.col("active_users"), F.col("cohort_users")))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

ALSO_LIKED_RESTAURANTS_SQL = "WITH " + CURRENT_REVIEWS_CTE + """,
fans AS (SELECT DISTINCT user_id, restaurant_name FROM silver WHERE reaction_type = 'like'),
sizes AS (SELECT restaurant_name, count(*) AS n FROM fans GROUP BY restaurant_name),
pairs AS (
    SELECT a.restaurant_name, b.restaurant_name AS other_restaurant_name, count(*) AS common_users
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.restaurant_name <> b.restaurant_name
    GROUP BY ALL
),
scored AS (
    SELECT p.*, p.common_users / CAST(s.n + o.n - p.common_users AS DOUBLE) AS similarity
    FROM pairs p
    JOIN sizes s ON s.restaurant_name = p.restaurant_name
    JOIN sizes o ON o.restaurant_name = p.other_restaurant_name
)
SELECT *, CAST(row_number() OVER (
    PARTITION BY restaurant_name ORDER BY similarity DESC, other_restaurant_name) AS INTEGER) AS rank
FROM scored"""

USER_RETENTION_SQL = "WITH " + CLEAN_REVIEWS_CTE + """,
active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month FROM clean),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM active),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after,
       count(*) AS active_users, cohort_users, round(count(*) / CAST(cohort_users AS DOUBLE) * 100, 3) AS retained_of_total
FROM cohorts JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_users"""

"""Where each user might like to eat next, learned from all users' reactions."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunchlens.plans.reviews import reviews_silver
from lunchlens.sources.storage import new_run_dir
from lunchlens.sources.tables import store_and_reload

PARTS = 1024  # into which values are dealt to be numbered


def numbered(rows: DataFrame, column: str, folder: str) -> DataFrame:
    """Each distinct value of ``column`` with a ``number`` from 0 on, without gaps.

    Values are numbered within parts that a hash gives, each from where the part before it ends.
    """
    parts = rows.select(column).distinct().withColumn("_part", F.pmod(F.xxhash64(column), F.lit(PARTS)))
    parts = store_and_reload(parts.withColumn("_place", F.row_number().over(Window.partitionBy("_part").orderBy(column))), folder)
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_part", before.alias("_start"))  # one row per part
    return parts.join(F.broadcast(starts), "_part").select(column, (F.col("_start") + F.col("_place") - 1).cast("int").alias("number"))


def suggest(opinions: DataFrame, folder: str, k: int = 10, features: int = 8) -> DataFrame:
    """For each user, up to ``k`` restaurants without an opinion, likeliest to be liked first.

    ``opinions`` has one row per ``user_id`` and ``restaurant_name`` with an ``opinion`` from -1 to 1. Users and restaurants
    are described by ``features`` numbers each, fitted so that their product comes near the opinions (alternating least
    squares). Everyone is then offered enough restaurants that ``k`` new ones are among them.
    """
    users = store_and_reload(numbered(opinions, "user_id", f"{folder}/user-parts"), f"{folder}/users")
    places = store_and_reload(numbered(opinions, "restaurant_name", f"{folder}/place-parts"), f"{folder}/places")
    known = opinions.join(users.withColumnRenamed("number", "user"), "user_id").join(places.withColumnRenamed("number", "item"), "restaurant_name")
    known = store_and_reload(known.select("user", "item", F.col("opinion").cast("float").alias("opinion")), f"{folder}/known")
    tried = known.groupBy("user").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    if tried is None:
        return opinions.sparkSession.createDataFrame([], "user_id long, rank int, restaurant_name string, score double")
    model = ALS(userCol="user", itemCol="item", ratingCol="opinion", rank=features, maxIter=10, regParam=0.05, seed=1).fit(known)
    offered = model.recommendForAllUsers(tried + k).join(known.groupBy("user").agg(F.collect_set("item").alias("tried")), "user")
    new = offered.select("user", F.filter("recommendations", lambda r: ~F.array_contains("tried", r["item"])).alias("new"))
    # those that equal the last of the best stay too, as names decide between them
    new = new.withColumn("last", F.get(F.sort_array("new.rating", asc=False), F.lit(k - 1)))
    new = new.select("user", "last", F.explode("new").alias("r")).where("last IS NULL OR r.rating >= last")
    named = new.select("user", F.col("r.item").alias("item"), F.col("r.rating").cast("double").alias("score")).join(places.withColumnRenamed("number", "item"), "item")
    best = Window.partitionBy("user").orderBy(F.desc("score"), "restaurant_name")
    named = named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return named.join(users.withColumnRenamed("number", "user"), "user").select("user_id", "rank", "restaurant_name", "score")


def restaurant_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each user, the ten restaurants not yet tried that they would most likely enjoy.

    Names that differ only in case or in white space at their ends are one restaurant.
    """
    name = F.lower(F.regexp_replace("restaurant_name", r"(?U)^\s+|\s+$", ""))
    opinion = F.when(F.col("reaction_type") == "like", 1).when(F.col("reaction_type") == "dislike", -1).otherwise(0)
    opinions = reviews_silver(spark, tables_dir).groupBy("user_id", name.alias("restaurant_name")).agg(F.avg(opinion).alias("opinion"))
    folder = new_run_dir(spark, "restaurant_suggestions")
    return suggest(store_and_reload(opinions, f"{folder}/opinions"), folder)

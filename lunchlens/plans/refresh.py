"""The scheduled run: copy both sources into their histories, then refresh every reporting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lunchlens.operators.menu_reviews import daily_ratings_with_menu
from lunchlens.operators.menus import drop_incomplete, latest_menu_per_day
from lunchlens.plans.ingest import copy_menus, copy_reviews, menus_history, reviews_history
from lunchlens.plans.menus import refresh_menu_tables
from lunchlens.plans.reviews import refresh_review_tables
from lunchlens.sources.tables import read_table


def refresh_all(
    spark: SparkSession, tables_dir: str, reviews_path: str, menus_path: str, output_dir: str, publish_to: str | None = None
) -> DataFrame:
    """Append what the histories lack, refresh the review and menu tables, and return daily ratings with menus.

    ``tables_dir`` holds the source snapshots, the lexicon and the stop list; ``reviews_path`` and
    ``menus_path`` are the histories. The reporting tables are stored anew under ``output_dir`` and, with
    ``publish_to``, replace the earlier ones in that database. The returned rows come from the stored tables. A
    second run with the same snapshots returns the same rows.
    """
    read = lambda name: read_table(spark, tables_dir, name)
    copy_reviews(spark, read("user_reactions"), reviews_path)
    copy_menus(spark, read("menus"), menus_path)
    reviews = refresh_review_tables(reviews_history(spark, reviews_path), f"{output_dir}/reviews", publish_to)
    menus = refresh_menu_tables(menus_history(spark, menus_path), read("lemma_lexicon"), read("stop_words"), f"{output_dir}/menus", publish_to)
    daily = spark.read.parquet(reviews["restaurant_daily_stats"])
    return daily_ratings_with_menu(daily, latest_menu_per_day(drop_incomplete(spark.read.parquet(menus["usable_menus"]))))

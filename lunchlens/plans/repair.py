"""Mending the review history: misspelt reactions and restaurant names that differ only in case or unseen characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunchlens.functions.quality import review_rules
from lunchlens.operators import ratings
from lunchlens.operators.quality import rejected_rows
from lunchlens.plans.reviews import RESTAURANT_MONTHLY_STATS_SQL, refresh_review_tables
from lunchlens.sources.schemas import REVIEW_COLUMNS
from lunchlens.sources.storage import new_run_dir
from lunchlens.sources.tables import read_table, store_and_reload, write_new

UNSEEN = r"[\p{Z}\p{Cc}\p{Cf}]"  # spaces, controls and zero-width characters


def trim_unseen(text: Column) -> Column:
    """``text`` without the unseen characters at both ends."""
    return F.regexp_replace(text, rf"\A{UNSEEN}+|(?<!{UNSEEN}){UNSEEN}+\z", "")


def name_corrections(names: DataFrame) -> DataFrame:
    """For each ``restaurant_name`` that is not the usual way to write it, the ``usual_name``.

    Names that differ only in case are one restaurant; the form of most rows is the usual one, the least text among equals.
    """
    forms = names.where("restaurant_name IS NOT NULL").groupBy("restaurant_name").agg(F.count(F.lit(1)).alias("n"))
    usual = F.min(F.struct(-F.col("n"), "restaurant_name")).over(Window.partitionBy(F.lower("restaurant_name")))
    return forms.select("restaurant_name", usual["restaurant_name"].alias("usual_name")).where("restaurant_name != usual_name")


def mend_reviews(bronze: DataFrame, output_dir: str) -> DataFrame:
    """``bronze`` with reactions and restaurant names written the usual way; no row is added or lost.

    The corrections are stored as ``output_dir/name_corrections``: one row per unusual form, so that the join with the
    history needs no shuffle as long as Spark finds that table small.
    """
    trimmed = bronze.withColumns({"reaction_type": F.lower(trim_unseen(F.col("reaction_type"))), "restaurant_name": trim_unseen(F.col("restaurant_name"))})
    corrections = store_and_reload(name_corrections(trimmed), f"{output_dir}/name_corrections")
    mended = trimmed.join(corrections, "restaurant_name", "left")
    return mended.withColumn("restaurant_name", F.coalesce("usual_name", "restaurant_name")).select(*REVIEW_COLUMNS)


def repair_review_history(bronze: DataFrame, output_dir: str, publish_to: str | None = None) -> dict[str, str]:
    """Mend the history, set aside the rows beyond repair, and make the review tables from the rest.

    Stores ``reviews_quarantine`` (each with the rules it still fails) and the tables of ``refresh_review_tables``, among which
    ``reviews_clean`` is the mended history. Returns the paths by name.
    """
    mended = mend_reviews(bronze, output_dir)
    quarantine = f"{output_dir}/reviews_quarantine"
    write_new(rejected_rows(mended, review_rules(), REVIEW_COLUMNS), quarantine)
    return refresh_review_tables(mended, output_dir, publish_to) | {"reviews_quarantine": quarantine}


def review_history_repair(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the whole repair and return the restaurant monthly statistics of the mended history."""
    paths = repair_review_history(read_table(spark, tables_dir, "reviews_bronze"), output_dir or new_run_dir(spark, "review_repair"))
    return ratings.order_by_period(spark.read.parquet(paths["restaurant_monthly_stats"]))


# Reference SQL (DuckDB dialect) stating what the job above returns.

REVIEW_HISTORY_REPAIR_SQL = r"""
WITH trimmed AS (
    SELECT * REPLACE (
        lower(regexp_replace(reaction_type, '^[\p{Z}\p{Cc}\p{Cf}]+|[\p{Z}\p{Cc}\p{Cf}]+$', '', 'g')) AS reaction_type,
        regexp_replace(restaurant_name, '^[\p{Z}\p{Cc}\p{Cf}]+|[\p{Z}\p{Cc}\p{Cf}]+$', '', 'g') AS restaurant_name)
    FROM reviews_bronze
),
forms AS (SELECT restaurant_name, count(*) AS n FROM trimmed GROUP BY ALL),
usual AS (
    SELECT lower(restaurant_name) AS same, first(restaurant_name ORDER BY n DESC, restaurant_name) AS usual_name
    FROM forms GROUP BY ALL
),
mended AS (
    SELECT trimmed.* REPLACE (usual_name AS restaurant_name)
    FROM trimmed LEFT JOIN usual ON lower(trimmed.restaurant_name) = same
),""" + RESTAURANT_MONTHLY_STATS_SQL.removeprefix("WITH ").replace("reviews_bronze", "mended")

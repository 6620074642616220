"""Refresh jobs store their tables whole, and replace what readers see without changing stored files."""

from __future__ import annotations

import os

import pytest

from lunchlens.plans.menus import refresh_menu_tables
from lunchlens.plans.refresh import refresh_all
from lunchlens.plans.reviews import GOLD_TABLES, refresh_review_tables
from lunchlens.sources.history import append_versions
from lunchlens.sources.tables import register_view, write_new
from tests import small_tables as S


def test_a_refresh_leaves_only_its_own_tables(spark, scratch_dir):
    paths = refresh_review_tables(S.reviews(spark), f"{scratch_dir}/gold")
    assert set(paths) == {"reviews_clean", "review_rule_failures", "reviews_silver", *GOLD_TABLES} == set(os.listdir(f"{scratch_dir}/gold"))
    failures = {r["rule"]: r["failed_rows"] for r in spark.read.parquet(paths["review_rule_failures"]).collect()}
    assert failures == {"valid_id": 1, "valid_info": 2, "valid_review": 2}


def test_readers_of_a_published_table_see_the_newest_refresh_only(spark, scratch_dir):
    name = f"gold_{os.path.basename(scratch_dir).replace('-', '_')}"
    spark.sql(f"CREATE DATABASE {name}")
    first = refresh_review_tables(S.reviews(spark, S.REVIEW_ROWS[:4]), f"{scratch_dir}/monday", name)
    assert spark.table(f"{name}.reviews_silver").count() == 2
    refresh_review_tables(S.reviews(spark, S.REVIEW_ROWS[4:]), f"{scratch_dir}/tuesday", name)
    assert sorted(r["id"] for r in spark.table(f"{name}.reviews_silver").collect()) == [3, 4, 5]
    assert spark.read.parquet(first["reviews_silver"]).count() == 2


def test_new_tables_are_never_written_over(spark, scratch_dir):
    write_new(spark.range(3), f"{scratch_dir}/t")
    with pytest.raises(Exception):
        write_new(spark.range(5), f"{scratch_dir}/t")
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 3


def test_word_cloud_job_stores_all_its_tables(spark, scratch_dir):
    paths = refresh_menu_tables(S.menus(spark), S.lexicon(spark), S.stop_words(spark), f"{scratch_dir}/cloud")
    assert set(paths) == {
        "usable_menus", "tokenized_menus", "menu_word_frequencies", "vocabulary_size", "word_cloud_weights", "top_words_per_restaurant"
    }
    assert spark.read.parquet(paths["vocabulary_size"]).first()["vocabulary_size"] == 10


def test_a_whole_run_copies_what_is_new_and_reports_it(spark, scratch_dir):
    source, reviews, menus = f"{scratch_dir}/source", f"{scratch_dir}/reviews", f"{scratch_dir}/menus"
    for name, rows in {"user_reactions": S.reviews(spark), "menus": S.menus(spark), "lemma_lexicon": S.lexicon(spark), "stop_words": S.stop_words(spark)}.items():
        rows.write.parquet(f"{source}/{name}.parquet")
    append_versions(S.reviews(spark, S.REVIEW_ROWS[:2]), reviews, "first")
    append_versions(S.menus(spark, S.MENU_ROWS[:1]), menus, "first")
    runs = [refresh_all(spark, source, reviews, menus, f"{scratch_dir}/run-{k}").collect() for k in range(2)]
    assert sorted(runs[0]) == sorted(runs[1])
    got = {(r["restaurant_name"], str(r["date"])): (r["total_reviews"], r["menu_id"]) for r in runs[0]}
    assert got == {
        ("sulo", "2024-01-01"): (3, 1), ("old mill", "2024-02-29"): (1, 6), ("old mill", "2023-12-15"): (1, None),
    }


def test_sql_reads_a_view_by_its_name(spark):
    register_view(S.reviews(spark), "todays_reviews")
    assert spark.sql("SELECT count(*) AS n FROM todays_reviews WHERE reaction_type = 'like'").first()["n"] == 7

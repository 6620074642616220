"""Physical plans stay in the JVM, avoid cartesian products and use the intended operators."""

from __future__ import annotations

import contextlib
import io

import pytest
from lunchlens.plans import menus as M
from lunchlens.plans import reviews as R
from lunchlens.plans.suggestions import suggest
from tests.conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_offers_stay_together_until_those_a_user_has_tried_are_gone(spark, scratch_dir):
    opinions = spark.createDataFrame([(u, f"r{(u + i) % 9}", 1.0) for u in range(9) for i in range(4)], "user_id long, restaurant_name string, opinion double")
    assert "LeftAnti" not in plan_of(suggest(opinions, scratch_dir))


def test_version_counts_send_each_review_once(spark):
    plan = plan_of(R.review_version_counts(spark, data_dir("sf0.001")))
    tree = plan[: plan.index("\n\n")]
    assert tree.count("Exchange") == 1 and "Expand" not in tree


def test_top_words_limit_each_group_before_the_shuffle(spark):
    plan = plan_of(M.top_words_per_restaurant(spark, data_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


def test_latest_version_aggregates_partially_before_the_shuffle(spark):
    plan = plan_of(R.reviews_silver(spark, data_dir("sf0.001")))
    assert "partial_max" in plan


def test_menu_filter_reaches_the_scan(spark):
    plan = plan_of(M.usable_menus(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(menu_raw), Not(EqualTo(menu_raw,))" in plan


def test_statistics_read_only_review_columns(spark):
    plan = plan_of(R.total_yearly_stats(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:bigint,user_id:bigint,message_id:bigint,reaction_type:string,created_at:timestamp,restaurant_name:string>" in plan


def test_copy_run_reads_only_the_key_columns_of_the_history(spark):
    from lunchlens.plans.ingest import new_review_versions

    plan = plan_of(new_review_versions(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:bigint,created_at:timestamp>" in plan


def test_word_lists_regroup_without_the_menu_text(spark):
    lines = plan_of(M.tokenized_menus(spark, data_dir("sf0.001"))).splitlines()
    starts = [i for i, line in enumerate(lines) if line.startswith("(") and line.endswith("ObjectHashAggregate")]
    keys = [next(line for line in lines[i:] if line.startswith("Keys")) for i in starts]
    assert keys and all("_row_xx" in k and "menu_raw" not in k for k in keys)

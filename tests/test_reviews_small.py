"""Review validation, current state and statistics on a hand-sized table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lunchlens.functions.quality import review_rules
from lunchlens.operators import ratings
from lunchlens.operators.changes import mark_deletes, superseded_rows, visible_rows
from lunchlens.operators.quality import rejected_rows, rule_failure_counts
from lunchlens.plans.reviews import clean_reviews, current_reviews, review_reaction_changes
from tests import small_tables as S


def test_rules_drop_failing_rows_and_count_each_rule(spark):
    df = S.reviews(spark)
    assert clean_reviews(df).count() == 7
    counts = {r["rule"]: (r["failed_rows"], r["total_rows"]) for r in rule_failure_counts(df, review_rules()).collect()}
    assert counts == {"valid_id": (1, 12), "valid_info": (2, 12), "valid_review": (2, 12)}


def test_rejected_rows_name_every_failed_rule_and_complete_the_clean_rows(spark):
    df = S.reviews(spark)
    rejected = rejected_rows(df, review_rules()).collect()
    assert len(rejected) + clean_reviews(df).count() == df.count()
    by_user = {r["user_id"]: r["failed_rules"] for r in rejected}
    assert by_user[14] == ["valid_id"]
    assert by_user[None] == ["valid_info"]
    assert by_user[15] == ["valid_review"]


def test_current_state_keeps_latest_valid_version(spark):
    silver = current_reviews(clean_reviews(S.reviews(spark)))
    got = {r["id"]: r["reaction_type"] for r in silver.collect()}
    assert got == {1: "dislike", 2: "like", 3: "neutral", 4: "like", 5: "like"}


def test_ties_on_the_stamp_go_to_the_greatest_remaining_columns(spark):
    rows = [
        (9, 1, 1, "like", "2024-05-01 10:00:00", "a"),
        (9, 1, 1, "dislike", "2024-05-01 10:00:00", "a"),
        (9, 1, 1, "like", "2024-05-01 10:00:00", "a"),  # exact copy
    ]
    silver = current_reviews(S.reviews(spark, rows)).collect()
    assert [(r["id"], r["reaction_type"]) for r in silver] == [(9, "like")]


def test_superseded_rows_exclude_copies_of_the_winner(spark):
    rows = [*S.REVIEW_ROWS, (3, 12, 100, "neutral", "2024-01-01 12:00:00", "sulo")]  # copy of a winner
    clean = clean_reviews(S.reviews(spark, rows))
    lost = superseded_rows(clean, current_reviews(clean), ["id"], "created_at").collect()
    assert sorted((r["id"], r["reaction_type"]) for r in lost) == [(1, "like"), (4, "dislike")]
    assert {r["id"]: r["winner_created_at"].date() for r in lost} == {1: dt.date(2024, 1, 1), 4: dt.date(2024, 2, 29)}


def test_deleted_winner_hides_the_key_and_older_rows_do_not_revive_it(spark):
    silver = current_reviews(clean_reviews(S.reviews(spark)))
    state = mark_deletes(silver, F.col("reaction_type") == "dislike")
    assert sorted(r["id"] for r in visible_rows(state).collect()) == [2, 3, 4, 5]
    assert sorted(r["id"] for r in visible_rows(mark_deletes(silver)).collect()) == [1, 2, 3, 4, 5]


def test_daily_counts_follow_the_latest_version(spark):
    silver = current_reviews(clean_reviews(S.reviews(spark)))
    daily = {
        (r["restaurant_name"], r["date"].isoformat()): (
            r["positive_reviews"], r["neutral_reviews"], r["negative_reviews"], r["total_reviews"]
        )
        for r in ratings.restaurant_daily(silver).collect()
    }
    assert daily == {
        ("old mill", "2023-12-15"): (1, 0, 0, 1),
        ("sulo", "2024-01-01"): (1, 1, 1, 3),
        ("old mill", "2024-02-29"): (1, 0, 0, 1),
    }


def test_monthly_shares_are_rounded_and_need_not_sum_to_100(spark):
    silver = current_reviews(clean_reviews(S.reviews(spark)))
    monthly = ratings.order_by_period(ratings.restaurant_monthly(silver)).collect()
    assert [(r["year"], r["month"]) for r in monthly] == [(2023, 12), (2024, 1), (2024, 2)]
    sulo = [r for r in monthly if r["restaurant_name"] == "sulo"][0]
    assert (sulo["positives_of_total"], sulo["neutrals_of_total"], sulo["negatives_of_total"]) == (33.333,) * 3


def test_yearly_totals(spark):
    silver = current_reviews(clean_reviews(S.reviews(spark)))
    yearly = [tuple(r) for r in ratings.order_by_period(ratings.total_yearly(silver)).collect()]
    assert yearly == [(2023, 1, 0, 0, 1, 100.0, 0.0, 0.0), (2024, 2, 1, 1, 4, 50.0, 25.0, 25.0)]


def test_detail_puts_name_before_time_and_adds_calendar_parts(spark):
    silver = current_reviews(clean_reviews(S.reviews(spark)))
    detail = ratings.gold_detail(silver)
    assert detail.columns == [
        "id", "user_id", "message_id", "reaction_type", "restaurant_name", "created_at", "year", "month", "day"
    ]
    one = detail.where("id = 1").first()
    assert (one["year"], one["month"], one["day"]) == (2024, 1, 1)


def test_calendar_parts_do_not_follow_the_session_time_zone(spark):
    silver = current_reviews(clean_reviews(S.reviews(spark)))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        one = ratings.gold_detail(silver).where("id = 1").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (one["year"], one["month"], one["day"]) == (2024, 1, 1)


def test_single_rules_as_filters(spark):
    from lunchlens.operators.quality import expect_valid_id, expect_valid_info, expect_valid_review

    df = S.reviews(spark)
    assert expect_valid_id(df).count() == 11
    assert expect_valid_info(df).count() == 10
    assert expect_valid_review(df).count() == 10
    assert expect_valid_review(df, ["LIKE"]).count() == 1


def test_reaction_changes_skip_invalid_versions_and_copies(spark, scratch_dir):
    rows = [
        (1, 10, 100, "like", "2024-01-01 10:00:00", "sulo"),
        (1, 10, 100, "LIKE", "2024-01-02 10:00:00", "sulo"),  # invalid
        (1, 10, 100, "like", "2024-01-03 10:00:00", "sulo"),
        (1, 10, 100, "dislike", "2024-01-04 10:00:00", "sulo"),
        (1, 10, 100, "dislike", "2024-01-04 10:00:00", "sulo"),  # an exact copy
        (1, 10, 100, "like", "2024-01-05 10:00:00", "sulo"),
        (2, 11, 100, "neutral", "2024-01-01 10:00:00", "sulo"),
        (3, 11, 100, "like", "2024-01-01 10:00:00", "sulo"),  # a tie, told apart by user
        (3, 12, 100, "dislike", "2024-01-01 10:00:00", "sulo"),
    ]
    S.reviews(spark, rows).write.parquet(f"{scratch_dir}/reviews_bronze.parquet")
    got = review_reaction_changes(spark, scratch_dir).orderBy("id", "change_number").drop("previous_created_at", "created_at")
    assert [tuple(r) for r in got.collect()] == [(1, 1, "like", "dislike"), (1, 2, "dislike", "like"), (3, 1, "like", "dislike")]


def test_vocabulary_estimate_is_exact_for_small_groups(spark):
    from lunchlens.operators.words import restaurant_vocabulary_estimate

    words = [(f"r{n}-{k}", f"w{k}-{i}") for n in (1, 19) for k in range(200) for i in range(n)] + [("none", None)]
    df = spark.createDataFrame(words, "restaurant_name string, word string")
    got = {r[0]: r[1] for r in restaurant_vocabulary_estimate(df).collect()}
    assert got == {name: int(name[1:].split("-")[0]) if name != "none" else 0 for name, _ in words}

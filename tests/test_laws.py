"""Relations between jobs that must hold on the real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from lunchlens.plans import menus as M
from lunchlens.plans import reviews as R
from lunchlens.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def test_clean_and_rejected_rows_partition_the_history(spark, tables):
    bronze = spark.read.parquet(f"{tables}/reviews_bronze.parquet").count()
    assert R.reviews_clean(spark, tables).count() + R.reviews_rejected(spark, tables).count() == bronze


def test_monthly_counts_add_up_to_yearly(spark, tables):
    monthly = R.restaurant_monthly_stats(spark, tables).groupBy("restaurant_name", "year").agg(
        *[F.sum(c).alias(c) for c in ("positive_reviews", "neutral_reviews", "negative_reviews", "total_reviews")]
    )
    yearly = R.restaurant_yearly_stats(spark, tables).select(*monthly.columns)
    assert monthly.exceptAll(yearly).count() == 0 and yearly.exceptAll(monthly).count() == 0


def test_frequencies_add_up_to_word_counts(spark, tables):
    sums = M.menu_word_frequencies(spark, tables).groupBy("restaurant_name").agg(F.sum("frequency").alias("n"))
    sizes = M.restaurant_vocabulary_size(spark, tables).where("word_count > 0")
    joined = sizes.join(sums, "restaurant_name", "full")
    assert joined.where("n IS NULL OR word_count IS NULL OR n <> word_count").count() == 0


def test_estimates_stay_within_five_percent(spark, tables):
    exact = M.vocabulary_size(spark, tables).first()["vocabulary_size"]
    estimate = M.vocabulary_size_approx(spark, tables).first()["vocabulary_size_estimate"]
    assert abs(estimate - exact) <= 0.05 * exact
    per = M.restaurant_vocabulary_size(spark, tables).join(M.restaurant_vocabulary_size_approx(spark, tables), "restaurant_name")
    assert per.where("abs(distinct_words_estimate - distinct_words) > 0.05 * distinct_words").count() == 0


def test_approximate_top_words_meet_their_error_bounds(spark, tables):
    exact = M.top_words_per_restaurant(spark, tables).select("restaurant_name", "word", "frequency")
    approx = M.top_words_approx(spark, tables)
    joined = approx.join(exact, ["restaurant_name", "word"], "left")
    assert joined.where("frequency IS NULL OR frequency_estimate <> frequency").count() == 0


def test_model_pipeline_with_lexicon_model_equals_lexicon_pipeline(spark, tables):
    stops = {r["word"] for r in read_table(spark, tables, "stop_words").collect()}
    lemmas = {r["surface"]: r["lemma"].lower() for r in read_table(spark, tables, "lemma_lexicon").where("lemma IS NOT NULL").collect()}

    def lexicon_model():
        return lambda text: [lemmas.get(w, w) for w in text.split(" ") if w and w not in stops and not w.isdecimal()]

    model = M.model_word_frequencies(spark, tables, lexicon_model)
    lexicon = M.top_words_per_restaurant(spark, tables)
    assert model.exceptAll(lexicon).count() == 0 and lexicon.exceptAll(model).count() == 0


def test_superseded_and_current_rows_cover_the_valid_rows(spark, tables):
    valid = R.reviews_clean(spark, tables)
    current = R.reviews_silver(spark, tables)
    superseded = R.superseded_reviews(spark, tables)
    copies_of_winners = valid.join(current, valid.columns, "left_semi").count() - current.count()
    assert superseded.count() + current.count() == valid.count() - copies_of_winners


def test_null_safe_new_versions_are_exhausted_after_one_copy(spark, tables):
    from lunchlens.plans.ingest import REVIEW_VERSION_KEY
    from lunchlens.sources.history import new_versions

    source = spark.read.parquet(f"{tables}/user_reactions.parquet")
    history = spark.read.parquet(f"{tables}/reviews_bronze.parquet")
    fresh = new_versions(source, history, REVIEW_VERSION_KEY, null_safe=True)
    assert new_versions(source, history.unionByName(fresh), REVIEW_VERSION_KEY, null_safe=True).count() == 0


def test_deletes_remove_exactly_the_keys_whose_winner_meets_the_condition(spark, tables):
    condition = F.col("reaction_type") == "dislike"
    kept = R.apply_review_deletes(spark, tables, delete_when=condition)
    current = R.reviews_silver(spark, tables)
    assert kept.exceptAll(current.where(~condition)).count() == 0
    assert current.where(~condition).exceptAll(kept).count() == 0


def test_observed_rule_failures_equal_the_one_pass_aggregate(spark, tables):
    from lunchlens.functions.quality import review_rules
    from lunchlens.operators.quality import rule_failure_counts

    observed = R.review_rule_failures(spark, tables)
    counted = rule_failure_counts(spark.read.parquet(f"{tables}/reviews_bronze.parquet"), review_rules())
    assert observed.exceptAll(counted).count() == 0 and counted.exceptAll(observed).count() == 0


def test_rating_trend_repeats_monthly_shares_and_starts_without_a_previous_month(spark, tables):
    trend = R.restaurant_rating_trend(spark, tables)
    monthly = R.restaurant_monthly_stats(spark, tables)
    shares = ["restaurant_name", "year", "month", "positives_of_total", "neutrals_of_total", "negatives_of_total"]
    assert trend.select(*shares).exceptAll(monthly.select(*shares)).count() == 0
    firsts = trend.groupBy("restaurant_name").agg(F.min(F.col("year") * 100 + F.col("month")).alias("first"))
    first_rows = trend.join(firsts, "restaurant_name").where(F.col("year") * 100 + F.col("month") == F.col("first"))
    assert first_rows.where("previous_year IS NOT NULL OR positives_change IS NOT NULL").count() == 0
    assert trend.where("previous_year IS NULL").count() == firsts.count()

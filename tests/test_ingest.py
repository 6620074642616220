"""Copy runs into an append-only history on hand-sized inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lunchlens.plans.ingest import REVIEW_VERSION_KEY, copy_reviews, reviews_history
from lunchlens.sources.history import new_versions
from lunchlens.sources.jdbc import jdbc_options, jdbc_url
from tests import small_tables as S


def test_copy_creates_history_then_adds_only_null_key_rows_again(spark, scratch_dir):
    history = f"{scratch_dir}/reviews_bronze"
    source = S.reviews(spark)
    copy_reviews(spark, source, history)
    assert reviews_history(spark, history).count() == 12
    copy_reviews(spark, source, history)
    assert reviews_history(spark, history).count() == 14


def test_null_safe_match_stops_re_adding_rows(spark):
    source = S.reviews(spark)
    assert new_versions(source, source, REVIEW_VERSION_KEY, null_safe=True).count() == 0
    assert new_versions(source, source, REVIEW_VERSION_KEY).count() == 2


def test_edit_in_place_is_not_copied(spark):
    history = S.reviews(spark)
    edited = S.reviews(spark, [(3, 12, 100, "like", "2024-01-01 12:00:00", "sulo")])
    assert new_versions(edited, history, REVIEW_VERSION_KEY).count() == 0


def test_interrupted_copy_appends_nothing(spark, scratch_dir):
    history = f"{scratch_dir}/reviews_bronze"
    copy_reviews(spark, S.reviews(spark), history)
    more = S.reviews(spark, [(20 + i, 1, 1, "like", f"2024-03-0{i + 1} 10:00:00", "a") for i in range(5)])
    failing = more.withColumn(
        "user_id", F.when(F.col("id") == 24, F.raise_error(F.lit("lost executor"))).otherwise(F.col("user_id"))
    )
    with pytest.raises(Exception):
        copy_reviews(spark, failing, history)
    assert reviews_history(spark, history).count() == 12
    copy_reviews(spark, more, history)
    assert reviews_history(spark, history).count() == 17


def test_jdbc_options_split_the_read_into_ranges():
    url = jdbc_url("db.example", 5432, "lunch")
    assert url == "jdbc:postgresql://db.example:5432/lunch"
    opts = jdbc_options(url, "public.user_reactions", partition_column="id", lower_bound=1, upper_bound=1000, num_partitions=8)
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("id", "1", "1000", "8")
    with pytest.raises(ValueError):
        jdbc_options(url, "t", partition_column="id")


def test_catalog_table_is_created_once(spark, scratch_dir):
    from lunchlens.sources.schemas import REVIEW_SCHEMA
    from lunchlens.sources.tables import ensure_table

    ensure_table(spark, "reviews_history_test", REVIEW_SCHEMA, f"{scratch_dir}/reviews_history_test")
    S.reviews(spark).write.mode("append").insertInto("reviews_history_test")
    ensure_table(spark, "reviews_history_test", REVIEW_SCHEMA, f"{scratch_dir}/reviews_history_test")
    assert spark.table("reviews_history_test").count() == 12
    assert spark.table("reviews_history_test").schema == REVIEW_SCHEMA
    spark.sql("DROP TABLE reviews_history_test")


def test_jdbc_extraction_reads_in_ranges_between_the_key_bounds(spark, scratch_dir, monkeypatch):
    from lunchlens.plans import ingest
    from lunchlens.sources.schemas import REVIEW_SCHEMA

    source = S.reviews(spark)
    calls = {}

    def fake_bounds(spark_, column, **connection):
        calls["bounds"] = (column, connection["table"])
        return 1, 8

    def fake_read(spark_, schema, **options):
        calls["read"] = options
        return source

    monkeypatch.setattr(ingest, "key_bounds", fake_bounds)
    monkeypatch.setattr(ingest, "read_jdbc", fake_read)
    stored = ingest.extract_jdbc_table(
        spark, REVIEW_SCHEMA, f"{scratch_dir}/snapshot", num_partitions=6, url="jdbc:postgresql://db.example:5432/lunch", table="t"
    )
    assert calls["bounds"] == ("id", "t")
    opts = calls["read"]
    assert (opts["partition_column"], opts["lower_bound"], opts["upper_bound"]) == ("id", 1, 8)
    assert opts["num_partitions"] == 6
    assert stored.count() == 12 and stored.schema == REVIEW_SCHEMA

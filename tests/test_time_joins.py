"""Joins on time against hand-written values. Names and rows are made up for the test."""

from lunchlens.operators.time_joins import newest_before
from lunchlens.plans.data_quality import menu_outages
from lunchlens.plans.reviews import ratings_as_known
from tests import small_tables as S


def stored(scratch_dir, **tables):
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_the_newest_stamp_may_be_months_old(spark):
    versions = spark.createDataFrame([("a", S.ts("2024-01-31 23:00:00")), ("a", S.ts("2024-03-05 10:00:00")), (None, S.ts("2024-01-01 00:00:00"))], "name string, stamp timestamp")
    times = ["2024-01-31 22:59:59", "2024-01-31 23:00:00", "2024-03-05 09:59:59", "2024-03-05 10:00:00", "2030-01-01 00:00:00"]
    rows = spark.createDataFrame([("a", S.ts(t)) for t in times] + [("b", S.ts(times[1])), (None, S.ts(times[1])), ("a", None)], "name string, at timestamp")
    found = newest_before(rows, versions, "name", "at", "stamp")
    got = sorted((str(r["name"]), str(r["at"]), str(r["stamp"])[:10]) for r in found.collect())
    stamps = ["None", "2024-01-31", "2024-01-31", "2024-03-05", "2024-03-05"]
    assert [s for n, at, s in got if n == "a" and at != "None"] == stamps
    assert len(got) == 8 and all(s == "None" for n, at, s in got if n != "a" or at == "None")


def test_a_review_counts_where_it_stood_at_each_months_end(spark, scratch_dir):
    reviews = [
        (1, 10, 100, "like", "2024-01-10 12:00:00", "sulo"),
        (1, 10, 100, "dislike", "2024-03-02 12:00:00", "sulo"),  # edited in March
        (2, 11, 100, "neutral", "2024-02-10 12:00:00", "sulo"),
    ]
    got = ratings_as_known(spark, stored(scratch_dir, reviews_bronze=S.reviews(spark, reviews))).collect()
    counts = {(r["month"].month, r["known_month"].month): (r["positive_reviews"], r["neutral_reviews"], r["negative_reviews"], r["total_reviews"]) for r in got}
    assert counts == {(1, 1): (1, 0, 0, 1), (1, 2): (1, 0, 0, 1), (2, 2): (0, 1, 0, 1), (2, 3): (0, 1, 0, 1), (3, 3): (0, 0, 1, 1)}


def test_workdays_without_a_menu(spark, scratch_dir):
    menu = lambda i, date, name, text="Keitto": (i, date, text, name, f"{date} 08:00:00")
    rows = [
        menu(1, "2024-01-04", "sulo"), menu(2, "2024-01-05", "sulo"), menu(3, "2024-01-08", "sulo"),  # a weekend is no gap
        menu(4, "2024-01-09", "sulo", "SULJETTU"), menu(5, "2024-01-11", "sulo"), menu(6, "2024-01-15", "mill"),
    ]
    found = menu_outages(spark, stored(scratch_dir, menus_bronze=S.menus(spark, rows))).collect()
    got = sorted((r["restaurant_name"], r["first_missing"].day, r["last_missing"].day, *r[3:]) for r in found)
    assert got == [("sulo", 9, 10, 2, 1, False), ("sulo", 12, 15, 2, 0, True)]

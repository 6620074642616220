"""Rating levels, menu edits and the history repair against plain Python versions. All rows are made up for the test."""

import datetime as dt
import random
from collections import Counter

from lunchlens.functions.quality import review_rules
from lunchlens.operators.levels import rating_levels
from lunchlens.operators.quality import apply_expectations
from lunchlens.plans.repair import mend_reviews, repair_review_history
from lunchlens.plans.reviews import rating_change_points
from lunchlens.plans.vocabulary import menu_edits
from lunchlens.sources.schemas import REVIEW_COLUMNS
from tests import small_tables as S


def stored(scratch_dir, **tables):
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def levels_of(days):
    """``days``: (date, likes, reviews), sorted. Splits by trying every day."""
    n, p = sum(d[2] for d in days), sum(d[1] for d in days)
    tries = [(n * sum(d[1] for d in days[:i]) - p * sum(d[2] for d in days[:i])) ** 2 for i in range(1, len(days))]
    best = max(tries, default=0)
    if best > 0 and 100 * best >= 185 * n * p * (n - p):
        at = tries.index(best) + 1
        return levels_of(days[:at]) + levels_of(days[at:])
    return [(days[0][0], days[-1][0], p, n)]


def test_rating_levels_equal_a_search_of_every_day(spark):
    rng, rows, want = random.Random(4), [], []
    for name in ["sulo", "SULO", "mill", "one day", "all liked", "huge"]:
        days = []
        for i in range(1 if name == "one day" else 60):
            n = rng.randrange(1, 9) * (10**8 if name == "huge" else 1)
            share = 1 if name == "all liked" else rng.choice([0.1, 0.2]) if i < 25 else rng.choice([0.5, 0.9])
            days.append((dt.date(2024, 1, 1) + dt.timedelta(2 * i), round(n * share), n))
        rows += [(name, *d) for d in days]
        want += [(name, k, *level) for k, level in enumerate(levels_of(days), 1)]
    rng.shuffle(rows)
    daily = spark.createDataFrame(rows, "restaurant_name string, date date, positive_reviews bigint, total_reviews bigint")
    assert len(want) > 8
    assert sorted(tuple(r) for r in rating_levels(daily).collect()) == sorted(want)
    assert rating_levels(daily.limit(0)).count() == 0


def test_a_shift_of_ratings_starts_a_new_level(spark, scratch_dir):
    reviews = [(i, 10, 100, "like" if i < 20 else "dislike", f"2024-01-{1 + i // 4:02} 12:00:00", "sulo") for i in range(39)]
    got = rating_change_points(spark, stored(scratch_dir, reviews_bronze=S.reviews(spark, reviews))).collect()
    assert sorted((r[1], r[2].day, r[3].day, *r[4:]) for r in got) == [(1, 1, 5, 20, 20, 100.0), (2, 6, 10, 0, 19, 0.0)]


def common_order(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_menu_edits_equal_a_comparison_word_by_word(spark, scratch_dir):
    rng = random.Random(2)
    texts = {i: [" ".join(rng.choices(["kala", "keitto", "ja", "äyriäinen", "zz"], k=rng.randrange(1, 12))) for _ in range(6)] for i in range(20)}
    rows = [(i, "2024-01-01", text, "sulo", f"2024-01-01 08:{n:02}:00") for i, versions in texts.items() for n, text in enumerate(versions)]
    odd = [(1, "2024-01-01", "SULJETTU", "sulo", "2024-01-01 08:02:30"), (1, None, "kala", "sulo", "2024-01-01 08:02:40"), (50, "2024-01-01", "(vain) !", "sulo", "2024-01-01 08:00:00"), (50, "2024-01-01", "kala", "sulo", "2024-01-01 08:00:00")]
    tables = stored(scratch_dir, menus_bronze=S.menus(spark, rows + rows[:30] + odd))
    want = [(50, 1, ["kala"], [], 0)]
    for i, versions in texts.items():
        for n, (a, b) in enumerate(zip(versions, versions[1:]), 1):
            a, b = a.split(), b.split()
            more, less = Counter(b) - Counter(a), Counter(a) - Counter(b)
            want.append((i, n, sorted(more.elements()), sorted(less.elements()), len(b) - more.total() - common_order(a, b)))
    got = menu_edits(spark, tables)
    assert sorted((r["id"], r["edit_number"], r["added"], r["removed"], r["moved_words"]) for r in got.collect()) == sorted(want)
    assert got.where("previous_timestamp > timestamp").count() == 0


REPAIRABLE = [
    (1, 10, 100, " LIKE\u200b", "2024-01-01 12:00:00", "Sulo"),
    (2, 10, 100, "dislike\n", "2024-01-01 12:00:00", " sulo "),
    (3, 10, 100, "Neutral", "2024-01-01 12:00:00", "sulo"),
    (3, 10, 100, "Neutral", "2024-01-01 12:00:00", "sulo"),
    (4, 10, 100, "like", "2024-01-01 12:00:00", "OLD  mill"),  # as frequent as the next form, and less by code point
    (5, 10, 100, "like", "2024-01-01 12:00:00", "old  mill"),
    (6, 10, 100, "li ke", "2024-01-01 12:00:00", "sulo"),  # beyond repair
    (7, 10, 100, None, "2024-01-01 12:00:00", None),
    (None, 10, 100, "like", None, "sulo"),
]


def test_repair_of_the_review_history(spark, scratch_dir):
    bronze = S.reviews(spark, REPAIRABLE)
    paths = repair_review_history(bronze, f"{scratch_dir}/first")
    mended, quarantine = spark.read.parquet(paths["reviews_clean"]), spark.read.parquet(paths["reviews_quarantine"])
    got = sorted((r["id"], r["reaction_type"], r["restaurant_name"]) for r in mended.collect())
    assert got == [(1, "like", "sulo"), (2, "dislike", "sulo"), *[(3, "neutral", "sulo")] * 2, (4, "like", "OLD  mill"), (5, "like", "OLD  mill")]
    rejected = {r["id"]: r["failed_rules"] for r in quarantine.collect()}
    assert rejected == {6: ["valid_review"], 7: ["valid_info", "valid_review"], None: ["valid_id", "valid_info"]}
    again = mend_reviews(mended, f"{scratch_dir}/second")
    assert again.exceptAll(mended).count() == 0 and again.count() == 6
    assert apply_expectations(again, review_rules(), REVIEW_COLUMNS).count() == 6
    monthly = {r["restaurant_name"]: r["total_reviews"] for r in spark.read.parquet(paths["restaurant_monthly_stats"]).collect()}
    assert monthly == {"sulo": 3, "OLD  mill": 2}

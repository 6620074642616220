"""Review jobs: validate the history, keep the current version, report rating statistics.

Every job reads ``reviews_bronze`` (the append-only history of copied reaction versions)
from ``tables_dir``. Validation always comes before latest-wins, so an invalid newest
version leaves the older valid one current. Statistics read the current state only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunchlens.functions.quality import review_rules
from lunchlens.functions.ratings import COUNT_COLUMNS, SHARE_COLUMNS, percent
from lunchlens.operators import ratings
from lunchlens.operators.changes import latest_by_key, mark_deletes, superseded_rows, visible_rows
from lunchlens.operators.levels import rating_levels
from lunchlens.operators.profile import duplicate_rows, profile_columns, version_counts
from lunchlens.operators.quality import (
    apply_expectations,
    failures_frame,
    observe_failures,
    rejected_rows,
)
from lunchlens.operators.time_joins import month_of, monthly_states
from lunchlens.sources.schemas import REVIEW_COLUMNS
from lunchlens.sources.storage import new_run_dir, new_run_id
from lunchlens.sources.tables import publish_tables, read_table, store_all, store_and_reload, write_new

# Tie-break among valid versions of one review sharing the newest stamp.
REVIEW_TIE_BREAK = ["user_id", "message_id", "reaction_type", "restaurant_name"]


def clean_reviews(bronze: DataFrame) -> DataFrame:
    """History rows passing all three review rules, six columns unchanged."""
    return apply_expectations(bronze, review_rules(), REVIEW_COLUMNS)


def current_reviews(clean: DataFrame) -> DataFrame:
    """Latest valid version per review id."""
    return latest_by_key(clean, ["id"], ["created_at"], REVIEW_TIE_BREAK)


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews_bronze")


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_reviews(clean_reviews(_bronze(spark, tables_dir)))


def reviews_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows passing the three review rules, repeats kept."""
    return clean_reviews(_bronze(spark, tables_dir))


def review_rule_failures(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Failures per rule, counted by the same pass that stores the clean rows."""
    out = output_dir or new_run_dir(spark, "review_rule_failures")
    rules = review_rules()
    observed, observation = observe_failures(_bronze(spark, tables_dir), rules, "review_rules")
    write_new(apply_expectations(observed, rules, REVIEW_COLUMNS), f"{out}/reviews_clean")
    return failures_frame(spark, observation.get, rules)


def reviews_rejected(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rows failing a rule, stored in a quarantine table with the names of the failed rules."""
    out = output_dir or new_run_dir(spark, "reviews_rejected")
    rejected = rejected_rows(_bronze(spark, tables_dir), review_rules(), REVIEW_COLUMNS)
    return store_and_reload(rejected, f"{out}/reviews_quarantine")


def reviews_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid version per review id."""
    return _silver(spark, tables_dir)


def apply_review_deletes(
    spark: SparkSession, tables_dir: str, delete_when: Column | None = None, output_dir: str | None = None
) -> DataFrame:
    """Current state where a key whose winning version meets ``delete_when`` is deleted.

    The winner is chosen over all valid versions, including those meeting the condition,
    and a deleted key stays in the stored ``reviews_state`` table as a marker, so that an older
    version arriving later cannot revive it. Returned are only the live rows.
    """
    out = output_dir or new_run_dir(spark, "review_deletes")
    return visible_rows(store_and_reload(mark_deletes(_silver(spark, tables_dir), delete_when), f"{out}/reviews_state"))


def review_reaction_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid version of a review whose reaction differs from the version before it.

    Exact copies count once. Shows how often users change their mind, and to what.
    """
    order = ["created_at", "user_id", "message_id", "reaction_type", "restaurant_name"]
    versions = Window.partitionBy("id").orderBy(*order)
    before = lambda c: F.lag(c).over(versions).alias(f"previous_{c}")
    pairs = clean_reviews(_bronze(spark, tables_dir)).distinct().select("*", before("reaction_type"), before("created_at"))
    changes = pairs.where(F.col("reaction_type") != F.col("previous_reaction_type"))
    return changes.select(
        "id",
        F.row_number().over(versions).alias("change_number"),
        F.col("previous_reaction_type").alias("previous_reaction"),
        "reaction_type",
        "previous_created_at",
        "created_at",
    )


def superseded_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid versions that lost to a newer version of their review, with the winner's stamp."""
    clean = clean_reviews(_bronze(spark, tables_dir))
    return superseded_rows(clean, current_reviews(clean), ["id"], "created_at")


def review_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review id: stored versions, distinct stamps, first and last stamp, distinct reactions."""
    return version_counts(_bronze(spark, tables_dir))


def bronze_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows stored more than once, with their number of copies."""
    return duplicate_rows(_bronze(spark, tables_dir))


def bronze_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, row count and non-NULL count of every column of both histories."""
    reviews = profile_columns(_bronze(spark, tables_dir), "reviews_bronze")
    menus = profile_columns(read_table(spark, tables_dir, "menus_bronze"), "menus_bronze")
    return reviews.unionByName(menus)


def reviews_gold_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews with the UTC year, month and day of their time."""
    return ratings.gold_detail(_silver(spark, tables_dir))


def restaurant_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reaction counts per restaurant and UTC day over the current reviews."""
    return ratings.restaurant_daily(_silver(spark, tables_dir))


def restaurant_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reaction counts and shares per restaurant and month, ordered by year and month."""
    return ratings.order_by_period(ratings.restaurant_monthly(_silver(spark, tables_dir)))


def restaurant_yearly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reaction counts and shares per restaurant and year, ordered by year."""
    return ratings.order_by_period(ratings.restaurant_yearly(_silver(spark, tables_dir)))


def total_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reaction counts and shares per month over all restaurants, ordered by year and month."""
    return ratings.order_by_period(ratings.total_monthly(_silver(spark, tables_dir)))


def total_yearly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reaction counts and shares per year over all restaurants, ordered by year."""
    return ratings.order_by_period(ratings.total_yearly(_silver(spark, tables_dir)))


def restaurant_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant and month with reviews: the shares and their change since the previous such month.

    The window runs over monthly statistics, one row per restaurant and month, so even
    the busiest restaurant's partition is small. Changes are NULL for a restaurant's
    first month and rounded to three places.
    """
    monthly = ratings.restaurant_monthly(_silver(spark, tables_dir))
    by_month = Window.partitionBy("restaurant_name").orderBy("year", "month")
    previous = F.lag(F.struct("year", "month", *SHARE_COLUMNS)).over(by_month)
    trend = monthly.select(
        "restaurant_name", "year", "month", "total_reviews", *SHARE_COLUMNS, previous.alias("_prev")
    )
    changes = [
        F.round(F.col(share) - F.col(f"_prev.{share}"), 3).alias(share.replace("_of_total", "_change"))
        for share in SHARE_COLUMNS
    ]
    return trend.select(
        "restaurant_name", "year", "month", "total_reviews", *SHARE_COLUMNS,
        F.col("_prev.year").alias("previous_year"), F.col("_prev.month").alias("previous_month"), *changes,
    )


def ratings_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly reaction counts per restaurant as they stood at the end of each month with reviews.

    Every version that was current at a month's end counts until the month in which the next one replaced it. Versions are
    counted by these spans first, so that only counts are spread over the months.
    """
    clean = clean_reviews(_bronze(spark, tables_dir))
    known = clean.agg(F.collect_set(month_of(F.col("created_at")))).scalar()
    states = monthly_states(clean, "id", "created_at", REVIEW_TIE_BREAK)
    counts = ratings.rating_stats(states, [F.col(c) for c in ("restaurant_name", "month", "until")], shares=False)
    lasts = F.filter("_known", lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))
    spread = counts.withColumn("_known", known).select("restaurant_name", "month", F.explode(lasts).alias("known_month"), *COUNT_COLUMNS)
    return spread.groupBy("restaurant_name", "month", "known_month").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])


def rating_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods over which each restaurant's share of likes keeps one level; each but the first starts with a shift."""
    levels = rating_levels(ratings.restaurant_daily(_silver(spark, tables_dir)))
    return levels.withColumn("positives_of_total", percent(F.col("positive_reviews"), F.col("total_reviews")))


# Gold tables of one refresh, each computed from the current state alone.
GOLD_TABLES = {
    "reviews_gold_detail": ratings.gold_detail,
    "restaurant_daily_stats": ratings.restaurant_daily,
    "restaurant_monthly_stats": ratings.restaurant_monthly,
    "restaurant_yearly_stats": ratings.restaurant_yearly,
    "total_monthly_stats": ratings.total_monthly,
    "total_yearly_stats": ratings.total_yearly,
}


def refresh_review_tables(bronze: DataFrame, output_dir: str, publish_to: str | None = None) -> dict[str, str]:
    """Whole review job: clean rows, rule failures, current state, detail and five statistics tables.

    Each table is stored as ``output_dir/<name>``, a new folder for every refresh; the paths are returned by name.
    The clean and current-state tables are read back after writing, so each later step starts from stored files
    rather than recomputing validation and latest-wins. With ``publish_to``, a database of the session's catalog, the
    tables replace those of the refresh before once all are stored.
    """
    spark = bronze.sparkSession
    rules = review_rules()
    observed, observation = observe_failures(bronze, rules, f"review_rules_refresh_{new_run_id()}")
    clean = store_and_reload(apply_expectations(observed, rules, REVIEW_COLUMNS), f"{output_dir}/reviews_clean")
    silver = store_and_reload(current_reviews(clean), f"{output_dir}/reviews_silver")
    gold = {name: build(silver) for name, build in GOLD_TABLES.items()}
    paths = {name: f"{output_dir}/{name}" for name in ("reviews_clean", "reviews_silver")}
    paths |= store_all({"review_rule_failures": failures_frame(spark, observation.get, rules), **gold}, output_dir)
    if publish_to:
        publish_tables(spark, paths, publish_to)
    return paths


def reviews_gold_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the whole review job and return the restaurant monthly statistics it stored."""
    paths = refresh_review_tables(_bronze(spark, tables_dir), output_dir or new_run_dir(spark, "reviews_gold"))
    return ratings.order_by_period(spark.read.parquet(paths["restaurant_monthly_stats"]))


# Reference SQL (DuckDB dialect) stating what the jobs above return; the tables are
# views named as stored. UTC days come from ``timezone('UTC', ts)``.

CLEAN_REVIEWS_CTE = """
clean AS (
    SELECT id, user_id, message_id, reaction_type, created_at, restaurant_name
    FROM reviews_bronze
    WHERE id IS NOT NULL
      AND user_id IS NOT NULL AND message_id IS NOT NULL
      AND created_at IS NOT NULL AND restaurant_name IS NOT NULL
      AND reaction_type IN ('neutral', 'like', 'dislike')
)"""

CURRENT_REVIEWS_CTE = CLEAN_REVIEWS_CTE + """,
silver AS (
    SELECT id, user_id, message_id, reaction_type, created_at, restaurant_name
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY created_at DESC, user_id DESC, message_id DESC, reaction_type DESC, restaurant_name DESC
        ) AS rn
        FROM clean
    )
    WHERE rn = 1
),
dated AS (
    SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS d FROM silver
)"""

COUNTS_SQL = """
    CAST(count_if(reaction_type = 'like') AS BIGINT) AS positive_reviews,
    CAST(count_if(reaction_type = 'neutral') AS BIGINT) AS neutral_reviews,
    CAST(count_if(reaction_type = 'dislike') AS BIGINT) AS negative_reviews,
    CAST(count(reaction_type) AS BIGINT) AS total_reviews"""

SHARES_SQL = """,
    round(CAST(positive_reviews AS DOUBLE) / total_reviews * 100, 3) AS positives_of_total,
    round(CAST(neutral_reviews AS DOUBLE) / total_reviews * 100, 3) AS neutrals_of_total,
    round(CAST(negative_reviews AS DOUBLE) / total_reviews * 100, 3) AS negatives_of_total"""

REVIEWS_CLEAN_SQL = "WITH " + CLEAN_REVIEWS_CTE + "\nSELECT * FROM clean"

REVIEWS_SILVER_SQL = "WITH " + CURRENT_REVIEWS_CTE + "\nSELECT * FROM silver"

REVIEW_RULE_FAILURES_SQL = """
SELECT rule, CAST(failed AS BIGINT) AS failed_rows, CAST(total AS BIGINT) AS total_rows FROM (
    SELECT 'valid_id' AS rule, count_if(id IS NULL) AS failed, count(*) AS total FROM reviews_bronze
    UNION ALL
    SELECT 'valid_info',
           count_if(user_id IS NULL OR message_id IS NULL OR created_at IS NULL OR restaurant_name IS NULL),
           count(*)
    FROM reviews_bronze
    UNION ALL
    SELECT 'valid_review',
           count_if(reaction_type IS NULL OR reaction_type NOT IN ('neutral', 'like', 'dislike')),
           count(*)
    FROM reviews_bronze
)"""

REVIEWS_REJECTED_SQL = """
SELECT * FROM (
    SELECT id, user_id, message_id, reaction_type, created_at, restaurant_name,
           list_filter([
               CASE WHEN id IS NULL THEN 'valid_id' END,
               CASE WHEN user_id IS NULL OR message_id IS NULL OR created_at IS NULL
                         OR restaurant_name IS NULL THEN 'valid_info' END,
               CASE WHEN reaction_type IS NULL OR reaction_type NOT IN ('neutral', 'like', 'dislike')
                    THEN 'valid_review' END
           ], lambda r: r IS NOT NULL) AS failed_rules
    FROM reviews_bronze
)
WHERE len(failed_rules) > 0"""

SUPERSEDED_REVIEWS_SQL = "WITH " + CURRENT_REVIEWS_CTE + """
SELECT c.*, s.created_at AS winner_created_at
FROM clean c JOIN silver s ON c.id = s.id
WHERE NOT (c.user_id = s.user_id AND c.message_id = s.message_id AND c.reaction_type = s.reaction_type
           AND c.created_at = s.created_at AND c.restaurant_name = s.restaurant_name)"""

REVIEW_VERSION_COUNTS_SQL = """
SELECT id,
       CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_stamps,
       min(created_at) AS first_created_at,
       max(created_at) AS last_created_at,
       CAST(count(DISTINCT reaction_type) AS BIGINT) AS distinct_reactions
FROM reviews_bronze
WHERE id IS NOT NULL
GROUP BY id"""

BRONZE_DUPLICATE_ROWS_SQL = """
SELECT id, user_id, message_id, reaction_type, created_at, restaurant_name, CAST(count(*) AS BIGINT) AS copies
FROM reviews_bronze
GROUP BY id, user_id, message_id, reaction_type, created_at, restaurant_name
HAVING count(*) > 1"""

_PROFILED = [
    ("reviews_bronze", "id", "bigint"), ("reviews_bronze", "user_id", "bigint"),
    ("reviews_bronze", "message_id", "bigint"), ("reviews_bronze", "reaction_type", "string"),
    ("reviews_bronze", "created_at", "timestamp"), ("reviews_bronze", "restaurant_name", "string"),
    ("menus_bronze", "id", "bigint"), ("menus_bronze", "date", "date"), ("menus_bronze", "menu_raw", "string"),
    ("menus_bronze", "restaurant_name", "string"), ("menus_bronze", "timestamp", "timestamp"),
]

BRONZE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, "
    f"CAST(count(*) AS BIGINT) AS row_count, CAST(count({c}) AS BIGINT) AS non_null FROM {t}"
    for t, c, ty in _PROFILED
)

REVIEWS_GOLD_DETAIL_SQL = "WITH " + CURRENT_REVIEWS_CTE + """
SELECT id, user_id, message_id, reaction_type, restaurant_name, created_at,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM dated"""

RESTAURANT_DAILY_STATS_SQL = "WITH " + CURRENT_REVIEWS_CTE + """
SELECT restaurant_name, d AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,""" + COUNTS_SQL + """
FROM dated
GROUP BY restaurant_name, d"""

RESTAURANT_MONTHLY_STATS_SQL = "WITH " + CURRENT_REVIEWS_CTE + """,
counts AS (
    SELECT restaurant_name, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,""" + COUNTS_SQL + """
    FROM dated GROUP BY ALL
)
SELECT *""" + SHARES_SQL + """
FROM counts ORDER BY year, month"""

RESTAURANT_YEARLY_STATS_SQL = "WITH " + CURRENT_REVIEWS_CTE + """,
counts AS (
    SELECT restaurant_name, CAST(year(d) AS INTEGER) AS year,""" + COUNTS_SQL + """
    FROM dated GROUP BY ALL
)
SELECT *""" + SHARES_SQL + """
FROM counts ORDER BY year"""

TOTAL_MONTHLY_STATS_SQL = "WITH " + CURRENT_REVIEWS_CTE + """,
counts AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,""" + COUNTS_SQL + """
    FROM dated GROUP BY ALL
)
SELECT *""" + SHARES_SQL + """
FROM counts ORDER BY year, month"""

TOTAL_YEARLY_STATS_SQL = "WITH " + CURRENT_REVIEWS_CTE + """,
counts AS (
    SELECT CAST(year(d) AS INTEGER) AS year,""" + COUNTS_SQL + """
    FROM dated GROUP BY ALL
)
SELECT *""" + SHARES_SQL + """
FROM counts ORDER BY year"""

RESTAURANT_RATING_TREND_SQL = "WITH " + CURRENT_REVIEWS_CTE + """,
counts AS (
    SELECT restaurant_name, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,""" + COUNTS_SQL + """
    FROM dated GROUP BY ALL
),
shares AS (
    SELECT *""" + SHARES_SQL + """
    FROM counts
)
SELECT restaurant_name, year, month, total_reviews, positives_of_total, neutrals_of_total, negatives_of_total,
       lag(year) OVER w AS previous_year, lag(month) OVER w AS previous_month,
       round(positives_of_total - lag(positives_of_total) OVER w, 3) AS positives_change,
       round(neutrals_of_total - lag(neutrals_of_total) OVER w, 3) AS neutrals_change,
       round(negatives_of_total - lag(negatives_of_total) OVER w, 3) AS negatives_change
FROM shares
WINDOW w AS (PARTITION BY restaurant_name ORDER BY year, month)"""

RATINGS_AS_KNOWN_SQL = "WITH " + CLEAN_REVIEWS_CTE + """,
monthly AS (SELECT *, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month FROM clean),
known AS (SELECT DISTINCT month AS known_month FROM monthly),
states AS (
    SELECT * FROM known JOIN monthly ON month <= known_month
    QUALIFY row_number() OVER (
        PARTITION BY known_month, id
        ORDER BY created_at DESC, user_id DESC, message_id DESC, reaction_type DESC, restaurant_name DESC) = 1
)
SELECT restaurant_name, month, known_month,""" + COUNTS_SQL + """
FROM states GROUP BY restaurant_name, month, known_month"""

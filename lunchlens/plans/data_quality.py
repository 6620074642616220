"""Data-quality reports on the history tables.

They show where the copied source data is dirty, so the bot's database can be fixed at
the source: menu ids scraped many times, restaurant names written in several ways, and
reaction values the validation rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunchlens.functions.quality import VALID_REACTIONS
from lunchlens.functions.text import is_usable_menu
from lunchlens.operators.menus import complete_menus
from lunchlens.plans.menus import COMPLETE_MENUS_CTE
from lunchlens.sources.tables import read_table

# Surrounding (Unicode) whitespace stripped before comparing names and reactions.
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def normalized_key(text: Column) -> Column:
    """Lower-cased text without surrounding whitespace."""
    return F.lower(F.regexp_replace(text, EDGE_WHITESPACE, ""))


def menu_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-NULL menu id: stored versions, distinct stamps, first and last stamp, usable versions."""
    menus = read_table(spark, tables_dir, "menus_bronze").where(F.col("id").isNotNull())
    return menus.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("timestamp").alias("distinct_stamps"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_if(is_usable_menu(F.col("menu_raw"))).alias("usable_versions"),
    )


def source_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and id, whether the history still agrees with the source.

    ``deleted``: gone from the source; ``pending``: the next copy run appends a version;
    ``edited``: changed at the source without a new stamp, so copy runs miss it; ``in_sync``.
    """
    read = lambda name: read_table(spark, tables_dir, name)
    reviews = compare_with_history(read("user_reactions"), read("reviews_bronze"), "created_at")
    menus = compare_with_history(read("menus"), read("menus_bronze"), "timestamp")
    return reviews.select(F.lit("reviews").alias("table_name"), "*").unionByName(menus.select(F.lit("menus").alias("table_name"), "*"))


def compare_with_history(source: DataFrame, history: DataFrame, stamp: str) -> DataFrame:
    """``id``, ``status``, ``source_rows`` and ``history_rows`` for every non-NULL id of either side.

    Both sides are counted together in three steps, by row, by version and by id. Each combines
    map-side, so an id with very many rows costs no more than others.
    """
    sides = source.select("*", F.lit(1).alias("s"), F.lit(0).alias("h")).unionByName(
        history.select("*", F.lit(0).alias("s"), F.lit(1).alias("h"))
    )
    total = lambda c: F.sum(c).alias(c)
    rows = sides.where("id IS NOT NULL").groupBy(*source.columns).agg(total("s"), total("h"))
    versions = rows.groupBy("id", stamp).agg(total("s"), total("h"), F.bool_or((F.col("s") > 0) & (F.col("h") == 0)).alias("edited"))
    pending = (F.col("s") > 0) & (F.col(stamp).isNull() | (F.col("h") == 0))
    ids = versions.groupBy("id").agg(total("s"), total("h"), F.bool_or("edited").alias("edited"), F.bool_or(pending).alias("pending"))
    status = F.when(F.col("s") == 0, "deleted").when(F.col("pending"), "pending").when(F.col("edited"), "edited").otherwise("in_sync")
    return ids.select("id", status.alias("status"), F.col("s").alias("source_rows"), F.col("h").alias("history_rows"))


def restaurant_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant names that differ only in case or surrounding spaces, with their row counts.

    One row per written form whose normalized key has at least two written forms across
    both histories; counts are rows of each history using that exact form. Both
    histories are counted in one aggregate; the forms of a key are then counted with a
    window whose partitions are the few spellings of one name.
    """
    def names(table: str, review: int) -> DataFrame:
        rows = read_table(spark, tables_dir, table).where(F.col("restaurant_name").isNotNull())
        return rows.select("restaurant_name", F.lit(review).alias("_review"), F.lit(1 - review).alias("_menu"))

    forms = names("reviews_bronze", 1).unionByName(names("menus_bronze", 0)).groupBy("restaurant_name").agg(
        F.sum("_review").cast("bigint").alias("review_rows"), F.sum("_menu").cast("bigint").alias("menu_rows")
    )
    keyed = forms.select(
        normalized_key(F.col("restaurant_name")).alias("restaurant_key"), "restaurant_name", "review_rows", "menu_rows"
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("restaurant_key"))
    return keyed.withColumn("_forms", spellings).where(F.col("_forms") > 1).drop("_forms")


def invalid_reaction_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reaction value the validation rejects, how often it occurs, and whether it is recoverable.

    ``normalized`` is the value lower-cased without surrounding whitespace; ``recoverable``
    tells whether that would be a valid reaction. NULL reactions form one row.
    """
    reviews = read_table(spark, tables_dir, "reviews_bronze")
    rejected = reviews.where(~F.coalesce(F.col("reaction_type").isin(*VALID_REACTIONS), F.lit(False)))
    counts = rejected.groupBy("reaction_type").agg(F.count(F.lit(1)).alias("rows"))
    normalized = normalized_key(F.col("reaction_type"))
    return counts.select(
        "reaction_type",
        "rows",
        normalized.alias("normalized"),
        F.coalesce(normalized.isin(*VALID_REACTIONS), F.lit(False)).alias("recoverable"),
    )


def menu_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant, each run of workdays without a usable menu, and on how many the scraper stored a placeholder.

    A restaurant's gap after its last menu is ``ongoing``; it ends with the last day on which any restaurant had one.
    """
    stored = read_table(spark, tables_dir, "menus_bronze").select("restaurant_name", F.col("date").alias("day")).distinct()
    served = complete_menus(read_table(spark, tables_dir, "menus_bronze")).select("restaurant_name", "date").distinct()
    following = F.lead("date").over(Window.partitionBy("restaurant_name").orderBy("date"))
    gaps = served.select("restaurant_name", "date", following.alias("next")).withColumn("last", served.agg(F.max("date")).scalar())
    until = F.coalesce("next", F.date_add("last", 1))
    between = F.sequence(F.date_add("date", 1), F.greatest(F.date_sub(until, 1), F.date_add("date", 1)))
    days = gaps.where(F.date_diff(until, "date") > 1).select("restaurant_name", "date", F.col("next").isNull().alias("ongoing"), F.explode(between).alias("day"))
    days = days.where(F.weekday("day") < 5).join(stored.withColumn("placeholder", F.lit(1)), ["restaurant_name", "day"], "left")
    return days.groupBy("restaurant_name", "date", "ongoing").agg(
        F.min("day").alias("first_missing"), F.max("day").alias("last_missing"),
        F.count("day").alias("missing_workdays"), F.count("placeholder").alias("placeholder_days"),
    ).select("restaurant_name", "first_missing", "last_missing", "missing_workdays", "placeholder_days", "ongoing")


# Reference SQL (DuckDB dialect) stating what the jobs above return.

MENU_VERSION_COUNTS_SQL = """
SELECT id,
       CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT timestamp) AS BIGINT) AS distinct_stamps,
       min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp,
       CAST(count_if(menu_raw IS NOT NULL AND menu_raw <> ''
                     AND NOT contains(menu_raw, 'Lounaslistaa ei löytynyt tälle päivälle')
                     AND NOT contains(menu_raw, 'SULJETTU')) AS BIGINT) AS usable_versions
FROM menus_bronze
WHERE id IS NOT NULL
GROUP BY id"""

_KEY_SQL = r"lower(regexp_replace({c}, '^[\t\n\x0B\f\r\x{{85}}\p{{Z}}]+|[\t\n\x0B\f\r\x{{85}}\p{{Z}}]+$', '', 'g'))"

RESTAURANT_NAME_VARIANTS_SQL = """
WITH forms AS (
    SELECT coalesce(r.restaurant_name, m.restaurant_name) AS restaurant_name,
           coalesce(r.n, 0) AS review_rows, coalesce(m.n, 0) AS menu_rows
    FROM (SELECT restaurant_name, CAST(count(*) AS BIGINT) AS n FROM reviews_bronze
          WHERE restaurant_name IS NOT NULL GROUP BY restaurant_name) r
    FULL JOIN (SELECT restaurant_name, CAST(count(*) AS BIGINT) AS n FROM menus_bronze
               WHERE restaurant_name IS NOT NULL GROUP BY restaurant_name) m
      ON r.restaurant_name = m.restaurant_name
),
keyed AS (
    SELECT """ + _KEY_SQL.format(c="restaurant_name") + """ AS restaurant_key, restaurant_name, review_rows, menu_rows
    FROM forms
)
SELECT * FROM keyed
WHERE restaurant_key IN (SELECT restaurant_key FROM keyed GROUP BY restaurant_key HAVING count(*) > 1)"""

INVALID_REACTION_VALUES_SQL = """
SELECT reaction_type, CAST(count(*) AS BIGINT) AS rows,
       """ + _KEY_SQL.format(c="reaction_type") + """ AS normalized,
       coalesce(""" + _KEY_SQL.format(c="reaction_type") + """ IN ('neutral', 'like', 'dislike'), false) AS recoverable
FROM reviews_bronze
WHERE reaction_type IS NULL OR reaction_type NOT IN ('neutral', 'like', 'dislike')
GROUP BY reaction_type"""

SOURCE_HISTORY_AUDIT_SQL = """
SELECT 'reviews' AS table_name, id,
       CASE WHEN (SELECT count(*) FROM user_reactions s WHERE s.id = i.id) = 0 THEN 'deleted'
            WHEN i.id IN (SELECT id FROM user_reactions s WHERE id IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM reviews_bronze h WHERE h.id = s.id AND h.created_at = s.created_at)) THEN 'pending'
            WHEN i.id IN (SELECT id FROM user_reactions s WHERE id IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM reviews_bronze h WHERE h.id = s.id AND h.user_id IS NOT DISTINCT FROM s.user_id AND h.message_id IS NOT DISTINCT FROM s.message_id AND h.reaction_type IS NOT DISTINCT FROM s.reaction_type AND h.created_at IS NOT DISTINCT FROM s.created_at AND h.restaurant_name IS NOT DISTINCT FROM s.restaurant_name)) THEN 'edited'
            ELSE 'in_sync' END AS status,
       (SELECT count(*) FROM user_reactions s WHERE s.id = i.id) AS source_rows,
       (SELECT count(*) FROM reviews_bronze h WHERE h.id = i.id) AS history_rows
FROM (SELECT id FROM user_reactions UNION SELECT id FROM reviews_bronze) i
WHERE id IS NOT NULL
UNION ALL
SELECT 'menus' AS table_name, id,
       CASE WHEN (SELECT count(*) FROM menus s WHERE s.id = i.id) = 0 THEN 'deleted'
            WHEN i.id IN (SELECT id FROM menus s WHERE id IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM menus_bronze h WHERE h.id = s.id AND h.timestamp = s.timestamp)) THEN 'pending'
            WHEN i.id IN (SELECT id FROM menus s WHERE id IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM menus_bronze h WHERE h.id = s.id AND h.date IS NOT DISTINCT FROM s.date AND h.menu_raw IS NOT DISTINCT FROM s.menu_raw AND h.restaurant_name IS NOT DISTINCT FROM s.restaurant_name AND h.timestamp IS NOT DISTINCT FROM s.timestamp)) THEN 'edited'
            ELSE 'in_sync' END AS status,
       (SELECT count(*) FROM menus s WHERE s.id = i.id) AS source_rows,
       (SELECT count(*) FROM menus_bronze h WHERE h.id = i.id) AS history_rows
FROM (SELECT id FROM menus UNION SELECT id FROM menus_bronze) i
WHERE id IS NOT NULL"""

MENU_OUTAGES_SQL = "WITH " + COMPLETE_MENUS_CTE + """,
served AS (SELECT DISTINCT restaurant_name, date FROM complete),
gaps AS (
    SELECT *, lead(date) OVER (PARTITION BY restaurant_name ORDER BY date) AS next, max(date) OVER () AS last FROM served
),
days AS (
    SELECT restaurant_name, date, next IS NULL AS ongoing,
           CAST(unnest(generate_series(date + 1, coalesce(next - 1, last), INTERVAL 1 DAY)) AS DATE) AS day
    FROM gaps
)
SELECT restaurant_name, min(day) AS first_missing, max(day) AS last_missing, count(*) AS missing_workdays,
       count(*) FILTER (EXISTS (SELECT 1 FROM menus_bronze m WHERE m.restaurant_name = days.restaurant_name AND m.date = day))
           AS placeholder_days, ongoing
FROM days WHERE isodow(day) < 6
GROUP BY restaurant_name, date, ongoing"""

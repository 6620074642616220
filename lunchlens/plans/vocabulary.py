"""What menu words tell: which belong together, which are typical of a restaurant, which change, and which the lexicon lacks.

Jobs read ``menus_bronze``, ``lemma_lexicon`` and ``stop_words`` from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lunchlens.functions.text import normalize_menu_text, tokenize
from lunchlens.operators import menus as M
from lunchlens.operators.tokens import menu_words, word_counts
from lunchlens.operators.word_edits import word_edits
from lunchlens.operators.words import word_frequencies
from lunchlens.plans.menus import MENU_WORDS_CTE
from lunchlens.sources.storage import new_run_dir
from lunchlens.sources.tables import read_table, store_and_reload

SIGNIFICANT = 10.83  # a log-likelihood ratio this high comes about by chance once in a thousand times
NEAR = 2  # most characters in which a suggested word differs


def _menus_and_lookups(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    complete = M.complete_menus(read_table(spark, tables_dir, "menus_bronze"))
    return [complete, read_table(spark, tables_dir, "lemma_lexicon"), read_table(spark, tables_dir, "stop_words")]


def likelihood_ratio(both: Column, row: Column, column: Column, total: Column) -> Column:
    """How unlikely it is by chance that two things meet ``both`` times.

    They occur ``row`` and ``column`` times in all, among ``total`` chances to meet.
    """

    def cell(x: Column, r: Column, c: Column) -> Column:
        return F.when(x > 0, x * F.log(x.cast("double") * total / (r.cast("double") * c))).otherwise(0.0)

    others = cell(row - both, row, total - column) + cell(column - both, total - row, column)
    return 2 * (cell(both, row, column) + others + cell(total - row - column + both, total - row, total - column))


def associated(counts: DataFrame, one: str, other: str, count: str) -> DataFrame:
    """The rows of ``counts`` whose ``one`` and ``other`` meet significantly more often than by chance.

    Adds ``score`` (see ``likelihood_ratio``), and ``other_count``: how often ``other`` occurs elsewhere. ``counts`` is a stored table
    with one row per pair, so each sum reads as many rows as there are different partners.
    """
    n, total = F.col(count), counts.agg(F.sum(count)).scalar()
    sums = counts.withColumns({"_row": F.sum(n).over(Window.partitionBy(one)), "_column": F.sum(n).over(Window.partitionBy(other)), "_total": total})
    score = likelihood_ratio(n, F.col("_row"), F.col("_column"), F.col("_total"))
    scored = sums.withColumns({"score": score, "other_count": F.col("_column") - n})
    more = n.cast("double") * F.col("_total") > F.col("_row").cast("double") * F.col("_column")
    return scored.where((F.col("score") >= SIGNIFICANT) & more).drop("_row", "_column", "_total")


def dish_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of neighbouring words that at least two current menus hold and that belong together."""
    complete, *lookups = _menus_and_lookups(spark, tables_dir)
    words = menu_words(M.latest_menus(complete), *lookups, keep=["id"])
    following = F.lead("word").over(Window.partitionBy("id").orderBy("pos"))
    pairs = words.select("id", F.col("word").alias("first_word"), following.alias("second_word")).where("second_word IS NOT NULL")
    per_menu = pairs.groupBy("id", "first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))
    counts = per_menu.groupBy("first_word", "second_word").agg(F.sum("n").alias("pair_count"), F.count(F.lit(1)).alias("menus"))
    counts = store_and_reload(counts, f"{new_run_dir(spark, 'dish_phrases')}/pairs")
    found = associated(counts, "first_word", "second_word", "pair_count").where("menus >= 2")
    return found.select("first_word", "second_word", "pair_count", "menus", "score")


def typical_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a restaurant's current menus use significantly more often than those of all others."""
    complete, *lookups = _menus_and_lookups(spark, tables_dir)
    counts = word_frequencies(word_counts(M.latest_menus(complete), *lookups, ["restaurant_name"]))
    counts = store_and_reload(counts, f"{new_run_dir(spark, 'typical_words')}/words")
    found = associated(counts, "restaurant_name", "word", "frequency")
    return found.select("restaurant_name", "word", "frequency", F.col("other_count").alias("other_frequency"), "score")


def menu_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each new version of a menu adds, removes and moves, compared with the version before it."""
    complete = M.complete_menus(read_table(spark, tables_dir, "menus_bronze"))
    # Dealt out by id once, for both dropping repeated rows and comparing versions.
    versions = complete.repartition("id").distinct().withColumn("words", tokenize(normalize_menu_text(F.col("menu_raw"))))
    by_age = Window.partitionBy("id").orderBy("timestamp", "menu_raw", "date", "restaurant_name")
    pairs = versions.select(
        "id", (F.row_number().over(by_age) - 1).alias("edit_number"), F.lag("timestamp").over(by_age).alias("previous_timestamp"),
        "timestamp", F.lag("words").over(by_age).alias("before"), "words",
    ).where("edit_number > 0")
    return pairs.withColumn("edits", word_edits("before", "words")).select("id", "edit_number", "previous_timestamp", "timestamp", "edits.*")


def shortened(word: Column, deletions: int = NEAR) -> Column:
    """``word`` and every text left when up to ``deletions`` of its characters are deleted."""
    without = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(w), F.lit(1))), lambda i: F.concat(F.substr(w, F.lit(1), i - 1), F.substr(w, i + 1)))
    found = shorter = F.array(word)
    for _ in range(deletions):
        shorter = F.array_distinct(F.flatten(F.transform(shorter, without)))
        found = F.array_union(found, shorter)
    return found


def similar_words(words: DataFrame, known: DataFrame) -> DataFrame:
    """The nearest ``surface`` texts of ``known`` for each distinct ``word`` of ``words``, at most ``NEAR`` edits away.

    Two words that near have a text in common once up to ``NEAR`` characters of each are deleted, so both sides are joined
    on these texts instead of pair by pair. Words much longer than any known one are left out first.
    """
    longest = known.agg(F.max(F.char_length("surface"))).scalar()
    words = words.where(F.char_length("word") <= longest + NEAR).select("word").distinct()
    index = known.select("surface", F.explode(shortened(F.col("surface"))).alias("part"))
    pairs = words.select("word", F.explode(shortened(F.col("word"))).alias("part")).join(index, "part").select("word", "surface").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("word", "surface")).where(F.col("distance").between(1, NEAR))
    return pairs.withColumn("_least", F.min("distance").over(Window.partitionBy("word"))).where("distance = _least").drop("_least")


def lemma_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For menu words that the lexicon doesn't know, the most similar ones it does know."""
    complete, lexicon, stop_words = _menus_and_lookups(spark, tables_dir)
    unknown = word_counts(complete, lexicon, stop_words, []).where("content AND NOT known")
    unknown = store_and_reload(unknown.select(F.col("token").alias("word"), "occurrences"), f"{new_run_dir(spark, 'lemma_suggestions')}/words")
    known = lexicon.where("lemma IS NOT NULL")
    return similar_words(unknown, known).join(unknown, "word").join(known, "surface").select("word", "surface", "lemma", "distance", "occurrences")


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_LATEST_LISTS_CTE = MENU_WORDS_CTE + """,
latest AS (
    SELECT rid FROM tok
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY timestamp DESC, menu_raw DESC, date DESC, restaurant_name DESC) = 1
),
latest_words AS (SELECT * FROM words WHERE rid IN (SELECT rid FROM latest))"""

_SCORE_SQL = """,
sums AS (
    SELECT *, CAST(sum(x) OVER (PARTITION BY a) AS DOUBLE) AS r, CAST(sum(x) OVER (PARTITION BY b) AS DOUBLE) AS c,
           CAST(sum(x) OVER () AS DOUBLE) AS n
    FROM counts
),
scored AS (
    SELECT *, 2 * (x * ln(x * n / (r * c))
        + CASE WHEN r > x THEN (r - x) * ln((r - x) * n / (r * (n - c))) ELSE 0 END
        + CASE WHEN c > x THEN (c - x) * ln((c - x) * n / ((n - r) * c)) ELSE 0 END
        + CASE WHEN n - r - c + x > 0 THEN (n - r - c + x) * ln((n - r - c + x) * n / ((n - r) * (n - c))) ELSE 0 END) AS score
    FROM sums
)"""

DISH_PHRASES_SQL = "WITH " + _LATEST_LISTS_CTE + """,
pairs AS (
    SELECT rid, word AS a, lead(word) OVER (PARTITION BY rid ORDER BY pos) AS b FROM latest_words
),
counts AS (
    SELECT a, b, count(*) AS x, count(DISTINCT rid) AS menus FROM pairs WHERE b IS NOT NULL GROUP BY a, b
)""" + _SCORE_SQL + """
SELECT a AS first_word, b AS second_word, x AS pair_count, menus, score
FROM scored WHERE menus >= 2 AND score >= 10.83 AND x * n > r * c"""

TYPICAL_WORDS_SQL = "WITH " + _LATEST_LISTS_CTE + """,
counts AS (SELECT restaurant_name AS a, word AS b, count(*) AS x FROM latest_words GROUP BY ALL)""" + _SCORE_SQL + """
SELECT a AS restaurant_name, b AS word, x AS frequency, CAST(c - x AS BIGINT) AS other_frequency, score
FROM scored WHERE score >= 10.83 AND x * n > r * c"""

"""Menu text jobs: filter stored menu versions, clean and lemmatize their text, count words.

Every job reads ``menus_bronze`` (all copied versions of all menus) from ``tables_dir``;
word jobs also read ``lemma_lexicon`` (surface form -> base form) and ``stop_words``.
Only usable, complete versions take part, and every stored version counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunchlens.functions.text import (
    DOMAIN_STOP_WORDS,
    array_to_string,
    clean_words,
    display_label,
    drop_blank_tokens,
    drop_domain_words,
)
from lunchlens.operators import menus as M
from lunchlens.operators.analysis import analyze_text, word_splitter
from lunchlens.operators import words as W
from lunchlens.operators.tokens import tokenized_menus as tokenize_menus, with_menu_clean, with_tokens, word_counts
from lunchlens.sources.schemas import MENU_COLUMNS
from lunchlens.sources.storage import new_run_dir
from lunchlens.sources.tables import publish_tables, read_table, store_all, store_and_reload

# Prefixes of the chart titles ("Ravintola" is Finnish for restaurant).
CLOUD_TITLE_PREFIX = "Ravintola "
CHART_TITLE_PREFIX = "Most Frequent Words in Ravintola "

TOP_WORDS = 50
CLOUD_MAX_WORDS = 200


def _complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.complete_menus(read_table(spark, tables_dir, "menus_bronze"))


def _lookups(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "lemma_lexicon"), read_table(spark, tables_dir, "stop_words")


def _counts(spark: SparkSession, tables_dir: str, group: list[str]) -> DataFrame:
    return word_counts(_complete(spark, tables_dir), *_lookups(spark, tables_dir), group)


def _frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_frequencies(_counts(spark, tables_dir, ["restaurant_name"]))


def usable_menus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored menu versions holding a real menu (no placeholder), every version kept."""
    return M.usable_menus(read_table(spark, tables_dir, "menus_bronze"))


def complete_menus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable menu versions with no NULL in any column."""
    return _complete(spark, tables_dir)


def menus_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per menu id, the newest complete, usable version."""
    return M.latest_menus(_complete(spark, tables_dir))


def normalized_menu_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete menus with ``menu_clean``: links and notes removed, letters and digits only, lower case."""
    return with_menu_clean(_complete(spark, tables_dir))


def menu_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete menus with ``tokens``: the ordered words of the cleaned text."""
    return with_tokens(_complete(spark, tables_dir))


def tokenized_menus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete menus with ``menus_tokenized``: their ordered base-form content words."""
    lexicon, stops = _lookups(spark, tables_dir)
    return tokenize_menus(_complete(spark, tables_dir), lexicon, stops)


def clean_word_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete menus with ``words``: whitespace-separated pieces stripped to letters and digits."""
    return _complete(spark, tables_dir).withColumn("words", clean_words(F.col("menu_raw")))


def menu_tokens_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tokenized menu version with its word list as one comma-separated string."""
    tokenized = tokenized_menus(spark, tables_dir)
    return tokenized.select(
        *MENU_COLUMNS, array_to_string(F.col("menus_tokenized")).alias("tokens_csv")
    )


def restaurant_display_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cloud and chart titles per restaurant."""
    names = _complete(spark, tables_dir).select("restaurant_name").distinct()
    name = F.col("restaurant_name")
    return names.select(
        name,
        display_label(name, CLOUD_TITLE_PREFIX).alias("cloud_title"),
        display_label(name, CHART_TITLE_PREFIX).alias("chart_title"),
    )


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant: content tokens, those the lexicon knows, and their ratio."""
    return W.lexicon_coverage(_counts(spark, tables_dir, ["restaurant_name"]))


def menu_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word per restaurant over all complete menu versions."""
    return _frequencies(spark, tables_dir)


def top_words_per_restaurant(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words per restaurant with counts and ranks."""
    return W.top_words(_frequencies(spark, tables_dir), k=k)


def top_words_approx(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """Top words per restaurant with their counts as estimates.

    The counts are exact: map-side combining already bounds the shuffle to one row per
    word, restaurant and partition, and the group limit keeps k rows per task, so an
    approximate summary would save little and add error.
    """
    top = W.top_words(_frequencies(spark, tables_dir), k=k)
    return top.select("restaurant_name", "word", F.col("frequency").alias("frequency_estimate"))


def word_cloud_weights(spark: SparkSession, tables_dir: str, max_words: int = CLOUD_MAX_WORDS) -> DataFrame:
    """Up to ``max_words`` top words per restaurant, weighted by frequency / highest frequency."""
    return W.cloud_weights(_frequencies(spark, tables_dir), max_words=max_words)


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct words over all complete menu versions."""
    return W.vocabulary_size(_counts(spark, tables_dir, []))


def vocabulary_size_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words."""
    return W.vocabulary_size_estimate(_counts(spark, tables_dir, []))


def restaurant_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant: distinct words and word occurrences (0 and 0 without words)."""
    return W.restaurant_vocabulary(_counts(spark, tables_dir, ["restaurant_name"]))


def restaurant_vocabulary_size_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant: HyperLogLog++ estimate of its distinct words."""
    return W.restaurant_vocabulary_estimate(_counts(spark, tables_dir, ["restaurant_name"]))


def restaurant_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant: all its words in menu order as one text, for word-cloud tools."""
    return W.group_corpus(tokenized_menus(spark, tables_dir))


def top_words_latest_menus(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """Top words per restaurant counting only each menu's latest complete version."""
    latest = M.latest_menus(_complete(spark, tables_dir))
    freq = W.word_frequencies(word_counts(latest, *_lookups(spark, tables_dir), ["restaurant_name"]))
    return W.top_words(freq, k=k)


def word_rows_of_lists(tokenized: DataFrame, tokens: str = "menus_tokenized") -> DataFrame:
    """``(restaurant_name, word)`` rows from stored word lists, repeats kept."""
    return tokenized.select("restaurant_name", F.explode(tokens).alias("word"))


def refresh_menu_tables(
    menus: DataFrame, lexicon: DataFrame, stop_words: DataFrame, output_dir: str, publish_to: str | None = None
) -> dict[str, str]:
    """Whole menu text job; stores usable menus, word lists, frequencies, vocabulary size, cloud weights, top words.

    The word lists and the frequencies are each written once and read back, so the text
    cleaning and lexicon joins run once and every statistic starts from stored counts.
    Each table is stored as ``output_dir/<name>``, a new folder for every refresh, and may replace the one before in the
    catalog (see ``refresh_review_tables``).
    """
    usable = store_and_reload(M.usable_menus(menus), f"{output_dir}/usable_menus")
    tokenized = store_and_reload(tokenize_menus(M.drop_incomplete(usable), lexicon, stop_words), f"{output_dir}/tokenized_menus")
    freq = store_and_reload(W.word_frequencies(word_rows_of_lists(tokenized)), f"{output_dir}/menu_word_frequencies")
    paths = {name: f"{output_dir}/{name}" for name in ("usable_menus", "tokenized_menus", "menu_word_frequencies")}
    statistics = {
        "vocabulary_size": W.vocabulary_size(freq),
        "word_cloud_weights": W.cloud_weights(freq, max_words=CLOUD_MAX_WORDS),
        "top_words_per_restaurant": W.top_words(freq, k=TOP_WORDS),
    }
    paths |= store_all(statistics, output_dir)
    if publish_to:
        publish_tables(menus.sparkSession, paths, publish_to)
    return paths


def menu_word_cloud(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the whole menu text job and return the top words per restaurant it stored."""
    out = output_dir or new_run_dir(spark, "menu_word_cloud")
    paths = refresh_menu_tables(read_table(spark, tables_dir, "menus_bronze"), *_lookups(spark, tables_dir), out)
    return spark.read.parquet(paths["top_words_per_restaurant"])


def menu_gold_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the whole menu text job and return the word frequencies it stored."""
    out = output_dir or new_run_dir(spark, "menu_gold")
    paths = refresh_menu_tables(read_table(spark, tables_dir, "menus_bronze"), *_lookups(spark, tables_dir), out)
    return spark.read.parquet(paths["menu_word_frequencies"])


def dish_word_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant and menu word: the days that served it, the first and last, and the mean gap between them.

    Only each menu's latest version counts, by the menu's date. Shows how often a dish returns.
    """
    latest = M.latest_menus(_complete(spark, tables_dir))
    served = word_counts(latest, *_lookups(spark, tables_dir), ["restaurant_name", "date"]).where("word IS NOT NULL")
    days = served.groupBy("restaurant_name", "word").agg(
        F.count_distinct("date").alias("days_served"), F.min("date").alias("first_served"), F.max("date").alias("last_served")
    )
    gap = F.try_divide(F.date_diff("last_served", "first_served"), F.col("days_served") - 1)
    return days.withColumn("average_gap_days", gap.cast("double"))


# Model-based variants: the word lists come from a caller-supplied analyser run on the
# executors (see ``operators.analysis``) instead of the lexicon joins.


def analyzed_menus(menus: DataFrame, make_analyzer, domain_words=None) -> DataFrame:
    """Complete menus with ``lemmas``: the analyser's words for the normalized text.

    Blank results and the domain stop words are removed after the analyser, as in the
    lexicon pipeline.
    """
    domain = list(domain_words or DOMAIN_STOP_WORDS)
    cleaned = with_menu_clean(M.complete_menus(menus))
    analyzed = analyze_text(cleaned, "menu_clean", make_analyzer, "lemmas")
    kept = drop_domain_words(drop_blank_tokens(F.col("lemmas")), domain)
    return analyzed.select(*MENU_COLUMNS, kept.alias("lemmas"))


def menu_text_analysis(spark: SparkSession, tables_dir: str, make_analyzer=None) -> DataFrame:
    """Ordered base-form words of each usable, complete menu version from a language model.

    ``make_analyzer`` makes the model in each task. Without it words are only split and
    numbers dropped, which needs no model file.
    """
    return analyzed_menus(read_table(spark, tables_dir, "menus_bronze"), make_analyzer or word_splitter)


def model_word_frequencies(spark: SparkSession, tables_dir: str, make_analyzer=None, k: int = TOP_WORDS) -> DataFrame:
    """Top ``k`` words per restaurant, counted over the model's word lists."""
    analyzed = menu_text_analysis(spark, tables_dir, make_analyzer)
    words = analyzed.select("restaurant_name", F.explode("lemmas").alias("word"))
    return W.top_words(W.word_frequencies(words), k=k)


# Reference SQL (DuckDB dialect) stating what the jobs above return. RE2's ``\s`` is
# ASCII-only, so Unicode whitespace is spelled out as ``[\t\n\x0B\f\r\x{85}\p{Z}]``.

COMPLETE_MENUS_CTE = r"""
usable AS (
    SELECT * FROM menus_bronze
    WHERE menu_raw IS NOT NULL AND menu_raw <> ''
      AND NOT contains(menu_raw, 'Lounaslistaa ei löytynyt tälle päivälle')
      AND NOT contains(menu_raw, 'SULJETTU')
),
complete AS (
    SELECT * FROM usable
    WHERE id IS NOT NULL AND date IS NOT NULL AND restaurant_name IS NOT NULL AND timestamp IS NOT NULL
)"""

MENU_TOKENS_CTE = COMPLETE_MENUS_CTE + r""",
cleaned AS (
    SELECT *, lower(regexp_replace(regexp_replace(regexp_replace(menu_raw,
               'http[^\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', '', 'g'),
               '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*\([^)]*\)', ' ', 'g'),
               '[^a-zA-ZäÄöÖåÅ\p{Nd}]', ' ', 'g')) AS menu_clean
    FROM complete
),
tok AS (
    SELECT *, list_filter(string_split_regex(menu_clean, ' +'), lambda t: t <> '') AS tokens,
           row_number() OVER () AS rid
    FROM cleaned
)"""

MENU_WORDS_CTE = MENU_TOKENS_CTE + r""",
unnested AS (
    SELECT rid, id, date, restaurant_name, timestamp, menu_raw,
           unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos
    FROM tok
),
content AS (
    SELECT u.*, l.lemma AS lemma
    FROM unnested u
    LEFT JOIN (SELECT * FROM lemma_lexicon WHERE lemma IS NOT NULL) l ON l.surface = u.token
    WHERE u.token NOT IN (SELECT word FROM stop_words)
      AND NOT regexp_matches(u.token, '^\p{Nd}+$')
),
based AS (
    SELECT *, coalesce(lower(lemma), token) AS word FROM content
),
words AS (
    SELECT * FROM based
    WHERE NOT regexp_matches(word, '^[\t\n\x0B\f\r\x{85}\p{Z}]*$')
      AND word NOT IN ('sulo', 'brgr', 'burger', 'salaattipöytä')
),
lists AS (
    SELECT t.id, t.date, t.menu_raw, t.restaurant_name, t.timestamp, t.rid,
           coalesce((SELECT list(w.word ORDER BY w.pos) FROM words w WHERE w.rid = t.rid), []) AS menus_tokenized
    FROM tok t
),
freq AS (
    SELECT restaurant_name, word, CAST(count(*) AS BIGINT) AS frequency FROM words GROUP BY ALL
)"""

USABLE_MENUS_SQL = "WITH " + COMPLETE_MENUS_CTE + "\nSELECT * FROM usable"

COMPLETE_MENUS_SQL = "WITH " + COMPLETE_MENUS_CTE + "\nSELECT * FROM complete"

MENUS_LATEST_SQL = "WITH " + COMPLETE_MENUS_CTE + """
SELECT id, date, menu_raw, restaurant_name, timestamp FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY timestamp DESC, menu_raw DESC, date DESC, restaurant_name DESC) AS rn
    FROM complete
)
WHERE rn = 1"""

NORMALIZED_MENU_TEXT_SQL = "WITH " + MENU_TOKENS_CTE + """
SELECT id, date, menu_raw, restaurant_name, timestamp, menu_clean FROM cleaned"""

MENU_TOKENS_SQL = "WITH " + MENU_TOKENS_CTE + """
SELECT id, date, menu_raw, restaurant_name, timestamp, tokens FROM tok"""

TOKENIZED_MENUS_SQL = "WITH " + MENU_WORDS_CTE + """
SELECT id, date, menu_raw, restaurant_name, timestamp, menus_tokenized FROM lists"""

CLEAN_WORD_ARRAYS_SQL = "WITH " + COMPLETE_MENUS_CTE + r"""
SELECT id, date, menu_raw, restaurant_name, timestamp,
       list_filter(
           list_transform(
               list_filter(string_split_regex(menu_raw, '[\t\n\x0B\f\r\x{85}\p{Z}]+'),
                           lambda p: p <> '' AND p <> ','),
               lambda p: regexp_replace(p, '[^a-zA-ZäÄöÖåÅ\p{Nd}]', '', 'g')),
           lambda p: p <> '') AS words
FROM complete"""

MENU_TOKENS_CSV_SQL = "WITH " + MENU_WORDS_CTE + """
SELECT id, date, menu_raw, restaurant_name, timestamp, array_to_string(menus_tokenized, ',') AS tokens_csv
FROM lists"""

RESTAURANT_DISPLAY_LABELS_SQL = "WITH " + COMPLETE_MENUS_CTE + """
SELECT restaurant_name,
       'Ravintola ' || upper(substring(restaurant_name, 1, 1)) || lower(substring(restaurant_name, 2)) AS cloud_title,
       'Most Frequent Words in Ravintola ' || upper(substring(restaurant_name, 1, 1))
           || lower(substring(restaurant_name, 2)) AS chart_title
FROM (SELECT DISTINCT restaurant_name FROM complete)"""

LEXICON_COVERAGE_SQL = "WITH " + MENU_WORDS_CTE + """,
per_restaurant AS (
    SELECT restaurant_name, CAST(count(*) AS BIGINT) AS tokens, CAST(count(lemma) AS BIGINT) AS known_tokens
    FROM content GROUP BY restaurant_name
)
SELECT r.restaurant_name, coalesce(p.tokens, 0) AS tokens, coalesce(p.known_tokens, 0) AS known_tokens,
       CASE WHEN p.tokens > 0 THEN CAST(p.known_tokens AS DOUBLE) / p.tokens END AS coverage
FROM (SELECT DISTINCT restaurant_name FROM complete) r LEFT JOIN per_restaurant p USING (restaurant_name)"""

MENU_WORD_FREQUENCIES_SQL = "WITH " + MENU_WORDS_CTE + "\nSELECT * FROM freq"

TOP_WORDS_PER_RESTAURANT_SQL = "WITH " + MENU_WORDS_CTE + """
SELECT restaurant_name, word, frequency, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_name ORDER BY frequency DESC, word ASC) AS rank
    FROM freq
)
WHERE rank <= 50"""

WORD_CLOUD_WEIGHTS_SQL = "WITH " + MENU_WORDS_CTE + """
SELECT restaurant_name, word, frequency,
       CAST(frequency AS DOUBLE) / max(frequency) OVER (PARTITION BY restaurant_name) AS weight
FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_name ORDER BY frequency DESC, word ASC) AS rank
    FROM freq
)
WHERE rank <= 200"""

VOCABULARY_SIZE_SQL = "WITH " + MENU_WORDS_CTE + """
SELECT CAST(count(DISTINCT word) AS BIGINT) AS vocabulary_size FROM words"""

RESTAURANT_VOCABULARY_SIZE_SQL = "WITH " + MENU_WORDS_CTE + """
SELECT r.restaurant_name, coalesce(f.distinct_words, 0) AS distinct_words, coalesce(f.word_count, 0) AS word_count
FROM (SELECT DISTINCT restaurant_name FROM complete) r
LEFT JOIN (
    SELECT restaurant_name, CAST(count(*) AS BIGINT) AS distinct_words, CAST(sum(frequency) AS BIGINT) AS word_count
    FROM freq GROUP BY restaurant_name
) f USING (restaurant_name)"""

RESTAURANT_CORPUS_SQL = "WITH " + MENU_WORDS_CTE + """
SELECT restaurant_name,
       array_to_string(flatten(list(menus_tokenized ORDER BY id, timestamp, menu_raw)), ' ') AS corpus
FROM lists
GROUP BY restaurant_name"""

TOP_WORDS_LATEST_MENUS_SQL = "WITH " + MENU_WORDS_CTE + """,
latest AS (
    SELECT rid FROM (
        SELECT rid, row_number() OVER (
            PARTITION BY id ORDER BY timestamp DESC, menu_raw DESC, date DESC, restaurant_name DESC) AS rn
        FROM tok
    )
    WHERE rn = 1
),
latest_freq AS (
    SELECT restaurant_name, word, CAST(count(*) AS BIGINT) AS frequency
    FROM words WHERE rid IN (SELECT rid FROM latest) GROUP BY ALL
)
SELECT restaurant_name, word, frequency, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_name ORDER BY frequency DESC, word ASC) AS rank
    FROM latest_freq
)
WHERE rank <= 50"""

MENU_WORD_CLOUD_SQL = TOP_WORDS_PER_RESTAURANT_SQL


DISH_WORD_ROTATION_SQL = "WITH " + MENU_WORDS_CTE + """,
latest AS (
    SELECT rid FROM tok
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY timestamp DESC, menu_raw DESC, date DESC, restaurant_name DESC) = 1
)
SELECT restaurant_name, word, count(DISTINCT date) AS days_served, min(date) AS first_served, max(date) AS last_served,
       CASE WHEN count(DISTINCT date) > 1
            THEN (max(date) - min(date)) / CAST(count(DISTINCT date) - 1 AS DOUBLE) END AS average_gap_days
FROM words WHERE rid IN (SELECT rid FROM latest)
GROUP BY restaurant_name, word"""

"""From menu text to ordered base-form word lists.

Per menu: normalize the text, split it into tokens, drop stop words and all-digit tokens,
replace each token by its lower-cased lemma when the lexicon knows it, then drop blank
results and the domain stop words.

Stop list and lexicon are looked up with one equi-join on the token. Spark broadcasts the
lookup table only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and otherwise shuffles both sides, so a lexicon of any size works. Word statistics count
the tokens first and look up only the distinct ones; jobs that need each menu's list
regroup its words, keyed by a hash of the whole menu row so that the text itself never
travels with each token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunchlens.functions.text import (
    DOMAIN_STOP_WORDS,
    is_blank,
    is_digits,
    normalize_menu_text,
    tokenize,
)

# A 96-bit key per distinct menu row: a 64-bit and a 32-bit hash of all its columns.
# Exact copies share it, and a clash between different rows is vanishingly unlikely.
ROW_KEY = ["_row_xx", "_row_mm"]


def with_menu_clean(menus: DataFrame) -> DataFrame:
    """Add ``menu_clean``, the normalized menu text."""
    return menus.withColumn("menu_clean", normalize_menu_text(F.col("menu_raw")))


def with_tokens(menus: DataFrame, name: str = "tokens") -> DataFrame:
    """Add the ordered words of the normalized menu text."""
    return menus.withColumn(name, tokenize(normalize_menu_text(F.col("menu_raw"))))


def base_forms(rows: DataFrame, lexicon: DataFrame, stop_words: DataFrame, domain_words: list[str] = DOMAIN_STOP_WORDS) -> DataFrame:
    """``rows`` plus what becomes of each ``token``: ``content``, ``known`` and ``word``.

    ``content`` is TRUE for tokens that are neither stop words nor all digits, ``known``
    when the lexicon has a lemma for such a token, and ``word`` is the final base form, or
    NULL where the token is dropped. Stop list and lexicon form one lookup table, so the
    rows are joined once and adaptive execution can split a frequent token.
    """
    lemmas = lexicon.select(F.col("surface").alias("token"), F.lower("lemma").alias("_lemma"), F.lit(False).alias("_stop"))
    stops = stop_words.select(F.col("word").alias("token"), F.lit(None).cast("string").alias("_lemma"), F.lit(True).alias("_stop"))
    lookup = lemmas.union(stops).groupBy("token").agg(F.max("_lemma").alias("_lemma"), F.max("_stop").alias("_stop"))
    token, lemma = F.col("token"), F.col("_lemma")
    content = token.isNotNull() & ~F.coalesce("_stop", F.lit(False)) & ~F.coalesce(is_digits(token), F.lit(False))
    base = F.coalesce(lemma, token)
    word = F.when(content & ~is_blank(base) & ~base.isin(*domain_words), base)
    return rows.join(lookup, "token", "left").select(
        *rows.columns, content.alias("content"), (content & lemma.isNotNull()).alias("known"), word.alias("word")
    )


def menu_words(
    menus: DataFrame, lexicon: DataFrame, stop_words: DataFrame, keep: list[str], domain_words: list[str] = DOMAIN_STOP_WORDS
) -> DataFrame:
    """One row per word of each menu: ``keep`` columns, its position ``pos`` and ``word``."""
    tokens = tokenize(normalize_menu_text(F.col("menu_raw")))
    rows = menus.select(*keep, F.posexplode(tokens).alias("pos", "token")).where(~is_digits(F.col("token")))
    return base_forms(rows, lexicon, stop_words, domain_words).where("word IS NOT NULL").select(*keep, "pos", "word")


def word_counts(
    menus: DataFrame, lexicon: DataFrame, stop_words: DataFrame, group: list[str], domain_words: list[str] = DOMAIN_STOP_WORDS
) -> DataFrame:
    """How often each token occurs per ``group``, with its base form (see ``base_forms``).

    Tokens are counted before they are looked up, so the lookup sees each distinct token of a
    group once, however frequent it is. Several tokens may share a ``word``: sum their
    ``occurrences``. A menu without tokens counts as one NULL token, so every group has a row.
    """
    tokens = tokenize(normalize_menu_text(F.col("menu_raw")))
    counted = menus.select(*group, F.explode_outer(tokens).alias("token")).groupBy(*group, "token")
    return base_forms(counted.agg(F.count(F.lit(1)).alias("occurrences")), lexicon, stop_words, domain_words)


def _with_row_key(menus: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in menus.columns]
    return menus.withColumn(ROW_KEY[0], F.xxhash64(*cols)).withColumn(ROW_KEY[1], F.hash(*cols))


def tokenized_menus(
    menus: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    domain_words: list[str] = DOMAIN_STOP_WORDS,
    name: str = "menus_tokenized",
) -> DataFrame:
    """Each menu row (copies kept) with its ordered list of base-form words.

    Word rows are regrouped per distinct menu row, identified by a hash key of all its
    columns: exact copies share the key, so the map-side ``collect_set`` of ``(pos, word)``
    collapses them before the shuffle and a menu copied many times costs no more than one
    copy. Only the key and the words travel; the lists are then joined back to every row
    on the two key columns.
    """
    keyed = _with_row_key(menus)
    words = menu_words(keyed, lexicon, stop_words, keep=ROW_KEY, domain_words=domain_words)
    lists = words.groupBy(*ROW_KEY).agg(F.collect_set(F.struct("pos", "word")).alias("_words"))
    joined = keyed.join(lists, ROW_KEY, "left")
    ordered = F.transform(F.array_sort(F.col("_words")), lambda x: x["word"])
    return joined.select(*menus.columns, F.coalesce(ordered, F.array().cast("array<string>")).alias(name))

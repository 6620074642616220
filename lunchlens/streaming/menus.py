"""Menu word counts kept current with Structured Streaming.

New menu versions stream through the same filters and text cleaning as the batch job. The state
counts tokens per restaurant; lexicon and stop list are looked up when the counts are read, for
each distinct token once, so that a changed lexicon applies to all menus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunchlens.functions.text import normalize_menu_text, tokenize
from lunchlens.operators.menus import complete_menus
from lunchlens.operators.tokens import base_forms
from lunchlens.operators.words import word_frequencies
from lunchlens.streaming.sources import keep_in_state, read_state


def keep_token_counts(menus: DataFrame, checkpoint: str) -> None:
    """Count the tokens of each restaurant over all menu versions available now."""
    tokens = tokenize(normalize_menu_text(F.col("menu_raw")))
    rows = complete_menus(menus).select("restaurant_name", F.explode(tokens).alias("token"))
    keep_in_state(rows.groupBy("restaurant_name", "token").agg(F.count(F.lit(1))), checkpoint)


def read_word_counts(spark: SparkSession, checkpoint: str, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """How often each base form occurs per restaurant."""
    counts = read_state(spark, checkpoint, "restaurant_name string, token string, occurrences long")
    return word_frequencies(base_forms(counts, lexicon, stop_words))

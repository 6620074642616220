"""Menu filters, text cleaning and word statistics on hand-sized inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lunchlens.functions.text import clean_words, display_label, normalize_menu_text, tokenize
from lunchlens.operators import menus as M
from lunchlens.operators import words as W
from lunchlens.operators.tokens import tokenized_menus, word_counts
from tests import small_tables as S


def _tokenized(spark):
    return tokenized_menus(M.complete_menus(S.menus(spark)), S.lexicon(spark), S.stop_words(spark))


def test_usable_and_complete_filters(spark):
    menus = S.menus(spark)
    assert sorted(r["id"] for r in M.usable_menus(menus).collect()) == [1, 1, 6, 7, 8]
    assert sorted(r["id"] for r in M.complete_menus(menus).collect()) == [1, 1, 6, 8]


def test_word_lists_keep_order_and_repeats(spark):
    got = sorted((r["id"], r["timestamp"].hour, r["menus_tokenized"]) for r in _tokenized(spark).collect())
    assert got == [
        (1, 8, ["lohikeitto", "leipä"]),
        (1, 9, ["g", "lohikeitto"]),
        (6, 8, ["cr", "me", "br", "l", "e", "c", "suljettu"]),
        (8, 8, []),
    ]


def test_copies_of_a_menu_each_get_their_list(spark):
    rows = [*S.MENU_ROWS, S.MENU_ROWS[0], S.MENU_ROWS[0]]
    got = tokenized_menus(M.complete_menus(S.menus(spark, rows)), S.lexicon(spark), S.stop_words(spark))
    lists = [r["menus_tokenized"] for r in got.collect() if r["timestamp"].hour == 8 and r["id"] == 1]
    assert lists == [["lohikeitto", "leipä"]] * 3


def test_vocabulary_top_words_and_cloud_weights(spark):
    words = word_counts(M.complete_menus(S.menus(spark)), S.lexicon(spark), S.stop_words(spark), ["restaurant_name"])
    assert W.vocabulary_size(words).first()["vocabulary_size"] == 10
    freq = W.word_frequencies(words)
    top = [tuple(r) for r in W.top_words(freq).where("restaurant_name = 'sulo'").orderBy("rank").collect()]
    assert top == [("sulo", "lohikeitto", 2, 1), ("sulo", "g", 1, 2), ("sulo", "leipä", 1, 3)]
    weights = {r["word"]: r["weight"] for r in W.cloud_weights(freq).where("restaurant_name = 'sulo'").collect()}
    assert weights == {"lohikeitto": 1.0, "g": 0.5, "leipä": 0.5}
    assert W.top_words(freq).where("restaurant_name = 'blank'").count() == 0


def test_restaurants_without_words_still_get_a_vocabulary_row(spark):
    words = word_counts(
        M.complete_menus(S.menus(spark)), S.lexicon(spark), S.stop_words(spark), ["restaurant_name"]
    )
    got = {r["restaurant_name"]: (r["distinct_words"], r["word_count"]) for r in W.restaurant_vocabulary(words).collect()}
    assert got == {"sulo": (3, 4), "old mill": (7, 7), "blank": (0, 0)}
    coverage = {r["restaurant_name"]: r["coverage"] for r in W.lexicon_coverage(words).collect()}
    assert coverage["blank"] is None and coverage["sulo"] == 2 / 6


def test_corpus_joins_lists_in_menu_order(spark):
    corpus = {r["restaurant_name"]: r["corpus"] for r in W.group_corpus(_tokenized(spark)).collect()}
    assert corpus == {"sulo": "lohikeitto leipä g lohikeitto", "old mill": "cr me br l e c suljettu", "blank": ""}


def _one(spark, column):
    return spark.range(1).select(column.alias("v")).first()["v"]


def test_scalar_text_cases(spark):
    def tokens(text):
        return _one(spark, tokenize(normalize_menu_text(F.lit(text))))

    assert tokens("a (http://x) b (c) d") == ["a", "d"]
    assert tokens("kala-keitto 12,50€") == ["kala", "keitto", "12", "50"]
    assert tokens("http://x riisi") == ["riisi"]
    assert tokens("a (b (c) d)") == ["a", "d"]
    assert tokens("(unclosed note") == ["unclosed", "note"]
    assert _one(spark, clean_words(F.lit("kala-keitto, , (L) !! 12"))) == ["kalakeitto", "L", "12"]
    assert _one(spark, display_label(F.lit("oLD mill"), "Ravintola ")) == "Ravintola Old mill"


def test_array_token_filters_keep_order_and_repeats(spark):
    from lunchlens.functions.text import drop_blank_tokens, drop_domain_words, drop_non_words, drop_stop_words, matches

    tokens = F.array(*[F.lit(t) for t in ["sulo", "ja", "kala", "12", " ", "kala", "burger", "١٢"]])
    assert _one(spark, drop_stop_words(tokens, ["ja"])) == ["sulo", "kala", "12", " ", "kala", "burger", "١٢"]
    assert _one(spark, drop_non_words(tokens)) == ["sulo", "ja", "kala", "kala", "burger"]
    assert _one(spark, drop_blank_tokens(tokens)) == ["sulo", "ja", "kala", "12", "kala", "burger", "١٢"]
    assert _one(spark, drop_domain_words(tokens)) == ["ja", "kala", "12", " ", "kala", "١٢"]
    assert _one(spark, matches(F.lit("dislike"), "like")) is False
    assert _one(spark, matches(F.lit("a SULJETTU b"), "%SULJETTU%")) is True

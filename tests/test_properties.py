"""Properties checked against brute-force Python versions on generated inputs."""

from __future__ import annotations

import datetime as dt
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lunchlens.functions.text import clean_words, normalize_menu_text, tokenize
from lunchlens.plans.reviews import current_reviews
from lunchlens.sources.schemas import REVIEW_SCHEMA

REACTIONS = ["like", "neutral", "dislike"]
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

review_rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.integers(1, 3),
        st.integers(1, 3),
        st.sampled_from(REACTIONS),
        st.integers(0, 4),
        st.sampled_from(["a", "b", "B", "a "]),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=review_rows)
def test_latest_version_matches_brute_force_in_any_order(spark, rows):
    data = [(i, u, m, r, BASE + dt.timedelta(days=d), n) for i, u, m, r, d, n in rows]
    df = spark.createDataFrame(data, REVIEW_SCHEMA)
    expected = {}
    for row in data:
        key = (row[4], row[1], row[2], row[3], row[5])
        if row[0] not in expected or key > expected[row[0]][0]:
            expected[row[0]] = (key, row)
    forward = sorted(tuple(r) for r in current_reviews(df).collect())
    backward = sorted(tuple(r) for r in current_reviews(spark.createDataFrame(data[::-1], REVIEW_SCHEMA).repartition(3)).collect())
    want = sorted((r[0], r[1], r[2], r[3], r[4].replace(tzinfo=None), r[5]) for _, r in expected.values())
    assert forward == backward == want


def _kept(character: str) -> bool:
    return character in "äÄöÖåÅ" or (character.isascii() and character.isalpha()) or unicodedata.category(character) == "Nd"


def _words_outside(text: str) -> list[str]:
    """Words of a text read character by character, passing over links and closed brackets."""
    outside, at = [], 0
    while at < len(text):
        if text.startswith("http", at) and not text[at + 4 : at + 5].isspace() and at + 4 < len(text):
            while at < len(text) and not text[at].isspace():
                at += 1
        else:
            outside.append(text[at])
            at += 1
    words, at = [""], 0
    while at < len(outside):
        if outside[at] == "(" and ")" in outside[at:]:
            at = outside.index(")", at)
        if _kept(outside[at]):
            words[-1] += outside[at].lower()
        else:
            words.append("")
        at += 1
    return [word for word in words if word]


# Characters for generated menu text: letters, Nordic and other accented letters, ASCII
# and non-ASCII digits, ASCII and Unicode spaces, brackets, URL pieces and punctuation.
TEXT_ALPHABET = list("abcXYZäÖåéü019٣ \t\n\r()http:/.,-€") + [" ", " ", "\U0001f600"]


@settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.text(alphabet=TEXT_ALPHABET, max_size=40), min_size=1, max_size=20))
def test_tokens_match_a_character_walk(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["tokens"] for r in df.select(tokenize(normalize_menu_text(F.col("t"))).alias("tokens")).collect()]
    want = [_words_outside(t) for t in texts]
    assert got == want


@settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.text(alphabet=TEXT_ALPHABET, max_size=40), min_size=1, max_size=20))
def test_clean_words_match_a_character_walk(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["w"] for r in df.select(clean_words(F.col("t")).alias("w")).collect()]
    bare = [["".join(filter(_kept, word)) for word in t.split()] for t in texts]
    assert got == [[word for word in words if word] for words in bare]

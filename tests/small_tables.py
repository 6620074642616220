"""Hand-sized review and menu tables with odd rows, built in the tests themselves.

Names, texts and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from lunchlens.sources.schemas import LEXICON_SCHEMA, MENU_SCHEMA, REVIEW_SCHEMA, STOP_WORDS_SCHEMA


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def day(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


REVIEW_ROWS = [
    (1, 10, 100, "like", "2023-12-31 23:59:59", "sulo"),  # superseded
    (1, 10, 100, "dislike", "2024-01-01 00:00:00", "sulo"),  # wins, moves the review to 2024
    (2, 11, 100, "like", "2024-01-01 11:00:00", "sulo"),  # stays current ...
    (2, 11, 100, "LIKE", "2024-01-02 11:00:00", "sulo"),  # ... as this one is invalid
    (3, 12, 100, "neutral", "2024-01-01 12:00:00", "sulo"),
    (4, 10, 101, "like", "2024-02-29 11:00:00", "old mill"),
    (4, 10, 101, "dislike", "2024-02-28 11:00:00", "old mill"),  # arrives late, loses
    (5, 13, 102, "like", "2023-12-15 11:00:00", "old mill"),
    (None, 14, 100, "like", "2024-01-01 13:00:00", "sulo"),  # fails valid_id
    (6, None, 100, "like", "2024-01-01 14:00:00", "sulo"),  # fails valid_info
    (7, 15, 100, None, "2024-01-01 15:00:00", "sulo"),  # valid_review is not TRUE
    (8, 16, 100, "like", None, "sulo"),  # fails valid_info
]

MENU_ROWS = [
    (1, "2024-01-01", "Lohikeitto (L, G) ja leipää http://example.org/a", "sulo", "2024-01-01 08:00:00"),
    (1, "2024-01-01", "Sulo BRGR 200 g, lohikeittoa", "sulo", "2024-01-01 09:00:00"),
    (2, "2024-01-01", "SULJETTU", "old mill", "2024-01-01 08:01:00"),
    (3, "2024-01-02", "Lounaslistaa ei löytynyt tälle päivälle", "old mill", "2024-01-02 08:00:00"),
    (4, "2024-01-03", "", "old mill", "2024-01-03 08:00:00"),
    (5, "2024-01-04", None, "old mill", "2024-01-04 08:00:00"),
    (6, "2024-02-29", "Crème brûlée (a (b) c) suljettu", "old mill", "2024-02-29 08:00:00"),
    (7, "2024-03-01", "Keitto", None, "2024-03-01 08:00:00"),
    (8, "2024-03-02", "  ", "blank", "2024-03-02 08:00:00"),
]


def reviews(spark, rows=REVIEW_ROWS):
    return spark.createDataFrame([(i, u, m, r, ts(c), n) for i, u, m, r, c, n in rows], REVIEW_SCHEMA)


def menus(spark, rows=MENU_ROWS):
    return spark.createDataFrame([(i, day(d), t, n, ts(s)) for i, d, t, n, s in rows], MENU_SCHEMA)


def lexicon(spark):
    return spark.createDataFrame([("leipää", "leipä"), ("lohikeittoa", "lohikeitto")], LEXICON_SCHEMA)


def stop_words(spark):
    return spark.createDataFrame([("ja",)], STOP_WORDS_SCHEMA)

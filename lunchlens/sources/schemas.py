"""Declared schemas of the stored tables.

Reading with a declared schema skips schema inference and fails fast when a file does not
match what the jobs expect.
"""

from pyspark.sql import types as T

REVIEW_COLUMNS = ["id", "user_id", "message_id", "reaction_type", "created_at", "restaurant_name"]
MENU_COLUMNS = ["id", "date", "menu_raw", "restaurant_name", "timestamp"]

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("reaction_type", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("restaurant_name", T.StringType()),
    ]
)

MENU_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("menu_raw", T.StringType()),
        T.StructField("restaurant_name", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("surface", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]
)

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

# Stored table name -> declared schema.
TABLE_SCHEMAS = {
    "reviews_bronze": REVIEW_SCHEMA,
    "user_reactions": REVIEW_SCHEMA,
    "menus_bronze": MENU_SCHEMA,
    "menus": MENU_SCHEMA,
    "lemma_lexicon": LEXICON_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
}

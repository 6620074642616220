"""Word statistics per restaurant.

Statistics take counted tokens (see ``tokens.word_counts``), which are few even for a
restaurant holding a large share of all words. Top-k uses ``row_number`` with a
filter on it, which Spark turns into a group limit applied before and after the shuffle:
each task forwards at most k rows per restaurant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def word_frequencies(words: DataFrame, group: str = "restaurant_name") -> DataFrame:
    """Occurrences of each word per group; repeats and every version count.

    ``words`` has one row per word, or counted tokens with their ``occurrences``.
    """
    total = F.sum("occurrences") if "occurrences" in words.columns else F.count(F.lit(1))
    return words.where("word IS NOT NULL").groupBy(group, "word").agg(total.alias("frequency"))


def _rank_window(group: str, count: str) -> Window:
    return Window.partitionBy(group).orderBy(F.col(count).desc(), F.col("word").asc())


def top_words(freq: DataFrame, group: str = "restaurant_name", k: int = 50, count: str = "frequency") -> DataFrame:
    """The ``k`` most frequent words per group; ties by word in code-point order."""
    ranked = freq.withColumn("rank", F.row_number().over(_rank_window(group, count)))
    return ranked.where(F.col("rank") <= k).select(group, "word", count, "rank")


def cloud_weights(freq: DataFrame, group: str = "restaurant_name", max_words: int = 200) -> DataFrame:
    """The ``max_words`` most frequent words per group, weighted by frequency / group maximum.

    The group maximum is the first word's frequency, so it is taken from the limited rows.
    """
    top = top_words(freq, group, max_words)
    peak = F.max("frequency").over(Window.partitionBy(group))
    return top.select(group, "word", "frequency", (F.col("frequency") / peak).alias("weight"))


def vocabulary_size(words: DataFrame) -> DataFrame:
    """Exact number of distinct words, as one row."""
    return words.agg(F.count_distinct("word").alias("vocabulary_size"))


def vocabulary_size_estimate(words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct words; mergeable, independent of row order."""
    return words.agg(F.approx_count_distinct("word", rsd).alias("vocabulary_size_estimate"))


def restaurant_vocabulary(counts: DataFrame, group: str = "restaurant_name") -> DataFrame:
    """Distinct words and word occurrences per group, 0 and 0 for a group without words."""
    return counts.groupBy(group).agg(
        F.count_distinct("word").alias("distinct_words"), _total(F.col("word").isNotNull()).alias("word_count")
    )


def _total(condition: Column) -> Column:
    """Occurrences of the tokens that meet ``condition``."""
    return F.sum(F.when(condition, F.col("occurrences")).otherwise(0))


def restaurant_vocabulary_estimate(counts: DataFrame, group: str = "restaurant_name", log_buckets: int = 14) -> DataFrame:
    """Estimate of the distinct words per group from a sketch that is exact for small vocabularies."""
    sketch = F.hll_sketch_agg("word", F.lit(log_buckets))
    return counts.groupBy(group).agg(F.hll_sketch_estimate(sketch).alias("distinct_words_estimate"))


def lexicon_coverage(counts: DataFrame, group: str = "restaurant_name") -> DataFrame:
    """Per group: content tokens, how many the lexicon knows, and their ratio."""
    stats = counts.groupBy(group).agg(_total(F.col("content")).alias("tokens"), _total(F.col("known")).alias("known_tokens"))
    coverage = F.when(F.col("tokens") > 0, F.col("known_tokens") / F.col("tokens"))
    return stats.select(group, "tokens", "known_tokens", coverage.cast("double").alias("coverage"))


def group_corpus(tokenized: DataFrame, group: str = "restaurant_name", tokens: str = "menus_tokenized") -> DataFrame:
    """All words of a group as one space-separated text, rows in (id, timestamp, text) order.

    Built in two steps: first the words of each menu id's versions, ordered by stamp and
    text, become one text per id; then those texts are joined per group in id order. The
    menu texts used to break ties stay in the per-id step, so the per-group step holds only
    the words. The result holds a group's whole text in one row by design: it is an export
    for tools that take one text per restaurant.
    """
    versions = F.collect_list(F.struct("timestamp", "menu_raw", F.col(tokens).alias("_w")))
    per_id = tokenized.groupBy(group, "id").agg(versions.alias("_v"))
    id_words = F.flatten(F.transform(F.array_sort("_v"), lambda v: v["_w"]))
    per_id = per_id.select(group, "id", F.array_join(id_words, " ").alias("_text"))
    grouped = per_id.groupBy(group).agg(F.collect_list(F.struct("id", "_text")).alias("_ids"))
    texts = F.filter(F.transform(F.array_sort("_ids"), lambda r: r["_text"]), lambda t: t != F.lit(""))
    return grouped.select(group, F.array_join(texts, " ").alias("corpus"))

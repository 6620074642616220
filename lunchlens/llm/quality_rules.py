"""Keeping or rejecting documents by statistics of their text.

Two fixed rules reject very short and very repetitive texts. The rest is judged by
gradient-boosted trees over the statistics, fitted to quality labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunchlens.llm.boosted_trees import BoostedTrees, fit_trees
from lunchlens.llm.samples import labelled_sample
from lunchlens.llm.text import schema_with
from lunchlens.llm.words import Shingles, Words, text_slices

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Each feature of the trees, and whether it may only raise (1) or lower (-1) the chance of a bad text.
FEATURES = {
    "symbols_per_word": 1,
    "duplicate_line_share": 1,
    "repeated_word_share": 1,
    "repeated_run_share": 1,
    "capital_share": 0,
    "punctuation_share": 0,
    "characters_per_word": 0,
    "words": 0,
}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL, _CAPITAL, _MARK = (np.isin(np.arange(256), list(s)) for s in (b"#*$%&|<>", bytes(range(65, 91)), b"!\"'()+,-./:;=?@[]^_`{}~\\"))


def text_statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The counts named in ``COUNTS`` and the features named in ``FEATURES``, a row for each text."""
    words = Words.of(texts)
    n = words.counts
    body = words.buffer[: words.text_at[-1]]
    of_word = np.zeros(len(body) + 1, dtype=np.int8)
    of_word[words.start], of_word[words.end] = 1, -1
    of_word = np.cumsum(of_word, dtype=np.int8)[:-1].astype(bool)
    word_chars = words.per_text(of_word & ((body & 0xC0) != 0x80))
    symbols = words.per_text(_SYMBOL[body])

    duplicate_lines, lines = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        filled = [line for line in text.split(b"\n") if line.strip()]
        lines[i], duplicate_lines[i] = len(filled), len(filled) - len(set(filled))

    runs = Shingles.of(words, 3, short=False)
    order, same = runs.repeats()
    repeated = same.copy()
    repeated[:-1] |= same[1:]  # the first of them too
    covered = np.zeros(len(words.start) + 3, dtype=bool)
    for k in range(3):
        covered[runs.word[order[repeated]] + k] = True
    total = np.concatenate(([0], np.cumsum(covered)))
    repeat_words = total[words.first[1:]] - total[words.first[:-1]]

    single = Shingles.of(words, 1, short=False)
    order, same = single.repeats()
    repeated_words = np.bincount(single.text[order[same]], minlength=len(texts))
    counts = np.stack([n, word_chars, symbols, duplicate_lines, repeat_words], axis=1)
    per_word, per_char = np.maximum(n, 1), np.maximum(word_chars, 1)
    features = [
        symbols / per_word,
        duplicate_lines / np.maximum(lines, 1),
        repeat_words / per_word,
        repeated_words / per_word / np.log2(per_word + 1),  # long texts repeat words anyway
        words.per_text(_CAPITAL[body]) / per_char,
        words.per_text(_MARK[body]) / per_char,
        word_chars / per_word,
        np.log2(n + 1),
    ]
    return counts.astype(np.int64), np.stack(features, axis=1)


def fit_quality_trees(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees:
    """Trees for the chance that a text is bad (``quality`` 0 in ``labels``).

    They are fitted to at most ``max_rows`` labelled documents, chosen by a hash of ``doc_id``; the
    driver gets eight numbers for each. Without labels the trees give every text one half.
    """
    wanted = labelled_sample(docs, labels.select("doc_id", F.col("quality").alias("label")), max_rows)
    rows = wanted.mapInArrow(_features, "label int, features array<double>").toPandas()
    x = np.stack(rows["features"].to_list()) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit_trees(x, (rows["label"].to_numpy() == 0).astype(float), np.array(list(FEATURES.values())))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            features = pa.array(list(text_statistics(texts)[1]), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, len(texts)), features], ["label", "features"])


def judge_quality(docs: DataFrame, trees: BoostedTrees, max_bad: float = 0.5) -> DataFrame:
    """Count what the rules need and decide whether each document is kept.

    ``base_failed``: fewer than 50 words, or over half of the words lie in runs of three words that
    the text has more than once. ``kept``: not ``base_failed``, and the trees' chance of a bad text,
    ``bad``, is at most ``max_bad``. Missing and empty texts have no words and fail.

    Returns the columns of ``docs`` followed by the counts, ``base_failed``, ``bad`` and ``kept``; a
    column of ``docs`` with one of these names is replaced. Each row is judged alone.
    """
    new = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, bad double, kept boolean"
    docs = docs.drop(*[c.split()[0] for c in new.split(", ")]).withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(partial(_judge, trees=trees, max_bad=max_bad), schema_with(docs, new))


def _judge(batches: Iterator[pa.RecordBatch], trees: BoostedTrees, max_bad: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            counts, features = text_statistics(texts)
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
            bad = trees.probability(features)
            rows = batch.slice(first, len(texts))
            new = [*counts.T, failed, bad, ~failed & (bad <= max_bad)]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *(pa.array(np.ascontiguousarray(c)) for c in new)],
                [*batch.schema.names, *COUNTS, "base_failed", "bad", "kept"],
            )

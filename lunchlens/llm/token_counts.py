"""Exact token counts of a corpus for every context length."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How byte-level tokenizers split text into words before encoding them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space too long for the pattern's look-ahead, which takes memory for every character.
LONG_SPACE = re.compile("[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]{1000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a ``.tiktoken`` file. It is read here, on the driver, and sent to the tasks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_lengths(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``n_tokens`` of every whole text of ``docs``; 0 for missing and empty ones.

    Repeated rows count each, and other columns are ignored. A text is held by one task, with its tokens.
    """
    return docs.select(F.col("text").cast("string")).mapInArrow(partial(_lengths, ranks=ranks), "n_tokens long")


class TokenCounter:
    """Counts the tokens of texts of any length, as the tokenizer would encode them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def count(self, text: str) -> int:
        """Long white space is encoded apart; its last character belongs to the word after it, as in the pattern."""
        n = at = 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            n += len(self.words.encode_ordinary(text[at : run.start()])) + len(self.spaces.encode_ordinary(text[run.start() : end]))
            at = end
        return n + len(self.words.encode_ordinary(text[at:]))


def _lengths(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    counter = TokenCounter(ranks)
    for batch in batches:
        lengths = [counter.count(t or "") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])


def length_histogram(lengths: DataFrame) -> DataFrame:
    """What a context of each length would hold, from ``n_tokens`` of every document.

    One row per ``n_tokens`` that occurs: ``n_documents`` of that length, ``n_longer`` and ``n_up_to``
    (longer documents, and the others), ``share_up_to`` (the quantile that the length is),
    ``tokens_up_to`` (tokens of documents that fit whole) and ``tokens_truncated`` (all tokens, if longer
    documents are cut to this length). Between two rows the counts stay those of the lower one
    and ``tokens_truncated`` grows by ``n_longer`` for each token more.

    Documents are first counted by length. The running sums then read one row per length, which
    are as many as the longest document has tokens at most, whatever the number of documents.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_documents"))
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n, size = F.col("n_documents"), F.col("n_tokens")
    sums = counts.select(
        size,
        n,
        F.coalesce(F.sum(n).over(longer), F.lit(0)).alias("n_longer"),
        F.coalesce(F.sum(n * size).over(longer), F.lit(0)).alias("tokens_longer"),
        F.sum(n).over(every).alias("n_all"),
        F.sum(n * size).over(every).alias("tokens_all"),
    )
    up_to = F.col("n_all") - F.col("n_longer")
    fit = F.col("tokens_all") - F.col("tokens_longer")
    return sums.select(
        size,
        n,
        "n_longer",
        up_to.alias("n_up_to"),
        (up_to / F.col("n_all")).alias("share_up_to"),
        fit.alias("tokens_up_to"),
        (fit + F.col("n_longer") * size).alias("tokens_truncated"),
    )

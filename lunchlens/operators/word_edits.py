"""What changed between two ordered word lists."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDITS = T.StructType().add("added", T.ArrayType(T.StringType())).add("removed", T.ArrayType(T.StringType())).add("moved_words", T.LongType())


def words_in_order(before: list[str], after: list[str]) -> int:
    """Length of the longest sequence of words that both lists hold in the same order, gaps allowed.

    Each word of ``after`` is matched with its places in ``before``; the longest run of rising places is the answer.
    """
    places = defaultdict(list)
    for i, word in enumerate(before):
        places[word].append(i)
    ends = []  # ends[n]: the earliest place at which a sequence of n + 1 words can end
    for word in after:
        for i in reversed(places.get(word, ())):
            at = bisect_left(ends, i)
            ends[at : at + 1] = [i]
    return len(ends)


def compare_words(before: list[str], after: list[str]) -> tuple[list[str], list[str], int]:
    """Words that ``after`` has more often, words that it has less often, and how many of the others moved."""
    old, new = Counter(before), Counter(after)
    moved = 0 if before == after else (old & new).total() - words_in_order(before, after)
    return sorted((new - old).elements()), sorted((old - new).elements()), moved


@F.pandas_udf(EDITS)
def word_edits(before: pd.Series, after: pd.Series) -> pd.DataFrame:
    """``compare_words`` of two word-list columns without NULLs."""
    edits = [compare_words(list(a), list(b)) for a, b in zip(before, after)]
    return pd.DataFrame(edits, columns=EDITS.names)

"""Finding the periods over which a share keeps one level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# A run of days is split where its hits deviate this much, squared, from an even spread (20 * deviation² >= 37 * expected):
# by chance alone that happens about once in twenty runs.
DEVIATION, EXPECTED = 20, 37


def shift_after(hits: np.ndarray, rows: np.ndarray) -> int | None:
    """Position of the last day before the clearest shift in ``hits / rows``, or None if the level holds throughout."""
    total, found = rows.sum(), hits.sum()
    deviation = np.abs(total * hits.cumsum() - found * rows.cumsum())[:-1]
    at = int(deviation.argmax()) if len(deviation) else 0
    if not deviation.any() or DEVIATION * deviation[at] ** 2 < EXPECTED * total * found * (total - found):
        return None
    return at


def level_runs(hits: np.ndarray, rows: np.ndarray) -> list[tuple[int, int]]:
    """First and last positions of the runs left when every run with a shift has been split there, in order."""
    runs, pending = [], [(0, len(rows))]
    while pending:
        start, end = pending.pop()
        at = shift_after(hits[start:end], rows[start:end])
        if at is None:
            runs.append((start, end - 1))
        else:
            pending += [(start + at + 1, end), (start, start + at + 1)]
    return runs


def rating_levels(daily: DataFrame) -> DataFrame:
    """Split each restaurant's days into periods whose share of positive reviews keeps one level.

    ``daily`` has one row per ``restaurant_name`` and ``date``, so a task holds no more than the days of one restaurant,
    however many reviews they had.
    """

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        # Python's integers, as products of counts can pass 64 bits.
        hits, rows = days["positive_reviews"].to_numpy(object), days["total_reviews"].to_numpy(object)
        runs = level_runs(hits, rows)
        return pd.DataFrame(
            {
                "restaurant_name": days["restaurant_name"].iloc[0],
                "level_number": range(1, len(runs) + 1),
                "first_date": [days["date"][a] for a, _ in runs],
                "last_date": [days["date"][b] for _, b in runs],
                "positive_reviews": [hits[a : b + 1].sum() for a, b in runs],
                "total_reviews": [rows[a : b + 1].sum() for a, b in runs],
            }
        )

    schema = "restaurant_name string, level_number int, first_date date, last_date date, positive_reviews bigint, total_reviews bigint"
    return daily.select("restaurant_name", "date", "positive_reviews", "total_reviews").groupBy("restaurant_name").applyInPandas(split, schema)

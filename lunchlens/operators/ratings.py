"""Rating statistics over current reviews.

Every statistic is one ``groupBy`` over the current state with partial aggregation, so
the shuffle carries one row per group and partition, never one per review; a restaurant
holding a large share of the reviews is combined map-side before the exchange.
Calendar parts are taken in UTC (see ``functions.dates``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lunchlens.functions.dates import calendar_parts, utc_day
from lunchlens.functions.ratings import COUNT_COLUMNS, SHARE_COLUMNS, reaction_counts, reaction_shares, reaction_total


def rating_stats(current: DataFrame, keys: list[Column], shares: bool) -> DataFrame:
    """Reaction counts per group, plus percentage shares when ``shares``."""
    reaction = F.col("reaction_type")
    stats = current.groupBy(*keys).agg(*reaction_counts(reaction), reaction_total(reaction))
    if shares:
        stats = stats.select("*", *reaction_shares())
    return stats


def gold_detail(current: DataFrame) -> DataFrame:
    """Current reviews with the year, month and day of ``created_at``; name before time."""
    day = utc_day(F.col("created_at"))
    return current.select(
        "id", "user_id", "message_id", "reaction_type", "restaurant_name", "created_at", *calendar_parts(day)
    )


def restaurant_daily(current: DataFrame) -> DataFrame:
    """Counts per restaurant and UTC day, with the day's parts; no shares, no order."""
    keyed = current.select("restaurant_name", utc_day(F.col("created_at")).alias("date"), "reaction_type")
    stats = rating_stats(keyed, [F.col("restaurant_name"), F.col("date")], shares=False)
    return stats.select("restaurant_name", "date", *calendar_parts(F.col("date")), *COUNT_COLUMNS)


def _with_period(current: DataFrame) -> DataFrame:
    day = utc_day(F.col("created_at"))
    return current.select("restaurant_name", F.year(day).alias("year"), F.month(day).alias("month"), "reaction_type")


def restaurant_monthly(current: DataFrame) -> DataFrame:
    """Counts and shares per restaurant, year and month (UTC)."""
    stats = rating_stats(_with_period(current), [F.col("restaurant_name"), F.col("year"), F.col("month")], True)
    return stats.select("restaurant_name", "year", "month", *COUNT_COLUMNS, *SHARE_COLUMNS)


def restaurant_yearly(current: DataFrame) -> DataFrame:
    """Counts and shares per restaurant and year (UTC)."""
    stats = rating_stats(_with_period(current), [F.col("restaurant_name"), F.col("year")], True)
    return stats.select("restaurant_name", "year", *COUNT_COLUMNS, *SHARE_COLUMNS)


def total_monthly(current: DataFrame) -> DataFrame:
    """Counts and shares per year and month over all restaurants."""
    stats = rating_stats(_with_period(current), [F.col("year"), F.col("month")], True)
    return stats.select("year", "month", *COUNT_COLUMNS, *SHARE_COLUMNS)


def total_yearly(current: DataFrame) -> DataFrame:
    """Counts and shares per year over all restaurants."""
    stats = rating_stats(_with_period(current), [F.col("year")], True)
    return stats.select("year", *COUNT_COLUMNS, *SHARE_COLUMNS)


def order_by_period(stats: DataFrame) -> DataFrame:
    """Ascending by year, then month where present."""
    keys = [c for c in ("year", "month") if c in stats.columns]
    return stats.orderBy(*keys)

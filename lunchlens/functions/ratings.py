"""Reaction counts and percentage shares."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reaction labels that count as positive, neutral and negative, with their output names.
REACTION_LABELS = {"like": "positive_reviews", "neutral": "neutral_reviews", "dislike": "negative_reviews"}

# Share column for each count column.
SHARE_NAMES = {
    "positive_reviews": "positives_of_total",
    "neutral_reviews": "neutrals_of_total",
    "negative_reviews": "negatives_of_total",
}

COUNT_COLUMNS = [*REACTION_LABELS.values(), "total_reviews"]
SHARE_COLUMNS = list(SHARE_NAMES.values())


def reaction_counts(reaction: Column, labels: dict[str, str] = REACTION_LABELS) -> list[Column]:
    """One ``count_if`` per label; the match is exact (case and spaces matter)."""
    return [F.count_if(reaction == F.lit(label)).alias(name) for label, name in labels.items()]


def reaction_total(reaction: Column) -> Column:
    """Number of non-NULL reactions."""
    return F.count(reaction).alias("total_reviews")


def percent(part: Column, total: Column, scale: int = 3) -> Column:
    """``part / total * 100`` rounded half away from zero; NULL when ``total`` is 0."""
    return F.round(F.try_divide(part, total) * F.lit(100), scale)


def reaction_shares(total: str = "total_reviews") -> list[Column]:
    """The three share columns computed from the count columns."""
    return [percent(F.col(count), F.col(total)).alias(share) for count, share in SHARE_NAMES.items()]

"""Named quality rules for review rows.

A rule is a boolean ``Column``. A row passes a rule only when the rule is TRUE, so a rule
that evaluates to NULL (for example ``IN`` over a NULL reaction) counts as failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reactions a review may hold.
VALID_REACTIONS = ["neutral", "like", "dislike"]


def review_rules(valid_reactions: list[str] = VALID_REACTIONS) -> dict[str, Column]:
    """The three review rules, in reporting order."""
    return {
        "valid_id": F.col("id").isNotNull(),
        "valid_info": (
            F.col("user_id").isNotNull()
            & F.col("message_id").isNotNull()
            & F.col("created_at").isNotNull()
            & F.col("restaurant_name").isNotNull()
        ),
        "valid_review": F.col("reaction_type").isin(*valid_reactions),
    }


def passes(rule: Column) -> Column:
    """TRUE when the rule holds; NULL counts as failing."""
    return F.coalesce(rule, F.lit(False))


def passes_all(rules: dict[str, Column]) -> Column:
    """TRUE only when every rule is TRUE."""
    out = F.lit(True)
    for rule in rules.values():
        out = out & passes(rule)
    return out


def failed_rule_names(rules: dict[str, Column]) -> Column:
    """Names of the rules a row fails, in rule order; empty when it passes them all."""
    flagged = F.array(*[F.when(~passes(rule), F.lit(name)) for name, rule in rules.items()])
    return F.filter(flagged, lambda name: name.isNotNull())

"""Validating rows against named rules: keep, quarantine and count failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lunchlens.functions.quality import VALID_REACTIONS, failed_rule_names, passes, passes_all, review_rules

RULE_FAILURE_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("failed_rows", T.LongType()),
        T.StructField("total_rows", T.LongType()),
    ]
)


def apply_expectations(df: DataFrame, rules: dict[str, Column], columns: list[str] | None = None) -> DataFrame:
    """Rows for which every rule is TRUE, projected to ``columns`` (default: all)."""
    kept = df.where(passes_all(rules))
    return kept.select(*(columns or df.columns))


def expect_valid_id(df: DataFrame) -> DataFrame:
    """Rows whose review id is present."""
    return df.where(passes(review_rules()["valid_id"]))


def expect_valid_info(df: DataFrame) -> DataFrame:
    """Rows with user, message, time and restaurant present."""
    return df.where(passes(review_rules()["valid_info"]))


def expect_valid_review(df: DataFrame, allowed: list[str] = VALID_REACTIONS) -> DataFrame:
    """Rows whose reaction is exactly one of ``allowed``; a NULL reaction fails."""
    return df.where(passes(review_rules(allowed)["valid_review"]))


def rejected_rows(df: DataFrame, rules: dict[str, Column], columns: list[str] | None = None) -> DataFrame:
    """Rows failing at least one rule, with ``failed_rules`` naming each rule they fail."""
    flagged = df.select(*(columns or df.columns), failed_rule_names(rules).alias("failed_rules"))
    return flagged.where(F.size("failed_rules") > 0)


def failure_metrics(rules: dict[str, Column]) -> list[Column]:
    """Aggregates counting failures per rule plus all rows, for ``agg`` or ``observe``."""
    metrics = [F.count_if(~passes(rule)).alias(name) for name, rule in rules.items()]
    return [*metrics, F.count(F.lit(1)).alias("total_rows")]


def observe_failures(df: DataFrame, rules: dict[str, Column], name: str) -> tuple[DataFrame, Observation]:
    """Attach per-rule failure counters to ``df``; they fill when an action runs over it.

    This lets the pass that writes the clean rows also produce the failure counts.
    """
    observation = Observation(name)
    return df.observe(observation, *failure_metrics(rules)), observation


def failures_frame(spark, metrics: dict, rules: dict[str, Column]) -> DataFrame:
    """Turn observed counters into one ``(rule, failed_rows, total_rows)`` row per rule."""
    total = int(metrics.get("total_rows", 0) or 0)
    rows = [(name, int(metrics.get(name, 0) or 0), total) for name in rules]
    return spark.createDataFrame(rows, RULE_FAILURE_SCHEMA)


def rule_failure_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Failures per rule as a lazy one-pass aggregate, one row per rule."""
    totals = df.agg(*failure_metrics(rules))
    stacked = F.stack(
        F.lit(len(rules)), *[x for name in rules for x in (F.lit(name), F.col(name))]
    ).alias("rule", "failed_rows")
    return totals.select(stacked, F.col("total_rows")).select(
        "rule", F.col("failed_rows").cast("bigint"), F.col("total_rows").cast("bigint")
    )

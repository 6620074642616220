"""Profiling stored tables: column fill, repeated rows and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 200  # of a review history whose versions are counted; it packs so well that parts sized by bytes hold too many rows


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: its type, the table's row count and the column's non-NULL count.

    One aggregate pass over the table, then an unpivot of the one-row result.
    """
    fields = df.schema.fields
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(f.name).alias(f"_n{i}") for i, f in enumerate(fields)])
    stacked = F.stack(
        F.lit(len(fields)),
        *[x for i, f in enumerate(fields) for x in (F.lit(f.name), F.lit(f.dataType.simpleString()), F.col(f"_n{i}"))],
    ).alias("column_name", "data_type", "non_null")
    return totals.select(
        F.lit(table_name).alias("table_name"),
        stacked,
        F.col("_rows").alias("row_count"),
    ).select("table_name", "column_name", "data_type", "row_count", F.col("non_null").cast("bigint"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows stored more than once, with their number of copies (NULL equals NULL)."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def version_counts(reviews: DataFrame) -> DataFrame:
    """Per non-NULL id: versions, distinct stamps, first and last stamp, distinct reactions.

    Rows are sent once, by id. Versions are first counted per stamp, so each stamp is met once after that; two
    distinct counts side by side would hold every version three times.
    """
    stamps = reviews.where(F.col("id").isNotNull()).select("id", "created_at", "reaction_type").repartition(PARTS, "id").groupBy("id", "created_at")
    reactions = F.array_distinct(F.flatten(F.collect_set("_reactions")))
    return (
        stamps.agg(F.count(F.lit(1)).alias("_copies"), F.sort_array(F.collect_set("reaction_type")).alias("_reactions"))
        .groupBy("id")
        .agg(
            F.sum("_copies").alias("versions"),
            F.count("created_at").alias("distinct_stamps"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            F.size(reactions).cast("bigint").alias("distinct_reactions"),
        )
    )

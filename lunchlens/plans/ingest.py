"""Copy jobs: source snapshots into the append-only histories, and source extraction.

A copy run inserts every source row whose ``(id, version stamp)`` the history lacks and
never updates or deletes stored rows. The match uses plain equality, so rows with a NULL
key are copied again by every run; ``null_safe=True`` treats two NULLs as equal instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lunchlens.sources.history import conform, copy_new_versions, new_versions, read_history
from lunchlens.sources.jdbc import key_bounds, read_jdbc
from lunchlens.sources.schemas import MENU_SCHEMA, REVIEW_SCHEMA
from lunchlens.sources.storage import new_run_dir
from lunchlens.sources.tables import read_table, store_and_reload

REVIEW_VERSION_KEY = ["id", "created_at"]
MENU_VERSION_KEY = ["id", "timestamp"]


def copy_reviews(spark: SparkSession, source: DataFrame, history_path: str, run_id: str | None = None) -> str:
    """One copy run of reaction rows into the review history."""
    return copy_new_versions(spark, source, history_path, REVIEW_SCHEMA, REVIEW_VERSION_KEY, run_id=run_id)


def copy_menus(spark: SparkSession, source: DataFrame, history_path: str, run_id: str | None = None) -> str:
    """One copy run of menu rows into the menu history."""
    return copy_new_versions(spark, source, history_path, MENU_SCHEMA, MENU_VERSION_KEY, run_id=run_id)


def reviews_history(spark: SparkSession, history_path: str) -> DataFrame:
    """All stored versions of the review history at ``history_path``."""
    return read_history(spark, history_path, REVIEW_SCHEMA)


def menus_history(spark: SparkSession, history_path: str) -> DataFrame:
    """All stored versions of the menu history at ``history_path``."""
    return read_history(spark, history_path, MENU_SCHEMA)


def new_review_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source reactions the review history lacks: what one copy run appends."""
    return new_versions(
        read_table(spark, tables_dir, "user_reactions"), read_table(spark, tables_dir, "reviews_bronze"), REVIEW_VERSION_KEY
    )


def new_review_versions_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``new_review_versions`` with NULL keys matching each other, so reruns add nothing."""
    return new_versions(
        read_table(spark, tables_dir, "user_reactions"),
        read_table(spark, tables_dir, "reviews_bronze"),
        REVIEW_VERSION_KEY,
        null_safe=True,
    )


def new_menu_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source menu rows the menu history lacks: what one copy run appends."""
    return new_versions(read_table(spark, tables_dir, "menus"), read_table(spark, tables_dir, "menus_bronze"), MENU_VERSION_KEY)


def extract_snapshot(source: DataFrame, schema, path: str) -> DataFrame:
    """Write a whole source table, in its declared schema, to a folder; return the stored rows.

    No filter, order or de-duplication. For a database source pass a ``read_jdbc`` frame
    with partitioning options, so that the extraction runs as parallel range reads.
    """
    return store_and_reload(conform(source, schema), path)


def extract_jdbc_table(
    spark: SparkSession,
    schema,
    path: str,
    num_partitions: int,
    partition_column: str = "id",
    **connection,
) -> DataFrame:
    """Extract a database table to ``path`` with parallel range reads on ``partition_column``.

    The database computes the column's bounds first; the read is then split into
    ``num_partitions`` ranges that run as separate tasks, each with a connection of its own:
    choose as many as the database can serve at once. ``connection`` takes ``url``, ``table``, ``user``, ``password`` and ``driver``.
    """
    lo, hi = key_bounds(spark, partition_column, **connection)
    if lo is None:
        source = read_jdbc(spark, schema, **connection)
    else:
        source = read_jdbc(
            spark,
            schema,
            partition_column=partition_column,
            lower_bound=lo,
            upper_bound=hi,
            num_partitions=num_partitions,
            **connection,
        )
    return extract_snapshot(source, schema, path)


def snapshot_reactions_source(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Extract the reaction source table to a folder in its declared schema."""
    out = output_dir or new_run_dir(spark, "snapshot_reactions")
    return extract_snapshot(read_table(spark, tables_dir, "user_reactions"), REVIEW_SCHEMA, f"{out}/user_reactions")


def snapshot_menus_source(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Extract the menu source table to a folder in its declared schema."""
    out = output_dir or new_run_dir(spark, "snapshot_menus")
    return extract_snapshot(read_table(spark, tables_dir, "menus"), MENU_SCHEMA, f"{out}/menus")


# Reference SQL (DuckDB dialect) stating what the jobs above return.

NEW_REVIEW_VERSIONS_SQL = """
SELECT s.* FROM user_reactions s
WHERE NOT EXISTS (
    SELECT 1 FROM reviews_bronze h WHERE h.id = s.id AND h.created_at = s.created_at
)"""

NEW_REVIEW_VERSIONS_NULL_SAFE_SQL = """
SELECT s.* FROM user_reactions s
WHERE NOT EXISTS (
    SELECT 1 FROM reviews_bronze h
    WHERE h.id IS NOT DISTINCT FROM s.id AND h.created_at IS NOT DISTINCT FROM s.created_at
)"""

NEW_MENU_VERSIONS_SQL = """
SELECT s.* FROM menus s
WHERE NOT EXISTS (
    SELECT 1 FROM menus_bronze h WHERE h.id = s.id AND h.timestamp = s.timestamp
)"""

SNAPSHOT_REACTIONS_SOURCE_SQL = "SELECT * FROM user_reactions"

SNAPSHOT_MENUS_SOURCE_SQL = "SELECT * FROM menus"

"""Append-only history tables of copied source versions.

A history is a Parquet folder partitioned by ``copy_run``: every copy run appends its new
rows as one new partition. The append uses dynamic partition overwrite, so Spark writes
the run's files to a hidden staging folder and moves the finished partition folder into
place at job commit: readers see all of a run's rows or none of them, and a failed run
leaves nothing behind. Every run uses a new run id, so nothing stored is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lunchlens.sources.storage import new_run_id
from lunchlens.sources.tables import add_partition, ensure_folder, read_parquet

RUN_COLUMN = "copy_run"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ensure_history(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty history folder at ``path`` unless one exists."""
    with_run = T.StructType([*schema.fields, T.StructField(RUN_COLUMN, T.StringType())])
    ensure_folder(spark, path, with_run, [RUN_COLUMN])


def read_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All stored versions, declared columns only."""
    return conform(read_parquet(spark, path, schema), schema)


def new_versions(source: DataFrame, history: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Source rows with no history row of equal keys: the ``WHEN NOT MATCHED`` rows of a merge.

    With plain equality a NULL key matches nothing, so such rows are always new; with
    ``null_safe`` two NULLs match. Repeated source rows all stay. Both sides are
    hash-partitioned on the keys; the history side carries only the key columns.
    """
    seen = history.select(*[F.col(k).alias(f"_seen_{k}") for k in keys])
    if null_safe:
        cond = [source[k].eqNullSafe(seen[f"_seen_{k}"]) for k in keys]
    else:
        cond = [source[k] == seen[f"_seen_{k}"] for k in keys]
    return source.join(seen, cond, "left_anti")


def append_versions(rows: DataFrame, path: str, run_id: str | None = None) -> str:
    """Append ``rows`` to the history at ``path`` as one all-or-nothing partition.

    ``run_id`` names the new partition and must not be in use yet; by default it is a
    fresh id that sorts by start time.
    """
    run = run_id or new_run_id()
    add_partition(rows.withColumn(RUN_COLUMN, F.lit(run)), path, [RUN_COLUMN])
    return run


def copy_new_versions(
    spark: SparkSession,
    source: DataFrame,
    history_path: str,
    schema: T.StructType,
    keys: list[str],
    null_safe: bool = False,
    run_id: str | None = None,
) -> str:
    """One copy run: create the history if absent, then append the source rows it lacks.

    Nothing stored is updated or deleted and values are copied unchanged. One writer per
    history is assumed. Returns the run id.
    """
    ensure_history(spark, history_path, schema)
    history = read_history(spark, history_path, schema)
    fresh = new_versions(conform(source, schema), history, keys, null_safe)
    return append_versions(fresh, history_path, run_id)

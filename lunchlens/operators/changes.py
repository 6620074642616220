"""Keeping the current version of keyed rows (type 1 history).

The winner per key is found with one aggregate, hash-partitioned on the key: the maximum
of a struct whose leading fields are the sequence columns and whose later fields break
ties. Spark pre-aggregates it on the map side, so a key with millions of versions sends
one row per partition to the shuffle instead of all of them. Because a struct is not a
fixed-width buffer, Spark runs it as a sort-based aggregate that sorts within each
partition (and spills if needed); no global order or window is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINNER = "_winner"


def latest_by_key(
    df: DataFrame,
    keys: list[str],
    sequence: list[str],
    tie_break: list[str] | None = None,
) -> DataFrame:
    """Per key, the row with the greatest ``sequence``; ties go to the greatest ``tie_break``.

    ``tie_break`` defaults to the remaining columns in their order, so exact copies collapse
    to one row and the result does not depend on input order.
    """
    others = [c for c in df.columns if c not in keys]
    rest = tie_break if tie_break is not None else [c for c in others if c not in sequence]
    order = [*sequence, *[c for c in rest if c not in sequence]]
    order += [c for c in others if c not in order]
    winners = df.groupBy(*keys).agg(F.max(F.struct(*order)).alias(WINNER))
    return winners.select(*[F.col(c) if c in keys else F.col(f"{WINNER}.{c}").alias(c) for c in df.columns])


def superseded_rows(valid: DataFrame, latest: DataFrame, keys: list[str], sequence: str) -> DataFrame:
    """Rows of ``valid`` that are not their key's winner, with the winner's ``sequence`` value.

    Exact copies of a winner count as the winner and are left out.
    """
    others = [c for c in valid.columns if c not in keys]
    winners = latest.select(*keys, F.struct(*others).alias(WINNER))
    joined = valid.join(winners, keys, "inner")
    lost = joined.where(~F.struct(*others).eqNullSafe(F.col(WINNER)))
    return lost.select(*valid.columns, F.col(f"{WINNER}.{sequence}").alias(f"winner_{sequence}"))


def mark_deletes(latest: DataFrame, delete_when: Column | None = None) -> DataFrame:
    """Add ``_deleted``: the delete condition evaluated on each key's winning row.

    A state keeps these rows as tombstones, so an older version arriving later cannot
    bring a deleted key back; only a newer winner that fails the condition can.
    """
    cond = F.lit(False) if delete_when is None else F.coalesce(delete_when, F.lit(False))
    return latest.withColumn("_deleted", cond)


def visible_rows(state: DataFrame) -> DataFrame:
    """The live rows of a state with tombstones."""
    return state.where(~F.col("_deleted")).drop("_deleted")

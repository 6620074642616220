"""Joins on time: the newest version at a moment, and what was known when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lunchlens.functions.dates import utc_day


def month_of(ts: Column) -> Column:
    """The first day of the UTC month of a ``timestamp`` column."""
    return F.trunc(utc_day(ts), "month").cast("date")


def newest_before(rows: DataFrame, versions: DataFrame, by: str, at: str, stamp: str) -> DataFrame:
    """``rows`` with ``stamp``: the greatest one among the ``versions`` with the same ``by`` that isn't after ``at``.

    ``at`` and ``stamp`` are timestamps; rows without a version that early get NULL, as do those without ``by`` or ``at``.
    Rows and versions are put in one order of time within each month, where the last stamp seen is the answer, so a busy
    ``by`` is split into months. Where a month has no stamp yet, the answer is the last one of the months before,
    which are few enough to look up.
    """
    stamps = versions.select(by, F.col(stamp).alias("_stamp")).where(F.col(by).isNotNull() & F.col("_stamp").isNotNull()).distinct()
    events = rows.withColumns({"_at": F.col(at), "_stamp": F.lit(None).cast("timestamp"), "_row": F.lit(True)})
    events = events.unionByName(stamps.select(by, "_stamp", F.col("_stamp").alias("_at"), F.lit(False).alias("_row")), allowMissingColumns=True)
    in_month = Window.partitionBy(by, "_month").orderBy("_at", "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = events.withColumn("_month", month_of(F.col("_at"))).withColumn("_seen", F.last("_stamp", ignorenulls=True).over(in_month)).where("_row")

    last = stamps.groupBy(by, month_of(F.col("_stamp")).alias("_from")).agg(F.max("_stamp").alias("_last"))
    last = last.groupBy(by).agg(F.collect_list("_last").alias("_lasts"))
    earlier = F.array_max(F.filter("_lasts", lambda s: month_of(s) < F.col("_month")))
    return seen.join(last, by, "left").select(*rows.columns, F.coalesce("_seen", earlier).alias(stamp))


def monthly_states(versions: DataFrame, key: str, at: str, tie_break: list[str]) -> DataFrame:
    """The versions that were the newest of their ``key`` at the end of a month, with ``month`` and ``until``.

    A version is known from the end of its own ``month`` on, until the month in which the next one was made
    (``until``, NULL for the current version).
    """
    order = [at, *tie_break, *(c for c in versions.columns if c not in (key, at, *tie_break))]
    newest = versions.groupBy(key, month_of(F.col(at)).alias("month")).agg(F.max(F.struct(*order)).alias("_v"))
    until = F.lead("month").over(Window.partitionBy(key).orderBy("month")).alias("until")
    return newest.select(key, "month", until, "_v").select(*(F.col(c) if c == key else F.col(f"_v.{c}") for c in versions.columns), "month", "until")

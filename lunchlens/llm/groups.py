"""Connected groups of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunchlens.sources.tables import store_and_reload


def connected_groups(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``group`` for every node of ``edges`` (columns ``a`` and ``b``, bigint).

    Nodes have the same group exactly when a path joins them; the group is named by one of
    its nodes. In each round every node moves to the least of itself and its neighbours, in
    an order given by a hash, and edges follow their ends; edges whose ends meet go. The hash
    makes the rounds about the logarithm of the longest path. Each round is a stored table
    in ``folder``, so that a lost executor costs a read and not the rounds before.
    """
    edges = store_and_reload(edges.select("a", "b").where("a <> b").distinct(), f"{folder}/edges-0")
    place = None
    for k in range(1, 1000):
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("node"))
        moved = ends.groupBy("a").agg(F.min(rank("b")).alias("least")).select(
            F.col("a").alias("node"), F.least("least", rank("a"))["node"].alias("to")
        )
        moved = store_and_reload(moved, f"{folder}/moved-{k}")
        if place is None:
            place = moved.withColumnRenamed("to", "group")
        else:
            step = moved.select(F.col("node").alias("group"), "to")
            place = place.join(step, "group", "left").select("node", F.coalesce("to", "group").alias("group"))
            place = store_and_reload(place, f"{folder}/place-{k}")
        to_a = moved.select(F.col("node").alias("a"), F.col("to").alias("new_a"))
        to_b = moved.select(F.col("node").alias("b"), F.col("to").alias("new_b"))
        edges = edges.join(to_a, "a").join(to_b, "b").where("new_a <> new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges = store_and_reload(edges.distinct(), f"{folder}/edges-{k}")
        if edges.isEmpty():
            return place
    raise RuntimeError("the groups did not settle")

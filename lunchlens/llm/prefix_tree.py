"""The tree of beginnings that conversations share, for reusing what a model computed for them.

Identical conversations are collapsed into one weighted sequence first, so that a conversation
that is repeated a million times is walked once. The tree's nodes are then aggregates of weighted sequences over
their beginnings. A beginning is known by a fingerprint of its turns; texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lunchlens.sources.storage import new_run_dir
from lunchlens.sources.tables import store_and_reload

NODE = ["a", "b"]  # the two halves of a beginning's fingerprint; both are 0 for the empty one
ID_BITS = 16  # ids that differ in these lower bits only are listed together


def beginnings(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every beginning of every conversation: ``conv_id``, ``depth``, ``a``, ``b``, its parent and its bytes.

    The fingerprint is the exclusive or of a hash of each turn with its place, which Spark keeps up as a running
    aggregate. So a long conversation is read in order and spills, rather than held whole.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, role, F.lit(1)).alias("y"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    order = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = placed.select(
        "conv_id",
        "depth",
        F.bit_xor(F.xxhash64("depth", "x", "y")).over(order).alias("a"),
        F.bit_xor(F.xxhash64("y", "x", "depth")).over(order).alias("b"),
        (F.sum("n_bytes").over(order) - F.col("n_bytes")).alias("bytes_before"),
        "n_bytes",
    )
    parent = [F.lag(c, 1, 0).over(Window.partitionBy("conv_id").orderBy("depth")).alias(f"parent_{c}") for c in NODE]
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    empty = ids.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("bytes_before"), zero.alias("n_bytes"), none.alias("parent_a"), none.alias("parent_b"))
    return so_far.select("*", *parent).unionByName(empty)


def id_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256``: the SHA-256 of the comma-joined, ascending ``conv_id`` values of each node.

    Ids are joined in ranges first, which hold 65,536 ids at most. The digest then reads a node's ranges in
    order, one at a time, however many conversations end there.
    """
    ids = F.array_join(F.sort_array(F.collect_set("conv_id")), ",")
    ranges = ends.groupBy(*NODE, F.shiftright("conv_id", ID_BITS).alias("range")).agg(ids.alias("ids"))
    ordered = ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range")
    return ordered.mapInArrow(_digest_ranges, "a long, b long, ends_sha256 string")


def _digest_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    row = lambda: pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}])
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if node == (a, b):
                digest.update(b",")
            else:
                if node:
                    done.append(row())
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if node:
        yield row()


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, from the empty one on.

    ``turns`` has ``conv_id`` (bigint), ``turn``, ``role`` and ``text``, and is put in order by ``turn`` (missing ones first,
    equal ones by their content). Missing roles and texts are empty. ``conversations`` may name further ``conv_id``
    values, of conversations without turns. Rows without ``conv_id`` and other columns are ignored.
    Repeated rows are turns of their own. Without any conversation there are no rows.

    Returns ``conv_id`` (the least conversation that begins so), ``depth`` (turns), ``parent_conv_id`` (the ``conv_id``
    of the beginning one turn shorter; null for the empty one), ``n_convs`` (conversations that begin so),
    ``n_children`` (ways in which it goes on), ``n_leaves`` (beginnings from here on that don't go on),
    ``saved_tokens`` (UTF-8 bytes that needn't be read again, from here on, if each beginning is read once) and
    ``ends_sha256`` (of the ids of the conversations that are over here).
    """
    folder = new_run_dir(turns.sparkSession, "shared-beginnings")
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.select("conv_id"))).where("conv_id IS NOT NULL").distinct()
    steps = store_and_reload(beginnings(turns, ids), f"{folder}/steps")

    # identical conversations become one weighted sequence, named by the least of them
    last = F.max(F.struct("depth", *NODE, (F.col("bytes_before") + F.col("n_bytes")).alias("total")))
    wholes = store_and_reload(steps.groupBy("conv_id").agg(last.alias("last")).select("conv_id", "last.*"), f"{folder}/wholes")
    sequences = wholes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.min("depth").alias("length"), F.min("total").alias("total"))
    sequences = store_and_reload(sequences, f"{folder}/sequences")
    ends = id_digests(wholes.select(*NODE, "conv_id"))

    walked = steps.join(sequences.select("conv_id", "weight", "length", "total"), "conv_id")
    least = [F.min(c).alias(c) for c in ("conv_id", "depth", "bytes_before", "parent_a", "parent_b")]
    nodes = store_and_reload(walked.groupBy(*NODE).agg(*least, F.max(F.col("depth") < F.col("length")).alias("goes_on")), f"{folder}/nodes")

    # a sequence is a leaf unless another one goes on from it
    leaves = sequences.join(nodes.where("goes_on").select(*NODE), NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # each node belongs to its least sequence, which owns all its nodes from some depth on, or none: their bytes are read once
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_depth"), F.min("bytes_before").alias("own_before"))
    weighted = sequences.select("conv_id", "weight", "total").join(owned, "conv_id", "left").join(leaves, "conv_id", "left")
    weighted = store_and_reload(weighted, f"{folder}/weighted")
    to_the_end = F.col("total") - F.col("bytes_before")
    read_once = F.when(F.col("depth") >= F.col("own_depth"), to_the_end).otherwise(F.coalesce(F.col("total") - F.col("own_before"), F.lit(0)))
    sums = steps.select("conv_id", "depth", *NODE, "bytes_before").join(weighted, "conv_id").groupBy(*NODE).agg(
        F.sum("weight").alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).cast("long").alias("n_leaves"),
        (F.sum(F.col("weight") * to_the_end) - F.sum(read_once)).alias("saved_tokens"),
    )
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    known = nodes.select(*NODE, "conv_id", "depth", "parent_a", "parent_b").join(sums, NODE).join(children, NODE, "left").join(ends, NODE, "left")
    # stored, so that the children of a node with very many of them are split among tasks
    known = store_and_reload(known, f"{folder}/known")
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return known.join(parents, ["parent_a", "parent_b"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

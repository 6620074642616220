"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``text`` and ``label`` (int) of at most ``max_rows`` documents that have a label.

    ``labels`` has ``doc_id`` and ``label``. Documents are chosen by a hash of ``doc_id``, so the same ones
    are chosen again, whatever the order of the rows. The chosen ids are few enough to broadcast.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("text", "label")

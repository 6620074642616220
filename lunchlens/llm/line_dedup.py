"""Removal of lines that many documents share, such as menus, notices and licence texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunchlens.llm.text import SPACES, ascii_lower, set_aside, small, taken_back
from lunchlens.sources.storage import new_run_dir
from lunchlens.sources.tables import store_and_reload


def drop_shared_lines(docs: DataFrame, min_documents: int = 3, min_length: int = 20) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except in the last of these.

    Lines are compared by a key: the line without ASCII white space at its ends, A-Z in lower
    case. Keys of fewer than ``min_length`` characters are never dropped. Of the documents that
    hold a key, the one with the largest ``doc_id`` keeps its lines.

    Returns the columns of ``docs`` with the new ``text``, and ``n_lines`` (before dropping) and
    ``n_dropped``, which replace columns of these names. Missing and empty texts are one empty
    line and come out empty. Every row counts as a document; rows without ``doc_id`` rank below
    all others, and rows that share the largest ``doc_id`` all keep their lines. A text is held by one task.
    """
    own = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = set_aside(docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit(""))), ["doc_id", "text"])
    docs = rows.drop("others")
    # copies of a row share their positions, other rows with the same doc_id do not
    row = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    lines = F.split(ascii_lower(F.col("text")), "\n")
    key = F.btrim(F.col("line"), F.lit(SPACES))
    long_key = F.char_length(key) >= min_length
    key_hash = F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b"))

    # each document counts a line once, so that a plain count finds the number of documents
    held = docs.select("doc_id", F.explode(F.array_distinct(F.transform(lines, lambda x: F.btrim(x, F.lit(SPACES))))).alias("line"))
    shared = (
        held.where(long_key)
        .groupBy(key_hash.alias("key"))
        .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last"))
        .where(F.col("documents") >= min_documents)
        .select("key", "last")
    )
    # stored, so that the join can split a line that very many documents hold
    shared = small(store_and_reload(shared, f"{new_run_dir(docs.sparkSession, 'line-dedup')}/shared"), 40)
    dropped = (
        docs.select(*row, F.posexplode(lines).alias("position", "line"))
        .where(long_key)
        .select("doc_id", "text_hash", "position", key_hash.alias("key"))
        .join(shared, "key")
        .where(~F.col("doc_id").eqNullSafe(F.col("last")))
        .groupBy(F.col("doc_id").alias("drop_id"), F.col("text_hash").alias("drop_hash"))
        .agg(F.collect_set("position").alias("drop_positions"))
    )
    texts = rows.join(
        dropped, F.col("doc_id").eqNullSafe(F.col("drop_id")) & (F.xxhash64("text") == F.col("drop_hash")), "left"
    )
    old = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(old) - 1), F.col("drop_positions"))
    kept = F.array_join(F.transform(left, lambda i: F.get(old, i)), "\n")
    texts = texts.select(
        "doc_id",
        "others",
        F.when(F.col("drop_positions").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size(old).cast("long").alias("n_lines"),
        F.coalesce(F.size("drop_positions"), F.lit(0)).cast("long").alias("n_dropped"),
    )
    return texts.select(*taken_back(own, ["doc_id"]), "text", "n_lines", "n_dropped")

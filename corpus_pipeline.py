"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the session, the documents that the stage before kept and the folder with the
other tables. All but the last return documents with their original columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunchlens.llm.decontamination import find_benchmark_text
from lunchlens.llm.jobs import PIECES_FILE
from lunchlens.llm.line_dedup import drop_shared_lines
from lunchlens.llm.ngram_join import similar_documents
from lunchlens.llm.pieces import PieceModel, decode_ids, encode_text
from lunchlens.llm.quality_rules import fit_quality_trees, judge_quality
from lunchlens.llm.text import set_aside, small, taken_back
from lunchlens.sources.storage import new_run_dir
from lunchlens.sources.tables import store_and_reload, table_path

OWN = ["doc_id", "text"]  # what the stages read; other columns are set aside, so that none clashes with theirs


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trees = fit_quality_trees(docs, spark.read.parquet(table_path(tables, "labels")))
    return judge_quality(set_aside(docs, OWN), trees).where("kept").select(*taken_back(docs.columns, OWN))


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that many documents share. The documents stay, also those with no line left."""
    kept = drop_shared_lines(set_aside(docs, OWN)).withColumn("n_chars", F.char_length("text").cast("long"))
    return kept.select(*taken_back(docs.columns, [*OWN, "n_chars"]))


def with_row_keys(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` as ``row_key``, ``text``, ``doc_id`` and ``others``, stored so that the keys stay: ``doc_id`` may be missing or repeat."""
    keyed = set_aside(docs, OWN).withColumn("row_key", F.monotonically_increasing_id())
    return store_and_reload(keyed, f"{folder}/keyed")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of near duplicates (sets of five-word runs with a similarity of 0.8 or more) keep one row.

    It is one with the least ``doc_id``; rows without one come last.
    """
    folder = new_run_dir(spark, "corpus-groups")
    keyed = with_row_keys(spark, docs, folder)
    groups = similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"), words=5, percent=80)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_key"), "component_id")
    others = store_and_reload(others, f"{folder}/others")
    members = others.union(others.select("component_id", "component_id").distinct())
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = members.join(keyed.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(least["row_key"].alias("row_key"))
    dropped = store_and_reload(members.select("row_key").join(kept.select("row_key"), "row_key", "left_anti"), f"{folder}/dropped")
    return keyed.join(small(dropped, 16), "row_key", "left_anti").select(*taken_back(docs.columns, OWN))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    benchmark = spark.read.parquet(table_path(tables, "benchmark"))
    keyed = with_row_keys(spark, docs, new_run_dir(spark, "corpus-benchmark"))
    keyed = keyed.withColumnsRenamed({"doc_id": "own_id"}).withColumnsRenamed({"row_key": "doc_id"})
    clean = find_benchmark_text(keyed, benchmark).where("n_hit = 0")
    return clean.drop("doc_id").withColumnRenamed("own_id", "doc_id").select(*taken_back(docs.columns, OWN))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    model = PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    return decode_ids(encode_text(docs.select("doc_id", "text", "lang", "source"), model), model).select(
        "doc_id", "lang", "source", "token_ids", F.col("decoded").alias("text")
    )


STAGES = [
    ("quality_rules", keep_good_text),
    ("line_dedup", drop_common_lines),
    ("ngram_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each one keeps for the next."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = store_and_reload(stage(spark, docs, tables), f"{folder}/{name}")
    return docs

"""Corpus jobs over stored tables. Each takes the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lunchlens.llm.decontamination import find_benchmark_text
from lunchlens.llm.line_dedup import drop_shared_lines
from lunchlens.llm.ngram_join import similar_documents
from lunchlens.llm.packing import pack_documents
from lunchlens.llm.personal_data import CERTAIN, find_personal_data, joined
from lunchlens.llm.pieces import PieceModel, decode_ids, encode_text
from lunchlens.llm.quality_grades import fit_grades, grade_documents
from lunchlens.llm.quality_rules import COUNTS, fit_quality_trees, judge_quality
from lunchlens.llm.token_counts import length_histogram, read_ranks, token_lengths
from lunchlens.llm.toxicity import fit_toxicity, score_toxicity
from lunchlens.llm.url_rules import UrlRule, judge_urls, mine_rules, path_of
from lunchlens.sources.tables import table_path

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
PIECES_FILE = "piece_bpe_32k.model"
RANKS_FILE = "byte_bpe_50k.tiktoken"
WORDS_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold_of(doc_id: str = "doc_id") -> F.Column:
    """A number from 0 to 4 for each document, by which labels are set apart for tests."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its url.

    The listed rules come first. The others are mined from pages whose document, named by the
    number in the path, is labelled: of low quality or toxic counts as bad.
    """
    pages = _table(spark, tables, "pages").select("page_id", "url")
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]+)", 1).try_cast("long")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labelled = pages.select("url", number.alias("doc_id")).join(_table(spark, tables, "labels"), "doc_id").select("url", bad.alias("bad"))
    return judge_urls(pages, URL_RULES, mine_rules(labelled)).drop("url")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items.

    ``near_items`` are further items, of which a passage occurs with a word changed, added or dropped.
    """
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    items = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return find_benchmark_text(docs, _table(spark, tables, "benchmark"), near=True).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.sort_array("near_items").alias("near_items"),
    )


def expected_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of every document: 0 for low quality, 1 for good but toxic, 2 for good."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return grade_documents(docs, fit_grades(docs, labels.select("doc_id", grade.alias("label")), 3))


def piece_round_trip(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every whole text, and whether they decode to the same text."""
    model = PieceModel.read(_tokenizer(PIECES_FILE, tokenizers))
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_text(docs, model), model)
    return decoded.select("doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"), "token_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("same_text"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of every document, by a Jaccard similarity of 0.9 or more between sets of word triples."""
    return similar_documents(_table(spark, tables, "documents"), words=3, percent=90)


def shared_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines every document loses because others hold them too, and a digest of the rest."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Chance that each document is toxic. A fifth of the documents is held out from learning."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    labels = labels.select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(docs, labels.where(fold_of() > 1), labels.where(fold_of() == 1))
    return score_toxicity(docs, model).select("doc_id", (fold_of() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics of every document's text and whether the quality rules keep it."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    trees = fit_quality_trees(docs, _table(spark, tables, "labels"))
    return judge_quality(docs, trees).select("doc_id", *COUNTS, "base_failed", "kept", "bad")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places."""
    found = find_personal_data(_table(spark, tables, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    certain = F.filter("spans", lambda s: s["kind"].isin(CERTAIN))
    return found.select("doc_id", *map(count, CERTAIN), F.sha2(joined(certain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def context_length_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Documents and tokens that fit every context length."""
    return length_histogram(token_lengths(_table(spark, tables, "documents"), read_ranks(_tokenizer(RANKS_FILE, tokenizers))))


def packed_sequences(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2048 tokens, and a checksum of each piece."""
    with open(_tokenizer(WORDS_FILE, tokenizers), encoding="utf-8") as file:
        pieces = pack_documents(_table(spark, tables, "documents"), file.read())
    length = (F.octet_length("tokens") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

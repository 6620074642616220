"""Toxic text, found by comparing two language models.

Both models predict each byte of a word from the four before it, with Kneser-Ney smoothing:
one is counted from texts labelled toxic, one from ordinary ones. Where a class has seen
little, both fall back on the same continuation counts, so that a rare expression tells nothing
by being rare. Spelling variants of a word share most of its byte runs and thus its verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunchlens.llm.samples import labelled_sample
from lunchlens.llm.text import small
from lunchlens.llm.words import SPACE_BYTES, Words, text_slices
from lunchlens.sources.storage import new_run_dir
from lunchlens.sources.tables import store_and_reload

ORDER = 5  # bytes in a run, the predicted one included
DISCOUNT = 0.75
SPANS = (1, 5)  # expressions of so many words are judged besides the whole text
MAX_RUNS = 2_000_000  # most frequent runs that are sent to every task; others are looked up in a stored table

RUNS, CONTEXTS = "runs", "contexts"  # names of the stored tables


def word_runs(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte runs of some words, up to the space after each, and the position in ``which`` of their word.

    A run is a number: its bytes, the predicted one highest, and above them how many there are.
    Runs at the start of a word are shorter.
    """
    length = words.end[which] - words.start[which] + 1
    word = np.repeat(np.arange(len(which)), length)
    at = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    size = np.minimum(at + 1, ORDER)
    text = np.concatenate((np.zeros(8, np.uint8), np.where(SPACE_BYTES[words.buffer], 32, words.buffer).astype(np.uint8)))
    before = np.ndarray((len(text) - 7,), dtype="<u8", buffer=text, strides=(1,))  # the 8 bytes before each position
    run = before[words.start[which][word] + at + 1] >> ((8 - size) * 8).astype(np.uint64)
    return run | (size.astype(np.uint64) << np.uint64(56)), word


@dataclass
class ToxicityModel:
    runs: np.ndarray  # sorted; the most frequent ones if there is a ``folder``, else all
    gain: np.ndarray  # log-likelihood of each run's last byte as toxic, less that as ordinary text
    contexts: np.ndarray  # sorted; none if there is a ``folder``
    unseen: np.ndarray  # the same for a byte that neither class has seen after a context
    weights: np.ndarray  # of the evidence, and a constant
    folder: str | None = None  # holds the tables of all runs and contexts if they are too many to send

    def lacking(self, text: bytes) -> np.ndarray:
        """The distinct runs of a text that ``runs`` doesn't have."""
        words = Words.of([text], lower=True)
        run = np.unique(word_runs(words, np.unique(words.hashes(), return_index=True)[1])[0])
        return run[~_find(self.runs, run)[0]]

    def evidence(self, texts: list[bytes], looked_up: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """For each text the gain per word: of the whole text, and of its most toxic expressions.

        ``looked_up`` has the runs that the texts are ``lacking``, sorted, and their gains.
        """
        words = Words.of(texts, lower=True)
        _, which, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
        run, word = word_runs(words, which)
        seen, at = _find(self.runs, run)
        if looked_up is None:
            known, above = _find(self.contexts, _context(run))
            gain = np.where(seen, self.gain[at], np.where(known, self.unseen[above], 0.0))
        else:
            known, above = _find(looked_up[0], run)
            gain = np.where(seen, self.gain[at], np.where(known, looked_up[1][above], 0.0))
        total = np.concatenate(([0.0], np.cumsum(np.bincount(word, gain, len(which))[place])))
        first, last = words.first[:-1], words.first[1:]
        whole = (total[last] - total[first]) / np.maximum(last - first, 1)
        found = [whole]
        for span in SPANS:
            best = whole.copy()
            long = np.flatnonzero(last - first >= span)
            if len(long):
                each = (total[span:] - total[:-span]) / span
                # a text's expressions start between its first word and the last that leaves room
                bounds = np.stack((first[long], last[long] - span + 1), axis=1).ravel()
                best[long] = np.maximum.reduceat(np.append(each, -np.inf), bounds)[::2]
            found.append(best)
        return np.stack(found, axis=1)

    def score(self, texts: list[bytes], looked_up: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        return _chance(self.evidence(texts, looked_up), self.weights)


def _context(run: np.ndarray) -> np.ndarray:
    """The run without its last byte."""
    last = ((run >> np.uint64(56)) - np.uint64(1)) * np.uint64(8)
    return run & ~(np.uint64(255) << last)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


def _chance(evidence: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(evidence @ weights[:-1] + weights[-1], -30, 30)))


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("label").to_numpy() == 1
        for first, texts in text_slices(batch.column("text")):
            for label in (False, True):
                words = Words.of([t for t, x in zip(texts, toxic[first:], strict=False) if x == label], lower=True)
                run, n = np.unique(word_runs(words, np.arange(len(words.start)))[0], return_counts=True)
                columns = [run.view(np.int64), n * (not label), n * label]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["run", "ordinary", "toxic"])


def run_gains(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Gains of runs (``run``, ``gain``, ``n`` for how often it occurs) and of contexts (``context``, ``unseen``).

    ``counts`` has the number of times each ``run`` occurs in ``ordinary`` and ``toxic`` texts.
    """
    size = F.shiftrightunsigned("run", 56)
    last = F.expr("shiftleft(255L, cast((shiftrightunsigned(run, 56) - 1) * 8 as int))")
    body = F.col("run").bitwiseAND(F.lit((1 << 56) - 1))
    shorter = F.struct(size, F.shiftrightunsigned(body, 8))  # without the first byte
    shorter_context = F.struct(size, F.shiftrightunsigned(body.bitwiseAND(F.bitwise_not(last)), 8))
    runs = counts.select("*", F.col("run").bitwiseAND(F.bitwise_not(last)).alias("context"), shorter.alias("short"), shorter_context.alias("short_context"))
    classes = ("ordinary", "toxic")
    contexts = runs.groupBy("context").agg(
        *(F.sum(c).alias(f"all_{c}") for c in classes), *(F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in classes)
    )
    # how many different runs end so: the same for both classes
    ends = runs.groupBy("short").agg(F.count(F.lit(1)).alias("ends"))
    follows = runs.groupBy("short_context").agg(F.count(F.lit(1)).alias("follows"))
    rest = {c: F.when(F.col(f"all_{c}") > 0, DISCOUNT * F.col(f"kinds_{c}") / F.col(f"all_{c}")).otherwise(1.0) for c in classes}
    shared = F.col("ends") / F.col("follows")
    chance = {c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"all_{c}"), F.lit(1)) + rest[c] * shared for c in classes}
    gain = F.log(chance["toxic"] / chance["ordinary"])
    unseen = F.log(rest["toxic"] / rest["ordinary"])
    return (
        runs.join(contexts, "context").join(ends, "short").join(follows, "short_context")
        .select("run", gain.cast("float").alias("gain"), (F.col("ordinary") + F.col("toxic")).alias("n")),
        contexts.select("context", unseen.cast("float").alias("unseen")),
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, tuning: DataFrame, max_tuning: int = 20_000) -> ToxicityModel:
    """Count both language models over all documents in ``labels``, then weigh their evidence.

    ``labels`` and ``tuning`` have ``doc_id`` and ``label`` (1 for toxic) and should share no documents:
    the weights come from at most ``max_tuning`` documents that the models have not seen. Rows without
    ``doc_id`` or ``label`` are left out. Without toxic labels every text scores the same.
    The models keep every run, also where these are too many to send to the tasks.
    """
    folder = new_run_dir(docs.sparkSession, "toxicity")
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
    texts = docs.select("doc_id", F.col("text").cast("string")).join(small(known.dropDuplicates(["doc_id"]), 64), "doc_id")
    counts = texts.select("text", "label").mapInArrow(_count_runs, "run long, ordinary long, toxic long")
    counts = counts.groupBy("run").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    runs, contexts = run_gains(store_and_reload(counts, f"{folder}/counts"))
    runs = store_and_reload(runs, f"{folder}/{RUNS}")
    if runs.count() <= MAX_RUNS:
        model = ToxicityModel(*_sorted(runs.select("run", "gain")), *_sorted(contexts), np.zeros(len(SPANS) + 2))
    else:
        store_and_reload(contexts, f"{folder}/{CONTEXTS}")
        frequent = runs.orderBy(F.desc("n"), "run").limit(MAX_RUNS).select("run", "gain")
        model = ToxicityModel(*_sorted(frequent), *_sorted(contexts.limit(0)), np.zeros(len(SPANS) + 2), folder)
    sample = look_up_runs(labelled_sample(docs, tuning, max_tuning), model)
    rows = sample.mapInArrow(partial(_evidence, model=model), "label int, evidence array<double>").toPandas()
    if len(rows):
        model.weights = _logistic(np.stack(rows["evidence"].to_list()), rows["label"].to_numpy() == 1)
    return model


def _sorted(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of a table of two columns, with a last key that no run has."""
    rows = table.toPandas()
    keys, values = rows.iloc[:, 0].to_numpy(np.int64).view(np.uint64), rows.iloc[:, 1].to_numpy(np.float32)
    order = np.argsort(keys)
    return np.append(keys[order], np.uint64(2**64 - 1)), np.append(values[order], np.float32(0))


def look_up_runs(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``looked_up``: the runs that the model has only in its stored tables, and their gains.

    Texts are told apart by a digest, so that copies are looked up once. If the model holds all
    runs, ``docs`` stays as it is.
    """
    if model.folder is None:
        return docs
    read = docs.sparkSession.read
    runs = read.schema("run long, gain float").parquet(f"{model.folder}/{RUNS}")
    contexts = read.schema("context long, unseen float").parquet(f"{model.folder}/{CONTEXTS}")
    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    lacking = docs.where("text IS NOT NULL").select(digest.alias("digest"), "text")
    lacking = lacking.mapInArrow(partial(_lacking, model=model), "digest binary, run long, context long").distinct()
    gain = F.coalesce("gain", "unseen")
    found = lacking.join(runs, "run", "left").join(contexts, "context", "left").where(gain.isNotNull())
    found = found.groupBy("digest").agg(F.collect_list(F.struct("run", gain.alias("gain"))).alias("looked_up"))
    return docs.withColumn("digest", digest).join(found, "digest", "left").drop("digest")


def _lacking(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            runs = [model.lacking(text) for text in texts]
            digests = batch.column("digest").take(pa.array(np.repeat(np.arange(first, first + len(texts)), [len(r) for r in runs])))
            run = np.concatenate(runs)
            columns = [digests, *(pa.array(c.view(np.int64)) for c in (run, _context(run)))]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "run", "context"])


def _looked_up(batch: pa.RecordBatch, first: int, n: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Runs and gains looked up for some rows, sorted; None if the model holds all runs."""
    if "looked_up" not in batch.schema.names:
        return None
    found = batch.column("looked_up").slice(first, n).flatten()
    run, at = np.unique(found.field("run").to_numpy().view(np.uint64), return_index=True)
    return np.append(run, np.uint64(2**64 - 1)), np.append(found.field("gain").to_numpy()[at], np.float32(0))


def _evidence(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            evidence = pa.array(list(model.evidence(texts, _looked_up(batch, first, len(texts)))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, len(texts)), evidence], ["label", "evidence"])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    weights, keep = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = _chance(x[:, :-1], weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (y - p) - keep @ weights)
        weights = weights + step / max(1.0, np.abs(step).max())
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``: the chance, 0 to 1, that its text is toxic.

    Only ``text`` counts. Missing and empty texts score as a text without evidence.
    """
    texts = look_up_runs(docs.select("doc_id", F.col("text").cast("string")), model)
    return texts.mapInArrow(partial(_score, model=model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), pa.array(model.score(texts, _looked_up(batch, first, len(texts))))], ["doc_id", "score"])

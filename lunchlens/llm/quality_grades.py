"""Expected quality grade of documents, by ordinal regression on rated ones.

A cumulative-link model has one weight for each hashed feature of the text and one threshold
between each grade and the next. All thresholds share the weights, so the chances of reaching
each grade never contradict one another.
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
from lunchlens.llm.words import Words, mix, text_slices

SLOTS = 1 << 16

#: Bytes by kind: lower case and non-ASCII letters, capitals, digits; white space and marks are themselves.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[[*range(97, 123), *range(128, 256)]] = ord("a")
_KIND[65:91], _KIND[48:58], _KIND[list(b" \t\n\r\x0b\x0c")] = ord("A"), ord("0"), ord(" ")


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots and values of the features of the texts, one text after another, and the number of each.

    Features are words, shapes of words (``Aa,`` for ``Hello,``) and whether a word repeats the one
    before. Values are square roots of counts, scaled so that their squares add up to 1.
    """
    words = Words.of(texts, lower=False)
    hashes = words.hashes()
    kinds = _KIND[words.buffer]
    change = np.concatenate(([True], kinds[1:] != kinds[:-1]))
    place = np.cumsum(change) - change
    # where a word ends, the kind changes to a space, so the word's shape is a word of its own
    shapes = Words(np.append(kinds[change], np.zeros(8, np.uint8)), words.text_at, place[words.start], place[words.end], words.first).hashes()
    text = np.repeat(np.arange(len(texts)), words.counts)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])) + 1
    slots = np.concatenate((hashes, mix(shapes), np.full(len(again), 1, np.uint64))) % np.uint64(SLOTS)
    owner = np.concatenate((text, text, text[again]))
    key, count = np.unique(owner * SLOTS + slots.astype(np.int64), return_counts=True)
    owner, slots, value = key // SLOTS, key % SLOTS, np.sqrt(count)
    return slots, value / np.sqrt(np.bincount(owner, value**2, len(texts)))[owner], np.bincount(owner, minlength=len(texts))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; one less than there are grades

    def reach(self, texts: list[bytes]) -> np.ndarray:
        """The chance that each text has at least grade 1, 2 and so on."""
        slots, values, sizes = text_features(texts)
        score = np.bincount(np.repeat(np.arange(len(texts)), sizes), self.weights[slots] * values, len(texts))
        return 1 / (1 + np.exp(self.thresholds - score[:, None]))


def fit_grades(docs: DataFrame, ratings: DataFrame, grades: int, max_rows: int = 10_000, steps: int = 200) -> GradeModel:
    """Fit to at most ``max_rows`` rated documents, chosen by a hash of ``doc_id``.

    ``ratings`` has ``doc_id`` and ``label``, a grade from 0 to ``grades`` - 1. The driver gets the hashed
    features of the chosen documents, not their texts. Without ratings all grades are equally likely.
    """
    sample = labelled_sample(docs, ratings.where(F.col("label").between(0, grades - 1)), max_rows)
    rows = sample.mapInArrow(_features, "label int, slots array<int>, features array<float>").toArrow()
    even = np.log(np.arange(1, grades) / np.arange(grades - 1, 0, -1))
    if not rows.num_rows:
        return GradeModel(np.zeros(SLOTS), even)
    rows = rows.combine_chunks()
    label = rows["label"].to_numpy()
    flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in rows[name].chunks])
    slots, values = flat("slots"), flat("features").astype(np.float64)
    row = np.repeat(np.arange(len(label)), np.concatenate([c.value_lengths().to_numpy() for c in rows["slots"].chunks]))
    reached = (label[:, None] >= np.arange(1, grades)).astype(float)

    # the first threshold and the logs of the gaps after it are free, so the order holds
    free, weights = np.concatenate((even[:1], np.log(np.diff(even)))), np.zeros(SLOTS)
    moments = [np.zeros(SLOTS + len(free)) for _ in range(2)]
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate((free[:1], np.exp(free[1:]))))
        score = np.bincount(row, weights[slots] * values, len(label))
        reach = np.column_stack((np.ones(len(label)), 1 / (1 + np.exp(thresholds - score[:, None])), np.zeros(len(label))))
        # chance of the given grade: that of reaching it less that of reaching the next
        here, above = reach[np.arange(len(label)), label], reach[np.arange(len(label)), label + 1]
        chance = np.maximum(here - above, 1e-9)
        pull = np.zeros_like(reached)  # of each threshold on the log-likelihood, taken by the score
        up, down = np.flatnonzero(label > 0), np.flatnonzero(label < grades - 1)
        pull[up, label[up] - 1] += (here * (1 - here) / chance)[up]
        pull[down, label[down]] -= (above * (1 - above) / chance)[down]
        by_threshold = -pull.mean(axis=0)
        tail = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate((
            np.bincount(slots, pull.sum(axis=1)[row] * values, SLOTS) / len(label) - 1e-5 * weights,
            tail[:1], tail[1:] * np.exp(free[1:]),
        ))
        for m, rate, x in ((0, 0.9, slope), (1, 0.99, slope**2)):
            moments[m] = rate * moments[m] + (1 - rate) * x
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, free = weights + move[:SLOTS], free + move[SLOTS:]
    return GradeModel(weights, np.cumsum(np.concatenate((free[:1], np.exp(free[1:])))))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            slots, values, sizes = text_features(texts)
            at = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(x)) for x in (slots.astype(np.int32), values.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, len(texts)), *lists], ["label", "slots", "features"])


def grade_documents(docs: DataFrame, model: GradeModel, keep_grade: int = 1) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``reach`` and ``kept`` for every row of ``docs``.

    ``reach`` lists the chances of at least grade 1, 2 and so on; ``expected_grade`` is their sum.
    ``kept`` tells that at least ``keep_grade`` is likelier than not. Missing and empty texts have no
    features and get the chances of a text that speaks for nothing.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        partial(_grade, model=model, keep_grade=keep_grade), f"doc_id {kind}, expected_grade double, reach array<double>, kept boolean"
    )


def _grade(batches: Iterator[pa.RecordBatch], model: GradeModel, keep_grade: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            reach = model.reach(texts)
            columns = [pa.array(reach.sum(axis=1)), pa.array(list(reach), pa.list_(pa.float64())), pa.array(reach[:, keep_grade - 1] >= 0.5)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), *columns], ["doc_id", "expected_grade", "reach", "kept"])

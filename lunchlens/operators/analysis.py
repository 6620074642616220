"""Running a caller-supplied language model over text on the executors.

Some analysers (a morphological model, a tagger) cannot be expressed with built-in
functions. ``analyze_text`` runs one with ``mapInArrow``: the model is built once per
task from a picklable factory and applied to each text of each Arrow batch, so texts are
analysed in parallel where they are stored and nothing is collected to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Analyzer = Callable[[str], list[str]]


def analyze_text(df: DataFrame, text: str, make_analyzer: Callable[[], Analyzer], output: str = "lemmas") -> DataFrame:
    """``df`` plus ``output``: the analyser's ordered word list for each ``text`` value.

    ``make_analyzer`` is called once per task on the executor; a NULL text gives NULL. Only the
    text is turned into Python values, so the other columns may hold any value.
    """
    schema = T.StructType([*df.schema.fields, T.StructField(output, T.ArrayType(T.StringType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        analyzer = make_analyzer()
        for batch in batches:
            words = [None if t is None else list(analyzer(t)) for t in batch.column(text).to_pylist()]
            columns = [*batch.columns, pa.array(words, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, output])

    return df.mapInArrow(run, schema)


def word_splitter() -> Analyzer:
    """The simplest analyser: runs of letters and digits, without those that are only digits."""
    words = re.compile(r"\w+")
    return lambda text: [word for word in words.findall(text) if not word.isdigit()]

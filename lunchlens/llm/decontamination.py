"""Benchmark passages in training documents, found with a positional inverted index.

The index is a stored table of postings (term, document, position) for the terms by which phrases of the
benchmark are looked up: the rarest ones of each, by counts over all documents. Of a phrase's terms, each of their postings, less the
term's offset in the phrase, says where the phrase would start, and the starts that the lists
have in common are checked word by word. Where one word may differ, two of three terms have to
lie about as far apart as in the phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lunchlens.llm.text import ascii_lower, set_aside, small, taken_back
from lunchlens.sources.storage import new_run_dir
from lunchlens.sources.tables import store_and_reload

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # a word holds digits, a-z and non-ASCII characters
PROBES = 2  # rarest terms of a phrase whose postings are intersected
NEAR_PROBES = 3  # the same where one word may differ, which leaves two of them


def words_of(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case; none for a missing text."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text.cast("string"), F.lit(""))), BETWEEN_WORDS), "")


def phrases_of(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct run of ``window`` words of an item, as ``phrase``, ``terms`` and ``items``.

    An item of fewer words is one phrase; one without words has none.
    """
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    runs = words.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, window))).alias("terms"))
    return runs.groupBy("terms").agg(F.collect_set("item_id").alias("items")).withColumn("phrase", F.xxhash64("terms"))


def postings_of(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``term``, ``doc_id`` and ``position`` for every occurrence of a term of ``vocabulary``."""
    tokens = docs.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("position", "term"))
    return tokens.join(vocabulary.select("term"), "term")


def probes_of(phrases: DataFrame, counts: DataFrame, probes: int = PROBES, missing: int = 0) -> DataFrame:
    """The rarest terms of each phrase whose terms occur, but for ``missing``: ``phrase``, ``term``, ``offset``, ``n_probes``.

    ``counts`` says how often (``n``) each ``term`` occurs.
    """
    ranked = (
        phrases.select("phrase", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
        .join(counts, "term")
        .groupBy("phrase", "length")
        .agg(F.sort_array(F.collect_list(F.struct("n", "offset", "term"))).alias("ranked"))
        .where(F.size("ranked") >= F.col("length") - missing)
    )
    rarest = ranked.select("phrase", F.least("length", F.lit(probes)).alias("n_probes"), F.explode(F.slice("ranked", 1, probes)).alias("r"))
    return rarest.select("phrase", "n_probes", "r.term", "r.offset")


def _starts(postings: DataFrame, probes: DataFrame) -> DataFrame:
    return postings.join(probes, "term").select("doc_id", "phrase", "n_probes", "offset", (F.col("position") - F.col("offset")).alias("start"))


def exact_starts(postings: DataFrame, probes: DataFrame) -> DataFrame:
    """``doc_id``, ``phrase`` and ``start`` where all probed terms lie at their offsets."""
    lists = _starts(postings, probes).where("start >= 0").groupBy("doc_id", "phrase", "start", "n_probes")
    return lists.agg(F.count_distinct("offset").alias("n")).where("n = n_probes").select("doc_id", "phrase", "start")


def near_starts(postings: DataFrame, probes: DataFrame, slack: int = 1) -> DataFrame:
    """Proximity matches: two probed terms of a phrase lie up to ``slack`` words from their distance in it.

    Returns ``doc_id``, ``phrase`` and ``start``, from which the phrase's place is up to ``slack`` words away.
    """
    order = Window.partitionBy("doc_id", "phrase").orderBy("start", "offset")
    last = lambda c: F.lag(c).over(order)
    near = _starts(postings, probes).select("doc_id", "phrase", "start", last("start").alias("from"), (F.col("offset") != last("offset")).alias("other"))
    return near.where(F.col("other") & (F.col("start") - F.col("from") <= slack)).select("doc_id", "phrase", F.col("from").alias("start")).distinct()


def nearly_at(words: Column, start: Column, terms: Column) -> Column:
    """Whether ``terms`` lie at ``start`` of ``words`` with at most one word changed, added or dropped."""
    size = F.size(terms)
    differs = F.array_position(F.zip_with(F.slice(words, start + 1, size), terms, lambda a, b: a.eqNullSafe(b)), False).cast("int")

    def rest_fits(at: Column) -> Column:  # at: the first word that differs, from 1
        after = F.slice(terms, at + 1, size - at)
        changed = F.slice(words, start + at + 1, size - at) == after
        dropped = F.slice(words, start + at, size - at) == after
        added = F.slice(words, start + at + 1, size - at + 1) == F.slice(terms, at, size - at + 1)
        return F.when(at == 0, True).otherwise(changed | dropped | added)

    return F.exists(F.array(differs), rest_fits)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, near: bool = False) -> DataFrame:
    """Mark the words of ``docs`` that lie in ``window`` consecutive words of a benchmark item.

    Returns the columns of ``docs`` and, in place of columns of these names, ``n_words``,
    ``n_hit`` (words inside any occurrence) and ``items`` (array of the ``item_id`` values whose
    windows occur, each once). Missing and empty texts have no words. Each row is judged by its
    own text, also where rows share a ``doc_id``; rows without one are never hit. An empty
    ``benchmark`` hits nothing.

    ``near`` adds ``near_items``: the other items of which ``window`` consecutive words occur with one
    word changed, added or dropped. It takes a ``window`` of three words or more; items of fewer words
    than the window have no such matches.
    """
    if near and window < NEAR_PROBES:
        raise ValueError(f"near matches take a window of {NEAR_PROBES} words or more")
    folder = new_run_dir(docs.sparkSession, "decontamination")
    own = [c for c in docs.columns if c not in ("n_words", "n_hit", "items", *["near_items"] * near)]
    phrases = store_and_reload(phrases_of(benchmark, window), f"{folder}/phrases")
    vocabulary = store_and_reload(phrases.select(F.explode("terms").alias("term")).distinct(), f"{folder}/vocabulary")
    rows = set_aside(docs, ["doc_id", "text"])
    texts = rows.where("doc_id IS NOT NULL")
    counts = postings_of(texts, small(vocabulary, 16)).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    counts = store_and_reload(counts, f"{folder}/counts")
    whole = F.size("terms") >= window
    probes = store_and_reload(probes_of(phrases.where(~whole) if near else phrases, counts), f"{folder}/probes")
    looked_up = probes
    if near:
        near_probes = store_and_reload(probes_of(phrases.where(whole), counts, NEAR_PROBES, missing=1), f"{folder}/near-probes")
        looked_up = probes.union(near_probes)
    terms = store_and_reload(looked_up.select("term").distinct(), f"{folder}/terms")
    postings = store_and_reload(postings_of(texts, small(terms, 16)), f"{folder}/postings")
    starts = exact_starts(postings, small(probes, 40))
    if near:  # these include the exact places
        starts = starts.unionByName(near_starts(postings, small(near_probes, 40)))
    candidates = (
        starts
        .join(phrases, "phrase")
        .groupBy(F.col("doc_id").alias("hit_id"))
        .agg(F.collect_list(F.struct("start", "terms", "items")).alias("candidates"))
    )
    words = F.col("all_words")
    found = F.filter("candidates", lambda c: (c["start"] >= 0) & (F.slice(words, F.greatest(c["start"], F.lit(0)) + 1, F.size(c["terms"])) == c["terms"]))
    around = lambda start: F.sequence(F.greatest(start - 1, F.lit(0)), F.greatest(start + 1, F.lit(0)))
    close = F.filter("candidates", lambda c: (F.size(c["terms"]) >= window) & F.exists(around(c["start"]), lambda s: nearly_at(words, s, c["terms"])))
    items_of = lambda places: F.array_distinct(F.flatten(F.transform(F.coalesce(places, F.array()), lambda c: c["items"])))
    spans = F.transform("found", lambda c: F.sequence(c["start"], c["start"] + F.size(c["terms"]) - 1))
    none = F.array().cast("array<int>")
    return (
        rows.join(candidates, F.col("doc_id") == F.col("hit_id"), "left")
        .withColumn("all_words", words_of(F.col("text")))
        .withColumn("found", found)
        .select(
            "doc_id",
            "text",
            "others",
            F.size("all_words").cast("long").alias("n_words"),
            F.size(F.array_distinct(F.coalesce(F.flatten(spans), none))).cast("long").alias("n_hit"),
            items_of(F.col("found")).alias("items"),
            *[F.array_except(items_of(close), items_of(F.col("found"))).alias("near_items")] * near,
        )
        .select(*taken_back(own, ["doc_id", "text"]), "n_words", "n_hit", "items", *["near_items"] * near)
    )

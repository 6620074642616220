"""Documents whose sets of word n-grams are nearly the same.

Two documents link when the Jaccard similarity of their sets reaches a threshold. The join
has three steps, none of which compares all pairs of documents:

1. **Candidates.** Two linked sets share so many n-grams that some of these are among the
   first of both, in an order by hash. Each document sends only those first n-grams. The ones
   that several documents sent are put in order again, the rarest first, and once more only the
   first are needed: documents that share one of them, directly or through others, form a
   block. No link can cross blocks.
2. **T-occurrence search.** Within a block each document looks for those that share at least
   ``T`` of its n-grams, using inverted lists: the short lists are merged and counted, the
   long ones are only probed by binary search for documents that can still reach ``T``
   (the DivideSkip method). Documents already linked through others are not tried again.
3. **Groups.** Linked documents and exact copies are joined to groups.

A passage that many documents hold comes last among the shared n-grams, so it ties documents
together only where it makes up much of them. Blocks that are still too large are split again,
by all their n-grams. What is then still larger than a task should hold is cut into fragments,
and each pair of fragments is searched by a task of its own, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lunchlens.llm.groups import connected_groups
from lunchlens.llm.text import small
from lunchlens.llm.words import Shingles, Words, mix, text_slices
from lunchlens.sources.storage import new_run_dir
from lunchlens.sources.tables import store_and_reload

TASK_NGRAMS = 4_000_000  # most n-grams of one block that one task holds at a time
LEFT_OUT = 7  # eighths of the n-grams shared by a link that may go unsent: more of them send less but tie more documents


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links of at least ``percent`` / 100 Jaccard similarity.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored. A document's set
    holds its distinct runs of ``words`` words, or all its words as one run if it has fewer.
    Words are split at ASCII white space, with A-Z taken as a-z.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the least ``doc_id`` reachable by links, itself included. Missing and
    empty texts have an empty set and link with nothing. Rows that repeat a ``doc_id`` count as
    one document with all their links; rows without a ``doc_id`` have no ``component_id``.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "ngram-join")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = store_and_reload(
        texts.mapInArrow(partial(_describe, words=words), "doc_id long, n_shingles long, set_a long, set_b long"),
        f"{folder}/sets",
    )
    known = sets.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("doc_id")
    needs = known.agg(needed(F.min("n_shingles"), percent, LEFT_OUT).alias("need"))
    ngrams = texts.where("doc_id IS NOT NULL").mapInArrow(partial(_first_ngrams, words=words, percent=percent), "doc_id long, ngram long")
    blocks = connected_groups(_meeting(_rarest_shared(ngrams, needs)), f"{folder}/blocks")
    blocks = _split_large(texts, sets, blocks, words, percent, f"{folder}/split")
    links = _search(texts, sets, blocks, words, percent, f"{folder}/placed")

    copies = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = copies.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    first = store_and_reload(first.drop("last"), f"{folder}/copied")  # so that the join can split a set that very many documents share
    copies = copies.join(small(first, 32), ["set_a", "set_b"]).select("a", F.col("doc_id").alias("b"))
    groups = connected_groups(links.union(copies), f"{folder}/groups")
    least = groups.groupBy("group").agg(F.min("node").alias("component_id"))
    members = groups.join(least, "group").select(F.col("node").alias("doc_id"), "component_id")
    return sets.join(members, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _meeting(keys: DataFrame) -> DataFrame:
    """Edges from the least document that holds a key to each other one that does.

    A window and not an aggregate with a join back: the keys are many and most occur once, so
    they are made and shuffled once. A row is two numbers, also for a key that many documents share.
    """
    least = F.min("doc_id").over(Window.partitionBy("key"))
    return keys.select(least.alias("a"), F.col("doc_id").alias("b")).where("a < b")


def needed(size: Column, percent: int, left_out: int = 0) -> Column:
    """How many n-grams a set shares with any that it links with, if ``left_out`` eighths of those may go unsent."""
    least = F.floor((size * percent + 99) / 100)
    return (least - F.floor(least * left_out / 8)).cast("int")


def _rarest_shared(ngrams: DataFrame, needs: DataFrame) -> DataFrame:
    """``doc_id`` and ``key``, where any two documents that share ``need`` of their ``ngrams`` have a key in common.

    Only n-grams of several documents count. In an order that all documents follow, the first
    that two of them share lies before the last ``need`` - 1 of either.
    """
    holders = F.count(F.lit(1)).over(Window.partitionBy("ngram"))
    shared = ngrams.select("doc_id", "ngram", holders.alias("n")).where("n > 1")
    shared = shared.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("n", "ngram"))).alias("shared"))
    first = F.slice("shared", F.lit(1), F.size("shared") - F.col("need") + 1)
    keys = shared.join(needs, "doc_id").where("size(shared) >= need").select("doc_id", F.explode(first).alias("first"))
    return keys.select("doc_id", F.col("first.ngram").alias("key"))


def _split_large(texts: DataFrame, sets: DataFrame, blocks: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """``blocks``, with those too large for one task made anew from all n-grams of their documents."""
    sizes = sets.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("node"))
    sized = blocks.join(sizes.agg(F.min("n_shingles").alias("size"), F.sum("n_shingles").alias("held")), "node")
    totals = sized.groupBy("group").agg((F.sum("held") * 2 > TASK_NGRAMS).alias("large"))
    sized = store_and_reload(sized.join(totals, "group").select("node", "group", "size", "large"), f"{folder}/sized")
    members = sized.where("large").select(F.col("node").alias("doc_id"), needed(F.col("size"), percent).alias("need"))
    ngrams = texts.join(small(members, 32), "doc_id").select("doc_id", "text").mapInArrow(partial(_ngrams, words=words), "doc_id long, ngram long")
    return sized.where("NOT large").select("node", "group").unionByName(connected_groups(_meeting(_rarest_shared(ngrams, members)), f"{folder}/blocks"))


def _ngrams(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            values, sizes = _sets(texts, words)
            ids = np.repeat(batch.column("doc_id").to_numpy()[first : first + len(texts)], sizes)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(values.view(np.int64))], ["doc_id", "ngram"])


def _search(texts: DataFrame, sets: DataFrame, blocks: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """Links (``a``, ``b``) found within blocks, enough of them to connect all linked documents."""
    sizes = blocks.join(sets.select("doc_id", "n_shingles"), blocks["node"] == sets["doc_id"]).groupBy("group")
    sizes = sizes.agg(F.ceil(F.sum("n_shingles") * 2 / TASK_NGRAMS).cast("int").alias("fragments"))
    own = F.pmod(F.xxhash64("node"), F.col("fragments")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("fragments") - 1))).alias("other")
    placed = (
        blocks.join(sizes, "group")
        .select(F.col("node").alias("doc_id"), "group", "fragments", own.alias("own"), other)
        .where("fragments = 1 OR own <> other")
        .select("doc_id", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    )
    return (
        texts.join(small(store_and_reload(placed, folder), 32), "doc_id")
        .select("doc_id", "text", "block")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(partial(_link_blocks, words=words, percent=percent), "a long, b long")
    )


def _sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of the texts as hashes, in order text by text, and the size of each set."""
    shingles = Shingles.of(Words.of(texts, lower=True), words, short=True)
    order, same = shingles.repeats()
    order = order[~same]
    return shingles.value[order], np.bincount(shingles.text[order], minlength=len(texts))


def _sums(values: np.ndarray, slots: np.ndarray, n: int) -> np.ndarray:
    """A hash for each slot that doesn't depend on the order of its values."""
    values = mix(values)
    low = np.bincount(slots, weights=values & np.uint64(0xFFFFFFFF), minlength=n).astype(np.uint64)
    high = np.bincount(slots, weights=values >> np.uint64(32), minlength=n).astype(np.uint64)
    return mix(low + mix(high))


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            values, sizes = _sets(texts, words)
            slots = np.repeat(np.arange(len(texts)), sizes)
            digests = [_sums(values ^ np.uint64(seed), slots, len(texts)).view(np.int64) for seed in (0, 0x5BD1E995)]
            ids = batch.column("doc_id").slice(first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes.astype(np.int64)), *map(pa.array, digests)], ["doc_id", "n_shingles", "set_a", "set_b"]
            )


def _first_ngrams(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The n-grams of each document but for its last ones by hash, which no link needs.

    Of the ``least`` n-grams that a set shares with any that it links with, ``LEFT_OUT`` eighths
    may be among those last ones. Of documents with the same set, only the first that a task
    meets sends n-grams.
    """
    seen: set[int] = set()
    for batch in batches:
        ids_of_batch = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for first, texts in text_slices(batch.column("text")):
            values, sizes = _sets(texts, words)
            slots = np.repeat(np.arange(len(texts)), sizes)
            least = -(-sizes * percent // 100)
            sent = sizes - least * LEFT_OUT // 8
            for i, digest in enumerate(_sums(values, slots, len(texts)).tolist()):
                if digest in seen:
                    sent[i] = 0
                seen.add(digest)
            place = np.arange(len(values)) - (np.cumsum(sizes) - sizes)[slots]  # the values of a set are in order
            keep = place < sent[slots]
            ids = ids_of_batch[first : first + len(texts)][slots[keep]]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values[keep].view(np.int64))], ["doc_id", "ngram"])


def _link_blocks(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Search whole blocks together until they hold enough n-grams for one index."""
    ids, values, sizes, last = [], [], [], None

    def found() -> Iterator[pa.RecordBatch]:
        a, b = links(np.concatenate(values), np.concatenate(sizes), percent)
        at = np.concatenate(ids)
        yield pa.RecordBatch.from_arrays([pa.array(at[a]), pa.array(at[b])], ["a", "b"])

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        for first, texts in text_slices(batch.column("text")):
            own = blocks[first : first + len(texts)]
            own_ids = batch.column("doc_id").to_numpy()[first : first + len(texts)]
            own_values, own_sizes = _sets(texts, words)
            at = np.concatenate(([0], np.cumsum(own_sizes)))
            starts = np.flatnonzero(np.concatenate(([len(own) > 0 and own[0] != last], own[1:] != own[:-1])))
            done = 0
            for stop in [*starts.tolist(), len(own)]:
                if stop > done:
                    ids.append(own_ids[done:stop])
                    sizes.append(own_sizes[done:stop])
                    values.append(own_values[at[done] : at[stop]])
                    done = stop
                if stop < len(own) and sum(map(len, values)) >= TASK_NGRAMS // 4:  # a new block starts here
                    yield from found()
                    ids, values, sizes = [], [], []
            last = own[-1]
    if ids:
        yield from found()


def links(values: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets that connect all sets linked by similarity, directly or through others.

    ``values`` holds the sets one after another, each without repeats.
    """
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    fresh = np.concatenate(([True], values[order[1:]] != values[order[:-1]])) if len(order) else np.zeros(0, bool)
    list_at = np.concatenate((np.flatnonzero(fresh), [len(order)]))
    in_list = np.cumsum(fresh) - 1
    postings = owner[order]  # sets of each inverted list, in order
    address = in_list * n + postings  # ascending, so that it can be searched
    list_of = np.empty(len(order), dtype=np.int64)
    list_of[order] = in_list
    length = np.diff(list_at)
    set_at = np.concatenate(([0], np.cumsum(sizes)))
    group = np.arange(n)
    found_a, found_b = [], []
    for x in range(1, n):
        size = sizes[x]
        least = -(-size * percent // 100)  # shared n-grams that any link of x needs
        mine = list_of[set_at[x] : set_at[x + 1]]
        mine = mine[length[mine] > 1]
        if not size or len(mine) < least:
            continue
        mine = mine[np.argsort(length[mine], kind="stable")]
        n_long = min(int(least) - 1, int(least / (0.0085 * np.log2(length[mine[-1]]) + 1)))
        n_short = len(mine) - n_long
        short, long = mine[:n_short], mine[n_short:]
        # merge the short lists and count each set in them
        span = length[short]
        merged = np.repeat(list_at[short] - (np.cumsum(span) - span), span) + np.arange(span.sum())
        merged = postings[merged]
        merged = np.sort(merged[merged < x], kind="stable")
        edge = np.flatnonzero(np.concatenate((merged[:1] >= 0, merged[1:] != merged[:-1])))
        seen, count = merged[edge], np.diff(np.concatenate((edge, [len(merged)])))
        need = -(-(size + sizes[seen]) * percent // (100 + percent))
        # probe the long lists, a few at a time, for the sets that can still get there
        for k in range(0, n_long + 1, 16):
            open_ = (count + (n_long - k) >= need) & (group[seen] != group[x])
            seen, count, need = seen[open_], count[open_], need[open_]
            if not len(seen) or k >= n_long:
                break
            probes = long[k : k + 16, None] * n + seen
            place = np.minimum(np.searchsorted(address, probes), len(address) - 1)
            count = count + (address[place] == probes).sum(axis=0)
        else:
            open_ = (count >= need) & (group[seen] != group[x])
            seen = seen[open_]
        for y in seen.tolist():
            if group[y] != group[x]:
                found_a.append(y)
                found_b.append(x)
                group[group == group[y]] = group[x]
    return np.array(found_a, dtype=np.int64), np.array(found_b, dtype=np.int64)

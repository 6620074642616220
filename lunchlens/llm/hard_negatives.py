"""Hard negatives for training embeddings: the rows of other labels that score almost like a positive.

Anchors are clustered by direction. The rows of a block are sorted once for each cluster, by the
highest score that any of its anchors could give them: with an angle t between a row and the
cluster's centre, and no anchor further than r from the centre, a score is at most
|anchor| * |row| * cos(t - r). Every anchor of the cluster walks that list until its best rows beat
all that can still come.

Blocks are searched in rounds that grow. An early round is small and gives every anchor a score to
beat, so the later ones return few rows, however many blocks there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lunchlens.sources.storage import new_run_dir
from lunchlens.sources.tables import store_and_reload

BLOCK = 8192  # rows that are sorted together
GROUP = 1024  # anchors that walk a block together
STEP = 512  # rows of a list between two looks at whether to go on
SAMPLE = 20_000  # anchors from which the clusters are learned
FIRST_ROUND = 65_536  # rows of the first round; each later one takes GROWTH times all before
GROWTH = 8


def pack_rows(batches: Iterator[pa.RecordBatch], size: int, lists: list[str]) -> Iterator[pa.RecordBatch]:
    """Turn ``size`` rows into one, whose columns hold their numbers as bytes. Vectors are filled up with zeros."""
    waiting, n = [], 0

    def packed(table: pa.Table) -> pa.RecordBatch:
        columns = {}
        for name in table.column_names:
            column = table[name].combine_chunks()
            if name in lists:
                sizes = column.value_lengths().to_numpy()
                values = np.zeros((len(column), max(sizes.max(), 1)), "f8")
                values[np.arange(values.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
            else:
                values = column.to_numpy(zero_copy_only=False).astype("i8")
            columns[name] = [values.tobytes()]
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        waiting.append(batch)
        n += batch.num_rows
        if n >= size:
            table = pa.Table.from_batches(waiting)
            for at in range(0, n - n % size, size):
                yield packed(table.slice(at, size))
            waiting, n = table.slice(n - n % size).to_batches(), n % size
    if n:
        yield packed(pa.Table.from_batches(waiting))


def _unpacked(row: dict, name: str, kind: str, rows: int | None = None) -> np.ndarray:
    values = np.frombuffer(row[name], kind)
    return values if rows is None else values.reshape(rows, -1)


def _scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers. Sums below 2 ** 53 are exact in floating point, which is faster."""
    if np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * rows.shape[1] < 2**53:
        return (rows @ anchors.T).astype("i8")
    return rows.astype("i8") @ anchors.T.astype("i8")


def _best(asked: np.ndarray, score: np.ndarray, found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` rows of each question, by falling score and rising id."""
    order = np.lexsort((found, -score, asked))
    asked, score, found = asked[order], score[order], found[order]
    first = np.searchsorted(asked, asked)
    keep = np.arange(len(asked)) - first < k
    return asked[keep], score[keep], found[keep]


def walk(rows: dict, anchors: dict, same: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For one cluster's questions to one block: the question, the score and the id of each row among its best ``k``.

    A question belongs to an anchor (``owner``) and takes scores from ``low`` to ``high``; of those equal to
    ``low`` only ids below ``before``. ``same`` asks for rows of the anchor's label, else of the others.
    """
    width = min(rows["vector"].shape[1], anchors["vector"].shape[1])
    vectors, others = rows["vector"][:, :width], anchors["vector"][:, :width]
    length, norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(others, axis=1)
    directions = others / np.where(norms, norms, 1)[:, None]
    centre = directions.mean(axis=0)
    centre /= np.linalg.norm(centre) or 1
    angle = lambda cosine: np.arccos(np.clip(cosine, -1, 1))
    radius = angle(directions @ centre).max()
    bound = length * np.cos(np.maximum(angle(vectors @ centre / np.where(length, length, 1)) - radius, 0))
    order = np.argsort(-bound)
    slack = 1e-6 * (1 + length.max()) * (1 + norms.max())  # for rounding in the bounds

    owner, low, high, before = anchors["owner"], anchors["low"].copy(), anchors["high"], anchors["before"].copy()
    asked, score, found = (np.zeros(0, "i8") for _ in range(3))
    for at in range(0, len(order), STEP):
        open_ = np.flatnonzero(norms[owner] * bound[order[at]] + slack >= low)
        if not len(open_):
            break
        part, mine = order[at : at + STEP], owner[open_]
        s = _scores(vectors[part], others)[:, mine]
        ids = rows["vec_id"][part][:, None]
        fits = (rows["label"][part][:, None] == anchors["label"][mine]) == same
        fits &= (ids != anchors["vec_id"][mine]) & (s <= high[open_]) & ((s > low[open_]) | ((s == low[open_]) & (ids < before[open_])))
        if len(part) > k:  # only what can be among the best of these rows
            fits &= s >= -np.partition(np.where(fits, -s, np.iinfo("i8").max), k - 1, axis=0)[k - 1]
        r, q = np.nonzero(fits)
        more = open_[q], s[r, q], rows["vec_id"][part][r]
        asked, score, found = _best(*(np.concatenate(pair) for pair in zip((asked, score, found), more)), k)
        full = np.flatnonzero(np.bincount(asked, minlength=len(low)) == k)
        last = np.searchsorted(asked, full, "right") - 1
        low[full], before[full] = score[last], found[last]
    return asked, score, found


def _search(batches: Iterator[pa.RecordBatch], same: bool, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            row = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            ids, names = _unpacked(row, "vec_id", "i8"), _unpacked(row, "anchor_id", "i8")
            block = {"vec_id": ids, "label": _unpacked(row, "label", "i8"), "vector": _unpacked(row, "vector", "f8", len(ids))}
            group = {c: _unpacked(row, f"anchor_{c}", "i8") for c in ("label", "cluster", "slot", "low", "high", "before")}
            vectors = _unpacked(row, "anchor_vector", "f8", len(names))
            for cluster in np.unique(group["cluster"]):
                chosen = np.flatnonzero(group["cluster"] == cluster)
                # questions of one anchor share its scores
                _, first, owner = np.unique(names[chosen], return_index=True, return_inverse=True)
                anchors = {c: group[c][chosen] for c in ("low", "high", "before")}
                anchors |= {"owner": owner, "vec_id": names[chosen][first], "label": group["label"][chosen][first], "vector": vectors[chosen][first]}
                asked, score, found = walk(block, anchors, same, k)
                columns = names[chosen][asked], group["slot"][chosen][asked], found, score
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "slot", "found_id", "score"])


def best_rows(rows: DataFrame, rounds: int, questions: DataFrame, same: bool, k: int, folder: str) -> DataFrame:
    """The first ``k`` rows for every question: ``anchor_id``, ``slot``, ``rank``, ``found_id`` and ``score``.

    ``rows`` has a column ``round``. ``questions`` has ``anchor_id``, ``slot``, ``label``, ``cluster``, ``part`` (anchors that go
    together), ``vector``, ``low`` and ``high``. Both are small numbers of large rows once packed, which Spark joins as it sees fit.
    """
    top = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "found_id")
    best = None
    for k_round in range(rounds):
        asked = questions.withColumn("before", F.lit(np.iinfo("i8").max))
        if best is not None:  # only rows that beat the last of k known ones still count
            beaten = best.where(F.col("rank") == k).select("anchor_id", "slot", F.col("score").alias("k_score"), F.col("found_id").alias("k_id"))
            asked = questions.join(beaten, ["anchor_id", "slot"], "left").withColumns(
                {"low": F.coalesce("k_score", "low"), "before": F.coalesce("k_id", F.lit(np.iinfo("i8").max))}
            )
        names = ["label", "cluster", "slot", "low", "high", "before", "vector"]
        asked = asked.select("part", "anchor_id", *(F.col(c).alias(f"anchor_{c}") for c in names))
        packed = [c for c in asked.columns if c != "part"]

        def pack_group(group: pa.Table) -> pa.Table:
            one = pa.Table.from_batches(pack_rows(iter(group.select(packed).combine_chunks().to_batches()), group.num_rows, ["anchor_vector"]))
            return one.append_column("part", group["part"].slice(0, 1))

        groups = asked.groupBy("part").applyInArrow(pack_group, ", ".join([*(f"{c} binary" for c in packed), "part long"]))
        groups = store_and_reload(groups, f"{folder}/groups-{k_round}")
        block = rows.where(F.col("round") == k_round).select("vec_id", "label", "vector")
        blocks = block.mapInArrow(partial(pack_rows, size=BLOCK, lists=["vector"]), "vec_id binary, label binary, vector binary")
        parts = F.sequence(F.lit(0).cast("long"), F.lit(groups.count() - 1).cast("long"))
        pairs = blocks.withColumn("part", F.explode(parts)).join(groups, "part").drop("part")
        found = pairs.mapInArrow(partial(_search, same=same, k=k), "anchor_id long, slot long, found_id long, score long")
        if best is not None:
            found = found.unionByName(best.drop("rank"))
        best = store_and_reload(found.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k), f"{folder}/best-{k_round}")
    return best


def clustered(anchors: DataFrame, folder: str) -> DataFrame:
    """``anchors`` with ``cluster``, by direction, and ``part``: up to about ``GROUP`` anchors of few clusters."""
    n, width = anchors.agg(F.count(F.lit(1)), F.greatest(F.max(F.size("vector")), F.lit(1))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    direction = Normalizer(inputCol="direction", outputCol="unit").transform(anchors.withColumn("direction", array_to_vector(filled)))
    k = max(2, min(n // 64, 256))
    sample = direction.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
    model = KMeans(featuresCol="unit", predictionCol="cluster", k=k, maxIter=5, initMode="random", seed=1).fit(sample)
    found = store_and_reload(model.transform(direction).drop("direction", "unit"), f"{folder}/clustered")
    # clusters are laid end to end and cut into parts; there are 256 of them at most
    part, at = F.lit(0), 0
    for cluster, size in sorted(found.groupBy("cluster").count().collect()):
        first, last = at // GROUP, (at + size - 1) // GROUP
        part = F.when(F.col("cluster") == cluster, first + F.pmod(F.xxhash64("vec_id"), F.lit(last - first + 1))).otherwise(part)
        at += size
    return found.withColumn("part", part.cast("long"))


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256, first_round: int = FIRST_ROUND) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels that score nearly as high, but not higher.

    ``rows`` has ``vec_id`` and ``label`` (whole numbers) and ``embedding``; ``anchors`` says which rows are anchors. Each
    component x counts as floor(``scale`` * x), and a score is the inner product with the anchor, which must fit a
    long. Higher scores come first, then smaller ids. An anchor's positives are the first ``positives`` other rows of its
    label; a positive's negatives are the first ``negatives`` rows of other labels with at least ``percent`` % of its score.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Rows with a missing
    id, label or embedding, or a component that is missing or not finite, take no part. Shorter vectors count as
    filled up with zeros. Of anchors that share an id, the least (by label, then vector) counts; other repeated rows
    count each. Rows with the anchor's own id are never its partners. Other columns are ignored; without anchors there are no rows.
    """
    folder = new_run_dir(rows.sparkSession, "hard-negatives")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(F.col("embedding").cast("array<double>"), finite))
    known = known.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    known = store_and_reload(known, f"{folder}/rows")
    chosen = known.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    chosen = store_and_reload(chosen, f"{folder}/anchors")
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if chosen.isEmpty():
        return rows.sparkSession.createDataFrame([], empty)

    # round j takes rows whose share of the hashes lies between those of two powers of GROWTH
    n, rounds, number = known.count(), 1, F.lit(0)
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
    while first_round * GROWTH ** (rounds - 1) < n:
        number = F.when(share * n >= first_round * GROWTH ** (rounds - 1), rounds).otherwise(number)
        rounds += 1
    known = known.withColumn("round", number)

    anchor = clustered(chosen, folder).withColumnRenamed("vec_id", "anchor_id")
    lowest, highest = F.lit(np.iinfo("i8").min), F.lit(np.iinfo("i8").max)
    asked = anchor.withColumns({"slot": F.lit(0).cast("long"), "low": lowest, "high": highest})
    positive = best_rows(known, rounds, asked, True, positives, f"{folder}/positives")
    positive = positive.select("anchor_id", F.col("rank").cast("long").alias("slot"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    least = F.ceil(F.col("positive_score").cast("decimal(20,0)") * percent / 100).cast("long")
    asked = anchor.join(positive, "anchor_id").where("positive_score >= 0").withColumns({"low": least, "high": F.col("positive_score")})
    if asked.isEmpty():
        return rows.sparkSession.createDataFrame([], empty)
    negative = best_rows(known, rounds, asked, False, negatives, f"{folder}/negatives")
    return negative.join(positive, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

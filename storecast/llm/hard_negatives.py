"""Hard negatives: vectors of another label that are nearly as similar to an anchor as its positives.

An anchor's positives are its most similar vectors of the same label.  For each of
them, the most similar vectors of other labels are returned whose similarity (the
inner product of integer vectors) lies in a window just below the positive's.

All vectors are filed under the leaves of a hyperplane tree, in blocks that tasks
fill from what they read, so nothing is shuffled and a leaf with very many vectors
is many blocks.  A window of similarities is a ring of distances around the
anchor.  Leaves that the ring can't meet are skipped; in the others every vector is
compared, so the result is exact.  The ring shrinks as better vectors are found.
Anchors are searched ``ANCHORS_AT_ONCE`` at a time, which bounds what each task is
sent; each task returns only its best few per anchor.

Defined results: rows with a null id, label or vector, or with a component that is
null or not finite, take no part; shorter vectors count as filled up with zeros; an
anchor is never matched with rows of its own id, and of repeated anchors one is
searched; equal similarities are ordered by id; anchors without positives, and
positives without negatives in their window, give no rows; an empty table gives
an empty result.  Other columns don't matter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storecast.llm.hyperplane_tree import FANOUT, LEVELS, Tree
from storecast.llm.vectors import inner_products, is_finite, pack, to_integers, unpack
from storecast.session import scratch_path

SAMPLE_ROWS = 4096
BLOCK_ROWS = 4096
ANCHORS_AT_ONCE = 50_000
# Anchors compared with a block at a time.
ANCHOR_ROWS = 1024
BLOCK_SCHEMA = ("leaf array<long>, n int, ids binary, labels binary, data binary, kind string, "
                "shortest double, longest double, least array<double>, greatest array<double>")
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Lists of integers as rows of one matrix, short ones filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), dimensions), np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _file(batches: Iterator[pa.RecordBatch], tree: Tree, dimensions: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of one leaf each, with their distances to the split points on the way."""
    waiting, sizes = defaultdict(list), defaultdict(int)

    def block(leaf: tuple[int, ...]) -> pa.RecordBatch:
        ids, labels, vectors, passed = map(np.concatenate, zip(*waiting.pop(leaf), strict=True))
        data, kind = pack(vectors)
        length = np.sqrt((vectors.astype(float) ** 2).sum(1))
        sizes[leaf] = 0
        return pa.RecordBatch.from_pydict({
            "leaf": [list(leaf)], "n": pa.array([len(ids)], pa.int32()), "ids": [ids.tobytes()], "labels": [labels.tobytes()],
            "data": [data], "kind": [kind], "shortest": [length.min()], "longest": [length.max()],
            "least": [passed.min(0).ravel()], "greatest": [passed.max(0).ravel()]})

    for batch in batches:
        ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
        vectors = matrix(batch.column(2), dimensions)
        paths, passed = tree.place(vectors)
        for leaf in map(tuple, np.unique(paths, axis=0).tolist()):
            own = np.flatnonzero((paths == leaf).all(1))
            waiting[leaf].append((ids[own], labels[own], vectors[own], passed[own]))
            sizes[leaf] += len(own)
            if sizes[leaf] >= BLOCK_ROWS:
                yield block(leaf)
    for leaf in list(waiting):
        yield block(leaf)


@dataclass
class Anchors:
    """Anchors with one window of scores for each thing that is searched for them."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray   # one row an anchor, one column a window
    high: np.ndarray


class Best:
    """The ``count`` rows with the highest scores, and of equal ones the smallest ids, in each window."""

    def __init__(self, count: int, low: np.ndarray):
        self.count, self.low = count, low.copy()
        self.found = np.zeros((3, 0), np.int64)  # window, score, id

    def add(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        every = np.concatenate([self.found, [windows, scores, ids]], axis=1)
        every = every[:, np.lexsort((every[2], -every[1], every[0]))]
        first = np.searchsorted(every[0], every[0])
        place = np.arange(every.shape[1]) - first
        self.found = every[:, place < self.count]
        last = every[:, place == self.count - 1]
        self.low.flat[last[0]] = last[1]


def _search(batches: Iterator[pa.RecordBatch], sent, tree: Tree, same_label: bool, count: int) -> Iterator[pa.RecordBatch]:
    """The best rows of the blocks that a task reads, for every window of every anchor."""
    anchors: Anchors = sent.value
    best = Best(count, anchors.low)
    _, windows = anchors.low.shape
    lengths = (anchors.vectors.astype(float) ** 2).sum(1)
    measured = {node: tree.measure(anchors.vectors, node) for node in tree.points}
    for row in (r for batch in batches for r in batch.to_pylist()):
        ids, labels = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels"))
        vectors = unpack(row["data"], row["kind"], row["n"])
        # |a - b|^2 = |a|^2 + |b|^2 - 2 ab turns the scores that still count into distances.
        low, high = best.low.min(1).astype(float), anchors.high.max(1).astype(float)
        nearest = np.sqrt(np.maximum(lengths + row["shortest"] ** 2 - 2 * high, 0))
        farthest = np.sqrt(np.maximum(lengths + row["longest"] ** 2 - 2 * low, 0))
        alive = np.flatnonzero(tree.may_hold(tuple(row["leaf"]), measured, nearest, farthest) & (high >= low))
        for start in range(0, len(alive), ANCHOR_ROWS):
            own = alive[start:start + ANCHOR_ROWS]
            scores = inner_products(anchors.vectors[own], vectors)
            fits = (anchors.labels[own, None] == labels) == same_label
            fits &= (anchors.ids[own, None] != ids) & (scores >= best.low[own].min(1)[:, None])
            anchor, other = np.nonzero(fits)
            score = scores[anchor, other]
            for window in range(windows):
                at = own[anchor]
                inside = (score >= best.low[at, window]) & (score <= anchors.high[at, window])
                best.add(at[inside] * windows + window, score[inside], ids[other[inside]])
    window, score, found = best.found
    yield pa.RecordBatch.from_arrays([*map(pa.array, (window, score, found))], ["window", "score", "id"])


def _best_of_all(blocks: DataFrame, anchors: Anchors, tree: Tree, same_label: bool, count: int) -> DataFrame:
    """``window``, ``rank``, ``id`` and ``score`` of the best rows, put together from those of every task."""
    sent = blocks.sparkSession.sparkContext.broadcast(anchors)
    found = blocks.mapInArrow(partial(_search, sent=sent, tree=tree, same_label=same_label, count=count),
                              "window long, score long, id long")
    place = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives``, its best ``negatives`` within the window.

    Components become ``floor(scale * x)``.  A negative's score reaches
    ``least_percent`` of the positive's and doesn't pass it.  Ids and labels are
    integers.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    rows = vectors.where(is_finite(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        to_integers(vector_col, scale).alias("vector"), is_anchor.alias("is_anchor")).where(
        "id is not null and label is not null")
    folder = scratch_path(spark, "hard-negatives")
    dimensions = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = matrix(rows.orderBy(F.xxhash64("id"), "vector").limit(SAMPLE_ROWS).select("vector").toArrow().column(0), dimensions)
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    anchors.write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")
    tree = Tree(sample if len(sample) else np.zeros((1, dimensions), np.int64))
    rows.select("id", "label", "vector").mapInArrow(
        partial(_file, tree=tree, dimensions=dimensions), BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    tree.set_ranges(_leaf_ranges(blocks))

    rounds = -(-anchors.count() // ANCHORS_AT_ONCE)
    for number in range(rounds):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == number).toArrow()
        ids, labels = (own.column(i).to_numpy() for i in (0, 1))
        full = np.full((len(ids), 1), MOST)
        near = Anchors(ids, labels, matrix(own.column(2), dimensions), np.full_like(full, LEAST), full)
        found = _best_of_all(blocks, near, tree, True, positives).toArrow()
        at, score, positive, rank = (found.column(c).to_numpy() for c in ("window", "score", "id", "rank"))
        high = np.full((len(ids), positives), LEAST)
        high[at, rank - 1] = score
        # The smallest whole score that reaches the least percentage; a window without a positive is empty.
        low = np.full_like(high, MOST)
        low[at, rank - 1] = -(-least_percent * score // 100)
        near.low, near.high = low, high
        pairs = pa.table({"window": at * positives + rank - 1, "anchor_id": ids[at], "positive_id": positive, "positive_score": score})
        negative = _best_of_all(blocks, near, tree, False, negatives)
        negative.join(F.broadcast(spark.createDataFrame(pairs)), "window").select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(f"{folder}/found")
    if not rounds:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    return spark.read.parquet(f"{folder}/found")


def _leaf_ranges(blocks: DataFrame) -> list[tuple[tuple[int, ...], np.ndarray, np.ndarray]]:
    """Least and greatest distances of each leaf's vectors to the split points on their way."""
    places = range(LEVELS * FANOUT)
    found = blocks.groupBy("leaf").agg(*(F.min(F.col("least")[i]) for i in places),
                                       *(F.max(F.col("greatest")[i]) for i in places)).collect()
    return [(tuple(leaf), *np.array(values).reshape(2, LEVELS, FANOUT)) for leaf, *values in found]

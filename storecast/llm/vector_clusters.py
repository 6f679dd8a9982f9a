"""K-means clusters by Lloyd's algorithm with vectors and centroids cut into column blocks.

The columns are dealt into blocks, and every block has tasks of its own.  In each
round they compute exact partial distances between their columns of the vectors
and their slice of the centroids.  ``reduceByKey`` adds the blocks of each group of
vectors and takes the nearest centroid.  The choice goes back to the blocks, whose
slices of the centroids are then averaged, each by itself.  So a task needs only a
slice of the centroids, however long the vectors are.  The vectors are dealt to
their blocks once; a round moves distances and choices only.

All arithmetic is on integers, so results don't depend on partitioning.

Defined results: vectors of another length, null vectors and vectors with a
component that is null or not finite take no part and aren't returned; with fewer
vectors than clusters there are as many clusters as vectors; repeated rows count
and are returned each; of equally near centroids the one with the smaller number
is taken; an empty table gives an empty result.  Other columns don't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.llm.vectors import inner_products, is_finite, pack, to_integers, unpack
from storecast.session import scratch_path, shuffle_partitions

BLOCK_COLUMNS = 32
GROUP_ROWS = 4096


def _cut(batches: Iterator[pa.RecordBatch], dimensions: int, width: int) -> Iterator[pa.RecordBatch]:
    """Groups of vectors, one row a column block; the first block carries the ids."""
    group = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start in range(0, len(batch), GROUP_ROWS):
            ids, vectors = batch.slice(start, GROUP_ROWS).columns
            matrix = vectors.flatten().to_numpy().reshape(-1, dimensions)
            parts = [pack(matrix[:, at:at + width]) for at in range(0, dimensions, width)]
            yield pa.RecordBatch.from_pydict({
                "group": [group] * len(parts), "block": pa.array(range(len(parts)), pa.int32()),
                "n": pa.array([len(ids)] * len(parts), pa.int32()), "data": [data for data, _ in parts],
                "kind": [kind for _, kind in parts],
                "ids": pa.array([ids.to_pylist()] + [None] * (len(parts) - 1), pa.list_(ids.type))})
            group += 1


def _partial_distances(columns: RDD, slices: dict[int, np.ndarray]) -> RDD:
    """``(group, squared distances to every centroid within one block)`` for each block of each group."""
    def measure(item):
        (block, group), values = item
        own = slices[block]
        return group, (values ** 2).sum(1)[:, None] - 2 * inner_products(values, own) + (own ** 2).sum(1)

    return columns.map(measure)


def _average(columns: RDD, nearest: RDD, slices: dict[int, np.ndarray], parts: int) -> dict[int, np.ndarray]:
    """The next slices: in each block, the floored mean of every centroid's vectors; empty ones stay."""
    def add_up(item):
        (block, _), (values, choice) = item
        sums = np.zeros_like(slices[block])
        np.add.at(sums, choice, values)
        return block, (sums, np.bincount(choice, minlength=len(sums)))

    def replace(block, sums, counts):
        return np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], slices[block])

    choices = nearest.flatMap(lambda item: [((block, item[0]), item[1]) for block in slices]).partitionBy(parts)
    totals = columns.join(choices, parts).map(add_up).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), len(slices))
    return slices | totals.map(lambda item: (item[0], replace(item[0], *item[1]))).collectAsMap()


def cluster(vectors: DataFrame, dimensions: int, clusters: int, rounds: int, id_col: str = "vec_id",
            vector_col: str = "embedding", scale: int = 256, seed: int = 2, width: int = BLOCK_COLUMNS) -> DataFrame:
    """Assign every vector of ``dimensions`` components to one of ``clusters`` centroids after ``rounds`` updates.

    Components become ``floor(scale * x)``.  The first centroids are the vectors
    whose ids, written after ``seed``, have the smallest SHA-256.  Returns the id,
    ``cluster``, the squared ``distance`` to its centroid, ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), and the digest of
    the centroid's components, ``centroid_sha256``.
    """
    spark = vectors.sparkSession
    kept = vectors.where((F.size(vector_col) == dimensions) & is_finite(vector_col)).select(
        F.col(id_col).alias("id"), to_integers(vector_col, scale).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order, "vector").limit(clusters).toArrow().column(1)
    start = first.combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    slices = {block: start[:, at:at + width] for block, at in enumerate(range(0, dimensions, width))}

    id_type = kept.schema["id"].dataType.simpleString()
    folder = scratch_path(spark, "vector-blocks")
    kept.mapInArrow(partial(_cut, dimensions=dimensions, width=width),
                    f"group long, block int, n int, data binary, kind string, ids array<{id_type}>").write.parquet(folder)
    staged = spark.read.parquet(folder)
    parts = shuffle_partitions(spark)
    columns = staged.select("block", "group", "n", "data", "kind").rdd.map(
        lambda r: ((r.block, r.group), unpack(r.data, r.kind, r.n))).partitionBy(parts)

    for _ in range(rounds):
        distances = _partial_distances(columns, slices).reduceByKey(np.add, parts)
        slices = _average(columns, distances.mapValues(lambda d: d.argmin(1)), slices, parts)
    distances = _partial_distances(columns, slices).reduceByKey(np.add, parts)
    found = spark.createDataFrame(
        distances.map(lambda item: (item[0], item[1].argmin(1).tolist(), item[1].min(1).tolist())),
        "group long, cluster array<int>, distance array<long>")
    assigned = staged.where("block = 0").join(found, "group").select(
        F.inline(F.arrays_zip("ids", "cluster", "distance"))).withColumnRenamed("ids", id_col).checkpoint()

    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    centroids = np.concatenate([slices[block] for block in sorted(slices)], axis=1)
    summary = [(number, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
               for number, total in inertia.items()]
    about = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

"""Clusters, hard negatives and the hyperplane tree against plain versions.  All vectors are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from storecast.llm import hard_negatives, vector_clusters
from storecast.llm.hyperplane_tree import Tree, distances
from storecast.llm.vectors import inner_products, pack, unpack

SCHEMA = "vec_id long, embedding array<double>, label int, cluster string, id string"


def table(spark, rows):
    """Vectors with two more columns, named like columns of the results."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, "x", "y")
                                  for i, v, label in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(4)
    centres = r.normal(size=(6, 8))
    near = [(i, (centres[i % 6] + 0.2 * r.normal(size=8)).tolist(), i % 4) for i in range(300)]
    copies = [(1000 + i, near[0][1], i % 2) for i in range(60)]
    odd = [(2000, None, 1), (2001, [float("nan")] * 8, 1), (2002, [None] * 8, 1), (2003, [float("inf")] * 8, 1), (2004, [1.0], 1)]
    return near + copies + odd


def integers(rows, dimensions):
    kept = [(i, v, label) for i, v, label in rows if v is not None and None not in v and np.isfinite(v).all()]
    matrix = np.array([[*v, *[0] * (dimensions - len(v))] for _, v, _ in kept])
    return [k[0] for k in kept], np.floor(256 * matrix).astype(int), np.array([k[2] for k in kept])


def plain_clusters(ids, x, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = x[order[:clusters]]
    for again in range(rounds, -1, -1):
        d = ((x[:, None] - centroids) ** 2).sum(2)
        nearest = d.argmin(1)
        if again:
            centroids = np.array([x[nearest == c].sum(0) // max(1, (nearest == c).sum()) if (nearest == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    return nearest, d.min(1), centroids


@pytest.mark.parametrize("clusters", [5, 1000])
def test_clusters_equal_a_plain_version(spark, rows, clusters):
    whole = [r for r in rows if r[0] != 2004]
    ids, x, _ = integers(whole, 8)
    nearest, distance, centroids = plain_clusters(ids, x, clusters, 3)
    got = {r.vec_id: r for r in vector_clusters.cluster(table(spark, rows), 8, clusters, 3, width=3).collect()}
    assert sorted(got) == sorted(ids)
    for i, c, d in zip(ids, nearest, distance, strict=True):
        r = got[i]
        assert (r.cluster, r.distance, r.cluster_inertia, r.inertia) == (c, d, distance[nearest == c].sum(), distance.sum())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()


def test_clusters_of_nothing_and_of_repeated_rows(spark):
    assert vector_clusters.cluster(table(spark, []), 8, 4, 2).count() == 0
    same = [(7, [0.5, 0.25], 0)] * 3
    assert [(r.vec_id, r.cluster, r.distance) for r in vector_clusters.cluster(table(spark, same), 2, 2, 1).collect()] == [(7, 0, 0)] * 3


def plain_negatives(rows, dimensions, is_anchor):
    ids, x, labels = integers([r for r in rows if r[2] is not None], dimensions)
    ids, out = np.array(ids), []
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        score = x @ x[a]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            found = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out += [(ids[a], ids[p], k, ids[i], score[p], score[i]) for k, i in enumerate(found, 1)]
    return sorted(out)


def test_hard_negatives_equal_a_plain_version(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 9)
    odd = [*rows, (3000, rows[3][1], None), (20, None, 3)]
    got = hard_negatives.mine(table(spark, odd), F.col("vec_id") % 20 == 0)
    want = plain_negatives(odd, 8, lambda i: i % 20 == 0)
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 100


def test_hard_negatives_of_nothing(spark):
    assert hard_negatives.mine(table(spark, []), F.lit(True)).count() == 0
    assert hard_negatives.mine(table(spark, [(1, [1.0], 0), (2, [1.0], 1)]), F.lit(True)).count() == 0


def test_tree_skips_leaves_but_never_one_with_a_match(rows):
    _, x, _ = integers(rows, 8)
    tree = Tree(x[::3])
    paths, passed = tree.place(x)
    leaves = [tuple(p) for p in np.unique(paths, axis=0).tolist()]
    members = {leaf: (paths == leaf).all(1) for leaf in leaves}
    tree.set_ranges([(leaf, passed[m].min(0), passed[m].max(0)) for leaf, m in members.items()])
    measured = {node: tree.measure(x, node) for node in tree.points}
    away = distances(x, x)
    nearest, farthest = np.full(len(x), 50.0), np.full(len(x), 200.0)
    skipped = 0
    for leaf, m in members.items():
        holds = ((away[:, m] >= 50) & (away[:, m] <= 200)).any(1)
        alive = tree.may_hold(leaf, measured, nearest, farthest)
        assert not (holds & ~alive).any()
        skipped += (~alive).sum()
    assert skipped > len(x) * len(leaves) / 4


def test_large_integers_stay_exact():
    a = np.array([[2 ** 31 - 1, 2 ** 30], [3, -5]])
    assert inner_products(a, a)[0, 0] == (2 ** 31 - 1) ** 2 + 2 ** 60
    assert (unpack(*pack(a), 2) == a).all() and pack(a[1:])[1] == "int16"

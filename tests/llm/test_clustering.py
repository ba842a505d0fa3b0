"""Clusters against a plain computation that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from riskflow.llm.clustering import assign, cluster_embeddings


def plain_clusters(rows: list[tuple[int, list[float]]], clusters: int, rounds: int) -> list[tuple]:
    x = [[math.floor(256 * c) for c in v] for _, v in rows]
    digest = lambda i: hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest()
    centroids = [x[i] for i in sorted(range(len(rows)), key=lambda i: (digest(i), x[i]))[:clusters]]
    distance = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    nearest = lambda v: min((distance(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        own = [nearest(v)[1] for v in x]
        for k in range(len(centroids)):
            members = [v for v, c in zip(x, own) if c == k]
            if members:
                centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    found = [nearest(v) for v in x]
    inertia = [sum(d for d, c in found if c == k) for k in range(len(centroids))]
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, inertia[k], sum(inertia), sha[k]) for (i, _), (d, k) in zip(rows, found))


def test_clusters_equal_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 5)) * 0.2
    rows = [(i, (middles[i % 6] + rng.normal(size=5) * 0.1).tolist()) for i in range(300)]
    rows += [(i, [0.25] * 5) for i in range(300, 330)] + [(3, rows[3][1])]
    odd = [(900, None), (901, [None] * 5), (902, [math.nan] * 5), (903, [0.1] * 4), (904, [-math.inf] * 5), (905, [])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(5)
    for clusters, rounds in ((7, 5), (1, 2), (3, 0), (400, 1)):
        got = cluster_embeddings(df, clusters, rounds, size=5)
        assert sorted(map(tuple, got.collect())) == plain_clusters(rows, clusters, rounds)
    assert cluster_embeddings(df.limit(0), size=5).count() == 0


def test_far_vectors_and_null_ids(spark):
    df = spark.createDataFrame([(None, [1e12]), (1, [-1e12]), (2, [1.0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in cluster_embeddings(df, 1, 1, size=1).collect()}
    assert len(got) == 3 and got[None].distance == (1 << 63) - 1 and got[1].inertia is None


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.integers(-20, 20, (200, 8)) + 400 * k for k in range(4)])
    history = np.array([[x[0], x[200], x[400], x[600]]])
    state = assign(x, None, history)
    for step in (5, -5, 5):  # back and forth: the total displacement stays small
        history = np.concatenate((history, history[-1:] + step))
        state = assign(x, state, history)
    assert (state[1] == 0).all()  # never compared again
    assert (state[0] == np.repeat(np.arange(4), 200)).all()

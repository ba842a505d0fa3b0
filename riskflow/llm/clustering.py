"""Centroid clustering with norm-of-sum bounds.

Each vector remembers the round in which it was last compared with all centroids, its distance
to its own centroid then, and that to the second nearest. All earlier centroids are kept, so
in a later round these bounds are loosened by how far a centroid has moved in total since
then; centroids that wander back and forth cost nothing, unlike with bounds loosened by every
single step. Only vectors whose bounds overlap are compared with all centroids again. Vectors
and centroids hold whole numbers, so distances are exact and ties go to the smaller number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.whitening import usable_vectors
from riskflow.session import delete_path, run_dir

# Up to here, squared distances are exact in double precision; beyond it Python numbers are used.
EXACT = 1 << 20
LARGEST = (1 << 63) - 1
SLACK = 1e-9
_STATE = "x array<long>, cluster int, seen int, own double, second double"


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distance of each row of ``x`` to each centroid."""
    most = max(int(np.abs(x).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    kind = np.float64 if most < EXACT and x.shape[1] < 1 << 10 else object
    x, c = x.astype(kind), centroids.astype(kind)
    return (x * x).sum(axis=1)[:, None] + (c * c).sum(axis=1) - 2 * (x @ c.T)


def distance_to_own(x: np.ndarray, centroids: np.ndarray, cluster: np.ndarray) -> np.ndarray:
    """The exact squared distance of each row to its own centroid, at most the greatest long."""
    apart = x - centroids[cluster] if np.abs(x).max(initial=0) < EXACT else x.astype(object) - centroids[cluster]
    return np.minimum((apart * apart).sum(axis=1), LARGEST).astype(np.int64)


def movements(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far each centroid is now from where it was in each earlier round, and the farthest
    that any other one is; both by round and centroid."""
    apart = (history[-1] - history).astype(np.float64)
    moved = np.sqrt((apart * apart).sum(axis=2))
    order = np.sort(moved, axis=1)
    others = np.where(moved == order[:, -1:], order[:, -2:-1] if moved.shape[1] > 1 else 0.0, order[:, -1:])
    # Where several moved farthest alike, the second in order is as far, so this holds for ties too.
    return moved, others


def assign(x: np.ndarray, state: tuple[np.ndarray, ...] | None, history: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(cluster, seen, own, second)`` of each row after the latest centroids of ``history``.

    Rows that certainly keep their centroid keep their state; the others are compared with
    all centroids. ``state`` is None for vectors never compared yet.
    """
    now = len(history) - 1
    if state is None:
        cluster, seen = np.zeros(len(x), np.int32), np.zeros(len(x), np.int32)
        own, second = np.zeros(len(x)), np.zeros(len(x))
        unsure = np.arange(len(x))
    else:
        cluster, seen, own, second = (a.copy() for a in state)
        moved, others = movements(history)
        unsure = np.flatnonzero((own + moved[seen, cluster]) * (1 + SLACK) >= (second - others[seen, cluster]) * (1 - SLACK))
    if len(unsure):
        distances = squared_distances(x[unsure], history[now])
        nearest = distances.argmin(axis=1)
        cluster[unsure], seen[unsure] = nearest, now
        each = np.arange(len(unsure))
        own[unsure] = np.sqrt(distances[each, nearest].astype(float))
        distances = distances.astype(float)
        distances[each, nearest] = np.inf
        second[unsure] = np.sqrt(distances.min(axis=1))
    return cluster, seen, own, second


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _assigner(history: np.ndarray):
    """Carries the rows' state on to the latest round."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch.column(1), history.shape[2])
            state = tuple(c.to_numpy() for c in batch.columns[2:]) or None
            after = assign(x, state, history)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, after)], ["id", "x", "cluster", "seen", "own", "second"])

    return step


def _mean_of_clusters(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; empty ones stay. Summed per task first."""
    k, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            cluster = batch.column(0).to_numpy()
            np.add.at(sums, cluster, _vectors(batch.column(1), size))
            counts += np.bincount(cluster, minlength=k)
        there = np.flatnonzero(counts)
        each = np.repeat(there, size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(each), pa.array(np.tile(np.arange(size), len(there))), pa.array(sums[there].ravel()), pa.array(counts[each])],
            ["cluster", "place", "total", "n"])

    parts = state.select("cluster", "x").mapInArrow(add, "cluster long, place long, total long, n long")
    means = centroids.copy()
    for cluster, place, total, n in parts.groupBy("cluster", "place").agg(F.sum("total"), F.sum("n")).collect():
        means[cluster, place] = total // n
    return means


def cluster_vectors(vectors: DataFrame, start: Sequence[Sequence[int]], rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors(id, x)``, arrays of whole numbers as long as those of ``start``, which are
    the first centroids. Returns ``(id, cluster, distance)`` (squared) for every row, and the
    centroids after ``rounds`` rounds.

    The vectors' state is written to the shared folder once per round, and each round's table is
    removed when the next one is there.
    """
    spark = vectors.sparkSession
    history = np.array([start], np.int64)
    state, path = vectors.select("id", "x"), None
    schema = f"id {vectors.schema['id'].dataType.simpleString()}, {_STATE}"
    for turn in range(rounds + 1):
        after = f"{run_dir(spark, 'clustering')}/data"
        state.mapInArrow(_assigner(history), schema).write.parquet(after)
        state = spark.read.schema(schema).parquet(after)
        if path:
            delete_path(spark, path)
        path = after
        if turn < rounds:
            history = np.concatenate((history, [_mean_of_clusters(state, history[-1])]))
    centroids = history[-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = distance_to_own(_vectors(batch.column(2), centroids.shape[1]), centroids, batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(distance)], ["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    return state.select("id", "cluster", "x").mapInArrow(measure, f"id {kind}, cluster int, distance long"), centroids


def cluster_embeddings(
    embeddings: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every vector of
    ``size`` entries, none null or non-finite; other rows and columns are left out.

    Entries are rounded down to multiples of 1 / ``scale``. The first centroids are the vectors
    whose ids have the smallest digests with ``seed``; with fewer vectors there are fewer.
    Ids that repeat count each time, and null ids are taken last. Sums too large for a
    long are null. An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    vectors = usable_vectors(embeddings, id_col, vector_col, scale).filter(F.size("x") == size)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = [r.x for r in vectors.orderBy(digest.asc_nulls_last(), "x").limit(clusters).collect()]
    if not start:
        kind = vectors.schema["id"].dataType.simpleString()
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    placed, centroids = cluster_vectors(vectors, start, rounds)
    inertia = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fitting = lambda total: int(total) if total <= LARGEST else None
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    whole = fitting(sum(inertia.values()))
    about = spark.createDataFrame(
        [(k, fitting(total), whole, sha[k]) for k, total in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster, so its size is bounded by the parameter.
    return placed.withColumnRenamed("id", "vec_id").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

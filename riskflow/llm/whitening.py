"""Embedding whitening by an incremental eigendecomposition.

Every partition keeps the eigenpairs of its vectors' scatter matrix and updates them vector
by vector: a new vector changes the matrix by one centred rank-one term, whose eigenvalues
are the roots of a secular equation. The partitions' spectra are combined the same way, a few
at a time, each eigenpair of one entering another as a rank-one term. The result serves as the
basis of a last pass over all vectors: the covariance is projected on it (Rayleigh-Ritz) and
solved once more, which removes the rounding errors that the many updates piled up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.tables import cut_lineage

MERGED_AT_ONCE = 32
_EPS = np.finfo(np.float64).eps


def _separate(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, least: float) -> None:
    """Turn the eigenvectors of (nearly) equal eigenvalues, in place, so that only the last of
    them has a share in the new term."""
    for i in np.flatnonzero(np.diff(values) <= least).tolist():
        length = np.hypot(z[i], z[i + 1])
        if length:
            c, s = z[i + 1] / length, z[i] / length
            a, b = vectors[:, i].copy(), vectors[:, i + 1].copy()
            vectors[:, i], vectors[:, i + 1] = c * a - s * b, s * a + c * b
            z[i], z[i + 1] = 0.0, length


def secular_roots(d: np.ndarray, z: np.ndarray) -> np.ndarray:
    """``roots[j] - d[i]`` for the roots of ``1 + sum(z² / (d - root)) = 0``; ``d`` ascending and distinct.

    Root j lies between d[j] and d[j + 1], the last within |z|² above d. Each is found as its
    distance from the nearer end, so that differences stay precise however close it lies.
    """
    square, span = z * z, np.append(np.diff(d), z @ z)
    gap = d[:, None] - d
    with np.errstate(divide="ignore", invalid="ignore"):
        right = 1 + (square[:, None] / (gap - span / 2)).sum(axis=0) < 0
        right[-1] = False  # nothing lies beyond the last end
        gap = np.where(right, gap - span, gap)
        low, high = np.where(right, -span / 2, 0.0), np.where(right, 0.0, span)
        at = (low + high) / 2
        for _ in range(100):
            inverse = 1 / (gap - at)
            value = 1 + square @ inverse
            low, high = np.where(value <= 0, at, low), np.where(value >= 0, at, high)
            # Times the distance the function is nearly straight, so Newton's steps are long.
            step = at * value / (value + at * (square @ (inverse * inverse)))
            after = at - step
            after = np.where((after > low) & (after < high), after, (low + high) / 2)
            # Done where the value is no more than rounding error, or the root no longer moves.
            done = (np.abs(value) <= 4 * _EPS * (1 + square @ np.abs(inverse))) | (np.abs(after - at) <= 2 * _EPS * np.abs(at))
            if done.all():
                break
            at = np.where(done, at, after)
    return at - gap


def add_rank_one(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of ``vectors · diag(values) · vectorsᵀ + x · xᵀ``, ascending.

    Eigenpairs that the new term leaves as they are, within rounding, are set aside first.
    """
    z = x @ vectors
    scale = max(values[-1], z @ z) if len(values) else 0.0
    if scale == 0:
        return values, vectors
    vectors, least = vectors.copy(), 8 * _EPS * scale
    _separate(values, vectors, z, least)
    moved = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > least)
    if not len(moved):
        return values, vectors
    d, z = values[moved], z[moved]
    away = secular_roots(d, z)  # [i, j]: root j less d i
    # The term for which these roots are exact; its eigenvectors are orthogonal to working precision.
    ratio = away / (d - d[:, None] + np.eye(len(d)))
    z = np.copysign(np.sqrt(np.abs(ratio.prod(axis=1))), z)
    with np.errstate(divide="ignore", invalid="ignore"):
        turn = z[:, None] / away
    turn[:, ~np.isfinite(turn).all(axis=0)] = np.eye(len(d))[:, ~np.isfinite(turn).all(axis=0)]
    values = values.copy()
    values[moved] = d + np.diagonal(away)
    vectors[:, moved] = vectors[:, moved] @ (turn / np.linalg.norm(turn, axis=0))
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Count, sums and the scatter matrix's eigenpairs of some vectors of whole numbers."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, x: np.ndarray, times: int = 1) -> None:
        """Take in a vector, or several copies of it at once."""
        if self.n:
            weight = self.n * times / (self.n + times)
            self.values, self.vectors = add_rank_one(self.values, self.vectors, np.sqrt(weight) * (x - self.sums / self.n))
        self.n, self.sums = self.n + times, self.sums + times * x

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        if self.n and other.n:
            apart = other.sums / other.n - self.sums / self.n
            self.values, self.vectors = add_rank_one(self.values, self.vectors, np.sqrt(self.n * other.n / (self.n + other.n)) * apart)
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = add_rank_one(self.values, self.vectors, np.sqrt(value) * vector)
        self.n, self.sums = self.n + other.n, self.sums + other.sums


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


_SPECTRUM = "part long, n long, sums array<long>, eigenvalues array<double>, eigenvectors array<double>"


def _spectrum_of_partition(size: int):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = Spectrum.empty(size), 0
        for batch in batches:
            if batch.num_rows:
                part = batch.column(0)[0].as_py()
                distinct, times = np.unique(_matrix(batch.column(1), size), axis=0, return_counts=True)
                for x, n in zip(distinct, times.tolist()):
                    own.add(x, n)
        if own.n:
            yield pa.RecordBatch.from_pandas(_row(part, own), preserve_index=False)

    return fit


def _row(part: int, own: Spectrum) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "n": [own.n], "sums": [own.sums], "eigenvalues": [own.values], "eigenvectors": [own.vectors.ravel()]})


def _spectrum(row) -> Spectrum:
    size = len(row.sums)
    return Spectrum(int(row.n), np.array(row.sums, np.int64), np.array(row.eigenvalues, float), np.array(row.eigenvectors, float).reshape(size, size))


def _merge_rows(rows: pd.DataFrame) -> pd.DataFrame:
    first, *others = [_spectrum(row) for row in rows.sort_values("part").itertuples()]
    for other in others:
        first.merge(other)
    return _row(int(rows["part"].min()) // MERGED_AT_ONCE, first)


def fit_spectrum(vectors: DataFrame, size: int) -> Spectrum | None:
    """The spectrum of all rows of ``vectors(x)``, arrays of ``size`` longs; None without rows.

    Spectra are merged up to ``MERGED_AT_ONCE`` per task, level by level, so neither a task
    nor Spark's driver holds more than that many matrices.
    """
    own = vectors.select(F.spark_partition_id().cast("long").alias("part"), "x")
    spectra = cut_lineage(own.mapInArrow(_spectrum_of_partition(size), _SPECTRUM))
    while (highest := spectra.agg(F.max("part"), F.count(F.lit(1))).first())[1] > 1:
        near = F.floor(F.col("part") / MERGED_AT_ONCE) if highest[0] else F.lit(0)
        spectra = cut_lineage(spectra.groupBy(near.alias("group")).applyInPandas(_merge_rows, _SPECTRUM))
    row = spectra.first()
    return _spectrum(row) if row else None


def _product_sums(vectors: DataFrame, size: int, transform, width: int) -> np.ndarray:
    """The sum over all rows of the outer product of ``transform(x)`` with itself."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            y = transform(_matrix(batch.column(0), size))
            total += y.T @ y
        upper = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*upper, total[upper])], ["i", "j", "value"])

    total = np.zeros((width, width))
    for i, j, value in vectors.select("x").mapInArrow(multiply, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = total[j, i] = value
    return total


@dataclass
class Whitening:
    """A fitted whitening: count and sums of the vectors, the covariance's eigenvalues (falling)
    and unit eigenvectors (columns), and ``error``, by how much the whitened vectors' covariance
    misses the identity at most."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    kept: int
    error: float

    def explained(self) -> np.ndarray:
        total = self.eigenvalues.sum()
        return self.eigenvalues[: self.kept] / total if total > 0 else np.zeros(self.kept)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows, nan for components along which the vectors don't vary."""
        e = self.eigenvalues[: self.kept]
        varies = e > len(self.sums) * _EPS * max(e.max(initial=0.0), 0.0)
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.centred(x) @ self.components[:, : self.kept] / np.where(varies, np.sqrt(np.abs(e)), np.nan)


def fit_whitening(vectors: DataFrame, size: int, components: int) -> Whitening | None:
    """Fit on all rows of ``vectors(x)``, arrays of ``size`` longs; None without rows."""
    start = fit_spectrum(vectors, size)
    if start is None:
        return None
    basis = np.linalg.qr(start.vectors)[0]
    fitted = Whitening(start.n, start.sums, np.zeros(size), basis, min(components, size), 0.0)
    projected = _product_sums(vectors, size, lambda x: fitted.centred(x) @ basis, size) / fitted.n
    e, turn = np.linalg.eigh(projected)
    fitted.eigenvalues, fitted.components = np.maximum(e[::-1], 0.0), basis @ turn[:, ::-1]
    covariance = _product_sums(vectors, size, fitted.apply, fitted.kept) / fitted.n
    varies = np.isfinite(np.diagonal(covariance))
    fitted.error = float(np.abs(covariance - np.eye(fitted.kept))[np.ix_(varies, varies)].max(initial=0.0))
    return fitted


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int, offset: int = 0) -> DataFrame:
    """``(id, x)`` of rows whose vector is neither null nor holds null or non-finite entries, ``x``
    being ``floor(scale * entry) + offset`` as longs."""
    whole = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)
    return df.filter(F.col(vector_col).isNotNull() & whole).select(F.col(id_col).alias("id"), x.alias("x"))


def whiten_embeddings(
    embeddings: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024, offset: int = 100_000,
) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``: one row per vector
    and leading component (from 1), fitted on all vectors.

    Entries are rounded down to multiples of 1 / ``scale`` and shifted by ``offset``, so that
    counts, sums and ``deviation`` (the squared distance from the mean times n²) are exact; a
    ``deviation`` beyond a long is null, and so is ``whitened`` where the vectors don't
    vary. Rows with a null vector, or null or non-finite entries, are left out, and so are
    vectors of any length but the most frequent one (the longest of these). Repeated
    rows count and return each time; other columns are ignored; without usable rows the
    result is empty.
    """
    vectors = usable_vectors(embeddings, id_col, vector_col, scale, offset)
    kind = vectors.schema["id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    common = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    fitted = fit_whitening(vectors.filter(F.size("x") == size), size, components) if size else None
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    explained = fitted.explained()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            times, own = len(x), fitted.kept
            # Plain Python numbers where the exact squares might not fit.
            most = max(int(np.abs(x).max(initial=0)), int(np.abs(fitted.sums).max()) // fitted.n + 1)
            wide = size * (2 * fitted.n * most) ** 2 >= 1 << 63
            apart = fitted.n * (x.astype(object) if wide else x) - fitted.sums
            deviation = [d if d < 1 << 63 else None for d in (apart * apart).sum(axis=1).tolist()]
            whitened = fitted.apply(x).ravel()
            each = np.repeat(np.arange(times), own)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, own + 1, dtype=np.int32), times)),
                pa.array(np.full(times * own, fitted.n)), pa.array(deviation, pa.int64()).take(pa.array(each)),
                pa.array(whitened, mask=np.isnan(whitened)), pa.array(np.tile(explained, times)), pa.array(np.full(times * own, fitted.error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.filter(F.size("x") == size).mapInArrow(project, schema)

"""Whitening of embeddings: principal components of unit variance.

Vectors are fixed-point integers, so their number, sums and deviations are exact at any size.  The
components come from an incremental eigendecomposition:

1. Each partition centres its vectors and adds them to a spectrum by rank-one updates: the new
   eigenvalues are the roots of a secular equation, and directions that an update does not touch are
   deflated.  A block of rows is first reduced to as many vectors as it has dimensions, which have the
   same scatter, so the updates do not grow with the rows.
2. Spectra are combined level by level, again by rank-one updates.
3. A Rayleigh-Ritz step over all vectors, in the basis found, brings the components to double precision.

Only spectra and square matrices, never vectors, leave the partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import portions, stored
from ledgerflow.sources.tables import read_table

# Spectra or matrices that one task combines.
COMBINED = 16
# Eigenvalues below this share of the largest count as zero: rounding alone makes them.
NO_VARIANCE = 1e-12


def fixed_point(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """``floor(scale * c) + offset`` of each entry; null when the vector or an entry is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long")))


class Spectrum:
    """Eigenvalues (ascending) and eigenvectors of a scatter matrix that grows by rank-one updates."""

    def __init__(self, dimensions: int):
        self.values, self.vectors = np.zeros(dimensions), np.eye(dimensions)

    def add(self, v: np.ndarray) -> None:
        """Add the scatter of one vector."""
        z = self.vectors.T @ v
        small = 8 * np.finfo(float).eps * max(self.values[-1], z @ z)
        self._merge_equal(z, small)
        on = np.flatnonzero(z * z > small * np.finfo(float).eps)
        if not len(on):
            return
        poles, z = self.values[on], z[on]
        gaps, z = _secular_roots(poles, z)
        turned = z[:, None] / gaps
        turned /= np.linalg.norm(turned, axis=0)
        self.vectors[:, on] = self.vectors[:, on] @ turned
        # A gap is pole minus root: the nearest pole gives the root without loss.
        near = np.abs(gaps).argmin(0)
        self.values[on] = poles[near] - gaps[near, np.arange(len(on))]
        order = self.values.argsort(kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _merge_equal(self, z: np.ndarray, small: float) -> None:
        """Turn directions of equal eigenvalues so that an update touches only one of them."""
        last = -1
        for i in np.flatnonzero(z):
            if last >= 0 and self.values[i] - self.values[last] <= small:
                length = np.hypot(z[i], z[last])
                c, s = z[i] / length, z[last] / length
                a, b = self.vectors[:, last].copy(), self.vectors[:, i].copy()
                self.vectors[:, last], self.vectors[:, i] = c * a - s * b, s * a + c * b
                z[last], z[i] = 0.0, length
            last = i

    def weighted(self) -> np.ndarray:
        """One vector for each direction, which together have the same scatter."""
        return self.vectors.T * np.sqrt(np.maximum(self.values, 0))[:, None]


def _secular_roots(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Differences ``poles[i] - root[j]`` for the roots of ``1 + sum(z**2 / (poles - root))``, and the ``z``
    for which these roots are exact, so that the eigenvectors come out orthogonal.

    Each root lies between its pole and the next.  It is sought as a distance from the nearer of the
    two by halving the distance's bits, which gives every digit of it.
    """
    k, squares = len(poles), z * z
    following = np.append(poles[1:], poles[-1] + squares.sum() * (1 + 1e-12))
    middle = poles + (following - poles) / 2
    left = 1 + (squares[:, None] / (poles[:, None] - middle)).sum(0) >= 0
    left[-1] = True
    origin, sign = np.where(left, poles, following), np.where(left, 1.0, -1.0)
    apart = poles[:, None] - origin
    low, high = np.ones(k, np.int64), np.where(left & (np.arange(k) == k - 1), following - poles, (following - poles) / 2).view(np.int64)
    high = np.maximum(high, 2)
    while (high - low > 1).any():
        half = low + (high - low) // 2
        with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
            value = 1 + (squares[:, None] / (apart - sign * half.view(float))).sum(0)
        # The function rises from each pole to the next.
        far = (value >= 0) == left
        low, high = np.where(far, low, half), np.where(far, half, high)
    gaps = apart - sign * high.view(float)
    ratios = -gaps / (poles[None, :] - poles[:, None] + np.eye(k))
    return gaps, np.sqrt(np.abs(ratios.prod(1))) * np.where(z < 0, -1.0, 1.0)


def _matrices(parts: DataFrame, merge: Callable[[Iterator[np.ndarray]], np.ndarray]) -> np.ndarray | None:
    """Combine the square matrices in the only column of ``parts`` level by level; None when there are none."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.frombuffer(m.as_py()) for batch in batches for m in batch[0]]
        if found:
            yield _row(merge(m.reshape(int(len(m) ** 0.5), -1) for m in found))

    parts = stored(parts, "matrices")
    n = parts.count()
    while n > 1:
        n = -(-n // COMBINED)
        parts = stored(parts.repartition(n).mapInArrow(run, "matrix binary"), "matrices")
        n = parts.count()
    row = parts.first()
    return None if row is None else (m := np.frombuffer(row[0])).reshape(int(len(m) ** 0.5), -1)


def _row(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(matrix, float).tobytes()], pa.binary())], ["matrix"])


def _rows(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions)


@dataclass
class Whitening:
    """``n`` vectors with the given ``sums``; ``components`` (as columns) are scaled to unit variance,
    and ``explained`` is each one's share of the whole variance."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the difference to the mean, exact."""
        return self.n * x - self.sums


def _sums(fit: DataFrame) -> tuple[int, np.ndarray]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack(batch["x"].to_numpy(zero_copy_only=False))
            sums = x.sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums), pa.array(np.full(len(sums), len(x)))],
                                             ["at", "total", "rows"])

    found = fit.mapInArrow(run, "at long, total long, rows long").groupBy("at").agg(F.sum("total"), F.sum("rows")).orderBy("at").collect()
    return (found[0][2] if found else 0), np.array([r[1] for r in found], np.int64)


def fit_whitening(fit: DataFrame, most: int = 16) -> Whitening:
    """The ``most`` strongest components of the vectors in column ``x`` (``array<long>``, all of one length).

    Directions without variance cannot be whitened and give no component; an empty table gives none.
    """
    n, sums = _sums(fit)
    d = len(sums)
    whitening = Whitening(n, sums, np.zeros((d, 0)), np.zeros(0), 0.0)
    if not n:
        return whitening

    def centred(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in portions(batches):
            yield whitening.deviations(_rows(batch["x"], d)) / n

    def spectrum(vectors: Iterable[np.ndarray]) -> np.ndarray:
        found = Spectrum(d)
        for block in vectors:
            for v in block:
                found.add(v)
        return found.weighted()

    def spectra(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _row(spectrum(np.linalg.qr(x, mode="r") for x in centred(batches)))

    def covariance(basis: np.ndarray) -> np.ndarray:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _row(sum((y.T @ y for y in (x @ basis for x in centred(batches))), np.zeros((basis.shape[1],) * 2)))
        return _matrices(fit.mapInArrow(run, "matrix binary"), sum) / n

    weighted = _matrices(fit.mapInArrow(spectra, "matrix binary"), spectrum)
    basis = np.linalg.svd(weighted)[2].T
    values, turned = np.linalg.eigh(covariance(basis))
    strongest = [i for i in range(d - 1, -1, -1) if values[i] > NO_VARIANCE * values[-1]][:most]
    if not strongest:
        return whitening
    whitening.explained = values[strongest] / values.sum()
    whitening.components = basis @ turned[:, strongest] / np.sqrt(values[strongest])
    whitening.identity_error = float(np.abs(covariance(whitening.components) - np.eye(len(strongest))).max())
    return whitening


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """``(vec_id, component, deviation, whitened)`` for each row of ``vectors`` and component; ``deviation``
    is the exact sum of squares of ``Whitening.deviations``.  Rows with the same id stay apart."""
    d, k = whitening.components.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1 << 20):
            apart = whitening.deviations(_rows(batch["x"], d))
            # Python's integers take over where squares could leave 64 bits.
            wide = apart.astype(object) if d * float(np.abs(apart).max(initial=0)) ** 2 >= 2 ** 62 else apart
            total = pa.array((wide * wide).sum(1).tolist(), pa.int64())
            rows = np.repeat(np.arange(len(batch)), k)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                 total.take(pa.array(rows)), pa.array((apart / whitening.n @ whitening.components).ravel())],
                ["vec_id", "component", "deviation", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(run, "vec_id long, component int, deviation long, whitened double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the 16 strongest components of all distinct ones.

    Vectors that are null or hold null or non-finite entries are left out, and so are those that are
    not of the most frequent length.
    """
    rows = read_table(spark, folder, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("x")).filter("size(x) > 0")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.filter(F.size("x") == (length["length"] if length else 0))
    whitening = fit_whitening(stored(rows.select("x").distinct(), "distinct_vectors"))
    share = F.element_at(F.array(*map(F.lit, [*whitening.explained.tolist(), 0.0])), F.col("component"))
    return whiten(rows, whitening).select(
        "vec_id", "component", F.lit(whitening.n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"),
        F.lit(whitening.identity_error).alias("identity_error"))

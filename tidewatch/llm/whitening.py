"""Whitening of embeddings by an incremental eigendecomposition.

Each task keeps the spectrum of what it has seen: eigenvalues and eigenvectors of the scatter around the mean.  Further
vectors enter it as centred rank-one updates, for which a secular equation gives the new eigenvalues; directions that
an update leaves alone are set aside first.  Spectra of tasks are combined in the same way, one scaled eigenvector at
a time.  A last pass over all vectors takes their covariance in the directions found and diagonalises that
(Rayleigh-Ritz), which removes what rounding has added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored

_EPS = np.finfo(float).eps
_MERGED_AT_ONCE = 16


def _secular_roots(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solutions of 1 + sum(weights / (values - x)) = 0 for rising values: from each, the nearest value, and all values' distances to it."""
    last = len(values) - 1
    gaps = np.append(np.diff(values), weights.sum())
    middle = values + gaps / 2
    left = 1 + (weights / (values - middle[:, None])).sum(axis=1) > 0
    left[last] = True
    nearest = np.where(left, np.arange(last + 1), np.arange(1, last + 2))
    low, high = np.where(left, 0.0, -gaps / 2), np.where(left, np.where(np.arange(last + 1) == last, gaps, gaps / 2), 0.0)
    away = values - values[nearest][:, None]
    while True:
        x = (low + high) / 2
        if ((x == low) | (x == high)).all():
            break
        with np.errstate(divide="ignore"):
            above = 1 + (weights / (away - x[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, x), np.where(above, x, high)
    x = np.where(low == 0, high, low)  # never on a value itself
    return values[nearest] + x, away - x[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising eigenvalues, and eigenvectors as columns, of a matrix after adding the outer product of ``row`` with itself."""
    z = row @ vectors
    small = 8 * _EPS * max(values[-1], z @ z)
    if not small:
        return values, vectors
    vectors = vectors.copy()
    starts = np.append(np.flatnonzero(np.diff(values, prepend=-np.inf) > small), len(values))
    for start, stop in zip(starts, starts[1:]):  # of directions with equal eigenvalues, turn one towards the row
        if stop - start > 1 and (size := np.linalg.norm(z[start:stop])) > 0:
            mirror = z[start:stop].copy()
            mirror[-1] += size if mirror[-1] >= 0 else -size
            mirror /= np.linalg.norm(mirror)
            vectors[:, start:stop] -= 2 * np.outer(vectors[:, start:stop] @ mirror, mirror)
            z[start:stop] -= 2 * (z[start:stop] @ mirror) * mirror
            z[start : stop - 1] = 0
    touched = np.abs(z) * np.linalg.norm(z) > small
    if touched.any():
        old = values[touched]
        new, apart = _secular_roots(old, z[touched] ** 2)
        # The row for which these are the exact solutions gives orthogonal eigenvectors.
        between = old[:, None] - old
        np.fill_diagonal(between, 1)
        exact = np.sqrt(np.exp(np.log(np.abs(apart)).sum(axis=0) - np.log(np.abs(between)).sum(axis=0))) * np.sign(z[touched])
        turned = exact / apart
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        values = values.copy()
        values[touched], vectors[:, touched] = new, vectors[:, touched] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, sums and mean of vectors, and the eigenvalues and eigenvectors of their scatter around the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors with these ``sums``, whose scatter around their own mean is that of ``rows``."""
        if self.n:
            shift = (sums / n - self.sums / self.n) * np.sqrt(self.n / (self.n + n) * n)
            rows = np.vstack([rows, shift])
        for row in rows:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_vectors(self, x: np.ndarray) -> None:
        """Add the rows of ``x``; more rows than dimensions are first reduced to as many, with the same scatter."""
        sums = x.sum(axis=0)
        rows = x - sums / len(x)
        self.add(len(x), sums, np.linalg.qr(rows, mode="r") if len(x) > x.shape[1] else rows)


_SPECTRUM = "n long, sums array<long>, values array<double>, vectors array<double>"


def _table(s: Spectrum) -> dict[str, list]:
    return {"n": [s.n], "sums": [s.sums.tolist()], "values": [s.values.tolist()], "vectors": [s.vectors.ravel().tolist()]}


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _spectrum_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    found = Spectrum.empty(size)
    for batch in batches:
        if batch.num_rows:
            found.add_vectors(_matrix(batch.column("x"), size))
    if found.n:
        yield pa.RecordBatch.from_pydict(_table(found))


def _combined(table: pa.Table) -> pa.Table:
    parts = sorted(table.to_pylist(), key=lambda p: p["n"], reverse=True)
    size = len(parts[0]["sums"])
    found = Spectrum(*(np.array(parts[0][k]) if k != "n" else parts[0][k] for k in ("n", "sums", "values", "vectors")))
    found.vectors = found.vectors.reshape(size, size)
    for p in parts[1:]:
        rows = np.array(p["vectors"]).reshape(size, size).T * np.sqrt(np.maximum(p["values"], 0))[:, None]
        found.add(p["n"], np.array(p["sums"]), rows[np.array(p["values"]) > 0])
    return pa.table(_table(found))


def _product_sums(vectors: DataFrame, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Sums over all vectors of the products of their coordinates around ``mean``, for each two of the ``directions`` (columns)."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((directions.shape[1],) * 2)
        for batch in batches:
            y = (_matrix(batch.column("x"), len(mean)) - mean) @ directions
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "product": total.ravel()})

    rows = vectors.mapInArrow(products, "at long, product double").groupBy("at").agg(F.sum("product").alias("product")).collect()
    return np.array([r["product"] for r in sorted(rows)]).reshape((directions.shape[1],) * 2)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: columns of ``directions`` are unit eigenvectors, ``values`` their variances, and ``identity_error`` is the
    largest entry by which the covariance of whitened vectors differs from the identity."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """The first ``components`` principal components of the integer vectors ``x``; fewer if there is no more variance, None without vectors.

    Only matrices of the vectors' dimensions reach the driver.
    """
    size = vectors.agg(F.max(F.size("x"))).first()[0]
    if not size:
        return None
    spectra = stored(vectors.mapInArrow(lambda b: _spectrum_of(b, size), _SPECTRUM), "spectra")
    while (parts := spectra.count()) > 1:
        group = F.pmod(F.monotonically_increasing_id() + F.shiftright(F.monotonically_increasing_id(), 33), F.lit(-(-parts // _MERGED_AT_ONCE)))
        spectra = stored(spectra.groupBy(group).applyInArrow(_combined, _SPECTRUM), "spectra")
    found = spectra.first()
    n, sums, directions = found["n"], np.array(found["sums"]), np.array(found["vectors"]).reshape(size, size)
    values, turned = np.linalg.eigh(_product_sums(vectors, sums / n, directions) / n)
    trace = values.sum()
    first = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > size * _EPS * trace]
    directions, values = directions @ turned[:, first], values[first]
    whitened = _product_sums(vectors, sums / n, directions / np.sqrt(values)) / n if first else np.zeros((0, 0))
    return Whitening(n, sums, directions, values, values / trace, float(np.abs(whitened - np.eye(len(first))).max(initial=0)))


def _whiten(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    mean, scaled, squares = model.sums / model.n, model.directions / np.sqrt(model.values), int(model.sums.astype(object) @ model.sums.astype(object))
    for batch in batches:
        x = _matrix(batch.column("x"), len(mean))
        exact = [model.n**2 * a - 2 * model.n * b + squares for a, b in zip((x * x).sum(axis=1).tolist(), (x @ model.sums).tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array([d if d < 1 << 63 else None for d in exact], pa.int64()), pa.array(((x - mean) @ scaled).tolist(), pa.list_(pa.float64()))],
            names=["vec_id", "deviation", "whitened"])


def scaled_vector(vector: str | Column, scale: int) -> Column:
    """``vector`` in whole steps of 1 / ``scale``, so that sums are exact; null if it is null or has null or non-finite entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))).cast("long")))


def whiten(rows: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Coordinates of each vector on the first principal components, uncorrelated and with variance 1.

    ``rows`` has ``vec_id`` and ``embedding``.  Vectors that are null or hold null or non-finite entries are left out; shorter
    vectors are filled up with zeros.  Entries are taken in whole steps of 1 / ``scale``, and equal vectors count once for the fit.
    Returns ``vec_id, component`` (from 1), ``n`` (distinct vectors), ``deviation`` (squared distance of n times the vector from the sum
    of all, exact, null beyond 64 bits), ``whitened, explained`` (share of the variance) and ``identity_error``.  Components
    without variance give no rows, so one vector alone gives none.
    """
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), scaled_vector("embedding", scale).alias("x")).where("x IS NOT NULL")
    model = fit_whitening(stored(rows.select("x").distinct(), "distinct_vectors"), components)
    if model is None:
        return rows.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(float(e)) for e in model.explained)).cast("array<double>")
    found = rows.mapInArrow(lambda b: _whiten(b, model), "vec_id long, deviation long, whitened array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first four components."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))

"""Whitening of embeddings: centred, turned to their principal components, and scaled to variance 1.

Tasks add up counts, sums and then the covariance of centred vectors; only sums with one entry for each
pair of dimensions reach the driver.  There, spectral divide-and-conquer takes the covariance apart.  The
polar factor of the covariance, shifted by its mean eigenvalue, is 1 on directions of larger variance and
-1 on the others.  That gives projectors onto two invariant subspaces, and each is divided again until single
components are left.  The polar factor comes from dynamically weighted Halley steps on QR factorisations (QDWH),
of which six suffice at any condition.  The components are broadcast, and each task whitens its vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.sources.tables import read_table

#: Directions with a smaller share of the variance hold only rounding errors.
LEAST_SHARE = 1e-12


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix that isn't zero: the sign of each eigenvalue, on its eigenvector."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    least = np.finfo(float).eps  # a lower bound for the singular values, which each step lifts towards 1
    for _ in range(12):
        square = least**2
        d = np.cbrt(4 * (1 - square) / square**2) if least < 1 else 0.0
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.concatenate([np.sqrt(c) * x, np.eye(size)]))[0]
        new = b / c * x + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        least = min(1.0, least * (a + b * square) / (1 + c * square))
        moved, x = np.linalg.norm(new - x), (new + new.T) / 2
        if moved < 1e-10 and 1 - least < 1e-10:
            break
    return x


def split_subspace(matrix: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces; all eigenvalues of the first are larger."""
    size = len(matrix)
    spread = np.linalg.norm(matrix - np.trace(matrix) / size * np.eye(size))
    best = None
    for shift in (0.0, 1e-3, -1e-3, 1e-2, -1e-2, 0.05, -0.05):  # another one where the first meets an eigenvalue
        factor = polar_factor(matrix - (np.trace(matrix) / size + shift * spread) * np.eye(size))
        projector = (factor + np.eye(size)) / 2
        upper = int(round(np.trace(projector)))
        if not 0 < upper < size:
            continue
        basis = rng.normal(size=(size, size))
        for _ in range(2):
            basis = np.linalg.qr(np.concatenate([projector @ basis[:, :upper], basis[:, upper:] - projector @ basis[:, upper:]], 1))[0]
        one, other = basis[:, :upper], basis[:, upper:]
        left = np.linalg.norm(one.T @ matrix @ other)
        if best is None or left < best[0]:
            best = left, one, other
        if left <= 1e-14 * size * np.linalg.norm(matrix):
            break
    return best[1], best[2]


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    rng, scale = np.random.default_rng(5), np.linalg.norm(matrix)
    found: list[np.ndarray] = []
    waiting = [np.eye(len(matrix))]  # bases of subspaces yet to be divided, the one of least variance first
    while waiting and len(found) < count:
        basis = waiting.pop()
        part = basis.T @ matrix @ basis
        part = (part + part.T) / 2
        if len(part) == 1 or np.linalg.norm(part - np.trace(part) / len(part) * np.eye(len(part))) <= 1e-15 * len(part) * scale:
            found.extend(basis.T)  # any basis of a subspace with one eigenvalue will do
        else:
            one, other = split_subspace(part, rng)
            waiting += [basis @ other, basis @ one]
    vectors = np.linalg.qr(np.array(found[:count]).T)[0] if found else np.zeros((len(matrix), 0))
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """``sums`` of ``n`` vectors, the ``axes`` they are projected on, the variance along each, and that of all directions."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Multiplied before subtracting, so that whole numbers far from 0 lose nothing."""
        return (rows * self.n - self.sums) / self.n

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened rows; 0 along directions without variance."""
        real = self.values > LEAST_SHARE * self.total
        return self.centred(rows) @ self.axes * np.where(real, 1 / np.sqrt(np.where(real, self.values, 1)), 0)


def usable(vector: str, size: int | None = None) -> Column:
    """Is the vector not null or empty, of the given size, and are its entries finite?"""
    fine = F.expr(f"size({vector}) > 0 and forall({vector}, x -> abs(x) < double('infinity'))")  # neither null nor NaN is
    return F.coalesce(fine if size is None else fine & (F.size(vector) == size), F.lit(False))


def matrix_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of ``part`` (batch of vectors) over all batches: each task adds up its own, then the entries are added."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += part(matrix_of(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(shape[0]), pa.int32()), pa.array(list(total))], ["row", "entries"])

    entries = vectors.mapInArrow(sums, "row int, entries array<double>").select("row", F.posexplode("entries").alias("place", "entry"))
    total = np.zeros(shape)
    for x in entries.groupBy("row", "place").agg(F.sum("entry").alias("entry")).collect():
        total[x.row, x.place] = x.entry
    return total


def learn_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Means and leading components of ``vectors`` (embedding), or None if there is no usable vector.

    Vectors that are null, empty or hold an entry that is null or not finite don't count, nor do those whose
    size isn't the commonest one (of equally common ones, the largest).
    """
    sizes = vectors.where(usable("embedding")).groupBy(F.size("embedding").alias("size")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if first is None:
        return None
    size, n = first
    vectors = vectors.where(usable("embedding", size)).select("embedding")
    sums = summed(vectors, lambda x: x.sum(0, keepdims=True), (1, size))[0]
    middle = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)

    def products(rows: np.ndarray) -> np.ndarray:
        rows = middle.centred(rows)
        return rows.T @ rows

    covariance = summed(vectors, products, (size, size)) / n
    values, axes = leading_components((covariance + covariance.T) / 2, min(components, size))
    return Whitening(n, sums, axes, values, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry.

    Directions without variance don't count.
    """
    real = fit.values > LEAST_SHARE * fit.total
    if not real.any():
        return 0.0

    def moments(rows: np.ndarray) -> np.ndarray:
        rows = fit.project(rows)[:, real]
        return np.concatenate([rows.sum(0, keepdims=True), rows.T @ rows])

    found = summed(vectors.where(usable("embedding", len(fit.sums))).select("embedding"), moments, (int(real.sum()) + 1, int(real.sum()))) / fit.n
    return float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(len(found) - 1)).max())


def whitened(vectors: DataFrame, fit: Whitening | None) -> DataFrame:
    """One row for each usable vector and component of ``fit``, learned from the same vectors.

    Instead of ``embedding`` there are ``component``, from 1 by falling variance; ``n``, the vectors learned
    from; ``whitened``, the vector's place along it; ``explained``, its share of all variance; and
    ``identity_error``.  Other columns stay, unless they have one of these names.  Where vectors don't vary,
    ``whitened`` and ``explained`` are 0.
    """
    added = "component int, n long, whitened double, explained double, identity_error double"
    others = [x for x in vectors.columns if x not in {"embedding", *(y.split()[0] for y in added.split(", "))}]
    if fit is None:
        none = [F.lit(None).cast(x.split()[1]).alias(x.split()[0]) for x in added.split(", ")]
        return vectors.where("false").select(*others, *none)
    error = identity_error(vectors, fit)
    shared = vectors.sparkSession.sparkContext.broadcast(fit)

    @F.arrow_udf("array<double>")
    def places(column: pa.Array) -> pa.Array:
        rows = shared.value.project(matrix_of(column))
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))

    shares = F.lit([float(x) for x in np.maximum(fit.values, 0) / (fit.total or 1.0)])
    rows = vectors.where(usable("embedding", len(fit.sums))).select(*others, F.posexplode(places("embedding")).alias("component", "whitened"))
    return rows.select(*others, (F.col("component") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "whitened",
                       shares[F.col("component")].alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading components of every embedding, whitened."""
    vectors = read_table(spark, data_dir, "embeddings")
    return whitened(vectors, learn_whitening(vectors))

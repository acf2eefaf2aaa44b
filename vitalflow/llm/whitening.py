"""Whitening of vectors: uncorrelated components of unit variance, found by contour integration.

The covariance matrix is summed up by Spark; it has one row for each dimension and no more.
Its largest eigenvalues are cut into intervals by counting how many lie below a bound (the
signs of the pivots of a shifted elimination tell). For each interval, solves with complex
shifts along a circle around it project random vectors onto its eigenvectors (the FEAST method),
and the Rayleigh-Ritz step reads them off. The counts show that none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.vectors import matrix

#: Eigenvalues in one interval, at most, unless they lie too close to part.
TOGETHER = 8
#: Points on the half circle at which shifted systems are solved.
POINTS = 8


def count_below(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``bound``.

    By Sylvester's law of inertia they are as many as the negative pivots of an elimination.
    """
    left = matrix - bound * np.eye(len(matrix))
    smallest, below = np.finfo(float).eps * max(np.abs(left).max(), 1e-300), 0
    while len(left):
        k = np.abs(np.diag(left)).argmax()
        pivot = left[k, k] if abs(left[k, k]) > smallest else smallest
        below += pivot < 0
        column, rest = np.delete(left[:, k], k), np.delete(np.delete(left, k, 0), k, 1)
        left = rest - np.outer(column, column) / pivot
    return int(below)


def intervals(matrix: np.ndarray, low: float, high: float) -> Iterator[tuple[float, float, int]]:
    """Intervals between ``low`` and ``high`` that hold eigenvalues, and how many, from the top."""
    held = count_below(matrix, high) - count_below(matrix, low)
    if held > TOGETHER and high - low > 1e-9 * high:
        middle = low + 0.4837 * (high - low)  # uneven, so that it seldom hits an eigenvalue
        yield from intervals(matrix, middle, high)
        yield from intervals(matrix, low, middle)
    elif held:
        yield low, high, held


def eigenpairs_within(matrix: np.ndarray, low: float, high: float, held: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The ``held`` eigenvalues between ``low`` and ``high``, and their unit eigenvectors as columns."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = radius * np.exp(0.5j * np.pi * (1 + places))
    guess = np.random.default_rng(seed).standard_normal((size, min(size, 2 * held + 4)))
    error = np.inf
    for _ in range(50):
        solved = (np.linalg.solve((centre + t) * np.eye(size) - matrix, guess) for t in turns)
        basis, _ = np.linalg.qr(sum(w / 2 * (t * s).real for w, t, s in zip(weights, turns, solved)))
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        guess = basis @ mixed
        inside = (values >= low) & (values < high)
        last, error = error, np.abs(matrix @ guess[:, inside] - guess[:, inside] * values[inside]).max(initial=0)
        if inside.sum() == held and (error < 1e-14 * np.abs(matrix).max() or error >= last / 2 and error < 1e-10 * np.abs(matrix).max()):
            return values[inside], guess[:, inside]
    raise ArithmeticError(f"{held} eigenvalues lie between {low} and {high}, but {inside.sum()} were found")


def largest_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues that aren't zero to rounding, falling, with their eigenvectors."""
    total = float(np.trace(matrix))
    least = len(matrix) * np.finfo(float).eps * total * 8
    vectors = [np.zeros((len(matrix), 0))]
    for low, high, held in intervals(matrix, least, total * 1.01) if total > 0 else ():
        vectors.append(eigenpairs_within(matrix, low, high, held)[1])
        if sum(v.shape[1] for v in vectors) >= most:
            break
    basis, _ = np.linalg.qr(np.hstack(vectors))
    values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:most], (basis @ mixed)[:, ::-1][:, :most]


def _sum_products(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sums over all vectors of the products of any two components, after ``change``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (change(matrix(batch.column(0))) for batch in batches if batch.num_rows)
        total = sum(block.T @ block for block in blocks)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total), dtype=np.int32), "products": list(total)})

    found = vectors.mapInArrow(multiply, f"i int, products array<{kind}>")
    sums = found.select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product").alias("sum")).toArrow()
    i, j, total = (sums[c].to_numpy() for c in ("i", "j", "sum"))
    out = np.zeros((i.max() + 1, i.max() + 1), total.dtype)
    out[i, j] = total
    return out


@dataclass(frozen=True)
class Whitening:
    """``n`` and ``sums`` of the vectors it was fitted on, and the components it keeps."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def centred(self, block: np.ndarray) -> np.ndarray:
        centre = self.sums // self.n
        return (block - centre) - (self.sums - self.n * centre) / self.n

    def whiten(self, block: np.ndarray) -> np.ndarray:
        return self.centred(block) @ self.directions / np.sqrt(self.variances)

    def deviations(self, block: np.ndarray) -> list[int | None]:
        """The sum of (n * component - sum)**2 for each vector; None where 64 bits can't hold it."""
        gaps = self.n * block - self.sums
        if len(gaps) and int(np.abs(gaps).max()) ** 2 * gaps.shape[1] >= 2**63:
            gaps = gaps.astype(object)
        return [int(d) if d < 2**63 else None for d in (gaps * gaps).sum(1)]


def fit(vectors: DataFrame, most: int = 32) -> Whitening | None:
    """The ``most`` components with the largest variance; None without vectors.

    ``vectors`` has one column, arrays of whole numbers (long) of one length, without nulls. All
    sums are exact, whatever the order of rows. Components without variance are left out.
    """
    found = vectors.select(F.posexplode(vectors.columns[0]).alias("i", "x")).groupBy("i").agg(F.count("*").alias("n"), F.sum("x").alias("sum")).orderBy("i").collect()
    if not found:
        return None
    n, sums = found[0]["n"], np.array([r["sum"] for r in found])
    centre = sums // n
    rest = (sums - n * centre) / n
    covariance = _sum_products(vectors, lambda block: block - centre, "long") / n - np.outer(rest, rest)
    variances, directions = largest_eigenpairs(covariance, most)
    return Whitening(n, sums, variances, directions, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity, at its worst entry."""
    if not len(model.variances):
        return 0.0
    return float(np.abs(_sum_products(vectors, model.whiten, "double") / model.n - np.eye(len(model.variances))).max())


def whitened(vector: Column, model: Whitening) -> Column:
    """``deviation`` (see ``Whitening.deviations``) and ``components``, the whitened vector."""

    @F.arrow_udf("struct<deviation: long, components: array<double>>")
    def changed(vectors: pa.Array) -> pa.Array:
        block = matrix(vectors).reshape(len(vectors), len(model.sums))
        return pa.StructArray.from_arrays([pa.array(model.deviations(block), pa.int64()), pa.array(list(model.whiten(block)), pa.list_(pa.float64()))], ["deviation", "components"])

    return changed(vector)

"""Whiten embeddings by a singular value decomposition of their centred rows.

Tasks reduce their rows to triangular factors, block by block, and the factors
are merged into one.  That small matrix is made bidiagonal by Householder
reflections; its singular values come from the differential qd algorithm with
shifts, which finds small ones as exactly as large ones, and the directions from
twisted factorisations.  The covariance itself, which would square all rounding
errors, is never formed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that are reduced at once, and components that are kept.
BLOCK_ROWS = 4096
COMPONENTS = 32
EPS = float(np.finfo(float).eps)
#: Directions whose variances differ by less than this share are made orthogonal to each other.
CLOSE = 1e-6
MOMENTS = "n long, sums array<double>, factor array<double>"


@dataclass
class Moments:
    """Number of rows, sums of their columns, and a triangular factor of the centred rows."""

    n: int
    sums: np.ndarray
    factor: np.ndarray

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> Moments:
        sums = rows.sum(axis=0)
        return cls(len(rows), sums, np.linalg.qr(rows - sums / len(rows), mode="r"))

    def merged(self, other: Moments) -> Moments:
        """The moments of both parts' rows; the distance of their means adds one row to the factors."""
        if not self.n or not other.n:
            return self if self.n else other
        apart = (self.sums / self.n - other.sums / other.n) * np.sqrt(self.n * other.n / (self.n + other.n))
        factor = np.linalg.qr(np.vstack([self.factor, other.factor, apart]), mode="r")
        return Moments(self.n + other.n, self.sums + other.sums, factor)


@dataclass
class Whitening:
    """A fitted transformation: (row - origin - mean) @ directions has unit covariance.

    `sums` are those of the rows less `origin`, which is one of the rows.  `variances` belong to the directions, largest
    first; `total` is the variance of all dimensions, and `error` the largest entry by which the covariance of the whitened
    rows differs from the identity.
    """

    n: int
    origin: np.ndarray
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    error: float


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda at: F.coalesce(F.abs(at) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix_of(column: pa.ListArray, origin: np.ndarray) -> np.ndarray:
    """The vectors of a column, less the origin."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(values) != len(column) * len(origin):
        raise ValueError(f"not all vectors have {len(origin)} entries")
    return values.reshape(len(column), len(origin)) - origin


def moments_of(batches: Iterator[pa.RecordBatch], origin: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Reduce a task's vectors to their moments."""
    found = Moments(0, np.zeros(len(origin)), np.zeros((0, len(origin))))
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            found = found.merged(Moments.of_rows(matrix_of(batch.column("vector").slice(first, BLOCK_ROWS), origin)))
    if found.n:
        yield moments_row(found)


def moments_row(found: Moments) -> pa.RecordBatch:
    columns = [pa.array([found.n]), pa.array([found.sums.tolist()]), pa.array([found.factor.ravel().tolist()])]
    return pa.RecordBatch.from_arrays(columns, ["n", "sums", "factor"])


def merge_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the moments of several tasks."""
    found = None
    for row in (row for batch in batches for row in batch.to_pylist()):
        part = read_moments(row["n"], row["sums"], row["factor"])
        found = found.merged(part) if found else part
    if found:
        yield moments_row(found)


def read_moments(n: int, sums: list[float], factor: list[float]) -> Moments:
    return Moments(n, np.array(sums), np.array(factor).reshape(-1, len(sums)))


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", components: int = COMPONENTS) -> Whitening | None:
    """Fit the whitening of at most `components` directions; None without usable vectors.

    Vectors that are null, empty or hold null or non-finite entries are left out.  Directions without variance are too, as
    nothing can be scaled to unit variance there.
    """
    source = vectors.select(F.col(vector_col).alias("vector")).where(usable(F.col("vector")))
    first = source.first()
    if first is None:
        return None
    origin = np.array(first.vector, float)
    parts = source.mapInArrow(lambda batches: moments_of(batches, origin), MOMENTS)
    # Many tasks' factors are merged by a few before the driver gets them.
    rows = parts.hint("rebalance").mapInArrow(merge_moments, MOMENTS).collect()
    found = read_moments(*rows[0])
    for row in rows[1:]:
        found = found.merged(read_moments(*row))

    variances, directions = principal_directions(found.factor)
    variances = variances / found.n
    kept = np.flatnonzero(variances > len(origin) * EPS * variances.max(initial=0))[:components]
    scaled = directions[:, kept] / np.sqrt(variances[kept])
    image = found.factor @ scaled
    error = np.abs(image.T @ image / found.n - np.eye(len(kept))).max(initial=0)
    total = float((found.factor**2).sum() / found.n)
    return Whitening(found.n, origin, found.sums, scaled, variances[kept], total, float(error))


def whiten(
    vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "vector", keep: Sequence[str] = ()
) -> DataFrame:
    """Return `vec_id, whitened` and the columns to `keep` for each usable vector.

    `whitened` has a number for each direction, that of the largest variance first.
    """
    source = vectors.where(usable(F.col(vector_col)))
    source = source.select(F.col(id_col).alias("vec_id"), *keep, F.col(vector_col).alias("vector"))
    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in source.schema[:-1])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (matrix_of(batch.column("vector"), model.origin) - model.sums / model.n) @ model.directions
            places = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.int32())
            whitened = pa.ListArray.from_arrays(places, pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], whitened], [*batch.schema.names[:-1], "whitened"])

    return source.mapInArrow(project, f"{kinds}, whitened array<double>")


def principal_directions(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a matrix, the largest first, and its right singular vectors as columns."""
    width = factor.shape[1]
    square = np.zeros((width, width))
    square[: len(factor)] = factor
    diagonal, above, right = bidiagonal(square)
    # With these signs on its columns, and others on its rows, the bidiagonal matrix has no negative entries.
    signs = np.cumprod(np.append(1.0, np.where(diagonal[:-1] * above < 0, -1.0, 1.0)))
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0)) or 1.0
    # A zero on the diagonal would stop the factorisations; this one is far below rounding errors.
    diagonal, above = np.maximum(np.abs(diagonal / scale), EPS**2), np.abs(above / scale)
    values, vectors = np.zeros(width), np.zeros((width, width))
    cuts = [0, *(np.flatnonzero(above <= EPS * np.minimum(diagonal[:-1], diagonal[1:])) + 1), width]
    for first, end in zip(cuts, cuts[1:], strict=False):
        part = slice(first, end)
        q, e = diagonal[part] ** 2, above[first : end - 1] ** 2
        values[part] = squared_singular_values(q, e)
        vectors[part, part] = eigenvectors(q, e, values[part])
    values[values < EPS**3] = 0
    order = np.argsort(-values, kind="stable")
    return values[order] * scale**2, right @ (signs[:, None] * vectors[:, order])


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of left.T @ matrix @ right, and right, by Householder reflections."""
    rest, width = matrix.copy(), len(matrix)
    right = np.eye(width)
    for at in range(width):
        mirror = reflector(rest[at:, at])
        rest[at:] -= 2 * np.outer(mirror, mirror @ rest[at:])
        if at < width - 2:
            mirror = reflector(rest[at, at + 1 :])
            rest[:, at + 1 :] -= 2 * np.outer(rest[:, at + 1 :] @ mirror, mirror)
            right[:, at + 1 :] -= 2 * np.outer(right[:, at + 1 :] @ mirror, mirror)
    return np.diag(rest).copy(), np.diag(rest, 1).copy(), right


def reflector(vector: np.ndarray) -> np.ndarray:
    """The unit normal of the mirror that turns a vector into the first axis; zero if there is nothing to turn."""
    normal = vector.copy()
    normal[0] += np.copysign(np.linalg.norm(vector), vector[0])
    length = np.linalg.norm(normal)
    return normal / length if length else normal


def squared_singular_values(q: np.ndarray, e: np.ndarray) -> list[float]:
    """Squared singular values of a bidiagonal matrix, from the squares of its diagonal and superdiagonal.

    Each step takes a shift below the smallest value off all of them and makes the last entry of `e` smaller.  A shift
    that proves too large is tried again at a quarter.
    """
    found: list[float] = []
    parts = [(list(map(float, q)), list(map(float, e)), 0.0)]
    while parts:
        q, e, taken = parts.pop()
        if len(q) == 1:
            found.append(q[0] + taken)
            continue
        small = [at for at, value in enumerate(e) if value <= EPS**2 * (min(q[at], q[at + 1]) + taken)]
        if small:
            cut = small[-1] + 1
            parts += [(q[:cut], e[: cut - 1], taken), (q[cut:], e[cut:], taken)]
            continue
        if q[0] < q[-1]:
            q, e = q[::-1], e[::-1]
        shift = smallest_of_last_two(q, e)
        while (stepped := qd_step(q, e, shift)) is None:
            shift = shift / 4 if shift > EPS * (q[-1] + taken) else 0.0
        parts.append((*stepped, taken + shift))
    return found


def smallest_of_last_two(q: list[float], e: list[float]) -> float:
    """The smaller squared singular value of the last two columns, which is near the smallest of all."""
    half = (q[-2] + e[-1] + q[-1]) / 2
    return q[-2] * q[-1] / (half + max(half * half - q[-2] * q[-1], 0.0) ** 0.5)


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd step; None if the shift exceeds the smallest value."""
    new_q, new_e, left = [], [], q[0] - shift
    for at, above in enumerate(e):
        if left < 0:
            return None
        new_q.append(left + above)
        ratio = q[at + 1] / new_q[-1]
        new_e.append(above * ratio)
        left = left * ratio - shift
    return None if left < 0 else ([*new_q, left], new_e)


def eigenvectors(q: np.ndarray, e: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of the bidiagonal matrix, one column for each squared singular value.

    The shifted matrix is factorised from the top and from the bottom.  Where the two meet with the smallest remainder,
    the vector has a large entry, and the others follow from it by products alone.
    """
    size = len(q)
    lower = np.sqrt(e / q[:-1])
    safe = lambda divisor: np.where(divisor == 0, np.finfo(float).tiny ** 0.5, divisor)
    top, bottom = np.zeros((size, size)), np.zeros((size, size))
    down, up = np.zeros((size, size)), np.zeros((size, size))
    top[0], bottom[-1] = -values, q[-1] - values
    for at in range(size - 1):
        down[at] = q[at] * lower[at] / safe(top[at] + q[at])
        top[at + 1] = down[at] * lower[at] * top[at] - values
    for at in range(size - 2, -1, -1):
        ratio = q[at] / safe(e[at] + bottom[at + 1])
        up[at] = lower[at] * ratio
        bottom[at] = bottom[at + 1] * ratio - values
    twist = np.abs(top + bottom + values).argmin(axis=0)
    vectors = np.eye(size)[:, twist]
    for at in range(size - 2, -1, -1):
        vectors[at] = np.where(at < twist, -down[at] * vectors[at + 1], vectors[at])
    for at in range(size - 1):
        vectors[at + 1] = np.where(at >= twist, -up[at] * vectors[at], vectors[at + 1])
    return separated(q, e, values, vectors / np.linalg.norm(vectors, axis=0))


def separated(q: np.ndarray, e: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Replace the vectors of almost equal values, which may be almost equal too, by orthogonal ones of the same space."""
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > CLOSE * values[order][1:]) + 1)
    for group in (group for group in groups if len(group) > 1):
        off = np.sqrt(q[:-1] * e)
        matrix = np.diag(q + np.append(0.0, e)) + np.diag(off, 1) + np.diag(off, -1)
        shifted = matrix - np.eye(len(q)) * (values[group].mean() + 4 * EPS * values.max())
        basis = np.random.default_rng(7).normal(size=(len(q), len(group)))
        for _ in range(3):
            basis = np.linalg.qr(np.linalg.solve(shifted, basis))[0]
        vectors[:, group] = basis @ np.linalg.eigh(basis.T @ matrix @ basis)[1]
    return vectors

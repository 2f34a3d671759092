"""Whitening embeddings whose repeated vectors are counted instead of repeated.

Entries are rounded down to a fixed grid, so that equal vectors are equal exactly. Equal ones
become one row with a count, the counts weight the covariance, each distinct vector is whitened
once, and the results are joined back to the rows. Covariances are summed in the tasks, one
matrix product for each batch; only sums over all rows reach the driver, and their size follows
the number of dimensions, never the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.components import cut

#: Grid steps for one unit, and what is added to every entry so that the usual ones are positive.
STEPS, SHIFT = 64, 1_000_000
#: Vectors with an entry beyond this size are left out like those that hold an infinity.
LARGEST = 2.0 ** 40
ARROW_CELLS = 1 << 20


@dataclass
class Whitening:
    """What a fit found: ``axes`` has one unit eigenvector a row, by falling eigenvalue."""

    n: int
    sums: list[int]
    axes: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Grid vectors less their mean, with one rounding for each entry."""
        return self.scaled(vectors).astype(np.float64) / self.n

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times each vector less the sums, as exact integers."""
        bound = max(int(np.abs(vectors).max(initial=0)) * self.n, *map(abs, self.sums), 0)
        kind = np.int64 if bound < 1 << 62 else object
        return vectors.astype(kind) * self.n - np.array(self.sums, dtype=kind)


def usable(vector: Column) -> Column:
    """Whether a vector is there and has neither null nor infinite nor undefined entries."""
    return F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))


def on_grid(vector: Column) -> Column:
    return F.transform(vector, lambda c: (F.floor(c.cast("double") * STEPS) + SHIFT).cast("long"))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """A column of lists of length ``width`` as a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def blocks(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """A batch in pieces of bounded size, however wide its vectors are."""
    rows = max(1, ARROW_CELLS // max(1, width))
    for first in range(0, len(batch), rows):
        yield batch.slice(first, rows)


def dimension_sums(vectors: DataFrame, width: int) -> list[int]:
    """Exact sum of each dimension of ``vector``, each taken ``copies`` times."""

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, dtype=object)
        for batch in batches:
            rows, copies = matrix(batch.column(0), width), batch.column(1).to_numpy()
            small = int(np.abs(rows).max(initial=0)) * int(copies.sum()) < 1 << 62
            kind = np.int64 if small else object
            total = total + (copies.astype(kind) @ rows.astype(kind)).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int64()), pa.array(total.tolist(), pa.decimal128(38, 0))],
                                         ["i", "part"])

    sums = vectors.select("vector", "copies").mapInArrow(added, "i long, part decimal(38,0)").groupBy("i").agg(F.sum("part").alias("s"))
    return [int(r["s"]) for r in sums.orderBy("i").collect()]


def weighted_covariance(vectors: DataFrame, width: int, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of ``vector`` with weights ``copies`` (their sum is ``n``), divisor ``n``.

    ``centred`` takes a block of vectors and returns them less their mean.
    """
    upper = np.triu_indices(width)

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for block in blocks(batch, width):
                rows = centred(matrix(block.column(0), width))
                total += (rows * block.column(1).to_numpy()[:, None]).T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])], ["i", "j", "part"])

    sums = (vectors.select("vector", "copies").mapInArrow(products, "i long, j long, part double")
            .groupBy("i", "j").agg(F.sum("part").alias("total")).toPandas())
    covariance = np.zeros((width, width))
    covariance[sums["i"], sums["j"]] = covariance[sums["j"], sums["i"]] = sums["total"] / n
    return covariance


def fit_whitening(distinct: DataFrame, width: int, components: int) -> Whitening | None:
    """Fit on grid vectors with weights ``copies``; None without any.

    Directions in which the vectors do not differ have no scale to whiten by and are left out.
    """
    n = distinct.agg(F.sum("copies")).first()[0]
    if not n:
        return None
    fit = Whitening(int(n), dimension_sums(distinct, width), np.zeros((0, width)), np.zeros(0), 0.0)
    covariance = weighted_covariance(distinct, width, fit.n, fit.centred)
    values, vectors = np.linalg.eigh(covariance)
    keep = [k for k in np.argsort(-values)[:components] if values[k] > max(values) * width * 1e-14]
    return Whitening(fit.n, fit.sums, vectors.T[keep], values[keep], float(np.trace(covariance)))


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32,
           count_copies: bool = True) -> tuple[DataFrame, dict]:
    """Whiten every vector of a table; the covariance weights each distinct one by its number of
    copies, or by one without ``count_copies``.

    Returns a frame with ``id``, ``deviation`` (sum of the squares of n * x - S over the
    dimensions, exact) and ``whitened`` (one value a component), and what holds for all rows:
    ``n``, the ``explained`` share of the variance of each component, and ``identity_error``, the
    largest entry by which the whitened covariance differs from the identity. Rows without a
    usable vector are left out; repeated ids and null ids are rows like others. Shorter vectors
    count as padded with zeros. An empty table gives an empty frame, and vectors that are all
    equal have no component.
    """
    told = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable(F.col("vector")))
    ends = told.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    width = ends[1] or 0
    if ends[0] != ends[1]:
        padding = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
        told = told.withColumn("vector", F.concat(F.col("vector").cast("array<double>"), padding))
    gridded = told.select("id", on_grid(F.col("vector")).alias("vector"))
    copies = F.count("*") if count_copies else F.max(F.lit(1).cast("long"))
    distinct = cut(gridded.groupBy("vector").agg(copies.alias("copies")))
    fit = fit_whitening(distinct, width, components)
    if fit is None:
        empty = gridded.select("id", F.lit(None).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
        return empty, {"n": 0, "explained": [], "identity_error": 0.0}
    scale = (fit.axes / np.sqrt(fit.eigenvalues)[:, None]).T

    def whitened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, width):
                vectors = matrix(block.column(0), width)
                apart = fit.scaled(vectors)
                small = width * int(np.abs(apart).max(initial=0)) ** 2 < 1 << 62
                squares = (apart if small else apart.astype(object)) ** 2
                deviation = [d if d < 10 ** 38 else None for d in squares.sum(axis=1).tolist()]
                values = fit.centred(vectors) @ scale
                lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())
                yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), pa.array(deviation, pa.decimal128(38, 0)), lists],
                                                 ["grid", "copies", "deviation", "vector"])

    done = cut(distinct.mapInArrow(whitened, "grid array<long>, copies long, deviation decimal(38,0), vector array<double>"))
    kept = len(fit.axes)
    # Whitened values are centred already.
    error = np.abs(weighted_covariance(done, kept, fit.n, lambda v: v) - np.eye(kept)).max() if kept else 0.0
    joined = gridded.join(done.select(F.col("grid").alias("vector"), "deviation", F.col("vector").alias("whitened")), "vector")
    return joined.select("id", "deviation", "whitened"), {
        "n": fit.n, "explained": (fit.eigenvalues / fit.trace).tolist() if kept else [], "identity_error": float(error)}

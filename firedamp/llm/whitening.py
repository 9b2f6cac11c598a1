"""Whitening of embeddings by shifted Cholesky QR over a distributed table of vectors.

The centred vectors form a tall matrix A. A pass adds up its Gram matrix, whose
Cholesky factor R makes the columns of A R^-1 nearly orthogonal; a small shift
keeps the first factor safe when A is badly conditioned. The next passes repeat this on the result, which
each task gets from its own rows by triangular solves. The product of all factors is the R of A's QR
decomposition, and its singular vectors and values give the principal components
without squaring A's condition number. Only sums and square matrices of the
vectors' width leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firedamp.llm.tables import written
from firedamp.session import read_table

#: Steps per unit in which entries are counted.
GRID = 256
ROWS = 2_048
#: Columns count as orthogonal once their Gram matrix is this close to the identity.
ORTHOGONAL = 1e-13
PASSES = 6


def on_grid(vector: Column) -> Column:
    """Each entry as the whole number of steps below it."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * GRID))


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there, has only finite entries, and has the most common length (the longer of equals)."""
    entry = F.col(vector)
    whole = vectors.where(entry.isNotNull() & F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf"))))
    length = whole.groupBy(F.size(vector).alias("size")).agg(F.count("*").alias("n")).agg(F.max_by("size", F.struct("n", "size"))).first()[0]
    return whole.where(F.size(vector) == F.lit(length))


def _matrices(column: pa.Array, width: int) -> Iterator[tuple[slice, np.ndarray]]:
    for at in range(0, len(column), ROWS):
        part = column[at : at + ROWS]
        yield slice(at, at + len(part)), part.flatten().to_numpy().reshape(len(part), width)


def _total(points: DataFrame, width: int, height: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of a matrix that ``work`` computes from blocks of them.

    Each task sends its sum line by line, and lines are added where they meet.
    """
    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, block in _matrices(batch.column(0), width):
                found = work(block)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], names=["line", "part"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                lines[line] = lines.get(line, 0) + part.values.to_numpy()
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array(list(lines)), pa.array(list(lines.values()))], names=["line", "part"])

    schema = "line long, part array<double>"
    rows = points.select("x").mapInArrow(inside, schema).repartition("line").mapInArrow(across, schema).collect()
    out = np.zeros((height, width))
    for r in rows:
        out[r["line"]] = r["part"]
    return out


def solve_right(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """rows R^-1 for an upper triangular R, column by column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def triangular_factor(points: DataFrame, count: int, mean: np.ndarray) -> np.ndarray:
    """R of the QR decomposition of the centred vectors."""
    width = len(mean)
    factors: list[np.ndarray] = []
    unit = np.finfo(float).eps

    def gram(block: np.ndarray) -> np.ndarray:
        rows = block - mean
        for factor in factors:
            rows = solve_right(rows, factor)
        return rows.T @ rows

    total = np.eye(width)
    for step in range(PASSES):
        product = _total(points, width, width, gram)
        if step and np.abs(product - np.eye(width)).max() < ORTHOGONAL * width:
            break
        shift = 11 * (count * width + width * (width + 1)) * unit * max(np.trace(product), np.finfo(float).tiny)
        if step:
            # Only directions without variance still need a shift.
            shift = 0.0 if np.linalg.eigvalsh(product)[0] > 0.5 else unit * width
        factor = np.linalg.cholesky(product + shift * np.eye(width)).T
        factors.append(factor)
        total = factor @ total
    return total


class Components:
    """Mean, components by falling variance, and how well they whiten."""

    def __init__(self, points: DataFrame, count: int, sums: list[int], k: int) -> None:
        self.count, self.sums = count, np.array(sums, np.int64)
        mean = self.sums / count
        _, singular, across = np.linalg.svd(triangular_factor(points, count, mean))
        variance = singular**2 / count
        real = variance > variance[0] * 1e-12 if variance[0] > 1e-12 else np.zeros(len(variance), bool)
        variance = np.where(real, variance, 0.0)
        self.mean, self.explained = mean, variance[:k] / max(variance.sum(), np.finfo(float).tiny)
        # Components without variance whiten to 0.
        self.weights = across[:k].T * np.where(real[:k], 1 / np.sqrt(np.where(real[:k], variance[:k], 1.0)), 0.0)
        width, kept = self.weights.shape

        def spread(block: np.ndarray) -> np.ndarray:
            white = self.project(block)
            return np.pad(white.T @ white, ((0, 0), (0, width - kept)))

        found = _total(points, width, kept, spread)[:, :kept] / count
        self.identity_error = float(np.abs(found - np.diag(real[:k].astype(float))).max())

    def project(self, block: np.ndarray) -> np.ndarray:
        return (block - self.mean) @ self.weights

    def deviation(self, block: np.ndarray) -> pa.Array:
        """Squared distance from the mean, times count squared: exact, and null where 64 bits cannot hold it."""
        away = self.count * block - self.sums
        size = (away.astype(float) ** 2).sum(axis=1)
        return pa.array((away**2).sum(axis=1), mask=size > 2.0**62)


def whiten(vectors: DataFrame, k: int = 4, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error), one row per usable vector and component.

    Entries are counted in steps of 1/256. Mean and components come from the
    distinct vectors, so copies do not pull on them; every row gets its values,
    repeated ones too. Rows with a null vector, null or non-finite entries, or
    another length than most are left out; without usable rows the result is
    empty. A component without variance whitens to 0. Narrow vectors have fewer components.
    """
    schema = vectors.select(F.col(vec_id)).schema[0].dataType.simpleString()
    fields = f"`{vec_id}` {schema}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = usable(vectors, vector).select(F.col(vec_id).alias("id"), on_grid(F.col(vector)).alias("x"))
    points = written(rows.select("x").distinct())
    sums = points.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.sum("v").alias("s"), F.count("*").alias("n")).orderBy("at").collect()
    if not sums:
        return vectors.sparkSession.createDataFrame([], fields)
    found = Components(points, sums[0]["n"], [r["s"] for r in sums], min(k, len(sums)))
    shared = vectors.sparkSession.sparkContext.broadcast(found)
    width, kept = found.weights.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            for part, block in _matrices(batch.column(1), width):
                size = len(block)
                each = np.repeat(np.arange(size), kept)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[part].take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * kept, found.count)), found.deviation(block).take(pa.array(each)), pa.array(found.project(block).ravel()),
                    pa.array(np.tile(found.explained, size)), pa.array(np.full(size * kept, found.identity_error))],
                    names=[vec_id, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, fields)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four whitened main components of the corpus."""
    return whiten(read_table(spark, data_dir, "embeddings"))

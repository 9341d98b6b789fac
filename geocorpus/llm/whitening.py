"""Whitening of embeddings: rotate and scale them so that their leading components have unit variance and no correlation.

Every task reduces its centred rows, block by block, to one triangular factor
by QR; factors are combined in groups until one is left.  Its singular
values and vectors are those of all centred rows, so the covariance matrix, which
would square the rounding error, is never formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from geocorpus.llm.batches import stored, task_number
from geocorpus.llm.bidiagonal import right_singular_vectors

COMPONENTS = 32
BLOCK_ROWS = 4096
GROUP = 32  # triangular factors combined by one task


@dataclass
class Whitening:
    """A fitted whitening: what to subtract, the directions (one row per component) and their variances."""

    count: int
    sums: list
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector has only finite entries, as many as most vectors have (the longer of equally common lengths)."""
    entry = F.col(vector_col)
    finite = vectors.where(entry.isNotNull() & (F.size(entry) > 0) & F.forall(
        entry, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf"))))
    usual = finite.groupBy(F.size(entry).alias("n")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), F.desc("n")).first()
    return finite.where(F.size(entry) == (usual.n if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(rows: np.ndarray, mean: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Subtract a mean given as a near whole number and a rest, so that large whole entries lose no digits."""
    return (rows - mean[0]).astype(float) - mean[1]


def _triangle(rows: np.ndarray) -> np.ndarray:
    size = rows.shape[1]
    factor = np.linalg.qr(rows, mode="r")
    return factor if len(factor) == size else np.vstack([factor, np.zeros((size - len(factor), size))])


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fit to all ``vectors``, which must have finite entries and equal lengths (see ``usable_vectors``).

    Only sums and one triangular factor, whose sizes follow from the length of a vector, reach the driver.  Components of no
    variance are left out, so there may be fewer than ``components``; without rows there are none.  Whole-numbered
    vectors (``array<bigint>``) are summed without rounding.
    """
    whole = isinstance(vectors.schema[vector_col].dataType, ArrayType) and isinstance(vectors.schema[vector_col].dataType.elementType, IntegralType)
    kind = "bigint" if whole else "double"
    column = vectors.select(F.col(vector_col).cast(f"array<{kind}>").alias("x"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, None
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0))
                count, sums = count + len(rows), rows.sum(axis=0) + (0 if sums is None else sums)
        if count:
            yield pa.record_batch([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums), pa.array([count] * len(sums), pa.int64())], names=["place", "total", "n"])

    totals = column.mapInArrow(add, f"place int, total {kind}, n bigint").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").collect()
    if not totals:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    count, sums = totals[0].n, [r.total for r in totals]
    near = np.array([s // count if whole else s / count for s in sums])
    rest = np.array([(s % count) / count if whole else 0.0 for s in sums])
    size = len(sums)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, size))
        for batch in batches:
            rows = _matrix(batch.column(0)) if batch.num_rows else np.zeros((0, size))
            for at in range(0, len(rows), BLOCK_ROWS):
                factor = _triangle(np.vstack([factor, _centred(rows[at:at + BLOCK_ROWS], (near, rest))]))
        if len(factor):
            yield pa.record_batch([pa.array([task_number()], pa.int64()), pa.array([factor.tobytes()])], names=["part", "factor"])

    def combine(key: tuple, table: pa.Table) -> pa.Table:
        factor = np.zeros((0, size))
        for other in table.column("factor").to_pylist():
            factor = _triangle(np.vstack([factor, np.frombuffer(other).reshape(size, size)]))
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "factor": pa.array([factor.tobytes()])})

    factors = stored(column.mapInArrow(reduce_rows, "part bigint, factor binary"), "triangular-factors")
    while factors.count() > 1:
        grouped = factors.withColumn("part", F.floor(F.col("part") / GROUP)).groupBy("part")
        factors = stored(grouped.applyInArrow(combine, "part bigint, factor binary"), "triangular-factors")
    triangle = np.frombuffer(factors.first().factor).reshape(size, size)
    squares, directions = right_singular_vectors(triangle, components)
    return Whitening(count, sums, near + rest, directions.T, squares[:directions.shape[1]] / count, float(np.sum(triangle**2)) / count)


def whiten(vectors: DataFrame, fitted: Whitening, vector_col: str = "embedding", into: str = "whitened") -> DataFrame:
    """Add the whitened components of every vector as ``into`` (replacing a column of that name)."""
    scaled = fitted.directions / np.sqrt(fitted.variances)[:, None] if len(fitted.variances) else fitted.directions
    near = np.round(fitted.mean)
    rest = np.array([float((s - int(m) * fitted.count) / fitted.count) for s, m in zip(fitted.sums, near, strict=True)])
    rows = vectors.drop(into)
    at = rows.columns.index(vector_col)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                new = _centred(_matrix(batch.column(at)), (near, rest)) @ scaled.T
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(new) + 1, dtype=np.int32) * new.shape[1]), pa.array(new.ravel()))
                yield pa.record_batch([*batch.columns, lists], names=[*batch.schema.names, into])

    return rows.mapInArrow(rotate, rows.withColumn(into, F.array().cast("array<double>")).schema)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity: the largest absolute difference of an entry."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, None
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0))
                rows = np.hstack([np.ones((len(rows), 1)), rows])
                count, total = count + len(rows), rows.T @ rows + (0 if total is None else total)
        if count:
            yield pa.record_batch([pa.array(np.arange(total.size, dtype=np.int64)), pa.array(total.ravel())], names=["place", "total"])

    sums = whitened.select(column).mapInArrow(moments, "place bigint, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    if len(sums) < 2:
        return 0.0
    total = np.array([r.total for r in sums])
    total = total.reshape(int(round(len(total)**0.5)), -1) / total[0]
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(total) - 1)).max())

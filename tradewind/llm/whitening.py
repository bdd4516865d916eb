"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

Entries are first rounded down to whole steps, so their sums are exact and don't
depend on how the table is dealt out.  Sums and centred products are gathered per
partition; only the covariance matrix, whose size depends on the vector length
alone, is taken to the driver, where contour integration finds its eigenvectors.

Which vectors count: not null, not empty, every entry a finite number below 2^40, and
of the length that most such vectors have (on a tie, the longer one).  Others are left
out.  Equal ids and equal vectors are rows like any other.  A table without variance
has no components; one with less than the wanted number of independent dimensions
has as many components as dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.eigenpairs import largest_eigenpairs

LARGEST_ENTRY = 2.0 ** 40
_LONG = (1 << 63) - 1


@dataclass(frozen=True)
class Steps:
    """How entries become whole numbers: ``floor(scale * entry) + offset``."""
    scale: int = 64
    offset: int = 1_000_000

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """One row of whole steps per vector; all have one length."""
        if len(vectors) == 0:
            return np.empty((0, 1), np.int64)
        entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return np.floor(entries * self.scale).astype(np.int64).reshape(len(vectors), -1) + self.offset


@dataclass(frozen=True)
class Whitening:
    """A fitted projection; ``explained`` is each component's share of the whole variance."""
    rows: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """``steps - sums / rows``; whole parts are subtracted first, so no digits are lost."""
        whole = np.array([s // self.rows for s in self.sums], np.int64)
        rest = np.array([s % self.rows / self.rows for s in self.sums])
        return (steps - whole) - rest

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Exact ``sum((rows * steps - sums)^2)`` per vector; null where a long can't hold it."""
        largest = np.abs(self.centred(steps)).max(initial=0) * self.rows
        if largest ** 2 * len(self.sums) < 2.0 ** 62 and steps.max(initial=0) * float(self.rows) < 2.0 ** 62:
            off = steps * self.rows - np.array(self.sums, np.int64)
            return (off * off).sum(axis=1).tolist()
        exact = [sum((self.rows * x - s) ** 2 for x, s in zip(row, self.sums)) for row in steps.tolist()]
        return [value if value <= _LONG else None for value in exact]


def _usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    vector = F.col(vector_col)
    # a comparison with NaN, which is larger than any number, fails too
    return vectors.filter(vector.isNotNull() & F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST_ENTRY, F.lit(False)))
                          & (F.size(vector) > 0))


def _column_sums(vectors: DataFrame, steps: Steps) -> list[int]:
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: list[int] = []
        for batch in batches:
            # a batch has too few rows for its sums to overflow
            sums = steps.matrix(batch.column(0)).sum(axis=0).tolist() if batch.num_rows else []
            totals = [a + b for a, b in zip(totals, sums)] if totals and sums else totals or sums
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(totals)), pa.int32()), pa.array([Decimal(t) for t in totals], pa.decimal128(38, 0))],
            ["dimension", "total"])

    sums = vectors.mapInArrow(per_partition, "dimension int, total decimal(38,0)").groupBy("dimension").agg(F.sum("total"))
    return [int(total) for _, total in sorted(map(tuple, sums.collect()))]


def _covariance(vectors: DataFrame, steps: Steps, fitted: Whitening) -> np.ndarray:
    """Covariance of the centred vectors after ``fitted.projection``."""
    size = fitted.projection.shape[1]
    upper = np.triu_indices(size)

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                part = fitted.centred(steps.matrix(batch.column(0))) @ fitted.projection
                total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), pa.array(total[upper])],
                                         ["i", "j", "product"])

    products = vectors.mapInArrow(per_partition, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product"))
    matrix = np.zeros((size, size))
    for i, j, product in products.collect():
        matrix[i, j] = matrix[j, i] = product / fitted.rows
    return matrix


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding",
           steps: Steps = Steps()) -> DataFrame:
    """``(id, n, deviation, whitened, explained, identity_error)`` per usable vector.

    ``whitened`` holds up to ``components`` values, by falling variance, and
    ``explained`` their shares of the whole variance.  ``n`` is the number of
    usable vectors and ``deviation`` the exact squared distance of ``n`` times the
    vector from the sum of all.  ``identity_error`` is measured on the result: the
    largest entry of its covariance minus the identity.
    """
    usable = _usable(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector")
    lengths = usable.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    length, rows = usual or (1, 0)
    usable = usable.filter(F.size("vector") == length)
    just_vectors = usable.select("vector")

    sums = _column_sums(just_vectors, steps) if rows else [0]
    centre = Whitening(max(rows, 1), sums, np.eye(length), np.empty(0))
    covariance = _covariance(just_vectors, steps, centre) if rows else np.zeros((1, 1))
    variances, directions = largest_eigenpairs(covariance, components)
    fitted = Whitening(centre.rows, sums, directions / np.sqrt(variances), variances / (np.trace(covariance) or 1))
    error = float(np.abs(_covariance(just_vectors, steps, fitted) - np.eye(len(variances))).max()) if len(variances) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = fitted.projection.shape[1]
        for batch in batches:
            matrix = steps.matrix(batch.column(1))
            values = fitted.centred(matrix) @ fitted.projection if batch.num_rows else np.empty((0, width))
            offsets = pa.array(np.arange(batch.num_rows + 1) * width, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(fitted.deviations(matrix), pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], ["id", "deviation", "whitened"])

    id_type = usable.schema["id"].dataType.simpleString()
    return usable.mapInArrow(project, f"id {id_type}, deviation long, whitened array<double>").select(
        F.col("id").alias(id_col), F.lit(rows).cast("long").alias("n"), "deviation", "whitened",
        F.lit(fitted.explained.tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))

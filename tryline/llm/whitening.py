"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors X are factored as QR without leaving the tasks. A pass sums
the Gram matrix of the rows, whose Cholesky factor R turns them into nearly
orthogonal rows X R^-1. The first pass adds a small shift, so that the factor
exists however close to singular X is; later passes repeat this on the rows made
so far, until they are orthogonal to rounding, and the factors multiply up to R.
The singular values and right vectors of R, a small matrix, are those of X: the
principal components, without ever squaring the condition number of X.

Entries are taken as whole multiples of 1/256 (``scale``), rounded down. Repeated
vectors count once in the fit. Sums of these integers are exact.

Odd input: rows whose vector is NULL or empty, or has a NULL or non-finite entry,
are left out; so are vectors not of the most common length (of equals the larger),
which lie in no common space. Repeated rows each give rows. Directions in which the
vectors don't vary have no component. A column of ``vectors`` named like one
of the results doesn't clash, as only the id and the vector are read. An empty
table, or one with a single distinct vector, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.llm.staging import Staging

EPSILON = np.finfo(float).eps
#: Rows turned into one matrix at a time.
TOGETHER = 4096
#: Tasks in which the tasks' sums meet before the last few reach the driver.
MEETING = 32
#: Passes are few, as each squares how far the rows are from orthogonal; this is far more than any data need.
MOST_PASSES = 10
#: Directions this much narrower than the widest are rounding, not variance.
NARROWEST = 1e-12


def matrices(batches: Iterator[pa.RecordBatch], column: str, together: int = TOGETHER) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches in slices, with the lists of ``column``, equally long, as a matrix."""
    for batch in batches:
        for start in range(0, len(batch), together):
            part = batch.slice(start, together)
            yield part, part[column].flatten().to_numpy().reshape(len(part), -1)


def summed(rows: DataFrame, column: str, of: Callable[[np.ndarray], np.ndarray], dtype: str) -> np.ndarray:
    """Sum over all rows of ``of(matrix)``, added up in tasks first."""

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from as_row(sum(of(matrix) for _, matrix in matrices(batches, column)))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from as_row(sum(np.frombuffer(made, dtype) for batch in batches for made in batch["part"].to_pylist()))

    def as_row(total: np.ndarray | int) -> Iterator[pa.RecordBatch]:
        if not isinstance(total, int):  # the sum of no matrices
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(dtype).tobytes()], pa.binary())], names=["part"])

    parts = rows.select(column).mapInArrow(in_task, "part binary").repartition(MEETING).mapInArrow(again, "part binary")
    return np.sum([np.frombuffer(row.part, dtype) for row in parts.collect()], axis=0)


def usable(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``x``, the entries as whole multiples of 1/``scale``."""
    entries = F.col("vector")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return (
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(entries.isNotNull() & (F.size(entries) > 0) & finite)
        .select("id", F.transform(entries, lambda c: F.floor(c * scale).cast("long")).alias("x"))
    )


def in_one_space(rows: DataFrame) -> DataFrame:
    """The vectors of the most common length, of equals the larger."""
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == (lengths.length if lengths else 0))


@dataclass
class Whitening:
    """Fitted components: rows of ``axes`` are unit vectors, with falling ``variances``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Centred rows along each component, divided by its deviation."""
        return (x - self.sums / self.n) @ (self.axes / np.sqrt(self.variances)[:, None]).T

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Squared distance of each row from the mean, times n squared, exactly."""
        apart = self.n * x - self.sums
        if float(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] < 2.0**62:
            return pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
        return pa.array([Decimal(sum(c * c for c in row)) for row in apart.tolist()], pa.decimal128(38, 0))


def orthogonal_factor(rows: DataFrame, centre: np.ndarray, n: int) -> np.ndarray:
    """R of the QR factorisation of the centred ``x`` in ``rows``."""
    width = len(centre)
    factor = np.eye(width)
    for step in range(MOST_PASSES):
        found = summed(rows, "x", lambda x, r=factor: gram(np.linalg.solve(r.T, (x - centre).T).T), "<f8").reshape(width, width)
        if step == 0:
            shift = 11 * (n * width + width * (width + 1)) * EPSILON * np.trace(found)
            found += max(shift, np.finfo(float).tiny) * np.eye(width)
        factor = upper_factor(found) @ factor
        # The Gram matrix of orthogonal rows equals its own square, directions without variance included.
        if step and np.abs(found @ found - found).max() < 1e-4:
            break
    return factor


def gram(rows: np.ndarray) -> np.ndarray:
    return rows.T @ rows


def upper_factor(gram: np.ndarray) -> np.ndarray:
    """Cholesky factor, with a small shift where rounding has made ``gram`` indefinite."""
    shift = 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * EPSILON * np.trace(gram))


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """Components of the vectors ``x`` in ``distinct``; None if they don't vary."""
    n = distinct.count()
    if n < 2:
        return None
    sums = summed(distinct, "x", lambda x: x.sum(axis=0), "<i8")
    _, widths, axes = np.linalg.svd(orthogonal_factor(distinct, sums / n, n))
    kept = np.flatnonzero(widths > NARROWEST * widths[0])[:components]
    return Whitening(n, sums, axes[kept], widths[kept] ** 2 / n, float((widths**2).sum() / n))


def whiten(
    vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per usable vector and ``component`` (1 varies most): ``whitened``, the
    component's share of all variance as ``explained``, the exact ``deviation`` (squared
    distance from the mean, times ``n`` squared), the number ``n`` of distinct vectors, and
    ``identity_error``, the most by which any covariance of the whitened fit list is off."""
    spark = vectors.sparkSession
    staging = Staging(spark, "whitening")
    rows = in_one_space(staging.write(usable(vectors, id_col, vector_col, scale)))
    distinct = staging.write(rows.select("x").distinct())
    fitted = fit(distinct, components)
    id_type = rows.schema["id"].dataType.simpleString()
    made = f"id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], made).withColumnRenamed("id", id_col)
    kept = len(fitted.axes)
    covariance = summed(distinct, "x", lambda x: gram(fitted.apply(x)), "<f8").reshape(kept, kept) / fitted.n
    error = float(np.abs(covariance - np.eye(kept)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in matrices(batches, "x"):
            each = np.repeat(np.arange(len(part)), kept)
            columns = {
                "id": part["id"].take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(part))),
                "n": pa.array(np.full(len(each), fitted.n)),
                "deviation": fitted.deviations(x).take(pa.array(each)),
                "whitened": pa.array(fitted.apply(x).ravel()),
                "explained": pa.array(np.tile(fitted.variances / fitted.total_variance, len(part))),
                "identity_error": pa.array(np.full(len(each), error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, made).withColumnRenamed("id", id_col)

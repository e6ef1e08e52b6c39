"""Whitening of embeddings: uncorrelated components of variance 1, by falling variance.

Spark sums up the distinct vectors. Vectors are integers and are centred before they are multiplied,
so all sums are exact and do not depend on the order of rows. Only sums of the size of the
covariance matrix reach the driver, which finds its components (:mod:`recallkit.llm.spectrum`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallkit.llm.spectrum import greatest_eigenpairs
from recallkit.operators.sizing import materialize

RESULT = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def is_usable(vector: Column) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], number: str) -> list:
    """The sums, in order of place, of the arrays that ``of_batch`` makes of all vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                new = of_batch(matrix(batch.column("x"))).ravel().astype(object)
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array([str(v) for v in total])], ["place", "value"])

    parts = vectors.mapInArrow(partial, "place long, value string")
    sums = parts.groupBy("place").agg(F.sum(F.col("value").cast(number)).alias("value")).collect()
    return [row["value"] for row in sorted(sums)]


def _squares(x: np.ndarray) -> np.ndarray:
    """The product of a matrix of integers, transposed, with itself, without rounding."""
    exact = float if int(np.abs(x).max()) ** 2 * len(x) < 2**53 else object
    return x.T.astype(exact) @ x.astype(exact)


def whiten(vectors: DataFrame, components: int = 16, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Every vector's coordinates on the components of greatest variance, each of variance 1.

    ``vector`` is an array of integers below 2 ** 49 in size. The components are fitted to the
    distinct vectors, so copies have no weight. Rows with a null vector or a null in it, and those shorter
    than the longest vector, take no part. A component without variance can't be whitened and
    is left out, so a table of equal vectors has no result. Rows with equal or null keys are kept.

    Returns for each row and component: the key, component (from 1), n (distinct vectors),
    deviation (the squared distance from the mean, times n squared), whitened, explained (the
    component's part of all variance) and identity_error, the greatest difference between the
    whitened vectors' covariance, measured on all of them, and the identity.
    """
    rows = vectors.select(vectors[key].cast("long").alias("id"), vectors[vector].cast("array<long>").alias("x"))
    rows = rows.where(F.forall("x", lambda c: c.isNotNull()))
    length = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.where(F.size("x") == length)
    fit = materialize(rows.select("x").distinct(), "distinct-vectors")
    nothing = rows.sparkSession.createDataFrame([], RESULT).withColumnRenamed("id", key)
    n = fit.count()
    if not n or not length:
        return nothing

    sums = [int(s) for s in _summed(fit, lambda x: x.sum(axis=0), "decimal(38,0)")]
    # Centred at the mean's whole part; what is left of the mean is taken off exactly.
    whole, rest = np.array([s // n for s in sums]), [s % n for s in sums]
    squares = [int(s) for s in _summed(fit, lambda x: _squares(x - whole), "decimal(38,0)")]
    covariance = np.array([(s * n - a * b) / n**2 for s, (a, b) in zip(squares, ((a, b) for a in rest for b in rest), strict=True)])
    covariance = covariance.reshape(length, length)
    variances, directions = greatest_eigenpairs(covariance, components)
    if not len(variances):
        return nothing
    scaled, fraction = directions / np.sqrt(variances), np.array(rest) / n
    explained = variances / np.trace(covariance)

    def whitened(x: np.ndarray) -> np.ndarray:
        return (x - whole - fraction) @ scaled

    def moments(x: np.ndarray) -> np.ndarray:
        found = whitened(x)
        return found.T @ found

    spread = np.array(_summed(fit, moments, "double")).reshape(len(variances), -1) / n
    error = float(np.abs(spread - np.eye(len(spread))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            if not len(x):
                continue
            apart = x - whole
            small = (int(np.abs(apart).max()) + 1) ** 2 * n**2 * length < 2**63
            distance = ((apart.astype(np.int64 if small else object) * n - np.array(rest, np.int64 if small else object)) ** 2).sum(axis=1)
            each, of_all = np.repeat(np.arange(len(x)), len(variances)), len(x) * len(variances)
            columns = [
                batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, len(variances) + 1, dtype=np.int32), len(x))), pa.array(np.full(of_all, n)),
                pa.array([Decimal(d) for d in distance.tolist()], pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(whitened(x).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(of_all, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, RESULT).withColumnRenamed("id", key)

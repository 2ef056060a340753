"""Whiten integer vectors: centre them, rotate them to their principal components and scale each to variance one.

Means and covariances are summed in Spark over each distinct vector once; the
components of the covariance come from contour integration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import read, saved
from triplake.llm.eigen import leading

COMPONENTS = 16
# Tasks that add up what all others found.
SUM_TASKS = 16


def _rows(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _total(vectors: DataFrame, size: int, each: Callable[[np.ndarray], np.ndarray], length: int,
           kind: type = float) -> np.ndarray:
    """The sum of ``each`` over all blocks of vectors.

    A task passes on its own sum as one row. These are summed again in a fixed
    number of tasks, so the driver gets no more of them on larger data.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, kind)
        for batch in batches:
            if len(batch):
                total += each(_rows(batch.column(0), size)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, kind)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_py(), kind)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    sums = (vectors.select("vector").mapInArrow(partial, "total binary").repartition(SUM_TASKS)
            .mapInArrow(add, "total binary").collect())
    return sum((np.frombuffer(row.total, kind) for row in sums), np.zeros(length, kind))


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: the number of distinct vectors, their sums, and one column for each component."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray  # each component's share of all variance
    identity_error: float  # largest difference of the whitened vectors' covariance from the identity
    padding: int = 0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened rows of ``vectors``. Means are taken off as whole numbers, so large offsets cost no digits."""
        return (self.n * vectors - self.sums) / self.n @ self.components / np.sqrt(self.variances)

    def padded(self, vector: str | Column = "vector") -> Column:
        vector = F.col(vector) if isinstance(vector, str) else vector
        missing = F.greatest(F.lit(len(self.sums)) - F.size(vector), F.lit(0))
        return F.slice(F.concat(vector, F.array_repeat(F.lit(self.padding).cast("long"), missing)), 1,
                       max(len(self.sums), 1))

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distances from the mean, times n squared, exactly; None beyond 63 bits."""
        rough = ((self.n * vectors.astype(float) - self.sums) ** 2).sum(axis=1)
        large = (rough > 2.0 ** 62) | (np.abs(vectors).max(axis=1, initial=0) * float(self.n) > 2.0 ** 62)
        out: list[int | None] = ((self.n * vectors - self.sums) ** 2).sum(axis=1).tolist()
        for i in np.flatnonzero(large).tolist():
            exact = sum((self.n * x - s) ** 2 for x, s in zip(vectors[i].tolist(), self.sums.tolist()))
            out[i] = exact if exact < 1 << 63 else None
        return out

    def placed(self, vector: str | Column = "vector") -> Column:
        """``deviation`` (see ``deviations``) and ``whitened``, an array with one value for each component."""
        @F.pandas_udf("deviation long, whitened array<double>")
        def each(vectors: pd.Series) -> pd.DataFrame:
            x = np.stack(vectors.to_list()) if len(vectors) else np.zeros((0, len(self.sums)), int)
            return pd.DataFrame({"deviation": pd.array(self.deviations(x), "Int64"), "whitened": list(self.apply(x))})

        return each(self.padded(vector))


def fit(vectors: DataFrame, components: int = COMPONENTS, padding: int = 0) -> Whitening:
    """The whitening of the distinct vectors in ``vector`` (arrays of longs without nulls).

    Shorter vectors count as filled up with ``padding``. Directions in which the
    vectors don't differ give no component, so there may be fewer than asked
    for: none if all vectors are equal or there are no rows. Null vectors are
    left out. The driver holds one matrix as wide as a vector is long.
    """
    vectors = vectors.filter("vector IS NOT NULL").select("vector")
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    empty = Whitening(0, np.zeros(size, np.int64), np.zeros((size, 0)), np.zeros(0), np.zeros(0), 0.0, padding)
    if not size:
        return empty
    distinct = saved(vectors.select(empty.padded().alias("vector")).distinct())
    n = distinct.count()
    sums = _total(distinct, size, lambda x: x.sum(axis=0), size, int)

    def squares(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return centred.T @ centred

    covariance = _total(distinct, size, squares, size * size).reshape(size, size) / n
    variances, found = leading((covariance + covariance.T) / 2, components)
    made = Whitening(n, sums, found, variances, variances / max(np.trace(covariance), 1e-300), 0.0, padding)
    if not len(variances):
        return made

    def check(x: np.ndarray) -> np.ndarray:
        white = made.apply(x)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    k = len(variances)
    sums_white = _total(distinct, size, check, (k + 1) * k).reshape(k + 1, k) / n
    error = np.abs(sums_white[:k] - np.outer(sums_white[k], sums_white[k]) - np.eye(k)).max()
    return Whitening(n, sums, found, variances, made.explained, float(error), padding)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 16 whitened components of every embedding, entries taken in steps of 1/64.

    One row for each embedding and component. Embeddings that are null or hold
    null, infinite or undefined entries are left out; repeated rows are kept.
    """
    offset = 1_000_000
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    vectors = read(spark, data_dir, "embeddings").filter("embedding IS NOT NULL").filter(finite).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + offset).alias("vector"))
    model = fit(vectors, padding=offset)
    rows = vectors.select("vec_id", model.placed().alias("placed")).select(
        "vec_id", "placed.deviation", F.posexplode("placed.whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                       "deviation", "whitened",
                       F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("at")).alias("explained"),
                       F.lit(model.identity_error).alias("identity_error"))

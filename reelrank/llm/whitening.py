"""Whitened principal components of a table of vectors.

One pass over the table sums the vectors, a second one the products of their
differences from the mean.  Centring before multiplying keeps all digits even
where the mean is large against the spread.  Both sums are as large as the vectors
are long, however many there are, so the eigenvectors are found on the driver and
go with the projection to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.symmetric_eigen import leading_eigenpairs

#: Directions with less than this share of all variance are noise of rounding, and have no whitened component.
LEAST_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """What was learned from ``n`` vectors: their sums, and the leading components with their variances."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n


def complete_vectors(table: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is there, without null, NaN or infinite entries.

    Vectors of another length than most (the greater length at a tie) can't be
    compared with the others and are left out too, as are empty ones.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    complete = table.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    lengths = complete.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return complete.where(F.size(column) == (lengths["length"] if lengths else 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A batch of vectors of equal length as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1)


def _summed(vectors: DataFrame, column: str, partial: Callable[[np.ndarray], np.ndarray]) -> tuple[int, np.ndarray]:
    """The number of vectors and the sum of ``partial`` (a matrix) over all batches; each task sends one matrix."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            if batch.num_rows:
                part = partial(_matrix(batch.column(0)))
                n, total = n + batch.num_rows, part if total is None else total + part
        if n:
            yield pa.record_batch({"n": pa.array([n if i == 0 else 0 for i in range(len(total))], pa.int64()),
                                   "i": pa.array(range(len(total)), pa.int32()),
                                   "part": pa.array(total.tolist(), pa.list_(pa.float64()))})
    rows = (vectors.select(column).mapInArrow(sums, "n long, i int, part array<double>")
            .select("n", "i", F.posexplode("part").alias("j", "value"))
            .groupBy("i", "j").agg(F.sum("value").alias("value"), F.sum("n").alias("n")).orderBy("i", "j").collect())
    if not rows:
        return 0, np.zeros((0, 0))
    return rows[0]["n"], np.array([row["value"] for row in rows]).reshape(rows[-1]["i"] + 1, -1)


def covariance(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """``n``, the sums and the covariance (divisor n) of vectors of equal length."""
    n, sums = _summed(vectors, column, lambda x: x.sum(axis=0, keepdims=True))
    if not n:
        return 0, np.zeros(0), np.zeros((0, 0))
    mean = sums[0] / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred
    return n, sums[0], _summed(vectors, column, products)[1] / n


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """The leading ``components``, by falling variance, of vectors of equal length.

    There are fewer if the vectors are shorter or vary in fewer directions, and
    none for equal vectors or an empty table.
    """
    n, sums, products = covariance(vectors, column)
    total = float(np.trace(products))
    if not total > 0:
        return Whitening(n, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    variances, directions = leading_eigenpairs(products, components)
    real = variances > LEAST_VARIANCE * total
    return Whitening(n, sums, variances[real], directions[:, real], total)


def whiten(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """All columns of ``vectors``, with the vector replaced by its whitened components.

    Over the vectors that were fitted, these have mean 0, variance 1 and no correlation.
    """
    scaled, mean = fitted.components / np.sqrt(fitted.variances), fitted.mean

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = batch.schema.get_field_index(column)
                values = (_matrix(batch.column(at)) - mean) @ scaled
                ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                arrays = batch.columns
                arrays[at] = pa.ListArray.from_arrays(ends, values.ravel())
                yield pa.RecordBatch.from_arrays(arrays, batch.schema.names)
    schema = ", ".join(f"`{name}` {'array<double>' if name == column else kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(project, schema)

"""Whitening vectors: components that are uncorrelated and vary equally.

The centred rows are made orthogonal by Cholesky factors of their Gram matrix,
one pass over the data each.  The first factor is shifted, so that nearly
dependent dimensions don't break it, and the following ones mend what the shift
and rounding left.  The product R of the factors is small; its singular values
and vectors are those of all centred rows, at full precision, as no covariance
is ever decomposed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.vector_search import usable
from riskframe.session import ship_package

#: Components kept, those of the largest variance.
COMPONENTS = 32
#: Passes over the rows that may add a factor; three reach full precision unless dimensions depend on each other.
PASSES = 5
#: A singular value below this share of the largest is rounding, not variance.
RELATIVE_ZERO = 1e-9


@dataclass
class Whitening:
    """Centre and components of fixed-point vectors."""

    rows: int
    sums: np.ndarray
    #: One column per component, divided by its standard deviation.
    projection: np.ndarray
    #: Each component's share of the whole variance.
    explained: np.ndarray
    #: The largest entry by which the covariance of the whitened rows differs from the identity.
    identity_error: float


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = COMPONENTS) -> Whitening:
    """Fits the components of all vectors, which hold whole numbers (``array<long>``) of one length.

    Whole numbers make the sums exact.  Directions without variance get no
    component, so constant or dependent dimensions and few rows give fewer
    components; an empty table gives none.  Null rows are ignored.  What leaves
    the executors are one matrix per task, summed by Spark.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(column).alias("vector")).where("vector is not null")
    n = rows.count()
    sums = np.array(_total(rows, lambda m: m.sum(axis=0), "long"), np.int64)
    size = len(sums)
    factors: list[np.ndarray] = []
    for _ in range(PASSES if n else 0):
        gram = _gram(rows, n, sums, lambda y: _orthogonal(y, factors))
        if np.abs(gram - np.eye(size)).max() < 1e-14 * size:
            break
        shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
        factors.append(_factor(gram, shift if not factors else 0.0, shift))
    whole = np.eye(size)
    for factor in factors:
        whole = factor @ whole
    _, spread, directions = np.linalg.svd(whole) if n else (None, np.zeros(0), np.zeros((0, 0)))
    kept = spread[:components] > RELATIVE_ZERO * max(spread.max(initial=0), 1e-300)
    directions = directions[:len(kept)][kept].T
    if directions.size:
        directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])])
    deviation = spread[:len(kept)][kept] / np.sqrt(max(n, 1))
    projection = directions / deviation
    error = np.abs(_gram(rows, n, sums, lambda y: y @ projection) / n - np.eye(len(deviation))).max() if len(deviation) else 0.0
    return Whitening(n, sums, projection, deviation ** 2 * n / max((spread ** 2).sum(), 1e-300), float(error))


def _factor(gram: np.ndarray, shift: float, safe_shift: float) -> np.ndarray:
    """The upper Cholesky factor, shifted where rounding makes the matrix indefinite."""
    try:
        return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(gram + max(safe_shift, 1e-300) * np.eye(len(gram))).T


def _orthogonal(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(matrix: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean; the difference is taken in whole numbers, so nothing cancels."""
    return (n * matrix - sums) / n


def _gram(rows: DataFrame, n: int, sums: np.ndarray, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def product(matrix: np.ndarray) -> np.ndarray:
        changed = change(_centred(matrix, n, sums))
        return (changed.T @ changed).ravel()

    total = np.array(_total(rows, product, "double"))
    return total.reshape(int(len(total) ** 0.5), -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all rows of what ``part`` makes of a batch, an array of the same length for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total]})

    sums = rows.mapInArrow(run, f"total array<{kind}>").select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("total"))
    return [r.total for r in sums.orderBy("pos").collect()]


def add_whitened(vectors: DataFrame, fitted: Whitening, column: str = "vector") -> DataFrame:
    """Adds ``whitened``, the vector's components, and ``deviation``, its exact squared distance from the centre times ``rows`` squared.

    Null vectors get null in both; ``deviation`` is also null where 64 bits can't
    hold it.  Columns of those names are replaced, other columns stay.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.drop("whitened", "deviation")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column_in = batch.column(column)
            there = np.flatnonzero(column_in.is_valid().to_numpy(zero_copy_only=False))
            out: list = [None] * batch.num_rows
            far: list = [None] * batch.num_rows
            if len(there):
                matrix = _matrix(column_in.drop_null())
                apart = fitted.rows * matrix - fitted.sums
                exact, about = (apart * apart).sum(axis=1), (apart.astype(float) ** 2).sum(axis=1)
                for i, values, d, a in zip(there, _centred(matrix, fitted.rows, fitted.sums) @ fitted.projection, exact, about):
                    out[i], far[i] = values, int(d) if a < 2.0 ** 63 else None
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.float64())), pa.array(far, pa.int64())],
                                             [*batch.schema.names, "whitened", "deviation"])

    schema = rows.withColumns({"whitened": F.lit(None).cast("array<double>"), "deviation": F.lit(None).cast("long")}).schema
    return rows.mapInArrow(run, schema)


def fixed_point(vectors: DataFrame, column: str, scale: int, offset: int) -> DataFrame:
    """The rows whose vector can be written as whole numbers ``floor(scale * entry) + offset``, with that as ``vector``.

    Left out are vectors that are null or empty, hold null or non-finite entries
    or entries that leave 64 bits, or have another length than most.
    """
    fits = F.forall(column, lambda c: F.abs(c.cast("double")) < 2.0 ** 62 / scale)
    rows = vectors.where(usable(column) & fits)
    lengths = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    whole = F.transform(column, lambda c: F.floor(c.cast("double") * scale) + offset)
    return rows.where(F.size(column) == (lengths[0].length if lengths else 0)).withColumn("vector", whole)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened components, one row each, with how well the components fit."""
    rows = fixed_point(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "embedding", 64, 1_000_000).select("vec_id", "vector")
    fitted = fit_whitening(rows)
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained]).cast("array<double>")
    long = add_whitened(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return long.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))

"""Finding nearest vectors by counting collisions in one-dimensional projections.

Vectors are projected on some random directions, and each projection is kept as
a sorted array.  A query opens a window around its own place in every array; a
vector that lies in enough of the windows is compared exactly.  The windows
widen (virtual rehashing, as the arrays stay the same) until they are as wide as
the distance of the last neighbour asked for: by then, they have caught any
nearer vector with the wanted probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import ship_package

#: Neighbours of each query.
NEIGHBOURS = 20
#: Vectors and queries, about, that one task compares at once.
VECTORS_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 8_192
#: Queries whose collision counts are held at once.
QUERIES_AT_ONCE = 256


@dataclass(frozen=True)
class Windows:
    """Number of sorted arrays, half the window's width for a distance of 1, and the chance to catch a vector at that distance."""

    arrays: int = 32
    width: float = 1.0
    recall: float = 0.97

    def collisions(self) -> int:
        """The most windows that a vector at the distance searched lies in with probability ``recall``."""
        p, chance = erf(self.width / sqrt(2)), 0.0
        for least in range(self.arrays, 0, -1):
            chance += comb(self.arrays, least) * p ** least * (1 - p) ** (self.arrays - least)
            if chance >= self.recall:
                return least
        return 1


def usable(vector: str | Column) -> Column:
    """True for vectors that hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, windows: Windows = Windows(),
                    per_block: int = VECTORS_PER_BLOCK, queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, except the one of the query's own id.

    Both tables hold ``id`` and ``vector``.  The result has ``query_id``, ``rank``
    (from 1), ``id`` and ``score``, the inner product in double precision; equal
    scores go by id.  Queries with fewer than ``k`` others get them all.

    Vectors that are null, empty or zero, or hold null or non-finite entries take
    no part, on either side; only vectors of one length are compared.  A row that
    is repeated counts each time.  Other columns are ignored.

    Every block of queries meets every block of vectors in a task of its own,
    which returns its best ``k``, so no task grows with the tables.
    """
    ship_package(vectors.sparkSession)
    kept = lambda df: df.select("id", "vector").where(usable("vector") & F.exists("vector", lambda x: x != 0))
    vectors, queries = kept(vectors), kept(queries)
    blocks, groups = vectors.count() // per_block + 1, queries.count() // queries_per_block + 1
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["block", "group", "length"]
    # more partitions than pairs of blocks, so that few pairs share one
    cut = lambda df: df.withColumn("length", F.size("vector")).repartition(3 * blocks * groups, *keys).groupBy(*keys)
    left = cut(vectors.withColumn("block", part(blocks)).withColumn("group", every(groups)))
    right = cut(queries.withColumn("group", part(groups)).withColumn("block", every(blocks)))

    def search(these: pa.Table, asked: pa.Table) -> pa.Table:
        if not these.num_rows or not asked.num_rows:
            return _FOUND.empty_table()
        found = search_block(*_matrix(these), *_matrix(asked), k, windows)
        return pa.table(dict(zip(("query_id", "id", "score"), found)), schema=_FOUND)

    found = left.cogroup(right).applyInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


_FOUND = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows.column("vector").combine_chunks()
    flat = values.flatten() if isinstance(values, pa.ListArray) else pa.concat_arrays([c.flatten() for c in values.chunks])
    return rows.column("id").to_numpy(), flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows.num_rows, -1)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 windows: Windows = Windows()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, id and inner product of the ``k`` best vectors of a block for each query."""
    # with one more entry all vectors are equally long, so the largest inner product is the least distance
    lengths = np.einsum("ij,ij->i", vectors, vectors)
    longest = lengths.max()
    directions = np.random.default_rng(0).standard_normal((vectors.shape[1] + 1, windows.arrays))
    places = vectors @ directions[:-1] + np.sqrt(longest - lengths)[:, None] * directions[-1]
    order = np.argsort(places, axis=0).T
    arrays = np.take_along_axis(places.T, order, axis=1)
    out = []
    for at in range(0, len(query_ids), QUERIES_AT_ONCE):
        some = slice(at, at + QUERIES_AT_ONCE)
        out += _search(ids, vectors, longest, arrays, order, query_ids[some], queries[some], (queries[some] @ directions[:-1]).T, k, windows)
    return tuple(np.concatenate(parts) for parts in zip(*out))


def _search(ids, vectors, longest, arrays, order, query_ids, queries, places, k, windows):
    least = windows.collisions()
    counts = np.zeros((len(queries), len(ids)), np.int16)
    scores = np.full((len(queries), len(ids)), np.nan)
    reach = longest + np.einsum("ij,ij->i", queries, queries)
    radius = np.sqrt(reach) / 16
    low = np.array([np.searchsorted(a, p) for a, p in zip(arrays, places)])
    high, found = low.copy(), {}
    left = np.arange(len(queries))
    while len(left):
        wide = radius[left] * windows.width
        lower = np.array([np.searchsorted(a, p[left] - wide) for a, p in zip(arrays, places)])
        upper = np.array([np.searchsorted(a, p[left] + wide, side="right") for a, p in zip(arrays, places)])
        more = []
        for i, q in enumerate(left):
            new = [o[a:b] for o, a, b in zip(order, lower[:, i], low[:, q])] + [o[a:b] for o, a, b in zip(order, high[:, q], upper[:, i])]
            counts[q] += np.bincount(np.concatenate(new), minlength=len(ids)).astype(np.int16)
            low[:, q], high[:, q] = lower[:, i], upper[:, i]
            fresh = np.flatnonzero((counts[q] >= least) & np.isnan(scores[q]))
            scores[q, fresh] = vectors[fresh] @ queries[q]
            seen = np.flatnonzero(~np.isnan(scores[q]))
            others = seen[ids[seen] != query_ids[q]]
            kth = np.partition(scores[q, others], len(others) - k)[len(others) - k] if len(others) >= k else -np.inf
            distance = np.sqrt(max(reach[q] - 2 * kth, 0))
            if distance <= radius[q] or len(seen) == len(ids):
                found[q] = _best(ids, vectors, query_ids[q], queries[q], others[scores[q, others] >= kth - 1e-9 * reach[q]], k)
            else:
                radius[q] = min(2 * radius[q], distance)
                more.append(q)
        left = np.array(more, int)
    return list(found.values())


def _best(ids, vectors, query_id, query, rows, k):
    """The best of a few candidates; row sums give equal vectors equal scores wherever they stand."""
    scores = (vectors[rows] * query).sum(axis=1)
    top = np.lexsort((ids[rows], -scores))[:k]
    return np.full(len(top), query_id), ids[rows][top], scores[top]


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest embeddings of each one whose ``vec_id`` is divisible by ``every``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_vectors(vectors, vectors.where(F.col("id") % every == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")

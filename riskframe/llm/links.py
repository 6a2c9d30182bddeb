"""Links between near rows of sorted buckets, and the connected groups that links make."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links from a row to earlier ones of its bucket; others are left to a later comparison.
NEIGHBOURS = 4
#: Earlier rows that a row is held against to find those others; in larger buckets all rows are left.
SCANNED = 1000


def _near(key: np.ndarray, order: np.ndarray, most: np.ndarray, scanned: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of row numbers, each row with the nearest earlier ones of its bucket and the first, and which rows are in further pairs."""
    n = len(key)
    left, right, left_over = [], [], np.arange(n)
    hits, more, d = np.zeros(n, np.int8), np.zeros(n, bool), 1
    while len(left_over := left_over[left_over >= d]):
        left_over = left_over[key[left_over] == key[left_over - d]]
        if d > scanned:
            full = hits[left_over] >= NEIGHBOURS
            more |= np.isin(key, key[left_over[full]]) if full.any() else False
            left_over = left_over[~full]
        near = left_over[np.bitwise_count(order[left_over] ^ order[left_over - d]) <= np.maximum(most[left_over], most[left_over - d])]
        full = hits[near] >= NEIGHBOURS
        more[near[full]] = more[near[full] - d] = True
        near = near[~full]
        left.append(near)
        right.append(near - d)
        hits[near] += 1
        d += 1
    new = np.r_[True, key[1:] != key[:-1]]
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    far = np.flatnonzero(np.arange(n) - first > NEIGHBOURS)
    far = far[np.bitwise_count(order[far] ^ order[first[far]]) <= np.maximum(most[far], most[first[far]])]
    return np.concatenate([*left, far]), np.concatenate([*right, first[far]]), more


def bucket_links(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of nodes that stand near each other in a bucket, and the rows that may be in further pairs.

    ``rows`` has ``key`` (the bucket), ``order`` (64 bits) and ``node``, all long,
    and ``most``, the bits in which the ``order`` of a near row may differ; of two
    rows the larger number counts.
    Rows are sorted by key and order, so a bucket of any size may spread over
    several tasks.  Each row is paired with the nearest earlier rows of its
    bucket, and with the first one, if they are near.  The number of pairs, distinct ``a`` < ``b``, grows with
    the rows, not with the square of a bucket.

    The second result has the rows that are in pairs beyond those, and all rows
    of buckets that may go on in another task.
    """
    ordered = rows.repartitionByRange("key", "order", "node").sortWithinPartitions("key", "order", "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        key, order, node, most = (table[c].to_numpy() for c in ("key", "order", "node", "most"))
        a, b, more = _near(key, order.view(np.uint64), most, SCANNED)
        a, b = node[a], node[b]
        crowded = np.flatnonzero(more | (key == key[0]) | (key == key[-1]))
        edge = np.unique(np.searchsorted(key, key[[0, -1]]))
        yield pa.RecordBatch.from_pydict({
            "kind": np.repeat(np.array(["pair", "edge", "crowd"]), [len(a), len(edge), len(crowded)]),
            "key": np.r_[np.zeros(len(a), np.int64), key[edge], key[crowded]],
            "a": np.r_[np.minimum(a, b), node[edge], node[crowded]], "b": np.r_[np.maximum(a, b), node[edge], order[crowded]]})

    found = ordered.mapInArrow(run, "kind string, key long, a long, b long").checkpoint()
    edges = found.where("kind = 'edge'").select("key", "a")
    first = edges.groupBy("key").agg(F.min("a").alias("b"), F.count("*").alias("parts")).where("parts > 1")
    across = edges.join(first, "key").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = found.where("kind = 'pair'").select("a", "b").unionByName(across).where("a != b").distinct()
    return pairs, found.where("kind = 'crowd'").select("key", F.col("a").alias("node"), F.col("b").alias("order"))


def bucket_pairs(rows: DataFrame, most: int = NEIGHBOURS + 1) -> DataFrame:
    """All pairs of nodes that share a small bucket, and links that tie the nodes of each larger one together.

    ``rows`` has ``key`` (the bucket) and ``node``, both long.  Returns distinct
    ``a`` < ``b`` and ``crowded``: false for the pairs of buckets of up to
    ``most`` rows, true for links from the rows of a larger bucket to its first
    one.  A bucket that ends or begins a task counts as large, as it may go on
    in another task.
    """
    ordered = rows.repartitionByRange("key", "node").sortWithinPartitions("key", "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        key, node = table["key"].to_numpy(), table["node"].to_numpy()
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        size = np.diff(np.r_[starts, len(key)])
        large = size > most
        large[[0, -1]] = True
        place, crowded = np.arange(len(key)) - np.repeat(starts, size), np.repeat(large, size)
        tied = np.flatnonzero(crowded & (place > 0))
        later = [np.flatnonzero(~crowded & (place >= d)) for d in range(1, most)]
        a = np.concatenate([node[tied - place[tied]], *(node[at - d] for d, at in enumerate(later, 1))])
        b = np.concatenate([node[tied], *(node[at] for at in later)])
        edge = np.unique(starts[[0, -1]])
        yield pa.RecordBatch.from_pydict({
            "key": np.r_[np.zeros(len(a), np.int64), key[edge]], "a": np.r_[a, node[edge]], "b": np.r_[b, node[edge]],
            "crowded": np.r_[np.arange(len(a)) < len(tied), np.ones(len(edge), bool)], "edge": np.arange(len(a) + len(edge)) >= len(a)})

    found = ordered.mapInArrow(run, "key long, a long, b long, crowded boolean, edge boolean").checkpoint()
    edges = found.where("edge").select("key", "a")
    first = edges.groupBy("key").agg(F.min("a").alias("b"), F.count("*").alias("parts")).where("parts > 1")
    across = edges.join(first, "key").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.lit(True).alias("crowded"))
    return found.where("not edge").select("a", "b", "crowded").unionByName(across).where("a != b").distinct()


def components(same: np.ndarray) -> np.ndarray:
    """The smallest row number that each row of a symmetric link matrix is connected to."""
    label = np.arange(len(same))
    while True:
        least = np.minimum(label, np.where(same, label, len(label)).min(axis=1, initial=len(label)))
        least = least[least]
        if np.array_equal(least, label):
            return label
        label = least


def connected_groups(links: DataFrame) -> DataFrame:
    """The connected group of each linked node: ``node``, ``group`` (the smallest node in it).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The number
    of links never grows, and the steps needed grow with the logarithm of a
    chain's length.  Each round is written to the session's checkpoint folder.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("least"))
        handed = edges.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = least.select("u", F.col("least").alias("v")).unionByName(handed).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("group")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("group")).distinct())
        before = now

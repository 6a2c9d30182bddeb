"""Joining documents whose sets of word n-grams are alike, by prefixes of MinHash signatures.

Each of several trees has MinHash values of its own.  The matched prefix has one
depth for all texts, the longest at which the trees together reach the target
recall; texts that share it in some tree are candidates, and are verified on
their full sets.  Pairs from small subtrees are
verified one by one.  Large subtrees that share texts form a crowd, whose texts
are compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm import tokens
from riskframe.llm.links import bucket_pairs, components, connected_groups
from riskframe.session import ensure_checkpoint_dir, ship_package

#: Consecutive words of an n-gram.
SHINGLE = 5
#: Least share of n-grams in common.
SIMILARITY = 0.8
#: Trees of the forest, and the share of similar pairs that must meet in one of them.
TREES, RECALL = 20, 0.9999
#: Texts, and n-grams of all of them, that a block of a large group holds, about.
BLOCK_TEXTS, BLOCK_NGRAMS = 500, 1_000_000

_LAST = (1 << 63) - 1
#: N-grams compared at once, as columns of a matrix.
_COLUMNS = 4096


def prefix_depth(similarity: float, trees: int, recall: float) -> int:
    """The longest prefix at which similar texts still meet in some tree with the wanted probability."""
    depth = 1
    while 1 - (1 - similarity ** (depth + 1)) ** trees >= recall:
        depth += 1
    return depth


def join_similar(docs: DataFrame, similarity: float = SIMILARITY, trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """Per document the group of near copies it belongs to.

    Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` among all texts that
    links connect), ``n_links`` (texts, other than its own, verified to be
    similar) and ``n_copies`` (documents with the same n-grams, itself included).
    All candidates are compared, in groups of any size.

    Texts of fewer than five words have one n-gram of all words.  Null texts and
    texts without words are like no other.  Documents without a ``doc_id`` come
    last.  Repeated rows are returned each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), "text")
    signed = rows.mapInArrow(_sign(trees, prefix_depth(similarity, trees, recall)), "doc long, node long, size long, keys array<long>").checkpoint()
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("doc").alias("doc"), F.count("*").alias("n_copies"), F.first("size").alias("size"), F.first("keys").alias("keys"))
    candidates = bucket_pairs(nodes.select(F.explode("keys").alias("key"), "node")).checkpoint()
    reps = nodes.select("node", "doc", "size").checkpoint()
    crowds = connected_groups(candidates.where("crowded").select("a", "b")).withColumnRenamed("group", "crowd")
    alike = _compare_crowds(crowds.join(reps, "node"), rows, similarity).checkpoint()

    pairs = (candidates.where("not crowded")
             .join(crowds.select(F.col("node").alias("a"), F.col("crowd").alias("crowd_a")), "a", "left")
             .join(crowds.select(F.col("node").alias("b"), F.col("crowd").alias("crowd_b")), "b", "left")
             .where("crowd_a is null or crowd_b is null or crowd_a != crowd_b"))
    placed = (pairs.join(reps.select(F.col("node").alias("a"), F.col("doc").alias("doc_a")), "a")
              .join(reps.select(F.col("node").alias("b"), F.col("doc").alias("doc_b")), "b"))
    with_a = placed.join(rows.select(F.col("doc").alias("doc_a"), F.col("text").alias("text_a")), "doc_a")
    with_both = with_a.join(rows.select(F.col("doc").alias("doc_b"), F.col("text").alias("text_b")), "doc_b")
    links = with_both.select("a", "b", "text_a", "text_b").mapInArrow(_verify(similarity), "a long, b long").distinct().checkpoint()

    groups = connected_groups(links.unionByName(alike.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.lit(1).cast("long").alias("n"))
    counts = ends.unionByName(alike.select("node", "n")).groupBy("node").agg(F.sum("n").alias("n_links"))
    known = reps.join(groups, "node", "left").join(counts, "node", "left").withColumn("group", F.coalesce("group", "node"))
    smallest = known.groupBy("group").agg(F.min("doc").alias("class"))
    classes = known.join(smallest, "group").join(nodes.select("node", "n_copies"), "node").select("node", "class", "n_links", "n_copies")
    real = lambda c: F.when(F.col(c) != _LAST, F.col(c))
    return signed.select("doc", "node").join(classes, "node", "left").select(
        real("doc").alias("doc_id"), F.coalesce(real("class"), real("doc")).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"))


def _compare_crowds(members: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """Compares all texts of each crowd: ``node``, ``n`` (similar texts) and ``root`` (a text it is connected to).

    Similar sets differ in size by the factor ``similarity`` at most.  So a crowd
    is cut into classes of sizes, each class into blocks, and a block meets only
    those of its own class and of the classes beside it.  Each two blocks that
    meet are one piece of work, which yields a row per text and never its pairs.
    A text may have several rows, one for each piece in which it has links.
    """
    width = max(-math.log(similarity), 1e-3) * (1 + 1e-6)
    classed = members.withColumn("class", F.floor(F.log("size") / width))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_NGRAMS)).alias("parts")
    by_class = Window.partitionBy("crowd").orderBy("class")
    beside = lambda get, step: F.when(get("class").over(by_class) == F.col("class") + step, get("parts").over(by_class)).otherwise(0)
    shape = classed.groupBy("crowd", "class").agg(parts).withColumns({"below": beside(F.lag, -1), "above": beside(F.lead, 1)})
    block = lambda of, part: (F.col("class") + of) * (1 << 32) + part
    cut = classed.join(shape, ["crowd", "class"]).withColumn("block", block(0, F.pmod(F.xxhash64("node"), "parts")))
    sets = (cut.select("node", "doc", "crowd", "block", "class", "parts", "below", "above").join(rows, "doc")
            .mapInArrow(_ngram_sets, "node long, crowd long, block long, class long, parts long, below long, above long, ngrams binary"))
    upto = lambda n, of: F.when(F.col(n) > 0, F.transform(F.sequence(F.lit(0), F.col(n) - 1), lambda part: block(of, part))).otherwise(F.array().cast("array<long>"))
    met = sets.withColumn("other", F.explode(F.concat(upto("parts", 0), upto("below", -1), upto("above", 1))))
    pieces = met.select("crowd", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "ngrams")
    return pieces.groupBy("crowd", "low", "high").applyInArrow(_compare_blocks(similarity), "node long, n long, root long")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy groups of the documents table."""
    return join_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that are the first of their group of near copies.

    A document is known by its ``doc_id``: rows that share one stay or go
    together, and rows without one stay.  Null and empty texts are like no other
    and stay.
    """
    later = join_similar(docs).where("class_id != doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram sets of texts (values, and where each text's begin), and a hash of each set."""
    words = tokens.split(*tokens.text_bytes(column), tokens.WHITE_SPACE)
    values, first = tokens.shingle_sets(words, SHINGLE)
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(tokens.mix(values))]
    return values, first, tokens.mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def _sign(trees: int, depth: int):
    random = np.random.default_rng(5)
    turns = random.integers(1, 1 << 63, (trees, depth, 2), dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            values, first, node = _sets(batch.column("text"))
            filled = np.flatnonzero(np.diff(first))
            keys = np.zeros((len(filled), trees), np.uint64)
            for t in range(trees if len(filled) else 0):
                key = np.full(len(filled), t, np.uint64)
                for flip, factor in turns[t]:
                    least = np.minimum.reduceat((values ^ flip) * factor, first[filled])
                    key = tokens.mix(key * np.uint64(31) + least)
                keys[:, t] = key
            lengths = np.zeros(batch.num_rows + 1, np.int32)
            lengths[filled + 1] = trees
            yield pa.RecordBatch.from_arrays([
                batch.column("doc"), pa.array(node.view(np.int64), mask=np.diff(first) == 0), pa.array(np.diff(first)),
                pa.ListArray.from_arrays(pa.array(np.cumsum(lengths, dtype=np.int32)), pa.array(keys.ravel().view(np.int64)))], ["doc", "node", "size", "keys"])

    return run


def _verify(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches, "text_a"):
            a, first_a, node_a = _sets(batch.column("text_a"))
            b, first_b, node_b = _sets(batch.column("text_b"))
            size_a, size_b = np.diff(first_a), np.diff(first_b)
            rows = np.arange(batch.num_rows)
            value, row = np.concatenate([a, b]), np.concatenate([np.repeat(rows, size_a), np.repeat(rows, size_b)])
            order = np.lexsort((value, row))
            value, row = value[order], row[order]
            common = np.bincount(row[1:][(value[1:] == value[:-1]) & (row[1:] == row[:-1])], minlength=batch.num_rows)
            same = (common >= similarity * (size_a + size_b - common) - 1e-9) & (common > 0)
            same &= (node_a.view(np.int64) == batch.column("a").to_numpy()) & (node_b.view(np.int64) == batch.column("b").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(same)), batch.column("b").filter(pa.array(same))], ["a", "b"])

    return run


def _ngram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces texts by their n-gram sets; rows whose text is not the node's are left out."""
    for batch in tokens.slices(batches):
        values, first, node = _sets(batch.column("text"))
        own = np.flatnonzero((node.view(np.int64) == batch.column("node").to_numpy()) & (np.diff(first) > 0))
        kept = batch.drop_columns(["doc", "text"]).take(pa.array(own))
        yield kept.append_column("ngrams", pa.array([values[first[i]:first[i + 1]].tobytes() for i in own], pa.binary()))


def common_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``a`` shares with each set of ``b``."""
    row_a, row_b = np.repeat(np.arange(len(a)), [len(x) for x in a]), np.repeat(np.arange(len(b)), [len(x) for x in b])
    all_a, all_b = np.concatenate(a), np.concatenate(b)
    shared = np.intersect1d(all_a, all_b)
    out = np.zeros((len(a), len(b)), np.float32)

    def within(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(shared, values)
        kept = np.flatnonzero(shared[np.minimum(at, len(shared) - 1)] == values)
        kept = kept[np.argsort(at[kept], kind="stable")]
        return at[kept], row[kept]

    if len(shared):
        (at_a, row_a), (at_b, row_b) = within(all_a, row_a), within(all_b, row_b)
        for low in range(0, len(shared), _COLUMNS):
            sides = []
            for at, row, n in ((at_a, row_a, len(a)), (at_b, row_b, len(b))):
                piece = slice(*np.searchsorted(at, (low, low + _COLUMNS)))
                side = np.zeros((n, min(_COLUMNS, len(shared) - low)), np.float32)
                side[row[piece], at[piece] - low] = 1
                sides.append(side)
            out += sides[0] @ sides[1].T
    return out


def _compare_blocks(similarity: float):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        node, at = np.unique(table["node"].to_numpy(), return_index=True)  # a repeated row brings its text twice
        block = table["block"].to_numpy()[at]
        ngrams = table["ngrams"].to_pylist()
        sets = [np.frombuffer(ngrams[i], np.uint64) for i in at]
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        same = np.zeros((len(node), len(node)), bool)
        if len(left) and len(right):
            size = np.array([len(s) for s in sets])
            common = common_counts([sets[i] for i in left], [sets[i] for i in right]).astype(np.float64)
            found = (common >= similarity * (size[left][:, None] + size[right] - common) - 1e-9) & (common > 0)
            same[np.ix_(left, right)] = found
            same[np.ix_(right, left)] = found.T
            np.fill_diagonal(same, False)
        linked = np.flatnonzero(same.any(axis=1))
        return pa.table({"node": node[linked], "n": same[linked].sum(axis=1), "root": node[components(same)[linked]]})

    return run

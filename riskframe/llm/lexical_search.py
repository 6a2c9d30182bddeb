"""Exact ranked search: the best documents for each query text, found in trees of document balls.

A document is a sparse vector with a value for each term that some query uses;
its score is the inner product with the query.  Documents are split into ever
smaller balls around their centres.  A ball's centre and its radius, as a whole
and along each term, bound the score of everything inside.  So whole subtrees
are passed over once enough better documents are known, and only the leaves that
remain are scored, in integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm import tokens
from riskframe.session import ensure_checkpoint_dir, ship_package

#: Documents listed for each query.
BEST = 20
#: Documents in a leaf, at most.
LEAF = 128
#: Bytes of query text that one pass over the documents serves; longer query sets take several passes.
BLOCK_BYTES = 1 << 19
#: How much a document's length counts against it, in percent.
LENGTH_SHARE = 25


@dataclass
class Query:
    """The terms of a query, as positions in the vocabulary, and how often each occurs."""

    terms: np.ndarray
    counts: np.ndarray


@dataclass
class Corpus:
    """What scores depend on besides a document itself."""

    documents: int
    terms: int
    weights: np.ndarray


@dataclass
class BallTree:
    """Documents in tree order; node ``i`` holds documents ``spans[i]`` and has ``children[i]``, or none."""

    ids: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    spans: list[tuple[int, int]]
    children: list[tuple[int, ...]]
    centres: np.ndarray
    radii: np.ndarray
    #: Centre plus radius along each term.
    tops: np.ndarray


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` holds ``doc_id`` (long) and ``text``, ``queries`` holds ``item_id``
    and ``text``.  Terms are runs of digits, letters and non-ASCII characters, A-Z
    in lower case.  Rare terms count more, and so do short documents.  Documents
    that share no term of any weight with a query aren't listed; equal scores go
    by ascending ``doc_id``.

    Null and empty texts have no terms.  Documents without an id count in the
    corpus but aren't listed; repeated ones are listed each time.  Rows of one
    ``item_id`` make one query, equal ones once; queries without an id are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    found = None
    for items in _blocks(queries, block_bytes):
        vocabulary, parsed = read_queries([text for _, text in items])
        counted = docs.select("doc_id", "text").mapInArrow(_count_terms(vocabulary), _COUNTED).checkpoint()
        corpus = corpus_weights(counted, len(vocabulary))
        best = counted.where("doc_id is not null and size(terms) > 0").mapInArrow(_search(parsed, corpus, k), "item int, doc_id long, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        best = best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
        found = best if found is None else found.unionByName(best)
    return found


_COUNTED = "doc_id long, length long, terms array<int>, counts array<int>"


def _blocks(queries: DataFrame, block_bytes: int) -> Iterator[list[tuple]]:
    """Ids and texts of the queries in blocks of about ``block_bytes``, or of one query; at least one block."""
    texts = F.array_join(F.array_sort(F.collect_set("text")), " ")
    items = queries.where("item_id is not null").groupBy("item_id").agg(texts.alias("text"))
    n = int(2 * (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) + 1
    for i in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == i).collect()]


def _words(texts: pa.Array) -> tokens.Words:
    data, offsets = tokens.text_bytes(texts)
    return tokens.split(tokens.LOWER[data], offsets, tokens.NOT_ALPHANUMERIC)


def read_queries(texts: list[str | None]) -> tuple[np.ndarray, list[Query]]:
    """The sorted hashes of all terms used, and each query."""
    words = _words(pa.array(texts, pa.string()))
    vocabulary, at = np.unique(words.hashes, return_inverse=True)
    return vocabulary, [Query(*np.unique(at[a:b], return_counts=True)) for a, b in zip(words.first, words.first[1:])]


def _count_terms(vocabulary: np.ndarray):
    """Per document: its number of terms, and which of the vocabulary it has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(len(vocabulary), 1)
        for batch in tokens.slices(batches):
            words = _words(batch.column("text"))
            at = np.searchsorted(vocabulary, words.hashes)
            known = np.flatnonzero(at < len(vocabulary))
            known = known[vocabulary[at[known]] == words.hashes[known]]
            keys, counts = np.unique(words.row_of()[known] * size + at[known], return_counts=True)
            first = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * size).astype(np.int32))
            lists = [pa.ListArray.from_arrays(first, pa.array(v.astype(np.int32))) for v in (keys % size, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.first)), *lists], ["doc_id", "length", "terms", "counts"])

    return run


def corpus_weights(counted: DataFrame, vocabulary: int) -> Corpus:
    """Number of documents with terms, of all terms, and the weight of each vocabulary term."""
    n, terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(vocabulary, np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    return Corpus(n, terms, np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(h) + 1))) for h in holders], np.int64))


def document_values(length: np.ndarray, counts: np.ndarray, first: np.ndarray, corpus: Corpus) -> np.ndarray:
    """The value of each term of each document: it grows with the term's count, ever more slowly, and falls with the length."""
    share = [100 - LENGTH_SHARE + LENGTH_SHARE * int(n) * corpus.documents // corpus.terms for n in length]
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(np.array(share, np.int64), np.diff(first)))


def build_tree(ids: np.ndarray, first: np.ndarray, terms: np.ndarray, values: np.ndarray, weights: np.ndarray, leaf: int = LEAF) -> BallTree:
    """Splits documents, each with at least one term, at the median between two that lie far apart.

    Balls are measured with each term's weight on the documents' side, which
    keeps them narrow for the terms that matter.
    """
    scaled = values * weights[terms].astype(float)
    sizes, order = np.diff(first), np.arange(len(ids))
    squares = np.add.reduceat(scaled ** 2, first[:-1])
    spans, children, centres, radii, tops = [(0, len(ids))], [()], [], [], []
    for node in iter(_numbers(spans)):
        a, b = spans[node]
        own = order[a:b]
        at = tokens.flat_ranges(first[own], sizes[own])
        own_terms, own_values, starts = terms[at], scaled[at], np.cumsum(sizes[own]) - sizes[own]
        along = lambda v: np.add.reduceat(own_values * v[own_terms], starts)
        centre = np.bincount(own_terms, own_values, len(weights)) / (b - a)
        apart = squares[own] - 2 * along(centre) + centre @ centre
        # rounding may make a distance too small by a share of the squares it comes from
        radii.append(math.sqrt(max(float((apart + 1e-9 * (squares[own] + centre @ centre)).max()), 0.0)))
        centres.append(centre)
        top = np.zeros(len(weights))
        np.maximum.at(top, own_terms, own_values)
        tops.append(top)
        if b - a > leaf:
            dense = lambda i: np.bincount(terms[first[i]:first[i + 1]], scaled[first[i]:first[i + 1]], len(weights))
            one = dense(own[np.argmax(apart)])
            other = dense(own[np.argmax(squares[own] - 2 * along(one))])
            order[a:b] = own[np.argsort(along(other - one), kind="stable")]
            middle = (a + b) // 2
            children[node] = (len(spans), len(spans) + 1)
            spans += [(a, middle), (middle, b)]
            children += [(), ()]
    at = tokens.flat_ranges(first[order], sizes[order])
    return BallTree(ids[order], np.r_[0, np.cumsum(sizes[order])], terms[at], values[at], spans, children, np.array(centres), np.array(radii), np.array(tops))


def _numbers(growing: list) -> Iterator[int]:
    """0, 1, 2 ... for as long as the list, which grows meanwhile, has such an entry."""
    i = 0
    while i < len(growing):
        yield i
        i += 1


def search_tree(tree: BallTree, query: Query, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best of this tree and of ``best``, what was found before."""
    bounds = tree.centres[:, query.terms] @ query.counts + math.sqrt(float((query.counts.astype(float) ** 2).sum())) * tree.radii
    bounds = np.minimum(bounds, tree.tops[:, query.terms] @ query.counts) * (1 + 1e-9) + 1
    wanted = np.zeros(len(weights), np.int64)
    wanted[query.terms] = query.counts * weights[query.terms]
    heap = [(-bounds[0], 0)]
    while heap:
        bound, node = heapq.heappop(heap)
        least = best[0][-1] if len(best[0]) == k else 1
        if -bound < least:
            break
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(heap, (-min(bounds[child], -bound), child))
            continue
        a, b = tree.spans[node]
        low, high = tree.first[a], tree.first[b]
        scores = np.add.reduceat(wanted[tree.terms[low:high]] * tree.values[low:high], tree.first[a:b] - low)
        good = np.flatnonzero(scores >= least)
        if len(good):
            scores, ids = np.r_[best[0], scores[good]], np.r_[best[1], tree.ids[a:b][good]]
            top = np.lexsort((ids, -scores))[:k]
            best = scores[top], ids[top]
    return best


def _search(queries: list[Query], corpus: Corpus, k: int):
    """The best documents of a task for each query; one tree is held at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(queries)
        for batch in batches:
            terms = batch.column("terms")
            sizes = terms.value_lengths().to_numpy()
            if not len(sizes):
                continue
            first, flat = np.r_[0, np.cumsum(sizes)], terms.flatten().to_numpy()
            values = document_values(batch.column("length").to_numpy(), batch.column("counts").flatten().to_numpy(), first, corpus)
            tree = build_tree(batch.column("doc_id").to_numpy(), first, flat, values, corpus.weights)
            best = [search_tree(tree, query, corpus.weights, k, b) for query, b in zip(queries, best)]
        sizes = [len(scores) for scores, _ in best]
        columns = [np.repeat(np.arange(len(queries), dtype=np.int32), sizes), *(np.concatenate([nothing, *[b[i] for b in best]]) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    return run


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return rank_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))

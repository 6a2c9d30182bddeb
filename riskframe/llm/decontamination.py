"""Finding benchmark passages in documents with a multi-pattern search over words.

Test items are cut into windows of consecutive words.  A shift table over pairs
of words tells how far the search may move on from any place in a document
without missing a window; where it may not move, the window's last and first
word pairs select the windows that could stand there, and those are compared
word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import tokens
from riskframe.session import ship_package

#: Consecutive words that make a window; shorter items are one window.
WINDOW = 13
#: Bytes of benchmark text sent to every executor at once; larger sets take several passes.
BLOCK_BYTES = 8 << 20
#: Windows searched side by side; each lane covers so many words.
LANE = 256


@dataclass
class Patterns:
    """Windows of one length: their words, the items they belong to, and the search tables."""

    length: int
    words: np.ndarray
    items: list[list[str]]
    blocks: np.ndarray
    shifts: np.ndarray
    ends: np.ndarray


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds to each document its words, the words inside benchmark windows, and the items concerned.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case.  The result has the columns of ``docs`` with ``n_words``, ``hits``
    (ranges of word numbers inside windows, merged, both ends included) and
    ``items`` (sorted ids, as strings, of the items with a window there).
    Columns of those names are replaced.

    Null and empty texts have no words.  Items without words match nothing;
    items without an id mark words, but are not listed; rows of one item id
    count as one item.  Every row of ``docs`` stays, repeated ones too.

    The benchmark is sent to the executors in blocks of at most ``block_bytes``
    (or a single item), and each block is one more pass over the rows of a task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = docs.drop("hits", "items", "n_words")
    found = found.withColumns({"hits": F.expr("cast(null as array<struct<first:int,last:int>>)"),
                               "items": F.expr("cast(null as array<string>)"), "n_words": F.lit(0).cast("bigint")})
    for block in _blocks(benchmark, block_bytes):
        found = found.mapInArrow(_searcher(spark, block, window), found.schema)
    return found


def hit_words() -> Column:
    """The number of words inside windows, from the ranges in ``hits``."""
    return F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["last"] - h["first"] + 1)


def is_contaminated(share: int = 20) -> Column:
    """True where at least one in ``share`` words lies inside a benchmark window."""
    return (hit_words() > 0) & (hit_words() * share >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with their own columns, that are not contaminated.

    Null and empty texts hold no passages and stay, as repeated clean rows do.
    """
    keep = "__clean"
    found = find_passages(docs.select(F.struct(*docs.columns).alias("row"), F.col("text")), benchmark)
    return found.select("row", (~is_contaminated()).alias(keep)).where(keep).select("row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, items found, and whether it is contaminated."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple]]:
    """The items in blocks of bounded size; at least one block, which may be empty."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(2 * size // block_bytes) + 1
    for i in range(n):
        part = items if n == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i)
        yield [tuple(r) for r in part.collect()]


def _words(column: pa.Array) -> tokens.Words:
    data, offsets = tokens.text_bytes(column)
    return tokens.split(tokens.LOWER[data], offsets, tokens.NOT_ALPHANUMERIC)


def build_patterns(items: list[tuple], window: int) -> list[Patterns]:
    """The distinct windows of all items, with search tables for each length."""
    words = _words(pa.array([text for _, text in items], pa.string()))
    by_length: dict[int, dict[bytes, set]] = {}
    for i, (item, _) in enumerate(items):
        own = words.hashes[words.first[i]:words.first[i + 1]]
        n = min(window, len(own))
        for at in range(len(own) - n + 1 if n else 0):
            by_length.setdefault(n, {}).setdefault(own[at:at + n].tobytes(), set()).update([] if item is None else [item])
    return [_tables(n, found) for n, found in sorted(by_length.items())]


def _tables(length: int, found: dict[bytes, set]) -> Patterns:
    matrix = np.frombuffer(b"".join(found), np.uint64).reshape(-1, length)
    width = min(2, length)
    blocks, shifts = [], []
    for end in range(width, length + 1):
        blocks.append(tokens.grams(matrix[:, end - width:end].ravel(), width)[::width])
        shifts.append(np.full(len(matrix), length - end))
    blocks, shifts = np.concatenate(blocks), np.concatenate(shifts)
    order = np.lexsort((shifts, blocks))
    blocks, shifts = blocks[order], shifts[order]
    first = np.r_[True, blocks[1:] != blocks[:-1]]
    ends = _ends(matrix[:, _corners(length)])
    order = np.argsort(ends, kind="stable")
    items = list(found.values())
    return Patterns(length, matrix[order], [sorted(items[i]) for i in order], blocks[first], shifts[first], ends[order])


def _corners(length: int) -> np.ndarray:
    """Where the first and the last word pair of a window stand."""
    return np.array([0, min(1, length - 1), max(0, length - 2), length - 1])


def _ends(corners: np.ndarray) -> np.ndarray:
    """One key from the first and the last word pair of each window."""
    return tokens.mix(corners @ np.array([3, 5, 7, 11], np.uint64))


def search(words: np.ndarray, p: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First words and pattern numbers of all occurrences in a row of word hashes."""
    n, width = p.length, min(2, p.length)
    if len(words) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    blocks = tokens.grams(words, width)
    at = np.arange(n - 1, len(words), LANE)
    stop = np.minimum(at + LANE, len(words))
    candidates = []
    while len(at):
        block = blocks[at - width + 1]
        slot = np.minimum(np.searchsorted(p.blocks, block), len(p.blocks) - 1)
        shift = np.where(p.blocks[slot] == block, p.shifts[slot], n - width + 1)
        candidates.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        go = at < stop
        at, stop = at[go], stop[go]
    first = np.concatenate(candidates) - n + 1
    key = _ends(words[first[:, None] + _corners(n)])
    low, high = np.searchsorted(p.ends, key), np.searchsorted(p.ends, key, side="right")
    pattern, first = tokens.flat_ranges(low, high - low), np.repeat(first, high - low)
    same = np.ones(len(first), bool)
    for i in range(n):
        same[same] = words[first[same] + i] == p.words[pattern[same], i]
    return first[same], pattern[same]


def _searcher(spark: SparkSession, block: list[tuple], window: int):
    patterns = spark.sparkContext.broadcast(build_patterns(block, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            words = _words(batch.column("text"))
            rows, covered = words.row_of(), np.zeros(len(words.hashes) + 1, np.int64)
            names: dict[int, set] = {}
            for p in patterns.value:
                first, pattern = search(words.hashes, p)
                inside = rows[first] == rows[first + p.length - 1] if len(first) else np.zeros(0, bool)
                first, pattern = first[inside], pattern[inside]
                np.add.at(covered, first, 1)
                np.add.at(covered, first + p.length, -1)
                for r, i in set(zip(rows[first].tolist(), pattern.tolist())):
                    names.setdefault(r, set()).update(p.items[i])
            yield _with_hits(batch, words, np.cumsum(covered[:-1]) > 0, names)

    return run


def _with_hits(batch: pa.RecordBatch, words: tokens.Words, covered: np.ndarray, names: dict[int, set]) -> pa.RecordBatch:
    """The batch with what was found, joined to what earlier blocks have found."""
    columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
    earlier = columns["hits"]
    if earlier.null_count < len(earlier):
        for r, spans in enumerate(earlier.to_pylist()):
            for s in spans or []:
                covered[words.first[r] + s["first"]:words.first[r] + s["last"] + 1] = True
        for r, found in enumerate(columns["items"].to_pylist()):
            if found:
                names.setdefault(r, set()).update(found)
    opens, closes = covered.copy(), covered.copy()
    opens[1:] &= ~covered[:-1]
    closes[:-1] &= ~covered[1:]
    borders = words.first[(words.first > 0) & (words.first < len(covered))]
    opens[borders], closes[borders - 1] = covered[borders], covered[borders - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    row = np.searchsorted(words.first, start, side="right") - 1
    counts = np.searchsorted(start, words.first)
    spans = pa.StructArray.from_arrays([pa.array((start - words.first[row]).astype(np.int32)), pa.array((end - words.first[row]).astype(np.int32))], ["first", "last"])
    columns["hits"] = pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), spans)
    columns["items"] = pa.array([sorted(names.get(r, ())) for r in range(batch.num_rows)], pa.list_(pa.string()))
    columns["n_words"] = pa.array(np.diff(words.first).astype(np.int64))
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

"""Removing passages that repeat across a corpus, by seeds that are extended to whole repeats.

Every window of consecutive words has an anchor: the smallest hash among the
short word groups inside it (winnowing).  Equal windows have equal anchors, so
only places that share an anchor can repeat each other.  Neighbouring windows
with one anchor make a stretch.  Where all places of an anchor have the same
stretch, the match extends over all of it at once; where they differ, their
windows are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm import tokens
from riskframe.session import ensure_checkpoint_dir, ship_package

#: Consecutive words that must repeat.
WINDOW = 20
#: Words of the groups that serve as seeds.
SEED = 6

#: Stands for a null doc_id: such documents come after all others.
_LAST = (1 << 63) - 1


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, how many repeat an earlier passage, and the text that stays.

    Words are separated by spaces, tabs and line ends.  A word goes if it lies
    in a window of ``window`` words that also starts earlier: in a document with
    a smaller ``doc_id``, or further up in the same one.  All is judged on the
    input, so the first copy of a passage stays whole.  Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by spaces).

    Null and empty texts have no words.  Texts shorter than a window lose
    nothing.  Documents without a ``doc_id`` come last.  Rows that share a
    ``doc_id`` are places of one document: the same passage at the same place in
    them doesn't count as a repeat.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"),
                       (F.xxhash64("text") % 30000).cast("short").alias("tag"), "text")
    stretches = rows.select("doc", "tag", "text").mapInArrow(_stretches(window), "anchor long, body long, doc long, start int, n short, tag short")
    # With the filters that the joins below would add by themselves, all that follows reads one and the same shuffle.
    stretches = stretches.where("anchor is not null and body is not null")
    same = Window.partitionBy("anchor")
    seen = stretches.withColumns({"places": F.count("*").over(same), "least": F.min("n").over(same)}).where("places > 1 or least < 0").drop("places", "least")
    firsts = seen.groupBy("body").agg(F.min(F.struct("doc", "start", "tag", "n")).alias("first"), F.min("anchor").alias("anchor"))
    differing = firsts.groupBy("anchor").agg(F.count("*").alias("bodies"), F.min("first.n").alias("least")).where("bodies > 1 or least < 0")
    compared = firsts.join(differing.select("anchor"), "anchor").select("first.*", F.lit(True).alias("differ"))
    repeats = seen.join(firsts.select("body", "first"), "body").where("doc != first.doc or start != first.start")
    marks = compared.unionByName(repeats.select("doc", "start", "tag", "n", F.lit(False).alias("differ")))
    marks = marks.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", F.abs("n").alias("n"), "differ")).alias("marks")).checkpoint()
    texts = rows.join(marks, ["doc", "tag"], "left")
    windows = texts.select("doc", "tag", "text", "marks").mapInArrow(_windows(window), "body long, doc long, start int, tag short")
    first = windows.groupBy("body").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("places")).where("places > 1")
    single = (windows.join(first, "body").where("struct(doc, start) != first")
              .groupBy("doc", "tag").agg(F.collect_list("start").alias("starts")))
    found = texts.join(single, ["doc", "tag"], "left").select("doc", "text", "marks", "starts")
    kept = found.mapInArrow(_keep(window), "doc long, n_words long, n_removed long, kept string")
    return kept.select(F.when(F.col("doc") != _LAST, F.col("doc")).alias("doc_id"), "n_words", "n_removed", "kept")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats, and the digest of what stays."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def _split(batch: pa.RecordBatch) -> tokens.Words:
    return tokens.split(*tokens.text_bytes(batch.column("text")), tokens.WHITE_SPACE)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def find_stretches(words: tokens.Words, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor, hash of all their words, whether the seed recurs inside, first window, length, text."""
    seeds = tokens.grams(words.hashes, SEED)
    none = np.zeros(0, np.int64)
    if len(words.hashes) < window:
        return none.astype(np.uint64), none.astype(np.uint64), none.astype(bool), none, none, none
    anchor, rows = _sliding_min(seeds, window - SEED + 1), words.row_of()
    valid = rows[:len(anchor)] == rows[window - 1:]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (rows[1:len(anchor)] != rows[:len(anchor) - 1])] & valid
    start = np.flatnonzero(new)
    last = np.flatnonzero(valid & np.r_[new[1:] | ~valid[1:], True])
    n = last - start + 1
    span = n + window - SEED
    inside = tokens.flat_ranges(start, span)
    again = np.add.reduceat(seeds[inside] == np.repeat(anchor[start], span), np.cumsum(span) - span, dtype=np.int64) > 1 if len(start) else none.astype(bool)
    whole = tokens.flat_ranges(start, n + window - 1)
    weights = tokens.flat_ranges(np.ones(len(start), np.int64), n + window - 1).astype(np.uint64)
    mixed = tokens.mix(words.hashes[whole] + weights * np.uint64(0x9E3779B97F4A7C15))
    body = np.add.reduceat(mixed, np.cumsum(n + window - 1) - (n + window - 1)) if len(start) else none.astype(np.uint64)
    return anchor[start], tokens.mix(body), again, start, n, rows[start]


def _stretches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            words = _split(batch)
            anchor, body, again, start, n, row = find_stretches(words, window)
            # A stretch longer than a short number recurs inside and is compared window by window anyway: cut it.
            # Each part has a hash of its own, so that it is a copy of the same part elsewhere, not of the one before it.
            parts = -(-n // 30000)
            which = tokens.flat_ranges(np.zeros(len(n), np.int64), parts)
            source = np.repeat(np.arange(len(n)), parts)
            part = body[source] + which.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            yield pa.RecordBatch.from_pydict({
                "anchor": anchor[source].view(np.int64), "body": part.view(np.int64),
                "doc": batch.column("doc").take(pa.array(row[source])),
                "start": (start - words.first[row])[source].astype(np.int32) + (which * 30000).astype(np.int32),
                "n": (np.minimum(n[source] - which * 30000, 30000) * np.where(again[source], -1, 1)).astype(np.int16),  # negative: its windows may repeat each other
                "tag": batch.column("tag").take(pa.array(row[source]))})

    return run


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            marks = batch.column("marks")
            flat = marks.flatten()
            differ = np.asarray(flat.field("differ").to_numpy(zero_copy_only=False), bool)
            if not differ.any():
                continue
            words = _split(batch)
            row = np.repeat(np.arange(batch.num_rows), marks.value_lengths().fill_null(0).to_numpy())[differ]
            start, n = flat.field("start").to_numpy()[differ], flat.field("n").to_numpy()[differ].astype(np.int64)
            at = tokens.flat_ranges(start.astype(np.int64), n)
            row = np.repeat(row, n)
            body = tokens.grams(words.hashes, window)[at + words.first[row]]
            yield pa.RecordBatch.from_pydict({"body": body.view(np.int64), "doc": batch.column("doc").take(pa.array(row)),
                                              "start": at.astype(np.int32), "tag": batch.column("tag").take(pa.array(row))})

    return run


def _keep(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            n_words, removed, kept = [], [], []
            marks, starts = batch.column("marks"), batch.column("starts")
            for i, text in enumerate(batch.column("text")):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                gone = np.zeros(len(words) + 1, np.int64)
                if marks[i].is_valid:
                    own = marks[i].values
                    sure = ~np.asarray(own.field("differ").to_numpy(zero_copy_only=False), bool)
                    first = own.field("start").to_numpy()[sure]
                    np.add.at(gone, first, 1)
                    np.add.at(gone, first + own.field("n").to_numpy()[sure] + window - 1, -1)
                if starts[i].is_valid:
                    first = starts[i].values.to_numpy()
                    np.add.at(gone, first, 1)
                    np.add.at(gone, first + window, -1)
                gone = np.cumsum(gone[:-1]) > 0
                removed.append(int(gone.sum()))
                if removed[-1]:
                    words = [words[j] for j in np.flatnonzero(~gone)]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(n_words, pa.int64()),
                                              pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc", "n_words", "n_removed", "kept"])

    return run

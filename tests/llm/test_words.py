"""Operators that compare word sequences, against brute force over the same made-up texts."""
import re

import numpy as np
from pyspark.sql import functions as F

from riskframe.llm import decontamination, jaccard_join, substring_dedup
from riskframe.llm.links import connected_groups


def test_repeats_match_brute_force(docs, texts):
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(window)
        assert (got[i].n_words, got[i].n_removed) == (len(words), sum(gone))
        assert got[i].kept == " ".join(w for w, g in zip(words, gone) if not g)


def test_new_words_after_a_long_recurring_phrase_stay(spark):
    """Made-up texts of one phrase over and over, each followed by words that occur nowhere else; the last text is a copy."""
    texts = [" ".join([f"a{i} b{i} c{i}"] * 10100 + [f"new{i}x{j}" for j in range(25)]) for i in range(8)]
    texts.append(texts[0])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    for i in range(8):
        assert got[i].kept.split() == _kept_of(texts[i])
    assert got[8].kept == ""


def _kept_of(text):
    words, seen = text.split(), set()
    gone = [False] * len(words)
    for at in range(len(words) - 19):
        window = tuple(words[at:at + 20])
        if window in seen:
            gone[at:at + 20] = [True] * 20
        seen.add(window)
    return [w for w, g in zip(words, gone) if not g]


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages_match_brute_force_in_one_or_many_blocks(spark, docs, texts):
    long = texts[7] if len(texts[7].split()) > 20 else texts[30]
    items = [(1, " ".join(long.split()[2:30]).upper()), (2, "changed"), (3, None), (4, "!?"), (None, texts[37]), (5, texts[37]), (5, texts[37])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    patterns = {}
    for item, text in items:
        words = _words(text)
        n = min(13, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            patterns.setdefault(tuple(words[at:at + n]), set()).update([] if item is None else [str(item)])
    for block_bytes in (1 << 20, 200):
        found = decontamination.find_passages(docs.withColumn("hits", F.lit("clash")), benchmark, block_bytes=block_bytes)
        got = {r.doc_id: r for r in found.withColumn("n_hit", decontamination.hit_words()).collect()}
        for i, text in enumerate(texts):
            words, items_found = _words(text), set()
            hit = [False] * len(words)
            for pattern, of in patterns.items():
                for at in range(len(words) - len(pattern) + 1):
                    if words[at] == pattern[0] and tuple(words[at:at + len(pattern)]) == pattern:
                        hit[at:at + len(pattern)] = [True] * len(pattern)
                        items_found |= of
            assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), sum(hit), sorted(items_found))


def test_near_copies_form_one_class(docs, texts):
    got = {r.doc_id: r for r in jaccard_join.join_similar(docs).collect()}
    assert {got[i].class_id for i in (30, 31, 32)} == {30}
    assert (got[30].n_links, got[30].n_copies, got[32].n_links, got[32].n_copies) == (1, 2, 1, 1)
    assert got[39].class_id == 37  # the same passage with one more word
    assert all(got[i].class_id == i for i in range(len(texts)) if i not in (31, 32, 39))
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 3


def test_prefix_reaches_the_recall():
    depth = jaccard_join.prefix_depth(0.8, 20, 0.9999)
    assert 1 - (1 - 0.8 ** depth) ** 20 >= 0.9999 > 1 - (1 - 0.8 ** (depth + 1)) ** 20


def test_connected_groups_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    got = {r.node: r.group for r in connected_groups(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_large_groups_lose_no_link(spark, monkeypatch):
    """Made-up variants of two texts, some of them like only a few others, compared in one or in many blocks."""
    random = np.random.default_rng(3)
    sets, rows = [], []
    for base in range(2):
        start = [f"b{base}w{i}" for i in range(80)]
        for _ in range(60):
            words = start[:random.integers(55, 81)]
            for at in random.integers(0, len(words), random.integers(0, 4)):
                words[at] = f"new{random.integers(0, 1000)}"
            rows.append((len(rows), " ".join(words)))
            sets.append(frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4)))
    near = {s: {t for t in sets if t != s and len(s & t) >= 0.8 * len(s | t)} for s in sets}
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string")
    for block in (500, 7):
        monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", block)
        got = {r.doc_id: r for r in jaccard_join.join_similar(docs).collect()}
        assert [got[i].n_links for i in range(len(rows))] == [len(near[s]) for s in sets]
        for i, s in enumerate(sets):
            group, todo = {s}, [s]
            while todo:
                new = near[todo.pop()] - group
                group |= new
                todo += new
            assert got[i].class_id == min(j for j, t in enumerate(sets) if t in group)

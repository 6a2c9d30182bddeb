"""Searches and whitening, against brute force over made-up rows."""
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from riskframe.llm import lexical_search, vector_search, whitening


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranking(docs, query, k):
    """Scores every document in whole numbers, as the ranking is defined."""
    counted = {i: Counter(_terms(t)) for i, t in docs}
    n, total = sum(bool(c) for c in counted.values()), sum(c.total() for c in counted.values())
    held = Counter(t for c in counted.values() for t in c)
    out = []
    for i, c in counted.items():
        share = 75 + 25 * c.total() * n // total
        score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * share)) for t, q in Counter(_terms(query)).items() if c[t])
        out += [(-score, i)] if score > 0 else []
    return [(r + 1, i, -s) for r, (s, i) in enumerate(sorted(out)[:k])]


def test_ranked_search_matches_brute_force(spark):
    r = random.Random(3)
    words = [f"{a}{b}" for a in ("Ka", "lo", "ñu", "re", "7", "z") for b in ("ta", "SO", "vi", "n", "")]
    docs = [(i, " ".join(r.choices(words, [1 / (j + 1) for j in range(len(words))], k=r.randint(1, 60)))) for i in range(1500)]
    docs += [(1500 + i, docs[0][1]) for i in range(400)] + [(1900, None), (1901, ""), (1902, " ?! "), (1903, "KATA " * 30000), (1904, "katañu")]
    queries = [("a", "kata Loso, ñuvi 7n!"), ("b", docs[7][1]), ("c", None), ("d", "absent"), ("e", docs[0][1] + " kata kata"), ("f", "kata " * 3000)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumn("terms", F.lit("clash"))
    for block in (1 << 19, 15_000):
        got = lexical_search.rank_documents(table, spark.createDataFrame(queries, "item_id string, text string"), 25, block).collect()
        for item, text in queries:
            assert sorted((x.rank, x.doc_id, x.score) for x in got if x.item_id == item) == _ranking(docs, text, 25)


def test_balls_leave_out_documents_that_cannot_win():
    """A query for one theme's rare words must not score the leaves of other themes."""
    rng = np.random.default_rng(1)
    themes = np.repeat(np.arange(16), 256)
    terms = np.concatenate([np.sort(rng.choice(10, 8, replace=False)) + 10 * t for t in themes]).astype(np.int32)
    first, weights = np.arange(len(themes) + 1) * 8, np.full(160, 900)
    tree = lexical_search.build_tree(np.arange(len(themes)), first, terms, np.full(len(terms), 500_000), weights)
    scored = []
    tree.values = type("Seen", (), {"__getitem__": lambda self, s: scored.append(s) or np.full(s.stop - s.start, 500_000)})()
    nothing = np.zeros(0, np.int64)
    query = lexical_search.Query(np.arange(30, 40), np.ones(10, np.int64))
    scores, ids = lexical_search.search_tree(tree, query, weights, 20, (nothing, nothing))
    assert (scores == 8 * 900 * 500_000).all() and (themes[ids] == 3).all()
    assert len(scored) < len([c for c in tree.children if not c]) / 4


def test_ranked_search_of_empty_tables(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([("a", "x")], "item_id string, text string")
    assert lexical_search.rank_documents(docs, queries).count() == 0
    assert lexical_search.rank_documents(spark.createDataFrame([(1, "x")], docs.schema), queries.limit(0)).count() == 0


ODD = [(-1, None), (-2, []), (-3, [0.0] * 16), (-4, [None] + [1.0] * 15), (-5, [float("nan")] * 16), (-6, [float("inf")] * 16)]


def _vectors(n, seed=0):
    """Random directions, a crowd of copies, and a crowd of near copies."""
    rng = np.random.default_rng(seed)
    out = rng.normal(size=(n, 16)) * rng.uniform(0.5, 2, (n, 1))
    out[:n // 6] = out[0]
    out[n // 6:n // 3] = out[n // 6] + rng.normal(size=(n // 3 - n // 6, 16)) * 0.01
    return out.astype(np.float32).astype(float)


def test_nearest_vectors_are_found(spark):
    data = _vectors(3000)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    table = spark.createDataFrame(rows + ODD + [(9999, [1.0, 2.0])], "id long, vector array<float>").withColumn("block", F.lit("clash"))
    got = {}
    for r in vector_search.nearest_vectors(table, table.where("id % 20 = 0"), per_block=1000, queries_per_block=100).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        scores = (data * data[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 21)) and all(s == scores[i] for _, i, s in found)
        assert found == sorted(found, key=lambda f: (-f[2], f[1]))
        hits += len(set(best) & {i for _, i, _ in found})
    assert hits >= 0.95 * 20 * len(got)


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-1.0, 0.0])], "id long, vector array<double>")
    got = vector_search.nearest_vectors(table, table.where("id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r.id, r.score) for r in got] == [(1, 1, 0.5), (2, 2, 0.5), (3, 3, -1.0)]
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0
    assert vector_search.nearest_vectors(table, table.limit(0)).count() == 0


def test_whitening_matches_a_direct_decomposition(spark):
    data = _vectors(900) @ np.diag(np.arange(1, 17) / 4)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    table = spark.createDataFrame(rows + [r for r in ODD if r[0] != -3] + [(-7, [1.0])], "vec_id long, embedding array<double>")
    fixed = whitening.fixed_point(table, "embedding", 64, 1_000_000)
    fitted = whitening.fit_whitening(fixed, components=10)
    x = np.floor(64 * data).astype(np.int64) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:10]
    assert fitted.rows == 900 and (fitted.sums == x.sum(axis=0)).all() and fitted.identity_error < 1e-9
    assert np.allclose(fitted.explained, values[order] / values.sum(), rtol=1e-9)
    got = {r.vec_id: r for r in whitening.add_whitened(fixed, fitted).collect()}
    whitened = np.array([got[i].whitened for i in range(900)])
    expected = (x - x.mean(axis=0)) @ vectors[:, order] / np.sqrt(values[order])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-7)
    assert all(got[i].deviation == sum((900 * int(a) - int(s)) ** 2 for a, s in zip(x[i], fitted.sums)) for i in range(0, 900, 90))


def test_dependent_dimensions_get_no_component(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-500, 500, (300, 3))
    x = np.c_[x, x[:, 0] + x[:, 1], np.full(300, 7)]
    rows = spark.createDataFrame([(v.tolist(),) for v in x] + [(None,)], "vector array<long>")
    fitted = whitening.fit_whitening(rows)
    assert len(fitted.explained) == 3 and abs(fitted.explained.sum() - 1) < 1e-6 and fitted.identity_error < 1e-6
    assert whitening.add_whitened(rows, fitted).where("whitened is null").count() == 1
    assert whitening.add_whitened(rows.limit(0), whitening.fit_whitening(rows.limit(0))).count() == 0

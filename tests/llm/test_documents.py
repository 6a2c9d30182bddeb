"""Operators on whole documents and conversations."""
import heapq
import re

from pyspark.sql import functions as F

from riskframe.llm import chat, fingerprints, language, mixing, secret_scan, sharding


def test_a_new_shard_only_takes_documents(docs, texts):
    tree = sharding.even_tree()
    rows = sharding.assign_shards(docs.withColumn("slot", F.lit("clash")), tree)
    rows = rows.withColumn("grown", sharding.shard_of(F.col("doc_id"), sharding.with_new_shard(tree))).collect()
    assert len(rows) == len(texts) and all(r.grown in (r.shard, 16) for r in rows)
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


def test_shards_follow_their_weights(spark):
    tree = [sharding.Shard(0, 0, 0, 3.0), sharding.Shard(1, 0, 1, 1.0), sharding.Shard(2, 1, 2, 4.0)]
    counts = dict(spark.range(20000).groupBy(sharding.shard_of(F.col("id"), tree)).count().collect())
    assert [round(counts[i] / 2500) for i in range(3)] == [3, 1, 4]


def test_blocks_go_to_the_highest_quotients(spark):
    targets = {"a": 500.0, "b": 210.0, None: 33.0, "d": 7.5}
    got = mixing.block_quotas(spark.createDataFrame(list(targets.items()), "source string, target double"), 100, 4).collect()
    queue, seats = [(-t, i, s) for i, (s, t) in enumerate(targets.items())], []
    heapq.heapify(queue)
    for _ in range(100):
        _, i, s = heapq.heappop(queue)
        seats.append(s)
        heapq.heappush(queue, (-targets[s] / (2 * seats.count(s) + 1), i, s))
    for shard in range(4):
        own = seats[25 * shard:25 * shard + 25]
        assert {r.source: r.blocks for r in got if r.shard == shard} == {s: own.count(s) for s in targets}


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 490)], "source string, size long")
    assert {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()} == {"a": 30.0, "b": round(970 * 2 / 3, 6), None: round(970 / 3, 6)}


def test_the_mix_reaches_its_targets_and_is_stable(docs):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(0 <= r.taken <= 3 * r.size and r.size == len((r.text or "").split()) for r in own)


def test_small_sources_keep_their_share_of_a_large_corpus(spark):
    docs = spark.createDataFrame([(1, "w " * 1_000_000, "large"), (2, "two words", "small"), (3, "one", None)], "doc_id long, text string, source string")
    assert {r.doc_id: r.taken for r in mixing.mix_sources(docs).collect()} == {1: 999_994, 2: 6, 3: 3}
    assert sorted(r.doc_id for r in mixing.mixed_documents(docs).select("doc_id").collect()) == [1, 2, 2, 2, 3, 3, 3]
    targets = spark.createDataFrame([("large", 5e12), ("small", 6.0), (None, 3.0)], "source string, target double")
    assert dict(mixing.block_quotas(targets).groupBy("source").agg(F.sum("blocks")).collect()) == {"large": 5 * 10 ** 12, "small": 6, None: 3}


def test_each_shard_takes_the_blocks_of_its_quotas(spark):
    docs = spark.createDataFrame([(i, "w " * (5 + i % 90), f"s{i % 7 % 3}") for i in range(400)], "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs).collect()
    taken = {}
    for r in rows:
        assert r.taken == sum(s.words for s in r.shards)
        for s in r.shards:
            taken[r.source, s.shard] = taken.get((r.source, s.shard), 0) + s.words
    targets = mixing.source_targets(docs.select("source", mixing.word_count(F.col("text")).alias("size")))
    assert taken == {(r.source, r.shard): r.words for r in mixing.block_quotas(targets).collect() if r.words}
    assert len({shard for _, shard in taken}) == mixing.SHARDS


def test_blocks_hold_more_words_in_larger_corpora(spark):
    for scale, words in ((1, 1), (10 ** 5, 10), (10 ** 9, 1000)):
        targets = spark.createDataFrame([("a", 5.0 * scale), ("b", 1.0 * scale)], "source string, target double")
        rows = mixing.block_quotas(targets).collect()
        assert {r.words for r in rows} == {r.blocks * words for r in rows} and sum(r.words for r in rows) == 6 * scale


def test_fingerprints_estimate_common_word_groups(docs, texts):
    rows = fingerprints.add_fingerprint(docs).select("doc_id", "fingerprint")
    got = dict(rows.collect())
    assert got[30] == got[31] != got[32] and got[33] == got[34] == got[35] == "" and len(got[36]) == 256
    other = rows.select(F.col("doc_id").alias("other"), F.col("fingerprint").alias("other_print"))
    near = {(r.doc_id, r.other): r.near for r in rows.join(other, F.abs(F.col("doc_id") - F.col("other")) <= 2).select(
        "doc_id", "other", fingerprints.likeness(F.col("fingerprint"), F.col("other_print")).alias("near")).collect()}
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    for (a, b), value in near.items():
        true = len(sets[a] & sets[b]) / len(sets[a] | sets[b]) if sets[a] | sets[b] else 1.0
        assert abs(value - true) < 0.25


def test_languages_are_told_apart_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit_languages(docs.where(~language.is_held_out()), 100)
    held = language.predict_languages(docs.where(language.is_held_out()), model).collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)
    odd = language.predict_languages(spark.createDataFrame([(None, 1), ("", 2), ("123 ?!", 3)], "text string, score int"), model).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 3


def test_languages_without_rows_to_learn_from(docs, empty):
    assert {r.lang_pred for r in language.predict_languages(docs, language.fit_languages(empty)).collect()} == {"und"}


def test_secrets_match_the_patterns_and_copied_ones_are_told_apart(spark):
    # All credentials here are made up for the test.
    shared = "ab12cd34ef56ab12cd34ef56"
    texts = [f"é😀 Password = 'hunter22' and {shared}", f"key {shared}", f"again {shared}", "token=abc token: abcdefg", "AKIA" + "Z9" * 8 + " AKIAZ", None, "", "api_key='x'"]
    docs = spark.createDataFrame([(i, t, f"owner{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in secret_scan.scan_secrets(docs).collect()}
    full = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", r"(AKIA[A-Z0-9]+)", "([0-9a-f]+)")
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end()) for k, (p, least) in enumerate(zip(full, (6, 20, 24))) for m in re.finditer(p, text or "") if len(m[1]) >= least)
        assert [(s["start"], s["rank"], s["end"]) for s in got[i].spans] == spans
    assert (got[0].n_live, got[0].n_copied, got[1].n_copied, got[3].n_live) == (1, 1, 1, 1)


def test_a_secret_in_many_repositories_of_one_owner_is_a_copy(spark):
    # Credentials made up for the test: one stands in 19 repositories, one in 20, each repeated in its first.
    rows = [(i, "token=abcdefg1 token=abcdefg1", "one") if i == 0 else (i, "token=abcdefg1", "one") for i in range(19)]
    rows += [(100 + i, "token=abcdefg2", "one") for i in range(20)] + [(100, "token=abcdefg2", "one")]
    got = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.n_live, r.n_copied) for r in got if r.doc_id < 100} == {(2, 0), (1, 0)} and {(r.n_live, r.n_copied) for r in got if r.doc_id >= 100} == {(0, 1)}
    assert secret_scan.scan_secrets(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_a_live_secret_is_found_where_its_owner_has_it_bare(spark):
    # Credentials made up for the test.
    texts = [(1, "one", "password: hunter22"), (2, "one", "é😀 login with hunter22. or xhunter22, hunter22"), (2, "one", "é😀 login with hunter22. or xhunter22, hunter22"),
             (3, "two", "hunter22"), (4, None, "token = 'abc.123' abc.123"), (5, None, "abc.123 abc.1234"), (6, "one", None), (7, "one", "password: letters"), (8, "one", "letters")]
    texts += [(100 + i, "three", "secret: example1" if i == 0 else "see example1") for i in range(20)]
    rows = secret_scan.scan_secrets(spark.createDataFrame(texts, "doc_id long, source string, text string")).collect()
    bare = {r.doc_id: [(s["start"], s["end"]) for s in r.spans if s["rank"] == 3] for r in rows}
    assert len(rows) == len(texts) and {i: found for i, found in bare.items() if found} == {2: [(14, 22), (38, 46)], 4: [(18, 25)], 5: [(0, 7)]}
    assert {(r.n_live, r.n_copied) for r in rows if r.doc_id == 2} == {(2, 0)} and {(r.n_live, r.n_copied) for r in rows if r.doc_id == 100} == {(0, 1)}


def test_event_logs_fold_into_final_messages_that_read_back(spark):
    # Chat turns made up for the test, with the template's own control strings.
    tricky = "\\### x </turn>\n \\b\\h <//turn> ####"
    events = [(1, 1, 1, "user", "delta", "dra"), (1, 1, 2, "user", "delta", "ft"), (1, 1, 3, "user", "edit", tricky), (1, 2, 1, "assistant", "delta", "old"),
              (1, 2, 2, "assistant", "regenerate", None), (1, 2, 3, "assistant", "delta", tricky), (1, 2, 4, "assistant", "delta", "!"), (1, 2, 4, "assistant", "delta", "!"),
              (2, 1, 1, None, "delta", None)]
    log = spark.createDataFrame(events, "conv_id long, message int, seq int, role string, kind string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.render(chat.fold_events(log))).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", tricky), ("assistant", tricky + "!")] and got[1].learned == [tricky + "!"]
    assert [tuple(t) for t in got[2].turns] == [("", "")] and got[2].learned == []
    assert chat.conversation_digests(log.limit(0)).count() == 0

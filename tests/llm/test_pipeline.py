"""The stages that prepare a corpus, each alone and one after the other. All texts are made up."""
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskframe.llm import decontamination, fingerprints, language, mixing, secret_scan, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": ["the", "ing", "wh", "ough", "and", "sh"], "de": ["sch", "ung", "ein", "ück", "der", "pf"], "es": ["ción", "que", "los", "ñar", "iva", "est"]}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Texts in three languages, with exact and near copies, benchmark passages, junk, nulls and repeated rows."""
    r = random.Random(11)
    word = lambda lang: "".join(r.choices(SYLLABLES[lang], k=r.randint(2, 3)))
    say = lambda lang, n: " ".join(word(lang) for _ in range(n))
    rows = [(i, say(lang, r.randint(40, 90)), lang) for i, lang in enumerate(r.choices(list(SYLLABLES), k=240))]
    items = [(f"item{i}", say("en", 30)) for i in range(3)]
    rows += [(300, rows[0][1], rows[0][2]), (301, rows[1][1] + " once", rows[1][2]), (302, say("en", 20) + " " + items[0][1], "en"), (303, items[1][1], None)]
    rows += [(310, None, "en"), (311, "", None), (312, "123 !!! 4567", "de")]
    table = spark.createDataFrame([(i, t, lang, f"source{i % 3}", len(t or "")) for i, t, lang in rows], SCHEMA)
    folder = str(tmp_path_factory.mktemp("corpus"))
    table.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_every_stage_keeps_clean_documents_and_their_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    everything = set(_ids(docs))
    known = corpus_pipeline.known_languages(spark, docs, corpus)
    assert everything - set(_ids(known)) == {310, 311, 312}
    single = corpus_pipeline.near_copies(spark, docs, corpus)
    assert everything - set(_ids(single)) == {300, 301}
    clean = corpus_pipeline.benchmark_passages(spark, docs, corpus)
    assert everything - set(_ids(clean)) == {302, 303}
    mixed = corpus_pipeline.source_mix(spark, docs, corpus)
    assert {310, 311}.isdisjoint(_ids(mixed)) and set(_ids(mixed)) <= everything
    for kept in (known, single, clean, mixed):
        assert kept.columns == docs.columns
        changed = kept.distinct().exceptAll(docs.distinct())
        assert changed.count() == 0
    placed = corpus_pipeline.shards(spark, docs, corpus)
    assert placed.columns == [*docs.columns, "shard", "slot"] and _ids(placed) == _ids(docs)
    assert placed.groupBy("shard").agg(F.max("slot").alias("last"), F.count("*").alias("n")).where("last != n - 1").count() == 0


def test_the_pipeline_applies_all_stages(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus)
    assert {300, 301, 302, 303, 310, 311, 312}.isdisjoint(_ids(rows))
    assert set(rows.columns) == {"doc_id", "text", "lang", "source", "n_chars", "shard", "slot"} and rows.count() > 150
    assert len(corpus_pipeline.STAGES) == 5


def test_repeated_rows_and_missing_ids_in_the_stages(spark):
    docs = spark.createDataFrame([(1, "one two three four five six", "a"), (1, "one two three four five six", "a"), (None, "one two three four five six", "b"),
                                  (None, None, None)], "doc_id long, text string, source string").withColumn("keep", F.lit("clash"))
    benchmark = spark.createDataFrame([("x", "other words"), (None, None)], "item_id string, text string")
    assert decontamination.remove_contaminated(docs, benchmark).count() == 4
    assert sharding.shard_documents(docs).count() == 4
    assert corpus_pipeline.near_copies(spark, docs, "").count() == 4


def test_operators_on_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    for out in (sharding.shard_documents(empty), fingerprints.add_fingerprint(empty), mixing.mix_sources(empty), mixing.mixed_documents(empty),
                secret_scan.scan_secrets(empty), language.in_known_language(empty), decontamination.remove_contaminated(empty, benchmark)):
        assert out.count() == 0

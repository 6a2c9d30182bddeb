"""Whole runs: stages that go on after a stop, saved models that are found again."""

import math
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskframe.operators.evaluation import auc_exact
from riskframe.plans import full_run, modelling, portfolio
from riskframe.spec import CREDIT

SMALL = replace(full_run.LANDED_RUN, run_id="first", rf_trees=3, rf_max_depth=3, lr_max_iter=5)


def _counts(rows):
    return {r["item"]: r["rows"] for r in rows.collect()}


@pytest.fixture(scope="module")
def saved(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("runs"))
    modelling.train_compare_models(spark, sf001, SMALL, root)
    return root


def test_open_obligations_are_ranked_by_balance_at_risk(spark, sf001, saved, monkeypatch):
    monkeypatch.setattr(modelling, "fit_split", None)
    rows = modelling.collection_priority_list(spark, sf001, saved).collect()
    open_now = portfolio.latest_obligation_state(spark, sf001).where("not credito_cerrado")
    assert len(rows) == open_now.count() == len({r.record_key for r in rows})
    ranked = sorted(rows, key=lambda r: (r.saldo_en_riesgo is None, -(r.saldo_en_riesgo or 0), r.record_key))
    assert [r.prioridad for r in ranked] == list(range(1, len(rows) + 1))
    assert all(0 <= r.risk_probability <= 1 for r in rows)
    assert all((r.saldo_en_riesgo is None) == (r.ValorSaldoTotal is None) for r in rows)
    assert all(r.ValorSaldoTotal is None or r.saldo_en_riesgo == pytest.approx(r.risk_probability * r.ValorSaldoTotal) for r in rows)


def test_a_saved_model_scores_the_test_rows_as_in_its_run(spark, sf001, saved, monkeypatch):
    monkeypatch.setattr(modelling, "fit_split", None)
    scores = modelling.score_with_saved_model(spark, sf001, saved, name="random_forest")
    assert scores.count() == portfolio.active_frame(spark, sf001).count()
    tested = spark.read.parquet(f"{saved}/scores/first/random_forest")
    # obligations with a row in another month too have a score for each
    once = lambda df, name: df.groupBy("record_key").agg(F.first("risk_probability").alias(name), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")
    both = once(scores, "now").join(once(tested, "then"), "record_key")
    assert both.count() > 3000 and both.where("abs(now - then) > 1e-12").count() == 0
    assert auc_exact(scores.where("actual_label is not null")).first().auc_roc > 0.6


def test_reasons_sum_to_the_log_odds(spark, sf001, saved, monkeypatch):
    monkeypatch.setattr(modelling, "fit_split", None)
    rows = modelling.risk_reason_list(spark, sf001, saved).collect()
    listed = {r.record_key: r.risk_probability for r in modelling.collection_priority_list(spark, sf001, saved, name="logistic_regression").collect()}
    assert {r.record_key: r.risk_probability for r in rows} == pytest.approx(listed)
    assert len({r.base for r in rows}) == 1
    for r in rows:
        assert r.aporte_1 >= r.aporte_2 >= r.aporte_3 and len({r.razon_1, r.razon_2, r.razon_3} & set(CREDIT.predictors)) == 3
        odds = math.log(r.risk_probability / (1 - r.risk_probability))
        assert r.base + r.aporte_1 + r.aporte_2 + r.aporte_3 + r.resto == pytest.approx(odds, abs=1e-6)
    assert sum(math.log(r.risk_probability / (1 - r.risk_probability)) for r in rows) / len(rows) == pytest.approx(rows[0].base)


def test_reasons_score_each_obligation_once(spark, sf001, saved, monkeypatch):
    scored, frame = spark.sparkContext.accumulator(0), modelling.scoring_frame
    count = F.udf(lambda key: scored.add(1) or key).asNondeterministic()
    monkeypatch.setattr(modelling, "scoring_frame", lambda *given: frame(*given).withColumn("record_key", count("record_key")))
    assert modelling.risk_reason_list(spark, sf001, saved).count() == scored.value > 0

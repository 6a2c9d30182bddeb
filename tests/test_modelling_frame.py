"""Model frame, hashed split, weights and evaluation invariants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskframe.operators import dataset as D
from riskframe.operators import evaluation as E
from riskframe.operators import features as FE
from riskframe.operators.ordering import exact_percentiles, running_totals
from riskframe.plans import modelling as MP
from riskframe.spec import CREDIT


def test_model_frame_keeps_labelled_active_rows_and_fills_blanks(spark):
    s = CREDIT
    texts = dict(zip(s.categorical_predictors, ["F", " A ", "", None, "LOC", "M", "T", "14", "consumo", "x"]))
    numbers = dict.fromkeys(s.numeric_predictors, 12.5)
    # Days past due, arrears, closed; the last three rows have no label or are closed.
    cases = {"K1": (95, 10.0, False), "K2": (0, 0.0, False), "K3": (999, 5.0, False), "K4": (None, None, False), "K5": (120, 9.0, True)}
    rows = [{**texts, **numbers, "NumeroDiasMora": d, "ValorMoraTotal": a, "credito_cerrado": c, "NumeroDeObligacion": k} for k, (d, a, c) in cases.items()]
    schema = ", ".join([f"{c} string" for c in texts] + [f"{c} double" for c in numbers]
                       + ["NumeroDiasMora int", "ValorMoraTotal double", "credito_cerrado boolean", "NumeroDeObligacion string"])
    frame = D.model_frame(spark.createDataFrame([tuple(r.values()) for r in rows], schema))
    got = {r.record_key: r for r in frame.collect()}
    labels = sorted(r.riesgo_crediticio_exp for r in got.values())
    assert labels == [0, 0, 1]
    assert {r[s.categorical_predictors[2]] for r in got.values()} == {r[s.categorical_predictors[3]] for r in got.values()} == {"__MISSING__"}
    assert not set(frame.columns) & set(s.sensitive_columns + s.leakage_columns)


def test_missing_predictor_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "NumeroDiasMora int")
    with pytest.raises(ValueError, match="ValorLimite"):
        D.model_frame(df)


def test_split_is_disjoint_exhaustive_and_layout_free(spark, sf001):
    split = MP._split(spark, sf001)
    a = {(r.record_key, r.split) for r in split.select("record_key", "split").collect()}
    b = {(r.record_key, r.split) for r in split.repartition(3).select("record_key", "split").collect()}
    assert a == b
    keys = split.groupBy("record_key").agg(F.countDistinct("split").alias("n"))
    assert keys.where("n > 1").count() == 0
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    total = split.count()
    assert counts["train"] + counts["test"] == total
    assert 0.25 < counts["test"] / total < 0.35


def test_weights_sum_to_rows(spark, sf001):
    w = MP.class_weights(spark, sf001).collect()
    n = sum(r.rows for r in w)
    assert abs(sum(r.rows * r.class_weight for r in w) - n) < 1e-6
    assert abs(w[0].rows * w[0].class_weight - w[1].rows * w[1].class_weight) < 1e-6


def test_running_totals_match_brute_force(spark):
    rows = [("g%d" % (i % 3), float(i % 7), i) for i in range(200)] + [(None, 1.0, 999)]
    df = spark.createDataFrame(rows, "g string, x double, id int").withColumn("one", F.lit(1))
    got = running_totals(df, ["g"], [F.desc("x"), F.asc("id")], ["one"], partitions=5).collect()
    for g in {r[0] for r in rows}:
        mine = sorted([r for r in got if r.g == g], key=lambda r: r.position)
        expect = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        assert [r.id for r in mine] == [r[2] for r in expect]
        assert [r.cum_one for r in mine] == list(range(1, len(expect) + 1))


def test_exact_percentiles_match_percentile_disc(spark):
    rows = [("a", float(v)) for v in [5, 1, 3, 3, 9, float("nan")]] + [("b", None), ("b", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p50, r.p95) for r in exact_percentiles(df, ["g"], "v", [0.5, 0.95], ["p50", "p95"]).collect()}
    assert got == {"a": (3.0, 9.0), "b": (7.0, 7.0)}


def test_curve_areas_and_f1(spark):
    scores = [.9, .8, .8, .6, .4, .3, .2, .1]
    labels = [1, 0, 1, 1, 0, 1, 0, 0]
    df = spark.createDataFrame([("r", "m", f"k{i}", y, float(s > 0.5), s) for i, (s, y) in enumerate(zip(scores, labels))],
                               "run_id string, model string, record_key string, actual_label int, prediction double, "
                               "risk_probability double")
    auc = E.auc_exact(df).collect()[0]
    assert auc.auc_roc == pytest.approx(0.78125)
    assert auc.auc_pr == pytest.approx(0.79375)
    m = E.classification_metrics(df).collect()[0]
    assert (m.tn, m.fp, m.fn, m.tp) == (3, 1, 1, 3)
    empty = E.classification_metrics(df.where("actual_label = 0")).collect()[0]
    assert empty.precision_positive == 0.0 and empty.recall_positive == 0.0 and empty.f1_positive == 0.0


def test_rows_for_fitting_are_dealt_evenly(spark):
    frame = spark.range(3000, numPartitions=1).selectExpr("cast(id as string) as k", "id % 7 as v")
    dealt = D.evenly_dealt(frame)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 3 * spark.sparkContext.defaultParallelism and max(sizes) < 600
    assert sorted(dealt.collect()) == sorted(frame.collect())


def test_medians_are_exact_beyond_the_sketch(spark):
    numbers = CREDIT.numeric_predictors
    rows = spark.range(40001).select(*[F.when(F.col("id") % 5 != i, F.pmod(F.xxhash64("id", F.lit(i)), F.lit(10 ** 9)).cast("double")).alias(c) for i, c in enumerate(numbers)])
    expected = rows.agg(*[F.expr(f"percentile_disc(0.5) within group (order by {c})").alias(c) for c in numbers]).first()
    assert {r.feature: r.fill_value for r in FE.median_fills(rows).collect()} == expected.asDict()

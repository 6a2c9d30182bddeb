"""Both classifiers, from features to reports, on the smallest tables."""

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskframe.operators import evaluation as E
from riskframe.operators import features as FE
from riskframe.plans import modelling, stored_scores
from riskframe.plans.full_run import run_pipeline
from riskframe.spec import CREDIT

SMALL = replace(modelling.DEFAULT_RUN, rf_trees=3, rf_max_depth=3, lr_max_iter=5)


@pytest.fixture(scope="module")
def smallest(data_root):
    return os.path.join(data_root, "sf0.001")


def test_each_row_gets_the_slots_of_its_levels_and_filled_numbers(spark):
    spec = replace(CREDIT, categorical_predictors=("colour", "shape"), numeric_predictors=("size",))
    train = spark.createDataFrame([("red", None, 1.0), ("red", None, 2.0), ("blue", None, 3.0)], "colour string, shape string, size double")
    layout = FE.slot_layout(FE.category_index(train.fillna("none"), spec), spec)
    rows = spark.createDataFrame([("a", "blue", "none", None), ("b", "green", None, 0.0)], "record_key string, colour string, shape string, size double")
    got = sorted(tuple(r) for r in FE.vector_entries(rows, layout, {"size": 2.0}, spec=spec).collect())
    # Slots: red, blue, unknown colour, none, unknown shape, size.
    assert got == [("a", 1, 1.0), ("a", 3, 1.0), ("a", 5, 2.0), ("b", 2, 1.0), ("b", 4, 1.0)]


def test_a_model_loaded_in_a_new_session_scores_alike(spark, smallest):
    assert [(r.rows > 0, r.mismatches) for r in modelling.save_reload_model_check(spark, smallest, SMALL).collect()] == [(True, 0)] * 2


def test_the_full_run_leaves_every_output(spark, smallest):
    out = tempfile.mkdtemp(prefix="full-")
    assert run_pipeline(spark, smallest, SMALL, out).count() == 2
    assert {"profile", "trusted", "validation", "models", "scores", "results"} <= set(os.listdir(out))


def test_a_group_with_one_class_has_no_area(spark):
    scores = spark.createDataFrame([("r", "m", 1, 1.0, 0.9), ("r", "m", 1, 0.0, 0.2), ("s", "m", 0, 0.0, 0.2)],
                                   "run_id string, model string, actual_label int, prediction double, risk_probability double")
    assert {(r.run_id, r.auc_roc) for r in E.auc_exact(scores).collect()} == {("r", 0.0), ("s", 0.0)}
    assert E.auc_binned(scores).count() == 2


def test_a_predictor_without_values_is_named(spark, smallest):
    train = modelling._train(spark, smallest).withColumn("ValorCuota", F.lit(None).cast("double"))
    for fills in (FE.median_fills(train), FE.approx_median_fills(train)):
        with pytest.raises(ValueError, match="ValorCuota"):
            FE.checked_fills(fills)


def test_segments_add_up_to_the_whole(spark, smallest):
    cells = ["test_rows", "tn", "fp", "fn", "tp"]
    parts = stored_scores.segment_model_metrics(spark, smallest).groupBy("run_id", "model").agg(*[F.sum(c).alias(c) for c in cells])
    whole = stored_scores.classification_metrics(spark, smallest).select("run_id", "model", *cells)
    assert sorted(parts.collect()) == sorted(whole.collect())

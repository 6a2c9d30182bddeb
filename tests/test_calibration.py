"""Calibrated scores against the best non-falling fit, found by brute force."""

import random

import pytest
from pyspark.sql import functions as F

from riskframe.operators.calibration import calibrate, calibration_map
from riskframe.plans import stored_scores

SCHEMA = "run_id string, model string, record_key string, actual_label int, risk_probability double"


def _best_fit(pairs):
    """Isotonic regression by its min-max formula, as probability by score."""
    scores = sorted({s for s, _ in pairs})
    sums = [(sum(y for s, y in pairs if s == x), sum(s == x for s, _ in pairs)) for x in scores]
    share = lambda a, b: sum(p for p, _ in sums[a:b + 1]) / sum(n for _, n in sums[a:b + 1])
    return {x: max(min(share(a, b) for b in range(i, len(sums))) for a in range(i + 1)) for i, x in enumerate(scores)}


def test_calibration_is_the_best_rising_fit(spark):
    r = random.Random(5)
    groups = {"one": [(s / 10, y) for s, y in zip((1, 2, 3, 4), (0, 1, 0, 1))], "two": [(s / 10, y) for s, y in zip((1, 2, 2, 3), (0, 1, 0, 0))],
              "only": [(0.3, 1), (0.9, 1)], "many": [(round(r.random(), 2), int(r.random() < 0.4)) for _ in range(300)]}
    rows = [("r", m, f"{m}{i}", y, s) for m, pairs in groups.items() for i, (s, y) in enumerate(pairs)]
    scores = spark.createDataFrame(rows, SCHEMA).repartition(5)
    mapping = calibration_map(scores)
    got = {x.record_key: x.calibrated_probability for x in calibrate(scores, mapping).collect()}
    for m, pairs in groups.items():
        fit = _best_fit(pairs)
        assert [got[f"{m}{i}"] for i in range(len(pairs))] == pytest.approx([fit[s] for s, _ in pairs])
    assert [got[f"two{i}"] for i in range(4)] == pytest.approx([0, 1 / 3, 1 / 3, 1 / 3])
    new = spark.createDataFrame([("r", "one", "a", None, 0.05), ("r", "one", "b", None, 0.95), ("r", "new", "c", None, 0.5)], SCHEMA)
    assert [x.calibrated_probability for x in calibrate(new, mapping).orderBy("record_key").collect()] == [0.0, 1.0, None]


def test_calibrated_scores_keep_the_number_of_positives(spark, odd):
    rows = stored_scores.calibrated_risk_scores(spark, odd)
    assert rows.count() == spark.read.parquet(f"{odd}/run_scores.parquet").count()
    for r in rows.groupBy("run_id", "model").agg(F.sum("calibrated_probability").alias("expected"), F.sum("actual_label").alias("positives")).collect():
        assert r.expected == pytest.approx(r.positives)

"""Comparing, profiling and loading snapshot months, against brute force over the irregular tables."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.operators import drift
from riskframe.operators.evaluation import best_thresholds
from riskframe.plans import modelling, portfolio, stored_scores
from riskframe.spec import CREDIT


@pytest.fixture(scope="module")
def trusted(spark, odd):
    return portfolio.trusted_frame(spark, odd).persist()


def _drift(rows, name):
    """Drift of one predictor between two lists of its values."""
    base, now = ([v for v in side if v not in (None, "")] for side in rows)
    if name in CREDIT.categorical_predictors:
        a, b = (Counter(v or "" for v in side) for side in rows)
        return sum(abs(a[v] / a.total() - b[v] / b.total()) for v in a | b) / 2
    return max(abs(sum(v <= x for v in base) / len(base) - bisect_right(sorted_now, x) / len(now)) for sorted_now in [sorted(now)] for x in {*base, *now[::25]})


def test_predictor_drift_matches_brute_force_both_ways(spark, trusted):
    active = trusted.where("not credito_cerrado and Anio = 2026 and Mes in (3, 4)")
    # few rows, so that every number can be tried; the month before crosses a year
    few = active.where("Mes = 3").unionByName(active.where("Mes = 4").orderBy("NumeroDeObligacion").limit(700))
    few = few.withColumns({"Anio": F.when(F.col("Mes") == 3, 2025).otherwise(2026), "Mes": F.when(F.col("Mes") == 3, 12).otherwise(1)}).persist()
    got = {r.predictor: r for r in drift.predictor_drift(few, 2026, 1).collect()}
    swapped = few.withColumns({"Anio": 4051 - F.col("Anio"), "Mes": 13 - F.col("Mes")})
    back = {r.predictor: r for r in drift.predictor_drift(swapped, 2026, 1).collect()}
    rows = few.select("Mes", *CREDIT.predictors).collect()
    assert set(got) == set(CREDIT.predictors)
    for name, r in got.items():
        sides = [[x[name] for x in rows if x.Mes == m] for m in (12, 1)]
        assert r.missing_base == pytest.approx(sum(v in (None, "") for v in sides[0]) / len(sides[0]))
        assert r.missing_current == pytest.approx(sum(v in (None, "") for v in sides[1]) / len(sides[1]))
        assert (r.drift >= _drift(sides, name) - 1e-12) if name in CREDIT.numeric_predictors else r.drift == pytest.approx(_drift(sides, name))
        assert back[name].drift == pytest.approx(r.drift) and back[name].missing_base == r.missing_current
    alone = drift.predictor_drift(few, 2026, 2).collect()
    assert len(alone) == 18 and all(r.drift is None and r.missing_current is None and r.missing_base is not None for r in alone)


def test_numeric_drift_is_the_largest_gap(spark):
    schema = "Anio int, Mes int, " + ", ".join([f"{c} string" for c in CREDIT.categorical_predictors] + [f"{c} double" for c in CREDIT.numeric_predictors])
    rows = [(2026, 3, *["a"] * 10, *[x] * 8) for x in (1.0, 2.0, 3.0, 4.0)] + [(2026, 4, *["a"] * 10, *[x] * 8) for x in (2.0, 2.0, None, 9.0)]
    got = {r.predictor: r.drift for r in drift.predictor_drift(spark.createDataFrame(rows, schema), 2026, 4).collect()}
    # shares up to 4 are 1 and 2/3
    assert all(got[c] == pytest.approx(1 / 3) for c in CREDIT.numeric_predictors) and all(got[c] == 0 for c in CREDIT.categorical_predictors)


def test_best_thresholds_match_a_full_search(spark, odd):
    rows = defaultdict(list)
    for r in spark.read.parquet(f"{odd}/run_scores.parquet").collect():
        rows[r.run_id, r.model].append((r.risk_probability, r.actual_label))
    for beta in (1.0, 2.0):
        got = {(r.run_id, r.model): r for r in stored_scores.decision_threshold_choice(spark, odd, beta).collect()}
        assert set(got) == set(rows)
        for key, pairs in rows.items():
            sides = [sorted(p for p, y in pairs if y == label) for label in (0, 1)]

            def f_beta(t):
                fp, tp = (len(s) - bisect_right(s, t) for s in sides)
                fn = len(sides[1]) - tp
                total = (1 + beta ** 2) * tp + beta ** 2 * fn + fp
                return (1 + beta ** 2) * tp / total if total else 0.0

            best = max((f_beta(t), t) for t in {0.0, *(p for p, _ in pairs)})
            r = got[key]
            assert (r.f_beta, r.threshold) == pytest.approx(best) and r.f_beta_default == pytest.approx(f_beta(0.5))
            assert r.tn + r.fp + r.fn + r.tp == len(pairs) and r.tp == len(sides[1]) - bisect_right(sides[1], r.threshold)


def test_a_group_without_positives_takes_the_highest_threshold(spark):
    scores = spark.createDataFrame([("r", "m", 0, 0.2), ("r", "m", 0, 0.9)], "run_id string, model string, actual_label int, risk_probability double")
    r = best_thresholds(scores).first()
    assert (r.threshold, r.tn, r.fp, r.fn, r.tp, r.f_beta, r.precision_positive) == (0.9, 2, 0, 0, 0, 0.0, 0.0)


def test_label_rules_agree_with_the_label_in_use(spark, odd, trusted):
    got = {r.regla: r for r in portfolio.label_rule_comparison(spark, odd).collect()}
    rows = [r for r in trusted.where("not credito_cerrado").select("NumeroDiasMora", "ValorMoraTotal", "ValorSaldoTotal").collect() if r[0] != 999]
    late, owed = lambda r, n: r[0] is not None and r[0] >= n, lambda r: r[1] is not None and r[1] > 0
    rules = {"mora_contable": lambda r: late(r, 1) or owed(r), "umbral_30": lambda r: late(r, 30), "experimental": lambda r: late(r, 30) or owed(r)}
    assert list(got) == list(rules)
    for name, rule in rules.items():
        marked = [r for r in rows if rule(r)]
        assert (got[name].registros, got[name].positivos) == (len(rows), len(marked))
        assert got[name].saldo_positivos == pytest.approx(sum(r[2] or 0 for r in marked))
        assert got[name].distintos == sum(rule(r) != rules["experimental"](r) for r in rows)
    assert got["experimental"].positivos == modelling.credit_risk_label(spark, odd).where("riesgo_crediticio_exp = 1").count()


def test_balances_move_from_one_month_to_the_next(spark, trusted):
    got = {r.movimiento: tuple(r)[1:] for r in drift.balance_bridge(trusted, 2026, 4).collect()}
    seen = defaultdict(lambda: {3: [], 4: []})
    for r in trusted.where("Anio = 2026 and Mes in (3, 4)").collect():
        seen[r.NumeroDeObligacion][r.Mes].append((r.credito_cerrado, r.ValorSaldoTotal))
    want = {m: [0, 0.0, 0.0] for m in drift.MOVEMENTS}
    for key, sides in seen.items():
        active = {m: [b or None for closed, b in rows if not closed] for m, rows in sides.items()}
        old, new = (max((b for b in active[m] if b is not None), default=0.0) for m in (3, 4))
        if active[4]:
            kind = "nueva" if not active[3] else "aumento" if new > old else "disminucion" if new < old else "sin_cambio"
        elif active[3]:
            kind = "cerrada" if sides[4] else "ausente"
        else:
            continue
        want[kind] = [want[kind][0] + 1, want[kind][1] + old, want[kind][2] + new]
    assert set(got) == set(drift.MOVEMENTS)
    for kind, (n, old, new) in want.items():
        assert got[kind][0] == n and got[kind][1:] == (pytest.approx(old), pytest.approx(new))

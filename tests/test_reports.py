"""Reports with their expected values, over a few made-up obligations or counted by hand over the irregular tables."""

import datetime as dt
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskframe.operators import dataset as D
from riskframe.operators import evaluation as E
from riskframe.operators import features as FE
from riskframe.operators import portfolio as P
from riskframe.operators import profiling as R
from riskframe.operators.cleaning import build_trusted
from riskframe.plans import modelling, portfolio
from riskframe.sources.tables import write_trusted
from riskframe.spec import CREDIT


def _raw(spark, *rows):
    """Raw text rows; columns not given are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in CREDIT.raw_columns) for r in rows], ", ".join(f"{c} string" for c in CREDIT.raw_columns))


LOAN = {"Anio": "2026", "Mes": " 04", "NumeroDeObligacion": " OB1 ", "Estado": "VIG ", "FechaDeNacimiento": "1980-05-01", "FechaDeOtorgamiento": "31/01/2024",
        "FechaDeVencimiento": "2027-05-29", "NumeroDiasMora": "45.0", "ValorLimite": "1,000.00", "ValorSaldoTotal": "250", "ValorMoraTotal": "0", "ValorCuota": "50"}


def test_a_cleaned_row_has_its_derived_values(spark):
    closed = LOAN | {"FechaDeCancelacion": "2026-04-30", "ValorLimite": "0", "ValorSaldoTotal": "-3", "FechaDeNacimiento": "2026-02-30"}
    later = LOAN | {"FechaDeCancelacion": "2026-05-01", "ValorLimite": None, "ValorSaldoTotal": "0"}
    one, two, three = build_trusted(_raw(spark, LOAN, closed, later)).collect()
    assert (one.Anio, one.Mes, one.NumeroDeObligacion, one.Estado, one.NumeroDiasMora, one.ValorLimite) == (2026, 4, "OB1", "VIG", 45, 1000.0)
    assert (one.fecha_corte, one.credito_cerrado, one.edad_cliente) == (dt.date(2026, 4, 30), False, 45)
    assert (one.antiguedad_credito_meses, one.meses_hasta_vencimiento) == (27, 12)
    assert (one.ratio_utilizacion, one.ratio_cuota_saldo) == (0.25, 0.2)
    assert (two.credito_cerrado, two.edad_cliente, two.ratio_utilizacion, two.ratio_cuota_saldo) == (True, None, None, None)
    assert (three.credito_cerrado, three.ratio_utilizacion, three.ratio_cuota_saldo) == (False, None, None)


def test_the_written_table_is_verified_from_storage(spark, tmp_path):
    trusted = build_trusted(_raw(spark, LOAN, LOAN, LOAN | {"Anio": None}))
    write_trusted(trusted, f"{tmp_path}/t")
    assert tuple(portfolio.verify_trusted(spark.read.parquet(f"{tmp_path}/t")).first()) == (3, 39, False)
    assert portfolio.verify_trusted(trusted.withColumn(CREDIT.label_col, F.lit(1))).first().has_label
    write_trusted(trusted.drop("Sexo", "ratio_utilizacion"), f"{tmp_path}/less")
    assert [r.missing_column for r in modelling.missing_predictor_check(spark, "", f"{tmp_path}/less").collect()] == ["Sexo", "ratio_utilizacion"]


def test_table_summary_compares_the_columns(spark):
    raw = _raw(spark, LOAN, LOAN)
    assert dict(R.table_summary(raw, CREDIT.raw_columns).collect()) == {"rows": "2", "columns": "32", "expected_columns_match": "true", "cut_off_date": "2026-04-30"}
    assert dict(R.table_summary(raw.drop("Sexo"), CREDIT.raw_columns).collect())["expected_columns_match"] == "false"


def test_column_reports_from_one_pass_equal_those_made_alone(spark, odd):
    raw = spark.read.parquet(f"{odd}/portfolio_snapshot.parquet")
    got = {name: sorted(map(tuple, report.collect())) for name, report in R.column_reports(raw, CREDIT.raw_columns, CREDIT.profiled_categories).items()}
    alone = {"summary": R.table_summary(raw, CREDIT.raw_columns), "nulls": R.null_profile(raw), "cardinality": R.cardinality_approx(raw)}
    assert got == {name: sorted(map(tuple, report.collect())) for name, report in alone.items()}


def test_active_distributions_count_every_value(spark, odd):
    active = portfolio.active_frame(spark, odd)
    columns = [*CREDIT.status_columns, CREDIT.days_col]
    want = Counter((c, None if r[c] is None else str(r[c])) for r in active.select(*columns).collect() for c in columns)
    assert {(r["column"], r["value"]): r["count"] for r in P.active_distributions(active).collect()} == want


def test_sketches_keep_their_error_bounds(spark, odd):
    raw = spark.read.parquet(f"{odd}/portfolio_snapshot.parquet")
    for columns in (CREDIT.profiled_categories, ("NumeroDeObligacion", "Identificacion6")):
        exact = dict(R.cardinality_exact(raw, columns).collect())
        for name, about in R.cardinality_approx(raw, columns).collect():
            assert abs(about - exact[name]) <= max(0.15 * exact[name], 0.5)
    active = portfolio.active_frame(spark, odd)
    days = {}
    for r in active.select("Calificacion", "NumeroDiasMora").collect():
        days.setdefault(r[0], []).append(r[1])
    for r in P.rating_stats(active, exact=False, accuracy=1000).collect():
        values = sorted(v for v in days[r.Calificacion] if v is not None)
        for value, p in ((r.p50_dias_mora, 0.5), (r.p95_dias_mora, 0.95)):
            assert bisect_left(values, value) / len(values) <= p + 0.002 and bisect_right(values, value) / len(values) >= p - 0.002


def _frame(spark, labels):
    return spark.createDataFrame([(f"k{i}", y, f"OB{i}") for i, y in enumerate(labels)], f"record_key string, {CREDIT.label_col} int, {D.NATURAL_KEY} string")


def test_labels_and_keys_are_those_of_their_obligations(spark):
    rows = {"OB1": LOAN, "OB2": LOAN | {"NumeroDiasMora": "29"}, "OB3": LOAN | {"NumeroDiasMora": "0", "ValorMoraTotal": "0.01"},
            "OB4": LOAN | {"NumeroDiasMora": "999"}, "OB5": LOAN | {"NumeroDiasMora": None, "ValorMoraTotal": None}, "OB6": LOAN | {"FechaDeCancelacion": "2025-01-01"}}
    frame = D.model_frame(build_trusted(_raw(spark, *[r | {"NumeroDeObligacion": f" {k}"} for k, r in rows.items()])), keep_natural_key=True)
    got = {r[D.NATURAL_KEY]: r for r in frame.collect()}
    assert {k: r.riesgo_crediticio_exp for k, r in got.items()} == {"OB1": 1, "OB2": 0, "OB3": 1, "OB5": 0}
    assert got["OB1"].record_key == "b8eef4f56873714fdb19b3f49cc813c63f1ff6508b31cbdc431d28657e5a7554"


def test_samples_keep_the_share_of_each_label(spark):
    frame = _frame(spark, [int(i % 5 == 0) for i in range(5000)])
    sample = D.stratified_sample(frame, 0.4)
    counts = dict(sample.groupBy(CREDIT.label_col).count().collect())
    assert abs(counts[0] / 4000 - 0.4) < 0.03 and abs(counts[1] / 1000 - 0.4) < 0.05
    assert D.stratified_sample(frame, 1.0).count() == 5000
    assert sample.join(D.stratified_sample(frame.repartition(7), 0.5), "record_key").count() == sample.count()


def test_label_distribution_and_split_summary(spark):
    frame = _frame(spark, [0, 0, 0, 1])
    assert [tuple(r) for r in D.label_distribution(frame, "r").collect()] == [("r", 0, 3, 0.75), ("r", 1, 1, 0.25)]
    split = frame.withColumn(D.SPLIT_COL, F.when(F.col("record_key") == "k0", "test").otherwise("train"))
    got = dict(D.split_summary(split, frame.limit(2), replace(modelling.DEFAULT_RUN, run_id="r")).collect())
    assert len(got) == 13
    assert [got[k] for k in ("run_id", "total_model_rows", "train_rows", "test_rows", "excluded_numero_dias_mora_999", "test_size")] == ["r", "4", "3", "1", "2", "0.3"]


def test_scale_factors_are_standard_deviations_after_filling(spark):
    spec = replace(CREDIT, categorical_predictors=(), numeric_predictors=("a", "b"))
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (None, 5.0), (6.0, float("nan"))], "a double, b double")
    got = {r[0]: r[1] for r in FE.scale_factors(train, {"a": 2.0, "b": 5.0}, spec).collect()}
    assert got == {"a": pytest.approx(statistics.stdev([1, 2, 2, 6])), "b": pytest.approx(0.0)}


def test_errors_are_weighed_by_their_balance(spark):
    rows = [("r", "m", 1, 0.0, 100.0), ("r", "m", 1, 0.0, None), ("r", "m", 1, 1.0, 7.0), ("r", "m", 0, 1.0, 30.0), ("r", "m", 0, 1.0, -5.0), ("s", "m", 0, 0.0, 9.0)]
    scores = spark.createDataFrame(rows, "run_id string, model string, actual_label int, prediction double, saldo double")
    got = {r.run_id: (r.fn_saldo_expuesto, r.fp_saldo_expuesto) for r in E.error_exposure(scores, "saldo").collect()}
    assert got == {"r": (100.0, 25.0), "s": (0.0, 0.0)}


def test_reports_of_several_models_are_joined_by_name_and_ranked(spark):
    one = spark.createDataFrame([("b", 0, 1.0), ("b", 1, 3.0), ("b", 2, 3.0)], "model string, feature_index int, absolute_value double")
    other = spark.createDataFrame([(9.0, "a", 5)], "absolute_value double, model string, feature_index int")
    ranked = modelling.rank_features(modelling.union_reports([one, other])).collect()
    assert [(r.model, r.feature_index) for r in ranked] == [("a", 5), ("b", 1), ("b", 2), ("b", 0)]


def test_models_are_compared_on_every_metric(spark):
    rows = [("r", m, f"k{i}", y, float(p > 0.5), p) for m, ps in {"good": [0.9, 0.8, 0.2, 0.1], "bad": [0.1, 0.9, 0.8, 0.7], "same": [0.7, 0.6, 0.4, 0.3]}.items()
            for i, (y, p) in enumerate(zip([1, 1, 0, 0], ps))]
    scores = spark.createDataFrame(rows, "run_id string, model string, record_key string, actual_label int, prediction double, risk_probability double")
    got = {r.model: r for r in E.model_comparison(scores).collect()}
    assert {m: (r.rank_auc, r.auc_roc, r.accuracy) for m, r in got.items()} == {"good": (1, 1.0, 1.0), "same": (1, 1.0, 1.0), "bad": (3, 0.5, 0.25)}


def test_repeated_obligations_are_found_without_shuffling_whole_rows(spark):
    def row(key, owner=None, kind=None):
        return tuple({CREDIT.key_col: key, CREDIT.year_col: "2026", CREDIT.month_col: "4", "Sexo": owner, "TipoDeObligacion": kind}.get(c) for c in CREDIT.raw_columns)

    rows = [row("1", "ab", "c"), row(" 1", "ab", "c"), row("2", "ab", "c"), row("2", "a", "bc"), row("2", "a", "bc"), row("3", None), row("3", ""), row("4")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CREDIT.raw_columns))
    found = P.obligation_month_duplicates(raw)
    assert [tuple(r) for r in found.collect()] == [("1", 2026, 4, 2, 2), ("2", 2026, 4, 3, 2), ("3", 2026, 4, 2, 2)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()

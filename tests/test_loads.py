"""Month loads and the current-state merge are idempotent and order-free."""

import os
import tempfile

from pyspark.sql import functions as F

from riskframe.operators.portfolio import merge_latest
from riskframe.plans.portfolio import rating_migration_matrix, trusted_frame, vintage_delinquency_curve
from riskframe.sources.tables import read_version, write_report, write_version


def test_latest_state_is_order_free(spark, sf001):
    trusted = trusted_frame(spark, sf001)
    march = trusted.where(F.col("Mes") == 3)
    april = trusted.where(F.col("Mes") != 3)
    one = merge_latest(merge_latest(None, april), march)
    other = merge_latest(merge_latest(None, march), april)
    both = merge_latest(None, trusted)
    rows = lambda df: sorted(map(str, (tuple(r) for r in df.collect())))
    assert rows(one) == rows(other) == rows(both)
    keys = both.groupBy("NumeroDeObligacion").count()
    assert keys.where("count > 1").count() == 0
    in_april = april.where(F.col("Anio").isNotNull() & F.col("Mes").isNotNull()).select(
        F.trim("NumeroDeObligacion").alias("NumeroDeObligacion")).distinct()
    both_months = march.select(F.trim("NumeroDeObligacion").alias("NumeroDeObligacion")).distinct().join(
        in_april, "NumeroDeObligacion")
    kept = both.join(both_months, "NumeroDeObligacion")
    assert kept.count() > 0 and kept.where(F.col("Mes") == 3).count() == 0


def test_a_smaller_load_keeps_the_other_rows_of_a_table(spark, sf001):
    out = tempfile.mkdtemp(prefix="loads-")
    trusted = trusted_frame(spark, sf001)
    write_version(merge_latest(read_version(spark, out), trusted), out)
    before = read_version(spark, out).count()
    os.makedirs(os.path.join(out, "v=2"))  # as a stopped write leaves it
    write_version(merge_latest(read_version(spark, out), trusted.where("Mes = 3").limit(50)), out)
    assert read_version(spark, out).count() == before and os.path.exists(os.path.join(out, "v=2", "_SUCCESS"))


def test_reports_keep_outer_spaces(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "r")
    write_report(spark.createDataFrame([("A1",), ("A1 ",)], "value string"), out)
    assert {r.value for r in spark.read.text(out).collect()} == {"value", "A1", "A1 "}


def test_cohorts_and_migrations_cover_all_rows(spark, sf001):
    active = trusted_frame(spark, sf001).where("not credito_cerrado")
    assert vintage_delinquency_curve(spark, sf001).agg(F.sum("registros")).first()[0] == active.count()
    months = active.groupBy(F.trim("NumeroDeObligacion")).agg(F.count_distinct("Mes").alias("n")).where("n = 2").count()
    matrix = rating_migration_matrix(spark, sf001)
    assert matrix.agg(F.sum("obligaciones")).first()[0] == months > 0
    assert all(abs(r[1] - 1) < 1e-9 for r in matrix.groupBy("calificacion_anterior").agg(F.sum("pct_origen")).collect())

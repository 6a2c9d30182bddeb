"""Jobs over the raw snapshot and the trusted table: parse, clean, profile, validate, report.

Each job takes a Spark session and a folder of Parquet tables and returns a
DataFrame; jobs that land data also write it under the session's shared
workspace folder (see ``riskframe.sources.tables.workspace``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.parsing import parse_amount, parse_date, parse_int
from riskframe.functions.risk import delinquency_bucket
from riskframe.operators import drift
from riskframe.operators import portfolio as P
from riskframe.operators import profiling as R
from riskframe.operators.cleaning import build_trusted, filter_active
from riskframe.sources.months import read_months, read_trusted, write_month
from riskframe.sources.tables import (
    fresh_workspace, read_snapshot, read_table, read_version, write_report, write_trusted, write_version,
)
from riskframe.spec import CREDIT, PortfolioSpec


def expected_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """The raw column names, in order, from the 32-row column contract table."""
    rows = read_table(spark, data_dir, "column_contract").select("position", "column_name").collect()
    return [r.column_name for r in sorted(rows, key=lambda r: r.position)]


def trusted_frame(spark: SparkSession, data_dir: str, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """The trusted table computed lazily from the raw snapshot (no write)."""
    return build_trusted(read_snapshot(spark, data_dir, spec), spec)


def active_frame(spark: SparkSession, data_dir: str, spec: PortfolioSpec = CREDIT) -> DataFrame:
    return filter_active(trusted_frame(spark, data_dir, spec), spec)


# Parsing views ---------------------------------------------------------------

def parse_integer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_snapshot(spark, data_dir)
    return raw.select(CREDIT.key_col, *[parse_int(c).alias(c) for c in CREDIT.integer_columns])


def parse_money_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_snapshot(spark, data_dir)
    return raw.select(CREDIT.key_col, *[parse_amount(c).alias(c) for c in CREDIT.amount_columns])


def parse_date_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_snapshot(spark, data_dir)
    return raw.select(CREDIT.key_col, *[parse_date(c).alias(c) for c in CREDIT.date_columns])


def age_and_term_months(spark: SparkSession, data_dir: str) -> DataFrame:
    s = CREDIT
    return trusted_frame(spark, data_dir).select(s.key_col, s.age_col, s.tenure_col, s.term_col)


def delinquency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    s = CREDIT
    return active_frame(spark, data_dir).select(
        s.key_col, s.days_col, delinquency_bucket(s.days_col, s).alias(s.bucket_col)
    )


# Cleaning and landing ----------------------------------------------------------

def clean_to_trusted(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Cleans the snapshot into the trusted table, overwriting the whole folder, and reads it back."""
    output = output or fresh_workspace(spark, "trusted")
    write_trusted(trusted_frame(spark, data_dir), output)
    return read_trusted(spark, output)


def verify_trusted_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the trusted table, reads it back from storage and reports rows, columns, label presence."""
    output = fresh_workspace(spark, "trusted")
    write_trusted(trusted_frame(spark, data_dir), output)
    back = spark.read.parquet(output)
    return verify_trusted(back)


def verify_trusted(df: DataFrame, label: str = CREDIT.label_col) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).alias("columns"), F.lit(label in df.columns).alias("has_label")
    )


def load_month(spark: SparkSession, raw: DataFrame, output: str, year: int, month: int,
               spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Cleans one (year, month) of ``raw`` and replaces only that partition of ``output``.

    A rerun, also after a stopped load, leaves exactly one copy of the month, and
    a month without rows ends up empty.  Readers see the month as it was until the
    load is complete.
    """
    month_rows = build_trusted(raw, spec).where(
        (F.col(spec.year_col) == year) & (F.col(spec.month_col) == month)
    )
    write_month(month_rows, output, {spec.year_col: year, spec.month_col: month})
    return read_trusted(spark, output, spec).where(
        (F.col(spec.year_col) == year) & (F.col(spec.month_col) == month)
    )


def trusted_month_overwrite(spark: SparkSession, data_dir: str, year: int = 2026, month: int = 4,
                            output: str | None = None) -> DataFrame:
    output = output or fresh_workspace(spark, "trusted")
    return load_month(spark, read_snapshot(spark, data_dir), output, year, month)


# Validation reports --------------------------------------------------------------

def aging_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.aging_report(active_frame(spark, data_dir))


def closed_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.status_summary(trusted_frame(spark, data_dir))


def active_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.active_distributions(active_frame(spark, data_dir))


def state_substate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.state_breakdown(active_frame(spark, data_dir))


def rating_delinquency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.rating_stats(active_frame(spark, data_dir), exact=True)


def rating_delinquency_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.rating_stats(active_frame(spark, data_dir), exact=False)


def quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.quality_checks(trusted_frame(spark, data_dir))


def aging_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.aging_by_rating(active_frame(spark, data_dir))


def exposure_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.exposure_by_segment(active_frame(spark, data_dir))


def borrower_concentration_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return P.borrower_concentration(active_frame(spark, data_dir), k)


def monthly_snapshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.monthly_trend(trusted_frame(spark, data_dir))


def latest_obligation_state(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merges the snapshot into a current-state table keyed by obligation number and writes it."""
    output = output or fresh_workspace(spark, "current_state")
    write_version(P.merge_latest(read_version(spark, output), trusted_frame(spark, data_dir)), output)
    return read_version(spark, output).select(*CREDIT.trusted_columns)


def vintage_delinquency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of active balance 30 or more days past due by origination month and months on book."""
    return P.vintage_curve(active_frame(spark, data_dir))


def rating_migration_matrix(spark: SparkSession, data_dir: str, year: int = 2026, month: int = 4) -> DataFrame:
    """Obligations active in a month and the one before, by their ratings in both."""
    return P.rating_migration(active_frame(spark, data_dir), year, month)


def balance_movement_bridge(spark: SparkSession, data_dir: str, year: int = 2026, month: int = 4) -> DataFrame:
    """How the active balance moved from the month before: new, grown, reduced, closed and missing obligations."""
    return drift.balance_bridge(trusted_frame(spark, data_dir), year, month)


def predictor_drift_check(spark: SparkSession, data_dir: str, year: int = 2026, month: int = 4) -> DataFrame:
    """How far each model predictor moved since the month before, to read before a saved model scores the new month."""
    return drift.predictor_drift(active_frame(spark, data_dir), year, month)


def label_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each candidate for the risk label would mark among the active obligations."""
    return P.label_rules(active_frame(spark, data_dir))


def impossible_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.impossible_dates(read_snapshot(spark, data_dir))


def quarantine_unparseable_values(spark: SparkSession, data_dir: str, trusted: str | None = None) -> DataFrame:
    """Lists unparseable cells and writes them beside the trusted table, to ``<trusted>_quarantine``."""
    output = f"{trusted or fresh_workspace(spark, 'trusted')}_quarantine"
    cells = P.quarantine_cells(read_snapshot(spark, data_dir))
    cells.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def validate_trusted_job(spark: SparkSession, data_dir: str, output: str | None = None,
                         spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Cleans the snapshot into a stored trusted table, validates that and returns the quality-checks row."""
    output = output or fresh_workspace(spark, "validation")
    write_trusted(trusted_frame(spark, data_dir, spec), os.path.join(output, "trusted"), spec)
    return validate_trusted(read_trusted(spark, os.path.join(output, "trusted"), spec), output, spec)


def validate_trusted(trusted: DataFrame, output: str, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Writes all validation reports of a stored trusted table; returns the quality-checks row."""
    active = filter_active(trusted, spec)
    write_report(P.status_summary(trusted, spec), os.path.join(output, "active_status"))
    write_distributions(P.active_distributions(active, spec), [*spec.status_columns, spec.days_col], os.path.join(output, "active_distribution"))
    write_report(P.state_breakdown(active, spec), os.path.join(output, "active_estado_subestado"))
    write_report(P.rating_stats(active, spec, exact=False), os.path.join(output, "active_calificacion_mora"))
    write_report(P.aging_report(active, spec), os.path.join(output, "active_mora_buckets"))
    write_report(P.quality_checks(trusted, spec), os.path.join(output, "quality_checks"))
    return trusted.sparkSession.read.schema(
        "total_rows bigint, valor_limite_negativo bigint, saldo_negativo bigint, mora_negativa bigint, "
        "cuota_negativa bigint, otorgamiento_posterior_vencimiento bigint, "
        "cancelacion_anterior_otorgamiento bigint, edad_fuera_rango_18_100 bigint, numero_dias_mora_999 bigint"
    ).option("header", True).csv(os.path.join(output, "quality_checks"))


def write_distributions(counts: DataFrame, columns: list[str], prefix: str) -> None:
    """Writes value counts of several columns, made in one pass, as one report each (``<prefix>_<column>``)."""
    counts = counts.persist()
    try:
        for col in columns:
            write_report(counts.where(F.col("column") == col), f"{prefix}_{col}")
    finally:
        counts.unpersist()


# Profiling of the raw snapshot -------------------------------------------------------

def null_blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.null_profile(read_table(spark, data_dir, "portfolio_snapshot"))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_count(read_snapshot(spark, data_dir))


def category_cardinality_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cardinality_exact(read_table(spark, data_dir, "portfolio_snapshot"))


def category_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cardinality_approx(read_table(spark, data_dir, "portfolio_snapshot"))


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.value_counts(read_snapshot(spark, data_dir), list(CREDIT.status_columns))


def unknown_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unknown_codes(read_snapshot(spark, data_dir))


def obligation_month_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.obligation_month_duplicates(read_snapshot(spark, data_dir))


def raw_profile_job(spark: SparkSession, data_dir: str, output: str | None = None,
                    spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Profiles the raw snapshot as read and writes every report; returns the summary."""
    raw = read_table(spark, data_dir, "portfolio_snapshot")
    return profile_raw(raw, expected_columns(spark, data_dir), output or fresh_workspace(spark, "profile"), spec)


def profile_raw(raw: DataFrame, expected: list[str], output: str, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Writes the profile reports of raw rows; returns the summary."""
    for name, report in R.column_reports(raw, expected, spec.profiled_categories, spec.cutoff).items():
        write_report(report, os.path.join(output, name))
    write_report(R.duplicate_count(raw, spec.sensitive_columns), os.path.join(output, "duplicates"))
    write_distributions(R.value_counts(raw, spec.status_columns), list(spec.status_columns), os.path.join(output, "distribution"))
    return raw.sparkSession.read.schema("metric string, value string").option("header", True).csv(
        os.path.join(output, "summary"))


def monthly_profile_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Profiles every month of the snapshot, each from its own rows, and reports them with their total."""
    output = output or fresh_workspace(spark, "profile_history")
    write_trusted(trusted_frame(spark, data_dir), os.path.join(output, "trusted"))
    trusted = read_trusted(spark, os.path.join(output, "trusted"))
    for year, month in trusted.select(CREDIT.year_col, CREDIT.month_col).distinct().collect():
        profile_month(trusted, os.path.join(output, "profiles"), year, month)
    return profile_history(spark, os.path.join(output, "profiles"))


def profile_month(trusted: DataFrame, profiles: str, year: int | None, month: int | None, spec: PortfolioSpec = CREDIT) -> None:
    """Profiles one month of a stored trusted table, reading its partition alone, and replaces the month's stored profile."""
    same = lambda c, v: F.col(c).isNull() if v is None else F.col(c) == v
    rows = trusted.where(same(spec.year_col, year) & same(spec.month_col, month))
    write_month(R.column_sketches(rows, spec), profiles, {spec.year_col: year, spec.month_col: month})


def profile_history(spark: SparkSession, profiles: str, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """The stored profiles of all months and, merged from them, that of all rows."""
    schema = T.StructType([*T._parse_datatype_string(R.SKETCHES).fields, T.StructField(spec.year_col, T.IntegerType()), T.StructField(spec.month_col, T.IntegerType())])
    return R.sketch_report(read_months(spark, profiles, schema), spec)

"""The whole monthly flow under one run id: land, profile, clean, validate, model.

Each stage starts from what the one before it stored, and is skipped when the
run's ledger says that it is complete.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.cleaning import build_trusted, filter_active
from riskframe.plans import ingest, modelling, portfolio
from riskframe.runs import MODELS, Runs
from riskframe.sources.months import read_trusted
from riskframe.sources.tables import fresh_workspace, read_snapshot, read_table, table_path, write_trusted
from riskframe.spec import CREDIT, PortfolioSpec, RunConfig

#: Settings of a run over landed files.
LANDED_RUN = replace(modelling.DEFAULT_RUN, rf_trees=20, rf_max_depth=6, lr_max_iter=20)
ITEMS = ("accepted_files", "rejected_files", "raw_rows", "trusted_rows", "active_rows", "frame_rows", "train_rows", "test_rows",
         "scores_logistic_regression", "scores_random_forest")


def run_stages(runs: Runs, config: RunConfig, source: str, raw: Callable[[], DataFrame], expected: list[str], spec: PortfolioSpec = CREDIT) -> dict[str, int]:
    """Profiles, cleans, validates and models the raw rows stored at ``source``; returns the row counts of all stages.

    Writes ``profile``, ``trusted``, ``validation``, ``models``, ``scores`` and
    ``results``, each with a folder for the run, so other runs keep theirs.
    Rows without an obligation number are cleaned but not modelled.
    """
    run_id, spark = config.run_id, runs.spark
    trusted = runs.folder("trusted", run_id)

    def profile(output: str) -> dict[str, int]:
        portfolio.profile_raw(raw(), expected, output, spec)
        return {}

    def clean(output: str) -> dict[str, int]:
        write_trusted(build_trusted(raw(), spec), output, spec)
        rows = read_trusted(spark, output, spec)
        return {"trusted_rows": rows.count(), "active_rows": filter_active(rows, spec).count()}

    def validate(output: str) -> dict[str, int]:
        portfolio.validate_trusted(read_trusted(spark, trusted, spec), output, spec)
        return {}

    def model(_: str) -> dict[str, int]:
        return modelling.compare_models(read_trusted(spark, trusted, spec).where(F.trim(spec.key_col) != ""), runs, config, spec)

    return {
        **runs.once(run_id, "profile", [source], runs.folder("profile", run_id), profile),
        **runs.once(run_id, "trusted", [source], trusted, clean),
        **runs.once(run_id, "validation", [trusted], runs.folder("validation", run_id), validate),
        **runs.once(run_id, MODELS, [trusted], runs.folder(MODELS, run_id), model),
    }


def run_pipeline(spark: SparkSession, data_dir: str, config: RunConfig = modelling.DEFAULT_RUN, output: str | None = None) -> DataFrame:
    """Runs all stages on the snapshot table and returns the metrics, one row per model."""
    runs = Runs(spark, output or fresh_workspace(spark, "full_run"))
    run_stages(runs, config, table_path(data_dir, "portfolio_snapshot"), lambda: read_snapshot(spark, data_dir), portfolio.expected_columns(spark, data_dir))
    return modelling.stored_metrics(runs, config.run_id)


def run_delimited(spark: SparkSession, path: str, output: str, config: RunConfig = LANDED_RUN, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Runs all stages on delimited files in storage, of any size; returns the row counts of the stages."""
    expected = list(spec.raw_columns)
    return _landed_run(Runs(spark, output), path, lambda to: ingest.ingest_delimited(spark, path, to, spec.raw_columns), config, expected)


def landed_files_full_run(spark: SparkSession, data_dir: str, config: RunConfig = LANDED_RUN, output: str | None = None) -> DataFrame:
    """Runs all stages on the landed files; returns the row counts of the stages (run_id, item, rows)."""
    expected = portfolio.expected_columns(spark, data_dir)
    files = read_table(spark, data_dir, "landing_files")
    runs = Runs(spark, output or fresh_workspace(spark, "full_run"))
    return _landed_run(runs, table_path(data_dir, "landing_files"), lambda to: ingest.ingest_landed(spark, files, expected, to), config, expected)


def _landed_run(runs: Runs, source: str, ingest_to: Callable[[str], DataFrame], config: RunConfig, expected: list[str]) -> DataFrame:
    landing = runs.folder("landing", config.run_id)
    lines = os.path.join(landing, "lines")

    def land(output: str) -> dict[str, int]:
        accepted = ingest_to(output)
        return {**ingest.stored_file_counts(runs.spark, output), "raw_rows": accepted.count()}

    raw = lambda: ingest.accepted_lines(runs.spark.read.parquet(lines)).select(*expected)
    counts = {**runs.once(config.run_id, "landing", [source], landing, land), **run_stages(runs, config, lines, raw, expected)}
    return runs.spark.createDataFrame([(config.run_id, item, counts[item]) for item in ITEMS], "run_id string, item string, rows bigint")

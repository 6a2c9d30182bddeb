"""Reports over stored test-set scores of past runs (one row per run, model and record)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import evaluation as E
from riskframe.operators.calibration import calibrate, calibration_map
from riskframe.sources.tables import fresh_workspace, read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_scores")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_counts(_scores(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.classification_metrics(_scores(spark, data_dir))


def auc_roc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.auc_exact(_scores(spark, data_dir)).select("run_id", "model", "auc_roc")


def auc_pr_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.auc_exact(_scores(spark, data_dir)).select("run_id", "model", "auc_pr")


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.auc_binned(_scores(spark, data_dir))


def run_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.model_comparison(_scores(spark, data_dir))


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.decile_lift(_scores(spark, data_dir))


def segment_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of each run and model per product and loan purpose; scores without a stored record count as unknown."""
    segment = ["TipoDeObligacion", "Destino"]
    records = read_table(spark, data_dir, "scored_records").select("run_id", "record_key", *segment, "ValorSaldoTotal")
    metrics = E.segment_metrics(_scores(spark, data_dir).join(records, ["run_id", "record_key"], "left"), segment, "ValorSaldoTotal")
    return metrics.select("run_id", "model", *segment, "test_rows", "tn", "fp", "fn", "tp", "accuracy", "precision_positive", "recall_positive",
                          "f1_positive", "auc_roc", "auc_pr", "fn_saldo_expuesto", "fp_saldo_expuesto")


def decision_threshold_choice(spark: SparkSession, data_dir: str, beta: float = 1.0) -> DataFrame:
    """The threshold that best balances precision and recall for each run and model; a ``beta`` above 1 favours recall."""
    return E.best_thresholds(_scores(spark, data_dir), beta)


def calibrated_risk_scores(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stored scores with calibrated probabilities; the mapping is stored under ``output``, one folder per run and model."""
    output = output or fresh_workspace(spark, "calibration")
    scores = _scores(spark, data_dir).select("run_id", "model", "record_key", "actual_label", "risk_probability")
    calibration_map(scores).write.mode("overwrite").partitionBy("run_id", "model").parquet(output)
    mapping = spark.read.schema("low double, high double, probability double, run_id string, model string").parquet(output)
    return calibrate(scores, mapping)

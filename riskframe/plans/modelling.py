"""Modelling jobs: model frame, hashed split, weights, features, both classifiers, scores, reports.

Every preprocessing step is fitted on the training rows only.  The split frame
is persisted once and released at the end, since counts, fits and scoring all
read it.  The training rows' feature vectors are persisted while models are fitted.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.risk import is_labelled, pseudonym, risk_label
from riskframe.operators import dataset as D
from riskframe.operators import evaluation as E
from riskframe.operators import features as FE
from riskframe.operators import models as M
from riskframe.operators.cleaning import filter_active
from riskframe.operators.ordering import running_totals
from riskframe.operators.portfolio import latest_per_key
from riskframe.plans.portfolio import trusted_frame
from riskframe.runs import MODELS, Runs
from riskframe.sources.tables import fresh_workspace, read_snapshot, write_report, write_scores, write_trusted
from riskframe.spec import CREDIT, PortfolioSpec, RunConfig

DEFAULT_RUN = RunConfig(run_id="20260430T000000Z")


def _frame(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN,
           spec: PortfolioSpec = CREDIT) -> DataFrame:
    return sampled_frame(trusted_frame(spark, data_dir, spec), config, spec)


def sampled_frame(trusted: DataFrame, config: RunConfig = DEFAULT_RUN, spec: PortfolioSpec = CREDIT) -> DataFrame:
    frame = D.model_frame(trusted, spec, config.salt, keep_natural_key=True)
    return D.stratified_sample(frame, config.sample_fraction, config.seed)


def _split(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN,
           spec: PortfolioSpec = CREDIT) -> DataFrame:
    return D.with_split(_frame(spark, data_dir, config, spec), config.test_size, config.seed)


def _public(df: DataFrame) -> DataFrame:
    return df.drop(D.NATURAL_KEY)


# Frame, label, key and split -------------------------------------------------------

def missing_predictor_check(spark: SparkSession, data_dir: str, trusted: str | None = None) -> DataFrame:
    """Predictors absent from the stored trusted table at ``trusted``; without one, the snapshot is cleaned and stored first."""
    if trusted is None:
        trusted = fresh_workspace(spark, "trusted")
        write_trusted(trusted_frame(spark, data_dir), trusted)
    missing = D.missing_predictors(spark.read.parquet(trusted).columns)
    return spark.createDataFrame([(m,) for m in missing], "missing_column string")


def credit_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    s = CREDIT
    rows = D.labelled_active(trusted_frame(spark, data_dir), s)
    return rows.select(F.trim(F.col(s.key_col)).alias(s.key_col), s.days_col, s.arrears_col,
                       F.col(s.label_col).cast("int"))


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return _public(_frame(spark, data_dir))


def record_pseudonym_key(spark: SparkSession, data_dir: str, salt: str = DEFAULT_RUN.salt) -> DataFrame:
    key = F.trim(F.col(CREDIT.key_col))
    keys = read_snapshot(spark, data_dir).select(key.alias("__k")).where(
        F.col("__k").isNotNull() & (F.col("__k") != "")).distinct()
    return keys.select(pseudonym(F.col("__k"), salt).alias(D.KEY_COL))


def hash_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select(D.KEY_COL, CREDIT.label_col, D.SPLIT_COL)


def stratified_label_sample(spark: SparkSession, data_dir: str, fraction: float = 1.0) -> DataFrame:
    return _public(_frame(spark, data_dir, replace(DEFAULT_RUN, sample_fraction=fraction)))


def _train(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    return _split(spark, data_dir, config).where(F.col(D.SPLIT_COL) == "train")


def _test(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    return _split(spark, data_dir, config).where(F.col(D.SPLIT_COL) == "test")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.class_weights(_train(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN.run_id) -> DataFrame:
    return D.label_distribution(_frame(spark, data_dir), run_id)


def _excluded(trusted: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    active = filter_active(trusted, spec)
    return active.where(~is_labelled(spec.days_col, spec))


def split_summary(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    return D.split_summary(_split(spark, data_dir, config), _excluded(trusted_frame(spark, data_dir)), config)


def label_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.label_rate_by_category(_frame(spark, data_dir))


def numeric_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.numeric_summary(_frame(spark, data_dir))


# Features ------------------------------------------------------------------------

def category_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.category_index(_train(spark, data_dir))


def one_hot_slot_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.slot_layout(FE.category_index(_train(spark, data_dir)))


def median_imputation_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.checked_fills(FE.median_fills(_train(spark, data_dir)))


def median_imputation_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.checked_fills(FE.approx_median_fills(_train(spark, data_dir)))


def numeric_scale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(spark, data_dir)
    return FE.scale_factors(train, FE.collect_fills(FE.median_fills(train)))


def feature_vector_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split(spark, data_dir)
    train = split.where(F.col(D.SPLIT_COL) == "train")
    test = split.where(F.col(D.SPLIT_COL) == "test")
    layout = FE.slot_layout(FE.category_index(train))
    fills = FE.collect_fills(FE.median_fills(train))
    return FE.vector_entries(test, layout, fills)


# Fitting, scoring and evaluation ---------------------------------------------------------

@dataclass
class FittedRun:
    config: RunConfig
    split: DataFrame
    train: DataFrame
    test: DataFrame
    preprocessing: PipelineModel
    models: dict
    names: list


def fit_models(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN,
               which: tuple[str, ...] = (M.LOGISTIC, M.FOREST), spec: PortfolioSpec = CREDIT) -> FittedRun:
    return fit_split(_split(spark, data_dir, config, spec), config, which, spec)


def fit_split(split: DataFrame, config: RunConfig, which: tuple[str, ...] = (M.LOGISTIC, M.FOREST), spec: PortfolioSpec = CREDIT) -> FittedRun:
    """Persists a model frame with its split and fits shared preprocessing and the requested models on the training rows."""
    split = D.evenly_dealt(split.drop(D.NATURAL_KEY)).persist()
    train = split.where(F.col(D.SPLIT_COL) == "train")
    test = split.where(F.col(D.SPLIT_COL) == "test")
    vectors, pre = prepare(train, spec)
    try:
        models = {name: fit_model(name, vectors, pre, config, spec) for name in (M.LOGISTIC, M.FOREST) if name in which}
    finally:
        vectors.unpersist()
    return FittedRun(config, split, train, test, pre, models, M.slot_names(pre, spec))


def prepare(train: DataFrame, spec: PortfolioSpec = CREDIT) -> tuple[DataFrame, PipelineModel]:
    """The persisted feature vectors of the training rows with their class weights, and the preprocessing fitted on them."""
    fills = FE.collect_fills(FE.median_fills(train, spec), spec)
    pre = M.fit_preprocessing(train, fills, spec)
    return M.training_vectors(D.add_class_weights(train, spec.label_col), pre, spec).persist(), pre


def fit_model(name: str, vectors: DataFrame, preprocessing: PipelineModel, config: RunConfig, spec: PortfolioSpec = CREDIT) -> PipelineModel:
    fit = M.fit_logistic if name == M.LOGISTIC else M.fit_forest
    return fit(vectors, preprocessing, config, spec)


def union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    """The same report of several models, one below the other, by column name."""
    return reduce(DataFrame.unionByName, reports)


def _scores(run: FittedRun, spec: PortfolioSpec = CREDIT) -> DataFrame:
    return union_reports(M.score(m, run.test, run.config.run_id, name, run.config.threshold, spec, keep=(spec.balance_col,))
                         for name, m in run.models.items())


def _diagnostics(spark: SparkSession, run: FittedRun) -> DataFrame:
    kinds = {M.LOGISTIC: ("coefficient", M.coefficients), M.FOREST: ("importance", M.importances)}
    schema = "run_id string, model string, metric string, feature_index int, feature_name string, value double, absolute_value double"
    return union_reports(spark.createDataFrame([(run.config.run_id, name, metric, i, slot, v, abs(v)) for i, slot, v in values(run.models[name], run.names)], schema)
                         for name, (metric, values) in kinds.items() if name in run.models)


def rank_features(diagnostics: DataFrame) -> DataFrame:
    """Orders diagnostics by model, then magnitude descending, then slot; no limit."""
    return diagnostics.orderBy("model", F.desc("absolute_value"), "feature_index")


def train_logistic_model(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    run = fit_models(spark, data_dir, config, (M.LOGISTIC,))
    try:
        M.save_model(run.models[M.LOGISTIC], fresh_workspace(spark, "models"), config.run_id, M.LOGISTIC)
        lr = run.models[M.LOGISTIC].stages[-1]
        rows = [(i, n, v) for i, n, v in M.coefficients(run.models[M.LOGISTIC], run.names)]
        rows.append((-1, "intercept", float(lr.intercept)))
        return spark.createDataFrame(rows, "slot int, slot_name string, coefficient double").orderBy("slot")
    finally:
        run.split.unpersist()


def train_random_forest(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    run = fit_models(spark, data_dir, config, (M.FOREST,))
    try:
        M.save_model(run.models[M.FOREST], fresh_workspace(spark, "models"), config.run_id, M.FOREST)
        trees = run.models[M.FOREST].stages[-1].trees
        rows = [(i, t.numNodes, t.depth) for i, t in enumerate(trees)]
        return spark.createDataFrame(rows, "tree int, nodes int, depth int")
    finally:
        run.split.unpersist()


def score_test_split(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    run = fit_models(spark, data_dir, config)
    root = fresh_workspace(spark, "scores")
    try:
        for name, model in run.models.items():
            write_scores(M.score(model, run.test, config.run_id, name, config.threshold), root, config.run_id, name)
    finally:
        run.split.unpersist()
    return spark.read.parquet(*[os.path.join(root, config.run_id, n) for n in run.models])


def logistic_coefficients(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    run = fit_models(spark, data_dir, config, (M.LOGISTIC,))
    run.split.unpersist()
    return _diagnostics(spark, run).orderBy("feature_index")


def forest_importances(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    run = fit_models(spark, data_dir, config, (M.FOREST,))
    run.split.unpersist()
    return _diagnostics(spark, run).orderBy("feature_index")


def ranked_feature_diagnostics(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    run = fit_models(spark, data_dir, config)
    run.split.unpersist()
    out = os.path.join(fresh_workspace(spark, "results"), config.run_id, "feature_diagnostics")
    write_report(rank_features(_diagnostics(spark, run)), out)
    return rank_features(spark.read.schema(
        "run_id string, model string, metric string, feature_index int, feature_name string, value double, "
        "absolute_value double").option("header", True).csv(out))


def error_exposure(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    run = fit_models(spark, data_dir, config)
    try:
        return spark.createDataFrame(
            E.error_exposure(_scores(run), CREDIT.balance_col).collect(),
            "run_id string, model string, fn_saldo_expuesto double, fp_saldo_expuesto double")
    finally:
        run.split.unpersist()


def save_reload_model_check(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Saves each model with its preprocessing, loads it back from storage and compares test scores."""
    run = fit_models(spark, data_dir, config)
    root = fresh_workspace(spark, "models")
    rows = []
    try:
        test = run.test.persist()
        for name, model in run.models.items():
            path = M.save_model(model, root, config.run_id, name)
            before = M.score(model, test, config.run_id, name).select(
                "record_key", F.col("prediction").alias("p0"), F.col("risk_probability").alias("q0"),
                F.monotonically_increasing_id().alias("__row"))
            reloaded = M.load_model_in(spark.newSession(), path)
            after = M.score(reloaded, test, config.run_id, name).select(
                F.col("prediction").alias("p1"), F.col("risk_probability").alias("q1"),
                F.monotonically_increasing_id().alias("__row"))
            both = before.join(after, "__row", "full_outer")
            stats = both.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("p0").isNull() | F.col("p1").isNull() | (F.col("p0") != F.col("p1"))
                           | (F.abs(F.col("q0") - F.col("q1")) > 1e-12)).alias("mismatches"),
            ).collect()[0]
            rows.append((config.run_id, name, stats.rows, stats.mismatches))
        test.unpersist()
    finally:
        run.split.unpersist()
    return spark.createDataFrame(rows, "run_id string, model string, rows bigint, mismatches bigint")


def scoring_frame(trusted: DataFrame, spec: PortfolioSpec = CREDIT, salt: str = DEFAULT_RUN.salt) -> DataFrame:
    """All active rows with model-frame preprocessing; label NULL where the rule excludes the row."""
    D.require_predictors(trusted, spec)
    active = filter_active(trusted, spec)
    label = F.when(is_labelled(spec.days_col, spec), risk_label(spec.days_col, spec.arrears_col, spec))
    return active.select(
        pseudonym(F.trim(F.col(spec.key_col)), salt).alias(D.KEY_COL), label.cast("int").alias(spec.label_col),
        *D.fill_categories(spec), *[F.col(c) for c in spec.numeric_predictors],
    )


def score_with_saved_model(spark: SparkSession, data_dir: str, runs: str, run_id: str | None = None, name: str = M.LOGISTIC) -> DataFrame:
    """Scores every active obligation with a model saved under ``runs`` and writes the scores there.

    Takes the run whose models were saved last, unless ``run_id`` names one.  Nothing is fitted.
    """
    store = Runs(spark, runs)
    run_id, path = store.find_model(name, run_id)
    scores = M.score(M.load_model(path), scoring_frame(trusted_frame(spark, data_dir)), run_id, name)
    return spark.read.parquet(write_scores(scores, os.path.join(runs, "portfolio_scores"), run_id, name))


def collection_priority_list(spark: SparkSession, data_dir: str, runs: str, run_id: str | None = None, name: str = M.FOREST,
                             spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Ranks every open obligation by the balance at risk: its probability of default times its balance.

    An obligation counts once, as of its latest month.  The model is found as in
    ``score_with_saved_model``; the list is written under its run and name.
    """
    store = Runs(spark, runs)
    run_id, path = store.find_model(name, run_id)
    obligations = scoring_frame(latest_per_key(trusted_frame(spark, data_dir, spec), spec), spec)
    scores = M.score(M.load_model(path), obligations, run_id, name, spec=spec, keep=(spec.balance_col,))
    at_risk = scores.withColumn("saldo_en_riesgo", F.col("risk_probability") * F.col(spec.balance_col))
    ranked = running_totals(at_risk, [], [F.desc_nulls_last("saldo_en_riesgo"), F.asc("record_key")])
    ranked = ranked.select("run_id", "model", "record_key", spec.balance_col, "risk_probability", "saldo_en_riesgo", F.col("position").alias("prioridad"))
    return spark.read.parquet(write_scores(ranked, os.path.join(runs, "collection"), run_id, name))


def risk_reason_list(spark: SparkSession, data_dir: str, runs: str, run_id: str | None = None, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """The three predictors that raise each open obligation's log-odds most above the portfolio's average.

    Obligations are those of ``collection_priority_list``; the model is the run's
    saved logistic regression.  The contributions, the rest and the average sum
    to the obligation's log-odds.  The list is written under the run.
    """
    store = Runs(spark, runs)
    run_id, path = store.find_model(M.LOGISTIC, run_id)
    model = M.load_model(path)
    obligations = scoring_frame(latest_per_key(trusted_frame(spark, data_dir, spec), spec), spec)
    rows = M.log_odds_parts(model, obligations, spec).select("record_key", "risk_probability", "parts").persist()
    try:
        means = [m or 0.0 for m in rows.agg(*[F.avg(F.col("parts")[i]) for i in range(len(spec.predictors))]).first()]
        reasons = F.array(*[F.struct((F.lit(mean) - F.col("parts")[i]).alias("less"), F.lit(name).alias("name")) for i, (name, mean) in enumerate(zip(spec.predictors, means))])
        ranked = rows.withColumn("reasons", F.array_sort(reasons))
        reason = lambda i: [F.col("reasons")[i]["name"].alias(f"razon_{i + 1}"), (-F.col("reasons")[i]["less"]).alias(f"aporte_{i + 1}")]
        rest = F.aggregate(F.slice("reasons", 4, len(means)), F.lit(0.0), lambda a, r: a - r["less"])
        listed = ranked.select(F.lit(run_id).alias("run_id"), "record_key", "risk_probability", *reason(0), *reason(1), *reason(2), rest.alias("resto"),
                               F.lit(float(model.stages[-1].intercept) + sum(means)).alias("base"))
        return spark.read.parquet(write_scores(listed, os.path.join(runs, "reasons"), run_id, M.LOGISTIC))
    finally:
        rows.unpersist()


METRIC_COLUMNS = ["run_id", "model", "test_rows", "accuracy", "precision_positive", "recall_positive",
                  "f1_positive", "auc_roc", "auc_pr", "tn", "fp", "fn", "tp", "fn_saldo_expuesto",
                  "fp_saldo_expuesto"]


def train_compare_models(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN,
                         output: str | None = None, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Fits and compares both models on the snapshot; see ``compare_models``."""
    output = output or fresh_workspace(spark, "runs")
    compare_models(trusted_frame(spark, data_dir, spec), Runs(spark, output), config, spec)
    return stored_metrics(Runs(spark, output), config.run_id)


def stored_metrics(runs: Runs, run_id: str) -> DataFrame:
    """The test metrics of a run, one row per model."""
    return runs.spark.read.parquet(runs.folder("results", run_id, "metrics_table")).orderBy("model")


def compare_models(trusted: DataFrame, runs: Runs, config: RunConfig = DEFAULT_RUN, spec: PortfolioSpec = CREDIT) -> dict[str, int]:
    """Fits both models on one split of the trusted rows and writes models, scores and every run report.

    Layout: models/<run>/<model>, scores/<run>/<model> (with the balance, which
    the reports need), results/<run>/{label_distribution, split_summary,
    confusion_matrix, metrics, feature_diagnostics}.  Then the run is recorded, so
    its models can be found.  Returns the rows of the frame, of both sides of the
    split, and of the scores stored for each model.
    """
    spark, run_id = trusted.sparkSession, config.run_id
    report = lambda name: runs.folder("results", run_id, name)
    run = fit_split(D.with_split(sampled_frame(trusted, config, spec), config.test_size, config.seed), config, spec=spec)
    try:
        frame = run.split
        write_report(D.label_distribution(frame, run_id, spec.label_col), report("label_distribution"))
        write_report(D.split_summary(frame, _excluded(trusted, spec), config, spec), report("split_summary"))
        sides = {r[D.SPLIT_COL]: r["count"] for r in frame.groupBy(D.SPLIT_COL).count().collect()}
        paths = []
        for name, model in run.models.items():
            M.save_model(model, os.path.join(runs.root, MODELS), run_id, name)
            scores = M.score(model, run.test, run_id, name, config.threshold, spec, keep=(spec.balance_col,))
            paths.append(write_scores(scores, os.path.join(runs.root, "scores"), run_id, name))
        scored = spark.read.parquet(*paths)
        write_report(E.confusion_counts(scored, label_name=spec.label_col), report("confusion_matrix"))
        metrics = E.classification_metrics(scored).join(E.auc_exact(scored), ["run_id", "model"]).join(
            E.error_exposure(scored, spec.balance_col), ["run_id", "model"]).select(*METRIC_COLUMNS)
        metrics.write.mode("overwrite").parquet(report("metrics_table"))
        write_report(spark.read.parquet(report("metrics_table")), report("metrics"))
        write_report(rank_features(_diagnostics(spark, run)), report("feature_diagnostics"))
    finally:
        run.split.unpersist()
    stored = {r.model: r["count"] for r in scored.groupBy("model").count().collect()}
    counts = {"frame_rows": sum(sides.values()), "train_rows": sides.get("train", 0), "test_rows": sides.get("test", 0),
              **{f"scores_{name}": stored.get(name, 0) for name in run.models}}
    runs.record(run_id, MODELS, [], runs.folder(MODELS, run_id), counts)
    return counts

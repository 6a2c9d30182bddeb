"""Labelled, leakage-free model frames: label, pseudonym key, sampling, split and weights.

Splits and samples hash a caller-chosen key with a seed, so a row's side never
depends on file layout, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.risk import hash_below, is_labelled, pseudonym, risk_label
from riskframe.operators.cleaning import filter_active
from riskframe.spec import CREDIT, PortfolioSpec, RunConfig

KEY_COL = "record_key"
SPLIT_COL = "split"
WEIGHT_COL = "class_weight"
# Internal column carrying the stripped natural key that splits and samples hash.
NATURAL_KEY = "__natural_key"


def missing_predictors(columns: Sequence[str], spec: PortfolioSpec = CREDIT) -> list[str]:
    """Predictors absent from ``columns`` (exact, case-sensitive), sorted."""
    present = set(columns)
    return sorted(c for c in spec.predictors if c not in present)


def require_predictors(df: DataFrame, spec: PortfolioSpec = CREDIT) -> None:
    missing = missing_predictors(df.columns, spec)
    if missing:
        raise ValueError(f"missing predictor columns: {', '.join(missing)}")


def check_feature_spec(spec: PortfolioSpec = CREDIT) -> None:
    """Rejects a spec whose predictors include a sensitive or leakage column."""
    bad = sorted(set(spec.predictors) & (set(spec.sensitive_columns) | set(spec.leakage_columns)))
    if bad:
        raise ValueError(f"predictors must not include sensitive or leakage columns: {', '.join(bad)}")


def labelled_active(trusted: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Active rows minus the special days code, with the risk label added."""
    active = filter_active(trusted, spec)
    return active.where(is_labelled(spec.days_col, spec)).withColumn(
        spec.label_col, risk_label(spec.days_col, spec.arrears_col, spec)
    )


def fill_categories(spec: PortfolioSpec = CREDIT) -> list:
    """Categorical predictors with NULL or "" replaced by the missing token."""
    return [
        F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(spec.missing_token)).alias(c)
        for c in spec.categorical_predictors
    ]


def model_frame(trusted: DataFrame, spec: PortfolioSpec = CREDIT, salt: str = RunConfig.salt,
                keep_natural_key: bool = False) -> DataFrame:
    """Key, label and the 18 predictors of active labelled rows; nothing else.

    ``keep_natural_key`` also keeps the stripped obligation number (as an
    internal column) for hashing splits; it never reaches a model.
    """
    check_feature_spec(spec)
    require_predictors(trusted, spec)
    rows = labelled_active(trusted, spec)
    natural = F.trim(F.col(spec.key_col))
    cols = [
        pseudonym(natural, salt).alias(KEY_COL),
        F.col(spec.label_col).cast("int"),
        *fill_categories(spec),
        *[F.col(c) for c in spec.numeric_predictors],
    ]
    if keep_natural_key:
        cols.append(natural.alias(NATURAL_KEY))
    return rows.select(*cols)


def with_split(frame: DataFrame, test_size: float = RunConfig.test_size, seed=RunConfig.seed,
               key: str = NATURAL_KEY) -> DataFrame:
    """Adds ``split`` = 'test' for the hashed share ``test_size`` of keys, else 'train'."""
    return frame.withColumn(
        SPLIT_COL, F.when(hash_below(key, "split", seed, test_size), F.lit("test")).otherwise(F.lit("train"))
    )


def stratified_sample(frame: DataFrame, fraction: float = 1.0, seed=RunConfig.seed,
                      key: str = NATURAL_KEY) -> DataFrame:
    """Keeps the hashed share ``fraction`` of keys, the same for both label classes."""
    if fraction >= 1.0:
        return frame
    return frame.where(hash_below(key, "sample", seed, fraction))


def evenly_dealt(frame: DataFrame) -> DataFrame:
    """The same rows in tasks of about equal size, a few for each core.

    A fit passes over its rows dozens of times, and each pass waits for the largest
    task; files give too few and uneven ones.  The rows of a task are sorted, so a
    seeded fit doesn't depend on the order in which they arrive.
    """
    tasks = 3 * max(frame.sparkSession.sparkContext.defaultParallelism, frame.rdd.getNumPartitions())
    return frame.repartition(tasks, *frame.columns).sortWithinPartitions(*frame.columns)


def class_weights(train: DataFrame, label: str = CREDIT.label_col) -> DataFrame:
    """(label, rows, class_weight = N / (classes present * rows)); weighted rows sum to N."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.agg(F.sum("rows").alias("__n"), F.count(F.lit(1)).alias("__k"))
    return counts.join(F.broadcast(totals), how="inner").select(
        F.col(label), F.col("rows"), (F.col("__n") / (F.col("__k") * F.col("rows"))).alias(WEIGHT_COL)
    ).orderBy(label)


def add_class_weights(train: DataFrame, label: str = CREDIT.label_col) -> DataFrame:
    """Adds ``class_weight`` to each row; the weight table has one row per label class."""
    weights = class_weights(train, label).select(label, WEIGHT_COL)
    return train.join(F.broadcast(weights), label, "left")


def label_distribution(frame: DataFrame, run_id: str, label: str = CREDIT.label_col) -> DataFrame:
    """(run_id, label, count, pct) over the whole frame, ordered by label."""
    counts = frame.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("__n"))
    return counts.join(F.broadcast(total), how="inner").select(
        F.lit(run_id).alias("run_id"), F.col(label).cast("int"), F.col("count"),
        (F.col("count") / F.col("__n")).alias("pct"),
    ).orderBy(label)


def split_summary(split_frame: DataFrame, excluded: DataFrame, config: RunConfig,
                  spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Thirteen (metric, value) rows describing the run: counts, seed, settings, label notes.

    ``excluded`` holds the active rows dropped for the special days code.
    """
    counts = split_frame.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(SPLIT_COL) == "train").alias("train"),
        F.count_if(F.col(SPLIT_COL) == "test").alias("test"),
    ).join(F.broadcast(excluded.agg(F.count(F.lit(1)).alias("excluded"))), how="inner")
    metrics = [
        ("run_id", F.lit(config.run_id)),
        ("total_model_rows", F.col("total").cast("string")),
        ("train_rows", F.col("train").cast("string")),
        ("test_rows", F.col("test").cast("string")),
        ("seed", F.lit(str(config.seed))),
        ("test_size", F.lit(str(config.test_size))),
        ("rf_trees", F.lit(str(config.rf_trees))),
        ("rf_max_depth", F.lit(str(config.rf_max_depth))),
        ("lr_max_iter", F.lit(str(config.lr_max_iter))),
        ("excluded_numero_dias_mora_999", F.col("excluded").cast("string")),
        ("target_rule", F.lit(spec.label_rule_text)),
        ("target_status", F.lit(spec.label_status_text)),
        ("scope", F.lit(spec.scope_text)),
    ]
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in metrics
    ])))


def label_rate_by_category(frame: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Per categorical predictor and value: rows, positives and positive rate."""
    pairs = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("feature"), F.col(c).alias("value"))
        for i, c in enumerate(spec.categorical_predictors)
    ])
    long = frame.select(F.col(spec.label_col).alias("__y"), F.inline(pairs))
    return long.groupBy("pos", "feature", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("__y").cast("bigint").alias("positives")
    ).select(
        "pos", "feature", "value", "rows", "positives", (F.col("positives") / F.col("rows")).alias("positive_rate")
    ).orderBy("feature", F.desc("rows"), "value").drop("pos")


def numeric_summary(frame: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Per numeric predictor: rows, missing (NULL or NaN), min, max and mean of the rest."""
    aggs = []
    for c in spec.numeric_predictors:
        x = F.col(c).cast("double")
        ok = F.when(~F.isnan(x), x)
        aggs += [F.count_if(x.isNull() | F.isnan(x)).alias(f"{c}__missing"), F.min(ok).alias(f"{c}__min"),
                 F.max(ok).alias(f"{c}__max"), F.avg(ok).alias(f"{c}__mean")]
    one = frame.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col("__rows").alias("rows"),
                 F.col(f"{c}__missing").cast("bigint").alias("missing"), F.col(f"{c}__min").alias("min"),
                 F.col(f"{c}__max").alias("max"), F.col(f"{c}__mean").alias("mean"))
        for c in spec.numeric_predictors
    ])))

"""Evaluation of scored rows: confusion cells, metrics, exact and binned AUC, lift, exposure.

Input is any scores table with group columns (by default ``run_id`` and
``model``), a 0/1 label, a 0/1 prediction and a probability of class 1.
Curve areas come from distributed running totals over distinct scores (see
``riskframe.operators.ordering``), so no group is ever held by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ordering import running_totals

GROUP = ("run_id", "model")
LABEL = "actual_label"
PREDICTION = "prediction"
SCORE = "risk_probability"


def _ratio(num, den):
    return F.coalesce(F.try_divide(num, den), F.lit(0.0)).cast("double")


def confusion_counts(scores: DataFrame, group: Sequence[str] = GROUP, label: str = LABEL,
                     label_name: str = "riesgo_crediticio_exp") -> DataFrame:
    """(group..., label, prediction, count) for each cell present."""
    return scores.groupBy(*group, F.col(label).cast("int").alias(label_name), PREDICTION).agg(
        F.count(F.lit(1)).alias("count")
    ).orderBy(*group, label_name, PREDICTION)


def classification_metrics(scores: DataFrame, group: Sequence[str] = GROUP, label: str = LABEL) -> DataFrame:
    """tn, fp, fn, tp, accuracy and positive-class precision, recall and F1; a zero denominator gives 0."""
    y, p = F.col(label), F.col(PREDICTION)
    cells = scores.groupBy(*group).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return cells.select(
        *group, "test_rows", "tn", "fp", "fn", "tp",
        _ratio(F.col("tp") + F.col("tn"), F.col("test_rows")).alias("accuracy"),
        precision.alias("precision_positive"), recall.alias("recall_positive"),
    ).withColumn(
        "f1_positive",
        _ratio(2 * F.col("precision_positive") * F.col("recall_positive"),
               F.col("precision_positive") + F.col("recall_positive")),
    )


def _curve_points(scores: DataFrame, group: Sequence[str], label: str, score: str) -> DataFrame:
    """One row per group and distinct score (descending) with cumulative tp and fp counts."""
    per_score = scores.groupBy(*group, score).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum(1 - F.col(label).cast("long")).alias("neg"),
    )
    points = running_totals(per_score, group, [F.desc(score)], ["pos", "neg"], totals=True)
    return points.withColumnsRenamed({"cum_pos": "tp", "cum_neg": "fp", "position": "rank",
                                      "total_pos": "P", "total_neg": "N", "group_rows": "last_rank"})


def _areas(points: DataFrame, prev_tp, prev_fp) -> list:
    tp, fp, P, N = F.col("tp"), F.col("fp"), F.col("P"), F.col("N")
    roc = F.try_divide(fp - prev_fp, N) * F.try_divide(tp + prev_tp, 2 * P)
    precision = tp / (tp + fp)
    prev_precision = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(precision)
    pr = F.try_divide(tp - prev_tp, P) * (precision + prev_precision) / 2
    return [roc, pr]


def auc_exact(scores: DataFrame, group: Sequence[str] = GROUP, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Exact areas under the ROC and precision-recall curves, one point per distinct score.

    ROC runs from (0, 0) to (1, 1) in trapezoids; the PR curve starts at recall 0
    with the first point's precision.  A group lacking a class gets 0.0.
    """
    points = _curve_points(scores, group, label, score)
    roc, pr = _areas(points, F.col("tp") - F.col("pos"), F.col("fp") - F.col("neg"))
    summed = points.groupBy(*group, "P", "N").agg(F.sum(roc).alias("roc"), F.sum(pr).alias("pr"))
    ok_roc = (F.col("P") > 0) & (F.col("N") > 0)
    return summed.select(
        *group,
        F.when(ok_roc, F.col("roc")).otherwise(F.lit(0.0)).alias("auc_roc"),
        F.when(F.col("P") > 0, F.col("pr")).otherwise(F.lit(0.0)).alias("auc_pr"),
    )


def auc_binned(scores: DataFrame, group: Sequence[str] = GROUP, label: str = LABEL, score: str = SCORE,
               num_bins: int = 1000) -> DataFrame:
    """Areas from a curve down-sampled to about ``num_bins`` points at evenly spaced score ranks.

    Only the kept points (at most twice ``num_bins`` per group) are windowed.
    """
    points = _curve_points(scores, group, label, score)
    step = F.greatest(F.floor(F.col("last_rank") / num_bins), F.lit(1))
    kept = points.where(((F.col("rank") % step) == 0) | (F.col("rank") == F.col("last_rank")))
    w = Window.partitionBy(*group).orderBy("rank")
    prev_tp = F.coalesce(F.lag("tp").over(w), F.lit(0))
    prev_fp = F.coalesce(F.lag("fp").over(w), F.lit(0))
    with_prev = kept.select("*", prev_tp.alias("__ptp"), prev_fp.alias("__pfp"))
    roc, pr = _areas(with_prev, F.col("__ptp"), F.col("__pfp"))
    summed = with_prev.groupBy(*group, "P", "N").agg(F.sum(roc).alias("roc"), F.sum(pr).alias("pr"))
    return summed.select(
        *group,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("roc")).otherwise(F.lit(0.0)).alias("auc_roc"),
        F.when(F.col("P") > 0, F.col("pr")).otherwise(F.lit(0.0)).alias("auc_pr"),
    )


def error_exposure(scores: DataFrame, amount: str, group: Sequence[str] = GROUP, label: str = LABEL) -> DataFrame:
    """Summed un-imputed ``amount`` over false negatives and over false positives; 0.0 when none."""
    y, p = F.col(label), F.col(PREDICTION)
    return scores.groupBy(*group).agg(
        F.coalesce(F.sum(F.when((y == 1) & (p == 0), F.col(amount))), F.lit(0.0)).alias("fn_saldo_expuesto"),
        F.coalesce(F.sum(F.when((y == 0) & (p == 1), F.col(amount))), F.lit(0.0)).alias("fp_saldo_expuesto"),
    )


def best_thresholds(scores: DataFrame, beta: float = 1.0, group: Sequence[str] = GROUP, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Per group the decision threshold with the largest F-beta, ties going to the highest, and the counts and metrics there.

    A threshold marks the rows with a higher score.  Candidates are 0 and every
    score of the group.  ``f_beta_default`` is the F-beta at 0.5.  The points
    come from running totals, so no group is held by one task.
    """
    rows = scores.select(*group, F.col(score).alias("threshold"), F.col(label).cast("long").alias("pos"), (1 - F.col(label).cast("long")).alias("neg"))
    zero = rows.select(*group).distinct().withColumns({"threshold": F.lit(0.0), "pos": F.lit(0).cast("long"), "neg": F.lit(0).cast("long")})
    per = rows.unionByName(zero).groupBy(*group, "threshold").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    points = running_totals(per, group, [F.desc("threshold")], ["pos", "neg"], totals=True)
    tp, fp = F.col("cum_pos") - F.col("pos"), F.col("cum_neg") - F.col("neg")
    cells = points.select(*group, "threshold", (F.col("total_neg") - fp).alias("tn"), fp.alias("fp"), (F.col("total_pos") - tp).alias("fn"), tp.alias("tp"))
    weight = float(beta) ** 2
    hits = (1 + weight) * F.col("tp")
    cells = cells.withColumn("f_beta", _ratio(hits, hits + weight * F.col("fn") + F.col("fp")))
    # at 0.5 the same rows are marked as at the highest candidate that isn't above it
    default = F.max_by("f_beta", F.when(F.col("threshold") <= 0.5, F.col("threshold")))
    best = cells.groupBy(*group).agg(F.max(F.struct("f_beta", "threshold", "tn", "fp", "fn", "tp")).alias("best"), default.alias("f_beta_default"))
    return best.select(*group, "best.threshold", "best.tn", "best.fp", "best.fn", "best.tp", _ratio(F.col("best.tp"), F.col("best.tp") + F.col("best.fp")).alias("precision_positive"),
                       _ratio(F.col("best.tp"), F.col("best.tp") + F.col("best.fn")).alias("recall_positive"), "best.f_beta", "f_beta_default")


def segment_metrics(scores: DataFrame, segment: Sequence[str], amount: str, group: Sequence[str] = GROUP) -> DataFrame:
    """Metrics, exact AUCs and exposure per group and segment; NULL segments are segments of their own.

    AUCs are NULL where a segment lacks a class.
    """
    null = "\u0000"
    keyed = scores.withColumns({c: F.coalesce(F.trim(c), F.lit(null)) for c in segment})
    keys = [*group, *segment]
    metrics = classification_metrics(keyed, keys).join(auc_exact(keyed, keys), keys).join(error_exposure(keyed, amount, keys), keys)
    both = (F.col("tp") + F.col("fn") > 0) & (F.col("tn") + F.col("fp") > 0)
    return metrics.withColumns({**{c: F.nullif(F.col(c), F.lit(null)) for c in segment}, **{c: F.when(both, F.col(c)) for c in ("auc_roc", "auc_pr")}})


def model_comparison(scores: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Metrics and exact AUCs per group, ranked by AUC-ROC (ties share the lower rank)."""
    metrics = classification_metrics(scores, group)
    aucs = auc_exact(scores, group)
    both = metrics.join(aucs, list(group), "inner")
    return both.withColumn("rank_auc", F.rank().over(Window.orderBy(F.desc("auc_roc"))).cast("int")).orderBy(
        "rank_auc", *group)


def decile_lift(scores: DataFrame, group: Sequence[str] = GROUP, label: str = LABEL, score: str = SCORE,
                key: str = "record_key") -> DataFrame:
    """Per group and score decile (probability descending, key ascending): rows, positives, lift."""
    ordered = running_totals(scores.select(*group, label, score, key), group, [F.desc(score), F.asc(key)], [label], totals=True)
    ordered = ordered.withColumn("__rate", F.col(f"total_{label}") / F.col("group_rows"))
    decile = (1 + F.floor(10 * (F.col("position") - 1) / F.col("group_rows"))).cast("int")
    per = ordered.groupBy(*group, decile.alias("decile"), "__rate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(label).cast("long")).alias("positives"),
        F.min(score).alias("min_probability"),
        F.max(score).alias("max_probability"),
    )
    rate = F.col("positives") / F.col("rows")
    return per.select(
        *group, "decile", "rows", "positives", "min_probability", "max_probability",
        rate.alias("positive_rate"),
        F.when(F.col("__rate") > 0, rate / F.col("__rate")).otherwise(F.lit(0.0)).alias("lift"),
    ).orderBy(*group, "decile")

"""Reference SQL (DuckDB dialect) for the stored-score reports, over a view named ``run_scores``."""

CONFUSION_COUNTS_SQL = """
SELECT run_id, model, actual_label AS riesgo_crediticio_exp, prediction, COUNT(*) AS count
FROM run_scores GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3, 4"""

CLASSIFICATION_METRICS_SQL = """
WITH c AS (
  SELECT run_id, model, COUNT(*) AS test_rows,
    COUNT(*) FILTER (WHERE actual_label = 0 AND prediction = 0) AS tn,
    COUNT(*) FILTER (WHERE actual_label = 0 AND prediction = 1) AS fp,
    COUNT(*) FILTER (WHERE actual_label = 1 AND prediction = 0) AS fn,
    COUNT(*) FILTER (WHERE actual_label = 1 AND prediction = 1) AS tp
  FROM run_scores GROUP BY 1, 2),
r AS (
  SELECT *, COALESCE((tp + tn) / NULLIF(test_rows, 0), 0.0) AS accuracy,
    COALESCE(tp / NULLIF(tp + fp, 0), 0.0) AS precision_positive,
    COALESCE(tp / NULLIF(tp + fn, 0), 0.0) AS recall_positive
  FROM c)
SELECT run_id, model, test_rows, tn, fp, fn, tp, accuracy, precision_positive, recall_positive,
  COALESCE(2 * precision_positive * recall_positive / NULLIF(precision_positive + recall_positive, 0), 0.0)
    AS f1_positive
FROM r"""

_CURVE = """
WITH s AS (
  SELECT run_id, model, risk_probability AS p, SUM(actual_label) AS pos, COUNT(*) - SUM(actual_label) AS neg
  FROM run_scores GROUP BY 1, 2, 3),
c AS (
  SELECT *, SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp,
    SUM(pos) OVER (PARTITION BY run_id, model) AS np, SUM(neg) OVER (PARTITION BY run_id, model) AS nn
  FROM s WINDOW w AS (PARTITION BY run_id, model ORDER BY p DESC ROWS UNBOUNDED PRECEDING))
"""

AUC_ROC_EXACT_SQL = _CURVE + """
SELECT run_id, model,
  CASE WHEN MAX(np) > 0 AND MAX(nn) > 0 THEN SUM(neg / nn * (2 * tp - pos) / (2 * np)) ELSE 0.0 END AS auc_roc
FROM c GROUP BY 1, 2"""

AUC_PR_EXACT_SQL = _CURVE + """
SELECT run_id, model,
  CASE WHEN MAX(np) > 0 THEN SUM(pos / np * (tp / (tp + fp) +
    CASE WHEN tp - pos + fp - neg > 0 THEN (tp - pos) / (tp - pos + fp - neg) ELSE tp / (tp + fp) END) / 2)
  ELSE 0.0 END AS auc_pr
FROM c GROUP BY 1, 2"""

SCORE_DECILE_LIFT_SQL = """
WITH o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, model ORDER BY risk_probability DESC, record_key) AS pos,
    COUNT(*) OVER (PARTITION BY run_id, model) AS n, AVG(actual_label) OVER (PARTITION BY run_id, model) AS rate
  FROM run_scores),
d AS (SELECT *, CAST(1 + floor(10 * (pos - 1) / n) AS INTEGER) AS decile FROM o)
SELECT run_id, model, decile, COUNT(*) AS rows, CAST(SUM(actual_label) AS BIGINT) AS positives,
  MIN(risk_probability) AS min_probability, MAX(risk_probability) AS max_probability,
  SUM(actual_label) / COUNT(*) AS positive_rate,
  CASE WHEN MAX(rate) > 0 THEN SUM(actual_label) / COUNT(*) / MAX(rate) ELSE 0.0 END AS lift
FROM d GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

"""Each job against reference SQL run by DuckDB on the same tables (a clean and an irregular folder)."""

import pytest

from riskframe.plans import portfolio as P
from riskframe.plans import modelling as MP
from riskframe.plans import portfolio_sql as PS
from riskframe.plans import stored_scores as SS
from riskframe.plans import stored_scores_sql as SSQ
from compare import duckdb_rows, same_rows

CASES = [
    (P.parse_integer_fields, PS.PARSE_INTEGER_FIELDS_SQL, False),
    (P.parse_money_fields, PS.PARSE_MONEY_FIELDS_SQL, False),
    (P.parse_date_fields, PS.PARSE_DATE_FIELDS_SQL, False),
    (P.age_and_term_months, PS.AGE_AND_TERM_MONTHS_SQL, False),
    (P.delinquency_buckets, PS.DELINQUENCY_BUCKETS_SQL, False),
    (P.aging_report, PS.AGING_REPORT_SQL, True),
    (P.closed_status_summary, PS.CLOSED_STATUS_SUMMARY_SQL, True),
    (P.state_substate_breakdown, PS.STATE_SUBSTATE_BREAKDOWN_SQL, True),
    (P.rating_delinquency_stats, PS.RATING_DELINQUENCY_STATS_SQL, True),
    (P.quality_rule_counts, PS.QUALITY_RULE_COUNTS_SQL, True),
    (P.aging_by_rating, PS.AGING_BY_RATING_SQL, True),
    (P.exposure_by_segment, PS.EXPOSURE_BY_SEGMENT_SQL, True),
    (P.monthly_snapshot_trend, PS.MONTHLY_SNAPSHOT_TREND_SQL, True),
    (P.null_blank_profile, PS.NULL_BLANK_PROFILE_SQL, False),
    (P.duplicate_row_count, PS.DUPLICATE_ROW_COUNT_SQL, True),
    (P.category_cardinality_exact, PS.CATEGORY_CARDINALITY_EXACT_SQL, False),
    (P.status_value_counts, PS.STATUS_VALUE_COUNTS_SQL, True),
    (P.unknown_code_check, PS.UNKNOWN_CODE_CHECK_SQL, True),
    (MP.credit_risk_label, PS.CREDIT_RISK_LABEL_SQL, False),
    (SS.confusion_counts, SSQ.CONFUSION_COUNTS_SQL, True),
    (SS.classification_metrics, SSQ.CLASSIFICATION_METRICS_SQL, False),
    (SS.auc_roc_exact, SSQ.AUC_ROC_EXACT_SQL, False),
    (SS.auc_pr_exact, SSQ.AUC_PR_EXACT_SQL, False),
    (SS.score_decile_lift, SSQ.SCORE_DECILE_LIFT_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql, ordered):
    import os

    data_dir = os.path.join(data_root, folder)
    got = job(spark, data_dir).collect()
    want = duckdb_rows(data_dir, sql)
    same_rows(got, want, ordered=ordered)

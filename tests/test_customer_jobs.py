"""Customer jobs against their reference SQL, on sf0.01 and on the odd tables."""

import pytest

from retentio.plans import customers as C
from tests.compare import assert_same_rows, duck

CASES = [
    (C.reference_date, C.REFERENCE_DATE_SQL),
    (C.customer_rfm, C.CUSTOMER_RFM_SQL),
    (C.rfm_scores_clamped, C.RFM_SCORES_CLAMPED_SQL),
    (C.rfm_scores_width_bucket, C.RFM_SCORES_WIDTH_BUCKET_SQL),
    (C.rfm_scores_ntile, C.RFM_SCORES_NTILE_SQL),
    (C.frequency_rule_score, C.FREQUENCY_RULE_SCORE_SQL),
    (C.rfm_segment_summary, C.RFM_SEGMENT_SUMMARY_SQL),
    (C.trailing_order_counts, C.TRAILING_ORDER_COUNTS_SQL),
    (C.customer_avg_order_value, C.CUSTOMER_AVG_ORDER_VALUE_SQL),
    (C.customer_avg_delivery_days, C.CUSTOMER_AVG_DELIVERY_DAYS_SQL),
    (C.customer_avg_review, C.CUSTOMER_AVG_REVIEW_SQL),
    (C.customer_payment_mix, C.CUSTOMER_PAYMENT_MIX_SQL),
    (C.customer_heavy_bulky_share, C.CUSTOMER_HEAVY_BULKY_SHARE_SQL),
    (C.customer_ontime_rate, C.CUSTOMER_ONTIME_RATE_SQL),
    (C.snapshot_split, C.SNAPSHOT_SPLIT_SQL),
    (C.forward_churn_label, C.FORWARD_CHURN_LABEL_SQL),
    (C.recency_churn_label, C.RECENCY_CHURN_LABEL_SQL),
    (C.churn_rate_by_rfm_segment, C.CHURN_RATE_BY_RFM_SEGMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_marts_match_sql(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    con = duck(tables)
    assert_same_rows(C.churn_features(spark, tables, warehouse=scratch), con, C.CHURN_FEATURES_SQL)
    assert_same_rows(C.churn_snapshot(spark, tables, warehouse=scratch), con, C.CHURN_SNAPSHOT_SQL)
    assert_same_rows(C.refresh_rfm_marts(spark, tables, warehouse=scratch), con, C.REFRESH_RFM_MARTS_SQL)

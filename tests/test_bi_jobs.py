"""BI, staging and data-quality jobs against their reference SQL."""

import pytest

from retentio.plans import bi as B
from retentio.plans import quality as Q
from retentio.plans import staging as S
from tests.compare import assert_same_rows, duck

CASES = [
    (B.daily_revenue, B.DAILY_REVENUE_SQL),
    (B.rolling_clv_90d, B.ROLLING_CLV_90D_SQL),
    (B.daily_kpis, B.DAILY_KPIS_SQL),
    (B.seller_dominant_state, B.SELLER_DOMINANT_STATE_SQL),
    (B.seller_pareto, B.SELLER_PARETO_SQL),
    (B.geo_state_shares, B.GEO_STATE_SHARES_SQL),
    (B.review_distribution, B.REVIEW_DISTRIBUTION_SQL),
    (S.stage_orders, S.STAGE_ORDERS_SQL),
    (S.stage_order_items, S.STAGE_ORDER_ITEMS_SQL),
    (S.stage_products, S.STAGE_PRODUCTS_SQL),
    (S.flag_heavy_bulky, S.FLAG_HEAVY_BULKY_SQL),
    (S.stage_reviews, S.STAGE_REVIEWS_SQL),
    (S.stage_payments, S.STAGE_PAYMENTS_SQL),
    (S.infer_column_types, S.INFER_COLUMN_TYPES_SQL),
    (Q.reconcile_order_totals, Q.RECONCILE_ORDER_TOTALS_SQL),
    (Q.orphan_order_lines, Q.ORPHAN_ORDER_LINES_SQL),
    (Q.heavy_bulky_flag_audit, Q.HEAVY_BULKY_FLAG_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_stored_jobs_match_sql(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    con = duck(tables)
    assert_same_rows(B.refresh_revenue_and_clv(spark, tables, warehouse=scratch), con, B.REFRESH_REVENUE_AND_CLV_SQL)
    assert_same_rows(B.refresh_bi_marts(spark, tables, warehouse=scratch), con, B.REFRESH_BI_MARTS_SQL)
    assert_same_rows(S.build_staging_layer(spark, tables, warehouse=scratch), con, S.BUILD_STAGING_LAYER_SQL)
    assert_same_rows(Q.dedupe_order_extract(spark, tables, warehouse=scratch), con, Q.DEDUPE_ORDER_EXTRACT_SQL)

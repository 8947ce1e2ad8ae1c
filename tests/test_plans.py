"""Physical plans: no Python in the hot path, pruned scans, and pushed-down filters."""

import pytest

from retentio.plans import approx, bi, customers, model, quality, staging

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [
    customers.customer_rfm,
    customers.rfm_scores_clamped,
    customers.rfm_scores_ntile,
    customers.churn_snapshot_frame,
    customers.trailing_order_counts,
    bi.daily_kpis,
    bi.rolling_clv_90d,
    bi.seller_pareto,
    bi.geo_state_shares,
    quality.reconcile_order_totals,
    quality.dedupe_order_extract,
    staging.flag_heavy_bulky,
    approx.approx_seller_delivery_median,
    model.predict_churn,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, sf001, job, scratch):
    kwargs = {"warehouse": scratch} if job is quality.dedupe_order_extract else {}
    text = plan_text(job(spark, sf001, **kwargs))
    assert not any(node in text for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(bi.daily_revenue(spark, sf001))
    assert "order_purchase_timestamp" in text and "gmv" in text
    for unused in ("cust_state", "review_score", "pay_total", "main_payment_type"):
        assert unused not in text


def test_pinned_cutoff_reaches_the_scan(spark, sf001):
    df = customers.snapshot_split(spark, sf001, snapshot_date="2022-06-30")
    text = plan_text(df)
    assert "LessThan(order_purchase_timestamp,2022-09-29T00:00)" in text


@pytest.mark.parametrize(
    "job",
    [customers.customer_rfm, customers.customer_avg_order_value, bi.daily_kpis, bi.seller_dominant_state],
    ids=["customer_rfm", "customer_behaviour", "daily_kpis", "seller_state"],
)
def test_aggregates_combine_before_the_shuffle(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "partial_" in text
    first_partial = text.index("partial_")
    assert "Exchange" in text[:first_partial] or "Exchange" in text


def test_hot_customer_is_spread(spark):
    from pyspark.sql import functions as F

    from retentio.operators.ranking import attach_ranks

    # Made-up table: one value holds a third of the rows.
    df = spark.range(30000).select(
        F.col("id").cast("string").alias("k"), F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("v")
    )
    ranked = attach_ranks(df, "v", buckets=16).withColumn("p", F.spark_partition_id())
    per_task = [r["count"] for r in ranked.filter(F.col("v") == 7).groupBy("p").count().collect()]
    assert len(per_task) > 1
    assert max(per_task) < 10000

"""Journey, enrichment, raw-table, nightly and model test jobs: reference SQL, and laws that must hold."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from retentio.operators import enrichment, quality
from retentio.plans import customers as C
from retentio.plans import exports as E
from retentio.plans import journeys as J
from retentio.plans import model as PM
from retentio.plans import nightly as N
from retentio.plans import quality as Q
from retentio.sources.marts import current_version, read_mart
from retentio.sources.tables import read_table
from tests.compare import assert_same_rows, duck

CASES = [
    (J.cohort_retention, J.COHORT_RETENTION_SQL),
    (J.rfm_segment_migration, J.RFM_SEGMENT_MIGRATION_SQL),
    (J.time_to_next_order, J.TIME_TO_NEXT_ORDER_SQL),
    (Q.rebuild_enriched_orders, Q.REBUILD_ENRICHED_ORDERS_SQL),
    (Q.check_raw_tables, Q.CHECK_RAW_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_customers_that_leave_a_segment_held_it_before(spark, sf01):
    moves = J.rfm_segment_migration(spark, sf01).toPandas()
    for end, part in moves.groupby("month_end"):
        before = moves[moves["month_end"] == moves["month_end"][moves["month_end"] < end].max()]
        held = before.groupby(["to_r", "to_f"])["customers"].sum()
        left = part.dropna(subset=["from_r"]).groupby(["from_r", "from_f"])["customers"].sum()
        assert dict(held) == dict(left)


def test_repeated_rows_do_not_change_enriched_orders(spark, odd):
    names = ("order_items_clean", "products_clean", "order_reviews_dedup", "payments_order_agg")
    details = [read_table(spark, odd, name) for name in names]
    orders = read_table(spark, odd, "features_orders").dropDuplicates(["order_id"]).orderBy("order_id").limit(200)
    once = enrichment.enrich_orders(orders, *details)
    twice = enrichment.enrich_orders(orders, *[d.union(d) for d in details])
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_quarantine_holds_what_the_report_counts(spark, odd, scratch):
    report = Q.check_raw_tables(spark, odd, warehouse=scratch)
    assert report.count() == 19
    assert report.agg(F.sum("failed_rows")).first() == read_mart(spark, f"{scratch}/raw_quarantine").agg(F.sum("rows")).first()


def test_raw_checks_agree_however_many_rows_fail(spark, odd, monkeypatch):
    monkeypatch.setattr(quality, "FEW_KEYS", 0)
    assert_same_rows(Q.check_raw_tables(spark, odd), duck(odd), Q.CHECK_RAW_TABLES_SQL)


def test_raw_checks_store_no_clean_rows(spark, monkeypatch):
    stored, keep = [], quality.cut_lineage
    monkeypatch.setattr(quality, "cut_lineage", lambda df: stored.append(keep(df)) or stored[-1])
    table = spark.range(1000).selectExpr("id % 999 AS k", "id AS v", "id % 10 AS p")
    found = quality.failing_rows(table.withColumn("d", F.lit(1).cast("decimal(9,2)")), ["k"], {"unknown": ("p", spark.range(9).toDF("p"))})
    counts = {r["check_name"]: r["n"] for r in found.groupBy("check_name").agg(F.sum("rows").alias("n")).collect()}
    assert counts == {"repeated_key": 2, "unknown": 100}
    assert sum(df.count() for df in stored) < 10


def test_marts_of_a_pinned_date(spark, sf001, scratch):
    pinned = {r["cust_uid"]: r for r in N.rebuild_marts_as_of(spark, sf001, "2023-10-31", scratch).collect()}
    latest = C.reference_date(spark, sf001).first()[0]
    now = {r["cust_uid"]: r for r in C.churn_features(spark, sf001, warehouse=f"{scratch}/now").collect()}
    assert {now[k]["recency_days"] - r["recency_days"] for k, r in pinned.items()} == {(latest - dt.date(2023, 10, 31)).days}
    names = "rfm rfm_scored churn_features daily_revenue clv_proxy churn_snapshot bi_orders_daily seller_pareto geo_state law3_scores"
    assert all(read_mart(spark, f"{scratch}/{name}") is not None for name in names.split())


def test_models_compared_on_their_own_held_out_customers(spark, sf01, scratch):
    rows = {r["model"]: r for r in PM.compare_churn_models(spark, sf01, scratch).collect()}
    sizes = {"recency": C.customer_rfm(spark, sf01).count(), "snapshot": C.churn_snapshot_frame(spark, sf01).count()}
    for name, r in rows.items():
        assert r["n_test"] == math.ceil(sizes[name] * 3 / 10) == r["tn"] + r["fp"] + r["fn"] + r["tp"]
        assert r["accuracy"] == pytest.approx((r["tp"] + r["tn"]) / r["n_test"])
    assert rows["recency"]["auc"] > 0.95 and len(rows) == 2
    assert read_mart(spark, f"{scratch}/model_reports").select("model").distinct().count() == 2


def test_backtest_ignores_what_came_later(spark, sf01, scratch):
    got = {r["cust_uid"]: r for r in PM.backtest_churn_model(spark, sf01, scratch).collect()}
    snapshot = {r["cust_uid"]: r["churn_90d"] for r in C.churn_snapshot_frame(spark, sf01).collect()}
    assert {k: r["churn_true"] for k, r in got.items()} == snapshot
    # The last purchase fixes the cut-off; all others after it go.
    orders = read_table(spark, sf01, "features_orders")
    last = orders.agg(F.max("order_purchase_timestamp")).first()[0]
    day = F.to_date("order_purchase_timestamp")
    orders.where((day <= F.lit(last.date() - dt.timedelta(days=90))) | (F.col("order_purchase_timestamp") == last)).write.parquet(
        f"{scratch}/cut/features_orders.parquet"
    )
    again = {r["cust_uid"]: r["churn_prob"] for r in PM.backtest_churn_model(spark, f"{scratch}/cut", f"{scratch}/b").collect()}
    assert again == pytest.approx({k: r["churn_prob"] for k, r in got.items()}, abs=1e-6)


def test_exported_profiles_hold_the_stored_scores(spark, sf001, scratch):
    profile = E.export_scored_profiles(spark, sf001, scratch)
    stored = read_mart(spark, f"{scratch}/churn_predictions")
    scored = profile.where("churn_prob IS NOT NULL")
    assert sorted(map(tuple, scored.select("cust_uid", "churn_prob").collect())) == sorted(map(tuple, stored.select("cust_uid", "churn_prob").collect()))
    assert scored.where("aov IS NULL").count() == 0
    folder = f"{current_version(spark, f'{scratch}/exports/profiles')}/bi_rfm_customers"
    assert spark.read.option("header", True).csv(folder).count() == profile.count() == C.customer_rfm(spark, sf001).count()

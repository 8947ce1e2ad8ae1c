"""Options of the customer, trainer and offer jobs, and the trainers' metrics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retentio.operators.offers import offer_profit_interval
from retentio.plans import customers, exports, model, offers
from retentio.sources.marts import current_version, read_mart


def test_pinned_date_moves_the_marts(spark, sf001, scratch):
    latest = customers.reference_date(spark, sf001).first()[0]
    earlier = latest - dt.timedelta(days=40)
    now = {r["cust_uid"]: r for r in customers.churn_features(spark, sf001, warehouse=f"{scratch}/a").collect()}
    then = {
        r["cust_uid"]: r
        for r in customers.churn_features(spark, sf001, warehouse=f"{scratch}/b", ref_date=earlier).collect()
    }
    assert all(now[k]["recency_days"] - then[k]["recency_days"] == 40 for k in now)
    assert any(now[k]["orders_30d"] != then[k]["orders_30d"] for k in now)
    marts = customers.refresh_rfm_marts(spark, sf001, warehouse=f"{scratch}/c", ref_date=earlier).collect()
    assert {r["cust_uid"]: r["recency_days"] for r in marts} == {k: r["recency_days"] for k, r in then.items()}
    counts = customers.trailing_order_counts(spark, sf001, earlier).collect()
    assert all(r["orders_60d"] == then[r["cust_uid"]]["orders_60d"] for r in counts)


def test_recency_trainer_reports_its_metrics(spark, sf001):
    result = model.train_recency_churn(spark, sf001)
    rows = [(r["churn_prob"], r["churn_pred_0_1"], r["churn_true"]) for r in result.predictions.collect()]
    good, bad = [p for p, _, t in rows if t == 1], [p for p, _, t in rows if t == 0]
    wins = sum((g > b) + 0.5 * (g == b) for g in good for b in bad)
    assert result.auc.first()["auc"] == pytest.approx(wins / (len(good) * len(bad)))
    cells = {(t, p): sum(r[1:] == (p, t) for r in rows) for t in (0, 1) for p in (0, 1)}
    assert {(r["true_label"], r["pred_label"]): r["n"] for r in result.confusion.collect()} == cells
    report = {r["label"]: r for r in result.report.collect()}
    assert report["accuracy"]["f1"] == pytest.approx((cells[0, 0] + cells[1, 1]) / len(rows))
    assert report["1"]["recall"] == pytest.approx(cells[1, 1] / len(good))


def test_offer_settings_reach_the_plan(spark, sf001, scratch):
    plan = offers.retention_offer_plan(
        spark, sf001, warehouse=scratch, targets=(0.5, 1.0), discounts=(0.2,), margin=0.4, n_mc=20
    ).collect()
    held_out = read_mart(spark, f"{scratch}/churn_predictions").count()
    assert {(r["target_pct"], r["discount"]) for r in plan} == {(0.5, 0.2), (1.0, 0.2)}
    assert max(r["n_target"] for r in plan) == held_out


def test_plan_holds_every_policy_with_its_cohort(spark, sf01, scratch):
    plan = offers.retention_offer_plan(spark, sf01, warehouse=scratch, n_mc=20).collect()
    held_out = read_mart(spark, f"{scratch}/churn_predictions").count()
    assert len(plan) == len({(r["target_pct"], r["discount"]) for r in plan}) == 12
    assert all(abs(r["n_target"] - r["target_pct"] * held_out) <= 1 for r in plan)
    profits = [r["delta_profit_expectation"] for r in plan]
    assert profits == sorted(profits, reverse=True)


def test_profile_export_uses_stored_predictions(spark, sf001, scratch):
    def exported():
        exports.export_bi_tables(spark, sf001, warehouse=scratch)
        table = spark.read.option("header", True).csv(f"{current_version(spark, f'{scratch}/exports/bi')}/customer_profile")
        return {r["cust_uid"]: float(r["churn_prob"]) for r in table.where("churn_prob IS NOT NULL").collect()}

    assert exported() == {}
    stored = {r["cust_uid"]: r["churn_prob"] for r in model.train_snapshot_churn(spark, sf001, scratch).predictions.collect()}
    assert stored and exported() == pytest.approx(stored)


def test_recency_predictions_are_stored_apart(spark, sf001, scratch):
    snapshot = {tuple(r) for r in model.train_snapshot_churn(spark, sf001, scratch).predictions.collect()}
    recency = {tuple(r) for r in model.train_recency_churn(spark, sf001, scratch).predictions.collect()}
    assert {tuple(r) for r in read_mart(spark, f"{scratch}/churn_predictions_recency").collect()} == recency
    assert {tuple(r) for r in read_mart(spark, f"{scratch}/churn_predictions").collect()} == snapshot != recency


def test_replicates_run_in_many_tasks(spark):
    # Made-up customers, all in one partition.
    rows = spark.range(0, 4000, 1, 1).select(
        F.col("id").cast("string").alias("cust_uid"),
        (F.col("id") / 4001).alias("churn_prob"),
        (1 - F.col("id") / 4001).alias("p0"),
        F.lit(50.0).alias("aov"),
    )
    plan = offer_profit_interval(rows, targets=(1.0,), discounts=(0.1,), n_mc=1000)
    assert "REPARTITION_BY_NUM" in plan._jdf.queryExecution().toString()
    assert "hashpartitioning(cust_uid" in plan._jdf.queryExecution().toString()
    assert plan.count() == 1

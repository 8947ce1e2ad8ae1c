"""Variants of the churn_features mart, the model evaluation table and older input layouts."""

import pytest
from pyspark.sql import functions as F

from retentio.operators import model as M
from retentio.operators.staging import stage_payments, stage_products, stage_reviews
from retentio.plans import customers as C
from retentio.plans import model as PM
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize(
    "job,sql",
    [
        (C.churn_features_width_bucket, C.CHURN_FEATURES_WIDTH_BUCKET_SQL),
        (C.churn_features_ntile, C.CHURN_FEATURES_NTILE_SQL),
    ],
    ids=["width_bucket", "ntile"],
)
def test_churn_features_variants(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sf01), sql)


def test_model_evaluation_matches_brute_force(spark, sf01):
    result = PM.train_snapshot_churn(spark, sf01)
    preds = result.predictions.collect()
    pos = [r["churn_prob"] for r in preds if r["churn_true"] == 1]
    neg = [r["churn_prob"] for r in preds if r["churn_true"] == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    table = PM.snapshot_model_evaluation(spark, sf01).collect()
    assert len(table) == 5
    auc = {r["auc"] for r in table}
    assert len(auc) == 1 and auc.pop() == pytest.approx(wins / (len(pos) * len(neg)))
    assert {r["label"] for r in table} == {"0", "1", "accuracy", "macro avg", "weighted avg"}


def test_older_layouts(spark):
    # Made-up rows in the older all-text layout, with empty strings for missing values.
    pay = spark.createDataFrame(
        [("o1", "boleto", "10.5", 1, 1), ("o2", "Credit_Card ", "", 3, 2)],
        "order_id string, payment_type string, payment_value string, installments_max long, n_payment_methods long",
    )
    got = {r["order_id"]: r for r in stage_payments(pay).collect()}
    assert float(got["o1"]["payment_value"]) == 10.5 and got["o2"]["payment_value"] is None
    assert got["o2"]["payment_type"] == "Credit_Card "
    reviews = spark.createDataFrame([("o1", "4.5"), ("o2", ""), ("o3", None)], "order_id string, review_score string")
    assert [r["review_score"] for r in stage_reviews(reviews).orderBy("order_id").collect()][1:] == [None, None]
    products = spark.createDataFrame(
        [("p1", "x", "6000", "1", "1", "1", "1", "true"), ("p2", "y", "", "", "", "", "", None)],
        "product_id string, product_category_name string, product_weight_g string, product_length_cm string, "
        "product_height_cm string, product_width_cm string, product_volume_cm3 string, is_heavy_bulky string",
    )
    rows = {r["product_id"]: r for r in stage_products(products).collect()}
    assert rows["p1"]["heavy_bulky_flag"] == 1 and rows["p2"]["heavy_bulky_flag"] == 0
    assert rows["p2"]["product_weight_g"] is None


def test_recency_model_holds_out_thirty_percent(spark, sf01):
    preds = PM.train_recency_churn_model(spark, sf01)
    n = C.customer_rfm(spark, sf01).count()
    assert preds.count() == -(-3 * n // 10)
    assert preds.filter(F.col("churn_pred_0_1") != (F.col("churn_prob") >= 0.5).cast("int")).count() == 0
    assert M.roc_auc(preds).first()["auc"] > 0.9


@pytest.mark.parametrize(
    "job,sql",
    [(PM.prepare_model_features, PM.PREPARE_MODEL_FEATURES_SQL), (PM.standardize_features, PM.STANDARDIZE_FEATURES_SQL)],
    ids=["prepare", "standardize"],
)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_model_inputs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables), sql, tol=1e-9)


def test_export_counts_match_sql(spark, sf001, scratch):
    from retentio.plans import exports

    assert_same_rows(exports.export_model_tables(spark, sf001, dest=scratch), duck(sf001), exports.EXPORT_MODEL_TABLES_SQL)

"""Churn model jobs: features, split, scaling, fit, scoring and the two trainers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import features as feat
from retentio.operators import model as M
from retentio.plans.customers import CHURN_SNAPSHOT_SQL, churn_snapshot_frame, staged_orders
from retentio.session import cut_lineage, warehouse_dir
from retentio.sources.marts import refresh_mart


def snapshot_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut_lineage(M.prepare_features(churn_snapshot_frame(spark, tables_dir), "churn_90d"))


def prepare_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17 cleaned double features and the churn_90d label per snapshot customer."""
    return M.prepare_features(churn_snapshot_frame(spark, tables_dir), "churn_90d")


def _clean(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return f"CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) THEN 0.0 ELSE {x} END"


PREPARE_MODEL_FEATURES_SQL = f"""WITH snap AS ({CHURN_SNAPSHOT_SQL})
SELECT cust_uid, {", ".join(f"{_clean(c)} AS {c}" for c in feat.FEATURES)}, churn_90d AS label
FROM snap"""

STANDARDIZE_FEATURES_SQL = f"""WITH m AS ({PREPARE_MODEL_FEATURES_SQL})
SELECT cust_uid, {", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () "
    f"ELSE {c} - avg({c}) OVER () END AS {c}"
    for c in feat.FEATURES
)}
FROM m"""


def stratified_split(spark: SparkSession, tables_dir: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded 70/30 split of the snapshot keeping class proportions."""
    snap = cut_lineage(churn_snapshot_frame(spark, tables_dir).select("cust_uid", "churn_90d"))
    return M.stratified_split(snap, "churn_90d", test_size, seed).select("cust_uid", "churn_90d", "split")


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores of the 17 features using all snapshot rows as the training set."""
    matrix = snapshot_matrix(spark, tables_dir)
    return M.fit_scaler(matrix).transform(matrix).select("cust_uid", *feat.FEATURES)


def snapshot_model(spark: SparkSession, tables_dir: str) -> tuple[M.ChurnModel, DataFrame]:
    matrix = snapshot_matrix(spark, tables_dir)
    return M.fit_churn_model(matrix, "label"), matrix


def fit_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients (standardized units) of the balanced L2 logistic model on the snapshot."""
    model, _ = snapshot_model(spark, tables_dir)
    return model.coefficients(spark)


def predict_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot customers scored by the model fitted on all of them, riskiest first."""
    model, matrix = snapshot_model(spark, tables_dir)
    return M.predict_churn(model, matrix, "label").orderBy(F.col("churn_prob").desc(), "cust_uid")


def score_current_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's current all-history features scored by the snapshot model."""
    model, _ = snapshot_model(spark, tables_dir)
    current = feat.churn_features(staged_orders(spark, tables_dir))
    matrix = current.select("cust_uid", *[M.finite_or_zero(F.col(c)).alias(c) for c in feat.FEATURES])
    return M.predict_churn(model, matrix, label=None)


def train_recency_churn(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> M.TrainingResult:
    """Model on all-history features with the recency-threshold label; stores the held-out predictions.

    The label is a threshold on an input feature, so its metrics look near
    perfect and mean little. Its predictions have a table of their own: offers
    and profiles go by those of the snapshot model.
    """
    home = warehouse or warehouse_dir(spark, tables_dir)
    features = cut_lineage(feat.churn_features(staged_orders(spark, tables_dir)))
    labelled = features.withColumn("churn", (F.col("recency_days") >= 90).cast("int"))
    return _stored_predictions(M.train_churn(labelled, "churn"), home, "churn_predictions_recency")


def _stored_predictions(result: M.TrainingResult, home: str, name: str) -> M.TrainingResult:
    stored = refresh_mart(result.predictions, f"{home}/{name}", ["cust_uid"], name)
    result.predictions = stored.orderBy(F.col("churn_prob").desc(), "cust_uid")
    return result


def train_recency_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of the recency model, riskiest first (stored as a table)."""
    return train_recency_churn(spark, tables_dir).predictions


def train_snapshot_churn(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> M.TrainingResult:
    """Leak-free model on the snapshot; stores the held-out predictions table."""
    home = warehouse or warehouse_dir(spark, tables_dir)
    snap = cut_lineage(churn_snapshot_frame(spark, tables_dir))
    return _stored_predictions(M.train_churn(snap, "churn_90d"), home, "churn_predictions")


def train_snapshot_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of the snapshot model, riskiest first (stored as a table)."""
    return train_snapshot_churn(spark, tables_dir).predictions


def snapshot_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out evaluation of the snapshot model: AUC and class counts, plus the report.

    One row per report line (0, 1, accuracy, macro avg, weighted avg) with the
    hold-out ROC AUC and class sizes repeated on every row, so that a
    dashboard reads the whole evaluation from one table.
    """
    result = train_snapshot_churn(spark, tables_dir)
    auc = result.auc.first()
    return result.report.select(
        "*",
        F.lit(auc["auc"]).cast("double").alias("auc"),
        F.lit(auc["n_pos"]).cast("bigint").alias("n_pos"),
        F.lit(auc["n_neg"]).cast("bigint").alias("n_neg"),
    )


def compare_churn_models(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Train the recency and the snapshot model and compare their held-out quality side by side.

    Stores each model's full classification report as ``model_reports``.
    """
    home = warehouse or warehouse_dir(spark, tables_dir)
    trained = {"recency": train_recency_churn(spark, tables_dir, home), "snapshot": train_snapshot_churn(spark, tables_dir, home)}
    reports = [result.report.withColumn("model", F.lit(name)) for name, result in trained.items()]
    refresh_mart(reports[0].unionByName(reports[1]), f"{home}/model_reports")
    rows = [_quality(result.predictions, result.auc).select(F.lit(name).alias("model"), "*") for name, result in trained.items()]
    return rows[0].unionByName(rows[1])


def _quality(predictions: DataFrame, auc: DataFrame) -> DataFrame:
    """One row: held-out customers by label and prediction, with the ratios of the churned class."""
    churned, flagged = F.col("churn_true") == 1, F.col("churn_pred_0_1") == 1
    counts = predictions.agg(
        F.count("*").alias("n_test"),
        F.count_if(~churned & ~flagged).alias("tn"),
        F.count_if(~churned & flagged).alias("fp"),
        F.count_if(churned & ~flagged).alias("fn"),
        F.count_if(churned & flagged).alias("tp"),
    )

    def ratio(part, whole):
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    tp = F.col("tp")
    return counts.join(F.broadcast(auc.select("auc"))).select(
        "n_test",
        "auc",
        ratio(tp, tp + F.col("fp")).alias("precision"),
        ratio(tp, tp + F.col("fn")).alias("recall"),
        ratio(2 * tp, 2 * tp + F.col("fp") + F.col("fn")).alias("f1"),
        ratio(tp + F.col("tn"), F.col("n_test")).alias("accuracy"),
        "tn",
        "fp",
        "fn",
        "tp",
    )


def backtest(spark: SparkSession, tables_dir: str, horizon_days: int = 90) -> M.TrainingResult:
    """Out-of-time test: fit on the snapshot one horizon earlier, score the latest one.

    Metrics come from the result, whose labels say what really happened.
    """
    orders = staged_orders(spark, tables_dir)
    t0 = spark.range(1).select(feat.snapshot_cutoff(orders, horizon_days).alias("t0")).first()["t0"]
    then = feat.churn_snapshot(orders, horizon_days, snapshot_date=t0 - dt.timedelta(days=horizon_days))
    fitted = M.fit_churn_model(cut_lineage(M.prepare_features(then, "churn_90d")), "label")
    scored = M.predict_churn(fitted, snapshot_matrix(spark, tables_dir), "label")
    return M.TrainingResult(fitted, cut_lineage(scored))


def backtest_churn_model(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Latest snapshot customers scored by a model that knew only the quarter before.

    Stores the classification report and the counts with AUC beside the predictions.
    """
    home = warehouse or warehouse_dir(spark, tables_dir)
    result = backtest(spark, tables_dir)
    refresh_mart(result.report, f"{home}/backtest_report")
    refresh_mart(_quality(result.predictions, result.auc), f"{home}/backtest_quality")
    return refresh_mart(result.predictions, f"{home}/backtest_predictions", ["cust_uid"], "backtest_predictions")

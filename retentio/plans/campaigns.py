"""Jobs that use the churn model on today's customers: drift check, campaign list and offer scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.columns import finite_or_zero
from retentio.operators import features as feat
from retentio.operators import model as M
from retentio.operators.campaign import best_offers, select_within_budget
from retentio.operators.drift import feature_drift
from retentio.operators.offers import attach_order_value, value_scenarios
from retentio.plans.customers import churn_snapshot_frame, staged_orders
from retentio.session import cut_lineage, warehouse_dir
from retentio.sources.marts import refresh_mart


def _scored(model: M.ChurnModel, features: DataFrame) -> DataFrame:
    """``features`` with each customer's churn_prob."""
    matrix = features.select("cust_uid", *[finite_or_zero(F.col(c)).alias(c) for c in feat.FEATURES])
    return features.join(M.predict_churn(model, matrix, label=None).select("cust_uid", "churn_prob"), "cust_uid")


def _model_and_customers(spark: SparkSession, tables_dir: str) -> tuple[M.ChurnModel, DataFrame, DataFrame]:
    """The snapshot model, the customers it was fitted on and today's."""
    snapshot = cut_lineage(churn_snapshot_frame(spark, tables_dir))
    model = M.fit_churn_model(cut_lineage(M.prepare_features(snapshot, "churn_90d")), "label")
    return model, snapshot, cut_lineage(feat.churn_features(staged_orders(spark, tables_dir)))


def monitor_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the churn model still fits: each model input and the score, then and now."""
    model, snapshot, current = _model_and_customers(spark, tables_dir)
    return feature_drift(_scored(model, snapshot), _scored(model, current), [*feat.FEATURES, "churn_prob"])


def plan_retention_campaign(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, budget_share: float = 0.5, **settings
) -> DataFrame:
    """The campaign list: today's customers, the best discount for each and whom to treat.

    Stores the list as ``retention_campaign``. ``settings`` go to ``best_offers``:
    discounts, margin and beta.
    """
    home = warehouse or warehouse_dir(spark, tables_dir)
    model, _, current = _model_and_customers(spark, tables_dir)
    # Stored once, so that the order and the prices go by the same scores.
    customers = cut_lineage(_scored(model, current).select("cust_uid", "churn_prob", F.col("avg_order_value").alias("aov")))
    listed = select_within_budget(best_offers(customers, **settings), budget_share)
    return refresh_mart(listed, f"{home}/retention_campaign", ["cust_uid"], "retention_campaign")


def plan_offer_scenarios(spark: SparkSession, tables_dir: str, warehouse: str | None = None, **settings) -> DataFrame:
    """What every retention offer is worth for today's customers under several margins and effects.

    Stores the table as ``offer_scenarios``. ``settings`` go to ``value_scenarios``.
    """
    home = warehouse or warehouse_dir(spark, tables_dir)
    model, _, current = _model_and_customers(spark, tables_dir)
    customers = attach_order_value(_scored(model, current).select("cust_uid", "churn_prob"), current)
    scenarios = value_scenarios(cut_lineage(customers), **settings)
    return refresh_mart(scenarios, f"{home}/offer_scenarios", ["margin", "beta", "target_pct", "discount"], "offer_scenarios")

"""Retention-offer jobs: from scored customers to a ranked, saved policy table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import offers as P
from retentio.plans.model import train_snapshot_churn
from retentio.session import warehouse_dir
from retentio.sources.marts import publish_version, spare_version, write_sorted_csv


def save_policy_table(policies: DataFrame, dest: str, show: int = 5) -> DataFrame:
    """Publish the ranked policy table as headed CSV, print the best ``show`` policies.

    Returns a reader of the written table, in rank order. A write that fails
    leaves the last table in place; ``current_version`` names its folder.
    """
    order = [
        F.col("delta_profit_expectation").desc(),
        F.col("target_pct").asc(),
        F.col("discount").asc(),
    ]
    spark = policies.sparkSession
    path = spare_version(spark, dest)
    write_sorted_csv(policies, path, order)
    publish_version(spark, dest, path)
    stored = spark.read.schema(policies.schema).option("header", True).csv(path).orderBy(*order)
    if show:
        stored.show(show, truncate=False)
    return stored


def rank_and_save_policies(
    predictions: DataFrame, snapshot: DataFrame | None, dest: str, show: int = 5, **settings
) -> DataFrame:
    """Dedupe predictions, attach order values, rank the policies and save them.

    ``settings`` go to ``rank_offer_policies``: targets, discounts, margin, beta, n_mc and seed.
    """
    customers = P.attach_order_value(P.dedupe_predictions(predictions), snapshot)
    return save_policy_table(P.rank_offer_policies(customers, **settings), dest, show)


def retention_offer_plan(spark: SparkSession, tables_dir: str, warehouse: str | None = None, **settings) -> DataFrame:
    """End to end: snapshot, churn model, held-out predictions and ranked offer policies.

    Stores the predictions table and the policy CSV; returns the policy table.
    ``settings`` go to ``rank_offer_policies``.
    """
    home = warehouse or warehouse_dir(spark, tables_dir)
    result = train_snapshot_churn(spark, tables_dir, warehouse=home)
    # The trainer's materialised snapshot carries the order values.
    return rank_and_save_policies(result.predictions, result.table, f"{home}/offer_policies", show=5, **settings)

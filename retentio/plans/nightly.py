"""The nightly run: all marts of one reference date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.plans import bi, customers
from retentio.session import warehouse_dir


def rebuild_marts_as_of(
    spark: SparkSession, tables_dir: str, ref_date="2023-10-31", warehouse: str | None = None
) -> DataFrame:
    """Rebuild all ten marts with a pinned reference date; returns the stored customer features.

    Only rfm, rfm_scored and churn_features count from the date. It drops no rows, so
    later purchases still count and recency can be negative.
    """
    home = warehouse or warehouse_dir(spark, tables_dir)
    customers.refresh_rfm_marts(spark, tables_dir, warehouse=home, ref_date=ref_date)
    bi.refresh_revenue_and_clv(spark, tables_dir, warehouse=home)
    customers.churn_snapshot(spark, tables_dir, warehouse=home)
    bi.refresh_bi_marts(spark, tables_dir, warehouse=home)
    return customers.churn_features(spark, tables_dir, warehouse=home, ref_date=ref_date)

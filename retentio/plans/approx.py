"""Approximate dashboard jobs over the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import approx as A
from retentio.sources.tables import read_order_items, read_orders


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers ordering each day."""
    return A.daily_distinct_customers(read_orders(spark, tables_dir))


def approx_distinct_customers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per delivery state over all history."""
    return A.distinct_customers_by_state(read_orders(spark, tables_dir))


def approx_order_value_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per delivery state."""
    return A.order_value_quantiles_by_state(read_orders(spark, tables_dir))


def approx_seller_delivery_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median delivery days per seller."""
    return A.seller_delivery_median(read_order_items(spark, tables_dir), read_orders(spark, tables_dir))

"""Approximate aggregates for dashboards: distinct customers and order-value quantiles.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` keep a
fixed-size sketch per group and merge sketches map-side, so a state holding a
third of all orders costs no more shuffle than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.columns import MICROS_PER_DAY, MONEY

DISTINCT_RSD = 0.01  # target relative standard deviation of distinct counts
QUANTILE_ACCURACY = 10_000  # rank error at most 1 / accuracy of the group size


def daily_distinct_customers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL customers ordering each purchase date."""
    return orders.groupBy(F.to_date("order_purchase_timestamp").alias("d")).agg(
        F.approx_count_distinct("cust_uid", rsd).cast("bigint").alias("customers_est")
    )


def distinct_customers_by_state(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per delivery state as given (NULL is one state)."""
    return orders.groupBy("cust_state").agg(
        F.approx_count_distinct("cust_uid", rsd).cast("bigint").alias("customers_est")
    )


def order_value_quantiles_by_state(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-NULL GMV per state, with exact counts."""
    q = F.percentile_approx("gmv", [0.5, 0.9, 0.99], accuracy)
    per = orders.filter(F.col("gmv").isNotNull()).groupBy("cust_state").agg(
        F.count(F.lit(1)).alias("n_orders"), q.alias("_q")
    )
    return per.select(
        "cust_state",
        "n_orders",
        *[F.col("_q")[i].cast(MONEY).alias(n) for i, n in enumerate(("gmv_p50", "gmv_p90", "gmv_p99"))],
    )


def seller_delivery_median(items: DataFrame, orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median delivery days of each seller's delivered lines, with exact line counts."""
    delivered = orders.filter(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "order_id",
        (
            F.timestamp_diff("MICROSECOND", "order_purchase_timestamp", "order_delivered_customer_date").cast(
                "double"
            )
            / float(MICROS_PER_DAY)
        ).alias("days"),
    )
    pairs = items.filter(F.col("seller_id").isNotNull()).select("order_id", "seller_id").join(delivered, "order_id")
    return pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("days", 0.5, accuracy).alias("median_delivery_days"),
    )

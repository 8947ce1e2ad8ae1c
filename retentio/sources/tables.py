"""The raw tables of the workload: names, schemas and a reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)

# Order-level extract, already enriched with customer, totals, review and payment.
FEATURES_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("cust_uid", T.StringType()),
        T.StructField("cust_state", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
        T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
        T.StructField("order_estimated_delivery_date", T.TimestampNTZType()),
        T.StructField("n_items", MONEY),
        T.StructField("merchandise_total", MONEY),
        T.StructField("freight_total", MONEY),
        T.StructField("gmv", MONEY),
        T.StructField("pay_total", MONEY),
        T.StructField("main_payment_type", T.StringType()),
        T.StructField("review_score", MONEY),
        T.StructField("any_heavy_bulky", T.BooleanType()),
    ]
)

ORDER_ITEMS_CLEAN = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", T.TimestampNTZType()),
        T.StructField("price", MONEY),
        T.StructField("freight_value", MONEY),
    ]
)

PRODUCTS_CLEAN = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_photos_qty", T.LongType()),
        T.StructField("product_weight_g", MONEY),
        T.StructField("product_length_cm", MONEY),
        T.StructField("product_height_cm", MONEY),
        T.StructField("product_width_cm", MONEY),
        T.StructField("product_volume_cm3", MONEY),
        T.StructField("is_heavy_bulky", T.BooleanType()),
    ]
)

ORDER_REVIEWS_DEDUP = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", MONEY),
        T.StructField("review_comment_title", T.StringType()),
        T.StructField("review_comment_message", T.StringType()),
        T.StructField("review_creation_date", T.TimestampNTZType()),
        T.StructField("review_answer_timestamp", T.TimestampNTZType()),
    ]
)

PAYMENTS_ORDER_AGG = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("main_payment_type", T.StringType()),
        T.StructField("pay_total", MONEY),
        T.StructField("installments_max", T.LongType()),
        T.StructField("n_payment_methods", T.LongType()),
    ]
)

# The five raw inputs, in load order.
RAW_SCHEMAS = {
    "features_orders": FEATURES_ORDERS,
    "order_items_clean": ORDER_ITEMS_CLEAN,
    "products_clean": PRODUCTS_CLEAN,
    "order_reviews_dedup": ORDER_REVIEWS_DEDUP,
    "payments_order_agg": PAYMENTS_ORDER_AGG,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of ``tables_dir``; Catalyst prunes and pushes down."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "features_orders")


def read_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_items_clean")

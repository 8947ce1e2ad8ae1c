"""Staging jobs: one staged view per raw table, and the job that stores all five."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import staging as st
from retentio.sources import inference
from retentio.session import warehouse_dir
from retentio.sources.marts import refresh_mart
from retentio.sources.tables import read_table


def stage_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders: renamed timestamps, copied attributes and the on-time flag."""
    return st.stage_orders(read_table(spark, tables_dir, "features_orders"))


STAGE_ORDERS_SQL = """
SELECT order_id, cust_uid, order_purchase_timestamp AS order_ts,
       order_delivered_customer_date AS delivered_ts, order_estimated_delivery_date AS eta_ts,
       customer_id, cust_state, gmv, merchandise_total, freight_total, pay_total, review_score,
       main_payment_type, any_heavy_bulky,
       CASE WHEN order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
             AND order_delivered_customer_date <= order_estimated_delivery_date THEN 1 ELSE 0 END AS ontime_flag
FROM features_orders"""


def stage_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged order lines with missing amounts read as 0."""
    return st.stage_order_items(read_table(spark, tables_dir, "order_items_clean"))


STAGE_ORDER_ITEMS_SQL = """
SELECT order_id, product_id, seller_id,
       CAST(coalesce(price, 0) AS DECIMAL(18,6)) AS item_price,
       CAST(coalesce(freight_value, 0) AS DECIMAL(18,6)) AS item_freight
FROM order_items_clean"""


def stage_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged catalogue with an integer heavy-or-bulky flag."""
    return st.stage_products(read_table(spark, tables_dir, "products_clean"))


STAGE_PRODUCTS_SQL = """
SELECT product_id, product_category_name, product_weight_g, product_length_cm, product_height_cm,
       product_width_cm, product_volume_cm3, CASE WHEN is_heavy_bulky THEN 1 ELSE 0 END AS heavy_bulky_flag
FROM products_clean"""


def flag_heavy_bulky(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-or-bulky flag derived from the text measures of the older catalogue export."""
    return st.flag_heavy_bulky(read_table(spark, tables_dir, "products_raw"))


FLAG_HEAVY_BULKY_SQL = """WITH p AS (
  SELECT product_id,
         CAST(nullif(trim(product_weight_g), '') AS DECIMAL(18,6)) AS w,
         CAST(nullif(trim(product_length_cm), '') AS DECIMAL(18,6)) AS l,
         CAST(nullif(trim(product_height_cm), '') AS DECIMAL(18,6)) AS h,
         CAST(nullif(trim(product_width_cm), '') AS DECIMAL(18,6)) AS wd
  FROM products_raw)
SELECT product_id,
       CASE WHEN coalesce(w >= 5000, false) OR coalesce(l * h * wd >= 45000, false) THEN 1 ELSE 0 END
         AS heavy_bulky_flag
FROM p"""


def stage_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged review scores per order at two decimals."""
    return st.stage_reviews(read_table(spark, tables_dir, "order_reviews_dedup"))


STAGE_REVIEWS_SQL = """
SELECT order_id, CAST(review_score AS DECIMAL(10,2)) AS review_score FROM order_reviews_dedup"""


def stage_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged per-order payment summary with the project's column names."""
    return st.stage_payments(read_table(spark, tables_dir, "payments_order_agg"))


STAGE_PAYMENTS_SQL = """
SELECT order_id, main_payment_type AS payment_type, CAST(pay_total AS DECIMAL(18,6)) AS payment_value,
       installments_max, n_payment_methods
FROM payments_order_agg"""


# Staged table name -> (raw table, staging operator).
STAGED_TABLES = {
    "orders": ("features_orders", st.stage_orders),
    "order_items": ("order_items_clean", st.stage_order_items),
    "products": ("products_clean", st.stage_products),
    "reviews": ("order_reviews_dedup", st.stage_reviews),
    "payments": ("payments_order_agg", st.stage_payments),
}


def build_staging_layer(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the five staged tables and report the rows stored in each."""
    home = warehouse or warehouse_dir(spark, tables_dir)
    rows = []
    for name, (raw, op) in STAGED_TABLES.items():
        stored = refresh_mart(op(read_table(spark, tables_dir, raw)), f"{home}/staging/{name}")
        rows.append((name, stored.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


BUILD_STAGING_LAYER_SQL = """
SELECT 'orders' AS table_name, count(*) AS row_count FROM features_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items_clean
UNION ALL SELECT 'products', count(*) FROM products_clean
UNION ALL SELECT 'reviews', count(*) FROM order_reviews_dedup
UNION ALL SELECT 'payments', count(*) FROM payments_order_agg"""


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage type of every column of the all-text product export, by the profiling rules."""
    return inference.infer_column_types(read_table(spark, tables_dir, "products_raw"))


# DuckDB layouts equivalent to the profiler's timestamp layouts.
_DUCK_TIMESTAMP_FORMATS = (
    "['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', "
    "'%Y/%m/%d %H:%M:%S', '%Y/%m/%d', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y', '%d/%m/%Y']"
)


def _type_rule_sql(table: str, column: str) -> str:
    v = f"trim({column})"
    present = f"nullif({v}, '') IS NOT NULL"
    override = inference.OVERRIDES.get(column.strip().lower())
    words = ", ".join(f"'{w}'" for w in inference.BOOLEAN_WORDS)
    rules = [f"WHEN count(*) FILTER (WHERE {present}) = 0 THEN 'text'"]
    if override:
        rules.append(f"WHEN true THEN '{override}'")
    rules += [
        f"WHEN coalesce(bool_and(lower({v}) IN ({words})) FILTER (WHERE {present}), true) THEN 'boolean'",
        f"WHEN coalesce(bool_and(regexp_full_match({v}, '{inference.NUMBER_PATTERN[1:-1]}')) FILTER (WHERE {present}), true) "
        f"THEN CASE WHEN coalesce(bool_or(regexp_matches({v}, '[.eE]')) FILTER (WHERE {present}), false) "
        f"OR count(*) FILTER (WHERE NOT ({present})) > 0 THEN 'decimal(18,6)' ELSE 'bigint' END",
        f"WHEN coalesce(bool_or(regexp_matches({v}, '[-/:T]')) FILTER (WHERE {present}), false) "
        f"AND coalesce(bool_and(try_strptime({v}, {_DUCK_TIMESTAMP_FORMATS}) IS NOT NULL) FILTER (WHERE {present}), true) "
        "THEN 'timestamp'",
    ]
    return f"SELECT '{column}' AS column_name, CASE {' '.join(rules)} ELSE 'text' END AS inferred_type FROM {table}"


# Columns of the all-text product export, in file order.
PRODUCTS_RAW_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "is_heavy_bulky",
)

INFER_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(_type_rule_sql("products_raw", c) for c in PRODUCTS_RAW_COLUMNS)

"""Staging: typed, renamed and flagged views of the raw tables.

Each function is a projection, so it fuses with the scan and with whatever
consumes it; repeated input rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.columns import MONEY, heavy_bulky_rule, ontime_flag


def stage_orders(raw: DataFrame) -> DataFrame:
    """Orders with ``order_ts``, ``delivered_ts``, ``eta_ts`` and an ``ontime_flag``."""
    return raw.select(
        "order_id",
        "cust_uid",
        F.col("order_purchase_timestamp").alias("order_ts"),
        F.col("order_delivered_customer_date").alias("delivered_ts"),
        F.col("order_estimated_delivery_date").alias("eta_ts"),
        "customer_id",
        "cust_state",
        F.col("gmv").cast(MONEY).alias("gmv"),
        F.col("merchandise_total").cast(MONEY).alias("merchandise_total"),
        F.col("freight_total").cast(MONEY).alias("freight_total"),
        F.col("pay_total").cast(MONEY).alias("pay_total"),
        F.col("review_score").cast(MONEY).alias("review_score"),
        "main_payment_type",
        "any_heavy_bulky",
        ontime_flag("order_delivered_customer_date", "order_estimated_delivery_date").alias(
            "ontime_flag"
        ),
    )


def as_number(df: DataFrame, c: str, dtype=MONEY):
    """Column ``c`` as ``dtype``; text is trimmed and an empty string is NULL."""
    if isinstance(df.schema[c].dataType, T.StringType):
        return F.nullif(F.trim(F.col(c)), F.lit("")).cast(dtype)
    return F.col(c).cast(dtype)


def _money_or_zero(df: DataFrame, c: str):
    return F.coalesce(as_number(df, c), F.lit(0).cast(MONEY))


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Order lines with ``item_price`` and ``item_freight``; NULL or empty amounts read as 0."""
    return raw.select(
        "order_id",
        "product_id",
        "seller_id",
        _money_or_zero(raw, "price").alias("item_price"),
        _money_or_zero(raw, "freight_value").alias("item_freight"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """Typed catalogue with an integer ``heavy_bulky_flag`` from the supplied boolean."""
    return raw.select(
        "product_id",
        "product_category_name",
        *[
            as_number(raw, c).alias(c)
            for c in (
                "product_weight_g",
                "product_length_cm",
                "product_height_cm",
                "product_width_cm",
                "product_volume_cm3",
            )
        ],
        F.when(F.nullif(F.trim(F.col("is_heavy_bulky").cast("string")), F.lit("")).cast("boolean"), F.lit(1))
        .otherwise(F.lit(0))
        .alias("heavy_bulky_flag"),
    )


def flag_heavy_bulky(products: DataFrame) -> DataFrame:
    """Derive ``heavy_bulky_flag`` from weight and dimensions (numbers or text).

    1 if weight >= 5000 g or length x height x width >= 45000 cm3; a NULL or
    blank measure fails only its own test. The supplied flag is ignored.
    """
    return products.select(
        "product_id",
        heavy_bulky_rule(
            as_number(products, "product_weight_g"),
            as_number(products, "product_length_cm"),
            as_number(products, "product_height_cm"),
            as_number(products, "product_width_cm"),
        ).alias("heavy_bulky_flag"),
    )


def stage_reviews(raw: DataFrame) -> DataFrame:
    """``order_id`` and the review score as decimal(10,2); empty or NULL stays NULL."""
    score = as_number(raw, "review_score", T.DecimalType(10, 2))
    return raw.select("order_id", score.alias("review_score"))


def stage_payments(raw: DataFrame) -> DataFrame:
    """Per-order payments as ``payment_type`` and ``payment_value``.

    Accepts the current layout (``main_payment_type``, ``pay_total``) and the
    older one (``payment_type``, ``payment_value``).
    """
    cols = set(raw.columns)
    ptype = "main_payment_type" if "main_payment_type" in cols else "payment_type"
    pvalue = "pay_total" if "pay_total" in cols else "payment_value"
    value = as_number(raw, pvalue)
    return raw.select(
        "order_id",
        F.col(ptype).alias("payment_type"),
        value.alias("payment_value"),
        F.col("installments_max").cast("bigint").alias("installments_max"),
        F.col("n_payment_methods").cast("bigint").alias("n_payment_methods"),
    )

"""The enriched order table, rebuilt from order lines, catalogue, reviews and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.columns import MONEY, mean_rounded

#: What an order row tells by itself; all other columns follow from the detail tables.
COPIED = (
    "order_id", "customer_id", "cust_uid", "cust_state", "order_status",
    "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
)


def line_totals(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: lines, price and freight sums, and whether a product is heavy or bulky.

    Rows of one line number are one line, with the greatest price and freight that
    they state. The flag is NULL if no product of the order has one.
    """
    flags = products.select(F.col("product_id").alias("of"), "is_heavy_bulky")
    lines = (
        items.join(flags, F.col("product_id") == F.col("of"), "left")
        .groupBy("order_id", "order_item_id")
        .agg(
            F.coalesce(F.max("price"), F.lit(0)).alias("price"),
            F.coalesce(F.max("freight_value"), F.lit(0)).alias("freight"),
            F.bool_or("is_heavy_bulky").alias("heavy"),
        )
    )
    return lines.groupBy("order_id").agg(
        F.count("*").cast(MONEY).alias("n_items"),
        F.sum("price").cast(MONEY).alias("merchandise_total"),
        F.sum("freight").cast(MONEY).alias("freight_total"),
        F.sum(F.col("price") + F.col("freight")).cast(MONEY).alias("gmv"),
        F.bool_or("heavy").alias("any_heavy_bulky"),
    )


def main_payments(payments: DataFrame) -> DataFrame:
    """Per order, the payment row with the greatest total, ties to the first type; NULL comes last in both."""
    kind = F.trim(F.lower("main_payment_type"))
    order = F.struct(
        F.col("pay_total").isNull().alias("unpaid"), (-F.col("pay_total")).alias("less"), kind.isNull().alias("untyped"), kind.alias("kind")
    )
    best = payments.groupBy("order_id").agg(F.min(order).alias("p"))
    return best.select("order_id", (-F.col("p.less")).cast(MONEY).alias("pay_total"), F.col("p.kind").alias("main_payment_type"))


def mean_reviews(reviews: DataFrame) -> DataFrame:
    """Per order, the mean score; identical review rows count once."""
    texts = ("review_comment_title", "review_comment_message")
    # Long messages are told apart by digests, which are all that is shuffled of them.
    rows = reviews.select(*[F.sha2(c, 256).alias(c) if c in texts else c for c in reviews.columns]).distinct()
    return rows.groupBy("order_id").agg(mean_rounded(F.sum("review_score"), F.count("review_score")).alias("review_score"))


def enrich_orders(orders: DataFrame, items: DataFrame, products: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order: what ``orders`` (one row each) tells, with totals, payment,
    review and flag from the detail tables. Values without detail rows are NULL.

    Repeating any input row changes nothing.
    """
    details = [line_totals(items, products), main_payments(payments), mean_reviews(reviews)]
    table = orders.select(*COPIED)
    for detail in details:
        table = table.join(detail, "order_id", "left")
    return table.select(
        *COPIED, "n_items", "merchandise_total", "freight_total", "gmv", "pay_total", "main_payment_type", "review_score", "any_heavy_bulky"
    )

"""Per-customer behaviour features, churn labels and the point-in-time snapshot.

All features of a customer come from one ``groupBy("cust_uid")`` over staged
orders (conditional aggregates instead of one join per feature), so a mart
costs one shuffle of the orders plus the scoring.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.columns import (
    MICROS_PER_DAY,
    MONEY,
    clamped_score,
    delivery_days_exact,
    frequency_band,
    mean_rounded,
    ratio_rounded,
)
from retentio.operators.ranking import attach_ranks_many
from retentio.operators.rfm import _parse_date, add_scores, latest_purchase_date, reference_date_column
from retentio.session import cut_lineage

TRAILING_DAYS = (30, 60, 90)
PAYMENT_TYPES = {"card": "credit_card", "boleto": "boleto", "voucher": "voucher"}

# The 17 model features, in model order.
FEATURES = [
    "recency_days",
    "frequency",
    "monetary",
    "r",
    "f",
    "m",
    "orders_30d",
    "orders_60d",
    "orders_90d",
    "avg_order_value",
    "avg_delivery_days",
    "avg_review_score",
    "pay_share_card",
    "pay_share_boleto",
    "pay_share_voucher",
    "heavy_bulky_share",
    "ontime_rate",
]


def _d() -> Column:
    return F.to_date("order_ts")


def trailing_count_aggs(ref: Column, days=TRAILING_DAYS) -> list[Column]:
    """orders_Nd: rows dated strictly after ref - N days (no upper bound)."""
    return [F.count_if(_d() > F.date_sub(ref, n)).cast("int").alias(f"orders_{n}d") for n in days]


def behaviour_aggs() -> list[Column]:
    """Partial sums behind the behaviour features (finished by ``behaviour_columns``)."""
    both = F.col("order_ts").isNotNull() & F.col("delivered_ts").isNotNull()
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum(F.coalesce("gmv", F.lit(0).cast(MONEY))), F.lit(0)).alias("_gmv_sum"),
        F.sum(F.when(both, delivery_days_exact("order_ts", "delivered_ts"))).alias("_dlv_us"),
        F.count_if(both).alias("_dlv_n"),
        F.sum("review_score").alias("_rev_sum"),
        F.count("review_score").alias("_rev_n"),
        *[
            F.count_if(F.lower("main_payment_type") == F.lit(t)).alias(f"_pay_{k}")
            for k, t in PAYMENT_TYPES.items()
        ],
        F.count_if(F.coalesce("any_heavy_bulky", F.lit(False))).alias("_heavy"),
        F.sum("ontime_flag").alias("_ontime"),
    ]


def behaviour_columns() -> list[Column]:
    """The eight rounded behaviour features from ``behaviour_aggs`` partials."""
    rows = F.col("_rows")
    return [
        mean_rounded(F.col("_gmv_sum"), rows).alias("avg_order_value"),
        mean_rounded(F.col("_dlv_us"), F.col("_dlv_n") * F.lit(MICROS_PER_DAY)).alias(
            "avg_delivery_days"
        ),
        mean_rounded(F.col("_rev_sum"), F.col("_rev_n")).alias("avg_review_score"),
        *[ratio_rounded(F.col(f"_pay_{k}"), rows).alias(f"pay_share_{k}") for k in PAYMENT_TYPES],
        ratio_rounded(F.col("_heavy"), rows).alias("heavy_bulky_share"),
        ratio_rounded(F.col("_ontime"), rows).alias("ontime_rate"),
    ]


def _per_customer(orders: DataFrame, ref: Column) -> DataFrame:
    return orders.groupBy("cust_uid").agg(
        F.max(_d()).alias("_last_date"),
        F.count_distinct("order_id").alias("_frequency"),
        *trailing_count_aggs(ref),
        *behaviour_aggs(),
    )


def _finish(per_customer: DataFrame, ref: Column) -> DataFrame:
    return per_customer.select(
        "cust_uid",
        F.datediff(ref, F.col("_last_date")).cast("int").alias("recency_days"),
        F.col("_frequency").cast("int").alias("frequency"),
        F.col("_gmv_sum").cast(MONEY).alias("monetary"),
        *[f"orders_{n}d" for n in TRAILING_DAYS],
        *behaviour_columns(),
    )


def trailing_order_counts(orders: DataFrame, ref_date=None, days=TRAILING_DAYS) -> DataFrame:
    """Rows per customer dated after reference date - N days, for each N."""
    ref = reference_date_column(orders, ref_date)
    return orders.groupBy("cust_uid").agg(*trailing_count_aggs(ref, days))


def customer_behaviour(orders: DataFrame) -> DataFrame:
    """The eight behaviour features per customer over all rows (repeats counted)."""
    return orders.groupBy("cust_uid").agg(*behaviour_aggs()).select("cust_uid", *behaviour_columns())


def churn_features(orders: DataFrame, ref_date=None, method: str = "clamped") -> DataFrame:
    """The churn_features mart: RFM, scores and behaviour over all history."""
    ref = reference_date_column(orders, ref_date)
    base = cut_lineage(_finish(_per_customer(orders, ref), ref))
    return add_scores(base, method).select("cust_uid", *FEATURES)


def snapshot_cutoff(orders: DataFrame, horizon_days: int = 90, snapshot_date=None) -> Column:
    """t0 as a literal: the given date, else the latest purchase date minus the horizon."""
    pinned = _parse_date(snapshot_date)
    if pinned is None:
        latest = latest_purchase_date(orders)
        pinned = None if latest is None else latest - dt.timedelta(days=horizon_days)
    return F.lit(pinned).cast("date")


def split_at_snapshot(orders: DataFrame, horizon_days: int = 90, snapshot_date=None) -> DataFrame:
    """Rows up to t0 + horizon tagged ``history`` (date <= t0) or ``outcome``."""
    t0 = snapshot_cutoff(orders, horizon_days, snapshot_date)
    d = _d()
    kept = orders.filter(d <= F.date_add(t0, horizon_days))
    return kept.select(
        "order_id",
        "cust_uid",
        d.alias("order_date"),
        F.when(d <= t0, F.lit("history")).otherwise(F.lit("outcome")).alias("segment"),
        t0.alias("snapshot_date"),
    )


def label_forward_churn(orders: DataFrame, horizon_days: int = 90, snapshot_date=None) -> DataFrame:
    """churn_90d per customer with history: 1 when no order falls in (t0, t0 + horizon]."""
    t0 = snapshot_cutoff(orders, horizon_days, snapshot_date)
    d = _d()
    in_outcome = (d > t0) & (d <= F.date_add(t0, horizon_days))
    per = orders.filter(d <= F.date_add(t0, horizon_days)).groupBy("cust_uid").agg(
        F.count_if(d <= t0).alias("_hist"), F.bool_or(in_outcome).alias("_back")
    )
    return per.filter("_hist > 0").select(
        "cust_uid", F.when(F.col("_back"), F.lit(0)).otherwise(F.lit(1)).alias("churn_90d")
    )


def churn_snapshot(
    orders: DataFrame, horizon_days: int = 90, snapshot_date=None, buckets: int | None = None
) -> DataFrame:
    """Leak-free training table: features as of t0 and the forward churn label.

    One conditional aggregate computes history features and the outcome flag
    together; customers first seen after t0 are absent and take no part in
    the ranking. r and m are clamped distribution scores, f is banded.
    """
    t0 = snapshot_cutoff(orders, horizon_days, snapshot_date)
    d = _d()
    window_end = F.date_add(t0, horizon_days)
    scoped = orders.filter(d <= window_end).withColumn("_hist", d <= t0)
    hist = F.col("_hist")

    def h(c: Column) -> Column:
        return F.when(hist, c)

    both = hist & F.col("order_ts").isNotNull() & F.col("delivered_ts").isNotNull()
    per = scoped.groupBy("cust_uid").agg(
        F.count_if(hist).alias("_rows"),
        F.max(h(d)).alias("_last_date"),
        F.count_distinct(h(F.col("order_id"))).alias("_frequency"),
        F.bool_or(~hist).alias("_back"),
        *[F.count_if(hist & (d > F.date_sub(t0, n))).cast("int").alias(f"orders_{n}d") for n in TRAILING_DAYS],
        F.coalesce(F.sum(h(F.coalesce("gmv", F.lit(0).cast(MONEY)))), F.lit(0)).alias("_gmv_sum"),
        F.sum(F.when(both, delivery_days_exact("order_ts", "delivered_ts"))).alias("_dlv_us"),
        F.count_if(both).alias("_dlv_n"),
        F.sum(h(F.col("review_score"))).alias("_rev_sum"),
        F.count(h(F.col("review_score"))).alias("_rev_n"),
        *[
            F.count_if(hist & (F.lower("main_payment_type") == F.lit(t))).alias(f"_pay_{k}")
            for k, t in PAYMENT_TYPES.items()
        ],
        F.count_if(hist & F.coalesce("any_heavy_bulky", F.lit(False))).alias("_heavy"),
        F.sum(h(F.col("ontime_flag"))).alias("_ontime"),
    )
    base = per.filter("_rows > 0").select(
        "cust_uid",
        t0.alias("snapshot_date"),
        F.when(F.col("_back"), F.lit(0)).otherwise(F.lit(1)).alias("churn_90d"),
        F.datediff(t0, F.col("_last_date")).cast("int").alias("recency_days"),
        F.col("_frequency").cast("int").alias("frequency"),
        F.col("_gmv_sum").cast(MONEY).alias("monetary"),
        *[f"orders_{n}d" for n in TRAILING_DAYS],
        *behaviour_columns(),
    )
    base = cut_lineage(base)
    ranked = attach_ranks_many(
        base, [("__r_", "recency_days", False), ("__m_", "monetary", True)], key="cust_uid", buckets=buckets
    )
    return ranked.select(
        "cust_uid",
        "snapshot_date",
        "churn_90d",
        "recency_days",
        "frequency",
        "monetary",
        clamped_score(F.col("__r_le"), F.col("__r_n")).alias("r"),
        frequency_band("frequency").alias("f"),
        clamped_score(F.col("__m_le"), F.col("__m_n")).alias("m"),
        *[f"orders_{n}d" for n in TRAILING_DAYS],
        *FEATURES[9:],
    )


def label_recency_churn(features: DataFrame, days: int = 90) -> DataFrame:
    """churn = 1 when recency_days >= days. A threshold on a model input: it leaks."""
    return features.select(
        "cust_uid",
        "recency_days",
        (F.col("recency_days") >= days).cast("int").alias("churn"),
    )


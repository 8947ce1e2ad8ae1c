"""Customer jobs: RFM, scores, behaviour features, churn labels and the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.columns import RATE, ratio_rounded
from retentio.operators import features as feat
from retentio.operators import rfm as rfm_ops
from retentio.operators.staging import stage_orders
from retentio.plans.sqlparts import STAGED_ORDERS_CTE, micros, round6
from retentio.session import warehouse_dir
from retentio.sources.marts import refresh_mart
from retentio.sources.tables import read_orders


def staged_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_orders(read_orders(spark, tables_dir))


# ---------------------------------------------------------------- RFM


def reference_date(spark: SparkSession, tables_dir: str, ref_date=None) -> DataFrame:
    """The run's reference date: ``ref_date`` if given, else the latest purchase date."""
    return rfm_ops.reference_date(staged_orders(spark, tables_dir), ref_date)


REFERENCE_DATE_SQL = """
SELECT max(CAST(order_purchase_timestamp AS DATE)) AS ref_date FROM features_orders
"""


def customer_rfm(spark: SparkSession, tables_dir: str, ref_date=None) -> DataFrame:
    """The rfm mart: recency, frequency and monetary value per customer."""
    return rfm_ops.rfm(staged_orders(spark, tables_dir), ref_date)


_RFM_CTE = """rfm AS (
    SELECT cust_uid,
           CAST(date_diff('day', max(CAST(order_purchase_timestamp AS DATE)),
                (SELECT max(CAST(order_purchase_timestamp AS DATE)) FROM features_orders)) AS INTEGER)
               AS recency_days,
           CAST(count(DISTINCT order_id) AS INTEGER) AS frequency,
           CAST(coalesce(sum(gmv), 0) AS DECIMAL(18,6)) AS monetary
    FROM features_orders GROUP BY cust_uid
)"""

CUSTOMER_RFM_SQL = f"WITH {_RFM_CTE} SELECT * FROM rfm"


def _k(col: str, direction: str) -> str:
    return (
        f"count(*) OVER (ORDER BY {col} {direction} "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )


def _scored_sql(r: str, f: str, m: str) -> str:
    return f"""WITH {_RFM_CTE},
s AS (SELECT *, CAST({r} AS INTEGER) AS r, CAST({f} AS INTEGER) AS f, CAST({m} AS INTEGER) AS m
      FROM rfm)
SELECT cust_uid, recency_days, frequency, monetary, r, f, m, r + f + m AS rfm_sum FROM s"""


_N = "count(*) OVER ()"
RFM_SCORES_CLAMPED_SQL = _scored_sql(
    *[
        f"5 - least(({_k(c, d)} * 5) // {_N}, 4)"
        for c, d in (("recency_days", "ASC"), ("frequency", "DESC"), ("monetary", "DESC"))
    ]
)
RFM_SCORES_WIDTH_BUCKET_SQL = _scored_sql(
    *[
        f"5 - (({_k(c, d)} * 5) // {_N})"
        for c, d in (("recency_days", "ASC"), ("frequency", "DESC"), ("monetary", "DESC"))
    ]
)
RFM_SCORES_NTILE_SQL = _scored_sql(
    "ntile(5) OVER (ORDER BY recency_days ASC, cust_uid)",
    "ntile(5) OVER (ORDER BY frequency DESC, cust_uid)",
    "ntile(5) OVER (ORDER BY monetary DESC, cust_uid)",
)


def rfm_scores(spark: SparkSession, tables_dir: str, method: str = "clamped") -> DataFrame:
    return rfm_ops.score_rfm(customer_rfm(spark, tables_dir), method)


def rfm_scores_clamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default RFM scores: distribution buckets clamped to 1..5, 5 best, ties share."""
    return rfm_scores(spark, tables_dir, "clamped")


def rfm_scores_width_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tie-robust RFM scores where the worst tie group scores 0."""
    return rfm_scores(spark, tables_dir, "width_bucket")


def rfm_scores_ntile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-sized RFM quintiles, 1 best, ties broken by customer id."""
    return rfm_scores(spark, tables_dir, "ntile")


def frequency_rule_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency score from fixed order-count bands."""
    return rfm_ops.score_frequency_by_rule(customer_rfm(spark, tables_dir))


FREQUENCY_RULE_SCORE_SQL = f"""WITH {_RFM_CTE}
SELECT cust_uid, frequency,
       CASE WHEN frequency IS NULL OR frequency = 1 THEN 1 WHEN frequency = 2 THEN 3
            WHEN frequency BETWEEN 3 AND 4 THEN 4 ELSE 5 END AS f_rule
FROM rfm"""


def rfm_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, value and customer share per clamped (r, f, m) cell."""
    return rfm_ops.rfm_segment_summary(rfm_scores_clamped(spark, tables_dir))


RFM_SEGMENT_SUMMARY_SQL = f"""WITH scored AS ({RFM_SCORES_CLAMPED_SQL})
SELECT r, f, m, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(18,6)) AS monetary_sum,
       {round6("count(*)", "(SELECT count(*) FROM scored)", "DECIMAL(10,6)")} AS customer_share
FROM scored GROUP BY r, f, m"""


def refresh_rfm_marts(
    spark: SparkSession, tables_dir: str, method: str = "clamped", warehouse: str | None = None, ref_date=None
) -> DataFrame:
    """Nightly job: rebuild the rfm and rfm_scored marts, replacing them.

    ``ref_date`` counts recency from that date instead of the latest purchase.

    Both marts are key-checked before they are written. Returns the stored
    rfm_scored mart.
    """
    home = warehouse or warehouse_dir(spark, tables_dir)
    base = refresh_mart(customer_rfm(spark, tables_dir, ref_date), f"{home}/rfm", ["cust_uid"], "rfm")
    scored = rfm_ops.score_rfm(base, method)
    return refresh_mart(scored, f"{home}/rfm_scored", ["cust_uid"], "rfm_scored")


REFRESH_RFM_MARTS_SQL = RFM_SCORES_CLAMPED_SQL


# ------------------------------------------------------- behaviour features


def trailing_order_counts(spark: SparkSession, tables_dir: str, ref_date=None) -> DataFrame:
    """Orders per customer in the last 30, 60 and 90 days before the reference date."""
    return feat.trailing_order_counts(staged_orders(spark, tables_dir), ref_date)


_REF = "(SELECT max(CAST(order_purchase_timestamp AS DATE)) FROM features_orders)"

TRAILING_ORDER_COUNTS_SQL = f"""
SELECT cust_uid,
       CAST(count(*) FILTER (WHERE CAST(order_purchase_timestamp AS DATE) > {_REF} - INTERVAL 30 DAY) AS INTEGER) AS orders_30d,
       CAST(count(*) FILTER (WHERE CAST(order_purchase_timestamp AS DATE) > {_REF} - INTERVAL 60 DAY) AS INTEGER) AS orders_60d,
       CAST(count(*) FILTER (WHERE CAST(order_purchase_timestamp AS DATE) > {_REF} - INTERVAL 90 DAY) AS INTEGER) AS orders_90d
FROM features_orders GROUP BY cust_uid"""


def _behaviour(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return feat.customer_behaviour(staged_orders(spark, tables_dir)).select("cust_uid", *columns)


def customer_avg_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean order value per customer, missing value counted as 0."""
    return _behaviour(spark, tables_dir, ["avg_order_value"])


CUSTOMER_AVG_ORDER_VALUE_SQL = f"""
SELECT cust_uid, {round6(micros("coalesce(sum(coalesce(gmv, 0)), 0)"), "count(*) * 1000000")} AS avg_order_value
FROM features_orders GROUP BY cust_uid"""


def customer_avg_delivery_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fractional days from purchase to delivery per customer."""
    return _behaviour(spark, tables_dir, ["avg_delivery_days"])


_DLV = "date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date)"
CUSTOMER_AVG_DELIVERY_DAYS_SQL = f"""
SELECT cust_uid,
       {round6(f"coalesce(sum({_DLV}), 0)", f"count({_DLV}) * CAST(86400000000 AS HUGEINT)")} AS avg_delivery_days
FROM features_orders GROUP BY cust_uid"""


def customer_avg_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean non-missing review score per customer."""
    return _behaviour(spark, tables_dir, ["avg_review_score"])


CUSTOMER_AVG_REVIEW_SQL = f"""
SELECT cust_uid, {round6(micros("coalesce(sum(review_score), 0)"), "count(review_score) * 1000000")} AS avg_review_score
FROM features_orders GROUP BY cust_uid"""


def customer_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each customer's orders paid by card, boleto and voucher."""
    return _behaviour(spark, tables_dir, ["pay_share_card", "pay_share_boleto", "pay_share_voucher"])


CUSTOMER_PAYMENT_MIX_SQL = f"""
SELECT cust_uid,
       {round6("count(*) FILTER (WHERE lower(main_payment_type) = 'credit_card')", "count(*)")} AS pay_share_card,
       {round6("count(*) FILTER (WHERE lower(main_payment_type) = 'boleto')", "count(*)")} AS pay_share_boleto,
       {round6("count(*) FILTER (WHERE lower(main_payment_type) = 'voucher')", "count(*)")} AS pay_share_voucher
FROM features_orders GROUP BY cust_uid"""


def customer_heavy_bulky_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each customer's orders holding a heavy or bulky product."""
    return _behaviour(spark, tables_dir, ["heavy_bulky_share"])


CUSTOMER_HEAVY_BULKY_SHARE_SQL = f"""
SELECT cust_uid, {round6("count(*) FILTER (WHERE any_heavy_bulky)", "count(*)")} AS heavy_bulky_share
FROM features_orders GROUP BY cust_uid"""


def customer_ontime_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each customer's orders delivered on time (undelivered are late)."""
    return _behaviour(spark, tables_dir, ["ontime_rate"])


CUSTOMER_ONTIME_RATE_SQL = f"""WITH {STAGED_ORDERS_CTE}
SELECT cust_uid, {round6("sum(ontime_flag)", "count(*)")} AS ontime_rate
FROM staged GROUP BY cust_uid"""


# ------------------------------------------------------ marts and labels


def _features_sql(src: str, ref: str, hist: str = "TRUE") -> str:
    """Per-customer feature aggregates over ``src`` rows matching ``hist``."""
    return f"""
    SELECT cust_uid,
      CAST(date_diff('day', max(d) FILTER (WHERE {hist}), {ref}) AS INTEGER) AS recency_days,
      CAST(count(DISTINCT order_id) FILTER (WHERE {hist}) AS INTEGER) AS frequency,
      CAST(coalesce(sum(gmv) FILTER (WHERE {hist}), 0) AS DECIMAL(18,6)) AS monetary,
      CAST(count(*) FILTER (WHERE {hist} AND d > {ref} - INTERVAL 30 DAY) AS INTEGER) AS orders_30d,
      CAST(count(*) FILTER (WHERE {hist} AND d > {ref} - INTERVAL 60 DAY) AS INTEGER) AS orders_60d,
      CAST(count(*) FILTER (WHERE {hist} AND d > {ref} - INTERVAL 90 DAY) AS INTEGER) AS orders_90d,
      {round6(micros(f"coalesce(sum(coalesce(gmv, 0)) FILTER (WHERE {hist}), 0)"), f"count(*) FILTER (WHERE {hist}) * 1000000")} AS avg_order_value,
      {round6(f"coalesce(sum({_DLV}) FILTER (WHERE {hist}), 0)", f"count({_DLV}) FILTER (WHERE {hist}) * CAST(86400000000 AS HUGEINT)")} AS avg_delivery_days,
      {round6(micros(f"coalesce(sum(review_score) FILTER (WHERE {hist}), 0)"), f"count(review_score) FILTER (WHERE {hist}) * 1000000")} AS avg_review_score,
      {round6(f"count(*) FILTER (WHERE {hist} AND lower(main_payment_type) = 'credit_card')", f"count(*) FILTER (WHERE {hist})")} AS pay_share_card,
      {round6(f"count(*) FILTER (WHERE {hist} AND lower(main_payment_type) = 'boleto')", f"count(*) FILTER (WHERE {hist})")} AS pay_share_boleto,
      {round6(f"count(*) FILTER (WHERE {hist} AND lower(main_payment_type) = 'voucher')", f"count(*) FILTER (WHERE {hist})")} AS pay_share_voucher,
      {round6(f"count(*) FILTER (WHERE {hist} AND any_heavy_bulky)", f"count(*) FILTER (WHERE {hist})")} AS heavy_bulky_share,
      {round6(f"coalesce(sum(ontime_flag) FILTER (WHERE {hist}), 0)", f"count(*) FILTER (WHERE {hist})")} AS ontime_rate,
      count(*) FILTER (WHERE {hist}) AS hist_rows,
      count(*) FILTER (WHERE NOT ({hist})) AS outcome_rows
    FROM {src} GROUP BY cust_uid"""


def churn_features(
    spark: SparkSession, tables_dir: str, method: str = "clamped", warehouse: str | None = None, ref_date=None
) -> DataFrame:
    """Nightly churn_features mart, key-checked and replaced; returns the stored rows.

    ``ref_date`` stands in for the latest purchase date.
    """
    home = warehouse or warehouse_dir(spark, tables_dir)
    mart = feat.churn_features(staged_orders(spark, tables_dir), ref_date, method)
    return refresh_mart(mart, f"{home}/churn_features", ["cust_uid"], "churn_features")


def _churn_features_sql(r: str, f: str, m: str) -> str:
    return f"""WITH {STAGED_ORDERS_CTE},
base AS ({_features_sql("staged", "(SELECT max(d) FROM staged)")}),
scored AS (SELECT *, CAST({r} AS INTEGER) AS r, CAST({f} AS INTEGER) AS f, CAST({m} AS INTEGER) AS m
           FROM base)
SELECT cust_uid, recency_days, frequency, monetary, r, f, m, orders_30d, orders_60d, orders_90d,
       avg_order_value, avg_delivery_days, avg_review_score, pay_share_card, pay_share_boleto,
       pay_share_voucher, heavy_bulky_share, ontime_rate
FROM scored"""


_MEASURE_ORDER = (("recency_days", "ASC"), ("frequency", "DESC"), ("monetary", "DESC"))
CHURN_FEATURES_SQL = _churn_features_sql(
    *[f"5 - least(({_k(c, d)} * 5) // {_N}, 4)" for c, d in _MEASURE_ORDER]
)
CHURN_FEATURES_WIDTH_BUCKET_SQL = _churn_features_sql(
    *[f"5 - (({_k(c, d)} * 5) // {_N})" for c, d in _MEASURE_ORDER]
)
CHURN_FEATURES_NTILE_SQL = _churn_features_sql(
    *[f"ntile(5) OVER (ORDER BY {c} {d}, cust_uid)" for c, d in _MEASURE_ORDER]
)


def churn_features_width_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """churn_features with tie-robust width-bucket scores (5 best, worst tie group 0).

    The mart holds these scores when the width-bucket scoring refreshed
    rfm_scored last; kept as its own job so both versions can be compared.
    """
    return feat.churn_features(staged_orders(spark, tables_dir), method="width_bucket")


def churn_features_ntile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """churn_features with equal-sized quintile scores (1 best, ties broken by customer id)."""
    return feat.churn_features(staged_orders(spark, tables_dir), method="ntile")


def snapshot_split(spark: SparkSession, tables_dir: str, snapshot_date=None) -> DataFrame:
    """Orders split at the churn cut-off into history and the 90-day outcome window."""
    return feat.split_at_snapshot(staged_orders(spark, tables_dir), snapshot_date=snapshot_date)


_T0 = "((SELECT max(CAST(order_purchase_timestamp AS DATE)) FROM features_orders) - INTERVAL 90 DAY)"
SNAPSHOT_SPLIT_SQL = f"""
SELECT order_id, cust_uid, CAST(order_purchase_timestamp AS DATE) AS order_date,
       CASE WHEN CAST(order_purchase_timestamp AS DATE) <= CAST({_T0} AS DATE) THEN 'history' ELSE 'outcome' END AS segment,
       CAST({_T0} AS DATE) AS snapshot_date
FROM features_orders
WHERE CAST(order_purchase_timestamp AS DATE) <= CAST({_T0} AS DATE) + INTERVAL 90 DAY"""


def forward_churn_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """churn_90d for customers with history: no order in the 90 days after the cut-off."""
    return feat.label_forward_churn(staged_orders(spark, tables_dir))


FORWARD_CHURN_LABEL_SQL = f"""WITH o AS (SELECT cust_uid, CAST(order_purchase_timestamp AS DATE) AS d FROM features_orders)
SELECT cust_uid,
       CASE WHEN count(*) FILTER (WHERE d > CAST({_T0} AS DATE) AND d <= CAST({_T0} AS DATE) + INTERVAL 90 DAY) > 0
            THEN 0 ELSE 1 END AS churn_90d
FROM o GROUP BY cust_uid
HAVING count(*) FILTER (WHERE d <= CAST({_T0} AS DATE)) > 0"""


def churn_snapshot_frame(spark: SparkSession, tables_dir: str, snapshot_date=None) -> DataFrame:
    """The snapshot as a plan, without storing it."""
    return feat.churn_snapshot(staged_orders(spark, tables_dir), snapshot_date=snapshot_date)


def churn_snapshot(
    spark: SparkSession, tables_dir: str, snapshot_date=None, warehouse: str | None = None
) -> DataFrame:
    """Leak-free churn_snapshot mart, key-checked and replaced; returns the stored rows."""
    home = warehouse or warehouse_dir(spark, tables_dir)
    mart = churn_snapshot_frame(spark, tables_dir, snapshot_date)
    return refresh_mart(mart, f"{home}/churn_snapshot", ["cust_uid"], "churn_snapshot")


CHURN_SNAPSHOT_SQL = f"""WITH {STAGED_ORDERS_CTE},
t AS (SELECT CAST(max(d) - INTERVAL 90 DAY AS DATE) AS t0 FROM staged),
scoped AS (SELECT *, d <= (SELECT t0 FROM t) AS is_hist FROM staged
           WHERE d <= (SELECT t0 FROM t) + INTERVAL 90 DAY),
base AS ({_features_sql("scoped", "(SELECT t0 FROM t)", "is_hist")}),
snap AS (SELECT * FROM base WHERE hist_rows > 0),
scored AS (
  SELECT *,
    CAST(5 - least(({_k("recency_days", "ASC")} * 5) // {_N}, 4) AS INTEGER) AS r,
    CAST(CASE WHEN frequency IS NULL OR frequency = 1 THEN 1 WHEN frequency = 2 THEN 3
              WHEN frequency BETWEEN 3 AND 4 THEN 4 ELSE 5 END AS INTEGER) AS f,
    CAST(5 - least(({_k("monetary", "DESC")} * 5) // {_N}, 4) AS INTEGER) AS m
  FROM snap)
SELECT cust_uid, (SELECT t0 FROM t) AS snapshot_date,
       CASE WHEN outcome_rows > 0 THEN 0 ELSE 1 END AS churn_90d,
       recency_days, frequency, monetary, r, f, m, orders_30d, orders_60d, orders_90d,
       avg_order_value, avg_delivery_days, avg_review_score, pay_share_card, pay_share_boleto,
       pay_share_voucher, heavy_bulky_share, ontime_rate
FROM scored"""


def recency_churn_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """churn = 1 when the last order is at least 90 days before the reference date."""
    return feat.label_recency_churn(customer_rfm(spark, tables_dir))


RECENCY_CHURN_LABEL_SQL = f"""WITH {_RFM_CTE}
SELECT cust_uid, recency_days, CASE WHEN recency_days >= 90 THEN 1 ELSE 0 END AS churn FROM rfm"""


def churn_rate_by_rfm_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot churn rate per (r, f) score cell."""
    snap = churn_snapshot_frame(spark, tables_dir)
    cells = snap.groupBy("r", "f").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churn_90d") == 1).alias("churners"),
    )
    return cells.select(
        "r",
        "f",
        "customers",
        "churners",
        ratio_rounded(F.col("churners"), F.col("customers"), out=RATE).alias("churn_rate"),
    )


CHURN_RATE_BY_RFM_SEGMENT_SQL = f"""WITH snap AS ({CHURN_SNAPSHOT_SQL})
SELECT r, f, count(*) AS customers, count(*) FILTER (WHERE churn_90d = 1) AS churners,
       {round6("count(*) FILTER (WHERE churn_90d = 1)", "count(*)", "DECIMAL(10,6)")} AS churn_rate
FROM snap GROUP BY r, f"""

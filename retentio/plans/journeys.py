"""Customer journey jobs: retention by cohort, segment migration and time to the next order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import journeys
from retentio.plans.customers import staged_orders
from retentio.plans.sqlparts import STAGED_ORDERS_CTE, round6


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each acquisition month buy again in every later month."""
    return journeys.cohort_retention(staged_orders(spark, tables_dir))


COHORT_RETENTION_SQL = f"""WITH o AS (
  SELECT *, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month FROM features_orders),
c AS (SELECT cust_uid, min(month) AS cohort_month FROM o GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
grid AS (SELECT s.*, CAST(unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM o)) + 1)) AS INTEGER) AS month_no FROM s),
b AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS month_no, count(DISTINCT cust_uid) AS active,
             count(DISTINCT order_id) AS orders, coalesce(sum(gmv), 0) AS gmv
      FROM o JOIN c USING (cust_uid) GROUP BY 1, 2)
SELECT cohort_month, month_no, cohort_size, coalesce(active, 0) AS active, coalesce(orders, 0) AS orders,
       CAST(coalesce(gmv, 0) AS DECIMAL(18,6)) AS gmv,
       {round6("coalesce(active, 0)", "cohort_size", "DECIMAL(10,6)")} AS retention_rate
FROM grid LEFT JOIN b USING (cohort_month, month_no)"""


def rfm_segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly movement of customers between recency and frequency segments."""
    return journeys.segment_migration(staged_orders(spark, tables_dir))


RFM_SEGMENT_MIGRATION_SQL = """WITH o AS (
  SELECT cust_uid, order_id, CAST(order_purchase_timestamp AS DATE) AS d FROM features_orders),
e AS (SELECT last_day(CAST(m AS DATE)) AS e
      FROM (SELECT unnest(generate_series(date_trunc('month', min(d)), max(d)::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM o)
      WHERE last_day(CAST(m AS DATE)) <= (SELECT max(d) FROM o)),
s AS (SELECT e, cust_uid, max(d) AS l, count(DISTINCT order_id) AS n FROM e JOIN o ON d <= e GROUP BY 1, 2),
g AS (SELECT e, cust_uid,
        CAST(5 - least((count(*) OVER (PARTITION BY e ORDER BY l DESC) * 5) // count(*) OVER (PARTITION BY e), 4) AS INTEGER) AS r,
        CASE WHEN n = 1 THEN 1 WHEN n = 2 THEN 3 WHEN n <= 4 THEN 4 ELSE 5 END AS f FROM s)
SELECT b.e AS month_end, a.r AS from_r, a.f AS from_f, b.r AS to_r, b.f AS to_f, count(*) AS customers
FROM g b LEFT JOIN g a ON a.cust_uid = b.cust_uid AND a.e = CAST(date_trunc('month', b.e) - INTERVAL 1 DAY AS DATE)
GROUP BY ALL"""


def time_to_next_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long customers take to order again after an on-time or a late order."""
    return journeys.time_to_next_order(staged_orders(spark, tables_dir))


TIME_TO_NEXT_ORDER_SQL = f"""WITH {STAGED_ORDERS_CTE},
p AS (SELECT cust_uid, order_id, min(order_purchase_timestamp) AS placed, max(ontime_flag) AS ontime_flag FROM staged GROUP BY 1, 2),
w AS (SELECT *, lead(placed) OVER (PARTITION BY cust_uid ORDER BY placed, CAST(order_id AS BLOB)) AS next FROM p),
d AS (SELECT ontime_flag, date_diff('day', CAST(placed AS DATE), coalesce(CAST(next AS DATE), (SELECT max(d) FROM staged))) AS day,
             count(next) AS returned, count(*) - count(next) AS unfinished FROM w GROUP BY 1, 2),
a AS (SELECT *, sum(returned + unfinished) OVER (PARTITION BY ontime_flag ORDER BY day DESC) AS at_risk FROM d)
SELECT ontime_flag, day, at_risk, returned, unfinished,
       product(1 - returned / at_risk) OVER (PARTITION BY ontime_flag ORDER BY day) AS waiting_share
FROM a"""

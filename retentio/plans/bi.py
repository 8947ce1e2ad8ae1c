"""Revenue and BI jobs: daily revenue and KPIs, rolling value, sellers, geography, reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import bi
from retentio.plans.customers import staged_orders
from retentio.plans.sqlparts import STAGED_ORDERS_CTE, micros, round6
from retentio.session import warehouse_dir
from retentio.sources.marts import refresh_mart
from retentio.sources.tables import read_order_items, read_orders


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and GMV per purchase day."""
    return bi.daily_revenue(staged_orders(spark, tables_dir))


DAILY_REVENUE_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS d, CAST(count(*) AS INTEGER) AS orders,
       CAST(coalesce(sum(gmv), 0) AS DECIMAL(18,6)) AS gmv
FROM features_orders GROUP BY 1"""


def rolling_clv_90d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 90-day customer value per customer and order day."""
    return bi.clv_proxy(staged_orders(spark, tables_dir))


ROLLING_CLV_90D_SQL = f"""WITH cd AS (
  SELECT cust_uid, CAST(order_purchase_timestamp AS DATE) AS as_of_date,
         coalesce(sum(gmv), 0) AS v
  FROM features_orders GROUP BY 1, 2),
w AS (
  SELECT cust_uid, as_of_date,
         sum(v) OVER (PARTITION BY cust_uid ORDER BY as_of_date
                      RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW) AS total
  FROM cd)
SELECT cust_uid, as_of_date, {round6(micros("total"), "90 * 1000000")} AS clv_90d FROM w"""


def refresh_revenue_and_clv(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Nightly job: store daily_revenue and clv_proxy, key-checked; return stored clv_proxy."""
    home = warehouse or warehouse_dir(spark, tables_dir)
    orders = staged_orders(spark, tables_dir)
    refresh_mart(bi.daily_revenue(orders), f"{home}/daily_revenue", ["d"], "daily_revenue")
    return refresh_mart(bi.clv_proxy(orders), f"{home}/clv_proxy", ["cust_uid", "as_of_date"], "clv_proxy")


REFRESH_REVENUE_AND_CLV_SQL = ROLLING_CLV_90D_SQL


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orders, GMV, on-time and late rates, mean review and heavy share."""
    return bi.daily_kpis(staged_orders(spark, tables_dir))


DAILY_KPIS_SQL = f"""WITH {STAGED_ORDERS_CTE}
SELECT d, CAST(count(*) AS INTEGER) AS orders, CAST(coalesce(sum(gmv), 0) AS DECIMAL(18,6)) AS gmv,
       {round6("sum(ontime_flag)", "count(*)", "DECIMAL(10,6)")} AS ontime_rate,
       {round6("count(*) - sum(ontime_flag)", "count(*)", "DECIMAL(10,6)")} AS late_rate,
       {round6(micros("coalesce(sum(review_score), 0)"), "count(review_score) * 1000000", "DECIMAL(10,6)")} AS avg_review,
       {round6("count(*) FILTER (WHERE any_heavy_bulky)", "count(*)", "DECIMAL(10,6)")} AS heavy_bulky_share
FROM staged GROUP BY d"""


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bi.line_order_pairs(read_order_items(spark, tables_dir), read_orders(spark, tables_dir))


def seller_dominant_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each seller, the customer state that received most of its order lines."""
    return bi.seller_dominant_state(_pairs(spark, tables_dir))


_STATE_COUNTS = """pairs AS (
  SELECT i.seller_id, o.cust_state, count(*) AS n
  FROM order_items_clean i JOIN features_orders o ON i.order_id = o.order_id
  WHERE i.seller_id IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY seller_id
                               ORDER BY n DESC, CAST(cust_state AS BLOB) ASC NULLS LAST) AS rn
  FROM pairs)"""

SELLER_DOMINANT_STATE_SQL = f"""WITH {_STATE_COUNTS}
SELECT seller_id, coalesce(cust_state, 'UNK') AS state, n AS pairs FROM ranked WHERE rn = 1"""


def seller_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller GMV ranking with cumulative share of the total and dominant state."""
    return bi.seller_pareto(read_order_items(spark, tables_dir), read_orders(spark, tables_dir))


SELLER_PARETO_SQL = f"""WITH {_STATE_COUNTS},
g AS (
  SELECT i.seller_id, sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)) AS gmv
  FROM order_items_clean i JOIN features_orders o ON i.order_id = o.order_id GROUP BY 1),
r AS (
  SELECT seller_id, gmv, rank() OVER (ORDER BY gmv DESC) AS rk,
         sum(gmv) OVER (ORDER BY gmv DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(gmv) OVER () AS tot
  FROM g)
SELECT r.seller_id, coalesce(s.cust_state, 'UNK') AS state, CAST(r.gmv AS DECIMAL(18,6)) AS gmv,
       CAST(r.rk AS INTEGER) AS rank,
       {round6(micros("r.cum"), micros("r.tot"), "DECIMAL(10,6)")} AS cumulative_share
FROM r LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) s ON r.seller_id = s.seller_id"""


def geo_state_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: customer, seller and GMV shares and the desert index."""
    pareto = seller_pareto(spark, tables_dir)
    return bi.geo_state(read_orders(spark, tables_dir), pareto)


GEO_STATE_SHARES_SQL = f"""WITH p AS ({SELLER_PARETO_SQL}),
c AS (SELECT cust_state AS state, count(DISTINCT cust_uid) AS nc, coalesce(sum(gmv), 0) AS g
      FROM features_orders GROUP BY 1),
s AS (SELECT state, count(*) AS ns FROM p GROUP BY 1),
j AS (SELECT coalesce(c.state, s.state) AS state, coalesce(nc, 0) AS nc, coalesce(g, 0) AS g,
             coalesce(ns, 0) AS ns
      FROM c FULL OUTER JOIN s ON c.state IS NOT DISTINCT FROM s.state),
t AS (SELECT *, sum(nc) OVER () AS tc, sum(g) OVER () AS tg, sum(ns) OVER () AS ts FROM j)
SELECT state,
       {round6("nc", "tc", "DECIMAL(10,6)")} AS cust_share,
       {round6("ns", "ts", "DECIMAL(10,6)")} AS seller_share,
       {round6(micros("g"), micros("tg"), "DECIMAL(10,6)")} AS gmv_share,
       {round6("nc * ts - ns * tc", "tc * ts", "DECIMAL(10,6)")} AS desert_index
FROM t"""


def review_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders by on-time flag and rounded review, as a share of all orders."""
    return bi.review_distribution(staged_orders(spark, tables_dir))


REVIEW_DISTRIBUTION_SQL = f"""WITH {STAGED_ORDERS_CTE},
c AS (SELECT ontime_flag,
             CAST(coalesce(CASE WHEN review_score >= 0 THEN floor(review_score + 0.5)
                                ELSE -floor(-review_score + 0.5) END, 0) AS INTEGER) AS review_score,
             count(*) AS n
      FROM staged GROUP BY 1, 2)
SELECT ontime_flag, review_score, CAST(n AS INTEGER) AS n,
       {round6("n", "(SELECT count(*) FROM features_orders)", "DECIMAL(10,6)")} AS pct
FROM c"""


# Mart name -> key columns, in the order the BI refresh writes them.
BI_MARTS = {
    "bi_orders_daily": ["d"],
    "seller_pareto": ["seller_id"],
    "geo_state": ["state"],
    "law3_scores": ["ontime_flag", "review_score"],
}


def refresh_bi_marts(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, strict_state: bool = False
) -> DataFrame:
    """Nightly BI job: store daily KPIs, seller Pareto, state geography and review distribution.

    Geography is built from the stored Pareto mart. Keys are checked before
    writing: a repeated day or state, or a NULL day, rejects the refresh. A
    NULL delivery state is kept as one state of its own, as the geography
    job reports it (set ``strict_state`` to reject it instead).
    """
    home = warehouse or warehouse_dir(spark, tables_dir)
    orders = staged_orders(spark, tables_dir)
    items = read_order_items(spark, tables_dir)
    counts = {}
    daily = refresh_mart(bi.daily_kpis(orders), f"{home}/bi_orders_daily", BI_MARTS["bi_orders_daily"])
    counts["bi_orders_daily"] = daily.count()
    pareto = refresh_mart(
        bi.seller_pareto(items, read_orders(spark, tables_dir)), f"{home}/seller_pareto"
    )
    counts["seller_pareto"] = pareto.count()
    geo = refresh_mart(
        bi.geo_state(orders, pareto),
        f"{home}/geo_state",
        BI_MARTS["geo_state"],
        "geo_state",
        allow_null_key=not strict_state,
    )
    counts["geo_state"] = geo.count()
    law3 = refresh_mart(bi.review_distribution(orders), f"{home}/law3_scores", BI_MARTS["law3_scores"])
    counts["law3_scores"] = law3.count()
    return spark.createDataFrame(
        [(k, int(v)) for k, v in counts.items()], "mart_name string, row_count bigint"
    )


REFRESH_BI_MARTS_SQL = f"""
SELECT 'bi_orders_daily' AS mart_name, (SELECT count(*) FROM ({DAILY_KPIS_SQL})) AS row_count
UNION ALL SELECT 'seller_pareto', (SELECT count(*) FROM ({SELLER_PARETO_SQL}))
UNION ALL SELECT 'geo_state', (SELECT count(*) FROM ({GEO_STATE_SHARES_SQL}))
UNION ALL SELECT 'law3_scores', (SELECT count(*) FROM ({REVIEW_DISTRIBUTION_SQL}))"""

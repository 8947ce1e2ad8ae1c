"""Data-quality jobs over the raw extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import quality as q
from retentio.operators.enrichment import enrich_orders
from retentio.plans.sqlparts import micros, round6
from retentio.session import warehouse_dir
from retentio.sources.marts import refresh_mart
from retentio.sources.tables import read_order_items, read_orders, read_table


def dedupe_order_extract(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge repeated order rows into one current row per order; quarantine other versions.

    Writes the merged table and the superseded versions; returns the stored
    merged table.
    """
    home = warehouse or warehouse_dir(spark, tables_dir)
    merged, superseded = q.dedupe_orders(read_orders(spark, tables_dir))
    refresh_mart(superseded, f"{home}/orders_quarantine")
    return refresh_mart(merged, f"{home}/orders_merged")


_COLS = (
    "order_id, customer_id, cust_uid, cust_state, order_status, order_purchase_timestamp, "
    "order_delivered_customer_date, order_estimated_delivery_date, n_items, merchandise_total, "
    "freight_total, gmv, pay_total, main_payment_type, review_score, any_heavy_bulky"
)

DEDUPE_ORDER_EXTRACT_SQL = f"""WITH d AS (SELECT DISTINCT {_COLS} FROM features_orders),
ranked AS (
  SELECT d.*, row_number() OVER (PARTITION BY order_id ORDER BY
      order_delivered_customer_date IS NOT NULL DESC, order_delivered_customer_date DESC NULLS LAST,
      review_score IS NOT NULL DESC,
      CAST(order_id AS BLOB) DESC NULLS LAST, CAST(customer_id AS BLOB) DESC NULLS LAST,
      CAST(cust_uid AS BLOB) DESC NULLS LAST, CAST(cust_state AS BLOB) DESC NULLS LAST,
      CAST(order_status AS BLOB) DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
      order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST,
      n_items DESC NULLS LAST, merchandise_total DESC NULLS LAST, freight_total DESC NULLS LAST,
      gmv DESC NULLS LAST, pay_total DESC NULLS LAST, CAST(main_payment_type AS BLOB) DESC NULLS LAST,
      review_score DESC NULLS LAST, any_heavy_bulky DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY order_id) AS versions
  FROM d),
reps AS (SELECT order_id, count(*) AS repeats FROM features_orders GROUP BY 1)
SELECT {_COLS.replace("order_id,", "r.order_id,", 1)}, versions, repeats
FROM ranked r JOIN reps ON r.order_id = reps.order_id WHERE rn = 1"""


def rebuild_enriched_orders(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild and store the enriched order table that feeds every mart from its detail tables.

    The order rows are first merged into one current row each.
    """
    home = warehouse or warehouse_dir(spark, tables_dir)
    merged, _ = q.dedupe_orders(read_orders(spark, tables_dir))
    details = ("order_items_clean", "products_clean", "order_reviews_dedup", "payments_order_agg")
    enriched = enrich_orders(merged, *[read_table(spark, tables_dir, name) for name in details])
    return refresh_mart(enriched, f"{home}/orders_enriched", ["order_id"], "orders_enriched")


REBUILD_ENRICHED_ORDERS_SQL = f"""WITH cur AS ({DEDUPE_ORDER_EXTRACT_SQL}),
li AS (SELECT order_id, order_item_id, coalesce(max(price), 0) AS p, coalesce(max(freight_value), 0) AS f
       FROM order_items_clean GROUP BY 1, 2),
l AS (SELECT order_id, CAST(count(*) AS DECIMAL(18,6)) AS n_items, CAST(sum(p) AS DECIMAL(18,6)) AS merchandise_total,
             CAST(sum(f) AS DECIMAL(18,6)) AS freight_total, CAST(sum(p + f) AS DECIMAL(18,6)) AS gmv FROM li GROUP BY 1),
h AS (SELECT order_id, bool_or(is_heavy_bulky) AS any_heavy_bulky
      FROM order_items_clean JOIN products_clean USING (product_id) GROUP BY 1),
pr AS (SELECT order_id, pay_total, trim(lower(main_payment_type)) AS t FROM payments_order_agg),
p AS (SELECT * FROM pr QUALIFY row_number() OVER (PARTITION BY order_id
        ORDER BY pay_total DESC NULLS LAST, CAST(t AS BLOB) NULLS LAST) = 1),
rv AS (SELECT DISTINCT * FROM order_reviews_dedup),
r AS (SELECT order_id, {round6(micros("coalesce(sum(review_score), 0)"), "count(review_score) * 1000000")} AS review_score
      FROM rv GROUP BY 1)
SELECT cur.order_id, customer_id, cust_uid, cust_state, order_status, order_purchase_timestamp,
       order_delivered_customer_date, order_estimated_delivery_date, l.n_items, l.merchandise_total, l.freight_total,
       l.gmv, p.pay_total, p.t AS main_payment_type, r.review_score, h.any_heavy_bulky
FROM cur LEFT JOIN l ON l.order_id = cur.order_id LEFT JOIN h ON h.order_id = cur.order_id
LEFT JOIN p ON p.order_id = cur.order_id LEFT JOIN r ON r.order_id = cur.order_id"""

#: Key of each raw table, and the tables that its rows must have a parent in.
RAW_KEYS = {
    "features_orders": ["order_id"],
    "order_items_clean": ["order_id", "order_item_id"],
    "products_clean": ["product_id"],
    "order_reviews_dedup": ["order_id"],
    "payments_order_agg": ["order_id"],
}
PARENTS = {
    "order_items_clean": {"unknown_order": ("order_id", "features_orders"), "unknown_product": ("product_id", "products_clean")},
    "order_reviews_dedup": {"unknown_order": ("order_id", "features_orders")},
    "payments_order_agg": {"unknown_order": ("order_id", "features_orders")},
}


def check_raw_tables(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Count and quarantine raw rows with repeated keys, missing parents or impossible values.

    The quarantine holds each failing row as JSON with its table, check and the
    number of rows that it stands for. Checks that nothing fails are reported too.
    """
    home = warehouse or warehouse_dir(spark, tables_dir)
    tables = {name: read_table(spark, tables_dir, name) for name in RAW_KEYS}
    failing, checks = None, []
    for name, table in tables.items():
        parents = {check: (key, tables[of].select(key)) for check, (key, of) in PARENTS.get(name, {}).items()}
        found = q.failing_rows(table, RAW_KEYS[name], parents).withColumn("table_name", F.lit(name))
        failing = found if failing is None else failing.unionByName(found)
        checks += [(name, check) for check in ("repeated_row", "repeated_key", "bad_value", *parents)]
    stored = refresh_mart(failing.select("table_name", "check_name", "rows", "row"), f"{home}/raw_quarantine")
    failed = stored.groupBy("table_name", "check_name").agg(F.sum("rows").alias("failed_rows"))
    sizes = [table.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_checked")) for name, table in tables.items()]
    grid = spark.createDataFrame(checks, "table_name string, check_name string").join(reduce(DataFrame.union, sizes), "table_name")
    return grid.join(failed, ["table_name", "check_name"], "left").select(
        "table_name", "check_name", "rows_checked", F.coalesce("failed_rows", F.lit(0)).alias("failed_rows")
    )


def _check_sql() -> str:
    bad = {
        "features_orders": "least(n_items, merchandise_total, freight_total, gmv, pay_total, review_score) < 0 OR review_score NOT BETWEEN 1 AND 5 "
        "OR order_delivered_customer_date < order_purchase_timestamp",
        "order_items_clean": "least(price, freight_value) < 0",
        "products_clean": "least(product_weight_g, product_length_cm, product_height_cm, product_width_cm, product_volume_cm3) < 0",
        "order_reviews_dedup": "review_score NOT BETWEEN 1 AND 5",
        "payments_order_agg": "pay_total < 0",
    }
    parts = []
    for name, key in RAW_KEYS.items():
        keys = ", ".join(key)
        failed = {
            "repeated_row": f"SELECT (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))",
            "repeated_key": f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM {name}) GROUP BY {keys} HAVING n > 1)",
            "bad_value": f"SELECT count(*) FROM {name} WHERE {bad[name]}",
        }
        for check, (column, of) in PARENTS.get(name, {}).items():
            failed[check] = f"SELECT count(*) FROM {name} t WHERE NOT EXISTS (SELECT 1 FROM {of} p WHERE p.{column} = t.{column})"
        parts += [
            f"SELECT '{name}' AS table_name, '{check}' AS check_name, (SELECT count(*) FROM {name}) AS rows_checked, ({sql}) AS failed_rows"
            for check, sql in failed.items()
        ]
    return "\nUNION ALL ".join(parts)


CHECK_RAW_TABLES_SQL = _check_sql()


def reconcile_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored order value against the sum of its lines, with a status per order."""
    return q.reconcile_order_totals(read_orders(spark, tables_dir), read_order_items(spark, tables_dir))


RECONCILE_ORDER_TOTALS_SQL = """WITH o AS (
  SELECT order_id, count(*) AS n, count(gmv) AS nn, min(gmv) AS lo, max(gmv) AS hi
  FROM features_orders GROUP BY 1),
l AS (
  SELECT order_id, CAST(sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS DECIMAL(18,6)) AS lines_gmv,
         count(*) AS line_rows
  FROM order_items_clean GROUP BY 1),
j AS (SELECT coalesce(o.order_id, l.order_id) AS order_id, o.n, o.nn, o.lo, o.hi, l.lines_gmv, l.line_rows,
             (o.nn = 0 OR (o.nn = o.n AND o.lo = o.hi)) AS agree
      FROM o FULL OUTER JOIN l ON o.order_id = l.order_id)
SELECT order_id, CAST(CASE WHEN agree THEN lo END AS DECIMAL(18,6)) AS order_gmv, lines_gmv,
       coalesce(line_rows, 0) AS line_rows,
       CASE WHEN n IS NULL THEN 'no_order' WHEN line_rows IS NULL THEN 'no_lines'
            WHEN NOT agree THEN 'conflict' WHEN lo IS NOT NULL AND lo = lines_gmv THEN 'match'
            ELSE 'mismatch' END AS status
FROM j"""


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose order is missing from the order table."""
    return q.orphan_order_lines(read_order_items(spark, tables_dir), read_orders(spark, tables_dir))


ORPHAN_ORDER_LINES_SQL = """
SELECT order_id, count(*) AS lines, count(DISTINCT seller_id) AS sellers,
       CAST(coalesce(sum(coalesce(price, 0) + coalesce(freight_value, 0)), 0) AS DECIMAL(18,6)) AS value
FROM order_items_clean i
WHERE NOT EXISTS (SELECT 1 FROM features_orders o WHERE o.order_id = i.order_id)
GROUP BY order_id"""


def heavy_bulky_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplied heavy-or-bulky flag against the weight and size rule."""
    return q.heavy_bulky_flag_audit(read_table(spark, tables_dir, "products_clean"))


HEAVY_BULKY_FLAG_AUDIT_SQL = """WITH p AS (
  SELECT product_id, CAST(is_heavy_bulky AS INTEGER) AS supplied,
         CASE WHEN coalesce(product_weight_g >= 5000, false)
                OR coalesce(product_length_cm * product_height_cm * product_width_cm >= 45000, false)
              THEN 1 ELSE 0 END AS derived
  FROM products_clean)
SELECT product_id, supplied, derived, supplied = derived AS agrees FROM p"""

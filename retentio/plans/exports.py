"""CSV exports of the model and BI marts for downstream tools and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import bi
from retentio.operators import features as feat
from retentio.operators import rfm as rfm_ops
from retentio.plans.customers import churn_snapshot_frame, staged_orders
from retentio.plans.model import train_snapshot_churn
from retentio.session import cut_lineage, warehouse_dir
from retentio.sources.marts import publish_version, read_mart, spare_version, write_sorted_csv
from retentio.sources.tables import read_order_items, read_orders


def export_tables(spark: SparkSession, tables: dict[str, tuple[DataFrame, list]], dest: str) -> DataFrame:
    """Write each ``name -> (df, sort columns)`` as a sorted CSV folder of one export.

    The export is published once all its tables are written: until then, and if
    it fails, the last one stays readable. ``current_version`` names its folder.
    Returns one row per table with the rows written.
    """
    path = spare_version(spark, dest)
    rows = [(name, int(write_sorted_csv(df, f"{path}/{name}", order))) for name, (df, order) in tables.items()]
    publish_version(spark, dest, path)
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def model_tables(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, list]]:
    orders = staged_orders(spark, tables_dir)
    scored = rfm_ops.score_rfm(rfm_ops.rfm(orders))
    return {
        "rfm_scored": (scored, ["cust_uid"]),
        "churn_features": (feat.churn_features(orders), ["cust_uid"]),
        "churn_snapshot": (churn_snapshot_frame(spark, tables_dir), ["cust_uid"]),
        "clv_proxy": (bi.clv_proxy(orders), ["cust_uid", "as_of_date"]),
    }


def export_model_tables(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Export rfm_scored, churn_features, churn_snapshot and clv_proxy as sorted CSV folders."""
    target = dest or f"{warehouse_dir(spark, tables_dir)}/exports/model"
    return export_tables(spark, model_tables(spark, tables_dir), target)


def bi_tables(spark: SparkSession, tables_dir: str, predictions: DataFrame | None) -> dict[str, tuple[DataFrame, list]]:
    orders = staged_orders(spark, tables_dir)
    pareto = bi.seller_pareto(read_order_items(spark, tables_dir), read_orders(spark, tables_dir))
    scored = rfm_ops.score_rfm(rfm_ops.rfm(orders))
    profile = bi.customer_profile(scored, churn_snapshot_frame(spark, tables_dir), predictions)
    return {
        "bi_orders_daily": (bi.daily_kpis(orders), ["d"]),
        "seller_pareto": (pareto, [F.col("rank").asc(), F.col("seller_id").asc_nulls_first()]),
        "geo_state": (bi.geo_state(orders, pareto), [F.col("state").asc_nulls_first()]),
        "law3_scores": (bi.review_distribution(orders), ["ontime_flag", "review_score"]),
        "customer_profile": (profile, ["cust_uid"]),
    }


def export_bi_tables(
    spark: SparkSession,
    tables_dir: str,
    predictions: DataFrame | None = None,
    dest: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Export daily KPIs, seller Pareto, geography, review distribution and customer profile.

    Churn probabilities in the profile come from ``predictions``, or else from
    those that the snapshot trainer stored last; without either they are NULL.
    """
    home = warehouse or warehouse_dir(spark, tables_dir)
    target = dest or f"{home}/exports/bi"
    if predictions is None:
        predictions = read_mart(spark, f"{home}/churn_predictions")
    return export_tables(spark, bi_tables(spark, tables_dir, predictions), target)


def export_scored_profiles(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Train the snapshot model, store its predictions and export the customer profile with them.

    Returns the exported rows.
    """
    home = warehouse or warehouse_dir(spark, tables_dir)
    snapshot = train_snapshot_churn(spark, tables_dir, home).table
    scored = rfm_ops.score_rfm(rfm_ops.rfm(staged_orders(spark, tables_dir)))
    profile = cut_lineage(bi.customer_profile(scored, snapshot, read_mart(spark, f"{home}/churn_predictions")))
    export_tables(spark, {"bi_rfm_customers": (profile, ["cust_uid"])}, f"{home}/exports/profiles")
    return profile


def _count_sql(parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS rows" for name, sql in parts.items()
    )


def _export_model_sql() -> str:
    from retentio.plans import bi as B
    from retentio.plans import customers as C

    return _count_sql(
        {
            "rfm_scored": C.RFM_SCORES_CLAMPED_SQL,
            "churn_features": C.CHURN_FEATURES_SQL,
            "churn_snapshot": C.CHURN_SNAPSHOT_SQL,
            "clv_proxy": B.ROLLING_CLV_90D_SQL,
        }
    )


EXPORT_MODEL_TABLES_SQL = _export_model_sql()


def bi_export_counts_sql() -> str:
    """Rows of each BI export (the customer profile holds every scored customer)."""
    from retentio.plans import bi as B
    from retentio.plans import customers as C

    return _count_sql(
        {
            "bi_orders_daily": B.DAILY_KPIS_SQL,
            "seller_pareto": B.SELLER_PARETO_SQL,
            "geo_state": B.GEO_STATE_SHARES_SQL,
            "law3_scores": B.REVIEW_DISTRIBUTION_SQL,
            "customer_profile": C.RFM_SCORES_CLAMPED_SQL,
        }
    )

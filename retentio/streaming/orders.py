"""Structured Streaming versions of the daily and rolling order marts.

Orders arrive as Parquet files in a folder. Every job keeps a checkpoint, so
a stopped job restarts where it left off, and writes through
``foreachBatch`` with writes that are idempotent per micro-batch: a batch
replayed after a failure overwrites what its first attempt wrote instead of
adding to it. No watermark is set, because rows may arrive weeks after later
purchases and must still count; the state is bounded by calendar days (daily
marts) or by customer-days (rolling value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentio.functions.columns import MONEY, ontime_flag
from retentio.operators.bi import daily_kpi_columns, rolling_value
from retentio.session import cut_lineage
from retentio.sources.tables import FEATURES_ORDERS

ORDER_COLUMNS = [f.name for f in FEATURES_ORDERS.fields]


def order_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """features_orders files in ``source_dir`` as a stream, oldest file first."""
    reader = spark.readStream.schema(FEATURES_ORDERS).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _run(writer, available_now: bool, timeout_s: int | None):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now and query.awaitTermination(timeout_s) is False:
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout_s} seconds; a rerun resumes it")
    return query


def run_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    dest: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    timeout_s: int | None = None,
) -> DataFrame | StreamingQuery:
    """Keep the daily revenue table (rows and GMV per purchase date) current as files arrive.

    The aggregate has one row per calendar day, so each micro-batch rewrites
    the whole (small) table. Returns a reader of the stored table.
    """
    orders = order_stream(spark, source_dir, max_files_per_trigger)
    daily = orders.groupBy(F.to_date("order_purchase_timestamp").alias("d")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY).alias("gmv")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(dest)

    writer = daily.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    query = _run(writer, available_now, timeout_s)
    return spark.read.parquet(dest) if available_now else query


def run_daily_kpis(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    dest: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    timeout_s: int | None = None,
) -> DataFrame | StreamingQuery:
    """Keep the daily BI KPI table current as files arrive (same columns as the batch job)."""
    orders = order_stream(spark, source_dir, max_files_per_trigger)
    flagged = orders.withColumn(
        "ontime_flag", ontime_flag("order_delivered_customer_date", "order_estimated_delivery_date")
    )
    partial = flagged.groupBy(F.to_date("order_purchase_timestamp").alias("d")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum("gmv"), F.lit(0)).alias("_gmv"),
        F.sum("ontime_flag").alias("_ontime"),
        F.sum("review_score").alias("_rev_sum"),
        F.count("review_score").alias("_rev_n"),
        F.count_if(F.coalesce("any_heavy_bulky", F.lit(False))).alias("_heavy"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("d", *daily_kpi_columns()).write.mode("overwrite").parquet(dest)

    writer = partial.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    query = _run(writer, available_now, timeout_s)
    return spark.read.parquet(dest) if available_now else query


def _row_key(df: DataFrame):
    """A 256-bit digest of all order columns: equal rows, NULLs included, share it.

    Values enter as text, which keeps microseconds; JSON drops only NULLs.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in ORDER_COLUMNS])), 256)


def run_order_ingest_dedup(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    dest: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    timeout_s: int | None = None,
) -> DataFrame | StreamingQuery:
    """Append each new distinct order row to a raw table partitioned by purchase date.

    A batch drops its own repeats and anti-joins the stored rows of the same
    purchase dates (partition pruning keeps that read small), so a row that
    repeats an earlier one, or a replayed batch, adds nothing.
    """
    orders = order_stream(spark, source_dir, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = (
            batch.select(*ORDER_COLUMNS)
            .distinct()
            .withColumn("order_date", F.to_date("order_purchase_timestamp"))
            .withColumn("_key", _row_key(batch))
        )
        if _exists(spark, dest):
            stored = spark.read.parquet(dest)
            # Orders without a purchase time have a NULL date, which must match too.
            days = fresh.select(F.col("order_date").alias("_day")).distinct()
            same_day = F.col("order_date").eqNullSafe(F.col("_day"))
            seen = stored.join(F.broadcast(days), same_day, "left_semi").select(_row_key(stored).alias("_key"))
            fresh = fresh.join(seen, "_key", "left_anti")
        fresh = cut_lineage(fresh.drop("_key"))
        fresh.write.mode("append").partitionBy("order_date").parquet(dest)

    writer = orders.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    query = _run(writer, available_now, timeout_s)
    return spark.read.parquet(dest).select(*ORDER_COLUMNS) if available_now else query


def read_rolling_clv(spark: SparkSession, dest: str, days: int = 90) -> DataFrame:
    """The rolling customer value over all that ``run_rolling_clv`` has stored in ``dest``."""
    latest = (
        spark.read.parquet(dest)
        .groupBy("cust_uid", "as_of_date")
        .agg(F.max_by("day_value", "batch").alias("day_value"))
    )
    return rolling_value(latest, days)


def run_rolling_clv(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    dest: str,
    days: int = 90,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    timeout_s: int | None = None,
) -> DataFrame | StreamingQuery:
    """Keep the customer-day sums behind the rolling value proxy current as files arrive.

    The stream maintains GMV sums per (customer, day). Each micro-batch stores
    only the sums that it changed, in a folder of its own, so a replayed batch
    replaces its first attempt. ``read_rolling_clv`` takes the latest sum of each
    customer-day, and a late row thus counts on every later day it falls within.
    Returns such a reader.
    """
    orders = order_stream(spark, source_dir, max_files_per_trigger)
    day_values = orders.groupBy("cust_uid", F.to_date("order_purchase_timestamp").alias("as_of_date")).agg(
        F.coalesce(F.sum("gmv"), F.lit(0)).alias("day_value")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{dest}/batch={batch_id}")

    writer = day_values.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    query = _run(writer, available_now, timeout_s)
    return read_rolling_clv(spark, dest, days) if available_now else query

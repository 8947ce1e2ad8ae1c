"""Incremental RFM: merge daily batches of orders into stored customer aggregates.

A merge writes what its batches change and no more. The store is a folder with

- ``deltas/version=<n>``: for each batch of merge n and each of its customers, the
  latest purchase date, the GMV and the number of orders not seen before;
- ``seen_orders/version=<n>``: the (cust_uid, order_id) pairs first seen by merge n,
  so an order repeated in a later batch is not counted again;
- ``ledger/``: one row per merged batch with its merge;
- ``customers/v=<n>`` and ``compactions/``: now and then, all deltas up to merge n
  summed up. The customer table is the last such sum plus the deltas since.

The ledger rows are written last. A batch already in the ledger is skipped, so
replaying it changes nothing; a merge that stopped before its ledger rows is simply
redone, overwriting its own partial output. One merge may take many pending batches:
each gets its own deltas and ledger row, and an order counts for its first batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.columns import MONEY


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


class RfmStore:
    """A stored per-customer RFM aggregate that batches of orders are merged into."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 30):
        self.spark = spark
        self.compact_every = compact_every
        self.path = path.rstrip("/")

    @property
    def ledger_path(self) -> str:
        return f"{self.path}/ledger"

    def _ledger(self) -> DataFrame:
        """One row per merged batch: batch_id and version."""
        if not _exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], "batch_id string, version int")
        return self.spark.read.parquet(self.ledger_path)

    def merged_batches(self) -> set[str]:
        return {r[0] for r in self._ledger().collect()}

    def current_version(self) -> int:
        return self._ledger().agg(F.max("version")).first()[0] or 0

    def _compacted_version(self) -> int:
        path = f"{self.path}/compactions"
        return self.spark.read.parquet(path).agg(F.max("version")).first()[0] if _exists(self.spark, path) else 0

    def customers(self) -> DataFrame | None:
        """cust_uid, last_date, frequency and monetary after all merges; None before the first."""
        version, base = self.current_version(), self._compacted_version()
        if version == 0:
            return None
        changes = self.spark.read.parquet(f"{self.path}/deltas").where(F.col("version").between(base + 1, version))
        rows = changes.select("cust_uid", "last_date", "frequency", "monetary")
        if base:
            rows = rows.unionByName(self.spark.read.parquet(f"{self.path}/customers/v={base}"))
        return rows.groupBy("cust_uid").agg(
            F.max("last_date").alias("last_date"),
            F.sum("frequency").alias("frequency"),
            F.sum("monetary").cast(MONEY).alias("monetary"),
        )

    def compact(self) -> None:
        """Sum up all deltas, so that reading the customers stays fast."""
        version = self.current_version()
        if version > self._compacted_version():
            self.customers().write.mode("overwrite").parquet(f"{self.path}/customers/v={version}")
            done = self.spark.range(1).select(F.lit(version).alias("version"))
            done.write.mode("append").parquet(f"{self.path}/compactions")

    def merge(self, orders: DataFrame, batch_col: str) -> list[str]:
        """Merge every batch of ``orders`` (one ``batch_col`` value each) not merged yet.

        ``orders`` holds raw order rows (cust_uid, order_id,
        order_purchase_timestamp, gmv); rows without a batch are left out.
        Returns the batch ids merged now, in order. Every ``compact_every``
        merges the deltas are summed up.
        """
        spark = self.spark
        version = self.current_version() + 1
        named = orders.withColumn("batch_id", F.col(batch_col).cast("string")).where(F.col("batch_id").isNotNull())
        rows = named.join(self._ledger().select("batch_id"), "batch_id", "left_anti")

        # Each order counts once, for the first pending batch that holds it.
        seen_path = f"{self.path}/seen_orders"
        first = (
            rows.where(F.col("order_id").isNotNull()).groupBy("cust_uid", "order_id").agg(F.min("batch_id").alias("batch_id"))
        )
        if version > 1:
            seen = spark.read.parquet(seen_path).where(F.col("version") < version)
            cond = [first["cust_uid"].eqNullSafe(seen["cust_uid"]), first["order_id"] == seen["order_id"]]
            first = first.join(seen, cond, "left_anti")
        first.write.mode("overwrite").parquet(f"{seen_path}/version={version}")

        new_orders = spark.read.schema(first.schema).parquet(f"{seen_path}/version={version}").select(
            "batch_id", "cust_uid", F.lit(1).alias("frequency"), F.lit(None).cast("date").alias("last_date"), F.lit(0).alias("gmv")
        )
        values = rows.select(
            "batch_id", "cust_uid", F.lit(0).alias("frequency"), F.to_date("order_purchase_timestamp").alias("last_date"), "gmv"
        )
        delta_path = f"{self.path}/deltas/version={version}"
        values.unionByName(new_orders).groupBy("batch_id", "cust_uid").agg(
            F.max("last_date").alias("last_date"),
            F.sum("frequency").alias("frequency"),
            F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY).alias("monetary"),
        ).write.mode("overwrite").parquet(delta_path)

        merged = spark.read.parquet(delta_path).select("batch_id").distinct().withColumn("version", F.lit(version))
        ids = sorted(r[0] for r in merged.collect())
        if ids:
            merged.write.mode("append").parquet(self.ledger_path)
            if version - self._compacted_version() >= self.compact_every:
                self.compact()
        return ids

    def rfm(self, ref_date=None) -> DataFrame:
        """The rfm mart from the stored aggregates: recency against ``ref_date`` (default: latest order)."""
        cust = self.customers()
        if cust is None:
            raise ValueError("the store holds no merged batch")
        ref = F.lit(ref_date) if ref_date is not None else cust.agg(F.max("last_date")).scalar()
        return cust.select(
            "cust_uid",
            F.datediff(ref, F.col("last_date")).cast("int").alias("recency_days"),
            F.col("frequency").cast("int").alias("frequency"),
            F.col("monetary").cast(MONEY).alias("monetary"),
        )


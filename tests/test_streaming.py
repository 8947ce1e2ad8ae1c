"""Streaming marts equal their batch versions across a stop and restart."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retentio.operators import bi
from retentio.operators.staging import stage_orders
from retentio.sources.tables import FEATURES_ORDERS
from retentio.streaming import orders as S


def _orders(spark, ids, day0):
    # Made-up orders: repeats, a NULL gmv and rows dated before earlier files' rows.
    rows = []
    for i in ids:
        d = dt.datetime(2021, 1, 1) + dt.timedelta(days=(day0 + i * 37) % 200, hours=i % 24)
        rows.append(
            (f"o{i}", f"c{i}", f"u{i % 7}", "SP", "delivered", d, d + dt.timedelta(days=3), d + dt.timedelta(days=5),
             None, None, None, None if i % 11 == 0 else Decimal(i), None, "boleto", Decimal(4), i % 2 == 0)
        )
    return spark.createDataFrame(rows, FEATURES_ORDERS)


@pytest.fixture()
def feed(spark, scratch):
    first = _orders(spark, range(0, 60), 0).unionByName(_orders(spark, range(0, 5), 0))
    second = _orders(spark, range(60, 120), 150).unionByName(_orders(spark, range(50, 55), 0))
    src = os.path.join(scratch, "src")

    def release(df, name):
        df.coalesce(1).write.parquet(os.path.join(scratch, "stage", name))
        for f in os.listdir(os.path.join(scratch, "stage", name)):
            if f.endswith(".parquet"):
                os.makedirs(src, exist_ok=True)
                os.rename(os.path.join(scratch, "stage", name, f), os.path.join(src, f"{name}.parquet"))

    return src, [(first, "a"), (second, "b")], release, first.unionByName(second)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize(
    "job,batch",
    [
        (S.run_daily_revenue, lambda o: bi.daily_revenue(stage_orders(o))),
        (S.run_daily_kpis, lambda o: bi.daily_kpis(stage_orders(o))),
        (S.run_rolling_clv, lambda o: bi.clv_proxy(stage_orders(o))),
        (S.run_order_ingest_dedup, lambda o: o.distinct()),
    ],
    ids=["daily_revenue", "daily_kpis", "rolling_clv", "ingest_dedup"],
)
def test_stream_equals_batch(spark, scratch, feed, job, batch):
    src, parts, release, whole = feed
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    for df, name in parts:
        release(df, name)
        result = job(spark, src, ck, out)
    want = batch(whole)
    assert _rows(result, want.columns) == _rows(want, want.columns)
    again = job(spark, src, ck, out)
    assert _rows(again, want.columns) == _rows(want, want.columns)


def test_rolling_value_stores_only_changed_days(spark, scratch, feed):
    src, parts, release, _ = feed
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    for df, name in parts:
        seen = spark.read.parquet(out).agg(F.max("batch")).first()[0] if os.path.exists(out) else -1
        release(df, name)
        S.run_rolling_clv(spark, src, ck, out)
        stored = spark.read.parquet(out).where(F.col("batch") > seen).select("cust_uid", "as_of_date")
        changed = df.select("cust_uid", F.to_date("order_purchase_timestamp").alias("as_of_date")).distinct()
        assert _rows(stored, stored.columns) == _rows(changed, stored.columns)


def test_rows_that_differ_in_microseconds_are_both_kept(spark, sf001, scratch):
    one = spark.read.parquet(f"{sf001}/features_orders.parquet").where("order_purchase_timestamp IS NOT NULL").limit(1)
    at = one.first()["order_purchase_timestamp"].replace(microsecond=0)
    for micros in (1, 544):
        stamp = F.lit(at.replace(microsecond=micros).isoformat(sep=" ")).cast("timestamp_ntz")
        one.withColumn("order_purchase_timestamp", stamp).write.mode("append").parquet(f"{scratch}/in")
        got = S.run_order_ingest_dedup(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out")
    assert got.count() == 2


def test_orders_without_a_purchase_time_are_stored_once(spark, sf001, scratch):
    orders = spark.read.parquet(f"{sf001}/features_orders.parquet").orderBy("order_id").limit(2)
    timeless = orders.withColumn("order_purchase_timestamp", F.lit(None).cast("timestamp_ntz"))
    for _ in range(2):
        timeless.union(orders).write.mode("append").parquet(f"{scratch}/in")
        got = S.run_order_ingest_dedup(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out")
    assert got.count() == 4

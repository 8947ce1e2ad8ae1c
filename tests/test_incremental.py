"""The incremental RFM store equals a full recomputation, and replays change nothing."""

import os

from pyspark.sql import functions as F

from retentio.operators.incremental import RfmStore
from retentio.operators.rfm import rfm
from retentio.operators.staging import stage_orders


def test_store_matches_full_rfm(spark, odd, scratch):
    orders = spark.read.parquet(f"{odd}/features_orders.parquet").withColumn(
        "day", F.date_format(F.to_date("order_purchase_timestamp"), "yyyy-MM-dd")
    )
    days = sorted(r[0] for r in orders.select("day").distinct().collect())
    store = RfmStore(spark, os.path.join(scratch, "store"))
    assert store.merge(orders.filter(F.col("day").isin(days[:-2])), "day") == days[:-2]
    assert store.merge(orders.filter(F.col("day") == days[-2]), "day") == [days[-2]]
    assert store.merge(orders.filter(F.col("day") == days[-1]), "day") == [days[-1]]
    assert store.merge(orders.filter(F.col("day") == days[-1]), "day") == []
    want = {tuple(r) for r in rfm(stage_orders(orders.drop("day"))).collect()}
    got = {tuple(r) for r in store.rfm().collect()}
    assert got == want


def test_each_batch_has_its_own_deltas(spark, scratch):
    # Made-up orders: order "a" returns on the second day and after it.
    rows = [("x", "a", "d1", 1), ("x", "a", "d2", 2), ("x", "b", "d2", None), ("y", None, "d2", 4), (None, "c", "d1", 8)]
    later = [("x", "a", "d3", 16), ("z", "d", "d3", 32)]
    schema = "cust_uid string, order_id string, day string, gmv int"
    first, last = (
        spark.createDataFrame(r, schema).withColumn("order_purchase_timestamp", F.expr("timestamp_ntz '2020-01-01'"))
        for r in (rows, later)
    )
    store = RfmStore(spark, os.path.join(scratch, "store"), compact_every=2)
    assert store.merge(first, "day") == ["d1", "d2"]
    deltas = {(r["batch_id"], r["cust_uid"]): (r["frequency"], int(r["monetary"])) for r in spark.read.parquet(f"{scratch}/store/deltas").collect()}
    assert deltas == {("d1", "x"): (1, 1), ("d2", "x"): (1, 2), ("d2", "y"): (0, 4), ("d1", None): (1, 8)}
    want = {"x": (2, 19), "y": (0, 4), None: (1, 8), "z": (1, 32)}
    for merged in (["d3"], []):  # the second time is a replay
        assert store.merge(last, "day") == merged
        assert {r["cust_uid"]: (r["frequency"], int(r["monetary"])) for r in store.rfm().collect()} == want
    # The merge of d3 wrote its own customers only; the compaction then summed up all.
    assert spark.read.parquet(f"{scratch}/store/deltas/version=2").count() == 2
    assert spark.read.parquet(f"{scratch}/store/customers/v=2").count() == 4

"""Jobs without reference SQL: exports read back, quarantine accounting, scores recomputed."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentio.operators import features
from retentio.operators import model as M
from retentio.operators import quality as Q
from retentio.operators.features import FEATURES
from retentio.plans import exports
from retentio.plans import model as PM
from retentio.plans.customers import staged_orders
from retentio.sources.marts import current_version
from retentio.sources.tables import read_orders


def _csv_rows_in_file_order(spark, folder, schema):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    rows = []
    for f in parts:
        df = spark.read.schema(schema).option("header", True).option("multiLine", True).csv(os.path.join(folder, f))
        rows += [tuple(r) for r in df.collect()]
    return rows


@pytest.mark.parametrize("kind", ["model", "bi"])
def test_exports_round_trip(spark, sf001, scratch, kind):
    if kind == "model":
        done, frames = exports.export_model_tables(spark, sf001, dest=scratch), exports.model_tables(spark, sf001)
        assert set(frames) == {"rfm_scored", "churn_features", "churn_snapshot", "clv_proxy"}
    else:
        customers = read_orders(spark, sf001).select("cust_uid").distinct()
        predictions = customers.select("cust_uid", (F.crc32("cust_uid") % 1000 / 1000).alias("churn_prob"))
        done = exports.export_bi_tables(spark, sf001, predictions, dest=scratch)
        frames = exports.bi_tables(spark, sf001, predictions)
        assert set(frames) == {"bi_orders_daily", "seller_pareto", "geo_state", "law3_scores", "customer_profile"}
    report = {r["table_name"]: r["rows"] for r in done.collect()}
    assert set(report) == set(frames)
    for name, (df, order) in frames.items():
        back = _csv_rows_in_file_order(spark, os.path.join(current_version(spark, scratch), name), df.schema)
        want = [tuple(r) for r in df.orderBy(*order).collect()]
        assert report[name] == len(want)
        assert back == want, name


def test_failed_export_keeps_the_last_one(spark, scratch):
    fine, broken = spark.range(3), spark.range(3).select(F.raise_error(F.lit("broken")).cast("long").alias("id"))
    exports.export_tables(spark, {"a": (fine, ["id"]), "b": (fine, ["id"])}, scratch)
    for _ in range(2):
        with pytest.raises(Exception, match="broken"):
            exports.export_tables(spark, {"a": (fine.limit(1), ["id"]), "b": (broken, ["id"])}, scratch)
        last = current_version(spark, scratch)
        assert [spark.read.option("header", True).csv(f"{last}/{name}").count() for name in "ab"] == [3, 3]


def test_dedupe_quarantine_accounts_for_every_version(spark, odd):
    orders = read_orders(spark, odd)
    merged, superseded = Q.dedupe_orders(orders)
    cols = orders.columns
    current = merged.select(*cols)
    distinct = orders.distinct()
    assert merged.count() == orders.select("order_id").distinct().count()
    assert current.unionByName(superseded).exceptAll(distinct).count() == 0
    assert distinct.exceptAll(current.unionByName(superseded)).count() == 0
    assert superseded.join(current, [superseded[c].eqNullSafe(current[c]) for c in cols], "left_semi").count() == 0
    again, _ = Q.dedupe_orders(current)
    assert again.select(*cols).exceptAll(current).count() == 0
    assert again.filter((F.col("versions") != 1) | (F.col("repeats") != 1)).count() == 0


def test_scores_follow_the_coefficients(spark, sf01):
    model, matrix = PM.snapshot_model(spark, sf01)
    coef = {r["term"]: r["coef"] for r in model.coefficients(spark).collect()}
    z = model.scaler.transform(matrix).select("cust_uid", *FEATURES).toPandas().set_index("cust_uid")
    logits = z[FEATURES].to_numpy() @ np.array([coef[c] for c in FEATURES]) + coef["intercept"]
    want = dict(zip(z.index, 1 / (1 + np.exp(-logits))))
    got = PM.predict_churn(spark, sf01).collect()
    assert len(got) == len(want)
    for r in got:
        assert r["churn_prob"] == pytest.approx(want[r["cust_uid"]], abs=1e-9)
        assert r["churn_pred_0_1"] == int(r["churn_prob"] >= 0.5)
    probs = [r["churn_prob"] for r in got]
    assert probs == sorted(probs, reverse=True)


def test_current_customers_use_snapshot_scaling(spark, sf01):
    current = PM.score_current_customers(spark, sf01)
    assert current.count() == spark.read.parquet(f"{sf01}/features_orders.parquet").select("cust_uid").distinct().count()
    model, matrix = PM.snapshot_model(spark, sf01)
    past = matrix.select(*FEATURES).toPandas().to_numpy(float)
    now = features.churn_features(staged_orders(spark, sf01)).select("cust_uid", *FEATURES).toPandas().set_index("cust_uid")
    spread = past.std(axis=0)
    z = (np.nan_to_num(now[FEATURES].to_numpy(float)) - past.mean(axis=0)) / np.where(spread > 0, spread, 1)
    coef = {r["term"]: r["coef"] for r in model.coefficients(spark).collect()}
    logits = z @ np.array([coef[c] for c in FEATURES]) + coef["intercept"]
    want = dict(zip(now.index, 1 / (1 + np.exp(-logits))))
    assert {r["cust_uid"]: r["churn_prob"] for r in current.collect()} == pytest.approx(want, abs=1e-9)


def test_split_sizes_match_hold_out(spark, sf01):
    preds = PM.train_snapshot_churn_model(spark, sf01)
    n = PM.snapshot_matrix(spark, sf01).count()
    assert preds.count() == math.ceil(0.3 * n)
    report = {r["label"]: r for r in M.classification_report(preds).collect()}
    assert report["accuracy"]["support"] == preds.count()

"""A hand-sized example whose rows sit on the boundaries of every rule.

The orders and lines below are made up for the test. The reference date is
2018-12-31 (the latest purchase) and the snapshot cut-off 2018-10-02.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retentio.operators import bi
from retentio.operators import features as feat
from retentio.operators import model as M
from retentio.operators import offers as P
from retentio.operators import rfm as R
from retentio.operators.staging import flag_heavy_bulky, stage_orders
from retentio.sources.tables import FEATURES_ORDERS, ORDER_ITEMS_CLEAN


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def dec(x):
    return None if x is None else Decimal(str(x))


ORDERS = [
    # order, customer, purchased, delivered, estimated, state, gmv, review, payment, heavy
    ("o1", "A", "2018-07-04 10:00:00", "2018-07-09 22:00:00", "2018-07-10 00:00:00", "SP", 100, 5, "credit_card", False),
    ("o2", "A", "2018-10-02 23:00:00", "2018-10-10 11:00:00", "2018-10-10 00:00:00", "SP", 80, 2, "BOLETO", True),
    ("o3", "A", "2018-12-31 08:00:00", None, "2019-01-10 00:00:00", "RJ", 90, None, "voucher", None),
    ("o4", "B", "2018-10-02 00:00:00", "2018-10-05 00:00:00", "2018-10-05 00:00:00", "RJ", None, 4.5, "debit_card", False),
    ("o5", "C", "2018-09-02 12:00:00", "2018-09-04 12:00:00", None, "MG", 45, 1, None, False),
    ("o6", "C", "2018-09-02 18:00:00", "2018-09-06 18:00:00", "2018-09-20 00:00:00", "MG", 45, 3, "credit_card", True),
    ("o7", "D", "2018-10-03 00:00:00", "2018-10-04 00:00:00", "2018-10-09 00:00:00", "SP", 90, 4, "credit_card", False),
]

LINES = [
    ("o1", "p1", "s1", 90, 10),
    ("o2", "p2", "s2", 70, 10),
    ("o3", "p1", "s1", 80, 10),
    ("o5", "p3", "s3", 45, None),
    ("o6", "p3", "s3", 40, 5),
    ("o7", "p2", "s4", 80, 10),
    ("o9", "p1", "s5", 10, 1),
]


@pytest.fixture(scope="module")
def raw_orders(spark):
    rows = [
        (o, c, c, st, "delivered", ts(p), ts(d), ts(e), None, None, None, dec(g), None, pay, dec(rv), h)
        for o, c, p, d, e, st, g, rv, pay, h in ORDERS
    ]
    return spark.createDataFrame(rows, FEATURES_ORDERS)


@pytest.fixture(scope="module")
def orders(raw_orders):
    return stage_orders(raw_orders)


@pytest.fixture(scope="module")
def items(spark):
    rows = [(o, 1, p, s, None, dec(pr), dec(fr)) for o, p, s, pr, fr in LINES]
    return spark.createDataFrame(rows, ORDER_ITEMS_CLEAN)


def by_key(df, key="cust_uid"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_ontime_flag(orders):
    got = {r["order_id"]: r["ontime_flag"] for r in orders.collect()}
    assert got == {"o1": 1, "o2": 0, "o3": 0, "o4": 1, "o5": 0, "o6": 1, "o7": 1}


@pytest.mark.parametrize(
    "method,expected",
    [
        ("ntile", {"A": (1, 1, 1), "B": (3, 3, 4), "C": (4, 2, 2), "D": (2, 4, 3)}),
        ("width_bucket", {"A": (4, 4, 4), "B": (2, 0, 0), "C": (0, 3, 2), "D": (3, 0, 2)}),
        ("clamped", {"A": (4, 4, 4), "B": (2, 1, 1), "C": (1, 3, 2), "D": (3, 1, 2)}),
    ],
)
def test_rfm_scores(orders, method, expected):
    base = R.rfm(orders)
    got = by_key(R.score_rfm(base, method, buckets=2))
    assert {k: (v["recency_days"], v["frequency"], float(v["monetary"])) for k, v in got.items()} == {
        "A": (0, 3, 270.0),
        "B": (90, 1, 0.0),
        "C": (120, 2, 90.0),
        "D": (89, 1, 90.0),
    }
    assert {k: (v["r"], v["f"], v["m"]) for k, v in got.items()} == expected
    assert all(v["rfm_sum"] == v["r"] + v["f"] + v["m"] for v in got.values())


def test_recency_label(orders):
    got = by_key(feat.label_recency_churn(R.rfm(orders)))
    assert {k: v["churn"] for k, v in got.items()} == {"A": 0, "B": 1, "C": 1, "D": 0}


def test_snapshot(orders):
    got = by_key(feat.churn_snapshot(orders, buckets=2))
    assert set(got) == {"A", "B", "C"}
    assert got["A"]["snapshot_date"] == dt.date(2018, 10, 2)
    expected = {
        "A": (0, 0, 2, 180, 2, 3, 4, 1, 1, 1, 90, 6.5, 3.5, 0.5, 0.5, 0, 0.5, 0.5),
        "B": (1, 0, 1, 0, 2, 1, 1, 1, 1, 1, 0, 3, 4.5, 0, 0, 0, 0, 1),
        "C": (1, 30, 2, 90, 1, 3, 2, 0, 2, 2, 45, 3, 2, 0.5, 0, 0, 0.5, 0.5),
    }
    cols = ["churn_90d", "recency_days", "frequency", "monetary", "r", "f", "m", "orders_30d", "orders_60d",
            "orders_90d", "avg_order_value", "avg_delivery_days", "avg_review_score", "pay_share_card",
            "pay_share_boleto", "pay_share_voucher", "heavy_bulky_share", "ontime_rate"]
    for k, vals in expected.items():
        assert tuple(float(got[k][c]) for c in cols) == tuple(float(v) for v in vals), k


def test_snapshot_only_label_sees_the_future(orders):
    """Changing orders after the cut-off changes only churn_90d."""
    later = orders.filter(F.to_date("order_ts") <= F.lit(dt.date(2018, 10, 2))).unionByName(
        orders.filter(F.col("order_id") == "o7")
    )
    a = by_key(feat.churn_snapshot(orders, snapshot_date="2018-10-02", buckets=2))
    b = by_key(feat.churn_snapshot(later, snapshot_date="2018-10-02", buckets=2))
    assert set(a) == set(b)
    for k in a:
        assert {c: v for c, v in a[k].items() if c != "churn_90d"} == {c: v for c, v in b[k].items() if c != "churn_90d"}
    assert a["A"]["churn_90d"] == 0 and b["A"]["churn_90d"] == 1


def test_rolling_value(orders, spark):
    got = {(r["cust_uid"], r["as_of_date"]): float(r["clv_90d"]) for r in bi.clv_proxy(orders).collect()}
    assert got == {
        ("A", dt.date(2018, 7, 4)): 1.111111,
        ("A", dt.date(2018, 10, 2)): 0.888889,
        ("A", dt.date(2018, 12, 31)): 1.0,
        ("B", dt.date(2018, 10, 2)): 0.0,
        ("C", dt.date(2018, 9, 2)): 1.0,
        ("D", dt.date(2018, 10, 3)): 1.0,
    }
    days = spark.createDataFrame(
        [("X", dt.date(2020, 1, 1) + dt.timedelta(days=k), Decimal(90)) for k in (0, 89, 90)],
        "cust_uid string, as_of_date date, day_value decimal(18,6)",
    )
    assert [float(r["clv_90d"]) for r in bi.rolling_value(days).orderBy("as_of_date").collect()] == [1, 2, 2]


def test_seller_pareto(items, raw_orders):
    got = by_key(bi.seller_pareto(items, raw_orders, buckets=2), "seller_id")
    assert {k: (v["state"], float(v["gmv"]), v["rank"], float(v["cumulative_share"])) for k, v in got.items()} == {
        "s1": ("RJ", 190.0, 1, 0.422222),
        "s3": ("MG", 90.0, 2, 0.822222),
        "s4": ("SP", 90.0, 2, 0.822222),
        "s2": ("SP", 80.0, 4, 1.0),
    }


def test_geo_state(items, raw_orders):
    pareto = bi.seller_pareto(items, raw_orders)
    got = by_key(bi.geo_state(raw_orders, pareto), "state")
    assert {k: tuple(float(v[c]) for c in ("cust_share", "seller_share", "gmv_share", "desert_index")) for k, v in got.items()} == {
        "MG": (0.2, 0.25, 0.2, -0.05),
        "RJ": (0.4, 0.25, 0.2, 0.15),
        "SP": (0.4, 0.5, 0.6, -0.1),
    }


def test_review_distribution(orders):
    got = {(r["ontime_flag"], r["review_score"]): (r["n"], float(r["pct"])) for r in bi.review_distribution(orders).collect()}
    one, two = (1, 0.142857), (2, 0.285714)
    assert got == {(0, 0): one, (0, 1): one, (0, 2): one, (1, 3): one, (1, 4): one, (1, 5): two}


def test_offers(spark, orders):
    snap = feat.churn_snapshot(orders, buckets=2)
    preds = spark.createDataFrame([("A", 0.8), ("A", 0.6), ("B", 0.5), ("C", 0.2)], "cust_uid string, churn_prob double")
    customers = P.attach_order_value(P.dedupe_predictions(preds), snap)
    row = P.expected_offer_profit(customers, targets=(0.5,), discounts=(0.1,)).first()
    assert row["n_target"] == 2
    assert row["avg_aov"] == pytest.approx(45)
    assert row["avg_p0"] == pytest.approx(0.35)
    assert row["avg_p1"] == pytest.approx(0.3825)
    assert row["lift_abs"] == pytest.approx(0.0325)
    assert row["delta_profit_expectation"] == pytest.approx(-1.26)
    assert row["treat_roi"] == pytest.approx(-0.583333, abs=1e-6)
    bare = P.attach_order_value(P.dedupe_predictions(preds))
    fallback = P.expected_offer_profit(bare, targets=(0.5,), discounts=(0.1,)).first()
    assert fallback["avg_aov"] == 100
    assert fallback["delta_profit_expectation"] == pytest.approx(-6.025)


def test_metrics(spark):
    scored = spark.createDataFrame(
        [("a", 0.9, 1), ("b", 0.5, 1), ("c", 0.5, 0), ("d", 0.1, 0)], "cust_uid string, churn_prob double, churn_true int"
    ).withColumn("churn_pred_0_1", (F.col("churn_prob") >= 0.5).cast("int"))
    assert M.roc_auc(scored).first()["auc"] == pytest.approx(0.875)
    cm = {(r["true_label"], r["pred_label"]): r["n"] for r in M.confusion_matrix(scored).collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 2}
    report = {r["label"]: r for r in M.classification_report(scored).collect()}
    assert report["1"]["precision"] == pytest.approx(2 / 3) and report["1"]["recall"] == 1.0
    assert report["accuracy"]["f1"] == pytest.approx(0.75) and report["accuracy"]["precision"] is None
    assert report["weighted avg"]["support"] == 4


def test_heavy_bulky_rule(spark):
    products = spark.createDataFrame(
        [("a", "5000", "", "", ""), ("b", " ", "30", "30", "50"), ("c", "4999", "100", "", "100"), ("d", "", "", "", "")],
        "product_id string, product_weight_g string, product_length_cm string, product_height_cm string, product_width_cm string",
    )
    got = {r["product_id"]: r["heavy_bulky_flag"] for r in flag_heavy_bulky(products).collect()}
    assert got == {"a": 1, "b": 1, "c": 0, "d": 0}

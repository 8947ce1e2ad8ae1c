"""Model fit against a NumPy Newton solution; split quotas; offer Monte Carlo bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentio.operators import model as M
from retentio.operators import offers as P
from retentio.operators.features import FEATURES
from retentio.plans import model as PM
from retentio.plans.customers import churn_snapshot_frame


@pytest.fixture(scope="module")
def matrix(spark, sf01):
    return PM.snapshot_matrix(spark, sf01)


def test_coefficients_match_newton(spark, matrix):
    model = M.fit_churn_model(matrix, "label")
    z = M.fit_scaler(matrix).transform(matrix).select("cust_uid", *FEATURES, "label").toPandas()
    X, y = z[FEATURES].to_numpy(float), z["label"].to_numpy(float)
    n = len(y)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    Xb = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(Xb.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-Xb @ beta))
        g = Xb.T @ (w * (p - y))
        g[:-1] += beta[:-1]
        H = (Xb.T * (w * p * (1 - p))) @ Xb
        H[np.arange(len(FEATURES)), np.arange(len(FEATURES))] += 1
        beta -= np.linalg.solve(H, g)
    got = {r["term"]: r["coef"] for r in model.coefficients(spark).collect()}
    want = dict(zip(FEATURES + ["intercept"], beta))
    assert max(abs(got[k] - want[k]) for k in want) < 1e-4


def test_standardize_population_sd(matrix):
    z = M.fit_scaler(matrix).transform(matrix)
    stats = z.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    for c in FEATURES:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert stats[f"s_{c}"] == pytest.approx(1.0, abs=1e-9) or stats[f"s_{c}"] == pytest.approx(0.0, abs=1e-12)


def test_split_quotas_and_stability(matrix):
    a = M.stratified_split(matrix, "label").select("cust_uid", "label", "split")
    b = M.stratified_split(matrix.repartition(3), "label").select("cust_uid", "label", "split")
    assert {tuple(r) for r in a.collect()} == {tuple(r) for r in b.collect()}
    counts = {(r["label"], r["split"]): r["count"] for r in a.groupBy("label", "split").count().collect()}
    n = sum(counts.values())
    assert counts[(0, "test")] + counts[(1, "test")] == math.ceil(0.3 * n)
    for c in (0, 1):
        size = counts[(c, "test")] + counts[(c, "train")]
        assert abs(counts[(c, "test")] - 0.3 * size) <= 1


def test_class_quotas_largest_remainder():
    assert M.class_quotas({0: 5, 1: 5}, 0.3) == {0: 2, 1: 1}
    assert sum(M.class_quotas({0: 73, 1: 2233}, 0.3).values()) == math.ceil(0.3 * 2306)


def test_predictions_reject_nan(spark):
    bad = spark.createDataFrame([("a", float("nan"))], "cust_uid string, churn_prob double")
    with pytest.raises(P.InvalidPredictions):
        P.dedupe_predictions(bad)


def test_monte_carlo_within_bounds(spark, sf01):
    snap = churn_snapshot_frame(spark, sf01)
    r = F.col("recency_days").cast("double")
    preds = snap.select("cust_uid", (r / (r + 90)).alias("churn_prob"))
    customers = P.attach_order_value(P.dedupe_predictions(preds), snap)
    exp = {(x["target_pct"], x["discount"]): x for x in P.expected_offer_profit(customers).collect()}
    mc = {(x["target_pct"], x["discount"]): x for x in P.offer_profit_interval(customers).collect()}
    again = {(x["target_pct"], x["discount"]): x for x in P.offer_profit_interval(customers.repartition(5)).collect()}
    assert set(exp) == set(mc) and len(mc) == 12
    cohorts = P.target_top_fraction(customers)
    for (t, d), e in exp.items():
        p1 = F.least(F.greatest(F.col("p0") + 0.5 * d * (1 - F.col("p0")), F.lit(0.0)), F.lit(1.0))
        var = (
            cohorts.filter(F.col("target_pct") == t)
            .select((F.col("aov") ** 2 * ((0.25 - d) ** 2 * p1 * (1 - p1) + 0.25**2 * F.col("p0") * (1 - F.col("p0")))).alias("v"))
            .agg(F.sum("v"))
            .first()[0]
        )
        s = math.sqrt(var)
        m = mc[(t, d)]
        E = e["delta_profit_expectation"]
        assert abs(m["delta_profit_mc_mean"] - E) <= 4 * s / math.sqrt(300)
        assert abs(m["delta_profit_ci_lo"] - (E - 1.96 * s)) <= 0.5 * s
        assert abs(m["delta_profit_ci_hi"] - (E + 1.96 * s)) <= 0.5 * s
        assert again[(t, d)]["delta_profit_mc_mean"] == pytest.approx(m["delta_profit_mc_mean"], rel=1e-12)


def test_split_takes_the_first_hashes_of_each_class(spark):
    rows = spark.range(5000).select(F.col("id").cast("string").alias("cust_uid"), (F.col("id") % 7 == 0).cast("int").alias("y"))
    hashed = [tuple(r) for r in rows.select("y", F.xxhash64(F.lit(42), "cust_uid"), "cust_uid").collect()]
    quota = M.class_quotas({c: sum(h[0] == c for h in hashed) for c in (0, 1)}, 0.3)
    want = {h[2] for c in (0, 1) for h in sorted(h for h in hashed if h[0] == c)[: quota[c]]}
    split = M.stratified_split(rows, "y")
    assert {r["cust_uid"] for r in split.where("split = 'test'").collect()} == want
    assert "Exchange" not in split._jdf.queryExecution().toString()
    assert M.stratified_split(rows.limit(0), "y").count() == 0

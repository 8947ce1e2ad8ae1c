"""Approximate jobs against exact answers computed by DuckDB, within the stated error."""

import pytest

from retentio.plans import approx as A
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_daily_distinct_customers(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r["d"]: r["customers_est"] for r in A.approx_daily_distinct_customers(spark, tables).collect()}
    exact = dict(
        duck(tables)
        .execute(
            "SELECT CAST(order_purchase_timestamp AS DATE), count(DISTINCT cust_uid) FROM features_orders GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    errs = [abs(got[d] - n) / max(n, 1) for d, n in exact.items()]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_customers_by_state(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r["cust_state"]: r["customers_est"] for r in A.approx_distinct_customers_by_state(spark, tables).collect()}
    exact = dict(
        duck(tables).execute("SELECT cust_state, count(DISTINCT cust_uid) FROM features_orders GROUP BY 1").fetchall()
    )
    assert set(got) == set(exact)
    for s, n in exact.items():
        tol = 0.05 * n if n >= 1000 else max(0.15 * n, 5)
        assert abs(got[s] - n) <= tol


def _rank_ok(values, v, q, n):
    lo = sum(x < v for x in values)
    hi = sum(x <= v for x in values)
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_order_value_quantiles(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = A.approx_order_value_quantiles_by_state(spark, tables).collect()
    con = duck(tables)
    for r in rows:
        vals = sorted(
            float(x[0])
            for x in con.execute(
                "SELECT gmv FROM features_orders WHERE gmv IS NOT NULL AND cust_state IS NOT DISTINCT FROM ?",
                [r["cust_state"]],
            ).fetchall()
        )
        n = len(vals)
        assert r["n_orders"] == n
        assert r["gmv_p50"] <= r["gmv_p90"] <= r["gmv_p99"]
        for q, c in ((0.5, "gmv_p50"), (0.9, "gmv_p90"), (0.99, "gmv_p99")):
            assert _rank_ok(vals, float(r[c]), q, n)


def test_seller_delivery_median(spark, sf01):
    rows = A.approx_seller_delivery_median(spark, sf01).collect()
    con = duck(sf01)
    exact = con.execute(
        """SELECT i.seller_id, date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0
           FROM order_items_clean i JOIN features_orders o ON i.order_id = o.order_id
           WHERE i.seller_id IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL"""
    ).fetchall()
    by_seller = {}
    for s, v in exact:
        by_seller.setdefault(s, []).append(float(v))
    assert {r["seller_id"] for r in rows} == set(by_seller)
    for r in rows:
        vals = by_seller[r["seller_id"]]
        assert r["n_lines"] == len(vals)
        assert _rank_ok(vals, r["median_delivery_days"], 0.5, len(vals))

"""The drift check and the campaign list against plain Python."""

import math

import pytest

from retentio.operators import offers
from retentio.operators.campaign import best_offers, select_within_budget
from retentio.operators.drift import feature_drift
from retentio.operators.features import FEATURES
from retentio.operators.offers import rank_offer_policies
from retentio.plans import campaigns


def _clean(x):
    return 0.0 if x is None or not math.isfinite(x) else x


def _gap(one, two):
    return max(abs(sum(v <= x for v in one) / len(one) - sum(v <= x for v in two) / len(two)) for x in one + two)


def test_drift_matches_brute_force(spark):
    # Made-up values with every kind of missing one, ties and both signs of zero.
    then = [(1.0, 5.0), (None, 5.0), (float("nan"), 5.0), (-0.0, 7.0), (3.5, 5.0)] * 9 + [(i / 7, 5.0) for i in range(80)]
    now = [(2.0, 5.0), (float("inf"), None), (0.0, 9.0), (2.0, 5.0)] * 11 + [(i / 5 - 3, 6.0) for i in range(70)]
    schema = "a double, b double"
    got = feature_drift(spark.createDataFrame(then, schema), spark.createDataFrame(now, schema), ["a", "b"])
    rows = {r["feature"]: r for r in got.collect()}
    assert set(rows) == {"a", "b"}
    for i, name in enumerate("ab"):
        for table, prefix in ((then, "train"), (now, "current")):
            values = [r[i] for r in table]
            assert rows[name][f"{prefix}_mean"] == pytest.approx(sum(map(_clean, values)) / len(values))
            missing = sum(v is None or not math.isfinite(v) for v in values) / len(values)
            assert rows[name][f"{prefix}_missing"] == pytest.approx(missing)
        assert rows[name]["max_gap"] == pytest.approx(_gap([_clean(r[i]) for r in then], [_clean(r[i]) for r in now]))


def test_drift_of_empty_tables(spark):
    none, some = spark.createDataFrame([], "a double"), spark.createDataFrame([(2.0,)], "a double")
    assert feature_drift(none, none, ["a"]).collect() == []
    row = feature_drift(some, none, ["a"]).first()
    assert row["train_mean"] == 2.0 and row["current_mean"] is None and row["max_gap"] is None


def _campaign(customers, discounts, margin, beta, share):
    aovs = {c: a or 0.0 for c, _, a in customers}
    if not any(aovs.values()):
        aovs = dict.fromkeys(aovs, 100.0)
    offers = {}
    for cust, prob, _ in customers:
        p0, best = min(max(1 - prob, 1e-6), 1 - 1e-6), None
        for d in sorted(discounts):
            p1 = min(p0 + beta * d * (1 - p0), 1.0)
            gain = aovs[cust] * (p1 * (margin - d) - p0 * margin)
            if gain > 0 and (best is None or gain > best[1]):
                best = (d, gain, p1 * aovs[cust] * d)
        offers[cust] = best
    budget, spent, chosen = share * sum(o[2] for o in offers.values() if o), 0.0, set()
    for cust in sorted((c for c in offers if offers[c]), key=lambda c: (-offers[c][1] / offers[c][2], c)):
        spent += offers[cust][2]
        if spent > budget:
            break
        chosen.add(cust)
    return offers, chosen


@pytest.mark.parametrize("scale", [1.0, 0.0], ids=["values", "all zero"])
def test_campaign_matches_brute_force(spark, scale):
    customers = [(f"c{i:03d}", (i * 37 % 101) / 100, None if i % 17 == 0 else scale * (i % 13) * 7.5) for i in range(300)]
    df = spark.createDataFrame(customers, "cust_uid string, churn_prob double, aov double").repartition(5)
    offers, chosen = _campaign(customers, (0.05, 0.07, 0.10), 0.6, 2.0, 0.5)
    got = {r["cust_uid"]: r for r in select_within_budget(best_offers(df), 0.5).collect()}
    assert set(got) == set(offers)
    for cust, offer in offers.items():
        found = tuple(got[cust][c] for c in ("discount", "expected_gain", "expected_cost"))
        assert found == (pytest.approx(offer) if offer else (None, None, None))
    assert len({c for c in got if got[c]["selected"]} ^ chosen) <= 1  # rounding may move the last one
    assert select_within_budget(best_offers(df.limit(0))).count() == 0


def test_jobs_cover_all_inputs_and_customers(spark, sf001, scratch):
    drift = {r["feature"]: r for r in campaigns.monitor_model_drift(spark, sf001).collect()}
    assert set(drift) == {*FEATURES, "churn_prob"}
    assert all(0 <= r["max_gap"] <= 1 for r in drift.values())
    listed = campaigns.plan_retention_campaign(spark, sf001, warehouse=scratch).collect()
    customers = [(r["cust_uid"], r["churn_prob"], r["aov"]) for r in listed]
    _, chosen = _campaign(customers, (0.05, 0.07, 0.10), 0.6, 2.0, 0.5)
    assert chosen and len({r["cust_uid"] for r in listed if r["selected"]} ^ chosen) <= 1


def test_scenarios_match_single_policies_and_brute_force(spark, sf001, scratch, monkeypatch):
    seen = []
    priced = campaigns.value_scenarios
    monkeypatch.setattr(campaigns, "value_scenarios", lambda customers, **s: seen.append(customers) or priced(customers, **s))
    rows = campaigns.plan_offer_scenarios(spark, sf001, warehouse=scratch, n_mc=20).collect()
    assert len({(r["margin"], r["beta"], r["target_pct"], r["discount"]) for r in rows}) == len(rows) == 48
    ranked = sorted(seen[0].collect(), key=lambda r: (-r["churn_prob"], r["cust_uid"]))
    for r in rows:
        cohort = ranked[: r["n_target"]]
        d, m = r["discount"], r["margin"]
        treated = [min(c["p0"] + r["beta"] * d * (1 - c["p0"]), 1.0) for c in cohort]
        assert r["base_profit"] == pytest.approx(sum(c["p0"] * c["aov"] * m for c in cohort))
        assert r["offer_profit"] == pytest.approx(sum(p * c["aov"] * (m - d) for p, c in zip(treated, cohort)))
    single = rank_offer_policies(seen[0], margin=0.6, beta=2.0, n_mc=20).collect()
    same = {(r["target_pct"], r["discount"]): r for r in rows if r["margin"] == 0.6 and r["beta"] == 2.0}
    for r in single:
        other = same[r["target_pct"], r["discount"]]
        assert all(other[c] == pytest.approx(r[c]) for c in ("n_target", "delta_profit_mc_mean", "delta_profit_ci_lo", "treat_roi"))


def test_scenarios_draw_once(spark, monkeypatch):
    drawn, uniform = [], offers._uniform
    monkeypatch.setattr(offers, "_uniform", lambda *parts: drawn.append(parts) or uniform(*parts))
    customers = spark.createDataFrame([(f"c{i}", i / 50, 10.0 * i, 1 - i / 50) for i in range(1, 50)], "cust_uid string, churn_prob double, aov double, p0 double")
    assert offers.value_scenarios(customers, n_mc=5).count() == 48
    assert len(drawn) == 2  # without and with an offer

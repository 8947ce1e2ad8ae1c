"""Which discount suits each customer, and whom to treat within a budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.columns import clip
from retentio.operators.offers import DISCOUNTS, FALLBACK_AOV, P_MAX, P_MIN
from retentio.session import cut_lineage


def best_offers(
    customers: DataFrame, discounts: Sequence[float] = DISCOUNTS, margin: float = 0.6, beta: float = 2.0
) -> DataFrame:
    """Adds discount, expected_gain and expected_cost of each customer's best discount.

    ``customers`` has cust_uid, churn_prob and aov (NULL: 0; if all are 0, each
    becomes 100). Of equal gains the smaller discount wins. All three columns are
    NULL where no discount gains anything.
    """
    aov = F.coalesce(F.col("aov").cast("double"), F.lit(0.0))
    if customers.where(aov != 0).isEmpty():
        aov = F.lit(FALLBACK_AOV)
    p0 = clip(1 - F.col("churn_prob"), P_MIN, P_MAX)

    def offer(d: float):
        p1 = F.least(p0 + beta * d * (1 - p0), F.lit(1.0))
        gain = F.col("aov") * (p1 * (margin - d) - p0 * margin)
        return F.struct(gain.alias("gain"), F.lit(-float(d)).alias("less"), (p1 * F.col("aov") * d).alias("cost"))

    best = F.array_max(F.array(*[offer(d) for d in discounts]))
    priced = customers.select("cust_uid", "churn_prob", aov.alias("aov")).withColumn("best", best)
    gains = F.col("best.gain") > 0
    return priced.select(
        "cust_uid",
        "churn_prob",
        "aov",
        F.when(gains, -F.col("best.less")).alias("discount"),
        F.when(gains, F.col("best.gain")).alias("expected_gain"),
        F.when(gains, F.col("best.cost")).alias("expected_cost"),
    )


def select_within_budget(offers: DataFrame, budget_share: float = 0.5) -> DataFrame:
    """Adds ``selected``: the offers that gain most per cost, while the budget lasts.

    The budget is ``budget_share`` of what all offers together would cost. Offers are
    taken by gain per cost, ties by cust_uid, up to the last whose running cost is
    within the budget. One distributed sort puts them in order; the costs of whole
    partitions, one row each, give each partition its start.
    """
    ratio = F.col("expected_gain") / F.col("expected_cost")
    # Customers without an offer come last and cost nothing.
    ordered = cut_lineage(
        offers.orderBy(ratio.desc_nulls_last(), "cust_uid").withColumn("place", F.monotonically_increasing_id())
    )
    placed = ordered.withColumn("part", F.shiftright("place", 33))
    totals = placed.groupBy("part").agg(F.coalesce(F.sum("expected_cost"), F.lit(0.0)).alias("cost"))
    starts = totals.select(
        "part",
        (F.sum("cost").over(Window.orderBy("part")) - F.col("cost")).alias("start"),
        (budget_share * F.sum("cost").over(Window.partitionBy())).alias("budget"),
    )
    running = F.col("start") + F.sum("expected_cost").over(Window.partitionBy("part").orderBy("place"))
    chosen = F.col("expected_cost").isNotNull() & (running <= F.col("budget"))
    return placed.join(F.broadcast(starts), "part").select(*offers.columns, F.coalesce(chosen, F.lit(False)).alias("selected"))

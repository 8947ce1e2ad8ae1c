"""Retention offers: whom to target and what a discount is expected to earn.

Customers are ranked once by churn probability (a distributed global sort),
and each customer is assigned to the smallest targeting fraction whose
cohort contains it (its *band*). Cohort totals are then prefix sums over at
most a handful of bands, so the customer table is scanned once per operator
however many fractions are evaluated, and nested cohorts are never copied.

Offer arithmetic for discount d, margin m and uplift beta, per customer with
order value a and baseline return probability p0:

- treated probability p1 = p0 + beta * d * (1 - p0), clipped to [0, 1];
- profit change a * (p1 * (m - d) - p0 * m);
- cost of the offer p1 * a * d.

If every order value in a cohort is 0, the whole cohort is valued at 100.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.columns import clip
from retentio.operators.ranking import attach_positions
from retentio.session import cut_lineage

TARGETS = (0.1, 0.2, 0.25, 0.3)
DISCOUNTS = (0.05, 0.07, 0.10)
MARGIN = 0.25
BETA = 0.5
FALLBACK_AOV = 100.0
ROWS_PER_TASK = 1_000_000  # of the Monte Carlo step
P_MIN, P_MAX = 1e-6, 1 - 1e-6


class InvalidPredictions(ValueError):
    """Predictions with a missing column or a NULL or NaN probability."""


def dedupe_predictions(predictions: DataFrame) -> DataFrame:
    """One row per customer with its highest churn probability; NULL or NaN is rejected."""
    missing = {"cust_uid", "churn_prob"} - set(predictions.columns)
    if missing:
        raise InvalidPredictions(f"predictions lack columns {sorted(missing)}")
    prob = F.col("churn_prob").cast("double")
    bad = predictions.filter(prob.isNull() | F.isnan(prob)).limit(1).count()
    if bad:
        raise InvalidPredictions("a churn probability is NULL or NaN")
    return predictions.groupBy("cust_uid").agg(F.max(prob).alias("churn_prob"))


def attach_order_value(predictions: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Adds ``aov`` (snapshot average order value, 0 if missing) and ``p0`` = 1 - churn_prob, clipped."""
    base = predictions.select("cust_uid", F.col("churn_prob").cast("double").alias("churn_prob"))
    if snapshot is not None:
        values = snapshot.select("cust_uid", F.col("avg_order_value").cast("double").alias("_aov"))
        base = base.join(values, "cust_uid", "left")
    else:
        base = base.withColumn("_aov", F.lit(None).cast("double"))
    return base.select(
        "cust_uid",
        "churn_prob",
        F.coalesce("_aov", F.lit(0.0)).alias("aov"),
        clip(F.lit(1.0) - F.col("churn_prob"), P_MIN, P_MAX).alias("p0"),
    )


def _cohort_size(n: Column, fraction: float) -> Column:
    """ceil(fraction x n) with an exact decimal product."""
    return F.ceil(F.lit(Decimal(str(fraction))) * n).cast("long")


def assign_bands(customers: DataFrame, targets: Sequence[float] = TARGETS) -> DataFrame:
    """Riskiest-first positions and the band of each customer inside the largest cohort.

    Ordered by churn_prob descending, ties by cust_uid ascending. ``band`` is
    the index (into the sorted fractions) of the smallest cohort holding the
    customer; customers outside every cohort are dropped.
    """
    fr = sorted(targets)
    ranked = attach_positions(
        customers, [F.col("churn_prob").desc(), F.col("cust_uid").asc()], prefix="_"
    )
    band = F.lit(None).cast("int")
    for i in reversed(range(len(fr))):
        band = F.when(F.col("_pos") < _cohort_size(F.col("_n"), fr[i]), F.lit(i)).otherwise(band)
    return ranked.withColumn("band", band).filter(F.col("band").isNotNull())


def _cohorts_of_band(targets: Sequence[float]) -> Column:
    """For a row's ``band``, the (band_max, target_pct) of every cohort holding it.

    Cohorts are nested: band b belongs to the cohorts of fractions b, b+1, ...
    An in-row array, exploded: no join.
    """
    fr = sorted(targets)
    return F.filter(
        F.array(*[F.struct(F.lit(i).alias("band_max"), F.lit(float(f)).alias("target_pct")) for i, f in enumerate(fr)]),
        lambda c: c["band_max"] >= F.col("band"),
    )


def _fallback_flags(banded: DataFrame, targets: Sequence[float]) -> DataFrame:
    """Per fraction: whether every order value in its cohort is 0 (one row per fraction)."""
    per_band = banded.groupBy("band").agg(F.bool_or(F.col("aov") != 0).alias("_nonzero"))
    spread = per_band.select(F.explode(_cohorts_of_band(targets)).alias("c"), "_nonzero").select("c.*", "_nonzero")
    flags = spread.groupBy("band_max", "target_pct").agg(F.bool_or("_nonzero").alias("_any"))
    return flags.select("band_max", "target_pct", (~F.col("_any")).alias("fallback"))


def target_top_fraction(customers: DataFrame, targets: Sequence[float] = TARGETS) -> DataFrame:
    """One row per (fraction, customer in its cohort) with order value after the fallback and p0."""
    banded = cut_lineage(assign_bands(customers, targets))
    flags = _fallback_flags(banded, targets).select("band_max", "fallback")
    rows = banded.select("cust_uid", "aov", "p0", F.explode(_cohorts_of_band(targets)).alias("c")).select(
        "cust_uid", "aov", "p0", "c.*"
    )
    # At most one row per fraction on the broadcast side.
    rows = rows.join(F.broadcast(flags), "band_max", "inner")
    return rows.select(
        "target_pct",
        "cust_uid",
        F.when(F.col("fallback"), F.lit(FALLBACK_AOV)).otherwise(F.col("aov")).alias("aov"),
        "p0",
    )


def _with_discounts(df: DataFrame, discounts: Sequence[float]) -> DataFrame:
    """Each row once per discount (index ``d_idx``), expanded in place."""
    grid = F.array(*[F.struct(F.lit(i).alias("d_idx"), F.lit(float(d)).alias("discount")) for i, d in enumerate(discounts)])
    return df.select("*", F.explode(grid).alias("__d")).select(*df.columns, "__d.d_idx", "__d.discount")


def _treated(p0: Column, d: Column, beta: float) -> Column:
    return clip(p0 + F.lit(beta) * d * (F.lit(1.0) - p0), 0.0, 1.0)


def _cumulate_bands(per_band: DataFrame, keys: Sequence[str], sums: Sequence[str], targets) -> DataFrame:
    """Cohort totals: each band's sums added to every cohort holding the band."""
    spread = per_band.select(F.explode(_cohorts_of_band(targets)).alias("c"), *keys, *sums).select(
        "c.*", *keys, *sums
    )
    return spread.groupBy("band_max", "target_pct", *keys).agg(*[F.sum(s).alias(s) for s in sums])


def expected_offer_profit(
    customers: DataFrame,
    targets: Sequence[float] = TARGETS,
    discounts: Sequence[float] = DISCOUNTS,
    margin: float = MARGIN,
    beta: float = BETA,
) -> DataFrame:
    """Expected profit change, lift, ROI and cohort means per (fraction, discount).

    ``customers`` holds cust_uid, churn_prob, aov and p0 (see
    ``attach_order_value``).
    """
    banded = cut_lineage(assign_bands(customers, targets))
    return _expected_from_bands(banded, targets, discounts, margin, beta)


def _expected_from_bands(banded, targets, discounts, margin, beta) -> DataFrame:
    p0, d = F.col("p0"), F.col("discount")
    p1 = _treated(p0, d, beta)
    gain = p1 * (F.lit(margin) - d) - p0 * F.lit(margin)
    rows = _with_discounts(banded.select("band", "aov", "p0"), discounts).select(
        "band", "d_idx", "discount", "aov", "p0", p1.alias("p1"), gain.alias("g")
    )
    sums = ["cnt", "s_aov", "s_p0", "s_p1", "s_lift", "s_ag", "s_g", "s_cost_a", "s_cost_1"]
    per_band = rows.groupBy("band", "d_idx", "discount").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("aov").alias("s_aov"),
        F.sum("p0").alias("s_p0"),
        F.sum("p1").alias("s_p1"),
        F.sum(F.col("p1") - F.col("p0")).alias("s_lift"),
        F.sum(F.col("aov") * F.col("g")).alias("s_ag"),
        F.sum("g").alias("s_g"),
        F.sum(F.col("p1") * F.col("aov") * F.col("discount")).alias("s_cost_a"),
        F.sum(F.col("p1") * F.col("discount")).alias("s_cost_1"),
    )
    cohorts = _cumulate_bands(per_band, ["d_idx", "discount"], sums, targets)
    flags = _fallback_flags(banded, targets).select("band_max", "fallback")
    c = cohorts.join(F.broadcast(flags), "band_max", "inner")
    fb = F.col("fallback")
    n = F.col("cnt")
    delta = F.when(fb, F.lit(FALLBACK_AOV) * F.col("s_g")).otherwise(F.col("s_ag"))
    cost = F.when(fb, F.lit(FALLBACK_AOV) * F.col("s_cost_1")).otherwise(F.col("s_cost_a"))
    return c.select(
        "target_pct",
        "discount",
        n.cast("bigint").alias("n_target"),
        F.when(fb, F.lit(FALLBACK_AOV)).otherwise(F.col("s_aov") / n).alias("avg_aov"),
        (F.col("s_p0") / n).alias("avg_p0"),
        (F.col("s_p1") / n).alias("avg_p1"),
        (F.col("s_lift") / n).alias("lift_abs"),
        delta.alias("delta_profit_expectation"),
        F.when(cost > 0, delta / cost).alias("treat_roi"),
    )


def _uniform(*parts: Column) -> Column:
    """A reproducible uniform in [0, 1) from a 64-bit hash of the parts (53 bits used)."""
    h = F.xxhash64(*parts)
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def offer_profit_interval(
    customers: DataFrame,
    targets: Sequence[float] = TARGETS,
    discounts: Sequence[float] = DISCOUNTS,
    margin: float = MARGIN,
    beta: float = BETA,
    n_mc: int = 300,
    seed: int = 42,
) -> DataFrame:
    """Monte Carlo mean and 2.5th / 97.5th percentiles of each policy's profit change.

    Each replicate draws, per customer, independent Bernoulli outcomes
    b0 ~ p0 and b1 ~ p1 from a hash of (seed, discount, replicate, arm,
    customer), so results do not depend on partitioning. Customers expand to
    discounts x replicates rows inside their task and are summed per (band,
    discount, replicate) at once; only those few thousand sums are shuffled.
    Nested cohorts share draws; every policy still gets ``n_mc`` independent
    replicates.
    """
    banded = cut_lineage(assign_bands(customers, targets))
    return _interval_from_bands(banded, targets, discounts, margin, beta, n_mc, seed)


def _interval_from_bands(banded, targets, discounts, margin, beta, n_mc, seed) -> DataFrame:
    return _interval_from_draws(_draw_outcomes(banded, targets, discounts, [beta], n_mc, seed), margin, 0)


def _draw_outcomes(banded, targets, discounts, betas, n_mc, seed) -> DataFrame:
    """What each cohort spends in each replicate: ``s0`` without an offer, ``s1_<i>`` with one of effect ``betas[i]``.

    Profits follow from these sums for any margin, so all scenarios share one pass over the draws.
    """
    # The riskiest customers lie side by side after the ranking: deal them out before they multiply.
    rows = banded.count() * len(discounts) * n_mc
    banded = banded.repartition(max(1, -(-rows // ROWS_PER_TASK)), "cust_uid")
    reps = _with_discounts(banded.select("band", "cust_uid", "aov", "p0"), discounts)
    reps = reps.select("*", F.explode(F.sequence(F.lit(1), F.lit(n_mc))).alias("rep"))
    key = [F.lit(seed), F.col("d_idx"), F.col("rep")]
    reps = reps.select(
        "*",
        _uniform(*key, F.lit(0), F.col("cust_uid")).alias("u0"),
        _uniform(*key, F.lit(1), F.col("cust_uid")).alias("u1"),
    )
    buys = {"0": F.col("u0") < F.col("p0")}
    buys |= {f"1_{i}": F.col("u1") < _treated(F.col("p0"), F.col("discount"), beta) for i, beta in enumerate(betas)}
    sums = {f"s{arm}": F.sum(F.when(b, F.col("aov")).otherwise(0.0)) for arm, b in buys.items()}
    sums |= {f"n{arm}": F.sum(b.cast("double")) for arm, b in buys.items()}
    per_band = reps.groupBy("band", "d_idx", "discount", "rep").agg(*[total.alias(name) for name, total in sums.items()])
    cohorts = _cumulate_bands(per_band, ["d_idx", "discount", "rep"], list(sums), targets)
    flags = _fallback_flags(banded, targets).select("band_max", "fallback")
    spent = [
        F.when(F.col("fallback"), F.lit(FALLBACK_AOV) * F.col(f"n{arm}")).otherwise(F.col(f"s{arm}")).alias(f"s{arm}")
        for arm in buys
    ]
    return cohorts.join(F.broadcast(flags), "band_max", "inner").select("target_pct", "discount", *spent)


def _interval_from_draws(draws: DataFrame, margin: float, i: int) -> DataFrame:
    """Mean and interval of each policy's profit change with ``margin`` and the offer effect number ``i``."""
    total = F.col(f"s1_{i}") * (F.lit(margin) - F.col("discount")) - F.col("s0") * F.lit(margin)
    c = draws.select("target_pct", "discount", total.alias("total"))
    pct = F.percentile("total", F.array(F.lit(0.025), F.lit(0.975)))
    out = c.groupBy("target_pct", "discount").agg(F.avg("total").alias("mean"), pct.alias("q"))
    return out.select(
        "target_pct",
        "discount",
        F.col("mean").alias("delta_profit_mc_mean"),
        F.col("q")[0].alias("delta_profit_ci_lo"),
        F.col("q")[1].alias("delta_profit_ci_hi"),
    )


POLICY_COLUMNS = [
    "target_pct",
    "discount",
    "n_target",
    "avg_aov",
    "avg_p0",
    "avg_p1",
    "lift_abs",
    "delta_profit_expectation",
    "delta_profit_mc_mean",
    "delta_profit_ci_lo",
    "delta_profit_ci_hi",
    "treat_roi",
]


def rank_offer_policies(
    customers: DataFrame,
    targets: Sequence[float] = TARGETS,
    discounts: Sequence[float] = DISCOUNTS,
    margin: float = MARGIN,
    beta: float = BETA,
    n_mc: int = 300,
    seed: int = 42,
) -> DataFrame:
    """The policy table: expectation and Monte Carlo interval per policy, best first.

    Ordered by expected profit change descending, then fraction and discount.
    """
    banded = cut_lineage(assign_bands(customers, targets))
    exp = _expected_from_bands(banded, targets, discounts, margin, beta)
    mc = _interval_from_bands(banded, targets, discounts, margin, beta, n_mc, seed)
    table = exp.join(mc, ["target_pct", "discount"], "inner").select(*POLICY_COLUMNS)
    return table.orderBy(
        F.col("delta_profit_expectation").desc(), F.col("target_pct").asc(), F.col("discount").asc()
    )



def value_scenarios(
    customers: DataFrame,
    margins: Sequence[float] = (0.25, 0.6),
    betas: Sequence[float] = (0.5, 2.0),
    targets: Sequence[float] = TARGETS,
    discounts: Sequence[float] = DISCOUNTS,
    n_mc: int = 300,
    seed: int = 42,
) -> DataFrame:
    """Every policy under every margin and offer effect, with the profit without and with the offer.

    Customers are ranked once for all scenarios. Policies of different scenarios
    share their random draws, made once, so that they differ by their settings alone.
    """
    banded = cut_lineage(assign_bands(customers, targets))
    per_band = banded.groupBy("band").agg(F.sum(F.col("aov") * F.col("p0")).alias("s_ap"), F.sum("p0").alias("s_p"))
    flags = _fallback_flags(banded, targets).select("band_max", "fallback")
    # One row per fraction: what its cohort spends without an offer.
    spent = _cumulate_bands(per_band, [], ["s_ap", "s_p"], targets).join(F.broadcast(flags), "band_max").select(
        "target_pct", F.when(F.col("fallback"), FALLBACK_AOV * F.col("s_p")).otherwise(F.col("s_ap")).alias("spent")
    )
    spent = cut_lineage(spent)
    draws = cut_lineage(_draw_outcomes(banded, targets, discounts, betas, n_mc, seed))
    tables = []
    for margin in margins:
        for i, beta in enumerate(betas):
            expected = _expected_from_bands(banded, targets, discounts, margin, beta)
            interval = _interval_from_draws(draws, margin, i)
            base = F.col("spent") * margin
            tables.append(
                expected.join(interval, ["target_pct", "discount"]).join(F.broadcast(spent), "target_pct").select(
                    F.lit(float(margin)).alias("margin"),
                    F.lit(float(beta)).alias("beta"),
                    "target_pct",
                    "discount",
                    "n_target",
                    "avg_aov",
                    "avg_p0",
                    "avg_p1",
                    base.alias("base_profit"),
                    (base + F.col("delta_profit_expectation")).alias("offer_profit"),
                    "delta_profit_expectation",
                    "delta_profit_mc_mean",
                    "delta_profit_ci_lo",
                    "delta_profit_ci_hi",
                    "treat_roi",
                )
            )
    return reduce(DataFrame.unionAll, tables)

"""Recency, frequency and monetary value per customer, and their scores.

Scores rank customers against each other, so each is a global ranking. They
use the distributed prefix-sum helpers in ``ranking`` rather than an
unpartitioned window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.columns import (
    MONEY,
    clamped_score,
    frequency_band,
    ntile_of_position,
    width_bucket_score,
)
from retentio.operators.ranking import attach_positions, attach_ranks_many, common_type
from retentio.session import cut_lineage

RFM_COLUMNS = ["cust_uid", "recency_days", "frequency", "monetary"]
SCORED_COLUMNS = RFM_COLUMNS + ["r", "f", "m", "rfm_sum"]
METHODS = ("ntile", "width_bucket", "clamped")


def _parse_date(ref_date) -> dt.date | None:
    if ref_date is None:
        return None
    if isinstance(ref_date, dt.datetime):
        return ref_date.date()
    if isinstance(ref_date, dt.date):
        return ref_date
    text = str(ref_date).strip()
    return dt.date.fromisoformat(text[:10]) if text else None


def latest_purchase_date(orders: DataFrame, ts: str = "order_ts") -> dt.date | None:
    """The date of the latest purchase: a one-column aggregate, one value to the driver."""
    return orders.agg(F.max(F.to_date(ts))).first()[0]


def reference_date_column(orders: DataFrame, ref_date=None, ts: str = "order_ts") -> Column:
    """The supplied date, or else the latest purchase date, as a literal.

    Resolving the date first keeps the main plan free of subqueries, so
    Catalyst folds it and can push date filters into the scan.
    """
    pinned = _parse_date(ref_date)
    if pinned is None:
        pinned = latest_purchase_date(orders, ts)
    return F.lit(pinned).cast("date")


def reference_date(orders: DataFrame, ref_date=None, ts: str = "order_ts") -> DataFrame:
    """One row, ``ref_date``: the supplied date if not empty, else the latest purchase date."""
    pinned = _parse_date(ref_date)
    if pinned is not None:
        return orders.sparkSession.range(1).select(F.lit(pinned).alias("ref_date"))
    return orders.agg(F.max(F.to_date(ts)).alias("ref_date"))


def rfm_aggregates() -> list[Column]:
    """The per-customer aggregate expressions behind the rfm mart (over staged orders)."""
    return [
        F.max(F.to_date("order_ts")).alias("_last_date"),
        F.count_distinct("order_id").alias("_frequency"),
        F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY).alias("monetary"),
    ]


def rfm(orders: DataFrame, ref_date=None) -> DataFrame:
    """The rfm mart: recency in days, distinct orders and GMV per customer.

    A pinned ``ref_date`` does not filter: later orders still count, so
    recency can be negative.
    """
    ref = reference_date_column(orders, ref_date)
    per_customer = orders.groupBy("cust_uid").agg(*rfm_aggregates())
    return per_customer.select(
        "cust_uid",
        F.datediff(ref, F.col("_last_date")).cast("int").alias("recency_days"),
        F.col("_frequency").cast("int").alias("frequency"),
        "monetary",
    )


# Sort direction of each measure: smaller recency is better, larger
# frequency and monetary are better.
_MEASURES = (("r", "recency_days", False), ("f", "frequency", True), ("m", "monetary", True))


def _score_by_distribution(rfm_df: DataFrame, formula, measures=_MEASURES, buckets=None) -> DataFrame:
    specs = [(f"__{score}_", measure, descending) for score, measure, descending in measures]
    out = attach_ranks_many(rfm_df, specs, key="cust_uid", buckets=buckets)
    for score, _, _ in measures:
        out = out.withColumn(score, formula(F.col(f"__{score}_le"), F.col(f"__{score}_n")))
        out = out.drop(f"__{score}_le", f"__{score}_lt", f"__{score}_n")
    return out


def _score_by_ntile(table: DataFrame, measures=_MEASURES) -> DataFrame:
    """One global sort of (measure, value, customer) rows for all measures, then one join."""

    common = common_type([table.schema[measure].dataType for _, measure, _ in measures])

    def cell(i: int, measure: str, descending: bool) -> Column:
        # An ascending value whose NULLs are best if larger is better, else worst.
        value = F.col(measure).cast(common)
        place = F.col(measure).isNotNull() if descending else F.col(measure).isNull()
        return F.struct(F.lit(i).alias("i"), place.alias("place"), (-value if descending else value).alias("value"))

    cells = F.array(*[cell(i, measure, descending) for i, (_, measure, descending) in enumerate(measures)])
    long = table.select("cust_uid", F.explode(cells).alias("c")).select("cust_uid", "c.*")
    order = [F.col("place").asc(), F.col("value").asc(), F.col("cust_uid").asc()]
    placed = attach_positions(long, order, partition_by=["i"], prefix="_")
    tile = ntile_of_position(F.col("_pos"), F.col("_n"))
    tiles = placed.groupBy(F.col("cust_uid").alias("_of")).agg(
        *[F.max(F.when(F.col("i") == i, tile)).alias(score) for i, (score, _, _) in enumerate(measures)]
    )
    return table.join(tiles, F.col("cust_uid").eqNullSafe(F.col("_of"))).drop("_of")


def add_scores(table: DataFrame, method: str = "clamped", buckets: int | None = None) -> DataFrame:
    """Adds r, f and m to a materialised table holding cust_uid and the three measures.

    All other columns are kept. See ``score_rfm`` for the methods.
    """
    if method == "ntile":
        return _score_by_ntile(table)
    if method == "width_bucket":
        return _score_by_distribution(table, width_bucket_score, buckets=buckets)
    if method == "clamped":
        return _score_by_distribution(table, clamped_score, buckets=buckets)
    raise ValueError(f"unknown scoring method {method!r}; use one of {METHODS}")


def score_rfm(rfm_df: DataFrame, method: str = "clamped", buckets: int | None = None) -> DataFrame:
    """Adds r, f, m and rfm_sum to the rfm mart.

    - ``ntile``: five equal-sized tiles in sort order, ties broken by
      ``cust_uid``; 1 is best.
    - ``width_bucket``: 5 - floor(5k / n) with k the customers at least as
      good, ties included; 5 is best and the worst tie group scores 0.
    - ``clamped`` (default): 5 - min(floor(5k / n), 4), scores 1 to 5.

    The customer table is checkpointed first: every method reads it more
    than once.
    """
    scored = add_scores(cut_lineage(rfm_df), method, buckets)
    return scored.select(
        *RFM_COLUMNS, "r", "f", "m", (F.col("r") + F.col("f") + F.col("m")).alias("rfm_sum")
    )


def score_frequency_by_rule(rfm_df: DataFrame) -> DataFrame:
    """``f_rule`` from fixed order-count bands: NULL or 1 -> 1, 2 -> 3, 3-4 -> 4, else 5."""
    return rfm_df.select("cust_uid", "frequency", frequency_band("frequency").alias("f_rule"))


def rfm_segment_summary(scored: DataFrame) -> DataFrame:
    """Customers, monetary sum and customer share per (r, f, m) cell."""
    from retentio.functions.columns import RATE, ratio_rounded

    total = scored.agg(F.count(F.lit(1))).scalar()
    cells = scored.groupBy("r", "f", "m").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast(MONEY).alias("monetary_sum"),
    )
    return cells.select(
        "r",
        "f",
        "m",
        "customers",
        "monetary_sum",
        ratio_rounded(F.col("customers"), total, out=RATE).alias("customer_share"),
    )

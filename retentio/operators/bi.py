"""Revenue and BI marts over staged orders and order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.columns import MONEY, RATE, ratio_rounded
from retentio.operators.ranking import attach_ranks
from retentio.session import cut_lineage

UNKNOWN_STATE = "UNK"
WIDE = T.DecimalType(38, 6)


def decimal_ratio(num: Column, den: Column, out=RATE) -> Column:
    """num / den for decimal amounts, rounded once half away from zero to 6 places."""
    return F.round(F.try_divide(num.cast(WIDE), den.cast(WIDE)), 6).cast(out)


def _money_sum(c: str | Column) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(x), F.lit(0)).cast(MONEY)


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Rows and GMV (NULL as 0) per purchase date; days without orders are absent."""
    return orders.groupBy(F.to_date("order_ts").alias("d")).agg(
        F.count(F.lit(1)).cast("int").alias("orders"), _money_sum("gmv").alias("gmv")
    )


def customer_day_value(orders: DataFrame) -> DataFrame:
    """GMV per (customer, purchase date) with NULL as 0: the pre-aggregate of the rolling value."""
    return orders.groupBy("cust_uid", F.to_date("order_ts").alias("as_of_date")).agg(
        F.coalesce(F.sum("gmv"), F.lit(0)).alias("day_value")
    )


def rolling_value(day_values: DataFrame, days: int = 90) -> DataFrame:
    """Sum of a customer's day values over (day - days, day], divided by ``days``.

    A RANGE frame over the day number, partitioned by customer. After the
    customer-day pre-aggregate a partition holds at most one row per calendar
    day, so even the largest customer is a bounded sort.
    """
    w = (
        Window.partitionBy("cust_uid")
        .orderBy(F.unix_date("as_of_date"))
        .rangeBetween(-(days - 1), 0)
    )
    total = F.sum("day_value").over(w)
    return day_values.select(
        "cust_uid",
        "as_of_date",
        F.round(F.try_divide(total.cast(WIDE), F.lit(days).cast(T.DecimalType(20, 0))), 6)
        .cast(MONEY)
        .alias("clv_90d"),
    )


def clv_proxy(orders: DataFrame, days: int = 90) -> DataFrame:
    """Rolling ``days``-day customer value per customer and order day."""
    return rolling_value(customer_day_value(orders), days)


def daily_kpi_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum("gmv"), F.lit(0)).alias("_gmv"),
        F.sum("ontime_flag").alias("_ontime"),
        F.sum("review_score").alias("_rev_sum"),
        F.count("review_score").alias("_rev_n"),
        F.count_if(F.coalesce("any_heavy_bulky", F.lit(False))).alias("_heavy"),
    ]


def daily_kpi_columns() -> list[Column]:
    rows = F.col("_rows")
    return [
        F.col("_rows").cast("int").alias("orders"),
        F.col("_gmv").cast(MONEY).alias("gmv"),
        ratio_rounded(F.col("_ontime"), rows, out=RATE).alias("ontime_rate"),
        ratio_rounded(rows - F.col("_ontime"), rows, out=RATE).alias("late_rate"),
        ratio_rounded(F.col("_rev_sum"), F.col("_rev_n"), out=RATE).alias("avg_review"),
        ratio_rounded(F.col("_heavy"), rows, out=RATE).alias("heavy_bulky_share"),
    ]


def daily_kpis(orders: DataFrame) -> DataFrame:
    """Per purchase date: orders, GMV, on-time and late rates, mean review, heavy share.

    The late rate is 1 minus the unrounded on-time rate, i.e. late rows over rows.
    """
    per_day = orders.groupBy(F.to_date("order_ts").alias("d")).agg(*daily_kpi_aggs())
    return per_day.select("d", *daily_kpi_columns())


def line_order_pairs(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line joined to every order row of its order; lines without an order drop.

    Lines are the largest table, and both sides shuffle on ``order_id``; a
    repeated order row multiplies its lines, as an inner join does.
    """
    o = orders.select("order_id", "cust_state")
    return items.join(o, on="order_id", how="inner")


def seller_state_counts(pairs: DataFrame) -> DataFrame:
    """Pairs and line value per (seller, customer state): one pass over the joined lines.

    Map-side partial aggregation keeps a seller holding a tenth of all lines
    from landing in one task; the result has at most sellers x states rows.
    """
    piece = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    return pairs.groupBy("seller_id", "cust_state").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(piece).alias("value")
    )


def dominant_state(state_counts: DataFrame) -> DataFrame:
    """Per non-NULL seller, the state with the most pairs (ties: smallest state, NULL last).

    A winning NULL state is written ``UNK``. The window ranks at most one row
    per state for each seller.
    """
    w = Window.partitionBy("seller_id").orderBy(
        F.col("pairs").desc(), F.col("cust_state").asc_nulls_last()
    )
    top = (
        state_counts.filter(F.col("seller_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
    )
    return top.select(
        "seller_id",
        F.coalesce("cust_state", F.lit(UNKNOWN_STATE)).alias("state"),
        F.col("pairs").cast("bigint").alias("pairs"),
    )


def seller_dominant_state(pairs: DataFrame) -> DataFrame:
    """For each non-NULL seller, the customer state that received most of its order lines."""
    return dominant_state(seller_state_counts(pairs))


def seller_pareto(items: DataFrame, orders: DataFrame, buckets: int | None = None) -> DataFrame:
    """Seller GMV, rank by GMV (ties share, gaps follow), cumulative share and state.

    ``cumulative_share`` is the GMV of all sellers with at least this GMV,
    ties included, over the total; NULL when the total is 0. Lines with a
    NULL seller form one row with state ``UNK``. Lines are joined to orders
    once; GMV and dominant state both come from the (seller, state) table.
    """
    counts = cut_lineage(seller_state_counts(line_order_pairs(items, orders)))
    sellers = counts.groupBy("seller_id").agg(F.sum("value").cast(MONEY).alias("gmv"))
    ranked = attach_ranks(
        sellers, "gmv", descending=True, weights={"g": F.col("gmv")}, buckets=buckets, prefix="_"
    )
    states = dominant_state(counts)
    out = ranked.join(states.select("seller_id", "state"), on="seller_id", how="left")
    return out.select(
        "seller_id",
        F.coalesce("state", F.lit(UNKNOWN_STATE)).alias("state"),
        "gmv",
        (F.col("_lt") + 1).cast("int").alias("rank"),
        decimal_ratio(F.col("_wle_g"), F.col("_wn_g")).alias("cumulative_share"),
    )


def geo_state(orders: DataFrame, pareto: DataFrame) -> DataFrame:
    """Per state: customer, seller and GMV shares and the desert index.

    Customers are distinct per state, so one who ordered to two states counts
    in both (and twice in the denominator). Sellers are placed by the Pareto
    mart's state. desert_index = customer share - seller share, computed
    exactly before rounding. States from all three sides; NULL is a state.
    """
    cust = orders.groupBy(F.col("cust_state").alias("state")).agg(
        F.count_distinct("cust_uid").alias("_cust"), F.coalesce(F.sum("gmv"), F.lit(0)).alias("_gmv")
    )
    sell = pareto.groupBy("state").agg(F.count(F.lit(1)).alias("_sell"))
    joined = cust.join(sell, cust["state"].eqNullSafe(sell["state"]), "full_outer").select(
        F.coalesce(cust["state"], sell["state"]).alias("state"),
        F.coalesce("_cust", F.lit(0)).alias("_cust"),
        F.coalesce("_gmv", F.lit(0)).alias("_gmv"),
        F.coalesce("_sell", F.lit(0)).alias("_sell"),
    )
    whole = Window.partitionBy()
    # At most one row per state: a small table, so the totals are a global window.
    totals = joined.select(
        "*",
        F.sum("_cust").over(whole).alias("_tc"),
        F.sum("_gmv").over(whole).alias("_tg"),
        F.sum("_sell").over(whole).alias("_ts"),
    )
    desert_num = F.col("_cust") * F.col("_ts") - F.col("_sell") * F.col("_tc")
    return totals.select(
        "state",
        ratio_rounded(F.col("_cust"), F.col("_tc"), out=RATE).alias("cust_share"),
        ratio_rounded(F.col("_sell"), F.col("_ts"), out=RATE).alias("seller_share"),
        decimal_ratio(F.col("_gmv"), F.col("_tg")).alias("gmv_share"),
        ratio_rounded(desert_num, F.col("_tc") * F.col("_ts"), out=RATE).alias("desert_index"),
    )


def review_distribution(orders: DataFrame) -> DataFrame:
    """Rows per (on-time flag, review rounded half up with NULL as 0) over all rows."""
    score = F.coalesce(F.round("review_score", 0), F.lit(0)).cast("int")
    cells = orders.groupBy(F.col("ontime_flag").cast("int").alias("ontime_flag"), score.alias("review_score")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    total = orders.agg(F.count(F.lit(1))).scalar()
    return cells.select(
        "ontime_flag",
        "review_score",
        F.col("_n").cast("int").alias("n"),
        ratio_rounded(F.col("_n"), total, out=RATE).alias("pct"),
    )


def customer_profile(scored: DataFrame, snapshot: DataFrame, predictions: DataFrame | None = None) -> DataFrame:
    """Every scored customer with snapshot-time AOV, on-time rate, heavy share and churn probability.

    Each value is NULL when the customer is absent from that input; repeated
    predictions keep the highest probability.
    """
    snap = snapshot.select(
        "cust_uid",
        F.col("avg_order_value").alias("aov"),
        "ontime_rate",
        "heavy_bulky_share",
    )
    out = scored.select("cust_uid", "r", "f", "m", "rfm_sum").join(snap, "cust_uid", "left")
    if predictions is not None:
        best = predictions.groupBy("cust_uid").agg(F.max("churn_prob").alias("churn_prob"))
        out = out.join(best, "cust_uid", "left")
    else:
        out = out.withColumn("churn_prob", F.lit(None).cast("double"))
    return out.select(
        "cust_uid", "r", "f", "m", "rfm_sum", "aov", "ontime_rate", "heavy_bulky_share", "churn_prob"
    )

"""Customer journeys: cohorts that return, moves between segments, and waits until the next order.

Each operator takes staged orders and first reduces them to customer-days or
customer-orders, so that repeated order rows and long histories cost little later on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.columns import MONEY, RATE, clamped_score, frequency_band, ratio_rounded


def _months_from(start: Column, end: Column) -> Column:
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """For each month of first purchases and each month since: who bought again, and for how much.

    Every cohort has a row for each month up to the latest purchase, also without orders.
    """
    month = F.trunc("order_ts", "month")
    firsts = orders.groupBy(F.col("cust_uid").alias("of")).agg(F.min(month).alias("cohort_month"))
    bought = (
        orders.select("cust_uid", "order_id", "gmv", month.alias("month"))
        .join(firsts, F.col("cust_uid") == F.col("of"))
        .groupBy("cohort_month", _months_from(F.col("cohort_month"), F.col("month")).alias("month_no"))
        .agg(
            F.count_distinct("cust_uid").alias("active"),
            F.count_distinct("order_id").alias("orders"),
            F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY).alias("gmv"),
        )
    )
    # From here on there is a row for each pair of months.
    last = orders.agg(F.max(month).alias("last"))
    sizes = firsts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    grid = sizes.join(F.broadcast(last)).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), _months_from(F.col("cohort_month"), F.col("last")))).alias("month_no")
    )
    active = F.coalesce("active", F.lit(0))
    return grid.join(bought, ["cohort_month", "month_no"], "left").select(
        "cohort_month",
        "month_no",
        "cohort_size",
        active.alias("active"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("gmv", F.lit(0).cast(MONEY)).alias("gmv"),
        ratio_rounded(active, F.col("cohort_size"), out=RATE).alias("retention_rate"),
    )


def segment_migration(orders: DataFrame) -> DataFrame:
    """How many customers move between recency and frequency segments from one month end to the next.

    A customer's state at a month end is the date of the latest purchase and the number
    of orders so far. It changes only in months with purchases, so states are written
    once for each of those and then last until the next.
    """
    day = F.to_date("order_ts")
    days = orders.select("cust_uid", "order_id", day.alias("day")).distinct()
    new = F.col("day") == F.min("day").over(Window.partitionBy("cust_uid", "order_id"))
    months = (
        days.withColumn("new", new)
        .groupBy("cust_uid", F.last_day("day").alias("month_end"))
        .agg(F.max("day").alias("last"), F.count_if("new").alias("added"))
    )
    by_month = Window.partitionBy("cust_uid").orderBy("month_end")
    states = months.withColumn("band", frequency_band(F.sum("added").over(by_month)))
    latest = orders.agg(F.max(day).alias("latest"))
    # The last month end that isn't after the latest purchase.
    final = F.when(F.last_day("latest") == F.col("latest"), F.col("latest")).otherwise(F.date_sub(F.trunc("latest", "month"), 1))
    lasting = (
        states.select(
            "*",
            F.lag("last").over(by_month).alias("last_before"),
            F.lag("band").over(by_month).alias("band_before"),
            F.lead("month_end").over(by_month).alias("next_change"),
        )
        .join(F.broadcast(latest.select(final.alias("final"))))
        .withColumn("until", F.coalesce(F.date_sub(F.trunc("next_change", "month"), 1), "final"))
        .where("month_end <= final")
    )
    ends = F.transform(F.sequence(F.trunc("month_end", "month"), F.col("until"), F.expr("INTERVAL 1 MONTH")), F.last_day)
    moved = lasting.select("*", F.explode(ends).alias("at")).withColumn("changed", F.col("at") == F.col("month_end"))
    # One row for each month end and pair of states; customers are only counted from here on.
    moves = moved.groupBy(
        "at",
        F.when(F.col("changed"), F.col("last_before")).otherwise(F.col("last")).alias("from_last"),
        F.when(F.col("changed"), F.col("band_before")).otherwise(F.col("band")).alias("from_f"),
        F.col("last").alias("to_last"),
        F.col("band").alias("to_f"),
    ).agg(F.count("*").alias("customers"))
    held = moves.groupBy("at", "to_last").agg(F.sum("customers").alias("n"))
    as_recent = F.sum("n").over(Window.partitionBy("at").orderBy(F.desc("to_last")))
    scores = held.select("at", "to_last", clamped_score(as_recent, F.sum("n").over(Window.partitionBy("at"))).alias("r"))
    to, before = scores.toDF("at", "to_last", "to_r"), scores.toDF("at_before", "from_last", "from_r")
    return (
        moves.withColumn("at_before", F.date_sub(F.trunc("at", "month"), 1))
        .join(to, ["at", "to_last"])
        .join(before, ["at_before", "from_last"], "left")
        .groupBy(F.col("at").alias("month_end"), "from_r", "from_f", "to_r", "to_f")
        .agg(F.sum("customers").alias("customers"))
    )


def time_to_next_order(orders: DataFrame) -> DataFrame:
    """Waits until the next order after an on-time or a late one, as a survival curve.

    The last order of each customer waits, unfinished, until the latest purchase of all.
    ``waiting_share`` is the estimated share of waits that are longer than ``day``.
    """
    placed = orders.groupBy("cust_uid", "order_id").agg(F.min("order_ts").alias("at"), F.max("ontime_flag").alias("ontime_flag"))
    latest = orders.agg(F.max(F.to_date("order_ts")).alias("latest"))
    following = F.lead("at").over(Window.partitionBy("cust_uid").orderBy("at", "order_id"))
    waits = (
        placed.withColumn("next", following)
        .join(F.broadcast(latest))
        .groupBy("ontime_flag", F.date_diff(F.coalesce(F.to_date("next"), "latest"), F.to_date("at")).alias("day"))
        .agg(F.count("next").alias("returned"), F.count_if(F.col("next").isNull()).alias("unfinished"))
    )
    # At most two rows for each day of the calendar.
    longer = Window.partitionBy("ontime_flag").orderBy(F.desc("day"))
    shorter = Window.partitionBy("ontime_flag").orderBy("day")
    curve = waits.withColumn("at_risk", F.sum(F.col("returned") + F.col("unfinished")).over(longer))
    return curve.select(
        "ontime_flag",
        "day",
        "at_risk",
        "returned",
        "unfinished",
        F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter).alias("waiting_share"),
    )

"""Data-quality operators: merging repeated order rows, reconciling totals, orphans, flag audits."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.columns import MONEY, heavy_bulky_rule
from retentio.session import cut_lineage

FEW_KEYS = 300_000  # sent to every task; more are joined by a shuffle


def _current_version_key(columns: list[str]):
    """Sort key of an order version: delivered first, later delivery, reviewed, then content.

    Struct comparison is field by field with NULL lowest, so ``max`` of this
    struct picks the current row deterministically.
    """
    return F.struct(
        F.col("order_delivered_customer_date").isNotNull().alias("_k1"),
        F.col("order_delivered_customer_date").alias("_k2"),
        F.col("review_score").isNotNull().alias("_k3"),
        F.struct(*columns).alias("_row"),
    )


def dedupe_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One current row per order_id, plus the superseded versions.

    Returns ``(merged, superseded)``. ``merged`` has every input column and
    ``versions`` (distinct rows of the order) and ``repeats`` (all rows).
    ``superseded`` holds each distinct non-current version once. One
    aggregation per output, keyed by order_id; versions of one order are few,
    so no group is large.
    """
    cols = orders.columns
    grouped = orders.groupBy("order_id").agg(
        F.max(_current_version_key(cols)).alias("_best"),
        F.count_distinct(F.struct(*cols)).alias("versions"),
        F.count(F.lit(1)).alias("repeats"),
    )
    merged = grouped.select(
        *[F.col(f"_best._row.{c}").alias(c) for c in cols], "versions", "repeats"
    )
    distinct_rows = orders.distinct()
    current = merged.select(*cols)
    superseded = distinct_rows.join(
        current, on=[distinct_rows[c].eqNullSafe(current[c]) for c in cols], how="left_anti"
    )
    return merged, superseded


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order_id in either table: stored GMV against the sum of its lines, with a status.

    Status: ``no_order`` (lines only), ``no_lines`` (order only), ``conflict``
    (order rows disagree on gmv), ``match`` or ``mismatch``.
    """
    o = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("gmv").alias("_nonnull"),
        F.min("gmv").alias("_gmin"),
        F.max("gmv").alias("_gmax"),
    )
    piece = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    li = items.groupBy("order_id").agg(
        F.sum(piece).cast(MONEY).alias("lines_gmv"), F.count(F.lit(1)).alias("line_rows")
    )
    j = o.join(li, on="order_id", how="full_outer")
    agree = (F.col("_nonnull") == 0) | (
        (F.col("_nonnull") == F.col("_rows")) & (F.col("_gmin") == F.col("_gmax"))
    )
    order_gmv = F.when(agree, F.col("_gmin")).cast(MONEY)
    status = (
        F.when(F.col("_rows").isNull(), F.lit("no_order"))
        .when(F.col("line_rows").isNull(), F.lit("no_lines"))
        .when(~agree, F.lit("conflict"))
        .when(F.col("_gmin").isNotNull() & (F.col("_gmin") == F.col("lines_gmv")), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        "order_id",
        order_gmv.alias("order_gmv"),
        "lines_gmv",
        F.coalesce("line_rows", F.lit(0)).cast("bigint").alias("line_rows"),
        status.alias("status"),
    )


def orphan_order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose order_id matches no order row: lines, distinct sellers and value per order."""
    orphans = items.join(orders.select("order_id"), on="order_id", how="left_anti")
    piece = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    return orphans.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("seller_id").alias("sellers"),
        F.coalesce(F.sum(piece), F.lit(0)).cast(MONEY).alias("value"),
    )


def heavy_bulky_flag_audit(products: DataFrame) -> DataFrame:
    """Supplied heavy-or-bulky flag against the weight and size rule, per product."""
    derived = heavy_bulky_rule(
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"
    )
    supplied = F.when(F.col("is_heavy_bulky").isNull(), F.lit(None)).otherwise(
        F.col("is_heavy_bulky").cast("int")
    )
    return products.select(
        "product_id",
        supplied.cast("int").alias("supplied"),
        derived.alias("derived"),
        (supplied == derived).alias("agrees"),
    )


def _impossible(table: DataFrame) -> Column:
    """A negative amount, a review score outside 1 to 5, or a delivery before the purchase; NULL passes."""
    bad = [F.col(f.name) < 0 for f in table.schema if isinstance(f.dataType, T.DecimalType)]
    if "review_score" in table.columns:
        bad.append(~F.col("review_score").between(1, 5))
    if "order_delivered_customer_date" in table.columns:
        bad.append(F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"))
    return reduce(or_, [F.coalesce(b, F.lit(False)) for b in bad])


def _rows_of(table: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``table`` that have one of ``keys``, NULL equal to NULL.

    Few keys go to the table's tasks, so that its rows stay where they are.
    """
    wanted = cut_lineage(keys.toDF(*[f"_{c}" for c in keys.columns]))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys.columns]
    return table.join(F.broadcast(wanted) if wanted.count() <= FEW_KEYS else wanted, same, "left_semi")


def _repeated(rows: DataFrame, key: list[str]) -> DataFrame:
    """The keys that more than one of ``rows`` has."""
    return rows.groupBy(*key).agg(F.count("*").alias("_rows")).where("_rows > 1").select(*key)


def failing_rows(table: DataFrame, key: list[str], parents: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """The rows that fail a check: check_name, ``rows`` (how many it stands for) and ``row`` as JSON.

    repeated_row: copies of a row beyond its first. repeated_key: different rows of one
    key, each once. bad_value: see ``_impossible``. ``parents`` maps further checks to a
    column and the table of values that it must be in. Only keys are compared across the
    table; whole rows move if they fail or share their key. Equal rows travel as one with
    their number, so a row repeated millions of times loads no task.
    """
    columns = table.columns

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*columns).agg(F.count("*").alias("_copies"))

    rows = cut_lineage(counted(_rows_of(table, _repeated(table, key))))
    found = {
        "repeated_row": (rows.where("_copies > 1"), F.col("_copies") - 1),
        "repeated_key": (_rows_of(rows, _repeated(rows, key)), F.lit(1).cast("long")),
        "bad_value": (counted(table.where(_impossible(table))), F.col("_copies")),
    }
    for name, (column, values) in parents.items():
        known = values.select(F.col(column).alias("_known"))
        unknown = table.select(column).distinct().join(known, F.col(column) == F.col("_known"), "left_anti")
        found[name] = (counted(_rows_of(table, unknown)), F.col("_copies"))
    parts = [
        part.select(F.lit(name).alias("check_name"), weight.alias("rows"), F.to_json(F.struct(*columns)).alias("row"))
        for name, (part, weight) in found.items()
    ]
    return reduce(DataFrame.union, parts)

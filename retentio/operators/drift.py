"""How far today's customers have moved from those that a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.columns import finite_or_zero
from retentio.operators.ranking import value_stats


def _cells(df: DataFrame, columns: Sequence[str], training: bool) -> DataFrame:
    """One row per customer and column: feature, value and whether it was missing."""

    def cell(name: str) -> Column:
        number = F.col(name).cast("double")
        missing = number.isNull() | F.isnan(number) | (F.abs(number) == float("inf"))
        return F.struct(
            F.lit(name).alias("feature"), finite_or_zero(F.col(name)).alias("value"), missing.cast("long").alias("missing")
        )

    cells = df.select(F.explode(F.array(*[cell(c) for c in columns])).alias("cell"))
    return cells.select("cell.*", F.lit(int(training)).cast("long").alias("training"))


def feature_drift(train: DataFrame, current: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: means, shares of missing values and the largest gap.

    ``max_gap`` is the greatest difference between the two tables' shares of
    customers at or below any one value (the two-sample Kolmogorov-Smirnov
    distance), so scaling a column in both tables leaves it as it is. NULL, NaN and
    infinite values count as missing and then as 0. If a table is empty, its mean
    and share and the gap are NULL; if both are, there are no rows.
    """
    rows = _cells(train, columns, True).unionAll(_cells(current, columns, False))
    is_train, is_current = F.col("training"), 1 - F.col("training")
    stats = value_stats(
        rows,
        "value",
        partition_by=["feature"],
        weights={
            "train": is_train,
            "current": is_current,
            "train_missing": is_train * F.col("missing"),
            "current_missing": is_current * F.col("missing"),
        },
    )

    def share(part: str, whole: str) -> Column:
        return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))

    def mean(table: str) -> Column:
        return F.try_divide(F.sum(F.col("_s") * F.col(f"_w_{table}")), F.sum(f"_w_{table}"))

    def missing(table: str) -> Column:
        return F.max(share(f"_wn_{table}_missing", f"_wn_{table}"))

    gap = F.abs(share("_wle_train", "_wn_train") - share("_wle_current", "_wn_current"))
    return stats.groupBy("feature").agg(
        mean("train").alias("train_mean"),
        mean("current").alias("current_mean"),
        missing("train").alias("train_missing"),
        missing("current").alias("current_missing"),
        F.max(gap).alias("max_gap"),
    )

"""The distributed ranking helpers against plain single-partition windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retentio.operators.ranking import attach_positions, attach_ranks, attach_ranks_many, value_stats


@pytest.fixture(scope="module")
def table(spark):
    # Made-up values: a heavy tie (value 1 for most rows), NULLs, negatives and repeats.
    rows = [(f"k{i:04d}", 1 if i % 3 else (i % 17) - 5, float(i % 7)) for i in range(600)]
    rows += [(f"n{i}", None, 1.0) for i in range(5)]
    return spark.createDataFrame(rows, "key string, v int, w double")


def _window_counts(df, descending):
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    frame = Window.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        r["key"]: (r["le"], r["wle"])
        for r in df.select("key", F.count(F.lit(1)).over(frame).alias("le"), F.sum("w").over(frame).alias("wle")).collect()
    }


@pytest.mark.parametrize("buckets", [2, 3, 16, 64])
@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("parts", [1, 7])
def test_attach_ranks_matches_window(table, buckets, descending, parts):
    df = table.repartition(parts)
    got = attach_ranks(df, "v", descending=descending, weights={"w": F.col("w")}, buckets=buckets)
    ref = _window_counts(table.filter(F.col("v").isNotNull()), descending)
    rows = {r["key"]: r for r in got.collect()}
    n = table.count()
    for k, (le, wle) in ref.items():
        assert rows[k]["le"] == le
        assert rows[k]["wle_w"] == pytest.approx(wle)
        assert rows[k]["n"] == n
    nulls = [r for r in rows.values() if r["key"].startswith("n")]
    assert all(r["le"] == n and r["lt"] == n - 5 for r in nulls)


def test_partitioned_ranks(table):
    df = table.withColumn("g", F.col("key").substr(-1, 1))
    got = attach_ranks(df, "w", partition_by=["g"], buckets=4)
    frame = Window.partitionBy("g").orderBy("w").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ref = {r["key"]: r["le"] for r in df.select("key", F.count(F.lit(1)).over(frame).alias("le")).collect()}
    assert {r["key"]: r["le"] for r in got.collect()} == ref


def test_value_stats_counts(table):
    stats = value_stats(table.filter(F.col("v").isNotNull()), "v", buckets=3)
    rows = stats.orderBy("_s").collect()
    assert rows[-1]["_le"] == rows[-1]["_n"]
    assert all(a["_le"] + b["_c"] == b["_le"] for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("parts", [1, 5])
def test_positions_match_row_number(table, parts):
    df = table.repartition(parts)
    got = attach_positions(df, [F.col("v").desc_nulls_last(), F.col("key").asc()], prefix="p_")
    ref = table.select(
        "key", (F.row_number().over(Window.orderBy(F.col("v").desc_nulls_last(), "key")) - 1).alias("pos")
    )
    assert {r["key"]: r["p_pos"] for r in got.collect()} == {r["key"]: r["pos"] for r in ref.collect()}


def test_positions_within_groups(table):
    df = table.withColumn("g", (F.col("w") > 3).cast("int"))
    got = attach_positions(df, [F.col("key").asc()], partition_by=["g"], prefix="p_")
    ref = df.select("key", (F.row_number().over(Window.partitionBy("g").orderBy("key")) - 1).alias("pos"))
    assert {r["key"]: r["p_pos"] for r in got.collect()} == {r["key"]: r["pos"] for r in ref.collect()}


@pytest.mark.parametrize("buckets", [2, 16])
def test_many_measures_match_single(table, buckets):
    df = table.withColumn("d", F.col("w") / 3)
    specs = [("a_", "v", False), ("b_", "w", True), ("c_", "d", True)]
    many = {r["key"]: r for r in attach_ranks_many(df, specs, key="key", buckets=buckets).collect()}
    for prefix, col, desc in specs:
        one = {r["key"]: r for r in attach_ranks(df, col, descending=desc, buckets=buckets, prefix=prefix).collect()}
        for k, r in one.items():
            assert (many[k][f"{prefix}le"], many[k][f"{prefix}lt"], many[k][f"{prefix}n"]) == (
                r[f"{prefix}le"],
                r[f"{prefix}lt"],
                r[f"{prefix}n"],
            )


def test_many_measures_with_many_buckets(table):
    specs = [("a_", "v", False), ("b_", "w", True)]
    many = {r["key"]: r for r in attach_ranks_many(table, specs, key="key", buckets=600).collect()}
    few = {r["key"]: r for r in attach_ranks_many(table, specs, key="key", buckets=4).collect()}
    assert many == few


@pytest.mark.parametrize("buckets", [1, 8, 400])
def test_nan_comes_before_null(spark, buckets):
    # Made-up values, with both zeros and both infinities.
    values = [float(i % 300) for i in range(298)] + [-0.0, 0.0, float("inf"), float("-inf"), float("nan"), float("nan"), None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "key int, v double")
    frame = Window.orderBy(F.col("v").asc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = {r["key"]: r["le"] for r in df.select("key", F.count(F.lit(1)).over(frame).alias("le")).collect()}
    assert {r["key"]: r["le"] for r in attach_ranks(df, "v", buckets=buckets).collect()} == want
    many = attach_ranks_many(df, [("m_", "v", False)], key="key", buckets=buckets)
    assert {r["key"]: r["m_le"] for r in many.collect()} == want


def test_equal_values_skip_the_window(spark):
    # Made-up table: 97 of 100 rows hold the same value.
    df = spark.range(20000).select("id", F.when(F.col("id") % 100 < 97, 1).otherwise(F.col("id")).alias("v"))
    ranked = attach_ranks(df, "v", buckets=16)
    frame = Window.orderBy("v").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = {r["id"]: r["le"] for r in df.select("id", F.count(F.lit(1)).over(frame).alias("le")).collect()}
    assert {r["id"]: r["le"] for r in ranked.collect()} == want
    # Rows that no shuffle has moved stay in the input's order and partitions.
    by_input = {r["id"]: r["p"] for r in df.select("id", F.spark_partition_id().alias("p")).collect()}
    alike = ranked.where("v = 1").select("id", F.spark_partition_id().alias("p")).collect()
    assert sum(by_input[r["id"]] == r["p"] for r in alike) >= 19400


@pytest.mark.parametrize("n", [7, 203, 1000])
def test_ntile_scores_match_window_ntile(spark, n):
    from decimal import Decimal

    from retentio.operators.rfm import add_scores

    # Made-up customers: most share recency and frequency, so ties straddle tile boundaries.
    rows = [(f"c{(i * 7919) % 100000:05d}", i % 3, 1 if i % 5 else 2 + i % 4, Decimal(i % 11)) for i in range(n)]
    df = spark.createDataFrame(rows, "cust_uid string, recency_days int, frequency int, monetary decimal(18,6)")
    got = {r["cust_uid"]: (r["r"], r["f"], r["m"]) for r in add_scores(df, "ntile", buckets=3).collect()}
    ref = df.select(
        "cust_uid",
        F.ntile(5).over(Window.orderBy(F.col("recency_days").asc(), "cust_uid")).alias("r"),
        F.ntile(5).over(Window.orderBy(F.col("frequency").desc(), "cust_uid")).alias("f"),
        F.ntile(5).over(Window.orderBy(F.col("monetary").desc(), "cust_uid")).alias("m"),
    )
    assert got == {r["cust_uid"]: (r["r"], r["f"], r["m"]) for r in ref.collect()}

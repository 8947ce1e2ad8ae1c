"""Exact global ranks, cumulative counts and row positions without one partition.

A window with ``orderBy`` but no ``partitionBy`` moves every row into a single
task. That is fine for a few thousand rows and fatal for a customer table, so
the scoring operators (RFM quintiles and buckets, seller Pareto, stratified
split, ROC AUC, offer targeting) use a prefix-sum scheme instead:

1. Place every value in an order-preserving bucket whose boundaries are
   approximate quantiles (one small list on the driver). Boundaries only
   balance the work; results are exact whatever they are. Each quantile cut
   value gets a bucket of its own, so a value shared by a third of all rows
   is alone in its bucket.
2. Sum the rows (and any weights) per bucket: a few rows per shuffle
   partition. Turn the sums into exclusive offsets and broadcast them.
3. Inside each bucket a RANGE window counts the rows up to the current
   value; plus the bucket offset this is the number of rows at least as
   good, ties included. Rows of single-value buckets skip the window and its
   shuffle: their count is the offset plus the bucket total.

``attach_ranks`` and ``attach_ranks_many`` apply this to rows;
``value_stats`` applies it to one row per distinct value, for consumers that
aggregate per value (ROC AUC). Row positions (a strict order with a
tie-break, as NTILE, top-k and the stratified split need) come from a
distributed global sort instead; see ``attach_positions``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.session import cut_lineage


def _default_buckets(df: DataFrame) -> int:
    """About four buckets per shuffle partition, 16 at least."""
    return max(16, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def quantile_splits(df: DataFrame, values: dict[str, Column], buckets: int) -> dict[str, list[float]]:
    """Bucket boundaries for several numeric expressions in one pass over ``df``.

    Returns Bucketizer splits (strictly increasing, open at both ends) per
    name: at most ``buckets`` buckets each, from approximate quantiles.
    """
    names = list(values)
    if buckets <= 1 or not names:
        return {k: [float("-inf"), float("inf")] for k in names}
    probe = df.select(*[values[k].cast("double").alias(f"__q{i}") for i, k in enumerate(names)])
    probs = [i / buckets for i in range(1, buckets)]
    cuts = probe.approxQuantile([f"__q{i}" for i in range(len(names))], probs, 1.0 / (4 * buckets))
    out = {}
    for k, cs in zip(names, cuts):
        # Adding 0.0 turns -0.0 into 0.0, its equal.
        inner = sorted({c + 0.0 for c in (cs or []) if c == c and abs(c) != float("inf")})
        out[k] = [float("-inf")] + inner + [float("inf")]
    return out


def _bucketize(df: DataFrame, values: Sequence[str], out: Sequence[str], splits: Sequence[list[float]]) -> DataFrame:
    """Adds the bucket of each numeric column of ``values`` under its splits.

    NaN has a bucket of its own after all numbers, and NULL one after that. The
    search is binary, so the expression stays small however many buckets there are.
    """
    # Adding 0.0 turns -0.0 into 0.0, its equal.
    numbers = [(F.coalesce(F.col(v).cast("double"), F.lit(0.0)) + F.lit(0.0)).alias(f"__in{i}") for i, v in enumerate(values)]
    binned = Bucketizer(
        splitsArray=[sp if len(sp) > 2 else [sp[0], 0.0, sp[-1]] for sp in splits],
        inputCols=[f"__in{i}" for i in range(len(values))],
        outputCols=[f"__bin{i}" for i in range(len(values))],
        handleInvalid="keep",
    ).transform(df.select("*", *numbers))
    return binned.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(F.col(v).isNull(), F.lit(len(sp) + 1)).otherwise(F.col(f"__bin{i}").cast("int")).alias(o)
            for i, (v, o, sp) in enumerate(zip(values, out, splits))
        ],
    )


def value_stats(
    df: DataFrame,
    value: str | Column,
    *,
    descending: bool = False,
    partition_by: Sequence[str] = (),
    weights: dict[str, Column] | None = None,
    buckets: int | None = None,
    splits: list[float] | None = None,
) -> DataFrame:
    """One row per (partition, distinct sort value) with exact cumulative counts.

    Columns: the partition columns, ``_s`` (the sort value, negated when
    ``descending`` so that smaller is always better), ``_c`` (rows with this
    value), ``_le`` (rows whose value is as good or better, ties included),
    ``_lt`` (strictly better) and ``_n`` (rows in the partition). For every
    ``name -> weight`` in ``weights`` it adds ``_w_name`` (weight at this
    value), ``_wle_name`` (weight as good or better) and ``_wn_name`` (total).

    NULL sort values are a single group ranked after all others.
    """
    weights = weights or {}
    pb = list(partition_by)
    v = value if isinstance(value, Column) else F.col(value)
    s = -v if descending else v
    base = df.select(*pb, s.alias("_s"), *[w.alias(f"_w_{k}") for k, w in weights.items()])
    aggs = [F.count(F.lit(1)).alias("_c")] + [
        F.sum(f"_w_{k}").alias(f"_w_{k}") for k in weights
    ]
    # Read for the boundaries, the bucket totals and the result.
    vc = cut_lineage(base.groupBy(*pb, "_s").agg(*aggs))
    if splits is None:
        nb = buckets if buckets is not None else _default_buckets(df)
        splits = quantile_splits(vc, {"_s": F.col("_s")}, nb)["_s"]
    vc = _bucketize(vc, ["_s"], ["_b"], [splits])

    # Per-bucket totals: a few rows per shuffle partition in each group.
    tot_aggs = [F.sum("_c").alias("_bc")] + [F.sum(f"_w_{k}").alias(f"_bw_{k}") for k in weights]
    bt = vc.groupBy(*pb, "_b").agg(*tot_aggs)
    ordered = Window.partitionBy(*pb).orderBy("_b")
    whole = Window.partitionBy(*pb)
    offs = bt.select(
        *pb,
        "_b",
        (F.sum("_bc").over(ordered) - F.col("_bc")).alias("_off"),
        F.sum("_bc").over(whole).alias("_n"),
        *[
            (F.sum(f"_bw_{k}").over(ordered) - F.col(f"_bw_{k}")).alias(f"_woff_{k}")
            for k in weights
        ],
        *[F.sum(f"_bw_{k}").over(whole).alias(f"_wn_{k}") for k in weights],
    )
    within = Window.partitionBy(*pb, "_b").orderBy(F.col("_s").asc_nulls_last())
    # The number of groups has no bound, so only ungrouped offsets are always broadcast.
    joined = vc.join(offs if pb else F.broadcast(offs), on=[*pb, "_b"], how="inner")
    out = joined.select(
        *pb,
        "_s",
        "_c",
        (F.col("_off") + F.sum("_c").over(within)).alias("_le"),
        "_n",
        *[F.col(f"_w_{k}") for k in weights],
        *[(F.col(f"_woff_{k}") + F.sum(f"_w_{k}").over(within)).alias(f"_wle_{k}") for k in weights],
        *[F.col(f"_wn_{k}") for k in weights],
    )
    return out.withColumn("_lt", F.col("_le") - F.col("_c"))


def _isolating_splits(splits: list[float]) -> list[float]:
    """Add the next double above every inner cut so each cut value is a bucket of its own.

    A value holding more than 1/buckets of the rows always appears among the
    quantile cuts, so after this it sits alone in a bucket and needs no sort.
    """
    inner = [c for c in splits if abs(c) != float("inf")]
    extra = {math.nextafter(c, float("inf")) for c in inner}
    return [float("-inf")] + sorted(set(inner) | extra) + [float("inf")]


def attach_ranks(
    df: DataFrame,
    value: str | Column,
    *,
    descending: bool = False,
    partition_by: Sequence[str] = (),
    weights: dict[str, Column] | None = None,
    buckets: int | None = None,
    splits: list[float] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Adds ``{prefix}le``, ``{prefix}lt`` and ``{prefix}n`` to every row.

    ``le`` counts the rows of the same ``partition_by`` group whose sort value
    is as good or better (ties included), ``lt`` those strictly better, ``n``
    the rows of the group. With ``weights`` it also adds ``{prefix}wle_<name>``
    and ``{prefix}wn_<name>``, the same sums of each weight.

    Rows are bucketed by value; bucket totals (one small table) become
    broadcast offsets, and a RANGE window inside each bucket counts the rows
    up to the current value. Every quantile cut value is a bucket of its own,
    so a huge tie group (one-time buyers) is neither shuffled nor sorted: its
    count is the bucket offset plus the bucket total.
    """
    weights = weights or {}
    pb = list(partition_by)
    v = value if isinstance(value, Column) else F.col(value)
    s = -v if descending else v
    if splits is None:
        nb = buckets if buckets is not None else _default_buckets(df)
        splits = quantile_splits(df, {"_s": s}, nb)["_s"]
    splits = _isolating_splits(splits)
    rows = _bucketize(
        df.select("*", s.alias("__s"), *[w.alias(f"__w_{k}") for k, w in weights.items()]),
        ["__s"],
        ["__b"],
        [splits],
    )
    totals = rows.groupBy(*pb, "__b").agg(
        F.count(F.lit(1)).alias("__bc"),
        (F.min("__s").eqNullSafe(F.max("__s"))).alias("__one"),
        *[F.sum(f"__w_{k}").alias(f"__bw_{k}") for k in weights],
    )
    ordered = Window.partitionBy(*pb).orderBy("__b")
    whole = Window.partitionBy(*pb)
    offs = totals.select(
        *[F.col(c).alias(f"__pb_{c}") for c in pb],
        F.col("__b").alias("__ob"),
        "__bc",
        "__one",
        (F.sum("__bc").over(ordered) - F.col("__bc")).alias("__off"),
        F.sum("__bc").over(whole).alias("__n"),
        *[F.col(f"__bw_{k}") for k in weights],
        *[(F.sum(f"__bw_{k}").over(ordered) - F.col(f"__bw_{k}")).alias(f"__woff_{k}") for k in weights],
        *[F.sum(f"__bw_{k}").over(whole).alias(f"__wn_{k}") for k in weights],
    )
    cond = [F.col(c).eqNullSafe(F.col(f"__pb_{c}")) for c in pb] + [F.col("__b") == F.col("__ob")]
    # The number of groups has no bound, so only ungrouped offsets are always broadcast.
    placed = rows.join(offs if pb else F.broadcast(offs), on=cond, how="inner")
    within = (
        Window.partitionBy(*pb, "__b")
        .orderBy(F.col("__s").asc_nulls_last())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def ranked(part: DataFrame, upto: Column, ties: Column, weight_upto) -> DataFrame:
        extra = [
            (F.col("__off") + upto).alias(f"{prefix}le"),
            (F.col("__off") + upto - ties).alias(f"{prefix}lt"),
            F.col("__n").alias(f"{prefix}n"),
        ]
        for k in weights:
            extra += [
                (F.col(f"__woff_{k}") + weight_upto(k)).alias(f"{prefix}wle_{k}"),
                F.col(f"__wn_{k}").alias(f"{prefix}wn_{k}"),
            ]
        return part.select(*[F.col(c) for c in df.columns], *extra)

    alike = ranked(placed.where("__one"), F.col("__bc"), F.col("__bc"), lambda k: F.col(f"__bw_{k}"))
    mixed = ranked(
        placed.where("NOT __one"),
        F.count(F.lit(1)).over(within),
        F.count(F.lit(1)).over(Window.partitionBy(*pb, "__b", "__s")),
        lambda k: F.sum(f"__w_{k}").over(within),
    )
    return alike.unionAll(mixed)


def common_type(types) -> str:
    """A type that holds every measure without merging distinct values."""
    from pyspark.sql import types as T

    if any(isinstance(t, (T.DoubleType, T.FloatType)) for t in types):
        return "double"
    decimals = [t for t in types if isinstance(t, T.DecimalType)]
    if decimals:
        scale = max(t.scale for t in decimals)
        return f"decimal(38,{scale})"
    return "bigint"


def attach_ranks_many(
    df: DataFrame,
    specs: Sequence[tuple[str, str | Column, bool]],
    *,
    key: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """``attach_ranks`` for several measures at once: ``(prefix, value, descending)``.

    The bucket boundaries of all measures come from a single pass over ``df``,
    so ``df`` should be materialised first. With a unique ``key`` the measures
    are unpivoted into (key, measure, value) rows and ranked together: one
    bucket-total table, one broadcast, one windowed shuffle of narrow rows,
    then one pivot back, however many measures there are. Without a key each
    measure is ranked in turn.
    """
    nb = buckets if buckets is not None else _default_buckets(df)
    exprs = {}
    for prefix, value, descending in specs:
        v = value if isinstance(value, Column) else F.col(value)
        exprs[prefix] = -v if descending else v
    cuts = quantile_splits(df, exprs, nb)
    if key is None:
        out = df
        for prefix, value, descending in specs:
            out = attach_ranks(out, value, descending=descending, splits=cuts[prefix], prefix=prefix)
        return out

    prefixes = [p for p, _, _ in specs]
    common = common_type([f.dataType for f in df.select(*[exprs[p] for p in prefixes]).schema.fields])
    all_splits = [_isolating_splits(cuts[p]) for p in prefixes]
    values = df.select(
        F.col(key).alias("__k"), *[exprs[p].cast(common).alias(f"__s{i}") for i, p in enumerate(prefixes)]
    )
    m = range(len(prefixes))
    values = _bucketize(values, [f"__s{i}" for i in m], [f"__b{i}" for i in m], all_splits)
    cells = [F.struct(F.lit(i).alias("m"), F.col(f"__s{i}").alias("s"), F.col(f"__b{i}").alias("b")) for i in m]
    long = values.select("__k", F.explode(F.array(*cells)).alias("__c")).select("__k", "__c.m", "__c.s", "__c.b")
    totals = long.groupBy("m", "b").agg(
        F.count(F.lit(1)).alias("bc"), F.min("s").eqNullSafe(F.max("s")).alias("one")
    )
    ordered = Window.partitionBy("m").orderBy("b")
    # A few rows per measure and shuffle partition.
    offs = totals.select(
        F.col("m").alias("om"),
        F.col("b").alias("ob"),
        "bc",
        "one",
        (F.sum("bc").over(ordered) - F.col("bc")).alias("off"),
        F.sum("bc").over(Window.partitionBy("m")).alias("n"),
    )
    placed = long.join(F.broadcast(offs), (F.col("m") == F.col("om")) & (F.col("b") == F.col("ob")))
    within = (
        Window.partitionBy("m", "b")
        .orderBy(F.col("s").asc_nulls_last())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    upto, ties = F.count(F.lit(1)).over(within), F.count(F.lit(1)).over(Window.partitionBy("m", "b", "s"))
    ranked = (
        placed.where("one")
        .select("__k", "m", (F.col("off") + F.col("bc")).alias("le"), F.col("off").alias("lt"), "n")
        .unionAll(
            placed.where("NOT one").select(
                "__k", "m", (F.col("off") + upto).alias("le"), (F.col("off") + upto - ties).alias("lt"), "n"
            )
        )
    )
    wide = ranked.groupBy("__k").agg(
        *[
            F.max(F.when(F.col("m") == i, F.col(c))).alias(f"{p}{c}")
            for i, p in enumerate(prefixes)
            for c in ("le", "lt", "n")
        ]
    )
    return df.join(wide, df[key].eqNullSafe(wide["__k"]), "inner").drop("__k")


def attach_positions(
    df: DataFrame,
    order: Sequence[Column],
    *,
    partition_by: Sequence[str] = (),
    prefix: str = "",
) -> DataFrame:
    """Adds ``{prefix}pos`` (0-based position in ``order``) and ``{prefix}n``.

    ``order`` is a list of sort expressions that makes the order strict (end
    it with a unique tie-break). Positions restart in each ``partition_by``
    group, whose number of distinct values must be small (a class label).

    The rows are globally sorted (range partitioning splits even one huge tie
    group across tasks), each row is tagged with its partition and its index
    inside the partition, and the result is checkpointed so that both stay
    fixed. Per-partition row counts, one row per partition, become broadcast
    offsets.
    """
    pb = list(partition_by)
    ordering = [F.col(c).asc_nulls_last() for c in pb] + list(order)
    tagged = df.orderBy(*ordering).withColumn("__mid", F.monotonically_increasing_id())
    tagged = cut_lineage(tagged)
    low_bits = (1 << 33) - 1
    tagged = tagged.withColumn("__part", F.shiftright("__mid", 33)).withColumn(
        "__local", F.col("__mid").bitwiseAND(F.lit(low_bits))
    )
    per_part = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__pc"))
    offs = per_part.select(
        "__part",
        (F.sum("__pc").over(Window.orderBy("__part")) - F.col("__pc")).alias("__poff"),
    )
    placed = tagged.join(F.broadcast(offs), on="__part", how="inner").withColumn(
        "__gpos", F.col("__poff") + F.col("__local")
    )
    if pb:
        groups = tagged.groupBy(*pb).agg(F.count(F.lit(1)).alias("__gn"))
        gw = Window.orderBy(*[F.col(c).asc_nulls_last() for c in pb])
        starts = groups.select(*pb, "__gn", (F.sum("__gn").over(gw) - F.col("__gn")).alias("__gs"))
        cond = [placed[c].eqNullSafe(starts[c]) for c in pb]
        placed = placed.join(F.broadcast(starts), on=cond, how="inner")
        for c in pb:
            placed = placed.drop(starts[c])
        placed = placed.withColumn(f"{prefix}pos", F.col("__gpos") - F.col("__gs")).withColumn(
            f"{prefix}n", F.col("__gn")
        )
    else:
        total = per_part.agg(F.sum("__pc")).scalar()
        placed = placed.withColumn(f"{prefix}pos", F.col("__gpos")).withColumn(
            f"{prefix}n", total
        )
    return placed.drop("__mid", "__part", "__local", "__pc", "__poff", "__gpos", "__gn", "__gs")

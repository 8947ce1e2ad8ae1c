"""Mix text sources towards target weights.

Every source gets a target number of words; a source smaller than its target
is repeated, up to a limit. Documents fall into blocks at random, and whole
passes over a source plus a partial pass reach its target. A splitting tree
then deals the exact number of block draws of every source to the output
shards: each node draws its left half's share of every source from the
multivariate hypergeometric distribution, so each shard is a random sample of
the whole mix without replacement. A shard takes its draws from a permuted
order of the blocks and shuffles its documents on its own.

Only one row per source reaches the driver. Blocks hold a bounded number of
words, so a source with a third of all rows spreads over as many keys as it
has blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .columns import set_aside
from .words import word_count


def target_words(
    sizes: Mapping[str | None, int], weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3
) -> dict[str | None, float]:
    """Share the total of all sizes among the sources by weight.

    Sources in code point order, null last, take the weights in turn. A target
    stops at ``max_repeats`` times its source; the excess goes to the others by
    weight until no target is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, targets = float(sum(sizes.values())), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] >= max_repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def split_quotas(quotas: Sequence[int], shards: int, seed: int = 0) -> np.ndarray:
    """Deal each source's draws to the shards: an array of shards by sources.

    Shard totals differ by at most the rounding of each halving, and the
    columns add up to the quotas exactly.
    """
    out = np.zeros((shards, len(quotas)), np.int64)

    def deal(low: int, high: int, rest: np.ndarray) -> None:
        if high - low == 1:
            out[low] = rest
            return
        middle = (low + high) // 2
        take = int(rest.sum()) * (middle - low) // (high - low)
        draws = np.random.Generator(np.random.PCG64([seed, low, high]))
        left = draws.multivariate_hypergeometric(rest, take, method="marginals")
        deal(low, middle, left)
        deal(middle, high, rest - left)

    deal(0, shards, np.asarray(quotas, np.int64))
    return out


def _stride(n: int) -> int:
    """A step near n times the golden ratio that visits all of 0..n-1."""
    step = max(1, round(n * 0.618))
    while math.gcd(step, n) > 1:
        step += 1
    return step


def mix_sources(
    docs: DataFrame,
    shards: int = 8,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: float = 3,
    block_words: int = 1 << 17,
    shard_words: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """One row per document: doc_id, doc_hash, size (words), source_size,
    target (words of its source in the mix) and shards (an output shard for
    each time that the mix takes the document; empty if it doesn't).

    Null and blank texts have size 0; null is a source of its own. Rows alike
    in doc_id and text are treated alike. Equal seeds give equal mixes. With
    ``shard_words`` there are more than ``shards`` shards where these would hold
    more words each.
    """
    sized = cut_lineage(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("doc_hash"),
            word_count("text").alias("size"),
        )
    )
    spark = docs.sparkSession
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = target_words(sizes, weights, max_repeats)
    if shard_words:
        shards = max(shards, math.ceil(sum(targets.values()) / shard_words))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    blocks = [max(1, -(-sizes[s] // block_words)) for s in names]
    whole = [int(targets[s] // sizes[s]) if sizes[s] else 0 for s in names]
    # One row per source: small enough for the driver, so small enough to broadcast.
    sources = F.broadcast(
        spark.createDataFrame(
            pa.table(
                {
                    "of": pa.array(names, pa.string()),
                    "source_size": pa.array([sizes[s] for s in names], pa.int64()),
                    "target": pa.array([targets[s] for s in names], pa.float64()),
                    "blocks": pa.array(blocks, pa.int64()),
                    "whole": pa.array(whole, pa.int64()),
                    "rest": pa.array([targets[s] - w * sizes[s] for s, w in zip(names, whole)], pa.float64()),
                }
            )
        )
    )
    placed = sized.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "block", F.pmod("doc_hash", "blocks")
    )

    # The partial pass takes blocks in order until the rest is used up, and the
    # last block's documents by hash, so that the total is off by half a document.
    before = (
        placed.groupBy("of", "block", "rest", "whole", "blocks")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(Window.partitionBy("of").orderBy("block")) - F.col("words"))
    )
    partial = before.where(F.col("before") < F.col("rest"))
    counts = {r["of"]: r["n"] for r in partial.groupBy("of").agg(F.count("*").alias("n")).collect()}

    part = [counts.get(s, 0) for s in names]
    quotas = [w * b + p for w, b, p in zip(whole, blocks, part)]
    dealt = np.cumsum(split_quotas(quotas, shards, seed), axis=0)
    ranges = spark.createDataFrame(
        pa.table(
            {
                "of": pa.array(np.repeat(np.array(names, object), shards).tolist(), pa.string()),
                "shard": pa.array(np.tile(np.arange(shards, dtype=np.int32), len(names))),
                "low": pa.array(np.vstack([np.zeros(len(names), np.int64), dealt[:-1]]).T.ravel()),
                "high": pa.array(dealt.T.ravel()),
            }
        )
    )
    owners = ranges.where("low < high").select(
        F.col("of").alias("owner"), "shard", F.explode(F.expr("sequence(low, high - 1)")).alias("turn")
    )
    strides = F.broadcast(
        spark.createDataFrame(
            pa.table(
                {
                    "name": pa.array(names, pa.string()),
                    "stride": pa.array([_stride(b) for b in blocks], pa.int64()),
                    "part": pa.array(part, pa.int64()),
                    "part_stride": pa.array([_stride(max(1, p)) for p in part], pa.int64()),
                }
            )
        )
    )
    passes = F.when(F.col("before") < F.col("rest"), F.expr("sequence(0L, whole)")).otherwise(
        F.expr("slice(sequence(0L, whole), 1, int(whole))")
    )
    permuted = F.when(
        F.col("pass") < F.col("whole"),
        F.col("pass") * F.col("blocks") + F.pmod(F.col("block") * F.col("stride") + F.col("pass"), F.col("blocks")),
    ).otherwise(
        F.col("whole") * F.col("blocks") + F.pmod(F.col("block") * F.col("part_stride"), F.greatest("part", F.lit(1)))
    )
    draws = (
        before.join(strides, F.col("of").eqNullSafe(F.col("name")))
        .withColumn("pass", F.explode(passes))
        .withColumn("draw", permuted)
        .join(owners, F.col("of").eqNullSafe(F.col("owner")) & (F.col("draw") == F.col("turn")))
        .groupBy(F.col("of").alias("in_source"), F.col("block").alias("in_block"), "before")
        .agg(F.array_sort(F.collect_list(F.struct("pass", "shard"))).alias("draws"))
    )

    order = Window.partitionBy("of", "block").orderBy("doc_hash")
    middle = F.col("before") + F.sum("size").over(order) - F.col("size") / 2
    return (
        placed.join(draws, F.col("of").eqNullSafe(F.col("in_source")) & (F.col("block") == F.col("in_block")), "left")
        .withColumn("taken_last", middle < F.col("rest"))
        .select(
            "doc_id",
            "doc_hash",
            "size",
            "source_size",
            "target",
            F.coalesce(
                F.expr("transform(filter(draws, d -> d.pass < whole OR taken_last), d -> d.shard)"),
                F.array().cast("array<int>"),
            ).alias("shards"),
        )
    )


def draw_mix(docs: DataFrame, mixed: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: ``docs`` with a row for each time that the mix takes a
    document, its shard as ``mix_shard``, each shard together and shuffled.

    ``mixed`` is the result of :func:`mix_sources` for the same documents and
    seed. An input column called mix_shard is replaced.
    """
    plan = mixed.where(F.size("shards") > 0).select(
        F.col("doc_id").alias("mix_id"), F.col("doc_hash").alias("mix_hash"), F.col("shards").alias("mix_shards")
    )
    aside, back = set_aside(docs, ("mix_shard",))
    drawn = (
        docs.select(*aside, "doc_id", F.xxhash64(F.lit(seed), "doc_id", "text").alias("mix_key"))
        .join(
            plan.dropDuplicates(["mix_id", "mix_hash"]),
            F.col("doc_id").eqNullSafe(F.col("mix_id")) & (F.col("mix_key") == F.col("mix_hash")),
        )
        .drop("doc_id", "mix_id", "mix_key")
        .select("*", F.posexplode("mix_shards").alias("mix_pass", "mix_shard"))
        .drop("mix_shards")
    )
    return (
        drawn.repartition("mix_shard")
        .sortWithinPartitions("mix_shard", F.xxhash64("mix_hash", "mix_pass"))
        .select(*back, "mix_shard")
    )

"""Groups of near-duplicate texts by MinHash with sequential Bayesian checks.

Texts are sets of word shingles. Those of equal sets count as one from the start.
Bands of MinHash values put similar sets into common buckets. A text is first
compared with the most typical text that it meets, which joins most copies at one
comparison each. What is then still apart from the largest group of a bucket is
compared with all texts that it meets, in blocks of bounded size: tasks emit
links, never the pairs of a group, and no link between groups is lost.

A candidate pair first has its signatures compared a batch at a time. As soon as
the posterior chance that the pair reaches the threshold falls below a chosen
miss rate, the pair is dropped (the prior of the similarity is uniform). Survivors
are compared on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .words import BASE, cuts, hash_words, in_slices, mix, rolling_hash, sums, tokenize

#: The rows of one set of shingles meet its smallest id in at most so many tasks.
SLOTS = 64


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: row numbers in order, and hashes.

    A-Z count as a-z. A text of fewer words than ``size`` is one shingle.
    """
    words = tokenize(texts, lower=True)
    hashes, rows, counts = hash_words(words), words.rows(), words.counts()
    n = max(0, len(rows) - size + 1)
    whole = np.flatnonzero(rows[:n] == rows[len(rows) - n :])
    owners, found = [rows[whole]], [rolling_hash(hashes, size)[whole]]
    for short in range(1, size):
        at = np.flatnonzero(counts == short)
        owners.append(at)
        found.append(mix(rolling_hash(hashes, short)[words.first[at]] + np.uint64(short)) if len(at) else found[0][:0])
    owners, found = np.concatenate(owners), np.concatenate(found)
    order = np.lexsort((found, owners))
    owners, found = owners[order], found[order]
    new = np.ones(len(owners), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (found[1:] != found[:-1])
    return owners[new], found[new]


def _sketch(size: int, hashes: int):
    factors = mix(np.arange(1, hashes + 1, dtype=np.uint64)) | np.uint64(1)

    def run(texts: pa.Array) -> pa.Array:
        rows, found = shingles(texts, size)
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        filled = np.flatnonzero(np.diff(bounds))
        values = np.zeros((len(texts), hashes), np.uint32)
        totals = np.zeros(len(texts), np.uint64)
        if len(filled):
            spread = mix(found + BASE)
            totals[filled] = np.add.reduceat(spread, bounds[filled])
            for i, factor in enumerate(factors):
                values[filled, i] = np.minimum.reduceat(found * factor >> np.uint64(32), bounds[filled])
        signatures = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(4 * hashes), len(texts), [None, pa.py_buffer(values)]
        ).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(bounds).astype(np.int64)), pa.array(totals.view(np.int64)), signatures],
            ["n_shingles", "set_hash", "signature"],
        )

    return F.arrow_udf(
        in_slices(run),
        T.StructType(
            [
                T.StructField("n_shingles", T.LongType()),
                T.StructField("set_hash", T.LongType()),
                T.StructField("signature", T.BinaryType()),
            ]
        ),
    )


def least_matches(compared: int, threshold: float, miss: float) -> int:
    """The fewest equal values of ``compared`` with which a pair stays.

    With m equal values and a uniform prior, the similarity is Beta(m + 1, n - m + 1);
    its chance to reach the threshold is that of at most m successes in n + 1 tries.
    """
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared


def _may_reach(threshold: float, hashes: int, batch: int, miss: float):
    steps = [(n, least_matches(n, threshold, miss)) for n in range(batch, hashes + 1, batch)]

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        one, two = (
            np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(len(x), hashes) for x in (left, right)
        )
        open_, equal = np.arange(len(one)), np.zeros(len(one), np.int64)
        for n, least in steps:
            equal[open_] += (one[open_, n - batch : n] == two[open_, n - batch : n]).sum(1)
            open_ = open_[equal[open_] >= least]
        stays = np.zeros(len(one), bool)
        stays[open_] = True
        return pa.array(stays)

    return F.arrow_udf(in_slices(run), T.BooleanType())


def _reaches(size: int, percent: int):
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        (rows, one), (others, two) = shingles(left, size), shingles(right, size)
        keys = [mix(h + mix(r.astype(np.uint64) + BASE)) for r, h in ((rows, one), (others, two))]
        n = len(left)
        common = np.bincount(rows[np.isin(keys[0], keys[1])], minlength=n)
        union = np.bincount(rows, minlength=n) + np.bincount(others, minlength=n) - common
        return pa.array((100 * common >= percent * union) & (union > 0))

    return F.arrow_udf(in_slices(run), T.BooleanType())


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Each block's members with its queries, from rows sorted by block and then
    members first. Only one block's members are held; queries come in pieces."""
    held, members = None, []
    for batch in batches:
        block, part = (batch[c].to_numpy(zero_copy_only=False) for c in ("block", "part"))
        asks = batch["asks"].to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((block[1:] != block[:-1]) | (part[1:] != part[:-1]) | (asks[1:] != asks[:-1])) + 1
        for low, high in zip([0, *edges], [*edges, len(block)]):
            if low == high:
                continue
            if held != (block[low], part[low]):
                held, members = (block[low], part[low]), []
            if not asks[low]:
                members.append(batch.slice(low, high - low))
            elif members:
                members = [pa.concat_batches(members)]
                yield members[0], batch.slice(low, high - low)


def _ids(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _likely_queries(threshold: float, hashes: int, batch: int, miss: float):
    steps = [(n, least_matches(n, threshold, miss)) for n in range(batch, hashes + 1, batch)]

    def matrix(rows: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint32).reshape(rows.num_rows, hashes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, queries in _by_block(batches):
            theirs, (their_groups,) = matrix(members), _ids(members, "group")
            ours, (groups,) = matrix(queries), _ids(queries, "group")
            likely = np.zeros(len(ours), bool)
            for low in range(0, len(ours), 64):
                one, two = np.nonzero(groups[low : low + 64, None] != their_groups[None, :])
                one = one + low
                equal = np.zeros(len(one), np.int64)
                for n, least in steps:
                    equal += (ours[one, n - batch : n] == theirs[two, n - batch : n]).sum(1)
                    stays = equal >= least
                    one, two, equal = one[stays], two[stays], equal[stays]
                likely[one] = True
            if likely.any():
                yield queries.select(["block", "part", "doc_id", "group"]).filter(pa.array(likely))

    return run


def _links(size: int, percent: int):
    """The groups that a block's queries link to their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, queries in _by_block(batches):
            rows, found = shingles(members["text"], size)
            sizes = np.bincount(rows, minlength=members.num_rows)
            order = np.argsort(found)
            rows, found = rows[order], found[order]
            (groups,) = _ids(members, "group")
            for cut_low, cut_high in cuts(queries["text"]):
                part = queries.slice(cut_low, cut_high - cut_low)
                (asked,) = _ids(part, "group")
                owners, wanted = shingles(part["text"], size)
                bounds = np.searchsorted(owners, np.arange(len(asked) + 1))
                left, right = [], []
                for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
                    first, last = (np.searchsorted(found, wanted[low:high], side) for side in ("left", "right"))
                    many = last - first
                    at = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
                    common = np.bincount(rows[at], minlength=len(groups))
                    union = sizes + high - low - common
                    linked = (100 * common >= percent * union) & (common > 0) & (groups != asked[i])
                    right.append(np.unique(groups[linked]))
                    left.append(np.full(len(right[-1]), asked[i]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"]
                )

    return run


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node of ``edges`` (a, b) reaches: node, component.

    Alternates between linking larger neighbours and smaller neighbours to the
    smallest one, until each node links to its component's smallest.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.col("u")).alias("m"))
        larger = both.join(least, F.col("a") == F.col("u")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = larger.where("a > b").distinct()
        least = edges.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        smaller = edges.join(least, F.col("a") == F.col("u")).select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e")
        )
        edges = cut_lineage(smaller.select("e.a", "e.b").where("a > b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def _equal_sets(usable: DataFrame) -> DataFrame:
    """Each set with the smallest id that has it, once for each slot of its rows.

    Slots spread the rows of a set that many texts share over as many tasks.
    """
    key = ["n_shingles", "set_hash"]
    parts = usable.groupBy(*key, _slot().alias("slot")).agg(F.min("doc_id").alias("least"))
    return parts.groupBy(*key).agg(F.min("least").alias("first"), F.collect_list("slot").alias("slots"))


def _slot() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))


def near_duplicates(
    docs: DataFrame,
    size: int = 5,
    percent: int = 80,
    hashes: int = 128,
    band: int = 4,
    batch: int = 16,
    miss: float = 1e-6,
    block_size: int = 1024,
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id
    that it reaches over links) and kept (doc_id is component_id).

    Two documents link if their sets of ``size``-word shingles share at least
    ``percent`` percent of their union. Texts that are null or without words link
    with nothing. Rows that share a doc_id are one document. A document without an
    id has no component and is kept. With 128 hashes in bands of four, a pair at
    80 percent misses every bucket once in 20 million times.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = cut_lineage(texts.select("doc_id", _sketch(size, hashes)("text").alias("s")).select("doc_id", "s.*"))
    usable = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    equal = cut_lineage(_equal_sets(usable))
    key = ["n_shingles", "set_hash"]
    firsts = usable.join(equal.select(*key, F.col("first").alias("doc_id")), [*key, "doc_id"], "left_semi").dropDuplicates(
        [*key, "doc_id"]
    )
    # Several joins below read the signatures, so their own joins run once.
    signatures = cut_lineage(firsts.select("doc_id", "signature"))

    width = 4 * band
    buckets = signatures.select(
        "doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(hashes // band - 1))).alias("at")
    ).select("doc_id", F.xxhash64("at", F.expr(f"substring(signature, at * {width} + 1, {width})")).alias("key"))
    counts = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(buckets.join(counts, "key"))
    # The member that meets most others over all its buckets is the most typical one.
    weights = shared.groupBy("doc_id").agg(F.sum("n").alias("met"))
    weighed = cut_lineage(shared.join(weights, "doc_id").select("key", "doc_id", F.struct("met", -F.col("doc_id")).alias("rank")))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that link."""
        left = signatures.select(F.col("doc_id").alias("a"), F.col("signature").alias("sa"))
        right = signatures.select(F.col("doc_id").alias("b"), F.col("signature").alias("sb"))
        likely = cut_lineage(
            pairs.join(right, "b").join(left, "a").where(_may_reach(percent / 100, hashes, batch, miss)("sa", "sb")).select("a", "b").distinct()
        )
        return (
            likely.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("tb")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("ta")), "a")
            .where(_reaches(size, percent)("ta", "tb"))
            .select("a", "b")
        )

    # Each text against the most typical text that it meets.
    pivots = weighed.groupBy("key").agg(F.max("rank").alias("top"))
    nearest = (
        weighed.join(pivots, "key")
        .where("top > rank")
        .groupBy("doc_id")
        .agg((-F.max("top")["col2"]).alias("to"))
        .select(F.least("doc_id", "to").alias("a"), F.greatest("doc_id", "to").alias("b"))
        .distinct()
    )
    edges = confirmed(nearest)
    # A document of several rows with different texts links their sets.
    several = cut_lineage(
        sketched.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("set_hash").alias("low"), F.max("set_hash").alias("high"))
        .where("low < high")
        .select("doc_id")
    )
    any_several = not several.isEmpty()
    if any_several:
        own = usable.join(several, "doc_id", "left_semi").join(equal, key)
        edges = edges.union(own.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    groups = components(edges)

    # Then what is apart from the largest group of a bucket, against all that it meets.
    placed = shared.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "key", "n", "doc_id", F.coalesce("component", "doc_id").alias("group")
    )
    shares = placed.groupBy("key", "group").agg(F.count("*").alias("held"))
    largest = shares.groupBy("key").agg(F.max(F.struct("held", "group"))["group"].alias("main"), F.count("*").alias("groups"))
    apart = cut_lineage(placed.join(largest.where("groups > 1"), "key"))
    # A text's block: its largest bucket, cut into parts of bounded size.
    homes = cut_lineage(
        apart.groupBy("doc_id", "group")
        .agg(F.max(F.struct("n", "key")).alias("home"))
        .select(
            "doc_id",
            "group",
            F.col("home.key").alias("block"),
            F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("home.n") / block_size)).cast("int").alias("part"),
        )
    )
    met = apart.select("key", "doc_id").join(homes.drop("group"), "doc_id").select("key", "block", "part").distinct()
    asking = apart.where("group <> main").select("key", "doc_id", "group").join(met, "key").select("block", "part", "doc_id", "group").distinct()

    def in_blocks(queries: DataFrame, values: DataFrame) -> DataFrame:
        """Members and queries of each block side by side, with their values."""
        blocks = queries.select("block", "part").distinct()
        rows = homes.join(blocks, ["block", "part"], "left_semi").withColumn("asks", F.lit(False)).unionByName(
            queries.withColumn("asks", F.lit(True))
        )
        return (
            rows.join(values, "doc_id").repartition("block", "part").sortWithinPartitions("block", "part", "asks")
        )

    likely = cut_lineage(
        in_blocks(asking, signatures).mapInArrow(
            _likely_queries(percent / 100, hashes, batch, miss), "block long, part int, doc_id long, group long"
        )
    )
    links = cut_lineage(in_blocks(likely, texts).mapInArrow(_links(size, percent), "a long, b long"))
    if not links.isEmpty():
        joined = components(links).select(F.col("node").alias("was"), F.col("component").alias("now"))
        # A group goes by its smallest id, which is no node of its own.
        groups = (
            groups.join(joined, F.col("component") == F.col("was"), "left")
            .select("node", F.coalesce("now", "component").alias("component"))
            .union(joined)
        )
    reached = equal.join(groups, F.col("first") == F.col("node"), "left").select(
        *key, F.coalesce("component", "first").alias("reached"), F.explode("slots").alias("slot")
    )
    found = sketched.withColumn("slot", _slot()).join(reached, [*key, "slot"], "left")
    component = F.coalesce("reached", "doc_id")
    if any_several:
        found = found.join(groups, F.col("doc_id") == F.col("node"), "left")
        component = F.coalesce("component", "reached", "doc_id")
    return found.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )

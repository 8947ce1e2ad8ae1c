"""Exact Jaccard join of texts as sets of word n-grams, by vertical partitioning.

All n-grams have one global order, the rarest first, which is cut into fragments.
Each fragment counts the partial overlap of a pair of texts by itself, and a pair's
overlap is the sum over fragments.

What can't link is left out before any pair is formed. The join first looks at
the few n-grams of smallest hash of every text, then at whole sets, and each time
keeps texts that share enough of them with others. In the global order, two texts
that link must share an n-gram near the beginning of both. Texts that meet there are
first paired with the most typical text that they meet, which joins most copies at
one pair each; only texts still apart are then paired with one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage, scratch_dir
from .near_duplicates import components, shingles
from .words import BASE, in_slices, mix, small_batches

#: A table of at most so many rows of one or two numbers goes to all tasks (16 MB).
SMALL_ROWS = 1_000_000

#: Hashing takes many times the memory of the text, so texts go in small slices.
SLICE_BYTES = 1 << 20


def least_common(n, percent: int):
    """The fewest n-grams that a set of n shares with a set that it links with."""
    return -(-percent * n // 100)


def _described(size: int, percent: int, whole: bool):
    """A text's set: its size, its hash, and its n-grams or the first of them by hash.

    Of a set of n at most n - least_common(n) n-grams are missing from a set that it
    links with. So both sets hold the first k common n-grams among their first
    n - least_common(n) + k; here k is a twentieth of n."""

    def run(texts: pa.Array) -> pa.Array:
        rows, grams = shingles(texts, size)
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        n = np.diff(bounds)
        hashes, filled = np.zeros(len(texts), np.uint64), np.flatnonzero(n)
        if len(filled):
            hashes[filled] = mix(np.add.reduceat(mix(grams + BASE), bounds[filled]) + n[filled].astype(np.uint64))
        if not whole:
            head = n - least_common(n, percent) + np.maximum(1, n // 20)
            near = np.arange(len(rows)) - bounds[rows] < head[rows]
            grams, bounds = grams[near], np.concatenate([[0], np.cumsum(near)])[bounds]
        return pa.StructArray.from_arrays(
            [
                pa.array(n.astype(np.int64)),
                pa.array(hashes.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(grams.view(np.int64))),
            ],
            ["n", "set", "grams"],
        )

    fields = [T.StructField("n", T.LongType()), T.StructField("set", T.LongType()), T.StructField("grams", T.ArrayType(T.LongType()))]
    return F.arrow_udf(in_slices(run, SLICE_BYTES), T.StructType(fields))


def _pieces(batch: pa.RecordBatch, limit: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about ``limit`` n-grams, or one larger set."""
    totals = np.cumsum(batch["grams"].value_lengths().to_numpy(zero_copy_only=False)) // limit
    edges = np.flatnonzero(np.diff(totals)) + 1
    for low, high in zip([0, *edges], [*edges, batch.num_rows]):
        yield batch.slice(low, high - low)


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that find out which n-grams other sets hold too.

    ``found`` is null for an n-gram that one set of the batch holds, and -1 for two
    holders of an n-gram that is common within the batch, so that a passage in a
    third of all texts floods no task. Each set has a row that counts its common ones."""
    for batch in (part for whole in batches for part in _pieces(whole)):
        sets, first = np.unique(batch["set"].to_numpy(zero_copy_only=False), return_index=True)
        lists, need = batch["grams"].take(pa.array(first)), batch["need"].to_numpy(zero_copy_only=False)[first]
        grams = lists.flatten().to_numpy(zero_copy_only=False)
        owners = np.repeat(np.arange(len(sets)), lists.value_lengths().to_numpy(zero_copy_only=False))
        order = np.argsort(grams, kind="stable")
        grams, owners = grams[order], owners[order]
        new = np.concatenate([[True], grams[1:] != grams[:-1]])[: len(grams)]
        begins = np.flatnonzero(new)
        many = np.diff(np.append(begins, len(grams)))
        alone, common = begins[many == 1], begins[many > 1]
        witnesses = np.concatenate([common, common + 1])
        counts = np.bincount(owners[np.repeat(many > 1, many)], minlength=len(sets))
        found = np.concatenate([np.zeros(len(alone)), np.full(len(witnesses), -1), counts]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([grams[alone], grams[witnesses], sets])),
                pa.array(np.concatenate([sets[owners[alone]], sets[owners[witnesses]], sets])),
                pa.array(found, mask=np.arange(len(found)) < len(alone)),
                pa.array(np.concatenate([np.zeros(len(alone) + len(witnesses)), need]).astype(np.int32)),
            ],
            ["gram", "set", "found", "need"],
        )


def sharing(sets: DataFrame) -> DataFrame:
    """The ``set`` of each row (set, grams, need) that shares at least ``need`` n-grams
    with other sets. Equal sets count as one."""
    holders = Window.partitionBy("gram")
    asked = sets.select("set", "grams", "need").mapInArrow(_ask, "gram long, set long, found int, need int")
    shared = asked.withColumn("shared", F.min("set").over(holders) != F.max("set").over(holders))
    hits = F.sum(F.when(F.col("found").isNull(), F.col("shared").cast("int")).when(F.col("found") > 0, F.col("found")))
    # A set comes once from every batch that holds it, with the same hits each time.
    times = F.count(F.when(F.col("found") >= 0, True))
    return (
        shared.where("found >= 0 OR (found IS NULL AND shared)")
        .groupBy("set")
        .agg(hits.alias("hits"), times.alias("times"), F.max("need").alias("need"))
        .where("hits >= need * times")
        .select("set")
    )


def _narrow(rows: DataFrame, keys: DataFrame, by: str) -> DataFrame:
    """``rows`` joined with a stored table of numbers, which goes to all tasks if it is small."""
    return rows.join(F.broadcast(keys) if keys.count() <= SMALL_ROWS else keys, by)


def partial_overlaps(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """``pairs`` (a, b) of sets and ``common``, summed over the fragments of ``segments`` (set, fragment, segment)."""
    left = segments.select(F.col("set").alias("a"), "fragment", F.col("segment").alias("left"))
    right = segments.select(F.col("set").alias("b"), "fragment", F.col("segment").alias("right"))
    counted = pairs.join(left, "a").join(right, ["b", "fragment"])
    return counted.groupBy("a", "b").agg(F.sum(F.size(F.array_intersect("left", "right"))).alias("common"))


def join_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id
    that it reaches over links.

    Two documents link if their sets of ``size``-word n-grams share at least
    ``percent`` percent of their union. A-Z count as a-z; a text of fewer words is one
    n-gram. Texts that are null or without words link with nothing. Rows that share a
    doc_id are one document; those without an id have no component. N-grams and sets
    are told apart by 64-bit hashes.
    """
    with small_batches(docs.sparkSession):
        return _join(docs, size, percent)


def _join(docs: DataFrame, size: int, percent: int) -> DataFrame:
    spark = docs.sparkSession
    folder = scratch_dir(spark, "ngrams")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def least(n: Column) -> Column:
        return F.ceil(n * percent / 100)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = stored(texts.select("doc_id", _described(size, percent, False)("text").alias("s")).select("doc_id", "s.*"), "heads")
    rows = described.where("n > 0 AND doc_id IS NOT NULL")
    # A set that links with this one may be smaller, and is then asked for fewer.
    need = F.greatest(F.lit(1), F.floor(least(F.col("n")) / 20)).cast("int")
    near = cut_lineage(sharing(rows.withColumn("need", need)))
    holders = _narrow(rows.select("doc_id", "set"), near, "set").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    whole = stored(
        _narrow(texts, cut_lineage(holders), "doc_id")
        .select("set", _described(size, percent, True)("text").alias("s"))
        .where("set = s.set")
        .groupBy("set")
        .agg(F.first("s.n").alias("n"), F.first("s.grams").alias("grams")),
        "sets",
    )
    close = cut_lineage(sharing(whole.withColumn("need", least(F.col("n")).cast("int"))))

    # The global order: by number of sets, then by hash. N-grams of one set come first and are only counted.
    grams = _narrow(whole, close, "set").select("set", "n", F.explode("grams").alias("gram"))
    held = grams.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = stored(
        grams.join(held, "gram")
        .groupBy("set", "n")
        .agg(F.array_sort(F.collect_list(F.struct("sets", "gram"))).alias("grams"))
        .where(F.size("grams") >= least(F.col("n"))),
        "ordered",
    )

    # Fragments are the n-grams that 2 to 3 sets hold, 4 to 7, 8 to 15 and so on.
    def fragment(gram: Column) -> Column:
        return F.length(F.bin(gram["sets"]))

    segments = stored(
        ordered.select("set", "grams", F.explode(F.array_distinct(F.transform("grams", fragment))).alias("fragment")).select(
            "set", "fragment", F.filter("grams", lambda g: fragment(g) == F.col("fragment"))["gram"].alias("segment")
        ),
        "segments",
    )
    sizes = ordered.select("set", "n")

    def links(pairs: DataFrame) -> DataFrame:
        found = partial_overlaps(pairs, segments)
        found = found.join(sizes.toDF("a", "na"), "a").join(sizes.toDF("b", "nb"), "b")
        return cut_lineage(found.where(100 * F.col("common") >= percent * (F.col("na") + F.col("nb") - F.col("common"))).select("a", "b"))

    # Each set under the n-grams by which it must meet what it links with, and how many follow there.
    beginning = F.slice("grams", F.lit(1), (F.size("grams") - least(F.col("n")) + 1).cast("int"))
    places = ordered.select("set", "n", F.size("grams").alias("known"), F.posexplode(beginning).alias("at", "g")).select(
        F.col("g.gram").alias("gram"), "set", "n", (F.col("known") - F.col("at")).alias("rest")
    )
    meetings = places.groupBy("gram").agg(F.count("*").alias("met")).where("met > 1")
    places = cut_lineage(places.join(meetings, "gram"))

    typical = places.groupBy("set").agg(F.sum("met").alias("met"), F.collect_list("gram").alias("grams"))
    ranked = cut_lineage(typical.select(F.explode("grams").alias("gram"), "set", F.struct("met", "set").alias("rank")))
    tops = ranked.groupBy("gram").agg(F.max("rank").alias("top"))
    stars = ranked.join(tops, "gram").where("top > rank").groupBy("set").agg(F.max("top")["set"].alias("b"))
    first_links = links(stars.select(F.col("set").alias("a"), "b"))

    groups = components(first_links)
    placed = cut_lineage(
        places.join(groups, F.col("set") == F.col("node"), "left").select(
            "gram", "set", "n", "rest", F.coalesce("component", "set").alias("group")
        )
    )
    shares = placed.groupBy("gram", "group").agg(F.count("*").alias("held"))
    mains = shares.groupBy("gram").agg(F.max(F.struct("held", "group"))["group"].alias("main"), F.count("*").alias("groups"))
    apart = placed.join(mains.where("groups > 1"), "gram").where("group <> main")
    one, two = apart.select("gram", *[F.col(c).alias(f"{c}1") for c in ("set", "n", "rest", "group")]), placed
    # From a common n-gram on, no more can be common than the shorter rest.
    fits = F.least("rest1", "rest") * (100 + percent) >= percent * (F.col("n1") + F.col("n"))
    pairs = one.join(two, (one["gram"] == two["gram"]) & (F.col("group1") != F.col("group")) & fits)
    pairs = pairs.select(F.least("set1", "set").alias("a"), F.greatest("set1", "set").alias("b")).distinct()

    # Sets of one document belong together even if they don't link.
    documents = rows.select("doc_id", "set")
    several = documents.groupBy("doc_id").agg(F.min("set").alias("a"), F.max("set").alias("b")).where("a < b")
    same = documents.join(several.select("doc_id", "a"), "doc_id").where("set <> a").select("a", F.col("set").alias("b"))
    groups = components(first_links.union(links(pairs)).union(same))
    groups = groups.union(groups.select("component", "component").distinct())  # the smallest node itself

    firsts = cut_lineage(documents.groupBy("set").agg(F.min("doc_id").alias("first")))
    named = groups.join(firsts, F.col("node") == F.col("set")).select("set", "component", "first")
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = named.join(smallest, "component").select("set", "smallest")
    reached = firsts.join(linked, "set", "left").select("set", F.coalesce("smallest", "first").alias("reached"))
    return (
        described.select("doc_id", "n", F.when(F.col("n") > 0, F.col("set")).alias("set"))
        .join(reached, "set", "left")
        .select(
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.when(F.col("doc_id").isNotNull(), F.coalesce("reached", "doc_id")).alias("component_id"),
        )
    )

"""How corpus filters interact: what each one removes in every order of applying them.

Documents that fail the same filters count together, so orders are worked out on a
few rows for each part of the corpus, whatever its size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .term_matrix import row_totals, term_matrix
from .words import in_slices, sums, text_bytes

SYMBOLS = b"#$%&*|"

#: Null ids come after all others.
LAST = (1 << 63) - 1


def _characters(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    counts = {
        "length": (data & 0xC0) != 0x80,
        "capitals": (data >= 65) & (data <= 90),
        "symbols": np.isin(data, np.frombuffer(SYMBOLS, np.uint8)),
    }
    return pa.StructArray.from_arrays([pa.array(sums(c, offsets)) for c in counts.values()], list(counts))


#: Code points, letters A-Z and SYMBOLS of each whole text.
characters = F.arrow_udf(
    in_slices(_characters), T.StructType([T.StructField(c, T.LongType()) for c in ("length", "capitals", "symbols")])
)


def judge(docs: DataFrame, part: str = "lang") -> DataFrame:
    """One row per document: doc_id, part, and ``failed``, the filters that it fails.

    A: under 200 words. B: fewer than half of them distinct. C: more than 3 percent
    of its characters are capitals A-Z. D: it holds one of SYMBOLS. E: a document of
    smaller id has the same text. Null texts count as empty, a null part as an empty
    string, and null ids as larger than all others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text.alias("text"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        characters(text).alias("has"),
    )
    counted = cut_lineage(row_totals(term_matrix(rows, ["id", "part", "digest", "has"])))
    firsts = counted.groupBy(F.col("digest").alias("of")).agg(F.min("id").alias("first"))
    # Copies of one text have different ids, so a large group of them spreads over tasks.
    joined = counted.join(firsts, (F.col("digest") == F.col("of")) & (F.col("id") == F.col("first")), "left")
    fails = {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct_words") < 50 * F.col("n_words"),
        "C": 100 * F.col("has.capitals") > 3 * F.col("has.length"),
        "D": F.col("has.symbols") > 0,
        "E": F.col("first").isNull(),
    }
    failed = F.array_compact(F.array(*[F.when(f, F.lit(name)) for name, f in fails.items()]))
    return joined.select(F.when(F.col("id") < LAST, F.col("id")).alias("doc_id"), "part", failed.alias("failed"))


def filter_orders(judged: DataFrame, filters: Sequence[str], losses: dict[str, Column] | None = None) -> DataFrame:
    """For each part, order of ``filters`` and step: what the step's filter does there.

    ``judged`` has part and ``failed``, an array of filters. Columns: part, order (an
    array), step (from 1), kept (documents left after it), removed (by it), redundant
    (that fail it but went earlier), unique_fails (that fail it alone), for each of
    ``losses`` the removed documents that it marks, and shapley (what the filter
    removes, summed over all orders). With n filters there are n! orders.
    """
    losses = losses or {}
    marks = judged.select("part", F.array_sort("failed").alias("failed"), *[F.coalesce(c, F.lit(False)).alias(f"lost {k}") for k, c in losses.items()])
    alike = marks.groupBy(*marks.columns).agg(F.count("*").alias("n"))
    orders = F.array(*[F.array(*map(F.lit, order)) for order in permutations(filters)])
    steps = (
        alike.select("*", F.explode(orders).alias("order"))
        .select("*", F.posexplode("order").alias("before", "filter"))
        .withColumn("fails", F.array_contains("failed", F.col("filter")))
        .withColumn("gone", F.arrays_overlap(F.slice("order", F.lit(1), F.col("before")), "failed"))
    )

    def count(which: Column, weight: Column = F.col("n")) -> Column:
        return F.sum(F.when(which, weight).otherwise(0)).cast("long")

    removes = F.col("fails") & ~F.col("gone")
    # Of a document that fails k filters, each removes it in one of k orders.
    share = F.expr(f"n * ({math.factorial(len(filters))} div greatest(size(failed), 1))")
    return steps.groupBy("part", "order", (F.col("before") + 1).alias("step")).agg(
        count(~F.col("fails") & ~F.col("gone")).alias("kept"),
        count(removes).alias("removed"),
        count(F.col("fails") & F.col("gone")).alias("redundant"),
        count(F.col("fails") & (F.size("failed") == 1)).alias("unique_fails"),
        *[count(removes & F.col(f"lost {k}")).alias(k) for k in losses],
        count(F.col("fails"), share).alias("shapley"),
    )

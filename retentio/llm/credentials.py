"""Secrets in texts, with the parts of one credential linked.

Strong patterns count on their own: assignments such as ``token = ...``, access
key identifiers and long hexadecimal strings. A bare 40-character key or a
service address means little alone; it is reported only if a part that
completes it stands within the same scope, a few hundred characters. An interval
join over scope-sized cells finds such neighbours: a part meets only the parts
in its own and the next cells.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .words import in_slices, text_bytes

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KEY = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
ENDPOINT = re.compile(r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?|[A-Za-z0-9-]+(?:\.[a-z0-9-]+)*\.amazonaws\.com")

#: Kinds in the order in which spans of equal start are listed; which kinds complete a weak one.
KINDS = ("assign", "access", "hex", "key", "endpoint")
WEAK = {"key": ("access",), "endpoint": ("access", "assign")}

_HEX_BYTE = np.zeros(256, bool)
_HEX_BYTE[list(b"0123456789abcdef")] = True


def _long_hex(texts: pa.Array) -> np.ndarray:
    """Which texts may hold 24 hexadecimal digits side by side; none that does is missed."""
    data, offsets = text_bytes(texts)
    other = np.flatnonzero(~_HEX_BYTE[data])
    edges = np.unique(np.concatenate([[-1], other, offsets[1:-1] - 0.5, [len(data)]]))
    # Two borders of texts are as far apart as the digits between them; some runs of 23 pass too.
    long = edges[:-1][np.diff(edges) >= 24]
    found = np.zeros(len(texts), bool)
    found[np.searchsorted(offsets, np.floor(long + 1), side="right")[long + 1 < len(data)] - 1] = True
    return found


def scan(text: str) -> list[dict]:
    """Every part in a text: kind (an index of KINDS), start and end in code points."""
    found = [(0, m) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(1, m) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(2, m) for m in HEX.finditer(text)]
    if found:  # weak parts need a strong one in the same text
        mixed = (lambda s: re.search("[a-z]", s) and re.search("[A-Z]", s) and re.search("[0-9]", s))
        found += [(3, m) for m in KEY.finditer(text) if mixed(m[0])]
        found += [(4, m) for m in ENDPOINT.finditer(text)]
    return [{"start": m.start(), "kind": kind, "end": m.end()} for kind, m in found]


_PARTS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))


def find_parts(texts: pa.Array) -> pa.Array:
    """The parts of each text; most texts are ruled out without a look at each character in Python."""
    texts = pc.fill_null(texts, "")
    likely = pc.match_substring_regex(texts, "password|passwd|secret|token|api_?key", ignore_case=True)
    likely = pc.or_(likely, pc.match_substring(texts, "AKIA")).to_numpy(zero_copy_only=False) | _long_hex(texts)
    return pa.array([scan(texts[i].as_py()) if hit else [] for i, hit in enumerate(likely)], _PARTS)


parts_of = F.arrow_udf(
    in_slices(find_parts),
    T.ArrayType(
        T.StructType(
            [T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()), T.StructField("end", T.IntegerType())]
        )
    ),
)


def find_credentials(docs: DataFrame, scope: int = 400) -> DataFrame:
    """One row per document: doc_id and spans, an array of start, kind (an index
    of KINDS) and end, in order.

    Null texts have no spans. Weak parts stay only if a part that completes them
    begins within ``scope`` characters. Rows alike in doc_id and text get alike spans.
    """
    found = cut_lineage(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), parts_of("text").alias("parts")))
    parts = (
        found.where(F.size("parts") > 0)
        .dropDuplicates(["doc_id", "text_hash"])
        .select(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text"), F.inline("parts"))
    )
    weak = parts.where(F.col("kind") >= 3).withColumn("cell", F.floor(F.col("start") / scope))
    strong = parts.where(F.col("kind") < 3).select(
        F.col("in_doc").alias("d"),
        F.col("in_text").alias("t"),
        F.col("start").alias("from"),
        F.col("kind").alias("other"),
        F.explode(F.expr(f"sequence(floor(start / {scope}) - 1, floor(start / {scope}) + 1)")).alias("near"),
    )
    fits = F.lit(False)
    for kind, by in WEAK.items():
        fits |= (F.col("kind") == KINDS.index(kind)) & F.col("other").isin([KINDS.index(k) for k in by])
    linked = (
        weak.join(
            strong,
            F.col("in_doc").eqNullSafe(F.col("d"))
            & (F.col("in_text") == F.col("t"))
            & (F.col("cell") == F.col("near"))
            & (F.abs(F.col("start") - F.col("from")) <= scope)
            & fits,
            "left_semi",
        )
        .groupBy("in_doc", "in_text")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    )
    own = F.filter("parts", lambda p: p["kind"] < 3)
    return found.join(
        linked, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_hash") == F.col("in_text")), "left"
    ).select("doc_id", F.array_sort(F.when(F.col("linked").isNull(), own).otherwise(F.concat(own, "linked"))).alias("spans"))

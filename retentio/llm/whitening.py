"""Whiten embeddings along their leading principal components.

The vectors are packed once into blocks of integers in the shared folder. Their
covariance is never formed: the Jacobi-Davidson solver only asks for its product
with a few columns, which each task sums over its blocks, so a pass over the data
sends a few numbers for each dimension. Vectors are centred before they are
multiplied, with exact integer sums, so that a large common offset costs no digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_dir
from .eigen import leading_eigenpairs

#: Entries become whole steps of this size, counted from OFFSET steps below zero.
STEPS, OFFSET = 1024, 100_000

#: Vectors with an entry of more steps than this count as damaged.
MOST_STEPS = 1 << 31

BLOCK_BYTES = 4 << 20


class Whitening(NamedTuple):
    """``count`` vectors with the exact sums ``sums``; eigenvalues, falling, and
    eigenvectors (columns) of their covariance; each one's share of the total
    variance; ``identity_error``: the largest entry by which the covariance of the
    whitened vectors differs from the identity."""

    count: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that hold ``size`` finite entries, and these entries in steps."""
    lengths = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    fits = lengths == size
    entries = pc.fill_null(vectors.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    table = np.floor(STEPS * entries[np.repeat(fits, np.maximum(lengths, 0))].reshape(-1, size))
    fine = (np.abs(table) <= MOST_STEPS).all(1)
    return np.flatnonzero(fits)[fine], table[fine].astype(np.int64) + OFFSET


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column(0)
        for size in pc.unique(pc.list_value_length(vectors)).to_pylist():
            if not size:
                continue
            _, table = usable(vectors, size)
            rows = max(1, BLOCK_BYTES // (8 * size))
            for low in range(0, len(table), rows):
                part = table[low : low + rows]
                yield pa.RecordBatch.from_pydict(
                    {"size": [size], "count": [len(part)], "sums": [part.sum(0)], "block": [part.tobytes()]},
                    pa.schema([("size", pa.int32()), ("count", pa.int64()), ("sums", pa.list_(pa.int64())), ("block", pa.binary())]),
                )


def _centre(table: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """``table`` less its mean, rounded once: whole steps cancel exactly."""
    whole, rest = zip(*(divmod(s, count) for s in sums))
    return (table - np.array(whole, np.int64)) - np.array(rest, float) / count


def _summed(blocks: DataFrame, of_table: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int], size: int) -> np.ndarray:
    """The sum over all blocks of a small matrix made from each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for block in batch["block"]:
                total += of_table(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, size))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["at", "value"])

    rows = blocks.select("block").mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    result = np.zeros(shape[0] * shape[1])
    result[rows["at"]] = rows["value"]
    return result.reshape(shape)


def _total_deviation(table: np.ndarray, count: int, sums: list[int]) -> list[int]:
    """For each row, the exact sum over dimensions of (count * entry - sum)^2."""
    whole, rest = zip(*(divmod(s, count) for s in sums))
    near, rest = table - np.array(whole, np.int64), np.array(rest, np.int64)
    most = int(np.abs(near).max(initial=1))
    if most * max(most, count) * len(sums) >= 1 << 62:
        near, rest = near.astype(object), rest.astype(object)
    squares, crossed = (near * near).sum(1).tolist(), (near * rest).sum(1).tolist()
    fixed = sum(int(r) ** 2 for r in rest)
    return [count * count * int(s) - 2 * count * int(c) + fixed for s, c in zip(squares, crossed)]


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """Fit on all vectors of an array column.

    Null vectors and those with null, non-finite or damaged entries take no part,
    nor do vectors of another length than most. Repeated vectors count each time.
    Components without variance can't be whitened and are left out, so vectors that
    are all alike have none. Eigenvectors have their largest entry above zero.
    """
    spark = vectors.sparkSession
    folder = f"{scratch_dir(spark, 'whitening')}/blocks"
    vectors.select(F.col(column)).mapInArrow(_pack, "size int, count long, sums array<long>, block binary").write.parquet(folder)
    blocks = spark.read.parquet(folder)
    lengths = blocks.groupBy("size").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "size").limit(1).collect()
    if not lengths:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    size, count = lengths[0]
    blocks = blocks.where(F.col("size") == size)
    by_place = blocks.select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("sum").alias("sum"))
    sums = [r["sum"] for r in by_place.orderBy("at").collect()]

    def product(columns: np.ndarray) -> np.ndarray:
        def of_table(table: np.ndarray) -> np.ndarray:
            centred = _centre(table, count, sums)
            return centred.T @ (centred @ columns)

        return _summed(blocks, of_table, columns.shape, size) / count

    values, directions = leading_eigenpairs(product, size, components)
    varied = values > max(size, 16) * np.finfo(float).eps * max(values[0], np.finfo(float).tiny)
    values, directions = values[varied], directions[:, varied]
    directions = directions * np.sign(directions[np.abs(directions).argmax(0), np.arange(len(values))])

    # Centred vectors sum to zero, and so do their projections.
    k = len(values)
    scaled = directions / np.sqrt(values)
    variance = _summed(blocks, lambda t: (_centre(t, count, sums) ** 2).sum(0)[None, :], (1, size), size).sum() / count
    if not k:
        return Whitening(count, sums, values, directions, values, 0.0)

    def products(table: np.ndarray) -> np.ndarray:
        whitened = _centre(table, count, sums) @ scaled
        return whitened.T @ whitened

    error = np.abs(_summed(blocks, products, (k, k), size) / count - np.eye(k)).max()
    return Whitening(count, sums, values, directions, values / variance, float(error))


def whiten(model: Whitening, vector: Column) -> Column:
    """``whitened``: the vector's value on each component, of mean 0 and variance 1
    over the fitted vectors; ``deviation``: its exact squared distance from their
    mean, times the squared count, in steps. Null for vectors that can't take part."""
    size = len(model.sums)
    kind = pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.decimal128(38, 0))])

    def run(vectors: pa.Array) -> pa.Array:
        parts, step = [], max(1, BLOCK_BYTES // (8 * max(1, size)))
        for low in range(0, len(vectors), step):
            part = vectors.slice(low, step)
            found: list[dict | None] = [None] * len(part)
            if size:
                rows, table = usable(part, size)
                whitened = _centre(table, model.count, model.sums) @ (model.vectors / np.sqrt(model.values))
                for row, values, total in zip(rows, whitened, _total_deviation(table, model.count, model.sums)):
                    found[row] = {"whitened": values, "deviation": Decimal(total)}
            parts.append(pa.array(found, kind))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    fields = [T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.DecimalType(38, 0))]
    return F.arrow_udf(run, T.StructType(fields))(vector)

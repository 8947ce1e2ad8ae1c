"""A sparse document-term matrix of a corpus, with one dictionary for all of it.

Slices of texts first become shards with a dictionary of their own: compressed
sparse rows, as wide as the shard has words. Only these dictionaries are shuffled
to number the words of the corpus, so a word reaches the shuffle once a shard
however often texts hold it. The numbers then replace each shard's own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_dir
from .words import slices, small_batches, tokenize

#: A word's place: 20 bits for the task that made its shard, 16 for the shard, 27 for the word.
SHARD_BITS, WORD_BITS = 16, 27


class TermMatrix(NamedTuple):
    """``dictionary``: word and term, a number for each word of the corpus.

    ``shards``: packed rows; see ``read_shards``."""

    dictionary: DataFrame
    shards: DataFrame


class Shard(NamedTuple):
    """Compressed sparse rows: row i has the cells from ``starts[i]`` to ``starts[i + 1]``,
    each the ``counts`` of a word numbered in ``terms``; ``docs`` describes the rows."""

    docs: pa.StructArray
    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _packed(values: np.ndarray) -> bytes:
    """Small or slowly growing numbers in little space."""
    return pa.compress(np.diff(values, prepend=0).astype(np.int32).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(data, 4 * size, codec="zstd", asbytes=True), np.int32), dtype=np.int64)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = tokenize(batch["text"])
        ends = np.concatenate([[0], np.cumsum(found.ends - found.starts)])
        words = pa.LargeStringArray.from_buffers(len(found.starts), pa.py_buffer(ends), pa.py_buffer(found.data[found.inside]))
        coded = words.dictionary_encode()
        width = max(1, len(coded.dictionary))
        cells, counts = np.unique(found.rows() * width + coded.indices.to_numpy(), return_counts=True)
        starts = np.searchsorted(cells, np.arange(batch.num_rows + 1) * width)
        yield pa.RecordBatch.from_arrays(
            [
                pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["doc"]),
                pa.array([starts.astype(np.int32)], pa.list_(pa.int32())),
                pa.array([_packed(cells % width)]),
                pa.array([_packed(counts)]),
                pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary.cast(pa.string())),
            ],
            ["docs", "starts", "columns", "counts", "words"],
        )


def term_matrix(docs: DataFrame, carried: Sequence[str] = ("doc_id",)) -> TermMatrix:
    """The matrix of the words of whole texts; ``docs`` has text and the ``carried`` columns.

    Words are told apart by case. Texts that are null or without words have empty
    rows. Documents are rows, so repeated ids stay apart. A shard holds a few
    megabytes of text, or one longer text. Shards hold their words in full; only to
    find those of other shards are words told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    doc = T.StructType([docs.schema[c] for c in carried])
    rest = {"starts": T.ArrayType(T.IntegerType()), "columns": T.BinaryType(), "counts": T.BinaryType(), "words": T.ArrayType(T.StringType())}
    folder = f"{scratch_dir(spark, 'terms')}/shards"
    made = F.monotonically_increasing_id()
    made_shards = (
        docs.select(F.struct(*carried).alias("doc"), "text")
        .mapInArrow(_shards, T.StructType([T.StructField(c, kind) for c, kind in {"docs": T.ArrayType(doc), **rest}.items()]))
        .withColumn("shard", F.shiftleft(F.shiftright(made, 33), SHARD_BITS) + made % (1 << 33))
    )
    with small_batches(spark, 2000):
        made_shards.write.option("compression", "zstd").parquet(folder)
    shards = spark.read.parquet(folder)
    # A word's number is the first of its places in the shards' dictionaries. Most words
    # have one place, so a shard is only told the numbers that stand elsewhere.
    places = shards.select("shard", F.posexplode("words").alias("at", "word")).select(
        "word", (F.shiftleft("shard", WORD_BITS) + F.col("at")).alias("place")
    )
    holders = Window.partitionBy("hash")
    elsewhere = (
        places.select(F.xxhash64("word").alias("hash"), "place")
        .withColumn("term", F.min("place").over(holders))
        .where("place <> term")
        .select("place", "term")
    )
    numbers = elsewhere.groupBy(F.shiftright("place", WORD_BITS).alias("shard")).agg(
        F.collect_list(F.struct("place", "term")).alias("numbers")
    )
    return TermMatrix(
        places.join(elsewhere, "place", "left_anti").select("word", F.col("place").alias("term")),
        shards.withColumn("width", F.size("words")).drop("words").join(numbers, "shard", "left"),
    )


def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """The shards of a matrix, for use within ``mapInArrow``."""
    for batch in batches:
        for row in range(batch.num_rows):
            docs, starts, numbers = (batch[c].slice(row, 1).flatten() for c in ("docs", "starts", "numbers"))
            starts = starts.to_numpy()
            columns, counts = (_unpacked(batch[c][row].as_py(), int(starts[-1])) for c in ("columns", "counts"))
            places, terms = (numbers.field(c).to_numpy(zero_copy_only=False) for c in ("place", "term"))
            by_column = (batch["shard"][row].as_py() << WORD_BITS) + np.arange(batch["width"][row].as_py())
            by_column[places & ((1 << WORD_BITS) - 1)] = terms
            yield Shard(docs, starts, by_column[columns], counts)


def row_totals(matrix: TermMatrix) -> DataFrame:
    """For each document, its columns, n_words (the sum of its row) and n_distinct_words (its nonzero cells)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches):
            totals, filled = (np.concatenate([[0], np.cumsum(x)])[shard.starts] for x in (shard.counts, shard.counts > 0))
            yield pa.RecordBatch.from_arrays(
                [shard.docs, pa.array(np.diff(totals)), pa.array(np.diff(filled))], ["doc", "n_words", "n_distinct_words"]
            )

    doc = matrix.shards.schema["docs"].dataType.elementType
    fields = [T.StructField("doc", doc), T.StructField("n_words", T.LongType()), T.StructField("n_distinct_words", T.LongType())]
    return matrix.shards.mapInArrow(run, T.StructType(fields)).select("doc.*", "n_words", "n_distinct_words")

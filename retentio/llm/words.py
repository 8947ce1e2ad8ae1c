"""Words of whole texts as NumPy arrays, a bounded slice of rows at a time.

Words are runs of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Tokenising works on the UTF-8 bytes of an Arrow
column at once, so a task spends nanoseconds per byte and never holds one
Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes handled at once; a longer text is handled alone and whole.
SLICE_BYTES = 4 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: ASCII other than letters and digits: splits words from their punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """``data``: UTF-8 bytes of all rows; ``inside``: which of them belong to
    words; ``starts`` and ``ends``: byte range of each word; ``first``: index of
    each row's first word, and the word count; ``offsets``: byte range of each row."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Row number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each row's offset; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    array = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = array.buffers()
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def tokenize(texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Words:
    """Split every text at the bytes that ``between`` marks; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    inside = ~between[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    # Texts lie side by side in one buffer: a word also ends where its text does.
    filled = np.diff(offsets) > 0
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads] = inside[heads]
    stops[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return Words(data, inside, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets), offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: A random 64-bit value for each byte value.
BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) << np.uint64(32))


def hash_runs(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, the same in every task; ``data`` holds
    the runs one after another, none of them empty.

    Every byte contributes its random key times an odd random weight of its
    place in the run, so the sum is a multilinear hash of the run.
    """
    if not len(lengths):
        return np.zeros(0, np.uint64)
    begins = np.cumsum(lengths) - lengths
    places = np.arange(len(data)) - np.repeat(begins, lengths)
    weights = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64)) | np.uint64(1)
    return mix(np.add.reduceat(BYTE_KEYS[data] * weights[places], begins) + lengths.astype(np.uint64))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return hash_runs(words.data[words.inside], words.ends - words.starts)


def sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


#: Odd multiplier of the rolling word hashes.
BASE = np.uint64(0x9E3779B97F4A7C15)


def rolling_hash(hashes: np.ndarray, length: int) -> np.ndarray:
    """Polynomial (Rabin-Karp) hash of every run of ``length`` words, modulo 2^64.

    Windows that straddle two texts are included; callers mask them.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    # Doubling: the hash of 2k words joins the hashes of its two halves.
    done, total, at, power, width, left = 0, np.zeros(n, np.uint64), hashes, BASE, 1, length
    while left:
        if left & 1:
            total = total * power + at[done : done + n]
            done += width
        left >>= 1
        if left:
            at = at[:-width] * power + at[width:]
            power = np.uint64(int(power) ** 2 & 0xFFFFFFFFFFFFFFFF)
            width *= 2
    return total


def cuts(*texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text in all columns, or one row."""
    sizes = sum(pc.fill_null(pc.binary_length(t), 0).to_numpy(zero_copy_only=False).astype(np.int64) for t in texts)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield at, to
        at = to


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of bounded text."""
    for batch in batches:
        for low, high in cuts(batch.column(column)):
            yield batch.slice(low, high - low)


def in_slices(function: Callable[..., pa.Array], limit: int = SLICE_BYTES) -> Callable[..., pa.Array]:
    """Apply a function of text columns to one slice of at most ``limit`` bytes after another."""

    def run(*texts: pa.Array) -> pa.Array:
        parts = [function(*[t.slice(low, high - low) for t in texts]) for low, high in cuts(*texts, limit=limit)]
        return pa.concat_arrays(parts) if parts else function(*texts)

    return run


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand Python at most so many rows at a time in jobs that run meanwhile.

    Work on words takes many times the memory of a text, in the executor and in
    each of its Python workers."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _count(texts: pa.Array) -> pa.Array:
    return pa.array(tokenize(texts).counts().astype(np.int64))


#: Number of words; 0 for null and blank texts.
word_count = F.arrow_udf(in_slices(_count), T.LongType())

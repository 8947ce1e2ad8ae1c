"""Toxicity scores from a factorization machine over hashed terms.

Each term has a weight and a short vector; the dot product of two terms' vectors
scores their meeting in one text. So an insult next to the name of a group can
weigh more than the two do apart, which an additive model can't express. Terms
are lower-cased words without punctuation and the first letters of longer words,
so that inflected forms share a term, hashed into a fixed number of slots.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import BASE, PUNCTUATION, hash_words, in_slices, mix, tokenize

STEM_BYTES = 4


class Machine(NamedTuple):
    """``slots``: the row of each hashed term's weight, -1 for terms without one."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def text_terms(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text: row numbers, in order, and slots."""
    words = tokenize(texts, lower=True, between=PUNCTUATION)
    rows = words.rows() * slots
    long = words.ends - words.starts > STEM_BYTES
    stems = np.zeros(long.sum(), np.uint64)
    for i in range(STEM_BYTES):
        stems = stems << np.uint64(8) | words.data[words.starts[long] + i]
    hashes = np.concatenate([hash_words(words), mix(stems + BASE)]) % np.uint64(slots)
    keys = np.unique(np.concatenate([rows, rows[long]]) + hashes.astype(np.int64))
    return keys // slots, keys % slots


def _predict(rows: np.ndarray, terms: np.ndarray, n: int, model: Machine) -> tuple[np.ndarray, np.ndarray]:
    """The raw score of each of n texts, and the sum of its terms' vectors."""
    linear = np.bincount(rows, model.weights[terms], n)
    total = np.stack([np.bincount(rows, v[terms], n) for v in model.vectors.T], axis=1)
    squares = np.bincount(rows, (model.vectors**2).sum(1)[terms], n)
    return model.bias + linear + ((total**2).sum(1) - squares) / 2, total


def _lean(hits: np.ndarray, texts: np.ndarray, share: float) -> np.ndarray:
    """How many deviations the toxic texts of each term are off a share of all its texts."""
    share = np.clip(share, 1e-3, 1 - 1e-3)
    return np.abs(hits - texts * share) / np.sqrt(texts * share * (1 - share) + 1e-9)


def _lean_beside(rows: np.ndarray, terms: np.ndarray, toxic: np.ndarray, others: np.ndarray, n: int, min_texts: int) -> np.ndarray:
    """How clearly each of n terms leans among the texts of one of the ``others``, at most."""
    most = np.zeros(n)
    for other in others:
        has = np.zeros(len(toxic), bool)
        has[rows[terms == other]] = True
        beside = np.flatnonzero(has[rows])
        texts = np.bincount(terms[beside], minlength=n)
        hits = np.bincount(terms[beside], toxic[rows[beside]], n)
        lean = _lean(hits, texts, toxic[has].mean())
        lean[texts < min_texts] = 0
        most = np.maximum(most, lean)
    return most


def choose_terms(
    rows: np.ndarray, terms: np.ndarray, toxic: np.ndarray, slots: int, min_texts: int, max_terms: int, partners: int
) -> np.ndarray:
    """The slots of the terms that take part, in order.

    These lean towards one label, on their own (by 3 deviations) or in the texts
    of one of the ``partners`` terms that lean most (by 6, as so many pairs are
    tried). So a group's name that is neutral alone enters if it changes what an
    insult means. Terms in fewer than ``min_texts`` texts only add noise.
    """
    texts = np.bincount(terms, minlength=slots)
    common = np.flatnonzero(texts >= min_texts)
    place = np.full(slots, -1, np.int32)
    place[common] = np.arange(len(common))
    kept = place[terms] >= 0
    rows, terms = rows[kept], place[terms[kept]]
    alone = _lean(np.bincount(terms, toxic[rows], len(common)), texts[common], toxic.mean() if len(toxic) else 0.0)
    strongest = np.argsort(-alone, kind="stable")[:partners]
    beside = _lean_beside(rows, terms, toxic, strongest[alone[strongest] > 3], len(common), min_texts)
    clear = np.maximum(alone / 3, beside / 6)
    chosen = np.argsort(-clear, kind="stable")[:max_terms]
    return common[np.sort(chosen[clear[chosen] > 1])]


def fit(
    rows: np.ndarray,
    terms: np.ndarray,
    labels: np.ndarray,
    slots: int,
    min_texts: int = 5,
    max_terms: int = 4096,
    partners: int = 64,
    factors: int = 8,
    steps: int = 300,
    batch: int = 2048,
    rate: float = 0.05,
    decay: float = 1e-4,
    seed: int = 0,
) -> Machine:
    """Fit by Adam on the logistic loss of ``batch`` texts at a time.

    ``rows`` must be in order. :func:`choose_terms` says which terms take part.
    """
    n, toxic = len(labels), labels == 1
    rate_of_toxic = np.clip(toxic.mean() if n else 0.0, 1e-3, 1 - 1e-3)
    chosen = choose_terms(rows, terms, toxic, slots, min_texts, max_terms, partners)
    place = np.full(slots, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    kept = place[terms] >= 0
    rows, terms = rows[kept], place[terms[kept]]
    first = np.searchsorted(rows, np.arange(n + 1))

    draws = np.random.Generator(np.random.PCG64(seed))
    start = draws.normal(0, 0.05, (len(chosen), factors))
    values = [np.array([np.log(rate_of_toxic / (1 - rate_of_toxic))]), np.zeros(len(chosen)), start]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    waiting = np.zeros(0, np.int64)
    for step in range(1, steps + 1 if n else 1):
        if len(waiting) < min(batch, n):
            waiting = np.concatenate([waiting, draws.permutation(n)])
        texts, waiting = waiting[:batch], waiting[batch:]
        many = first[texts + 1] - first[texts]
        at = np.repeat(first[texts] - np.cumsum(many) + many, many) + np.arange(many.sum())
        holds = np.zeros((len(texts), len(chosen)), np.float32)
        holds[np.repeat(np.arange(len(texts)), many), terms[at]] = 1

        bias, weights, vectors = values
        sums = holds @ np.column_stack([weights, (vectors**2).sum(1), vectors]).astype(np.float32)
        total = sums[:, 2:]
        raw = bias[0] + sums[:, 0] + ((total**2).sum(1) - sums[:, 1]) / 2
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[texts]) / len(texts)
        pull = holds.T @ np.column_stack([error, error[:, None] * total]).astype(np.float32)
        slopes = [
            np.array([error.sum()]),
            pull[:, 0] + decay * weights,
            pull[:, 1:] - pull[:, :1] * vectors + decay * vectors,
        ]
        pace = rate * min(1.0, 2 * (1 - (step - 1) / steps))  # slower in the second half, to settle
        for i, slope in enumerate(slopes):
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.99 * squares[i] + 0.01 * slope**2
            values[i] = values[i] - pace * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
    return Machine(place, float(values[0][0]), values[1], values[2])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 20000, slots: int = 1 << 20) -> Machine:
    """Fit on documents (doc_id, text) that ``labels`` marks 1 or 0.

    At most ``sample_rows`` labelled documents, picked by hash, take part. Of
    repeated labels the larger counts; null labels count for nothing.
    """
    sample = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("of_doc"))
        .agg(F.max(label).cast("int").alias("mark"))
        .orderBy(F.xxhash64("of_doc"), "of_doc")
        .limit(sample_rows)
    )

    def terms_of(texts: pa.Array) -> pa.Array:
        rows, terms = text_terms(texts, slots)
        ends = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(terms.astype(np.int32)))

    listed = F.arrow_udf(in_slices(terms_of), T.ArrayType(T.IntegerType()))
    # The sample has at most sample_rows rows of two numbers.
    got = (
        docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("of_doc"))
        .select("of_doc", "mark", listed("text").alias("terms"))
        .toArrow()
        .sort_by([("of_doc", "ascending"), ("mark", "ascending")])
        .combine_chunks()
    )
    terms = got["terms"].combine_chunks() if isinstance(got["terms"], pa.ChunkedArray) else got["terms"]
    rows = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy(zero_copy_only=False))
    return fit(rows, terms.flatten().to_numpy().astype(np.int64), got["mark"].to_numpy(), slots)


def toxicity(model: Machine, text: Column) -> Column:
    """A probability from 0 to 1 that the text is toxic; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        rows, terms = text_terms(texts, len(model.slots))
        places = model.slots[terms]
        raw, _ = _predict(rows[places >= 0], places[places >= 0], len(texts), model)
        return pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

    return F.arrow_udf(in_slices(score), T.DoubleType())(text)

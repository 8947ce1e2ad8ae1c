"""Remove passages that an earlier text of the corpus already holds.

Every window of a fixed number of words has a Rabin-Karp hash. A window is a
repeat if the same words also start earlier: in a document of smaller id, or
earlier in the same one. Overlapping repeats merge into maximal intervals, which
are removed.

Most windows occur once, and shuffling them all would move several times the
corpus. So the first pass shuffles only an anchor for each stretch of windows:
the smallest hash of the shorter runs of words inside a window. Equal windows have
equal anchors, so a window whose anchor occurs once occurs once itself, and only
the others are counted one by one. Tasks count within their slices first, and
send each hash once a slice: a passage in a third of all texts floods no task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import Words, hash_words, mix, rolling_hash, slices, tokenize

#: Null ids come after all others.
LAST = (1 << 63) - 1


def _windows(words: Words, length: int) -> np.ndarray:
    """The index of each word that starts a window within its text."""
    rows = words.rows()
    n = max(0, len(rows) - length + 1)
    return np.flatnonzero(rows[:n] == rows[len(rows) - n :])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A sort order of the keys, and where each group of equal keys begins in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else order


def _spread(*parts: np.ndarray) -> np.ndarray:
    """Keys that meet no other row, for rows that need none."""
    key = np.uint64(0)
    for part in parts:
        key = mix(part.astype(np.uint64) + key)
    return key.astype(np.int64)


def _anchors(length: int, inner: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = tokenize(batch["text"])
            starts = _windows(words, length)
            if not len(starts):
                continue
            hashes = hash_words(words)
            anchor = _sliding_min(mix(rolling_hash(hashes, inner)), length - inner + 1)[starts]
            rows = words.rows()[starts]
            order, firsts = _groups(rolling_hash(hashes, length)[starts])
            again = np.ones(len(starts), bool)
            again[order[firsts[np.diff(np.append(firsts, len(order))) == 1]]] = False

            # A stretch: neighbouring windows of one text with the same anchor.
            edge = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1])])
            at = np.flatnonzero(edge)
            sizes = np.diff(np.append(at, len(starts)))
            key, row = anchor[at].view(np.int64), rows[at]
            known = np.logical_or.reduceat(again, at)
            order, firsts = _groups(key)
            many = np.repeat(np.diff(np.append(firsts, len(order))), np.diff(np.append(firsts, len(order))))
            known[order] |= many > 1
            stays = np.zeros(len(key), bool)
            stays[order[firsts]] = True
            doc = batch["doc"].to_numpy(zero_copy_only=False)[row]
            tag = batch["tag"].to_numpy(zero_copy_only=False)[row]
            start = starts[at] - words.first[row]
            key = np.where(stays, key, _spread(doc, tag, start))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (key, doc, tag, start.astype(np.int32), sizes.astype(np.int32), known)],
                ["key", "doc", "tag", "start", "size", "known"],
            )

    return run


def _repeats(length: int, inner: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = tokenize(batch["text"])
            stretches = batch["stretches"]
            row = np.repeat(np.arange(len(stretches)), stretches.value_lengths().to_numpy(zero_copy_only=False))
            flat = stretches.flatten()
            low = flat.field("start").to_numpy(zero_copy_only=False).astype(np.int64) + words.first[row]
            size = flat.field("size").to_numpy(zero_copy_only=False).astype(np.int64)
            wanted = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(wanted, low, 1)
            np.add.at(wanted, low + size, -1)
            starts = np.flatnonzero(np.cumsum(wanted[:-1]) > 0)
            if not len(starts):
                continue
            rows = words.rows()[starts]
            doc = batch["doc"].to_numpy(zero_copy_only=False)[rows]
            tag = batch["tag"].to_numpy(zero_copy_only=False)[rows]
            start = starts - words.first[rows]
            hashes = hash_words(words)
            key = rolling_hash(hashes, length)[starts].view(np.int64)
            # In order of document and start, the first of equal windows in this slice stays open.
            by_place = np.lexsort((start, doc))
            order, firsts = _groups(key[by_place])
            order = by_place[order]
            head = np.repeat(order[firsts], np.diff(np.append(firsts, len(order))))
            known = np.empty(len(key), bool)
            known[order] = (doc[order] != doc[head]) | (start[order] != start[head])

            # Neighbours with the same anchor travel as one row; known repeats need no hashes.
            anchor = _sliding_min(mix(rolling_hash(hashes, inner)), length - inner + 1)[starts].view(np.int64)
            cut = (np.diff(starts) > 1) | (np.diff(rows) > 0) | (anchor[1:] != anchor[:-1]) | (known[1:] != known[:-1])
            at = np.flatnonzero(np.concatenate([[True], cut]))
            doc, tag, start = doc[at], tag[at], start[at]
            runs = pa.ListArray.from_arrays(
                pa.array(np.append(at, len(key)).astype(np.int32)), pa.array(np.where(known, 0, key))
            )
            route = np.where(known[at], _spread(doc, tag, start), anchor[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(route), pa.array(doc), pa.array(tag), pa.array(start.astype(np.int32)), runs, pa.array(known[at])],
                ["key", "doc", "tag", "start", "windows", "known"],
            )

    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = tokenize(batch["text"])
            marks = batch["starts"]
            row = np.repeat(
                np.arange(len(marks)), np.nan_to_num(marks.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            )
            low = marks.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + words.first[row]
            depth = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(depth, low, 1)
            np.add.at(depth, low + length, -1)
            gone = np.cumsum(depth[:-1]) > 0

            # Maximal intervals of removed words within each text.
            rows = words.rows()
            same = rows[1:] == rows[:-1]
            begins, ends = gone.copy(), gone.copy()
            begins[1:] &= ~(gone[:-1] & same)
            ends[:-1] &= ~(gone[1:] & same)
            begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
            base = words.first[rows[begins]]
            intervals = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(begins, words.first).astype(np.int32)),
                pa.StructArray.from_arrays(
                    [pa.array((begins - base).astype(np.int32)), pa.array((ends + 1 - base).astype(np.int32))], ["start", "end"]
                ),
            )

            # The bytes of kept words, and one space after each that another kept one follows.
            kept = np.flatnonzero(~gone)
            between = words.ends[kept[:-1][rows[kept[:-1]] == rows[kept[1:]]]]
            data, stays = words.data.copy(), words.inside.copy()
            stays[stays] = np.repeat(~gone, words.ends - words.starts)
            data[between], stays[between] = 32, True
            bounds = np.concatenate([[0], np.cumsum(stays, dtype=np.int64)])[words.offsets]
            text = pa.LargeStringArray.from_buffers(len(marks), pa.py_buffer(bounds), pa.py_buffer(data[stays]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words.counts().astype(np.int64)), intervals, text.cast(pa.string())],
                ["doc_id", "n_words", "removed", "kept_text"],
            )

    return run


def remove_repeats(docs: DataFrame, length: int = 20, inner: int = 8) -> DataFrame:
    """One row per document: doc_id, n_words, removed (start and end word numbers
    of maximal intervals, end exclusive) and kept_text (other words joined by one space).

    ``docs`` has an integer doc_id and text. Null texts have no words. Rows with a
    null id come last and count as one document, whose texts are told apart by 64-bit hashes. Windows of rows alike in doc_id
    and text are the same windows, so neither row repeats the other. ``inner`` is
    the length of the runs that anchor a window.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("tag"),
        "text",
    )
    stretches = (
        keyed.select("doc", "tag", "text")
        .mapInArrow(_anchors(length, inner), "key long, doc long, tag long, start int, size int, known boolean")
        .withColumn("met", F.count("*").over(Window.partitionBy("key")))
        .where("known OR met > 1")
        .groupBy("doc", "tag")
        .agg(F.collect_list(F.struct("start", "size")).alias("stretches"))
    )
    first = Window.partitionBy("key", "window").orderBy("doc", "start")
    marks = (
        keyed.join(stretches, ["doc", "tag"])
        .select("doc_id", "doc", "tag", "text", "stretches")
        .mapInArrow(_repeats(length, inner), "key long, doc long, tag long, start int, windows array<long>, known boolean")
        .repartition("key")
        .select("key", "doc", "tag", "start", "known", F.posexplode("windows").alias("next", "window"))
        .withColumn("start", F.col("start") + F.col("next"))
        .withColumn("turn", F.rank().over(first))
        .where("known OR turn > 1")
        .groupBy("doc", "tag")
        .agg(F.collect_set("start").alias("starts"))
    )
    return (
        keyed.join(marks, ["doc", "tag"], "left")
        .select("doc_id", "doc", "tag", "text", "starts")
        .mapInArrow(
            _remove(length), "doc_id long, n_words long, removed array<struct<start:int,end:int>>, kept_text string"
        )
    )

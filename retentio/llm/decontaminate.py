"""Find benchmark passages in training texts with a positional inverted index.

The index stores where each term of the benchmark stands in the corpus:
(term, document, position). A phrase is looked up from its rarest terms: the
positions of the rarest give candidate starts, and the lists of the next ones,
shifted by the terms' places in the phrase, must agree. What is left is compared
with the text itself, so matches are exact.

Everything runs on built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_dir

#: Letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The most rows of a term or phrase table that are sent to every executor.
BROADCAST_ROWS = 200_000


def words_of(text: Column) -> Column:
    """Lower-cased words (A-Z only); none for null."""
    found = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def _small(table: DataFrame) -> DataFrame:
    """Broadcast a table that is known to be small; a larger one is joined by shuffle."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def build_index(docs: DataFrame, terms: DataFrame, path: str) -> DataFrame:
    """Write the postings of ``terms`` (one column, term) in ``docs`` (doc_id, text)
    to a new folder and return them: term, doc_id, text_hash and pos, from 0.

    Each task writes its own documents' postings, so building needs no shuffle.
    """
    placed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(words_of(F.col("text"))).alias("pos", "term"))
    placed.join(_small(terms), "term").select("term", "doc_id", "text_hash", "pos").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def phrases_of(items: DataFrame, length: int = 10) -> DataFrame:
    """The distinct runs of ``length`` words in ``items`` (item_id, text), with their items.

    A shorter text is one phrase; a text without words has none.
    """
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))),
        lambda i: F.slice("words", i, length),
    )
    return (
        words.select("item_id", F.explode(runs).alias("terms"))
        .groupBy("terms")
        .agg(F.collect_set("item_id").alias("items"))
        .select(F.array_join("terms", " ").alias("phrase"), "terms", "items")
    )


def search(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Where the three rarest terms of a phrase stand in their places, or at most
    ``slop`` words off: doc_id, text_hash, start (of the phrase) and phrase.

    With ``slop=0`` these are all places where the phrase can be; above it, they
    are proximity matches.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    placed = phrases.select("phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("place", "term"))
    ranked = cut_lineage(
        placed.join(counts, "term")
        .groupBy("phrase", "size")
        .agg(F.array_sort(F.collect_list(F.struct("n", "term", "place"))).alias("rare"))
        .where(F.size("rare") == F.col("size"))  # a phrase with a term that the corpus lacks isn't there
        .select("phrase", *[F.col("rare")[F.least(F.size("rare") - 1, F.lit(i))].alias(f"rare{i}") for i in range(3)])
    )
    found = (
        index.join(_small(ranked), F.col("term") == F.col("rare0.term"))
        .withColumn("start", F.col("pos") - F.col("rare0.place"))
        .where(F.col("start") >= -slop)
        .select("doc_id", "text_hash", "start", "phrase", "rare1", "rare2")
    )
    for i in (1, 2):
        wanted = ranked.select(F.col(f"rare{i}.term").alias("term")).distinct()
        lists = index.join(_small(wanted), "term", "left_semi").select(
            F.col("term").alias("t"), F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), F.col("pos").alias("p")
        )
        if slop:
            lists = lists.withColumn("p", F.explode(F.sequence(F.col("p") - slop, F.col("p") + slop)))
        found = found.join(
            lists,
            F.col("doc_id").eqNullSafe(F.col("d"))
            & (F.col("text_hash") == F.col("h"))
            & (F.col(f"rare{i}.term") == F.col("t"))
            & (F.col("start") + F.col(f"rare{i}.place") == F.col("p")),
            "left_semi",
        )
    return found.select("doc_id", "text_hash", "start", "phrase").distinct()


def find_passages(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """One row per document: doc_id, text, n_words and passages, an array of start
    (word number from 0), size (words) and items, for every phrase of ``items``
    that the text holds.

    Null and empty texts have no words and no passages. Rows alike in doc_id and
    text get alike passages.
    """
    phrases = cut_lineage(phrases_of(items, length))
    terms = phrases.select(F.explode("terms").alias("term")).distinct()
    own = docs.select("doc_id", "text")
    index = build_index(own, terms, f"{scratch_dir(docs.sparkSession, 'postings')}/index")
    candidates = (
        search(index, phrases)
        .join(_small(phrases.select("phrase", "items")), "phrase")
        .groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"))
        .agg(F.collect_list(F.struct("start", "phrase", "items")).alias("found"))
    )
    words = own.withColumn("text_hash", F.xxhash64("text")).join(
        candidates, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left"
    )
    held = F.filter(
        F.coalesce("found", F.array()),
        lambda m: F.array_join(F.slice("words", m["start"] + 1, F.size(F.split(m["phrase"], " "))), " ") == m["phrase"],
    )
    return words.select("doc_id", "text", "found", words_of(F.col("text")).alias("words")).select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.transform(
            held,
            lambda m: F.struct(m["start"].alias("start"), F.size(F.split(m["phrase"], " ")).alias("size"), m["items"].alias("items")),
        ).alias("passages"),
    )

"""Corpus jobs over a folder of tables: ``job(spark, tables_dir)``.

``documents`` holds doc_id, text, lang and source; ``labels`` holds doc_id and
the marks quality and toxic; ``benchmark`` holds item_id and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_dir
from .archives import convert_archives, read_archives
from .chat_trees import format_trees, read_loss_texts, read_turns
from .credentials import KINDS, find_credentials
from .decontaminate import find_passages
from .filter_audit import filter_orders, judge
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .ngram_join import join_similar
from .quality_list import learn_rules, text_counts, too_short_or_repetitive, verdict
from .repeated_passages import remove_repeats
from .ring_shards import ring_shards
from .toxicity import toxicity, train
from .whitening import fit_whitening, whiten


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mix_sources(_read(spark, tables_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"
    )


def shard_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, with each document's place in its shard."""
    docs = _read(spark, tables_dir, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    # The operator's slots need no text, so only what it derives from it is shuffled.
    return ring_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document, and whether fixed limits and learned rules keep it."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    rules = learn_rules(docs, _read(spark, tables_dir, "labels"))
    counted = docs.select("doc_id", text_counts("text").alias("counts"))
    failed = too_short_or_repetitive(F.col("counts"))
    return counted.select(
        "doc_id",
        *[F.col("counts")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & verdict(rules, F.col("counts"))).alias("kept"),
    )


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document: counts by kind and spans as kind:start:end."""
    found = find_credentials(_read(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        names = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and read them back.

    A conversation is a tree without forks: each turn replies to the one before.
    Rows of equal turn follow by role and text; a null turn comes last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    messages = conversations.select(
        F.col("conv_id").alias("tree_id"),
        F.row_number().over(order).alias("node_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    ).withColumn("parent_id", F.col("node_id") - 1)
    read = format_trees(messages).select(
        F.col("tree_id").alias("conv_id"),
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learnt"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document; a quarter of the ids never takes part in training."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs, _read(spark, tables_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in ten-word runs of benchmark items."""
    found = find_passages(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
    places = F.transform("passages", lambda p: F.sequence(p["start"], p["start"] + p["size"] - 1))
    items = F.array_distinct(F.flatten(F.transform("passages", lambda p: p["items"])))
    return found.select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(F.flatten(places))).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.transform(items, lambda i: i.cast("string"))), ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones hold."""
    left = remove_repeats(_read(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return left.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document, by pairs of words."""
    return near_duplicates(_read(spark, tables_dir, "documents"), size=2)


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language, in all 120 orders of applying them."""
    judged = judge(_read(spark, tables_dir, "documents"))
    labels = (
        _read(spark, tables_dir, "labels")
        .where("doc_id IS NOT NULL")
        .groupBy(F.col("doc_id").alias("of_doc"))
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    )
    marked = judged.join(labels, F.col("doc_id") == F.col("of_doc"), "left")
    counts = filter_orders(marked, "ABCDE", {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
    return counts.select("part", F.array_join("order", "").alias("filter_order"), "step", *counts.columns[3:])


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding on the eight leading components of all, scaled to variance 1."""
    vectors = _read(spark, tables_dir, "embeddings")
    model = fit_whitening(vectors)
    shares = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    found = vectors.select("vec_id", whiten(model, F.col("embedding")).alias("w")).where("w IS NOT NULL")
    return found.select(
        "vec_id", F.col("w.deviation").try_cast("long").alias("deviation"), F.posexplode("w.whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents that share 80 percent of their five-word n-grams with one another."""
    return join_similar(_read(spark, tables_dir, "documents"))


def convert_page_archives(spark: SparkSession, arc_dir: str) -> DataFrame:
    """Convert ARC files of pages to WARC and read them back: what became of each page.

    The HTTP header X-Page-Id names the page.
    """
    warc_dir = f"{scratch_dir(spark, 'archives')}/warc"
    convert_archives(spark, arc_dir, warc_dir, first_by="X-Page-Id")
    pages = cut_lineage(
        read_archives(spark, warc_dir, payloads=False).select(
            F.col("http_headers")["x-page-id"].try_cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            "record_id",
            F.col("refers_to").alias("first_id"),
        )
    )
    firsts = pages.where("record_type = 'response'").select(
        F.col("record_id").alias("id"), F.col("page_id").alias("refers_to")
    )
    # Only revisits refer to a page; all others would meet at one empty key.
    revisits = pages.where("first_id IS NOT NULL").join(firsts, F.col("first_id") == F.col("id"), "left")
    others = pages.where("first_id IS NULL").withColumn("refers_to", F.lit(None).cast("long"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id"]
    return others.select(*columns).union(revisits.select(*columns))

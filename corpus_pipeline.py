"""From raw documents to shards ready for training, one stage at a time.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` writes
a stage's result as Parquet in the shared folder and reads it back for the next,
so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.columns import set_aside
from retentio.llm.decontaminate import find_passages, words_of
from retentio.llm.mixing import draw_mix, mix_sources
from retentio.llm.near_duplicates import near_duplicates
from retentio.llm.quality_list import learn_rules, text_counts, too_short_or_repetitive, verdict
from retentio.llm.ring_shards import ring_shards
from retentio.session import cut_lineage, scratch_dir

#: So many words in a row tell a benchmark item; clean texts share shorter runs by chance.
PASSAGE_WORDS = 10

#: A shard of the mix is shuffled in one task: about 100 MB of text at most.
SHARD_WORDS = 1 << 24


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fixed limits or the learned rules reject."""
    rules = learn_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    aside, back = set_aside(docs)
    counts = F.col("counts")
    judged = docs.select(*aside, text_counts("text").alias("counts"))
    return judged.where(~too_short_or_repetitive(counts) & verdict(rules, counts)).select(*back)


def number_documents(docs: DataFrame) -> DataFrame:
    """One row of each doc_id and text: the columns of ``docs``, set aside, and a
    unique number in the order of doc_id, null last."""
    aside, _ = set_aside(docs)
    doc_id = F.col("doc_id").cast("long")
    if docs.groupBy(doc_id.alias("id")).count().where("count > 1 OR id IS NULL").isEmpty():
        return docs.select(*aside, doc_id.alias("number"))  # the ids will do
    key = F.struct(doc_id.isNull().alias("none"), F.coalesce(doc_id, F.lit(0)).alias("id"), F.xxhash64("text").alias("hash"))
    numbers = cut_lineage(
        docs.select(key.alias("of")).distinct().orderBy("of").withColumn("number", F.monotonically_increasing_id())
    )
    rows = docs.select(*aside, key.alias("key")).dropDuplicates(["key"])
    folder = f"{scratch_dir(docs.sparkSession, 'numbered')}/rows"
    rows.join(numbers, F.col("key") == F.col("of")).drop("key", "of").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the row of smallest id of each group of near duplicates.

    Of rows alike in doc_id and text one stays. Different texts are told apart
    even if they share an id or have none.
    """
    _, back = set_aside(docs)
    rows = number_documents(docs)
    found = near_duplicates(rows.select(F.col("number").alias("doc_id"), F.col("own text").alias("text")))
    gone = found.where(~F.col("kept")).select(F.col("doc_id").alias("gone"))
    return rows.join(gone, F.col("number") == F.col("gone"), "left_anti").select(*back)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ``PASSAGE_WORDS`` words in a row of a benchmark item.

    Shorter items, such as a single word, drop nothing.
    """
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    long = benchmark.where(F.size(words_of(F.col("text"))) >= PASSAGE_WORDS)
    found = find_passages(docs, long, PASSAGE_WORDS).where(F.size("passages") > 0)
    gone = found.select(F.col("doc_id").alias("gone_id"), F.xxhash64("text").alias("gone_hash")).distinct()
    aside, back = set_aside(docs)
    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("hash") == F.col("gone_hash"))
    return docs.select(*aside, "doc_id", F.xxhash64("text").alias("hash")).join(gone, same, "left_anti").select(*back)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for."""
    return draw_mix(docs, mix_sources(docs, shards=64, shard_words=SHARD_WORDS)).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give each row a shard and its place there."""
    return ring_shards(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

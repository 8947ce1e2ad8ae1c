"""Empty tables, nulls everywhere and extra columns named like the operators' own."""

import corpus_pipeline
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from retentio.llm import chat_trees, credentials, decontaminate, mixing, near_duplicates
from retentio.llm import quality_list, queries, repeated_passages, ring_shards, toxicity

cloudpickle.register_pickle_by_value(corpus_pipeline)

#: Names that the operators give to columns on their way.
CLASHING = (
    "a b block cell component counts doc doc_hash found gone group key kept mark mix_id mix_key mix_pass mix_shard "
    "mix_shards n of_cell of_doc first_slot parts place ring_cell ring_place row shard shards slot size starts tag target "
    "text_counts text_hash words"
).split()


@pytest.fixture()
def crowded(corpus):
    """The documents with a column of each clashing name."""
    return corpus.select("doc_id", "text", "source", *[F.lit(f"own {c}").alias(c) for c in CLASHING])


@pytest.fixture()
def tables(spark, scratch, crowded):
    """A folder with the tables that the pipeline reads, each with null rows."""
    crowded.write.parquet(f"{scratch}/documents.parquet")
    labels = [(1, 1, 0), (1, 1, 0), (5, 0, 1), (9, None, None), (None, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").withColumn("gone", F.lit(1)).write.parquet(
        f"{scratch}/labels.parquet"
    )
    items = [(1, " ".join(f"word{i}" for i in range(20, 30))), (None, "nobody's text"), (3, None), (4, "")]
    spark.createDataFrame(items, "item_id long, text string").withColumn("words", F.lit(1)).write.parquet(
        f"{scratch}/benchmark.parquet"
    )
    return scratch


OPERATORS = {
    "near duplicates": near_duplicates.near_duplicates,
    "repeats": repeated_passages.remove_repeats,
    "credentials": credentials.find_credentials,
    "shards": ring_shards.ring_shards,
    "mix": mixing.mix_sources,
    "passages": lambda docs: decontaminate.find_passages(docs, docs.select(F.col("doc_id").alias("item_id"), "text", "words")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_change_nothing(name, corpus, crowded):
    plain = OPERATORS[name](corpus.select("doc_id", "text", "source", F.lit(0).alias("words")))
    got = OPERATORS[name](crowded)
    own = [c for c in plain.columns if c != "words"]
    assert got.count() == corpus.count()
    if name != "mix":  # of equal rows, either may come first
        assert sorted(map(str, got.select(own).collect())) == sorted(map(str, plain.select(own).collect()))


@pytest.mark.parametrize("name", OPERATORS)
def test_no_documents_give_no_rows(name, crowded):
    assert OPERATORS[name](crowded.limit(0)).count() == 0


def test_models_without_documents_or_labels(spark, crowded):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.train(crowded, none)
    scores = [r[0] for r in crowded.select(toxicity.toxicity(model, F.col("text"))).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert quality_list.learn_rules(crowded.limit(0), none) == []


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES)))
def test_stages_take_extra_columns_and_empty_tables(spark, tables, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    name, run = corpus_pipeline.STAGES[stage]
    got = run(spark, docs, tables)
    if name != "shards":
        assert got.columns == docs.columns
    assert got.count() > 0 or name == "quality rules"
    assert {r["words"] for r in got.select("words").distinct().collect()} <= {"own words"}
    assert run(spark, docs.limit(0), tables).count() == 0


def test_pipeline_of_odd_rows(spark, tables):
    # Documents 1, 2 and 10 hold the benchmark item; all others are short, blank or repetitive.
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, tables).collect()}
    assert kept == set()


def test_near_duplicates_go_by_row(spark):
    # Made-up texts: repeated rows, copies without an id, and an id that two texts share.
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(1, one), (1, one), (2, two), (2, one + " end"), (None, three), (None, three), (None, two), (5, two + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("number", F.lit("own"))
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(str, got.collect())) == sorted(
        map(str, spark.createDataFrame([(1, one, "own"), (2, two, "own"), (None, three, "own")], docs.schema).collect())
    )


def test_short_benchmark_items_drop_no_documents(spark, scratch):
    items = [(1, "word3"), (2, "word1 word2"), (3, " ".join(f"word{i}" for i in range(9))), (4, " ".join(f"leak{i}" for i in range(10)))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean, leaked = " ".join(f"word{i}" for i in range(60)), "so " + " ".join(f"leak{i}" for i in range(12))
    docs = spark.createDataFrame([(1, clean), (2, leaked), (3, "word3")], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()} == {1, 3}


def test_odd_conversations(spark):
    # Made-up turns: equal and null turn numbers, null roles, texts and conversation.
    rows = [(1, 0, "user", None), (1, 0, "user", None), (1, None, None, "x"), (None, 1, "assistant", "y"), (2, 5, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("n", F.lit(1))
    got = {r["conv_id"]: r for r in queries.format_conversations(turns).collect()}
    assert {k: r["n_turns"] for k, r in got.items()} == {1: 3, None: 1, 2: 1}
    assert got[None]["loss_chars"] == 1 and got[2]["loss_chars"] == 0
    assert queries.format_conversations(turns.limit(0)).count() == 0
    assert chat_trees.reply_branches(
        spark.createDataFrame([], "tree_id long, node_id long, parent_id long, score double")
    ).count() == 0

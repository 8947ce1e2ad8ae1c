"""Reply trees turned into training conversations.

A message may have several replies. Every way from a root to a leaf is a
branch; branches are ranked by their total score, and each chosen branch is
formatted as one conversation. Self-joins double the distance between a message
and the ancestor that it knows, so a tree of depth d takes log2(d) of them.

The format is ``<|im_start|>role`` newline ``text<|im_end|>`` newline per turn.
Control strings inside texts get a backslash after their first character, one
more if some are there, so no text can pose as markup and reading restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

START, END = "<|im_start|>", "<|im_end|>"

#: Control strings of common chat templates: an opening character and the rest.
CONTROL = r"([<\[])(\\*)(\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    # A doubled backslash becomes a marker first, so that it can't start a "\n".
    marked = F.replace(unescape(role), F.lit("\\\\"), F.lit("\x00"))
    return F.replace(F.replace(marked, F.lit("\\n"), F.lit("\n")), F.lit("\x00"), F.lit("\\"))


def reply_branches(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The chosen branches of each tree: tree_id, branch (1 is best), place (0 is
    the root) and node_id.

    ``messages`` has tree_id, node_id (unique in its tree), parent_id and score.
    A branch's score is the sum over its messages; null counts 0, ties go to the
    smaller leaf id. A parent that is null or absent makes a root. Messages whose
    ancestors form a loop, or without a node_id, belong to no branch.
    ``branches=None`` keeps all.
    """
    nodes = cut_lineage(
        messages.where(F.col("node_id").isNotNull())
        .groupBy("tree_id", "node_id")
        .agg(F.min("parent_id").alias("parent_id"), F.sum(F.coalesce("score", F.lit(0.0))).alias("score"))
    )
    known = nodes.select(F.col("tree_id").alias("t"), F.col("node_id").alias("n"))
    same_tree = F.col("tree_id").eqNullSafe(F.col("t"))
    # up: the ancestor 2^k levels above, null past the root; total: score on the way there.
    links = nodes.join(known, same_tree & (F.col("parent_id") == F.col("n")), "left").select(
        "tree_id", "node_id", F.col("n").alias("up"), F.col("score").alias("total")
    )
    levels, open_before = [], -1
    while True:
        links = cut_lineage(links)
        open_ = links.where(F.col("up").isNotNull()).count()
        if open_ in (0, open_before):
            break
        levels.append(links)
        open_before = open_
        above = links.select(
            F.col("tree_id").alias("t"), F.col("node_id").alias("n"), F.col("up").alias("far"), F.col("total").alias("more")
        )
        # Messages that have reached their root rest; only the others go on.
        going = links.where(F.col("up").isNotNull()).join(above, same_tree & (F.col("up") == F.col("n")))
        links = going.select(
            "tree_id", "node_id", F.col("far").alias("up"), (F.col("total") + F.col("more")).alias("total")
        ).unionByName(links.where(F.col("up").isNull()))

    parents = nodes.select(F.col("tree_id").alias("t"), F.col("parent_id").alias("n")).distinct()
    leaves = links.where(F.col("up").isNull()).join(
        parents, same_tree & (F.col("node_id") == F.col("n")), "left_anti"
    )
    ranked = leaves.withColumn(
        "branch", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("total"), "node_id"))
    )
    if branches is not None:
        ranked = ranked.where(F.col("branch") <= branches)
    found = cut_lineage(ranked.select("tree_id", "branch", F.lit(0).alias("above"), "node_id"))
    for k, level in enumerate(levels):
        jumps = level.where(F.col("up").isNotNull()).select(
            F.col("tree_id").alias("t"), F.col("node_id").alias("n"), "up"
        )
        higher = found.join(jumps, same_tree & (F.col("node_id") == F.col("n"))).select(
            "tree_id", "branch", (F.col("above") + (1 << k)).alias("above"), F.col("up").alias("node_id")
        )
        # Each level uses the last one twice, so the plan would double without a cut.
        found = cut_lineage(found.unionByName(higher))
    last = F.max("above").over(Window.partitionBy("tree_id", "branch"))
    return found.select("tree_id", "branch", (last - F.col("above")).alias("place"), "node_id")


def format_trees(messages: DataFrame, branches: int | None = 1, learn_from: str = "assistant") -> DataFrame:
    """Chosen branches as conversations: tree_id, branch, formatted, and loss_spans
    (start and length, in code points of ``formatted``, of the texts to learn from).

    ``messages`` also has role and text; null counts as empty. Of rows with equal
    tree_id and node_id, one counts.
    """
    turn = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = messages.groupBy(F.col("tree_id").alias("t"), F.col("node_id").alias("n")).agg(F.min(turn).alias("turn"))
    turns = (
        reply_branches(messages, branches)
        .join(said, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("node_id") == F.col("n")))
        .select(
            "tree_id",
            "branch",
            F.struct(
                "place",
                F.concat(F.lit(START), _escape_role(F.col("turn.role")), F.lit("\n")).alias("head"),
                escape(F.col("turn.text")).alias("body"),
                (F.col("turn.role") == learn_from).alias("learn"),
            ).alias("turn"),
        )
    )
    whole = turns.groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    tail = END + "\n"
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + F.length(t["head"]) + F.length(t["body"]) + len(tail)).alias("at"),
            F.when(
                t["learn"],
                F.concat(
                    acc["spans"],
                    F.array(
                        F.struct((acc["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length"))
                    ),
                ),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(tail))), "")
    return whole.select("tree_id", "branch", text.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text, as they were."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            _unescape_role(F.substring_index(F.substr(t, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
            unescape(F.substr(t, F.instr(t, "\n") + 1)).alias("text"),
        ),
    )


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were."""
    return F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"])))

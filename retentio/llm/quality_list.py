"""Quality rules learned as a decision list.

Sequential covering on labelled documents: grow a conjunction of thresholds on
text statistics that singles out one class, prune it on rows set aside, keep it
if it is precise enough, drop the rows it covers, repeat. The ordered rules are
readable and run as one Spark conditional expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import BASE, SPACE, hash_runs, hash_words, in_slices, mix, rolling_hash, sums, tokenize

SYMBOLS = b"#*$%&|<>"
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_distinct_words",
)


def _distinct_in_row(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether it stands for its row's equal items, and how many there are."""
    keys = mix(hashes + mix(rows.astype(np.uint64) + BASE))
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    group = np.cumsum(new) - 1
    first, many = np.empty(len(keys), bool), np.empty(len(keys), np.int64)
    first[order] = new
    many[order] = np.bincount(group)[group] if len(keys) else 0
    return first, many


def count_text(texts: pa.Array) -> pa.Array:
    """The COUNTS of every whole text; all 0 for null.

    word_chars: code points in words. n_dup_lines: lines with a word that equal
    an earlier line. n_repeat_words: words inside 3-word windows that the text
    holds twice or more.
    """
    words = tokenize(texts)
    data, offsets, first = words.data, words.offsets, words.first
    n = len(offsets) - 1
    hashes, rows = hash_words(words), words.rows()
    space = SPACE[data]

    # Lines: runs of bytes other than newline within one text.
    inside = data != 10
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    packed = data[inside]
    lengths = np.diff(np.concatenate([np.cumsum(inside, dtype=np.int64)[starts] - 1, [len(packed)]]))
    line_rows = np.searchsorted(offsets, starts, side="right") - 1
    blank = sums(~space, np.append(starts, len(data))) == 0 if len(starts) else np.zeros(0, bool)
    line_first, _ = _distinct_in_row(line_rows, hash_runs(packed, lengths))

    repeated = np.zeros(len(rows) + 1, np.int64)
    windows = rolling_hash(hashes, 3)
    whole = np.flatnonzero(rows[: len(windows)] == rows[2:]) if len(windows) else np.zeros(0, np.int64)
    _, many = _distinct_in_row(rows[whole], windows[whole])
    twice = whole[many > 1]
    np.add.at(repeated, twice, 1)
    np.add.at(repeated, twice + 3, -1) if len(twice) else None
    word_first, _ = _distinct_in_row(rows, hashes)

    values = {
        "n_words": words.counts(),
        "word_chars": sums(~space & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets),
        "n_dup_lines": np.bincount(line_rows[~line_first & ~blank], minlength=n),
        "n_repeat_words": sums(np.cumsum(repeated[:-1]) > 0, first),
        "n_lines": np.bincount(line_rows[~blank], minlength=n),
        "n_upper": sums((data >= 65) & (data <= 90), offsets),
        "n_digits": sums((data >= 48) & (data <= 57), offsets),
        "n_distinct_words": np.bincount(rows[word_first], minlength=n),
    }
    return pa.StructArray.from_arrays([pa.array(values[c].astype(np.int64)) for c in COUNTS], list(COUNTS))


text_counts = F.arrow_udf(in_slices(count_text), T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))


def features(counts: Column) -> dict[str, Column]:
    """The statistics that rules may test, from a column of COUNTS; shares of nothing are 0."""

    def share(part: str, of: str) -> Column:
        return F.coalesce(F.try_divide(counts[part].cast("double"), counts[of].cast("double")), F.lit(0.0))

    return {
        "n_words": counts["n_words"].cast("double"),
        "mean_word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "words_per_line": share("n_words", "n_lines"),
        "upper_share": share("n_upper", "word_chars"),
        "digit_share": share("n_digits", "word_chars"),
        "distinct_share": share("n_distinct_words", "n_words"),
    }


class Rule(NamedTuple):
    """If every (feature, above, threshold) holds, the label is ``label``."""

    tests: tuple[tuple[str, bool, float], ...]
    label: int


def _covers(tests, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for name, above, cut in tests:
        hit &= (table[name] > cut) if above else (table[name] <= cut)
    return hit


def _grow(table: dict[str, np.ndarray], wanted: np.ndarray, max_tests: int) -> list[tuple[str, bool, float]]:
    """Add the test with the largest information gain until no other row is covered."""
    tests, hit = [], np.ones(len(wanted), bool)
    while len(tests) < max_tests and (~wanted[hit]).any() and wanted[hit].any():
        yes, before = wanted[hit], np.log2(wanted[hit].mean())
        best = (1e-9, None)
        for name, values in table.items():
            order = np.argsort(values[hit], kind="stable")
            v, w = values[hit][order], np.cumsum(yes[order])
            cuts = np.flatnonzero(v[1:] > v[:-1])
            for above in (False, True):
                good = (w[-1] - w[cuts]) if above else w[cuts]
                size = (len(v) - 1 - cuts) if above else cuts + 1
                gain = np.where(good > 0, good * (np.log2(np.maximum(good, 0.5) / size) - before), 0.0)
                if len(gain) and gain.max() > best[0]:
                    i = cuts[gain.argmax()]
                    best = (gain.max(), (name, above, float((v[i] + v[i + 1]) / 2)))
        if best[1] is None:
            break
        tests.append(best[1])
        hit = _covers(tests, table, len(wanted))
    return tests


def learn_list(
    table: dict[str, np.ndarray], labels: np.ndarray, min_precision: float = 0.9, max_rules: int = 16, max_tests: int = 4
) -> list[Rule]:
    """Learn rules for both labels; the first that holds decides, and what none covers is 1.

    Each turn grows a rule for either label on two thirds of the rows left and
    prunes it on the rest: tests go from the end as long as (right - wrong) /
    covered doesn't fall. Of the rules that are precise enough, the one that tells
    most about its rows joins the list, and these rows leave. Precise means
    that, within a standard error, the other label has at most 1 - ``min_precision``
    of a rule's rows; for rules of label 1, of its share of all rows, so that
    exceptions let few bad rows through even where these are rare. Once a rule says
    what is good, a last one without tests may call all the rest bad.
    """
    n = len(labels)
    grow = np.random.Generator(np.random.PCG64(0)).permutation(n) % 3 > 0
    left, rules = np.ones(n, bool), []
    wrong_at_most = {0: 1 - min_precision, 1: (1 - min_precision) * (labels == 0).mean() if n else 0.0}

    def learn(label: int) -> tuple[float, Rule | None, np.ndarray]:
        """The rule's information gain over the rows left, the rule, and the rows it covers."""
        right, part, rest = labels == label, left & grow, left & ~grow
        tests = _grow({k: v[part] for k, v in table.items()}, right[part], max_tests)

        def value(tests):
            hit = _covers(tests, table, n) & rest
            return (2 * right[hit].sum() - hit.sum()) / max(1, hit.sum())

        fewest = 0 if label == 0 and any(rule.label == 1 for rule in rules) else 1
        while len(tests) > fewest and value(tests[:-1]) >= value(tests):
            tests = tests[:-1]
        hit = _covers(tests, table, n) & left
        wrong = ((~right[hit]).sum() + 1) / (hit.sum() + 2)
        if len(tests) < fewest or hit.sum() < 5 or wrong + (wrong * (1 - wrong) / hit.sum()) ** 0.5 > wrong_at_most[label]:
            return 0.0, None, hit
        return right[hit].sum() * np.log2((1 - wrong) / right[left].mean()), Rule(tuple(tests), label), hit

    while len(rules) < max_rules and left.any():
        _, rule, hit = max((learn(0), learn(1)), key=lambda found: (found[1] is not None, found[0]))
        if rule is None:
            break
        rules.append(rule)
        left &= ~hit
    while rules and rules[-1].label == 1:  # says no more than the default
        rules.pop()
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 20000, **options) -> list[Rule]:
    """Learn from documents (doc_id, text) that ``labels`` marks 1 for good and 0 for bad.

    At most ``sample_rows`` labelled documents, picked by hash, take part; only
    their statistics reach the driver. Null labels count for nothing. Without
    any labelled document there are no rules, and everything stays.
    """
    sample = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("of_doc"))
        .agg(F.min(label).cast("int").alias("mark"))
        .orderBy(F.xxhash64("of_doc"), "of_doc")
        .limit(sample_rows)
    )
    # The sample has at most sample_rows rows of two numbers.
    counted = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("of_doc")).select(
        "of_doc", "mark", text_counts("text").alias("counts")
    )
    rows = counted.select("of_doc", "mark", *[c.alias(k) for k, c in features(F.col("counts")).items()])
    got = rows.toPandas().sort_values(["of_doc", "n_words", "mean_word_length"])
    names = [c for c in got.columns if c not in ("of_doc", "mark")]
    return learn_list({c: got[c].to_numpy(float) for c in names}, got["mark"].to_numpy(int), **options)


def verdict(rules: list[Rule], counts: Column) -> Column:
    """What the first rule that holds says: True for good; True as well if none holds."""
    by = features(counts)
    chain = None
    for rule in rules:
        holds = F.lit(True)
        for name, above, cut in rule.tests:
            holds &= (by[name] > F.lit(cut)) if above else (by[name] <= F.lit(cut))
        chain = (F if chain is None else chain).when(holds, F.lit(rule.label == 1))
    return F.lit(True) if chain is None else chain.otherwise(F.lit(True))


def describe(rules: list[Rule]) -> list[str]:
    """The rules as text, in order."""
    return [
        "if " + (" and ".join(f"{n} {'>' if a else '<='} {c:.4g}" for n, a, c in r.tests) or "none holds") + f" then {r.label}"
        for r in rules
    ]


def too_short_or_repetitive(counts: Column, min_words: int = 50, max_repeated: int = 50) -> Column:
    """Fewer words than ``min_words``, or more than ``max_repeated`` percent of them in repeated 3-word windows."""
    return (counts["n_words"] < min_words) | (100 * counts["n_repeat_words"] > max_repeated * counts["n_words"])

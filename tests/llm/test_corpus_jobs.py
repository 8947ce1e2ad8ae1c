"""Corpus jobs over whole tables against plain Python versions of what they state."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest

from retentio.llm import queries
from retentio.llm.mixing import target_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def read(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def as_counts(rows, names):
    return Counter(tuple(r[n] for n in names) for r in rows)


def test_quality_counts(spark, folder):
    names = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    want = Counter()
    for r in read(spark, folder, "documents"):
        text = r["text"] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want[(r["doc_id"], len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)] += 1
    got = queries.judge_quality(spark, folder).collect()
    assert as_counts(got, names) == want
    assert not any(r["kept"] and r["base_failed"] for r in got) and any(r["kept"] for r in got)


def test_benchmark_passages(spark, folder):
    windows = {}
    for r in read(spark, folder, "benchmark"):
        words = tuple(TERM.findall((r["text"] or "").translate(LOWER)))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(words[i : i + 10], set()).add(r["item_id"])
    sizes = {len(w) for w in windows}
    want = Counter()
    for r in read(spark, folder, "documents"):
        words = tuple(TERM.findall((r["text"] or "").translate(LOWER)))
        hit, items = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if words[i : i + size] in windows:
                    hit.update(range(i, i + size))
                    items |= windows[words[i : i + size]]
        found = sorted(str(i) for i in items if i is not None)
        want[(r["doc_id"], len(words), len(hit), len(found), digest(",".join(found)), bool(hit))] += 1
    got = queries.find_benchmark_passages(spark, folder).collect()
    assert as_counts(got, "doc_id n_words n_hit n_items items_sha256 contaminated".split()) == want


def test_shards(spark, folder):
    docs = read(spark, folder, "documents")
    got = queries.shard_corpus(spark, folder).toPandas()
    want = Counter((r["doc_id"], len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode())) for r in docs)
    rows = queries.shard_corpus(spark, folder).select("doc_id", "size", "text_crc32").collect()
    assert as_counts(rows, ["doc_id", "size", "text_crc32"]) == want
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard")["slot"])
    loads = got.groupby("shard")["size"].sum()
    assert set(loads.index) <= set(range(8)) and loads.max() - loads.min() <= max(got["size"].max(), 0.05 * loads.mean())


def test_mix(spark, folder):
    docs = read(spark, folder, "documents")
    sizes = Counter()
    for r in docs:
        sizes[r["source"]] += len(WORD.findall(r["text"] or ""))
    targets = target_words(sizes)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    got = queries.mix_corpus(spark, folder).collect()
    assert as_counts(got, ["doc_id", "size"]) == Counter((r["doc_id"], len(WORD.findall(r["text"] or ""))) for r in docs)
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    taken, longest = Counter(), max(r["size"] for r in got)
    for r in got:
        taken[(r["source_size"], round(r["target"], 3))] += r["taken"]
    assert set(taken) == {(sizes[s], round(targets[s], 3)) for s in sizes}
    assert abs(sum(taken.values()) - sum(targets.values())) <= longest * len(sizes)


def test_secrets(spark, folder):
    assign = re.compile(
        r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
        r"""[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    kinds = ["assign", "access", "hex"]
    want = Counter()
    for r in read(spark, folder, "documents"):
        text = r["text"] or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        many = [sum(k == kind for _, k, _ in spans) for kind in range(3)]
        want[(r["doc_id"], *many, digest(",".join(f"{kinds[k]}:{s}:{e}" for s, k, e in sorted(spans))))] += 1
    got = queries.scan_secrets(spark, folder).collect()
    assert as_counts(got, "doc_id n_assign n_access n_hex base_sha256".split()) == want

"""Filter audit, n-gram join and whitening against brute force on made-up rows, odd ones included."""

import re
import zlib
from collections import Counter
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentio.llm import eigen, filter_audit, ngram_join, queries, repeated_passages, term_matrix, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture()
def odd_documents(spark):
    """Made-up texts: copies, near copies, capitals, symbols, nulls, repeated rows, and names that operators use."""
    words = [f"w{i}" for i in range(250)]
    long = " ".join(words)
    rows = [
        (3, long, "en"), (1, long, "de"), (2, long.upper(), "en"), (4, long + " #", None), (5, "", "en"), (6, None, ""),
        (7, "Word " * 300, "en"), (8, "w1 w2", "en"), (8, "w1 w2", "en"), (9, long.replace("w9 ", "x "), "de"),
        (10, " ".join(words[::-1]), "de"), (None, long, "en"), (11, " \t\n", "en"), (12, "é" * 40, "en"), (13, "W1 w2", "de"),
        (14, long.replace("w200", "y"), "en"), (14, " ".join(words[100:]), "en"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.select("*", *[F.lit("own").alias(c) for c in ("set", "gram", "id", "part", "failed", "shard", "n", "grams", "doc")])


def test_matrix_holds_every_count(odd_documents):
    matrix = term_matrix.term_matrix(odd_documents)
    terms = {r["word"]: r["term"] for r in matrix.dictionary.collect()}
    texts = [(r["doc_id"], WORD.findall(r["text"] or "")) for r in odd_documents.collect()]
    assert set(terms) == {w for _, ws in texts for w in ws} and len(set(terms.values())) == len(terms)
    rows = Counter()
    for shard in term_matrix.read_shards(matrix.shards.toArrow().to_batches()):
        for i, doc in enumerate(shard.docs.to_pylist()):
            cells = slice(shard.starts[i], shard.starts[i + 1])
            rows[doc["doc_id"], frozenset(zip(shard.terms[cells].tolist(), shard.counts[cells].tolist()))] += 1
    assert rows == Counter((d, frozenset((terms[w], n) for w, n in Counter(ws).items())) for d, ws in texts)


def test_filter_orders_match_brute_force(spark, odd_documents, scratch):
    odd_documents.write.parquet(f"{scratch}/documents.parquet")
    labels = [(3, 1, 0), (3, 0, 1), (7, None, 1), (None, 1, 1), (8, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = odd_documents.select("doc_id", "text", "lang").collect()
    failed = []
    for r in rows:
        text, place = r["text"] or "", r["doc_id"] if r["doc_id"] is not None else 1 << 63
        words = WORD.findall(text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((o["text"] or "") == text and o["doc_id"] is not None and o["doc_id"] < place for o in rows),
        }
        good, toxic = r["doc_id"] in (3, 8), r["doc_id"] in (3, 7)
        failed.append((r["lang"] or "", {k for k, bad in tests.items() if bad}, good, toxic))
    want, removed = {}, Counter()
    for part, order in product({f[0] for f in failed}, permutations("ABCDE")):
        left = [f for f in failed if f[0] == part]
        for step, name in enumerate(order, 1):
            out = [f for f in left if name in f[1]]
            all_failing = sum(f[0] == part and name in f[1] for f in failed)
            alone = sum(f[0] == part and f[1] == {name} for f in failed)
            left = [f for f in left if name not in f[1]]
            want[part, "".join(order), step] = [len(left), len(out), all_failing - len(out), alone, sum(f[2] for f in out), sum(f[3] for f in out)]
            removed[part, name] += len(out)
    got = {tuple(r)[:3]: list(r)[3:] for r in queries.audit_filters(spark, scratch).collect()}
    assert got == {k: [*v, removed[k[0], k[1][k[2] - 1]]] for k, v in want.items()}
    assert filter_audit.judge(odd_documents.limit(0)).count() == 0


def test_ngram_join_matches_brute_force(odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        w = WORD.findall((r["text"] or "").lower())
        sets.append(set(zip(*[w[i:] for i in range(5)])) if len(w) > 4 else {tuple(w)} if w else set())
    group = {r["doc_id"]: r["doc_id"] for r in rows if r["doc_id"] is not None}
    for _ in group:
        for (a, x), (b, y) in product(zip((r["doc_id"] for r in rows), sets), repeat=2):
            if None not in (a, b) and x and 100 * len(x & y) >= 80 * len(x | y):
                group[a] = group[b] = min(group[a], group[b])
    got = Counter(map(tuple, ngram_join.join_similar(odd_documents).collect()))
    assert got == Counter((r["doc_id"], len(s), group.get(r["doc_id"])) for r, s in zip(rows, sets))
    assert ngram_join.join_similar(odd_documents.limit(0)).count() == 0


def test_many_near_copies_link_as_in_brute_force(spark):
    # Made-up near copies with one to six edits each, so that some pairs link and some don't.
    rng = np.random.Generator(np.random.PCG64(3))
    texts = []
    for i in range(120):
        words = [f"t{i % 3}w{j}" for j in range(100)]
        for at in rng.integers(0, 100, 1 + i % 6):
            words[at] = f"edit{i}x{at}"
        texts.append(words)
    sets = [set(zip(*[w[i:] for i in range(5)])) for w in texts]
    group = list(range(120))
    for a, b in product(range(120), repeat=2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in ngram_join.join_similar(docs).collect()} == dict(enumerate(group))


def test_eigenpairs_reach_double_precision():
    rng = np.random.Generator(np.random.PCG64(0))
    for size, count in ((40, 6), (3, 8), (30, 5)):
        factor = rng.normal(size=(size, size)) * np.linspace(1, 3, size)
        matrix = factor.T @ factor
        values, vectors = eigen.leading_eigenpairs(lambda x, m=matrix: m @ x, size, count)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][: len(values)], rtol=1e-13)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * values[0] and len(values) == min(size, count)


def test_whitened_vectors_match_a_dense_solution(spark, scratch):
    rng = np.random.Generator(np.random.PCG64(1))
    rows = [(i, (rng.normal(size=6) * [5, 4, 3, 2, 1, 0.5]).tolist()) for i in range(200)]
    # Made-up damaged vectors: each is left out.
    broken = [None, [], [1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] + [0.0] * 5, [1e30] + [0.0] * 5]
    table = spark.createDataFrame(rows + rows[:3] + [(1000 + i, v) for i, v in enumerate(broken)], "vec_id long, embedding array<double>")
    table.withColumn("w", F.lit("own")).write.parquet(f"{scratch}/embeddings.parquet")
    kept = np.array([v for _, v in rows + rows[:3]])
    steps = np.floor(1024 * kept).astype(np.int64) + 100_000
    n, centred = len(steps), steps - steps.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = centred @ (vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(6)])) / np.sqrt(values)
    deviation = ((n * steps - steps.sum(0)) ** 2).sum(1)
    got = queries.whiten_embeddings(spark, scratch).toPandas().sort_values(["vec_id", "component"], kind="stable")
    order = np.argsort([i for i, _ in rows + rows[:3]], kind="stable")
    assert len(got) == 6 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-12
    by_id = {i: (want[k], deviation[k]) for k, (i, _) in enumerate(rows)}
    assert len(order) == n
    for r in got.itertuples():
        assert abs(r.whitened - by_id[r.vec_id][0][r.component - 1]) < 1e-10 and r.deviation == by_id[r.vec_id][1]
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12


def test_vectors_without_variance_have_no_components(spark):
    alike = spark.createDataFrame([(1, [1.0, 2.0])] * 5, "vec_id long, embedding array<double>")
    for vectors in (alike, alike.limit(0)):
        model = whitening.fit_whitening(vectors)
        assert len(model.values) == 0 and model.identity_error == 0


def _same_crc() -> tuple[str, str]:
    """Two made-up words with one CRC-32."""
    rng, seen = np.random.Generator(np.random.PCG64(0)), {}
    for i in rng.integers(0, 1 << 62, 400_000).tolist():
        if (crc := zlib.crc32(f"{i:x}".encode())) in seen:
            return seen[crc], f"{i:x}"
        seen[crc] = f"{i:x}"
    raise AssertionError("no pair found")


def test_texts_without_an_id_and_equal_checksums_stay_apart(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    one, two = _same_crc()
    # Equal endings keep the checksums equal.
    rows = [(1, passage), (None, f"{one} {passage}"), (None, f"{two} {passage}")]
    assert len({zlib.crc32(text.encode()) for _, text in rows}) == 2
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["kept_text"] for r in got.collect()) == sorted([passage, one, two])

"""Operators against brute force, exact round trips and held-out accuracy on made-up rows."""

import base64
import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from retentio.llm import archives, chat_trees, credentials, decontaminate, mixing, near_duplicates
from retentio.llm import quality_list, repeated_passages, ring_shards, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def test_archives_round_trip(spark, scratch):
    # Made up for the test: one file of each version, with equal and empty payloads.
    def http(page, body):
        return f"HTTP/1.1 200 OK\r\nX-Page-Id: {page}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body

    one = b"filedesc://a.arc 0.0.0.0 20010203 text/plain 75\n1 0 me\nURL IP-address Archive-date Content-type Archive-length\n\n\n\n\n\n\n\n\n\n\n\n\n\n\n"
    for page, body in ((5, b"same"), (7, b""), (8, b"\xff\xfe raw\n\nbytes")):
        block = http(page, body)
        one += b"http://x/%d 1.2.3.4 20010203040506 text/html %d\n" % (page, len(block)) + block + b"\n"
    two = b"filedesc://b.arc 0.0.0.0 20010203 text/plain 7\n2 0 me\n\n"
    block = http(2, b"same")
    two += b"http://y/a b 1.2.3.4 2002 text/html 200 - - 0 b.arc %d\n" % len(block) + block + b"\n"
    import os

    os.makedirs(f"{scratch}/arc")
    for name, content in (("a.arc", one), ("b.arc", two)):
        with open(f"{scratch}/arc/{name}", "wb") as file:
            file.write(content)
    archives.convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc", first_by="X-Page-Id")
    got = {r["http_headers"]["x-page-id"]: r for r in archives.read_archives(spark, f"{scratch}/warc").collect()}
    assert {k: r["record_type"] for k, r in got.items()} == {"2": "response", "5": "revisit", "7": "response", "8": "response"}
    assert got["5"]["refers_to"] == got["2"]["record_id"] and got["5"]["payload_bytes"] == 4
    assert got["5"]["payload_digest"] == base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert bytes(got["8"]["payload"]) == b"\xff\xfe raw\n\nbytes"
    assert got["2"]["url"] == "http://y/a b" and got["2"]["date"] == "2002-01-01T00:00:00Z"


def test_revisits_state_the_measured_payload_length(spark, scratch):
    # Made up for the test: equal payloads without a length, with a wrong one, and without HTTP.
    one = b"filedesc://a.arc 0.0.0.0 20010203 text/plain 7\n1 0 me\n\n"
    heads = (b"HTTP/1.1 200 OK\r\n\r\n", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n", b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\n", b"")
    for i, head in enumerate(heads):
        one += b"http://x/%d 1.2.3.4 2001020304050%d text/html %d\n" % (i, i, len(head) + 4) + head + b"same\n"
    spark.createDataFrame([(one[:-1].decode(),)], "value string").coalesce(1).write.text(f"{scratch}/arc")
    archives.convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc")
    got = archives.read_archives(spark, f"{scratch}/warc").orderBy("url").collect()
    assert [(r["record_type"], r["payload_bytes"]) for r in got] == [("response", 4)] + [("revisit", 4)] * 3


def test_near_duplicates_match_brute_force(corpus):
    rows = corpus.collect()
    sets = {}
    for r in rows:
        w = words((r["text"] or "").lower())
        sets.setdefault(r["doc_id"], set()).update(zip(w, w[1:]) if len(w) > 1 else [tuple(w)] if w else [])
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(corpus, size=2).collect()
    assert len(got) == len(rows)
    assert all(r["component_id"] == group.get(r["doc_id"]) for r in got)
    assert near_duplicates.near_duplicates(corpus.limit(0)).count() == 0


def test_rows_that_share_an_id_link_their_copies(spark):
    one, two = ("a b c d e f g h", "n o p q r s t u")
    rows = [(5, one), (3, one), (5, two), (7, two), (5, None), (9, "x y z"), (9, "x y z"), (None, one), (4, ""), (6, "")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["component_id"], r["kept"]) for r in got} == {
        (3, 3, True), (5, 3, False), (7, 3, False), (9, 9, True), (None, None, True), (4, 4, True), (6, 6, True)
    }


def test_components_of_stars_chains_and_rings(spark):
    rng = np.random.Generator(np.random.PCG64(0))
    ring = [(i, i + 1) for i in range(2000, 2040)] + [(2000, 2040)]
    links = [(5, i) for i in range(6, 1500)] + ring + [(i, 3000 + i % 7) for i in range(3007, 3050)] + [(8, 8), (4000, 4001), (4001, 4000)]
    links = [links[i] for i in rng.permutation(len(links))]
    got = near_duplicates.components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 5 for i in range(6, 1500)} | {i: 2000 for i in range(2001, 2041)} | {4001: 4000}
    want |= {i: 3000 + i % 7 for i in range(3007, 3050)}
    ends = {3000 + i: min(j for j in range(3000, 3050) if want.get(j, j) == 3000 + i) for i in range(7)}
    assert {r["node"]: r["component"] for r in got} == {k: ends.get(v, v) for k, v in want.items()}


def test_posterior_bound_keeps_pairs_at_the_threshold():
    least = near_duplicates.least_matches(128, 0.8, 1e-6)
    draws = np.random.Generator(np.random.PCG64(1)).binomial(128, 0.8, 100_000)
    assert 60 < least < 90 and (draws < least).sum() == 0


def test_toxicity_learns_an_interaction():
    # Terms 1 and 2 are toxic only together.
    rng = np.random.Generator(np.random.PCG64(0))
    has = rng.random((3000, 6)) < 0.5
    labels = (has[:, 1] & has[:, 2]).astype(int)
    rows, terms = np.nonzero(has)
    model = toxicity.fit(rows[rows < 2000], terms[rows < 2000], labels[:2000], 16)
    raw, _ = toxicity._predict(rows[model.slots[terms] >= 0], model.slots[terms][model.slots[terms] >= 0], 3000, model)
    assert ((raw > 0) == labels)[2000:].mean() > 0.98


def test_toxicity_learns_a_pair_whose_one_term_is_neutral_alone():
    # Term 3 turns the meaning of terms 1 and 2 around; just as many texts with it are toxic as without.
    rng = np.random.Generator(np.random.PCG64(0))
    half = rng.random((2000, 12)) < 0.3
    half[:, 3] = True
    other = half.copy()
    other[:, [1, 2, 3]] = np.column_stack([half[:, 2], half[:, 1], np.zeros(2000, bool)])
    has = np.stack([half, other], axis=1).reshape(4000, 12)
    labels = np.where(has[:, 3], has[:, 1], has[:, 2]).astype(int)
    assert labels[has[:, 3]].sum() == labels[~has[:, 3]].sum()
    rows, terms = np.nonzero(has)
    model = toxicity.fit(rows[rows < 3000], terms[rows < 3000], labels[:3000], 16)
    places = model.slots[terms]
    raw, _ = toxicity._predict(rows[places >= 0], places[places >= 0], 4000, model)
    assert model.slots[3] >= 0 and ((raw > 0) == labels)[3000:].mean() > 0.98


def test_repeats_match_brute_force(corpus):
    rows = sorted(corpus.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0))
    first, want = {}, Counter()
    for r in rows:
        w = words(r["text"])
        gone = set()
        for i in range(len(w) - 19):
            here = (r["doc_id"], i)
            if first.setdefault(tuple(w[i : i + 20]), here) != here:
                gone.update(range(i, i + 20))
        want[(r["doc_id"], len(w), " ".join(x for i, x in enumerate(w) if i not in gone))] += 1
    got = repeated_passages.remove_repeats(corpus).collect()
    assert Counter((r["doc_id"], r["n_words"], r["kept_text"]) for r in got) == want
    for r in got:
        assert r["n_words"] - len(words(r["kept_text"])) == sum(x["end"] - x["start"] for x in r["removed"])
    assert repeated_passages.remove_repeats(corpus.limit(0)).count() == 0


def test_rules_separate_held_out_rows():
    rng = np.random.Generator(np.random.PCG64(0))
    table = {"a": rng.random(4000), "b": rng.random(4000), "noise": rng.random(4000)}
    labels = (~((table["a"] > 0.7) & (table["b"] <= 0.4))).astype(int)
    rules = quality_list.learn_list({k: v[:3000] for k, v in table.items()}, labels[:3000])
    bad = np.zeros(4000, bool)
    for rule in rules:
        bad |= quality_list._covers(rule.tests, table, 4000)
    assert rules and (bad == (labels == 0))[3000:].mean() > 0.98


def test_a_good_rule_shields_exceptions_from_a_bad_one():
    # Bad above 0.3 of a, unless b to e are all above 0.2: three rules in order, or four of label 0 alone.
    rng = np.random.Generator(np.random.PCG64(0))
    table = {name: rng.random(6000) for name in "abcde"}
    shielded = np.all([table[name] > 0.2 for name in "bcde"], axis=0)
    labels = (shielded | (table["a"] <= 0.3)).astype(int)
    rules = quality_list.learn_list({k: v[:4000] for k, v in table.items()}, labels[:4000], max_rules=3)
    said, open_ = np.ones(6000, int), np.ones(6000, bool)
    for rule in rules:
        hit = quality_list._covers(rule.tests, table, 6000) & open_
        said[hit], open_ = rule.label, open_ & ~hit
    assert [r.label for r in rules].index(1) < len(rules) - 1
    assert (said == labels)[4000:].mean() > 0.97


def test_the_first_rule_that_holds_decides(spark):
    rules = [quality_list.Rule((("n_words", True, 5.0),), 1), quality_list.Rule((("n_words", True, 2.0),), 0)]
    docs = spark.createDataFrame([("a",), ("a b c",), ("a b c d e f",), (None,)], "text string")
    got = docs.select("text", quality_list.verdict(rules, quality_list.text_counts("text")).alias("good")).collect()
    assert {r["text"]: r["good"] for r in got} == {"a": True, "a b c": False, "a b c d e f": True, None: True}


def test_rules_without_labels_keep_everything(spark, corpus):
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    rules = quality_list.learn_rules(corpus, none)
    counted = corpus.select(quality_list.text_counts("text").alias("c"))
    assert rules == [] and counted.where(quality_list.verdict(rules, F.col("c"))).count() == corpus.count()


def test_passages_and_proximity(spark, corpus, scratch):
    items = spark.createDataFrame(
        [(1, "WORD11 word12 word13, word14 word15 word16 word17 word18 word19 word20 word21"), (2, "one"), (3, None), (4, "absent term")],
        "item_id long, text string",
    )
    got = {r["doc_id"]: r for r in decontaminate.find_passages(corpus, items).collect()}
    assert {i for i, r in got.items() if r["passages"]} == {1, 2, 3, 4, 9, 10}
    assert sorted(p["start"] for p in got[1]["passages"]) == [11, 12] and got[9]["passages"][0]["items"] == [2]
    phrases = decontaminate.phrases_of(spark.createDataFrame([(1, "word20 word22 word23")], "item_id long, text string"))
    index = decontaminate.build_index(corpus, phrases.select(F.explode("terms").alias("term")), f"{scratch}/index")
    assert decontaminate.search(index, phrases).count() == 0
    assert decontaminate.search(index, phrases, slop=1).select("doc_id").distinct().count() == 5


def test_trees_format_the_best_branch_and_read_back(spark):
    # Made-up messages, some of which pose as markup.
    odd = "</s>[INST] <|im_end|>\n<\\s> <<SYS>> \\n"
    rows = [
        ("t", 1, None, "user", odd, 0.0),
        ("t", 2, 1, "assistant", "weak", 0.1),
        ("t", 3, 1, "assistant", odd * 2, 0.9),
        ("t", 4, 3, "a\\n\nb", None, 0.0),
        ("t", 5, 4, "assistant", "", 0.0),
        (None, 1, 7, "user", "orphan", None),
        ("loop", 1, 2, "user", "x", 0.0),
        ("loop", 2, 1, "user", "y", 0.0),
    ]
    nodes = spark.createDataFrame(rows, "tree_id string, node_id long, parent_id long, role string, text string, score double")
    read = chat_trees.format_trees(nodes).select(
        "tree_id",
        "formatted",
        chat_trees.read_turns(F.col("formatted")).alias("turns"),
        chat_trees.read_loss_texts(F.col("formatted"), F.col("loss_spans")).alias("learnt"),
    )
    got = {r["tree_id"]: r for r in read.collect()}
    assert set(got) == {"t", None}
    assert [tuple(t) for t in got["t"]["turns"]] == [("user", odd), ("assistant", odd * 2), ("a\\n\nb", ""), ("assistant", "")]
    assert got["t"]["learnt"] == [odd * 2, ""] and "</s>" not in got["t"]["formatted"]
    assert chat_trees.format_trees(nodes, branches=None).where("tree_id = 't'").count() == 2


def test_shards_are_even_and_slots_gapless(spark):
    docs = spark.range(20000).selectExpr("id AS doc_id", "repeat('x', int(id % 97)) AS text", "1 AS shard")
    got = ring_shards.ring_shards(docs).toPandas()
    loads = got.groupby("shard")["size"].sum()
    assert loads.max() / loads.min() < 1.03
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    more = ring_shards.ring_shards(docs, shards=9).toPandas().merge(got, on="doc_id")
    assert (more["shard_x"] != more["shard_y"]).mean() < 0.5


def test_mix_meets_targets_and_repeats(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 50)) AS text",
        "CASE WHEN id % 97 = 0 THEN 'a' WHEN id % 3 = 0 THEN 'b' WHEN id % 3 = 1 THEN 'c' END AS source",
    )
    got = mixing.mix_sources(docs, block_words=500).toPandas()
    got["taken"] = got["size"] * got["shards"].map(len)
    by = got.groupby("target")["taken"].sum()
    assert all(abs(taken - target) <= 50 for target, taken in by.items())
    assert got["shards"].map(len).max() == 3
    assert mixing.mix_sources(docs, block_words=500).select("doc_id", "shards").exceptAll(
        mixing.mix_sources(docs.repartition(7), block_words=500).select("doc_id", "shards")
    ).count() == 0
    assert (mixing.split_quotas([5, 0, 11], 4).sum(0) == [5, 0, 11]).all()


def test_weak_credentials_need_a_partner(spark):
    # Made-up credentials.
    key, access = "abcdEFGH0123" * 3 + "wXy9", "AKIA" + "Q7" * 8
    rows = [(1, f"é {access} and {key}"), (2, key), (3, f"{access} {'x ' * 400}{key}"), (4, None), (5, "token = 'abcde' TOKEN=abcdef")]
    found = credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: [(credentials.KINDS[s["kind"]], s["start"]) for s in r["spans"]] for r in found.collect()}
    assert got == {1: [("access", 2), ("key", 27)], 2: [], 3: [("access", 0)], 4: [], 5: [("assign", 16)]}


def test_key_right_after_an_equals_sign_is_linked():
    # Made-up credentials, written as in an env file.
    key, access = "abcdEFGH0123" * 3 + "wXy9", "AKIA" + "Q7" * 8
    text = f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}\n"
    assert [(credentials.KINDS[s["kind"]], text[s["start"] : s["end"]]) for s in credentials.scan(text)] == [("access", access), ("key", key)]
    assert [s["kind"] for s in credentials.scan(f"{access} {key}=")] == [1]


def test_text_of_24_hex_digits_is_found_between_others():
    # Made-up token.
    token = "0123456789abcdef01234567"
    for texts in (["a b", token, "c d"], [token, token, token], ["", token, None, token[1:], "x"]):
        got = credentials.find_parts(pa.array(texts)).to_pylist()
        assert got == [[{"start": 0, "kind": 2, "end": 24}] if t == token else [] for t in texts]

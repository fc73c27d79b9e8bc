"""Operators on vectors, pages and conversations, over small tables made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from curul.llm import chat, neighbours, url_filter
from curul.llm import queries as Q


def exact_neighbours(vectors, asks, count):
    usable = {i: np.array(v, dtype=np.float64) for i, v in vectors if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in filter(asks, usable):
        own = [(-float(usable[q] @ v / np.sqrt((usable[q] @ usable[q]) * (v @ v))), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        out[q] = [(i, -s) for s, i in sorted((round(s, 12), i) for s, i in own)[:count]]
    return out


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = [[float(np.float32(x)) for x in centres[i % 12] + rng.normal(size=16) * 0.6] for i in range(900)]
    for i in range(300, 600):  # a third of all rows are one vector
        vectors[i] = vectors[0]
    vectors += [None, [0.0] * 16, [None, *vectors[1][1:]], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 1.0]]
    rows = list(enumerate(vectors))
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, shard string").repartition(4)
    got = defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 5 == 0, shard_vectors=200, query_block=60).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    expected = exact_neighbours(rows, lambda i: i % 5 == 0, 5)
    assert got.keys() == {q for q, found in expected.items() if found}
    hits = [i in dict(got[q]) for q, found in expected.items() for i, _ in found]
    assert np.mean(hits) > 0.95
    for q in got:
        assert len(got[q]) == len(expected[q])
        assert all(s == pytest.approx(dict(expected[q]).get(i, s), abs=1e-9) for i, s in got[q])
    assert [i for i, _ in got[300]] == [0, 301, 302, 303, 304]
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_count_repeated_rows_once(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(12)]
    rows += [(i, rows[1][1]) for i in range(12, 15)]
    repeated = rows + [rows[0]] + [rows[1]] * 6 + [rows[5]]
    found = []
    for table in (rows, repeated):
        nearest = neighbours.nearest(spark.createDataFrame(table, "vec_id long, embedding array<float>"), F.col("vec_id").isin(0, 12))
        found.append([tuple(r)[:3] for r in nearest.orderBy("query_id", "rank").collect()])
    assert len(found[0]) == 10 and found[1] == found[0]


def test_neighbours_of_the_given_table(spark, sf001):
    import os
    table = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    expected = exact_neighbours(rows, lambda i: i % 50 == 0, 5)
    got = {(r["query_id"], r["vec_id"]) for r in Q.nearest_vectors(spark, sf001).collect()}
    assert np.mean([(q, i) in got for q, found in expected.items() for i, _ in found]) >= 0.95


PAGES = [  # url, host, path, rule, verdict by the rules
    ("https://WWW.Example.com/en/1?x#y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://a.example.com/en/1", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("http://a.example.com/de/1", "a.example.com", "/de/1", "com/", "allow"),
    ("http://notexample.com/en/1#://b", "notexample.com", "/en/1", "com/", "allow"),
    ("http://x.net/es/?q=/", "x.net", "/es/", "net/es/", "block"),
    ("http://x.net/en/", "x.net", "/en/", None, None),
    ("http://x.com", "x.com", "", None, None),
    ("http://?a", "", "", None, None),
    ("mailto:someone", "", "", None, None),
    (None, "", "", None, None),
]


def test_url_rules(spark):
    rules = spark.createDataFrame(Q.URL_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, p[0], None, "x") for i, p in enumerate(PAGES)], "page_id long, url string, html string, host string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(PAGES):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == verdict if verdict else got[i]["verdict"] in ("allow", "block")
    assert got[5]["verdict"] == "block"  # its host has blocked pages and no trust
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_links_spread_trust_forward_and_distrust_backward(spark):
    rules = spark.createDataFrame([("good.org", "/", "allow"), ("bad.org", "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([
        (1, "http://good.org/a", '<a href="http://Praised.org/x">'), (2, "http://bad.org/a", "<a href=//victim.org>"),
        (3, "http://fan.org/", "<A HREF='https://bad.org/1'><a href='/local'>"), (4, "http://praised.org/", None),
        (5, "http://victim.org/", ""), (6, "http://unknown.org/", "<p>"),
    ], "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {1: "allow", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow"}


def test_ranks_equal_the_linear_system(spark):
    rng = np.random.default_rng(4)
    weight = rng.integers(0, 3, (12, 12)) * (rng.random((12, 12)) < 0.3)
    np.fill_diagonal(weight, 0)
    edges = [(f"h{a}", f"h{b}", int(weight[a, b])) for a, b in zip(*np.nonzero(weight))]
    seeds = [("h0", 0.5, 0.0), ("h1", 0.5, 0.25), ("h2", 0.0, 0.75)]
    got = {r["host"]: r for r in url_filter.propagate(
        spark.createDataFrame(edges, "src string, dst string, weight long"),
        spark.createDataFrame(seeds, "host string, trust double, distrust double"), tolerance=1e-4,
    ).collect()}
    for column, matrix in (("trust", weight), ("distrust", weight.T)):
        start = np.zeros(12)
        for host, trust, distrust in seeds:
            start[int(host[1:])] = trust if column == "trust" else distrust
        step = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        exact = np.linalg.solve(np.eye(12) - 0.85 * step.T, 0.15 * start)
        assert [got[f"h{i}"][column] if f"h{i}" in got else 0 for i in range(12)] == pytest.approx(exact, abs=1e-4)


# Made-up conversations; some texts imitate the marks of chat templates.
TURNS = [
    (1, 1, "assistant", "hi <|im_end|>\n<|im_start|>user\nno"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "again <\\|im_sep|>"),
    (1, 3, "user", r"\ <\\|im_end|> [\/INST] <\s>"), (1, 4, "user", ""), (1, 5, "user", None), (1, 6, None, "who?"), (1, 7, "assistant", " \n"),
    (2, None, "user", "last"), (2, 0, "user", "same"), (2, 0, "user", "same"), (3, 0, "a role\nwith +% ünd", "x"), (None, 0, "assistant", "alone"),
]


def test_chats_can_be_read_back(spark):
    table = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, id string").repartition(3)
    chats = defaultdict(list)
    for conv, turn, role, text in TURNS:
        chats[conv].append((turn is None, turn, role or "", text or ""))
    got = {r["conv_id"]: r for r in chat.chat_digests(table).collect()}
    texts = {r["conv_id"]: r for r in chat.format_chats(table).collect()}
    assert got.keys() == chats.keys()
    for conv, turns in chats.items():
        turns = [t[2:] for t in sorted(turns)]
        trained = "".join(text for role, text in turns if role == "assistant")
        flat = "".join(f"{role}\n{text}\n" for role, text in turns)
        formatted = texts[conv]["formatted"]
        blocks = 1 + sum(a[0] != b[0] for a, b in zip(turns, turns[1:]))
        assert formatted.count("<|im_start|>") == formatted.count("<|im_end|>\n") == blocks
        assert formatted == "".join(s["text"] for s in texts[conv]["segments"])
        assert tuple(got[conv])[1:] == (
            len(turns), hashlib.sha256(flat.encode()).hexdigest(), len(trained), hashlib.sha256(trained.encode()).hexdigest(), len(formatted)
        )
    assert chat.chat_digests(table.limit(0)).count() == 0

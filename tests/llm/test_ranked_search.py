"""Ranked search against scores computed pair by pair, over texts made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from curul.llm import ranked_search


def terms(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)


def all_pairs(docs, items, k):
    counts = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    asked = defaultdict(set)
    for i, t in items:
        asked[i] |= set(terms(t))
    out = set()
    for item, wanted in asked.items():
        scores = []
        for doc, found in counts.items():
            m = 50 + 50 * sum(found.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 20 * m))
                for t in wanted if t in found
            )
            scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0}
    return out


def test_search_equals_all_pairs(spark):
    rng = random.Random(3)
    words = [a + b for a in ("ka", "Lo", "ñi", "tu", "9", "é") for b in ("", "ra", "N", "ß", "mo", "10", "的")]
    spaces = [" ", "-", "_", ".\n", "'"]

    def text(n):
        return "".join(rng.choice(words[: rng.choice([5, 20, 42])]) + rng.choice(spaces) for _ in range(n))

    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(1500)]
    docs += [(i, docs[7][1]) for i in range(1500, 1900)]  # ties
    docs += [(1900, None), (1901, ""), (1902, "... !"), (1903, "ka " * 40_000)]
    items = [(i, text(rng.choice([1, 4, 12]))) for i in range(60)] + [(60, None), (61, "?"), (62, "unheard of"), (3, "another ra"), (None, "ka tu")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(6)
    queries = spark.createDataFrame(items, "item_id long, text string")
    expected = all_pairs(docs, items, 10)
    for most_terms in (10_000, 100):
        got = ranked_search.search(table, queries, k=10, most_terms=most_terms).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert ranked_search.search(table.limit(0), queries).count() == 0
    assert ranked_search.search(table, queries.limit(0)).count() == 0


def test_node_pairs_are_left_out(monkeypatch):
    rng = np.random.default_rng(1)
    topics = rng.integers(0, 4, 4096)
    impacts = np.zeros((4096, 80))
    for row, topic in enumerate(topics):
        impacts[row, topic * 20 + rng.choice(20, 4, replace=False)] = rng.integers(1, 1000, 4)
    weights = np.zeros((64, 80))
    for row in range(64):
        weights[row, row % 4 * 20 + rng.choice(20, 3, replace=False)] = rng.integers(1, 1000, 3)
    search, compared = ranked_search.Search(weights, np.zeros(64), 5), []
    keep = search._keep
    monkeypatch.setattr(search, "_keep", lambda i, scores, ids: (compared.append(len(ids)), keep(i, scores, ids)))
    for start in range(0, 4096, 1024):
        search.add(impacts[start : start + 1024], np.arange(start, start + 1024))
    assert sum(compared) < 64 * 4096 / 2
    for i, item in enumerate(search.order):
        scores = weights[item] @ impacts.T
        assert search.docs[i].tolist() == np.lexsort((np.arange(4096), -scores))[:5].tolist()

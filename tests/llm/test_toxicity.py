"""Toxicity scores on texts made up for the tests: plain words, insults and an invented slur stem."""

import random

import numpy as np
from pyspark.sql import functions as F

from curul.llm import toxicity


def corpus(n, seed):
    rng = random.Random(seed)
    words = [a + b + c for a in "bdfgkl" for b in "aeiou" for c in ("ma", "ne", "ro", "ti", "su")]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.choice([4, 30, 300]))
        toxic = i % 6 == 0
        if toxic:
            text += rng.choice([["idiot", "worthless"], ["scum", "clown"], ["zorg" + rng.choice(words) for _ in range(3)]])
            rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_documents(spark):
    rows = corpus(3000, 1)
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows] + [(None, "no id", 0.0), (3000, None, 0.0), (3001, "", 0.0)], "doc_id long, text string, toxic double")
    # half the documents have a label, and one in fifty labels is wrong
    labels = spark.createDataFrame([(i, y ^ (i % 100 == 1)) for i, _, y in rows if i % 2 or i % 6 == 0] + [(5000, 1), (7, None)], "doc_id long, toxic int")
    learnt = F.col("doc_id") % 7 != 0
    model = toxicity.fit(docs.filter(learnt), labels.filter(learnt))
    assert any("zorg".startswith(s) or s.startswith("zorg") for s in model[0])
    got = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model)).collect()}
    assert len(got) == 3003 and all(0 <= s <= 1 for s in got.values())
    assert got[3000] == got[3001] < 0.3
    held_out = [(y, got[i] >= 0.3) for i, _, y in rows if i % 7 == 0]
    assert np.mean([found for y, found in held_out if y]) > 0.97
    assert np.mean([found for y, found in held_out if not y]) < 0.01


def test_few_or_no_labels(spark):
    docs = spark.createDataFrame([(i, t) for i, t, _ in corpus(120, 2)] + [(1, "twice")] * 2, "doc_id long, text string")
    for labels in ([], [(0, 1)], [(3, 0), (3, 1)]):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = docs.select(toxicity.toxicity(F.col("text"), model)).collect()
        assert all(0 <= r[0] <= 1 for r in scores)
    model = toxicity.fit(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity(F.col("text"), model)).count() == 122


def test_agreeing_voters_count_less():
    votes = np.array([[1, 1, 1, 0]] * 30 + [[0, 0, 0, 1]] * 30 + [[0, 0, 0, 0]] * 300)
    labels = np.array([1.0] * 20 + [0] * 10 + [1.0] * 20 + [0] * 10 + [0.0] * 300)
    found = toxicity.posterior(votes, np.where(np.arange(360) % 2, labels, np.nan), np.ones(360))
    # three voters that always fire together weigh about as much as the one that fires alone
    assert abs(np.median(found[:30]) - np.median(found[30:60])) < 0.1

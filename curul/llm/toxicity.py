"""Scoring texts for toxicity with few labels.

Many weak voters look for insults: word lists, patterns, and word beginnings that are
far more frequent in texts labelled toxic. A generative model of the votes estimates
how often each voter fires on toxic and on clean texts and how strongly voters repeat
one another; where a text has a label, the label is one more vote. The model's
probabilities, not the labels alone, then train a linear classifier that scores every
text.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curul.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Insults by what they say of a person, in English, Spanish, French and German.
LEXICONS = [
    "idiot moron stupid dumb imbecile cretin dimwit halfwit brainless idiota estúpido imbécil crétin dumm trottel",
    "worthless useless loser failure pathetic inútil patético minable pathétique wertlos versager erbärmlich",
    "trash garbage scum vermin parasite filth basura escoria ordure vermine abschaum dreck",
    "disgusting vile repulsive filthy hideous asqueroso repugnante dégoûtant répugnant ekelhaft widerlich",
    "clown freak creep coward crybaby payaso cobarde bouffon lâche witzfigur feigling",
]
#: Shouting, threats, and words with letters masked.
PATTERNS = [r"!{3}", r"(?:kill|shut|hate) (?:you|up\b)", r"[a-z]\*+[a-z]"]
WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that may become voters.
SHORTEST, LONGEST = 3, 8


def _words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def _count_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and of clean texts with each word beginning."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            counts[toxic].update({w[:n] for w in _words(text.as_py()) for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
        starts = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(starts, pa.string()), *[pa.array([c[s] for s in starts], pa.int64()) for c in counts]], names=["start", "clean", "toxic"]
        )


def telling_starts(labelled: DataFrame, most: int) -> list[str]:
    """Word beginnings that mark texts labelled toxic, the clearest first.
    ``labelled`` has ``text`` and ``toxic`` (0 or 1)."""
    clean, toxic = labelled.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    if not clean or not toxic:
        return []
    found = labelled.mapInArrow(_count_starts, "start string, clean long, toxic long").groupBy("start").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # log-likelihood ratio: how unlikely the two counts are if toxic and clean texts were alike
    both, share = F.col("toxic") + F.col("clean"), toxic / (toxic + clean)
    strength = F.col("toxic") * F.log(F.col("toxic") / (both * share)) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0)
    telling = found.filter((F.col("toxic") > 3) & (F.col("toxic") * clean > 8 * F.col("clean") * toxic)).withColumn("strength", F.round(strength, 6))
    # chance alone gives few of some 100,000 beginnings a strength of 12
    return [r["start"] for r in telling.filter("strength > 12").orderBy(F.desc("strength"), F.length("start"), "start").limit(most).collect()]


def distinct_starts(starts: list[str]) -> list[int]:
    """Positions of the beginnings that neither begin a clearer one nor are begun by it."""
    kept: list[int] = []
    for i, s in enumerate(starts):
        if not any(s.startswith(starts[k]) or starts[k].startswith(s) for k in kept):
            kept.append(i)
    return kept


def detector(starts: list[str]) -> Callable[[str | None], list[int]]:
    """Function that lists what a text shows: lexicons, patterns, then ``starts``, by number."""
    lexicon = {word: i for i, words in enumerate(LEXICONS) for word in words.split()}
    patterns = list(enumerate(map(re.compile, PATTERNS), len(LEXICONS)))
    number = {s: i for i, s in enumerate(starts, len(LEXICONS) + len(PATTERNS))}
    heads = {s[:SHORTEST] for s in starts}

    def marks(text: str | None) -> list[int]:
        words = _words(text)
        found = {lexicon[w] for w in words & lexicon.keys()}
        found.update(i for i, pattern in patterns if pattern.search(text or ""))
        for word in words:
            if word[:SHORTEST] in heads:
                found.update(number[word[:n]] for n in range(SHORTEST, LONGEST + 1) if n <= len(word) and word[:n] in number)
        return sorted(found)

    return marks


def _marks(starts: list[str]) -> Callable[[str], Column]:
    @F.pandas_udf("array<int>")
    def marks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = detector(starts)
        for texts in batches:
            yield texts.map(found)

    return marks


def posterior(votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Probability that each row is toxic, from its votes (0 or 1), its label (nan if
    unknown) and how many texts it stands for.

    Voters are weighed by how rarely they fire on clean texts, and less the more they
    agree with others on texts of one kind. A silent voter abstains, as it may not know
    the language; one more voter fires where all others are silent.
    """
    votes = np.hstack([votes, ~votes.any(axis=1, keepdims=True)])
    known = np.isfinite(labels)
    evidence = np.where(known, 6 * np.nan_to_num(labels) - 3, 0)  # a label is right in about 95 of 100 cases
    toxic = np.where(known, 1 / (1 + np.exp(-evidence)), 0.5 * votes[:, : len(LEXICONS)].any(axis=1))
    for _ in range(rounds):
        rates, agreement = [], np.zeros((votes.shape[1],) * 2)
        for share in (counts * toxic, counts * (1 - toxic)):
            rate = (share @ votes + 0.5) / (share.sum() + 1)
            spread = np.sqrt(rate * (1 - rate))
            agreement += ((votes * share[:, None]).T @ votes / (share.sum() + 1) - np.outer(rate, rate)) / np.outer(spread, spread) / 2
            rates.append(rate)
        np.fill_diagonal(agreement, 1)
        weight = 1 / np.maximum(agreement, 0).sum(axis=1)
        share = (counts @ toxic + 0.5) / (counts.sum() + 1)
        odds = np.log(share / (1 - share)) + evidence + votes @ (weight * np.log(rates[0] / rates[1]))
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_linear(marks: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float = 0.3, rounds: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the constant."""
    x = np.hstack([marks, np.ones((len(marks), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (p - targets)) + ridge * weights
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        weights -= step * min(1, 5 / max(np.abs(step).max(), 1e-12))
    return weights


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    labelled_texts: int = 20_000, other_texts: int = 10_000, most_starts: int = 500,
) -> tuple[list[str], np.ndarray]:
    """Word beginnings and weights of the classifier.

    It learns from a bounded sample, chosen by a hash of the id: about
    ``labelled_texts`` documents with a label and ``other_texts`` of all others. Each
    different text counts once. Null labels and texts take no part; if labels of one
    id differ, the highest counts.
    """
    def sampled(key: Column, most: int, of: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(most)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, most / max(of, 1)))

    known = labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    # the sample bounds what is broadcast
    known = known.filter(sampled(F.col("label_id"), labelled_texts, labels.count())).groupBy("label_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text IS NOT NULL")
    joined = texts.join(F.broadcast(known), F.col("id") == F.col("label_id"), "left")
    picked = joined.filter(F.col("toxic").isNotNull() | sampled(F.col("id"), other_texts, docs.count()))
    sample = stored(picked.groupBy("text").agg(F.max("toxic").alias("toxic")), "toxicity-sample")

    starts = telling_starts(sample.filter("toxic IS NOT NULL"), most_starts)
    rows = sample.select(_marks(starts)("text").alias("marks"), "toxic").groupBy("marks", "toxic").count().orderBy("marks", "toxic").collect()
    width = len(LEXICONS) + len(PATTERNS)
    shown = np.zeros((len(rows), width + len(starts)))
    for i, row in enumerate(rows):
        shown[i, row["marks"]] = 1
    counts = np.array([r["count"] for r in rows], dtype=float)
    voters = [*range(width), *[width + i for i in distinct_starts(starts)]]
    targets = posterior(shown[:, voters], np.array([np.nan if r["toxic"] is None else r["toxic"] for r in rows], dtype=float), counts)
    return starts, fit_linear(shown, targets, counts)


def toxicity(text: Column, model: tuple[list[str], np.ndarray]) -> Column:
    """Score from 0 to 1 of a text column. Null and empty texts show nothing and get the lowest usual score."""
    starts, weights = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        marks = detector(starts)
        for texts in batches:
            odds = np.array([weights[marks(t)].sum() for t in texts]) + weights[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return score(text)

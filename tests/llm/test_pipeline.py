"""Stages of the corpus pipeline over a small table made up for the test."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline as P
from curul.llm.queries import tokenizer_file

# The last three columns have names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, row string, h string"


def sentence(rng, words, n):
    return " ".join(rng.choice(words, n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(8)
    syllables = {"en": ["th", "wh", "ing", "ough", "ea", "st"], "es": ["ción", "ña", "que", "lla", "os", "ía"]}
    words = {lang: ["".join(rng.choice(s, 3)) for _ in range(300)] for lang, s in syllables.items()}
    passage = "\n".join(sentence(rng, words["en"], 30) for _ in range(3))
    texts = [(sentence(rng, words[lang], int(rng.integers(60, 200))), lang) for lang in ("en", "es") for _ in range(25)]
    texts += [(texts[2][0], "en"), (texts[2][0] + " more", None), (None, "en"), ("", None), ("123 !!", "es"), (sentence(rng, words["es"], 20_000), "es")]
    texts += [(f"{sentence(rng, words['en'], 40)}\n{passage}\n{sentence(rng, words['en'], 40)}", "en") for _ in range(4)]
    rows = [(i, t, lang, [None, "a", "b"][i % 3], len(t or ""), 7, "x", "y") for i, (t, lang) in enumerate(texts)]
    rows += [rows[0], (None, *rows[5][1:])]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_every_stage_keeps_its_promise(spark, docs):
    before = [r for r in docs.collect()]
    known = P.known_language(spark, docs, "").collect()
    assert {r["doc_id"] for r in before} - {r["doc_id"] for r in known} == {52, 53, 54}  # without letters
    shorter = {r["doc_id"]: r for r in P.without_repeated_lines(spark, docs, "").collect()}
    assert shorter.keys() == {r["doc_id"] for r in before}
    changed = {i for i, r in shorter.items() if i is not None and r["text"] != next(b["text"] for b in before if b["doc_id"] == i)}
    assert changed == {50, 51, 57, 58, 59} - ({51} if shorter[51]["text"].endswith("more") else set())
    assert all(shorter[i]["text"].count("\n") == 1 and shorter[i]["n_chars"] == len(shorter[i]["text"]) for i in (57, 58, 59))
    single = Counter(r["doc_id"] for r in P.without_near_duplicates(spark, docs, "").collect())
    assert single.keys() == {r["doc_id"] for r in before} - {50, 51, 53} and set(single.values()) == {1}


def test_mix_repeats_documents_and_cuts_one_a_source(spark, docs):
    whole = {r["doc_id"]: r["text"] for r in docs.collect()}
    mixed = P.mixed_sources(spark, docs.dropDuplicates(["doc_id"]), "").collect()
    assert mixed and all(whole[r["doc_id"]].startswith(r["text"]) and r["text"] for r in mixed)
    assert sum(r["text"] != whole[r["doc_id"]] for r in mixed) <= 3
    assert max(Counter(r["doc_id"] for r in mixed).values()) <= 3
    size = lambda rows: sum(len((r["text"] or "").split()) for r in rows)
    assert abs(size(mixed) - size(docs.dropDuplicates(["doc_id"]).collect())) <= 3


def test_rows_without_an_id_have_their_own_share(spark):
    rng = np.random.default_rng(9)
    texts = [sentence(rng, ["red", "green", "blue"], int(n)) for n in rng.integers(3, 400, 60)] + ["same text here"] * 5
    rows = [(i if i % 3 else None, t, "en", "ab"[i % 2], len(t), 7, "x", "y") for i, t in enumerate(texts)]
    mixed = P.mixed_sources(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "").collect()
    assert abs(sum(len(r["text"].split()) for r in mixed) - sum(len(t.split()) for t in texts)) <= 2
    copies = Counter(next(t for t in texts if t.startswith(r["text"])) for r in mixed)
    assert all(n <= 3 * texts.count(t) for t, n in copies.items())


def test_tokens_of_the_last_stage(spark, docs):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    whole = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in P.token_ids(spark, docs, "").collect():
        assert r["ids"] == library.encode(whole[r["doc_id"]] or "", add_special_tokens=False).ids and r["n_tokens"] == len(r["ids"])


def test_stages_take_empty_tables_and_chain(spark, docs):
    for table in (docs.limit(0), docs):
        rows = table
        for _, stage in P.STAGES[:-1]:
            rows = stage(spark, rows, "").checkpoint()
            assert rows.columns == docs.columns
        tokens = P.STAGES[-1][1](spark, rows, "")
        assert (tokens.count() > 0) == (table is docs)

"""Document operators against plain Python over small tables made up for the tests."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curul.llm import bpe, exact_dedup, langid, line_dedup, mixing, shards, simhash
from curul.llm import queries as Q

SCHEMA = "doc_id long, text string, source string, id string, h long, block string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng, n, common=400):
    return " ".join(f"w{rng.integers(common)}x" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, null, empty, blank and long texts, and columns whose names the operators use inside."""
    rng = np.random.default_rng(5)
    texts = [words(rng, int(n)) for n in rng.integers(1, 300, 60)]
    passage = "\n".join(words(rng, 20) for _ in range(4))
    texts += [texts[3], texts[3], texts[7] + " more", texts[7].upper(), None, None, "", " \n\t", "a", "A", "a"]
    texts += [f"{words(rng, 9)}\n{passage}\n{words(rng, 30)}" for _ in range(5)]
    long = words(rng, 30_000)
    texts += [long, long, long[:-1] + "y", "é ü 日本 <|endoftext|> \x1c it's  \n x" * 3]
    return [(i, t, [None, "a", "b", "é"][i % 4], "x", 1, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_exact_groups(docs, rows, empty):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    got = {r["doc_id"]: r for r in exact_dedup.exact_groups(docs, block_chars=50).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        own = groups[text or ""]
        expected = (max(own), len(own), i == max(own), hashlib.sha256((text or "").encode()).hexdigest())
        assert tuple(got[i][c] for c in ("keep_id", "group_size", "kept", "text_sha256")) == expected
    assert exact_dedup.exact_groups(empty).count() == 0


def test_exact_groups_count_repeated_rows_once_and_take_null_ids(spark):
    some = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, None)], "doc_id long, text string")
    got = {(r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_dedup.exact_groups(some).collect()}
    assert got == {(1, 1, 2), (None, 1, 2), (None, None, 1), (2, 2, 1)}


def test_exact_groups_name_every_document(docs, rows, monkeypatch):
    named, name = [], exact_dedup._named
    monkeypatch.setattr(exact_dedup, "_named", lambda rows, by: named.append(rows) or name(rows, by))
    exact_dedup.exact_groups(docs)
    assert {r["id"] for r in named[0].select("id").collect()} == {r[0] for r in rows}


def test_exact_groups_tell_blocks_of_one_hash_apart(docs, monkeypatch):
    expected = sorted(exact_dedup.exact_groups(docs, block_chars=1_000).collect())
    monkeypatch.setattr(exact_dedup, "block_hash", lambda block: F.xxhash64(block) % 3)
    assert sorted(exact_dedup.exact_groups(docs, block_chars=1_000).collect()) == expected


def fingerprint(text, width=4):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    own = WORD.findall(lower)
    if not own:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + width]).encode(), 42) for i in range(max(1, len(own) - width + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, rows, empty):
    prints = {i: fingerprint(text) for i, text, *_ in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = {i: (f"{prints[i]:016x}", c) for i, c in components(prints, linked).items()}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == expected
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("row_cost, tile", [(500, 8_192), (0.001, 8_192), (1e9, 40)])
def test_links_of_many_fingerprints(spark, monkeypatch, row_cost, tile):
    """Whatever parts and tiles are chosen, the groups are those of all pairs."""
    monkeypatch.setattr(simhash, "ROW_COST", row_cost)
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**64, 1_500, dtype=np.uint64)
    for _ in range(3):  # chains of neighbours, up to 5 bits apart
        flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, k).astype(np.uint64)) for k in rng.integers(1, 6, 400)])
        prints = np.unique(np.append(prints, rng.choice(prints, 400) ^ flips))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    expected = components(range(len(prints)), [(a, b) for a, b in zip(*np.nonzero(near)) if a < b])
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    found = simhash.near_links(table, 4).collect()
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    assert components(range(len(prints)), [(place[r["src"]], place[r["dst"]]) for r in found]) == expected


def brute_lines(rows, least):
    """Lines to delete: those in a window that stands earlier, stretched as far as both texts agree."""
    split = {i: text.split("\n") for i, text in rows if text is not None}
    seen, out = {}, {}
    for i in sorted(split):
        lines, gone, own = split[i], set(), {}
        for first in range(len(lines)):
            stop = next((e for e in range(first + 1, len(lines) + 1) if sum(len(x.split()) for x in lines[first:e]) >= least), None)
            if stop is None:
                break
            window = "\n".join(lines[first:stop])
            source, at = own.get(window) or seen.setdefault(window, (i, first))
            own[window] = i, first
            if (source, at) == (i, first):
                continue
            low, high, other = first, stop, split[source]
            while low and low + at - first > 0 and lines[low - 1] == other[low - 1 + at - first]:
                low -= 1
            while high < len(lines) and high + at - first < len(other) and lines[high] == other[high + at - first]:
                high += 1
            gone |= set(range(low, high))
        out[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


def test_repeated_lines(spark, docs, rows, empty):
    rng = np.random.default_rng(3)
    lines = [words(rng, int(n)) for n in rng.integers(0, 12, 30)]
    made = [(i, "\n".join(lines[k] for k in rng.integers(0, 30, int(n)))) for i, n in enumerate(rng.integers(1, 12, 150))]
    for i in range(0, 150, 7):  # passages that stand in several texts
        made[i] = (i, made[i][1] + "\n" + made[(i * 5) % 60][1])
    for source, least in ((made, 15), ([(i, t) for i, t, *_ in rows], 50)):
        table = spark.createDataFrame(source, "doc_id long, text string").repartition(4)
        got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table, min_words=least).collect()}
        assert got == {i: None for i, t in source if t is None} | brute_lines(source, least)
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_a_line_repeated_100_000_times(spark):
    """Made-up pages: one line over and over, two lines in turn, and one of them again."""
    texts = ["spam spam\n" * 100_000, "spam spam\nand eggs\n" * 50_000 + "end", "intro\n" + "spam spam\n" * 100_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table).collect()}
    assert [got[i] for i in range(3)] == ["spam spam\n", "spam spam\nand eggs\nend", "intro"]


def test_mix(docs, rows, empty):
    got = mixing.mix(docs, block_words=64).collect()
    size = {i: len(WORD.findall(text or "")) for i, text, *_ in rows}
    assert {r["doc_id"]: r["size"] for r in got} == size and len(got) == len(rows)
    totals = defaultdict(int)
    for i, _, source, *_ in rows:
        totals[source] += size[i]
    order = sorted(totals, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full = set()
    while True:  # share out, fix the sources above their limit, share the rest again
        left = sum(size.values()) - sum(3 * totals[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and left * weight[s] / rest > 3 * totals[s]}
        if not over:
            break
        full |= over
    target = {s: 3 * totals[s] if s in full else left * weight[s] / rest for s in order}
    taken, source = defaultdict(int), {i: s for i, _, s, *_ in rows}
    for r in got:
        assert r["target"] == pytest.approx(target[source[r["doc_id"]]])
        assert r["source_size"] == totals[source[r["doc_id"]]]
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
    assert sorted(mixing.mix(docs.repartition(3), block_words=64).collect()) == sorted(got)
    assert mixing.mix(empty).count() == 0


def test_schedule_keeps_to_the_shares_all_along(spark):
    sources = spark.createDataFrame([("a", 0, 50_000, 50_000.0), ("b", 1, 50_000, 30_000.0), ("c", 2, 9_000, 20_000.0)],
                                    "source string, source_no int, source_size long, target double")
    slots = sorted(mixing.schedule(sources, 100).collect())
    assert sum(r["words"] for r in slots) == 100_000
    for until in range(100, 1_000, 100):
        for source, share in ((0, 0.5), (1, 0.3), (2, 0.2)):
            assert abs(sum(r["source_no"] == source for r in slots[:until]) - share * until) < 8
    for source in (0, 1, 2):
        own = [r for r in slots if r["source_no"] == source]
        assert sorted(r["turn"] for r in own) == list(range(len(own)))


def test_bpe_equals_the_tokenizers_library(docs, rows, empty):
    path = Q.tokenizer_file("byte_bpe_50k.json")
    vocabulary, library = bpe.read_vocabulary(path), Tokenizer.from_file(path)
    tokens = bpe.encode_texts(docs, vocabulary)
    got = {r["doc_id"]: r["ids"] for r in tokens.collect()}
    for i, text, *_ in rows:
        assert got[i] == library.encode(text or "", add_special_tokens=False).ids
    back = {r["doc_id"]: r["text"] for r in bpe.decode_ids(tokens, vocabulary).collect()}
    assert back == {i: text or "" for i, text, *_ in rows}
    assert bpe.decode_ids(bpe.encode_texts(empty, vocabulary), vocabulary).count() == 0


def test_bpe_remembers_and_forgets(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 5)
    path = Q.tokenizer_file("byte_bpe_50k.json")
    encoder, library = bpe.Encoder(bpe.read_vocabulary(path)), Tokenizer.from_file(path)
    for text in ("one two three", "two three four five six", "aaaaaaa aaaa", "one<|endoftext|> two"):
        assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_language_of_held_out_documents(spark, sf001, docs, empty):
    found = Q.document_languages(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "documents.parquet")), "doc_id")
    held = [(r["lang"], r["lang_pred"], len(r["text"])) for r in found.filter("held_out AND lang IS NOT NULL").collect()]
    assert len(held) > 150
    assert np.mean([a == b for a, b, _ in held]) > 0.95
    assert np.mean([a == b for a, b, n in held if n > 200]) > 0.98
    assert found.filter("rejected").count() < 0.03 * found.count()
    known = {"en": b"the and of with that this", "fr": "été où le la les avec".encode()}
    got = {r["doc_id"]: r for r in langid.identify(docs, known).collect()}
    assert len(got) == docs.count() and {r["lang_pred"] for r in got.values()} <= {"en", "fr", "und"}
    assert all(got[r["doc_id"]]["lang_pred"] == "und" for r in docs.collect() if not any(c.isalpha() for c in r["text"] or ""))
    assert langid.identify(empty, langid.fit_dictionaries(empty.withColumnRenamed("source", "lang"))).count() == 0


def test_language_sample_takes_each_text_once(spark):
    # texts made up for the test, each with more copies than the sample has places
    texts = [(f"only{chr(97 + i)} some words", lang) for i in range(12) for lang in ("en", "fr")]
    copies = spark.createDataFrame(texts, "text string, lang string").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(450))))
    known = langid.fit_dictionaries(copies.unionByName(copies.filter("lang = 'fr'").limit(1)))
    assert list(known) == ["fr", "en"]
    for sample in known.values():
        assert sorted(w for w in sample.decode().split() if w.startswith("only")) == [f"only{chr(97 + i)}" for i in range(12)]


def test_shards_hold_every_document_in_permuted_order(spark, docs, rows, empty, tmp_path):
    ranks, length, each = shards.read_ranks(Q.tokenizer_file("byte_bpe_50k.tiktoken")), 128, 50
    index = shards.write_training_shards(docs, str(tmp_path / "a"), ranks, length=length, shard_sequences=each).collect()
    slots = sorted(r["slot"] for r in index)
    assert slots == list(range(len(index)))
    names = {token: b for b, token in ranks.items()}
    end, records, opens = max(ranks.values()) + 1, {}, {}
    for r in index:
        (file,) = (tmp_path / "a" / f"shard={r['shard']}").glob("part-*")
        record = file.read_bytes()[r["byte"]:r["byte"] + 2 * length + 1]
        assert len(record) == 2 * length + 1 and record.endswith(b"\n")
        records[r["slot"]], opens[r["slot"]] = np.frombuffer(record[:-1], "<u2"), r["doc_id"]
    order = shards.permuted(np.arange(len(index)), len(index), key=1).tolist()
    # back in the order of writing, the tokens spell every document
    stream = np.concatenate([records[slot] for slot in order])
    stops = np.flatnonzero(stream == end)
    spelt = [b"".join(names[int(i)] for i in part if i != end) for part in np.split(stream, stops + 1)]
    text = {i: (t or "").encode() for i, t, *_ in rows}
    assert sorted(filter(None, spelt)) == sorted(filter(None, text.values())) and len(stops) >= len(rows)
    for place, slot in enumerate(order):
        assert text[opens[slot]] == spelt[np.searchsorted(stops, place * length)]
    assert shards.write_training_shards(empty, str(tmp_path / "b"), ranks).count() == 0


def test_shards_take_long_runs_of_spaces(spark, tmp_path):
    ranks = shards.read_ranks(Q.tokenizer_file("byte_bpe_50k.tiktoken"))
    encoding = shards.tiktoken.Encoding("ranks", pat_str=shards.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for text in ("a" + " " * 10_500 + "b", " \n" * 6_000, "x\n" + "\t" * 11_000 + "\n\u3000 9  ", " " * 12_000 + "!" + "\n" * 12_000 + "é"):
        assert shards.encode(encoding, text) == encoding.encode_ordinary(text)
    table = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b"), (2, "\n" * 2_000_000)], "doc_id long, text string")
    assert shards.write_training_shards(table, str(tmp_path / "a"), ranks).count() > 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1_000, 4_097])
def test_permutation_is_one_to_one(size):
    out = shards.permuted(np.arange(size), size, key=3)
    assert sorted(out.tolist()) == list(range(size))
    if size > 100:
        assert (out != shards.permuted(np.arange(size), size, key=4)).mean() > 0.9
        assert abs(np.corrcoef(np.arange(size), out)[0, 1]) < 0.1

"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The vocabulary is read from a tokenizer file (the JSON format of the tokenizers
library, with byte-level pre-tokenisation) and the results equal that
library's. A batch of texts is cut into chunks at white space; each distinct
chunk is encoded once. The bytes of all new chunks' words lie in one flat array
of symbols. In every round each word merges its adjacent pair of lowest rank,
found by binary search over the sorted pair keys, until no word has a pair left
to merge. The ids of a text are then gathered from the chunks' ids.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curul.llm.common import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules["curul.llm.common"])

#: Characters with Unicode's White_Space property.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Distinct chunks whose ids a task remembers before it starts afresh.
REMEMBERED = 400_000
#: Characters of text that a task works on at once.
SLICE = 2_000_000
NO_RANK = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary in arrays, small enough to send to every task."""

    byte_ids: np.ndarray  # id of each single byte
    pairs: np.ndarray  # sorted keys left << 32 | right of the pairs that merge
    ranks: np.ndarray  # rank of each pair
    merged: np.ndarray  # id that each pair becomes
    token_bytes: np.ndarray  # bytes of all tokens by id, end to end
    token_ends: np.ndarray  # where each token ends in token_bytes
    special: dict[str, int]  # strings that are one token wherever they stand
    letters: str  # character ranges for a regular expression
    numbers: str


def _ranges(kind: str) -> str:
    """The characters whose Unicode category starts with ``kind``, as ranges."""
    codes = np.array([c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] == kind])
    breaks = np.flatnonzero(np.diff(codes) > 1)
    pairs = zip(codes[np.append(0, breaks + 1)], codes[np.append(breaks, len(codes) - 1)])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in pairs)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer file of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    kind = (spec.get("pre_tokenizer") or {}).get("type")
    if model["type"] != "BPE" or kind != "ByteLevel" or spec["pre_tokenizer"].get("add_prefix_space") or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # Bytes that print as themselves stand for themselves, the others for characters from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ids = model["vocab"]
    tokens = {i: bytes(shown[c] for c in token) for token, i in ids.items()}
    special = {}
    for token in spec["added_tokens"]:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"added token {token['content']!r} has options that are not supported")
        special[token["content"]] = token["id"]
        tokens[token["id"]] = token["content"].encode()
    byte_ids = np.zeros(256, dtype=np.int64)
    for char, b in shown.items():
        byte_ids[b] = ids[char]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(pairs)
    merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
    ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    return Vocabulary(
        byte_ids, pairs[order], order.astype(np.int32), merged[order],
        np.frombuffer(b"".join(ordered), dtype=np.uint8), np.cumsum([len(t) for t in ordered]),
        special, _ranges("L"), _ranges("N"),
    )


def gathered(values: np.ndarray, ends: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``which`` of ``values``; run i has ``sizes[i]`` values
    and stops at ``ends[i]``. Also returns where each run stops in the result."""
    length = sizes[which]
    stops = np.cumsum(length)
    index = np.arange(stops[-1] if len(stops) else 0)
    return values[index + np.repeat(ends[which] - stops, length)], stops


def merge_rounds(vocabulary: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words end to end, and the number of ids of each word."""
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    rank = np.full(len(symbols), NO_RANK, dtype=np.int32)  # of each symbol's pair with the next one
    into = np.zeros(len(symbols), dtype=np.int64)  # what that pair becomes
    changed = np.ones(len(symbols), dtype=bool)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        changed[:-1] |= changed[1:].copy()
        rank[changed] = NO_RANK
        left = np.flatnonzero(changed[:-1] & (word[:-1] == word[1:]))
        key = symbols[left] << 32 | symbols[left + 1]
        at = np.minimum(np.searchsorted(vocabulary.pairs, key), len(vocabulary.pairs) - 1)
        known = vocabulary.pairs[at] == key
        left, at = left[known], at[known]
        rank[left], into[left] = vocabulary.ranks[at], vocabulary.merged[at]

        begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lowest = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(word))))
        stays = lowest < NO_RANK
        if not stays.all():
            done.append((word[~stays], symbols[~stays]))
        merge = np.flatnonzero(stays & (rank == lowest))
        # In a run such as "aaa" pairs overlap: take every second one, from the left.
        count = np.arange(len(merge))
        first = np.append(True, np.diff(merge) > 1)[: len(merge)]
        merge = merge[(count - np.maximum.accumulate(np.where(first, count, 0))) % 2 == 0]
        symbols[merge] = into[merge]
        changed[:] = False
        changed[merge] = True
        stays[merge + 1] = False
        symbols, word, rank, into, changed = (x[stays] for x in (symbols, word, rank, into, changed))
    if not done:
        return np.zeros(0, dtype=np.int32), np.zeros(len(words), dtype=np.int64)
    word, symbols = (np.concatenate(x) for x in zip(*done))
    return symbols[np.argsort(word, kind="stable")].astype(np.int32), np.bincount(word, minlength=len(words))


class Encoder:
    """Encodes lists of texts; remembers the ids of chunks it has seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        letters, numbers = vocabulary.letters, vocabulary.numbers
        self.chunks = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]").findall
        self.words = re.compile(
            f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACE}{letters}{numbers}]+|[{SPACE}]+"
        ).findall
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.forget()

    def forget(self) -> None:
        special = self.vocabulary.special
        self.codes = {token: i for i, token in enumerate(special)}
        self.ids = np.array([*special.values()], dtype=np.int32)
        self.sizes = np.ones(len(special), dtype=np.int64)

    def cut(self, text: str) -> list[str]:
        if self.special is None or not any(token in text for token in self.vocabulary.special):
            return self.chunks(text)
        parts = self.special.split(text)
        return list(chain.from_iterable([part] if i % 2 else self.chunks(part) for i, part in enumerate(parts)))

    def learn(self, chunks: list[str]) -> None:
        cut = [self.words(chunk) for chunk in chunks]
        flat = list(chain.from_iterable(cut))
        distinct = {word: i for i, word in enumerate(dict.fromkeys(flat))}
        ids, sizes = merge_rounds(self.vocabulary, [word.encode("utf-8", "replace") for word in distinct])
        which = np.fromiter(map(distinct.__getitem__, flat), np.int64, len(flat))
        ids, stops = gathered(ids, np.cumsum(sizes), sizes, which)
        stops = np.append(0, stops)[np.cumsum(np.fromiter(map(len, cut), np.int64, len(cut)))]
        self.codes.update(zip(chunks, range(len(self.codes), len(self.codes) + len(chunks))))
        self.ids = np.concatenate([self.ids, ids])
        self.sizes = np.concatenate([self.sizes, np.diff(np.append(0, stops))])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids stop."""
        cut = [self.cut(text) if text else [] for text in texts]
        flat = list(chain.from_iterable(cut))
        if len(self.codes) > REMEMBERED:
            self.forget()
        new = set(flat) - self.codes.keys()
        if new:
            self.learn(list(new))
        codes = np.fromiter(map(self.codes.__getitem__, flat), np.int64, len(flat))
        ids, stops = gathered(self.ids, np.cumsum(self.sizes), self.sizes, codes)
        chunks = np.cumsum(np.fromiter(map(len, cut), np.int64, len(cut)))
        return ids, np.append(0, stops)[chunks]


def decode(vocabulary: Vocabulary, ids: np.ndarray, stops: np.ndarray) -> list[str]:
    """Texts of runs of ids; bytes that are not UTF-8 become U+FFFD."""
    sizes = np.diff(np.append(0, vocabulary.token_ends))
    data, ends = gathered(vocabulary.token_bytes, vocabulary.token_ends, sizes, ids)
    data, ends = data.tobytes(), np.append(0, ends)[stops].tolist()
    return [data[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]


def _encode_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, names: list[str]) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).to_pylist()
        for start, end in slices(texts, SLICE):
            ids, stops = encoder.encode(texts[start:end])
            tokens = pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()), pa.array(ids, pa.int32()))
            kept = [c.slice(start, end - start) for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, tokens], names=names)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the token ids of the whole text, for every row.

    Null and empty texts have no ids. Strings of special tokens inside a text
    become those tokens, as in the tokenizers library. Repeated rows and null
    ids pass through; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(partial(_encode_batches, vocabulary=vocabulary, names=["id", "ids"]), f"id {kind}, ids array<int>")
    return encoded.select(F.col("id").alias(id_col), "ids")


def _decode_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(batch.num_columns - 1)
        for start in range(0, len(column), 1_000):
            part = column.slice(start, 1_000).fill_null([])
            stops = np.cumsum(part.value_lengths().to_numpy(zero_copy_only=False))
            texts = decode(vocabulary, part.flatten().to_numpy(zero_copy_only=False), stops)
            kept = [c.slice(start, 1_000) for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], names=names)


def decode_ids(tokens: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Replace the column of token ids by the text they stand for, special
    tokens included. Null and empty lists give an empty text; the other columns stay."""
    kept = [c for c in tokens.columns if c != ids_col]
    rows = tokens.select(*[F.col(f"`{c}`") for c in kept], ids_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(
        partial(_decode_batches, vocabulary=vocabulary, names=[*kept, text_col]), f"{schema}, `{text_col}` string"
    )

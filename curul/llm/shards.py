"""Token shards in training order.

Documents are tokenised, joined end to end with an end-of-text token after each,
and cut into sequences of equal length. A keyed Feistel permutation gives every
sequence its slot in the training order; it needs no sort and no table, and any
slot can be recomputed. Slots outside the range are walked along their cycle
until they fall inside. A shard holds a range of slots in order, each as a record
of fixed size, so a reader finds slot ``k`` by arithmetic and can stop and go on
anywhere.

A record is the sequence's tokens as little-endian 16-bit integers, followed by
a line feed: Spark's text writer writes the bytes, to whatever storage it
reaches, and its commit protocol keeps files of lost executors out.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curul.llm.bpe import SPACE
from curul.llm.common import slices, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules["curul.llm.common"])

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_RUN = re.compile(f"[{SPACE}]{{10000,}}")
ROUNDS = 6
#: Sequences that are kept and compressed together between the two steps.
BUNDLE = 512


def permuted(values: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where each of ``values`` (0 to ``size`` - 1) goes in the permutation that ``key`` picks."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS, dtype=np.uint64)
    out = values.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & low
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        out[walking] = left << shift | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a tiktoken file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text. A very long run of white space, which would exhaust the stack
    of the encoder's pattern, is handed over as the one piece that it is: all of the run
    at the end of the text, else all but its last character."""
    ids, done = [], 0
    for run in LONG_RUN.finditer(text):
        stop = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[done:run.start()])
        ids += encoding._encode_single_piece(text[run.start():stop])
        done = stop
    return ids + encoding.encode_ordinary(text[done:])


def _pack_batches(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], length: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Bundles of sequences from the documents of one partition, in their order.
    The last sequence is filled up with end-of-text tokens."""
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    end, part = max(ranks.values()) + 1, TaskContext.get().partitionId()
    squeeze = zstandard.ZstdCompressor(level=7).compress
    kept, waiting, opens, at, done = [], 0, [], 0, 0  # opens: (token position, document), for the first document of each sequence

    def bundle(count: int) -> pa.RecordBatch:
        nonlocal kept, waiting, at, done, opens
        tokens = np.concatenate(kept)
        used, rest = tokens[: count * length], tokens[count * length:]
        used = np.append(used, np.full(count * length - len(used), end, dtype=np.uint16))
        places = np.array([p for p, _ in opens], dtype=np.int64)
        first = np.searchsorted(places, at + np.arange(count) * length, side="right") - 1
        row = [[part], [done], [count], [squeeze(used.tobytes())], [[opens[i][1] for i in first]]]
        at, done = at + count * length, done + count
        opens = [o for o, after in zip(opens, [*(p for p, _ in opens[1:]), np.inf]) if after > at]
        kept, waiting = [rest], len(rest)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, kinds)], names=names)

    kinds = None
    for batch in batches:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(batch.schema.field(0).type)]
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for doc, text in zip(ids, texts):
            tokens = encode(encoding, text or "")
            tokens.append(end)
            opens.append((at + waiting, doc))
            kept.append(np.array(tokens, dtype=np.uint16))
            waiting += len(tokens)
            while waiting >= BUNDLE * length:
                yield bundle(BUNDLE)
    if waiting:
        yield bundle(-(-waiting // length))


def _slot_batches(batches: Iterator[pa.RecordBatch], size: int, key: int, length: int) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        for first, count, data in zip(*(c.to_pylist() for c in batch.columns)):
            data = zstandard.decompress(data)
            records = [squeeze(data[i:i + 2 * length]) for i in range(0, len(data), 2 * length)]
            slots = permuted(np.arange(first, first + count), size, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(records, pa.binary())], names=["slot", "record"])


def _open_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = pa.array([zstandard.decompress(r.as_py()) for r in batch.column(2)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), records], names=["shard", "slot", "record"])


def _index_batches(batches: Iterator[pa.RecordBatch], size: int, key: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, opens in zip(batch.column(0).to_pylist(), batch.column(1)):
            slots = permuted(np.arange(first, first + len(opens)), size, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), opens.values], names=["slot", "id"])


def write_training_shards(
    docs: DataFrame, path: str, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
    length: int = 2_048, shard_sequences: int = 4_096, key: int = 1,
) -> DataFrame:
    """Write all documents as token shards under ``path`` and index the sequences.

    Returns one row per sequence: ``slot``, ``shard``, ``byte`` (where its record
    starts in the shard's one file, ``shard=<n>/part-*``) and ``id_col``, the
    document at its start. ``ranks`` is a vocabulary of less than 65,536 tokens;
    the id after the last is the end-of-text token. Null and empty texts add an
    end-of-text token only. Repeated rows and null ids are written like others.
    The order follows from the key, the rows and how the input is split.
    """
    if max(ranks.values()) + 1 > np.iinfo(np.uint16).max:
        raise ValueError("tokens must fit 16 bits")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["part", "first", "count", "tokens", "opens"]
    packed = rows.mapInArrow(
        partial(_pack_batches, ranks=ranks, length=length, names=names),
        f"part bigint, first bigint, count bigint, tokens binary, opens array<{kind}>",
    )
    packed = stored(packed, "sequences")
    parts = packed.groupBy("part").agg(F.sum("count").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(parts.select("part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")), "offsets")
    size = offsets.agg(F.sum("n")).first()[0] or 0
    placed = packed.join(offsets, "part").withColumn("first", F.col("first") + F.col("offset"))

    slots = placed.select("first", "count", "tokens").mapInArrow(
        partial(_slot_batches, size=size, key=key, length=length), "slot bigint, record binary"
    )
    shard = F.expr(f"slot div {shard_sequences}").alias("shard")
    dealt = slots.select(shard, "slot", "record").repartition("shard")
    opened = dealt.mapInArrow(_open_batches, "shard bigint, slot bigint, record binary")
    opened.sortWithinPartitions("shard", "slot").select("shard", F.col("record").cast("string").alias("record")).write.partitionBy("shard").text(path)

    index = placed.select("first", "opens").mapInArrow(partial(_index_batches, size=size, key=key), f"slot bigint, id {kind}")
    return index.select("slot", shard, (F.col("slot") % shard_sequences * (2 * length + 1)).alias("byte"), F.col("id").alias(id_col))

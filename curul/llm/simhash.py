"""Near-duplicate groups by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority vote of that bit
over the hashes of the document's word shingles. Documents are linked when
their fingerprints differ in few bits, and groups are the connected components
of the links.

Links are found by the generalised pigeonhole principle. The bits are dealt
into parts, correlated ones together, and part i gets a threshold t_i. If the
t_i + 1 sum to one more than the allowed distance, then two linked fingerprints
differ in at most t_i bits of some part i. Number and thresholds of the parts
come from a dynamic programme over the expected work, estimated from counts
over all fingerprints. Each fingerprint is then filed under its own value of
every part and looked up under the values within the threshold, and everything
that meets is compared in full. No link is lost, whatever the parts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curul.llm.common import slices, stored
from curul.operators.graph import connected_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules["curul.llm.common"])

BITS = 64
SEED = 42
#: Expected cost of moving one row to its part, in comparisons of two fingerprints.
ROW_COST = 500
#: Buckets with more members are compared in tiles of this size, each in its own task.
TILE = 8_192


def text_votes(texts: list[str | None], width: int) -> np.ndarray:
    """Fingerprints of texts as rows of 8 bytes, highest bit first."""
    digests, starts, sizes = [], [], []
    votes = np.zeros((len(texts), BITS), dtype=np.int64)
    totals = np.zeros(len(texts), dtype=np.int64)

    def count() -> None:
        bits = np.unpackbits(np.frombuffer(b"".join(digests), dtype=np.uint8).reshape(-1, 8), axis=1)
        at = 0
        for doc, size in zip(starts, sizes):
            votes[doc] += np.count_nonzero(bits[at:at + size], axis=0)
            totals[doc] += size
            at += size
        digests.clear(), starts.clear(), sizes.clear()

    digest = xxhash.xxh64_digest
    for doc, text in enumerate(texts):
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            continue
        line = b" ".join(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(lengths + 1) - 1
        begins = (ends - lengths).tolist()
        ends = ends[min(width, len(words)) - 1:].tolist()
        for i in range(0, len(ends), 100_000):  # bounds the memory of very long texts
            part = [digest(line[b:e], SEED) for b, e in zip(begins[i:i + 100_000], ends[i:i + 100_000])]
            digests.extend(part)
            starts.append(doc)
            sizes.append(len(part))
            if len(digests) > 100_000:
                count()
    if digests:
        count()
    return np.packbits(2 * votes > totals[:, None], axis=1)


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for start, end in slices(texts, 4_000_000):
            prints = text_votes(texts[start:end], width).view(">i8").astype(np.int64).ravel()
            ids = batch.column(0).slice(start, end - start)
            yield pa.RecordBatch.from_arrays([ids, pa.array(prints)], names=["id", "print"])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, print)``: the SimHash of each text as a signed 64-bit integer.
    Texts with fewer words than a shingle are one shingle; without words, 0."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(partial(_fingerprint_batches, width=shingle_words), f"id {kind}, print bigint")


# --- parts and thresholds -------------------------------------------------------------


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros((BITS, BITS)), 0
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
        for i in range(0, len(prints), 65_536):
            bits = np.unpackbits(prints[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
    if rows:
        a, b = np.triu_indices(BITS)
        both = total[a, b].astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(a, -1)), pa.array(np.append(b, -1)), pa.array(np.append(both, rows))], names=["a", "b", "n"]
        )


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set."""
    found = prints.select("print").mapInArrow(_pair_counts, "a bigint, b bigint, n bigint")
    both, rows = np.zeros((BITS, BITS)), 0
    for a, b, n in found.groupBy("a", "b").agg(F.sum("n")).collect():  # at most 2,081 rows
        if a < 0:
            rows = n
        else:
            both[a, b] = both[b, a] = n
    return rows, both


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of near-equal size, correlated bits together."""
    left, groups = set(range(BITS)), []
    strength = np.abs(correlation)
    for k in range(parts):
        size = BITS * (k + 1) // parts - BITS * k // parts
        group = [max(left, key=lambda i: (strength[i, list(left)].sum(), -i))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda i: (strength[i, group].sum(), -i)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def part_costs(bits: list[int], ones: np.ndarray, rows: int, distance: int) -> list[float]:
    """Expected cost of a part at thresholds -1 (not used), 0, 1, ... distance:
    rows moved, plus pairs that agree in the part up to the threshold."""
    chance = np.zeros(distance + 1)  # of so many differing bits between two random fingerprints
    chance[0] = 1
    for i in bits:
        differ = 2 * ones[i] * (1 - ones[i])
        chance = chance * (1 - differ) + np.append(0, chance[:-1]) * differ
    moved = [1 + sum(comb(len(bits), k) for k in range(1, t + 1)) / 2 for t in range(distance + 1)]
    return [0.0] + [ROW_COST * rows * m + rows * rows / 2 * c for m, c in zip(moved, np.cumsum(chance))]


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds with the least total cost whose sum of t + 1 is distance + 1."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, own in enumerate(part, start=-1):
                key, value = used + t + 1, (cost + own, [*chosen, t])
                if key <= distance + 1 and (key not in step or value < step[key]):
                    step[key] = value
        best = step
    return best[distance + 1]


def plan_parts(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts to use and their thresholds, by least expected cost."""
    ones = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-12))
    correlation = (both / max(rows, 1) - np.outer(ones, ones)) / np.outer(spread, spread)
    plans = []
    for parts in range(2, distance + 2):
        groups = group_bits(correlation, parts)
        cost, chosen = allocate([part_costs(g, ones, rows, distance) for g in groups], distance)
        plans.append((cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1] if plans else [(list(range(BITS)), distance)]


# --- probing and verifying ------------------------------------------------------------


def _probe_batches(batches: Iterator[pa.RecordBatch], parts: list[tuple[list[int], int]]) -> Iterator[pa.RecordBatch]:
    """File every fingerprint under its value of each part (``probe`` false) and
    look it up under the larger values within the threshold (``probe`` true); of
    two fingerprints that differ in a part, the one with the smaller value looks."""
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for k, (bits, threshold) in enumerate(parts):
            masks = [np.uint64(1 << (BITS - 1 - b)) for b in bits]
            own = prints & np.bitwise_or.reduce(np.array(masks))
            out = [(prints, own, np.zeros(len(own), dtype=bool))]
            for size in range(1, threshold + 1):
                for flips in combinations(masks, size):
                    near = own ^ np.bitwise_or.reduce(np.array(flips))
                    up = near > own
                    out.append((prints[up], near[up], np.ones(int(up.sum()), dtype=bool)))
            value, key, probe = (np.concatenate(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(key), k, dtype=np.int32)), pa.array(key.view(np.int64)), pa.array(probe), pa.array(value.view(np.int64))],
                names=["part", "key", "probe", "print"],
            )


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same values as the given ones: at most one per value."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a):]
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for side in (x, y):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(values)))
    return values[moved], values[root[moved]]


def _bucket_links(prints: np.ndarray, probe: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within one bucket: filed fingerprints with each other and with those looked up."""
    filed, a, b = prints[~probe], [], []
    for at in range(0, len(prints), 512):
        rows = prints[at:at + 512]
        i, j = np.nonzero(np.bitwise_count(rows[:, None] ^ filed[None, :]) <= distance)
        a.append(rows[i]), b.append(filed[j])
    a, b = np.concatenate(a), np.concatenate(b)
    other = a != b
    return _forest(a[other], b[other])


def _link_batches(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Compare the members of each bucket; rows come sorted by bucket."""
    kept: tuple[np.ndarray, ...] | None = None

    def links(bucket, probe, prints):
        edges = np.flatnonzero(np.any(bucket[1:] != bucket[:-1], axis=1)) + 1
        begins, ends = np.append(0, edges), np.append(edges, len(bucket))
        sizes = ends - begins
        found = []
        small = np.repeat(sizes <= 64, sizes)
        last = np.repeat(ends, sizes)
        index = np.arange(len(prints))
        for step in range(1, int(sizes[sizes <= 64].max(initial=1))):
            i = index[small & (index + step < last)]
            i = i[~(probe[i] & probe[i + step]) & (np.bitwise_count(prints[i] ^ prints[i + step]) <= distance)]
            found.append((prints[i], prints[i + step]))
        for k in np.flatnonzero(sizes > 64):
            found.append(_bucket_links(prints[begins[k]:ends[k]], probe[begins[k]:ends[k]], distance))
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (prints[:0], prints[:0])
        a, b = _forest(a, b) if len(a) else (a, b)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["src", "dst"])

    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        new = (np.stack(columns[:3], axis=1), columns[3].astype(bool), columns[4].view(np.uint64))
        if not len(new[1]):
            continue
        rows = new if kept is None else tuple(np.concatenate(x) for x in zip(kept, new))
        whole = len(rows[1]) - int(np.argmax(np.any(rows[0][::-1] != rows[0][-1], axis=1)))
        if whole == len(rows[1]):  # one bucket so far
            kept = rows
            continue
        yield links(*(x[:whole] for x in rows))
        kept = tuple(x[whole:] for x in rows)
    if kept is not None:
        yield links(*kept)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """``(src, dst)`` links between distinct fingerprints (column ``print``) that
    connect exactly those which a chain of steps of at most ``distance`` bits connects."""
    rows, both = bit_statistics(prints)
    parts = plan_parts(rows, both, distance)
    filed = prints.select("print").mapInArrow(
        partial(_probe_batches, parts=parts), "part int, key bigint, probe boolean, print bigint"
    )
    # A bucket with very many members is dealt into tiles, so that each pair of members meets in one tile.
    large = filed.groupBy("part", "key").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles")).filter("tiles > 1")
    own = F.pmod(F.xxhash64("print"), F.col("tiles"))
    tile = lambda k: F.least(own, k) * F.col("tiles") + F.greatest(own, k)
    tiles = F.when(F.col("tiles").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), F.coalesce("tiles", F.lit(1)) - 1), tile)
    )
    dealt = filed.join(stored(large, "large-buckets"), ["part", "key"], "left")
    dealt = dealt.select(F.col("part").cast("long").alias("part"), "key", F.explode(tiles).alias("tile"), "probe", "print")
    dealt = dealt.repartition("part", "key", "tile").sortWithinPartitions("part", "key", "tile")
    return dealt.mapInArrow(partial(_link_batches, distance=distance), "src bigint, dst bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id of the group. Null, empty and
    blank texts have fingerprint zero and are linked like any other. Repeated
    rows stay repeated; a null id never names a group unless all ids in it are
    null. Columns other than the two named are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("low")), "distinct-fingerprints")
    links = near_links(distinct, distance)
    parts = connected_components(links)
    member = distinct.join(parts, distinct["print"] == parts["id"], "left").select(
        "print", "low", F.coalesce("component", "print").alias("component")
    )
    member = stored(member, "components")
    lowest = member.groupBy("component").agg(F.min("low").alias("component_id"))
    named = member.join(lowest, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )

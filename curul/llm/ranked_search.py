"""Exact ranked search of all documents for each text of a query set.

A document scores high for an item when it holds many of the item's rare terms often
for its length. The search walks two hierarchies at once, one over the items and one
over a batch of documents. Each node keeps the largest weight of every term below it,
so the product of two nodes bounds every score between them. A pair of nodes whose
bound is below the weakest of the k best scores that its items already have is left
out with all that lies below it. Nothing that could be among the k best is missed.

The items are the query set: they are dealt with in blocks of a bounded number of
terms, each block against all documents.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curul.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of UTF-8 that belong to a term: ASCII letters and digits, and all beyond ASCII.
#: Capital ASCII letters become small, all else a space.
TO_TERMS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
#: Documents below a node of the lowest level.
LEAF = 8
#: Cells of the matrix that holds a batch of documents.
CELLS = 4_000_000


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TO_TERMS).split()


def _item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [sorted(set(terms_of(text.as_py()))) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.binary()))], names=["item_id", "terms"])


def _count_batches(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Of each document with a term: its length, and number and occurrences of the query set's terms."""
    for batch in batches:
        rows, sizes, terms, counts = [], [], [], []
        for i, text in enumerate(batch.column(1)):
            words = terms_of(text.as_py())
            if words:
                found = Counter(words)
                known = [(vocabulary[w], found[w]) for w in found.keys() & vocabulary.keys()]
                rows.append(i)
                sizes.append(len(words))
                terms.append([t for t, _ in known])
                counts.append([n for _, n in known])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
            names=["doc_id", "size", "terms", "counts"],
        )


def halved(rows: np.ndarray) -> np.ndarray:
    """Order of the rows that puts similar ones together: halved at the median of the
    coordinate that spreads most, and each half again."""
    order, part = np.arange(len(rows)), 1
    while part < len(rows):
        part *= 2
    while part > 1:
        for first in range(0, len(rows), part):
            own = order[first : first + part]
            order[first : first + part] = own[np.argsort(-rows[own, np.argmax(rows[own].var(axis=0))], kind="stable")]
        part //= 2
    return order


def hierarchy(rows: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Coordinate maxima of every node, level by level from the leaves to the root.
    A node's children are two neighbours of the level below."""
    levels = [np.maximum.reduceat(rows, np.arange(0, len(rows), leaf), axis=0)]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2), axis=0))
    return levels


class Search:
    """The k best documents of every item so far. ``weights`` has a row per item and a
    column per term; ``floors`` are scores that k documents are known to reach."""

    def __init__(self, weights: np.ndarray, floors: np.ndarray, k: int):
        self.order = halved(weights)
        self.levels, self.k = hierarchy(weights[self.order], 1), k
        self.terms = [np.flatnonzero(row) for row in self.levels[0]]
        self.floors = np.maximum(floors[self.order], 1)
        self.scores = [np.zeros(0) for _ in weights]
        self.docs = [np.zeros(0, np.int64) for _ in weights]

    def add(self, impacts: np.ndarray, ids: np.ndarray) -> None:
        """Search a batch of documents; of equal scores the smaller id counts more."""
        # documents that suit the same items stand together, the best first
        suits = impacts @ next(x for x in self.levels if len(x) <= 16).T
        order = np.lexsort((-suits.max(axis=1), suits.argmax(axis=1)))
        impacts, ids = impacts[order], ids[order]
        levels = hierarchy(impacts, LEAF)
        items, docs = np.zeros(1, int), np.zeros(1, int)
        up, down = len(self.levels) - 1, len(levels) - 1
        while True:
            bounds = (self.levels[up] @ levels[down].T)[items, docs]
            alive = bounds >= np.minimum.reduceat(self.floors, np.arange(0, len(self.floors), 1 << up))[items]
            items, docs, bounds = items[alive], docs[alive], bounds[alive]
            if not (up or down) or not len(items):
                break
            if up:  # from each pair to those of its children
                items, docs = np.concatenate([2 * items, 2 * items + 1]), np.tile(docs, 2)
                up -= 1
            if down:
                items, docs = np.tile(items, 2), np.concatenate([2 * docs, 2 * docs + 1])
                down -= 1
            real = (items < len(self.levels[up])) & (docs < len(levels[down]))
            items, docs = items[real], docs[real]
        best = np.lexsort((-bounds, items))
        items, docs, bounds = items[best], docs[best], bounds[best]
        starts = np.flatnonzero(np.diff(items, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(items)]):
            self._compare(items[start], impacts, ids, docs[start:stop], bounds[start:stop])

    def _compare(self, item: int, impacts: np.ndarray, ids: np.ndarray, docs: np.ndarray, bounds: np.ndarray) -> None:
        """Score an item against leaves of documents, the most promising first, until no
        bound reaches the scores found."""
        terms, start, count = self.terms[item], 0, 8
        while start < len(docs) and bounds[start] >= self.floors[item]:
            rows = (docs[start : start + count, None] * LEAF + np.arange(LEAF)).ravel()
            rows = rows[rows < len(ids)]
            # all numbers are whole and below 2 ** 53, so doubles add them without error
            self._keep(item, impacts[rows[:, None], terms] @ self.levels[0][item, terms], ids[rows])
            start, count = start + count, 2 * count

    def _keep(self, i: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.floors[i]
        if good.any():
            scores, ids = np.concatenate([self.scores[i], scores[good]]), np.concatenate([self.docs[i], ids[good]])
            best = np.lexsort((ids, -scores))[: self.k]
            self.scores[i], self.docs[i] = scores[best], ids[best]
            if len(best) == self.k:
                self.floors[i] = max(self.floors[i], self.scores[i][-1])


def _dense(batch: pa.RecordBatch, width: int, mean: tuple[int, int]) -> np.ndarray:
    """Impact of every term in every document of a batch: occurrences damped, and more so in long documents."""
    n, total = mean
    lists = batch.column(2)
    rows = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
    damping = 50 + 50 * batch.column(1).to_numpy() * n // total
    count = batch.column(3).flatten().to_numpy()
    out = np.zeros((len(batch), width))
    out[rows, lists.flatten().to_numpy()] = 1_000_000_000 * count // (1000 * count + 20 * damping[rows])
    return out


def _search_batches(batches: Iterator[pa.RecordBatch], weights: np.ndarray, floors: np.ndarray, mean: tuple[int, int], k: int) -> Iterator[pa.RecordBatch]:
    search = Search(weights, floors, k)
    size = max(LEAF, CELLS // weights.shape[1])
    for batch in batches:
        for start in range(0, len(batch), size):
            part = batch.slice(start, size)
            search.add(_dense(part, weights.shape[1], mean), part.column(0).to_numpy())
    items = np.repeat(search.order, [len(s) for s in search.scores])
    if len(items):
        yield pa.RecordBatch.from_arrays(
            [pa.array(items, pa.int32()), pa.array(np.concatenate(search.docs), pa.int64()), pa.array(np.concatenate(search.scores).astype(np.int64))],
            names=["item", "doc_id", "score"],
        )


def _blocks(items: DataFrame, most_terms: int) -> Iterator[list[tuple]]:
    """The items in blocks of at most ``most_terms`` terms, or of one longer item."""
    block, held = [], 0
    for item_id, terms in items.toLocalIterator():
        if block and held + len(terms) > most_terms:
            yield block
            block, held = [], 0
        block.append((item_id, terms))
        held += len(terms)
    if block:
        yield block


def _best(hits: DataFrame, k: int, *order: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), *order))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _search_block(docs: DataFrame, block: list[tuple], kind: str, k: int) -> DataFrame:
    """The k best documents of every item of one block."""
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, terms in block for t in terms}))}
    counted = stored(
        docs.mapInArrow(partial(_count_batches, vocabulary=vocabulary), "doc_id long, size long, terms array<int>, counts array<long>"), "terms"
    )
    n, total = counted.agg(F.count(F.lit(1)), F.sum("size")).first()
    weights = np.zeros((len(block), len(vocabulary)))
    # one row for each term of the block
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[:, term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
    for i, (_, terms) in enumerate(block):
        absent = np.ones(len(vocabulary), dtype=bool)
        absent[[vocabulary[t] for t in terms]] = False
        weights[i, absent] = 0
    search = partial(_search_batches, weights=weights, mean=(n, total), k=k)
    found = "item int, doc_id long, score long"
    # what k documents of a small part reach, k of all documents reach too
    part = counted.filter(F.pmod(F.xxhash64("doc_id"), F.lit(64)) == 0)
    first = _best(part.mapInArrow(partial(search, floors=np.zeros(len(block))), found), k, "doc_id").filter(F.col("rank") == k)
    floors = np.zeros(len(block))
    for item, score in first.select("item", "score").collect():
        floors[item] = score
    hits = _best(counted.mapInArrow(partial(search, floors=floors), found), k, "doc_id")
    names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item int, item_id {kind}")
    return hits.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(
    docs: DataFrame, items: DataFrame, k: int = 50, item_col: str = "item_id", id_col: str = "doc_id", text_col: str = "text", most_terms: int = 10_000
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents of each item, best first.

    Terms are runs of letters and digits, where all characters beyond ASCII count as
    letters. Documents score by the terms they share with the item; those that share
    none, or only terms that most documents hold, are not returned. Equal scores go by
    the smaller id. Rows that share an item id are one item with the terms of all;
    items without a term give no row, and documents without an id or text take no part.
    """
    terms = items.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text"))
    kind = terms.schema["item_id"].dataType.simpleString()
    split = terms.mapInArrow(_item_batches, f"item_id {kind}, terms array<binary>")
    merged = split.select("item_id", F.explode("terms").alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).dropna()
    found = [stored(_search_block(texts, block, kind, k), "hits") for block in _blocks(merged, most_terms)]
    empty = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found, empty)

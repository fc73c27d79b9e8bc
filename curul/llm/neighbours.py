"""Approximate nearest neighbours by sharded navigable small-world graphs.

The vectors are dealt into shards by a hash. Within a shard they form a
hierarchical navigable small-world graph: every vector is on the ground layer,
and each layer above holds a random fraction of the one below. On each layer a
vector is linked to near vectors in different directions, and the links lie in
one flat array of fixed width. A search starts on the top layer and follows the
links towards the query, layer by layer. Every query visits every shard, in
blocks, and the best of all shards are merged.

Numpy searches for many queries at once, so a step of the search is a few array
operations for a whole block of queries.
"""

from __future__ import annotations

import math
import sys
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curul.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Links of a vector on the upper layers; the ground layer has twice as many.
LINKS = 16
#: Near vectors among which the links are chosen.
CONSIDERED = 48
#: Best vectors kept while searching the upper layers and the ground layer.
UPPER_BEAM, BEAM = 16, 64


class Layer(NamedTuple):
    nodes: np.ndarray  # positions of the layer's vectors in the shard, in order
    links: np.ndarray  # flat: for each node so many positions, -1 where it has fewer
    width: int


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)).astype(np.float32)


def _diverse(near: np.ndarray, score: np.ndarray, points: np.ndarray, count: int) -> np.ndarray:
    """Which candidates (nearest first) to link: those nearer to the node than to
    any candidate chosen before, then the nearest others."""
    vectors = points[near]
    between = vectors @ vectors.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, dtype=bool)
    closest = np.full(near.shape, -np.inf, dtype=np.float32)  # to a chosen one
    for j in range(near.shape[1]):
        take = (closest[:, j] < score[:, j]) & (chosen.sum(axis=1) < count)
        chosen[:, j] = take
        closest = np.where(take[:, None], np.maximum(closest, between[:, j]), closest)
    rank = np.argsort(~chosen, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(near, rank, axis=1)


def _layer(points: np.ndarray, nodes: np.ndarray, width: int) -> Layer:
    own = points[nodes]
    considered = min(CONSIDERED, len(nodes) - 1)
    if considered <= 0:
        return Layer(nodes, np.full(len(nodes) * width, -1, dtype=np.int32), width)
    links = []
    for at in range(0, len(nodes), 512):
        score = own[at:at + 512] @ own.T
        rows = np.arange(len(score))
        score[rows, rows + at] = -np.inf
        near = np.argpartition(-score, considered - 1, axis=1)[:, :considered]
        value = np.take_along_axis(score, near, axis=1)
        order = np.argsort(-value, axis=1, kind="stable")
        near, value = np.take_along_axis(near, order, axis=1), np.take_along_axis(value, order, axis=1)
        links.append(_diverse(near, value, own, width // 2))
    out = np.concatenate(links)
    # Links go both ways; a node that many others link to keeps its nearest.
    a = np.repeat(np.arange(len(nodes)), out.shape[1])
    b = out.ravel()
    pairs = np.unique(np.concatenate([a * len(nodes) + b, b * len(nodes) + a]))
    a, b = pairs // len(nodes), pairs % len(nodes)
    mine = np.isin(pairs, np.repeat(np.arange(len(nodes)), out.shape[1]) * len(nodes) + out.ravel())
    order = np.lexsort((-np.einsum("ij,ij->i", own[a], own[b]), ~mine, a))
    a, b = a[order], b[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    keep = rank < width
    table = np.full((len(nodes), width), -1, dtype=np.int32)
    table[a[keep], rank[keep]] = nodes[b[keep]]
    return Layer(nodes, table.ravel(), width)


def build(points: np.ndarray, seed: int = 1) -> list[Layer]:
    """Layers of the graph over unit vectors, the ground layer first."""
    chance = np.random.default_rng(seed).random(len(points))
    level = np.floor(-np.log(1 - chance) / math.log(LINKS)).astype(int)
    layers = []
    for k in range(level.max(initial=0) + 1):
        nodes = np.flatnonzero(level >= k)
        layers.append(_layer(points, nodes, 2 * LINKS if k == 0 else LINKS))
        if len(nodes) <= UPPER_BEAM:
            break
    return layers


def _walk(points, layer: Layer, queries, best, score, beam: int):
    """Follow the links from the vectors ``best`` until no nearer one turns up."""
    table = np.full((len(points), layer.width), -1, dtype=np.int32)
    table[layer.nodes] = layer.links.reshape(-1, layer.width)
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), dtype=bool)
    seen[:, -1] = True  # no vector
    seen[rows, best] = True
    opened = np.zeros(best.shape, dtype=bool)
    while True:
        waiting = np.where(opened | ~np.isfinite(score), -np.inf, score)
        pick = np.argsort(-waiting, axis=1, kind="stable")[:, :4]
        fresh = np.isfinite(np.take_along_axis(waiting, pick, axis=1))
        if not fresh.any():
            return best, score
        np.put_along_axis(opened, pick, True, axis=1)
        near = np.where(fresh[:, :, None], table[np.take_along_axis(best, pick, axis=1)], -1).reshape(len(queries), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        value = np.where(near >= 0, np.einsum("qd,qkd->qk", queries, points[near]), -np.inf)
        best, score = np.concatenate([best, near], axis=1), np.concatenate([score, value], axis=1)
        opened = np.concatenate([opened, near < 0], axis=1)
        order = np.argsort(-score, axis=1, kind="stable")[:, :beam]
        best, score, opened = (np.take_along_axis(x, order, axis=1) for x in (best, score, opened))


def search(points: np.ndarray, layers: list[Layer], queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the vectors found for each query; -inf where there are fewer."""
    top = layers[-1].nodes[:4 * beam]
    best = np.broadcast_to(top, (len(queries), len(top))).astype(np.int64)
    score = queries @ points[top].T
    for k in range(len(layers) - 1, -1, -1):
        best, score = _walk(points, layers[k], queries, best, score, beam if k == 0 else UPPER_BEAM)
    return best, score


def _build_shard(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("first")
    vectors = np.stack(shard["vec"].to_numpy())
    layers = build(unit(vectors))
    return pd.DataFrame({
        "dims": shard["dims"].iloc[:1], "shard": shard["shard"].iloc[0],
        "vectors": [vectors.tobytes()], "ids": [shard["ids"].tolist()],
        "nodes": [[layer.nodes.astype(np.int32).tobytes() for layer in layers]], "links": [[layer.links.tobytes() for layer in layers]],
    })


def _search_shard(index: pd.DataFrame, queries: pd.DataFrame, count: int) -> pd.DataFrame:
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(index) and len(queries):
        row = index.iloc[0]
        vectors = np.frombuffer(row["vectors"], dtype=queries["vec"].iloc[0].dtype).reshape(-1, int(row["dims"]))
        layers = []
        for k, (nodes, links) in enumerate(zip(row["nodes"], row["links"])):
            layers.append(Layer(np.frombuffer(nodes, np.int32), np.frombuffer(links, np.int32), 2 * LINKS if k == 0 else LINKS))
        points, exact = unit(vectors), vectors.astype(np.float64)
        norms = np.sqrt(np.einsum("ij,ij->i", exact, exact))
        sizes = np.array([len(ids) for ids in row["ids"]])
        ids = np.full((len(sizes), sizes.max()), -1, dtype=np.int64)
        ids[np.arange(ids.shape[1]) < sizes[:, None]] = np.concatenate(row["ids"])
        for at in range(0, len(queries), 512):
            part = queries.iloc[at:at + 512]
            own = np.stack(part["vec"].to_numpy())
            best, near = search(points, layers, unit(own))
            own = own.astype(np.float64)
            dots = np.einsum("qd,qkd->qk", own, exact[best])
            score = dots / (np.sqrt(np.einsum("ij,ij->i", own, own))[:, None] * norms[best])
            score[~np.isfinite(near)] = -np.inf
            copies = ids[best]
            score = np.repeat(score[:, :, None], copies.shape[2], axis=2).reshape(len(part), -1)
            copies = copies.reshape(len(part), -1)
            valid = (np.arange(ids.shape[1]) < sizes[best][:, :, None]).reshape(score.shape)
            score[~valid | (copies == part["id"].to_numpy()[:, None])] = -np.inf
            for query, names, values in zip(part["id"], copies, score):
                order = np.lexsort((names, -values))[:count]
                order = order[values[order] > -np.inf]
                found["query_id"] += [query] * len(order)
                found["vec_id"] += names[order].tolist()
                found["score"] += values[order].tolist()
    return pd.DataFrame(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vec_col: str = "embedding", count: int = 5,
    shard_vectors: int = 8_192, query_block: int = 4_096,
) -> DataFrame:
    """The ``count`` vectors with the largest cosine to each query that the search finds.

    Queries are the rows where ``is_query`` holds; all other rows, other queries
    among them, are candidates. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the cosine in double precision; ties go to the
    smaller id. Equal vectors are indexed once with their smallest ids, so copies
    neither crowd the graph nor the result. Rows that repeat an id with its vector
    count once; an id with different vectors stands for each of them. Vectors that
    are null or zero or have null or non-finite components, and rows without an id,
    take no part; vectors meet only others of their length.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("vec"), is_query.alias("asks"))
    rows = rows.filter(usable(F.col("vec")) & F.col("id").isNotNull())
    same = F.row_number().over(Window.partitionBy("vec").orderBy("id"))
    distinct = rows.select("id", "vec").distinct().withColumn("copy", same).filter(F.col("copy") <= count + 1)
    distinct = distinct.groupBy("vec").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    totals = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("asks")).first()
    shards, blocks = math.ceil(max(totals["all"], 1) / shard_vectors), math.ceil(max(totals["asks"], 1) / query_block)

    first = F.col("ids")[0]
    dealt = distinct.select(
        F.size("vec").alias("dims"), F.pmod(F.xxhash64(first), F.lit(shards)).cast("int").alias("shard"), first.alias("first"), "ids", "vec"
    )
    index = stored(
        dealt.groupBy("dims", "shard").applyInPandas(
            _build_shard, "dims int, shard int, vectors binary, ids array<array<bigint>>, nodes array<binary>, links array<binary>"
        ),
        "graph",
    )
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.filter("asks").select("id", "vec").distinct().select(
        "id", "vec", F.size("vec").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(shards).alias("shard")
    )
    keys = ["dims", "shard", "block"]
    found = index.select("*", every(blocks).alias("block")).groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        partial(_search_shard, count=count), "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")

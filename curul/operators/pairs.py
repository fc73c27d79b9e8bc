"""Pairwise co-occurrence counts without emitting pairs per group.

Counting, for every pair of members, the votes (or bills) they share is a
sparse matrix product A·Aᵀ, where A has one row per member and one column
per vote. The naive self-join on the vote emits k² rows for a vote with k
members, and a vote or bill holding a large share of all rows would land in
one task. Instead this operator tiles A:

* votes are hashed into ``col_blocks`` buckets and members into
  ``row_blocks`` buckets;
* each (vote bucket, member bucket i, member bucket j) tile is one pandas
  group holding only the marks of members in i or j on votes of that bucket,
  and computes its partial product with one numpy matrix multiply;
* partial counts are summed per pair with an ordinary aggregate.

Both block counts grow with the input (from its row and member counts), so
every tile stays bounded however the rows are distributed. The result is
exact.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curul.session import shared_dir

# Ship this module's functions to Python workers by value, so executors need
# only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_SCHEMA = "member_a string, member_b string, common bigint, agree bigint"


def _no_pairs() -> pd.DataFrame:
    return pd.DataFrame(
        {
            "member_a": pd.Series([], dtype=object),
            "member_b": pd.Series([], dtype=object),
            "common": pd.Series([], dtype="int64"),
            "agree": pd.Series([], dtype="int64"),
        }
    )


def _tile_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Partial pair counts of one tile: common baskets and, when the items
    carry a value, baskets where both carry the same value."""
    if pdf.empty:
        return _no_pairs()
    bi, bj = int(pdf["__bi"].iat[0]), int(pdf["__bj"].iat[0])
    members, m_idx = np.unique(pdf["member"].to_numpy(dtype=object), return_inverse=True)
    _, b_idx = np.unique(pdf["basket"].to_numpy(dtype=object), return_inverse=True)
    values = pdf["value"].to_numpy(dtype=np.int64)
    n_m, n_b = len(members), int(b_idx.max()) + 1
    presence = np.zeros((n_m, n_b), dtype=np.float64)
    presence[m_idx, b_idx] = 1.0
    common = presence @ presence.T
    agree = np.zeros_like(common)
    for v in np.unique(values):
        if v == 0:
            continue
        sel = values == v
        pv = np.zeros((n_m, n_b), dtype=np.float64)
        pv[m_idx[sel], b_idx[sel]] = 1.0
        agree += pv @ pv.T
    block = pdf.groupby("member", sort=False)["__mb"].first()
    in_i = np.array([block[m] == bi for m in members])
    in_j = np.array([block[m] == bj for m in members])
    a_idx, b_idx2 = np.nonzero(np.triu(common, k=1) > 0)
    # each pair is counted by the one tile whose (bi, bj) matches its member blocks
    keep = (in_i[a_idx] & in_j[b_idx2]) | (in_i[b_idx2] & in_j[a_idx])
    if not keep.any():
        return _no_pairs()
    ka, kb = a_idx[keep], b_idx2[keep]
    return pd.DataFrame(
        {
            "member_a": members[ka],
            "member_b": members[kb],
            "common": common[ka, kb].astype(np.int64),
            "agree": agree[ka, kb].astype(np.int64),
        }
    )


def _tiles(items: DataFrame, rows_per_tile: int, members_per_block: int, cells_per_tile: int) -> DataFrame:
    """The rows (member, basket, value) of ``items``, each once for every tile that
    needs it. Block counts are derived from the row, member and basket counts (one
    small action) so that a tile holds at most about ``rows_per_tile`` rows and its
    dense member-by-basket matrices at most about ``cells_per_tile`` cells.
    """
    shared_dir(items.sparkSession)
    items = items.checkpoint()  # read twice: to size the tiles and to fill them
    sizes = items.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("member").alias("members"),
        F.approx_count_distinct("basket").alias("baskets"),
    ).first()
    n_rows, n_members, n_baskets = sizes["rows"], sizes["members"] or 1, sizes["baskets"] or 1
    row_blocks = max(1, math.ceil(n_members / members_per_block))
    members_per_tile = min(n_members, 2 * members_per_block)
    col_blocks = max(
        1,
        math.ceil(n_rows * row_blocks / rows_per_tile),
        math.ceil(members_per_tile * n_baskets / cells_per_tile),
    )
    tagged = items.withColumn("__mb", F.pmod(F.xxhash64("member"), F.lit(row_blocks)).cast("int")).withColumn(
        "__cb", F.pmod(F.xxhash64("basket"), F.lit(col_blocks)).cast("int")
    )
    # send each row to every tile (i, j), i <= j, that involves its member block
    other = F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("__other")
    spread = tagged.select("*", other)
    spread = spread.select(
        "member", "basket", "value", "__mb", "__cb",
        F.least("__mb", "__other").alias("__bi"), F.greatest("__mb", "__other").alias("__bj"),
    )
    return spread


def co_occurrence(
    df: DataFrame,
    member: str,
    basket: str,
    value: str | None = None,
    rows_per_tile: int = 200_000,
    members_per_block: int = 512,
    cells_per_tile: int = 16_000_000,
) -> DataFrame:
    """For each pair member_a < member_b (string order) sharing at least one
    basket: ``common`` = shared baskets and ``agree`` = shared baskets where
    both have the same ``value`` (an integer code, 0 meaning none).

    Input rows must be one per (member, basket). For the sizes see ``_tiles``.
    """
    items = df.select(
        F.col(member).alias("member"),
        F.col(basket).cast("string").alias("basket"),
        (F.col(value).cast("long") if value else F.lit(0).cast("long")).alias("value"),
    )
    spread = _tiles(items, rows_per_tile, members_per_block, cells_per_tile)
    partial = spread.groupBy("__cb", "__bi", "__bj").applyInPandas(_tile_counts, PAIR_SCHEMA)
    return partial.groupBy("member_a", "member_b").agg(
        F.sum("common").cast("bigint").alias("common"), F.sum("agree").cast("bigint").alias("agree")
    )


def _tile_products(pdf: pd.DataFrame) -> pd.DataFrame:
    """Partial sums of products of one tile, for each pair and each member with itself."""
    bi, bj = int(pdf["__bi"].iat[0]), int(pdf["__bj"].iat[0])
    members, first, m_idx = np.unique(pdf["member"].to_numpy(dtype=object), return_index=True, return_inverse=True)
    _, b_idx = np.unique(pdf["basket"].to_numpy(dtype=object), return_inverse=True)
    table = np.zeros((len(members), int(b_idx.max()) + 1))
    table[m_idx, b_idx] = pdf["value"].to_numpy()
    total = table @ table.T
    block = pdf["__mb"].to_numpy()[first]
    in_i, in_j = block == bi, block == bj
    # each pair is counted by the one tile whose (bi, bj) matches its member blocks
    own = np.outer(in_i, in_j) | np.outer(in_j, in_i)
    a, b = np.nonzero(np.triu(own & ((total != 0) | np.eye(len(members), dtype=bool))))
    return pd.DataFrame({"member_a": members[a], "member_b": members[b], "total": total[a, b]})


def product_sums(
    df: DataFrame,
    member: str,
    basket: str,
    value: str,
    rows_per_tile: int = 200_000,
    members_per_block: int = 512,
    cells_per_tile: int = 16_000_000,
) -> DataFrame:
    """``(member_a, member_b, total)``: the products of the two members' values, summed
    over the baskets they share, for each pair member_a <= member_b. Pairs without a
    row have a sum of 0. Input rows must be one per (member, basket)."""
    items = df.select(F.col(member).alias("member"), F.col(basket).cast("string").alias("basket"), F.col(value).cast("double").alias("value"))
    spread = _tiles(items, rows_per_tile, members_per_block, cells_per_tile)
    partial = spread.groupBy("__cb", "__bi", "__bj").applyInPandas(_tile_products, "member_a string, member_b string, total double")
    return partial.groupBy("member_a", "member_b").agg(F.sum("total").alias("total"))

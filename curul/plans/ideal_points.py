"""Placing members on one scale by their voting record.

The scale is the leading singular vector of the table of positions (members by
votes, each vote centred on its mean). The votes are read once, for the sum of
products of each pair of members. The rest is block iteration over these pairs,
whatever the number of votes: several trial scales at once are carried over them,
and the best combination is taken. Only sums over pairs of trial scales, a few
thousand numbers, reach Spark's driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curul.operators.pairs import product_sums
from curul.plans.sessions import VOTE
from curul.plans.voting import keyed_marks
from curul.session import shared_dir
from curul.sources.parquet import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Scales tried at once, and the relative gain of a pass below which they have settled.
TRIALS, SETTLED = 64, 5e-4


def centred_positions(marks: DataFrame) -> DataFrame:
    """``(member, vote, x)``: 1 for yes and -1 for no, less the vote's mean. A
    member with both in one vote has no position there."""
    cast = keyed_marks(marks, VOTE, distinct=False).filter(F.col("result").isin("SI", "NO"))
    vote = F.concat_ws(" ", F.col("nd").cast("string"), "nt").alias("vote")
    per = cast.groupBy(F.col("slug").alias("member"), vote).agg(F.min("result").alias("lo"), F.max("result").alias("hi")).filter("lo = hi")
    sign = F.when(F.col("lo") == "SI", 1.0).otherwise(-1.0)
    mean = F.avg(sign).over(Window.partitionBy("vote"))
    return per.select("member", "vote", (sign - mean).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        if batch.num_rows:
            rows = np.hstack([_matrix(column) for column in batch.columns])
            total = total + rows.T @ rows
    if not np.isscalar(total):
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "total"])


def products(scales: DataFrame, width: int) -> np.ndarray:
    """Sums over all members of the products of each pair of trial scales."""
    parts = scales.select("old", "new").mapInArrow(_products, "i bigint, j bigint, total double")
    out = np.zeros((2 * width, 2 * width))
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("total")).toPandas().to_numpy():
        out[int(i), int(j)] = total
    return out


def _combined(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        mixed = pa.array((_matrix(batch.column(1)) @ weights).tolist(), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), mixed], names=["member", "v"])


def combined(scales: DataFrame, column: str, weights: np.ndarray) -> DataFrame:
    """``(member, v)``: new trial scales, each a weighted sum of those in ``column``."""
    return scales.select("member", column).mapInArrow(partial(_combined, weights=weights), "member string, v array<double>")


def leading_scale(cells: DataFrame) -> DataFrame:
    """``(member, score)``: unit scores whose sum of squares over votes is the
    largest there is, up to a small part of a percent."""
    shared_dir(cells.sparkSession)
    start = F.transform(F.sequence(F.lit(1), F.lit(TRIALS)), lambda i: F.pmod(F.xxhash64("member", i), F.lit(2**20)) / 2.0**19 - 1)
    scales, reached = cells.select("member").distinct().select("member", start.alias("v")).checkpoint(), None
    if scales.isEmpty():
        return scales.select("member", F.lit(0.0).alias("score"))
    half = product_sums(cells, "member", "vote", "x").checkpoint()
    pairs = half.toDF("member", "other", "total").unionByName(half.filter("member_a < member_b").toDF("other", "member", "total"))
    width = TRIALS
    while True:
        sums = F.array(*[F.sum(F.col("total") * F.col("v")[i]) for i in range(width)]).alias("v")
        back = pairs.join(scales.withColumnRenamed("member", "other"), "other").groupBy("member").agg(sums)
        both = scales.withColumnRenamed("v", "old").join(back.withColumnRenamed("v", "new"), "member").checkpoint()
        inner = products(both, width)
        # an orthonormal basis of the old scales, and within it the combination that spreads votes most
        values, vectors = np.linalg.eigh(inner[:width, :width])
        kept = values > values[-1] * 1e-10
        basis = vectors[:, kept] / np.sqrt(values[kept])
        spread = basis.T @ inner[:width, width:] @ basis
        gains, turns = np.linalg.eigh((spread + spread.T) / 2)
        if reached is not None and gains[-1] <= reached * (1 + SETTLED) or gains[-1] <= 1e-9:
            return combined(both, "old", basis @ turns[:, -1:]).select("member", F.col("v")[0].alias("score"))
        reached = gains[-1]
        values, vectors = np.linalg.eigh(inner[width:, width:])
        kept = values > values[-1] * 1e-10
        scales = combined(both, "new", vectors[:, kept] / np.sqrt(values[kept]))
        width = int(kept.sum())


def member_ideal_points(spark: SparkSession, root: str) -> DataFrame:
    """Every member's number of votes and place on the scale."""
    shared_dir(spark)
    cells = centred_positions(read_table(spark, root, "roll_call_mark")).checkpoint()
    votes = cells.groupBy("member").agg(F.count(F.lit(1)).alias("votes"))
    return votes.join(leading_scale(cells), "member").select(F.col("member").alias("congressperson_slug"), "votes", "score")

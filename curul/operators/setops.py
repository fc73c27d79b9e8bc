"""Appending sources and comparing table versions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def snapshot_diff(earlier: DataFrame, later: DataFrame, diff: str = "diff", by: Sequence[str] = ()) -> DataFrame:
    """Row-level difference that respects duplicates and ignores row order.

    Each row of ``later`` counts +1 and each row of ``earlier`` -1; rows are
    grouped by every column (NULLs compare equal) and kept where the sum is
    not zero. The partial aggregation collapses repeated rows before the
    shuffle, and an empty result means the two are equal as multisets.
    Schemas must agree by name and type.

    Changes often concern a few values of some columns, such as the latest dates.
    Given these columns as ``by``, which must have few enough values to be broadcast,
    the rows of each value are first compared by two sums of row hashes, and only
    those of values that changed are shuffled.
    """
    if [(f.name, f.dataType) for f in earlier.schema] != [(f.name, f.dataType) for f in later.schema]:
        later = later.select(*earlier.columns)
    cols = earlier.columns
    tagged = later.withColumn("__sign", F.lit(1)).unionByName(earlier.withColumn("__sign", F.lit(-1)))
    if by:
        fields = [x for c in cols for x in (F.col(c), F.col(c).isNull())]
        sums = [F.sum(F.xxhash64(F.lit(seed), *fields).cast("decimal(20,0)") * F.col("__sign")) for seed in (1, 2)]
        digests = tagged.groupBy(*[F.col(c).alias(f"__{c}") for c in by]).agg(*[s.alias(f"__sum{i}") for i, s in enumerate(sums)])
        changed = digests.filter("__sum0 <> 0 OR __sum1 <> 0")
        tagged = tagged.join(F.broadcast(changed), reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by]), "left_semi")
    return (
        tagged.groupBy(*cols)
        .agg(F.sum("__sign").cast("bigint").alias(diff))
        .filter(F.col(diff) != 0)
    )


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two frames hold the same multiset of rows (and schema)."""
    if [(f.name, f.dataType) for f in a.schema] != [(f.name, f.dataType) for f in b.schema]:
        return False
    return snapshot_diff(a, b).isEmpty()

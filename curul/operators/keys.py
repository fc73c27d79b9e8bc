"""Finding the columns that identify a row.

Column sets are tried by size, and sets that contain a key already found are left out.
A sketch of the distinct values of all sets of one size, taken in a single pass without
a shuffle, rules out most of them; only the others are counted exactly. Sets that hold
a counted one are counted on the few rows that agree in that part.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curul.session import shared_dir

#: Size of the sketches, as a power of two, and their relative standard deviation.
SKETCH_BITS, SKETCH_ERROR = 12, 0.02


def _violations(frames: dict[tuple[str, ...], DataFrame]) -> dict[tuple[str, ...], int]:
    """Rows of each frame that agree with another of its rows in the columns of its set."""
    if not frames:
        return {}
    counts = [
        df.groupBy(*columns).count().filter("count > 1").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows")).select(F.lit(i).alias("i"), "rows")
        for i, (columns, df) in enumerate(frames.items())
    ]
    sets = list(frames)
    return {sets[r["i"]]: r["rows"] for r in reduce(DataFrame.unionByName, counts).collect()}


def _agreeing(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The rows that agree with another one in ``columns``, and a few more: those whose
    values only have the same hash."""
    value = F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])
    shared = rows.groupBy(value.alias("__value")).count().filter("count > 1").select("__value")
    return rows.join(shared, value == F.col("__value"), "left_semi").checkpoint()


def minimal_keys(df: DataFrame, near: float = 0.01) -> tuple[int, list[tuple[tuple[str, ...], int]]]:
    """Number of distinct rows, and the minimal keys and near-keys with their violations.

    Violations are distinct rows that agree with another one in all columns of the set;
    nulls are equal to each other. A key has none, a near-key has some but in at most
    the share ``near`` of the rows. Minimal means that no part of the set is of the same
    kind. An empty table has no keys.
    """
    shared_dir(df.sparkSession)
    rows = df.distinct().checkpoint()
    total = rows.count()
    keys: list[tuple[str, ...]] = []
    near_keys: dict[tuple[str, ...], int] = {}
    # rows that agree in a set of columns are among those that agree in a part of it
    agreeing: dict[tuple[str, ...], DataFrame] = {}
    counted: dict[tuple[str, ...], int] = {}
    for size in range(1, len(df.columns) + 1) if total else ():
        sets = [s for s in combinations(sorted(df.columns), size) if not any(set(k) <= set(s) for k in keys)]
        if not sets:
            break
        frames = {}
        for s in sets:
            part = min((k for k in counted if set(k) <= set(s)), key=counted.get, default=None)
            if part:
                if part not in agreeing:
                    agreeing[part] = _agreeing(rows, part)
                frames[s] = agreeing[part]
        sets = [s for s in sets if s not in frames]
        hashes = [F.xxhash64(*[x for c in s for x in (F.col(c), F.col(c).isNull())]) for s in sets]
        distinct = sets and rows.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(h, SKETCH_BITS)).alias(str(i)) for i, h in enumerate(hashes)]).first()
        # a near-key's values are at most the share `near` short of the rows; seven deviations make sure
        frames |= {s: rows for s, values in zip(sets, distinct) if values >= total * (1 - near - 7 * SKETCH_ERROR) - 1}
        for columns, violations in _violations(frames).items():
            if violations == 0:
                keys.append(columns)
            elif violations <= near * total and not any(set(k) <= set(columns) for k in near_keys):
                near_keys[columns] = violations
            if violations and frames[columns] is rows:
                counted[columns] = violations
    return total, [(k, 0) for k in keys] + list(near_keys.items())

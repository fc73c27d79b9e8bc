"""Matching texts that differ by a few characters.

A text is cut into more pieces than it may have errors, so most pieces of it stand
unchanged in every text that is near enough. Texts are joined on such unchanged pieces,
and only pairs that share them are compared; all pairs never are.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curul.session import shared_dir

TEXTS_PER_TASK = 20_000


def damage_patterns(errors: int, shifted: bool) -> list[tuple[int, list[tuple[int, int, int]], int]]:
    """The ways in which ``errors`` of ``2 * errors + 1`` pieces may be damaged.

    For each a number, the runs of whole pieces ``(first, end, shift)`` before the last
    damage, and the piece from which all are whole to the end. Errors in a damaged piece
    move what follows, by a character each at most: with ``shifted`` every such shift
    is a pattern of its own.
    """
    pieces, found = 2 * errors + 1, []
    for number, damaged in enumerate(combinations(range(pieces), errors)):
        starts = [p for p in damaged if p - 1 not in damaged]
        ends = [p + 1 for p in damaged if p + 1 not in damaged]
        moves = [range(first - end, end - first + 1) if shifted else (0,) for first, end in zip(starts, ends[:-1])]
        for steps in product(*moves):
            runs = [(first, end, sum(steps[:i])) for i, (first, end) in enumerate(zip([0, *ends], starts))]
            found.append((number, runs + [(0, 0, 0)] * (errors - len(runs)), ends[-1]))
    return found


def piece_keys(texts: DataFrame, column: str, errors: int, shifted: bool) -> DataFrame:
    """``(column, key)``: two texts at most ``errors`` edits apart share a key if one of
    them has its keys ``shifted``.

    The pieces follow from the length, rounded so that a text needs few roundings to
    cover all lengths that its counterpart may have.
    """
    rounded = lambda n: F.when(n < 12, n).otherwise(n - n % 6)
    length = F.length(column)
    spans = F.sequence(F.greatest(length - errors, F.lit(0)), length + errors) if shifted else F.array(length)
    run = lambda first, end, shift: F.struct(F.lit(first).alias("first"), F.lit(end).alias("end"), F.lit(shift).alias("shift"))
    patterns = F.array(*[
        F.struct(F.lit(number).alias("number"), F.array(*[run(*r) for r in runs]).alias("runs"), F.lit(rest).alias("rest"))
        for number, runs, rest in damage_patterns(errors, shifted)
    ])
    rows = texts.select(column, F.explode(F.array_distinct(F.transform(spans, rounded))).alias("span"))
    rows = rows.select(column, "span", F.explode(patterns).alias("p"))
    cut = lambda piece: (F.col("span") * piece / (2 * errors + 1)).cast("int")
    runs = [F.col("p.runs")[i] for i in range(errors)]
    whole = [F.substr(column, cut(r["first"]) + r["shift"] + 1, cut(r["end"]) - cut(r["first"])) for r in runs]
    rest = F.right(F.col(column), F.col("span") - cut(F.col("p.rest")))
    return rows.select(column, F.xxhash64("span", "p.number", *whole, rest).alias("key"))


def _spread(texts: DataFrame, column: str) -> DataFrame:
    """Few enough texts in each task for their keys, which take dozens of times the room."""
    return texts.repartition(texts.count() // TEXTS_PER_TASK + 1, column)


def nearest_texts(labels: DataFrame, names: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(label, name, distance)``: for each label of ``labels`` the names of ``names``
    at the smallest edit distance, if that is at most ``max_distance``.

    Both inputs have one text column. Distances are tried in turn, so that only labels
    without a closer name get the many keys of a larger distance. The number of keys does
    not depend on the length of a text, but grows fast with the distance.
    """
    shared_dir(labels.sparkSession)
    rest = labels.select(F.col(labels.columns[0]).alias("label")).dropna().distinct()
    known = names.select(F.col(names.columns[0]).alias("name")).dropna().distinct().checkpoint()
    found = [rest.join(known, F.col("label") == F.col("name")).withColumn("distance", F.lit(0)).checkpoint()]
    rest = rest.join(found[0], "label", "left_anti")
    for distance in range(1, max_distance + 1):
        near, far = piece_keys(_spread(rest, "label"), "label", distance, False), piece_keys(_spread(known, "name"), "name", distance, True)
        # the texts are small but their keys are not: Spark would judge by the former and broadcast
        pairs = near.hint("merge").join(far, "key").filter(F.levenshtein("label", "name", distance) >= 0)
        matches = pairs.select("label", "name").distinct().withColumn("distance", F.lit(distance)).checkpoint()
        found.append(matches)
        rest = rest.join(matches, "label", "left_anti")
    return reduce(DataFrame.unionByName, found)

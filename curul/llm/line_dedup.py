"""Removing passages of lines that repeat earlier ones.

Every run of lines that holds at least ``min_words`` words is a window. From
each window the line with the smallest hash is selected as a fingerprint
(winnowing), so two texts that share a window surely share a fingerprint. Only
windows around fingerprints that occur more than once are compared. A window
seen before is joined to its last position in the same text or else to its first one
in the corpus, and the match is extended line by line in both directions as far as the two texts agree. The
later copy of the run is deleted; the first occurrence of every line stays.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from curul.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def windows(text: str, min_words: int) -> tuple[list[int], list[tuple[int, int, int, bool, bytes]]]:
    """Hashes of a text's lines, and its windows: first line, line after the
    last, hash of the selected line, whether the window before selected another
    line, and a 128-bit hash of the window's text. A window starts at every line
    and ends as soon as it has ``min_words`` words."""
    data = text.encode("utf-8", "replace")
    lines = data.split(b"\n")
    hashes = np.array([xxhash.xxh3_64_intdigest(line) for line in lines], dtype=np.uint64).view(np.int64).tolist()
    words = [len(line.split()) for line in lines]
    stops = np.cumsum([len(line) + 1 for line in lines]).tolist()
    found, end, held, selected = [], 0, 0, -1
    for start in range(len(lines)):
        while held < min_words and end < len(lines):
            held += words[end]
            end += 1
        if held < min_words:
            break
        if selected < start:
            best = min(range(start, end), key=lambda i: (hashes[i], -i))
        else:
            best = min([selected, *range(last, end)], key=lambda i: (hashes[i], -i))
        begin = stops[start - 1] if start else 0
        found.append((start, end, hashes[best], best != selected, xxhash.xxh3_128_digest(data[begin:stops[end - 1] - 1])))
        selected, last = best, end
        held -= words[start]
    return hashes, found


def _window_batches(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("first", pa.int32()), ("stop", pa.int32()), ("mark", pa.int64()), ("fresh", pa.bool_()), ("key", pa.binary())])
    names = [f.name for f in kind]
    for batch in batches:
        found = [windows(text.as_py(), min_words) for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), batch.column(1), pa.array([f[0] for f in found], pa.list_(pa.int64())),
                pa.array([[dict(zip(names, w)) for w in f[1]] for f in found], pa.list_(kind)),
            ],
            names=["id", "h", "lines", "windows"],
        )


def extend(runs: list[tuple[int, int]], shift: int, own: list[int], other: list[int]) -> list[int]:
    """Stretch runs of lines while line i of ``own`` equals line i - shift of
    ``other``. Returns first line and line after the last of each, end to end."""
    out, reached = [], -1
    for first, stop in sorted(runs):
        if first < reached:
            continue
        while first > max(0, shift) and own[first - 1] == other[first - 1 - shift]:
            first -= 1
        while stop < min(len(own), len(other) + shift) and own[stop] == other[stop - shift]:
            stop += 1
        out += [first, stop]
        reached = stop
    return out


def _extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [
            extend([(r["first"], r["stop"]) for r in row["runs"]], row["shift"], row["lines"], row["source_lines"])
            for row in batch.select(["runs", "shift", "lines", "source_lines"]).to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(runs, pa.list_(pa.int32()))], names=["id", "h", "cuts"])


def _without(text: str, cuts: list) -> str:
    lines = text.split("\n")
    gone = np.zeros(len(lines), dtype=bool)
    for run in cuts:
        for first, stop in zip(run[::2], run[1::2]):
            gone[first:stop] = True
    return "\n".join(line for line, out in zip(lines, gone) if not out)


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, cuts: pd.Series) -> pd.Series:
    """Each text without the lines that its cuts name."""
    return pd.Series([t if c is None else _without(t, c) for t, c in zip(texts, cuts)], dtype=object)


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``(id, h, cuts)``: for each text with repeated runs, the lines to delete.
    ``h`` is Spark's 64-bit hash of the text, for joining back to it."""
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h"), F.col(text_col).alias("text")).dropna()
    kind = texts.schema["id"].dataType.simpleString()
    window = "struct<first: int, stop: int, mark: bigint, fresh: boolean, key: binary>"
    cut = stored(
        texts.mapInArrow(
            partial(_window_batches, min_words=min_words), f"id {kind}, h bigint, lines array<bigint>, windows array<{window}>"
        ),
        "lines",
    )
    spans = cut.select("id", "h", F.explode("windows").alias("w")).select("id", "h", "w.*")
    marks = spans.filter("fresh").groupBy("mark").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("mark")
    shared = stored(spans.join(marks, "mark", "left_semi").select("id", "h", "first", "stop", "key").distinct(), "windows")

    place = F.struct("id", "h", "first")
    origin = shared.groupBy("key").agg(F.min(place).alias("origin"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # A window that a text repeats is compared with the one before it. However often a line
    # stands in a row, all its windows then share one shift.
    before = F.lag("first").over(Window.partitionBy("key", "id", "h").orderBy("first"))
    later = shared.withColumn("before", before).join(origin.select("key", "origin"), "key")
    source = F.when(F.col("before").isNull(), F.col("origin")).otherwise(F.struct("id", "h", F.col("before").alias("first")))
    later = later.withColumn("source", source).filter(place != F.col("source"))
    matches = later.groupBy(
        "id", "h", F.col("source.id").alias("source_id"), F.col("source.h").alias("source_h"),
        (F.col("first") - F.col("source.first")).alias("shift"),
    ).agg(F.collect_set(F.struct("first", "stop")).alias("runs"))
    lines = cut.select("id", "h", "lines").dropDuplicates(["id", "h"])
    source = lines.select(F.col("id").alias("source_id"), F.col("h").alias("source_h"), F.col("lines").alias("source_lines"))
    both = matches.join(source, ["source_id", "source_h"]).join(lines, ["id", "h"])
    extended = both.select("id", "h", "runs", "shift", "lines", "source_lines").mapInArrow(
        _extend_batches, f"id {kind}, h bigint, cuts array<int>"
    )
    return extended.groupBy("id", "h").agg(F.collect_list("cuts").alias("cuts"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` with every run of whole lines removed that has at least
    ``min_words`` words and stands earlier in the corpus already.

    Earlier means a smaller id, or further up in the same text. All rows and
    columns stay; a text that only repeats becomes empty. Rows whose id or text
    is null stay as they are, and so do rows that repeat another one's id and text.
    """
    cuts = repeated_runs(docs, id_col, text_col, min_words)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h"))
    joined = rows.join(cuts, ["id", "h"], "left")
    text = F.col("row").getField(text_col)
    return joined.select(
        *[
            F.when(F.col("cuts").isNull(), text).otherwise(without_lines(text, F.col("cuts"))).alias(c)
            if c == text_col else F.col("row").getField(c).alias(c)
            for c in docs.columns
        ]
    )

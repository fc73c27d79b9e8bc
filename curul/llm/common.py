"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.session import shared_dir

#: A word is a run of characters other than the space and the ASCII controls
#: from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def new_path(spark: SparkSession, name: str) -> str:
    """A path in this application's checkpoint folder that nothing else uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into this application's checkpoint folder and read it back.

    Cuts the lineage durably, like ``checkpoint()``, but in columnar form and
    with a known size, so that Spark can choose a join by it. The files go with
    the application's checkpoint folder.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(texts: list[str | None], most_chars: int) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs [start, end) of at most ``most_chars``
    characters each (or one longer text), to bound what is in memory at once."""
    start = total = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and total + n > most_chars:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(texts):
        yield start, len(texts)

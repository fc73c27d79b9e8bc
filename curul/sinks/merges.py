"""Tables merged by key, at a cost that follows from the changes and not from the table.

A merge adds its rows as a layer; readers take each key's row from the newest layer
that has one. A new layer takes in those before it that aren't much larger, so a table
has few layers, their number growing with the logarithm of its rows, and a row is
rewritten only about as often. A manifest, written last, names the layers that count:
a merge that stops half-way changes nothing, and running it again is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.session import new_version
from curul.sinks.parts import read_manifest, write_manifest
from curul.sinks.tables import table_root


def _newest_rows(spark: SparkSession, paths: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Each key's row in the last of the layers ``paths`` that has the key."""
    layers = [spark.read.parquet(path) for path in paths]
    if len(layers) == 1:
        return layers[0]
    columns = layers[-1].columns
    rest = F.struct(*[c for c in columns if c not in key]).alias("row")
    tagged = reduce(DataFrame.unionByName, [df.select(*key, rest, F.lit(i).alias("layer")) for i, df in enumerate(layers)])
    newest = tagged.groupBy(*key).agg(F.max_by("row", "layer").alias("row"))
    return newest.select(*key, "row.*").select(*columns)


def read_merged(spark: SparkSession, name: str, key: Sequence[str], root: str | None = None) -> DataFrame | None:
    """Table ``name`` as of its last merge; None before the first."""
    layers = read_manifest(spark, table_root(spark, name, root))
    return _newest_rows(spark, [layers[at][0] for at in sorted(layers)], key) if layers else None


def merge_by_key(df: DataFrame, name: str, key: Sequence[str], root: str | None = None) -> DataFrame:
    """Merge ``df``, which has one row per key, into table ``name``: its rows replace
    the stored ones with their key, new keys are added, all other rows stay. ``df``
    is computed once. Keys aren't null. Returns the merged table."""
    spark = df.sparkSession
    base = table_root(spark, name, root)
    layers = read_manifest(spark, base)
    order = sorted(layers)

    def write(rows: DataFrame) -> tuple[str, str, int]:
        version = new_version(order[-1] if order else None)
        path = f"{base}/data/{version}"
        rows.write.parquet(path)
        return version, path, spark.read.parquet(path).count()

    version, path, size = write(df)
    if size or not layers:
        older, total = len(order), size
        while older and layers[order[older - 1]][1] <= 2 * total:
            older -= 1
            total += layers[order[older]][1]
        if older < len(order):
            version, path, size = write(_newest_rows(spark, [*(layers[at][0] for at in order[older:]), path], key))
        write_manifest(spark, base, {at: layers[at] for at in order[:older]} | {version: (path, size, "")})
    return read_merged(spark, name, key, root)

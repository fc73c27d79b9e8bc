"""Tables kept in parts, of which a write replaces only those it touches.

Every part is a folder that is never changed. A manifest, itself a versioned table,
names the current folder of each part with its rows and a digest of its content. A
write adds new folders first and the manifest last, so a reader sees all of a write or
nothing of it, and a write that stops half-way loses nothing. Digests do not depend on
the order of rows but count repeated rows, so two tables can be compared part by part
without reading them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.session import new_version
from curul.sinks.tables import newest_version, write_version

MANIFEST = "part string, path string, rows bigint, digest string"


def content_digest(columns: Sequence[str]) -> Column:
    """Digest of a set of rows: two sums of row hashes, since repeated rows would cancel
    out in other combinations. Null flags keep a null from being skipped."""
    fields = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *fields).cast("decimal(20,0)")) for seed in (1, 2)]
    return F.concat_ws(":", *[F.coalesce(s, F.lit(0)).cast("string") for s in sums])


def read_manifest(spark: SparkSession, base: str) -> dict[str, tuple[str, int, str]]:
    """Path, rows and digest of every part; empty if nothing was written yet."""
    version = newest_version(spark, f"{base}/_parts")
    if version is None:
        return {}
    return {r["part"]: (r["path"], r["rows"], r["digest"]) for r in spark.read.parquet(f"{base}/_parts/version={version}").collect()}


def write_manifest(spark: SparkSession, base: str, parts: dict[str, tuple[str, int, str]]) -> None:
    rows = [(part, *entry) for part, entry in sorted(parts.items())]
    write_version(spark.createDataFrame(rows, MANIFEST).coalesce(1), f"{base}/_parts")


def read_parts(spark: SparkSession, base: str, only: Iterable[str] | None = None) -> DataFrame | None:
    """The table, or the parts ``only`` of it; None if there are none."""
    parts = read_manifest(spark, base)
    paths = [parts[p][0] for p in (parts if only is None else only) if p in parts]
    return spark.read.parquet(*paths) if paths else None


def replace_parts(
    df: DataFrame, base: str, part: str, compared: Sequence[str] | None = None, only: Iterable[str] = ()
) -> dict[str, tuple[str, int, str]]:
    """Write the rows of ``df`` in place of the parts that its column ``part`` names.
    Other parts stay, except those in ``only``: they are emptied. The digests cover the
    columns ``compared``, by default all but ``part``. Returns the new manifest."""
    spark = df.sparkSession
    parts = {p: entry for p, entry in read_manifest(spark, base).items() if p not in set(only)}
    columns = [c for c in df.columns if c != part]
    target = f"{base}/data/{new_version()}"
    _write(df.repartition(part, F.pmod(F.xxhash64(*columns), F.lit(8))), target, part)
    written = spark.read.schema(df.schema).parquet(target)
    digests = written.groupBy(part).agg(F.count(F.lit(1)).alias("rows"), content_digest(compared or columns).alias("digest"))
    new = {str(r[part]): (_place(target, r[part]), r["rows"], r["digest"]) for r in digests.collect()}
    write_manifest(spark, base, parts | new)
    return parts | new


def _write(df: DataFrame, target: str, part: str) -> None:
    # the parts keep the column itself, as each is read on its own
    df.withColumn("__part", F.col(part)).write.partitionBy("__part").parquet(target)


def _place(target: str, part: object) -> str:
    return f"{target}/__part={part}"


def copy_changes(spark: SparkSession, source: str, target: str, part: str) -> list[tuple[str, int, int, str]]:
    """Make the table at ``target`` equal to the one at ``source``, copying only the
    parts whose digests differ. Returns for every part its rows before and after and
    what was done: ``create``, ``replace``, ``keep`` or ``delete``."""
    new, old = read_manifest(spark, source), read_manifest(spark, target)
    changed = [p for p in new if p not in old or old[p][1:] != new[p][1:]]
    result = {p: old[p] for p in new if p not in changed}
    if changed:
        place = f"{target}/data/{new_version()}"
        _write(read_parts(spark, source, changed), place, part)
        result |= {p: (_place(place, p), *new[p][1:]) for p in changed}
    if result != old:
        write_manifest(spark, target, result)
    actions = {p: "keep" if p not in changed else "replace" if p in old else "create" for p in new} | {p: "delete" for p in old.keys() - new.keys()}
    return [(p, old[p][1] if p in old else 0, new[p][1] if p in new else 0, action) for p, action in sorted(actions.items())]

"""Versioned snapshots of table groups.

A snapshot is a folder ``<root>/<group>/version=v<...>/<table>/`` per table,
plus a manifest table ``<root>/<group>/_manifests/version=v<...>/`` written
only after every table of the version is complete. A version without a
manifest is incomplete and ignored, so readers never see a half-written
group. Tables are compared as multisets of rows (``snapshot_diff``), so
equal content written in another order or partitioning counts as equal.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from curul.operators.setops import same_rows
from curul.session import new_version
from curul.sinks.tables import newest_version

MANIFEST_SCHEMA = "group_name string, table_name string, rows bigint, path string"


def _manifests(root: str, group: str) -> str:
    return f"{root.rstrip('/')}/{group}/_manifests"


class StagedGroup:
    """Tables of a group written to a new version folder whose manifest is
    not written yet: invisible to readers until ``commit``."""

    def __init__(self, spark: SparkSession, root: str, group: str, version: str, rows: list[Row]):
        self.spark, self.root, self.group, self.version, self.rows = spark, root, group, version, rows

    def manifest(self) -> DataFrame:
        return self.spark.createDataFrame(self.rows, MANIFEST_SCHEMA)

    def tables(self) -> dict[str, DataFrame]:
        """The written tables, read back."""
        return {r["table_name"]: self.spark.read.parquet(r["path"]) for r in self.rows}

    def commit(self) -> DataFrame:
        """Write the manifest, making the version the group's newest."""
        manifest = self.manifest()
        manifest.write.parquet(f"{_manifests(self.root, self.group)}/version={self.version}")
        return manifest


def stage_group(dataset: Mapping[str, DataFrame], group: str, tables: Sequence[str], root: str) -> StagedGroup:
    """Write a group's tables to a new version folder, without a manifest.
    Row counts are read back from what was written (Parquet footers)."""
    spark = next(iter(dataset.values())).sparkSession
    version = f"v{new_version(newest_version(spark, _manifests(root, group)))}"
    rows = []
    for table in tables:
        path = f"{root.rstrip('/')}/{group}/version={version}/{table}"
        dataset[table].write.parquet(path)
        rows.append(Row(group_name=group, table_name=table, rows=spark.read.parquet(path).count(), path=path))
    return StagedGroup(spark, root, group, version, rows)


def write_snapshot(
    dataset: Mapping[str, DataFrame], groups: Mapping[str, Sequence[str]], root: str
) -> DataFrame:
    """Write each group's tables as a new immutable version and return the
    manifest ``(group_name, table_name, rows, path)``; the manifest is
    written only after every table of its group is complete."""
    manifests = [stage_group(dataset, group, tables, root).commit() for group, tables in groups.items()]
    out = manifests[0]
    for m in manifests[1:]:
        out = out.unionByName(m)
    return out


def latest_manifest(spark: SparkSession, root: str, group: str, version: str | None = None) -> DataFrame | None:
    """Manifest of the newest (or the given) complete version of a group."""
    base = _manifests(root, group)
    version = version or newest_version(spark, base)
    if version is None:
        return None
    try:
        return spark.read.parquet(f"{base}/version={version}")
    except AnalysisException:
        return None


def read_snapshot(spark: SparkSession, manifest: DataFrame) -> dict[str, DataFrame]:
    """The tables of a snapshot version, by name."""
    return {r["table_name"]: spark.read.parquet(r["path"]) for r in manifest.select("table_name", "path").collect()}


def publish_if_changed(
    dataset: Mapping[str, DataFrame], group: str, tables: Sequence[str], root: str, force: bool = False
) -> DataFrame:
    """Publish a group only when its content differs from the latest
    published version: 'created' if none exists, 'skipped' if every table is
    equal (as a multiset of rows, schema included), else 'replaced'. ``force``
    skips the comparison. Returns ``(group_name, table_name, action, rows)``."""
    spark = next(iter(dataset.values())).sparkSession
    current = latest_manifest(spark, root, group)
    if current is None:
        action = "created"
    elif force:
        action = "replaced"
    else:
        published = read_snapshot(spark, current)
        equal = set(published) == set(tables) and all(same_rows(dataset[t], published[t]) for t in tables)
        action = "skipped" if equal else "replaced"
    if action == "skipped":
        manifest = current
    else:
        manifest = write_snapshot({t: dataset[t] for t in tables}, {group: tables}, root)
    return manifest.select("group_name", "table_name", F.lit(action).alias("action"), "rows")


def restore_snapshot(
    spark: SparkSession, root: str, group: str, target: str, version: str | None = None
) -> DataFrame:
    """Empty the serving copy of a group at ``target`` and reload it from a
    snapshot version (the newest if none is given). Reports per table whether
    the serving table was 'truncated', 'already empty' or 'not found', and the
    rows loaded. The reload is a new serving version, so readers of the old
    one are never disturbed."""
    manifest = latest_manifest(spark, root, group, version)
    if manifest is None:
        raise FileNotFoundError(f"no complete snapshot of {group} under {root}")
    current = latest_manifest(spark, target, group)
    existing = read_snapshot(spark, current) if current is not None else {}
    statuses = {}
    for r in manifest.select("table_name").collect():
        t = r["table_name"]
        if t not in existing:
            statuses[t] = "not found"
        elif existing[t].isEmpty():
            statuses[t] = "already empty"
        else:
            statuses[t] = "truncated"
    tables = read_snapshot(spark, manifest)
    written = write_snapshot(tables, {group: sorted(tables)}, target)
    status_df = spark.createDataFrame([Row(table_name=t, status=s) for t, s in statuses.items()], "table_name string, status string")
    return written.join(status_df, "table_name").select("group_name", "table_name", "status", F.col("rows").alias("rows_loaded"))


def sync_from_snapshot(spark: SparkSession, remote_root: str, local_root: str, group: str) -> DataFrame:
    """Serving-side sync: when any table of the local group differs from the
    newest remote snapshot (ignoring row order), replace the whole local group
    from it; otherwise do nothing. Returns ``(group_name, table_name, action)``."""
    remote = latest_manifest(spark, remote_root, group)
    if remote is None:
        raise FileNotFoundError(f"no complete snapshot of {group} under {remote_root}")
    local = latest_manifest(spark, local_root, group)
    remote_tables = read_snapshot(spark, remote)
    if local is not None:
        local_tables = read_snapshot(spark, local)
        equal = set(local_tables) == set(remote_tables) and all(
            same_rows(local_tables[t], remote_tables[t]) for t in remote_tables
        )
    else:
        equal = False
    action = "unchanged" if equal else "replaced"
    if not equal:
        write_snapshot(remote_tables, {group: sorted(remote_tables)}, local_root)
    return remote.select("group_name", "table_name", F.lit(action).alias("action"))

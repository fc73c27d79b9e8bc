"""Publishing the bill and session groups as versioned snapshots, and
keeping a serving copy in sync with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.operators.setops import snapshot_diff as diff_rows
from curul.session import dataset_tag, warehouse_dir
from curul.sinks import snapshots
from curul.sinks.parts import copy_changes
from curul.sources.parquet import read_tables

# Table groups published together.
GROUPS = {"bills": ["bill", "bill_tracking"], "sessions": ["roll_call", "roll_call_mark"]}
# The earlier mark snapshot holds rows scraped before this instant (UTC).
EARLIER_SNAPSHOT_CUTOFF = "2026-01-01 00:00:00"


def _root(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/{name}"


def _dataset(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, [t for ts in GROUPS.values() for t in ts])


def write_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the bill and session groups as a new version; return the manifest."""
    manifest = snapshots.write_snapshot(_dataset(spark, root), GROUPS, _root(spark, f"snapshots_{dataset_tag(root)}"))
    return manifest.select("group_name", "table_name", "rows")


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows added or removed between the mark snapshot scraped before the
    cutoff and the full table, with their signed copy count."""
    marks = read_tables(spark, root, ["roll_call_mark"])["roll_call_mark"]
    earlier = marks.filter(F.col("ingested_at") < F.lit(EARLIER_SNAPSHOT_CUTOFF + "+00:00").cast("timestamp"))
    return diff_rows(earlier, marks, by=["date"])


def publish_if_changed(spark: SparkSession, root: str) -> DataFrame:
    """Publish each group only if its content changed since the last publish."""
    data = _dataset(spark, root)
    parts = [snapshots.publish_if_changed(data, g, ts, _root(spark, "published")) for g, ts in GROUPS.items()]
    return parts[0].unionByName(parts[1])


def sync_from_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Bring the serving copy of each group in line with the newest published
    snapshot (publishing the input first if nothing is published yet)."""
    published = _root(spark, "published")
    data = _dataset(spark, root)
    parts = []
    for g, ts in GROUPS.items():
        if snapshots.latest_manifest(spark, published, g) is None:
            snapshots.publish_if_changed(data, g, ts, published)
        parts.append(snapshots.sync_from_snapshot(spark, published, _root(spark, "serving"), g))
    return parts[0].unionByName(parts[1])


def restore_snapshot(spark: SparkSession, root: str, versions: dict[str, str] | None = None) -> DataFrame:
    """Reload the serving copy of each group from the snapshot version that
    ``versions`` names for it, else from the newest one. A group of which there
    is no snapshot yet gets one of the input first."""
    snap_root = _root(spark, f"snapshots_{dataset_tag(root)}")
    data, parts = _dataset(spark, root), []
    for group, tables in GROUPS.items():
        if snapshots.latest_manifest(spark, snap_root, group) is None:
            snapshots.write_snapshot(data, {group: tables}, snap_root)
        parts.append(snapshots.restore_snapshot(spark, snap_root, group, _root(spark, "restored"), (versions or {}).get(group)))
    return parts[0].unionByName(parts[1])


SNAPSHOT_DIFF_SQL = f"""
WITH l AS (SELECT *, count(*) AS n FROM roll_call_mark GROUP BY ALL),
e AS (SELECT *, count(*) AS n FROM roll_call_mark WHERE ingested_at < TIMESTAMPTZ '{EARLIER_SNAPSHOT_CUTOFF}+00' GROUP BY ALL)
SELECT l.date, l.time, l.kind, l.congressperson, l.parliamentary_group, l.result, l.ingested_at,
  (l.n - coalesce(e.n, 0))::BIGINT AS diff
FROM l LEFT JOIN e ON l.date IS NOT DISTINCT FROM e.date AND l.time IS NOT DISTINCT FROM e.time
  AND l.kind IS NOT DISTINCT FROM e.kind AND l.congressperson IS NOT DISTINCT FROM e.congressperson
  AND l.parliamentary_group IS NOT DISTINCT FROM e.parliamentary_group AND l.result IS NOT DISTINCT FROM e.result
  AND l.ingested_at IS NOT DISTINCT FROM e.ingested_at
WHERE l.n - coalesce(e.n, 0) <> 0
"""

WRITE_SNAPSHOT_SQL = """
SELECT 'bills' AS group_name, 'bill' AS table_name, count(*)::BIGINT AS rows FROM bill
UNION ALL SELECT 'bills', 'bill_tracking', count(*)::BIGINT FROM bill_tracking
UNION ALL SELECT 'sessions', 'roll_call', count(*)::BIGINT FROM roll_call
UNION ALL SELECT 'sessions', 'roll_call_mark', count(*)::BIGINT FROM roll_call_mark
"""


def sync_changed_months(spark: SparkSession, source: str, serving: str) -> DataFrame:
    """Bring the serving copy of the merged marks up to date, copying only the months
    that differ in anything but the time of scraping. The copy stays complete if the
    job stops midway. Returns ``(mes, rows_before, rows_after, action)``."""
    done = copy_changes(spark, source, serving, "mes")
    return spark.createDataFrame(done, "mes string, rows_before bigint, rows_after bigint, action string")

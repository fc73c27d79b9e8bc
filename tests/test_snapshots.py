import os
import tempfile

from pyspark.sql import functions as F

from curul.operators.setops import same_rows, snapshot_diff
from curul.plans import publishing as P
from curul.sinks import snapshots as S
from tests.oracle import assert_same, duck


def _tables(spark, root, names):
    return {n: spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in names}


def test_snapshot_round_trip_and_manifest(spark, sf0001):
    data = _tables(spark, sf0001, ["bill", "bill_tracking"])
    root = tempfile.mkdtemp(prefix="snap-")
    manifest = S.write_snapshot(data, {"bills": ["bill", "bill_tracking"]}, root)
    rows = {r["table_name"]: r["rows"] for r in manifest.collect()}
    assert rows == {t: df.count() for t, df in data.items()}
    back = S.read_snapshot(spark, S.latest_manifest(spark, root, "bills"))
    for t, df in data.items():
        assert same_rows(df, back[t])


def test_publish_creates_then_skips_then_replaces(spark, sf0001):
    data = _tables(spark, sf0001, ["roll_call", "roll_call_mark"])
    root = tempfile.mkdtemp(prefix="pub-")
    tables = ["roll_call", "roll_call_mark"]

    def actions(d):
        return {r["action"] for r in S.publish_if_changed(d, "sessions", tables, root).collect()}

    assert actions(data) == {"created"}
    shuffled = {t: df.repartition(3).orderBy(F.rand(7)) for t, df in data.items()}
    assert actions(shuffled) == {"skipped"}
    changed = dict(data, roll_call_mark=data["roll_call_mark"].limit(10))
    assert actions(changed) == {"replaced"}
    latest = S.read_snapshot(spark, S.latest_manifest(spark, root, "sessions"))
    assert latest["roll_call_mark"].count() == 10


def test_sync_replaces_whole_group_only_on_difference(spark, sf0001):
    data = _tables(spark, sf0001, ["bill", "bill_tracking"])
    remote, local = tempfile.mkdtemp(prefix="remote-"), tempfile.mkdtemp(prefix="local-")
    S.write_snapshot(data, {"bills": ["bill", "bill_tracking"]}, remote)
    first = {r["action"] for r in S.sync_from_snapshot(spark, remote, local, "bills").collect()}
    second = {r["action"] for r in S.sync_from_snapshot(spark, remote, local, "bills").collect()}
    assert first == {"replaced"} and second == {"unchanged"}


def test_restore_reports_statuses(spark, sf0001):
    data = _tables(spark, sf0001, ["bill", "bill_tracking"])
    snap, target = tempfile.mkdtemp(prefix="snap-"), tempfile.mkdtemp(prefix="serve-")
    S.write_snapshot(data, {"bills": ["bill", "bill_tracking"]}, snap)
    first = {r["table_name"]: r["status"] for r in S.restore_snapshot(spark, snap, "bills", target).collect()}
    assert first == {"bill": "not found", "bill_tracking": "not found"}
    empty = {"bill": data["bill"].limit(0), "bill_tracking": data["bill_tracking"]}
    S.write_snapshot(empty, {"bills": ["bill", "bill_tracking"]}, target)
    second = {r["table_name"]: r["status"] for r in S.restore_snapshot(spark, snap, "bills", target).collect()}
    assert second == {"bill": "already empty", "bill_tracking": "truncated"}


def test_snapshot_diff_small_case(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",)], "v string")
    right = spark.createDataFrame([("b",), ("a",)], "v string")
    got = {(r["v"], r["diff"]) for r in snapshot_diff(right, left).collect()}
    assert got == {("a", 1)}


def test_snapshot_diff_by_columns_equals_a_full_comparison(spark):
    earlier = [(None, 1), (None, 1), ("a", 1), ("a", None), ("b", 2), ("c", 3), ("c", 4), ("e", 1)]
    later = [(None, 1), ("a", None), ("a", 1), ("b", 2), ("b", 2), ("c", 4), ("c", 5), ("d", None)]
    frames = [spark.createDataFrame(rows, "k string, v int") for rows in (earlier, later)]
    got = {tuple(r) for r in snapshot_diff(*frames, by=["k"]).collect()}
    assert got == {(None, 1, -1), ("b", 2, 1), ("c", 3, -1), ("c", 5, 1), ("d", None, 1), ("e", 1, -1)}
    assert snapshot_diff(frames[0], frames[0], by=["k"]).isEmpty()


def test_snapshot_diff_query_matches_sql(spark, sf001):
    assert_same(P.snapshot_diff(spark, sf001), duck(sf001, P.SNAPSHOT_DIFF_SQL))


def test_write_snapshot_query_matches_sql(spark, sf001):
    assert_same(P.write_snapshot(spark, sf001), duck(sf001, P.WRITE_SNAPSHOT_SQL))


def test_the_last_publish_is_always_the_newest(spark):
    from curul.sinks.tables import publish_table, read_latest

    root = tempfile.mkdtemp(prefix="pub-")
    for i in range(50):
        publish_table(spark.range(i, i + 1).coalesce(1), "t", root)
        assert read_latest(spark, "t", root).first()[0] == i


def test_an_older_snapshot_can_be_restored(spark, sf0001):
    snap, target = tempfile.mkdtemp(prefix="snap-"), tempfile.mkdtemp(prefix="serve-")
    old, new = spark.range(3), spark.range(5)
    path = S.write_snapshot({"t": old}, {"g": ["t"]}, snap).first()["path"]
    S.write_snapshot({"t": new}, {"g": ["t"]}, snap)
    version = path.split("version=")[1].split("/")[0]
    assert S.restore_snapshot(spark, snap, "g", target, version).first()["rows_loaded"] == 3
    assert S.restore_snapshot(spark, snap, "g", target).first()["rows_loaded"] == 5


def test_remote_paths_have_one_tag_wherever_the_job_starts(monkeypatch, tmp_path):
    from curul.session import dataset_tag

    here = dataset_tag("s3a://bucket/data")
    monkeypatch.chdir(tmp_path)
    assert dataset_tag("s3a://bucket/data/") == here

"""Tables in parts, the serving copy, selective refresh and alerts, on small made-up rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from curul.plans import dashboards, refresh
from curul.plans.publishing import sync_changed_months
from curul.sinks.merges import merge_by_key, read_merged
from curul.sinks.parts import read_manifest, read_parts, replace_parts
from curul.streaming import upsert
from curul.streaming.alerts import alerts_frame, current_alerts, start_absence_alerts
from tests.oracle import assert_same

SCHEMA = "mes string, n int, seen int"


def rows(df):
    return sorted(map(tuple, df.select("mes", "n", "seen").collect()), key=str)


def test_only_changed_parts_are_written(spark, tmp_path):
    source, serving = f"{tmp_path}/source", f"{tmp_path}/serving"
    make = lambda data: spark.createDataFrame(data, SCHEMA)
    first = [("a", 1, 1), ("a", 1, 2), ("b", 2, 1), ("c", None, 1), ("d", 4, 1)]
    replace_parts(make(first), source, "mes", compared=["n"])
    assert [r["action"] for r in sync_changed_months(spark, source, serving).collect()] == ["create"] * 4
    before = read_manifest(spark, serving)
    # a: one copy less; b: only seen again; c: another value; e: new
    replace_parts(make([("a", 1, 1), ("b", 2, 9), ("c", 0, 1), ("e", 5, 1)]), source, "mes", compared=["n"], only=["d"])
    done = {r["mes"]: tuple(r)[1:] for r in sync_changed_months(spark, source, serving).collect()}
    assert done == {"a": (2, 1, "replace"), "b": (1, 1, "keep"), "c": (1, 1, "replace"), "d": (1, 0, "delete"), "e": (0, 1, "create")}
    assert rows(read_parts(spark, serving)) == [("a", 1, 1), ("b", 2, 1), ("c", 0, 1), ("e", 5, 1)]
    assert read_manifest(spark, serving)["b"] == before["b"]
    assert rows(read_parts(spark, serving, ["b", "x"])) == [("b", 2, 1)] and read_parts(spark, serving, ["x"]) is None
    replace_parts(make([]), source, "mes", only=["a", "b", "c", "e"])
    assert read_parts(spark, source) is None


def test_a_merge_that_stops_midway_loses_nothing(spark, sf0001, tmp_path, monkeypatch):
    marks = spark.read.parquet(os.path.join(sf0001, "roll_call_mark.parquet"))
    ends, place = upsert.batch_ends(marks), str(tmp_path)
    middle = ends[len(ends) // 2]
    upsert.merge_batch(spark, marks, middle, "t", "p", place)
    held = upsert.current_marks(spark, "t", place).count()
    with monkeypatch.context() as m:
        m.setattr("curul.sinks.parts.write_manifest", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upsert.merge_batch(spark, marks, None, "t", "p", place)
    assert upsert.current_marks(spark, "t", place).count() == held
    assert_same(upsert.merge_batch(spark, marks, None, "t", "p", place), upsert.latest_per_key(upsert.keyed(marks)).toPandas())


def test_refresh_builds_only_what_changed(spark, sf0001, tmp_path, monkeypatch):
    data = {n: spark.read.parquet(os.path.join(sf0001, f"{n}.parquet")) for n in refresh.INPUTS}
    run = lambda d: {r["table_name"] for r in refresh.refresh_changed(spark, d, str(tmp_path)).collect() if r["rebuilt"]}
    assert run(data) == set(refresh.STEPS)
    assert run(data | {"bill": data["bill"].orderBy(F.rand(1))}) == set()
    changed = data | {"bill": data["bill"].unionByName(data["bill"].limit(1)), "district": data["district"].filter("ubigeo > 0")}
    broken = dict(refresh.STEPS)
    broken["bill_current_status"] = (broken["bill_current_status"][0], lambda t: 1 / 0)
    with monkeypatch.context() as m:
        m.setattr(refresh, "STEPS", broken)
        with pytest.raises(ZeroDivisionError):
            run(changed)
    assert refresh.read_published(spark, str(tmp_path), "district_seat_counts").count() == data["district"].count()
    assert run(changed) == {"district_seat_counts", "bill_authorship", "bill_current_status"}
    for name, (_, build) in refresh.STEPS.items():
        assert_same(refresh.read_published(spark, str(tmp_path), name), build(changed).toPandas())


def test_alerts_do_not_depend_on_the_order_of_marks(spark, tmp_path):
    """Members A and B; late marks split, join, extend and withdraw runs of absences."""
    rng = random.Random(8)
    mark = lambda day, who, result, scraped=1: (
        f"2024-03-{day:02d}", "9:00:00", "ASISTENCIA", f"{who}, X", "FRP", result, dt.datetime(2024, 4, scraped))
    marks = [mark(d, "A", "AUS") for d in range(1, 11)] + [mark(d, "B", "FA") for d in (1, 2, 3)]
    marks += [mark(5, "A", "PRE", 2), mark(3, "B", None, 3), mark(3, "B", "PRE", 2)] + [mark(12, "B", r) for r in ("aus", "AUS")]
    marks += [mark(d, "A", "VOT") for d in (11, 12)] + [(None, "9:00:00", "ASISTENCIA", "A, X", "FRP", "AUS", dt.datetime(2024, 4, 1))]
    day = lambda d: dt.date(2024, 3, d)
    expected = [("x-a", day(1), day(3), 4), ("x-a", day(6), day(8), 5)]
    schema = "date string, time string, kind string, congressperson string, parliamentary_group string, result string, ingested_at timestamp"
    for attempt in range(2):
        rng.shuffle(marks)
        place = f"{tmp_path}/{attempt}"
        for part in (marks[:6], marks[6:12], marks[12:] + marks[:3]):
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{place}/src")
            # the stream stops and starts again with each file
            start_absence_alerts(spark, f"{place}/src", f"{place}/ck", warehouse=place, member_parts=2).awaitTermination()
        got = current_alerts(spark, warehouse=place)
        assert sorted((r[0], r["start_date"], r["alert_date"], r["absences"]) for r in got.collect()) == expected
    batch = alerts_frame(upsert.latest_per_key(upsert.keyed(spark.createDataFrame(marks, schema))))
    assert_same(got, batch.toPandas())


def test_member_overlap_is_near_the_exact_counts(spark, sf001, tmp_path):
    marks = spark.read.parquet(os.path.join(sf001, "roll_call_mark.parquet"))
    early = marks.filter("date < '2024-01-01'")
    dashboards.add_to_sketches(early, "s", str(tmp_path))
    # the rest comes later, some marks a second time
    got = dashboards.overlap_frame(dashboards.add_to_sketches(marks.filter("date > '2023-12'"), "s", str(tmp_path))).collect()
    active = {}
    present = marks.filter(F.col("result").isin("PRE", "SI", "NO", "ABST"))
    for r in upsert.keyed(present).select(F.date_format("date", "yyyy-MM").alias("mes"), "congressperson_slug").distinct().collect():
        active.setdefault(r[0], set()).add(r[1])
    assert len(got) == len(active) * (len(active) - 1) // 2
    for r in got:
        a, b = active[r["month_a"]], active[r["month_b"]]
        assert abs(r["in_both"] - len(a & b)) <= 0.05 * len(a | b) and abs(r["in_either"] - len(a | b)) <= 0.05 * len(a | b)


def test_merges_by_key_write_only_what_they_bring(spark, tmp_path):
    rng, expected = random.Random(4), {}
    kind, root = "k string, n int, v string", str(tmp_path)
    for step, size in enumerate([400, 3, 0, 5, 1, 60, 2, 500, 1]):
        rows = {(f"k{rng.randrange(900)}", rng.randrange(2)): rng.choice([None, f"v{step}"]) for _ in range(size)}
        expected |= rows
        merged = merge_by_key(spark.createDataFrame([(*k, v) for k, v in rows.items()], kind), "t", ["k", "n"], root)
        assert merged.columns == ["k", "n", "v"]
        assert {(r["k"], r["n"]): r["v"] for r in merged.collect()} == expected and merged.count() == len(expected)
    layers = read_manifest(spark, f"{root}/t")
    sizes = [layers[at][1] for at in sorted(layers)]
    assert len(sizes) == 2 and sizes[1] == 1 and sizes[0] >= len(expected) - 1
    assert read_merged(spark, "none", ["k"], root) is None


def test_an_empty_first_merge_leaves_an_empty_table(spark, tmp_path):
    merged = merge_by_key(spark.createDataFrame([], "k string, v int"), "t", ["k"], str(tmp_path))
    assert merged.columns == ["k", "v"] and merged.collect() == []

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from curul.operators.checks import CheckFailed, check_unique
from curul.plans import loading
from curul.plans import pipelines as PL
from curul.plans import profiles as P
from curul.plans.sessions import MARK_COLUMNS
from curul.sinks.snapshots import latest_manifest, read_snapshot
from curul.sinks.tables import publish_table, read_latest


def _data(spark, root, names):
    return {n: spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in names}


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    """The tables without the rows that break keys or name people who were not elected."""
    names = sorted({*PL.PROFILE_SOURCES, *PL.BILL_SOURCES, *PL.SESSION_SOURCES})
    t = _data(spark, sf0001, names)
    known = t["candidate"].select("hoja_vida_id").distinct()
    for child in ("elected", "education", "judgment", "asset", "external_record"):
        t[child] = t[child].join(known, "hoja_vida_id", "left_semi")
    t["bill_tracking"] = t["bill_tracking"].join(t["bill"].select(F.col("id").alias("bill_id")), "bill_id", "left_semi")
    linked = PL.session_tables(t)
    elected = linked["attendance_congressperson"].unionByName(linked["voting_congressperson"]).filter("congressperson_match = 'exact'")
    t["roll_call_mark"] = t["roll_call_mark"].join(elected.select("congressperson").distinct(), "congressperson", "left_semi")
    root = tempfile.mkdtemp(prefix="clean-")
    for name, df in t.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def test_failed_check_keeps_previous_version(spark, sf0001):
    data = _data(spark, sf0001, PL.BILL_SOURCES)
    target = tempfile.mkdtemp(prefix="pub-")
    staged, failed = PL._stage_and_check(spark, "bills", PL.bill_tables(data), PL.bill_checks, target)
    assert not failed
    first = PL._report(staged, failed).collect()
    assert {r["status"] for r in first} == {"published"}
    good = latest_manifest(spark, target, "bills").select("path").collect()

    # a repeated bill id breaks the primary key: nothing new may be published
    broken = dict(data, bill=data["bill"].unionByName(data["bill"].limit(1)))
    staged, failed = PL._stage_and_check(spark, "bills", PL.bill_tables(broken), PL.bill_checks, target)
    report = PL._report(staged, failed).collect()
    assert all(r["status"].startswith("failed: primary_key bill.id") for r in report)
    assert latest_manifest(spark, target, "bills").select("path").collect() == good


def test_tracking_of_unknown_bills_is_set_aside(spark, sf0001):
    data = _data(spark, sf0001, PL.BILL_SOURCES)
    stray = data["bill_tracking"].limit(3).withColumn("bill_id", F.lit("no such bill"))
    tables = PL.bill_tables(dict(data, bill_tracking=data["bill_tracking"].unionByName(stray)))
    aside = tables["tracking_quarantine"]
    assert aside.filter("bill_id = 'no such bill'").count() == 3
    assert tables["tracking"].join(aside, "bill_id", "left_semi").isEmpty()


def test_failed_table_check_leaves_the_old_version_newest(spark):
    root, check = tempfile.mkdtemp(prefix="pub-"), lambda t: check_unique(t, "t", ["id"])
    publish_table(spark.range(3), "t", root, check)
    with pytest.raises(CheckFailed):
        publish_table(spark.range(3).unionByName(spark.range(1)), "t", root, check)
    assert read_latest(spark, "t", root).count() == 3


def test_profile_build_publishes_checked_tables(spark, sf0001):
    report = PL.build_profiles(spark, sf0001).collect()
    assert {r["status"] for r in report} == {"published"}
    rows = {r["table_name"]: r["rows"] for r in report}
    hub = spark.read.parquet(os.path.join(sf0001, "elected.parquet")).select("hoja_vida_id").distinct().count()
    assert 0 < rows["congressperson"] <= hub
    assert rows["congressperson_counter"] == rows["congressperson"] == rows["extra_data"]
    t = read_snapshot(spark, latest_manifest(spark, PL._target(spark), "profiles"))
    raw = _data(spark, sf0001, PL.PROFILE_SOURCES)
    flags = {r["hoja_vida_id"]: r for r in t["extra_data"].collect()}
    worked = {r[0] for r in raw["experience"].filter("experiencia_publica = 1").collect()}
    assert {i for i, r in flags.items() if r["experiencia_publica"]} == worked & flags.keys() != set()
    assert {r["hoja_vida_id"]: int(r["org_politica_nombre"] in P.VACANCY_PARTIES) for r in t["congressperson"].collect()} == {i: r["vacancia"] for i, r in flags.items()}
    assert t["candidacy"].count() == raw["candidate"].select("hoja_vida_id").distinct().count()
    for child in ("education", "judgment", "asset"):
        expected = {tuple(r) for r in raw[child].collect() if r["hoja_vida_id"] in flags}
        assert sorted(map(tuple, t[child].collect()), key=str) == sorted(expected, key=str)
    assert t["location_counter"].count() == raw["district"].count()
    assert {tuple(r)[1:] for r in t["parliamentary_group_counter"].collect()} == {(r["parliamentary_group_slug"], 0) for r in raw["parliamentary_group"].collect()}


def test_session_build_refuses_unresolved_members(spark, clean):
    data = _data(spark, clean, PL.SESSION_SOURCES)
    stranger = data["roll_call_mark"].limit(1).withColumn("congressperson", F.lit("Nobody Known, At All"))
    tables = PL.session_tables(dict(data, roll_call_mark=data["roll_call_mark"].unionByName(stranger)))
    _, failed = PL._stage_and_check(spark, "sessions", tables, PL.session_checks, tempfile.mkdtemp(prefix="pub-"))
    assert [(r["check"], r["violations"]) for r in failed] == [("resolved", 1)]
    # a label without the second surname still finds its member, but needs a correction
    label = data["roll_call_mark"].filter("congressperson LIKE '% %,%'").first()["congressperson"]
    short = data["roll_call_mark"].limit(1).withColumn("congressperson", F.lit(label.split()[0] + "," + label.split(",")[1]))
    tables = PL.session_tables(dict(data, roll_call_mark=data["roll_call_mark"].unionByName(short)))
    assert tables["voting_congressperson"].unionByName(tables["attendance_congressperson"]).filter("congressperson_match = 'tokens'").count() == 1
    assert [r["violations"] for r in PL.session_checks(tables).collect() if r["violations"]] == [1]


def test_session_build_moves_the_marks_once(spark, sf0001):
    data = _data(spark, sf0001, PL.SESSION_SOURCES)
    call = data["roll_call"].filter("kind = 'VOTACION'").first()
    at, later = datetime(2024, 1, 1), datetime(2024, 1, 2)
    # marks made up for the test; the second repeats the first, the third was only scraped again
    rows = [(call["date"], call["time"], "VOTACION", "Uno Dos, Ana", "FP", *rest) for rest in [("SI", at), ("SI", at), ("SI", later), (None, at)]]
    rows += [("no date", "no time", "VOTACION", "Uno Dos, Ana", None, "NO", at)] * 2
    marks = spark.createDataFrame(rows, ", ".join(f"{c} {'timestamp' if c == 'ingested_at' else 'string'}" for c in MARK_COLUMNS))
    tables = PL.session_tables(dict(data, roll_call_mark=marks))
    linked = tables["voting_congressperson"]
    assert sorted((r["header_found"], r["roll_call_id"] is not None) for r in linked.collect()) == [(False, False)] * 2 + [(True, True)] * 4
    assert [(r["yes"], r["total"]) for r in tables["voting_parliamentary_group"].collect()] == [(2, 3)]
    for name in ("attendance_congressperson", "voting_congressperson"):
        assert "Exchange" not in tables[name]._jdf.queryExecution().executedPlan().toString()


def test_bill_build_refuses_group_codes_that_no_mark_knows(spark, sf0001):
    data = _data(spark, sf0001, PL.BILL_SOURCES)
    code = data["bill"].filter("parliamentary_group NOT LIKE 'A%' AND parliamentary_group NOT LIKE 'CD%'").first()["parliamentary_group"]
    marks = data["roll_call_mark"].filter(F.col("parliamentary_group") != code)
    failed = [r for r in PL.bill_checks(PL.bill_tables(dict(data, roll_call_mark=marks))).collect() if r["violations"]]
    assert [r["check"] for r in failed] == ["known_code"]


def test_refresh_publishes_everything_or_nothing(spark, clean, sf0001):
    spark.conf.set("curul.warehouse.dir", tempfile.mkdtemp(prefix="wh-"))
    try:
        refused = PL.refresh_all(spark, sf0001).collect()
        assert all("foreign_key" in r["status"] for r in refused)
        assert all(latest_manifest(spark, PL._target(spark), g) is None for g in PL.GROUPS)
        report = PL.refresh_all(spark, clean).collect()
        assert {r["status"] for r in report} == {"published"}
        assert {r["group_name"] for r in report} == set(PL.GROUPS)
        sessions = read_snapshot(spark, latest_manifest(spark, PL._target(spark), "sessions"))
        assert sessions["voting_parliamentary_group"].filter("parliamentary_group IS NOT NULL AND parliamentary_group_id IS NULL").isEmpty()
    finally:
        spark.conf.unset("curul.warehouse.dir")


def test_renamed_tables_are_written(spark, sf0001):
    spark.conf.set("curul.warehouse.dir", tempfile.mkdtemp(prefix="wh-"))
    try:
        report = {r["table_name"]: r for r in loading.rename_to_english(spark, sf0001).collect()}
        written = read_latest(spark, "english/declared_asset")
        assert written.count() == report["asset"]["rows"]
        assert written.columns == ["cv_id", "asset_kind", "description", "plate", "value"]
    finally:
        spark.conf.unset("curul.warehouse.dir")

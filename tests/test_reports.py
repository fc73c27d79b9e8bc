import datetime as dt

import pytest

from curul.plans import bills as B
from curul.plans import insights as I
from curul.plans import profiles as P
from curul.plans import summaries as S
from curul.plans import voting as V
from curul.plans import workbook as W
from tests.oracle import assert_same, duck

CASES = [
    (W.bill_reference_ids, W.BILL_REFERENCE_IDS_SQL),
    (W.vote_group_results, W.VOTE_GROUP_RESULTS_SQL),
    (W.workbook_gaps, W.WORKBOOK_GAPS_SQL),
    (I.group_vote_alignment, I.GROUP_VOTE_ALIGNMENT_SQL),
    (I.bill_success_by_group, I.BILL_SUCCESS_BY_GROUP_SQL),
    (I.committee_time_in_stage, I.COMMITTEE_TIME_IN_STAGE_SQL),
    (I.member_attendance_trend, I.MEMBER_ATTENDANCE_TREND_SQL),
    (I.votes_lost_by_absence, I.VOTES_LOST_BY_ABSENCE_SQL),
    (I.group_topic_support, I.GROUP_TOPIC_SUPPORT_SQL),
    (I.bill_plenary_votes, I.BILL_PLENARY_VOTES_SQL),
    (B.author_groups, B.AUTHOR_GROUPS_SQL),
    (B.bill_status_paths, B.BILL_STATUS_PATHS_SQL),
    (P.risk_profile, P.RISK_PROFILE_SQL),
    (P.dirty_lists, P.DIRTY_LISTS_SQL),
    (V.present_but_not_voting, V.PRESENT_BUT_NOT_VOTING_SQL),
    (S.member_scorecard, S.MEMBER_SCORECARD_SQL),
    (S.legislature_report, S.LEGISLATURE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


def write(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_stalled_bills(spark, tmp_path):
    write(spark, tmp_path, "bill", "id string, presentation_date string", [
        ("moved", "2024-01-01"), ("old", "2023-01-01"), ("closed", "2023-01-01"), ("never", "01/02/2023"), ("dateless", None)])
    step = lambda bill, date, status: (bill, date, None, status, None, dt.datetime(2024, 1, 1))
    write(spark, tmp_path, "bill_tracking", "bill_id string, date string, committee string, status string, detail string, ingested_at timestamp", [
        step("moved", "2024-01-31", "EN COMISIÓN"), step("old", "2023-08-04", " EN COMISIÓN "), step("closed", "2023-02-01", "Al Archivo")])
    got = {tuple(r) for r in I.stalled_bills(spark, str(tmp_path)).collect()}
    assert got == {("never", None, dt.date(2023, 2, 1), 364)}
    write(spark, tmp_path / "b", "bill", "id string, presentation_date string", [("old", None), ("new", None)])
    write(spark, tmp_path / "b", "bill_tracking", "bill_id string, date string, committee string, status string, detail string, ingested_at timestamp", [
        step("new", "2024-01-31", "x"), step("old", "2023-08-03", " y ")])
    assert [tuple(r) for r in I.stalled_bills(spark, str(tmp_path / "b")).collect()] == [("old", "y", dt.date(2023, 8, 3), 181)]


def test_undeclared_assets(spark, tmp_path):
    from decimal import Decimal as D
    write(spark, tmp_path, "candidate", "hoja_vida_id long", [(1,), (1,), (2,), (3,)])
    write(spark, tmp_path, "external_record", "hoja_vida_id long, inmuebles_total string, muebles_total string",
          [(1, "1,000.00", "No registra"), (1, "900", None), (2, "50", "10"), (3, "5", "n/a"), (9, "5", "5")])
    write(spark, tmp_path, "asset", "hoja_vida_id long, tipo_bien string, descripcion string, valor double",
          [(1, "INMUEBLE", "a", 400.005), (1, "INMUEBLE", "a", 400.005), (1, "INMUEBLE", "b", None), (2, "INMUEBLE", "a", 50.0), (3, "INMUEBLE", "a", None)])
    got = {tuple(r) for r in I.undeclared_assets(spark, str(tmp_path)).collect()}
    assert got == {(1, "INMUEBLE", D("400.01"), D("1000.00"), D("599.99")), (2, "MUEBLE", D("0.00"), D("10.00"), D("10.00"))}


def test_attendance_restatements(spark, tmp_path):
    mark = lambda who, result, *day: ("2024-01-30", "09:00:00", "ASISTENCIA", who, None, result, dt.datetime(*day, tzinfo=dt.timezone.utc))
    write(spark, tmp_path, "roll_call_mark",
          "date string, time string, kind string, congressperson string, parliamentary_group string, result string, ingested_at timestamp",
          [mark("A, B", "PRE", 2024, 1, 30), mark("C, D", "AUS", 2024, 1, 30), mark("C, D", "PRE", 2024, 2, 8), mark("E, F", "AUS", 2024, 3, 1)])
    (row,) = I.attendance_restatements(spark, str(tmp_path)).collect()
    assert tuple(row) == ("2024-01", 2, 3, 50.0, pytest.approx(200 / 3), 16.666667)


def test_legislature_of_plenary_days(spark):
    days = spark.createDataFrame([
        (1, "Primera Legislatura Ordinaria 2021", "primera-legislatura-ordinaria"),
        (2, " PRIMERA legislatura ordinaria 2022", "primera-legislatura-ordinaria"),
        (3, "Primera Legislatura Ordinaria 2021", None),  # outside the current period
        (4, "Segunda Legislatura Ordinaria 2021", "segunda-legislatura-ordinaria"),
        (5, "2021", ""), (6, None, None), (7, "?", ""),
    ], "day int, legislature string, legislature_slug string")
    listed = spark.createDataFrame([
        ("9", "primera-legislatura-ordinaria-2021"), ("10", "primera-legislatura-ordinaria-2021"),
        ("2", "primera-legislatura-ordinaria-2022"), ("3", ""), ("4", None),
    ], "legislature_id string, legislature_slug string")
    found = {r["day"]: r["legislature_id"] for r in W.with_plenary_legislature(days, listed).collect()}
    assert found == {1: "10", 2: "2", 3: None, 4: None, 5: None, 6: None, 7: None}

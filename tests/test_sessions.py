import pytest

from curul.plans import dashboards as D
from curul.plans import sessions as S
from tests.oracle import assert_same, duck

CASES = [
    (S.attendance_metrics_by_member, S.ATTENDANCE_METRICS_BY_MEMBER_SQL),
    (S.group_roll_call_shares, S.GROUP_ROLL_CALL_SHARES_SQL),
    (S.group_attendance_means, S.GROUP_ATTENDANCE_MEANS_SQL),
    (S.group_code_fixes, S.GROUP_CODE_FIXES_SQL),
    (S.roll_call_headers, S.ROLL_CALL_HEADERS_SQL),
    (S.linked_marks, S.LINKED_MARKS_SQL),
    (S.plenary_sessions, S.PLENARY_SESSIONS_SQL),
    (S.member_roster, S.MEMBER_ROSTER_SQL),
    (D.monthly_roll_calls, D.MONTHLY_ROLL_CALLS_SQL),
    (D.monthly_votes, D.MONTHLY_VOTES_SQL),
    (D.monthly_panel_capped, D.MONTHLY_PANEL_CAPPED_SQL),
    (D.absence_rate_by_group, D.ABSENCE_RATE_BY_GROUP_SQL),
    (D.absence_rate_by_member, D.ABSENCE_RATE_BY_MEMBER_SQL),
    (D.votes_by_president, D.VOTES_BY_PRESIDENT_SQL),
    (D.monthly_vote_outcomes, D.MONTHLY_VOTE_OUTCOMES_SQL),
    (D.tally_mismatches, D.TALLY_MISMATCHES_SQL),
    (D.quorum_shortfalls, D.QUORUM_SHORTFALLS_SQL),
    (D.member_monthly_attendance, D.MEMBER_MONTHLY_ATTENDANCE_SQL),
    (D.late_marks_report, D.LATE_MARKS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


def test_roll_call_ids_are_stable_and_unique(spark, sf001):
    a = S.roll_call_ids(spark, sf001)
    rc = spark.read.parquet(f"{sf001}/roll_call.parquet")
    b = S.roll_call_ids_frame(rc.repartition(7).orderBy("subject"))
    assert a.count() == a.select("id").distinct().count()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert a.filter("id NOT RLIKE '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$'").isEmpty()


def test_approx_monthly_members_within_five_percent(spark, sf001):
    got = D.approx_monthly_members(spark, sf001).toPandas().set_index("mes")
    exact = duck(
        sf001,
        "SELECT strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m') AS mes, count(DISTINCT congressperson) AS labels "
        "FROM roll_call_mark WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL GROUP BY 1",
    ).set_index("mes")
    assert set(got.index) == set(exact.index)
    ok = ((got["labels"] - exact.loc[got.index, "labels"]).abs() <= 0.05 * exact.loc[got.index, "labels"]).mean()
    assert ok >= 0.95

"""Checks on physical plans: no nested-loop or cartesian joins, no
row-at-a-time Python evaluation, no window without a partition, and scans
that read only the columns a job needs."""

import os
import re

import pytest

from curul.plans import bills as B
from curul.plans import profiles as P
from curul.plans import sessions as S


def _t(spark, root, name):
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def _frames(spark, root):
    marks, rc = _t(spark, root, "roll_call_mark"), _t(spark, root, "roll_call")
    hub = P.hub_frame(_t(spark, root, "candidate"), _t(spark, root, "elected"))
    return {
        "attendance": S.member_attendance_metrics(marks),
        "shares": S.group_shares_frame(marks),
        "headers": S.headers_frame(rc),
        "linked": S.linked_marks_frame(marks, rc),
        "extra": P.extra_data_frame(hub, _t(spark, root, "education"), _t(spark, root, "judgment"), _t(spark, root, "asset")),
        "dirty": P.dirty_lists_frame(hub, _t(spark, root, "judgment"), _t(spark, root, "external_record")),
        "status": B.current_status_frame(_t(spark, root, "bill"), _t(spark, root, "bill_tracking")),
        "workload": B.committee_workload_frame(_t(spark, root, "bill_tracking")),
    }


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["attendance", "shares", "headers", "linked", "extra", "dirty", "status", "workload"])
def test_plan_shape(spark, sf0001, name):
    plan = _plan(_frames(spark, sf0001)[name])
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(_frames(spark, sf0001)["extra"])
    candidate_scans = [l for l in plan.splitlines() if "candidate.parquet" in l or ("FileScan" in l and "id_dni" in l)]
    assert candidate_scans
    for line in candidate_scans:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", line)
        if schema:
            assert "nacimiento_fecha" not in schema.group(1)


def test_kind_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(_frames(spark, sf0001)["attendance"])
    scan = [l for l in plan.splitlines() if "FileScan" in l][0]
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,ASISTENCIA)]" in scan

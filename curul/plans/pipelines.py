"""Full rebuilds: profiles, bills and sessions, and the nightly refresh.

Each build computes its tables lazily, writes them to a new, not yet visible
version of its group, runs its checks on what was written, and writes the
group's manifest only when every check passes. A failed check therefore
leaves the previous version current, and readers never see a half-built
group. Every build returns a report ``(group_name, table_name, rows,
status)``; status is 'published' or 'failed: <checks>'.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from curul.functions.parse import fix_group_code, parse_date
from curul.functions.text import slugify
from curul.operators.checks import check_empty, check_foreign_key, check_not_null, check_resolved, check_unique, union_reports
from curul.operators.filters import flag_in_list, stable_uuid, with_defaults
from curul.operators.joins import keep_matching, relate_by_keys, resolve_ids
from curul.plans import bills as B
from curul.plans import profiles as P
from curul.plans import sessions as S
from curul.plans.loading import experience_flags_frame
from curul.plans.members import resolve_labels
from curul.plans.quality import quality_report
from curul.plans.workbook import group_results_frame, with_group_id, with_plenary_legislature, with_reference_ids
from curul.session import warehouse_dir
from curul.sinks.snapshots import StagedGroup, stage_group
from curul.sinks.tables import publish_table
from curul.sources.parquet import read_tables
from curul.sources.sheets import load_workbook

REPORT_SCHEMA = "group_name string, table_name string, rows bigint, status string"
CheckFn = Callable[[Mapping[str, DataFrame]], DataFrame]


def _stage_and_check(
    spark: SparkSession, group: str, tables: Mapping[str, DataFrame], checks: CheckFn, root: str
) -> tuple[StagedGroup, list[Row]]:
    staged = stage_group(tables, group, list(tables), root)
    report = checks(staged.tables()).collect()
    return staged, [r for r in report if r["violations"]]


def _failure(failed: list[Row]) -> str:
    return "failed: " + "; ".join(f"{r['check']} {r['table']}.{r['column']}={r['violations']}" for r in failed)


def _report(staged: StagedGroup, failed: list[Row], commit: bool = True) -> DataFrame:
    if failed:
        status = _failure(failed)
    else:
        status = "published"
        if commit:
            staged.commit()
    return staged.manifest().select("group_name", "table_name", "rows", F.lit(status).alias("status"))


def counter_table(df: DataFrame, entity: str, id_col: str, slug: Column) -> DataFrame:
    """One zero counter per row of ``df``, for the serving layer."""
    named = df.select(id_col, slug.alias(f"{entity}_slug")).distinct()
    return with_defaults(named, [id_col, f"{entity}_slug"], {f"{entity}_counts": (0, "int")})


def profile_tables(data: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    hub = P.hub_frame(data["candidate"], data["elected"])
    extra = P.extra_data_frame(hub, data["education"], data["judgment"], data["asset"])
    vacancy = flag_in_list(hub.select("hoja_vida_id", "org_politica_nombre"), "org_politica_nombre", P.VACANCY_PARTIES, "vacancia")
    flags = vacancy.drop("org_politica_nombre").join(experience_flags_frame(hub, data["experience"]), "hoja_vida_id")
    ext = data["external_record"].join(hub.select("hoja_vida_id"), "hoja_vida_id", "left_semi")
    people = hub.withColumnRenamed("hoja_vida_id", "cv_id")
    return {
        "congressperson": hub,
        "candidacy": P.merged_frame(data["candidate"]),
        "extra_data": extra.join(flags, "hoja_vida_id"),
        **{child: P.hub_children(data[child], hub) for child in ("education", "judgment", "asset")},
        "data_ec": P.clean_external(ext),
        "data_ec_quarantine": P.external_quarantine(ext),
        "dirty_lists": P.dirty_lists_frame(hub, data["judgment"], data["external_record"]),
        "affiliation": P.party_history_frame(hub, data["affiliation"]),
        "location": P.district_frame(data["district"], hub),
        "congressperson_counter": counter_table(people, "congressperson", "cv_id", F.col("person_slug")),
        "parliamentary_group_counter": counter_table(
            data["parliamentary_group"], "parliamentary_group", "parliamentary_group_id", F.col("parliamentary_group_slug")),
        "location_counter": counter_table(data["district"], "location", "ubigeo", slugify(F.col("location_name"))),
    }


def profile_checks(t: Mapping[str, DataFrame]) -> DataFrame:
    hub = t["congressperson"]
    return union_reports([
        check_unique(hub, "congressperson", ["hoja_vida_id"]),
        check_unique(t["location"], "location", ["ubigeo"]),
        check_foreign_key(t["extra_data"], "extra_data", "hoja_vida_id", hub, "hoja_vida_id"),
        check_foreign_key(t["data_ec"], "data_ec", "hoja_vida_id", hub, "hoja_vida_id"),
        check_foreign_key(t["affiliation"], "affiliation", "dni", hub, "id_dni"),
        *[check_foreign_key(t[child], child, "hoja_vida_id", hub, "hoja_vida_id") for child in ("education", "judgment", "asset")],
        check_foreign_key(t["congressperson_counter"], "congressperson_counter", "cv_id", hub, "hoja_vida_id"),
        check_foreign_key(t["location_counter"], "location_counter", "ubigeo", t["location"], "ubigeo"),
    ])


PROFILE_SOURCES = ["candidate", "elected", "education", "judgment", "asset", "external_record", "affiliation", "district", "experience", "parliamentary_group"]
WORKBOOK_LISTS = ["legislature", "bill_label", "parliamentary_group"]
BILL_SOURCES = ["bill", "bill_tracking", "roll_call_mark", "candidate", "elected", *WORKBOOK_LISTS]
SESSION_SOURCES = ["roll_call", "roll_call_mark", "candidate", "elected", "legislature", "parliamentary_group"]


def _target(spark: SparkSession) -> str:
    return f"{warehouse_dir(spark)}/published"


def build_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and publish the profile group."""
    data = read_tables(spark, root, PROFILE_SOURCES)
    staged, failed = _stage_and_check(spark, "profiles", profile_tables(data), profile_checks, _target(spark))
    return _report(staged, failed)


def bill_tables(data: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    bill, tracking = data["bill"], data["bill_tracking"]
    hub = P.hub_frame(data["candidate"], data["elected"])
    known = bill.select(F.col("id").alias("bill_id"))
    steps = B.committees_frame(keep_matching(tracking, known, "bill_id", keep_null_keys=False))
    labels = data["bill_label"]
    b = with_reference_ids(bill, data["legislature"], labels, data["parliamentary_group"])
    b = b.withColumns({
        "legislature_slug": slugify(F.col("legislature")), "parliamentary_group": fix_group_code(F.trim("parliamentary_group")),
        "presentation_date": parse_date(F.col("presentation_date")),
    }).drop("authors", "grouped_with")
    tr = steps
    for name, kind in (("committee", "committee"), ("status", "bill_status")):
        listed = labels.filter(F.col("bill_label_list") == kind)
        tr = resolve_ids(tr, listed, f"{name}_slug", "bill_label_slug", "bill_label_id", f"{name}_id")
    tr = tr.withColumn("date", parse_date(F.col("date"), dmy=False))
    authors = B.authorship_frame(bill)
    resolved = resolve_labels(authors.select("congressperson"), hub).select("congressperson", F.col("hoja_vida_id").alias("congressperson_id"))
    authors = authors.join(resolved, "congressperson", "left")
    return {
        "bill": b,
        "tracking": tr,
        # steps of unknown bills, for the curators to look into
        "tracking_quarantine": tracking.join(known, "bill_id", "left_anti"),
        "authorship": authors,
        "grouped_initiative": B.grouped_links_frame(bill),
        # bills whose group code no mark knows, which keep the group from being published
        "unknown_group_code": B.bill_group_codes_frame(bill, data["roll_call_mark"]),
    }


def bill_checks(t: Mapping[str, DataFrame]) -> DataFrame:
    bill = t["bill"]
    unknown_group = bill.filter(F.col("parliamentary_group").isNotNull() & F.col("parliamentary_group_id").isNull())
    return union_reports([
        check_unique(bill, "bill", ["id"]),
        check_not_null(bill, "bill", ["legislature_id"]),
        check_resolved(bill.withColumn("last_committee", F.nullif("last_committee", F.lit(""))), "bill", "last_committee_id", "last_committee"),
        check_resolved(unknown_group, "bill", "parliamentary_group_id", "parliamentary_group"),
        check_empty(t["unknown_group_code"], "bill", "known_code", "parliamentary_group"),
        check_foreign_key(t["tracking"], "tracking", "bill_id", bill, "id"),
        check_foreign_key(t["authorship"], "authorship", "bill_id", bill, "id"),
        check_foreign_key(t["grouped_initiative"], "grouped_initiative", "bill_id", bill, "id"),
        check_foreign_key(t["grouped_initiative"], "grouped_initiative", "grouped_initiative", bill, "id"),
    ])


def build_bills(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and publish the bill group."""
    data = read_tables(spark, root, BILL_SOURCES)
    staged, failed = _stage_and_check(spark, "bills", bill_tables(data), bill_checks, _target(spark))
    return _report(staged, failed)


def session_tables(data: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables of the session group. The marks, by far the largest input, are
    linked once and written to the working table session_mark, from which all
    tables of marks and of their counts are then made."""
    rc, marks = data["roll_call"], data["roll_call_mark"]
    hub = P.hub_frame(data["candidate"], data["elected"])
    headers = S.headers_frame(rc)
    ids = S.roll_call_ids_frame(rc)
    headers = headers.join(ids, ["date", "time"])
    plenary = with_plenary_legislature(S.plenary_frame(rc), data["legislature"])
    plenary = plenary.withColumn("id", stable_uuid("plenary_session", F.col("date")))
    headers = relate_by_keys(headers, plenary, "plenary_session", ["date"])
    raw = F.struct("date", "time", "parliamentary_group").alias("raw")
    linked = S.linked_marks_frame(S.flag_repeats(marks), rc, keep=[raw, "repeated"])
    members = resolve_labels(marks.select("congressperson"), hub)
    members = members.select("congressperson", F.col("hoja_vida_id").alias("congressperson_id"), F.col("method").alias("congressperson_match"))
    linked = linked.join(F.broadcast(members), "congressperson", "left")
    linked = linked.withColumn("parliamentary_group", fix_group_code(F.col("parliamentary_group")))
    linked = with_group_id(relate_by_keys(linked, ids, "roll_call", ["date", "time"]), data["parliamentary_group"], F.col("parliamentary_group"))
    linked = publish_table(linked, "session_mark")
    marks = linked.select("raw.*", "kind", "congressperson", "result", "ingested_at", "repeated")
    linked = linked.drop("raw", "repeated")
    results = relate_by_keys(group_results_frame(marks, data["parliamentary_group"]), ids, "roll_call", ["date", "time"])
    shares = relate_by_keys(S.group_shares_frame(marks), ids, "roll_call", ["date", "time"])
    means = S.mean_of_shares(shares, "parliamentary_group", ["present", "absent", "license", "other"], "total")
    return {
        "plenary_session": plenary,
        "attendance_result": headers.filter(F.col("kind") == S.ATTENDANCE),
        "voting_result": headers.filter(F.col("kind") == S.VOTE),
        "attendance_congressperson": linked.filter(F.col("kind") == S.ATTENDANCE),
        "voting_congressperson": linked.filter(F.col("kind") == S.VOTE),
        "attendance_parliamentary_group": with_group_id(shares, data["parliamentary_group"], F.col("parliamentary_group")),
        "voting_parliamentary_group": results,
        "attendance_congressperson_metrics": S.member_attendance_metrics(marks),
        "attendance_parliamentary_group_metrics": means,
    }


def session_checks(t: Mapping[str, DataFrame]) -> DataFrame:
    marks = t["attendance_congressperson"].unionByName(t["voting_congressperson"])
    headers = t["attendance_result"].unionByName(t["voting_result"])
    return union_reports([
        check_unique(headers, "roll_call", ["id"]),
        check_unique(t["plenary_session"], "plenary_session", ["id"]),
        # a label that only resembles a member's name must be settled first
        check_resolved(marks.withColumn("exact", F.nullif("congressperson_match", F.lit("tokens"))), "congressperson", "exact", "congressperson"),
        check_not_null(marks, "congressperson", ["roll_call_id"]),
        check_resolved(t["voting_parliamentary_group"], "voting_parliamentary_group", "parliamentary_group_id", "parliamentary_group"),
    ])


def build_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and publish the session group; it is not published while any
    mark names a member by another name than that of an elected candidacy."""
    data = read_tables(spark, root, SESSION_SOURCES)
    staged, failed = _stage_and_check(spark, "sessions", session_tables(data), session_checks, _target(spark))
    return _report(staged, failed)


def workbook_tables(data: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], CheckFn]:
    """The lists that curators keep, and the check of their keys."""
    keys = {"legislature": "legislature_id", "bill_label": "bill_label_id", "parliamentary_group": "parliamentary_group_id"}
    return {n: data[n] for n in keys}, lambda t: union_reports([check_unique(t[n], n, [key]) for n, key in keys.items()])


def broken_keys(spark: SparkSession, root: str) -> list[Row]:
    """Primary and foreign keys that the raw tables violate."""
    return quality_report(spark, root).filter(F.col("check").isin("primary_key", "foreign_key") & (F.col("violations") > 0)).collect()


GROUPS = ("profiles", "workbook", "bills", "sessions")


def refresh_all(spark: SparkSession, root: str, workbook: str | None = None) -> DataFrame:
    """Nightly refresh of all published tables.

    The raw tables are checked first; while any of their keys is broken, nothing
    is built. Then profiles, workbook lists, bills and sessions are staged and
    checked, and committed only when every group passed; otherwise the previous
    versions stay current. ``workbook`` names a folder with the exported tabs of
    the curators' workbook; its enabled tabs, the glossary among them, are then
    published in place of the lists in ``root``.
    """
    broken = broken_keys(spark, root)
    if broken:
        return spark.createDataFrame([(g, None, None, _failure(broken)) for g in GROUPS], REPORT_SCHEMA)
    data = read_tables(spark, root, sorted({*PROFILE_SOURCES, *BILL_SOURCES, *SESSION_SOURCES}))
    target = _target(spark)
    lists, list_checks = workbook_tables(data)
    if workbook is not None:
        lists, report = load_workbook(spark, workbook, markdown=True)
        list_checks = lambda _: report
    runs = [
        _stage_and_check(spark, "profiles", profile_tables(data), profile_checks, target),
        _stage_and_check(spark, "workbook", lists, list_checks, target),
        _stage_and_check(spark, "bills", bill_tables(data), bill_checks, target),
        _stage_and_check(spark, "sessions", session_tables(data), session_checks, target),
    ]
    all_ok = not any(failed for _, failed in runs)
    reports = []
    for staged, failed in runs:
        rep = _report(staged, failed, commit=all_ok)
        if not all_ok and not failed:
            rep = rep.withColumn("status", F.lit("held: another group failed"))
        reports.append(rep)
    return union_reports(reports)

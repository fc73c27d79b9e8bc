"""Public summaries that bring several areas together: one record per elected
person, and one activity report per legislature."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.functions.text import slugify
from curul.operators.filters import flag_in_list, override_by_key
from curul.operators.joins import resolve_ids
from curul.plans import duckdb_sql as q
from curul.plans.bills import APPROVAL_STATES, AUTHOR_PRODUCTIVITY_SQL, LEGISLATURE_PATCHES, approvals_frame, productivity_frame
from curul.plans.loading import experience_flags_frame
from curul.plans.profiles import CONGRESSPERSON_HUB_SQL, PROFILE_EXTRA_DATA_SQL, VACANCY_FLAG_SQL, VACANCY_PARTIES, extra_data_frame, hub_frame
from curul.plans.sessions import ATTENDANCE, ATTENDANCE_METRICS_BY_MEMBER_SQL, VOTE, counts_by_roll_call, headers_frame, member_attendance_metrics
from curul.plans.voting import MEMBER_GROUP_LOYALTY_SQL, loyalty_frame
from curul.sinks.tables import publish_table
from curul.sources.parquet import read_tables

PERSON_SOURCES = ["candidate", "elected", "experience", "education", "judgment", "asset", "roll_call_mark", "bill"]
LEGISLATURE_SOURCES = ["roll_call", "roll_call_mark", "bill", "bill_tracking", "legislature"]


def _or_zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


def scorecard_frame(t: Mapping[str, DataFrame]) -> DataFrame:
    """One row per hub person. Attendance, votes and bills belong to a person by
    an equal slug; people who share a slug share its figures."""
    hub = hub_frame(t["candidate"], t["elected"])
    people = flag_in_list(hub.select("hoja_vida_id", "person_slug", "org_politica_nombre"), "org_politica_nombre", VACANCY_PARTIES, "vacancia")
    people = people.join(experience_flags_frame(hub, t["experience"]), "hoja_vida_id", "left")
    people = people.join(extra_data_frame(hub, t["education"], t["judgment"], t["asset"]), "hoja_vida_id", "left")
    attendance = member_attendance_metrics(t["roll_call_mark"]).withColumnRenamed("count", "roll_calls")
    for figures in (attendance, loyalty_frame(t["roll_call_mark"]), productivity_frame(t["bill"])):
        people = people.join(figures.withColumnRenamed("congressperson_slug", "person_slug"), "person_slug", "left")
    return people.select(
        "hoja_vida_id", "person_slug", "org_politica_nombre", "experiencia_publica", "experiencia_privada", "vacancia", "educacion_maxima",
        "sentencias_ec_penal_cnt", "sentencias_ec_civil_cnt", "bienes_muebles_total", "bienes_inmuebles_total",
        _or_zero("roll_calls"), "present_percentage", _or_zero("votes"), "loyalty", _or_zero("lead_bills"), _or_zero("cosponsored_bills"),
    )


def member_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Public record of every elected person, published as member_scorecard."""
    return publish_table(scorecard_frame(read_tables(spark, root, PERSON_SOURCES)), "member_scorecard")


def legislature_frame(t: Mapping[str, DataFrame]) -> DataFrame:
    """Plenary activity and bills per legislature, labels compared by slug."""
    slug = F.nullif(slugify(F.col("legislature")), F.lit("")).alias("legislature_slug")
    calls = headers_frame(t["roll_call"]).select(slug, "date", "time", "kind", "yes", "quorum").filter("legislature_slug IS NOT NULL")
    marks = counts_by_roll_call(t["roll_call_mark"], {"present": F.count_if(F.col("result") == "PRE")}, ATTENDANCE)
    vote = F.col("kind") == VOTE
    sessions = calls.join(marks, ["date", "time"], "left").groupBy("legislature_slug").agg(
        F.count_distinct("date").alias("plenary_days"), F.count_if(F.col("kind") == ATTENDANCE).alias("attendance_calls"),
        F.count_if(vote).alias("votes"), F.count_if(vote & (F.col("yes") >= F.col("quorum"))).alias("approved_votes"),
        (F.sum("present") / F.sum("rows") * 100).alias("present_percentage"),
    )
    bills = override_by_key(t["bill"].select("id", "legislature"), "id", LEGISLATURE_PATCHES).select("id", slug)
    bills = bills.filter("legislature_slug IS NOT NULL").join(approvals_frame(t["bill_tracking"]), "id", "left")
    bills = bills.groupBy("legislature_slug").agg(F.count(F.lit(1)).alias("bills"), F.count("approved_on").alias("approved_bills"))
    report = sessions.join(bills, "legislature_slug", "full")
    listed = t["legislature"].select(F.col("legislature_slug").alias("listed"), "legislature_id")
    report = resolve_ids(report, listed, "legislature_slug", "listed", "legislature_id", "legislature_id")
    return report.select(
        "legislature_slug", "legislature_id", *map(_or_zero, ["plenary_days", "attendance_calls", "votes", "approved_votes"]),
        "present_percentage", _or_zero("bills"), _or_zero("approved_bills"),
    )


def legislature_report(spark: SparkSession, root: str) -> DataFrame:
    """Activity report of every legislature with a roll call or a bill."""
    return legislature_frame(read_tables(spark, root, LEGISLATURE_SOURCES))


# Reference SQL (DuckDB) for the queries above, used by the tests.

MEMBER_SCORECARD_SQL = f"""
WITH h AS ({CONGRESSPERSON_HUB_SQL}), x AS ({PROFILE_EXTRA_DATA_SQL}), v AS ({VACANCY_FLAG_SQL}),
a AS ({ATTENDANCE_METRICS_BY_MEMBER_SQL}), l AS ({MEMBER_GROUP_LOYALTY_SQL}), b AS ({AUTHOR_PRODUCTIVITY_SQL})
SELECT h.hoja_vida_id, h.person_slug, h.org_politica_nombre,
  (EXISTS (SELECT 1 FROM experience e WHERE e.hoja_vida_id = h.hoja_vida_id AND e.experiencia_publica = 1))::SMALLINT AS experiencia_publica,
  (EXISTS (SELECT 1 FROM experience e WHERE e.hoja_vida_id = h.hoja_vida_id AND e.experiencia_privada = 1))::SMALLINT AS experiencia_privada,
  v.vacancia, x.educacion_maxima, x.sentencias_ec_penal_cnt, x.sentencias_ec_civil_cnt, x.bienes_muebles_total, x.bienes_inmuebles_total,
  coalesce(a.count, 0) AS roll_calls, a.present_percentage, coalesce(l.votes, 0) AS votes, l.loyalty,
  coalesce(b.lead_bills, 0) AS lead_bills, coalesce(b.cosponsored_bills, 0) AS cosponsored_bills
FROM h LEFT JOIN x USING (hoja_vida_id) LEFT JOIN v USING (hoja_vida_id)
LEFT JOIN a ON a.congressperson_slug = h.person_slug LEFT JOIN l ON l.congressperson_slug = h.person_slug
LEFT JOIN b ON b.congressperson_slug = h.person_slug
"""

_PATCHED = " ".join(f"WHEN '{b}' THEN '{p['legislature']}'" for b, p in LEGISLATURE_PATCHES.items())

LEGISLATURE_REPORT_SQL = f"""
WITH {q.HEADERS_CTE.strip()},
c AS (SELECT nullif({q.slug('legislature')}, '') AS s, * FROM headers),
m AS (
  SELECT {q.any_date('date')} AS date, {q.clock('time')} AS time, result
  FROM (SELECT DISTINCT * FROM roll_call_mark WHERE kind = 'ASISTENCIA')
),
p AS (SELECT s, 100.0 * count(*) FILTER (WHERE result = 'PRE') / count(*) AS present FROM c JOIN m USING (date, time) GROUP BY s),
r AS (
  SELECT s, count(DISTINCT date) AS days, count(*) FILTER (WHERE kind = 'ASISTENCIA') AS calls, count(*) FILTER (WHERE kind = 'VOTACION') AS votes,
    count(*) FILTER (WHERE kind = 'VOTACION' AND yes >= quorum) AS approved FROM c GROUP BY s
),
ok AS (
  SELECT DISTINCT bill_id FROM bill_tracking
  WHERE upper(trim(status)) IN ({', '.join(f"'{s}'" for s in APPROVAL_STATES)}) AND {q.iso_date('date')} IS NOT NULL
),
b AS (
  SELECT nullif({q.slug(f"CASE id {_PATCHED} ELSE legislature END")}, '') AS s, count(*) AS bills,
    count(*) FILTER (WHERE id IN (SELECT bill_id FROM ok WHERE bill_id IS NOT NULL)) AS approved_bills FROM bill GROUP BY 1
),
k AS (SELECT s FROM r UNION SELECT s FROM b)
SELECT k.s AS legislature_slug, (SELECT min(legislature_id) FROM legislature l WHERE l.legislature_slug = k.s) AS legislature_id,
  coalesce(days, 0) AS plenary_days, coalesce(calls, 0) AS attendance_calls, coalesce(votes, 0) AS votes, coalesce(approved, 0) AS approved_votes,
  present AS present_percentage, coalesce(bills, 0) AS bills, coalesce(approved_bills, 0) AS approved_bills
FROM k LEFT JOIN r USING (s) LEFT JOIN p USING (s) LEFT JOIN b USING (s) WHERE k.s IS NOT NULL
"""

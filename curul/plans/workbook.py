"""Linking bills, plenary days and group votes to the lists that curators keep
in the workbook: legislatures, committees, bill statuses and parliamentary groups.

A label fits a list entry when their slugs are equal; a group fits by its code,
after legacy codes are fixed. Where several entries fit, the smallest id counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.functions.parse import fix_group_code
from curul.functions.text import slugify
from curul.operators.filters import override_by_key
from curul.operators.joins import resolve_ids, resolve_ids_where
from curul.plans import duckdb_sql as q
from curul.plans.bills import LEGISLATURE_PATCHES
from curul.plans.sessions import VOTE, distinct_marks, plenary_frame, with_roll_call_key
from curul.sinks.tables import publish_table
from curul.sources.parquet import read_table, read_tables


def _entry(label: Column) -> Column:
    return F.nullif(slugify(label), F.lit(""))


def with_group_id(df: DataFrame, groups: DataFrame, code: Column) -> DataFrame:
    """Add ``parliamentary_group_id`` by the fixed group code ``code``."""
    keyed = df.withColumn("__code", F.nullif(code, F.lit("")))
    return resolve_ids(
        keyed, groups, "__code", "parliamentary_group_code", "parliamentary_group_id", "parliamentary_group_id"
    ).drop("__code")


def with_reference_ids(bill: DataFrame, legislature: DataFrame, labels: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the workbook ids of each bill's legislature, last committee, last
    status and parliamentary group; NULL where the list has no such entry."""
    out = override_by_key(bill, "id", LEGISLATURE_PATCHES).drop("patched")
    for source, kind in (("last_committee", "committee"), ("last_status", "bill_status")):
        listed = labels.filter(F.col("bill_label_list") == kind)
        keyed = out.withColumn("__slug", _entry(F.col(source)))
        out = resolve_ids(keyed, listed, "__slug", "bill_label_slug", "bill_label_id", f"{source}_id")
    out = out.withColumn("__slug", _entry(F.col("legislature")))
    out = resolve_ids(out, legislature, "__slug", "legislature_slug", "legislature_id", "legislature_id").drop("__slug")
    return with_group_id(out, groups, fix_group_code(F.trim("parliamentary_group")))


def bill_reference_ids(spark: SparkSession, root: str) -> DataFrame:
    """Workbook ids of every bill, published with the bill as bill_reference."""
    t = read_tables(spark, root, ["bill", "legislature", "bill_label", "parliamentary_group"])
    bills = publish_table(with_reference_ids(t["bill"], t["legislature"], t["bill_label"], t["parliamentary_group"]), "bill_reference")
    return bills.select("id", "legislature_id", "last_committee_id", "last_status_id", "parliamentary_group_id")


def with_plenary_legislature(plenary: DataFrame, legislature: DataFrame) -> DataFrame:
    """Add ``legislature_id`` to plenary days of the current period (those that
    have a legislature slug); the year in the label counts."""
    current = F.col("legislature_slug").isNotNull()
    listed = legislature.select(F.col("legislature_slug").alias("__listed"), "legislature_id")
    return resolve_ids_where(plenary, listed, _entry(F.col("legislature")), "__listed", "legislature_id", "legislature_id", current)


def plenary_legislature_ids(spark: SparkSession, root: str) -> DataFrame:
    """Legislature of every plenary day, published with the day as plenary_session."""
    plenary = with_plenary_legislature(plenary_frame(read_table(spark, root, "roll_call")), read_table(spark, root, "legislature"))
    return publish_table(plenary, "plenary_session").select("date", "legislature", "legislature_id")


def group_results_frame(marks: DataFrame, groups: DataFrame) -> DataFrame:
    """How each parliamentary group voted in every vote; marks without a group
    are a group of their own."""
    rows = with_roll_call_key(distinct_marks(marks, VOTE)).filter(F.col("nd").isNotNull() & F.col("nt").isNotNull())
    count = lambda *results: F.count_if(F.coalesce(F.col("result").isin(*results), F.lit(False)))
    counted = rows.groupBy(
        F.col("nd").alias("date"), F.col("nt").alias("time"), fix_group_code(F.col("parliamentary_group")).alias("parliamentary_group")
    ).agg(
        count("SI").alias("yes"), count("NO").alias("no"), count("ABST").alias("abstention"), count("AUS").alias("absent"),
        count("LE", "LO", "LP").alias("license"), F.count(F.lit(1)).alias("total"),
    )
    return with_group_id(counted, groups, F.col("parliamentary_group")).select(
        "date", "time", "parliamentary_group", "parliamentary_group_id", "yes", "no", "abstention", "absent", "license", "total"
    )


def vote_group_results(spark: SparkSession, root: str) -> DataFrame:
    """Results per vote and group, published as voting_parliamentary_group."""
    frame = group_results_frame(read_table(spark, root, "roll_call_mark"), read_table(spark, root, "parliamentary_group"))
    return publish_table(frame, "voting_parliamentary_group")


def workbook_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Labels in use that the workbook lists lack, with their number of uses and an example."""
    names = ["bill", "bill_tracking", "roll_call", "roll_call_mark", "legislature", "bill_label", "parliamentary_group"]
    t = read_tables(spark, root, names)
    bill, steps = t["bill"], t["bill_tracking"]
    used = {
        "committee": [steps.select(F.explode(F.split("committee", ";")).alias("label")), bill.select("last_committee")],
        "bill_status": [steps.select("status"), bill.select("last_status")],
        "legislature": [bill.select("legislature"), t["roll_call"].select("legislature")],
        "parliamentary_group": [bill.select("parliamentary_group"), t["roll_call_mark"].select("parliamentary_group")],
    }
    labels = None
    for name, sources in used.items():
        for source in sources:
            counted = source.toDF("label").groupBy("label").agg(F.count(F.lit(1)).alias("n")).withColumn("list_name", F.lit(name))
            labels = counted if labels is None else labels.unionByName(counted)
    code = fix_group_code(F.trim("label"))
    entry = F.when(F.col("list_name") == "parliamentary_group", code).otherwise(slugify(F.col("label")))
    entries = labels.withColumn("entry", entry).filter("entry <> ''").groupBy("list_name", "entry").agg(
        F.sum("n").alias("uses"), F.min("label").alias("example")
    )
    listed = t["bill_label"].select(F.col("bill_label_list").alias("list_name"), F.col("bill_label_slug").alias("entry"))
    for name, column in (("legislature", "legislature_slug"), ("parliamentary_group", "parliamentary_group_code")):
        listed = listed.unionByName(t[name].select(F.lit(name).alias("list_name"), F.col(column).alias("entry")))
    return entries.join(listed, ["list_name", "entry"], "left_anti")


# Reference SQL (DuckDB) for the queries above, used by the tests.

_GROUP_ID = "(SELECT min(parliamentary_group_id) FROM parliamentary_group p WHERE p.parliamentary_group_code = {code})"
_LABEL_ID = "(SELECT min(bill_label_id) FROM bill_label l WHERE l.bill_label_list = '{kind}' AND l.bill_label_slug = nullif({slug}, ''))"
_PATCHED = ", ".join(f"'{b}'" for b in LEGISLATURE_PATCHES)

BILL_REFERENCE_IDS_SQL = f"""
WITH b AS (
  SELECT *, {q.slug(f"CASE WHEN id IN ({_PATCHED}) THEN 'Primera Legislatura Ordinaria 2022' ELSE legislature END")} AS ls,
    {q.slug('last_committee')} AS cs, {q.slug('last_status')} AS ss, {q.fixed_group("trim(parliamentary_group)")} AS code
  FROM bill
)
SELECT id, (SELECT min(legislature_id) FROM legislature l WHERE l.legislature_slug = nullif(b.ls, '')) AS legislature_id,
  {_LABEL_ID.format(kind='committee', slug='b.cs')} AS last_committee_id,
  {_LABEL_ID.format(kind='bill_status', slug='b.ss')} AS last_status_id,
  {_GROUP_ID.format(code="nullif(b.code, '')")} AS parliamentary_group_id
FROM b
"""

VOTE_GROUP_RESULTS_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM roll_call_mark WHERE kind = 'VOTACION'),
k AS (SELECT {q.any_date('date')} AS d, {q.clock('time')} AS t, {q.fixed_group('parliamentary_group')} AS g, result FROM m),
c AS (
  SELECT d AS date, t AS time, g AS parliamentary_group, count(*) FILTER (WHERE result = 'SI') AS yes,
    count(*) FILTER (WHERE result = 'NO') AS no, count(*) FILTER (WHERE result = 'ABST') AS abstention,
    count(*) FILTER (WHERE result = 'AUS') AS absent, count(*) FILTER (WHERE result IN ('LE', 'LO', 'LP')) AS license, count(*) AS total
  FROM k WHERE d IS NOT NULL AND t IS NOT NULL GROUP BY d, t, g
)
SELECT *, {_GROUP_ID.format(code='c.parliamentary_group')} AS parliamentary_group_id FROM c
"""

WORKBOOK_GAPS_SQL = f"""
WITH used AS (
  SELECT 'committee' AS list_name, unnest(string_split(committee, ';')) AS label FROM bill_tracking
  UNION ALL SELECT 'committee', last_committee FROM bill
  UNION ALL SELECT 'bill_status', status FROM bill_tracking UNION ALL SELECT 'bill_status', last_status FROM bill
  UNION ALL SELECT 'legislature', legislature FROM bill UNION ALL SELECT 'legislature', legislature FROM roll_call
  UNION ALL SELECT 'parliamentary_group', parliamentary_group FROM bill
  UNION ALL SELECT 'parliamentary_group', parliamentary_group FROM roll_call_mark
), e AS (
  SELECT list_name, label,
    CASE WHEN list_name = 'parliamentary_group' THEN {q.fixed_group('trim(label)')} ELSE {q.slug('label')} END AS entry FROM used
), listed AS (
  SELECT bill_label_list AS list_name, bill_label_slug AS entry FROM bill_label
  UNION ALL SELECT 'legislature', legislature_slug FROM legislature
  UNION ALL SELECT 'parliamentary_group', parliamentary_group_code FROM parliamentary_group
)
SELECT list_name, entry, count(*) AS uses, min(label) AS example FROM e
WHERE entry <> '' AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.list_name = e.list_name AND l.entry = e.entry)
GROUP BY list_name, entry
"""

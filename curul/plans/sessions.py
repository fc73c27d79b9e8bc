"""Roll calls: clean headers, member marks, attendance metrics.

Raw roll-call headers repeat and disagree; member marks repeat, spell the
same member several ways and carry legacy group codes. These jobs normalise
the roll-call key (typed date, padded time), resolve members to slugs and
compute the attendance tables of the serving layer.

Scale notes. Marks are the large table. Every job deduplicates them with one
hash aggregate over all columns (partial aggregation first, so repeated rows
collapse before the shuffle), then aggregates per raw label and only then
computes the member slug on the few per-label rows: the regular-expression
work runs once per distinct label instead of once per mark, and the shuffle
by member moves only partial counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curul.functions.parse import fix_group_code, normalise_time, parse_date
from curul.functions.text import trim_suffix_chars
from curul.functions.text import label_slug, slugify
from curul.operators.aggregates import ATTENDANCE_CODES, mean_of_shares, row_shares, status_metrics_from_counts
from curul.operators.checks import check_unique, enforce
from curul.operators.filters import cast_columns, stable_uuid
from curul.plans import duckdb_sql as q
from curul.plans.profiles import HUB_CTE as _HUB_CTE
from curul.sinks.tables import publish_table
from curul.sources.parquet import read_table

ATTENDANCE = "ASISTENCIA"
VOTE = "VOTACION"
CURRENT_PERIOD = "Congreso de la República - Periodo Parlamentario 2021 - 2026"
# Characters trimmed from the end of a legislature slug to drop its year suffix.
LEGISLATURE_YEAR_CHARS = "-0123456"

# Columns that pick the header of a roll call among disagreeing repeats, in order.
HEADER_ORDER = [
    "subject", "president", "tags", "yes", "no", "abstention", "quorum",
    "kind", "legislature", "annual_period", "parliamentary_period",
]
MARK_COLUMNS = ["date", "time", "kind", "congressperson", "parliamentary_group", "result", "ingested_at"]


def valid_slug(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def per_label_valid(slug: Column, rows: Column) -> Column:
    """Filter for rows aggregated per raw label: the label's slug is valid.

    The test also reads the aggregate ``rows`` column, as one expression, so
    the optimiser cannot push it below the per-label aggregate (a predicate on
    grouping columns alone would be pushed down to the scan, running the slug
    regular expressions once per mark instead of once per distinct label)."""
    return F.coalesce(F.when(rows > 0, valid_slug(slug)), F.lit(False))


def label_slugs(labelled: DataFrame, label: str = "congressperson") -> DataFrame:
    """Distinct labels of ``labelled`` with their member slug, invalid slugs
    dropped; computed once per label."""
    per = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("__rows"))
    slugged = per.withColumn("slug", label_slug(F.col(label)))
    return slugged.filter(per_label_valid(F.col("slug"), F.col("__rows"))).select(label, "slug")


def with_roll_call_key(df: DataFrame) -> DataFrame:
    """Add ``nd`` (typed date) and ``nt`` (padded time), the roll-call key."""
    return df.withColumn("nd", parse_date(F.col("date"))).withColumn("nt", normalise_time(F.col("time")))


def flag_repeats(marks: DataFrame) -> DataFrame:
    """Marks with their roll-call key and ``repeated``, which is false for one of
    several equal rows. The marks of a roll call come together in one sorted
    partition, so joining them by that key moves and sorts them no more."""
    # rows compress better with the columns first that neighbours share
    shared = ["nd", "nt", "date", "time", "kind", "ingested_at", "result", "parliamentary_group"]
    keyed = with_roll_call_key(marks).select(*shared, "congressperson").repartition("nd", "nt")
    equal = Window.partitionBy("nd", "nt", *MARK_COLUMNS).orderBy("nd")
    return keyed.withColumn("repeated", F.row_number().over(equal) > 1)


def distinct_marks(marks: DataFrame, kind: str | None = None) -> DataFrame:
    """Marks of one kind (or all), exact repeats once. Marks that say which of
    them are ``repeated`` need not be compared again."""
    m = marks if kind is None else marks.filter(F.col("kind") == kind)
    if "repeated" in marks.columns:
        return m.filter(~F.col("repeated")).select(*MARK_COLUMNS)
    return m.select(*MARK_COLUMNS).distinct()


def _sort_key(cols: list[str], types: dict[str, str]) -> Column:
    """Struct ordering rows by ``cols`` ascending with NULLs last and no NULL
    fields, so min/max and equality on it are well defined."""
    fields = []
    for c in cols:
        default = F.lit("") if types[c] == "string" else F.lit(0).cast(types[c])
        fields.append(F.col(c).isNull().alias(f"{c}__null"))
        fields.append(F.coalesce(F.col(c), default).alias(c))
    return F.struct(*fields)


def headers_frame(roll_call: DataFrame) -> DataFrame:
    """One clean header per normalised (date, time).

    ``header_rows`` counts distinct raw rows; ``conflicting`` is true when
    they disagree on any column other than the key, and then every column
    comes from the row sorting first by ``HEADER_ORDER`` (NULLs last). One
    hash aggregate with min/max over a sort struct: no window, no sort.
    """
    types = {f.name: f.dataType.simpleString() for f in roll_call.schema}
    rows = with_roll_call_key(roll_call.distinct()).filter(F.col("nd").isNotNull() & F.col("nt").isNotNull())
    key = _sort_key(HEADER_ORDER, types)
    agg = rows.groupBy("nd", "nt").agg(
        F.count(F.lit(1)).alias("header_rows"), F.min(key).alias("lo"), F.max(key).alias("hi")
    )
    picked = [
        F.when(~F.col(f"lo.{c}__null"), F.col(f"lo.{c}")).alias(c)
        for c in ["kind", "parliamentary_period", "annual_period", "legislature", "quorum", "subject",
                  "president", "tags", "yes", "no", "abstention"]
    ]
    return agg.select(
        F.col("nd").alias("date"),
        F.col("nt").alias("time"),
        *picked,
        F.col("header_rows").cast("bigint").alias("header_rows"),
        (F.col("lo") != F.col("hi")).alias("conflicting"),
    )


def roll_call_headers(spark: SparkSession, root: str) -> DataFrame:
    """Clean headers, published as the attendance and vote header tables."""
    headers = headers_frame(read_table(spark, root, "roll_call"))
    att = publish_table(headers.filter(F.col("kind") == ATTENDANCE), "attendance_result")
    vot = publish_table(headers.filter(F.col("kind") == VOTE), "voting_result")
    rest = headers.filter(~F.col("kind").isin(ATTENDANCE, VOTE) | F.col("kind").isNull())
    return att.unionByName(vot).unionByName(rest)


def roll_call_ids_frame(roll_call: DataFrame) -> DataFrame:
    """Deterministic UUID per roll call, from its normalised key only."""
    keys = with_roll_call_key(roll_call.select("date", "time")).filter(
        F.col("nd").isNotNull() & F.col("nt").isNotNull()
    ).select(F.col("nd").alias("date"), F.col("nt").alias("time")).distinct()
    return keys.withColumn("id", stable_uuid("roll_call", F.col("date"), F.col("time")))


def roll_call_ids(spark: SparkSession, root: str) -> DataFrame:
    """Roll-call ids, checked unique and non-NULL before they are returned."""
    ids = roll_call_ids_frame(read_table(spark, root, "roll_call"))
    enforce(check_unique(ids, "roll_call", ["id"], primary=True))
    return ids


def linked_marks_frame(marks: DataFrame, roll_call: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Every mark (repeats kept) with its normalised key and whether a header
    exists for it. The header side is reduced to distinct keys first. Marks may
    come with their key, see ``flag_repeats``; ``keep`` adds columns of theirs."""
    keys = (
        with_roll_call_key(roll_call.select("date", "time"))
        .select(F.col("nd").alias("hd"), F.col("nt").alias("ht"))
        .filter(F.col("hd").isNotNull() & F.col("ht").isNotNull())
        .distinct()
        .withColumn("header_found", F.lit(True))
    )
    m = marks if {"nd", "nt"} <= set(marks.columns) else with_roll_call_key(marks)
    joined = m.join(keys, (F.col("nd") == F.col("hd")) & (F.col("nt") == F.col("ht")), "left")
    return joined.select(
        F.col("nd").alias("date"),
        F.col("nt").alias("time"),
        "kind", "congressperson", "parliamentary_group", "result", "ingested_at",
        F.coalesce(F.col("header_found"), F.lit(False)).alias("header_found"),
        *keep,
    )


def linked_marks(spark: SparkSession, root: str) -> DataFrame:
    """Linked marks, published as the attendance and vote mark tables; marks
    without a header are reported in ``orphan_marks``."""
    linked = linked_marks_frame(read_table(spark, root, "roll_call_mark"), read_table(spark, root, "roll_call"))
    att = publish_table(linked.filter(F.col("kind") == ATTENDANCE), "attendance_congressperson")
    vot = publish_table(linked.filter(F.col("kind") == VOTE), "voting_congressperson")
    rest = linked.filter(~F.col("kind").isin(ATTENDANCE, VOTE))
    out = att.unionByName(vot).unionByName(rest)
    publish_table(out.filter(~F.col("header_found")), "orphan_marks")
    return out


def group_code_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Marks per raw group code with the code it maps to."""
    marks = read_table(spark, root, "roll_call_mark")
    counts = marks.groupBy(F.col("parliamentary_group").alias("raw_code")).agg(F.count(F.lit(1)).alias("marks"))
    return counts.select("raw_code", fix_group_code(F.col("raw_code")).alias("fixed_code"), "marks")


def member_attendance_metrics(marks: DataFrame) -> DataFrame:
    """Attendance counts and percentages per member slug (exact repeats once)."""
    att = distinct_marks(marks, ATTENDANCE)
    s = F.col("result")
    per_label = att.groupBy("congressperson").agg(
        F.count(F.lit(1)).alias("count"), *[F.count_if(s == code).alias(n) for n, code in ATTENDANCE_CODES.items()]
    )
    slugged = per_label.withColumn("congressperson_slug", label_slug(F.col("congressperson")))
    per_member = (
        slugged.filter(per_label_valid(F.col("congressperson_slug"), F.col("count")))
        .groupBy("congressperson_slug")
        .agg(F.sum("count").alias("count"), *[F.sum(n).alias(n) for n in ATTENDANCE_CODES])
    )
    return status_metrics_from_counts(per_member, "congressperson_slug")


def attendance_metrics_by_member(spark: SparkSession, root: str) -> DataFrame:
    """Per-member attendance metrics, published as attendance_congressperson_metrics."""
    metrics = member_attendance_metrics(read_table(spark, root, "roll_call_mark"))
    return publish_table(metrics, "attendance_congressperson_metrics")


def counts_by_roll_call(
    marks: DataFrame, counts: dict[str, Column], kind: str | None = None, by_group: bool = False
) -> DataFrame:
    """Per normalised roll call (and fixed group code): the number of
    distinct marks and the ``counts`` aggregates, as ``date, time
    [, parliamentary_group], rows, <counts>``.

    Marks are first counted per raw (date, time, group) text, and only those
    few aggregated keys are parsed and normalised, then summed again. The
    key test reads the row count, so the optimiser keeps it above the first
    aggregate instead of parsing every mark."""
    keys = ["date", "time"] + (["parliamentary_group"] if by_group else [])
    raw = distinct_marks(marks, kind).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in counts.items()]
    )
    normalised = raw.select(
        parse_date(F.col("date")).alias("date"),
        normalise_time(F.col("time")).alias("time"),
        *([fix_group_code(F.col("parliamentary_group")).alias("parliamentary_group")] if by_group else []),
        "rows", *counts,
    )
    readable = F.coalesce(
        F.when(F.col("rows") > 0, F.col("date").isNotNull() & F.col("time").isNotNull()), F.lit(False)
    )
    return normalised.filter(readable).groupBy(*keys).agg(
        F.sum("rows").alias("rows"), *[F.sum(n).alias(n) for n in counts]
    )


def group_shares_frame(marks: DataFrame) -> DataFrame:
    """Per attendance roll call and fixed group code: counts and shares."""
    s = F.col("result")
    counts = counts_by_roll_call(
        marks,
        {
            "present": F.count_if(s == "PRE"),
            "absent": F.count_if(s == "AUS"),
            "license": F.count_if(s.isin("LE", "LO", "LP")),
            "other": F.count_if(s.isin("FA", "F")),
        },
        ATTENDANCE,
        by_group=True,
    ).withColumnRenamed("rows", "total")
    parts = ["present", "absent", "license", "other"]
    typed = cast_columns(counts, dict.fromkeys([*parts, "total"], "bigint"))
    return row_shares(typed.select("date", "time", "parliamentary_group", *parts, "total"), parts, "total")


def group_roll_call_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per-roll-call group shares, published as attendance_parliamentary_group."""
    return publish_table(group_shares_frame(read_table(spark, root, "roll_call_mark")), "attendance_parliamentary_group")


def group_attendance_means(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted means of per-roll-call shares per group, published as
    attendance_parliamentary_group_metrics."""
    shares = group_shares_frame(read_table(spark, root, "roll_call_mark"))
    means = mean_of_shares(shares, "parliamentary_group", ["present", "absent", "license", "other"], "total")
    return publish_table(means.withColumn("count", F.col("count").cast("bigint")), "attendance_parliamentary_group_metrics")


def plenary_frame(roll_call: DataFrame) -> DataFrame:
    """One row per plenary day: roll-call counts and the legislature slug."""
    headers = headers_frame(roll_call)
    per_day = headers.groupBy("date").agg(
        F.count(F.lit(1)).alias("roll_calls"),
        F.count_if(F.col("kind") == ATTENDANCE).alias("attendance_calls"),
        F.count_if(F.col("kind") == VOTE).alias("votes"),
    )
    raw = with_roll_call_key(roll_call).filter(F.col("nd").isNotNull() & F.col("nt").isNotNull())
    legis = raw.groupBy(F.col("nd").alias("date")).agg(
        F.min("legislature").alias("legislature"),
        F.max((F.col("parliamentary_period") == CURRENT_PERIOD).cast("int")).alias("current"),
    )
    out = per_day.join(legis, "date")
    slug = F.when(F.col("current") == 1, trim_suffix_chars(slugify(F.col("legislature")), LEGISLATURE_YEAR_CHARS))
    return out.select(
        "date",
        F.col("roll_calls").cast("bigint").alias("roll_calls"),
        F.col("attendance_calls").cast("bigint").alias("attendance_calls"),
        F.col("votes").cast("bigint").alias("votes"),
        "legislature",
        slug.alias("legislature_slug"),
    )


def plenary_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Plenary days, published as plenary_session."""
    return publish_table(plenary_frame(read_table(spark, root, "roll_call")), "plenary_session")


def member_roster_frame(marks: DataFrame, hub: DataFrame) -> DataFrame:
    """Member slugs seen on marks with their labels, mark counts, active
    dates and the smallest hub candidacy carrying the same person slug."""
    per_label = with_roll_call_key(marks).groupBy("congressperson").agg(
        F.count(F.lit(1)).alias("marks"), F.min("nd").alias("first_date"), F.max("nd").alias("last_date")
    )
    slugged = per_label.withColumn("congressperson_slug", label_slug(F.col("congressperson"))).filter(
        per_label_valid(F.col("congressperson_slug"), F.col("marks"))
    )
    per_member = slugged.groupBy("congressperson_slug").agg(
        F.count(F.lit(1)).alias("labels"),
        F.sum("marks").alias("marks"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    people = hub.filter(F.col("person_slug").isNotNull()).groupBy(F.col("person_slug")).agg(
        F.min("hoja_vida_id").alias("hoja_vida_id")
    )
    joined = per_member.join(people, per_member["congressperson_slug"] == people["person_slug"], "left")
    return joined.select(
        "congressperson_slug",
        F.col("labels").cast("bigint").alias("labels"),
        F.col("marks").cast("bigint").alias("marks"),
        "first_date", "last_date", "hoja_vida_id",
    )


def member_roster(spark: SparkSession, root: str) -> DataFrame:
    """Member roster; slugs without a hub candidacy go to ``unmatched_members``."""
    from curul.plans.profiles import hub_frame

    hub = hub_frame(read_table(spark, root, "candidate"), read_table(spark, root, "elected"))
    roster = publish_table(member_roster_frame(read_table(spark, root, "roll_call_mark"), hub), "member_roster")
    publish_table(roster.filter(F.col("hoja_vida_id").isNull()), "unmatched_members")
    return roster


# Reference SQL (DuckDB) for the session queries, used by the tests.

ATTENDANCE_METRICS_BY_MEMBER_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM roll_call_mark WHERE kind = 'ASISTENCIA'),
s AS (SELECT {q.label_slug('congressperson')} AS congressperson_slug, result FROM m),
c AS (
  SELECT congressperson_slug, count(*) AS count,
    count(*) FILTER (WHERE result = 'PRE') AS present, count(*) FILTER (WHERE result = 'AUS') AS absent,
    count(*) FILTER (WHERE result = 'LE') AS license_illness, count(*) FILTER (WHERE result = 'LO') AS license_official,
    count(*) FILTER (WHERE result = 'LP') AS license_personal, count(*) FILTER (WHERE result = 'FA') AS fault, count(*) FILTER (WHERE result = 'F') AS dead
  FROM s WHERE congressperson_slug IS NOT NULL AND congressperson_slug <> '' GROUP BY 1
)
SELECT congressperson_slug, count::BIGINT AS count, present::BIGINT AS present, absent::BIGINT AS absent,
  license_illness::BIGINT AS license_illness, license_official::BIGINT AS license_official,
  license_personal::BIGINT AS license_personal, fault::BIGINT AS fault, dead::BIGINT AS dead,
  (license_illness + license_official + license_personal)::BIGINT AS license_total,
  (fault + dead)::BIGINT AS other_total,
  present::DOUBLE / count * 100.0 AS present_percentage,
  absent::DOUBLE / count * 100.0 AS absent_percentage,
  (license_illness + license_official + license_personal)::DOUBLE / count * 100.0 AS license_percentage,
  (fault + dead)::DOUBLE / count * 100.0 AS other_percentage
FROM c
"""

GROUP_ROLL_CALL_SHARES_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM roll_call_mark WHERE kind = 'ASISTENCIA'),
k AS (SELECT {q.any_date('date')} AS date, {q.clock('time')} AS time,
        {q.fixed_group('parliamentary_group')} AS parliamentary_group, result FROM m),
c AS (
  SELECT date, time, parliamentary_group,
    count(*) FILTER (WHERE result = 'PRE')::BIGINT AS present, count(*) FILTER (WHERE result = 'AUS')::BIGINT AS absent,
    count(*) FILTER (WHERE result IN ('LE', 'LO', 'LP'))::BIGINT AS license, count(*) FILTER (WHERE result IN ('FA', 'F'))::BIGINT AS other,
    count(*)::BIGINT AS total
  FROM k WHERE date IS NOT NULL AND time IS NOT NULL GROUP BY ALL
)
SELECT *,
  CASE WHEN total <> 0 THEN present::DOUBLE / total * 100.0 ELSE 0.0 END AS present_percentage,
  CASE WHEN total <> 0 THEN absent::DOUBLE / total * 100.0 ELSE 0.0 END AS absent_percentage,
  CASE WHEN total <> 0 THEN license::DOUBLE / total * 100.0 ELSE 0.0 END AS license_percentage,
  CASE WHEN total <> 0 THEN other::DOUBLE / total * 100.0 ELSE 0.0 END AS other_percentage
FROM c
"""

GROUP_ATTENDANCE_MEANS_SQL = f"""
WITH s AS ({GROUP_ROLL_CALL_SHARES_SQL})
SELECT parliamentary_group, count(*)::BIGINT AS count,
  avg(present_percentage) AS present_percentage_mean, avg(absent_percentage) AS absent_percentage_mean,
  avg(license_percentage) AS license_percentage_mean, avg(other_percentage) AS other_percentage_mean
FROM s WHERE total <> 0 GROUP BY 1
"""

GROUP_CODE_FIXES_SQL = f"""
SELECT parliamentary_group AS raw_code, {q.fixed_group('parliamentary_group')} AS fixed_code, count(*)::BIGINT AS marks
FROM roll_call_mark GROUP BY 1
"""

ROLL_CALL_HEADERS_SQL = f"""
WITH rc AS (SELECT DISTINCT * FROM roll_call),
k AS (SELECT *, {q.any_date('date')} AS nd, {q.clock('time')} AS nt FROM rc),
v AS (SELECT * FROM k WHERE nd IS NOT NULL AND nt IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY nd, nt ORDER BY subject NULLS LAST, president NULLS LAST,
      tags NULLS LAST, yes NULLS LAST, no NULLS LAST, abstention NULLS LAST, quorum NULLS LAST, kind NULLS LAST,
      legislature NULLS LAST, annual_period NULLS LAST, parliamentary_period NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY nd, nt) AS header_rows
  FROM v
),
d AS (
  SELECT nd, nt, count(*) AS variants FROM (
    SELECT DISTINCT nd, nt, subject, president, tags, yes, no, abstention, quorum, kind, legislature,
      annual_period, parliamentary_period FROM v) GROUP BY ALL
)
SELECT r.nd AS date, r.nt AS time, kind, parliamentary_period, annual_period, legislature, quorum, subject,
  president, tags, yes, no, abstention, header_rows::BIGINT AS header_rows, d.variants > 1 AS conflicting
FROM r JOIN d ON r.nd = d.nd AND r.nt = d.nt WHERE rn = 1
"""

LINKED_MARKS_SQL = f"""
WITH h AS (SELECT DISTINCT {q.any_date('date')} AS hd, {q.clock('time')} AS ht FROM roll_call)
SELECT {q.any_date('m.date')} AS date, {q.clock('m.time')} AS time, kind, congressperson, parliamentary_group,
  result, ingested_at,
  EXISTS (SELECT 1 FROM h WHERE h.hd = {q.any_date('m.date')} AND h.ht = {q.clock('m.time')}) AS header_found
FROM roll_call_mark m
"""

PLENARY_SESSIONS_SQL = f"""
WITH {q.HEADERS_CTE.strip()},
days AS (
  SELECT date, count(*)::BIGINT AS roll_calls, count(*) FILTER (WHERE kind = 'ASISTENCIA')::BIGINT AS attendance_calls,
    count(*) FILTER (WHERE kind = 'VOTACION')::BIGINT AS votes FROM headers GROUP BY 1
),
leg AS (
  SELECT nd AS date, min(legislature) AS legislature,
    bool_or(coalesce(parliamentary_period = '{CURRENT_PERIOD}', false)) AS cur
  FROM rcv GROUP BY 1
)
SELECT days.date, roll_calls, attendance_calls, votes, legislature,
  CASE WHEN cur THEN regexp_replace({q.slug('legislature')}, '[-0123456]+$', '') END AS legislature_slug
FROM days JOIN leg USING (date)
"""

MEMBER_ROSTER_SQL = f"""
WITH {_HUB_CTE.strip()},
hs AS (SELECT {q.person_slug('id_nombres', 'id_apellido_paterno', 'id_apellido_materno')} AS s, min(hoja_vida_id) AS id
       FROM hub GROUP BY 1),
m AS (SELECT {q.label_slug('congressperson')} AS slug, congressperson, {q.any_date('date')} AS d FROM roll_call_mark)
SELECT slug AS congressperson_slug, count(DISTINCT congressperson)::BIGINT AS labels, count(*)::BIGINT AS marks,
  min(d) AS first_date, max(d) AS last_date, hs.id AS hoja_vida_id
FROM m LEFT JOIN hs ON m.slug = hs.s WHERE slug IS NOT NULL AND slug <> '' GROUP BY slug, hs.id
"""

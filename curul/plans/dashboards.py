"""Plenary dashboard queries over raw roll calls and member marks.

Dashboards read raw data: group codes are not fixed and labels are compared
as they are, except where a query is defined per member slug.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.functions.parse import epoch_seconds, month_label, normalise_time, parse_date
from curul.functions.text import label_slug
from curul.operators.aggregates import absence_rate, capped_result, count_by, monthly_counts, monthly_outcomes
from curul.plans import duckdb_sql as q
from curul.plans.sessions import (
    ATTENDANCE,
    VOTE,
    counts_by_roll_call,
    distinct_marks,
    headers_frame,
    label_slugs,
    per_label_valid,
    valid_slug,
)
from curul.session import dataset_tag
from curul.sinks.tables import publish_table, read_latest
from curul.sources.parquet import read_table

LATE_AFTER_SECONDS = 7 * 86400


def _headers(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return headers_frame(read_table(spark, root, "roll_call")).filter(F.col("kind") == kind)


def monthly_roll_calls(spark: SparkSession, root: str) -> DataFrame:
    """Attendance roll calls per month."""
    return monthly_counts(_headers(spark, root, ATTENDANCE), "date")


def monthly_votes(spark: SparkSession, root: str) -> DataFrame:
    """Votes per month."""
    return monthly_counts(_headers(spark, root, VOTE), "date")


def monthly_panel_capped(spark: SparkSession, root: str) -> DataFrame:
    """The monthly vote panel as shown: first 100 months ascending, ranked."""
    top = capped_result(monthly_votes(spark, root), ["mes"], 100, rank="rank")
    return top.select("rank", "mes", "total")


def absence_rate_by_group(spark: SparkSession, root: str) -> DataFrame:
    """100 - pooled present share per raw group code (NULL is a group)."""
    att = distinct_marks(read_table(spark, root, "roll_call_mark"), ATTENDANCE)
    return absence_rate(att, "parliamentary_group", F.col("result") == "PRE")


def absence_rate_by_member(spark: SparkSession, root: str) -> DataFrame:
    """Marks and 100 - present share per member slug."""
    att = distinct_marks(read_table(spark, root, "roll_call_mark"), ATTENDANCE)
    per_label = att.groupBy("congressperson").agg(
        F.count(F.lit(1)).alias("marks"), F.count_if(F.col("result") == "PRE").alias("present")
    )
    per_member = (
        per_label.withColumn("congressperson_slug", label_slug(F.col("congressperson")))
        .filter(per_label_valid(F.col("congressperson_slug"), F.col("marks")))
        .groupBy("congressperson_slug")
        .agg(F.sum("marks").alias("marks"), F.sum("present").alias("present"))
    )
    return per_member.select(
        "congressperson_slug",
        F.col("marks").cast("bigint").alias("marks"),
        (100.0 - 100.0 * F.col("present").cast("double") / F.col("marks").cast("double")).alias("porcentaje"),
    )


def votes_by_president(spark: SparkSession, root: str) -> DataFrame:
    """Votes per raw presiding label of the chosen header."""
    return count_by(_headers(spark, root, VOTE), "president")


def monthly_vote_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per month, votes with yes >= quorum and yes < quorum."""
    v = _headers(spark, root, VOTE)
    return monthly_outcomes(v, F.col("date"), F.col("yes"), F.col("quorum"))


def tally_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Votes whose official tallies differ from the counted member marks."""
    votes = _headers(spark, root, VOTE).select("date", "time", "yes", "no", "abstention")
    r = F.col("result")
    counted = counts_by_roll_call(
        read_table(spark, root, "roll_call_mark").filter(r.isin("SI", "NO", "ABST")),
        {"marked_yes": F.count_if(r == "SI"), "marked_no": F.count_if(r == "NO"), "marked_abstention": F.count_if(r == "ABST")},
    ).drop("rows")
    j = votes.join(counted, ["date", "time"], "left")
    out = j.select(
        "date", "time",
        "yes", F.coalesce("marked_yes", F.lit(0)).cast("bigint").alias("marked_yes"),
        "no", F.coalesce("marked_no", F.lit(0)).cast("bigint").alias("marked_no"),
        "abstention", F.coalesce("marked_abstention", F.lit(0)).cast("bigint").alias("marked_abstention"),
    )
    differs = (
        ~F.col("yes").eqNullSafe(F.col("marked_yes"))
        | ~F.col("no").eqNullSafe(F.col("marked_no"))
        | ~F.col("abstention").eqNullSafe(F.col("marked_abstention"))
    )
    return out.filter(differs)


def quorum_shortfalls(spark: SparkSession, root: str) -> DataFrame:
    """Attendance roll calls with fewer members present than the quorum."""
    calls = _headers(spark, root, ATTENDANCE).filter(F.col("quorum").isNotNull()).select("date", "time", "quorum")
    present = counts_by_roll_call(
        read_table(spark, root, "roll_call_mark").filter(F.col("result") == "PRE"), {"present": F.count_if(F.col("result") == "PRE")}
    ).drop("rows")
    j = calls.join(present, ["date", "time"], "left").withColumn(
        "present", F.coalesce("present", F.lit(0)).cast("bigint")
    )
    return j.filter(F.col("present") < F.col("quorum")).select(
        "date", "time", "quorum", "present", (F.col("quorum") - F.col("present")).cast("bigint").alias("shortfall")
    )


def member_monthly_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Per member and month: attendance marks and the share present."""
    att = distinct_marks(read_table(spark, root, "roll_call_mark"), ATTENDANCE)
    dated = att.withColumn("nd", parse_date(F.col("date"))).filter(F.col("nd").isNotNull())
    per_label = dated.groupBy("congressperson", month_label(F.col("nd")).alias("mes")).agg(
        F.count(F.lit(1)).alias("marks"), F.count_if(F.col("result") == "PRE").alias("present")
    )
    per_member = (
        per_label.withColumn("congressperson_slug", label_slug(F.col("congressperson")))
        .filter(per_label_valid(F.col("congressperson_slug"), F.col("marks")))
        .groupBy("congressperson_slug", "mes")
        .agg(F.sum("marks").alias("marks"), F.sum("present").alias("present"))
    )
    return per_member.select(
        "congressperson_slug", "mes",
        F.col("marks").cast("bigint").alias("marks"),
        F.col("present").cast("bigint").alias("present"),
        (F.col("present").cast("double") / F.col("marks").cast("double") * 100.0).alias("present_percentage"),
    )


def late_marks_report(spark: SparkSession, root: str) -> DataFrame:
    """Per roll-call month: marks, marks scraped over seven days late, and the
    worst delay in whole days."""
    marks = read_table(spark, root, "roll_call_mark").select("date", "time", "ingested_at")
    m = marks.withColumn("nd", parse_date(F.col("date"))).filter(F.col("nd").isNotNull())
    delay = (F.unix_micros(F.col("ingested_at")) - epoch_seconds(F.col("nd"), normalise_time(F.col("time"))) * 1_000_000)
    m = m.withColumn("delay_us", delay)
    agg = m.groupBy(month_label(F.col("nd")).alias("mes")).agg(
        F.count(F.lit(1)).alias("marks"),
        F.count_if(F.col("delay_us") > LATE_AFTER_SECONDS * 1_000_000).alias("late"),
        F.max("delay_us").alias("max_delay_us"),
    )
    return agg.select(
        "mes",
        F.col("marks").cast("bigint").alias("marks"),
        F.col("late").cast("bigint").alias("late"),
        F.floor(F.col("max_delay_us") / F.lit(86400 * 1_000_000)).cast("bigint").alias("max_delay_days"),
    )


def approx_monthly_members(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct labels and member slugs per month (HyperLogLog++,
    relative standard deviation ``rsd``). The sketch merges map-side, so each
    month costs a fixed few kilobytes whatever the number of marks."""
    marks = read_table(spark, root, "roll_call_mark").select("date", "congressperson")
    m = marks.withColumn("nd", parse_date(F.col("date"))).filter(F.col("nd").isNotNull())
    # one row per month and label first, so slugs are computed per label, not per mark
    per = m.groupBy(month_label(F.col("nd")).alias("mes"), "congressperson").agg(F.count(F.lit(1)).alias("n"))
    slug = label_slug(F.col("congressperson"))
    return per.groupBy("mes").agg(
        F.approx_count_distinct("congressperson", rsd).alias("labels"),
        F.approx_count_distinct(F.when(valid_slug(slug), slug), rsd).alias("members"),
    )


def member_sketches(marks: DataFrame) -> DataFrame:
    """Per month, a theta sketch of the members who took part in a roll call."""
    took_part = marks.filter(F.col("result").isin("PRE", "SI", "NO", "ABST"))
    months = took_part.groupBy(month_label(parse_date(F.col("date"))).alias("mes"), "congressperson").agg(F.count(F.lit(1)).alias("n"))
    members = months.filter("mes IS NOT NULL").join(label_slugs(months), "congressperson")
    return members.groupBy("mes").agg(F.theta_sketch_agg("slug", 14).alias("members"))


def add_to_sketches(marks: DataFrame, table: str = "member_sketches", warehouse: str | None = None) -> DataFrame:
    """Add new marks to the stored sketches, which keep each member once however often
    a mark is added. Older marks are not read again."""
    new = member_sketches(marks)
    stored = read_latest(marks.sparkSession, table, warehouse)
    if stored is not None:
        new = new.unionByName(stored).groupBy("mes").agg(F.theta_union_agg("members", 14).alias("members"))
    return publish_table(new, table, warehouse)


def overlap_frame(sketches: DataFrame) -> DataFrame:
    """Members active in both and in either of two months, for every pair of months.
    Each month is joined to the later ones by name, so the work is that of the result."""
    start = F.to_date(F.concat("mes", F.lit("-01")))
    last = sketches.agg(F.max(start)).first()[0]
    later = F.filter(F.sequence(start, F.lit(last), F.expr("INTERVAL 1 MONTH")), lambda d: d > start)
    first = sketches.select(F.col("mes").alias("month_a"), F.col("members").alias("a"), F.explode(F.transform(later, month_label)).alias("mes"))
    pairs = first.join(sketches, "mes")
    return pairs.select(
        "month_a", F.col("mes").alias("month_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "members")).alias("in_both"),
        F.theta_sketch_estimate(F.theta_union("a", "members", F.lit(14))).alias("in_either"),
    )


def monthly_member_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How far the active membership carries over from any month to any later one."""
    return overlap_frame(add_to_sketches(read_table(spark, root, "roll_call_mark"), f"member_sketches_{dataset_tag(root)}"))


# Reference SQL (DuckDB) for the dashboard queries, used by the tests.

MONTHLY_ROLL_CALLS_SQL = f"""
WITH {q.HEADERS_CTE.strip()}
SELECT {q.month('date')} AS mes, count(*)::BIGINT AS total FROM headers WHERE kind = 'ASISTENCIA' GROUP BY 1
"""

MONTHLY_VOTES_SQL = f"""
WITH {q.HEADERS_CTE.strip()}
SELECT {q.month('date')} AS mes, count(*)::BIGINT AS total FROM headers WHERE kind = 'VOTACION' GROUP BY 1
"""

MONTHLY_PANEL_CAPPED_SQL = f"""
WITH v AS ({MONTHLY_VOTES_SQL})
SELECT (row_number() OVER (ORDER BY mes))::INTEGER AS rank, mes, total FROM v ORDER BY mes LIMIT 100
"""

ABSENCE_RATE_BY_GROUP_SQL = """
WITH m AS (SELECT DISTINCT * FROM roll_call_mark WHERE kind = 'ASISTENCIA')
SELECT parliamentary_group, 100.0 - 100.0 * count(*) FILTER (WHERE result = 'PRE')::DOUBLE / count(*) AS porcentaje
FROM m GROUP BY 1
"""

ABSENCE_RATE_BY_MEMBER_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM roll_call_mark WHERE kind = 'ASISTENCIA'),
s AS (SELECT {q.label_slug('congressperson')} AS congressperson_slug, result FROM m)
SELECT congressperson_slug, count(*)::BIGINT AS marks,
  100.0 - 100.0 * count(*) FILTER (WHERE result = 'PRE')::DOUBLE / count(*) AS porcentaje
FROM s WHERE congressperson_slug IS NOT NULL AND congressperson_slug <> '' GROUP BY 1
"""

VOTES_BY_PRESIDENT_SQL = f"""
WITH {q.HEADERS_CTE.strip()}
SELECT president, count(*)::BIGINT AS total FROM headers WHERE kind = 'VOTACION' GROUP BY 1
"""

MONTHLY_VOTE_OUTCOMES_SQL = f"""
WITH {q.HEADERS_CTE.strip()}
SELECT {q.month('date')} AS mes, count(*) FILTER (WHERE yes >= quorum)::BIGINT AS aprobado,
  count(*) FILTER (WHERE yes < quorum)::BIGINT AS desaprobado
FROM headers WHERE kind = 'VOTACION' GROUP BY 1
"""

TALLY_MISMATCHES_SQL = f"""
WITH {q.HEADERS_CTE.strip()},
m AS (SELECT DISTINCT * FROM roll_call_mark),
c AS (
  SELECT {q.any_date('date')} AS date, {q.clock('time')} AS time, count(*) FILTER (WHERE result = 'SI') AS my,
    count(*) FILTER (WHERE result = 'NO') AS mn, count(*) FILTER (WHERE result = 'ABST') AS ma
  FROM m GROUP BY ALL
),
j AS (
  SELECT h.date, h.time, h.yes, coalesce(c.my, 0)::BIGINT AS marked_yes, h.no, coalesce(c.mn, 0)::BIGINT AS marked_no,
    h.abstention, coalesce(c.ma, 0)::BIGINT AS marked_abstention
  FROM headers h LEFT JOIN c ON h.date = c.date AND h.time = c.time WHERE h.kind = 'VOTACION'
)
SELECT * FROM j
WHERE yes IS DISTINCT FROM marked_yes OR no IS DISTINCT FROM marked_no OR abstention IS DISTINCT FROM marked_abstention
"""

QUORUM_SHORTFALLS_SQL = f"""
WITH {q.HEADERS_CTE.strip()},
m AS (SELECT DISTINCT * FROM roll_call_mark),
c AS (SELECT {q.any_date('date')} AS date, {q.clock('time')} AS time, count(*) FILTER (WHERE result = 'PRE') AS present
      FROM m GROUP BY ALL),
j AS (
  SELECT h.date, h.time, h.quorum, coalesce(c.present, 0)::BIGINT AS present
  FROM headers h LEFT JOIN c ON h.date = c.date AND h.time = c.time
  WHERE h.kind = 'ASISTENCIA' AND h.quorum IS NOT NULL
)
SELECT date, time, quorum, present, (quorum - present)::BIGINT AS shortfall FROM j WHERE present < quorum
"""

MEMBER_MONTHLY_ATTENDANCE_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM roll_call_mark WHERE kind = 'ASISTENCIA'),
s AS (SELECT {q.label_slug('congressperson')} AS congressperson_slug, {q.any_date('date')} AS nd, result FROM m)
SELECT congressperson_slug, {q.month('nd')} AS mes, count(*)::BIGINT AS marks,
  count(*) FILTER (WHERE result = 'PRE')::BIGINT AS present, count(*) FILTER (WHERE result = 'PRE')::DOUBLE / count(*) * 100.0 AS present_percentage
FROM s WHERE nd IS NOT NULL AND congressperson_slug IS NOT NULL AND congressperson_slug <> '' GROUP BY 1, 2
"""

LATE_MARKS_REPORT_SQL = f"""
WITH m AS (
  SELECT {q.any_date('date')} AS nd, {q.clock('time')} AS nt, ingested_at FROM roll_call_mark
),
d AS (
  SELECT nd, epoch_us(ingested_at) - (epoch(nd::TIMESTAMP)::BIGINT
    + 3600 * split_part(nt, ':', 1)::BIGINT + 60 * split_part(nt, ':', 2)::BIGINT
    + split_part(nt, ':', 3)::BIGINT) * 1000000::BIGINT AS delay_us
  FROM m WHERE nd IS NOT NULL
)
SELECT {q.month('nd')} AS mes, count(*)::BIGINT AS marks, count(*) FILTER (WHERE delay_us > 604800000000::BIGINT)::BIGINT AS late,
  floor(max(delay_us) / 86400000000::BIGINT)::BIGINT AS max_delay_days
FROM d GROUP BY 1
"""

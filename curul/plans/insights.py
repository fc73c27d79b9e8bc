"""Reports for readers and journalists: how groups and members vote and attend,
how bills fare, and where declarations and registries disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curul.functions.parse import fix_group_code, month_label, parse_amount, parse_date
from curul.operators.pairs import co_occurrence
from curul.plans import duckdb_sql as q
from curul.plans.bills import approvals_frame, current_status_frame, time_to_approval_frame
from curul.plans.sessions import ATTENDANCE, VOTE, headers_frame, label_slugs, with_roll_call_key
from curul.plans.voting import group_vote_counts, keyed_marks
from curul.sources.parquet import read_table
from curul.streaming.upsert import KEY, keyed, latest_order

CLOSED_STATES = ["PUBLICADO EN EL DIARIO OFICIAL", "AL ARCHIVO", "RETIRADO POR SU AUTOR"]
STALLED_DAYS = 180
BILL_NUMBER = r"Proyecto de Ley ([0-9]+)/[0-9]{4}-CR"


def group_vote_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Share of votes in which the majorities of two groups agreed."""
    votes = group_vote_counts(read_table(spark, root, "roll_call_mark")).filter("y <> n")
    vote = F.concat_ws(" ", F.col("nd").cast("string"), "nt")
    majority = votes.select("parliamentary_group", vote.alias("vote"), F.when(F.col("y") > F.col("n"), 1).otherwise(2).alias("majority"))
    pairs = co_occurrence(majority, "parliamentary_group", "vote", "majority")
    return pairs.select(
        F.col("member_a").alias("group_a"), F.col("member_b").alias("group_b"), "common", F.col("agree").alias("agreed"),
        (F.col("agree") / F.col("common")).alias("alignment"),
    )


def bill_success_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Bills, approvals and median days to approval per proposing group."""
    bill, tracking = read_table(spark, root, "bill"), read_table(spark, root, "bill_tracking")
    approved = approvals_frame(tracking).select("id", F.lit(True).alias("approved"))
    days = time_to_approval_frame(bill, tracking).select("id", "days")
    rows = bill.select("id", fix_group_code(F.col("parliamentary_group")).alias("parliamentary_group"))
    rows = rows.join(approved, "id", "left").join(days, "id", "left")
    counted = rows.groupBy("parliamentary_group").agg(
        F.count(F.lit(1)).alias("bills"), F.count("approved").alias("approved"), F.median("days").alias("median_days")
    )
    share = F.col("approved") / F.col("bills") * 100
    return counted.select("parliamentary_group", "bills", "approved", share.alias("approved_percentage"), "median_days")


def stalled_bills(spark: SparkSession, root: str) -> DataFrame:
    """Open bills without a move for more than 180 days before the latest move of any bill."""
    bill = read_table(spark, root, "bill")
    status = current_status_frame(bill, read_table(spark, root, "bill_tracking"))
    today = status.agg(F.max("status_date")).first()[0]
    presented = bill.select("id", parse_date(F.col("presentation_date")).alias("presented"))
    open_ = ~F.coalesce(F.upper("status").isin(CLOSED_STATES), F.lit(False))
    moved = status.filter(open_).join(presented, "id").withColumn("last_move", F.coalesce("status_date", "presented"))
    idle = F.datediff(F.lit(today).cast("date"), "last_move")
    return moved.select("id", "status", "last_move", idle.alias("idle_days")).filter(F.col("idle_days") > STALLED_DAYS)


def committee_time_in_stage(spark: SparkSession, root: str) -> DataFrame:
    """Median days that a bill stays in each committee, from entering to leaving it."""
    rows = read_table(spark, root, "bill_tracking").select("bill_id", parse_date(F.col("date")).alias("date"), "committee")
    rows = rows.filter("date IS NOT NULL").distinct()
    history = Window.partitionBy("bill_id").orderBy("date")
    steps = rows.select("bill_id", "date").distinct().select(
        "bill_id", "date", F.row_number().over(history).alias("step"), F.lead("date").over(history).alias("next_date")
    )
    named = rows.select("bill_id", "date", F.explode(F.split("committee", ";")).alias("committee"))
    named = named.withColumn("committee", F.trim("committee")).filter("committee <> ''").distinct().join(steps, ["bill_id", "date"])
    # Steps that follow each other without a gap share the difference between step and rank.
    rank = F.row_number().over(Window.partitionBy("bill_id", "committee").orderBy("step"))
    stays = named.withColumn("stay", F.col("step") - rank).groupBy("bill_id", "committee", "stay").agg(
        F.min("date").alias("entered"), F.max_by("next_date", "step").alias("left")
    )
    return stays.groupBy("committee").agg(
        F.count("left").alias("stays"), F.count_if(F.col("left").isNull()).alias("open_stays"),
        F.median(F.datediff("left", "entered")).alias("median_days"),
    )


def member_attendance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly attendance of each member per legislature, and its change since the one before."""
    headers = headers_frame(read_table(spark, root, "roll_call")).select(F.col("date").alias("nd"), F.col("time").alias("nt"), "legislature")
    started = headers.groupBy("legislature").agg(F.min("nd").alias("started"))
    marks = keyed_marks(read_table(spark, root, "roll_call_mark"), ATTENDANCE).join(headers, ["nd", "nt"])
    present = F.count_if(F.coalesce(F.col("result") == "PRE", F.lit(False)))
    monthly = marks.groupBy("slug", "legislature", month_label(F.col("nd")).alias("month")).agg(
        (present / F.count(F.lit(1)) * 100).alias("share")
    )
    means = monthly.groupBy("slug", "legislature").agg(F.count(F.lit(1)).alias("months"), F.avg("share").alias("present_percentage"))
    order = Window.partitionBy("slug").orderBy("started", "legislature")
    change = F.round(F.col("present_percentage") - F.lag("present_percentage").over(order), 6)
    return means.join(started, "legislature").select(
        F.col("slug").alias("congressperson_slug"), "legislature", "months", "present_percentage",
        F.lag("legislature").over(order).alias("previous_legislature"), change.alias("change"), (change < 0).alias("fell"),
    )


def votes_lost_by_absence(spark: SparkSession, root: str) -> DataFrame:
    """Rejected votes in which as many members were absent without leave as yes votes were missing."""
    headers = headers_frame(read_table(spark, root, "roll_call")).filter((F.col("kind") == VOTE) & (F.col("yes") < F.col("quorum")))
    absent = with_roll_call_key(read_table(spark, root, "roll_call_mark").filter(F.col("result") == "AUS"))
    absent = absent.select(F.col("nd").alias("date"), F.col("nt").alias("time"), "congressperson").distinct()
    absent = absent.join(label_slugs(absent), "congressperson").groupBy("date", "time").agg(F.count_distinct("slug").alias("absent"))
    missing = (F.col("quorum") - F.col("yes")).alias("missing")
    return headers.join(absent, ["date", "time"]).select("date", "time", "quorum", "yes", missing, "absent").filter("absent >= missing")


def group_topic_support(spark: SparkSession, root: str) -> DataFrame:
    """Each group's share of yes among its yes and no marks, per topic of the votes."""
    headers = headers_frame(read_table(spark, root, "roll_call")).filter(F.col("kind") == VOTE)
    parts = F.transform(F.split("tags", ","), lambda x: F.lower(F.trim(x)))
    topics = headers.select(
        F.col("date").alias("nd"), F.col("time").alias("nt"), F.explode(F.array_distinct(F.filter(parts, lambda x: x != ""))).alias("topic")
    )
    counts = group_vote_counts(read_table(spark, root, "roll_call_mark")).filter("y + n > 0")
    summed = counts.join(topics, ["nd", "nt"]).groupBy("parliamentary_group", "topic").agg(
        F.count(F.lit(1)).alias("votes"), F.sum("y").alias("yes"), F.sum("n").alias("no")
    )
    return summed.withColumn("support", F.col("yes") / (F.col("yes") + F.col("no")))


def bill_plenary_votes(spark: SparkSession, root: str) -> DataFrame:
    """Plenary votes whose subject names a bill, with the outcome."""
    votes = headers_frame(read_table(spark, root, "roll_call")).filter(F.col("kind") == VOTE)
    numbers = F.array_distinct(F.transform(F.regexp_extract_all("subject", F.lit(BILL_NUMBER), F.lit(1)), lambda x: x.try_cast("bigint")))
    named = votes.withColumn("number", F.explode(numbers)).join(read_table(spark, root, "bill").select("id", "number"), "number")
    return named.select("id", "date", "time", "yes", "no", "abstention", "quorum", (F.col("yes") >= F.col("quorum")).alias("approved"))


def undeclared_assets(spark: SparkSession, root: str) -> DataFrame:
    """Candidacies whose declared assets are worth less than those in the registry, by kind."""
    known = read_table(spark, root, "candidate").select("hoja_vida_id")
    amounts = read_table(spark, root, "external_record").join(known, "hoja_vida_id", "left_semi").groupBy("hoja_vida_id").agg(
        F.max(parse_amount(F.col("inmuebles_total"))).alias("INMUEBLE"), F.max(parse_amount(F.col("muebles_total"))).alias("MUEBLE")
    )
    registered = amounts.unpivot("hoja_vida_id", ["INMUEBLE", "MUEBLE"], "tipo_bien", "registered").filter("registered IS NOT NULL")
    goods = read_table(spark, root, "asset").distinct().groupBy("hoja_vida_id", "tipo_bien").agg(
        F.sum(F.col("valor").cast("decimal(12,2)")).alias("sum"), F.lit(True).alias("listed")
    )
    declared = F.when(F.col("listed"), F.col("sum")).otherwise(F.lit(0)).cast("decimal(22,2)")
    both = registered.join(goods, ["hoja_vida_id", "tipo_bien"], "left").withColumn("declared", declared)
    gap = (F.col("registered") - F.col("declared")).cast("decimal(22,2)")
    return both.filter("registered > declared").select("hoja_vida_id", "tipo_bien", "declared", "registered", gap.alias("gap"))


def attendance_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Attendance rate of each month when first published, on the 8th of the next
    month, and as known today."""
    marks = keyed(read_table(spark, root, "roll_call_mark").filter(F.col("kind") == ATTENDANCE))
    published = F.unix_date(F.date_add(F.last_day("date"), 8)) * F.lit(86_400_000_000)
    early = F.unix_micros("ingested_at") < published
    per_mark = marks.groupBy(*KEY).agg(
        F.min(latest_order()).alias("last"), F.min(F.when(early, latest_order())).alias("first")
    )
    here = lambda c: F.count_if(F.coalesce(F.col(f"{c}.result") == "PRE", F.lit(False)))
    months = per_mark.groupBy(F.date_format("date", "yyyy-MM").alias("mes")).agg(
        F.count("first").alias("first_marks"), F.count("last").alias("final_marks"), here("first").alias("a"), here("last").alias("b")
    )
    share = lambda part, all_: F.when(F.col(all_) > 0, F.col(part) / F.col(all_) * 100)
    rates = months.withColumns({"first_percentage": share("a", "first_marks"), "final_percentage": share("b", "final_marks")})
    change = F.round(F.col("final_percentage") - F.col("first_percentage"), 6).alias("change")
    return rates.select("mes", "first_marks", "final_marks", "first_percentage", "final_percentage", change)


# Reference SQL (DuckDB) for the queries above, used by the tests.

_MARKS = f"""
m AS (SELECT DISTINCT * FROM roll_call_mark),
k AS (
  SELECT kind, {q.any_date('date')} AS d, {q.clock('time')} AS t, {q.fixed_group('parliamentary_group')} AS g,
    {q.label_slug('congressperson')} AS slug, result FROM m
), marks AS (SELECT * FROM k WHERE d IS NOT NULL AND t IS NOT NULL)"""

GROUP_VOTE_ALIGNMENT_SQL = f"""
WITH {_MARKS.strip()},
c AS (
  SELECT d, t, g, count(*) FILTER (WHERE result = 'SI') AS y, count(*) FILTER (WHERE result = 'NO') AS n
  FROM marks WHERE kind = 'VOTACION' AND g IS NOT NULL GROUP BY d, t, g
)
SELECT a.g AS group_a, b.g AS group_b, count(*) AS common, count(*) FILTER (WHERE (a.y > a.n) = (b.y > b.n)) AS agreed,
  count(*) FILTER (WHERE (a.y > a.n) = (b.y > b.n))::DOUBLE / count(*) AS alignment
FROM c a JOIN c b ON a.d = b.d AND a.t = b.t AND a.g < b.g WHERE a.y <> a.n AND b.y <> b.n GROUP BY a.g, b.g
"""

BILL_SUCCESS_BY_GROUP_SQL = f"""
WITH a AS (
  SELECT bill_id, min({q.iso_date('date')}) AS approved_on FROM bill_tracking
  WHERE upper(trim(status)) IN ('APROBADO', 'PUBLICADO EN EL DIARIO OFICIAL') AND {q.iso_date('date')} IS NOT NULL GROUP BY bill_id
), b AS (
  SELECT {q.fixed_group('parliamentary_group')} AS g, approved_on, date_diff('day', {q.any_date('presentation_date')}, approved_on) AS days
  FROM bill LEFT JOIN a ON bill.id = a.bill_id
)
SELECT g AS parliamentary_group, count(*) AS bills, count(approved_on) AS approved,
  count(approved_on)::DOUBLE / count(*) * 100 AS approved_percentage, median(days)::DOUBLE AS median_days
FROM b GROUP BY g
"""

COMMITTEE_TIME_IN_STAGE_SQL = f"""
WITH r AS (SELECT DISTINCT bill_id, {q.any_date('date')} AS d, committee FROM bill_tracking WHERE {q.any_date('date')} IS NOT NULL),
steps AS (
  SELECT bill_id, d, row_number() OVER w AS i, lead(d) OVER w AS next FROM (SELECT DISTINCT bill_id, d FROM r) WINDOW w AS (PARTITION BY bill_id ORDER BY d)
), parts AS (SELECT DISTINCT bill_id, d, trim(c) AS c FROM (SELECT bill_id, d, unnest(string_split(committee, ';')) AS c FROM r) WHERE trim(c) <> ''),
named AS (SELECT p.*, s.i, s.next FROM parts p JOIN steps s ON p.bill_id = s.bill_id AND p.d = s.d),
entries AS (SELECT * FROM named n WHERE NOT EXISTS (SELECT 1 FROM named o WHERE o.bill_id = n.bill_id AND o.c = n.c AND o.i = n.i - 1)),
exits AS (SELECT * FROM named n WHERE NOT EXISTS (SELECT 1 FROM named o WHERE o.bill_id = n.bill_id AND o.c = n.c AND o.i = n.i + 1)),
stays AS (
  SELECT e.c, e.d AS entered, arg_min(x.next, x.i) FILTER (WHERE x.next IS NOT NULL) AS some, min(x.i) AS i, e.bill_id
  FROM entries e JOIN exits x ON e.bill_id = x.bill_id AND e.c = x.c AND x.i >= e.i GROUP BY e.c, e.d, e.bill_id
), ended AS (SELECT y.c, y.entered, s.next FROM stays y JOIN steps s ON s.bill_id = y.bill_id AND s.i = y.i)
SELECT c AS committee, count(next) AS stays, count(*) - count(next) AS open_stays, median(date_diff('day', entered, next))::DOUBLE AS median_days
FROM ended GROUP BY c
"""

MEMBER_ATTENDANCE_TREND_SQL = f"""
WITH {_MARKS.strip()}, {q.HEADERS_CTE.strip()},
s AS (SELECT legislature, min(date) AS started FROM headers GROUP BY legislature),
mo AS (
  SELECT slug, h.legislature, {q.month('d')} AS month, 100.0 * count(*) FILTER (WHERE result = 'PRE')::DOUBLE / count(*) AS share
  FROM marks JOIN headers h ON d = h.date AND t = h.time WHERE marks.kind = 'ASISTENCIA' AND slug <> '' GROUP BY ALL
), a AS (SELECT slug, legislature, count(*) AS months, avg(share) AS p FROM mo GROUP BY slug, legislature),
o AS (
  SELECT a.*, lag(a.legislature) OVER w AS previous, round(p - lag(p) OVER w, 6) AS change
  FROM a JOIN s ON a.legislature = s.legislature WINDOW w AS (PARTITION BY slug ORDER BY started, a.legislature)
)
SELECT slug AS congressperson_slug, legislature, months, p AS present_percentage, previous AS previous_legislature, change, change < 0 AS fell FROM o
"""

VOTES_LOST_BY_ABSENCE_SQL = f"""
WITH {_MARKS.strip()}, {q.HEADERS_CTE.strip()},
a AS (SELECT d, t, count(DISTINCT slug) AS absent FROM marks WHERE result = 'AUS' AND slug <> '' GROUP BY d, t)
SELECT date, time, quorum, yes, quorum - yes AS missing, absent FROM headers JOIN a ON date = d AND time = t
WHERE kind = 'VOTACION' AND yes < quorum AND absent >= quorum - yes
"""

GROUP_TOPIC_SUPPORT_SQL = f"""
WITH {_MARKS.strip()}, {q.HEADERS_CTE.strip()},
p AS (SELECT date, time, unnest(string_split(tags, ',')) AS topic FROM headers WHERE kind = 'VOTACION'),
tp AS (SELECT DISTINCT date, time, lower(trim(topic)) AS topic FROM p WHERE trim(topic) <> '')
SELECT g AS parliamentary_group, topic, count(DISTINCT (d, t)) AS votes, count(*) FILTER (WHERE result = 'SI') AS yes,
  count(*) FILTER (WHERE result = 'NO') AS no, count(*) FILTER (WHERE result = 'SI')::DOUBLE / count(*) AS support
FROM marks JOIN tp ON d = date AND t = time WHERE kind = 'VOTACION' AND result IN ('SI', 'NO') AND g IS NOT NULL GROUP BY g, topic
"""

BILL_PLENARY_VOTES_SQL = f"""
WITH {q.HEADERS_CTE.strip()},
n AS (SELECT *, unnest(regexp_extract_all(subject, 'Proyecto de Ley ([0-9]+)/[0-9]{{4}}-CR', 1)) AS digits FROM headers WHERE kind = 'VOTACION')
SELECT DISTINCT bill.id, n.date, n.time, n.yes, n.no, n.abstention, n.quorum, n.yes >= n.quorum AS approved
FROM n JOIN bill ON bill.number = CAST(n.digits AS BIGINT)
"""

"""Bills: authorship, tracking history, grouping links and co-signing network.

The bill table is keyed by id; tracking rows are the large, heavy-tailed
table (some bills have hundreds of steps). Per-bill results come from hash
aggregates over tracking rows (partial aggregation before the shuffle), so a
bill with a long history is combined map-side rather than sent whole to one
task. Author lists are exploded with their positions; member pairs are
counted with the tiled co-occurrence operator, never a per-bill self-join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curul.functions.parse import fix_group_code, parse_date, unreadable
from curul.functions.text import blank_to_null, label_slug, slugify
from curul.operators.filters import explode_delimited, override_by_key
from curul.operators.joins import periods, prune_links, value_as_of
from curul.operators.graph import connected_components, pagerank
from curul.operators.pairs import co_occurrence
from curul.plans import duckdb_sql as q
from curul.plans.sessions import label_slugs, valid_slug, with_roll_call_key
from curul.session import dataset_tag
from curul.sinks.merges import merge_by_key
from curul.sinks.tables import publish_table
from curul.sources.parquet import read_table

# Bills whose legislature the source records wrongly, with the correct value.
LEGISLATURE_PATCHES = {
    bill_id: {"legislature": "Primera Legislatura Ordinaria 2022"}
    for bill_id in ["2021_1", "2021_2", "2021_3", "2021_4", "2021_5", "2016_77"]
}
# Tracking states that mean a bill was approved.
APPROVAL_STATES = ["APROBADO", "PUBLICADO EN EL DIARIO OFICIAL"]
TRACKING_COLUMNS = ["bill_id", "date", "committee", "status", "detail", "ingested_at"]


def authorship_frame(bill: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """One row per author of each bill, with list position and member slug.
    ``carried`` names columns of the bill to repeat on every row."""
    exploded = bill.select(F.col("id").alias("bill_id"), *carried, F.posexplode("authors").alias("pos", "congressperson"))
    return exploded.select(
        "bill_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "congressperson",
        F.when(F.col("pos") == 0, F.lit("AUTOR")).otherwise(F.lit("COAUTOR")).alias("authorship_type"),
        label_slug(F.col("congressperson")).alias("congressperson_slug"),
        *carried,
    )


def bill_authorship(spark: SparkSession, root: str) -> DataFrame:
    """Bill authors, published as authorship."""
    return publish_table(authorship_frame(read_table(spark, root, "bill")), "authorship")


def committees_frame(tracking: DataFrame) -> DataFrame:
    """One row per committee token of each tracking row (repeats kept)."""
    exploded = explode_delimited(tracking, "committee", ";", out="__token")
    clean = blank_to_null(F.col("__token"))
    return exploded.select(
        "bill_id", "date",
        F.col("__token").alias("committee"),
        clean.alias("committee_clean"),
        slugify(clean).alias("committee_slug"),
        "status",
        slugify(F.col("status")).alias("status_slug"),
        "ingested_at",
    )


def tracking_committees(spark: SparkSession, root: str) -> DataFrame:
    """Tracking history per committee, published as tracking."""
    return publish_table(committees_frame(read_table(spark, root, "bill_tracking")), "tracking")


def grouped_links_frame(bill: DataFrame) -> DataFrame:
    """Grouping links whose target is a known bill (repeats and self links kept)."""
    links = bill.select(F.col("id").alias("bill_id"), F.explode("grouped_with").alias("grouped_initiative"))
    return prune_links(links, bill, ["grouped_initiative"], "id").select("bill_id", "grouped_initiative")


def grouped_initiative_links(spark: SparkSession, root: str) -> DataFrame:
    """Pruned grouping links, published as grouped_initiative."""
    return publish_table(grouped_links_frame(read_table(spark, root, "bill")), "grouped_initiative")


def bill_dates_frame(bill: DataFrame, tracking: DataFrame) -> DataFrame:
    """Typed presentation date, first and last tracking date, and tracking
    steps dated before the presentation."""
    bills = bill.select("id", parse_date(F.col("presentation_date")).alias("presentation_date"))
    steps = tracking.select(F.col("bill_id").alias("id"), parse_date(F.col("date")).alias("d"))
    span = steps.filter(F.col("d").isNotNull()).groupBy("id").agg(
        F.min("d").alias("first_tracking_date"), F.max("d").alias("last_tracking_date")
    )
    early = (
        steps.join(bills, "id")
        .filter(F.col("d") < F.col("presentation_date"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("early"))
    )
    j = bills.join(span, "id", "left").join(early, "id", "left")
    return j.select(
        "id", "presentation_date", "first_tracking_date", "last_tracking_date",
        F.coalesce(F.col("early"), F.lit(0)).cast("bigint").alias("tracking_before_presentation"),
    )


def unreadable_dates(bill: DataFrame, tracking: DataFrame) -> DataFrame:
    """Rows whose date text is present but cannot be read."""
    b = bill.filter(unreadable(F.col("presentation_date"), parse_date(F.col("presentation_date")))).select(
        F.lit("bill").alias("table"), F.col("id").alias("key"), F.lit("presentation_date").alias("column"),
        F.col("presentation_date").alias("raw"),
    )
    t = tracking.filter(unreadable(F.col("date"), parse_date(F.col("date")))).select(
        F.lit("bill_tracking").alias("table"), F.col("bill_id").alias("key"), F.lit("date").alias("column"),
        F.col("date").alias("raw"),
    )
    return b.unionByName(t)


def bill_dates(spark: SparkSession, root: str) -> DataFrame:
    """Typed bill dates; unreadable date texts are published as unreadable_dates."""
    bill, tracking = read_table(spark, root, "bill"), read_table(spark, root, "bill_tracking")
    publish_table(unreadable_dates(bill, tracking), "unreadable_dates")
    return bill_dates_frame(bill, tracking)


def current_status_frame(bill: DataFrame, tracking: DataFrame) -> DataFrame:
    """Latest tracking step per bill (greatest date, then ingested_at, then
    smallest status) and the number of distinct tracking rows."""
    t = tracking.select(*TRACKING_COLUMNS).distinct().join(
        bill.select(F.col("id").alias("bill_id")), "bill_id", "left_semi"
    )
    d = parse_date(F.col("date"), dmy=False)
    order = F.struct(
        (-F.unix_date(d)).alias("d"), (-F.unix_micros(F.col("ingested_at"))).alias("i"), F.col("status").alias("s"),
        d.alias("date"),
    )
    per_bill = t.groupBy(F.col("bill_id").alias("id")).agg(
        F.min(F.when(d.isNotNull(), order)).alias("latest"), F.count(F.lit(1)).alias("tracking_rows")
    )
    j = bill.select("id").join(per_bill, "id", "left")
    return j.select(
        "id",
        F.col("latest.date").alias("status_date"),
        F.trim(F.col("latest.s")).alias("status"),
        F.coalesce(F.col("tracking_rows"), F.lit(0)).cast("bigint").alias("tracking_rows"),
    )


def bill_current_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status per bill, merged into the bill_status table by id."""
    bill = read_table(spark, root, "bill")
    merged = merge_by_key(current_status_frame(bill, read_table(spark, root, "bill_tracking")), f"bill_status_{dataset_tag(root)}", ["id"])
    return merged.join(bill.select("id"), "id", "left_semi")  # bills that have left the input stay in the table only


def committee_workload_frame(tracking: DataFrame) -> DataFrame:
    """Per committee and month: distinct bills and tracking rows naming it."""
    t = tracking.select(*TRACKING_COLUMNS).distinct()
    d = parse_date(F.col("date"), dmy=False)
    tokens = F.array_distinct(
        F.filter(F.transform(F.split(F.col("committee"), ";"), lambda x: F.trim(x)), lambda x: x != "")
    )
    rows = t.filter(d.isNotNull() & F.col("committee").isNotNull()).select(
        "bill_id", F.date_format(d, "yyyy-MM").alias("month"), F.explode(tokens).alias("committee")
    )
    return rows.groupBy("committee", "month").agg(
        F.count_distinct("bill_id").alias("bills"), F.count(F.lit(1)).alias("tracking_rows")
    )


def committee_workload(spark: SparkSession, root: str) -> DataFrame:
    """Monthly committee workload."""
    return committee_workload_frame(read_table(spark, root, "bill_tracking"))


def approvals_frame(tracking: DataFrame) -> DataFrame:
    """First approval date of each approved bill."""
    d = parse_date(F.col("date"), dmy=False)
    return (
        tracking.filter(F.upper(F.trim(F.col("status"))).isin(APPROVAL_STATES) & d.isNotNull())
        .groupBy(F.col("bill_id").alias("id"))
        .agg(F.min(d).alias("approved_on"))
    )


def time_to_approval_frame(bill: DataFrame, tracking: DataFrame) -> DataFrame:
    """Presentation, first approval and the days between, per approved bill."""
    bills = bill.select("id", parse_date(F.col("presentation_date")).alias("presentation_date")).filter(
        F.col("presentation_date").isNotNull()
    )
    j = bills.join(approvals_frame(tracking), "id")
    return j.select(
        "id", "presentation_date", "approved_on",
        F.datediff(F.col("approved_on"), F.col("presentation_date")).cast("int").alias("days"),
    )


def bill_time_to_approval(spark: SparkSession, root: str) -> DataFrame:
    """Days from presentation to first approval for approved bills."""
    return time_to_approval_frame(read_table(spark, root, "bill"), read_table(spark, root, "bill_tracking"))


def author_productivity(spark: SparkSession, root: str) -> DataFrame:
    """Lead and co-authored bills per member slug, and the first bill date."""
    return productivity_frame(read_table(spark, root, "bill"))


def productivity_frame(bill: DataFrame) -> DataFrame:
    authors = authorship_frame(bill).filter(valid_slug(F.col("congressperson_slug")))
    per_bill = authors.groupBy("congressperson_slug", "bill_id").agg(
        F.min("position").alias("first_position")
    )
    dates = bill.select(F.col("id").alias("bill_id"), parse_date(F.col("presentation_date")).alias("d"))
    j = per_bill.join(dates, "bill_id", "left")
    return j.groupBy("congressperson_slug").agg(
        F.count_if(F.col("first_position") == 1).cast("bigint").alias("lead_bills"),
        F.count_if(F.col("first_position") > 1).cast("bigint").alias("cosponsored_bills"),
        F.min("d").alias("first_bill_date"),
    )


def group_periods(marks: DataFrame) -> DataFrame:
    """Which parliamentary group each member belonged to, and when: the group of the
    day's last roll call, the smallest code if that one shows several."""
    m = with_roll_call_key(marks.filter("parliamentary_group IS NOT NULL")).select(
        "congressperson", F.col("nd").alias("date"), F.col("nt").alias("time"), fix_group_code(F.col("parliamentary_group")).alias("group")
    ).filter("date IS NOT NULL AND time IS NOT NULL")
    calls = m.groupBy("congressperson", "date", "time").agg(F.min("group").alias("group"))
    slugged = calls.join(label_slugs(calls), "congressperson")
    # the greatest time wins, then the smallest code
    latest = F.max_by("group", "time")
    per_call = slugged.groupBy("slug", "date", "time").agg(F.min("group").alias("group"))
    days = per_call.groupBy("slug", "date").agg(latest.alias("author_group"))
    return periods(days, "slug", "date", "author_group")


def author_groups_frame(bill: DataFrame, marks: DataFrame) -> DataFrame:
    """Authors of bills with their group on the day of presentation, and whether it
    differs from the group that proposed the bill."""
    typed = bill.withColumns({
        "presentation_date": parse_date(F.col("presentation_date")), "bill_group": fix_group_code(F.col("parliamentary_group")),
    })
    authors = authorship_frame(typed, ["presentation_date", "bill_group"])
    held = group_periods(marks).withColumnRenamed("slug", "congressperson_slug")
    found = value_as_of(authors, held, "congressperson_slug", "presentation_date", "author_group")
    return found.select(
        "bill_id", "position", "congressperson_slug", "presentation_date", "author_group",
        (F.col("author_group") != F.col("bill_group")).alias("across"),
    )


def author_groups(spark: SparkSession, root: str) -> DataFrame:
    """Who signed bills across group lines."""
    return author_groups_frame(read_table(spark, root, "bill"), read_table(spark, root, "roll_call_mark"))


def status_paths_frame(tracking: DataFrame) -> DataFrame:
    """How often one status follows another on the way of a bill, in how many bills,
    and the median number of days from the start of the one to the start of the other."""
    rows = tracking.distinct().select(
        "bill_id", parse_date(F.col("date")).alias("date"), slugify(F.col("status")).alias("status"), F.col("status").alias("text"), "ingested_at"
    ).filter("date IS NOT NULL AND status != ''")
    steps = Window.partitionBy("bill_id").orderBy("date", "ingested_at", F.desc("text"))
    stays = rows.withColumn("before", F.lag("status").over(steps)).filter("before IS NULL OR before != status")
    changes = stays.select("bill_id", F.col("before").alias("from_status"), F.col("status").alias("to_status"), F.date_diff("date", F.lag("date").over(steps)).alias("days"))
    return changes.filter("from_status IS NOT NULL").groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("bill_id").alias("bills"), F.median("days").alias("median_days")
    )


def bill_status_paths(spark: SparkSession, root: str) -> DataFrame:
    """How bills move through Congress."""
    return status_paths_frame(read_table(spark, root, "bill_tracking"))


def bill_group_codes_frame(bill: DataFrame, marks: DataFrame) -> DataFrame:
    """Bills whose fixed proposing group code is not a known group code."""
    known = (
        marks.select(fix_group_code(F.col("parliamentary_group")).alias("parliamentary_group"))
        .filter(F.col("parliamentary_group").isNotNull())
        .distinct()
    )
    fixed = bill.select("id", fix_group_code(F.col("parliamentary_group")).alias("parliamentary_group")).filter(
        F.col("parliamentary_group").isNotNull()
    )
    return fixed.join(known, "parliamentary_group", "left_anti").select("id", "parliamentary_group")


def bill_group_codes(spark: SparkSession, root: str) -> DataFrame:
    """Bills with an unknown group code (the bill build fails on any)."""
    return bill_group_codes_frame(read_table(spark, root, "bill"), read_table(spark, root, "roll_call_mark"))


def bill_legislature_patch(
    spark: SparkSession, root: str, patches: Mapping[str, Mapping[str, object]] | None = None
) -> DataFrame:
    """Bills with their legislature corrected from a patch list."""
    bill = read_table(spark, root, "bill").select("id", "legislature")
    return override_by_key(bill, "id", patches or LEGISLATURE_PATCHES)


def author_members(bill: DataFrame) -> DataFrame:
    """Distinct (member slug, bill) pairs of the co-signing network."""
    a = authorship_frame(bill).filter(valid_slug(F.col("congressperson_slug")))
    return a.select(F.col("congressperson_slug").alias("member"), "bill_id").distinct()


def coauthorship_pairs_frame(bill: DataFrame) -> DataFrame:
    pairs = co_occurrence(author_members(bill), "member", "bill_id")
    return pairs.select("member_a", "member_b", F.col("common").alias("bills"))


def coauthorship_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Member pairs with the number of bills they co-signed."""
    return coauthorship_pairs_frame(read_table(spark, root, "bill"))


def coauthorship_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of co-signing members, labelled by their smallest slug.
    Each author is linked to the first one of the bill, which connects the same members
    as all pairs would."""
    signed = author_members(read_table(spark, root, "bill"))
    first = signed.groupBy("bill_id").agg(F.min("member").alias("dst"))
    comp = connected_components(signed.join(first, "bill_id").select(F.col("member").alias("src"), "dst").distinct())
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("congressperson_slug"), "component", "size")


def coauthorship_rank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank (damping 0.85) of the co-signing network."""
    bill = read_table(spark, root, "bill")
    members = author_members(bill).select("member").distinct()
    pairs = coauthorship_pairs_frame(bill)
    edges = pairs.select(F.col("member_a").alias("src"), F.col("member_b").alias("dst"), F.col("bills").alias("weight"))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    ranks = pagerank(both, members)
    return ranks.select(F.col("id").alias("congressperson_slug"), "rank")


def grouped_bill_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of bills linked by grouping, labelled by their smallest id."""
    links = grouped_links_frame(read_table(spark, root, "bill")).filter(
        F.col("bill_id") != F.col("grouped_initiative")
    )
    edges = links.select(F.col("bill_id").alias("src"), F.col("grouped_initiative").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return comp.join(sizes, "component").select("id", F.col("component").alias("cluster"), "size")


# Reference SQL (DuckDB) for the bill queries, used by the tests.

AUTHORS_CTE = f"""
au AS (
  SELECT id AS bill_id, unnest(range(1, len(authors) + 1))::INTEGER AS position, unnest(authors) AS congressperson
  FROM bill
),
aus AS (SELECT *, {q.label_slug('congressperson')} AS congressperson_slug FROM au)"""

BILL_AUTHORSHIP_SQL = f"""
WITH {AUTHORS_CTE.strip()}
SELECT bill_id, position, congressperson, CASE WHEN position = 1 THEN 'AUTOR' ELSE 'COAUTOR' END AS authorship_type,
  congressperson_slug FROM aus
"""

TRACKING_COMMITTEES_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN committee IS NULL THEN [NULL] ELSE string_split(committee, ';') END AS toks
  FROM bill_tracking WHERE committee IS NULL OR committee <> ''
),
e AS (SELECT bill_id, date, unnest(toks) AS committee, status, ingested_at FROM t)
SELECT bill_id, date, committee, nullif(trim(committee), '') AS committee_clean,
  {q.slug("nullif(trim(committee), '')")} AS committee_slug, status, {q.slug('status')} AS status_slug, ingested_at
FROM e
"""

GROUPED_INITIATIVE_LINKS_SQL = """
WITH l AS (SELECT id AS bill_id, unnest(grouped_with) AS grouped_initiative FROM bill)
SELECT bill_id, grouped_initiative FROM l WHERE grouped_initiative IN (SELECT id FROM bill)
"""

BILL_DATES_SQL = f"""
WITH b AS (SELECT id, {q.any_date('presentation_date')} AS presentation_date FROM bill),
t AS (SELECT bill_id AS id, {q.any_date('date')} AS d FROM bill_tracking)
SELECT b.id, b.presentation_date, min(t.d) AS first_tracking_date, max(t.d) AS last_tracking_date,
  (count(*) FILTER (WHERE t.d < b.presentation_date))::BIGINT AS tracking_before_presentation
FROM b LEFT JOIN t ON b.id = t.id GROUP BY b.id, b.presentation_date
"""

BILL_CURRENT_STATUS_SQL = f"""
WITH t AS (SELECT DISTINCT bill_id, date, committee, status, detail, ingested_at FROM bill_tracking
           WHERE bill_id IN (SELECT id FROM bill)),
r AS (
  SELECT bill_id, {q.iso_date('date')} AS d, status, ingested_at FROM t
),
l AS (
  SELECT bill_id, arg_min(d, (-epoch(d)::BIGINT, -epoch_us(ingested_at), status)) FILTER (WHERE d IS NOT NULL) AS status_date,
    arg_min(status, (-epoch(d)::BIGINT, -epoch_us(ingested_at), status)) FILTER (WHERE d IS NOT NULL) AS status,
    count(*) AS n
  FROM r GROUP BY 1
)
SELECT bill.id, l.status_date, trim(l.status) AS status, coalesce(l.n, 0)::BIGINT AS tracking_rows
FROM bill LEFT JOIN l ON bill.id = l.bill_id
"""

COMMITTEE_WORKLOAD_SQL = f"""
WITH t AS (SELECT DISTINCT bill_id, date, committee, status, detail, ingested_at FROM bill_tracking),
e AS (
  SELECT DISTINCT bill_id, date, committee, status, detail, ingested_at, trim(unnest(string_split(committee, ';'))) AS c
  FROM t WHERE {q.iso_date('date')} IS NOT NULL AND committee IS NOT NULL
)
SELECT c AS committee, {q.month(q.iso_date('date'))} AS month, count(DISTINCT bill_id)::BIGINT AS bills,
  count(*)::BIGINT AS tracking_rows
FROM e WHERE c <> '' GROUP BY 1, 2
"""

BILL_TIME_TO_APPROVAL_SQL = f"""
WITH a AS (
  SELECT bill_id AS id, min({q.iso_date('date')}) AS approved_on FROM bill_tracking
  WHERE upper(trim(status)) IN ('APROBADO', 'PUBLICADO EN EL DIARIO OFICIAL') AND {q.iso_date('date')} IS NOT NULL
  GROUP BY 1
),
b AS (SELECT id, {q.any_date('presentation_date')} AS presentation_date FROM bill)
SELECT b.id, b.presentation_date, a.approved_on, (a.approved_on - b.presentation_date)::INTEGER AS days
FROM b JOIN a USING (id) WHERE b.presentation_date IS NOT NULL
"""

AUTHOR_PRODUCTIVITY_SQL = f"""
WITH {AUTHORS_CTE.strip()},
pb AS (
  SELECT congressperson_slug, bill_id, min(position) AS fp FROM aus
  WHERE congressperson_slug IS NOT NULL AND congressperson_slug <> '' GROUP BY 1, 2
)
SELECT congressperson_slug, (count(*) FILTER (WHERE fp = 1))::BIGINT AS lead_bills,
  (count(*) FILTER (WHERE fp > 1))::BIGINT AS cosponsored_bills,
  min({q.any_date('bill.presentation_date')}) AS first_bill_date
FROM pb LEFT JOIN bill ON bill.id = pb.bill_id GROUP BY 1
"""

BILL_GROUP_CODES_SQL = f"""
WITH k AS (SELECT DISTINCT {q.fixed_group('parliamentary_group')} AS g FROM roll_call_mark)
SELECT id, {q.fixed_group('parliamentary_group')} AS parliamentary_group FROM bill
WHERE parliamentary_group IS NOT NULL AND {q.fixed_group('parliamentary_group')} NOT IN (SELECT g FROM k WHERE g IS NOT NULL)
"""

AUTHOR_GROUPS_SQL = f"""
WITH m AS (
  SELECT {q.label_slug('congressperson')} AS slug, {q.any_date('date')} AS d, {q.clock('time')} AS t, {q.fixed_group('parliamentary_group')} AS g
  FROM roll_call_mark WHERE parliamentary_group IS NOT NULL
),
a AS (
  SELECT id AS bill_id, unnest(range(1, len(authors) + 1))::INTEGER AS position, unnest(authors) AS author,
    {q.any_date('presentation_date')} AS presentation_date, {q.fixed_group('parliamentary_group')} AS bill_group FROM bill
),
s AS (SELECT *, {q.label_slug('author')} AS congressperson_slug FROM a),
latest AS (
  SELECT s.congressperson_slug, s.presentation_date, arg_min(m.g, (-epoch(m.d)::BIGINT, -epoch(m.t::TIME)::BIGINT, m.g)) AS author_group
  FROM (SELECT DISTINCT congressperson_slug, presentation_date FROM s WHERE congressperson_slug <> '') s
  JOIN m ON m.slug = s.congressperson_slug AND m.d <= s.presentation_date AND m.t IS NOT NULL GROUP BY 1, 2
)
SELECT bill_id, position, s.congressperson_slug, s.presentation_date, author_group, author_group <> bill_group AS across
FROM s LEFT JOIN latest ON latest.congressperson_slug = s.congressperson_slug AND latest.presentation_date = s.presentation_date
"""

BILL_STATUS_PATHS_SQL = f"""
WITH r AS (
  SELECT DISTINCT *, {q.any_date('date')} AS d, {q.slug('status')} AS s FROM bill_tracking
),
o AS (
  SELECT *, lag(s) OVER w AS before FROM r WHERE d IS NOT NULL AND s <> '' WINDOW w AS (PARTITION BY bill_id ORDER BY d, ingested_at, status DESC)
),
stays AS (
  SELECT *, lag(d) OVER w AS since FROM o WHERE before IS NULL OR before <> s WINDOW w AS (PARTITION BY bill_id ORDER BY d, ingested_at, status DESC)
)
SELECT before AS from_status, s AS to_status, count(*)::BIGINT AS changes, count(DISTINCT bill_id)::BIGINT AS bills,
  median(d - since)::DOUBLE AS median_days
FROM stays WHERE before IS NOT NULL GROUP BY 1, 2
"""

BILL_LEGISLATURE_PATCH_SQL = f"""
SELECT id, CASE WHEN id IN ({", ".join("'" + b + "'" for b in LEGISLATURE_PATCHES)})
  THEN 'Primera Legislatura Ordinaria 2022' ELSE legislature END AS legislature,
  id IN ({", ".join("'" + b + "'" for b in LEGISLATURE_PATCHES)}) AS patched
FROM bill
"""

COAUTHORSHIP_PAIRS_SQL = f"""
WITH {AUTHORS_CTE.strip()},
m AS (SELECT DISTINCT congressperson_slug AS s, bill_id FROM aus WHERE congressperson_slug IS NOT NULL AND congressperson_slug <> '')
SELECT a.s AS member_a, b.s AS member_b, count(*)::BIGINT AS bills
FROM m a JOIN m b ON a.bill_id = b.bill_id AND a.s < b.s GROUP BY 1, 2
"""

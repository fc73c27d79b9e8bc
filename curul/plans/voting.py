"""Voting behaviour: agreement between members, group cohesion and loyalty,
group switches, absence streaks and voting blocs.

Per-member sequences (switches, streaks) are computed in two levels so that a
member with a very long history is never sorted in one task: the history is
cut into monthly chunks, each chunk is summarised with a window partitioned
by (member, month), and the summaries (a few dozen per member) are combined
in order. Member pairs are counted with the tiled co-occurrence operator.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curul.functions.parse import fix_group_code, month_label
from curul.functions.text import label_slug
from curul.operators.graph import connected_components
from curul.operators.pairs import co_occurrence
from curul.plans import duckdb_sql as q
from curul.plans.sessions import ATTENDANCE, VOTE, distinct_marks, label_slugs, per_label_valid, with_roll_call_key
from curul.session import shared_dir
from curul.sources.parquet import read_table

# Vote positions and their integer codes for the pair kernel.
POSITIONS = {"SI": 1, "NO": 2, "ABST": 3}
ABSENCES = ["AUS", "FA"]
MARKS_PER_TASK = 250_000


def keyed_marks(marks: DataFrame, kind: str | None, distinct: bool = True) -> DataFrame:
    """Marks with roll-call key and member slug, exact repeats once unless the
    caller's aggregates ignore them anyway (``distinct`` false); rows with an
    unreadable key or an empty slug are dropped. The slug is computed once
    per distinct label and broadcast (labels are few, marks many)."""
    rows = marks if kind is None else marks.filter(F.col("kind") == kind)
    m = with_roll_call_key(distinct_marks(rows) if distinct else rows).filter(F.col("nd").isNotNull() & F.col("nt").isNotNull())
    return m.join(F.broadcast(label_slugs(rows)), "congressperson")


def member_positions(marks: DataFrame) -> DataFrame:
    """One position per (member, vote); a member with two different
    positions in one vote has none there."""
    v = keyed_marks(marks, VOTE, distinct=False).filter(F.col("result").isin(list(POSITIONS)))
    per = v.groupBy("slug", "nd", "nt").agg(F.min("result").alias("lo"), F.max("result").alias("hi"))
    code = F.lit(None).cast("int")
    for pos, c in POSITIONS.items():
        code = F.when(F.col("lo") == pos, F.lit(c)).otherwise(code)
    return per.filter(F.col("lo") == F.col("hi")).select(
        "slug", F.concat_ws(" ", F.col("nd").cast("string"), F.col("nt")).alias("vote"), code.alias("position")
    )


def agreement_frame(positions: DataFrame) -> DataFrame:
    """Shared votes of each pair of members, and how often they agreed, from ``member_positions``."""
    pairs = co_occurrence(positions, "slug", "vote", "position")
    return pairs.select(
        "member_a", "member_b", "common", "agree",
        (F.col("agree").cast("double") / F.col("common").cast("double")).alias("agreement"),
    )


def vote_agreement_pairs(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of members, shared votes and how often they agreed."""
    return agreement_frame(member_positions(read_table(spark, root, "roll_call_mark")))


def group_vote_counts(marks: DataFrame) -> DataFrame:
    """Per (fixed group, vote): yes and no marks (exact repeats once)."""
    v = with_roll_call_key(distinct_marks(marks, VOTE)).filter(F.col("nd").isNotNull() & F.col("nt").isNotNull())
    g = fix_group_code(F.col("parliamentary_group"))
    return (
        v.filter(g.isNotNull())
        .groupBy(g.alias("parliamentary_group"), "nd", "nt")
        .agg(F.count_if(F.col("result") == "SI").alias("y"), F.count_if(F.col("result") == "NO").alias("n"))
    )


def group_cohesion(spark: SparkSession, root: str) -> DataFrame:
    """Mean |yes - no| / (yes + no) per group over its votes."""
    c = group_vote_counts(read_table(spark, root, "roll_call_mark")).filter(F.col("y") + F.col("n") > 0)
    idx = F.abs(F.col("y") - F.col("n")).cast("double") / (F.col("y") + F.col("n")).cast("double")
    return c.groupBy("parliamentary_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("votes"), F.avg(idx).alias("cohesion")
    )


def loyalty_frame(marks: DataFrame) -> DataFrame:
    """Per member: yes and no votes in which their group had a majority, and how
    many matched it. Marks are counted per label once; a window over those
    counts gives each group's majority, so the marks are read a single time."""
    cast = distinct_marks(marks, VOTE).filter(F.col("result").isin("SI", "NO") & F.col("parliamentary_group").isNotNull())
    counts = cast.groupBy("date", "time", "parliamentary_group", "congressperson").agg(
        F.count_if(F.col("result") == "SI").alias("y"), F.count_if(F.col("result") == "NO").alias("n")
    )
    keyed = with_roll_call_key(counts).filter(F.col("nd").isNotNull() & F.col("nt").isNotNull())
    group = Window.partitionBy(fix_group_code(F.col("parliamentary_group")), "nd", "nt")
    lead = keyed.withColumn("lead", F.sum(F.col("y") - F.col("n")).over(group)).filter("lead <> 0")
    per_label = lead.groupBy("congressperson").agg(
        F.sum(F.col("y") + F.col("n")).alias("votes"), F.sum(F.when(F.col("lead") > 0, F.col("y")).otherwise(F.col("n"))).alias("with_group")
    )
    slugged = per_label.withColumn("slug", label_slug(F.col("congressperson"))).filter(per_label_valid(F.col("slug"), F.col("votes")))
    return slugged.groupBy(F.col("slug").alias("congressperson_slug")).agg(
        F.sum("votes").alias("votes"), F.sum("with_group").alias("with_group"),
        (F.sum("with_group").cast("double") / F.sum("votes").cast("double")).alias("loyalty"),
    )


def member_group_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Share of a member's yes/no votes that matched their group's majority."""
    return loyalty_frame(read_table(spark, root, "roll_call_mark"))


def group_switches(spark: SparkSession, root: str) -> DataFrame:
    """Members whose group changed over time: first and last group and the
    number of changes between consecutive (roll call, group) entries."""
    m = keyed_marks(read_table(spark, root, "roll_call_mark"), None, distinct=False)
    g = fix_group_code(F.col("parliamentary_group"))
    entries = m.filter(g.isNotNull()).select(
        "slug", "nd", "nt", g.alias("grp"), month_label(F.col("nd")).alias("chunk")
    ).distinct()
    # level 1: per member and month, ordered entries
    w = Window.partitionBy("slug", "chunk").orderBy("nd", "nt", "grp")
    inner = entries.withColumn("prev", F.lag("grp").over(w)).groupBy("slug", "chunk").agg(
        F.count_if(F.col("prev").isNotNull() & (F.col("prev") != F.col("grp"))).alias("inner"),
        F.min_by("grp", F.struct("nd", "nt", "grp")).alias("first"),
        F.max_by("grp", F.struct("nd", "nt", "grp")).alias("last"),
    )
    # level 2: combine monthly chunks in order
    w2 = Window.partitionBy("slug").orderBy("chunk")
    chunks = inner.withColumn("prev_last", F.lag("last").over(w2))
    per = chunks.groupBy("slug").agg(
        (F.sum("inner") + F.count_if(F.col("prev_last").isNotNull() & (F.col("prev_last") != F.col("first")))).alias(
            "switches"
        ),
        F.min_by("first", "chunk").alias("first_group"),
        F.max_by("last", "chunk").alias("last_group"),
    )
    return per.filter(F.col("switches") > 0).select(
        F.col("slug").alias("congressperson_slug"), "first_group", "last_group",
        F.col("switches").cast("bigint").alias("switches"),
    )


def absence_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive unexcused absences per member."""
    marks = read_table(spark, root, "roll_call_mark")
    missed = F.coalesce(F.col("result").isin(ABSENCES), F.lit(False)).cast("int").alias("missed")
    m = keyed_marks(marks, ATTENDANCE, distinct=False).select("slug", month_label(F.col("nd")).alias("chunk"), "nd", "nt", missed)
    # dealt once, for all that follows within a chunk, to so many tasks that each has few marks to sort
    tasks = marks.filter(F.col("kind") == ATTENDANCE).count() // MARKS_PER_TASK + 1
    calls = m.repartition(tasks, "slug", "chunk").groupBy("slug", "chunk", "nd", "nt").agg(F.max("missed").alias("a"))
    # level 1: runs inside each (member, month) chunk; a run's group also holds the attended call before it
    w = Window.partitionBy("slug", "chunk").orderBy("nd", "nt")
    c = calls.withColumn("i", F.row_number().over(w))
    c = c.withColumn("run_id", F.col("i") - F.sum("a").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    absent = F.col("a") == 1
    runs = c.groupBy("slug", "chunk", "run_id").agg(
        F.sum("a").alias("len"), F.min(F.when(absent, F.col("i"))).alias("first_i"), F.max(F.when(absent, F.col("i"))).alias("last_i"),
        F.min(F.when(absent, F.col("nd"))).alias("start"), F.count(F.lit(1)).alias("calls"), F.min("nd").alias("since"),
    )
    per_chunk = runs.groupBy("slug", "chunk").agg(
        F.sum("calls").alias("n"), F.min("since").alias("chunk_start"),
        F.coalesce(F.max(F.when(F.col("first_i") == 1, F.col("len"))), F.lit(0)).alias("prefix"),
        F.max_by(F.struct("last_i", "len"), "last_i").alias("last_run"),
        F.max_by("start", F.struct("len", F.lit(0) - F.unix_date("start"))).alias("best_start"),
        F.max("len").alias("best"),
        F.max_by("start", "last_i").alias("suffix_start"),
    )
    suffix = F.when(F.col("last_run.last_i") == F.col("n"), F.col("last_run.len")).otherwise(0)
    s = per_chunk.withColumn("suffix", suffix).drop("last_run")
    s = s.withColumn("full", F.col("prefix") == F.col("n"))
    # level 2: a streak may cross chunk boundaries; carry the run open at the
    # end of each chunk into the next one
    w2 = Window.partitionBy("slug").orderBy("chunk")
    upto = w2.rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("ord", F.row_number().over(w2))
    s = s.withColumn("last_break", F.max(F.when(~F.col("full"), F.col("ord"))).over(upto))
    # run open at the end of this chunk: chunks since the last non-full chunk
    # are all absences, plus that chunk's suffix
    s = s.withColumn("grp_break", F.coalesce(F.col("last_break"), F.lit(0)))
    wg = Window.partitionBy("slug", "grp_break").orderBy("ord").rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn(
        "open_len",
        F.sum(F.when(F.col("full"), F.col("n")).otherwise(F.col("suffix"))).over(wg),
    ).withColumn(
        "open_start",
        F.first(F.when(F.col("full") & (F.col("grp_break") == 0), F.col("chunk_start")).otherwise(
            F.when(F.col("suffix") > 0, F.col("suffix_start")).otherwise(F.lit(None).cast("date"))
        ), ignorenulls=True).over(wg),
    )
    s = s.withColumn("prev_open_len", F.lag("open_len").over(w2)).withColumn("prev_open_start", F.lag("open_start").over(w2))
    # candidates: best inside a chunk, and a run entering a non-full chunk from the previous one
    crossing_len = F.when(~F.col("full") & (F.coalesce(F.col("prev_open_len"), F.lit(0)) > 0),
                          F.col("prev_open_len") + F.col("prefix"))
    crossing_start = F.col("prev_open_start")
    cands = s.select(
        "slug",
        F.array(
            F.struct(F.col("best").alias("len"), F.col("best_start").alias("start")),
            F.struct(crossing_len.alias("len"), crossing_start.alias("start")),
            F.struct(F.when(F.col("full"), F.col("open_len")).alias("len"), F.col("open_start").alias("start")),
        ).alias("c"),
    ).select("slug", F.explode("c").alias("c")).filter(F.col("c.len") > 0)
    best = cands.groupBy("slug").agg(
        F.max_by(F.col("c.start"), F.struct(F.col("c.len"), F.lit(0) - F.unix_date(F.col("c.start")))).alias("start_date"),
        F.max(F.col("c.len")).alias("longest"),
    )
    return best.select(
        F.col("slug").alias("congressperson_slug"), F.col("longest").cast("bigint").alias("longest"), "start_date"
    )


def missed_votes_frame(marks: DataFrame) -> DataFrame:
    """Votes that members missed after they had answered the day's roll call. Leave is no miss."""
    m = keyed_marks(marks, None, distinct=False)
    arrived = F.min(F.when((F.col("kind") == ATTENDANCE) & (F.col("result") == "PRE"), F.col("nt")))
    arrivals = m.groupBy("slug", "nd").agg(arrived.alias("arrived")).filter("arrived IS NOT NULL")
    votes = m.filter(F.col("kind") == VOTE).groupBy("slug", "nd", "nt").agg(
        (F.count_if(F.col("result").isin("AUS", "SINRES")) > 0).alias("absent"), (F.count_if(F.col("result").isin(list(POSITIONS))) > 0).alias("voted")
    )
    after = votes.join(arrivals, ["slug", "nd"]).filter(F.col("nt") > F.col("arrived"))
    counts = after.groupBy(F.col("slug").alias("congressperson_slug")).agg(
        F.count_distinct("nd").alias("days"), F.count(F.lit(1)).alias("votes"), F.count_if(F.col("absent") & ~F.col("voted")).alias("missed")
    )
    return counts.withColumn("missed_percentage", F.col("missed") / F.col("votes") * 100)


def present_but_not_voting(spark: SparkSession, root: str) -> DataFrame:
    """Members who answer the roll call and then miss the votes of the same day."""
    return missed_votes_frame(read_table(spark, root, "roll_call_mark"))


def agreement_above_chance(pairs: DataFrame) -> DataFrame:
    """Pairs that agree far more often than pairs do on average.

    Of ``common`` votes a pair would agree on a share p, the average over all
    pairs, give or take sqrt(p(1-p) / common). Pairs stay that exceed p by so
    many of these steps that among as many pairs chance would hardly yield one.
    """
    agreed = F.col("agreement") * F.col("common")
    stats = pairs.agg((F.sum(agreed) / F.sum("common")).alias("p"), F.count(F.lit(1)).alias("pairs")).first()
    p, count = stats["p"] or 0.0, max(stats["pairs"], 2)
    steps = math.sqrt(2 * math.log(count)) + 1
    return pairs.filter(F.col("agreement") - p > steps * F.sqrt(F.lit(p * (1 - p)) / F.col("common")))


def vote_blocs(spark: SparkSession, root: str) -> DataFrame:
    """Voting blocs: members linked when they agree more often than chance
    explains; a bloc is a connected component of that graph, labelled by its
    smallest slug. Members without such a link are a bloc of one."""
    shared_dir(spark)
    positions = member_positions(read_table(spark, root, "roll_call_mark")).checkpoint()
    # read several times, and tiny next to the votes they are counted from
    pairs = agreement_frame(positions).checkpoint()
    return blocs_frame(pairs, positions.select(F.col("slug").alias("id")).distinct().checkpoint())


def blocs_frame(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Bloc and its size for each of ``members`` (column ``id``)."""
    edges = agreement_above_chance(pairs).select(F.col("member_a").alias("src"), F.col("member_b").alias("dst"))
    comp = connected_components(edges, members)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("congressperson_slug"), F.col("component").alias("bloc"), "size"
    )


# Reference SQL (DuckDB) for the voting queries, used by the tests.

_VOTE_KEYED = f"""
vm AS (SELECT DISTINCT * FROM roll_call_mark WHERE kind = 'VOTACION'),
vk AS (
  SELECT {q.any_date('date')} AS nd, {q.clock('time')} AS nt, {q.label_slug('congressperson')} AS slug,
    {q.fixed_group('parliamentary_group')} AS grp, result FROM vm
),
vv AS (SELECT * FROM vk WHERE nd IS NOT NULL AND nt IS NOT NULL)"""

GROUP_COHESION_SQL = f"""
WITH {_VOTE_KEYED.strip()},
c AS (SELECT grp, nd, nt, count(*) FILTER (WHERE result = 'SI') AS y, count(*) FILTER (WHERE result = 'NO') AS n
      FROM vv WHERE grp IS NOT NULL GROUP BY ALL)
SELECT grp AS parliamentary_group, count(*)::BIGINT AS votes, avg(abs(y - n)::DOUBLE / (y + n)) AS cohesion
FROM c WHERE y + n > 0 GROUP BY 1
"""

MEMBER_GROUP_LOYALTY_SQL = f"""
WITH {_VOTE_KEYED.strip()},
c AS (SELECT grp, nd, nt, count(*) FILTER (WHERE result = 'SI') AS y, count(*) FILTER (WHERE result = 'NO') AS n
      FROM vv WHERE grp IS NOT NULL GROUP BY ALL),
mj AS (SELECT grp, nd, nt, CASE WHEN y > n THEN 'SI' WHEN n > y THEN 'NO' END AS maj FROM c),
k AS (
  SELECT vv.slug, vv.result = mj.maj AS ok FROM vv JOIN mj USING (grp, nd, nt)
  WHERE mj.maj IS NOT NULL AND vv.result IN ('SI', 'NO') AND vv.slug IS NOT NULL AND vv.slug <> ''
)
SELECT slug AS congressperson_slug, count(*)::BIGINT AS votes, (count(*) FILTER (WHERE ok))::BIGINT AS with_group,
  (count(*) FILTER (WHERE ok))::DOUBLE / count(*) AS loyalty
FROM k GROUP BY 1
"""

VOTE_AGREEMENT_PAIRS_SQL = f"""
WITH {_VOTE_KEYED.strip()},
p AS (
  SELECT slug, nd, nt, min(result) AS pos FROM vv
  WHERE result IN ('SI', 'NO', 'ABST') AND slug IS NOT NULL AND slug <> ''
  GROUP BY ALL HAVING min(result) = max(result)
)
SELECT a.slug AS member_a, b.slug AS member_b, count(*)::BIGINT AS common,
  (count(*) FILTER (WHERE a.pos = b.pos))::BIGINT AS agree,
  (count(*) FILTER (WHERE a.pos = b.pos))::DOUBLE / count(*) AS agreement
FROM p a JOIN p b ON a.nd = b.nd AND a.nt = b.nt AND a.slug < b.slug GROUP BY 1, 2
"""

GROUP_SWITCHES_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM roll_call_mark),
k AS (
  SELECT DISTINCT {q.label_slug('congressperson')} AS slug, {q.any_date('date')} AS nd, {q.clock('time')} AS nt,
    {q.fixed_group('parliamentary_group')} AS grp FROM m
),
e AS (
  SELECT *, lag(grp) OVER (PARTITION BY slug ORDER BY nd, nt, grp) AS prev,
    row_number() OVER (PARTITION BY slug ORDER BY nd, nt, grp) AS rn,
    row_number() OVER (PARTITION BY slug ORDER BY nd DESC, nt DESC, grp DESC) AS rrn
  FROM k WHERE nd IS NOT NULL AND nt IS NOT NULL AND grp IS NOT NULL AND slug IS NOT NULL AND slug <> ''
)
SELECT slug AS congressperson_slug, max(CASE WHEN rn = 1 THEN grp END) AS first_group,
  max(CASE WHEN rrn = 1 THEN grp END) AS last_group,
  (count(*) FILTER (WHERE prev IS NOT NULL AND prev <> grp))::BIGINT AS switches
FROM e GROUP BY 1 HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> grp) > 0
"""

ABSENCE_STREAKS_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM roll_call_mark WHERE kind = 'ASISTENCIA'),
k AS (
  SELECT {q.label_slug('congressperson')} AS slug, {q.any_date('date')} AS nd, {q.clock('time')} AS nt,
    result IN ('AUS', 'FA') AS ab FROM m
),
c AS (
  SELECT slug, nd, nt, bool_or(coalesce(ab, false)) AS a FROM k
  WHERE nd IS NOT NULL AND nt IS NOT NULL AND slug IS NOT NULL AND slug <> '' GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY slug ORDER BY nd, nt)
    - sum(a::INT) OVER (PARTITION BY slug ORDER BY nd, nt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM c
),
s AS (SELECT slug, g, count(*) AS len, min(nd) AS start FROM r WHERE a GROUP BY 1, 2)
SELECT slug AS congressperson_slug, max(len)::BIGINT AS longest, arg_min(start, (-len, start)) AS start_date
FROM s GROUP BY 1
"""

PRESENT_BUT_NOT_VOTING_SQL = f"""
WITH m AS (
  SELECT {q.label_slug('congressperson')} AS slug, {q.any_date('date')} AS d, {q.clock('time')} AS t, kind, result FROM roll_call_mark
),
a AS (SELECT slug, d, min(t) AS arrived FROM m WHERE kind = 'ASISTENCIA' AND result = 'PRE' GROUP BY 1, 2),
v AS (
  SELECT slug, d, t, count(*) FILTER (WHERE result IN ('AUS', 'SINRES')) > 0
    AND count(*) FILTER (WHERE result IN ('SI', 'NO', 'ABST')) = 0 AS missed
  FROM m JOIN a USING (slug, d) WHERE kind = 'VOTACION' AND t > arrived AND slug <> '' GROUP BY 1, 2, 3
)
SELECT slug AS congressperson_slug, count(DISTINCT d)::BIGINT AS days, count(*)::BIGINT AS votes,
  count_if(missed)::BIGINT AS missed, count_if(missed) / count(*) * 100 AS missed_percentage
FROM v GROUP BY 1
"""

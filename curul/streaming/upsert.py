"""Incremental merge of newly scraped member marks into a table holding one
current mark per member and roll call.

Each run takes the marks scraped since the last merged instant (kept in a
small progress table written after the merge), merges them by key
(roll-call date, time, member slug) and records the new instant. Within a
key the row with the greatest ``ingested_at`` wins, ties going to the
smaller result with NULL last; the rule is a min over a struct, so the
outcome is the same whatever the batch boundaries or the order of rows.

The table is kept in parts, one for each roll-call month. A batch reads and
writes only the months it touches, and readers see them all at once. A run that
stops at any point leaves the table as it was; what it didn't record is merged
again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from curul.functions.parse import month_label, parse_date
from curul.plans.sessions import label_slugs, with_roll_call_key
from curul.sinks.parts import read_parts, replace_parts
from curul.sinks.tables import publish_table, read_latest, table_root

KEY = ["date", "time", "congressperson_slug"]
CURRENT_SCHEMA = (
    "date date, time string, congressperson_slug string, kind string, parliamentary_group string, result string, ingested_at timestamp"
)
CURRENT_COLUMNS = [field.split()[0] for field in CURRENT_SCHEMA.split(", ")]


def keyed(marks: DataFrame) -> DataFrame:
    """Marks with their merge key; unreadable keys and empty slugs dropped."""
    m = with_roll_call_key(marks).filter(F.col("nd").isNotNull() & F.col("nt").isNotNull())
    # labels are few, marks many
    m = m.join(F.broadcast(label_slugs(marks).withColumnRenamed("slug", "congressperson_slug")), "congressperson")
    return m.select(
        F.col("nd").alias("date"), F.col("nt").alias("time"), "congressperson_slug", "kind",
        "parliamentary_group", "result", "ingested_at",
    )


def latest_order() -> Column:
    """Sorts the rows of a key: greatest ingested_at first, then smallest result (NULL last)."""
    return F.struct(
        (-F.unix_micros(F.col("ingested_at"))).alias("i"),
        F.col("result").isNull().alias("rn"),
        F.coalesce(F.col("result"), F.lit("")).alias("r"),
        F.col("kind").alias("kind"),
        F.col("parliamentary_group").alias("parliamentary_group"),
        F.col("result").alias("result"),
        F.col("ingested_at").alias("ingested_at"),
    )


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The first row of each key in ``latest_order``."""
    # hardly any rows share a key: dealt first, they are sorted once and not also before the shuffle
    best = rows.repartition(*KEY).groupBy(*KEY).agg(F.min(latest_order()).alias("b"))
    return best.select(*KEY, "b.kind", "b.parliamentary_group", "b.result", "b.ingested_at")


def last_merged(spark: SparkSession, progress: str, warehouse: str | None = None) -> dt.datetime | None:
    p = read_latest(spark, progress, warehouse)
    return None if p is None else p.agg(F.max("merged_until")).first()[0]


def current_marks(spark: SparkSession, table: str = "current_marks", warehouse: str | None = None) -> DataFrame:
    """The merged table; empty before the first merge."""
    found = read_parts(spark, table_root(spark, table, warehouse))
    return spark.createDataFrame([], CURRENT_SCHEMA) if found is None else found.select(*CURRENT_COLUMNS)


def merge_batch(
    spark: SparkSession,
    marks: DataFrame,
    until: dt.datetime | None = None,
    table: str = "current_marks",
    progress: str = "current_marks_progress",
    warehouse: str | None = None,
) -> DataFrame:
    """Merge the marks scraped since the last merged instant, and up to
    ``until`` if it is given, into ``table``, rewriting only the roll-call months
    the batch touches. Then record the greatest ``ingested_at`` of the batch as
    merged. Marks of that very instant are merged again next time, since more of
    them may follow; a repeat changes nothing. Returns the whole table."""
    target = table_root(spark, table, warehouse)
    since = last_merged(spark, progress, warehouse)
    batch = marks if until is None else marks.filter(F.col("ingested_at") <= F.lit(until))
    if since is not None:
        batch = batch.filter(F.col("ingested_at") >= F.lit(since))
    newest = batch.agg(F.max("ingested_at")).first()[0]
    rows = keyed(batch)
    dates = batch.select("date").distinct().select(month_label(parse_date(F.col("date"))).alias("mes"))
    months = [r["mes"] for r in dates.dropna().distinct().collect()]
    current = read_parts(spark, target, months)
    if current is not None:
        rows = rows.unionByName(current.select(*CURRENT_COLUMNS))
    merged = latest_per_key(rows).withColumn("mes", month_label(F.col("date")))
    # a mark that was only scraped again is no change
    replace_parts(merged, target, "mes", compared=[c for c in CURRENT_COLUMNS if c != "ingested_at"])
    if newest is not None:
        publish_table(spark.createDataFrame([Row(merged_until=newest)], "merged_until timestamp"), progress, warehouse)
    return current_marks(spark, table, warehouse)


_SPANS = {"year": "1 YEAR", "quarter": "3 MONTH", "month": "1 MONTH", "week": "7 DAY", "day": "1 DAY"}


def batch_ends(marks: DataFrame, unit: str = "year") -> list[dt.datetime]:
    """Ends of the scrape-time windows that hold marks (one per ``unit``),
    the schedule of an incremental load. Only the window ends are collected."""
    ends = (
        marks.select(F.date_trunc(unit, F.col("ingested_at")).alias("w"))
        .distinct()
        .select((F.col("w") + F.expr(f"INTERVAL {_SPANS[unit]}") - F.expr("INTERVAL 1 MICROSECOND")).alias("end"))
        .orderBy("end")
    )
    return [r["end"] for r in ends.collect()]


def incremental_mark_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Load the marks of a dataset one scrape-time window (a year) at a time, as
    periodic runs would, merging each window into the current-marks table; a rerun
    resumes after the last merged window."""
    from curul.session import dataset_tag
    from curul.sources.parquet import read_table

    marks = read_table(spark, root, "roll_call_mark")
    tag = dataset_tag(root)
    table, progress = f"current_marks_{tag}", f"current_marks_progress_{tag}"
    done = last_merged(spark, progress)
    for end in batch_ends(marks):
        if done is None or end >= done:
            merge_batch(spark, marks, end, table, progress)
    return current_marks(spark, table)

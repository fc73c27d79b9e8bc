"""Alerts about members who miss roll calls in a row, kept current from a stream of marks.

Marks arrive in any order, weeks late and repeated. Each batch is merged into a table
of current attendance marks, and the alerts of the members it names are found anew from
their whole record. So a late mark can add, join, split or withdraw alerts. Both tables
are kept in parts by member, of which a batch rewrites only those it touches, and
merging a batch twice changes nothing: a restarted stream neither loses nor repeats an
alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curul.plans.sessions import ATTENDANCE
from curul.plans.voting import ABSENCES
from curul.sinks.parts import read_parts, replace_parts
from curul.sinks.tables import table_root
from curul.streaming.attendance import MARK_SCHEMA
from curul.streaming.upsert import keyed, latest_per_key

ALERT_SCHEMA = (
    "congressperson_slug string, start_date date, start_time string, alert_date date, alert_time string, absences bigint"
)


def alerts_frame(current: DataFrame, least: int = 3) -> DataFrame:
    """Longest possible runs of at least ``least`` absences in a row: the first roll
    call, the one that raised the alert, and the length. ``current`` has one attendance
    mark per member and roll call; roll calls without a mark are skipped."""
    order = Window.partitionBy("congressperson_slug").orderBy("date", "time")
    absent = F.coalesce(F.col("result").isin(ABSENCES), F.lit(False))
    runs = current.withColumn("run", F.count_if(~absent).over(order)).filter(absent)
    inside = Window.partitionBy("congressperson_slug", "run").orderBy("date", "time")
    placed = runs.withColumn("n", F.row_number().over(inside))
    at = lambda n, c: F.max(F.when(F.col("n") == n, F.col(c)))
    found = placed.groupBy("congressperson_slug", "run").agg(
        at(1, "date").alias("start_date"), at(1, "time").alias("start_time"),
        at(least, "date").alias("alert_date"), at(least, "time").alias("alert_time"), F.count(F.lit(1)).alias("absences"),
    )
    return found.filter(F.col("absences") >= least).drop("run")


def start_absence_alerts(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table: str = "absence_alerts",
    warehouse: str | None = None, files_per_batch: int = 1, member_parts: int = 16, available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the mark files in ``source_dir``."""
    marks_at, alerts_at = (table_root(spark, name, warehouse) for name in (f"{table}_marks", table))
    part = F.pmod(F.xxhash64("congressperson_slug"), F.lit(member_parts)).cast("string")

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = keyed(batch).withColumn("part", part).persist()
        parts = [r["part"] for r in rows.select("part").distinct().collect()]
        if parts:
            stored = read_parts(spark, marks_at, parts)
            merged = rows if stored is None else rows.unionByName(stored)
            replace_parts(latest_per_key(merged).withColumn("part", part), marks_at, "part")
            alerts = alerts_frame(read_parts(spark, marks_at, parts)).withColumn("part", part)
            replace_parts(alerts, alerts_at, "part", only=parts)
        rows.unpersist()

    marks = spark.readStream.schema(MARK_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = marks.filter(F.col("kind") == ATTENDANCE).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alerts(spark: SparkSession, table: str = "absence_alerts", warehouse: str | None = None) -> DataFrame:
    """The alerts that hold after all marks merged so far."""
    found = read_parts(spark, table_root(spark, table, warehouse))
    return spark.createDataFrame([], ALERT_SCHEMA) if found is None else found.drop("part")

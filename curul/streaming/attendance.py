"""Per-member attendance metrics kept current from a stream of member marks.

Marks arrive as Parquet files in any order of scrape time, weeks late and
repeated. The stream removes exact repeats with ``dropDuplicates`` over every
column (its state lives in the state store, so a copy arriving in a later
batch is still recognised; no watermark, so no row is ever dropped as late)
and counts marks per raw label in update mode. Each micro-batch merges the
changed labels into a per-label table, then recomputes only the members those
labels belong to and merges them into the metrics table: the member slug is
computed per label, never per mark. Progress is kept in the checkpoint folder:
a restarted query resumes from the last committed batch, and re-running a
batch rewrites the same rows, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curul.functions.text import label_slug
from curul.operators.aggregates import ATTENDANCE_CODES, status_metrics_from_counts
from curul.plans.sessions import ATTENDANCE, MARK_COLUMNS, per_label_valid
from curul.sinks.merges import merge_by_key, read_merged

MARK_SCHEMA = (
    "date string, time string, kind string, congressperson string, parliamentary_group string, "
    "result string, ingested_at timestamp"
)
METRICS_TABLE = "attendance_congressperson_metrics_live"


def start_attendance_metrics(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    table: str = METRICS_TABLE,
    warehouse: str | None = None,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming job over the mark files in ``source_dir``."""
    marks = (
        spark.readStream.schema(MARK_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    )
    att = marks.select(*MARK_COLUMNS).filter(F.col("kind") == ATTENDANCE).dropDuplicates(MARK_COLUMNS)
    s = F.col("result")
    counts = att.groupBy("congressperson").agg(
        F.count(F.lit(1)).alias("count"), *[F.count_if(s == code).alias(n) for n, code in ATTENDANCE_CODES.items()]
    )
    sums = ["count", *ATTENDANCE_CODES]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        slugged = batch.withColumn("congressperson_slug", label_slug(F.col("congressperson")))
        slugged = slugged.filter(per_label_valid(F.col("congressperson_slug"), F.col("count"))).persist()  # read twice
        labels = merge_by_key(slugged, f"{table}_labels", ["congressperson"], warehouse)
        changed = slugged.select("congressperson_slug").distinct()
        members = labels.join(changed, "congressperson_slug", "left_semi").groupBy("congressperson_slug").agg(
            *[F.sum(c).alias(c) for c in sums]
        )
        merge_by_key(status_metrics_from_counts(members, "congressperson_slug"), table, ["congressperson_slug"], warehouse)
        slugged.unpersist()

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_metrics(spark: SparkSession, table: str = METRICS_TABLE, warehouse: str | None = None) -> DataFrame | None:
    """The metrics table as last merged by the stream."""
    return read_merged(spark, table, ["congressperson_slug"], warehouse)

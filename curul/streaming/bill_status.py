"""Each bill's current status kept current from a stream of tracking rows.

Tracking rows arrive out of order and late. Exact repeats are removed with
``dropDuplicates`` (state store, no watermark, so late rows are never
dropped). Per bill the stream keeps the latest step as the minimum of a
(-date, -ingested_at, status) struct, which is order-independent: a late row
with an older date can never replace a newer status. Every micro-batch
upserts the changed bills into the status table; bills are read as a static
table so rows for unknown bills are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curul.functions.parse import parse_date
from curul.sinks.merges import merge_by_key, read_merged

TRACKING_SCHEMA = "bill_id string, date string, committee string, status string, detail string, ingested_at timestamp"
TRACKING_COLUMNS = ["bill_id", "date", "committee", "status", "detail", "ingested_at"]
STATUS_TABLE = "bill_status_live"


def start_bill_status(
    spark: SparkSession,
    source_dir: str,
    bill: DataFrame,
    checkpoint_dir: str,
    table: str = STATUS_TABLE,
    warehouse: str | None = None,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming job over tracking files in ``source_dir``."""
    rows = spark.readStream.schema(TRACKING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    distinct = rows.select(*TRACKING_COLUMNS).dropDuplicates(TRACKING_COLUMNS)
    d = parse_date(F.col("date"), dmy=False)
    order = F.struct(
        (-F.unix_date(d)).alias("d"), (-F.unix_micros(F.col("ingested_at"))).alias("i"), F.col("status").alias("s"),
        d.alias("date"),
    )
    per_bill = distinct.groupBy("bill_id").agg(
        F.min(F.when(d.isNotNull(), order)).alias("latest"), F.count(F.lit(1)).alias("tracking_rows")
    )
    ids = bill.select(F.col("id").alias("bill_id"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        known = batch.join(ids, "bill_id", "left_semi").select(
            F.col("bill_id").alias("id"),
            F.col("latest.date").alias("status_date"),
            F.trim(F.col("latest.s")).alias("status"),
            F.col("tracking_rows").cast("bigint").alias("tracking_rows"),
        )
        merge_by_key(known, table, ["id"], warehouse)

    writer = per_bill.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_status(spark: SparkSession, bill: DataFrame, table: str = STATUS_TABLE, warehouse: str | None = None) -> DataFrame:
    """One row per bill: the streamed status, or NULLs and 0 rows for a bill
    no tracking row has named yet."""
    status = read_merged(spark, table, ["id"], warehouse)
    base = bill.select("id")
    if status is None:
        return base.select(
            "id", F.lit(None).cast("date").alias("status_date"), F.lit(None).cast("string").alias("status"),
            F.lit(0).cast("bigint").alias("tracking_rows"),
        )
    j = base.join(status, "id", "left")
    return j.select("id", "status_date", "status", F.coalesce("tracking_rows", F.lit(0)).cast("bigint").alias("tracking_rows"))

import os
import tempfile

from pyspark.sql import functions as F

from curul.plans.bills import current_status_frame
from curul.plans.sessions import member_attendance_metrics
from curul.streaming.attendance import current_metrics, start_attendance_metrics
from curul.streaming.bill_status import current_status, start_bill_status
from curul.streaming.upsert import batch_ends, keyed, latest_per_key, merge_batch
from tests.oracle import assert_same


def _stage(df, target, batches, first, last, seed=3):
    """Append batches first..last-1 of a random split of df to target."""
    tagged = df.withColumn("__b", F.floor(F.rand(seed) * batches).cast("int"))
    for b in range(first, last):
        tagged.filter(F.col("__b") == b).drop("__b").coalesce(1).write.mode("append").parquet(target)


def test_attendance_stream_equals_batch_and_survives_restart(spark, sf0001):
    marks = spark.read.parquet(os.path.join(sf0001, "roll_call_mark.parquet"))
    # repeat some rows so copies arrive in different batches
    marks = marks.unionByName(marks.sample(0.2, seed=5))
    run = tempfile.mkdtemp(prefix="stream-")
    src, ck, wh = f"{run}/src", f"{run}/ck", f"{run}/wh"
    _stage(marks, src, 4, 0, 2)
    start_attendance_metrics(spark, src, ck, table="m", warehouse=wh).awaitTermination()
    _stage(marks, src, 4, 2, 4)
    start_attendance_metrics(spark, src, ck, table="m", warehouse=wh).awaitTermination()
    expected = member_attendance_metrics(marks).toPandas()
    assert_same(current_metrics(spark, "m", wh), expected)


def test_bill_status_stream_equals_batch(spark, sf0001):
    bill = spark.read.parquet(os.path.join(sf0001, "bill.parquet"))
    tracking = spark.read.parquet(os.path.join(sf0001, "bill_tracking.parquet"))
    tracking = tracking.unionByName(tracking.sample(0.2, seed=9))
    run = tempfile.mkdtemp(prefix="stream-")
    src, ck, wh = f"{run}/src", f"{run}/ck", f"{run}/wh"
    _stage(tracking, src, 5, 0, 5)
    start_bill_status(spark, src, bill, ck, table="s", warehouse=wh, files_per_batch=2).awaitTermination()
    assert_same(current_status(spark, bill, "s", wh), current_status_frame(bill, tracking).toPandas())


def test_incremental_upsert_is_independent_of_batch_boundaries(spark, sf0001):
    marks = spark.read.parquet(os.path.join(sf0001, "roll_call_mark.parquet"))
    expected = latest_per_key(keyed(marks)).toPandas()
    for unit in ("year", "quarter"):
        wh = tempfile.mkdtemp(prefix="upsert-")
        result = None
        for end in batch_ends(marks, unit):
            result = merge_batch(spark, marks, end, "t", "p", wh)
        assert_same(result, expected)


def test_marks_scraped_later_in_the_year_are_merged_by_the_next_run(spark, sf0001, tmp_path):
    from curul.streaming.upsert import incremental_mark_upsert

    marks = spark.read.parquet(os.path.join(sf0001, "roll_call_mark.parquet"))
    middle = marks.selectExpr("percentile_approx(ingested_at, 0.6)").first()[0]
    target = f"{tmp_path}/roll_call_mark.parquet"
    spark.conf.set("curul.warehouse.dir", tempfile.mkdtemp(prefix="wh-"))
    try:
        for part in (marks.filter(F.col("ingested_at") <= F.lit(middle)), marks):
            part.write.mode("overwrite").parquet(target)
            spark.catalog.refreshByPath(target)
            assert_same(incremental_mark_upsert(spark, str(tmp_path)), latest_per_key(keyed(part)).toPandas())
    finally:
        spark.conf.unset("curul.warehouse.dir")


def test_bill_status_stream_goes_on_after_a_restart(spark, sf0001):
    bill = spark.read.parquet(os.path.join(sf0001, "bill.parquet"))
    tracking = spark.read.parquet(os.path.join(sf0001, "bill_tracking.parquet"))
    run = tempfile.mkdtemp(prefix="stream-")
    src, ck, wh = f"{run}/src", f"{run}/ck", f"{run}/wh"
    for first, last in ((0, 2), (2, 4)):
        _stage(tracking, src, 4, first, last)
        start_bill_status(spark, src, bill, ck, table="s", warehouse=wh, files_per_batch=2).awaitTermination()
    assert_same(current_status(spark, bill, "s", wh), current_status_frame(bill, tracking).toPandas())


def test_labels_are_broadcast_to_the_marks(spark, sf001):
    marks = spark.read.parquet(f"{sf001}/roll_call_mark.parquet")
    assert "strategy=broadcast" in keyed(marks)._jdf.queryExecution().toString()


def test_marks_are_dealt_by_key_before_they_are_sorted(spark, sf001):
    marks = spark.read.parquet(f"{sf001}/roll_call_mark.parquet")
    assert "REPARTITION_BY_COL" in latest_per_key(keyed(marks))._jdf.queryExecution().toString()

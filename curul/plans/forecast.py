"""Forecast of absence per member and upcoming attendance roll call.

Attendance roll-call dates are split in time: the earliest dates build the
features, the next ones train the model, and the latest ones are the
roll calls to forecast. Features for a roll call only use marks from before
its window, so no outcome leaks into its own prediction:

* the member's absence rate, shrunk towards their group's rate with
  ``PRIOR_MARKS`` pseudo-marks (members with little history lean on the group);
* the group's absence rate;
* the absence rate of the roll call's weekday (the calendar);
* whether the roll call starts before noon.

A logistic regression (Spark ML, trained distributed) maps the features to a
probability. "Absent" means any mark other than present, as on the
attendance dashboards. Everything is aggregates and joins keyed by member,
group or weekday; only the overall rate and the two date cutoffs reach the
driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.functions.parse import fix_group_code
from curul.plans.sessions import ATTENDANCE
from curul.plans.voting import keyed_marks
from curul.session import shared_dir
from curul.sinks.tables import publish_table
from curul.sources.parquet import read_table

PRIOR_MARKS = 20.0
FEATURE_SHARE, TRAIN_SHARE = 0.7, 0.9
FEATURES = ["member_logit", "group_logit", "weekday_logit", "morning"]


def attendance_calls(marks: DataFrame) -> DataFrame:
    """One row per (member, attendance roll call): absent flag, fixed group,
    weekday and time of day."""
    m = keyed_marks(marks, ATTENDANCE, distinct=False).withColumn("grp", fix_group_code(F.col("parliamentary_group")))
    per = m.groupBy("slug", "nd", "nt").agg(
        F.min(F.coalesce(F.col("grp"), F.lit("(none)"))).alias("grp"),
        F.max((F.coalesce(F.col("result"), F.lit("")) != "PRE").cast("int")).alias("absent"),
        F.max(F.coalesce(F.col("result") == "F", F.lit(False))).alias("dead"),
    )
    return per.withColumn("weekday", F.dayofweek("nd")).withColumn(
        "morning", (F.substring("nt", 1, 2).cast("int") < 12).cast("double")
    )


def dated_calls(marks: DataFrame) -> DataFrame:
    """``attendance_calls`` with the day's number, written once for the passes that follow."""
    shared_dir(marks.sparkSession)
    return attendance_calls(marks).withColumn("day", F.unix_date("nd")).checkpoint()


def _logit(p):
    q = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(q / (F.lit(1.0) - q))


def features(history: DataFrame, calls: DataFrame) -> DataFrame:
    """Features of ``calls`` from the marks in ``history``."""
    overall = F.lit(history.agg(F.avg("absent")).first()[0] or 0.0)
    grp = history.groupBy("grp").agg(F.avg("absent").alias("g_rate"))
    wd = history.groupBy("weekday").agg(F.avg("absent").alias("w_rate"))
    mem = history.groupBy("slug").agg(F.sum("absent").alias("a"), F.count(F.lit(1)).alias("n"))
    j = (
        calls.join(grp, "grp", "left")
        .join(wd, "weekday", "left")
        .join(mem, "slug", "left")
    )
    g = F.coalesce(F.col("g_rate"), overall)
    member = (F.coalesce(F.col("a"), F.lit(0)) + F.lit(PRIOR_MARKS) * g) / (F.coalesce(F.col("n"), F.lit(0)) + F.lit(PRIOR_MARKS))
    return j.select(
        *calls.columns,
        _logit(member).alias("member_logit"),
        _logit(g).alias("group_logit"),
        _logit(F.coalesce(F.col("w_rate"), overall)).alias("weekday_logit"),
    )


def date_cutoffs(calls: DataFrame) -> tuple[int, int]:
    """Day numbers splitting the distinct roll-call dates into feature,
    training and forecast windows."""
    days = calls.select(F.unix_date("nd").alias("d")).distinct()
    q = days.agg(F.percentile_approx("d", [FEATURE_SHARE, TRAIN_SHARE], 10000).alias("q")).first()["q"]
    return int(q[0]), int(q[1])


def _scorer(calls: DataFrame, until: int, split: int) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Fit on the calls after day ``split`` and up to day ``until``, with features
    from the days before. Returns a function that adds ``probability`` to calls,
    given the marks to take their features from."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    window = calls.filter((F.col("day") > split) & (F.col("day") <= until))
    train = assembler.transform(features(calls.filter(F.col("day") <= split), window))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train.select("features", F.col("absent").cast("double").alias("label")))

    def score(history: DataFrame, upcoming: DataFrame) -> DataFrame:
        scored = model.transform(assembler.transform(features(history, upcoming)))
        return scored.withColumn("probability", vector_to_array("probability")[1])

    return score


def absence_forecast_frame(marks: DataFrame) -> DataFrame:
    calls = dated_calls(marks)
    split, until = date_cutoffs(calls)
    score = _scorer(calls, until, split)
    return score(calls.filter(F.col("day") <= until), calls.filter(F.col("day") > until)).select(
        F.col("slug").alias("congressperson_slug"),
        F.col("nd").alias("date"),
        F.col("nt").alias("time"),
        F.col("grp").alias("parliamentary_group"),
        "probability",
        F.col("absent").cast("boolean").alias("absent"),
    )


def forecast_error(scored: DataFrame) -> DataFrame:
    """Mean squared error of forecasts for roll calls whose outcome is known by now,
    beside that of forecasting the same rate for everyone."""
    outcome = F.col("absent").cast("double")
    return scored.agg(F.avg((F.col("probability") - outcome) ** 2).alias("error"), F.var_pop(outcome).alias("constant_error"))


def forecast_upcoming(marks: DataFrame, agenda: DataFrame) -> DataFrame:
    """Probability that each member will be absent from the roll calls of an ``agenda``
    (``date``, and ``time`` as ``HH:MM:SS``) that have not taken place yet. Members
    count in the group of their latest mark; the deceased are left out. The error on
    the latest roll calls that did take place is published as ``forecast_error``."""
    publish_table(forecast_error(absence_forecast_frame(marks)), "forecast_error")
    calls = dated_calls(marks)
    split, _ = date_cutoffs(calls)
    score = _scorer(calls, calls.agg(F.max("day")).first()[0], split)
    # an agenda reaches some weeks ahead
    planned = F.array(*[F.struct(F.lit(r["date"]).alias("nd"), F.lit(r["time"]).alias("nt")) for r in agenda.select("date", "time").distinct().collect()])
    members = calls.groupBy("slug").agg(F.max_by("grp", F.struct("nd", "nt")).alias("grp"), F.max("dead").alias("dead")).filter("NOT dead")
    rows = members.select("slug", "grp", F.explode(planned).alias("c")).select("slug", "grp", "c.*")
    rows = rows.withColumns({"weekday": F.dayofweek("nd"), "morning": (F.substring("nt", 1, 2).cast("int") < 12).cast("double")})
    return score(calls, rows).select(
        F.col("nd").alias("date"), F.col("nt").alias("time"), F.col("slug").alias("congressperson_slug"), F.col("probability").alias("absence_probability")
    )


def absence_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Probability of absence for each member at each roll call of the
    latest tenth of attendance dates, with what happened."""
    return absence_forecast_frame(read_table(spark, root, "roll_call_mark"))

import datetime as dt
import os

from curul.plans.forecast import absence_forecast, attendance_calls, forecast_upcoming
from curul.sinks.tables import read_latest


def test_forecast_beats_constant_rate_on_held_out_roll_calls(spark, sf001):
    pdf = absence_forecast(spark, sf001).toPandas()
    assert len(pdf) > 0
    assert pdf["probability"].between(0, 1).all()
    y = pdf["absent"].astype(float)
    brier_model = ((pdf["probability"] - y) ** 2).mean()
    # the constant forecast is even given the held-out rate itself
    brier_constant = ((y.mean() - y) ** 2).mean()
    assert brier_model < brier_constant


def test_planned_roll_calls_get_a_forecast(spark, sf001):
    marks = spark.read.parquet(os.path.join(sf001, "roll_call_mark.parquet"))
    planned = [(dt.date(2030, 1, 8), "09:00:00"), (dt.date(2030, 1, 9), "15:30:00")]
    late = marks.filter("congressperson IS NOT NULL").first()
    marks = marks.unionByName(spark.createDataFrame([(*late[:2], "ASISTENCIA", late[3], late[4], "F", late[6])], marks.schema))
    got = forecast_upcoming(marks, spark.createDataFrame(planned + planned[:1], "date date, time string")).collect()
    members = attendance_calls(marks).groupBy("slug").agg({"dead": "max"}).filter("NOT `max(dead)`").count()
    assert len(got) == 2 * members and {(r["date"], r["time"]) for r in got} == set(planned)
    assert all(0 < r["absence_probability"] < 1 for r in got)
    error = read_latest(spark, "forecast_error").first()
    assert 0 < error["error"] < 1.05 * error["constant_error"]

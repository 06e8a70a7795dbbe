"""Predictive jobs checked on held-out data."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from sensorhouse.functions.timefn import utc_hour
from sensorhouse.operators import forecasting
from sensorhouse.plans.gold import silver_of
from sensorhouse.sources.tables import room_templates
from tests.reference import data_dir


def test_energy_forecast_beats_flat_baseline_on_held_out_day(spark):
    silver = silver_of(spark, data_dir("sf0.01")).filter(F.year("timestamp") > 2000)
    latest = silver.agg(F.max("timestamp")).first()[0]
    cutoff = dt.datetime(latest.year, latest.month, latest.day) - dt.timedelta(days=1)
    history = silver.filter(F.col("timestamp") < F.lit(cutoff))
    forecast = forecasting.energy_forecast(history, as_of=F.lit(cutoff - dt.timedelta(microseconds=1))).toPandas()
    actual = (
        silver.filter((F.col("timestamp") >= F.lit(cutoff)) & (F.col("timestamp") < F.lit(cutoff + dt.timedelta(days=1))))
        .groupBy("room_id", utc_hour("timestamp").alias("forecast_hour"))
        .agg(F.sum("energy_usage").alias("actual"))
        .toPandas()
    )
    m = forecast.merge(actual, on=["room_id", "forecast_hour"], how="inner")
    assert len(m) > 100
    flat = history.groupBy("room_id", utc_hour("timestamp").alias("h")).agg(F.sum("energy_usage").alias("e"))
    flat = flat.groupBy("room_id").agg(F.avg("e").alias("flat")).toPandas()
    m = m.merge(flat, on="room_id")
    model_err = np.abs(m.forecast_energy_usage - m.actual).mean()
    flat_err = np.abs(m.flat - m.actual).mean()
    assert model_err <= flat_err * 1.05
    assert m.history_hours.min() >= 0


def test_anomaly_scores_rank_injected_outliers_first(spark):
    folder = data_dir("sf0.01")
    silver = silver_of(spark, folder)
    model = forecasting.anomaly_model(silver)
    # Made-up outliers for the test: a copy of some readings with temperature raised by 25 degrees.
    shifted = silver.filter(F.col("event_id") < "1").withColumn("temperature", F.col("temperature") + 25).withColumn(
        "event_id", F.concat(F.lit("outlier-"), "event_id")
    )
    scored = forecasting.score_anomalies(silver.unionByName(shifted), model, room_templates(spark, folder)).toPandas()
    outliers = scored.event_id.str.startswith("outlier-")
    assert outliers.sum() > 10
    assert scored[outliers].is_anomaly.mean() > 0.9
    assert scored[~outliers].is_anomaly.mean() < 0.1


def test_maintenance_flags_devices_that_later_went_silent(spark):
    silver = silver_of(spark, data_dir("sf0.01")).filter(F.year("timestamp") > 2000)
    latest = silver.agg(F.max("timestamp")).first()[0]
    as_of = latest - dt.timedelta(hours=12)
    risk = forecasting.maintenance_risk(silver, as_of=F.lit(as_of)).toPandas()
    later = silver.filter(F.col("timestamp") > F.lit(as_of)).select("device_id").distinct().toPandas()
    silent_later = set(risk.device_id) - set(later.device_id)
    flagged = set(risk[risk.offline_risk].device_id)
    assert silent_later <= flagged
    assert risk.device_id.is_unique

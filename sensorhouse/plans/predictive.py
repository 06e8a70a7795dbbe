"""Predictive jobs: hourly energy forecasts, reading anomaly scores, maintenance risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorhouse.operators import forecasting
from sensorhouse.plans.gold import silver_of
from sensorhouse.sources.tables import room_templates


def energy_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each room's energy use per hour of the coming day, from its recent hourly profile."""
    return forecasting.energy_forecast(silver_of(spark, folder))


def anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learn each room type's normal readings and score every valid reading against them."""
    silver = silver_of(spark, folder)
    model = forecasting.anomaly_model(silver)
    return forecasting.score_anomalies(silver, model, room_templates(spark, folder))


def predictive_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Devices likely to overheat or go offline soon, from their recent readings."""
    return forecasting.maintenance_risk(silver_of(spark, folder))

"""Jobs that trade exactness for cost, within stated bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorhouse.operators import estimates
from sensorhouse.plans.gold import silver_of
from sensorhouse.sources.tables import sensor_events


def approx_unique_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting devices per building and UTC hour."""
    return estimates.approx_unique_devices(silver_of(spark, folder))


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 95th and 99th percentile temperature per room."""
    return estimates.approx_temperature_quantiles(silver_of(spark, folder))


def approx_heavy_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices sending at least one percent of all typed rows."""
    return estimates.heavy_devices(sensor_events(spark, folder))

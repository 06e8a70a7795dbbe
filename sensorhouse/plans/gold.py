"""Gold jobs over typed Silver: room, hourly and device summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorhouse.operators import metrics
from sensorhouse.operators.silver import typed_silver
from sensorhouse.plans.silver_sql import TYPED_SILVER_SQL, exact_mean_sql, exact_sum_sql, round2_sql
from sensorhouse.sources.tables import sensor_events

_LOC = "building_id, building, floor, room_id, room, room_type"


def silver_of(spark: SparkSession, folder: str) -> DataFrame:
    """Typed Silver of a warehouse folder's sensor_events."""
    return typed_silver(sensor_events(spark, folder))


def location_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per room location: events, devices, reading means, maxima and totals."""
    return metrics.location_metrics(silver_of(spark, folder))


def hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour and room location: events and reading means and totals."""
    return metrics.hourly_metrics(silver_of(spark, folder))


def device_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and location: events, last time, temperature and energy."""
    return metrics.device_metrics(silver_of(spark, folder))


def device_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and location: activity, silence, alert and online status."""
    return metrics.device_health(silver_of(spark, folder))


def device_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Which devices are offline or overheating, through validation, dedup and health."""
    return metrics.device_alerts(metrics.device_health(silver_of(spark, folder)))


def hourly_overheating_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Room-hours whose rounded mean temperature is above the alert threshold."""
    return metrics.overheating_hours(metrics.hourly_metrics(silver_of(spark, folder)))


def latest_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """The latest Silver time, the reference point for device silence, and the row count."""
    return metrics.latest_event(silver_of(spark, folder))


# Ten measures per room location over typed Silver.
LOCATION_METRICS_SQL = f"""
WITH {TYPED_SILVER_SQL}
SELECT {_LOC}, COUNT(event_id) AS total_events, COUNT(DISTINCT device_id) AS unique_devices,
  {round2_sql(exact_mean_sql('temperature'))} AS average_temperature,
  {round2_sql('MAX(temperature)')} AS maximum_temperature,
  {round2_sql(exact_mean_sql('humidity'))} AS average_humidity,
  {round2_sql(exact_sum_sql('energy_usage'))} AS total_energy_usage,
  {round2_sql(exact_mean_sql('energy_usage'))} AS average_energy_usage,
  {round2_sql(exact_mean_sql('air_quality'))} AS average_air_quality,
  {round2_sql(exact_mean_sql('occupancy'))} AS average_occupancy,
  MAX(occupancy) AS maximum_occupancy
FROM typed_silver GROUP BY ALL
"""

# Six measures per UTC hour and room location over typed Silver.
HOURLY_METRICS_SQL = f"""
WITH {TYPED_SILVER_SQL}
SELECT date_trunc('hour', "timestamp") AS event_hour, {_LOC}, COUNT(event_id) AS event_count,
  {round2_sql(exact_mean_sql('temperature'))} AS average_temperature,
  {round2_sql(exact_mean_sql('humidity'))} AS average_humidity,
  {round2_sql(exact_sum_sql('energy_usage'))} AS total_energy_usage,
  {round2_sql(exact_mean_sql('air_quality'))} AS average_air_quality,
  {round2_sql(exact_mean_sql('occupancy'))} AS average_occupancy
FROM typed_silver GROUP BY ALL
"""

_DEVICE_AGG = f"""
device_agg AS (
  SELECT device_id, {_LOC}, COUNT(event_id) AS total_events, MAX("timestamp") AS last_event_timestamp,
    {round2_sql(exact_mean_sql('temperature'))} AS average_temperature,
    MAX(temperature) AS raw_max,
    {round2_sql(exact_mean_sql('energy_usage'))} AS average_energy_usage
  FROM typed_silver GROUP BY ALL
)"""

# Events, last time, temperature mean and maximum, and mean energy per device and location.
DEVICE_METRICS_SQL = f"""
WITH {TYPED_SILVER_SQL}, {_DEVICE_AGG}
SELECT device_id, {_LOC}, total_events, last_event_timestamp, average_temperature,
  {round2_sql('raw_max')} AS maximum_temperature, average_energy_usage
FROM device_agg
"""

_HEALTH = f"""
health AS (
  SELECT device_id, {_LOC}, total_events, last_event_timestamp, average_temperature,
    {round2_sql('raw_max')} AS maximum_temperature, average_energy_usage,
    {round2_sql('(epoch_us((SELECT MAX("timestamp") FROM typed_silver)) - epoch_us(last_event_timestamp)) / 60e6')}
      AS minutes_since_last_event,
    raw_max > 78 AS temperature_alert
  FROM device_agg
)"""

# Device health: silence measured to the latest Silver event, alert on the unrounded maximum.
DEVICE_HEALTH_SQL = f"""
WITH {TYPED_SILVER_SQL}, {_DEVICE_AGG}, {_HEALTH}
SELECT *, CASE WHEN minutes_since_last_event > 5 THEN 'offline' ELSE 'online' END AS device_status
FROM health
"""

# Offline or overheating device-locations.
DEVICE_ALERTS_SQL = f"""
WITH {TYPED_SILVER_SQL}, {_DEVICE_AGG}, {_HEALTH}
SELECT device_id, {_LOC}, last_event_timestamp, minutes_since_last_event, maximum_temperature,
  temperature_alert, CASE WHEN minutes_since_last_event > 5 THEN 'offline' ELSE 'online' END AS device_status
FROM health WHERE minutes_since_last_event > 5 OR temperature_alert
"""

# Room-hours whose rounded mean temperature is above 78.
HOURLY_OVERHEATING_ROOMS_SQL = f"""
SELECT event_hour, {_LOC}, event_count, average_temperature
FROM ({HOURLY_METRICS_SQL}) WHERE average_temperature > 78
"""

# Latest Silver timestamp and Silver row count.
LATEST_EVENT_TIME_SQL = f"""
WITH {TYPED_SILVER_SQL}
SELECT MAX("timestamp") AS latest, COUNT(*) AS events FROM typed_silver
"""

"""Jobs that answer operational questions from typed Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorhouse.operators import analysis, runs
from sensorhouse.plans.gold import silver_of
from sensorhouse.plans.silver_sql import TYPED_SILVER_SQL, exact_mean_sql, exact_sum_sql, round2_sql


def busiest_devices(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 devices with the most Silver events, ranked."""
    return analysis.busiest_devices(silver_of(spark, folder))


def building_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rolled up to buildings."""
    return analysis.building_metrics(silver_of(spark, folder))


def daily_energy_by_building(spark: SparkSession, folder: str) -> DataFrame:
    """Energy use of each building per UTC day."""
    return analysis.daily_energy_by_building(silver_of(spark, folder))


def hourly_energy_by_room_type(spark: SparkSession, folder: str) -> DataFrame:
    """Energy use per UTC hour and room type across buildings."""
    return analysis.hourly_energy_by_room_type(silver_of(spark, folder))


def device_hourly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct UTC hours each device reported in."""
    return analysis.device_hourly_coverage(silver_of(spark, folder))


def room_occupancy_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each room's mean and peak occupancy per UTC hour of the week, for space planning."""
    return analysis.room_occupancy_profile(silver_of(spark, folder))


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day, valid events ingested more than an hour after their timestamp."""
    return analysis.late_events(silver_of(spark, folder))


def moved_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that reported from more than one room."""
    return analysis.moved_devices(silver_of(spark, folder))


def room_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms reported under more than one location description."""
    return analysis.room_renames(silver_of(spark, folder))


def device_location_history(spark: SparkSession, folder: str) -> DataFrame:
    """Where each device was and when, to match a reading or an alert to the place of that time."""
    return runs.location_history(silver_of(spark, folder))


def overheating_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch in which a device ran hot: when it began, how hot it got, when it recovered."""
    return runs.overheating_episodes(silver_of(spark, folder))


def offline_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's silences longer than the offline limit."""
    return analysis.offline_intervals(silver_of(spark, folder))


def device_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and UTC day, minutes covered by readings at most five minutes apart."""
    return analysis.device_uptime(silver_of(spark, folder))


def reading_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures more than three deviations from their device's own mean."""
    return analysis.reading_anomalies(silver_of(spark, folder))


# Top 20 devices by Silver events.
BUSIEST_DEVICES_SQL = f"""
WITH {TYPED_SILVER_SQL}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY COUNT(*) DESC, device_id) AS rank, device_id, COUNT(*) AS events
  FROM typed_silver GROUP BY device_id
) WHERE rank <= 20
"""

# Silver per building.
BUILDING_METRICS_SQL = f"""
WITH {TYPED_SILVER_SQL}
SELECT building_id, building, COUNT(*) AS total_events, COUNT(DISTINCT device_id) AS unique_devices,
  COUNT(DISTINCT room_id) AS unique_rooms,
  {round2_sql(exact_mean_sql('temperature'))} AS average_temperature,
  {round2_sql(exact_sum_sql('energy_usage'))} AS total_energy_usage,
  {round2_sql(exact_mean_sql('occupancy'))} AS average_occupancy
FROM typed_silver GROUP BY ALL
"""

# Energy per building and UTC day.
DAILY_ENERGY_BY_BUILDING_SQL = f"""
WITH {TYPED_SILVER_SQL}
SELECT CAST("timestamp" AS DATE) AS event_date, building_id,
  {round2_sql(exact_sum_sql('energy_usage'))} AS total_energy_usage,
  COUNT(*) AS event_count, COUNT(DISTINCT device_id) AS device_count
FROM typed_silver GROUP BY ALL
"""

# Energy per UTC hour and room type.
HOURLY_ENERGY_BY_ROOM_TYPE_SQL = f"""
WITH {TYPED_SILVER_SQL}
SELECT date_trunc('hour', "timestamp") AS event_hour, room_type,
  {round2_sql(exact_sum_sql('energy_usage'))} AS total_energy_usage,
  {round2_sql(exact_mean_sql('energy_usage'))} AS average_energy_usage,
  COUNT(*) AS event_count, COUNT(DISTINCT device_id) AS device_count
FROM typed_silver GROUP BY ALL
"""

# Distinct active UTC hours per device.
DEVICE_HOURLY_COVERAGE_SQL = f"""
WITH {TYPED_SILVER_SQL}
SELECT device_id, COUNT(DISTINCT date_trunc('hour', "timestamp")) AS active_hours,
  MIN(date_trunc('hour', "timestamp")) AS first_hour, MAX(date_trunc('hour', "timestamp")) AS last_hour
FROM typed_silver GROUP BY device_id
"""

# Late ingestion per UTC event day.
LATE_EVENTS_SQL = f"""
WITH {TYPED_SILVER_SQL},
lags AS (SELECT CAST("timestamp" AS DATE) AS event_date,
  (epoch_us(ingested_at) - epoch_us("timestamp")) / 60e6 AS lag FROM typed_silver)
SELECT event_date, COUNT(*) AS events, COUNT(*) FILTER (WHERE lag > 60) AS late_events,
  {round2_sql('MAX(lag)')} AS max_lag_minutes
FROM lags GROUP BY event_date
"""

# Devices seen in two or more rooms.
MOVED_DEVICES_SQL = f"""
WITH {TYPED_SILVER_SQL}
SELECT device_id, COUNT(DISTINCT room_id) AS rooms,
  arg_min(room_id, ("timestamp", source_file, source_line)) AS first_room_id,
  arg_max(room_id, ("timestamp", source_file, source_line)) AS last_room_id
FROM typed_silver GROUP BY device_id HAVING COUNT(DISTINCT room_id) >= 2
"""

# Rooms with two or more location descriptions.
ROOM_RENAMES_SQL = f"""
WITH {TYPED_SILVER_SQL}
SELECT room_id, COUNT(DISTINCT (building_id, building, floor, room, room_type)) AS variants,
  arg_min(room, ("timestamp", source_file, source_line)) AS first_room,
  arg_max(room, ("timestamp", source_file, source_line)) AS last_room
FROM typed_silver GROUP BY room_id
HAVING COUNT(DISTINCT (building_id, building, floor, room, room_type)) >= 2
"""

# Gaps over five minutes between consecutive events of a device.
OFFLINE_INTERVALS_SQL = f"""
WITH {TYPED_SILVER_SQL},
pairs AS (SELECT device_id, lag("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp") AS gap_start,
  "timestamp" AS gap_end FROM typed_silver)
SELECT device_id, gap_start, gap_end, {round2_sql('(epoch_us(gap_end) - epoch_us(gap_start)) / 60e6')} AS gap_minutes
FROM pairs WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 > 5
"""

# Temperatures beyond three population deviations of the device mean.
READING_ANOMALIES_SQL = f"""
WITH {TYPED_SILVER_SQL},
stats AS (SELECT device_id, AVG(temperature) AS m, STDDEV_POP(temperature) AS sd FROM typed_silver GROUP BY device_id)
SELECT event_id, s.device_id, "timestamp", temperature, (temperature - m) / sd AS z
FROM typed_silver s JOIN stats USING (device_id)
WHERE sd > 0 AND abs((temperature - m) / sd) > 3
"""

# Covered and silent minutes per device and UTC day of the earlier event of each consecutive pair.
DEVICE_UPTIME_SQL = f"""
WITH {TYPED_SILVER_SQL},
times AS (SELECT DISTINCT device_id, "timestamp" FROM typed_silver),
pairs AS (SELECT device_id, lag("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp") AS gap_start,
  "timestamp" AS gap_end FROM times),
gaps AS (SELECT device_id, CAST(gap_start AS DATE) AS event_date,
  epoch_us(gap_end) - epoch_us(gap_start) AS us FROM pairs WHERE gap_start IS NOT NULL),
days AS (SELECT device_id, event_date,
  SUM(CASE WHEN us <= 300000000 THEN us ELSE 0 END) AS covered,
  SUM(CASE WHEN us > 300000000 THEN us ELSE 0 END) AS silent,
  COUNT(*) FILTER (WHERE us > 300000000) AS silences FROM gaps GROUP BY ALL)
SELECT device_id, event_date, {round2_sql('covered / 60e6')} AS covered_minutes,
  {round2_sql('silent / 60e6')} AS silent_minutes, silences,
  {round2_sql('CAST(covered AS DOUBLE) / (covered + silent)')} AS uptime_share
FROM days
"""

# Mean and peak occupancy per room and UTC hour of the week (Monday 00:00 is 0).
ROOM_OCCUPANCY_PROFILE_SQL = f"""
WITH {TYPED_SILVER_SQL}
SELECT room_id, CAST((isodow("timestamp") - 1) * 24 + hour("timestamp") AS INTEGER) AS hour_of_week,
  COUNT(*) AS readings, {round2_sql(exact_mean_sql('occupancy'))} AS average_occupancy,
  MAX(occupancy) AS peak_occupancy
FROM typed_silver GROUP BY ALL
"""

# Runs of rows with the same place: the row number less the row number within the place is constant in a run.
DEVICE_LOCATION_HISTORY_SQL = f"""
WITH {TYPED_SILVER_SQL}, placed AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp", source_file, source_line)
    - row_number() OVER (PARTITION BY device_id, building_id, floor, room_id ORDER BY "timestamp", source_file, source_line) AS run
  FROM typed_silver
), periods AS (
  SELECT device_id, building_id, floor, room_id, MIN("timestamp") AS valid_from, COUNT(*) AS total_events,
    MIN(("timestamp", source_file, source_line)) AS first_row
  FROM placed GROUP BY device_id, building_id, floor, room_id, run
)
SELECT device_id, row_number() OVER device AS version, building_id, floor, room_id, valid_from,
  lead(valid_from) OVER device AS valid_to, total_events
FROM periods WINDOW device AS (PARTITION BY device_id ORDER BY first_row)
"""

# A hot row belongs to the episode that the number of cooler rows before it names.
OVERHEATING_EPISODES_SQL = f"""
WITH {TYPED_SILVER_SQL}, measured AS (
  SELECT *, COUNT(*) FILTER (NOT temperature > 78) OVER device AS cooler, lead("timestamp") OVER device AS next_at
  FROM typed_silver WINDOW device AS (PARTITION BY device_id ORDER BY "timestamp", source_file, source_line)
), hot AS (
  SELECT device_id, cooler, MIN("timestamp") AS started_at, MAX("timestamp") AS last_hot_at,
    arg_max(next_at, ("timestamp", source_file, source_line)) AS next_at,
    bool_or(next_at IS NULL) AS open, COUNT(*) AS readings, MAX(temperature) AS peak_temperature
  FROM measured WHERE temperature > 78 GROUP BY device_id, cooler
)
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY cooler) AS episode, started_at, last_hot_at,
  CASE WHEN NOT open THEN next_at END AS recovered_at, readings, peak_temperature FROM hot
"""

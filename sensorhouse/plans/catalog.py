"""Jobs over the building registry: flat rooms, the device catalog and checks against Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorhouse.operators import catalog
from sensorhouse.plans.gold import silver_of
from sensorhouse.plans.silver_sql import TYPED_SILVER_SQL
from sensorhouse.session import new_run_folder
from sensorhouse.sources.registry import read_registry_document, read_template_document
from sensorhouse.sources.tables import buildings, room_templates

_FLAT_COLUMNS = (
    "list_position",
    "floor_position",
    "room_position",
    "building_id",
    "building",
    "city",
    "state",
    "timezone",
    "floor",
    "room_id",
    "room",
    "room_type",
)


def flatten_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per registry room with its building, floor and positions."""
    return catalog.flatten_buildings(buildings(spark, folder)).select(*_FLAT_COLUMNS)


def rooms_without_template(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rooms whose room type has no template."""
    rooms = catalog.flatten_buildings(buildings(spark, folder))
    return catalog.rooms_without_template(rooms, room_templates(spark, folder)).select(
        "list_position", "floor_position", "room_position", "building_id", "room_id", "room_type"
    )


def write_device_catalog(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Build the device catalog, fail before writing if it is incomplete, write it as Parquet."""
    return _written(catalog.device_catalog(buildings(spark, folder), room_templates(spark, folder)), out_path)


def _written(built: DataFrame, out_path: str) -> DataFrame:
    built.orderBy("device_id").write.mode("overwrite").parquet(out_path)
    return built.sparkSession.read.parquet(out_path)


def catalog_from_documents(spark: SparkSession, registry_path: str, templates_path: str, out_path: str) -> DataFrame:
    """Build and write the device catalog from the registry and template documents alone.

    Nothing is written if a document is missing, empty or not exactly one JSON
    value, if a room type has no template, or if there are no rooms.
    """
    registry = read_registry_document(spark, registry_path)
    return _written(catalog.device_catalog(registry, read_template_document(spark, templates_path)), out_path)


def device_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The device dimension: one sensor per room with its expected ranges, written and read back."""
    return write_device_catalog(spark, folder, new_run_folder(spark, "device_catalog"))


def catalog_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events reported from a room other than their device's registry room."""
    return catalog.catalog_mismatches(silver_of(spark, folder), catalog.catalog_rooms(buildings(spark, folder)))


def silent_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog devices with no valid event in the last hour before the latest event."""
    return catalog.silent_devices(silver_of(spark, folder), catalog.catalog_rooms(buildings(spark, folder)))


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per building, registry rooms whose device reported a valid event in the last day, and those silent."""
    return catalog.catalog_coverage(silver_of(spark, folder), catalog.catalog_rooms(buildings(spark, folder)))


def template_range_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings outside their room type's template range."""
    return catalog.template_range_breaches(silver_of(spark, folder), room_templates(spark, folder))


_FLAT_SQL = """
floors_x AS (
  SELECT list_position, building_id, name AS building, city, state, timezone,
    unnest(floors) AS fl, generate_subscripts(floors, 1) AS floor_position FROM buildings
),
rooms_x AS (
  SELECT list_position, floor_position, building_id, building, city, state, timezone,
    fl.floor_number AS floor, unnest(fl.rooms) AS rm, generate_subscripts(fl.rooms, 1) AS room_position
  FROM floors_x
),
flat AS (
  SELECT list_position, CAST(floor_position AS BIGINT) AS floor_position,
    CAST(room_position AS BIGINT) AS room_position, building_id, building, city, state, timezone, floor,
    rm.room_id AS room_id, rm.name AS room, rm.room_type AS room_type
  FROM rooms_x
),
numbered AS (
  SELECT *, printf('sensor_%04d', row_number() OVER (ORDER BY list_position, floor_position, room_position))
    AS device_id FROM flat
)"""

# Registry rooms, one row each.
FLATTEN_BUILDINGS_SQL = f"WITH {_FLAT_SQL} SELECT * FROM flat"

# Rooms with no template for their type.
ROOMS_WITHOUT_TEMPLATE_SQL = f"""
WITH {_FLAT_SQL}
SELECT list_position, floor_position, room_position, building_id, room_id, room_type FROM flat
WHERE NOT EXISTS (SELECT 1 FROM room_templates t WHERE t.room_type = flat.room_type)
"""

# Device catalog: numbered rooms with template ranges.
DEVICE_CATALOG_SQL = f"""
WITH {_FLAT_SQL}
SELECT device_id, building_id, building, floor, room_id, room, n.room_type,
  temperature_range, humidity_range, energy_range, air_quality_range, occupancy_range
FROM numbered n JOIN room_templates t ON t.room_type = n.room_type
"""

# Silver events whose place differs from their device's registry room.
CATALOG_MISMATCHES_SQL = f"""
WITH {TYPED_SILVER_SQL}, {_FLAT_SQL}
SELECT s.event_id, s.device_id, s.room_id AS reported_room_id, n.room_id AS catalog_room_id,
  s.room AS reported_room, n.room AS catalog_room
FROM typed_silver s JOIN numbered n ON s.device_id = n.device_id
WHERE s.building_id IS DISTINCT FROM n.building_id OR s.floor IS DISTINCT FROM n.floor
  OR s.room_id IS DISTINCT FROM n.room_id OR s.room IS DISTINCT FROM n.room
  OR s.room_type IS DISTINCT FROM n.room_type
"""

# Catalog devices silent in the last hour before the latest Silver event.
SILENT_DEVICES_SQL = f"""
WITH {TYPED_SILVER_SQL}, {_FLAT_SQL},
seen AS (SELECT device_id, MAX("timestamp") AS last_seen FROM typed_silver GROUP BY device_id)
SELECT n.device_id, n.room_id, seen.last_seen
FROM numbered n LEFT JOIN seen ON seen.device_id = n.device_id
WHERE seen.last_seen IS NULL
   OR seen.last_seen < (SELECT MAX("timestamp") FROM typed_silver) - INTERVAL 60 MINUTE
"""

# Silver readings outside their room type's template range.
TEMPLATE_RANGE_BREACHES_SQL = f"""
WITH {TYPED_SILVER_SQL},
j AS (SELECT s.*, t.temperature_range, t.humidity_range, t.energy_range, t.air_quality_range, t.occupancy_range
      FROM typed_silver s JOIN room_templates t ON t.room_type = s.room_type),
m AS (
  SELECT event_id, device_id, 'temperature' AS metric, temperature AS value, temperature_range AS r FROM j
  UNION ALL SELECT event_id, device_id, 'humidity', humidity, humidity_range FROM j
  UNION ALL SELECT event_id, device_id, 'energy_usage', energy_usage, energy_range FROM j
  UNION ALL SELECT event_id, device_id, 'air_quality', air_quality, CAST(air_quality_range AS DOUBLE[]) FROM j
  UNION ALL SELECT event_id, device_id, 'occupancy', occupancy, CAST(occupancy_range AS DOUBLE[]) FROM j
)
SELECT event_id, device_id, metric, value, CAST(r[1] AS DOUBLE) AS range_min, CAST(r[2] AS DOUBLE) AS range_max
FROM m WHERE value < r[1] OR value > r[2]
"""

# Registry rooms per building with and without a valid event in the last day before the latest.
CATALOG_COVERAGE_SQL = f"""
WITH {TYPED_SILVER_SQL}, {_FLAT_SQL},
recent AS (SELECT DISTINCT device_id FROM typed_silver
           WHERE "timestamp" >= (SELECT MAX("timestamp") FROM typed_silver) - INTERVAL 1 DAY)
SELECT n.building_id, n.building, COUNT(*) AS rooms,
  COUNT(*) FILTER (WHERE r.device_id IS NOT NULL) AS reporting_rooms,
  COUNT(*) FILTER (WHERE r.device_id IS NULL) AS silent_rooms
FROM numbered n LEFT JOIN recent r ON r.device_id = n.device_id
GROUP BY ALL
"""

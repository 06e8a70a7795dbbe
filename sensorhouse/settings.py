"""Field lists and the tunable rules of validation and device health."""

from __future__ import annotations

from dataclasses import dataclass

# The 14 fields of a telemetry event, in their published order.
EVENT_FIELDS: tuple[str, ...] = (
    "event_id",
    "device_id",
    "building_id",
    "building",
    "floor",
    "room_id",
    "room",
    "room_type",
    "timestamp",
    "temperature",
    "humidity",
    "energy_usage",
    "air_quality",
    "occupancy",
)

TEXT_FIELDS: tuple[str, ...] = (
    "event_id",
    "device_id",
    "building_id",
    "building",
    "room_id",
    "room",
    "room_type",
)

READINGS: tuple[str, ...] = (
    "temperature",
    "humidity",
    "energy_usage",
    "air_quality",
    "occupancy",
)

# A room location: names are part of the key, so a renamed room is a new group.
LOC: tuple[str, ...] = ("building_id", "building", "floor", "room_id", "room", "room_type")

# Arrival order of the typed feed: the landing file, then the line within it.
TYPED_ARRIVAL: tuple[str, ...] = ("source_file", "source_line")
LANDING_ARRIVAL: tuple[str, ...] = ("_source_file", "_source_line")


@dataclass(frozen=True)
class ValidationRules:
    """Inclusive bounds a reading must meet for an event to be valid."""

    temperature_min: float = 50.0
    temperature_max: float = 120.0
    humidity_min: float = 0.0
    humidity_max: float = 100.0
    air_quality_min: float = 0.0
    air_quality_max: float = 500.0
    energy_usage_min: float = 0.0
    occupancy_min: float = 0.0


@dataclass(frozen=True)
class HealthRules:
    """When a device counts as offline or overheating."""

    offline_after_minutes: float = 5.0
    alert_above_temperature: float = 78.0


DEFAULT_RULES = ValidationRules()
DEFAULT_HEALTH = HealthRules()

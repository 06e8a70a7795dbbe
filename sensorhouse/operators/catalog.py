"""The device dimension, built from the nested building registry.

Registry order is buildings by list_position, then floor and room array
order.  Rooms are numbered from 1 across the whole registry; each room holds
one device, ``sensor_`` plus its number padded to at least four digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.operators.barriers import fence
from sensorhouse.operators.joins import broadcast_if_small
from sensorhouse.operators.positions import running_total_before

TEMPLATE_RANGES: tuple[str, ...] = (
    "temperature_range",
    "humidity_range",
    "energy_range",
    "air_quality_range",
    "occupancy_range",
)

CATALOG_COLUMNS: tuple[str, ...] = (
    "device_id",
    "building_id",
    "building",
    "floor",
    "room_id",
    "room",
    "room_type",
    *TEMPLATE_RANGES,
)


class CatalogError(ValueError):
    """The registry cannot give a complete device catalog."""


def _room_count(rooms) -> F.Column:
    return F.coalesce(F.size(rooms), F.lit(0)).cast("bigint")


def flatten_buildings(buildings: DataFrame) -> DataFrame:
    """One row per room with 1-based building, floor and room positions.

    Null or empty floor and room arrays give no rows.  Also carries
    ``rooms_before``: rooms on earlier floors of the same building.  Each
    explode keeps only the columns it needs, so a floor's room array is never
    copied onto each of its rooms.
    """
    sizes = F.transform(F.coalesce("floors", F.array()), lambda f: _room_count(f["rooms"]))
    before = F.transform(
        sizes, lambda _s, i: F.aggregate(F.slice(sizes, 1, i), F.lit(0).cast("bigint"), lambda a, x: a + x)
    )
    floors = buildings.select(
        "list_position",
        "building_id",
        F.col("name").alias("building"),
        "city",
        "state",
        "timezone",
        F.posexplode(F.arrays_zip(F.col("floors").alias("floor"), before.alias("rooms_before"))).alias(
            "_fpos", "_z"
        ),
    ).select(
        "list_position",
        (F.col("_fpos") + 1).cast("bigint").alias("floor_position"),
        "building_id",
        "building",
        "city",
        "state",
        "timezone",
        F.col("_z.floor.floor_number").alias("floor"),
        F.col("_z.rooms_before").alias("rooms_before"),
        F.col("_z.floor.rooms").alias("_rooms"),
    )
    rooms = floors.select(
        *[c for c in floors.columns if c != "_rooms"], F.posexplode("_rooms").alias("_rpos", "_room")
    )
    return rooms.select(
        "list_position",
        "floor_position",
        (F.col("_rpos") + 1).cast("bigint").alias("room_position"),
        "building_id",
        "building",
        "city",
        "state",
        "timezone",
        "floor",
        F.col("_room.room_id").alias("room_id"),
        F.col("_room.name").alias("room"),
        F.col("_room.room_type").alias("room_type"),
        "rooms_before",
    )


def catalog_rooms(buildings: DataFrame) -> DataFrame:
    """Flattened rooms with their device_id, numbered in registry order.

    Each building's room total is computed from its arrays; the running
    total over buildings is distributed (see :mod:`sensorhouse.operators.positions`).
    """
    sizes = buildings.select(
        "list_position",
        F.aggregate(
            F.coalesce("floors", F.array()), F.lit(0).cast("bigint"), lambda acc, f: acc + _room_count(f["rooms"])
        ).alias("_rooms"),
    )
    offsets = running_total_before(sizes, ["list_position"], "_rooms", "_building_offset").select(
        "list_position", "_building_offset"
    )
    rooms = flatten_buildings(buildings).join(offsets, "list_position")
    number = F.col("_building_offset") + F.col("rooms_before") + F.col("room_position")
    return rooms.withColumn("device_id", F.format_string("sensor_%04d", number)).drop(
        "_building_offset", "rooms_before"
    )


def rooms_without_template(rooms: DataFrame, templates: DataFrame) -> DataFrame:
    """Rooms whose room_type (null included) matches no template exactly."""
    return rooms.join(broadcast_if_small(templates.select("room_type")), "room_type", "left_anti")


def device_catalog(buildings: DataFrame, templates: DataFrame) -> DataFrame:
    """One device per room with its room type's expected ranges.

    Raises :class:`CatalogError` naming the first room (registry order) whose
    type has no template, or when the registry has no rooms.
    """
    rooms = catalog_rooms(buildings)
    missing = rooms_without_template(rooms, templates)
    first = missing.orderBy("list_position", "floor_position", "room_position").limit(1).collect()
    if first:
        r = first[0]
        raise CatalogError(
            f"room {r['room_id']!r} of building {r['building_id']!r} has room type "
            f"{r['room_type']!r}, which has no template"
        )
    catalog = rooms.join(broadcast_if_small(templates.select("room_type", *TEMPLATE_RANGES)), "room_type")
    if catalog.limit(1).count() == 0:
        raise CatalogError("the building registry has no rooms, so the device catalog is empty")
    return catalog.select(*CATALOG_COLUMNS)


def catalog_mismatches(silver: DataFrame, rooms: DataFrame) -> DataFrame:
    """Valid events whose reported room differs from their device's registry room."""
    place = ("building_id", "floor", "room_id", "room", "room_type")
    cat = rooms.select("device_id", *[F.col(c).alias(f"_cat_{c}") for c in place])
    differs = F.greatest(*[~F.col(c).eqNullSafe(F.col(f"_cat_{c}")) for c in place])
    return (
        silver.select("event_id", "device_id", *place)
        .join(cat, "device_id")
        .filter(differs)
        .select(
            "event_id",
            "device_id",
            F.col("room_id").alias("reported_room_id"),
            F.col("_cat_room_id").alias("catalog_room_id"),
            F.col("room").alias("reported_room"),
            F.col("_cat_room").alias("catalog_room"),
        )
    )


def silent_devices(silver: DataFrame, rooms: DataFrame, window_minutes: float = 60.0) -> DataFrame:
    """Catalog devices with no Silver event in the last ``window_minutes`` before the latest."""
    silver = fence(silver)
    latest = silver.agg(F.max("timestamp")).scalar()
    last_seen = silver.groupBy("device_id").agg(F.max("timestamp").alias("last_seen"))
    cutoff = F.timestamp_micros(F.unix_micros(latest) - F.lit(int(window_minutes * 60_000_000)))
    return (
        rooms.select("device_id", "room_id")
        .join(last_seen, "device_id", "left")
        .filter(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
        .select("device_id", "room_id", "last_seen")
    )


def catalog_coverage(silver: DataFrame, rooms: DataFrame, window_minutes: float = 24 * 60.0) -> DataFrame:
    """Per registry building: its rooms, and how many of their devices sent a valid event in
    the last ``window_minutes`` before the latest event (reporting) or not (silent)."""
    silver = fence(silver)
    latest = silver.agg(F.max("timestamp")).scalar()
    cutoff = F.timestamp_micros(F.unix_micros(latest) - F.lit(int(window_minutes * 60_000_000)))
    recent = silver.filter(F.col("timestamp") >= cutoff).select("device_id").distinct().withColumn(
        "_reporting", F.lit(True)
    )
    per_room = rooms.select("building_id", "building", "device_id").join(recent, "device_id", "left")
    reporting = F.coalesce(F.col("_reporting"), F.lit(False))
    return per_room.groupBy("building_id", "building").agg(
        F.count(F.lit(1)).alias("rooms"),
        F.count_if(reporting).alias("reporting_rooms"),
        F.count_if(~reporting).alias("silent_rooms"),
    )


def template_range_breaches(silver: DataFrame, templates: DataFrame) -> DataFrame:
    """One row per Silver reading outside its room type's template range."""
    pairs = {
        "temperature": "temperature_range",
        "humidity": "humidity_range",
        "energy_usage": "energy_range",
        "air_quality": "air_quality_range",
        "occupancy": "occupancy_range",
    }
    joined = silver.select("event_id", "device_id", "room_type", *pairs).join(
        broadcast_if_small(templates.select("room_type", *pairs.values())), "room_type"
    )
    stacked = ", ".join(
        f"'{m}', `{m}`, CAST(element_at(`{r}`, 1) AS DOUBLE), CAST(element_at(`{r}`, 2) AS DOUBLE)"
        for m, r in pairs.items()
    )
    return (
        joined.selectExpr(
            "event_id", "device_id", f"stack({len(pairs)}, {stacked}) as (metric, value, range_min, range_max)"
        )
        .filter((F.col("value") < F.col("range_min")) | (F.col("value") > F.col("range_max")))
    )

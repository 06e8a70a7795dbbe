"""Basic validation, Gold, catalog and fault-injection cases with exact expected values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorhouse.functions.timefn import utc_hour
from sensorhouse.operators import catalog, faults
from sensorhouse.operators.silver import typed_silver
from sensorhouse.operators.validation import with_validity
from tests.events import event, ts, typed_frame


def _valid(spark, **changes):
    return with_validity(typed_frame(spark, [event(**changes)])).first().is_valid


@pytest.mark.parametrize(
    "changes,valid",
    [({}, True), ({"temperature": 49.99}, False), ({"temperature": 120.0}, True), ({"room": None}, False),
     ({"room": ""}, True), ({"occupancy": -0.5}, False), ({"energy_usage": float("inf")}, False)],
)
def test_validity_of_single_changes(spark, changes, valid):
    assert _valid(spark, **changes) is valid


def test_three_copies_become_one(spark):
    assert typed_silver(typed_frame(spark, [event()] * 3)).count() == 1


# Three readings of one room over two hours, from two devices.
MORNING = [
    event(event_id="r1", timestamp=ts(2026, 3, 4, 9, 5), temperature=61.25, humidity=30.5, energy_usage=0.4, air_quality=12.0, occupancy=0.0),
    event(event_id="r2", timestamp=ts(2026, 3, 4, 9, 50), temperature=63.5, humidity=33.0, energy_usage=1.1, air_quality=19.0, occupancy=7.0),
    event(event_id="r3", timestamp=ts(2026, 3, 4, 10, 2, 30), temperature=70.0, humidity=41.5, energy_usage=0.25, air_quality=20.0, occupancy=2.0,
          device_id="sensor_0418"),
]


def test_catalog_numbers_rooms_in_document_order(spark):
    def building(key, position, floors):
        return (key, position, key.title(), None, None, None, floors)

    registry = spark.createDataFrame(
        [building("quay", 2, [(0, [("q1", "Store", "storage")])]),
         building("harbour", 1, [(-1, [("h1", "Plant", "plant")]), (2, []), (4, [("h2", "Desk", "office"), ("h3", "Nook", "office")])])],
        "building_id string, list_position bigint, name string, city string, state string, timezone string, "
        "floors array<struct<floor_number:bigint, rooms:array<struct<room_id:string, name:string, room_type:string>>>>",
    )
    templates = spark.createDataFrame(
        [(t, [55.0, 75.0], [20.0, 70.0], [0.0, 9.0], [0, 90], [0, 8]) for t in ("storage", "plant", "office")],
        "room_type string, temperature_range array<double>, humidity_range array<double>, "
        "energy_range array<double>, air_quality_range array<bigint>, occupancy_range array<bigint>",
    )
    rows = catalog.device_catalog(registry, templates).orderBy("device_id").collect()
    assert [(r.device_id, r.room_id, r.floor) for r in rows] == [
        ("sensor_0001", "h1", -1), ("sensor_0002", "h2", 4), ("sensor_0003", "h3", 4), ("sensor_0004", "q1", 0)
    ]


@pytest.mark.parametrize(
    "draw,column,value",
    [(0.019, "temperature", 999.0), (0.02, "humidity", None), (0.0599, "device_id", None), (0.079, "energy_usage", -5.0), (0.08, None, None)],
)
def test_fault_bands(spark, draw, column, value):
    row = faults.inject_faults(typed_frame(spark, [event()]), draw=F.lit(draw)).first()
    expected = event() | ({column: value} if column else {})
    assert all(row[c] == expected[c] for c in ("temperature", "humidity", "device_id", "energy_usage"))


def test_event_hour_floors_to_utc_hour(spark):
    df = spark.createDataFrame([(ts(2026, 3, 4, 12, 59, 59, 999999),), (ts(2026, 3, 4, 13, 0),)], "t timestamp")
    hours = [r[0] for r in df.select(utc_hour("t")).collect()]
    assert hours == [dt.datetime(2026, 3, 4, 12), dt.datetime(2026, 3, 4, 13)]

"""Small inline telemetry rows for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sensorhouse.plans.landing import EVENT_SCHEMA
from sensorhouse.settings import EVENT_FIELDS

UTC = dt.timezone.utc

BASE = {
    "event_id": "reading-a",
    "device_id": "sensor_0417",
    "building_id": "harbour",
    "building": "Harbour House",
    "floor": 3,
    "room_id": "harbour-3-lab",
    "room": "Optics Lab",
    "room_type": "laboratory",
    "timestamp": dt.datetime(2026, 3, 4, 9, 15, tzinfo=UTC),
    "temperature": 66.5,
    "humidity": 52.25,
    "energy_usage": 1.75,
    "air_quality": 88.0,
    "occupancy": 4.0,
}

TYPED_DDL = ", ".join(
    [f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields]
    + ["source_file string", "source_line bigint", "ingested_at timestamp"]
)


def event(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def typed_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Typed feed rows; source_line defaults to the row's position."""
    data = []
    for i, r in enumerate(rows, start=1):
        data.append(
            tuple(r.get(c) for c in EVENT_FIELDS)
            + (r.get("source_file", "f1"), r.get("source_line", i), r.get("ingested_at", r.get("timestamp")))
        )
    return spark.createDataFrame(data, TYPED_DDL)


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)
